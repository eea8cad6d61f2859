"""Spelling variants: words one insertion, deletion or replacement apart, and the form that each stands for.

Method: a dictionary of pairs of trie nodes. The vocabulary's prefixes are the
nodes of a trie, its suffixes those of a trie of the reversed words, and every
node has a number. A word that lacks the character at one place is then a pair of two
integers, the node before the place and the node after it:

* two words with one pair differ by the replaced character;
* a pair that is also a division of a whole word, without any character left out,
  is that word with one character inserted.

So equal pairs give all neighbours and nothing else, with no strings to compare
and no candidates to check. At most one word per character of the alphabet shares a
pair, which bounds every group, however large the vocabulary is.

Input rows. Null and empty texts have no words. Repeated documents count each
time. Texts and words may be of any length: a word costs two numbers per
character. Columns other than those named are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from larder.llm.common import UPPER, read_corpus, written

WORD = r"[A-Za-zÀ-ÿ]+"
# A node's number: the part of the sorted vocabulary that it is in, and below these bits its number there.
PART_BITS = 40


def with_typing_errors(word: Column, doc_id: Column) -> Column:
    """``word`` as typed in document ``doc_id``: about one in 97 lacks a character, always the same one."""
    code = F.crc32(F.concat(doc_id.cast("string"), F.lit(":"), word))
    at = (code % F.length(word)).cast("int")
    return F.when(code % 97 == 0, F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))) \
            .otherwise(word)


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3, typed=with_typing_errors) -> DataFrame:
    """(word, n): the different words of all texts and how often each occurs, in lower case as far as A-Z go.

    ``typed`` says how a word is written in a document. Counting begins in the
    task that reads a text, so a very frequent word costs one row per task.
    """
    words = docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", UPPER, UPPER.lower()), F.lit(WORD), 0))
                        .alias("word")).where(F.length("word") >= min_length)
    return words.select(typed(F.col("word"), F.col("doc_id")).alias("word")).where(F.length("word") >= min_length) \
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _trie_nodes(shared: dict[tuple[int, str], int]):
    """Numbers the prefixes of sorted words: one that the word before has too keeps its number.

    ``shared`` has the prefixes that can occur in several parts of the
    vocabulary: (number of the prefix without its last character, that character) to number. They are not positive.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, nodes, part, made = "", [0], None, 0
        for batch in batches:
            numbers, ends = [], [0]
            for word, own_part in zip(batch["key"].to_pylist(), batch["part"].to_pylist()):
                if own_part != part:
                    before, nodes, part, made = "", [0], own_part, 0
                same = len(os.path.commonprefix((before, word)))
                del nodes[same + 1:]
                for character in word[same:]:
                    node = shared.get((nodes[-1], character)) if nodes[-1] <= 0 else None
                    if node is None:
                        made += 1
                        node = (part + 1 << PART_BITS) + made
                    nodes.append(node)
                before = word
                numbers += nodes
                ends.append(len(numbers))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(numbers, pa.int64()))], names=["id", "nodes"])
    return number


def trie_nodes(words: DataFrame, key: Column) -> DataFrame:
    """(id, nodes): for every row (id, word), the numbers of all prefixes of ``key``, from the empty one to the whole.

    Keys are sorted in parts. All words with a prefix stand together, so a prefix
    lies in one part, unless the first word of another part begins with it. Those few
    prefixes, of one word for each part, are numbered first.
    """
    parts = written(words.select("id", key.alias("key")).orderBy("key").withColumn("part", F.spark_partition_id().cast("bigint")),
                    "trie")
    shared: dict[tuple[int, str], int] = {}
    for row in parts.groupBy("part").agg(F.min("key").alias("key")).collect():
        node = 0
        for character in row["key"]:
            node = shared.setdefault((node, character), -len(shared) - 1)
    together = parts.repartition("part").sortWithinPartitions("part", "key")
    return together.mapInArrow(_trie_nodes(shared), "id bigint, nodes array<bigint>")


# What a pair says of its word: it lacks a character; the same, but the next place gives the same word; it lacks none.
LACKS, LACKS_TOO, WHOLE = 0, 1, 2


def node_pairs(words: DataFrame) -> DataFrame:
    """(before, after, word): the dictionary of node pairs of the numbered ``words`` (id, word, n).

    ``word`` is (less, id, kind) with ``less`` the negative count, so that the smallest is the most frequent word.
    """
    forward = trie_nodes(words, F.col("word")).withColumnRenamed("nodes", "_forward")
    backward = trie_nodes(words, F.reverse("word")).withColumnRenamed("nodes", "_backward")
    length = F.length("word")

    def pair(at: Column, lacking: int, kind: Column) -> Column:
        return F.struct(F.get("_forward", at).alias("before"), F.get("_backward", length - at - lacking).alias("after"),
                        F.struct((-F.col("n")).alias("less"), "id", kind.alias("kind")).alias("word"))

    def is_doubled(at: Column) -> Column:
        return (at < length - 1) & (F.substring("word", at + 1, F.lit(1)) == F.substring("word", at + 2, F.lit(1)))

    lacking = F.transform(F.sequence(F.lit(0), length - 1),
                          lambda at: pair(at, 1, F.when(is_doubled(at), F.lit(LACKS_TOO)).otherwise(F.lit(LACKS))))
    whole = F.transform(F.sequence(F.lit(0), length), lambda at: pair(at, 0, F.lit(WHOLE)))
    return words.join(forward, "id").join(backward, "id").select(F.inline(F.concat(lacking, whole)))


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, best): the number of near words of every word that has any, and the most frequent of them.

    ``words`` are (id, word, n), with ids in the order of the words. ``best`` is
    (less, id), as in :func:`node_pairs`; of equally frequent words, the first.
    """
    groups = node_pairs(words).groupBy("before", "after").agg(F.array_sort(F.collect_list("word")).alias("all")).where(
        F.size("all") > 1)
    groups = groups.select(F.filter("all", lambda w: w["kind"] != WHOLE).alias("lacking"),
                           F.filter("all", lambda w: w["kind"] == LACKS).alias("shorter"),
                           F.get(F.filter("all", lambda w: w["kind"] == WHOLE), F.lit(0)).alias("whole"))

    def key(w: Column) -> Column:
        return F.when(w.isNotNull(), F.struct(w["less"].alias("less"), w["id"].alias("id")))

    def neighbours(w: Column, at: Column) -> Column:
        """Of a word that lacks a character here: the others that do, and the whole word."""
        whole = F.when(w["kind"] == LACKS, F.col("whole"))
        return F.struct(w["id"].alias("id"), (F.size("lacking") - 1 + whole.isNotNull().cast("int")).alias("n_near"),
                        F.least(key(F.get("lacking", F.when(at == 0, 1).otherwise(0))), key(whole)).alias("best"))

    of_whole = F.struct(F.col("whole.id").alias("id"), F.size("shorter").alias("n_near"),
                        key(F.get("shorter", F.lit(0))).alias("best"))
    found = groups.select(F.inline(F.concat(F.transform("lacking", neighbours),
                                            F.when(F.col("whole").isNotNull(), F.array(of_whole)).otherwise(F.array()))))
    return found.where(F.col("n_near") > 0).groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(id, root): where the chain of forms that starts at each word ends, for the words with a form.

    ``forms`` are written rows (id, form). Each round doubles the distance covered. A form is at
    least twice as frequent as its word, so chains are short and without loops.
    """
    roots = forms.select("id", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("_further"))
        step = written(roots.join(further, "root", "left").select(
            "id", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("_moved")), "roots")
        roots = step.select("id", "root")
        if step.where("_moved").limit(1).count() == 0:
            return roots


def spelling_variants(counts: DataFrame, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``counts`` (word, n).

    A word's ``form`` is its most frequent near word, the first in order among
    equal ones, if that is at least ``times`` as frequent as the word; else null.
    ``root`` is the last word when forms are followed. An empty table gives an empty result.
    """
    words = written(counts.select("word", "n").orderBy("word").withColumn("id", F.monotonically_increasing_id()), "words")
    near = words.join(near_words(words), "id", "left")
    has_form = -F.col("best.less") >= times * F.col("n")
    judged = written(near.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                                 F.when(has_form, F.col("best.id")).alias("form"),
                                 F.when(has_form, -F.col("best.less")).alias("form_n")), "near-words")
    roots = last_forms(judged.where(F.col("form").isNotNull()).select("id", "form"))
    form_words = words.select(F.col("id").alias("form"), F.col("word").alias("_form"))
    root_words = words.select(F.col("id").alias("root"), F.col("word").alias("_root"))
    return judged.join(roots, "id", "left").join(form_words, "form", "left").join(root_words, "root", "left").select(
        "word", F.col("_form").alias("form"), F.coalesce("_root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return spelling_variants(word_counts(read_corpus(spark, base_dir)))
