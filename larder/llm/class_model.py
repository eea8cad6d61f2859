"""Score texts with a class-based bigram model (Brown, exchange clustering).

A word's probability is that of its class after the class of the word before,
times the word's share of its class. Every word of the training text has a class
by exchange: it goes where it raises the likelihood of that text most.

1. The ``FREQUENT`` most frequent words are exchanged in sweeps until few move.
   Their table of pairs has a fixed size and is worked on in the driver; all rarer
   words stand in it as one unit.
2. Spark counts, for every other word, the classes before and after each of its
   places, and each word moves to its best class in the tasks. None of these words
   holds more than one ``FREQUENT``-th of the text, so no key is hot.
3. Texts are turned into classes, one byte a word. The classes of the ``LISTED``
   most frequent words are sent to all tasks, and those of rarer ones are joined.
   The classes' transitions are counted over these, and the texts scored.

Texts are words (runs of characters other than white space, A-Z in lower case)
and one end. A null or empty text is its end alone. Unseen words share half a
count per class, and count as members of the class with the most different words.
Repeated rows are scored and learned from each. An empty table gives an empty
result; with no training text all scores rest on the smoothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from larder.llm.common import ascii_lower, read_corpus, spaced_words, written

FREQUENT = 1022
OTHER = FREQUENT
END = FREQUENT + 1
UNITS = FREQUENT + 2
LISTED = 50_000
CLASSES = 64
SWEEPS = 8
# Stands for the end of a text in the word counts; no word holds white space.
END_WORD = "\n"
# In a text's classes: a word whose class is still to be joined, and one that training never met.
OPEN, UNSEEN = 255, 254


def text_ranks(lists: pa.Array, listed: pa.Array, end: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(words, ranks, the places of the ends) of all texts, one after another.

    A word's rank is its place in ``listed``, or -1; ``end`` stands after each text.
    """
    offsets = np.asarray(lists.offsets)
    words = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
    sizes = np.diff(offsets)
    ends = np.cumsum(sizes + 1) - 1
    ranks = np.full(len(words) + len(sizes), end, dtype=np.int64)
    inside = np.ones(len(ranks), dtype=bool)
    inside[ends] = False
    ranks[inside] = np.asarray(pc.fill_null(pc.index_in(words, value_set=listed), -1))
    return words, ranks, ends


def before(units: np.ndarray, end: int) -> np.ndarray:
    """The unit before each; a text's first word follows an end."""
    return np.concatenate([[end], units[:-1]])


def pair_counter(frequent: list[str]):
    """Counts, per task, how often one unit follows another."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = pa.array(frequent, pa.string()), np.zeros(UNITS * UNITS, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                _, ranks, _ = text_ranks(batch.column(0), known, END)
                units = np.where(ranks < 0, OTHER, ranks)
                total += np.bincount(before(units, END) * UNITS + units, minlength=UNITS * UNITS)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], names=["pair", "n"])

    return count


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of every unit, from the table of how often one unit follows another.

    The end and the unit of rarer words keep classes of their own. The likelihood of the text is, up to a
    constant, the sum of ``n log n`` over class pairs less that over the classes'
    totals on either side.
    """
    def f(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1))

    units = len(pairs)
    order = np.argsort(-pairs.sum(axis=0), kind="stable")
    of = np.zeros(units, dtype=np.int64)
    of[order] = np.arange(units) % (classes - 2)
    of[[OTHER, END]] = classes - 2, classes - 1
    member = np.zeros((units, classes))
    member[np.arange(units), of] = 1
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for u in order:
            if u in (OTHER, END):
                continue
            after, prior, own = pairs[u] @ member, pairs[:, u] @ member, pairs[u, u]
            old = of[u]
            after[old] -= own
            prior[old] -= own
            table[old] -= after
            table[:, old] -= prior
            table[old, old] -= own
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            gain = (f(table + after) - f(table)).sum(axis=1) + (f(table.T + prior) - f(table.T)).sum(axis=1)
            both = np.diag(table)
            gain += f(both + after + prior + own) - f(both + after) - f(both + prior) + f(both)
            gain -= f(rows + after.sum() + own) - f(rows) + f(columns + prior.sum() + own) - f(columns)
            new = int(np.argmax(gain[:-2]))
            table[new] += after
            table[:, new] += prior
            table[new, new] += own
            member[u, old], member[u, new], of[u] = 0, 1, new
            moved += new != old
        if moved < units // 100:
            break
    return of


def context_lister(frequent: list[str], of: np.ndarray):
    """Lists every place of a rarer word, with the classes before and after it in one number."""
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(frequent, pa.string())
        for batch in batches:
            if batch.num_rows:
                words, ranks, ends = text_ranks(batch.column(0), known, END)
                classes = of[np.where(ranks < 0, OTHER, ranks)]
                around = before(classes, of[END]) * CLASSES + np.append(classes[1:], of[END])
                yield pa.RecordBatch.from_arrays(
                    [words.filter(pa.array(np.delete(ranks, ends) < 0)), pa.array(around[ranks < 0], pa.int32())],
                    names=["word", "around"])

    return contexts


def transitions(table: np.ndarray) -> np.ndarray:
    """How likely each class follows another, by their counts and a little of each class's share of the text."""
    size = table.sum(axis=0) + 1
    return (table + size[None, :] / size.sum()) / (table.sum(axis=1, keepdims=True) + 1)


def class_chooser(table: np.ndarray):
    """Moves each word to the class that raises the likelihood most, given how often one class follows another."""
    logs, totals = np.log(transitions(table)), np.log(table.sum(axis=0) + 1)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, size = batch.column("places"), batch.num_rows * CLASSES
            places = lists.flatten()
            around, n = np.asarray(places.field("around")), np.asarray(places.field("n"))
            word = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(lists.offsets))) * CLASSES
            prior = np.bincount(word + around // CLASSES, weights=n, minlength=size).reshape(-1, CLASSES)
            after = np.bincount(word + around % CLASSES, weights=n, minlength=size).reshape(-1, CLASSES)
            count = prior.sum(axis=1)
            gain = after @ logs.T + prior @ logs - count[:, None] * totals[None, :]
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array(count.astype(np.int64)),
                 pa.array(gain[:, :-2].argmax(axis=1), pa.int32())], names=["word", "n", "class"])

    return choose


def byte_lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column with the next ``sizes[i]`` of ``values`` in row ``i``."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values.astype(np.uint8))])


def all_bytes(column: pa.Array) -> np.ndarray:
    """The bytes of all rows of a binary column, one after another."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8)


def text_classifier(listed: list[str], counts: np.ndarray, of: np.ndarray):
    """Turns texts into classes, as far as their words are listed, and lists the other words."""
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = pa.array(listed, pa.string()), np.log10(counts + 0.5)
        codes = np.concatenate([of, [CLASSES - 1, OPEN]])
        for batch in batches:
            if not batch.num_rows:
                continue
            words, ranks, ends = text_ranks(batch.column("words"), known, len(listed))
            sizes = np.diff(np.asarray(batch.column("words").offsets))
            text = np.repeat(np.arange(batch.num_rows), sizes)
            inner = np.delete(ranks, ends)
            found = inner >= 0
            rare = np.concatenate([[0], np.cumsum(np.bincount(text[~found], minlength=batch.num_rows))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("held_out"), pa.array(sizes + 1, pa.int64()),
                 pa.array(np.bincount(text[found], weights=logs[inner[found]], minlength=batch.num_rows)),
                 pa.array(np.bincount(text[found], minlength=batch.num_rows)), byte_lists(codes[ranks], sizes + 1),
                 pa.ListArray.from_arrays(pa.array(rare, pa.int32()), words.filter(pa.array(~found)))],
                names=["row", "doc_id", "held_out", "n_tokens", "sums", "n_known", "classes", "rare"])

    return classify


def fill_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the joined classes of rarer words, listed in text order, into their texts' open places."""
    for batch in batches:
        if batch.num_rows:
            classes = all_bytes(batch.column("classes")).copy()
            classes[classes == OPEN] = np.asarray(batch.column("joined").flatten())
            kept = ["doc_id", "held_out", "n_tokens", "sums", "n_known"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], byte_lists(classes, np.asarray(batch.column("n_tokens")))],
                names=[*kept, "classes"])


def count_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, per task, how often one class follows another."""
    total = np.zeros(CLASSES * CLASSES, dtype=np.int64)
    for batch in batches:
        classes = all_bytes(batch.column("classes")).astype(np.int64)
        total += np.bincount(before(classes, CLASSES - 1) * CLASSES + classes, minlength=CLASSES * CLASSES)[:len(total)]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["pair", "n"])


def chain_scorer(steps: np.ndarray, unseen: int):
    """Adds the classes' part to every text's score; ``unseen`` is the class of words that training never met."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                classes = all_bytes(batch.column("classes")).astype(np.int64)
                classes[classes == UNSEEN] = unseen
                starts = np.concatenate([[0], np.cumsum(np.asarray(batch.column("n_tokens")))[:-1]])
                chain = np.add.reduceat(steps[before(classes, CLASSES - 1), classes], starts)
                kept = ["doc_id", "held_out", "n_tokens", "n_known", "sums"]
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(chain)], names=[*kept, "chain"])

    return score


def summed_pairs(counted: DataFrame, units: int) -> np.ndarray:
    """The square table of ``units`` from the tasks' counts (pair, n)."""
    found = counted.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(units * units)
    pairs[np.asarray(found["pair"])] = np.asarray(found["n"])
    return pairs.reshape(units, units)


def rarer_words(training: DataFrame, frequent: list[str], of: np.ndarray, table: np.ndarray) -> DataFrame:
    """(word, n, class) for every word of ``training`` that is not ``frequent``."""
    # Dealt by word alone, so that both groupings need no further shuffle.
    places = training.mapInArrow(context_lister(frequent, of), "word string, around int").repartition("word")
    places = places.groupBy("word", "around").agg(F.count("*").alias("n"))
    lists = places.groupBy("word").agg(F.collect_list(F.struct("around", "n")).alias("places"))
    return written(lists.mapInArrow(class_chooser(table), "word string, n bigint, class int"), "word-classes")


def score_texts(docs: DataFrame, held_out: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Learn from the rows of ``docs`` that are not ``held_out``, and score every row.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score); scores are log10 probabilities of the whole text, ``base_score``
    under smoothed single-word counts, ``score`` under the class model.
    """
    texts = docs.select(F.col(key).alias("doc_id"), held_out.alias("held_out"), spaced_words(ascii_lower(text)).alias("words"))
    training = texts.where(~F.col("held_out")).select("words")
    counts = written(training.select(F.explode(F.concat("words", F.array(F.lit(END_WORD)))).alias("word"))
                     .groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    total, distinct, n_ends = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"),
        F.coalesce(F.sum(F.when(F.col("word") == END_WORD, F.col("n"))), F.lit(0))).first()
    top = counts.where(F.col("word") != END_WORD).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent = [r["word"] for r in top]

    pairs = summed_pairs(training.mapInArrow(pair_counter(frequent), "pair bigint, n bigint"), UNITS)
    of = exchange_classes(pairs)
    member = np.eye(CLASSES)[of]
    rarer = rarer_words(training, frequent, of, member.T @ pairs @ member)
    listed = top + rarer.orderBy(F.desc("n"), "word").limit(LISTED - FREQUENT).collect()
    classes = np.concatenate([of[:len(top)], np.array([r["class"] for r in listed[len(top):]], dtype=np.int64)])

    doc_id = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}"
    coded = written(texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        text_classifier([r["word"] for r in listed], np.array([r["n"] for r in listed], dtype=np.int64), classes),
        f"row bigint, {doc_id}, held_out boolean, n_tokens bigint, sums double, n_known bigint, classes binary, "
        "rare array<string>"), "text-classes")
    rare = coded.select("row", F.posexplode("rare").alias("at", "rare")).join(rarer, F.col("rare") == F.col("word"), "left")
    rare = rare.groupBy(F.col("row").alias("of_row")).agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_sums"), F.count("n").alias("rare_known"),
        F.sort_array(F.collect_list(F.struct("at", F.coalesce("class", F.lit(UNSEEN)).alias("class")))).alias("rare_classes"))
    filled = written(coded.join(rare, F.col("row") == F.col("of_row"), "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("sums") + F.coalesce("rare_sums", F.lit(0.0))).alias("sums"),
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), "classes",
        F.coalesce("rare_classes.class", F.array().cast("array<int>")).alias("joined")).mapInArrow(
        fill_classes, f"{doc_id}, held_out boolean, n_tokens bigint, sums double, n_known bigint, classes binary"), "all-classes")

    table = summed_pairs(filled.where(~F.col("held_out")).select("classes").mapInArrow(count_steps, "pair bigint, n bigint"), CLASSES)
    # Words per class, for the half count of each and of all unseen words together.
    words_of = np.bincount(of[:len(top)], minlength=CLASSES).astype(float)
    for r in rarer.groupBy("class").count().collect():
        words_of[r["class"]] += r["count"]
    unseen = int(np.argmax(words_of))
    words_of[-1] = min(n_ends, 1)
    size = table.sum(axis=0)
    steps = np.log10(transitions(table)) - np.log10(size + 0.5 * (words_of + 1))[None, :]

    sums = F.col("sums") + F.log10(F.lit(n_ends + 0.5))
    return filled.mapInArrow(chain_scorer(steps, unseen), f"{doc_id}, held_out boolean, n_tokens bigint, n_known bigint, "
                             "sums double, chain double").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + int(n_ends > 0)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (sums - F.col("n_tokens") * F.log10(F.lit(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (sums + F.col("chain")).alias("score"))


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document; a fifth of them, chosen by their ids, is held out from learning."""
    docs = read_corpus(spark, base_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_texts(docs, held_out)
