"""Near-duplicate documents: classes of texts whose five-word shingles are at least 0.8 similar.

1. Copies (texts with equal shingle sets) become one text with a number of copies.
2. A chosen-path join proposes similar texts. Each text's set is embedded in
   ``COORDINATES`` min-hash tokens. In every run, texts are split again and
   again by tokens sampled with a shared hash, so that texts at the threshold
   are expected to keep one common path per run. The first node on a path that
   holds at most ``SMALL`` texts is compared by brute force on short sketches;
   so is the last level, in square blocks if it is large. ``RUNS`` runs bring
   the share of missed pairs at the threshold under 1%.
3. Texts that the sketches connect are brought together once with their whole
   sets, and the exact similarity of every pair decides about links and classes.

No pairs are written: a comparison returns, for each text, the number of its
links and one link that keeps its class connected. Large groups are cut into
blocks of ``BLOCK`` texts, and each task compares one block with another.

A text of one to four words has itself as its only shingle. A null or empty text
is a class of its own without links. Rows with equal ids are separate documents,
and may share a class. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from larder.llm.common import folded_words, read_corpus, small, written
from larder.llm.components import connected_components

SHINGLE = 5
SIMILARITY = 0.8
COORDINATES = 64
RUNS = 10
DEPTH = 4
SMALL = 64
BLOCK = 256
# The list of texts to compare with their whole sets is broadcast up to this number of rows.
MAX_BROADCAST = 300_000
# Of the sketches' 64 bytes so many must agree; texts at the threshold fall short once in 2,000 times.
SKETCH_AGREES = 40


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def min_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of min-hashes for every set; the sets lie one after another in ``values``."""
    seeds = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
    return np.stack([np.minimum.reduceat((values ^ seeds[2 * k]) * seeds[2 * k + 1], starts)
                     for k in range(COORDINATES)], axis=1)


def chosen_paths(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, level, parent, node) of all nodes that the texts reach, ordered by text."""
    chance = np.uint64(int(2 ** 64 / (SIMILARITY * COORDINATES)))
    found = []
    for run in range(RUNS):
        texts = np.arange(len(tokens))
        parents = mix(np.full(len(tokens), run + 1, dtype=np.uint64))
        for level in range(1, DEPTH + 1):
            drawn = mix(mix(tokens[texts] ^ parents[:, None]))
            rows, columns = np.nonzero(drawn < chance)
            nodes = mix(drawn[rows, columns] + parents[rows])
            found.append((texts[rows], np.full(len(rows), level, dtype=np.int32), parents[rows], nodes))
            texts, parents = texts[rows], nodes
    text, level, parent, node = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(text, kind="stable")
    return text[order], level[order], parent[order], node[order]


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text's shingle set by its sketch and its paths; texts without a shingle are left out."""
    for batch in batches:
        batch = batch.filter(pc.greater(pc.list_value_length(batch.column("shingles")), 0))
        if not batch.num_rows:
            continue
        sets = batch.column("shingles")
        offsets = np.asarray(sets.offsets)
        values = np.asarray(sets.values)[offsets[0]:offsets[-1]].view(np.uint64)
        hashes = min_hashes(values, offsets[:-1] - offsets[0])
        text, level, parent, node = chosen_paths(mix(hashes + np.arange(COORDINATES, dtype=np.uint64)))
        ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        steps = pa.StructArray.from_arrays(
            [pa.array(level), pa.array(parent.view(np.int64)), pa.array(node.view(np.int64))],
            names=["level", "parent", "node"])
        sketches = np.ascontiguousarray((hashes >> np.uint64(40)).astype(np.uint8))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), batch.column("key"), batch.column("check"),
             pa.array([s.tobytes() for s in sketches], pa.binary()), pa.ListArray.from_arrays(ends, steps)],
            names=["row", "doc_id", "key", "check", "sketch", "steps"])


def spanning_links(rows: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(a, b) with one link from each linked row to the smallest row of its part of the graph."""
    label = np.arange(len(rows))
    while True:
        low = np.where(linked, label[None, :], len(rows)).min(axis=1, initial=len(rows))
        after = np.minimum(label, low)
        after = after[after]
        if (after == label).all():
            moved = label != np.arange(len(rows))
            return rows[moved], rows[label[moved]]
        label = after


def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between the texts of each group whose sketches agree."""
    for batch in batches:
        links = []
        for group in batch.column("texts"):
            group = group.values
            rows = np.asarray(group.field("row"))
            sketches = np.frombuffer(b"".join(group.field("sketch").to_pylist()), dtype=np.uint8)
            sketches = sketches.reshape(len(rows), COORDINATES)
            linked = np.stack([(sketches == s).sum(axis=1) >= SKETCH_AGREES for s in sketches])
            links.append(spanning_links(rows, linked))
        if links:
            a, b = (np.concatenate(x) for x in zip(*links))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def shared_sizes(values: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """How many values each two of ``n`` sets share, adding up a limited number of values at a time."""
    _, column, counts = np.unique(values, return_inverse=True, return_counts=True)
    common = counts[column] > 1
    _, column = np.unique(column[common], return_inverse=True)
    owners = owners[common]
    order = np.argsort(column, kind="stable")
    column, owners = column[order], owners[order]
    shared = np.zeros((n, n), dtype=np.float64)
    width = 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        held = np.zeros((n, min(width, int(column[-1]) + 1 - start)), dtype=np.float32)
        held[owners[a:b], column[a:b] - start] = 1
        shared += held @ held.T
    return shared


def compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, links): for each text of a group the copies that it links to, and a link that spans its class."""
    for batch in batches:
        for first, second, group in zip(batch.column("i").to_pylist(), batch.column("j").to_pylist(), batch.column("texts")):
            group = group.values
            rows, part = np.asarray(group.field("row")), np.asarray(group.field("part"))
            copies, sets = np.asarray(group.field("copies")), group.field("shingles")
            sizes = np.diff(np.asarray(sets.offsets))
            values = np.asarray(sets.values)[sets.offsets[0].as_py():sets.offsets[-1].as_py()]
            shared = shared_sizes(values, np.repeat(np.arange(len(rows)), sizes), len(rows))
            linked = shared >= SIMILARITY * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
            np.fill_diagonal(linked, False)
            if first != second:
                linked &= part[:, None] != part[None, :]
            links = (linked * copies[None, :]).sum(axis=1)
            a, b = spanning_links(rows, linked)
            spans = dict(zip(a.tolist(), b.tolist()))
            some = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[some]), pa.array([spans.get(r, r) for r in rows[some].tolist()], pa.int64()),
                 pa.array(links[some].astype(np.int64))], names=["a", "b", "links"])


def in_blocks(texts: DataFrame, group: str, size: str, *columns: str) -> DataFrame:
    """(i, j, texts): the rows of every group, cut into blocks of about ``BLOCK``, each two blocks together once."""
    blocks = F.ceil(F.col(size) / F.lit(BLOCK)).cast("int")
    part = F.pmod(F.xxhash64("row"), blocks).cast("int")
    dealt = texts.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.groupBy(F.col(group).alias("g"), F.least("part", "other").alias("i"),
                         F.greatest("part", "other").alias("j")).agg(
        F.collect_list(F.struct("row", "part", *columns)).alias("texts")).where(F.size("texts") > 1).select("i", "j", "texts")


def shingle_set(text: str) -> Column:
    """The distinct shingles of ``text``; a short text is its own shingle, and an empty one has none."""
    def shingles(words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE), lambda i: F.xxhash64(
            *[F.get(words, i + k) for k in range(SHINGLE)]))
        return (F.when(F.size(words) >= SHINGLE, F.array_distinct(runs))
                .when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>")))

    return F.get(F.transform(F.array(folded_words(text)), shingles), F.lit(0))


def with_set(docs: DataFrame) -> DataFrame:
    """Add the sorted shingle set of ``text`` and two hashes of it, which are equal for copies only."""
    sets = docs.withColumn("shingles", F.sort_array(shingle_set("text")))
    return sets.withColumns({"key": F.xxhash64("shingles"), "check": F.xxhash64(F.lit("check"), "shingles")})


def similar_texts(signed: DataFrame) -> DataFrame:
    """(node, component): texts that the chosen-path join connects, from (row, sketch, steps)."""
    steps = signed.select("row", F.explode("steps").alias("s")).select("row", "s.*")
    sizes = written(steps.groupBy("node").agg(F.count("*").alias("n"), F.first("level").alias("level"),
                                              F.first("parent").alias("parent")).where("n > 1"), "path-nodes")
    large = sizes.where(F.col("n") > SMALL).select(F.col("node").alias("split"))
    ends = sizes.where((F.col("n") <= SMALL) | (F.col("level") == DEPTH))
    deeper = ends.where("level > 1").join(large, F.col("parent") == F.col("split"), "left_semi")
    ends = ends.where("level = 1").union(deeper).select(F.col("node").alias("end"), "n")
    held = steps.select("row", "node").join(ends, F.col("node") == F.col("end")).select("row", "end", "n")
    texts = held.join(signed.select(F.col("row").alias("of"), "sketch"), F.col("row") == F.col("of"))
    groups = in_blocks(texts, "end", "n", "sketch")
    return connected_components(groups.select("texts").mapInArrow(compare_sketches, "a bigint, b bigint").distinct())


def document_links(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(doc_id, class_id, n_links, class_size, is_first) for every row of ``docs`` that has a word.

    A class is named by its smallest id. ``n_links`` counts the other documents
    that are similar enough, copies included.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    sets = with_set(docs).withColumn("row", F.monotonically_increasing_id())
    signed = written(sets.select("row", "doc_id", "key", "check", "shingles").mapInArrow(
        sign, f"row bigint, doc_id {docs.schema['doc_id'].dataType.simpleString()}, key bigint, check bigint, "
              "sketch binary, steps array<struct<level:int,parent:bigint,node:bigint>>"), "signed-texts")

    copies = written(signed.groupBy("key", "check").agg(F.min("row").alias("text_row"), F.count("*").alias("copies")), "texts")
    texts = signed.join(copies.select("text_row", "copies"), F.col("row") == F.col("text_row")).drop("text_row")
    near = similar_texts(texts)
    sized = near.join(near.groupBy(F.col("component").alias("of")).agg(F.count("*").alias("n")), F.col("component") == F.col("of"))
    wanted = written(texts.join(sized.select("node", "component", "n"), F.col("row") == F.col("node")).select(
        "row", F.col("doc_id").alias("of_doc"), F.col("key").alias("of_key"), F.col("check").alias("of_check"),
        "component", "n", "copies"), "similar-texts")
    # The sets are compared by a join and not by a filter, which Spark would move below them and so build them again.
    wanted = small(wanted, MAX_BROADCAST)
    whole = with_set(docs.join(wanted.select("of_doc"), F.col("doc_id").eqNullSafe(F.col("of_doc")), "left_semi")).join(
        wanted, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("key") == F.col("of_key"))
        & (F.col("check") == F.col("of_check")))
    groups = in_blocks(whole, "component", "n", "copies", "shingles")
    links = written(groups.mapInArrow(compare_sets, "a bigint, b bigint, links bigint"), "links")

    classes = connected_components(links.where("a <> b"))
    counted = links.groupBy(F.col("a").alias("linked")).agg(F.sum("links").alias("links"))
    texts = copies.join(counted, F.col("text_row") == F.col("linked"), "left").join(
        classes, F.col("text_row") == F.col("node"), "left").select(
        F.col("key").alias("of_key"), F.col("check").alias("of_check"),
        F.coalesce("component", "text_row").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    members = written(signed.select("row", "doc_id", "key", "check").join(
        texts, (F.col("key") == F.col("of_key")) & (F.col("check") == F.col("of_check"))).select(
        "row", "doc_id", "class", "n_links"), "class-members")
    named = members.groupBy(F.col("class").alias("named")).agg(
        F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("class_size"))
    return members.join(named, F.col("class") == F.col("named")).select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "n_links", "class_size",
        (F.col("row") == F.col("first.row")).alias("is_first"))


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Give every document the class of near-duplicates that it belongs to."""
    docs = read_corpus(spark, base_dir).select("doc_id", "text")
    alone = docs.where(F.size(folded_words("text")) == 0).select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"),
        F.lit(1).cast("bigint").alias("class_size"), F.lit(True).alias("is_first"))
    return document_links(docs).unionByName(alone)


def keep_first(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The first document of every class, with its columns unchanged, and all documents without words.

    Rows with equal ids go or stay together.
    """
    members = document_links(docs, text, key)
    later = members.groupBy(F.col("doc_id").alias("later")).agg(F.max("is_first").alias("first")).where("not first")
    later = written(later.select("later"), "later-copies")
    return docs.join(later, docs[key].eqNullSafe(later["later"]), "left_anti")
