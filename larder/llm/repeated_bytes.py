"""Remove every byte inside a 100-byte string that also starts earlier in the corpus.

1. A text equal to an earlier one goes as a whole, if it has 100 bytes.
2. Marks: of the 85 16-byte strings in any 100 bytes, the one with the smallest
   hash is a mark. Equal 100-byte strings have equal marks at the same distance,
   so only the surroundings of marks that occur twice or more are looked at.
3. These surroundings form a collection of short texts, lined up at their marks.
   A suffix order of the collection is built column by column, from the last to
   the first: each round puts one symbol in front of every text's suffix, orders
   the suffixes by it, and updates the common prefixes of neighbours. Suffixes
   with 100 bytes in common are next to each other, and all but the earliest of
   them are removed.

Each task reads its part of the collection once, and holds ``ROWS`` texts at a
time or those of one mark. Equal surroundings inside one batch of documents are
settled before the shuffle, so a passage that a third of all documents share
does not fill one task.

"Earlier" means a smaller id, or the same document and an earlier start. A null
text is empty. Rows with equal ids and texts are one document and get equal
results; among different texts with equal ids a hash decides. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.llm.common import read_corpus, small, written

LENGTH = 100
GRAM = 16
SIDE = LENGTH - GRAM
WIDTH = 2 * SIDE + GRAM
ROWS = 200_000
MAX_BROADCAST = 300_000


def sliding(f: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``f`` (minimum or maximum) over every ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        values = f(values[:-done], values[done:])
        done *= 2
    return f(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def marks(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes) of the marks of a text of at least ``LENGTH`` bytes."""
    grams = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    done = 1
    while done < GRAM:
        grams = grams[:-done] * np.uint64(0xD6E8FEB86659FD93) + (grams[done:] ^ (grams[done:] >> np.uint64(32)))
        done *= 2
    grams ^= grams >> np.uint64(29)
    lowest = sliding(np.minimum, grams, SIDE + 1)
    edge = np.zeros(SIDE, dtype=np.uint64)
    places = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, lowest, edge]), SIDE + 1) == grams)
    return places, grams[places]


def texts_of(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of every text in an Arrow column."""
    for text in column:
        yield np.frombuffer(text.as_buffer(), dtype=np.uint8)


def find_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per mark of every text."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            found = [marks(text) for text in texts_of(part.column("bytes"))]
            times = pa.array(np.repeat(np.arange(len(found)), [len(p) for p, _ in found]))
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(times), part.column("digest").take(times),
                 pa.array(np.concatenate([p for p, _ in found]), pa.int32()),
                 pa.array(np.concatenate([h for _, h in found]).view(np.int64))], names=["id", "digest", "place", "mark"])


def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around the repeated marks.

    Among equal ones in a batch only the earliest keeps its bytes; the others are
    known to be repeated as a whole, and are spread over the partitions.
    """
    for batch in batches:
        rows, first = [], {}
        ids, digests = np.asarray(batch.column("id")), np.asarray(batch.column("digest"))
        order = np.lexsort((digests, ids))
        texts, sites = batch.column("bytes"), batch.column("sites")
        for i in order.tolist():
            text = texts[i].as_py()
            for site in sorted(sites[i].as_py(), key=lambda s: s["place"]):
                place, mark = site["place"], site["mark"]
                start = max(0, place - SIDE)
                piece = text[start:place + GRAM + SIDE]
                if len(piece) < LENGTH:
                    continue
                known = first.setdefault((place - start, piece), (ids[i], digests[i], place)) != (ids[i], digests[i], place)
                rows.append((int(ids[i]), int(digests[i]), place, int(digests[i]) ^ place if known else mark,
                             place - start, len(piece), None if known else piece))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, (
                pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
            names=["id", "digest", "place", "mark", "before", "size", "piece"])


def common_before(common: np.ndarray, symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Common prefixes after one more symbol in front.

    ``common[i]`` is the common prefix of suffixes ``i - 1`` and ``i`` in the old
    order, ``symbols`` are the new symbols in that order, and ``order`` sorts
    them. Neighbours with equal symbols share one byte more than the least
    common prefix between their old places.
    """
    after = np.zeros_like(common)
    ends = np.append(np.flatnonzero(np.diff(symbols[order])) + 1, len(order))
    start = 0
    for end in ends.tolist():
        if end - start > 1:
            places = order[start:end]
            after[start + 1:end] = np.minimum.reduceat(common[:places[-1] + 1], places[:-1] + 1) + 1
        start = end
    return after


def repeated_ranges(table: np.ndarray, low: np.ndarray, high: np.ndarray, age: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, last) column where a repeated string starts, for every row of ``table``; first > last if none.

    ``low`` and ``high`` bound each row's own columns, and ``age`` orders the rows.
    """
    n = len(table)
    first, last = np.full(n, WIDTH), np.full(n, -1)
    rows, common = np.arange(n), np.zeros(n, dtype=np.int32)
    for column in range(WIDTH - 1, -1, -1):
        symbols = table[rows, column]
        order = np.argsort(symbols, kind="stable")
        common = common_before(common, symbols, order)
        rows = rows[order]
        if column <= SIDE:
            inside = (low[rows] <= column) & (column + LENGTH <= high[rows])
            starts = np.flatnonzero(common < LENGTH)
            ages = np.where(inside, age[rows], n)
            oldest = np.repeat(np.minimum.reduceat(ages, starts), np.diff(np.append(starts, n)))
            hit = rows[inside & (ages > oldest)]
            first[hit] = column
            last[hit] = np.maximum(last[hit], column)
    return first, last


def compare_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, digest, start, end): the repeated bytes around every mark. Rows come sorted by mark."""
    def ranges(rows: pa.Table) -> pa.RecordBatch:
        ids, digests, places, before, sizes = (
            rows.column(c).to_numpy() for c in ("id", "digest", "place", "before", "size"))
        low = SIDE - before
        high = low + sizes
        known = rows.column("piece").is_null().to_numpy()
        first, last = low.copy(), high - LENGTH
        some = np.flatnonzero(~known)
        if len(some):
            table = np.zeros((len(some), WIDTH), dtype=np.uint8)
            for i, (row, piece) in enumerate(zip(some, rows.column("piece").drop_null().to_pylist())):
                table[i, low[row]:high[row]] = np.frombuffer(piece, dtype=np.uint8)
            age = np.empty(len(some), dtype=np.int64)
            age[np.lexsort((places[some], digests[some], ids[some]))] = np.arange(len(some))
            first[some], last[some] = repeated_ranges(table, low[some], high[some], age)
        hit = first <= last
        shift = places - SIDE
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[hit]), pa.array(digests[hit]), pa.array((first + shift)[hit], pa.int64()),
             pa.array((last + shift + LENGTH)[hit], pa.int64())], names=["id", "digest", "start", "end"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS:
            rows = pa.Table.from_batches(held)
            keys = rows.column("mark").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield ranges(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
    if held:
        yield ranges(pa.Table.from_batches(held))


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ranges of every text, and hash what lies outside them."""
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("bytes"), batch.column("spans").to_pylist()):
            text = text.as_py()
            kept, end, joined = sha256(), 0, []
            for span in sorted(spans or [], key=lambda s: s["start"]):
                if joined and span["start"] <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], span["end"])
                else:
                    joined.append([span["start"], span["end"]])
            for start, stop in joined:
                kept.update(text[end:start])
                end = stop
            kept.update(text[end:])
            out.append((len(text), sum(b - a for a, b in joined), len(joined), kept.hexdigest(),
                        [{"start": a, "end": b} for a, b in joined]))
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, (
                pa.int64(), pa.int64(), pa.int64(), pa.string(), spans_type))]],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed) for every row of ``docs`` (doc_id, text).

    ``removed`` lists the removed byte ranges, each with its start and the byte after its end.
    """
    body = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2**63)).alias("id"),
                        F.xxhash64(body).alias("digest"), body.cast("binary").alias("bytes"))
    alike = written(texts.select("id", "digest", F.xxhash64(F.lit("check"), "bytes").alias("check"),
                                 F.length("bytes").cast("bigint").alias("n_bytes")), "text-hashes")
    first = alike.groupBy("digest", "check").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = written(alike.join(first, ["digest", "check"]).where("id > first").select(
        F.col("id").alias("copy_id"), F.col("digest").alias("copy_digest"), "n_bytes").distinct(), "text-copies")
    is_copy = (F.col("id") == F.col("copy_id")) & (F.col("digest") == F.col("copy_digest"))
    unlike = texts.join(small(copies, MAX_BROADCAST), is_copy, "left_anti").where(F.length("bytes") >= LENGTH)

    found = written(unlike.select("id", "digest", "bytes").mapInArrow(
        find_marks, "id bigint, digest bigint, place int, mark bigint"), "text-marks")
    again = found.groupBy(F.col("mark").alias("again")).count().where("count > 1").select("again")
    sites = written(found.join(again, F.col("mark") == F.col("again")).groupBy(
        F.col("id").alias("in_id"), F.col("digest").alias("in_digest")).agg(
        F.collect_set(F.struct("place", "mark")).alias("sites")), "repeated-marks")
    # Both joins below need the texts by id and digest, with the same columns, so Spark shuffles them once.
    pieces = texts.join(sites, (F.col("id") == F.col("in_id")) & (F.col("digest") == F.col("in_digest")))
    pieces = pieces.select("doc_id", "id", "digest", "bytes", "sites").mapInArrow(
        surroundings, "id bigint, digest bigint, place int, mark bigint, before int, size int, piece binary")
    spans = pieces.repartition("mark").sortWithinPartitions("mark").mapInArrow(
        compare_pieces, "id bigint, digest bigint, start bigint, end bigint")
    whole = copies.where(F.col("n_bytes") >= LENGTH).select(
        F.col("copy_id").alias("id"), F.col("copy_digest").alias("digest"), F.lit(0).cast("bigint").alias("start"),
        F.col("n_bytes").alias("end"))
    spans = spans.unionByName(whole).groupBy(F.col("id").alias("of_id"), F.col("digest").alias("of_digest")).agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))
    judged = texts.join(spans, (F.col("id") == F.col("of_id")) & (F.col("digest") == F.col("of_digest")), "left")
    return judged.select("doc_id", "bytes", "spans").mapInArrow(
        cut_texts, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_removed bigint, "
                   "n_spans bigint, kept_sha256 string, removed array<struct<start:bigint,end:bigint>>")


def without_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut repeated passages out of every document, byte by byte, and report what is left."""
    return remove_repeats(read_corpus(spark, base_dir).select("doc_id", "text"))
