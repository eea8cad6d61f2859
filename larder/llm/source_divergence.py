"""How the sources of a language differ: chi-square divergences between their word frequencies.

Method: three-dimensional cube partitioning. The divergences of all sources
from each other are a product over two axes of sources and one of terms. The cube
is cut into cells (block of sources, block of sources, block of terms). A task owns a
cell: it gets the two slices of the frequency table that meet there, each slice
being copied to the cells of its row and column, and sums up the cell's part of
every divergence. The parts are then added along the term axis.

Frequencies are whole numbers out of ``SCALE``, smoothed by one occurrence for every
kept term, and all arithmetic is exact.

Input rows. Null texts, languages and sources count as empty ones. A source with
empty texts only is still compared. Repeated documents count each time. Texts of any length
are read whole. An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from larder.llm.common import read_corpus, written

SCALE = 1_000_000_000
# The size of a cell: sources and terms in a block.
SOURCES_PER_BLOCK = 32
TERMS_PER_BLOCK = 16_384
# A task hands on its counts when it has this many different ones.
COUNTS_IN_TASK = 500_000

# For every byte of a text: letters A-Z in lower case, other letters and bytes above 127 as they are, the rest a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

_COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in found.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                pa.array(n.keys(), pa.binary()).cast(pa.string()), pa.array(n.values(), pa.int64()),
                pa.array([docs[term] for term in n], pa.int64())], names=["lang", "source", "term", "n", "docs"])
        found.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            terms = text.translate(_TERM_BYTES).split()
            n, docs = found[lang, source]
            n.update(terms)
            docs.update(set(terms))
        if sum(len(n) for n, _ in found.values()) >= COUNTS_IN_TASK:
            yield from counted()
    yield from counted()


def term_counts(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """(lang, source, term, n, n_lang, first): occurrences of each term in a source and in its language.

    Terms are runs of letters, in lower case as far as A-Z go; those in fewer
    than ``min_docs`` documents of the language are left out. ``first`` is true in one row per term and language.
    """
    counts = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(_count_terms, _COUNTS)
    term = Window.partitionBy("lang", "term")
    return counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")).select(
        "lang", "source", "term", "n", F.sum("n").over(term).alias("n_lang"), F.sum("docs").over(term).alias("_docs"),
        (F.row_number().over(term.orderBy("source")) == 1).alias("first")).where(F.col("_docs") >= min_docs).drop("_docs")


def frequency(n: Column, total: Column) -> Column:
    """``n`` of ``total`` terms, smoothed, as a whole number out of SCALE and at least 1."""
    return F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(SCALE), total.cast("decimal(20,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    """One term's part of the divergence of a source with frequency ``p`` from one with ``q``."""
    return F.call_function("div", (p - q) * (p - q), q)


def _cell_sums(groups: pa.Table, terms: pa.Table) -> pa.Table:
    """The cell's part of the divergence between every two of its sources, one from each block."""
    none = pa.table({c: pa.array([], t) for c, t in (("lang", pa.string()), ("a", pa.int64()), ("b", pa.int64()),
                                                     ("value", pa.int64()), ("seen", pa.int64()))})
    if not len(groups) or not len(terms):
        return none
    number, block, low = (groups[c].to_numpy() for c in ("number", "block", "absent"))
    order = np.argsort(number)
    number, block, low = number[order], block[order], low[order]
    column = terms["term"].combine_chunks().dictionary_encode()
    p = np.repeat(low[:, None], len(column.dictionary), axis=1)
    p[np.searchsorted(number, terms["owner"].to_numpy()), column.indices.to_numpy()] = terms["p"].to_numpy()
    first, second = groups["row"][0].as_py(), groups["column"][0].as_py()
    a, b, value = [], [], []
    for i in range(len(number)):
        others = np.flatnonzero((block == (second if block[i] == first else first)) & (number != number[i]))
        apart = p[i] - p[others]
        a.append(np.full(len(others), number[i]))
        b.append(number[others])
        value.append((apart * apart // p[others]).sum(axis=1))
    a = np.concatenate(a)
    return pa.table({"lang": pa.array([groups["lang"][0].as_py()] * len(a), pa.string()), "a": a, "b": np.concatenate(b),
                     "value": np.concatenate(value), "seen": np.full(len(a), p.shape[1], dtype=np.int64)})


def pair_divergences(groups: DataFrame, terms: DataFrame, term_blocks: int) -> DataFrame:
    """(lang, a, b, value, seen): sums over the terms that occur in either one's block, and the number of those.

    ``groups`` are (lang, number, block, blocks, absent), ``terms`` (lang, number, block, blocks, term, p).
    """
    def to_cells(df: DataFrame) -> DataFrame:
        """Copies of the rows for all cells in the row and the column of their block."""
        other = df.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
        return other.withColumns({"row": F.least("block", "_other").cast("bigint"), "column": F.greatest("block", "_other").cast("bigint")})

    cell = ["lang", "row", "column", "slice"]
    slices = to_cells(terms).withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(term_blocks)).cast("int"))
    owners = to_cells(groups).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(term_blocks - 1))))
    # New names: both sides hold columns of one written table.
    slices = slices.select(*[F.col(c).alias(f"_{c}") for c in cell], F.col("number").alias("owner"), "term", "p")
    parts = owners.groupBy(cell).cogroup(slices.groupBy([f"_{c}" for c in cell])).applyInArrow(
        _cell_sums, "lang string, a bigint, b bigint, value bigint, seen bigint")
    return parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))


def source_divergence(docs: DataFrame, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` has the divergence of the source from each other source of the
    language. Part ``term`` has the terms that are more frequent in the source than
    in the language, by their share in its divergence from the language, up to
    ``top_terms``. Ranks go from the largest value; equal values by item.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = written(term_counts(docs), "term-counts")
    languages = terms.groupBy("lang").agg(F.sum("n").alias("n_lang"), F.count_if("first").alias("terms"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    by_name = Window.partitionBy("lang").orderBy("source")
    number = (F.row_number().over(by_name) - 1).cast("bigint")
    groups = written(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
                     .na.fill(0, ["n", "n_lang", "terms"]).select(
        "lang", "source", number.alias("number"), F.count("*").over(Window.partitionBy("lang")).alias("_sources"),
        "terms", (F.col("n") + F.col("terms")).alias("total"), (F.col("n_lang") + F.col("terms")).alias("total_lang")).select(
        "*", F.floor(F.col("number") / SOURCES_PER_BLOCK).alias("block"),
        F.ceil(F.col("_sources") / SOURCES_PER_BLOCK).alias("blocks"),
        F.when(F.col("terms") > 0, frequency(F.lit(0), F.col("total"))).otherwise(1).alias("absent")), "groups")

    placed = terms.join(groups.drop("n_lang"), ["lang", "source"]).withColumn("p", frequency(F.col("n"), F.col("total")))
    most = groups.agg(F.coalesce(F.max("terms"), F.lit(0))).first()[0]
    cells = pair_divergences(groups, placed, max(1, -(-most // TERMS_PER_BLOCK)))
    one = groups.select("lang", "source", F.col("number").alias("a"), F.col("absent").alias("_p"), "terms")
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"), F.col("absent").alias("_q"))
    # Terms that neither block has are alike: each source has its frequency for absent terms.
    unseen = (F.col("terms") - F.coalesce("seen", F.lit(0))) * divergence(F.col("_p"), F.col("_q"))
    pairs = one.join(other, "lang").where("a <> b").join(cells, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", (F.coalesce("value", F.lit(0)) + unseen).alias("value"))

    q = frequency(F.col("n_lang"), F.col("total_lang"))
    marked = placed.drop("number").select("lang", "source", "term", "p", q.alias("q")).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", ranked).unionByName(marked.select("*", ranked).where(F.col("rank") <= top_terms))


def corpus_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """The divergences between the sources of all documents."""
    return source_divergence(read_corpus(spark, base_dir))
