"""Interleave the sources of a corpus at their target weights, by fair scheduling of blocks.

Each source's documents, in a random but repeatable order, are cut into blocks
of about equal length. Block ``k`` of a source with share ``w`` of the mix is
released at slot ``floor(k / w)`` and due at slot ``ceil((k + 1) / w)``. Each
slot takes the released block that is due first. Every block then meets its
due time, so at any slot a source has had its share of the slots to within one
block.

Documents stay whole. A block holds those that start in it, and the last of them
may reach beyond its end. Counted in text instead of slots, a source is therefore
within one block plus these overhangs of its share, at most the longest document
of each source. Choose a ``block_size`` above the usual length of a document.

Weights are whole numbers, so the schedule repeats after as many slots as their
sum. One period is worked out from the weights alone; every block of the corpus
finds its slot from it by arithmetic, however large the corpus is.

All documents are kept. A source that runs out leaves its slots empty, and the
others go on at their own pace; ``on_target`` marks the slots up to the point
where the first source runs out. A null source is a source of its own. A null or
empty text has length 0 and joins the block that is open. Repeated rows each
get a place. An empty table gives an empty result.
"""

from __future__ import annotations

from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from larder.llm.common import free_name, read_corpus, written

BLOCK_CHARS = 20_000
BUCKETS = 4096
PERIOD = 1000


def fair_period(weights: list[int]) -> list[tuple[int, int, int]]:
    """(source, block, slot) for one period: each source gets as many slots as its weight.

    Earliest due block first, among the released ones.
    """
    period = sum(weights)
    releases: dict[int, list[int]] = {}
    for source, weight in enumerate(weights):
        if weight > 0:
            releases.setdefault(0, []).append(source)
    done, ready, plan = [0] * len(weights), [], []
    for slot in range(period):
        for source in releases.pop(slot, ()):
            due = -(-(done[source] + 1) * period // weights[source])
            heappush(ready, (due, source))
        _, source = heappop(ready)
        plan.append((source, done[source], slot))
        done[source] += 1
        if done[source] < weights[source]:
            release = max(slot + 1, done[source] * period // weights[source])
            releases.setdefault(release, []).append(source)
    return plan


def tempered_weights(sizes: dict[str | None, int], power: float = 0.7, period: int = PERIOD) -> dict[str | None, int]:
    """Whole-number target weights proportional to each source's size to the ``power``, at least 1 each.

    A power below 1 raises small sources above their natural share.
    """
    total = sum(max(n, 1) ** power for n in sizes.values())
    return {s: max(1, round(period * max(n, 1) ** power / total)) for s, n in sizes.items()}


def source_key(source: Column) -> Column:
    """``source`` as a text that is never null, so that plain equality can join it."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def mix_sources(docs: DataFrame, size: Column, weights: dict[str | None, int] | None = None,
                source: str = "source", key: str = "doc_id", block_size: int = BLOCK_CHARS) -> DataFrame:
    """Add (mix_block, mix_slot, mix_offset, on_target) to every row of ``docs``.

    Sorting by (mix_slot, mix_offset) gives the mix. ``size`` is a row's length
    and ``mix_offset`` the length of the source's rows before it. Without
    ``weights``, :func:`tempered_weights` of the sources' lengths are the target;
    a source missing from ``weights`` gets weight 1. Weights must be 1 or more.

    A source's running length is summed in two steps, inside ``BUCKETS`` random
    parts of the source and over the parts' totals, so no task holds a whole
    source. Only one row per source comes to the driver.
    """
    names = [free_name(docs, n) for n in ("mix_block", "mix_slot", "mix_offset", "on_target")]
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col(source).alias("source"), source_key(F.col(source)).alias("source_key"),
        F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.col(key).cast("string"), F.lit("mix")).alias("random")
    ).withColumn("part", F.pmod("random", F.lit(BUCKETS)).cast("int"))

    parts = written(rows.groupBy("source", "source_key", "part").agg(F.sum("size").alias("size")), "mix-parts")
    sizes = {r["source"]: r["size"] for r in parts.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    target = tempered_weights(sizes) if weights is None else weights
    sources = sorted(sizes, key=lambda x: (x is not None, x))
    given = [target.get(s, 1) for s in sources]
    slots: list[list[int]] = [[] for _ in sources]
    for s, _, slot in fair_period(given):
        slots[s].append(slot)
    # The first slot of each source for which it has no block left.
    blocks = [max(1, -(-sizes[s] // block_size)) for s in sources]
    ends = [n // w * sum(given) + at[n % w] for n, w, at in zip(blocks, given, slots)]
    schedule = docs.sparkSession.createDataFrame(
        list(zip(sources, given, slots)), "source string, weight int, slots array<int>").withColumn("source_key", source_key(F.col("source")))

    so_far = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source_key", "part", F.coalesce(F.sum("size").over(so_far), F.lit(0)).alias("start")).join(
        F.broadcast(schedule.drop("source")), "source_key")
    # The join has the window's keys, so the texts are moved once for both.
    inside = (Window.partitionBy("source_key", "part").orderBy("random", F.col("row")[key], "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(starts, ["source_key", "part"])
    offset = F.col("start") + F.col("before")
    block = F.floor(offset / F.lit(block_size))
    slot = (F.floor(F.col("block") / F.col("weight")) * sum(given)
            + F.get("slots", F.pmod("block", "weight").cast("int")))
    placed = placed.withColumn("offset", offset).withColumn("block", block).withColumn("slot", slot)
    return placed.select("row.*", *[c.alias(n) for n, c in zip(names, (
        F.col("block"), F.col("slot"), F.col("offset"), F.col("slot") < min(ends, default=0)))])


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place every document in a training mix whose sources keep their target shares throughout."""
    docs = read_corpus(spark, base_dir)
    sized = docs.select("doc_id", "source", F.length("text").cast("bigint").alias("n_chars"))
    return mix_sources(sized, F.col("n_chars"))
