"""Exact medians and percentiles of large groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

# Values are first counted in ranges of 2**26: for microseconds, a little over a minute.
RANGE_BITS = 26


def values_at_ranks(df: DataFrame, keys: list[str], value: str,
                    ranks: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """For every group of ``keys``, the values that stand at given ranks when its values are sorted.

    ``ranks`` maps an output column to a function from the group's size to a
    rank, counted from 1. ``value`` must be a bigint column; neither it nor the
    keys may be null.

    No group is sorted or held as a whole. Values are counted per range, which
    is a partial aggregate; the running count over a group's ranges tells in which
    range a rank lies, and only the values of that range are put in order.
    """
    ranged = df.select(*keys, F.col(value).alias("_value"), F.shiftright(value, RANGE_BITS).alias("_range"))
    group = Window.partitionBy(*keys)
    counted = ranged.groupBy(*keys, "_range").agg(F.count("*").alias("_n")).select(
        "*", F.sum("_n").over(group.orderBy("_range")).alias("_upto"), F.sum("_n").over(group).alias("_size"))
    wanted = counted.select(*keys, "_range", "_n", "_upto", F.inline(F.array(*[
        F.struct(F.lit(name).alias("_name"), rank(F.col("_size")).cast("bigint").alias("_rank"))
        for name, rank in ranks.items()])))
    wanted = wanted.where(F.col("_rank").between(F.col("_upto") - F.col("_n") + 1, F.col("_upto"))).select(
        *keys, "_range", "_name", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank"))
    near = ranged.join(wanted, [*keys, "_range"]).groupBy(*keys, "_name", "_rank", "_value").agg(
        F.count("*").alias("_n"))
    reached = near.withColumn("_upto", F.sum("_n").over(Window.partitionBy(*keys, "_name").orderBy("_value")))
    reached = reached.where(F.col("_upto") >= F.col("_rank"))
    return reached.groupBy(*keys).agg(*[
        F.min(F.when(F.col("_name") == name, F.col("_value"))).alias(name) for name in ranks])
