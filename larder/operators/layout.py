"""Sorted extracts: the service's indexes re-aimed as data layout.

A plain, composite, covering, expression or partial index becomes an extract
written range-partitioned and sorted on its keys, holding only the columns a
lookup needs (``include``) and only the rows it serves (``where``). Parquet
keeps min/max statistics per row group, so a filter on the keys skips every
file and row group that cannot match, and a range-partitioned write spreads a
very frequent key over several files instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T


def write_clustered(df: DataFrame, path: str, keys: list[str], include: list[str | Column] | None = None,
                    where: Column | None = None) -> DataFrame:
    """Write ``df`` (filtered by ``where``, projected to ``keys`` plus ``include``) sorted by ``keys``.

    Returns the written extract, read back from ``path``.
    """
    out = df if where is None else df.where(where)
    if include is not None:
        extra = [c for c in include if not (isinstance(c, str) and c in keys)]
        out = out.select(*keys, *extra)
    # The other columns and then a row number break ties in the range
    # boundaries, so a key held by a large share of the rows (even identical
    # rows) is split over several files; filters on the keys still skip files
    # by their min/max statistics.
    rest = [c for c in out.columns if c not in keys and not isinstance(out.schema[c].dataType, T.MapType)]
    (out.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(*keys, *rest, "_tie")
        .sortWithinPartitions(*keys)
        .drop("_tie")
        .write.mode("errorifexists").parquet(path))
    return df.sparkSession.read.schema(out.schema).parquet(path)
