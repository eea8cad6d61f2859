"""Set-based changes: snapshots, inserts, defaults, surrogate ids, updates and deletes.

Parquet tables cannot be changed in place, so every change is a pure function
from the old table to the new one; the ``_returning`` forms also return the
affected rows. A caller that wants the change to last writes the new table to
a new location (overwriting a path that the same plan reads would destroy it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from larder.schema import TableSpec
from larder.session import checkpoint_root

_MARK = "_matched"


def snapshot_table(df: DataFrame, name: str | None = None, cols: list[str] | None = None) -> DataFrame:
    """``SELECT cols INTO TEMPORARY name``: a materialized copy, cut from its source.

    The copy is written eagerly to the session's checkpoint folder, so changing
    or replacing the source afterwards does not change it. With ``name`` the
    copy is also registered as a temporary view.
    """
    checkpoint_root(df.sparkSession)
    snap = (df.select(*cols) if cols else df).checkpoint(eager=True)
    if name:
        snap.createOrReplaceTempView(name)
    return snap


def conform(rows: DataFrame, target: DataFrame) -> DataFrame:
    """``rows`` with ``target``'s columns, order and types; missing columns are null."""
    types = {f.name: f.dataType for f in target.schema.fields}
    have = set(rows.columns)
    return rows.select(*[(F.col(c) if c in have else F.lit(None)).cast(types[c]).alias(c)
                         for c in target.columns])


def insert_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Multi-row ``INSERT INTO t(cols) VALUES``: columns in any order, no uniqueness enforced."""
    return target.unionByName(conform(rows, target))


def insert_returning(target: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``INSERT ... RETURNING *``: the new table and only the inserted rows."""
    new = conform(rows, target)
    return target.unionByName(new), new


def fill_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Give every column of ``spec`` that ``df`` omits its declared default, else null.

    Columns present in ``df`` keep their values; an explicit null stays null.
    """
    have = set(df.columns)
    out = []
    for name, dtype in spec.columns:
        if name in have:
            out.append(F.col(name).cast(dtype).alias(name))
        elif name in spec.defaults:
            out.append(F.lit(spec.defaults[name]).cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)


def partition_offsets(df: DataFrame) -> DataFrame:
    """(pid, offset): rows in all earlier partitions, for a frame whose partitions are fixed.

    Only one row per partition reaches the driver.
    """
    spark = df.sparkSession
    counts = (df.select(F.spark_partition_id().alias("pid"))
              .groupBy("pid").count().collect())
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["pid"]):
        offsets.append((row["pid"], running))
        running += row["count"]
    return spark.createDataFrame(offsets, "pid int, offset bigint")


def number_in_partition_order(df: DataFrame, start: int, name: str = "id") -> DataFrame:
    """Number rows ``start, start + 1, ...`` in partition order, then row order within a partition.

    ``df`` must give the same partitions on every evaluation (a checkpointed or
    freshly scanned frame). Numbers are consecutive, without gaps.
    """
    offsets = F.broadcast(partition_offsets(df))
    tagged = df.withColumn("_pid", F.spark_partition_id()) \
               .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    joined = tagged.join(offsets, tagged["_pid"] == offsets["pid"], "inner")
    return joined.withColumn(name, F.lit(start) + F.col("offset") + F.col("_pos")) \
                 .drop("_pid", "_pos", "pid", "offset")


def assign_ids(rows: DataFrame, start_after: int, order_by: list[str | Column], name: str = "id") -> DataFrame:
    """``BIGSERIAL`` for a batch: ids ``start_after + 1, ...`` following ``order_by``.

    The batch is range-partitioned and sorted on the order columns (nulls
    first), materialized once to the checkpoint folder so its partitions are
    fixed, and numbered with per-partition offsets: no step gathers the batch
    into one partition, and equal rows are interchangeable, so the result does
    not depend on how the batch arrives.
    """
    checkpoint_root(rows.sparkSession)
    keys = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    # Ties on the order columns are broken by the other columns and then by a
    # row number, so range partitioning can split a group of rows with equal
    # keys (or identical rows) over many partitions. Tied rows may take their
    # ids in any order; the checkpoint fixes the order once.
    named = {c for c in order_by if isinstance(c, str)}
    rest = [F.col(f.name).asc_nulls_first() for f in rows.schema.fields
            if f.name not in named and not isinstance(f.dataType, T.MapType)]
    ordered = (rows.withColumn("_tie", F.monotonically_increasing_id())
               .orderBy(*keys, *rest, "_tie").drop("_tie")
               .checkpoint(eager=True))
    numbered = number_in_partition_order(ordered, start_after + 1, name)
    return numbered.select(name, *rows.columns)


def max_id(df: DataFrame, col: str = "id") -> int:
    """The largest value of ``col``, 0 for an empty table (one aggregate row to the driver)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def add_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """``ALTER TABLE ... ADD COLUMN``: every existing row gets null."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def update_set(df: DataFrame, assignments: dict[str, Column], where: Column | None = None) -> DataFrame:
    """``UPDATE t SET c = expr [WHERE cond]`` as one projection."""
    if where is None:
        return df.withColumns(assignments)
    return df.withColumns({c: F.when(where, e).otherwise(F.col(c)) for c, e in assignments.items()})


def update_from(target: DataFrame, source: DataFrame, target_key: str, source_key: str,
                assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE target SET ... FROM source WHERE target_key = source_key``.

    ``source`` must hold at most one row per key: a target row that meets a
    repeated key stops the job, since which values it should take is open.
    Matched rows take the assigned values, computed from ``source`` columns;
    unmatched rows keep theirs (a new column stays null). A marker column tells
    a match from a matched null value. The row count never changes.
    """
    repeated = F.raise_error(F.concat(F.lit(f"several source rows have the {source_key} "), F.col("_skey").cast("string")))
    src = (source.where(F.col(source_key).isNotNull())
           .select(F.col(source_key).alias("_skey"), F.struct(
               *[e.alias(f"_set_{c}") for c, e in assignments.items()], F.lit(True).alias(_MARK)).alias("_row"))
           .groupBy("_skey").agg(F.first("_row").alias("_row"), F.count("*").alias("_rows"))
           .select("_skey", "_row.*", "_rows"))
    joined = target.join(src, target[target_key] == src["_skey"], "left")
    out = {}
    for c in assignments:
        old = F.col(c) if c in target.columns else F.lit(None)
        out[c] = F.when(F.col("_rows") > 1, repeated).when(F.col(_MARK), F.col(f"_set_{c}")).otherwise(old)
    cols = [*target.columns, *[c for c in assignments if c not in target.columns]]
    return joined.withColumns(out).select(*cols)


def delete_using(target: DataFrame, source: DataFrame, target_key: str, source_key: str) -> DataFrame:
    """``DELETE FROM target USING source WHERE target_key = source_key``: the kept rows."""
    keys = source.select(F.col(source_key).alias("_dkey")).distinct()
    return target.join(keys, target[target_key] == keys["_dkey"], "left_anti")


def delete_returning(target: DataFrame, source: DataFrame, target_key: str,
                     source_key: str) -> tuple[DataFrame, DataFrame]:
    """``DELETE ... USING ... RETURNING *``: kept rows, and each deleted row once with one source row.

    Source rows sharing a key must be interchangeable (identical copies); one
    is kept per key before the join, so a deleted row is returned once however
    many source rows match it.
    """
    kept = delete_using(target, source, target_key, source_key)
    one = source.dropDuplicates([source_key])
    deleted = target.join(one, target[target_key] == one[source_key], "inner") \
                    .select(*[target[c] for c in target.columns], *[one[c] for c in one.columns])
    return kept, deleted


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
