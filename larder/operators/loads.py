"""Validated loads: accept a table or a batch whole, or not at all.

PostgreSQL rejects a statement that breaks a constraint. These loads restore
that behaviour on Parquet: every rule is evaluated as a job first, the counts
are materialized once, and the data is written only when nothing is broken.
They give no isolation between concurrent writers.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.functions.text import trailing_space_trimmed_length
from larder.operators import audits
from larder.operators.changes import write_table
from larder.schema import PROMOCODE_TYPED_SCHEMA, TABLES, TableSpec
from larder.session import checkpoint_root


def batch_rule_counts(batch: DataFrame, target: DataFrame, spec: TableSpec,
                      parents: dict[str, DataFrame]) -> DataFrame:
    """(rule, violations) for a batch about to be appended to ``target``, zero counts included.

    Rules are named ``<column>_not_null``, ``<column>_length``,
    ``<column>_nonnegative``, ``<column>_price``, ``<column>_percent``,
    ``<key>_unique_in_batch``, ``<key>_in_target`` and ``<column>_fk``.
    Keys are checked on target plus batch: within the batch and against the
    target's existing keys.
    """
    row_rules = []
    for c in spec.not_null_columns:
        row_rules.append((f"{c}_not_null", F.col(c).isNull()))
    for c, n in spec.lengths:
        row_rules.append((f"{c}_length",
                          F.coalesce(trailing_space_trimmed_length(c) > n, F.lit(False))))
    for c in spec.nonnegative:
        row_rules.append((f"{c}_nonnegative", F.coalesce(F.col(c) < 0, F.lit(False))))
    for c in spec.price_columns:
        row_rules.append((f"{c}_price", audits.price_problem(F.col(c)).isNotNull()))
    for c in spec.percent_columns:
        row_rules.append((f"{c}_percent", audits.domain_problem(spec, batch, c).isNotNull()))

    sums = batch.agg(*[F.sum(F.when(e, 1).otherwise(0)).alias(f"_{i}") for i, (_, e) in enumerate(row_rules)])
    row_part = sums.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.coalesce(F.col(f"_{i}"), F.lit(0)).cast("bigint").alias("violations"))
        for i, (name, _) in enumerate(row_rules)])).alias("v")).select("v.rule", "v.violations")

    def total(rows: DataFrame, name: str) -> DataFrame:
        return rows.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations")) \
                   .select(F.lit(name).alias("rule"), "violations")

    pk = list(spec.primary_key)
    key_name = "_".join(pk)
    nonnull = batch
    for k in pk:
        nonnull = nonnull.where(F.col(k).isNotNull())
    parts = [row_part,
             total(audits.key_counts(nonnull, pk).where(F.col("rows") > 1), f"{key_name}_unique_in_batch")]
    existing = target.select(*[F.col(k).alias(f"_t_{k}") for k in pk]).distinct()
    cond = None
    for k in pk:
        c = nonnull[k] == existing[f"_t_{k}"]
        cond = c if cond is None else cond & c
    in_target = nonnull.join(existing, cond, "left_semi").agg(F.count("*").cast("bigint").alias("violations"))
    parts.append(in_target.select(F.lit(f"{key_name}_in_target").alias("rule"), "violations"))
    for fk in spec.foreign_keys:
        parts.append(total(audits.orphan_values(batch, fk.column, parents[fk.parent], fk.parent_column),
                           f"{fk.column}_fk"))
    return audits.union_all(parts)


def validated_append(batch: DataFrame, target_path: str, spec: TableSpec,
                     parents: dict[str, DataFrame]) -> DataFrame:
    """Check ``batch`` against every rule of ``spec`` and the table at ``target_path``.

    Returns (rule, violations). The batch is appended to the target only when
    every count is zero; otherwise the target is left unchanged. The batch is
    read once, so the rows written are the rows checked.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    batch = batch.checkpoint(eager=True)
    target = spark.read.schema(spec.schema).parquet(target_path)
    counts = batch_rule_counts(batch, target, spec, parents).checkpoint(eager=True)
    broken = counts.where(F.col("violations") > 0).limit(1).count()
    if broken == 0:
        batch.select(*[F.col(n).cast(t) for n, t in spec.columns]).write.mode("append").parquet(target_path)
    return counts


def declared_form(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The table with its declared types (promotions converted from their raw text)."""
    if spec.name == "promocode":
        converted, _ = audits.coerce_promocodes(df)
        return converted.select(*[F.col(f.name).cast(f.dataType) for f in PROMOCODE_TYPED_SCHEMA.fields])
    return df.select(*[F.col(n).cast(t) for n, t in spec.columns])


def initial_load(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Load the twelve tables, each accepted whole or not at all.

    Every rule of every table is judged against the parents as read. The judged
    rows are written, so the rows accepted are the rows checked, even if the
    source changes meanwhile. An accepted table is written with its declared types to
    ``out_dir/<table>``; ``out_dir`` must be a new folder. A row that breaks several
    rules counts once. Returns (table, rows_read, bad_rows, accepted).
    """
    def load(spec: TableSpec) -> tuple[str, int, int]:
        df = tables[spec.name]
        bad = write_table(audits.bad_keys(df, spec, tables), f"{out_dir}/bad-keys/{spec.name}")
        judged = write_table(audits.with_broken_rule(df, spec, bad, audits.conversion_rules(df, spec)), f"{out_dir}/judged/{spec.name}")
        rows, bad_rows = judged.agg(F.count("*"), F.count(audits.RULE)).first()
        if bad_rows == 0:
            write_table(declared_form(judged.drop(audits.RULE), spec), f"{out_dir}/{spec.name}")
        return spec.name, rows, bad_rows

    with ThreadPoolExecutor(len(TABLES)) as pool:  # the tables don't wait for each other
        counts = list(pool.map(load, TABLES))
    return spark.createDataFrame(counts, "table string, rows_read bigint, bad_rows bigint").withColumn(
        "accepted", F.col("bad_rows") == 0)
