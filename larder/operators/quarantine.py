"""Row-level loads: good rows go into the tables, and every other row is set aside with a rule that it breaks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from larder.functions.jsontext import json_decimal_member
from larder.operators import audits
from larder.operators.audits import RULE
from larder.operators.changes import write_table
from larder.operators.loads import declared_form
from larder.schema import TABLES, TableSpec

# Tables in which equal rows are separate entries, not copies of one.
TABLES_WITHOUT_COPIES = ("basket",)
# Columns that hold JSON documents.
JSON_COLUMNS = {"payment": "recipe", "promocode": "rules"}


def _more_rules(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Rules on values that the table's own specification doesn't have."""
    rules = audits.conversion_rules(df, spec)
    if spec.name in JSON_COLUMNS:
        column = JSON_COLUMNS[spec.name]
        rules[f"json:{column}"] = F.col(column).isNotNull() & ~json_decimal_member(column, "amount")["valid"]
    return rules


def quarantine_load(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Load the raw ``tables`` row by row, parents first, so that the loaded tables break no rule.

    Of equal rows one counts, except in baskets. A reference must find a *loaded*
    parent: a bad city also keeps out its addresses, their orders and those orders'
    lines. Writes ``<out_dir>/loaded/<table>.parquet`` with the declared types and
    ``<out_dir>/quarantined/<table>.parquet`` with the rows as they were and a
    rule that each breaks. Returns (table, rows_read, copies, quarantined, loaded).
    """
    loaded: dict[str, DataFrame] = {}
    sizes: dict[str, int] = {}

    def load(spec: TableSpec) -> tuple[str, int, int, int, int]:
        raw = tables[spec.name]
        read = raw.count()
        rows = raw if spec.name in TABLES_WITHOUT_COPIES else write_table(raw.distinct(), f"{out_dir}/distinct/{spec.name}.parquet")
        bad = write_table(audits.bad_keys(rows, spec, loaded, sizes | {spec.name: read}), f"{out_dir}/bad-keys/{spec.name}.parquet")
        # The rows are counted while they are written.
        written = Observation()
        judged = write_table(audits.with_broken_rule(rows, spec, bad, _more_rules(rows, spec)).observe(
            written, F.count("*").alias("rows"), F.count(RULE).alias("bad")), f"{out_dir}/judged/{spec.name}.parquet")
        broken = F.col(RULE).isNotNull()
        write_table(judged.where(broken), f"{out_dir}/quarantined/{spec.name}.parquet")
        good = write_table(declared_form(judged.where(~broken).drop(RULE), spec), f"{out_dir}/loaded/{spec.name}.parquet")
        counts = written.get
        sizes[spec.name], loaded[spec.name] = counts["rows"] - counts["bad"], good
        return spec.name, read, read - counts["rows"], counts["bad"], sizes[spec.name]

    counts, waiting = [], list(TABLES)
    while waiting:
        # Tables whose parents are loaded don't depend on each other; their jobs share the cluster.
        ready = [spec for spec in waiting if all(fk.parent in loaded for fk in spec.foreign_keys)]
        with ThreadPoolExecutor(len(ready)) as pool:
            counts += pool.map(load, ready)
        waiting = [spec for spec in waiting if spec not in ready]
    return spark.createDataFrame([c for c in counts if c[1]],  # a table without rows isn't reported
                                 "table string, rows_read bigint, copies bigint, quarantined bigint, loaded bigint")
