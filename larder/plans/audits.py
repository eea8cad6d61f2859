"""Integrity audit jobs over all twelve tables of the service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.operators import audits as op
from larder.schema import SPECS, TABLES
from larder.session import fresh_path
from larder.sources.tables import read_table
from larder.functions.timestamps import minute_timestamp_ok, parse_minute_timestamp


def _all(spark: SparkSession, base_dir: str, names=None) -> dict[str, DataFrame]:
    names = names or [t.name for t in TABLES]
    return {n: read_table(spark, base_dir, n) for n in names}


def audit_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls in columns the schema declares required, per table, column and row key."""
    tables = _all(spark, base_dir)
    return op.union_all([op.audit_not_null(tables[t.name], t) for t in TABLES])


def audit_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text values longer than their column's declared maximum length."""
    tables = _all(spark, base_dir)
    return op.union_all([op.audit_length(tables[t.name], t) for t in TABLES])


def audit_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate or null primary keys in every table, single or composite."""
    tables = _all(spark, base_dir)
    return op.union_all([op.audit_primary_key(tables[t.name], t) for t in TABLES])


def audit_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated locality names and repeated customer or courier phones."""
    tables = _all(spark, base_dir)
    return op.union_all([op.audit_unique(tables[t.name], t) for t in TABLES])


def audit_foreign_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """References to rows that do not exist, for all fourteen foreign keys."""
    tables = _all(spark, base_dir)
    return op.union_all([op.audit_foreign_keys(tables[t.name], t, tables) for t in TABLES])


def audit_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values breaking the non-negativity checks on quantities, ratings and nutrition."""
    tables = _all(spark, base_dir, ["basket", "feedback", "meal"])
    return op.union_all([op.audit_checks(df, SPECS[n]) for n, df in tables.items()])


def audit_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money outside the price domain and fractions outside the percent domain."""
    tables = _all(spark, base_dir, ["food_order", "basket", "meal", "promocode"])
    return op.union_all([op.audit_domains(df, SPECS[n]) for n, df in tables.items()])


def integrity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rows of each table break each declared rule, zero counts included."""
    return op.integrity_counts(_all(spark, base_dir), list(TABLES))


def restrict_delete_promocodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inactive promotions that applied promotions still reference, which a delete must refuse."""
    promocode = read_table(spark, base_dir, "promocode")
    applied = read_table(spark, base_dir, "applied_promocode")
    inactive = promocode.where(~F.col("isactive"))
    out = op.restrict_delete(inactive, "id", {"applied_promocode": (applied, "promocodeid")})
    return out.select("id", "references")


def parse_promocode_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotion validity bounds parsed from ``yyyy-MM-dd HH:mm`` text, with parse flags."""
    promocode = read_table(spark, base_dir, "promocode")
    return promocode.select(
        "id",
        parse_minute_timestamp("validfrom").alias("validfrom"),
        parse_minute_timestamp("validuntil").alias("validuntil"),
        minute_timestamp_ok("validfrom").alias("validfrom_ok"),
        minute_timestamp_ok("validuntil").alias("validuntil_ok"),
    )


def coerce_promocodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw promotion rows converted to their declared types.

    Rows that do not convert are written to a new ``promocode-rejected`` folder
    under the checkpoint folder, each with its first failing column.
    """
    converted, rejected = op.coerce_promocodes(read_table(spark, base_dir, "promocode"))
    rejected.write.parquet(fresh_path(spark, "promocode-rejected"))
    return converted


def coerce_promocodes_rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    """The promotion rows that do not convert, with the first failing column."""
    _converted, rejected = op.coerce_promocodes(read_table(spark, base_dir, "promocode"))
    return rejected
