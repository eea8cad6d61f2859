"""Reading the service's tables with their declared schema.

A declared schema means Spark does no inference and no footer sampling, the
column order is fixed, and a file with a missing column yields nulls instead of
a silently different layout. Column pruning and filter pushdown still apply,
because the read is an ordinary Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.schema import SPECS, TableSpec


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """``SELECT * FROM t``: the table at ``path`` with ``spec``'s columns and types."""
    return spark.read.schema(spec.schema).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet`` with its declared schema."""
    return scan_table(spark, table_path(base_dir, name), SPECS[name])
