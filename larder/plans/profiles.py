"""Column profile jobs over all twelve tables as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators.profile import profile_tables
from larder.schema import TABLES
from larder.sources.tables import read_table


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, nulls, exact distinct values, minimum and maximum of every column of every table."""
    return profile_tables({t.name: read_table(spark, base_dir, t.name) for t in TABLES})


def profile_columns_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same profile with an approximate distinct count from HyperLogLog sketches, cheap on large tables."""
    return profile_tables({t.name: read_table(spark, base_dir, t.name) for t in TABLES}, approximate=True)
