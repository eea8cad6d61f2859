"""Load jobs: the twelve raw tables, each whole or not at all, or row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import loads, quarantine
from larder.schema import TABLES
from larder.session import fresh_path
from larder.sources.tables import read_table


def initial_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the twelve raw tables in order into typed tables, each whole or not at all.

    Reports rows read and bad rows per table and whether it was accepted; the
    accepted tables are written under a fresh folder.
    """
    tables = {t.name: read_table(spark, base_dir, t.name) for t in TABLES}
    return loads.initial_load(spark, tables, fresh_path(spark, "initial-load"))


def quarantine_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw tables row by row into a consistent set of typed tables, setting bad rows aside.

    The tables go to the folders ``loaded`` and ``quarantined`` of ``out_dir``,
    by default a new folder under the checkpoint folder.
    """
    tables = {t.name: read_table(spark, base_dir, t.name) for t in TABLES}
    return quarantine.quarantine_load(spark, tables, out_dir or fresh_path(spark, "quarantine-load"))
