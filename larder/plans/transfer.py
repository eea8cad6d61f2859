"""Text transfer jobs: export couriers as copy-format text and load them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.schema import COURIER
from larder.session import fresh_path
from larder.sources import copytext
from larder.sources.tables import read_table


def export_couriers_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The courier table as comma-delimited copy-format lines, written as text files.

    Returns the written lines, read back from the files.
    """
    path = fresh_path(spark, "courier-export")
    copytext.export_text(read_table(spark, base_dir, "courier"), path, ",")
    return spark.read.text(path).withColumnRenamed("value", "line")


def courier_copy_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export couriers to text files and import them into a new typed table keeping the ids."""
    path = fresh_path(spark, "courier-copy")
    copytext.export_text(read_table(spark, base_dir, "courier"), path, ",")
    return copytext.import_text(spark, path, COURIER.schema, ",")
