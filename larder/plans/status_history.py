"""Jobs on the log of order status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import status_history as op
from larder.operators.relations import one_per_key
from larder.sources.tables import read_table, table_path


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "order_status_log"))


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return one_per_key(read_table(spark, base_dir, "food_order").select("id", "addressid"), "id")


def status_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long orders stay in each status, month by month."""
    return op.status_durations(_log(spark, base_dir))


def delivery_punctuality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual delivery times against the estimates shown to customers, per delivery city and month."""
    return op.delivery_punctuality(op.delivery_delays(
        _log(spark, base_dir), read_table(spark, base_dir, "order_queue"), _orders(spark, base_dir),
        read_table(spark, base_dir, "address")))


def peak_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most orders on the road at one moment for each delivery city and day."""
    return op.peak_deliveries(_log(spark, base_dir), _orders(spark, base_dir), read_table(spark, base_dir, "address"))
