"""Change jobs: working copies of orders and couriers, and set-based updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.functions.text import full_name
from larder.functions.timestamps import local_timestamp, parse_minute_timestamp
from larder.operators import changes as op
from larder.session import fresh_path
from larder.sources.tables import read_table

# Orders whose courier got a rating below this are deleted from the working copy.
LOW_COURIER_RATING = 5


def snapshot_couriers(spark: SparkSession, base_dir: str) -> DataFrame:
    """A materialized working copy of couriers' names and phones."""
    return op.snapshot_table(read_table(spark, base_dir, "courier"), "courier_temp",
                             ["firstname", "lastname", "phone"])


def _with_customer_name(orders: DataFrame, buyer: DataFrame) -> DataFrame:
    orders = op.add_column(orders, "customer", "string")
    return op.update_from(orders, buyer, "customerid", "id",
                          {"customer": full_name("firstname", "lastname")})


def update_order_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order row with a new column holding its customer's full name."""
    return _with_customer_name(read_table(spark, base_dir, "food_order"),
                               read_table(spark, base_dir, "buyer"))


def _low_rated(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feedback").where(F.col("courierrating") < LOW_COURIER_RATING)


def delete_low_rated_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order rows kept after deleting orders whose courier was rated below 5."""
    return op.delete_using(read_table(spark, base_dir, "food_order"), _low_rated(spark, base_dir),
                           "id", "orderid")


def delete_low_rated_returning(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deleted order rows, each once, with the feedback row that caused the deletion.

    The kept table is written as the job's side result.
    """
    kept, deleted = op.delete_returning(read_table(spark, base_dir, "food_order"),
                                        _low_rated(spark, base_dir), "id", "orderid")
    kept.write.parquet(fresh_path(spark, "order-temp"))
    return deleted


def order_review_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot the orders, add customer names, delete low-rated orders and write the rest."""
    snap = op.snapshot_table(read_table(spark, base_dir, "food_order"), "order_temp")
    named = _with_customer_name(snap, read_table(spark, base_dir, "buyer"))
    kept = op.delete_using(named, _low_rated(spark, base_dir), "id", "orderid")
    return op.write_table(kept, fresh_path(spark, "order-cleanup"))


def deactivate_expired_promocodes(spark: SparkSession, base_dir: str, now: str = "2023-07-01") -> DataFrame:
    """The promotions as a new table, with those that end at or before ``now`` switched off."""
    expired = F.coalesce(parse_minute_timestamp("validuntil") <= local_timestamp(now), F.lit(False))
    updated = op.update_set(read_table(spark, base_dir, "promocode"), {"isactive": F.lit(False)}, expired)
    return op.write_table(updated, fresh_path(spark, "promocode-active"))
