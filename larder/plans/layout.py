"""Extract jobs: small, sorted copies that serve the service's frequent lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.functions.numbers import round_half_even
from larder.functions.timestamps import local_timestamp
from larder.operators.layout import write_clustered
from larder.operators.lookups import ready_to_assign
from larder.operators.relations import one_per_key
from larder.session import fresh_path
from larder.sources.tables import read_table


def write_order_customer_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders laid out by customer and creation time with their totals, for per-customer period lookups."""
    orders = one_per_key(read_table(spark, base_dir, "food_order")
                         .select("customerid", "createdat", "id", "totalprice"), "id")
    return write_clustered(orders, fresh_path(spark, "order-by-customer"), ["customerid", "createdat"],
                           include=["id", "totalprice"])


def write_ready_to_assign_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The queued orders being prepared without a courier, by order id, for courier assignment."""
    queue = ready_to_assign(read_table(spark, base_dir, "order_queue"))
    return write_clustered(queue, fresh_path(spark, "ready-to-assign"), ["orderid"], include=["estimatedtime"])


def write_courier_stars_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Couriers keyed by their rounded star rating, so lookups by stars skip everything else."""
    courier = read_table(spark, base_dir, "courier").select(
        round_half_even("ratingavg").alias("stars"), "id", "ratingavg")
    return write_clustered(courier, fresh_path(spark, "courier-stars"), ["stars", "id"], include=["ratingavg"])


def orders_of_customer(spark: SparkSession, base_dir: str, customerid: int = 1,
                       start: str = "2023-01-01", end: str = "2023-02-01") -> DataFrame:
    """One customer's orders created in ``[start, end)``, answered from a newly written order extract."""
    return customer_period(write_order_customer_extract(spark, base_dir), customerid, start, end)


def customer_period(extract: DataFrame, customerid: int, start, end) -> DataFrame:
    """The rows of an order extract for one customer and a ``[start, end)`` creation range."""
    return extract.where((F.col("customerid") == customerid) & (F.col("createdat") >= local_timestamp(start))
                         & (F.col("createdat") < local_timestamp(end)))
