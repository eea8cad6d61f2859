"""Jobs on the customer base.

Jobs that write tables take ``out_dir``, the folder to write them to as
``<out_dir>/<table>.parquet``; without it they use a new folder under the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.operators import customers as op
from larder.operators.audits import union_all
from larder.operators.changes import write_table
from larder.operators.nutrition import customer_nutrition as nutrition_per_week
from larder.operators.relations import one_per_key
from larder.session import fresh_path
from larder.sources.tables import read_table, table_path


def merge_duplicate_customers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge customers with one phone number and move their orders to the one that is kept.

    Writes the merged ``buyer`` and ``food_order`` tables and returns every
    customer's number, the customer kept for it and its own number of orders.
    """
    out_dir = out_dir or fresh_path(spark, "merged-customers")
    buyer, order = read_table(spark, base_dir, "buyer"), read_table(spark, base_dir, "food_order")
    kept = write_table(op.kept_customers(buyer), f"{out_dir}/kept-customers")
    merged_buyer, merged_order = op.merge_customers(buyer, order, kept)
    merged_buyer.write.parquet(table_path(out_dir, "buyer"))
    merged_order.write.parquet(table_path(out_dir, "food_order"))
    counts = op.orders_per_customer(order)
    return kept.join(counts, kept["id"] == counts["customerid"], "left").select(
        "id", "number", "keptid", F.coalesce("orders", F.lit(0)).alias("orders"))


def customer_nutrition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calories, fats, carbohydrates and protein that each customer ordered per week."""
    orders = one_per_key(read_table(spark, base_dir, "food_order").select("id", "customerid", "createdat"), "id")
    return nutrition_per_week(read_table(spark, base_dir, "order_queue"), orders, read_table(spark, base_dir, "basket"),
                              read_table(spark, base_dir, "meal"))


def linked_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of customers who share a phone number or a default address, directly or through others."""
    return op.linked_customers(read_table(spark, base_dir, "buyer"))


def erase_inactive_customers(spark: SparkSession, base_dir: str, since: dt.date = dt.date(2023, 1, 1),
                             out_dir: str | None = None) -> DataFrame:
    """Erase the personal data of customers without an order since ``since``, wherever it is stored.

    Writes the tables ``buyer``, ``food_order``, ``address`` and ``feedback`` and
    returns how many rows each has and how many of them are erased.
    """
    out_dir = out_dir or fresh_path(spark, "erased-customers")
    tables = op.erase_customers(*[read_table(spark, base_dir, t) for t in ("buyer", "food_order", "address", "feedback")], since)
    for name, df in tables.items():
        df.drop("_erased").write.parquet(table_path(out_dir, name))
    return union_all([df.agg(F.count("*").alias("rows"), F.count_if("_erased").alias("erased")).select(
        F.lit(name).alias("table"), "rows", "erased") for name, df in tables.items()])
