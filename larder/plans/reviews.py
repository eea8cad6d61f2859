"""Review jobs: orders with their feedback and the customers who wrote it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import joins
from larder.operators.relations import one_per_key
from larder.sources.tables import read_table


def _orders(spark, base_dir):
    return one_per_key(read_table(spark, base_dir, "food_order"), "id")


def _feedback(spark, base_dir):
    return one_per_key(read_table(spark, base_dir, "feedback"), "orderid")


def order_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders joined with their feedback: all order columns, then all feedback columns."""
    return joins.order_feedback(_orders(spark, base_dir), _feedback(spark, base_dir))


def reviews_with_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every review of an existing order with the name of the customer who placed it."""
    return joins.reviews_with_customer(_orders(spark, base_dir), _feedback(spark, base_dir),
                                       read_table(spark, base_dir, "buyer"))


def customers_with_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer with each review, or one row padded with nulls when there is none."""
    return joins.customers_with_reviews(read_table(spark, base_dir, "buyer"),
                                        _orders(spark, base_dir), _feedback(spark, base_dir))
