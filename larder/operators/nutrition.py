"""What customers eat: nutrients of the dishes in their completed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from larder.schema import ORDER_COMPLETED

NUTRIENTS = ("calories", "fats", "carbs", "protein")


def customer_nutrition(queue: DataFrame, order: DataFrame, basket: DataFrame, meal: DataFrame) -> DataFrame:
    """Orders and nutrients per customer and week of their completed orders; ``order`` must hold each order once.

    Every line counts, with its quantity as stored. A line whose meal is unknown
    or lacks a value adds nothing to that sum and makes the week incomplete; a sum
    without any value is null. Lines are summed per order before they meet the
    orders, so a customer with many orders costs one row per order.
    """
    values = meal.select(F.col("id").alias("mealid"), *[F.col(n).cast("double") for n in NUTRIENTS])
    known = F.lit(True)
    for n in NUTRIENTS:
        known = known & F.col(n).isNotNull()
    lines = basket.select("orderid", "mealid", "quantity").join(values, "mealid", "left").groupBy("orderid").agg(
        *[F.sum(F.col("quantity") * F.col(n)).alias(n) for n in NUTRIENTS], F.bool_and(known).alias("complete"))
    done = queue.where(F.col("orderstatus") == ORDER_COMPLETED).select("orderid").distinct()
    eaten = order.select(F.col("id").alias("orderid"), "customerid", F.trunc("createdat", "week").alias("week")) \
        .join(done, "orderid").join(lines, "orderid", "left")
    return eaten.groupBy("customerid", "week").agg(
        F.count("*").alias("orders"), *[F.sum(n).alias(n) for n in NUTRIENTS],
        F.coalesce(F.bool_and("complete"), F.lit(True)).alias("complete"))
