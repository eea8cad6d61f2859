"""Jobs that look ahead: dishes to suggest, orders to expect and couriers to send."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.operators import dispatch, forecasts, recommendations, returning
from larder.operators.changes import update_from, write_table
from larder.operators.relations import one_per_key
from larder.session import fresh_path
from larder.sources.tables import read_table, table_path


def recommend_new_meals(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """For each customer, the dishes never ordered so far that go best with those ordered."""
    orders = one_per_key(read_table(spark, base_dir, "food_order").select("id", "customerid"), "id")
    return recommendations.recommend_new_meals(orders, read_table(spark, base_dir, "basket"),
                                               read_table(spark, base_dir, "meal"), top)


def forecast_order_demand(spark: SparkSession, base_dir: str, start: dt.date = dt.date(2023, 12, 1),
                          end: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """The expected number of orders for every hour in ``[start, end)``, beside the actual number.

    The forecast is made from the orders created before ``start`` alone.
    """
    orders = one_per_key(read_table(spark, base_dir, "food_order").select("id", "createdat"), "id")
    history = forecasts.hourly_orders(orders, start - dt.timedelta(days=forecasts.HISTORY_DAYS), start)
    actual = forecasts.hourly_orders(orders, start, end).withColumnRenamed("orders", "actual")
    return forecasts.forecast_orders(history, start, end).join(actual, ["day", "hour"], "left").select(
        "day", "hour", "forecast", F.coalesce("actual", F.lit(0)).alias("actual")).orderBy("day", "hour")


def dispatch_waiting_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give every order that is being prepared without a courier one of its city, sharing the work evenly.

    Writes the table ``order_queue`` with the new couriers to ``out_dir``, by
    default a new folder under the checkpoint folder, and returns the assignments.
    """
    out_dir, queue = out_dir or fresh_path(spark, "dispatch"), read_table(spark, base_dir, "order_queue")
    orders = one_per_key(read_table(spark, base_dir, "food_order").select("id", "addressid"), "id")
    assigned = write_table(dispatch.dispatch(queue, orders, read_table(spark, base_dir, "address"),
                                             read_table(spark, base_dir, "courier")), f"{out_dir}/assigned")
    update_from(queue, assigned, "orderid", "orderid", {"courierid": assigned["courierid"]}).write.parquet(
        table_path(out_dir, "order_queue"))
    return assigned


def predict_returning_customers(spark: SparkSession, base_dir: str, before: dt.date = dt.date(2023, 11, 1),
                                start: dt.date = dt.date(2023, 12, 1), end: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """How likely each customer is to order in ``[start, end)``, and whether they did.

    The prediction learns from the month that begins at ``before`` and uses no later orders.
    """
    orders = one_per_key(read_table(spark, base_dir, "food_order").select("id", "customerid", "createdat"), "id")
    return returning.returned(returning.predict_returning(orders, before, start), orders, start, end)
