"""Demand forecasts: a trend line with weekly and daily seasons, fitted to the order history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from larder.functions.timestamps import local_timestamp

# The model looks back this far: whole weeks, so that every weekday counts equally often.
HISTORY_DAYS = 364
# A season is believed as far as orders support it: so many orders speak for the plainer
# assumption, that all weekdays are alike and share one profile of hours.
PLAIN_WEEKDAY_ORDERS = 100
PLAIN_PROFILE_ORDERS = 1000


def hourly_orders(order: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(day, hour, orders) for the hours in ``[start, end)`` that have orders; ``order`` must hold each order once."""
    inside = (F.col("createdat") >= local_timestamp(start)) & (F.col("createdat") < local_timestamp(end))
    return order.where(inside).groupBy(F.to_date("createdat").alias("day"), F.hour("createdat").alias("hour")).agg(
        F.count("*").alias("orders"))


def _days(spark, start: dt.date, end: dt.date) -> DataFrame:
    days = F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))
    return spark.range(1).select(F.explode(days).alias("day")).withColumn("weekday", F.weekday("day"))


def forecast_orders(history: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(day, hour, forecast): the expected number of orders for every hour in ``[start, end)``.

    ``history`` is a result of :func:`hourly_orders` for the time before
    ``start``; hours are all that the model sees of the orders, so it costs the
    same for any number of them. The forecast is a product of three parts: a
    straight line fitted to the daily totals, a factor for the weekday, and the
    share of the hour in the weekday's orders. Days before the first order don't
    count; days without orders do. Without any history, the forecast is 0.
    """
    spark = history.sparkSession
    first = history.agg(F.min("day")).first()[0] or start - dt.timedelta(days=1)
    daily = _days(spark, first, start).join(history.groupBy("day").agg(F.sum("orders").alias("orders")), "day", "left") \
        .select("weekday", F.datediff("day", F.lit(start)).alias("x"), F.coalesce("orders", F.lit(0)).alias("orders"))
    slope, level, mean = daily.agg(F.regr_slope("orders", "x"), F.regr_intercept("orders", "x"), F.avg("orders")).first()
    if slope is None:  # a single day has no slope
        slope, level = 0.0, mean

    def trend(x):
        return F.greatest(F.lit(level) + F.lit(slope) * x, F.lit(0.0))

    weekdays = daily.groupBy("weekday").agg(
        ((F.sum("orders") + PLAIN_WEEKDAY_ORDERS) / (F.sum(trend(F.col("x"))) + PLAIN_WEEKDAY_ORDERS)).alias("factor"))
    hours = history.groupBy(F.weekday("day").alias("weekday"), "hour").agg(F.sum("orders").alias("orders"))
    profile = hours.groupBy("hour").agg(F.sum("orders").alias("in_hour"))
    total = F.lit(history.agg(F.coalesce(F.sum("orders"), F.lit(0))).first()[0] or 1)
    of_weekday = hours.groupBy("weekday").agg(F.sum("orders").alias("of_weekday"))
    grid = _days(spark, start, end).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    known = grid.join(weekdays, "weekday", "left").join(of_weekday, "weekday", "left").join(profile, "hour", "left") \
        .join(hours, ["weekday", "hour"], "left").na.fill(0, ["orders", "of_weekday", "in_hour"])
    share = (F.col("orders") + PLAIN_PROFILE_ORDERS * F.col("in_hour") / total) / (F.col("of_weekday") + PLAIN_PROFILE_ORDERS)
    return known.select("day", "hour", (trend(F.datediff("day", F.lit(start))) * F.coalesce("factor", F.lit(1.0)) * share)
                        .alias("forecast"))
