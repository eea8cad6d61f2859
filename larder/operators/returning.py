"""How likely each customer is to order again within a month."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from larder.functions.timestamps import local_timestamp

# Orders are counted over so many days before the month.
RECENT_DAYS = (30, 90, 180, 365)
_FEATURES = ["since_last", "since_first", "orders", *[f"orders_{n}" for n in RECENT_DAYS]]


def habits(order: DataFrame, day: dt.date) -> DataFrame:
    """(customerid, features): how often and how lately each customer ordered before ``day``; counts and days as logarithms."""
    past = order.where(F.col("createdat") < local_timestamp(day)).select(
        "customerid", F.datediff(F.lit(day), F.to_date("createdat")).alias("ago"))
    facts = past.groupBy("customerid").agg(
        F.min("ago").alias("since_last"), F.max("ago").alias("since_first"), F.count("*").alias("orders"),
        *[F.count_if(F.col("ago") <= n).alias(f"orders_{n}") for n in RECENT_DAYS])
    return facts.select("customerid", *[F.log1p(c).alias(c) for c in _FEATURES])


def returned(customers: DataFrame, order: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``customers`` with ``returned``: whether they have an order in ``[start, end)``."""
    inside = (F.col("createdat") >= local_timestamp(start)) & (F.col("createdat") < local_timestamp(end))
    back = order.where(inside).select("customerid").distinct().withColumn("_back", F.lit(True))
    return customers.join(back, "customerid", "left").withColumn("returned", F.coalesce("_back", F.lit(False))).drop("_back")


def predict_returning(order: DataFrame, before: dt.date, start: dt.date) -> DataFrame:
    """(customerid, probability) that a customer with orders before ``start`` orders in the month from then on.

    A logistic regression learns from the month before, ``[before, start)``: from
    the customers' habits up to it, and whether they ordered in it. Later orders are not
    looked at. If there is no one to learn from, everyone's chance is even.
    """
    known = returned(habits(order, before), order, before, start).withColumn("label", F.col("returned").cast("double"))
    now = habits(order, start)
    if known.isEmpty():
        return now.select("customerid", F.lit(0.5).alias("probability"))
    model = Pipeline(stages=[VectorAssembler(inputCols=_FEATURES, outputCol="features"),
                             LogisticRegression(regParam=1e-4, probabilityCol="chances")]).fit(known)
    return model.transform(now).select("customerid", vector_to_array("chances")[1].alias("probability"))
