"""Sharing waiting orders evenly among the couriers of their city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from larder.operators.lookups import ready_to_assign
from larder.schema import ORDER_DELIVERING, ORDER_PREPARING

# A city's waiting orders are numbered in so many parts, so that no task has all of a large city.
PARTS = 64


def numbered_in_city(orders: DataFrame) -> DataFrame:
    """``orders`` (orderid, cityid) with ``place``, numbers from 1 without gaps in every city."""
    parts = orders.withColumn("_part", F.pmod(F.xxhash64("orderid"), F.lit(PARTS)))
    before = Window.partitionBy("cityid").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("cityid", "_part").agg(F.count("*").alias("_n")).select(
        "cityid", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("cityid", "_part").orderBy("orderid"))
    return parts.withColumn("_inside", inside).join(starts, ["cityid", "_part"]).select(
        "orderid", "cityid", (F.col("_start") + F.col("_inside")).alias("place"))


def courier_quotas(queue: DataFrame, courier: DataFrame, waiting: DataFrame) -> DataFrame:
    """(courierid, cityid, first, last): the places of the city's waiting orders that each courier gets.

    Work fills up the least busy couriers first, like water in a vessel: of a
    city's couriers by load, the first ``n`` are raised to one level, as far as the
    orders reach, and what is left over gives some of them one order more.
    """
    loads = queue.where(F.col("orderstatus").isin(ORDER_PREPARING, ORDER_DELIVERING) & F.col("courierid").isNotNull()) \
        .groupBy("courierid").agg(F.count("*").alias("load"))
    staff = courier.select(F.col("id").alias("courierid"), "cityid").join(loads, "courierid", "left").na.fill(0, ["load"]).join(
        waiting.groupBy("cityid").agg(F.count("*").alias("orders")), "cityid")
    city = Window.partitionBy("cityid")
    by_load = city.orderBy("load", "courierid")
    ranked = staff.select("*", F.row_number().over(by_load).alias("n"), F.sum("load").over(by_load).alias("sum"))
    reached = F.col("n") * F.col("load") - F.col("sum") <= F.col("orders")
    filled = ranked.where(reached).select("*", F.max("n").over(city).alias("filled"), F.max("sum").over(city).alias("work"))
    level = F.floor((F.col("work") + F.col("orders")) / F.col("filled"))
    over = F.col("work") + F.col("orders") - F.col("filled") * level
    quotas = filled.select("courierid", "cityid", "n", (level - F.col("load") + (F.col("n") <= over).cast("int")).alias("quota"))
    last = F.sum("quota").over(city.orderBy("n"))
    return quotas.select("courierid", "cityid", (last - F.col("quota") + 1).alias("first"), last.alias("last")).where("first <= last")


def dispatch(queue: DataFrame, order: DataFrame, address: DataFrame, courier: DataFrame) -> DataFrame:
    """(orderid, cityid, courierid) for every order that is being prepared without a courier.

    The courier is one of the city of the order's address, null if there is none.
    Afterwards no courier who got an order has over one more than any other of the
    city. ``order`` must hold each order once.
    """
    places = order.select(F.col("id").alias("orderid"), "addressid").join(
        address.select(F.col("id").alias("addressid"), "cityid"), "addressid").select("orderid", "cityid")
    waiting = ready_to_assign(queue).select("orderid").join(places, "orderid", "left")
    numbered = numbered_in_city(waiting.where(F.col("cityid").isNotNull()))
    slots = courier_quotas(queue, courier, numbered).select(
        "courierid", "cityid", F.explode(F.sequence("first", "last")).alias("place"))
    return waiting.join(numbered.join(slots, ["cityid", "place"]).select("orderid", "courierid"), "orderid", "left")
