"""What the log of status changes tells: how long orders stay in a status, and how deliveries go.

Log rows may arrive in any order and more than once. A *stay* begins at an
order's first row and wherever its status changes, and ends where the order's
next stay begins; the last one has no end yet. A repeated row follows its copy,
with the same status, so it starts no stay and needs no removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from larder.functions.labels import order_status_label
from larder.functions.timestamps import micros_between
from larder.operators.ranks import values_at_ranks
from larder.schema import ORDER_COMPLETED, ORDER_DELIVERING

MICROS_PER_MINUTE = 60_000_000


def stays(status_log: DataFrame) -> DataFrame:
    """(orderid, status, began, ended): every stay of every order; ``ended`` is null for the last one."""
    in_time = Window.partitionBy("orderid").orderBy("changedat", "status")
    before = status_log.select("orderid", "status", "changedat", F.lag("status").over(in_time).alias("_before"))
    begins = before.where(F.col("_before").isNull() | (F.col("_before") != F.col("status")))
    return begins.select("orderid", "status", F.col("changedat").alias("began"),
                         F.lead("changedat").over(in_time).alias("ended"))


def status_durations(status_log: DataFrame) -> DataFrame:
    """Number, mean and median length in minutes of ended stays, per status and month in which they began."""
    ended = stays(status_log).where(F.col("ended").isNotNull()).select(
        "status", F.trunc("began", "month").alias("month"), micros_between("began", "ended").alias("micros"))
    keys = ["status", "month"]
    middle = values_at_ranks(ended, keys, "micros", {
        "low": lambda n: F.floor((n + 1) / 2), "high": lambda n: F.floor(n / 2) + 1})
    sums = ended.groupBy(*keys).agg(F.count("*").alias("stays"), F.avg("micros").alias("mean"))
    return sums.join(middle, keys).select(
        "status", "month", order_status_label("status").alias("label"), "stays",
        (F.col("mean") / MICROS_PER_MINUTE).alias("mean_minutes"),
        ((F.col("low") + F.col("high")) / (2 * MICROS_PER_MINUTE)).alias("median_minutes"))


def delivery_delays(status_log: DataFrame, queue: DataFrame, order: DataFrame, address: DataFrame) -> DataFrame:
    """(cityid, month, micros): how much later than estimated each delivered order came; negative when early.

    An order is delivered when the log first reports it completed. ``order`` must hold each order once.
    """
    delivered = status_log.where(F.col("status") == ORDER_COMPLETED).groupBy("orderid").agg(
        F.min("changedat").alias("delivered"))
    placed = order.select(F.col("id").alias("orderid"), "addressid").join(
        address.select(F.col("id").alias("addressid"), "cityid"), "addressid")
    return delivered.join(queue.select("orderid", "estimatedtime"), "orderid").join(placed, "orderid").select(
        "cityid", F.trunc("delivered", "month").alias("month"), micros_between("estimatedtime", "delivered").alias("micros"))


def delivery_punctuality(delays: DataFrame) -> DataFrame:
    """Orders, late orders, mean delay and 90th percentile of the delay in minutes, per city and month.

    The percentile is the smallest delay that at least 90% of the group's orders don't exceed.
    """
    keys = ["cityid", "month"]
    slow = values_at_ranks(delays, keys, "micros", {"p90": lambda n: F.floor((n * 9 + 9) / 10)})
    sums = delays.groupBy(*keys).agg(F.count("*").alias("orders"), F.count_if(F.col("micros") > 0).alias("late"),
                                     F.avg("micros").alias("mean"))
    return sums.join(slow, keys).select(*keys, "orders", "late", (F.col("mean") / MICROS_PER_MINUTE).alias("mean_delay"),
                                        (F.col("p90") / MICROS_PER_MINUTE).alias("delay_p90"))


def peak_deliveries(status_log: DataFrame, order: DataFrame, address: DataFrame) -> DataFrame:
    """(cityid, day, peak, peak_at): the most orders on the road at one moment, and the first such moment.

    An order is on the road from the beginning of a stay in delivery until just
    before its end. A stay that crosses midnight is cut there, so that each day of a
    city is counted by itself. Orders that leave and arrive at one moment are
    summed first, so a busy city and day costs one row per moment of change.
    ``order`` must hold each order once.
    """
    trips = stays(status_log).where((F.col("status") == ORDER_DELIVERING) & (F.col("began") < F.col("ended")))
    placed = order.select(F.col("id").alias("orderid"), "addressid").join(
        address.select(F.col("id").alias("addressid"), "cityid"), "addressid")
    last = F.to_date(F.col("ended") - F.expr("INTERVAL '0.000001' SECOND"))
    daily = trips.join(placed, "orderid").select(
        "cityid", "began", "ended", F.explode(F.sequence(F.to_date("began"), last)).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    steps = F.array(F.struct(F.greatest("began", midnight).alias("at"), F.lit(1).alias("step")),
                    F.struct(F.col("ended").alias("at"), F.lit(-1).alias("step")))
    moments = daily.select("cityid", "day", F.inline(steps)).where(F.to_date("at") == F.col("day")).groupBy(
        "cityid", "day", "at").agg(F.sum("step").alias("step"))
    on_road = moments.select("cityid", "day", "at", F.sum("step").over(
        Window.partitionBy("cityid", "day").orderBy("at")).alias("orders"))
    return on_road.groupBy("cityid", "day").agg(F.min(F.struct((-F.col("orders")).alias("less"), "at")).alias("top")).select(
        "cityid", "day", (-F.col("top.less")).alias("peak"), F.col("top.at").alias("peak_at"))
