"""Yearly revenue jobs over the order table.

Orders can be stored twice (identical copies), so every job first keeps one row
per order id, then aggregates. Late orders count in the year of their own
``createdat``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.operators.periods import period_over_period as _over_period
from larder.operators.periods import period_totals as _totals
from larder.operators.periods import period_totals_cte
from larder.operators.relations import one_per_key
from larder.sources.tables import read_table

# Sums of decimal(18,2) money are decimal(28,2), however they are pre-aggregated.
MONEY_SUM = "decimal(28,2)"


def yearly_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order id with its creation year and total price."""
    orders = read_table(spark, base_dir, "food_order").select("id", "createdat", "totalprice")
    return one_per_key(orders, "id").select(
        "id", F.year("createdat").alias("year"), "totalprice")


def period_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total order revenue per calendar year, ordered by year."""
    return _totals(yearly_orders(spark, base_dir), "year", "totalprice")


def period_totals_named(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yearly totals computed through a named intermediate result; equal to period_totals."""
    return period_totals_cte(spark, yearly_orders(spark, base_dir), "year", "totalprice")


def period_over_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly order revenue with the previous present year and its revenue beside each year."""
    return _over_period(yearly_orders(spark, base_dir), "year", "totalprice")


def period_over_period_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly revenue per delivery city with the same city's previous present year.

    Orders are reduced to (address, year) partial sums before they meet the
    address table, so the join carries one row per address and year instead of
    one per order, and a busy address is pre-aggregated on the map side.
    """
    orders = read_table(spark, base_dir, "food_order").select(
        "id", "createdat", "addressid", "totalprice")
    per_address = (one_per_key(orders, "id")
                   .groupBy("addressid", F.year("createdat").alias("year"))
                   .agg(F.sum("totalprice").alias("totalprice")))
    address = one_per_key(read_table(spark, base_dir, "address").select("id", "cityid"), "id")
    located = per_address.join(address, per_address.addressid == address.id, "inner")
    out = _over_period(located, "year", "totalprice", by=("cityid",))
    return out.select("cityid", "year_game", F.col("total_points").cast(MONEY_SUM).alias("total_points"),
                      "prev_year", F.col("prev_total").cast(MONEY_SUM).alias("prev_total"))
