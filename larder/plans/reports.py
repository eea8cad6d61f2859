"""Delivery report jobs over the service's tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.operators import reports as op
from larder.operators import search
from larder.operators import promotion_rules, rating_effects
from larder.operators.changes import write_table
from larder.operators.relations import one_per_key
from larder.session import fresh_path
from larder.sources.tables import read_table, table_path


def _orders(spark, base_dir, *cols):
    orders = read_table(spark, base_dir, "food_order")
    if cols:
        orders = orders.select(*cols)
    return one_per_key(orders, "id")


def _feedback(spark, base_dir):
    return one_per_key(read_table(spark, base_dir, "feedback"), "orderid")


def courier_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each courier's mean rating from feedback on the orders they completed."""
    return op.courier_ratings(read_table(spark, base_dir, "courier"),
                              read_table(spark, base_dir, "order_queue"),
                              _feedback(spark, base_dir))


def customer_spend(spark: SparkSession, base_dir: str,
                   start: dt.datetime = dt.datetime(2023, 1, 1),
                   end: dt.datetime = dt.datetime(2023, 2, 1)) -> DataFrame:
    """Order count and summed order totals per customer with orders in ``[start, end)``."""
    orders = read_table(spark, base_dir, "food_order").select("id", "customerid", "createdat", "totalprice")
    return op.customer_spend(one_per_key(op.in_period(orders, "createdat", start, end), "id"))


def customer_spend_by_city(spark: SparkSession, base_dir: str,
                           start: dt.datetime = dt.datetime(2023, 1, 1),
                           end: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Customers, orders and order totals per customer city within ``[start, end)``."""
    orders = read_table(spark, base_dir, "food_order").select("id", "customerid", "createdat", "totalprice")
    orders = one_per_key(op.in_period(orders, "createdat", start, end), "id")
    return op.customer_spend_by_city(orders, read_table(spark, base_dir, "buyer"),
                                     read_table(spark, base_dir, "city"))


def order_tracking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status label, estimated delivery time and assigned courier for each queued order."""
    return op.order_tracking(read_table(spark, base_dir, "order_queue"),
                             _orders(spark, base_dir, "id", "createdat"),
                             read_table(spark, base_dir, "courier"))


def reconcile_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's stored total against the total recomputed from its lines and discount."""
    return op.reconcile_order_totals(_orders(spark, base_dir, "id", "totalprice", "totaldiscount"),
                                     read_table(spark, base_dir, "basket"))


def promocode_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each applied promotion, whether it was active and valid when the order was made."""
    return op.promocode_validity(read_table(spark, base_dir, "applied_promocode"),
                                 _orders(spark, base_dir, "id", "createdat"),
                                 read_table(spark, base_dir, "promocode"))


def payment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of orders and their summed totals per payment status."""
    return op.payment_summary(read_table(spark, base_dir, "payment"),
                              _orders(spark, base_dir, "id", "totalprice"))


def meal_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean order rating per menu item, one vote per rated order that contains it."""
    return op.meal_ratings(read_table(spark, base_dir, "meal"), read_table(spark, base_dir, "basket"),
                           _feedback(spark, base_dir))


def price_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Basket lines whose price at order time differs from the current menu price."""
    return op.price_drift(read_table(spark, base_dir, "basket"), read_table(spark, base_dir, "meal"))


def customer_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer with their city and, if set, their default delivery address."""
    return op.customer_addresses(read_table(spark, base_dir, "buyer"),
                                 read_table(spark, base_dir, "address"),
                                 read_table(spark, base_dir, "city"))


def completed_unpaid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed orders whose payment is missing or not in the paid state."""
    return op.completed_unpaid_orders(read_table(spark, base_dir, "order_queue"),
                                      read_table(spark, base_dir, "payment"),
                                      _orders(spark, base_dir, "id", "totalprice"))


def orders_in_matching_cities(spark: SparkSession, base_dir: str,
                              terms: tuple[str, ...] = ("обл", "край")) -> DataFrame:
    """Orders and revenue delivered to the localities a word search on city names finds."""
    city = read_table(spark, base_dir, "city")
    cities = search.search_any(search.add_lexemes(city), "name_lexeme", list(terms))
    return op.revenue_by_city(_orders(spark, base_dir, "id", "addressid", "totalprice"),
                              read_table(spark, base_dir, "address"),
                              cities.select("id", "name"))


def refresh_courier_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recompute every courier's rating from feedback on completed orders and write the table anew."""
    courier = read_table(spark, base_dir, "courier")
    fresh = op.courier_ratings(courier, read_table(spark, base_dir, "order_queue"), _feedback(spark, base_dir))
    refreshed = (courier.drop("ratingavg")
                 .join(fresh.select(F.col("id").alias("_id"), F.col("rating").cast("float").alias("ratingavg")),
                       F.col("id") == F.col("_id"), "left")
                 .select("id", "firstname", "lastname", "phone", "ratingavg", "cityid"))
    return write_table(refreshed, fresh_path(spark, "courier-refreshed"))


def promocode_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, distinct customers and revenue per promotion and month, to judge which promotions pay off."""
    applied = read_table(spark, base_dir, "applied_promocode").dropDuplicates(["orderid", "promocodeid"])
    return op.promocode_usage(_orders(spark, base_dir, "id", "createdat", "customerid", "totalprice"),
                              applied, read_table(spark, base_dir, "promocode"))


def courier_daily_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed orders, distinct customers and revenue per courier and day, to plan courier shifts."""
    return op.courier_daily_load(read_table(spark, base_dir, "order_queue"),
                                 _orders(spark, base_dir, "id", "createdat", "customerid", "totalprice"))


def customer_repeat_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per year of first order and the share who ordered again within a year."""
    return op.customer_repeat_rate(_orders(spark, base_dir, "id", "customerid", "createdat"))


def meal_revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, quantity and revenue per menu item and month, to see which dishes carry the menu."""
    return op.meal_revenue_by_month(read_table(spark, base_dir, "basket"),
                                    _orders(spark, base_dir, "id", "createdat"),
                                    read_table(spark, base_dir, "meal"))


def courier_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each courier's monthly mean rating over completed orders, to see whether ratings improve."""
    return op.courier_rating_trend(read_table(spark, base_dir, "order_queue"), _feedback(spark, base_dir),
                                   _orders(spark, base_dir, "id", "createdat"))


def promocode_discount_given(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money given away per promotion and month of the order."""
    entries = one_per_key(spark.read.parquet(table_path(base_dir, "discount_entry")), "id")
    return op.promocode_discount_given(entries, _orders(spark, base_dir, "id", "createdat"),
                                       read_table(spark, base_dir, "promocode"))


def order_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each month's orders got, and at which step the cancelled ones were lost."""
    return op.order_funnel(_orders(spark, base_dir, "id", "createdat"),
                           spark.read.parquet(table_path(base_dir, "order_status_log")))


def promocode_rule_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotions that were applied to orders against their own rules, with the rule."""
    return promotion_rules.promocode_rule_breaches(
        read_table(spark, base_dir, "applied_promocode"), _orders(spark, base_dir), read_table(spark, base_dir, "promocode"),
        read_table(spark, base_dir, "address"), read_table(spark, base_dir, "basket"))


def meal_rating_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each dish raises or lowers the rating of the orders that hold it, apart from the other dishes."""
    return rating_effects.meal_rating_effects(_feedback(spark, base_dir), read_table(spark, base_dir, "basket"),
                                              read_table(spark, base_dir, "meal"))
