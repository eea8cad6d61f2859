"""Lookup jobs: single-table filters and key lookups over the service's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import lookups as op
from larder.operators.relations import one_per_key
from larder.sources.tables import read_table

# Surnames ending in -ов or -ова after at least one other character; the end is
# the very last character, and '.' also matches a newline.
SURNAME_OV_PATTERN = r"(?s).+ова?\z"


def scan_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer table with its declared column order and types, values unchanged."""
    return read_table(spark, base_dir, "buyer")


def city_id_by_name(spark: SparkSession, base_dir: str, name: str = "г Миловеринск") -> DataFrame:
    """Ids of the localities whose name equals ``name`` exactly (no normalization)."""
    return op.filter_equals(read_table(spark, base_dir, "city"), "name", name).select("id")


def customers_surname_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose surname ends in -ов or -ова after at least one other character."""
    return op.filter_regex(read_table(spark, base_dir, "buyer"), "lastname", SURNAME_OV_PATTERN)


def customers_surname_not_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with a surname that does not end that way: the exact complement."""
    return op.filter_not_regex(read_table(spark, base_dir, "buyer"), "lastname", SURNAME_OV_PATTERN)


def ready_to_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queued orders that are being prepared and have no courier yet."""
    return op.ready_to_assign(read_table(spark, base_dir, "order_queue"))


def courier_rating_stars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each courier's stored rating rounded to whole stars, halves to even."""
    courier = read_table(spark, base_dir, "courier").select("id", "ratingavg")
    return op.with_stars(courier)


def couriers_by_stars(spark: SparkSession, base_dir: str, stars: int = 5) -> DataFrame:
    """Couriers whose stored rating rounds (halves to even) to ``stars``."""
    return op.filter_rounded_rating(read_table(spark, base_dir, "courier"), stars)


def couriers_by_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Couriers whose phone is one of the phones customers used: id, phone, name, rating."""
    courier = read_table(spark, base_dir, "courier")
    phones = read_table(spark, base_dir, "buyer").select("phone")
    return (op.lookup_by_values(courier, "phone", phones)
            .select("id", "phone", "firstname", "ratingavg"))


def customers_by_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose phone is one of the couriers' phones."""
    buyer = read_table(spark, base_dir, "buyer")
    phones = read_table(spark, base_dir, "courier").select("phone")
    return op.lookup_by_values(buyer, "phone", phones)


def promocodes_by_code(spark: SparkSession, base_dir: str,
                       codes: tuple[str, ...] = ("WINTER10", "FIT15")) -> DataFrame:
    """Promotions whose code is one of ``codes`` (exact, case-sensitive), raw columns kept."""
    return op.lookup_in_list(read_table(spark, base_dir, "promocode"), "code", list(codes))


def customer_order_ids(spark: SparkSession, base_dir: str,
                       customers: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Distinct order ids of the given customers, with the customer id."""
    orders = read_table(spark, base_dir, "food_order").select("customerid", "id")
    return one_per_key(op.lookup_in_list(orders, "customerid", list(customers)), "id")
