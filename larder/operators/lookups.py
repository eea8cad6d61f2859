"""Filters and key lookups: the access paths the service's indexes serve.

Each lookup is an ordinary filter or semi join. Filters on stored columns are
pushed into the Parquet scan; lookups by a list of keys are semi joins, so a key
listed twice or shared by several rows never multiplies the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from larder.functions.numbers import round_half_even
from larder.schema import ORDER_PREPARING



def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """``WHERE col = value``: exact comparison, no normalization."""
    return df.where(F.col(col) == F.lit(value))


def filter_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose ``col`` matches the Java regular expression ``pattern`` anywhere.

    Null values never match. Write ``\\z`` for the very end of the text and
    ``(?s)`` to let ``.`` match newlines.
    """
    return df.where(F.col(col).rlike(pattern))


def filter_not_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """The complement of :func:`filter_regex` among rows whose ``col`` is not null."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).rlike(pattern))


def ready_to_assign(orderqueue: DataFrame) -> DataFrame:
    """Queued orders being prepared (status 1) that have no courier yet."""
    return orderqueue.where((F.col("orderstatus") == ORDER_PREPARING) & F.col("courierid").isNull())


def with_stars(courier: DataFrame, rating: str = "ratingavg", name: str = "stars") -> DataFrame:
    """Add the rating rounded to whole stars, exact halves to the even neighbour."""
    return courier.withColumn(name, round_half_even(rating))


def filter_rounded_rating(courier: DataFrame, stars: int, rating: str = "ratingavg") -> DataFrame:
    """Couriers whose rating rounds (half to even) to ``stars``; a null rating never matches."""
    return courier.where(round_half_even(rating) == F.lit(stars))


def lookup_by_values(df: DataFrame, col: str, values: DataFrame, values_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals a value of ``values``; each row at most once."""
    values_col = values_col or col
    keys = values.select(F.col(values_col).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return df.join(keys, df[col] == keys["_key"], "left_semi")


def lookup_in_list(df: DataFrame, col: str, items: list) -> DataFrame:
    """Rows of ``df`` whose ``col`` is one of ``items`` (a short parameter list)."""
    return df.where(F.col(col).isin(list(items)))
