"""Promotions that were applied against their own rules."""

from __future__ import annotations

import decimal

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T

from larder.functions.jsontext import parse_document

# Larger limits than this stand for it; no total or count comes near.
_LARGEST = decimal.Decimal(10) ** 17
_LIMIT = T.DecimalType(38, 10)
_RULES = T.StructType([
    T.StructField("minTotal", _LIMIT), T.StructField("firstOrderOnly", T.BooleanType()), T.StructField("perCustomer", _LIMIT),
    *[T.StructField(name, T.ArrayType(T.LongType())) for name in ("cities", "meals", "weekdays")],
    T.StructField("from", _LIMIT), T.StructField("to", _LIMIT)])


def _number(value) -> decimal.Decimal | None:
    if isinstance(value, bool) or not isinstance(value, (int, decimal.Decimal)):
        return None
    return min(max(decimal.Decimal(value), -_LARGEST), _LARGEST).quantize(decimal.Decimal("1e-10"))


def _ids(value) -> list[int] | None:
    """The whole numbers of a list; other members equal no id."""
    if not isinstance(value, list):
        return None
    numbers = [v for v in value if not isinstance(v, bool) and isinstance(v, (int, decimal.Decimal)) and abs(v) < 2**63 and v == int(v)]
    return [int(v) for v in numbers]


def read_rules(text: str | None) -> dict:
    """The rules that a promotion's JSON text sets; null or invalid text and members of other types set none."""
    document = parse_document(text)[1] if text is not None else None
    document = document if isinstance(document, dict) else {}
    hours = document.get("hours")
    start, end = (_number(hours.get(k)) for k in ("from", "to")) if isinstance(hours, dict) else (None, None)
    known = start is not None and end is not None
    return {"minTotal": _number(document.get("minTotal")), "firstOrderOnly": document.get("firstOrderOnly") is True,
            "perCustomer": _number(document.get("perCustomer")), **{k: _ids(document.get(k)) for k in ("cities", "meals", "weekdays")},
            "from": start if known else None, "to": end if known else None}


@F.pandas_udf(_RULES)
def _rules(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([read_rules(text) for text in texts], columns=_RULES.names, dtype=object)


def promocode_rule_breaches(applied: DataFrame, order: DataFrame, promocode: DataFrame, address: DataFrame,
                            basket: DataFrame) -> DataFrame:
    """(orderid, promocodeid, rule): one row for each rule of a promotion that an order with it breaks.

    ``order`` must hold each order once. A missing total or address breaks no rule.
    Customers' first orders are a partial aggregate, and only promotions with a
    list of dishes look at the basket lines.
    """
    rules = promocode.select(F.col("id").alias("promocodeid"), _rules("rules").alias("r"))
    orders = order.select(F.col("id").alias("orderid"), "customerid", "addressid", "createdat", "totalprice")
    pairs = applied.select("orderid", "promocodeid").distinct().join(orders, "orderid").join(rules, "promocodeid")
    first = orders.groupBy("customerid").agg(F.min(F.struct("createdat", "orderid")).alias("first"))
    cities = address.select(F.col("id").alias("addressid"), "cityid")
    wanted = rules.select("promocodeid", F.explode("r.meals").alias("mealid")).distinct()
    fitting = applied.join(wanted, "promocodeid").join(basket.select("orderid", "mealid"), ["orderid", "mealid"]).select(
        "orderid", "promocodeid", F.lit(True).alias("has_meal")).distinct()
    used = F.row_number().over(Window.partitionBy("customerid", "promocodeid").orderBy("createdat", "orderid")) - 1
    facts = pairs.withColumn("used", used).join(first, "customerid").join(cities, "addressid", "left").join(
        fitting, ["orderid", "promocodeid"], "left")
    hour = F.hour("createdat")
    broken = {
        "minTotal": F.col("totalprice") < F.col("r.minTotal"),
        "firstOrderOnly": F.col("r.firstOrderOnly") & (F.struct("createdat", "orderid") > F.col("first")),
        "perCustomer": F.col("used") >= F.col("r.perCustomer"),
        "cities": ~F.array_contains("r.cities", F.col("cityid")),
        "meals": F.col("r.meals").isNotNull() & F.col("has_meal").isNull(),
        "weekdays": ~F.array_contains("r.weekdays", (F.weekday("createdat") + 1).cast("bigint")),
        "hours": (hour < F.col("r.from")) | (hour >= F.col("r.to"))}
    return facts.select("orderid", "promocodeid", F.explode(F.array_compact(F.array(
        *[F.when(condition, F.lit(rule)) for rule, condition in broken.items()]))).alias("rule"))
