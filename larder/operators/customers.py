"""The customer base: merging and linking customers, and erasing those who stay away."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from larder.functions.timestamps import local_timestamp
from larder.operators.changes import update_from, update_set, write_table
from larder.session import fresh_path


def phone_number(phone: Column | str) -> Column:
    """The digits of a phone, however it is written; null if there are none.

    An 11-digit number that starts with the trunk prefix 8 gets the country code 7 in its place.
    """
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when((F.length(digits) == 11) & digits.startswith("8"), F.concat(F.lit("7"), F.substring(digits, 2, 10))) \
            .when(digits != "", digits)


def kept_customers(buyer: DataFrame) -> DataFrame:
    """(id, number, keptid): the customer that stays for each one, the smallest id with the same number.

    Only numbers that several customers share are looked up again, so a number
    costs one row in the join however many rows have it.
    """
    numbered = buyer.select("id", phone_number("phone").alias("number"))
    shared = numbered.where(F.col("number").isNotNull()).groupBy("number").agg(
        F.min("id").alias("keptid"), F.count("*").alias("_n")).where(F.col("_n") > 1).drop("_n")
    return numbered.join(shared, "number", "left").select("id", "number", F.coalesce("keptid", "id").alias("keptid"))


def merge_customers(buyer: DataFrame, order: DataFrame, kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The customer table without the merged customers, and the orders with the kept customers' ids.

    ``kept`` is the result of :func:`kept_customers`. Rows keep all other values,
    and an order of an unknown customer keeps its customer id.
    """
    moved = kept.where(F.col("id") != F.col("keptid")).select(F.col("id").alias("_moved"), "keptid")
    return (buyer.join(moved, buyer["id"] == moved["_moved"], "left_anti"),
            update_from(order, moved, "customerid", "_moved", {"customerid": F.col("keptid")}))


def orders_per_customer(order: DataFrame) -> DataFrame:
    """(customerid, orders): distinct order ids per customer."""
    return order.select("customerid", "id").distinct().groupBy("customerid").agg(F.count("*").alias("orders"))


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, groupid): connected groups, named by their smallest id; ``links`` are (id, hub), and ids with one hub are linked.

    In each round every group joins the smallest group that it shares a hub with,
    and chains of such joins are followed to their end. Only groups that still share a
    hub with another go on, so the rows get fewer and a chain of any length ends after few
    rounds. A hub costs one row per task, however many ids have it.
    """
    spark = links.sparkSession

    def keep(df: DataFrame) -> DataFrame:
        return write_table(df, fresh_path(spark, "linked-groups"))

    groups = keep(links.select("id", F.col("id").alias("groupid")).distinct())
    open_links = links.select(F.col("id").alias("groupid"), "hub").distinct()
    while True:
        hubs = open_links.groupBy("hub").agg(F.min("groupid").alias("least"), F.count("*").alias("_n")).where(F.col("_n") > 1)
        open_links = keep(open_links.join(hubs.select("hub", "least"), "hub"))
        joins = keep(open_links.groupBy("groupid").agg(F.min("least").alias("into")))
        if joins.isEmpty():
            return groups
        moved = True
        while moved:
            further = joins.select(F.col("groupid").alias("into"), F.col("into").alias("_further"))
            step = keep(joins.join(further, "into").select("groupid", F.col("_further").alias("into"),
                                                           (F.col("_further") != F.col("into")).alias("_moved")))
            joins, moved = step.select("groupid", "into"), not step.where("_moved").isEmpty()
        groups = keep(groups.join(joins, "groupid", "left").select("id", F.coalesce("into", "groupid").alias("groupid")))
        open_links = open_links.select("groupid", "hub").join(joins, "groupid").select(F.col("into").alias("groupid"), "hub").distinct()


def linked_customers(buyer: DataFrame) -> DataFrame:
    """(id, groupid, members): customers connected by equal phone numbers or default addresses, also through others."""
    hubs = F.array(F.concat(F.lit("phone "), phone_number("phone")), F.concat(F.lit("address "), F.col("addressid").cast("string")))
    links = buyer.select("id", F.explode(hubs).alias("hub")).where(F.col("hub").isNotNull())
    grouped = buyer.select("id").join(linked_groups(links), "id", "left").select("id", F.coalesce("groupid", "id").alias("groupid"))
    return grouped.join(grouped.groupBy("groupid").agg(F.count("*").alias("members")), "groupid").select("id", "groupid", "members")


ERASED = "x"


def erase_customers(buyer: DataFrame, order: DataFrame, address: DataFrame, feedback: DataFrame,
                    since: dt.date) -> dict[str, DataFrame]:
    """The four tables without the personal data of customers who have no order since ``since``.

    Maps each table's name to its new rows, with the column ``_erased`` for those
    erased. Names, phones and addresses become ``ERASED``, phones with the
    customer's id, since they must stay unique; texts become null. An address is
    erased if only such customers and their orders refer to it. No row is added or removed.
    """
    active = order.where(F.col("createdat") >= local_timestamp(since)).select(F.col("customerid").alias("id")).distinct()
    gone = buyer.join(active, "id", "left_anti").select(F.col("id").alias("_key")).distinct().withColumn("_gone", F.lit(True))

    def marked(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
        return df.join(keys, df[key] == keys["_key"], "left").select(*df.columns, F.coalesce("_gone", F.lit(False)).alias("_erased"))

    def erased(df: DataFrame, values: dict[str, Column]) -> DataFrame:
        return update_set(df, {c: v.cast(df.schema[c].dataType) for c, v in values.items()}, F.col("_erased"))

    buyers, orders = marked(buyer, "id", gone), marked(order, "customerid", gone)
    of_orders = orders.where("_erased").select(F.col("id").alias("_key")).distinct().withColumn("_gone", F.lit(True))
    references = buyers.select("addressid", "_erased").unionByName(orders.select("addressid", "_erased"))
    addresses = references.groupBy(F.col("addressid").alias("_key")).agg(F.bool_and("_erased").alias("_gone"))
    x, none = F.lit(ERASED), F.lit(None)
    return {
        "buyer": erased(buyers, {"firstname": x, "lastname": x, "phone": F.concat(x, F.col("id").cast("string")), "addressid": none}),
        "food_order": erased(orders, {"comment": none}),
        "address": erased(marked(address, "id", addresses), {"street": x, "building": x} | {
            c: none for c in ("entrance", "floor", "flat", "comment")}),
        "feedback": erased(marked(feedback, "orderid", of_orders), {"text": none})}
