"""Order, feedback and customer joins.

Inputs may hold identical copies of orders and feedback; the callers pass
de-duplicated frames (see :func:`larder.operators.relations.one_per_key`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

REVIEW_COLUMNS = ["firstname", "lastname", "orderid", "orderrating", "courierrating", "text"]


def order_feedback(order: DataFrame, feedback: DataFrame, feedback_first: bool = False) -> DataFrame:
    """Inner equi-join ``order.id = feedback.orderid``: order columns, then feedback columns.

    The join is symmetric; ``feedback_first`` names feedback first in the join
    and gives the same rows and columns.
    """
    cond = order["id"] == feedback["orderid"]
    joined = feedback.join(order, cond, "inner") if feedback_first else order.join(feedback, cond, "inner")
    return joined.select(*[order[c] for c in order.columns], *[feedback[c] for c in feedback.columns])


def reviews_with_customer(order: DataFrame, feedback: DataFrame, customer: DataFrame) -> DataFrame:
    """``(order JOIN feedback) LEFT JOIN customer``: one row per review of an existing order.

    The preserved side is the reviews, so adaptive execution can split a
    partition that a very busy customer makes large.
    """
    reviews = order_feedback(order.select("id", "customerid"), feedback)
    buyer = customer.select(F.col("id").alias("_cid"), "firstname", "lastname")
    joined = reviews.join(buyer, reviews["customerid"] == buyer["_cid"], "left")
    return joined.select(*REVIEW_COLUMNS)


def customers_with_reviews(customer: DataFrame, order: DataFrame, feedback: DataFrame) -> DataFrame:
    """``customer LEFT JOIN (feedback JOIN order)``: each customer's reviews, or one null-padded row.

    Written as an inner join plus an anti join on distinct reviewing customers,
    so the review side (which a busy customer can skew) is only ever in an inner
    join, where skewed partitions can be split on either side.
    """
    reviews = order_feedback(order.select("id", "customerid"), feedback)
    buyer = customer.select(F.col("id").alias("_cid"), "firstname", "lastname")
    reviewed = buyer.join(reviews, buyer["_cid"] == reviews["customerid"], "inner").select(*REVIEW_COLUMNS)
    reviewers = reviews.select(F.col("customerid").alias("_rid")).distinct()
    silent = (buyer.join(reviewers, buyer["_cid"] == reviewers["_rid"], "left_anti")
              .select("firstname", "lastname",
                      F.lit(None).cast("bigint").alias("orderid"),
                      F.lit(None).cast("int").alias("orderrating"),
                      F.lit(None).cast("int").alias("courierrating"),
                      F.lit(None).cast("string").alias("text")))
    return reviewed.unionByName(silent)
