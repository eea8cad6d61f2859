"""Dishes to suggest: what others order together with a customer's own dishes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

# Customers are scored in groups of about this many, and dishes in blocks whose table of
# common orders has at most this many cells (32 MB). Every group gets a copy of the tables,
# so a group has many customers.
CUSTOMERS_PER_GROUP = 65_536
CELLS_PER_BLOCK = 4_000_000

_SCORES = "customerid bigint, mealid bigint, score bigint"


def cells(menu: int, customers: int) -> tuple[int, int]:
    """(blocks, groups): into how many parts to split the menu and the customers."""
    return max(1, -(-menu * menu // CELLS_PER_BLOCK)), max(1, -(-customers // CUSTOMERS_PER_GROUP))


def ordered_together(contents: DataFrame) -> DataFrame:
    """(meal, other, orders): in how many orders two different meals stand together, once per pair, the smaller id first.

    ``contents`` holds each order's different ``meals``. Pairs are made within one
    order and counted with a partial aggregate, so a meal that is in a tenth of
    all orders costs one row per partner and task.
    """
    pairs = contents.select(F.explode("meals").alias("meal"), "meals").select("meal", F.explode("meals").alias("other"))
    return pairs.where("meal < other").groupBy("meal", "other").agg(F.count("*").alias("orders"))


def _block_tables(together: DataFrame, blocks: int) -> DataFrame:
    """(meal, other, orders, both, block): the pairs of :func:`ordered_together` for the blocks that suggest their meals.

    A block suggests its ``other`` meals. A pair within one block is one row that counts ``both`` ways round.
    """
    def block(c: str) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(blocks)).cast("int")

    within = block("meal") == block("other")
    there = F.struct("meal", "other", "orders", within.alias("both"), block("other").alias("block"))
    back = F.struct(F.col("other").alias("meal"), F.col("meal").alias("other"), "orders", F.lit(False).alias("both"),
                    block("meal").alias("block"))
    return together.select(F.inline(F.when(within, F.array(there)).otherwise(F.array(there, back))))


def _places(sorted_ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where the ``wanted`` ids stand in ``sorted_ids``; those that don't are left out."""
    at = np.searchsorted(sorted_ids, wanted).clip(max=len(sorted_ids) - 1)
    return at[sorted_ids[at] == wanted]


def _block_scores(top: int):
    """Scores one group of customers on one block of dishes: a sum of rows of the block's table per customer."""
    def score(owners: pd.DataFrame, together: pd.DataFrame) -> pd.DataFrame:
        if owners.empty or together.empty:
            return pd.DataFrame({"customerid": [], "mealid": [], "score": []}, dtype="int64")
        meal, other, orders, both = (together[c].to_numpy() for c in ("meal", "other", "orders", "both"))
        meals, others = np.union1d(meal, other[both]), np.union1d(other, meal[both])
        table = np.zeros((len(meals), len(others)), dtype=np.int64)
        table[np.searchsorted(meals, meal), np.searchsorted(others, other)] = orders
        table[np.searchsorted(meals, other[both]), np.searchsorted(others, meal[both])] = orders[both]
        customers, ids, scores = [], [], []
        for customer, own in zip(owners["customerid"], owners["own"]):
            total = table[_places(meals, own)].sum(axis=0)
            total[_places(others, own)] = 0
            best = np.argsort(-total, kind="stable")[:top]
            best = best[total[best] > 0]
            customers.append(np.full(len(best), customer, dtype=np.int64))
            ids.append(others[best])
            scores.append(total[best])
        return pd.DataFrame({"customerid": np.concatenate(customers), "mealid": np.concatenate(ids),
                             "score": np.concatenate(scores)})
    return score


def recommend_new_meals(order: DataFrame, basket: DataFrame, meal: DataFrame, top: int = 5) -> DataFrame:
    """(customerid, rank, mealid, score): for each customer, the ``top`` meals that go best with their own.

    A meal's score is the number of orders, of all customers, in which it stands
    with one of the customer's own meals, summed over those; meals that the customer has
    ordered are never suggested. Equal scores go by the smaller meal id.
    ``order`` must hold each order once; lines of unknown orders or meals don't count.

    The scores are a product of two tables, customers by meals and meals by
    meals. It is computed in cells, a group of customers by a block of meals, of
    bounded size for any number of customers and any menu. Each cell returns its
    best meals per customer, and the best of those are the result.
    """
    known = basket.select("orderid", "mealid").join(meal.select(F.col("id").alias("mealid")), "mealid", "left_semi")
    # One row per order from here on: lines move to their order once, and meet its customer there.
    contents = known.groupBy("orderid").agg(F.collect_set("mealid").alias("meals"))
    bought = contents.join(order.select(F.col("id").alias("orderid"), "customerid"), "orderid")
    together = ordered_together(bought.select("meals"))
    own = (bought.where(F.col("customerid").isNotNull()).select("customerid", F.explode("meals").alias("mealid"))
           .groupBy("customerid").agg(F.collect_set("mealid").alias("own")))

    blocks, groups = cells(meal.count(), order.agg(F.approx_count_distinct("customerid")).first()[0])
    owners = own.select("customerid", "own", F.pmod(F.xxhash64("customerid"), F.lit(groups)).alias("group"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    tables = _block_tables(together, blocks).select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1))).alias("group"))
    best = owners.groupBy("group", "block").cogroup(tables.groupBy("group", "block")).applyInPandas(
        _block_scores(top), _SCORES)
    rank = F.row_number().over(Window.partitionBy("customerid").orderBy(F.desc("score"), "mealid"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("customerid", "rank", "mealid", "score")
