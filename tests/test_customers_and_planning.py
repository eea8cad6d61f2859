"""Merging customers, suggesting dishes and forecasting orders on handmade rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from larder.operators import forecasts, recommendations, returning
from larder.operators.changes import update_from
from larder.plans import customers, planning
from larder.sources.tables import read_table


def test_merging_twice_changes_nothing(spark, odd_dir, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    customers.merge_duplicate_customers(spark, odd_dir, first)
    again = customers.merge_duplicate_customers(spark, first, second)
    assert again.where("id <> keptid").count() == 0
    for name in ("buyer", "food_order"):
        a, b = read_table(spark, first, name), read_table(spark, second, name)
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0
    assert read_table(spark, first, "food_order").count() == read_table(spark, odd_dir, "food_order").count()


def test_phones_written_differently_are_one_number(spark):
    # Made-up numbers.
    phones = ["8 912 345-67-89", "+79123456789", "+7 (912) 345-67-89", "89123456789", "8912345678", "none", ""]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(phones)], "id bigint, phone string")
    got = [tuple(r) for r in customers.op.kept_customers(df).orderBy("id").collect()]
    assert got == [(0, "79123456789", 0), (1, "79123456789", 0), (2, "79123456789", 0), (3, "79123456789", 0),
                   (4, "8912345678", 4), (5, None, 5), (6, None, 6)]


def test_copies_of_the_common_orders_stay_near_the_size_of_the_orders():
    menu, customers = 1200, 1_440_000
    blocks, groups = recommendations.cells(menu, customers)
    assert blocks == 1 and groups * menu * menu < 30 * customers


def test_update_refuses_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "id bigint, v string")
    source = spark.createDataFrame([(1, "x"), (3, "y"), (3, "z"), (None, "n"), (None, "m")], "k bigint, w string")
    rows = update_from(target, source, "id", "k", {"v": F.col("w")}).collect()  # no target row has key 3
    assert sorted(map(tuple, rows), key=str) == [(1, "x"), (2, "b"), (None, "c")]
    with pytest.raises(Exception, match="several source rows have the k 1"):
        update_from(target, source.union(source), "id", "k", {"v": F.col("w")}).collect()


def test_suggestions_do_not_depend_on_the_blocks(spark, small_dir, monkeypatch):
    whole = sorted(map(tuple, planning.recommend_new_meals(spark, small_dir).collect()))
    monkeypatch.setattr(recommendations, "CELLS_PER_BLOCK", 300_000)
    monkeypatch.setattr(recommendations, "CUSTOMERS_PER_GROUP", 40)
    assert sorted(map(tuple, planning.recommend_new_meals(spark, small_dir).collect())) == whole


def test_suggestions_for_two_customers(spark):
    order = spark.createDataFrame([(1, 10), (2, 10), (3, 20), (4, None)], "id bigint, customerid bigint")
    lines = [(1, 5), (1, 6), (1, 6), (2, 6), (3, 6), (3, 7), (4, 5), (4, 8), (3, 99), (50, 6), (50, 8)]
    basket = spark.createDataFrame(lines, "orderid bigint, mealid bigint")
    meal = spark.createDataFrame([(i,) for i in (5, 6, 7, 8)], "id bigint")
    got = sorted(map(tuple, recommendations.recommend_new_meals(order, basket, meal).collect()))
    # Meal 99 and order 50 don't exist. Order 4 has no customer but counts as an order of 5 with 8.
    assert got == [(10, 1, 7, 1), (10, 2, 8, 1), (20, 1, 5, 1)]


def test_basket_lines_move_once_and_odd_ones_change_nothing(spark, capsys):
    order = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id bigint, customerid bigint")
    lines = [(1, 5), (1, 6), (2, 6), (3, 6), (3, 7)]
    odd = [(None, 5), (None, 7), (None, None), (1, None), (2, 6), (2, 6), (3, 7)]
    meal = spark.createDataFrame([(5,), (6,), (7,), (7,), (None,)], "id bigint")
    expected = [(10, 1, 7, 1), (20, 1, 5, 1), (20, 2, 7, 1)]
    for rows in (lines, lines + odd):
        got = recommendations.recommend_new_meals(order, spark.createDataFrame(rows, "orderid bigint, mealid bigint"), meal)
        assert sorted(map(tuple, got.collect())) == expected
    capsys.readouterr()
    got.explain()
    plan = capsys.readouterr().out
    assert re.search(r"hashpartitioning\(orderid#\d+L, \d", plan) and not re.search(r"hashpartitioning\(orderid#\d+L, mealid", plan)


def test_a_pair_of_dishes_reaches_every_block_that_suggests_one_of_them(spark):
    contents = spark.createDataFrame([([5, 6, 7],), ([6, 5],), ([8],)], "meals array<bigint>")
    pairs = recommendations.ordered_together(contents)
    assert sorted(map(tuple, pairs.collect())) == [(5, 6, 2), (5, 7, 1), (6, 7, 1)]
    for blocks in (1, 2, 50):
        rows = recommendations._block_tables(pairs, blocks).collect()
        ways = [(r.meal, r.other, r.orders) for r in rows] + [(r.other, r.meal, r.orders) for r in rows if r.both]
        assert sorted(ways) == [(5, 6, 2), (5, 7, 1), (6, 5, 2), (6, 7, 1), (7, 5, 1), (7, 6, 1)]
        assert blocks > 1 or len(rows) == 3


def _squared_error(rows, forecast) -> float:
    return sum((forecast(r) - r.actual) ** 2 for r in rows)


def test_forecast_beats_last_week_and_ignores_later_orders(spark, data_root, tmp_path):
    base, cut = f"{data_root}/sf0.01", str(tmp_path)
    rows = planning.forecast_order_demand(spark, base).collect()
    assert len(rows) == 744 and all(r.forecast >= 0 for r in rows)
    orders = read_table(spark, base, "food_order").dropDuplicates(["id"])
    week = dt.timedelta(days=7)
    before = {(r.day, r.hour): r.orders for r in forecasts.hourly_orders(orders, dt.date(2023, 11, 24), dt.date(2024, 1, 1)).collect()}
    assert _squared_error(rows, lambda r: r.forecast) < 0.6 * _squared_error(rows, lambda r: before.get((r.day - week, r.hour), 0))
    orders.where("createdat < '2023-12-01'").write.parquet(f"{cut}/food_order.parquet")
    alone = planning.forecast_order_demand(spark, cut).collect()
    assert [r.forecast for r in alone] == pytest.approx([r.forecast for r in rows]) and not any(r.actual for r in alone)


@pytest.mark.parametrize("days,total", [(0, 0.0), (1, 6.0)])
def test_forecast_from_hardly_any_history(spark, days, total):
    history = spark.createDataFrame([(dt.date(2023, 11, 30), 12, 3)] * days, "day date, hour int, orders bigint")
    rows = forecasts.forecast_orders(history, dt.date(2023, 12, 1), dt.date(2023, 12, 3)).collect()
    assert len(rows) == 48 and sum(r.forecast for r in rows) == pytest.approx(total)


def test_returning_customers_are_predicted_better_than_by_their_share(spark, data_root, tmp_path):
    base, cut = f"{data_root}/sf0.01", str(tmp_path)
    rows = planning.predict_returning_customers(spark, base).collect()
    orders = read_table(spark, base, "food_order").dropDuplicates(["id"])
    november = returning.returned(orders.where("createdat < '2023-11-01'").select("customerid").distinct(), orders,
                                  dt.date(2023, 11, 1), dt.date(2023, 12, 1))
    share = november.agg(F.avg(F.col("returned").cast("int"))).first()[0]
    assert len({r.customerid for r in rows}) == len(rows) == orders.where("createdat < '2023-12-01'").select("customerid").distinct().count()
    assert sum((r.probability - r.returned) ** 2 for r in rows) < 0.9 * sum((share - r.returned) ** 2 for r in rows)
    orders.where("createdat < '2023-12-01'").write.parquet(f"{cut}/food_order.parquet")
    alone = {r.customerid: r for r in planning.predict_returning_customers(spark, cut).collect()}
    assert not any(r.returned for r in alone.values())
    assert all(alone[r.customerid].probability == pytest.approx(r.probability, abs=1e-6) for r in rows)


@pytest.mark.parametrize("days", [[], [dt.datetime(2023, 11, 5)], [dt.datetime(2023, 10, 5)], [dt.datetime(2023, 10, 5), dt.datetime(2023, 11, 5)]])
def test_prediction_from_hardly_any_orders(spark, days):
    order = spark.createDataFrame([(1, day) for day in days], "customerid bigint, createdat timestamp_ntz")
    rows = returning.predict_returning(order, dt.date(2023, 11, 1), dt.date(2023, 12, 1)).collect()
    assert len(rows) == bool(days) and all(0 <= r.probability <= 1 for r in rows)
