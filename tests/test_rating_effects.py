"""Effects of dishes on ratings against the solved normal equations."""

from __future__ import annotations

import numpy as np
import pytest

from larder.operators.rating_effects import meal_rating_effects
from larder.plans import reports
from larder.sources.tables import read_table


def test_effects_solve_the_least_squares(spark, small_dir):
    known = {r.id for r in read_table(spark, small_dir, "meal").collect()}
    ratings = {r.orderid: r.orderrating for r in read_table(spark, small_dir, "feedback").collect()}
    held = {(r.orderid, r.mealid) for r in read_table(spark, small_dir, "basket").collect() if r.mealid in known and r.orderid in ratings}
    orders, meals = sorted({o for o, _ in held}), sorted({m for _, m in held})
    x = np.zeros((len(orders), len(meals) + 1))
    x[:, -1] = 1
    for o, m in held:
        x[orders.index(o), meals.index(m)] = 1
    penalty = np.diag([10.0] * len(meals) + [0.0])
    want = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([ratings[o] for o in orders], dtype=float))
    got = {r.mealid: (r.orders, r.rating) for r in reports.meal_rating_effects(spark, small_dir).collect()}
    assert set(got) == set(meals)
    for i, m in enumerate(meals):
        assert got[m] == (x[:, i].sum(), pytest.approx(want[-1] + want[i], abs=1e-7))


@pytest.mark.parametrize("ratings", [[], [4], [4, 4]])
def test_equal_ratings_have_no_effects(spark, ratings):
    feedback = spark.createDataFrame([(i, r) for i, r in enumerate(ratings)], "orderid bigint, orderrating int")
    basket = spark.createDataFrame([(0, 1), (1, 1), (1, 2), (1, 9)], "orderid bigint, mealid bigint")
    meal = spark.createDataFrame([(1, "Soup"), (2, "Salad")], "id bigint, name string")
    got = sorted(map(tuple, meal_rating_effects(feedback, basket, meal).collect()))
    assert got == [[], [(1, "Soup", 1, 4.0)], [(1, "Soup", 2, 4.0), (2, "Salad", 1, 4.0)]][len(ratings)]
