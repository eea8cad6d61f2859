"""What each dish adds to the rating of the orders that hold it."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, functions as F

# How strongly effects are drawn to 0: in squared rating points, per squared effect.
PENALTY = 10.0


def meal_rating_effects(feedback: DataFrame, basket: DataFrame, meal: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """(mealid, name, orders, rating): the rating to expect for an order of each meal alone.

    An order's rating is explained as a base plus the effects of its different
    meals: the numbers with the least sum of squared errors over all rated orders plus
    ``penalty`` times the squared effects. So a dish isn't blamed for those that it is
    ordered with. ``feedback`` must hold each order once; lines of unknown meals don't count.
    Only the list of rated meals and their effects pass through the driver, as many as the menu has.
    """
    rated = basket.select("orderid", "mealid").distinct().join(meal.select(F.col("id").alias("mealid")), "mealid", "left_semi") \
        .join(feedback.select("orderid", F.col("orderrating").cast("double").alias("label")), "orderid")
    counts = rated.groupBy("mealid").agg(F.count("*").alias("orders"))
    meals = [r["mealid"] for r in counts.select("mealid").orderBy("mealid").collect()]
    orders = rated.groupBy("orderid").agg(F.first("label").alias("label"), F.collect_list(F.col("mealid").cast("string")).alias("meals"))
    n, spread, mean = orders.agg(F.count("*"), F.stddev_pop("label"), F.avg("label")).first()
    if spread:
        vectors = CountVectorizerModel.from_vocabulary([str(m) for m in meals], "meals", "features").transform(orders)
        # The regression takes its penalty per order and in units of the label's spread.
        fit = LinearRegression(regParam=penalty / n * spread, standardization=False, tol=1e-12, maxIter=1000).fit(vectors)
        ratings = [float(fit.intercept + effect) for effect in fit.coefficients.toArray()]
    else:  # all ratings are alike, or there are none
        ratings = [mean] * len(meals)
    found = feedback.sparkSession.createDataFrame(list(zip(meals, ratings)), "mealid bigint, rating double")
    names = meal.select(F.col("id").alias("mealid"), "name")
    return counts.join(found, "mealid").join(names, "mealid").select("mealid", "name", "orders", "rating")
