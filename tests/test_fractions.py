"""Fractions held as text are judged on their digits, before any rounding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder.operators.audits import text_percent_problem


@pytest.mark.parametrize("text,problem", [
    ("0.15", None), (" 1.000 ", None), ("-0.0", None), ("+001", None), (".5", None), ("0", None),
    ("1.0000000000000000000001", "above_one"), ("15", "above_one"), ("002", "above_one"), ("10", "above_one"),
    ("-0.0000000000000000000001", "below_zero"), ("-3", "below_zero"), ("0,15", "not_a_number"), (None, "null")])
def test_problem_of_text(spark, text, problem):
    row = spark.range(1).select(F.lit(text).cast("string").alias("t"))
    assert row.select(text_percent_problem(F.col("t"))).first()[0] == problem
