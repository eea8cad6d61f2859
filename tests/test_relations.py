"""Copies collapse to one row per key."""

from __future__ import annotations

from larder.operators.relations import one_per_key


def test_one_per_key_keeps_one_copy(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c")], "id bigint, v string")
    got = sorted((tuple(r) for r in one_per_key(df, "id").collect()), key=str)
    assert got == sorted([(None, "c"), (1, "a"), (2, "b")], key=str)
