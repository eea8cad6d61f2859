"""Sorted extracts keep every row, stay sorted, and split a very frequent key over several files."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from larder.operators.layout import write_clustered


def test_hot_key_is_split_and_rows_are_kept(spark):
    # A third of the rows carry one star value, and many of those rows are identical.
    rows = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.col("id") % 97).alias("stars"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("courier"),
        (F.col("id") % 7).alias("rating"))
    path = os.path.join(tempfile.mkdtemp(prefix="extract-"), "out")
    # Small test data would otherwise be coalesced into one partition, which
    # hides how the range boundaries split the frequent key.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        back = write_clustered(rows.repartition(8), path, ["stars"], include=["courier", "rating"])
    finally:
        spark.conf.set(key, before)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rows.collect())
    files = sorted(glob.glob(os.path.join(path, "*.parquet")))
    holding_hot = 0
    for f in files:
        stars = pq.read_table(f).column("stars").to_pylist()
        assert stars == sorted(stars)
        holding_hot += 5 in stars
    assert holding_hot > 1
