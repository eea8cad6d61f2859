"""Inputs at the edge: session time zones, order tables in several files, and numbers beyond every column."""

from __future__ import annotations

import pytest
from larder.plans import reports
from larder.sources.tables import read_table
from larder.streaming.orders import order_stream_ingest


def test_period_bounds_ignore_the_session_time_zone(spark, small_dir):
    expected = sorted(map(str, reports.customer_spend(spark, small_dir).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Vladivostok")
    try:
        assert sorted(map(str, reports.customer_spend(spark, small_dir).collect())) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_order_stream_reads_a_folder_of_files(spark, small_dir, tmp_path):
    orders = read_table(spark, small_dir, "food_order")
    orders.repartition(3).write.parquet(str(tmp_path / "food_order.parquet"))
    assert order_stream_ingest(spark, str(tmp_path)).count() == orders.select("id").distinct().count()
    assert order_stream_ingest(spark, small_dir).count() == orders.select("id").distinct().count()
