"""The order streams ingest each order once across files, re-sent copies, stops and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from larder.streaming import orders as streams
from tests.oracle import compare


def _write_parts(src: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(folder, f"orders-{i:02d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def test_ingest_survives_restart_and_resent_files(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    src = os.path.join(small_dir, "food_order.parquet")
    _write_parts(src, landing, 3)
    target, totals, checkpoint = (os.path.join(work, d) for d in ("target", "totals", "checkpoint"))

    # First run: one file per micro-batch, stopped after all present files.
    streams.run_to_end(streams.start_order_ingest(spark, landing, target, checkpoint, totals,
                                                  max_files_per_trigger=1))
    # More files arrive, one of them re-sending the first third of the orders.
    table = pq.read_table(src)
    pq.write_table(table.slice(0, table.num_rows // 3), os.path.join(landing, "orders-resent.parquet"))
    pq.write_table(table, os.path.join(landing, "orders-again.parquet"))
    # Restart from the same checkpoint.
    streams.run_to_end(streams.start_order_ingest(spark, landing, target, checkpoint, totals,
                                                  max_files_per_trigger=2))
    # A restart with nothing new changes nothing.
    streams.run_to_end(streams.start_order_ingest(spark, landing, target, checkpoint, totals))

    ingested = streams.read_ingested(spark, target)
    assert ingested.count() == ingested.select("id").distinct().count()
    compare(ingested, "SELECT DISTINCT * FROM food_order", small_dir)
    compare(streams.daily_totals(spark, totals),
            "WITH o AS (SELECT DISTINCT id, createdat, totalprice FROM food_order) "
            "SELECT CAST(createdat AS DATE) AS day, COUNT(*) AS orders, "
            "CAST(SUM(totalprice) AS DECIMAL(28, 2)) AS revenue FROM o GROUP BY 1", small_dir)


def test_replayed_batch_is_idempotent(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-replay-")
    orders = spark.read.parquet(os.path.join(small_dir, "food_order.parquet")).dropDuplicates(["id"])
    target = os.path.join(work, "target")
    handle = streams._process(target, os.path.join(work, "totals"))
    # Batches reach the handler already reduced to orders not seen before.
    first, second = orders.where("id % 2 = 0"), orders.where("id % 2 = 1")
    handle(first, 0)
    handle(second, 1)
    handle(second, 1)  # the same batch replayed after a failure
    ingested = streams.read_ingested(spark, target)
    assert ingested.count() == orders.count()
    totals = streams.daily_totals(spark, os.path.join(work, "totals"))
    assert totals.agg({"orders": "sum"}).first()[0] == orders.count()


def test_stream_drops_copies_within_one_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-copies-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    table = pq.read_table(os.path.join(small_dir, "food_order.parquet"))
    pq.write_table(table, os.path.join(landing, "a.parquet"))
    pq.write_table(table, os.path.join(landing, "b.parquet"))
    target, checkpoint = os.path.join(work, "target"), os.path.join(work, "checkpoint")
    streams.run_to_end(streams.start_order_ingest(spark, landing, target, checkpoint))
    ingested = streams.read_ingested(spark, target)
    assert ingested.count() == ingested.select("id").distinct().count()
    compare(ingested, "SELECT DISTINCT * FROM food_order", small_dir)
