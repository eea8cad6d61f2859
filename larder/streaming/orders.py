"""Order stream jobs: exactly-once ingest of arriving order files and running daily totals.

Order files arrive in any order and batching, and an order may be re-sent
(identical copies), even far apart. Both jobs are one Structured Streaming
query over the files, read with the declared schema:

1. the stream drops rows without an id and keeps the first row per order id
   with ``dropDuplicates``: the ids seen so far live in the query's state
   store, hash-partitioned by id and saved with every checkpoint, so a copy
   sent any time later is recognized by one keyed lookup, not a table scan;
2. each micro-batch's new orders are written to the target folder
   ``ingest_batch=<id>``, and their per-day counts and sums to the totals
   folder of the same batch id, both overwriting that one folder.

After a stop or a failure, a batch is replayed from the checkpoint with the
same files and the state as it was before the batch, so it yields the same
rows and overwrites its own folders: nothing is lost or counted twice. No
watermark is used, since a copy may come arbitrarily late; the state holds
only ids, and on large streams it belongs in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps it on local
disk with its snapshots in the checkpoint folder. A late order counts in the
day of its own ``createdat``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from larder.schema import FOOD_ORDER
from larder.session import fresh_path

BATCH_COLUMN = "ingest_batch"
_TARGET_SCHEMA = T.StructType([*FOOD_ORDER.schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])


def daily_deltas(orders: DataFrame) -> DataFrame:
    """Per-day order count, revenue sum and count of priced orders for a set of new orders."""
    return orders.groupBy(F.to_date("createdat").alias("day")).agg(
        F.count("*").alias("orders"), F.sum("totalprice").alias("revenue"),
        F.count("totalprice").alias("priced"))


def _process(target_path: str, totals_path: str | None):
    def handle(fresh: DataFrame, batch_id: int) -> None:
        fresh = fresh.persist()
        try:
            fresh.write.mode("overwrite").parquet(f"{target_path}/{BATCH_COLUMN}={batch_id}")
            if totals_path is not None:
                daily_deltas(fresh).write.mode("overwrite").parquet(f"{totals_path}/{BATCH_COLUMN}={batch_id}")
        finally:
            fresh.unpersist()
    return handle


def start_order_ingest(spark: SparkSession, source_dir: str, target_path: str, checkpoint_path: str,
                       totals_path: str | None = None, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream from order files under ``source_dir`` into ``target_path``.

    ``file_glob`` limits the files read (for a folder that also holds other
    tables); ``max_files_per_trigger`` bounds each micro-batch. With
    ``totals_path`` the stream also records per-day deltas for
    :func:`daily_totals`.
    """
    reader = spark.readStream.schema(FOOD_ORDER.schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir).where(F.col("id").isNotNull()).dropDuplicates(["id"])
    writer = (stream.writeStream.foreachBatch(_process(target_path, totals_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, target_path: str) -> DataFrame:
    """The ingested order table: one row per distinct order id."""
    return spark.read.schema(_TARGET_SCHEMA).parquet(target_path) \
                .select(*FOOD_ORDER.column_names)


def daily_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """(day, orders, revenue): running daily totals from the recorded per-batch deltas."""
    deltas = spark.read.parquet(totals_path)
    return deltas.groupBy("day").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.when(F.sum("priced") > 0, F.sum("revenue")).cast("decimal(28,2)").alias("revenue"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream to process every file present at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _orders_of(base_dir: str) -> str:
    """The order table of ``base_dir`` as a pattern, which a stream reads whether it is one file or a folder of files."""
    return f"{base_dir.rstrip('/')}/food_order.parque[t]"


def order_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the order file of ``base_dir`` as a stream, each order once; returns the target table."""
    target, checkpoint = fresh_path(spark, "orders-ingested"), fresh_path(spark, "orders-ingest-checkpoint")
    run_to_end(start_order_ingest(spark, _orders_of(base_dir), target, checkpoint))
    return read_ingested(spark, target)


def order_stream_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running daily order counts and revenue over the order stream of ``base_dir``."""
    target, totals = fresh_path(spark, "orders-ingested"), fresh_path(spark, "orders-daily")
    checkpoint = fresh_path(spark, "orders-daily-checkpoint")
    run_to_end(start_order_ingest(spark, _orders_of(base_dir), target, checkpoint, totals_path=totals))
    return daily_totals(spark, totals)
