"""The current status of every order, kept up to date from the stream of status changes.

Changes arrive in any order and batching, some more than once and some very
late. The stream keeps one row of state per order: its latest change by the
time of the change, not of its arrival. Each micro-batch gives out the rows of
the orders that it touched, and these replace the orders' earlier rows.

The rows of a micro-batch go to a folder of their own, which a batch repeated after
a failure or a restart overwrites with the same rows. Readers take the latest
row per order over all folders, so a change is never lost and an older one
never wins, however the stream was stopped. There is no watermark, since a
change counts however late it comes; on large streams the state belongs in the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from larder.session import fresh_path
from larder.streaming.orders import BATCH_COLUMN, run_to_end

STATUS_LOG_SCHEMA = T.StructType([T.StructField("orderid", T.LongType()), T.StructField("status", T.IntegerType()),
                                  T.StructField("changedat", T.TimestampNTZType())])


def latest_status(changes: DataFrame) -> DataFrame:
    """(orderid, status, changedat): each order's change with the latest time; at equal times, the greatest status."""
    latest = changes.groupBy("orderid").agg(F.max(F.struct("changedat", "status")).alias("latest"))
    return latest.select("orderid", "latest.status", "latest.changedat")


def start_status_updates(spark: SparkSession, source_dir: str, target_path: str, checkpoint_path: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from files of status changes under ``source_dir`` into the table at ``target_path``.

    Read the table with :func:`current_statuses`. ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(STATUS_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def replace_rows(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{target_path}/{BATCH_COLUMN}={batch_id}")

    writer = (latest_status(reader.parquet(source_dir)).writeStream.outputMode("update").foreachBatch(replace_rows)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_statuses(spark: SparkSession, target_path: str) -> DataFrame:
    """(orderid, status, changedat): the present row of every order that the stream has seen."""
    return latest_status(spark.read.schema(STATUS_LOG_SCHEMA).parquet(target_path))


def order_status_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the status log of ``base_dir`` as a stream to its end; returns every order's current status."""
    target, checkpoint = fresh_path(spark, "order-statuses"), fresh_path(spark, "order-statuses-checkpoint")
    # As a pattern, the path can be one file or a folder of files.
    run_to_end(start_status_updates(spark, f"{base_dir.rstrip('/')}/order_status_log.parque[t]", target, checkpoint))
    return current_statuses(spark, target)
