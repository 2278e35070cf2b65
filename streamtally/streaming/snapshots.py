"""Complete-mode results, kept as whole-table snapshots.

A complete-mode aggregation emits its whole result table at every trigger. The
sink writes each trigger's table to the partition ``batch_id=<id>`` (replacing
it if the batch is replayed), and readers take the newest complete snapshot.
Older snapshots stay readable for audits and can be removed by retention.

Aggregations here keep state for every key and window, as late data must always
update old windows: no watermark, so state grows with the number of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.plans.devices import readings, typed_lines, window_counts
from streamtally.plans.words import occurrences, text_lines
from streamtally.session import new_run_folder, use_utc
from streamtally.sources.tables import read_table_stream, read_written
from streamtally.streaming.runner import run_available_now


class SnapshotSink:
    """``foreachBatch`` sink storing each trigger's complete table under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, table: DataFrame, batch_id: int) -> None:
        (
            table.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.root}/snapshots")
        )


def latest_snapshot(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest complete table written by ``SnapshotSink`` under ``root``."""
    path = f"{root.rstrip('/')}/snapshots"
    stored = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    all_snapshots = read_written(spark, path, stored)
    newest = all_snapshots.agg(F.max("batch_id")).scalar()
    return all_snapshots.where(F.col("batch_id") == newest).drop("batch_id")


def run_complete(result: DataFrame, root: str, timeout_s: int = 3600) -> None:
    writer = result.writeStream.outputMode("complete").foreachBatch(SnapshotSink(root))
    run_available_now(writer, f"{root.rstrip('/')}/_checkpoint", timeout_s)


def device_activity_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming event-time window counts per device over landed device files."""
    use_utc(spark)
    lines = read_table_stream(spark, folder, "device_lines", max_files_per_trigger)
    return window_counts(readings(lines), "eventTime")


def device_activity_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Device window counts from a complete-mode stream over the landed files."""
    root = new_run_folder(spark, "device_activity_event_time")
    result = device_activity_stream(spark, folder)
    run_complete(result, root)
    return latest_snapshot(spark, root, result.schema)


def word_count_running_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming all-time word counts over the landed text topic."""
    use_utc(spark)
    messages = read_table_stream(spark, folder, "text_messages", max_files_per_trigger)
    return occurrences(text_lines(messages)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """All-time word counts as the complete table of a running stream."""
    root = new_run_folder(spark, "word_count_running")
    result = word_count_running_stream(spark, folder)
    run_complete(result, root)
    return latest_snapshot(spark, root, result.schema)


def device_activity_processing_time(
    spark: SparkSession, folder: str, wall_clock: bool = False
) -> DataFrame:
    """Device counts in sliding windows of the processing time, from a complete-mode
    stream. The clock that stamps a line is its file's landing time, injected so
    that replays give the same windows; ``wall_clock`` stamps each micro-batch
    with the current time instead, as a live job without landing times would."""
    use_utc(spark)
    root = new_run_folder(spark, "device_activity_processing_time")
    lines = read_table_stream(spark, folder, "device_lines")
    clock = F.current_timestamp() if wall_clock else F.col("landed_at")
    stamped = typed_lines(lines).where("usable").withColumn("processing_time", clock)
    result = window_counts(stamped, "processing_time")
    run_complete(result, root)
    return latest_snapshot(spark, root, result.schema)
