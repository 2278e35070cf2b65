"""The current state of every device, kept as a table that each micro-batch updates.

The table has one row per device: its latest reading by the time it was taken, whatever the order in
which files land. Every batch merges its own latest readings into the table that the batch before
left, and writes the result under its own id, so a replayed batch writes the same table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.plans.devices import readings
from streamtally.session import new_run_folder, use_utc
from streamtally.sources.tables import read_table_stream, read_written
from streamtally.streaming.runner import run_available_now

#: The greatest row by these columns, in this order, is a device's current one.
LATEST = ["eventTime", "landed_at", "file_name", "line_no", "signal"]
STATE = "deviceId bigint, eventTime timestamp, landed_at timestamp, file_name string, line_no int, signal bigint, batch_id bigint"


def _latest(rows: DataFrame) -> DataFrame:
    """One row per device: its greatest by ``LATEST``, found map-side first."""
    return rows.groupBy("deviceId").agg(F.max(F.struct(*LATEST)).alias("row")).select("deviceId", "row.*")


def _table(spark: SparkSession, root: str, before_batch: int | None = None) -> DataFrame:
    stored = read_written(spark, f"{root.rstrip('/')}/devices", STATE)
    if before_batch is not None:
        stored = stored.where(F.col("batch_id") < before_batch)
    return stored.where(F.col("batch_id") == stored.agg(F.max("batch_id")).scalar()).drop("batch_id")


class CurrentStateSink:
    """``foreachBatch`` sink that keeps the latest reading of each device under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        new = _latest(readings(lines).where("deviceId is not null").select("deviceId", *LATEST))
        merged = _latest(_table(lines.sparkSession, self.root, batch_id).unionByName(new))
        (
            merged.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.root}/devices")
        )


def run_current_state(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the table under ``root`` up to date with the device files landed in ``folder`` and return it.
    Run it again with the same ``root`` to resume."""
    use_utc(spark)
    stream = read_table_stream(spark, folder, "device_lines", max_files_per_trigger)
    run_available_now(stream.writeStream.foreachBatch(CurrentStateSink(root)), f"{root}/_checkpoint")
    return _table(spark, root).select("deviceId", "eventTime", "signal", "landed_at")


def device_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """One row per device with its latest reading; readings that land late never overwrite it."""
    return run_current_state(spark, folder, new_run_folder(spark, "device_current_state"))
