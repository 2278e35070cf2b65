"""Streams that land records as tables: topic values, device quarantine, republication.

These are append-only: every input record gives at most one output row, and the
Parquet file sink commits each micro-batch's files in its own log, so a replayed
batch is written once. A restart on the same checkpoint resumes at the first
file (or offset) not yet committed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.plans.devices import typed_lines
from streamtally.plans.feeds import AD_TOPICS, COPIES, message_values, replicate, status_json
from streamtally.session import new_run_folder, use_utc
from streamtally.sources.tables import read_table, read_table_stream
from streamtally.streaming.runner import run_available_now


def run_to_table(stream: DataFrame, root: str, timeout_s: int = 3600) -> DataFrame:
    """Append ``stream`` to the Parquet table ``<root>/table`` and return the table."""
    writer = stream.writeStream.format("parquet").option("path", f"{root}/table").outputMode("append")
    run_available_now(writer, f"{root}/_checkpoint", timeout_s)
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{root}/table")


def topic_message_values(
    spark: SparkSession, folder: str, topics: Sequence[str] = AD_TOPICS
) -> DataFrame:
    """Values of every message of ``topics`` as text, read as a stream from the
    earliest landed file and written to a table."""
    use_utc(spark)
    stream = message_values(read_table_stream(spark, folder, "ad_messages"), topics)
    return run_to_table(stream, new_run_folder(spark, "topic_message_values"))


def device_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed device lines that are not one JSON object, streamed into a quarantine table."""
    use_utc(spark)
    lines = read_table_stream(spark, folder, "device_lines")
    rejected = typed_lines(lines).where(~F.col("usable")).select(
        "file_name", "line_no", "landed_at", "body"
    )
    return run_to_table(rejected, new_run_folder(spark, "device_rejects"))


def publish_statuses(statuses: DataFrame, path: str, copies: int = COPIES) -> None:
    """Write every status as a JSON message ``copies`` times, without a key, to the
    folder ``path`` standing in for a topic.

    The statuses are spread over every core, and over no fewer tasks than read them, before they are copied: the shuffle
    moves the input once, and the ``copies``-fold output is produced and written
    by all tasks instead of the few that read the input. Copies of one status are
    written next to each other and compressed with zstd. It stores a copy in next to
    no space even where a file holds too many different statuses for a dictionary.
    """
    tasks = max(statuses.sparkSession.sparkContext.defaultParallelism, statuses.rdd.getNumPartitions())
    spread = status_json(statuses).repartition(tasks)
    messages = replicate(spread, copies).select(
        "status_id",
        F.col("copy").cast("int").alias("copy"),
        F.lit(None).cast("binary").alias("key"),
        "value",
    )
    messages.write.option("compression", "zstd").mode("overwrite").parquet(path)


def status_republish(spark: SparkSession, folder: str, copies: int = COPIES) -> DataFrame:
    """Publish every status ``copies`` times to a folder and return what was published."""
    use_utc(spark)
    path = new_run_folder(spark, "status_republish") + "/topic"
    publish_statuses(read_table(spark, folder, "status_feed"), path, copies)
    return spark.read.parquet(path)
