"""Per-batch hooks of a stream: user transforms, per-batch counts, partition profiles.

``foreachBatch`` hands every micro-batch to a function as an ordinary DataFrame,
so any batch operator (joins with static tables, sorts, limits) can run on it.
Each hook writes its result to the partition ``batch_id=<id>`` with dynamic
overwrite, so a replayed batch replaces its earlier output.

Micro-batches are cut by the engine, not by arrival ticks: one batch may hold
many ticks and one tick may be split over two batches. Per-tick results are
therefore written per (batch, tick) and summed by tick when read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.time import tick_of
from streamtally.operators.spread import spread_report, spread_ticks
from streamtally.plans.words import occurrences, per_batch_counts, text_lines
from streamtally.session import new_run_folder, use_utc
from streamtally.sources.lookup import parse_lookup_lines
from streamtally.sources.tables import read_table, read_table_stream
from streamtally.streaming.runner import run_available_now

Transform = Callable[[DataFrame], DataFrame]


class TransformSink:
    """Apply ``transform`` to every micro-batch and store its result under ``root``."""

    def __init__(self, transform: Transform, root: str):
        self.transform = transform
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.transform(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.root}/batches")
        )


def run_per_batch(
    stream: DataFrame, transform: Transform, root: str, timeout_s: int = 3600
) -> None:
    writer = stream.writeStream.foreachBatch(TransformSink(transform, root))
    run_available_now(writer, f"{root.rstrip('/')}/_checkpoint", timeout_s)


def batch_results(spark: SparkSession, root: str, schema) -> DataFrame:
    """Everything the per-batch hook wrote under ``root``, with its ``batch_id``."""
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/batches")
    except AnalysisException as error:
        # No batch was written yet, or only batches without rows.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def labelled_counts(labels: DataFrame) -> Transform:
    """A per-batch transform: count the batch's words per tick and join the labels."""

    def transform(batch: DataFrame) -> DataFrame:
        counts = per_batch_counts(occurrences(text_lines(batch)))
        return counts.join(labels, on="word", how="inner").select("tick", "word", "line_no", "n", "label")

    return transform


def transform_each_batch(
    spark: SparkSession, folder: str, transform: Transform | None = None
) -> DataFrame:
    """Apply ``transform`` to each micro-batch of the text topic and return every
    batch's result with its ``batch_id``; by default the batch's word counts
    joined with the label lookup."""
    use_utc(spark)
    if transform is None:
        labels, _ = parse_lookup_lines(read_table(spark, folder, "lookup_lines"))
        transform = labelled_counts(labels)
    root = new_run_folder(spark, "transform_each_batch")
    stream = read_table_stream(spark, folder, "text_messages")
    run_per_batch(stream, transform, root)
    return batch_results(spark, root, "batch_id bigint")


def word_count_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per 2-second tick, delivered batch by batch from a stream of the
    text topic; ticks split over micro-batches are summed when read."""
    use_utc(spark)
    root = new_run_folder(spark, "word_count_per_batch")
    stream = read_table_stream(spark, folder, "text_messages")
    run_per_batch(stream, lambda b: per_batch_counts(occurrences(text_lines(b))), root)
    written = batch_results(spark, root, "tick bigint, word string, n bigint, batch_id bigint")
    return written.groupBy("tick", "word").agg(F.sum("n").alias("n"))


def spanned_counts(batch: DataFrame) -> DataFrame:
    """A per-batch transform: word counts of the whole batch and the arrival ticks it spans."""
    ticks = batch.select(tick_of("broker_ts").alias("tick"))
    counts = occurrences(text_lines(batch)).groupBy("word").agg(F.count("*").alias("n"))
    return counts.withColumns(
        {"first_tick": ticks.agg(F.min("tick")).scalar(), "last_tick": ticks.agg(F.max("tick")).scalar()}
    )


def word_count_per_stream_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per micro-batch of the engine, to compare its batches with arrival ticks."""
    use_utc(spark)
    root = new_run_folder(spark, "word_count_per_stream_batch")
    run_per_batch(read_table_stream(spark, folder, "text_messages"), spanned_counts, root)
    written = batch_results(spark, root, "word string, n bigint, first_tick bigint, last_tick bigint, batch_id bigint")
    return written.select(F.col("batch_id").cast("bigint").alias("batch_id"), "word", "n", "first_tick", "last_tick")


def partition_profile(partitions: int) -> Transform:
    """A per-batch transform: spread each tick of the batch evenly over ``partitions`` and
    report how many partitions hold its rows and how many rows these have."""

    def transform(batch: DataFrame) -> DataFrame:
        return spread_report(spread_ticks(batch.select(tick_of("broker_ts").alias("tick")), partitions))

    return transform


def batch_partition_profile(spark: SparkSession, folder: str, partitions: int = 5) -> DataFrame:
    """For every micro-batch of the text topic and every tick in it, the partitions
    its lines occupy after spreading each tick over ``partitions``, with the least and most lines of one."""
    use_utc(spark)
    root = new_run_folder(spark, "batch_partition_profile")
    stream = read_table_stream(spark, folder, "text_messages")
    run_per_batch(stream, partition_profile(partitions), root)
    return batch_results(spark, root, "tick bigint, partitions bigint, rows bigint, fewest bigint, most bigint, batch_id bigint")


def console_preview(stream: DataFrame, rows: int = 10, every: str = "2 seconds"):
    """Print up to ``rows`` rows of every micro-batch's result, as a live preview.

    Returns the running query; the console sink collects each batch's first rows
    to the driver, so it is meant for watching a job, not for delivering it.
    """
    return (
        stream.writeStream.format("console")
        .option("numRows", int(rows))
        .option("truncate", "false")
        .trigger(processingTime=every)
        .start()
    )
