"""Per-tick key counts kept by a stream, for windowed and cumulative reports.

Trailing windows over arrival ticks (the top hashtags of the last 60 seconds,
word counts of the last 10 minutes) and cumulative totals all derive from one
small table: how often each key occurred in each tick. The stream keeps exactly
that: every micro-batch counts its keys per tick (pre-aggregated before the
shuffle) and writes them, with the batch's smallest and largest tick, to the
partition ``batch_id=<id>``, replacing it if the batch is replayed. A restart
resumes from the checkpoint and only new batches are added.

``compact`` folds the batches into a snapshot, so that reports read one
snapshot and the few batches written after it.

Reports are then read from the stored counts with the same operators as the
table forms: a tick split across two micro-batches is summed on read, and the
counts of the last 30 or 300 ticks are re-aggregated at every tick, which is
what the "inverse reduce" of a sliding window keeps incrementally.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.time import tick_of
from streamtally.operators.ranking import rank_within
from streamtally.operators.trailing import dense_running_sum, trailing_window
from streamtally.plans.trending import HEADER, LINE, TOP, WINDOW_TICKS, status_tags, status_ticks, topic_tags
from streamtally.plans.words import LONG_TRAILING_TICKS, occurrences, text_lines
from streamtally.session import new_run_folder, use_utc
from streamtally.sources.tables import read_table_stream, read_written
from streamtally.streaming.runner import run_available_now

Extract = Callable[[DataFrame], DataFrame]

COUNTS = T.StructType(
    [
        T.StructField("tick", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
BOUNDS = T.StructType(
    [
        T.StructField("lo", T.LongType()),
        T.StructField("hi", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


class TickCountSink:
    """``foreachBatch`` sink: per-tick key counts and tick bounds of each batch.

    ``keys`` maps a batch to ``(tick, key)`` rows; ``ticks`` maps it to the
    ``tick`` of every record, keys or not, so that the range of reported ticks
    covers records without keys too.
    """

    def __init__(self, keys: Extract, ticks: Extract, root: str):
        self.keys = keys
        self.ticks = ticks
        self.root = root.rstrip("/")

    def _write(self, df: DataFrame, name: str) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.root}/{name}")
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        bid = F.lit(batch_id).cast("bigint").alias("batch_id")
        counts = self.keys(batch).groupBy("tick", "key").agg(F.count(F.lit(1)).alias("n"))
        self._write(counts.select("tick", "key", "n", bid), "counts")
        bounds = self.ticks(batch).agg(F.min("tick").alias("lo"), F.max("tick").alias("hi"))
        self._write(bounds.where(F.col("lo").isNotNull()).select("lo", "hi", bid), "bounds")


def run_tick_counts(
    stream: DataFrame, keys: Extract, ticks: Extract, root: str, timeout_s: int = 3600
) -> None:
    writer = stream.writeStream.foreachBatch(TickCountSink(keys, ticks, root))
    run_available_now(writer, f"{root.rstrip('/')}/_checkpoint", timeout_s)


SNAPSHOT = T.StructType(
    [
        T.StructField("tick", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("through", T.LongType()),
    ]
)
SNAPSHOT_BOUNDS = T.StructType(
    [
        T.StructField("lo", T.LongType()),
        T.StructField("hi", T.LongType()),
        T.StructField("through", T.LongType()),
    ]
)


def _newest(spark: SparkSession, path: str, schema: T.StructType):
    snapshots = read_written(spark, path, schema)
    through = snapshots.agg(F.max("through")).scalar()
    return snapshots.where(F.col("through") == through).drop("through"), through


def _current(spark: SparkSession, root: str, name: str, schema: T.StructType, snapshot_schema: T.StructType,
             last_batch: int | None = None):
    """Rows of the newest compacted snapshot of ``name`` plus the batches written after
    it, up to ``last_batch``."""
    root = root.rstrip("/")
    snapshot, through = _newest(spark, f"{root}/compacted_{name}", snapshot_schema)
    newer = read_written(spark, f"{root}/{name}", schema).where(
        through.isNull() | (F.col("batch_id") > through)
    )
    if last_batch is not None:
        newer = newer.where(F.col("batch_id") <= last_batch)
    return snapshot.unionByName(newer.drop("batch_id"))


def stored_counts(spark: SparkSession, root: str, last_batch: int | None = None) -> DataFrame:
    """``(tick, key, n)`` over what the stream wrote under ``root``, up to ``last_batch``."""
    counts = _current(spark, root, "counts", COUNTS, SNAPSHOT, last_batch)
    return counts.groupBy("tick", "key").agg(F.sum("n").alias("n"))


def last_tick(spark: SparkSession, root: str):
    bounds = _current(spark, root, "bounds", BOUNDS, SNAPSHOT_BOUNDS)
    return bounds.agg(F.max("hi")).scalar()


def compact(spark: SparkSession, root: str) -> int | None:
    """Fold the per-batch counts and bounds under ``root`` into snapshots covering
    every batch so far; returns the batch id they cover through.

    A snapshot is the previous one plus the later batches, summed per (tick, key),
    in its own folder ``compacted_*/through=<id>``: rerunning it rewrites the
    same rows. Older snapshots and batch partitions are left to retention.
    """
    root = root.rstrip("/")
    newest = read_written(spark, f"{root}/bounds", BOUNDS).agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    counts = stored_counts(spark, root, int(newest)).checkpoint(eager=True)
    counts.write.mode("overwrite").parquet(f"{root}/compacted_counts/through={int(newest)}")
    bounds = _current(spark, root, "bounds", BOUNDS, SNAPSHOT_BOUNDS, int(newest)).agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    bounds.checkpoint(eager=True).write.mode("overwrite").parquet(
        f"{root}/compacted_bounds/through={int(newest)}"
    )
    return int(newest)


# ---------------------------------------------------------------- jobs


def _status_keys(batch: DataFrame) -> DataFrame:
    return status_tags(batch).select("tick", F.col("tag").alias("key"))


def _status_ticks(batch: DataFrame) -> DataFrame:
    return status_ticks(batch).select("tick")


def _topic_keys(batch: DataFrame) -> DataFrame:
    return topic_tags(batch).select("tick", F.col("tag").alias("key"))


def _message_ticks(batch: DataFrame) -> DataFrame:
    return batch.select(tick_of("broker_ts").alias("tick"))


def _word_keys(batch: DataFrame) -> DataFrame:
    return occurrences(text_lines(batch)).select("tick", F.col("word").alias("key"))


def count_stream(spark: SparkSession, folder: str, table: str, keys: Extract, ticks: Extract, job: str) -> str:
    """Run the per-tick count stream over landed ``table`` into a fresh folder; return it."""
    use_utc(spark)
    root = new_run_folder(spark, job)
    run_tick_counts(read_table_stream(spark, folder, table), keys, ticks, root)
    return root


def top_hashtags(spark: SparkSession, root: str, k: int = TOP) -> DataFrame:
    """Top ``k`` tags of the last 30 ticks at every tick, from stored per-tick counts."""
    counts = trailing_window(stored_counts(spark, root), ["key"], WINDOW_TICKS, last_tick(spark, root))
    ranked = rank_within(counts, ["tick"], "n", "key", k)
    return ranked.select(
        "tick", F.col("position").cast("int").alias("position"), F.col("key").alias("tag"), "n"
    )


def trending_hashtags_statuses(spark: SparkSession, folder: str, k: int = TOP) -> DataFrame:
    """Every tick, the top ``k`` hashtags of the last 60 seconds, from a stream of statuses."""
    root = count_stream(spark, folder, "status_feed", _status_keys, _status_ticks, "trending_statuses")
    return top_hashtags(spark, root, k)


def trending_hashtags_topic(spark: SparkSession, folder: str, k: int = TOP) -> DataFrame:
    """Every tick, the top ``k`` hashtags of the last 60 seconds, from a stream of the text topic."""
    root = count_stream(spark, folder, "text_messages", _topic_keys, _message_ticks, "trending_topic")
    return top_hashtags(spark, root, k)


def word_count_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """At every tick, every word seen so far with its all-time total, from a stream
    of the text topic whose per-tick counts are the kept state."""
    root = count_stream(spark, folder, "text_messages", _word_keys, _message_ticks, "word_cumulative")
    dense = dense_running_sum(stored_counts(spark, root), ["key"], last_tick(spark, root), out_col="total")
    return dense.select("tick", F.col("key").alias("word"), "total")


def word_count_trailing_zeros(spark: SparkSession, folder: str) -> DataFrame:
    """At every tick, each word's count over the last 300 ticks, idle words at zero,
    from a stream of the text topic."""
    root = count_stream(spark, folder, "text_messages", _word_keys, _message_ticks, "word_trailing")
    dense = dense_running_sum(
        stored_counts(spark, root), ["key"], last_tick(spark, root), length=LONG_TRAILING_TICKS
    )
    return dense.select("tick", F.col("key").alias("word"), "n")


REPORT = "tick bigint, line_no int, line string, batch_id bigint"


class CurrentReportSink(TickCountSink):
    """Also replaces, at every batch, a report of the top keys of the last ticks.

    Only the counts of these ticks are read for it. A report is a partition of its
    own and readers take the newest, so none is ever seen half written.
    """

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        spark = batch.sparkSession
        now = last_tick(spark, self.root)
        recent = stored_counts(spark, self.root, batch_id).where(F.col("tick") > now - WINDOW_TICKS)
        totals = recent.groupBy("key").agg(F.sum("n").alias("n"))
        header = totals.agg(F.format_string(HEADER, F.count("*")).alias("line")).select(F.lit(0).alias("line_no"), "line")
        top = totals.orderBy(F.desc("n"), "key").limit(TOP)
        place = F.row_number().over(Window.orderBy(F.desc("n"), "key"))  # ten rows
        lines = top.select(place.alias("line_no"), F.format_string(LINE, "key", "n").alias("line"))
        report = header.unionByName(lines).withColumn("tick", now).where("tick is not null")
        self._write(report.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "report")


def current_report(spark: SparkSession, root: str) -> DataFrame:
    """The newest report under ``root``."""
    reports = read_written(spark, f"{root.rstrip('/')}/report", REPORT)
    return reports.where(F.col("batch_id") == reports.agg(F.max("batch_id")).scalar()).drop("batch_id")


def trending_report_current(spark: SparkSession, folder: str) -> DataFrame:
    """The top hashtags of the last 60 seconds as they stand after the newest status."""
    use_utc(spark)
    root = new_run_folder(spark, "trending_report_current")
    sink = CurrentReportSink(_status_keys, _status_ticks, root)
    run_available_now(read_table_stream(spark, folder, "status_feed").writeStream.foreachBatch(sink), f"{root}/_checkpoint")
    return current_report(spark, root)
