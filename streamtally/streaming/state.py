"""Running word totals as a stream: a total for every occurrence, in the order of the topic.

The total of an occurrence depends on its place in that order (broker time, partition,
offset, token position), not on when its file landed: a late one raises the totals of
those behind it. So ``OccurrenceSink`` keeps what totals are made of. For every
micro-batch it writes the occurrences and the state that they add to, the number of
each word's occurrences per 100 ms of broker time. ``word_totals`` reads the totals:
it sums the state up to each chunk and numbers the occurrences within. Options:

* seeds: words start at a given count, touched at ``seed_tick``;
* idle reset: the count of a word that reappears more than ``idle_ticks`` ticks after
  it was last touched is forgotten, its seed included, and restarts from zero.

A replayed batch replaces what it wrote, so nothing counts twice. ``compact`` merges the
state of many batches into one.

``FoldSink`` keeps a user-chosen state per word: each micro-batch's counts of a word, added up
per tick before they meet, are folded into it with a user-supplied function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.time import tick_of
from streamtally.operators.fold import fold_per_key, running_sum
from streamtally.operators.running import chunk_counts, running_totals
from streamtally.plans.words import IDLE_TICKS, occurrences, text_lines
from streamtally.session import new_run_folder, use_utc
from streamtally.sources.tables import read_table, read_table_stream, read_written
from streamtally.streaming.runner import run_available_now

ORDER = ["broker_ts", "partition", "offset", "pos"]
OCCURRENCES = "topic string, partition int, offset bigint, broker_ts timestamp, tick bigint, pos int, word string, batch_id bigint"
COUNTS = "word string, tick bigint, _chunk bigint, _c bigint, batch_id bigint"
MERGED = "word string, tick bigint, _chunk bigint, _c bigint, through bigint"


class OccurrenceSink:
    """``foreachBatch`` sink writing word occurrences and their counts per chunk of time under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.root}/{name}")
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._write(occurrences(text_lines(batch)), "occurrences", batch_id)
        written = read_written(batch.sparkSession, f"{self.root}/occurrences", OCCURRENCES)
        self._write(chunk_counts(written.where(F.col("batch_id") == batch_id), "word"), "counts", batch_id)


def _stored_counts(spark: SparkSession, root: str, last_batch: int | None = None) -> DataFrame:
    """The newest merged counts and those of later batches, up to ``last_batch``."""
    merged = read_written(spark, f"{root.rstrip('/')}/merged", MERGED)
    through = merged.agg(F.max("through")).scalar()
    newer = read_written(spark, f"{root.rstrip('/')}/counts", COUNTS).where(through.isNull() | (F.col("batch_id") > through))
    if last_batch is not None:
        newer = newer.where(F.col("batch_id") <= last_batch)
    return merged.where(F.col("through") == through).drop("through").unionByName(newer.drop("batch_id"))


def compact(spark: SparkSession, root: str) -> int | None:
    """Merge the stored counts under ``root`` and return the last batch covered, so that readers
    open one table and a few recent batches. An interrupted run can be repeated."""
    newest = read_written(spark, f"{root.rstrip('/')}/counts", COUNTS).agg(F.max("batch_id")).first()[0]
    if newest is not None:
        counts = _stored_counts(spark, root, newest).groupBy("word", "tick", "_chunk").agg(F.sum("_c").alias("_c"))
        # Rows are cut loose from the files that a repeated run replaces.
        counts.checkpoint(eager=True).write.mode("overwrite").parquet(f"{root.rstrip('/')}/merged/through={newest}")
    return newest


def word_totals(
    spark: SparkSession,
    root: str,
    seeds: DataFrame | None = None,
    idle_ticks: int | None = None,
    seed_tick: int | None = None,
    since_tick: int | None = None,
) -> DataFrame:
    """The running total of every occurrence stored under ``root``, or of those from ``since_tick``
    on. Earlier occurrences are then not read again, only their counts."""
    rows = read_written(spark, f"{root.rstrip('/')}/occurrences", OCCURRENCES)
    if since_tick is not None:
        rows = rows.where(F.col("tick") >= since_tick)
    totals = running_totals(
        rows, "word", ORDER, seeds=seeds, idle_ticks=idle_ticks, seed_tick=F.lit(seed_tick).cast("bigint"),
        counts=_stored_counts(spark, root),
    )
    return totals.select("topic", "partition", "offset", "pos", "tick", "word", "total")


def run_running_totals(
    spark: SparkSession,
    folder: str,
    root: str,
    seeds: DataFrame | None = None,
    idle_ticks: int | None = None,
    seed_tick: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Store the word occurrences of the landed text topic under ``root`` and return the totals of
    all stored so far. Run it again with the same ``root`` to resume."""
    use_utc(spark)
    stream = read_table_stream(spark, folder, "text_messages", max_files_per_trigger)
    run_available_now(stream.writeStream.foreachBatch(OccurrenceSink(root)), f"{root}/_checkpoint")
    return word_totals(spark, root, seeds, idle_ticks, seed_tick)


def first_tick(spark: SparkSession, folder: str) -> int | None:
    """The smallest arrival tick of the landed text topic (a scalar for seeding)."""
    messages = read_table(spark, folder, "text_messages")
    return messages.agg(F.min(tick_of("broker_ts"))).first()[0]


def word_count_record_state(spark: SparkSession, folder: str, idle_ticks: int = IDLE_TICKS) -> DataFrame:
    """Per-occurrence running word totals from a keyed-state stream, starting from
    seed counts and forgetting words idle for more than ``idle_ticks`` ticks."""
    seeds = read_table(spark, folder, "initial_counts")
    root = new_run_folder(spark, "word_count_record_state")
    return run_running_totals(
        spark, folder, root, seeds=seeds, idle_ticks=idle_ticks, seed_tick=first_tick(spark, folder)
    )


def word_state_seeded(spark: SparkSession, folder: str) -> DataFrame:
    """Per-occurrence running word totals from a keyed-state stream seeded with counts."""
    seeds = read_table(spark, folder, "initial_counts")
    root = new_run_folder(spark, "word_state_seeded")
    return run_running_totals(spark, folder, root, seeds=seeds)


# ---------------------------------------------------------------- user folds


class FoldSink:
    """``foreachBatch`` sink folding each word's counts into its state, tick by tick, under ``root``.

    A batch goes on from the states that earlier batches left, so a replay gives the same rows.
    A very common word reaches its fold as one number per tick.
    """

    def __init__(self, root: str, fold: Callable[[object, object], object] = running_sum, state_type: str = "bigint"):
        self.root, self.fold, self.state_type = root.rstrip("/"), fold, state_type

    def _read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_written(spark, f"{self.root}/{name}", f"tick bigint, word string, state {self.state_type}, batch_id bigint")

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        rows = df.select("tick", "word", "state", F.lit(batch_id).cast("bigint").alias("batch_id"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{self.root}/{name}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = self._read(spark, "states").where(F.col("batch_id") < batch_id)
        before = earlier.where(F.col("batch_id") == earlier.agg(F.max("batch_id")).scalar()).drop("batch_id")
        words = occurrences(text_lines(batch)).select("word", "tick")
        self._write(fold_per_key(words, "word", fold=self.fold, state_type=self.state_type, before=before), "folded", batch_id)
        folded = self._read(spark, "folded").where(F.col("batch_id") == batch_id)
        new = folded.groupBy("word").agg(F.max_by("state", "tick").alias("state"), F.max("tick").alias("tick"))
        unchanged = before.join(new, "word", "left_anti")
        self._write(new.unionByName(unchanged), "states", batch_id)


def run_fold(
    spark: SparkSession, folder: str, root: str, fold: Callable[[object, object], object] = running_sum, state_type: str = "bigint",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold the landed text topic into ``root`` and return ``(tick, word, state)`` for every tick that gave
    a word new values. The default fold is a running sum. Run it again with the same ``root`` to resume."""
    use_utc(spark)
    sink = FoldSink(root, fold, state_type)
    stream = read_table_stream(spark, folder, "text_messages", max_files_per_trigger)
    run_available_now(stream.writeStream.foreachBatch(sink), f"{root}/_checkpoint")
    return sink._read(spark, "folded").drop("batch_id")
