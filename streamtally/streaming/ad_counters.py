"""The ad pipeline as a stream: raw topic messages to campaign window counters.

Each micro-batch is parsed once (and kept for the two writes below), then:

* valid events go to the clean table ``events/`` with their seven typed fields;
* invalid messages go to the quarantine ``rejects/`` with their reason;
* views are counted per (tick, campaign, window), one row per ad first so that a
  hot ad is one row per window before the lookup join, and written to
  ``deltas/`` with the batch's processing time as ``time_updated``;
* campaign windows that no earlier batch has seen, or only at a later tick, are
  entered in ``registry/`` with stable ids.

All writes replace the partition ``batch_id=<id>`` (dynamic partition
overwrite), so a batch replayed after a failure, or written twice, replaces its
earlier output instead of adding to it: the counters are exactly-once although
the sink runs at least once. Readers sum the deltas:

* ``counters``  ``(campaign_id, window_time, seen_count, time_updated)``;
* ``compact``   folds the deltas into a snapshot, so readers need not scan every
                batch ever written;
* ``registry``  each campaign's windows by first sighting, from the registry alone;
* ``history``   the running count of each window after each batch tick.

Deltas grow by one small partition per batch; ``rebuild_counters`` recomputes
counters from the landed topic and merges them into a compact counter table,
replacing recomputed windows and keeping all others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.plans.ads import (
    campaign_of,
    campaign_views_table,
    list_id,
    parsed_messages,
    registry_from_first_ticks,
    window_id,
)
from streamtally.functions.payloads import AD_FIELDS
from streamtally.functions.time import epoch_window_start
from streamtally.session import new_run_folder, use_utc
from streamtally.sources.tables import read_table, read_table_stream, read_written
from streamtally.streaming.runner import run_available_now

DELTA_SCHEMA = T.StructType(
    [
        T.StructField("tick", T.LongType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("window_time", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("time_updated", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

COUNTER_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("window_time", T.LongType()),
        T.StructField("seen_count", T.LongType()),
        T.StructField("time_updated", T.TimestampType()),
        T.StructField("window_hour", T.LongType()),
    ]
)


def _overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


class CounterSink:
    """``foreachBatch`` sink writing per-batch counter deltas and rejects under ``root``.

    ``campaigns`` is the lookup table, or a function that reads it. The function is
    called for every batch, so ads added while the stream runs find their campaign. If
    the lookup has a column ``since_tick``, a view takes the campaign its ad had at the
    view's own tick, and a replayed batch gives the same counts whatever was added since.
    """

    def __init__(self, campaigns: DataFrame | Callable[[], DataFrame], root: str, keep_events: bool = True,
                 keep_registry: bool = True):
        self.campaigns = campaigns
        self.root = root.rstrip("/")
        self.keep_events = keep_events
        self.keep_registry = keep_registry

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Keep the batch's parse for the three writes below; the raw payload is
        # only needed for rejects, so valid rows are cached without it.
        parsed = parsed_messages(batch)
        parsed = parsed.select(
            *[c for c in parsed.columns if c not in ("key", "value")],
            F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        ).persist()
        try:
            rejects = parsed.where(F.col("reason").isNotNull()).select(
                "topic", "partition", "offset", "broker_ts", "value", "reason",
                F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
            _overwrite_partitions(rejects, f"{self.root}/rejects", "batch_id")
            if self.keep_events:
                events = parsed.where(F.col("reason").isNull()).select(
                    "topic", "partition", "offset", "broker_ts", *AD_FIELDS,
                    F.lit(batch_id).cast("bigint").alias("batch_id"),
                )
                _overwrite_partitions(events, f"{self.root}/events", "batch_id")
            views = parsed.where(F.col("reason").isNull() & (F.col("event_type") == "view"))
            views = views.withColumn("window_time", epoch_window_start("event_time"))
            per_ad = views.groupBy("tick", "ad_id", "window_time").agg(F.count(F.lit(1)).alias("n"))
            deltas = (
                campaign_of(per_ad, self.campaigns() if callable(self.campaigns) else self.campaigns)
                .groupBy("tick", "campaign_id", "window_time")
                .agg(F.sum("n").alias("n"))
                .select(
                    "tick", "campaign_id", "window_time", "n",
                    F.current_timestamp().alias("time_updated"),
                    F.lit(batch_id).cast("bigint").alias("batch_id"),
                )
            )
            _overwrite_partitions(deltas, f"{self.root}/deltas", "batch_id")
        finally:
            parsed.unpersist()
        if self.keep_registry:
            self._register(batch.sparkSession, batch_id)

    def _register(self, spark: SparkSession, batch_id: int) -> None:
        """Enter the windows that are new in this batch, judged by earlier batches only, so that a
        replay enters the same ones. A window whose first view lands late is entered again, earlier."""
        key = ["campaign_id", "window_time"]
        seen = deltas(spark, self.root).where(F.col("batch_id") == batch_id).groupBy(*key).agg(F.min("tick").alias("first_tick"))
        known = _first_ticks(spark, self.root, batch_id).withColumnRenamed("first_tick", "known_tick")
        new = seen.join(known, key, "left").where("known_tick is null or first_tick < known_tick").select(
            *key, "first_tick", window_id(F.col("campaign_id"), F.col("window_time")).alias("window_id"),
            list_id(F.col("campaign_id")).alias("list_id"), F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        _overwrite_partitions(new, f"{self.root}/registry", "batch_id")


def deltas(spark: SparkSession, root: str) -> DataFrame:
    """Every per-batch counter delta written under ``root``."""
    return read_written(spark, f"{root.rstrip('/')}/deltas", DELTA_SCHEMA)


COMPACT_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("window_time", T.LongType()),
        T.StructField("seen_count", T.LongType()),
        T.StructField("time_updated", T.TimestampType()),
        T.StructField("first_tick", T.LongType()),
        T.StructField("through", T.LongType()),
    ]
)


def _latest_compaction(spark: SparkSession, root: str) -> tuple[DataFrame, object]:
    """The newest compacted snapshot under ``root`` and its ``through`` batch id
    (a scalar-subquery column; null when nothing is compacted yet)."""
    snapshots = read_written(spark, f"{root.rstrip('/')}/compacted", COMPACT_SCHEMA)
    through = snapshots.agg(F.max("through")).scalar()
    return snapshots.where(F.col("through") == through), through


def _folded(spark: SparkSession, root: str, last_batch: int | None = None) -> DataFrame:
    """``(campaign_id, window_time, n, time_updated, first_tick)``: the newest
    compacted snapshot plus every delta written after it, up to ``last_batch``."""
    snapshot, through = _latest_compaction(spark, root)
    newer = deltas(spark, root).where(through.isNull() | (F.col("batch_id") > through))
    if last_batch is not None:
        newer = newer.where(F.col("batch_id") <= last_batch)
    return snapshot.select(
        "campaign_id", "window_time", F.col("seen_count").alias("n"), "time_updated", "first_tick"
    ).unionByName(
        newer.select("campaign_id", "window_time", "n", "time_updated", F.col("tick").alias("first_tick"))
    )


def counters(spark: SparkSession, root: str) -> DataFrame:
    """``(campaign_id, window_time, seen_count, time_updated)``: the counters under
    ``root``, from the newest compacted snapshot and the deltas written after it."""
    return _folded(spark, root).groupBy("campaign_id", "window_time").agg(
        F.sum("n").alias("seen_count"), F.max("time_updated").alias("time_updated")
    )


def compact(spark: SparkSession, root: str) -> int | None:
    """Fold all deltas under ``root`` into a new compacted snapshot and return the
    batch id it covers through.

    The snapshot is the previous one plus the deltas written after it, so readers
    scan one snapshot and a few recent delta partitions instead of every batch
    ever written. It is written to its own folder ``compacted/through=<id>``;
    rerunning a compaction for the same id rewrites the same rows, so a compaction
    interrupted and run again counts nothing twice. Older snapshots and delta
    partitions are left for a retention job to remove.
    """
    newest = deltas(spark, root).agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    snapshot = (
        _folded(spark, root, int(newest))  # batches that land meanwhile are left to the next compaction
        .groupBy("campaign_id", "window_time")
        .agg(
            F.sum("n").alias("seen_count"),
            F.max("time_updated").alias("time_updated"),
            F.min("first_tick").alias("first_tick"),
        )
        .checkpoint(eager=True)
    )
    snapshot.write.mode("overwrite").parquet(f"{root.rstrip('/')}/compacted/through={int(newest)}")
    return int(newest)


REGISTRY = "campaign_id string, window_time bigint, first_tick bigint, window_id string, list_id string"


def _first_ticks(spark: SparkSession, root: str, before_batch: int | None = None) -> DataFrame:
    """``(campaign_id, window_time, first_tick)`` of every registered window, from the newest merged
    registry and the entries of later batches."""
    merged = read_written(spark, f"{root.rstrip('/')}/registered", f"{REGISTRY}, through bigint")
    entries = read_written(spark, f"{root.rstrip('/')}/registry", f"{REGISTRY}, batch_id bigint")
    if before_batch is not None:
        merged, entries = merged.where(F.col("through") < before_batch), entries.where(F.col("batch_id") < before_batch)
    through = merged.agg(F.max("through")).scalar()
    columns = ["campaign_id", "window_time", "first_tick"]
    newer = entries.where(through.isNull() | (F.col("batch_id") > through)).select(*columns)
    rows = merged.where(F.col("through") == through).select(*columns).unionByName(newer)
    return rows.groupBy("campaign_id", "window_time").agg(F.min("first_tick").alias("first_tick"))


def registry(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's windows, newest first sighting first, with stable ids, as registered under ``root``."""
    return registry_from_first_ticks(_first_ticks(spark, root))


def compact_registry(spark: SparkSession, root: str) -> int | None:
    """Merge the entries of all batches so far into one table and return the last batch it covers."""
    entries = read_written(spark, f"{root.rstrip('/')}/registry", f"{REGISTRY}, batch_id bigint")
    newest = entries.agg(F.max("batch_id")).first()[0]
    if newest is not None:
        merged = registry_from_first_ticks(_first_ticks(spark, root, newest + 1)).drop("position")
        merged.checkpoint(eager=True).write.mode("overwrite").parquet(f"{root.rstrip('/')}/registered/through={newest}")
    return newest


def history(spark: SparkSession, root: str) -> DataFrame:
    """After each tick, the running count of every window that tick touched."""
    per_tick = deltas(spark, root).groupBy("tick", "campaign_id", "window_time").agg(
        F.sum("n").alias("added")
    )
    w = (
        Window.partitionBy("campaign_id", "window_time")
        .orderBy("tick")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return per_tick.withColumn("seen_count", F.sum("added").over(w))


def events(spark: SparkSession, root: str) -> DataFrame:
    """The clean table of valid ad events written by the pipeline under ``root``."""
    schema = T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("broker_ts", T.TimestampType()),
        ]
        + [
            T.StructField(name, T.LongType() if name == "event_time" else T.StringType())
            for name in AD_FIELDS
        ]
        + [T.StructField("batch_id", T.LongType())]
    )
    return read_written(spark, f"{root.rstrip('/')}/events", schema)


def rejects(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("broker_ts", T.TimestampType()),
            T.StructField("value", T.BinaryType()),
            T.StructField("reason", T.StringType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )
    return read_written(spark, f"{root.rstrip('/')}/rejects", schema)


def run_counter_stream(
    spark: SparkSession,
    folder: str,
    root: str,
    max_files_per_trigger: int | None = None,
    timeout_s: int = 3600,
    keep_events: bool = True,
    keep_registry: bool = False,
    campaigns: Callable[[], DataFrame] | None = None,
) -> None:
    """Count ad views from the ad topic files landed in ``folder`` into ``root``,
    processing everything available now; rerun with the same ``root`` to resume.
    ``keep_events`` also writes the clean table of valid events, ``keep_registry`` the registry
    of windows. ``campaigns`` reads the lookup for each batch, by default the landed one."""
    use_utc(spark)
    stream = read_table_stream(spark, folder, "ad_messages", max_files_per_trigger)
    lookup = campaigns or (lambda: read_table(spark, folder, "ad_campaigns"))
    sink = CounterSink(lookup, root, keep_events, keep_registry)
    writer = stream.writeStream.foreachBatch(sink)
    run_available_now(writer, f"{root.rstrip('/')}/_checkpoint", timeout_s)


def ad_campaign_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views per campaign and 10-second window, counted by the streaming pipeline
    into a fresh counter store under the shared checkpoint folder."""
    root = new_run_folder(spark, "ad_campaign_views")
    run_counter_stream(spark, folder, root, keep_events=False)
    return counters(spark, root).select("campaign_id", "window_time", "seen_count", "time_updated")


def ad_campaign_views_as_of(spark: SparkSession, folder: str, campaigns: Callable[[], DataFrame]) -> DataFrame:
    """Views per campaign and window while ads are still being added to the lookup.

    ``campaigns`` is called for every batch and returns the lookup as it then stands, with the
    arrival tick ``since_tick`` from which each row holds. A view of an ad that is added later stays
    under ``UNKNOWN``.
    """
    root = new_run_folder(spark, "ad_campaign_views_as_of")
    run_counter_stream(spark, folder, root, keep_events=False, campaigns=campaigns)
    return counters(spark, root).select("campaign_id", "window_time", "seen_count")


# ---------------------------------------------------------------- rebuild


def rebuild_counters(
    spark: SparkSession, messages: DataFrame, campaigns: DataFrame, table: str
) -> DataFrame:
    """Recompute counters from ``messages`` and merge them into the counter table at ``table``.

    Counters of recomputed windows are replaced, counters of all other windows
    are kept. The table is partitioned by window hour; only hours holding a
    recomputed window are rewritten, through a checkpoint that cuts the new
    partitions' lineage from the files they replace. Returns the table's rows
    for the recomputed windows.
    """
    use_utc(spark)
    # The recomputed counters are small (one row per campaign window); keeping
    # them in a checkpoint lets the merge and the result reuse them without
    # parsing the topic again.
    fresh = (
        campaign_views_table(messages, campaigns)
        .withColumn("time_updated", F.current_timestamp())
        .withColumn("window_hour", F.floor(F.col("window_time") / 3600000).cast("bigint"))
        .checkpoint(eager=True)
    )
    existing = read_written(spark, table, COUNTER_SCHEMA)
    hours = fresh.select("window_hour").distinct()
    kept = (
        existing.join(hours, on="window_hour", how="left_semi")
        .join(fresh.select("campaign_id", "window_time"), on=["campaign_id", "window_time"], how="left_anti")
    )
    merged = fresh.select(*COUNTER_SCHEMA.names).unionByName(kept.select(*COUNTER_SCHEMA.names))
    merged = merged.checkpoint(eager=True)
    _overwrite_partitions(merged, table, "window_hour")
    keys = fresh.select("campaign_id", "window_time")
    result = spark.read.schema(COUNTER_SCHEMA).parquet(table)
    return result.join(keys, on=["campaign_id", "window_time"], how="left_semi").select(
        "campaign_id", "window_time", "seen_count"
    )


def ad_counter_rebuild_into(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Rebuild the counters of the ad topic landed in ``folder`` into the table at ``table``."""
    use_utc(spark)
    return rebuild_counters(
        spark, read_table(spark, folder, "ad_messages"), read_table(spark, folder, "ad_campaigns"), table
    )


def ad_events_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table of valid ad events, as the streaming pipeline writes it."""
    root = new_run_folder(spark, "ad_events_parsed")
    run_counter_stream(spark, folder, root)
    return events(spark, root).drop("batch_id")


def ad_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of unparseable ad messages, as the streaming pipeline writes it."""
    root = new_run_folder(spark, "ad_rejects")
    run_counter_stream(spark, folder, root, keep_events=False)
    return rejects(spark, root).drop("batch_id")


def ad_counter_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Counters read from a compacted snapshot: the stream counts the landed topic,
    a compaction folds its deltas, and the counters are read back from the
    snapshot and any later deltas."""
    root = new_run_folder(spark, "ad_counter_compaction")
    run_counter_stream(spark, folder, root, keep_events=False)
    compact(spark, root)
    return counters(spark, root).select("campaign_id", "window_time", "seen_count", "time_updated")


def ad_window_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign's window list as the streaming pipeline registers it."""
    root = new_run_folder(spark, "ad_window_registry")
    run_counter_stream(spark, folder, root, keep_events=False, keep_registry=True)
    return registry(spark, root)


def ad_counter_history(spark: SparkSession, folder: str) -> DataFrame:
    """Running seen counts after each tick, from the streaming pipeline's deltas."""
    root = new_run_folder(spark, "ad_counter_history")
    run_counter_stream(spark, folder, root, keep_events=False)
    return history(spark, root).select("tick", "campaign_id", "window_time", "added", "seen_count")
