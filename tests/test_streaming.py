"""Streaming forms against table forms: several micro-batches, restarts, replays."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from streamtally.plans import ads, devices, words
from streamtally.session import checkpoint_root
from streamtally.sources.tables import read_table
from streamtally.streaming import ad_counters, batches, snapshots, state, writers
from tests.compare import diff, rows_of_spark
from tests.landing import copy_table, cut_table, land


def same_rows(a, b, columns=None):
    columns = columns or a.columns
    only_a, only_b = diff(rows_of_spark(a, columns), rows_of_spark(b, columns))
    assert not only_a and not only_b, f"only in first: {only_a}\nonly in second: {only_b}"


@pytest.fixture()
def root(spark):
    return f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"


def test_ad_counters_survive_restart_and_repeated_batch(spark, sf001, tmp_path, root):
    landed = str(tmp_path)
    copy_table(sf001, landed, "ad_campaigns")
    pieces = cut_table(sf001, "ad_messages", "broker_ts", 3)
    land(landed, "ad_messages", pieces[0], 0)
    land(landed, "ad_messages", pieces[1], 1)
    ad_counters.run_counter_stream(spark, landed, root, max_files_per_trigger=1, keep_registry=True)
    land(landed, "ad_messages", pieces[2], 2)
    ad_counters.run_counter_stream(spark, landed, root, max_files_per_trigger=1, keep_registry=True)
    assert ad_counters.deltas(spark, root).select("batch_id").distinct().count() == 3

    messages, campaigns = ads._load(spark, sf001)
    expected = ads.campaign_views_table(messages, campaigns)
    got = ad_counters.counters(spark, root)
    same_rows(got, expected, ["campaign_id", "window_time", "seen_count"])

    # A batch delivered twice replaces its own deltas instead of adding to them.
    sink = ad_counters.CounterSink(campaigns, root)
    last = spark.read.parquet(f"{landed}/ad_messages-002.parquet")
    sink(last, 2)
    sink(last, 2)
    same_rows(ad_counters.counters(spark, root), expected, ["campaign_id", "window_time", "seen_count"])

    history = ad_counters.history(spark, root)
    same_rows(history, ads.ad_counter_history(spark, sf001), ["tick", "campaign_id", "window_time", "added", "seen_count"])
    registry = ad_counters.registry(spark, root)
    same_rows(registry, ads.ad_window_registry(spark, sf001))
    rejects = ad_counters.rejects(spark, root).drop("batch_id")
    same_rows(rejects, ads.ad_rejects(spark, sf001))


def test_counter_rebuild_replaces_recomputed_and_keeps_others(spark, sf001, root):
    messages, campaigns = ads._load(spark, sf001)
    fresh = ads.campaign_views_table(messages, campaigns)
    table = f"{root}/counters"
    stale = fresh.select(
        "campaign_id", "window_time", (F.col("seen_count") + 100).alias("seen_count"),
        F.current_timestamp().alias("time_updated"),
    )
    # One counter for a window no message falls in, which the rebuild must keep.
    other = spark.createDataFrame([("c-elsewhere", 10000, 5)], "campaign_id string, window_time bigint, seen_count bigint")
    existing = stale.unionByName(other.withColumn("time_updated", F.current_timestamp()), allowMissingColumns=False)
    existing = existing.withColumn("window_hour", F.floor(F.col("window_time") / 3600000).cast("bigint"))
    existing.write.partitionBy("window_hour").parquet(table)

    first = ad_counters.rebuild_counters(spark, messages, campaigns, table)
    same_rows(first, fresh)
    again = ad_counters.rebuild_counters(spark, messages, campaigns, table)
    same_rows(again, fresh)
    whole = spark.read.parquet(table)
    assert whole.where(F.col("campaign_id") == "c-elsewhere").select("seen_count").first()[0] == 5
    assert whole.count() == fresh.count() + 1


def test_keyed_state_stream_matches_table(spark, sf001, tmp_path, root):
    landed = str(tmp_path)
    copy_table(sf001, landed, "initial_counts")
    for i, piece in enumerate(cut_table(sf001, "text_messages", "broker_ts", 3)):
        land(landed, "text_messages", piece, i)
    seeds = read_table(spark, sf001, "initial_counts")
    got = state.run_running_totals(
        spark, landed, root, seeds=seeds, idle_ticks=30,
        seed_tick=state.first_tick(spark, sf001), max_files_per_trigger=1,
    )
    same_rows(got, words.word_count_record_state(spark, sf001))


def test_running_and_per_batch_counts_over_several_batches(spark, sf001, tmp_path, root):
    landed = str(tmp_path)
    # Cuts in the middle of a tick: one tick's messages arrive in two micro-batches.
    for i, piece in enumerate(cut_table(sf001, "text_messages", "broker_ts", 3, on_ticks=False)):
        land(landed, "text_messages", piece, i)
    stream = snapshots.word_count_running_stream(spark, landed, max_files_per_trigger=1)
    snapshots.run_complete(stream, f"{root}/running")
    running = snapshots.latest_snapshot(spark, f"{root}/running", stream.schema)
    same_rows(running, words.word_count_running(spark, sf001))

    per_batch_root = f"{root}/per_batch"
    source = spark.readStream.schema(read_table(spark, sf001, "text_messages").schema).option(
        "pathGlobFilter", "text_messages*.parquet"
    ).option("maxFilesPerTrigger", 1).parquet(landed)
    batches.run_per_batch(
        source, lambda b: words.per_batch_counts(words.occurrences(words.text_lines(b))), per_batch_root
    )
    written = batches.batch_results(spark, per_batch_root, "batch_id bigint")
    assert written.select("batch_id").distinct().count() == 3
    summed = written.groupBy("tick", "word").agg(F.sum("n").alias("n"))
    same_rows(summed, words.word_count_per_batch(spark, sf001))


def test_device_snapshot_and_row_writer_over_several_batches(spark, sf001, tmp_path, root):
    landed = str(tmp_path)
    for i, piece in enumerate(cut_table(sf001, "device_lines", "landed_at", 3)):
        land(landed, "device_lines", piece, i)
    expected = devices.device_activity_event_time(spark, sf001)

    stream = snapshots.device_activity_stream(spark, landed, max_files_per_trigger=1)
    snapshots.run_complete(stream, f"{root}/snap")
    same_rows(snapshots.latest_snapshot(spark, f"{root}/snap", stream.schema), expected)

    rows_root = f"{root}/rows"
    writer = snapshots.device_activity_stream(spark, landed, max_files_per_trigger=1).writeStream.outputMode(
        "complete"
    ).foreach(writers.RowFileWriter(rows_root))
    from streamtally.streaming.runner import run_available_now

    run_available_now(writer, f"{root}/writer_ckpt")
    delivered = writers.delivered_rows(spark, rows_root, writers.DEVICE_WINDOW_ROWS).select(
        F.timestamp_micros("window_start").alias("window_start"),
        F.timestamp_micros("window_end").alias("window_end"),
        "deviceId",
        "n",
    )
    same_rows(delivered, expected)
    epochs = spark.read.schema(writers.DEVICE_WINDOW_ROWS).json(rows_root).select("epoch").distinct().count()
    assert epochs == 3


def test_row_writer_declines_an_epoch_it_already_took(tmp_path):
    writer = writers.RowFileWriter(str(tmp_path))
    assert writer.open(0, 5)
    writer.close(None)
    again = writers.RowFileWriter(str(tmp_path))
    assert not again.open(0, 5)
    failing = writers.RowFileWriter(str(tmp_path))
    assert failing.open(1, 5)
    failing.close(RuntimeError("made-up failure for the test"))
    assert (tmp_path / "epoch=5" / "_part-00001.jsonl.error").exists()
    assert not (tmp_path / "epoch=5" / "part-00001.jsonl").exists()


def test_fold_stream_matches_table_over_several_batches(spark, sf001, tmp_path, root):
    landed = str(tmp_path)
    for i, piece in enumerate(cut_table(sf001, "text_messages", "broker_ts", 3)):
        land(landed, "text_messages", piece, i)
    got = state.run_fold(spark, landed, root, max_files_per_trigger=1)
    same_rows(got, words.word_count_custom_fold(spark, sf001))
    state.FoldSink(root)(spark.read.parquet(f"{landed}/text_messages-001.parquet"), 1)  # a batch written again
    same_rows(state.run_fold(spark, landed, root), words.word_count_custom_fold(spark, sf001))


def test_compaction_keeps_counts_and_can_be_rerun(spark, sf001, tmp_path, root):
    landed = str(tmp_path)
    copy_table(sf001, landed, "ad_campaigns")
    pieces = cut_table(sf001, "ad_messages", "broker_ts", 3)
    land(landed, "ad_messages", pieces[0], 0)
    land(landed, "ad_messages", pieces[1], 1)
    ad_counters.run_counter_stream(spark, landed, root, max_files_per_trigger=1, keep_registry=True)
    assert ad_counters.compact(spark, root) == 1
    assert ad_counters.compact(spark, root) == 1
    land(landed, "ad_messages", pieces[2], 2)
    ad_counters.run_counter_stream(spark, landed, root, max_files_per_trigger=1, keep_registry=True)

    messages, campaigns = ads._load(spark, sf001)
    expected = ads.campaign_views_table(messages, campaigns)
    cols = ["campaign_id", "window_time", "seen_count"]
    same_rows(ad_counters.counters(spark, root), expected, cols)
    assert ad_counters.compact(spark, root) == 2
    same_rows(ad_counters.counters(spark, root), expected, cols)
    same_rows(ad_counters.registry(spark, root), ads.ad_window_registry(spark, sf001))


def test_tick_count_store_compacts_across_batches(spark, sf001, tmp_path, root):
    from streamtally.plans import trending
    from streamtally.streaming import tick_counts

    landed = str(tmp_path)
    pieces = cut_table(sf001, "status_feed", "received_at", 3)
    land(landed, "status_feed", pieces[0], 0)
    land(landed, "status_feed", pieces[1], 1)
    source = spark.readStream.schema(read_table(spark, sf001, "status_feed").schema).option(
        "pathGlobFilter", "status_feed*.parquet"
    ).option("maxFilesPerTrigger", 1).parquet(landed)
    keys, ticks = tick_counts._status_keys, tick_counts._status_ticks
    tick_counts.run_tick_counts(source, keys, ticks, root)
    assert tick_counts.compact(spark, root) == 1
    land(landed, "status_feed", pieces[2], 2)
    tick_counts.run_tick_counts(source, keys, ticks, root)
    cols = ["tick", "position", "tag", "n"]
    same_rows(tick_counts.top_hashtags(spark, root), trending.trending_hashtags_statuses(spark, sf001), cols)
    assert tick_counts.compact(spark, root) == 2
    same_rows(tick_counts.top_hashtags(spark, root), trending.trending_hashtags_statuses(spark, sf001), cols)


def test_user_transform_and_partition_profile_see_every_batch(spark, sf001, tmp_path, root):
    landed = str(tmp_path)
    for i, piece in enumerate(cut_table(sf001, "text_messages", "broker_ts", 3)):
        land(landed, "text_messages", piece, i)
    source = spark.readStream.schema(read_table(spark, sf001, "text_messages").schema).option(
        "pathGlobFilter", "text_messages*.parquet"
    ).option("maxFilesPerTrigger", 1).parquet(landed)
    total = spark.read.parquet(f"{sf001}/text_messages.parquet").count()

    batches.run_per_batch(source, lambda b: b.groupBy().count(), f"{root}/rows")
    per_batch = batches.batch_results(spark, f"{root}/rows", "count bigint, batch_id bigint").collect()
    assert len(per_batch) == 3 and sum(r["count"] for r in per_batch) == total

    batches.run_per_batch(source, batches.partition_profile(5), f"{root}/profile")
    profile = batches.batch_results(spark, f"{root}/profile", "batch_id bigint")
    assert profile.agg(F.sum("rows")).first()[0] == total
    assert profile.agg(F.max("partitions")).first()[0] <= 5
    assert profile.select("batch_id").distinct().count() == 3


def test_wall_clock_stamps_each_batch_once(spark, sf001):
    from streamtally.plans.devices import typed_lines

    counts = snapshots.device_activity_processing_time(spark, sf001, wall_clock=True)
    usable = typed_lines(spark.read.parquet(f"{sf001}/device_lines.parquet")).where("usable").count()
    assert counts.agg(F.sum("n")).first()[0] == 2 * usable
    assert counts.select("window_start").distinct().count() == 2
