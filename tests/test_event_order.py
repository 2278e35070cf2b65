"""Results that must not depend on how and when files land. Small rows are made up for the tests."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamtally.operators.lookups import join_as_of
from streamtally.plans import ads, words
from streamtally.session import checkpoint_root
from streamtally.sources.tables import read_table
from streamtally.streaming import ad_counters, state
from tests.compare import diff, rows_of_spark
from tests.landing import copy_table, cut_table, land


def same_rows(a, b, columns=None):
    columns = columns or b.columns
    only_a, only_b = diff(rows_of_spark(a, columns), rows_of_spark(b, columns))
    assert not only_a and not only_b, f"only in first: {only_a}\nonly in second: {only_b}"


@pytest.fixture()
def root(spark):
    return f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"


def _per_partition(folder: str) -> list[pa.Table]:
    table = pq.read_table(f"{folder}/text_messages.parquet")
    return [table.filter(pc.equal(table["partition"], p)) for p in pc.unique(table["partition"]).to_pylist()]


@pytest.mark.parametrize("order", [1, -1])
def test_word_totals_with_a_file_for_each_partition(spark, sf001, tmp_path, root, order):
    """The files follow each other, but their messages interleave."""
    landed = str(tmp_path)
    pieces = _per_partition(sf001)[::order]
    assert len(pieces) > 1
    land(landed, "text_messages", pieces[0], 0)
    first, seeds = state.first_tick(spark, sf001), read_table(spark, sf001, "initial_counts")
    options = {"seeds": seeds, "idle_ticks": 30, "seed_tick": first, "max_files_per_trigger": 1}
    state.run_running_totals(spark, landed, root, **options)
    for i, piece in enumerate(pieces[1:], 1):
        land(landed, "text_messages", piece, i)
    expected = words.word_count_record_state(spark, sf001)
    same_rows(state.run_running_totals(spark, landed, root, **options), expected)

    # A batch written again, merged counts and a read of the last ticks only change nothing.
    state.OccurrenceSink(root)(spark.read.parquet(f"{landed}/text_messages-000.parquet"), 0)
    assert state.compact(spark, root) == state.compact(spark, root) == len(pieces) - 1
    late = state.word_totals(spark, root, seeds, 30, first, since_tick=first + 900)
    same_rows(late, expected.where(F.col("tick") >= first + 900))


def test_join_as_of(spark):
    lookup = spark.createDataFrame([("a", "x", 5), ("a", "y", 8), ("b", "z", 0), ("c", "p", 3), ("c", "q", 3), (None, "n", 0)], "k string, v string, since int")
    events = spark.createDataFrame([(k, t) for k in ("a", "b", "c", "d", None) for t in (4, 5, 7, 8, 9)], "k string, t int")
    found = {(r.k, r.t): r.v for r in join_as_of(events, lookup, "k", "v", "t", "since", "none").collect()}
    assert [found["a", t] for t in (4, 5, 7, 8, 9)] == ["none", "x", "x", "y", "y"]
    assert {found["b", 4], found["b", 9]} == {"z"} and found["c", 9] == "q" and found["d", 9] == found[None, 9] == "none"
    assert len(found) == events.count()


def test_an_ad_added_while_the_stream_runs(spark, sf001, tmp_path):
    """The lookup's second file lands after the first batch; the stream isn't restarted."""
    landed = str(tmp_path)
    pieces = cut_table(sf001, "ad_messages", "broker_ts", 2)
    for i, piece in enumerate(pieces):
        land(landed, "ad_messages", piece, i)
    lookup = pq.read_table(f"{sf001}/ad_campaigns.parquet")
    added_at = pc.min(pieces[1]["broker_ts"]).as_py().timestamp() * 1000 // 2000
    half = len(lookup) // 2
    parts = [t.append_column("since_tick", pa.array([int(since)] * len(t), pa.int64())) for t, since in ((lookup[:half], 0), (lookup[half:], added_at))]
    os.mkdir(f"{landed}/lookup")
    calls = []

    def read():
        if len(calls) < 2:
            pq.write_table(parts[len(calls)], f"{landed}/lookup/{len(calls)}.parquet")
        calls.append(1)
        return spark.read.parquet(f"{landed}/lookup")

    root = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    ad_counters.run_counter_stream(spark, landed, root, max_files_per_trigger=1, keep_events=False, campaigns=read)
    assert len(calls) == 2
    views = ads.view_events(read_table(spark, sf001, "ad_messages"))
    grown = spark.read.parquet(f"{landed}/lookup").select("ad_id", F.col("campaign_id").alias("c"), "since_tick")
    named = F.when(F.col("tick") >= F.col("since_tick"), F.col("c")).otherwise("UNKNOWN").alias("campaign_id")
    expected = views.join(grown, "ad_id", "left").groupBy(named, "window_time").agg(F.count("*").alias("seen_count"))
    same_rows(ad_counters.counters(spark, root), expected)
    assert expected.where("campaign_id <> 'UNKNOWN'").count() > 0


def test_registry_is_kept_and_takes_only_what_is_new(spark, sf001, tmp_path, root):
    landed = str(tmp_path)
    copy_table(sf001, landed, "ad_campaigns")
    pieces = cut_table(sf001, "ad_messages", "broker_ts", 3)
    order = [1, 2, 0]  # the oldest messages land last
    for i in order[:2]:
        land(landed, "ad_messages", pieces[i], order.index(i))
    options = {"max_files_per_trigger": 1, "keep_events": False, "keep_registry": True}
    ad_counters.run_counter_stream(spark, landed, root, **options)
    assert ad_counters.compact_registry(spark, root) == 1
    land(landed, "ad_messages", pieces[0], 2)
    ad_counters.run_counter_stream(spark, landed, root, **options)
    expected = ads.ad_window_registry(spark, sf001)
    same_rows(ad_counters.registry(spark, root), expected)

    entries = spark.read.parquet(f"{root}/registry")
    before = sorted(map(tuple, entries.collect()))
    assert entries.groupBy("campaign_id", "window_time", "first_tick").count().where("count > 1").count() == 0
    sink = ad_counters.CounterSink(read_table(spark, sf001, "ad_campaigns"), root)
    for batch_id in (2, 1):
        sink(spark.read.parquet(f"{landed}/ad_messages-{batch_id:03}.parquet"), batch_id)
    assert sorted(map(tuple, spark.read.parquet(f"{root}/registry").collect())) == before
    assert ad_counters.compact_registry(spark, root) == 2
    same_rows(ad_counters.registry(spark, root), expected)
