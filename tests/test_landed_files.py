"""Streams and tables see the same rows, however a table's files were landed."""

from __future__ import annotations

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamtally.functions.payloads import parse_ad_messages
from streamtally.plans import ads, words
from streamtally.session import checkpoint_root
from streamtally.sources.tables import read_table, read_table_stream
from streamtally.streaming import ad_counters, landed, state, writers
from tests.compare import diff, rows_of_spark
from tests.landing import copy_table, cut_table, land


@pytest.fixture()
def root(spark):
    return f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"


def same_rows(a, b):
    only_a, only_b = diff(rows_of_spark(a, a.columns), rows_of_spark(b, a.columns))
    assert not only_a and not only_b, f"only in first: {only_a}\nonly in second: {only_b}"


@pytest.fixture(params=["several files", "folder"])
def landed_folder(request, sf001, tmp_path):
    """The text and ad topics in three files each, beside each other or in a folder."""
    for name in ("text_messages", "ad_messages"):
        target = str(tmp_path)
        if request.param == "folder":
            target = f"{tmp_path}/{name}.parquet"
            os.mkdir(target)
        for i, piece in enumerate(cut_table(sf001, name, "broker_ts", 3)):
            land(target, "part" if request.param == "folder" else name, piece, i)
    copy_table(sf001, str(tmp_path), "ad_campaigns")
    copy_table(sf001, str(tmp_path), "initial_counts")
    return str(tmp_path)


def test_readers_see_every_landed_file(spark, sf001, landed_folder):
    assert read_table(spark, landed_folder, "text_messages").count() == read_table(spark, sf001, "text_messages").count()
    same_rows(landed.topic_message_values(spark, landed_folder), landed.topic_message_values(spark, sf001))
    counted = ad_counters.ad_campaign_views(spark, landed_folder).drop("time_updated")
    same_rows(counted, ads.campaign_views_table(*ads._load(spark, sf001)).select(*counted.columns))
    same_rows(state.word_count_record_state(spark, landed_folder), words.word_count_record_state(spark, sf001))


def test_old_file_is_read_after_restart(spark, sf001, tmp_path, root):
    pieces = cut_table(sf001, "text_messages", "broker_ts", 2)

    def run():
        stream = read_table_stream(spark, str(tmp_path), "text_messages")
        return landed.run_to_table(stream, root).count()

    land(str(tmp_path), "text_messages", pieces[0], 100_000_000 // 1000)
    assert run() == pieces[0].num_rows
    land(str(tmp_path), "text_messages", pieces[1], 0)  # over a day older than the first
    old = 1_000_000_000
    os.utime(f"{tmp_path}/text_messages-000.parquet", (old, old))
    assert run() == pieces[0].num_rows + pieces[1].num_rows


def test_no_word_is_lost_when_partitions_land_one_after_another(spark, sf001, tmp_path, root):
    table = pq.read_table(f"{sf001}/text_messages.parquet")
    for i, part in enumerate(sorted(set(table["partition"].to_pylist()))):
        land(str(tmp_path), "text_messages", table.filter([p == part for p in table["partition"].to_pylist()]), i)
    got = state.run_running_totals(spark, str(tmp_path), root, idle_ticks=30, max_files_per_trigger=1)
    expected = words.word_count_record_state(spark, sf001).drop("total")
    same_rows(got.drop("total"), expected)


def test_batch_landing_during_compaction_counts_once(spark, root, monkeypatch):
    row = "tick bigint, campaign_id string, window_time bigint, n bigint, time_updated timestamp, batch_id bigint"

    def write(batch_id):
        spark.createDataFrame([(1, "c", 0, 5, None, batch_id)], row).write.mode("append").partitionBy("batch_id").parquet(f"{root}/deltas")

    write(0)
    write(1)
    folded = ad_counters._folded

    def folded_late(*args):
        if len(args) == 3:
            write(2)  # lands after the compaction looked for the newest batch
        return folded(*args)

    monkeypatch.setattr(ad_counters, "_folded", folded_late)
    assert ad_counters.compact(spark, root) == 1
    assert ad_counters.counters(spark, root).first().seen_count == 15


def test_failed_attempt_of_row_writer_leaves_no_row(spark, root):
    class Row:
        def asDict(self):
            return {"n": 7, "epoch": 0}

    for error in (RuntimeError("made up for the test"), None):
        writer = writers.RowFileWriter(writers.with_scheme(spark, root))
        assert writer.open(0, 0)
        writer.process(Row())
        writer.close(error)
    assert [tuple(r) for r in spark.read.schema("n long, epoch long").json(root).collect()] == [(7, 0)]


def test_json_rules(spark):
    """Made-up payloads for the rules on numbers, repeated keys and trailing text."""
    fields = '"page_id":"p","ad_id":"a","ad_type":"t","event_type":"view","ip_address":"i"'
    cases = {
        f'{{{fields},"user_id":"u","event_time":1.0}}': ("bad_event_time", "u"),
        f'{{{fields},"user_id":"u","event_time":"123\\n"}}': ("bad_event_time", "u"),
        f'{{{fields},"user_id":"u","event_time":12}}': (None, "u"),
        f'{{{fields},"user_id":1.50,"event_time":"1"}}': (None, "1.50"),
        f'{{{fields},"user_id":1e2,"event_time":"1"}}': (None, "1e2"),
        f'{{{fields},"user_id":"x","user_id":"u","event_time":"1"}}': (None, "u"),
        f'{{{fields},"user_id":"u","event_time":"1"}}] }}': ("not_object", None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "text string").withColumn("value", F.encode("text", "UTF-8"))
    assert {r.text: (r.reason, r.user_id) for r in parse_ad_messages(df).collect()} == cases


def test_copies_of_many_statuses_take_little_space(spark, tmp_path):
    """Made-up statuses of 38,400 characters, more than fit a file's dictionary."""
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(600)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256)), "")
    statuses = spark.range(40 * spark.sparkContext.defaultParallelism).select(
        F.col("id").alias("status_id"), F.lit("2024-01-01").cast("timestamp").alias("created_at"),
        F.lit("someone").alias("user_handle"), F.lit("en").alias("lang"), text.alias("text"),
    )
    landed.publish_statuses(statuses, f"{tmp_path}/topic", copies=20)
    assert spark.read.parquet(f"{tmp_path}/topic").count() == 20 * statuses.count()
    written = sum(f.stat().st_size for f in tmp_path.glob("topic/*.parquet"))
    assert written < 2 * statuses.agg(F.sum(F.length("text"))).first()[0]
