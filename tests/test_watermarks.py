"""Append-mode watermarked streams, one micro-batch per tick, against the table forms."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from streamtally.plans import ads, devices
from streamtally.session import checkpoint_root
from streamtally.streaming.landed import run_to_table
from streamtally.streaming.watermarks import (
    ad_views_watermarked_stream,
    device_activity_watermarked_stream,
)
from tests.compare import diff, rows_of_spark
from tests.landing import copy_table, land, pieces_per_tick


def land_ticks(src, dst, name, time_col, ticks):
    """Land the first ``ticks`` ticks of a table, one file per tick, and return
    the same rows as one table for the table form."""
    pieces = pieces_per_tick(src, name, time_col, ticks)
    for i, piece in enumerate(pieces):
        land(dst, name, piece, i)
    return pa.concat_tables(pieces)


def test_ad_watermark_stream_matches_table_for_closed_windows(spark, sf001, tmp_path):
    landed = tmp_path / "landed"
    whole = tmp_path / "whole"
    landed.mkdir()
    whole.mkdir()
    copy_table(sf001, str(landed), "ad_campaigns")
    copy_table(sf001, str(whole), "ad_campaigns")
    table = land_ticks(sf001, str(landed), "ad_messages", "broker_ts", 40)
    pq.write_table(table, str(whole / "ad_messages.parquet"))

    root = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    stream = ad_views_watermarked_stream(spark, str(landed), max_files_per_trigger=1)
    emitted = run_to_table(stream, root)
    expected = ads.ad_campaign_views_watermarked(spark, str(whole))
    got = rows_of_spark(emitted, ["campaign_id", "window_time", "seen_count"])
    want = rows_of_spark(expected, ["campaign_id", "window_time", "seen_count"])
    assert got, "no window closed"
    assert len(set(got)) == len(got), "a window was emitted twice"
    only_got, _ = diff(got, want)
    assert not only_got, only_got
    views = ads.view_events(spark.read.parquet(str(whole / "ad_messages.parquet")))
    final_mark = views.agg(F.max("event_time")).first()[0] - 60000
    closed = [r for r in want if r[1] + 10000 <= final_mark]
    _, missing = diff(got, closed)
    assert not missing, missing


def test_device_watermark_stream_matches_table_for_closed_windows(spark, sf001, tmp_path):
    landed = tmp_path / "landed"
    whole = tmp_path / "whole"
    landed.mkdir()
    whole.mkdir()
    table = land_ticks(sf001, str(landed), "device_lines", "landed_at", 40)
    pq.write_table(table, str(whole / "device_lines.parquet"))

    root = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    # A 20-second delay, so that windows close within the 40 landed ticks.
    stream = device_activity_watermarked_stream(spark, str(landed), delay="20 seconds", max_files_per_trigger=1)
    emitted = run_to_table(stream, root)
    expected = devices.device_activity_watermarked(spark, str(whole), delay_s=20)
    cols = ["window_start", "window_end", "deviceId", "n"]
    got = rows_of_spark(emitted, cols)
    want = rows_of_spark(expected, cols)
    assert got, "no window closed"
    assert len(set(got)) == len(got)
    only_got, _ = diff(got, want)
    assert not only_got, only_got


def test_final_counts_are_the_windows_the_watermark_closed(spark, sf001):
    from streamtally.streaming.watermarks import device_window_final_counts

    final = device_window_final_counts(spark, sf001)
    latest = devices.readings(spark.read.parquet(f"{sf001}/device_lines.parquet")).agg(F.max("eventTime")).first()[0]
    closed = devices.device_activity_event_time(spark, sf001).where(
        F.col("window_end") <= F.lit(latest) - F.expr("INTERVAL 10 MINUTES")
    )
    cols = ["window_start", "window_end", "deviceId", "n"]
    only_final, only_closed = diff(rows_of_spark(final, cols), rows_of_spark(closed, cols))
    assert not only_final and not only_closed
