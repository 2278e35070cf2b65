"""Relations between jobs that must hold on any input, checked on the odd tables."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.functions.text import tokens
from streamtally.operators.trailing import count_per_tick, dense_running_sum, trailing_window
from streamtally.plans import ads, devices, trending, words
from streamtally.operators.ticks import tick_bounds
from tests.compare import diff, rows_of_spark


def same(a, b, columns):
    only_a, only_b = diff(rows_of_spark(a, columns), rows_of_spark(b, columns))
    assert not only_a and not only_b, (only_a, only_b)


def test_parsed_and_rejected_messages_partition_the_topic(spark, odd):
    total = spark.read.parquet(f"{odd}/ad_messages.parquet").count()
    assert ads.ad_events_parsed(spark, odd).count() + ads.ad_rejects(spark, odd).count() == total


def test_batch_counts_sum_to_campaign_views(spark, odd):
    summed = ads.ad_batch_window_counts(spark, odd).groupBy("campaign_id", "window_time").agg(
        F.sum("n").alias("seen_count")
    )
    same(summed, ads.campaign_views_table(*ads._load(spark, odd)), ["campaign_id", "window_time", "seen_count"])


def test_unknown_campaign_counts_equal_lookup_misses(spark, odd):
    views = ads.campaign_views_table(*ads._load(spark, odd))
    unknown = views.where(F.col("campaign_id") == "UNKNOWN").agg(F.sum("seen_count")).first()[0] or 0
    misses = ads.ad_lookup_misses(spark, odd).agg(F.sum("views")).first()[0] or 0
    assert unknown == misses


def test_watermarked_counts_never_exceed_unwatermarked(spark, odd):
    full = ads.campaign_views_table(*ads._load(spark, odd)).withColumnRenamed("seen_count", "full")
    kept = ads.ad_campaign_views_watermarked(spark, odd)
    joined = kept.join(full, ["campaign_id", "window_time"], "left")
    assert joined.where(F.col("full").isNull() | (F.col("seen_count") > F.col("full"))).count() == 0


def test_device_windows_count_every_reading_twice(spark, odd):
    readings = devices.readings(spark.read.parquet(f"{odd}/device_lines.parquet")).count()
    total = devices.device_activity_event_time(spark, odd).agg(F.sum("n")).first()[0]
    assert total == 2 * readings


def test_trailing_zeros_without_zeros_is_the_short_window(spark, odd):
    lines, occ = words._words(spark, odd)
    _, last = tick_bounds(lines)
    per_tick = count_per_tick(occ, ["word"])
    dense = dense_running_sum(per_tick, ["word"], last, length=30).where(F.col("n") > 0)
    same(dense, trailing_window(per_tick, ["word"], 30, last), ["tick", "word", "n"])


def test_last_running_total_is_the_running_count(spark, odd):
    last = words.word_state_per_record(spark, odd).groupBy("word").agg(F.max("total").alias("n"))
    same(last, words.word_count_running(spark, odd), ["word", "n"])


def test_totals_count_every_window_tag(spark, odd):
    ranks = trending.hashtag_rank_per_batch(spark, odd).groupBy("tick").agg(
        F.count(F.lit(1)).alias("total"), F.sum("n").alias("occurrences")
    )
    totals = trending.trending_tag_totals(spark, odd).where(F.col("total") > 0)
    same(ranks, totals, ["tick", "total", "occurrences"])


def split_like_the_jvm(line: str) -> list[str]:
    """Plain-Python statement of the split rule: cut at every space, drop trailing
    empty pieces, but an empty line is one empty token."""
    if line == "":
        return [""]
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=[" ", "a", "#", "\t", "\u00e9", "\u00a0"], max_size=8), min_size=1, max_size=20))
def test_tokens_match_the_split_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", tokens("line").alias("t")).collect()}
    assert [got[i] for i in range(len(lines))] == [split_like_the_jvm(s) for s in lines]


def test_republication_sends_every_status_row_copies_times(spark, odd):
    from streamtally.streaming.landed import status_republish

    statuses = spark.read.parquet(f"{odd}/status_feed.parquet")
    published = status_republish(spark, odd, copies=3)
    assert published.count() == 3 * statuses.count()
    per_status = published.groupBy("status_id").agg(F.count(F.lit(1)).alias("c"), F.countDistinct("copy").alias("d"))
    expected = statuses.groupBy("status_id").agg((F.count(F.lit(1)) * 3).alias("c"))
    same(per_status.select("status_id", "c"), expected, ["status_id", "c"])
    assert per_status.where(F.col("d") != 3).count() == 0
