"""Trending hashtags: the most frequent tags of the last 60 seconds, every 2 seconds.

Statuses (or text messages) are split at single spaces; a hashtag is a token that
starts with ``#``, kept exactly as written (case, punctuation and Unicode form
matter, a bare ``#`` counts, ``mid#x`` does not). Arrival ticks are 2 seconds, and
a report at tick t covers ticks ``t-29 .. t``. Tags are ranked by count
descending, then by tag in UTF-8 byte order.

Tags are counted per tick first (partial aggregation before any shuffle), then
each per-tick count is spread over the 30 reports it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.text import hashtag_filter, tokens, utf8_text
from streamtally.functions.time import epoch_millis, tick_of
from streamtally.operators.ranking import rank_by_range, rank_within
from streamtally.operators.sketches import trailing_distinct_estimate, trailing_heavy_hitters
from streamtally.operators.ticks import tick_bounds, tick_range
from streamtally.operators.trailing import count_per_tick, spread_window, trailing_window
from streamtally.session import use_utc
from streamtally.sources.kept import keep
from streamtally.sources.tables import read_table

# A report covers the last 30 two-second ticks (60 s) and lists the top 10 tags.
WINDOW_TICKS = 30
TOP = 10
KEY = ["topic", "partition", "offset"]
# Report formats: a header with the number of distinct tags, then one line per
# ranked tag with its count.
HEADER = "Popular topics in last 60 seconds (%d total):"
LINE = "%s (%d tweets)"


def status_ticks(statuses: DataFrame) -> DataFrame:
    """Statuses with the arrival ``tick`` of their receipt time."""
    return statuses.withColumn("tick", tick_of("received_at"))


def status_tags(statuses: DataFrame) -> DataFrame:
    """``(tick, tag)``: one row per hashtag occurrence in the statuses."""
    return status_ticks(statuses).select(
        "tick", F.explode(hashtag_filter(tokens("text"))).alias("tag")
    )


def topic_tags(messages: DataFrame) -> DataFrame:
    """``(tick, tag)`` from the lines of a text topic."""
    lines = messages.select(tick_of("broker_ts").alias("tick"), utf8_text("value").alias("line"))
    return lines.select("tick", F.explode(hashtag_filter(tokens("line"))).alias("tag"))


def window_counts(tags: DataFrame, last_tick) -> DataFrame:
    """``(tick, tag, n)``: occurrences over the last 30 ticks at every tick."""
    return trailing_window(count_per_tick(tags, ["tag"]), ["tag"], WINDOW_TICKS, last_tick)


def top_tags(counts: DataFrame, k: int | None = TOP) -> DataFrame:
    """Rank tags per tick by count, then tag; keep the first ``k`` (all if None)."""
    return rank_within(counts, ["tick"], "n", "tag", k)


def _statuses(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "status_feed")


def _status_window(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    statuses = status_ticks(_statuses(spark, folder))
    _, last = tick_bounds(statuses)
    return statuses, window_counts(status_tags(statuses), last)


def trending_hashtags_statuses(spark: SparkSession, folder: str, k: int = TOP) -> DataFrame:
    """Every tick, the top ``k`` hashtags of statuses received in the last 60 seconds."""
    _, counts = _status_window(spark, folder)
    return top_tags(counts, k).select(
        "tick", F.col("position").cast("int").alias("position"), "tag", "n"
    )


def trending_hashtags_topic(spark: SparkSession, folder: str, k: int = TOP) -> DataFrame:
    """Every tick, the top ``k`` hashtags of text-topic lines of the last 60 seconds."""
    use_utc(spark)
    messages = read_table(spark, folder, "text_messages")
    _, last = tick_bounds(messages.select(tick_of("broker_ts").alias("tick")))
    counts = window_counts(topic_tags(messages), last)
    return top_tags(counts, k).select(
        "tick", F.col("position").cast("int").alias("position"), "tag", "n"
    )


def hashtag_rank_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every tick, the full ranking of all hashtags of the last 60 seconds."""
    _, counts = _status_window(spark, folder)
    counts = keep(counts.select("tick", "tag", "n"), "hashtag-counts")
    return rank_by_range(counts, ["tick"], [F.col("n").desc(), F.col("tag")]).select("tick", "tag", "n", "position")


def tag_totals(statuses: DataFrame, counts: DataFrame) -> DataFrame:
    """``(tick, total, occurrences)`` for every tick of the statuses, zeros included."""
    per_tick = counts.groupBy("tick").agg(
        F.count(F.lit(1)).alias("total"), F.sum("n").alias("occurrences")
    )
    return tick_range(statuses).join(per_tick, on="tick", how="left").select(
        "tick",
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.col("occurrences"), F.lit(0)).cast("bigint").alias("occurrences"),
    )


def trending_tag_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every tick, the number of distinct hashtags of the last 60 seconds and their occurrences."""
    statuses, counts = _status_window(spark, folder)
    return tag_totals(statuses, counts)


def trending_report_lines(spark: SparkSession, folder: str, k: int = TOP) -> DataFrame:
    """Every tick's report: a header with the distinct tag total, then one line per top tag."""
    statuses, counts = _status_window(spark, folder)
    headers = tag_totals(statuses, counts).select(
        "tick",
        F.lit(0).alias("line_no"),
        F.format_string(HEADER, F.col("total")).alias("line"),
    )
    lines = top_tags(counts, k).select(
        "tick",
        F.col("position").cast("int").alias("line_no"),
        F.format_string(LINE, F.col("tag"), F.col("n")).alias("line"),
    )
    return headers.unionByName(lines)


def distinct_tags_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Every tick, an estimate of the distinct hashtags of the last 60 seconds."""
    statuses = status_ticks(_statuses(spark, folder))
    _, last = tick_bounds(statuses)
    est = trailing_distinct_estimate(status_tags(statuses), "tag", WINDOW_TICKS, last)
    return tick_range(statuses).join(est, on="tick", how="left").select(
        "tick", F.coalesce(F.col("estimate"), F.lit(0.0)).alias("total_estimate")
    )


def trending_hashtags_approx(
    spark: SparkSession, folder: str, k: int = TOP, capacity: int = 999
) -> DataFrame:
    """Every tick, an approximate top ``k`` of the last 60 seconds from per-tick
    summaries of ``capacity`` tags; estimates overcount by at most 1/(capacity+1)
    of the window's occurrences."""
    statuses = status_ticks(_statuses(spark, folder))
    _, last = tick_bounds(statuses)
    per_tick = count_per_tick(status_tags(statuses), ["tag"])
    top = trailing_heavy_hitters(per_tick, "tag", WINDOW_TICKS, last, k, capacity)
    return top.select("tick", "tag", "n_estimate")


def trending_hashtags_event_time(
    spark: SparkSession, folder: str, k: int = TOP, length_s: int = 60, slide_s: int = 10
) -> DataFrame:
    """Top ``k`` hashtags per posting-time window of ``length_s`` sliding by ``slide_s``.

    Tags are counted per slide-long slot of ``created_at``, and each slot count is
    spread over the ``length_s / slide_s`` windows that contain it.
    """
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    per_window = length_s // slide_s
    statuses = _statuses(spark, folder)
    slot = F.floor(epoch_millis("created_at") / F.lit(slide_s * 1000.0)).cast("bigint")
    tags = statuses.select(
        slot.alias("tick"), F.explode(hashtag_filter(tokens("text"))).alias("tag")
    )
    per_slot = count_per_tick(tags, ["tag"])
    # A window is named by its last slot e; it starts at slot e - per_window + 1.
    counts = spread_window(per_slot, ["tag"], per_window, None)
    ranked = top_tags(counts, k)
    start_ms = (F.col("tick") - (per_window - 1)) * (slide_s * 1000)
    return ranked.select(
        F.timestamp_millis(start_ms).alias("window_start"),
        F.timestamp_millis(start_ms + length_s * 1000).alias("window_end"),
        F.col("position").cast("int").alias("position"),
        "tag",
        "n",
    )


def hashtag_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Every hashtag token of the text topic, with its message and position."""
    use_utc(spark)
    messages = read_table(spark, folder, "text_messages")
    rows = messages.select(
        *KEY,
        tick_of("broker_ts").alias("tick"),
        F.posexplode(tokens(utf8_text("value"))).alias("pos", "tag"),
    )
    return rows.where(F.col("tag").startswith("#")).select(*KEY, "pos", "tick", "tag")


def hashtag_surges(spark: SparkSession, folder: str) -> DataFrame:
    """For every hashtag, the period in which it was used most above its usual share.

    A period runs from one minute with the hashtag to another. Its ``excess`` is the number of uses
    beyond the hashtag's share of all hashtags in these minutes. With running totals of both, that
    is a difference between the period's end and its start, so the best start for each end is a
    running minimum. A hashtag is one row per minute, however often it is used. Sums are exact.
    """
    statuses = _statuses(spark, folder).select("status_id", "created_at", "text").distinct()
    minute = F.date_trunc("minute", "created_at").alias("minute")
    used = statuses.select(minute, F.explode(hashtag_filter(tokens("text"))).alias("tag"))
    used = keep(used.groupBy("tag", "minute").agg(F.count("*").alias("c")), "hashtag-minutes")
    by_minute = Window.orderBy("minute")  # a row per minute of the feed
    minutes = used.groupBy("minute").agg(F.sum("c").alias("all_c")).withColumn("all_until", F.sum("all_c").over(by_minute))
    tag = Window.partitionBy("tag")
    so_far = tag.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    rows = used.join(minutes, "minute").withColumns(
        {"until": F.sum("c").over(so_far), "n": F.sum("c").over(tag), "everything": used.agg(F.sum("c")).scalar()}
    )

    def level(uses: Column, everyone: Column) -> Column:
        """Uses above the usual share up to a moment, times all uses, which keeps it whole."""
        return uses * F.col("everything").cast("decimal(19,0)") - F.col("n") * everyone.cast("decimal(19,0)")

    start = F.struct(level(F.col("until") - F.col("c"), F.col("all_until") - F.col("all_c")).alias("level"),
                     (-F.unix_seconds("minute")).alias("late"), (F.col("until") - F.col("c")).alias("before"))
    ends = rows.withColumn("start", F.min(start).over(so_far))
    excess = level(F.col("until"), F.col("all_until")) - F.col("start.level")
    best = ends.groupBy("tag").agg(F.min(F.struct(
        (-excess).alias("missing"), (F.unix_seconds("minute") + F.col("start.late")).alias("length"), "minute",
        (F.col("until") - F.col("start.before")).alias("n_surge"), (-F.col("start.late")).alias("first"), "n", "everything")).alias("b"))
    return best.select(
        "tag", F.timestamp_seconds("b.first").alias("surge_start"), (F.col("b.minute") + F.expr("INTERVAL 1 MINUTE")).alias("surge_end"),
        "b.n_surge", "b.n", (-F.col("b.missing").cast("double") / F.col("b.everything")).alias("excess"),
    )
