"""Device activity jobs: readings per device in sliding windows.

Device gateways land files of JSON lines ``{"createdAt": ..., "signal": n,
"deviceId": n}``. A line is *usable* when its body is one JSON object; its event
time is ``createdAt`` read as UTC when it has the layout ``yyyy-MM-dd HH:mm:ss``
(or a 'T' separator, optionally with a fraction), and ``deviceId`` and ``signal``
are JSON integers or null. Windows are 20 seconds long and start every 10
seconds from the epoch, so each reading falls in two. Lines landed twice count
twice, as the gateways delivered them.

Window counts are plain ``groupBy(window(...), deviceId)`` aggregates with partial
aggregation before the shuffle; a hot device contributes one partial row per
window per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.payloads import parse_device_lines
from streamtally.functions.time import tick_of
from streamtally.operators.watermark import watermark_per_tick
from streamtally.session import use_utc
from streamtally.sources.tables import read_table

# Device windows: 20 seconds long, starting every 10 seconds.
WINDOW = "20 seconds"
SLIDE = "10 seconds"


def typed_lines(lines: DataFrame) -> DataFrame:
    """Landed lines with ``usable``, ``eventTime``, ``deviceId`` and ``signal``."""
    return parse_device_lines(lines)


def readings(lines: DataFrame) -> DataFrame:
    """Usable lines with an event time: the readings that event-time windows count."""
    return typed_lines(lines).where(F.col("usable") & F.col("eventTime").isNotNull())


def windowed(df: DataFrame, time_col: str) -> DataFrame:
    """Each row once per sliding window it falls in, with ``window_start``/``window_end``."""
    return df.withColumn("_w", F.window(time_col, WINDOW, SLIDE)).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    ).drop("_w")


def window_counts(df: DataFrame, time_col: str) -> DataFrame:
    """``(window_start, window_end, deviceId, n)`` over sliding windows of ``time_col``."""
    counts = df.groupBy(F.window(time_col, WINDOW, SLIDE).alias("w"), "deviceId").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "deviceId",
        "n",
    )


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "device_lines")


def device_events_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Usable device lines as typed readings with an event timestamp."""
    typed = typed_lines(_lines(spark, folder))
    return typed.where("usable").select(
        "file_name", "line_no", "landed_at", "eventTime", "deviceId", "signal"
    )


def device_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed device lines whose body is not one JSON object, unchanged."""
    typed = typed_lines(_lines(spark, folder))
    return typed.where(~F.col("usable")).select("file_name", "line_no", "landed_at", "body")


def device_activity_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per device in 20 s event-time windows sliding by 10 s, late ones included."""
    return window_counts(readings(_lines(spark, folder)), "eventTime")


def device_activity_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Usable lines per device in 20 s windows of their landing (processing) time."""
    usable = typed_lines(_lines(spark, folder)).where("usable")
    return window_counts(usable, "landed_at")


def device_signal_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Signal strength summary per device and sliding event-time window."""
    rows = readings(_lines(spark, folder))
    stats = rows.groupBy(F.window("eventTime", WINDOW, SLIDE).alias("w"), "deviceId").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("signal").alias("n_signal"),
        F.min("signal").alias("signal_min"),
        F.max("signal").alias("signal_max"),
        F.avg("signal").alias("signal_avg"),
    )
    return stats.select(
        F.col("w.start").alias("window_start"),
        "deviceId",
        "n",
        "n_signal",
        "signal_min",
        "signal_max",
        "signal_avg",
    )


def device_late_updates(spark: SparkSession, folder: str, late_after_s: int = 60) -> DataFrame:
    """Device windows changed by readings that landed long after the window ended."""
    rows = windowed(readings(_lines(spark, folder)), "eventTime")
    late = F.col("landed_at") >= F.col("window_end") + F.expr(f"INTERVAL {int(late_after_s)} SECONDS")
    stats = rows.groupBy("window_start", "deviceId").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max("landed_at").alias("last_landed"),
    )
    return stats.where(F.col("n_late") > 0)


def device_activity_watermarked(
    spark: SparkSession, folder: str, delay_s: int = 600
) -> DataFrame:
    """Event-time window counts behind a watermark: a reading landing in tick t counts
    for a window only if the window ends after the greatest earlier event time
    minus ``delay_s``."""
    rows = readings(_lines(spark, folder)).withColumn("tick", tick_of("landed_at"))
    # One pass gives the per-window counts of each tick and the tick's greatest
    # event time, from which the watermark is derived.
    per_tick = windowed(rows, "eventTime").groupBy("tick", "window_start", "window_end", "deviceId").agg(
        F.count(F.lit(1)).alias("n"), F.max("eventTime").alias("_latest")
    )
    marks = watermark_per_tick(per_tick, "_latest")
    kept = per_tick.join(marks, on="tick", how="left").where(
        F.col("watermark_base").isNull()
        | (F.col("window_end") > F.col("watermark_base") - F.expr(f"INTERVAL {int(delay_s)} SECONDS"))
    )
    return kept.groupBy("window_start", "window_end", "deviceId").agg(F.sum("n").alias("n"))


def device_outages(spark: SparkSession, folder: str, silent_s: int = 120) -> DataFrame:
    """Periods of over ``silent_s`` seconds in which a device took no reading.

    Readings count at the time they were taken, so late ones fill gaps. A period
    that lasts until the newest landed file has no end yet.
    """
    lines = _lines(spark, folder)
    taken = typed_lines(lines).where("deviceId is not null and eventTime is not null")
    following = Window.partitionBy("deviceId").orderBy("silent_from")
    spans = taken.select("deviceId", F.col("eventTime").alias("silent_from")).distinct().withColumn(
        "silent_to", F.lead("silent_from").over(following)
    )
    end = F.coalesce("silent_to", lines.agg(F.max("landed_at")).scalar())
    return spans.where(F.unix_micros(end) - F.unix_micros("silent_from") > silent_s * 1_000_000)
