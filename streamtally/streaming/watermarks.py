"""Watermarked window counts as append-mode streams.

``withWatermark(t, delay)`` makes a micro-batch drop rows whose window ended at or
before the watermark (the greatest event time of earlier batches minus
``delay``), emit each window once, when the watermark passes its end, and free
that window's state. With one micro-batch per arrival tick these streams give
exactly the rows of the table forms in ``plans.ads`` and ``plans.devices`` for
every window that has closed; windows still open when the input ends stay in
state until later data moves the watermark past them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.plans.ads import campaign_of, view_events
from streamtally.plans.devices import SLIDE, WINDOW, readings
from streamtally.session import new_run_folder, use_utc
from streamtally.sources.tables import read_table, read_table_stream
from streamtally.streaming.landed import run_to_table


def ad_views_watermarked_stream(
    spark: SparkSession, folder: str, delay: str = "60 seconds", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Views per campaign and 10-second window, final once the watermark passes.

    Windows start at multiples of 10 seconds from the epoch (for event times
    before 1970 this floors, where the table form truncates toward zero).
    """
    use_utc(spark)
    messages = read_table_stream(spark, folder, "ad_messages", max_files_per_trigger)
    campaigns = read_table(spark, folder, "ad_campaigns")
    views = campaign_of(view_events(messages), campaigns)
    timed = views.withColumn("event_ts", F.timestamp_millis("event_time")).withWatermark("event_ts", delay)
    counts = timed.groupBy(F.window("event_ts", "10 seconds").alias("w"), "campaign_id").agg(
        F.count(F.lit(1)).alias("seen_count")
    )
    return counts.select(
        "campaign_id", F.unix_millis(F.col("w.start")).alias("window_time"), "seen_count"
    )


def device_activity_watermarked_stream(
    spark: SparkSession, folder: str, delay: str = "10 minutes", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Device counts per sliding event-time window, final once the watermark passes."""
    use_utc(spark)
    lines = read_table_stream(spark, folder, "device_lines", max_files_per_trigger)
    timed = readings(lines).withWatermark("eventTime", delay)
    counts = timed.groupBy(F.window("eventTime", WINDOW, SLIDE).alias("w"), "deviceId").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "deviceId", "n"
    )


def device_window_final_counts(spark: SparkSession, folder: str, delay: str = "10 minutes") -> DataFrame:
    """Device window counts as an append-mode stream reports them: each window once,
    final, after the watermark (greatest event time minus ``delay``) has passed
    its end. Windows still open when the landed input ends are not reported yet."""
    stream = device_activity_watermarked_stream(spark, folder, delay)
    return run_to_table(stream, new_run_folder(spark, "device_window_final_counts"))
