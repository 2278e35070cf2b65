"""Feeds landed from outside systems: topic values, statuses and broker messages.

* topic values: the value of every message of a set of topics, as text, key dropped;
* statuses: the text of every collected status, and its republication as JSON;
* broker messages: the UTF-8 payloads of one broker topic, and their word counts.

Messages are never deduplicated here: a message delivered twice is two rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import tokens, utf8_text
from streamtally.functions.time import tick_of
from streamtally.operators.components import connected_components
from streamtally.operators.trailing import count_per_tick
from streamtally.session import use_utc
from streamtally.sources.tables import read_table

# The ad topic and its retry topic; the broker topic read by default; how many
# times a status is republished.
AD_TOPICS = ("ads.events", "ads.events.retry")
DEFAULT_BROKER_TOPIC = "sensors/0"
COPIES = 1000
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def message_values(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Messages of ``topics`` with their value as UTF-8 text (null when not text)."""
    return messages.where(F.col("topic").isin(*topics)).select(
        "topic",
        "partition",
        "offset",
        "broker_ts",
        tick_of("broker_ts").alias("tick"),
        utf8_text("value").alias("value"),
    )


def topic_message_values(
    spark: SparkSession, folder: str, topics: Sequence[str] = AD_TOPICS
) -> DataFrame:
    """Every landed message of ``topics`` from the earliest offset, value as text."""
    use_utc(spark)
    return message_values(read_table(spark, folder, "ad_messages"), topics)


def status_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every collected status, unfiltered and unchanged."""
    use_utc(spark)
    return read_table(spark, folder, "status_feed").select("status_id", "received_at", "text")


def status_json(statuses: DataFrame) -> DataFrame:
    """``(status_id, value)``: each status serialised as a JSON object with id,
    created_at (UTC, ISO-8601 with milliseconds), user, lang and text; nulls are
    written as JSON null."""
    body = F.struct(
        F.col("status_id").alias("id"),
        F.date_format("created_at", ISO_MILLIS).alias("created_at"),
        F.col("user_handle").alias("user"),
        F.col("lang"),
        F.col("text"),
    )
    return statuses.select("status_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def replicate(df: DataFrame, copies: int, copy_col: str = "copy") -> DataFrame:
    """Each row ``copies`` times, numbered 1 .. copies in ``copy_col``."""
    return df.select("*", F.explode(F.sequence(F.lit(1), F.lit(int(copies)))).alias(copy_col))


def status_republish(spark: SparkSession, folder: str, copies: int = COPIES) -> DataFrame:
    """Every status as JSON, ``copies`` times each, without a key: the messages a
    load-amplifying republisher sends to a topic."""
    use_utc(spark)
    serialised = status_json(read_table(spark, folder, "status_feed"))
    return replicate(serialised, copies).select(
        "status_id",
        F.col("copy").cast("int").alias("copy"),
        F.lit(None).cast("binary").alias("key"),
        "value",
    )


def broker_text(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one broker topic with ``text``, the payload as UTF-8 (null if invalid)."""
    return messages.where(F.col("topic") == topic).withColumn("text", utf8_text("payload"))


def mqtt_topic_text(spark: SparkSession, folder: str, topic: str = DEFAULT_BROKER_TOPIC) -> DataFrame:
    """The text payloads of one broker topic; payloads that are not UTF-8 are left out."""
    use_utc(spark)
    rows = broker_text(read_table(spark, folder, "mqtt_messages"), topic)
    return rows.where(F.col("text").isNotNull()).select("received_at", "qos", "text")


def mqtt_word_count(spark: SparkSession, folder: str, topic: str = DEFAULT_BROKER_TOPIC) -> DataFrame:
    """Words per 2-second tick in the text payloads of one broker topic."""
    use_utc(spark)
    rows = broker_text(read_table(spark, folder, "mqtt_messages"), topic)
    words = rows.select(
        tick_of("received_at").alias("tick"), F.explode(tokens("text")).alias("word")
    )
    return count_per_tick(words, ["word"]).select("tick", "word", "n")


def mqtt_skipped_payloads(
    spark: SparkSession, folder: str, topic: str = DEFAULT_BROKER_TOPIC
) -> DataFrame:
    """``(tick, skipped)``: payloads of the topic that were not UTF-8 and so were skipped."""
    use_utc(spark)
    rows = broker_text(read_table(spark, folder, "mqtt_messages"), topic)
    return (
        rows.where(F.col("text").isNull())
        .groupBy(tick_of("received_at").alias("tick"))
        .agg(F.count(F.lit(1)).alias("skipped"))
    )


def status_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Conversation threads: statuses connected by replies, with their size, authors and time span.

    A reply belongs to the thread of the status it answers. An answered status that the feed
    lacks still holds its replies together, but is not counted. Copies of a status count once.
    """
    use_utc(spark)
    feed = read_table(spark, folder, "status_feed")
    statuses = feed.select("status_id", "user_handle", "created_at", "reply_to_id").distinct()
    roots = connected_components(statuses.select(F.col("status_id").alias("a"), F.col("reply_to_id").alias("b")))
    threads = statuses.join(roots, F.col("status_id") == F.col("node"), "left")
    # Most threads are one status; authors are made distinct first, so that no thread gathers its rows in one task.
    authors = threads.groupBy(F.coalesce("root", "status_id").alias("thread"), "user_handle").agg(
        F.min("status_id").alias("first_id"), F.count_distinct("status_id").alias("statuses"),
        F.min("created_at").alias("started_at"), F.max("created_at").alias("last_at"),
    )
    return authors.groupBy("thread").agg(
        F.min("first_id").alias("thread_id"), F.sum("statuses").alias("statuses"), F.count("user_handle").alias("authors"),
        F.min("started_at").alias("started_at"), F.max("last_at").alias("last_at"),
    ).drop("thread")
