"""Stream readers for the transports the jobs consume, beside the landed tables.

* ``text_line_stream``   one row per line of text files landing in a folder;
* ``json_file_stream``   JSON-lines files landing in a folder, with a declared
                         schema or, for exploration, an inferred one;
* ``topic_stream``       a set of Kafka topics, renamed to the landed message
                         columns so that every job runs on it unchanged.

The Kafka source needs the ``spark-sql-kafka`` package on the cluster; the
landed Parquet tables of ``sources.tables`` have the same columns and are what
the tests read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.sources.tables import ANY_AGE


def text_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``(value)``: every line of the text files landing in ``folder``."""
    reader = spark.readStream.format("text").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def json_file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """JSON-lines files landing in ``folder``, read with ``schema``.

    Without a schema, one is inferred from the files already present, which
    suits exploration but not a job that must keep its shape across restarts.
    """
    if schema is None:
        spark.conf.set("spark.sql.streaming.schemaInference", "true")
    reader = spark.readStream.format("json").option("maxFileAge", ANY_AGE)
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to ``topics`` and return the landed message columns
    ``(topic, partition, offset, broker_ts, key, value)``.

    The offsets of every micro-batch are kept in the query's checkpoint, so a
    restart resumes at the first message not yet committed.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("broker_ts"),
        "key",
        "value",
    )
