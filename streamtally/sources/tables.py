"""Declared schemas of the landed tables, and readers for them.

Every input is read with a declared schema, never an inferred one, so a stream
keeps its shape across restarts and a batch read does no sampling pass. Tables
are what lies at ``<name>*.parquet`` inside a folder: one file, several landed
files, or folders of part files. Batch and stream readers see the same rows, and a
stream picks up files that land later, whatever their dates.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Landed topic messages: (topic, partition, offset) identifies a message.
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

TEXT_MESSAGE = T.StructType([f for f in TOPIC_MESSAGE.fields if f.name != "key"])

STATUS = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_handle", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("reply_to_id", T.LongType()),
    ]
)

DEVICE_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

BROKER_MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("qos", T.IntegerType()),
        T.StructField("retained", T.BooleanType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

AD_CAMPAIGN = T.StructType(
    [T.StructField("ad_id", T.StringType()), T.StructField("campaign_id", T.StringType())]
)

LOOKUP_LINE = T.StructType(
    [T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())]
)

SEED_COUNT = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("n", T.LongType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "ad_messages": TOPIC_MESSAGE,
    "ad_campaigns": AD_CAMPAIGN,
    "text_messages": TEXT_MESSAGE,
    "status_feed": STATUS,
    "device_lines": DEVICE_LINE,
    "mqtt_messages": BROKER_MESSAGE,
    "lookup_lines": LOOKUP_LINE,
    "initial_counts": SEED_COUNT,
}


#: A stream reads every file it hasn't read yet, so none is too old (Spark's default skips files of over 7 days).
ANY_AGE = "36500d"
#: What one micro-batch takes of a backlog unless a number of files is given.
MICRO_BATCH_BYTES = 1 << 30


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}*.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` as a batch DataFrame with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a stream of landed Parquet files, oldest first.

    ``max_files_per_trigger`` bounds how many files one micro-batch takes; without
    it a micro-batch takes about a gigabyte.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
    return reader.parquet(table_path(folder, name))


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table a job wrote at ``path``, or an empty one if it wrote nothing yet.
    Any other failure to read is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
