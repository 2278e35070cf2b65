"""Reading corpus tables and keeping intermediate results.

Intermediate results that are used more than once are written as Parquet below
``spark.checkpoint.dir``, the folder all machines of a cluster share. A lost
executor then costs the tasks it was running and nothing that was finished.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.session import new_run_folder
from streamtally.sources.kept import keep
from streamtally.sources.tables import read_table

__all__ = ["keep", "keep_bucketed", "read_corpus_table", "row_key", "without"]


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All files of a table: ``<name>*.parquet`` in ``folder``."""
    return read_table(spark, folder, name)


def keep_bucketed(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``keep``, with rows bucketed by ``key``, so that a join on it need not shuffle them."""
    spark = df.sparkSession
    table = f"kept_{uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = df.write.option("compression", "zstd").option("path", new_run_folder(spark, name))
    files.bucketBy(buckets, key).saveAsTable(table)
    kept = spark.table(table)
    spark.sql(f"drop table {table}")  # the name only: files of a table with a path stay
    return kept


def row_key() -> list[Column]:
    """Columns that tell the rows of a documents table apart.

    Rows that agree in id, text and source get equal verdicts from every
    operator, so they may share a key.
    """
    return [F.col("doc_id").alias("key_id"), F.xxhash64("text", "source").alias("key_hash")]


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``row_key()`` is in ``rejected``."""
    gone = rejected.select("key_id", "key_hash").distinct()
    same = docs["doc_id"].eqNullSafe(gone["key_id"]) & (F.xxhash64(docs["text"], docs["source"]) == gone["key_hash"])
    return docs.join(gone, same, "left_anti")
