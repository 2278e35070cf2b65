"""Comma-separated lookup files: one ``word,label`` pair per line.

Lines are split at every comma, with no quoting, and trailing empty fields are
dropped (the JVM ``String.split(",")`` rule). A line keeps ``word`` = field 1 and
``label`` = field 2 exactly as written; later fields are ignored and an empty word
is allowed. A line left with fewer than two fields (no comma, empty, ``k,``) is
rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import java_split
from streamtally.sources.tables import read_table


def parse_lookup_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``(line_no, line)`` rows into ``(line_no, word, label)`` pairs and
    ``(line_no, line)`` rejects."""
    fields = lines.withColumn("_f", java_split(F.col("line"), ","))
    ok = F.size("_f") >= 2
    pairs = fields.where(ok).select(
        "line_no", F.col("_f")[0].alias("word"), F.col("_f")[1].alias("label")
    )
    rejects = fields.where(~ok | F.col("_f").isNull()).select("line_no", "line")
    return pairs, rejects


def word_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup file as ``(line_no, word, label)`` pairs."""
    pairs, _ = parse_lookup_lines(read_table(spark, folder, "lookup_lines"))
    return pairs


def word_label_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup lines without a second field, with their line numbers."""
    _, rejects = parse_lookup_lines(read_table(spark, folder, "lookup_lines"))
    return rejects
