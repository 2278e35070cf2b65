"""Spreading the rows of every arrival tick evenly over partitions.

Rows are dealt out in turn, and each part of a tick gets a partition by number, not by a
hash, so two parts of a tick never fall together. Ticks follow each other around the
partitions, whose number grows with the cluster and not with a single tick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_ticks(rows: DataFrame, parts: int, tick_col: str = "tick") -> DataFrame:
    """``rows`` with those of each tick in ``parts`` partitions of nearly equal size.

    Each task that reads rows deals them out in turn, so parts differ by about one row a
    task. Columns and rows stay as they are.
    """
    wanted = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = parts * -(-wanted // parts)
    turn = F.monotonically_increasing_id() % parts
    number = F.pmod(F.col(tick_col) * parts + turn, F.lit(partitions)).cast("int")
    return rows.repartitionById(partitions, number)


def spread_report(rows: DataFrame, tick_col: str = "tick") -> DataFrame:
    """``(tick, partitions, rows, fewest, most)``: the partitions that hold a tick's rows, and the
    least and greatest number of rows in one of them."""
    held = rows.groupBy(tick_col, F.spark_partition_id().alias("_p")).agg(F.count("*").alias("_n"))
    return held.groupBy(tick_col).agg(
        F.count("*").alias("partitions"), F.sum("_n").alias("rows"), F.min("_n").alias("fewest"), F.max("_n").alias("most")
    )
