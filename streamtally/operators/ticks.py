"""The range of arrival ticks of a table, gaps included.

Jobs that report on every batch (zero counts, dense snapshots) need all ticks from
the first to the last, not only the ticks that hold data. The range is generated
in two levels, blocks of ticks and then ticks within a block, so that a long
range is spread over many tasks instead of being built in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 4096


def tick_bounds(df: DataFrame, tick_col: str = "tick") -> tuple[Column, Column]:
    """Smallest and largest tick of ``df`` as scalar-subquery columns."""
    low = df.agg(F.min(tick_col)).scalar()
    high = df.agg(F.max(tick_col)).scalar()
    return low, high


def tick_range(df: DataFrame, tick_col: str = "tick", block: int = BLOCK) -> DataFrame:
    """One row ``(tick)`` per tick from the smallest to the largest tick of ``df``."""
    bounds = df.agg(F.min(tick_col).alias("lo"), F.max(tick_col).alias("hi"))
    blocks = bounds.select(
        "lo",
        "hi",
        F.explode(
            F.sequence(F.floor(F.col("lo") / block), F.floor(F.col("hi") / block))
        ).alias("blk"),
    ).repartition("blk")
    start = F.greatest(F.col("blk") * block, F.col("lo")).cast("bigint")
    end = F.least(F.col("blk") * block + (block - 1), F.col("hi")).cast("bigint")
    return blocks.select(F.explode(F.sequence(start, end)).alias(tick_col))
