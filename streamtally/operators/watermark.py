"""Event-time watermarks on tables.

A streaming aggregation with ``withWatermark(delay)`` drops a row of a micro-batch
when its window ended at or before the watermark, the greatest event time of all
earlier batches minus ``delay``. On a table whose rows carry their arrival tick,
the same watermark at tick t is the running maximum of per-tick maxima over the
ticks before t. Per-tick maxima are one row per tick, so the running maximum runs
over a table that grows with the time span, not with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def watermark_per_tick(rows: DataFrame, event_col: str, tick_col: str = "tick") -> DataFrame:
    """``(tick, watermark_base)``: the greatest ``event_col`` over all ticks before each tick
    holding rows (null for the first)."""
    per_tick = rows.groupBy(tick_col).agg(F.max(event_col).alias("_mx"))
    w = Window.orderBy(tick_col).rowsBetween(Window.unboundedPreceding, -1)
    return per_tick.select(tick_col, F.max("_mx").over(w).alias("watermark_base"))
