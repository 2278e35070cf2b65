"""Time columns: epoch milliseconds, arrival ticks and tumbling epoch windows.

An arrival *tick* is the fixed arrival interval a record landed in, by default
2 seconds: ``tick = floor(epoch_millis(ts) / 2000)``. Jobs that count "per batch"
count per tick, which keeps their results independent of how a streaming engine
happens to cut its micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TICK_MS = 2000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp column (time-zone independent)."""
    return F.unix_millis(_col(ts))


def tick_of(ts: Column | str, interval_ms: int = TICK_MS) -> Column:
    """The arrival tick of a timestamp: ``floor(epoch_millis / interval_ms)``."""
    return F.floor(epoch_millis(ts) / F.lit(float(interval_ms))).cast("bigint")


def epoch_window_start(epoch_ms: Column | str, width_ms: int = 10000) -> Column:
    """Tumbling window of epoch milliseconds, truncating toward zero.

    ``width * (ms div width)``: before 1970 this differs from ``F.window``, which
    floors; the ad job has always truncated.
    """
    ms = _col(epoch_ms).cast("bigint")
    return ms - ms % F.lit(int(width_ms)).cast("bigint")
