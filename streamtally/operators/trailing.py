"""Counts over arrival ticks: trailing windows and dense snapshots.

A "count over the last n ticks, reported every tick" is computed from per-tick
counts, never from raw rows: each ``(tick, key, n)`` is spread over the n reports
it belongs to and summed again. Per-tick counts are pre-aggregated map-side, so a
hot key costs at most one row per tick before the spread.

Dense snapshots (every key ever seen, at every tick, even when idle) are built as
a running sum over each key's change points: a delta of ``+n`` where a count
enters and, for a finite window, ``-n`` where it leaves. A key's run holds at most
two rows per tick, so a hot key cannot overload one task however many records it
has; the dense rows are produced last, by expanding each change point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_per_tick(df: DataFrame, keys: Sequence[str], tick_col: str = "tick") -> DataFrame:
    """``(tick, *keys, n)``: occurrences of each key within each tick."""
    return df.groupBy(tick_col, *keys).agg(F.count(F.lit(1)).alias("n"))


def trailing_window(
    per_tick: DataFrame,
    keys: Sequence[str],
    length: int,
    last_tick: Column,
    tick_col: str = "tick",
    value_col: str = "n",
) -> DataFrame:
    """For every tick t up to ``last_tick``, the sum of ``value_col`` per key over ticks
    ``t-length+1 .. t``. Only keys with a sum above zero appear.

    The sums are computed where they change and expanded last, so no count is
    copied before a shuffle.
    """
    dense = dense_running_sum(per_tick, keys, last_tick, length, tick_col, value_col)
    return dense.where(F.col(value_col) > 0).select(tick_col, *keys, value_col)


def spread_window(
    per_tick: DataFrame,
    keys: Sequence[str],
    length: int,
    last_tick: Column | None,
    tick_col: str = "tick",
    value_col: str = "n",
) -> DataFrame:
    """For every tick t, the sum of ``value_col`` per key over ticks ``t-length+1 .. t``.

    Keys whose counts are zero appear too, and ``keys`` may be empty. No report lies after ``last_tick``
    (with ``None``, every report that holds a count appears).
    """
    end = F.col(tick_col) + (length - 1)
    if last_tick is not None:
        end = F.least(end, last_tick)
    spread = per_tick.select(
        F.explode(F.sequence(F.col(tick_col), end)).alias(tick_col),
        *keys,
        value_col,
    )
    return spread.groupBy(tick_col, *keys).agg(F.sum(value_col).alias(value_col))


def dense_running_sum(
    per_tick: DataFrame,
    keys: Sequence[str],
    last_tick: Column,
    length: int | None = None,
    tick_col: str = "tick",
    value_col: str = "n",
    out_col: str | None = None,
) -> DataFrame:
    """Every key at every tick from its first tick to ``last_tick`` with its running sum.

    With ``length`` the sum covers the last ``length`` ticks only and falls to 0
    once a key is idle that long; without it the sum is all-time.

    The sum only changes where a count enters (its tick) or leaves (its tick plus
    ``length``), so it is computed at those change points alone, and each change
    point is then expanded over the ticks up to the next one. The expansion, the
    only step as large as the output, runs spread over all shuffle partitions and
    is followed by no shuffle.
    """
    out_col = out_col or value_col
    enter = per_tick.select(*keys, tick_col, F.col(value_col).cast("bigint").alias("_d"))
    deltas = enter
    if length is not None:
        leave = per_tick.where(F.col(tick_col) + length <= last_tick).select(
            *keys,
            (F.col(tick_col) + length).alias(tick_col),
            (-F.col(value_col)).cast("bigint").alias("_d"),
        )
        deltas = deltas.unionByName(leave)
    changes = deltas.groupBy(*keys, tick_col).agg(F.sum("_d").alias("_d"))
    w = Window.partitionBy(*keys).orderBy(tick_col)
    points = changes.select(
        *keys,
        tick_col,
        F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(out_col),
        F.coalesce(F.lead(tick_col).over(w) - 1, last_tick).alias("_until"),
    )
    partitions = int(per_tick.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return points.repartition(partitions).select(
        *keys,
        F.explode(F.sequence(F.col(tick_col), F.col("_until"))).alias(tick_col),
        out_col,
    )
