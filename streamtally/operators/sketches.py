"""Approximate aggregates for very large key spaces.

Distinct counts use HyperLogLog sketches (Apache DataSketches, built into Spark):
a sketch per group is a few kilobytes whatever the group's size, sketches of
adjacent ticks merge, and the estimate of ``lg_k = 14`` has a relative standard
error of about 0.8%.

Heavy hitters over a trailing window use per-tick summaries: the ``capacity``
most frequent keys of each tick with their exact counts, plus the tick's *floor*,
the count at rank ``capacity + 1`` (0 when the tick has fewer keys). A key missing
from a tick's summary occurred there at most floor times, so adding the floor for
every tick where a key is missing gives an estimate that is never below the true
window count and exceeds it by at most ``occurrences / (capacity + 1)``. Only
summaries, never all keys, are spread across the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators.trailing import spread_window

LG_K = 14


def distinct_estimate(df: DataFrame, group_cols: Sequence[str], value_col: str, lg_k: int = LG_K) -> DataFrame:
    """``(*group_cols, estimate)``: approximate distinct count of ``value_col`` per group."""
    return df.groupBy(*group_cols).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value_col, lg_k)).cast("double").alias("estimate")
    )


def sketch_per_group(df: DataFrame, group_cols: Sequence[str], value_col: str, lg_k: int = LG_K) -> DataFrame:
    """``(*group_cols, sketch)``: a mergeable distinct-count sketch per group."""
    return df.groupBy(*group_cols).agg(F.hll_sketch_agg(value_col, lg_k).alias("sketch"))


def merged_estimate(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge ``sketch`` rows per group and estimate the distinct count of the union."""
    return sketches.groupBy(*group_cols).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("estimate")
    )


def trailing_distinct_estimate(
    keyed: DataFrame,
    key_col: str,
    length: int,
    last_tick: Column,
    tick_col: str = "tick",
    lg_k: int = LG_K,
) -> DataFrame:
    """``(tick, estimate)``: distinct keys over the last ``length`` ticks, per tick.

    One sketch per tick is spread over the reports it belongs to and merged there.
    """
    per_tick = sketch_per_group(keyed, [tick_col], key_col, lg_k)
    spread = per_tick.select(
        F.explode(F.sequence(F.col(tick_col), F.least(F.col(tick_col) + (length - 1), last_tick))).alias(
            tick_col
        ),
        "sketch",
    )
    return merged_estimate(spread, [tick_col])


def trailing_heavy_hitters(
    per_tick: DataFrame,
    key_col: str,
    length: int,
    last_tick: Column,
    k: int,
    capacity: int = 999,
    tick_col: str = "tick",
    count_col: str = "n",
) -> DataFrame:
    """``(tick, key, n_estimate, position)``: approximate top ``k`` keys over the
    last ``length`` ticks at every tick, from per-tick summaries of ``capacity`` keys.

    ``per_tick`` holds ``(tick, key, n)``. Estimates overcount by at most the window's
    occurrences divided by ``capacity + 1``.
    """
    w = Window.partitionBy(tick_col).orderBy(F.col(count_col).desc(), F.col(key_col).asc())
    ranked = per_tick.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= capacity + 1)
    floors = ranked.where(F.col("_r") == capacity + 1).select(tick_col, F.col(count_col).alias("_floor"))
    summary = (
        ranked.where(F.col("_r") <= capacity)
        .join(floors, on=tick_col, how="left")
        .select(
            tick_col,
            key_col,
            (F.col(count_col) - F.coalesce(F.col("_floor"), F.lit(0))).alias("_excess"),
        )
    )
    window_excess = spread_window(summary, [key_col], length, last_tick, tick_col, "_excess")
    window_floor = spread_window(
        floors.select(tick_col, F.col("_floor")), [], length, last_tick, tick_col, "_floor"
    )
    estimates = window_excess.join(window_floor, on=tick_col, how="left").select(
        tick_col,
        key_col,
        (F.col("_excess") + F.coalesce(F.col("_floor"), F.lit(0))).cast("bigint").alias("n_estimate"),
    )
    w_top = Window.partitionBy(tick_col).orderBy(F.col("n_estimate").desc(), F.col(key_col).asc())
    return estimates.withColumn("position", F.row_number().over(w_top)).where(F.col("position") <= k)
