"""Per-record running totals: one output row per input occurrence.

The total of an occurrence is the number of occurrences of its key up to and
including it, in a total order (arrival time, then any tie-break columns). A
streaming job keeps this as keyed state; on a table the same rows come from a
two-level prefix sum that never sends all of a key's records to one task:

1. count each key's occurrences per short chunk of arrival time (100 ms by
   default; pre-aggregated map-side);
2. prefix-sum those chunk counts along each key's chunks: at most one row per
   chunk, so a key's run is bounded by the time span, not by its record count;
3. number the occurrences within each (key, chunk) and add the prefix.

Optional seeds start a key's total from a given count, and an idle limit forgets
a key (seed included) when it reappears more than ``idle_ticks`` after it was last
touched, restarting its total at zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_sessions(
    rows: DataFrame,
    key: str,
    idle_ticks: int | None,
    order_col: str = "tick",
    seed_col: str | None = None,
    seed_tick: Column | None = None,
    tick_col: str | None = None,
) -> DataFrame:
    """Number each key's runs of activity (``_sess``) along its rows in ``order_col`` order.

    A new run starts when a key reappears more than ``idle_ticks`` ticks after the
    tick that last touched it (``tick_col``, which must not decrease along
    ``order_col``; by default the order column itself). A seed counts as touching
    its key at ``seed_tick``.
    """
    tick_col = tick_col or order_col
    w = Window.partitionBy(key).orderBy(order_col)
    if idle_ticks is None:
        return rows.withColumn("_sess", F.lit(0).cast("bigint"))
    prev = F.lag(tick_col).over(w)
    if seed_col is not None and seed_tick is not None:
        prev = F.coalesce(prev, F.when(F.col(seed_col).isNotNull(), seed_tick))
    broke = F.coalesce((F.col(tick_col) - prev > idle_ticks).cast("bigint"), F.lit(0).cast("bigint"))
    staged = rows.withColumn("_brk", broke)
    return staged.withColumn(
        "_sess", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).drop("_brk")


def chunk_counts(
    occurrences: DataFrame, key: str, tick_col: str = "tick", time_col: str = "broker_ts", chunk_ms: int = 100
) -> DataFrame:
    """``(key, tick, _chunk, _c)``: occurrences of each key per chunk of ``chunk_ms``. Counts of
    several sets of occurrences add up, so they can be stored as rows arrive."""
    staged = occurrences.withColumn("_chunk", _chunk_of(time_col, chunk_ms))
    return staged.groupBy(key, tick_col, "_chunk").agg(F.count(F.lit(1)).alias("_c"))


def _chunk_of(time_col: str, chunk_ms: int) -> Column:
    return F.floor(F.unix_micros(time_col) / F.lit(chunk_ms * 1000.0)).cast("bigint")


def running_totals(
    occurrences: DataFrame,
    key: str,
    order_cols: Sequence[str],
    tick_col: str = "tick",
    seeds: DataFrame | None = None,
    seed_value_col: str = "n",
    idle_ticks: int | None = None,
    seed_tick: Column | None = None,
    seed_tick_col: str | None = None,
    total_col: str = "total",
    time_col: str = "broker_ts",
    chunk_ms: int = 100,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``total_col`` to every occurrence: its key's running count in the order
    ``order_cols`` (which starts with ``time_col``), starting from the key's seed
    if one is given. Seeds count as touched at ``seed_tick``, or each at its own
    tick in their column ``seed_tick_col``.

    Occurrences are numbered within chunks of ``chunk_ms`` of ``time_col`` (a
    divisor of the tick length), so one task numbers at most one key's
    occurrences of ``chunk_ms``; the chunk counts are prefix-summed along each
    key's chunks, whose number is bounded by the time span, not the data.

    ``counts`` are ``chunk_counts`` of all occurrences ever seen, if they are stored.
    ``occurrences`` can then be those of some whole chunks only.
    """
    staged = occurrences.withColumn("_chunk", _chunk_of(time_col, chunk_ms))
    if counts is None:
        counts = chunk_counts(occurrences, key, tick_col, time_col, chunk_ms)
    per_chunk = counts.groupBy(key, tick_col, "_chunk").agg(F.sum("_c").alias("_c"))
    seed_col = None
    if seeds is not None:
        seed_col = "_seed"
        per_chunk = per_chunk.join(
            seeds.select(
                F.col(key),
                F.col(seed_value_col).cast("bigint").alias(seed_col),
                (F.col(seed_tick_col) if seed_tick_col else F.lit(None).cast("bigint")).alias("_seed_tick"),
            ),
            on=key,
            how="left",
        )
        seed_tick = F.col("_seed_tick") if seed_tick_col else seed_tick
    # Ticks never decrease along a key's chunks, so idle gaps can be found on the
    # chunk rows themselves; both windows below share one partitioning by key.
    sessions = key_sessions(per_chunk, key, idle_ticks, "_chunk", seed_col, seed_tick, tick_col)
    base = F.lit(0).cast("bigint")
    if seed_col is not None:
        base = F.when((F.col("_sess") == 0) & F.col(seed_col).isNotNull(), F.col(seed_col)).otherwise(
            base
        )
    w_sess = (
        Window.partitionBy(key, "_sess")
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix = sessions.select(
        key,
        "_chunk",
        (base + F.coalesce(F.sum("_c").over(w_sess), F.lit(0).cast("bigint"))).alias("_before"),
    )
    w_rec = Window.partitionBy(key, "_chunk").orderBy(*order_cols)
    numbered = staged.withColumn("_rn", F.row_number().over(w_rec))
    joined = numbered.join(prefix, on=[key, "_chunk"], how="inner")
    return joined.withColumn(total_col, F.col("_before") + F.col("_rn")).drop("_before", "_rn", "_chunk")


def idle_resets(
    occurrences: DataFrame,
    key: str,
    idle_ticks: int,
    tick_col: str = "tick",
) -> DataFrame:
    """``(key, tick, previous_tick, lost_total)`` for every restart of a key's count.

    A key restarts at tick t when its previous occurrence was at tick p with
    ``t - p > idle_ticks``; ``lost_total`` is what it had counted since its
    previous restart (or first occurrence) up to p.
    """
    per_tick = occurrences.groupBy(key, tick_col).agg(F.count(F.lit(1)).alias("_c"))
    sessions = key_sessions(per_tick, key, idle_ticks, tick_col)
    runs = sessions.groupBy(key, "_sess").agg(
        F.min(tick_col).alias("_start"),
        F.max(tick_col).alias("_end"),
        F.sum("_c").alias("_total"),
    )
    w = Window.partitionBy(key).orderBy("_sess")
    return (
        runs.select(
            key,
            "_sess",
            F.col("_start").alias(tick_col),
            F.lag("_end").over(w).alias("previous_tick"),
            F.lag("_total").over(w).alias("lost_total"),
        )
        .where(F.col("_sess") > 0)
        .drop("_sess")
    )
