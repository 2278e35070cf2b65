"""Joins of a stream (or its table form) with a static lookup table.

Spark picks the join strategy from the size it estimates for the lookup: below
``spark.sql.autoBroadcastJoinThreshold`` the lookup is broadcast and no shuffle
happens; above it the join is a sort-merge join, and adaptive execution splits a
skewed key of the large side. No lookup is broadcast by a hint, so a lookup that
grows with the data never has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Campaign given to a view whose ad has no campaign in the lookup.
UNKNOWN = "UNKNOWN"


def join_static(stream: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner equi-join: keys without a lookup row vanish, repeated lookup keys
    multiply rows."""
    return stream.join(lookup, on=key, how="inner")


def join_with_default(
    events: DataFrame,
    lookup: DataFrame,
    key: str,
    value_col: str,
    default: str = UNKNOWN,
) -> DataFrame:
    """Left join that keeps every event, naming a miss ``default``.

    ``lookup`` must be unique on ``key`` so that exactly one row comes out per row in.
    """
    joined = events.join(lookup.select(key, value_col), on=key, how="left")
    return joined.withColumn(value_col, F.coalesce(F.col(value_col), F.lit(default)))


def join_as_of(
    events: DataFrame,
    lookup: DataFrame,
    key: str,
    value_col: str,
    at_col: str,
    since_col: str,
    default: str = UNKNOWN,
) -> DataFrame:
    """Left join with a lookup that changes: each event takes the value that its key had at ``at_col``.

    A lookup row holds from ``since_col`` until the key's next row; of rows with the same start, the
    greatest value holds. Events before the key's first row get ``default``. Later additions change
    nothing for earlier events, so a replay gives the same rows.
    """
    order = Window.partitionBy(key).orderBy(since_col, value_col)
    periods = lookup.select(
        F.col(key).alias("_key"), F.col(value_col).alias("_value"), F.col(since_col).alias("_since"),
        F.lead(since_col).over(order).alias("_until"),
    )
    held = (F.col(key) == F.col("_key")) & (F.col(at_col) >= F.col("_since"))
    held &= F.col("_until").isNull() | (F.col(at_col) < F.col("_until"))
    joined = events.join(periods, held, "left").withColumn(value_col, F.coalesce("_value", F.lit(default)))
    return joined.drop("_key", "_value", "_since", "_until")
