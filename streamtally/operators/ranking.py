"""Ranking within groups: order by count descending, then key ascending.

Ties between equal counts are broken by the key in UTF-8 byte order (Spark's
binary string order), so every run returns the same positions. With a filter on
the position, Spark plans a group limit that keeps only the top rows of each
partition before the shuffle. A full ranking of large groups takes its positions from
sorted ranges instead, so no group is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.sources.kept import keep


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    key_col: str,
    k: int | None = None,
    position_col: str = "position",
) -> DataFrame:
    """Add ``position`` (1, 2, ... with no gaps) per group; keep positions <= k if given."""
    w = Window.partitionBy(*group_cols).orderBy(F.col(count_col).desc(), F.col(key_col).asc())
    ranked = df.withColumn(position_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(position_col) <= k)
    return ranked


def rank_by_range(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], position_col: str = "position",
                  total_col: str | None = None) -> DataFrame:
    """Add ``position`` (1, 2, ... with no gaps) to every row of every group, however large.

    Rows are sorted by range over all tasks. A position is the number of the group's rows in
    earlier ranges plus that within the row's own range. ``total_col`` adds the size of the
    group. Group columns must not be null, and ``order`` should leave no ties, as tied rows take
    any order. The input is computed twice, first to find the ranges; keep a costly one.
    """
    by = [*map(F.col, group_cols), *order]
    ranged = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id())
    ranged = keep(ranged.withColumn("_range", F.shiftright("_row", 33)), "ranked-rows")
    ranges = ranged.groupBy(*group_cols, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_size"))
    group = Window.partitionBy(*group_cols)  # a row for each range that has rows of the group
    shift = F.sum("_size").over(group.orderBy("_range")) - F.col("_size") - F.col("_first") + 1
    totals = {} if total_col is None else {total_col: F.sum("_size").over(group)}
    ranges = ranges.withColumns({"_shift": shift, **totals}).drop("_first", "_size")
    ranked = ranged.join(ranges, [*group_cols, "_range"]).withColumn(position_col, F.col("_row") + F.col("_shift"))
    return ranked.drop("_row", "_range", "_shift")
