"""Even partitions and full rankings. Rows are made up for the tests, or landed."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from streamtally.operators.ranking import rank_by_range
from streamtally.operators.spread import spread_report, spread_ticks
from streamtally.plans import words


def test_every_tick_has_equal_parts(spark):
    rows = spark.range(0, 40_000, numPartitions=3).withColumn("tick", F.when(F.col("id") % 3 == 0, 7).otherwise(F.floor(F.col("id") / 1000)))
    spread = spread_ticks(rows, 5)
    report = {r.tick: r for r in spread_report(spread).collect()}
    assert all(r.partitions == 5 and r.most - r.fewest <= 0.02 * r.rows + 6 for r in report.values())
    assert sum(r.rows for r in report.values()) == 40_000
    assert spread.exceptAll(rows).count() == 0 and spread.columns == rows.columns


def test_landed_ticks_have_equal_parts(spark, sf001):
    for r in words.batch_partition_profile(spark, sf001).collect():
        assert r.partitions == min(5, r.rows) or r.most - r.fewest <= 3


def test_positions_without_a_sort_of_whole_groups(spark):
    draw = random.Random(1)
    rows = [("hot" if draw.random() < 0.5 else f"g{draw.randrange(30)}", draw.randrange(50), i) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, n int, id int").repartition(6)
    found = {r.id: (r.position, r.total) for r in rank_by_range(df, ["g"], [F.col("n").desc(), F.col("id")], total_col="total").collect()}
    groups: dict[str, list] = {}
    for row in sorted(rows, key=lambda r: (-r[1], r[2])):
        groups.setdefault(row[0], []).append(row[2])
    assert found == {i: (at + 1, len(ids)) for ids in groups.values() for at, i in enumerate(ids)}
    assert rank_by_range(df.where("false"), ["g"], [F.col("id")]).count() == 0
