"""Operators on made-up skewed inputs, against brute-force answers in Python."""

from __future__ import annotations

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from streamtally.operators.running import running_totals
from streamtally.operators.sketches import trailing_heavy_hitters


def test_running_totals_with_one_word_holding_a_third_of_all_tokens(spark):
    # Made-up occurrences: "hot" is a third of all tokens, packed into few ticks.
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(3000):
        word = "hot" if i % 3 == 0 else f"w{rng.randrange(40)}"
        ts = base + dt.timedelta(milliseconds=rng.randrange(0, 200_000 if word != "hot" else 8_000))
        rows.append(("t", rng.randrange(3), i, ts, int(ts.timestamp() * 1000) // 2000, i % 4, word))
    df = spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, broker_ts timestamp, tick bigint, pos int, word string"
    )
    seeds = spark.createDataFrame([("hot", 10), ("w1", 2)], "word string, n bigint")
    order = ["broker_ts", "partition", "offset", "pos"]
    got = {
        r.offset: r.total
        for r in running_totals(df, "word", order, seeds=seeds, idle_ticks=30, seed_tick=F.lit(rows[0][4] - 1000)).collect()
    }

    # Brute force: walk the occurrences in order, resetting after idle gaps.
    state = {"hot": (10, rows[0][4] - 1000), "w1": (2, rows[0][4] - 1000)}
    expected = {}
    for r in sorted(rows, key=lambda r: (r[3], r[1], r[2], r[5])):
        total, last = state.get(r[6], (0, None))
        if last is not None and r[4] - last > 30:
            total = 0
        total += 1
        state[r[6]] = (total, r[4] if last is None else max(last, r[4]))
        expected[r[2]] = total
    assert got == expected


def test_heavy_hitters_respect_bounds_when_summaries_overflow(spark):
    # Made-up per-tick counts: more tags per tick than the summary keeps.
    rng = random.Random(11)
    rows = []
    for tick in range(40):
        for tag in range(12):
            n = rng.randrange(1, 30) + (40 if tag == 0 else 0)
            rows.append((tick, f"#t{tag}", n))
    per_tick = spark.createDataFrame(rows, "tick bigint, tag string, n bigint")
    capacity, length, k = 3, 5, 2
    top = trailing_heavy_hitters(per_tick, "tag", length, F.lit(39).cast("bigint"), k, capacity).collect()

    counts = collections.defaultdict(int)
    for tick, tag, n in rows:
        for t in range(tick, min(tick + length, 40)):
            counts[(t, tag)] += n
    occurrences = collections.defaultdict(int)
    for (t, _), n in counts.items():
        occurrences[t] += n
    shown = collections.defaultdict(set)
    for r in top:
        c = counts[(r.tick, r.tag)]
        w = occurrences[r.tick]
        assert c <= r.n_estimate <= c + w / (capacity + 1)
        shown[r.tick].add(r.tag)
    for t in range(40):
        ranked = sorted((n for (tt, _), n in counts.items() if tt == t), reverse=True)
        kth = ranked[k - 1] if len(ranked) >= k else 0
        for (tt, tag), c in counts.items():
            if tt == t and c >= kth + 2 * occurrences[t] / (capacity + 1):
                assert tag in shown[t]
        assert len(shown[t]) <= k
