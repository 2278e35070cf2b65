"""Conversation threads and connected components. All rows are made up for the test."""

from __future__ import annotations

import random

from streamtally.operators.components import connected_components
from streamtally.plans import feeds


def test_threads_of_odd_replies(spark, tmp_path):
    def at(i):
        return f"2026-03-02 08:00:{i % 60:02}"

    links = [(10, None), (11, 10), (12, 11), (12, 11), (20, 20), (30, 31), (31, 32), (32, 30), (40, 3), (41, 3), (50, 51), (51, None), (60, None)]
    links += [(100 + i, 99 + i) for i in range(1, 200)] + [(1000 + i, 60) for i in range(300)]
    rows = [(i, at(i), at(i), f"u{i % 3}", "en", "text", to) for i, to in links]
    feed = spark.createDataFrame(rows, "status_id long, created_at string, received_at string, user_handle string, lang string, text string, reply_to_id long")
    feed.withColumns({c: feed[c].cast("timestamp") for c in ("created_at", "received_at")}).write.parquet(f"{tmp_path}/status_feed.parquet")
    found = {r.thread_id: (r.statuses, r.authors) for r in feeds.status_threads(spark, str(tmp_path)).collect()}
    assert found == {10: (3, 3), 20: (1, 1), 30: (3, 3), 40: (2, 2), 50: (2, 2), 60: (301, 3), 101: (199, 3)}


def test_components_of_random_links(spark):
    draw = random.Random(8)
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(330)]
    root = list(range(400))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    edges = spark.createDataFrame([*links, (None, 1), (2, None)], "a long, b long")
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert all(found.get(i, i) == root[i] for i in range(400))
    assert connected_components(edges.where("false")).count() == 0
