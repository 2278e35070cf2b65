"""Merkle manifests against a tree built in plain Python. All rows are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from streamtally.llm import manifest

SCHEMA = "doc_id long, lang string, text string, root string, place int"
ROWS = [(i, "en", f"text {i}", "x", 1) for i in range(700)] + [(i, "fr", "é" * (i % 5), None, None) for i in range(3)]
ROWS += [(1, None, None, None, None), (1, None, "", None, None), (None, "en", "no id", "x", 1), (5, "en", "text 5", "x", 1), (5, "en", "other", "x", 1), (8, "", "no name", "x", 1)]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(nodes: list[str], fanout: int) -> tuple[str, list[str]]:
    """The root over ``nodes``, and for each node the siblings on its way up."""
    ways, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // fanout * fanout
            ways[i] += "".join(nodes[run:place] + nodes[place + 1 : run + fanout])
            at[i] //= fanout
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], ways


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_tree_and_proofs(spark, fanout):
    groups = {}
    for row in ROWS:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = []
    for name in names:
        rows = sorted(groups[name], key=lambda r: (r[0] is not None, r[0], leaf(r)))
        trees.append((rows, *tree([leaf(r) for r in rows], fanout)))
    root, ways = tree([t[1] for t in trees], fanout)
    expected = sorted((leaf(r), sub, root, sha(own + way)) for (rows, sub, owns), way in zip(trees, ways) for r, own in zip(rows, owns))

    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(5).withColumn("leaf", manifest.record_digest("doc_id", "lang", "text"))
    path = F.col("path")
    found = manifest.with_proofs(docs, fanout=fanout).select(
        "leaf", "subroot", "root", manifest.path_digest(path), manifest.folded(F.col("leaf"), path) == F.col("root"),
        manifest.folded(manifest.record_digest("doc_id", "lang", F.lit("changed")), path) == F.col("root"), "place")
    rows = found.collect()
    assert sorted(tuple(r[:4]) for r in rows) == expected
    assert all(r[4] and not r[5] for r in rows) and {r.place for r in rows} == {1, None}


def test_one_row_and_none(spark):
    one = spark.createDataFrame(ROWS[:1], SCHEMA).withColumn("leaf", manifest.record_digest("doc_id", "lang", "text"))
    row = manifest.with_proofs(one).first()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert manifest.with_proofs(one.where("false")).count() == 0
