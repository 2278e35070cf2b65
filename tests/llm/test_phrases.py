"""Phrase mining against plain counting. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from streamtally.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def texts() -> list[tuple]:
    draw = random.Random(3)
    words = ["New", "york", "City", "of", "the", "a", "é", "中文", "x\x1cy", "x"]
    rows = [(0, None, "en", "x", 1), (1, "", "en", "x", 1), (2, " \t ,.\n", None, "x", 1), (None, "new york city", None, None, None), (3, "a " * 5000, "fr", "x", 1)]
    for i in range(300):
        made = []
        for _ in range(draw.randint(1, 40)):
            made.append(draw.choice(["new york city", "the city of light", draw.choice(words), f"rare{draw.random()}"]))
            made.append(draw.choice([" ", " ", " ", "  ", "\t", " \t", ". ", ",", "\n", "\r\n", ";;"]))
        rows.append((i, "".join(made), draw.choice(["en", "en", "fr", None, "und"]), "x", 1))
    return [*rows, rows[-1]]


def plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang, *_ in rows:
        count = counts.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^ \t]+", piece)
            count[()] += len(words)
            count.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and p in {q[i : i + len(p)] for i in range(len(q))} for q, b in found.items()):
                continue
            score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top]):
            out.append((lang, i + 1, p.decode(), -a, left, right, count[()], -score))
    return sorted(out)


@pytest.mark.parametrize("cell_bits", [4, 12, 26])
def test_phrases(spark, cell_bits):
    """However many steps share a cell, the counts are the same."""
    rows = texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = phrases.collocations(docs, min_count=10, top=50, cell_bits=cell_bits)
    assert sorted(map(tuple, found.collect())) == plain(rows, 10, 50)


def test_more_files_make_no_more_copies_of_a_path(spark):
    """Texts in many parts are combined before their paths are shuffled."""
    cores = spark.sparkContext.defaultParallelism
    rows = [(i, "new york city. the city of light", "en", "x", 1) for i in range(160 * cores)]
    docs = phrases._by_core(spark.createDataFrame(rows, SCHEMA).repartition(16 * cores))
    common = phrases._common_cells(docs, 30, 4, 26)
    paths = [(r.path, r.n) for r in phrases._paths(docs, common, 4, 26).collect()]
    assert {p for p, _ in paths} == {"", "new york city", "york city", "city", "the city of light", "city of light", "of light", "light"}
    assert len(paths) <= 8 * cores
    assert sum(n for p, n in paths if p == "the city of light") == len(rows)


def test_no_texts(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).count() == 0
