"""Every corpus job on empty tables and on extreme texts. All texts are made up for the test."""

from __future__ import annotations

import random
import string

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from streamtally.llm import bpe, decontamination, jobs, secret_scan

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
JOBS = [
    jobs.near_duplicate_groups, jobs.toxicity_scores, jobs.secrets_found, jobs.languages, jobs.benchmark_leaks, jobs.stored_tokens, jobs.document_shards,
    jobs.token_round_trip, jobs.quality_verdicts, jobs.license_notices, jobs.archived_pages, jobs.frequent_phrases, jobs.manifest_audit, corpus_pipeline.run,
]
PER_DOCUMENT = [j for j in JOBS if j not in (jobs.benchmark_leaks, jobs.license_notices, jobs.archived_pages, jobs.frequent_phrases, corpus_pipeline.run)]


def land(spark, folder, rows):
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return land(spark, tmp_path_factory.mktemp("nothing"), {})


@pytest.fixture(scope="module")
def extremes(spark, tmp_path_factory):
    key = "".join(random.Random(1).choices(string.ascii_letters + string.digits + "+/", k=1_000_000))
    texts = ["data:image/png;base64," + key, "a" + " " * 2_000_000 + "b", "\n" * 2_000_000, "x" * 100_000, "a b " * 100_000, None, ""]
    return land(spark, tmp_path_factory.mktemp("extremes"), {"documents": [(i, t, None, "s", len(t or "")) for i, t in enumerate(texts)]})


@pytest.mark.parametrize("job", JOBS, ids=lambda j: f"{j.__module__}.{j.__name__}")
def test_empty_tables(spark, nothing, job):
    assert job(spark, nothing).count() == 0


@pytest.mark.parametrize("job", JOBS, ids=lambda j: f"{j.__module__}.{j.__name__}")
def test_extreme_texts(spark, extremes, job):
    rows = job(spark, extremes).count()
    assert rows == 7 or job not in PER_DOCUMENT


def test_long_white_space_keeps_its_tokens(spark):
    ranks = bpe.token_bytes(spark, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    tokenizer = tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["a" + blank * n + end for blank in (" ", "\n", "\t ", " ") for n in (999, 1001, 5000) for end in ("", "b", "\n")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.ids == tokenizer.encode_ordinary(texts[r.doc_id]) for r in bpe.encode(docs, ranks).collect())


def test_large_benchmarks_are_joined_alike(spark, monkeypatch):
    """Without a broadcast the rows are the same, and only words near a seed are shuffled."""
    draw = random.Random(6)
    items = [" ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(n)) for n in (8, 12, 30, 3000)]
    texts = [*items, items[2].replace(" ", " x ", 1), "before " + items[1] + " after", items[3][5000:5100], "nothing of it", None]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    small = sorted(map(tuple, decontamination.benchmark_overlaps(docs, benchmark).collect()))
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", 0)
    found = decontamination.benchmark_overlaps(docs, benchmark)
    assert sorted(map(tuple, found.collect())) == small
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 2), (5, 1), (6, 3)}


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase])
def test_keys_of_one_kind_of_letter(letters):
    draw = random.Random(4)
    found = [secret_scan.evidence("".join(draw.choices(letters, k=64))) >= 30 for _ in range(500)]
    assert sum(found) > 0.85 * len(found)
    plain = ["internationalization", "some-long-page-title-about-nothing-in-particular", "donaudampfschifffahrtsgesellschaft",
             "123e4567-e89b-12d3-a456-426614174000", "www.example.org/path/to/a/page", "=" * 40, "0" * 40]
    assert not any(secret_scan.evidence(t) for t in plain)
