"""The whole corpus pipeline on a few documents, each made up to be kept, changed or dropped by one stage."""

from __future__ import annotations

import random

import tiktoken

import corpus_pipeline
from streamtally.llm import bpe, jobs


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))


def test_pipeline_from_documents_to_tokens(spark, tmp_path):
    passage = prose(100, 40)
    texts = {
        1: prose(1, 80), 2: prose(2, 90), 3: prose(2, 90), 4: "too short", 5: "again and again and so on " * 20,
        6: prose(6, 50) + " " + passage + " " + prose(7, 50), 7: prose(8, 60) + " password = hunter22hunter " + prose(9, 20), 8: None, 9: "é 中文 " + prose(10, 60),
    }
    rows = [(i, t, "en", "host", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    ranks = bpe.token_bytes(spark, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    tokenizer = tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: tokenizer.decode(r.ids) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    expected = {i: texts[i] for i in (1, 2, 9)} | {7: texts[7].replace("password = hunter22hunter", "[secret]")}
    if 3 in found:  # either copy may stay
        found[2] = found.pop(3)
    assert found == expected
