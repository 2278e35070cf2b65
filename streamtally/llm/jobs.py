"""The corpus operators applied to whole tables.

Each job takes the session and the folder that holds the tables, and returns one
row per document or finding. Jobs that tokenize take vocabulary files from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import (
    archives,
    bpe,
    decontamination,
    language,
    licenses,
    manifest,
    phrases,
    quality,
    secret_scan,
    sharding,
    simhash,
    token_store,
    toxicity,
)
from streamtally.llm.storage import read_corpus_table

SHARDS = [f"shard-{i:03}" for i in range(64)]
TOXIC_FROM = 0.7


def tokenizer_file(name: str) -> str:
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_corpus_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being toxic, learned from the labels of two folds of three."""
    docs, labels = (read_corpus_table(spark, folder, name) for name in ("documents", "labels"))
    index = toxicity.learn_examples(docs, labels.where(_fold(3) != 1))
    held_out = F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out")
    scores = toxicity.score_toxicity(docs, index, held_out)
    return scores.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: how many of each known form, and where they all are."""
    found = secret_scan.find_secrets(read_corpus_table(spark, folder, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *(number(k) for k in secret_scan.KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from four folds of five."""
    docs = read_corpus_table(spark, folder, "documents")
    prototypes = language.learn_prototypes(docs.where(_fold(5) != 0))
    return language.identify_language(docs, prototypes, F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the passage and its place."""
    docs, benchmark = (read_corpus_table(spark, folder, name) for name in ("documents", "benchmark"))
    return decontamination.benchmark_overlaps(docs, benchmark).drop("key_id", "key_hash")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in a token store written from all texts."""
    docs = read_corpus_table(spark, folder, "documents")
    path = token_store.write_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, read back from the shards written."""
    docs = read_corpus_table(spark, folder, "documents")
    return sharding.read_shards(docs, sharding.write_shards(docs, SHARDS)).select("doc_id", "slot", "shard")


def encoded_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every document's token ids and, to check them by, the digest of the text decoded from them."""
    ranks = bpe.token_bytes(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    return bpe.decode(bpe.encode(docs, ranks), ranks).select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded_documents(spark, read_corpus_table(spark, folder, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "decoded_sha256"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    report = quality.quality_report(read_corpus_table(spark, folder, "documents"))
    return report.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "shared_chars"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents, with the matched share and the place."""
    return licenses.find_licenses(read_corpus_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it stands in web archives written from the whole table and read back."""
    pages = read_corpus_table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    return archives.read_archives(archives.write_archives(pages), payloads=False).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "intact",
    )


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases of two to four words that belong together most."""
    return phrases.collocations(read_corpus_table(spark, folder, "documents"), min_count=30, top=2000)


def manifest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a Merkle manifest of the table, and whether the manifest vouches for it.

    To show that it notices a change, about a seventh of the documents are checked with a length
    (``n_chars``) that is wrong by one.
    """
    docs = read_corpus_table(spark, folder, "documents")
    changed = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaves = docs.select(
        "doc_id", "lang", manifest.record_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        F.when(changed, manifest.record_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")).alias("seen"),
    )
    proved = manifest.with_proofs(leaves, group="lang", order="doc_id")
    checked = proved.withColumn("folded_root", manifest.folded(F.coalesce("seen", "leaf"), F.col("path")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
