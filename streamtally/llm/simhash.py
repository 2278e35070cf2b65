"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. Two documents are linked when their fingerprints
differ in few bits, and linked documents form a group.

Links are found without comparing all pairs. A fingerprint is embedded as the
number of set bits in each of its 16 hex digits. One differing bit moves the
embedding by one step in one digit, so the Manhattan distance of two embeddings
is a lower bound of the number of differing bits. Fingerprints at most two bits
apart therefore meet in a cell of the grid that is at most one step away from
both. Cells with a single fingerprint are dropped; in the others the link is
verified exactly: two fingerprints are at most two bits apart if and only if some
third value is at most one bit away from both, so members of a cell are grouped
by those values. At most 65 fingerprints can share one, however many near copies
a text has, and each group is linked as a star.

Both sides of every join grow with the corpus, and Spark's estimate of a table's
size leaves out how many rows ``explode`` makes of one. Joins therefore ask for a
sort-merge join, which gathers nothing in the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.storage import keep
from streamtally.operators.components import connected_components

SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at once, which bounds memory for very long texts


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of UTF-8 ``text`` as a signed 64-bit number.

    ASCII letters are lower-cased and words are split at ASCII white space. A bit
    is set if it is set in over half of the shingles' hashes, repeats counted.
    Texts with fewer words than a shingle are one shingle; texts without words,
    and null, give zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[min(shingle_words, len(words)) - 1 :] - 1
    first = np.concatenate(([0], ends))[: len(last)]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), BLOCK):
        spans = zip(first[at : at + BLOCK].tolist(), last[at : at + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    bits = np.packbits(2 * ones > len(last), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)``: one row for every row of ``docs``."""
    id_field = T.StructField("doc_id", docs.schema["doc_id"].dataType)
    schema = T.StructType([id_field, T.StructField("text_hash", T.LongType()), T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["doc_id", "text_hash", "fingerprint"])

    columns = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return columns.mapInArrow(run, schema)


def _cell(value: Column) -> Column:
    """The set bits of every hex digit, as the digits of one decimal number."""
    return F.translate(F.lpad(F.hex(value), 16, "0"), "0123456789ABCDEF", "0112122312232334").cast("long")


def _cells_around(cell: str) -> Column:
    """The cell and those one step away; null where a digit would leave 0 to 4."""
    steps = [F.col(cell)]
    for power in (10**i for i in range(16)):
        digit = F.expr(f"({cell} div {power}) % 10")
        steps += [F.when(digit < 4, F.col(cell) + power), F.when(digit > 0, F.col(cell) - power)]
    return F.array(*steps)


def _values_around(value: str) -> Column:
    """The value and the 64 values that differ from it in one bit."""
    masks = [0, *(1 << i for i in range(63)), -(1 << 63)]
    return F.array(*(F.col(value).bitwiseXOR(F.lit(m).cast("long")) for m in masks))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct ``fingerprint`` values at most
    ``max_bits`` (0, 1 or 2) apart, directly or over others that are as close."""
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    members = prints.select("fingerprint", F.explode(_cells_around("cell")).alias("cell")).where("cell is not null")
    shared = (
        members.groupBy("cell")
        .agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .where("low <> high")
        .select("cell")
    )
    near = (
        members.join(shared.hint("merge"), "cell")
        .select("cell", "fingerprint", F.explode(_values_around("fingerprint")).alias("middle"))
        .where(_cell(F.col("middle")) == F.col("cell"))
        .groupBy("middle")
        .agg(F.array_sort(F.collect_set("fingerprint")).alias("group"))
        .where(F.size("group") > 1)
    )
    if max_bits == 2:
        return near.select(F.explode(F.slice("group", 2, 65)).alias("a"), F.col("group")[0].alias("b"))
    near = near.where(F.array_contains("group", F.col("middle"))).where(F.lit(max_bits == 1))
    return near.select(F.explode("group").alias("a"), F.col("middle").alias("b")).where("a <> b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, text_hash, fingerprint, component_id, keeps)``: one row per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links,
    the document's own included. ``keeps`` is true for the row (or, if a row is
    repeated in full, its copies) that stands for its group: the one with the
    smallest id, then text hash. Null ids come last and null is the component of
    a group without ids. Null and empty texts have fingerprint zero. Further
    columns of ``docs`` are ignored.
    """
    rows = keep(fingerprints(docs, shingle_words), "fingerprints")
    lead = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    prints = keep(
        rows.groupBy("fingerprint").agg(F.min(lead).alias("lead")).withColumn("cell", _cell(F.col("fingerprint"))),
        "distinct-fingerprints",
    )
    roots = connected_components(fingerprint_links(prints, max_bits))
    rooted = prints.join(roots.hint("merge"), prints.fingerprint == roots.node, "left").select(
        "fingerprint", "lead", F.coalesce("root", "fingerprint").alias("root")
    )
    leads = rooted.groupBy("root").agg(F.min("lead").alias("first"))
    found = rooted.join(leads.hint("merge"), "root").select("fingerprint", "first")
    return rows.join(found.hint("merge"), "fingerprint").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("keeps"),
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of every near-duplicate group, all columns kept."""
    kept = near_duplicate_groups(docs, shingle_words, max_bits).where("keeps").select(
        F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash")
    ).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    once = rows.join(kept.hint("merge"), F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("kept_hash")))
    return once.dropDuplicates(["id", "hash"]).select("row.*")
