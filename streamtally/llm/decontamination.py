"""Finding benchmark passages in documents, a few replaced words allowed.

Spaced seeds: a mask such as ``11011011`` looks at some words of a window and
ignores the others, so a window keeps its hash when only ignored words were
replaced. The hashes of all windows of the documents are joined with those of the
benchmark. Around each hit the words of both texts are then compared one by one.
The masks are chosen so that 8 to 13 words with up to a fifth of them replaced,
whichever these are, always hold a window that keeps one of its hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.payloads import with_columns_once
from streamtally.llm.storage import keep, row_key, without
from streamtally.llm.words import let, word_hashes

#: Windows of 8 words; 1 marks a word that counts.
MASKS = ("01110011", "10010111", "11001101", "10111010")
SPAN = 8
#: So many words in a row are evidence; of a shorter passage, all of them.
STRETCH = 13
#: Words compared on either side of a hit.
REACH = STRETCH - SPAN
MIN_EQUAL = 0.8
#: Seeds of the benchmark up to this number are broadcast, with the 18 words around each (200 bytes, 50 MB in all).
BROADCAST_SEEDS = 250_000


def _words(text: Column) -> Column:
    """Hashes of the words of ``text``; case and punctuation don't count."""
    return word_hashes(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+", " "))


def _seeds(words: Column, mask: str) -> Column:
    """Hashes of the masked windows that start at every word."""
    places = [i for i, bit in enumerate(mask) if bit == "1"]
    last = F.size(words) - SPAN

    def seed(at: Column) -> Column:
        return F.xxhash64(F.lit(mask), *(F.get(words, at + i) for i in places))

    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), seed)).otherwise(F.array().cast("array<bigint>"))


def _with_seeds(texts: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns``, the word hashes and one row per seed with its hash and first word."""
    hashed = texts.select(*columns, let(_words(F.col("text")), lambda w: F.struct(w.alias("words"), *(
        _seeds(w, mask).alias(f"seeds{i}") for i, mask in enumerate(MASKS)))).alias("s"))
    names = [c for c in hashed.columns if c != "s"]
    # The outer form, as the optimizer would else compute all seeds twice: once to see whether there are any.
    flat = hashed.select(*names, F.col("s.words").alias("words"), F.size("s.seeds0").alias("per_mask"),
                         F.concat(*(F.col(f"s.seeds{i}") for i in range(len(MASKS)))).alias("seeds"))
    each = flat.select(*names, "words", "per_mask", F.posexplode_outer("seeds").alias("n", "seed"))
    return each.withColumn("at", F.col("n") % F.col("per_mask")).drop("n", "per_mask")


def _near(rows: DataFrame, prefix: str = "") -> DataFrame:
    """``rows`` with the words of the window at ``at`` and ``REACH`` more on either side instead of
    all ``words``, and where they begin. They are cut out once, not again for each comparison."""
    first = F.greatest(F.col("at") - REACH, F.lit(0))
    cut = {f"{prefix}near": F.slice("words", first + 1, SPAN + 2 * REACH), f"{prefix}near_at": first}
    return with_columns_once(rows, cut).drop("words")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, first_word, last_word, similarity, key_id, key_hash)``:
    one row for every document and benchmark passage that it holds.

    13 words in a row, or all words of a shorter passage, must agree to 80 %, so quotes
    of a part count too. ``first_word`` and ``last_word`` bound the agreeing
    stretches in the document, from 0. Null texts are empty; documents and
    passages of under 8 words hold no evidence. Repeated rows of ``docs`` give one
    row. A benchmark too large to broadcast is joined by a shuffle.
    """
    items = _with_seeds(benchmark, F.col("item_id")).where("seed is not null").withColumn("item_size", F.size("words"))
    lookup = _near(items, "item_").withColumnsRenamed({"seed": "item_seed", "at": "item_at"}).distinct()
    lookup = keep(lookup, "benchmark-seeds")
    seeds, same = _with_seeds(docs, F.col("doc_id"), *row_key()), F.col("seed") == F.col("item_seed")
    if lookup.count() <= BROADCAST_SEEDS:
        hits = _near(seeds.join(F.broadcast(lookup), same))
    else:
        hits = _near(seeds).join(lookup, same)  # whole documents would be shuffled with each seed
    hits = hits.withColumn("shift", F.col("at") - F.col("item_at"))
    length = F.least(F.lit(STRETCH), F.col("item_size"))

    def equal(j: Column) -> Column:
        return F.get("item_near", j - F.col("item_near_at")) == F.get("near", j + F.col("shift") - F.col("near_at"))

    def agreement(start: Column) -> Column:
        return F.struct(F.size(F.filter(F.sequence(start, start + length - 1), equal)).alias("equal"), start.alias("start"))

    starts = F.sequence(
        F.greatest(F.col("item_at") + SPAN - length, F.lit(0)), F.least(F.col("item_at"), F.col("item_size") - length)
    )
    best = hits.select(
        "doc_id", "key_id", "key_hash", "item_id", "shift", length.alias("length"), F.array_max(F.transform(starts, agreement)).alias("best")
    )
    first = F.col("best.start") + F.col("shift")
    checked = best.select(
        "doc_id", "key_id", "key_hash", "item_id", first.alias("first"), (first + F.col("length")).alias("stop"),
        (F.col("best.equal") / F.col("length")).alias("share"),
    ).where(F.col("share") >= MIN_EQUAL)
    return checked.groupBy("doc_id", "key_id", "key_hash", "item_id").agg(
        F.greatest(F.min("first"), F.lit(0)).alias("first_word"), (F.max("stop") - 1).alias("last_word"), F.max("share").alias("similarity")
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    return without(docs, benchmark_overlaps(docs, benchmark))
