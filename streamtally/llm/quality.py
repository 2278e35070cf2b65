"""Quality rules for documents: junk, repetition, and lines shared across documents.

The base rules look at one document: it needs enough words, and not too many of
them may lie in word windows that the document repeats. The main rule looks at
all documents of a host (the ``source`` column): lines that stand in many
different documents of it are menus, notices and other boilerplate. They are
removed, and a document that loses most of its text with them is rejected.

Copies of a document aren't different documents, so near copies are collapsed
before documents are counted. The distinct words of a text are dealt out by hash to
six samples. One replaced word changes two of them at most, so near copies still share
others, while pages that have only a menu in common differ in most or all. Each text is
filed under the sample that it shares with most texts, and files are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.storage import keep, row_key
from streamtally.llm.words import let, spaced, window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_DOCUMENTS_OF_LINE = 20
#: Samples of a text's distinct words, and the least and most words of one.
SAMPLES = 6
SAMPLE_WORDS = (4, 16)
MIN_KEPT_SHARE = 0.3


def _symbols(text: Column) -> Column:
    rest = text
    for symbol in SYMBOLS:
        rest = F.replace(rest, F.lit(symbol), F.lit(""))
    return (F.length(text) - F.length(rest)).cast("long")


def _words_in_repeats(windows: Column) -> Column:
    """Words covered by 8-word windows whose hash occurs more than once."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = let(
            ordered,
            lambda o: F.filter(o, lambda w, j: (w["h"] == F.get(o, j - 1)["h"]) | (w["h"] == F.get(o, j + 1)["h"])),
        )
        starts = F.sort_array(F.transform(repeats, lambda w: w["i"]))
        fresh = let(starts, lambda s: F.transform(s, lambda i, j: F.least(F.coalesce(F.get(s, j + 1) - i, F.lit(8)), F.lit(8))))
        return F.aggregate(fresh, F.lit(0).cast("long"), lambda n, x: n + x)

    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered(windows)).otherwise(F.lit(0).cast("long"))


def _samples(hashes: Column) -> Column:
    """Hashes of the samples of a text's distinct words, without those of too few words."""
    least, most = SAMPLE_WORDS

    def sampled(words: Column) -> Column:
        parts = F.transform(
            F.sequence(F.lit(0), F.lit(SAMPLES - 1)),
            lambda i: F.slice(F.filter(words, lambda x: F.pmod(x, F.lit(SAMPLES)) == i), 1, most),
        )
        return F.transform(F.filter(parts, lambda x: F.size(x) >= least), lambda x: F.xxhash64(x))

    return let(F.sort_array(F.array_distinct(hashes)), sampled)


def _plain_lines(text: Column) -> Column:
    """The lines of ``text`` as they are compared: case, digits and spacing don't count."""
    return F.split(F.lower(F.regexp_replace(text, "[\\x20\\t\\x0B\\f\\r0-9]+", "")), "\n")


def _lines(text: Column) -> Column:
    """Hash and length of every line with a word."""
    return F.transform(
        F.array_remove(_plain_lines(text), ""), lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("chars"))
    )


def _without_lines(text: Column, common: Column) -> Column:
    """``text`` without the lines whose hashes are in ``common``."""
    rest = let(
        _plain_lines(text),
        lambda plain: F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains(common, F.xxhash64(F.get(plain, i)))),
    )
    return F.array_join(rest, "\n")


def text_measures(docs: DataFrame) -> DataFrame:
    """One row for every row of ``docs``: its ``row_key()``, source, word measures,
    samples and lines. Null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    flat = spaced(F.col("text"))
    counted = docs.select(
        "doc_id",
        "source",
        *row_key(),
        let(
            word_hashes(flat),
            lambda h: let(
                window_hashes(h),
                lambda w: F.struct(
                    F.size(h).cast("long").alias("n_words"),
                    _words_in_repeats(w).alias("n_repeat_words"),
                    _samples(h).alias("samples"),
                ),
            ),
        ).alias("m"),
        F.length(F.replace(flat, F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        _symbols(text).alias("n_symbols"),
        let(
            F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")),
            lambda x: F.size(x) - F.size(F.array_distinct(x)),
        ).cast("long").alias("n_dup_lines"),
        _lines(text).alias("lines"),
    )
    return counted.select(
        "doc_id", "source", "key_id", "key_hash", "m.n_words", "word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words",
        "m.samples", "lines",
    )


def _files(measures: DataFrame) -> DataFrame:
    """``(row, file)``: the sample that a text shares with most texts, for those that share any."""
    samples = measures.select("row", F.explode("samples").alias("sample"))
    shared = samples.groupBy("sample").agg(F.count("*").alias("n")).where("n > 1")
    return samples.join(shared, "sample").groupBy("row").agg(F.max(F.struct("n", "sample"))["sample"].alias("file"))


def common_lines(measures: DataFrame) -> DataFrame:
    """``(host, line)`` of the lines that stand in many different documents of a host.
    ``measures`` needs a column ``row`` that tells its rows apart."""
    filed = measures.select("row", "source", "key_hash", "lines").join(_files(measures), "row", "left")
    held = filed.select(
        F.col("source").alias("host"),
        F.coalesce("file", "key_hash").alias("file"),
        F.explode(F.array_distinct("lines.line")).alias("line"),
    )
    return (
        held.distinct().groupBy("host", "line").agg(F.count("*").alias("different"))
        .where(F.col("different") > MAX_DOCUMENTS_OF_LINE)
        .select("host", "line")
    )


def _judged(docs: DataFrame) -> DataFrame:
    """``quality_report`` with the hashes of each document's common lines in ``common``, null if it has none."""
    measures = keep(text_measures(docs).withColumn("row", F.monotonically_increasing_id()), "text-measures")
    common = keep(common_lines(measures), "common-lines")
    held = measures.select("row", F.col("source").alias("of"), F.explode("lines").alias("x"))
    shared = (
        held.join(common, F.col("of").eqNullSafe(F.col("host")) & (F.col("x.line") == F.col("line")))
        .groupBy("row")
        .agg(F.sum("x.chars").alias("shared"), F.collect_set("line").alias("common"))
    )
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = measures.join(shared, "row", "left").withColumns(
        {"shared_chars": F.coalesce("shared", F.lit(0)).cast("long"), "base_failed": failed, "line_chars": total}
    )
    enough = F.col("line_chars") - F.col("shared_chars") >= MIN_KEPT_SHARE * F.col("line_chars")
    return judged.withColumn("kept", ~F.col("base_failed") & enough).drop("lines", "row", "shared", "samples")


def quality_report(docs: DataFrame) -> DataFrame:
    """One row for every row of ``docs``, with its measures and the verdict.

    ``base_failed`` marks documents with under 20 words or with over 30 % of their
    words in repeated windows. ``shared_chars`` counts the characters in common
    lines. ``kept`` is false for ``base_failed`` documents and for those that
    keep under 30 % of their characters without the common lines. Null texts
    count as empty, and rows without a source form a host of their own.
    """
    return _judged(docs).drop("common")


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the quality rules reject, and without the
    common lines in the others. ``n_chars``, where there is such a column, is brought
    up to date for texts that lost lines; other columns stay as they are."""
    judged = _judged(docs).where(~F.col("kept") | F.col("common").isNotNull())
    changes = judged.select("key_id", "key_hash", "kept", "common").dropDuplicates(["key_id", "key_hash"])
    same = docs["doc_id"].eqNullSafe(changes["key_id"]) & (F.xxhash64(docs["text"], docs["source"]) == changes["key_hash"])
    cut, text = changes["common"].isNotNull(), docs["text"]
    shorter = _without_lines(text, changes["common"])
    new = {"text": F.when(cut, shorter).otherwise(text)}
    if "n_chars" in docs.columns:
        length = F.length(shorter).cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(cut, length).otherwise(docs["n_chars"])
    kept = docs.join(changes, same, "left").where(F.coalesce(changes["kept"], F.lit(True)))
    return kept.select(*(new[c].alias(c) if c in new else docs[c] for c in docs.columns))
