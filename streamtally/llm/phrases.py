"""Phrases whose words go together more often than the words' own counts suggest.

Texts are walks through a graph. A node is a run of ``MAX_WORDS`` - 1 words, and an edge
joins two overlapping nodes: it is a run of ``MAX_WORDS`` words, weighted by how often it
occurs. Only edges are counted. What flows out of a node, and what ends on it because the
piece of text does, adds up to the count of that node, and so on down to single words.

Stretches of common edges are first merged into paths: a passage that is written a
thousand times is one row with a weight, whatever its length, and only distinct paths
are cut into edges. An edge stops before the word that makes it rare, as no longer
phrase can count there. What is rare is read off a table of fixed size, in which
phrases share cells. A shared cell may keep a rare phrase, which costs time, but never
loses a common one. In a very large corpus most cells are full, and whole edges are counted.

Every task hands on each path that it met, so the same path leaves as many tasks as met it.
Texts are therefore read in one part per core, however many files they fill: more texts
then mean more distinct paths, but not also more copies of each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.storage import keep
from streamtally.llm.words import let

MAX_WORDS = 4
#: Cells of the table of common phrases, as a power of two. Its bits take 8 MB wherever they are sent.
CELL_BITS = 26
SLICE_BITS = 18
#: A cell counts no further than this.
FULL = 255
#: A task hands on its paths once it holds so many.
HELD_PATHS = 1_000_000
#: Texts are worked on in groups of about so many characters.
GROUP_CHARS = 1 << 20
#: A full stop stands for every end of a piece, a space for every gap between words.
_PIECES = bytes.maketrans(b",;:!?\n\v\f\r\t", b"." * 9 + b" ")
_FACTOR = 0x100000001B3


def _later(values: np.ndarray, places: int) -> np.ndarray:
    """``values`` moved forward, so that each place has what comes ``places`` after it; zero at the end."""
    return np.concatenate((values[places:], np.zeros(min(places, len(values)), values.dtype)))


class _Texts:
    """The words of some texts of a language: where each begins and ends in ``joined``, which
    are followed by another word of their piece, and their hashes."""

    powers = backward = np.ones(1, np.uint64)

    def __init__(self, lang: str, texts: list[str]):
        joined = b".".join(t.encode() for t in texts if t).lower().translate(_PIECES)
        while b"  " in joined:
            joined = joined.replace(b"  ", b" ")
        self.joined = joined
        chars = np.frombuffer(joined, np.uint8)
        inside = np.concatenate(([False], (chars != ord(" ")) & (chars != ord(".")), [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        pieces = np.cumsum(chars == ord("."))[self.starts]
        self.followed = np.concatenate((pieces[1:] == pieces[:-1], [False]))[: len(pieces)]
        self.hashes = self._hashes(chars) + np.uint64(xxhash.xxh64_intdigest(lang))

    def cells(self, cell_bits: int, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of 1, 2, ... words from each word on: their cells, and whether the piece has them."""
        shift, here, phrase = np.uint64(64 - cell_bits), np.ones(len(self.hashes), bool), self.hashes
        for more in range(1, max_words + 1):
            yield (self._mixed(phrase) >> shift).astype(np.uint32), here
            here = here & _later(self.followed, more - 1)
            phrase = self._mixed(phrase) + _later(self.hashes, more) * np.uint64(_FACTOR)

    def _hashes(self, chars: np.ndarray) -> np.ndarray:
        """A number for each word: its bytes as digits to an odd base, modulo 2**64. Sums of
        all digits so far give them all at once."""
        if len(_Texts.powers) <= len(chars):
            n = max(len(chars) + 1, 1 << 20)
            inverse = pow(_FACTOR, -1, 1 << 64)
            _Texts.powers, _Texts.backward = (
                np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, f, np.uint64)))) for f in (_FACTOR, inverse)
            )
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((chars + np.uint64(1)) * self.powers[: len(chars)], dtype=np.uint64)))
        return (sums[self.ends] - sums[self.starts]) * self.backward[self.starts]

    @staticmethod
    def _mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ x >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
        return (x ^ x >> np.uint64(29)) * np.uint64(0xC2B2AE3D27D4EB4F)


def _by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Texts]]:
    """The texts of a task in small groups of one language; a very long text is a group of its own."""
    held: dict[str, list[str]] = {}
    sizes: Counter[str] = Counter()
    for batch in batches:
        for lang, text in zip(*batch.columns):
            lang, text = lang.as_py(), text.as_py() or ""
            held.setdefault(lang, []).append(text)
            sizes[lang] += len(text)
            if sizes[lang] > GROUP_CHARS:
                yield lang, _Texts(lang, held.pop(lang))
                del sizes[lang]
    for lang, texts in held.items():
        yield lang, _Texts(lang, texts)


def _by_core(docs: DataFrame) -> DataFrame:
    """``(lang, text)`` in no more parts than ``spark.default.parallelism``, by default the number of cores."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return docs.coalesce(docs.sparkSession.sparkContext.defaultParallelism)


def _common_cells(docs: DataFrame, min_count: int, max_words: int, cell_bits: int) -> np.ndarray:
    """A bit for every cell: whether its phrases occur ``min_count`` times in all."""
    slice_bits = min(SLICE_BITS, cell_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << cell_bits, np.uint8)
        for _, texts in _by_lang(batches):
            found, times = np.unique(np.concatenate([c[here] for c, here in texts.cells(cell_bits, max_words)]), return_counts=True)
            cells[found] = np.minimum(cells[found] + times, FULL)
        for i, part in enumerate(cells.reshape(-1, 1 << slice_bits)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "cells": [zstandard.compress(part.tobytes(), 1)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(*(c.to_pylist() for c in batch.columns)):
                total = sums.setdefault(i, np.zeros(1 << slice_bits, np.uint16))
                np.minimum(total + np.frombuffer(zstandard.decompress(part), np.uint8), FULL, out=total)
        for i, total in sums.items():
            bits = np.packbits(total >= min(min_count, FULL)).tobytes()
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "cells": [bits]})

    schema = "slice int, cells binary"
    counted = docs.mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema)
    common = np.zeros((1 << cell_bits - slice_bits, (1 << slice_bits) // 8), np.uint8)
    for row in counted.collect():  # the table of bits, of fixed size
        common[row.slice] = np.frombuffer(row.cells, np.uint8)
    return common.reshape(-1)


def _paths(docs: DataFrame, common: np.ndarray, max_words: int, cell_bits: int) -> DataFrame:
    """``(lang, path, n)``: the paths of each part of ``docs`` and how often each occurs there. A path is made of
    whole edges, each a word further on, or of one that stops early. The path '' has the number of all words."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, held = shared.value, {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, paths in held.items():
                texts = pa.array([p.decode() for p in paths], pa.string())
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(texts)), texts, pa.array(paths.values(), pa.int64())], ["lang", "path", "n"])
            held.clear()

        for lang, texts in _by_lang(batches):
            size = np.zeros(len(texts.starts), np.int64)  # words of the edge from each word on
            for before, (cells, here) in enumerate(texts.cells(cell_bits, max_words)):
                size += (size == before) & here & (bits[cells >> 3] >> (7 - (cells & 7)) & 1).astype(bool)
            whole = size == max_words
            on = whole & _later(whole, 1)  # the next edge is on the same path
            first = np.flatnonzero((size > 0) & ~np.concatenate(([False], on))[: len(on)])
            last = np.flatnonzero((size > 0) & ~on)
            paths = held.setdefault(lang, Counter())
            bounds = zip(texts.starts[first].tolist(), texts.ends[last + size[last] - 1].tolist())
            paths.update([texts.joined[a:b] for a, b in bounds])
            paths[b""] += len(size)
            if sum(map(len, held.values())) > HELD_PATHS:
                yield from rows()
        yield from rows()

    return docs.mapInArrow(run, "lang string, path string, n bigint")


def phrase_counts(docs: DataFrame, min_count: int = 30, max_words: int = MAX_WORDS, cell_bits: int = CELL_BITS) -> DataFrame:
    """``(lang, phrase, words, f)``: how often every phrase of 1 to ``max_words`` words occurs, from
    ``min_count`` times on, and for the phrase '' the number of all words.

    Capitals A-Z count as small letters. Words are separated by spaces and tabs, and no phrase goes
    across one of ``.,;:!?`` or a line's end. Occurrences may overlap. A null text has no words, and
    documents without a language belong to ``und``; an empty table gives an empty one.
    """
    docs = _by_core(docs)
    common = _common_cells(docs, min_count, max_words, cell_bits)
    paths = _paths(docs, common, max_words, cell_bits).groupBy("lang", "path").agg(F.sum("n").alias("n"))
    paths = keep(paths, "phrase-paths")
    runs = let(F.split("path", " "), lambda words: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - max_words + 1, F.lit(1))), lambda i: F.slice(words, i, F.lit(max_words))))
    edges = paths.select("lang", F.explode(runs).alias("edge"), "n")
    edges = edges.groupBy("lang", "edge").agg(F.sum("n").alias("n"))
    # An edge flows through each node that it starts with; one cut short by the end of its piece counts like any other.
    parts = F.transform(
        F.sequence(F.lit(1), F.size("edge")),
        lambda k: F.struct(F.array_join(F.slice("edge", F.lit(1), k), " ").alias("phrase"), k.alias("words")),
    )
    flows = edges.select("lang", F.inline(parts), "n").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("f"))
    return flows.where((F.col("f") >= min_count) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, covered_percent: int = 80,
                 max_words: int = MAX_WORDS, cell_bits: int = CELL_BITS) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of every language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut in two, whose parts occur ``l`` and ``r`` times; its
    ``score`` is ``2000000 * a / (l + r)``, rounded down, at the cut where that is least, and at the
    first of these. Phrases that mostly stand inside a longer one (``covered_percent`` of the
    time) are left out. Equal scores are ranked by ``a``, then by the bytes of the phrase. ``n`` is
    the language's number of words. Texts are read as in ``phrase_counts``.
    """
    counts = keep(phrase_counts(docs, min_count, max_words, cell_bits), "phrase-counts")
    words = F.split("phrase", " ")

    def part(start, length):
        return F.array_join(F.slice(words, start, length), " ")

    long = counts.where("words > 1")
    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
        k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, F.col("words") - k).alias("right")))
    cuts = long.select("lang", "phrase", F.col("f").alias("a"), F.inline(cuts))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: part(start, size))))
    around = long.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = best.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))

    order = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    # The first of each of many parts of a language come before its first of all, so no task ranks a whole language.
    within = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = kept.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
