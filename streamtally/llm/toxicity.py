"""Toxicity scores from the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors. Terms are words and their first
four and six letters, so inflected forms of a word count together. Every term of the
examples takes part; one that is more frequent in toxic examples weighs more.

The examples are kept in an inverted index in blocks of similar ones. For each block and common
term the greatest weight is stored, which bounds the cosine that any example of
the block can reach. A block whose bound is under the worst neighbour found so far is skipped.
The neighbours vote with their cosines, and the votes are calibrated on the examples themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.arrow import map_texts
from streamtally.llm.storage import keep
from streamtally.llm.words import let, spaced, window_hashes, word_hashes

#: The classifier learns from about this many examples of either label at most.
EXAMPLES_PER_LABEL = 2500
NEIGHBOURS = 15
BLOCK = 256
#: So many of the most frequent terms are kept as columns, the others as lists of the examples that have them.
COMMON_TERMS = 1024
#: Texts scored together.
GROUP = 128
CACHED_WORDS = 200_000
PREFIXES = (4, 6)
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(word: bytes) -> list[int]:
    """Hashes of a word and of its beginnings, 0 for one that it is too short for."""
    letters = word.decode("utf-8", "ignore")
    return [xxhash.xxh64_intdigest(word), *(xxhash.xxh64_intdigest(letters[:n] + "*") if len(letters) >= n else 0 for n in PREFIXES)]


def word_counts(text: bytes | None) -> Counter:
    return Counter((text or b"").translate(PLAIN).split())


def term_counts(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the terms of ``text`` and how often each occurs."""
    words = word_counts(text)
    terms = np.array([terms_of(w) for w in words], np.uint64).reshape(-1)
    found, place = np.unique(terms, return_inverse=True)
    times = np.bincount(place, np.repeat(np.fromiter(words.values(), np.float64, len(words)), 1 + len(PREFIXES)))
    return found[found > 0], times[found > 0]


class ExampleIndex:
    """Labelled examples as TF-IDF vectors in a block-max inverted index."""

    def __init__(self, ids: list[int], labels: list[int], weights: list[float], counts: list[tuple[np.ndarray, np.ndarray]]):
        """``weights`` are those of the examples' votes, ``counts`` their terms from ``term_counts``."""
        n, toxic = len(ids), np.array(labels, np.float64)
        example = np.repeat(np.arange(n, dtype=np.int32), [len(terms) for terms, _ in counts])
        self.terms, number, uses = np.unique(np.concatenate([t for t, _ in counts]), return_inverse=True, return_counts=True)
        number = number.astype(np.int32)
        self.rarity = _rarity(uses, np.bincount(number, toxic[example], len(uses)), n, toxic.sum())
        weight = np.concatenate([times for _, times in counts]).astype(np.float32) * self.rarity[number]
        weight /= np.sqrt(np.bincount(example, weight * weight, n)).astype(np.float32)[example]
        self.column = np.full(len(uses), -1)
        common = np.argsort(-uses, kind="stable")[:COMMON_TERMS]
        self.column[common] = np.arange(len(common))
        at = self.column[number]
        dense = np.zeros((n, len(common)), np.float32)
        dense[example[at >= 0], at[at >= 0]] = weight[at >= 0]
        order = np.argsort(dense.argmax(1), kind="stable")  # examples with the same main term are neighbours
        place = np.empty(n, np.int64)
        place[order] = np.arange(n)
        self.ids, self.labels, self.weights = (np.array(x)[order] for x in (ids, labels, weights))
        self.blocks = -(-n // BLOCK)
        self.dense = np.zeros((self.blocks * BLOCK, len(common)), np.float32)
        self.dense[:n] = dense[order]
        self.most = self.dense.reshape(self.blocks, BLOCK, -1).max(1)
        rare = np.flatnonzero(at < 0)
        rare = rare[np.argsort(number[rare], kind="stable")]
        self.places, self.postings = place[example[rare]].astype(np.int32), weight[rare].astype(np.float32)
        self.lists = np.concatenate(([0], np.cumsum(np.bincount(number[rare], minlength=len(uses)))))
        self.votes, self.shares = np.zeros(1), np.full(1, toxic.mean())

    def reader(self) -> Callable[[list[bytes | None]], list[tuple[np.ndarray, np.ndarray]]]:
        """A function that gives the vectors of texts: the numbers and weights of their known terms."""
        known: dict[bytes, tuple[int, ...]] = {}

        def read(texts: list[bytes | None]) -> list[tuple[np.ndarray, np.ndarray]]:
            counted = [word_counts(t) for t in texts]
            if len(known) > CACHED_WORDS:
                known.clear()
            new = list(set().union(*counted).difference(known))
            hashes = np.array([terms_of(w) for w in new], np.uint64).reshape(-1, 1 + len(PREFIXES))
            found = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
            known.update(zip(new, map(tuple, np.where(self.terms[found] == hashes, found, -1).tolist())))
            return [self._vector([known[w] for w in words], words) for words in counted]

        return read

    def _vector(self, numbers: list[tuple[int, ...]], words: Counter) -> tuple[np.ndarray, np.ndarray]:
        terms, place = np.unique(np.array(numbers, np.int64).reshape(-1), return_inverse=True)
        times = np.bincount(place, np.repeat(np.fromiter(words.values(), np.float64, len(words)), 1 + len(PREFIXES)), len(terms))
        terms, times = terms[terms >= 0], times[terms >= 0]
        weight = times * self.rarity[terms]
        return terms, weight / max(float(np.sqrt(weight @ weight)), 1e-30)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], but: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The cosines and places of each vector's nearest examples, nearest first. ``but`` has an
        example for each vector that is left out."""
        common = np.zeros((len(vectors), self.dense.shape[1]), np.float32)
        cosines = np.zeros((len(vectors), len(self.dense)), np.float32)  # of the rare terms, to begin with
        for row, (terms, weight) in enumerate(vectors):
            at = self.column[terms]
            common[row, at[at >= 0]] = weight[at >= 0]
            rare, weight = terms[at < 0], weight[at < 0]
            sizes = self.lists[rare + 1] - self.lists[rare]
            each = np.repeat(self.lists[rare] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            cosines[row] = np.bincount(self.places[each], self.postings[each] * np.repeat(weight, sizes), len(self.dense))
        bounds = common @ self.most.T + cosines.reshape(len(vectors), self.blocks, BLOCK).max(2) + 1e-5
        best, done = bounds.argmax(1), np.full_like(cosines, -1)

        def look(rows: np.ndarray, block: int) -> None:
            if len(rows):
                part = slice(block * BLOCK, (block + 1) * BLOCK)
                done[rows, part] = cosines[rows, part] + common[rows] @ self.dense[part].T

        for block in np.unique(best):
            look(np.flatnonzero(best == block), block)
        wanted = min(NEIGHBOURS + 1, len(self.ids))
        least = np.partition(done, -wanted, 1)[:, -wanted]
        for block in range(self.blocks):
            look(np.flatnonzero((bounds[:, block] >= least) & (best != block)), block)
        done[:, len(self.ids) :] = -1
        if but is not None:
            done[np.arange(len(vectors)), but] = -1
        if len(self.ids) > NEIGHBOURS:
            near = np.argpartition(-done, NEIGHBOURS, 1)[:, :NEIGHBOURS]
        else:
            near = np.argsort(-done, 1, kind="stable")[:, :NEIGHBOURS]
        found = np.take_along_axis(done, near, 1)
        order = np.lexsort((near, -found), axis=1)
        return np.maximum(np.take_along_axis(found, order, 1), 0), np.take_along_axis(near, order, 1)

    def vote(self, cosines: np.ndarray, near: np.ndarray) -> np.ndarray:
        """The toxic share of the neighbours' votes, from 0 to 1; 0 without any likeness."""
        near = np.minimum(near, len(self.ids) - 1)
        votes = cosines * self.weights[near]
        return (votes * self.labels[near]).sum(1) / np.maximum(votes.sum(1), 1e-30)

    def calibrate(self, texts: Callable[[int], tuple[np.ndarray, np.ndarray]]) -> None:
        """Learn which share of examples is toxic at each vote: a rising step function (pool adjacent
        violators) over the votes that the other examples give each. ``texts`` has the vector at a place."""
        votes = []
        for start in range(0, len(self.ids), GROUP):
            places = np.arange(start, min(start + GROUP, len(self.ids)))
            votes += self.vote(*self.nearest([texts(p) for p in places], but=places)).tolist()
        pools: list[list[float]] = []
        for vote, label, weight in sorted(zip(votes, self.labels.tolist(), self.weights.tolist())):
            pools.append([vote, label * weight, weight])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                _, toxic, weight = pools.pop()
                pools[-1][1] += toxic
                pools[-1][2] += weight
        self.votes, self.shares = np.array([p[0] for p in pools]), np.array([p[1] / p[2] for p in pools])

    def chance(self, vote: np.ndarray) -> np.ndarray:
        """The calibrated share at each vote."""
        return self.shares[np.maximum(np.searchsorted(self.votes, vote, "right") - 1, 0)]


def _rarity(uses: np.ndarray, toxic_uses: np.ndarray, n: int, toxic: float) -> np.ndarray:
    """A term's weight: its rarity, times the root of how surely (by the log-likelihood ratio) it is
    more frequent in toxic examples than in others."""
    surprise = np.zeros(len(uses))
    for used, size in ((toxic_uses, toxic), (uses - toxic_uses, n - toxic)):
        expected = uses * size / n
        for seen, likely in ((used, expected), (size - used, size - expected)):
            surprise += 2 * seen * np.log(np.maximum(seen, 1e-30) / np.maximum(likely, 1e-30))
    leaning = toxic_uses * (n - toxic) > (uses - toxic_uses) * toxic
    return ((1 + np.log(n / uses)) * np.sqrt(1 + np.maximum(surprise, 0) * leaning)).astype(np.float32)


def _without_copies(examples: DataFrame) -> DataFrame:
    """One of each group of copies and near copies, whose words would else pass for typical
    of their label. Near copies mostly share the least or the greatest hash of their word windows."""
    windows = window_hashes(word_hashes(spaced(F.col("text").cast("string"))))
    ends = let(windows, lambda w: F.struct(F.array_min(w).alias("least"), F.array_max(w).alias("greatest")))
    rows = examples.withColumn("ends", ends)
    for end in ("least", "greatest"):
        rows = rows.withColumn("end", F.coalesce(F.col("ends")[end], F.xxhash64("text"))).dropDuplicates(["toxic", "end"])
    return rows.select(*examples.columns)


def learn_examples(docs: DataFrame, labels: DataFrame, per_label: int = EXAMPLES_PER_LABEL) -> ExampleIndex | float:
    """Learn from the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    Of a label with more than ``per_label`` rows, about that many are taken, chosen by a hash of
    the id before any text is read, and of copies one; their votes weigh more in return. Rows without
    an id, text or label teach nothing. Without examples of both labels there is no index, and the
    share of toxic ones is returned, or 0.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    draw, chosen = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)), F.lit(False)
    for label, size in sizes.items():
        chosen = chosen | ((F.col("toxic") == label) & (draw < int(1_000_000 * min(1.0, per_label / size))))
    texts = docs.where("text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    examples = texts.join(F.broadcast(known.where(chosen)), "doc_id")  # about two times per_label ids

    def counter():
        def count(text: bytes | None) -> tuple[bytes, bytes]:
            terms, times = term_counts(text)
            return terms.tobytes(), times.astype(np.float32).tobytes()

        return count

    chosen = keep(_without_copies(examples), "toxicity-examples")
    rows = keep(map_texts(chosen, counter, "terms binary, times binary"), "toxicity-terms").toLocalIterator()  # part by part
    rows = sorted((r for r in rows if r.terms), key=lambda r: (r.doc_id, r.toxic))
    totals = Counter(r.toxic for r in rows)
    if len(totals) < 2:
        return float(1 in totals)
    counts = [(np.frombuffer(r.terms, np.uint64), np.frombuffer(r.times, np.float32)) for r in rows]
    index = ExampleIndex([r.doc_id for r in rows], [r.toxic for r in rows], [sizes[r.toxic] / totals[r.toxic] for r in rows], counts)
    by_id = {(r.doc_id, r.toxic): c for r, c in zip(rows, counts)}

    def vector(place: int) -> tuple[np.ndarray, np.ndarray]:
        terms, times = by_id[int(index.ids[place]), int(index.labels[place])]
        numbers = np.searchsorted(index.terms, terms)
        weight = times * index.rarity[numbers]
        return numbers, weight / np.sqrt(weight @ weight)

    index.calibrate(vector)
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex | float, *more: Column | str) -> DataFrame:
    """``(doc_id, *more, score, evidence)``: one row for every row of ``docs``.

    ``score`` is the chance that the text is toxic, from 0 to 1. ``evidence`` lists
    the three nearest examples as ``(doc_id, toxic, cosine)``. A text without any
    known term (null and empty ones too) has no neighbours and gets the least chance.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)  # of the bounded examples

    def scorer():
        index = shared.value
        if isinstance(index, float):
            return lambda texts: [(index, []) for _ in texts]
        read = index.reader()

        def judge(texts: list[bytes | None]) -> list[tuple[float, list[dict]]]:
            cosines, near = index.nearest(read(texts))
            chances = index.chance(index.vote(cosines, near)).tolist()
            tops = [
                [{"doc_id": int(index.ids[i]), "toxic": int(index.labels[i]), "cosine": float(c)} for c, i in zip(cs[:3], ns[:3]) if c > 0]
                for cs, ns in zip(cosines, near)
            ]
            return list(zip(chances, tops))

        return judge

    texts = docs.select("doc_id", *more, F.col("text").cast("binary").alias("text"))
    return map_texts(texts, scorer, "score double, evidence array<struct<doc_id:bigint,toxic:int,cosine:double>>", group=GROUP)
