"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row are
bound into one vector: the first two are shifted by two and one places, then all
three are multiplied. A text's vector is the sum over its letter triples, and a
language's prototype the sum over texts of that language. A text gets the
language whose prototype has the greatest cosine with it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.arrow import map_texts

DIMENSIONS = 512
SEED = 20
#: 0 parts words, 1 to 26 are a to z in either case, and 27 to 31 other letters by the last byte of their code.
LETTERS = 32
CLASSES = bytes(
    b % 32 if chr(b).isascii() and chr(b).isalpha() else 27 + b % 32 % 5 if 128 <= b < 192 else 0 for b in range(256)
)
LEADING_BYTES = bytes(range(192, 256))
EXAMPLES_PER_LANGUAGE = 2000


@lru_cache(maxsize=1)
def triple_vectors() -> np.ndarray:
    letters = np.random.default_rng(SEED).choice(np.array([-1, 1], np.float32), (LETTERS, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[:, None, None] * second[None, :, None] * letters[None, None]).reshape(-1, DIMENSIONS)


def text_vector(text: bytes | None) -> np.ndarray:
    """The sum of the vectors of all letter triples of UTF-8 ``text``, scaled to length 1, or zeros."""
    codes = np.frombuffer((b" " + (text or b"") + b" ").translate(CLASSES, LEADING_BYTES), np.uint8).astype(np.int32)
    triples = np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], minlength=1)
    triples[0] = 0
    present = np.flatnonzero(triples)
    total = triples[present].astype(np.float32) @ triple_vectors()[present]
    return total / (np.linalg.norm(total) or 1.0)


def learn_prototypes(examples: DataFrame, per_language: int = EXAMPLES_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """The prototype of every ``lang`` of ``examples``. Of a language with more than
    ``per_language`` texts, about that many are taken, chosen by a hash of the id."""
    known = examples.where("lang is not null")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}  # a row per language
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000))
    share = F.lit(False)
    for lang, size in sizes.items():
        share = share | ((F.col("lang") == lang) & (draw < int(1_000_000 * min(1.0, per_language / size))))
    chosen = known.where(share).select("lang", F.col("text").cast("binary").alias("text"))
    vectors = map_texts(chosen, lambda: lambda text: (text_vector(text).tolist(),), "vector array<float>")
    sums = vectors.select("lang", F.posexplode("vector").alias("i", "x")).groupBy("lang", "i").agg(F.sum("x").alias("x"))
    prototypes = {lang: np.zeros(DIMENSIONS, np.float32) for lang in sorted(sizes)}
    for row in sums.collect():  # 512 rows per language
        prototypes[row.lang][row.i] = row.x
    return {lang: v / (np.linalg.norm(v) or 1.0) for lang, v in prototypes.items()}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], *more: Column | str) -> DataFrame:
    """``(doc_id, *more, lang_pred, score)``: one row for every row of ``docs``.

    ``score`` is the cosine with the language's prototype, from 0 to 1. Null texts
    and texts without a letter are ``und`` with score 0, as is everything when no
    language was learned. Equal cosines go to the first language by name.
    """
    names = list(prototypes)
    matrix = np.stack(list(prototypes.values())) if names else None

    def identifier():
        def identify(text: bytes | None) -> tuple[str, float]:
            if text is None or matrix is None:
                return "und", 0.0
            cosines = matrix @ text_vector(text)
            best = int(np.argmax(cosines))
            return names[best], float(np.clip(cosines[best], 0, 1))

        return identify

    lettered = F.when(F.col("text").rlike("\\p{L}"), F.col("text").cast("binary")).alias("text")
    return map_texts(docs.select("doc_id", *more, lettered), identifier, "lang_pred string, score double")
