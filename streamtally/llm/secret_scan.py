"""Secrets in texts: known forms, and strings that look random.

Known forms are values assigned to a name such as ``password``, access keys and
long hexadecimal strings. Other secrets show by their randomness. For every long token
the encoding is inferred (hexadecimal, base 32, base 64 or another), and a token whose
letters aren't equally frequent in it (chi-squared) or depend on their neighbours
(serial correlation) isn't random. How unlike ordinary text a token is, three tests tell:
its share of letters that are rare in words, how seldom it changes between vowels
and consonants, and the runs of small letters, capitals, digits and signs. Their
probabilities are combined into one (Fisher). As a corpus holds very many ordinary tokens,
the limit for it comes from the Benjamini-Hochberg procedure, for
each range of lengths by itself, so that short tokens need stronger evidence.

Keys of digits only look like any number, and are found by the name before them alone. Very
long tokens are judged like others: data embedded as base 64, such as an image, is reported too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.arrow import map_texts

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Encodings by the first pattern that fits, with the number of their letters.
ENCODINGS = (
    (re.compile(r"[0-9]+"), 10),
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 16),
    (re.compile(r"[a-z]+|[A-Z]+"), 26),
    (re.compile(r"[a-z2-7]+=*|[A-Z2-7]+=*"), 32),
    (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 36),
    (re.compile(r"[A-Za-z]+"), 52),
    (re.compile(r".+"), 64),
)
#: Lengths at which a new group begins.
LENGTHS = (20, 28, 40, 64)
#: How often the kind of character changes within ordinary tokens (names, links, words), per character.
ORDINARY_CHANGES = 0.12
#: Letters that make up under a sixth of words in English and its neighbours, and over a third of the alphabet.
RARE, ORDINARY_RARE = frozenset("bjkpqvwxyz"), 0.16
#: How often a vowel follows a consonant or the other way round within words, per letter.
VOWELS, ORDINARY_TURNS = frozenset("aeiou"), 0.55
#: Tokens up to this length are remembered once judged.
REMEMBERED = 256
#: A token isn't random if a test finds it this unlikely for a random one.
NOT_RANDOM = 1e-3
FALSE_DISCOVERIES = 1e-3
STEPS, MOST = 10, 300  # evidence is -10 log10 p, in whole numbers


def _normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _kind_of(char: str) -> int:
    return 0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 3


def _log_tail(n: int, least: int, rate: float) -> float:
    """The natural logarithm of the chance of ``least`` or more hits in ``n`` tries."""
    if least <= n * rate:
        return 0.0
    first = math.lgamma(n + 1) - math.lgamma(least + 1) - math.lgamma(n - least + 1)
    first += least * math.log(rate) + (n - least) * math.log1p(-rate)
    total = term = 1.0  # of the other terms, beside the first
    for hits in range(least, n):
        term *= (n - hits) / (hits + 1) * rate / (1 - rate)
        total += term
        if term < 1e-9 * total:
            break
    return min(0.0, first + math.log(total))


def _looks_random(token: str) -> bool:
    """Whether the letters of the token's encoding are equally frequent and unrelated to their neighbours."""
    n, letters = len(token), next(k for form, k in ENCODINGS if form.fullmatch(token))
    uniformity = letters / n * sum(c * c for c in Counter(token).values()) - n
    cube = (uniformity / (letters - 1)) ** (1 / 3) if uniformity > 0 else 0.0  # Wilson and Hilferty's normal form
    spread = 2 / (9 * (letters - 1))
    codes = [ord(c) for c in token]
    mean = sum(codes) / n
    variance = sum((c - mean) ** 2 for c in codes)
    serial = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:])) / variance if variance else 1.0
    return min(_normal_tail((cube - 1 + spread) / math.sqrt(spread)), 2 * _normal_tail(abs(serial) * math.sqrt(n))) >= NOT_RANDOM


def _unlike_text(token: str) -> float:
    """Minus the natural logarithm of the chance that an ordinary token is as odd as this one."""
    letters = [c for c in token.lower() if c.isalpha()]
    turns = sum((a in VOWELS) != (b in VOWELS) for a, b in zip(letters, letters[1:]))
    pairs = max(0, len(letters) - 1)
    changes = sum(_kind_of(a) != _kind_of(b) for a, b in zip(token, token[1:]))
    odd = -_log_tail(len(letters), sum(c in RARE for c in letters), ORDINARY_RARE)
    odd -= _log_tail(pairs, pairs - turns, 1 - ORDINARY_TURNS) + _log_tail(len(token) - 1, changes, ORDINARY_CHANGES)
    return odd - math.log(1 + odd + odd * odd / 2)  # the tail of chi-squared with a pair of degrees for each test


def evidence(token: str) -> int:
    """How strongly ``token`` looks random: ``-10 log10 p`` of the combined tests against ordinary
    tokens, at most 300; 0 if its letters show that it isn't random."""
    found = min(MOST, int(STEPS * _unlike_text(token) / math.log(10)))
    return found if found > 0 and _looks_random(token) else 0


def remembering() -> Callable[[str], int]:
    """``evidence`` with a memory for tokens that come again, of which long ones are left out."""
    known = lru_cache(maxsize=65536)(evidence)
    return lambda token: known(token) if len(token) <= REMEMBERED else evidence(token)


def _group(length: int) -> int:
    return sum(length >= least for least in LENGTHS) - 1


def evidence_limits(docs: DataFrame) -> list[int]:
    """The evidence that a token needs, for each group of lengths, from all tokens of ``docs``."""

    def counter():
        judge = remembering()

        def count(text: str | None) -> tuple[list[int]]:
            return ([_group(len(t)) * (MOST + 1) + judge(t) for t in TOKEN.findall(text or "")],)

        return count

    found = map_texts(docs.select("text"), counter, "tests array<int>").select(F.explode("tests").alias("test"))
    tally = {r.test: r["count"] for r in found.groupBy("test").count().collect()}  # 4 x 301 rows at most
    limits = []
    for group in range(len(LENGTHS)):
        counts = [tally.get(group * (MOST + 1) + e, 0) for e in range(MOST + 1)]
        tests, above, limit = sum(counts), 0, MOST + 1
        for e in range(MOST, 0, -1):
            above += counts[e]
            if above and tests * 10 ** (-e / STEPS) <= FALSE_DISCOVERIES * above:
                limit = e
        limits.append(limit)
    return limits


def secret_spans(text: str | None, limits: list[int], judge: Callable[[str], int] = evidence) -> list[tuple[int, int, int]]:
    """``(start, number in KINDS, end)`` of all secrets in ``text``, sorted; offsets in code points."""
    if not text:
        return []
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m in TOKEN.finditer(text):
        known = any(a < m.end() and m.start() < b for a, _, b in spans)
        if not known and judge(m[0]) >= limits[_group(len(m[0]))]:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, secrets)``: one row for every row of ``docs`` with the array of its
    secrets ``(kind, start, end)`` in order. Null and empty texts have none."""
    limits = evidence_limits(docs)

    def scanner():
        judge = remembering()
        return lambda text: ([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(text, limits, judge)],)

    return map_texts(docs.select("doc_id", "text"), scanner, "secrets array<struct<kind:string,start:int,end:int>>")


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``. ``n_chars``, where
    there is such a column, is brought up to date; other columns stay as they are."""
    limits = evidence_limits(docs)

    def clean(text: str | None, judge: Callable[[str], int]) -> str | None:
        parts, done = [], 0
        for start, _, end in secret_spans(text, limits, judge):
            if start >= done:
                parts += [text[done:start], mask]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        judge = remembering()
        return pa.array([clean(t.as_py(), judge) for t in texts], pa.string())

    out = docs.withColumn("text", cleaned("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
