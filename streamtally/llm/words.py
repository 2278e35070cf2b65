"""Column expressions that split texts into words, lines and word windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space other than the space itself.
WHITE_SPACE = "\t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body
    and the functions inside it refer to it."""
    return F.transform(F.array(value), body)[0]


def spaced(text: Column) -> Column:
    """``text`` with every ASCII white-space character turned into a space; null is empty."""
    out = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        out = F.replace(out, F.lit(char), F.lit(" "))
    return out


def word_hashes(text: Column) -> Column:
    """The hash of every space-separated word of ``text``, in order."""
    return F.transform(F.array_remove(F.split(text, " "), ""), lambda w: F.xxhash64(w))


def window_hashes(hashes: Column) -> Column:
    """The hash of every window of 8 words, in order, made by doubling from single words."""

    def doubled(values: Column, step: int) -> Column:
        return F.transform(values, lambda x, i: F.xxhash64(x, F.get(values, i + step)))

    def windows(words: Column) -> Column:
        eights = let(doubled(words, 1), lambda twos: let(doubled(twos, 2), lambda fours: doubled(fours, 4)))
        return F.slice(eights, F.lit(1), F.greatest(F.size(words) - 7, F.lit(0)))

    return let(hashes, windows)
