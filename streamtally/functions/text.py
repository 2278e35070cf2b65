"""Text columns: UTF-8 decoding and the split rules of line-oriented word jobs.

Lines are split the way a JVM ``String.split(" ")`` splits them, which is what
socket, topic and broker word counts have always done: every single space
(U+0020) separates two tokens, so leading and inner empty tokens stay, trailing
empty tokens are dropped, an empty line gives one empty token and a line made only
of spaces gives none. Tabs, no-break and zero-width spaces do not split.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(binary: Column | str) -> Column:
    """Decode a binary column as UTF-8, giving null for null or invalid bytes."""
    col = F.col(binary) if isinstance(binary, str) else binary
    return F.try_validate_utf8(col.cast("string"))


def java_split(text: Column | str, separator: str) -> Column:
    """Split ``text`` at every occurrence of the one-character ``separator``.

    Empty pieces before or between separators are kept and trailing empty pieces
    are dropped, so ``"a,,b,,"`` gives ``["a", "", "b"]``; ``""`` gives ``[""]`` and
    a text made only of separators gives ``[]``. Null stays null.
    """
    if len(separator) != 1:
        raise ValueError("separator must be a single character")
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.rtrim(col, F.lit(separator))
    parts = F.split(trimmed, re.escape(separator), -1)
    return (
        F.when(col.isNull(), F.lit(None).cast("array<string>"))
        .when(col == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(parts)
    )


def tokens(line: Column | str) -> Column:
    """Space-separated tokens of a text line, with the edge rules described above."""
    return java_split(line, " ")


def hashtag_filter(token_array: Column) -> Column:
    """Keep the tokens that start with ``#``, exactly as written (a bare ``#`` counts)."""
    return F.filter(token_array, lambda t: t.startswith("#"))
