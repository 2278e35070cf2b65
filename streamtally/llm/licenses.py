"""License notices and license texts in documents.

Templates are cut into overlapping word triples. Winnowing keeps the
least hash of every few triples in a row, and an inverted index lists where in
which template each kept triple stands. Triples of a text that are in the index
name a template and a place in the text. There the words of both are aligned in a
narrow band, so that added, lost and changed words cost little, and the matched
share of the template decides.

Licenses of a family differ in a word or a number. In a short notice these marks must be
the same in text and template, none missing and none added. Of several
templates that match at a place, the one that accounts for most words is reported.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.arrow import map_texts

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_3 = BSD_2 + """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied."""
#: Elements of Creative Commons licenses, as in their short and full names.
CC_ELEMENTS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}


def _notices() -> dict[str, list[str]]:
    """License texts and usual notices by SPDX identifier."""
    found = {
        "Apache-2.0": [APACHE, "Licensed under the Apache License, Version 2.0"],
        "MIT": [MIT, "Released under the MIT License", "Licensed under the MIT License"],
        "ISC": [ISC, "Licensed under the ISC License"],
        "BSD-2-Clause": [BSD_2, "Licensed under the BSD 2-Clause License"],
        "BSD-3-Clause": [BSD_3, "Licensed under the BSD 3-Clause License"],
        "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    }
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        full = "-".join(CC_ELEMENTS[e] for e in kind.split("-"))
        for version in ("2.0", "2.5", "3.0", "4.0"):
            found[f"CC-{kind}-{version}"] = [
                f"Licensed under CC {kind} {version}", f"licensed under a Creative Commons {full} {version} International License",
                f"licensed under a Creative Commons {full} {version} Unported License",
            ]
    for short, name in GNU.items():
        for version in {"GPL": "23", "LGPL": "3", "AGPL": "3"}[short]:
            found[f"{short}-{version}.0"] = [
                f"{name}, version {version}", f"{name} as published by the Free Software Foundation, either version {version} of the License",
                f"{name} as published by the Free Software Foundation, version {version}", f"licensed under the {short} version {version}",
            ]
    return found


#: Words that tell licenses of a family apart, beside all numbers.
MARKS = frozenset(b"sa nc nd sharealike noncommercial noderivatives noderivs lesser affero library clause gpl lgpl agpl".split())
#: From this length on a template is a whole text, whose numbers may be left out or others added.
WHOLE_TEXT = 30
GRAM = 3
WINDOW = 2
BAND = 4
MIN_COVERAGE = 0.8
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class NoticeIndex:
    """Winnowed word triples of license notices, and the notices' words."""

    def __init__(self, notices: dict[str, list[str]]):
        self.templates = [(name, t.encode().translate(PLAIN).split()) for name, texts in notices.items() for t in texts]
        self.places: dict[tuple[bytes, ...], list[tuple[int, int]]] = {}
        for number, (_, words) in enumerate(self.templates):
            grams = [(xxhash.xxh64_intdigest(b" ".join(words[i : i + GRAM])), i) for i in range(len(words) - GRAM + 1)]
            windows = range(max(1, len(grams) - WINDOW + 1))
            for _, i in sorted({min(grams[w : w + WINDOW]) for w in windows if grams}):
                self.places.setdefault(tuple(words[i : i + GRAM]), []).append((number, i))
        self.first_words = {gram[0] for gram in self.places}

    def find(self, text: bytes | None) -> list[tuple[str, float, int, int]]:
        """``(license, coverage, first word, last word)`` of the notices in ``text``, one for each place."""
        words = (text or b"").translate(PLAIN).split()
        starts = {}
        for i in [i for i, w in enumerate(words) if w in self.first_words]:
            for number, place in self.places.get(tuple(words[i : i + GRAM]), ()):
                starts.setdefault((number, (i - place) // BAND), i - place)
        found = []
        for (number, _), start in starts.items():
            name, template = self.templates[number]
            share, first, last = align(template, words, start)
            if share >= MIN_COVERAGE and (len(template) >= WHOLE_TEXT or marks(template) == marks(words[first : last + 1])):
                found.append((-share * len(template), -share, name, first, last))
        chosen: list[tuple[str, float, int, int]] = []
        for _, share, name, first, last in sorted(found):
            if all(last < a or b < first for _, _, a, b in chosen):
                chosen.append((name, -share, first, last))
        return sorted(chosen, key=lambda x: x[2])


def marks(words: list[bytes]) -> list[bytes]:
    """The words that tell licenses apart, in order."""
    return [w for w in words if w in MARKS or w.isdigit()]


def align(template: list[bytes], words: list[bytes], start: int) -> tuple[float, int, int]:
    """The longest common subsequence of ``template`` and the words from ``start``
    on, at most ``BAND`` places out of step: its share of the template and the first
    and last matched word."""
    nothing = (0, 0, 0)  # matched words, minus the first, minus the last: more, then earlier, is better
    above = [nothing] * (2 * BAND + 3)
    for i, word in enumerate(template):
        row = [nothing] * (2 * BAND + 3)
        for d in range(1, 2 * BAND + 2):
            at = start + i + d - 1 - BAND
            row[d] = max(row[d - 1], above[d + 1])
            if 0 <= at < len(words) and words[at] == word:
                matched, first, _ = above[d]
                row[d] = max(row[d], (matched + 1, first if matched else -at, -at))
        above = row
    matched, first, last = max(above)
    return matched / len(template), -first, -last


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """``(doc_id, license, coverage, start, end)``: one row for every notice found in
    ``docs``, with its place in code points. ``notices`` gives the texts to look for
    by license. Where several overlap, the one that accounts for most words counts. Null and empty texts have none, and repeated rows give repeated rows."""
    index = NoticeIndex(notices or _notices())

    def finder():
        def find(text: str | None) -> tuple[list[dict]]:
            found = index.find(text.encode() if text else None)
            if not found:
                return ([],)
            spans = list(_word_spans(text))
            return ([{"license": n, "coverage": c, "start": spans[a][0], "end": spans[b][1]} for n, c, a, b in found],)

        return find

    kind = "array<struct<license:string,coverage:double,start:int,end:int>>"
    return map_texts(docs.select("doc_id", "text"), finder, f"found {kind}").select("doc_id", F.inline("found"))


def _word_spans(text: str):
    """Start and end of the words that ``PLAIN`` leaves: ASCII letters and digits, and anything else outside ASCII."""
    return (m.span() for m in re.finditer(r"[A-Za-z0-9\u0080-\U0010ffff]+", text))
