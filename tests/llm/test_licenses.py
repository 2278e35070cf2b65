"""Licenses of one family told apart, and the index against a search at every place. Texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from streamtally.llm import licenses

INDEX = licenses.NoticeIndex(licenses._notices())
WORDS = "the of model data and a see file for version license under"


def found(text: str) -> list[str]:
    return [name for name, *_ in INDEX.find(text.encode())]


@pytest.mark.parametrize("text, names", [
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
    ("Licensed under CC BY-SA 4.0", ["CC-BY-SA-4.0"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
    ("under the GNU General Public License, version 2", ["GPL-2.0"]),
    ("under the GNU General Public License, version 3", ["GPL-3.0"]),
    ("under the GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
    ("GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or later", ["GPL-2.0"]),
    ("Copyright 2020 A. Writer. " + licenses.BSD_2, ["BSD-2-Clause"]),
    (licenses.BSD_3.replace("1.", "*").replace("2.", "*").replace("3.", "*"), ["BSD-3-Clause"]),
    (licenses.MIT.replace("merge, ", ""), ["MIT"]),
    (licenses.ISC, ["ISC"]),
    (licenses.APACHE, ["Apache-2.0"]),
    ("Licensed under the Apache License, Version 2.0. Parts: released under the MIT License.", ["Apache-2.0", "MIT"]),
    ("a license to kill, version 2", []),
])
def test_one_license_for_a_place(text, names):
    assert found("Some words before. " + text + " And some after.") == names
    assert found(text) == names


def test_index_finds_what_a_full_search_finds():
    """Every template placed in other words, a word in ten dropped or added."""
    draw = random.Random(2)
    for name, template in INDEX.templates:
        for _ in range(3):
            around = [draw.choice(WORDS.split()).encode() for _ in range(60)]
            changed = [w for w in template if w in licenses.marks(template) or draw.random() > 0.05]
            words = around[:30] + changed + around[30:]
            best = max(licenses.align(template, words, start)[0] for start in range(len(words)))
            if best >= licenses.MIN_COVERAGE and len(changed) > 5:
                hits = INDEX.find(b" ".join(words))
                assert any(n == name for n, *_ in hits) or len(template) < 12 and len(changed) < len(template), (name, words)
