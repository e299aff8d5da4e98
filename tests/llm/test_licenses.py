"""License notices and full license texts in made-up documents."""

from __future__ import annotations

import random

import pytest

from quarry.llm.license_scan import TEMPLATES, align, find_licenses
from quarry.llm.words import plain_words

SPLIT = {name: plain_words(text) for name, text in TEMPLATES.items()}
HEADER = """
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
"""


def names(text):
    return [f.license for f in find_licenses(plain_words(f"Some words before. {text} And some words after it."), SPLIT)]


@pytest.mark.parametrize(
    ("text", "license"),
    [
        ("Licensed under the MIT License.", "MIT (licensed under)"),
        ("Licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("Licensed under the GNU General Public License, version 3.", "GPL-3.0"),
        ("Licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        ("Licensed under CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0 (in words)"),
        (HEADER.format(3), "GPL-3.0 (file header)"),
        (HEADER.format(2), "GPL-2.0 (file header)"),
        (HEADER.format(3).replace("General", "Affero General"), "AGPL-3.0 (file header)"),
    ],
)
def test_notices(text, license):
    assert names(text) == [license]


def test_other_versions_are_not_taken_for_known_ones():
    assert names("Licensed under the GNU General Public License, version 7.") == []
    assert names("Licensed under the Apache License, Version 1.1") == []


@pytest.mark.parametrize("name", [n for n in TEMPLATES if n.endswith("(full text)")])
def test_full_texts(name):
    words = TEMPLATES[name].split()
    assert names(" ".join(words)) == [name]
    assert names(" ".join(w for i, w in enumerate(words) if i % 25 != 24)) == [name]


def test_a_renamed_full_text_is_another_license():
    assert names(TEMPLATES["GPL-3.0 (full text)"].replace("GNU GENERAL", "GNU AFFERO GENERAL")) == []


def test_licenses_that_open_like_others():
    """The last two are made up from the clauses of known licenses."""
    three, isc = TEMPLATES["BSD-3-Clause (full text)"], TEMPLATES["ISC (full text)"]
    assert names(three.replace("the copyright holder nor", "Some Company, Inc. nor").replace("1.", "*")) == ["BSD-3-Clause (full text)"]
    assert names(three.split("1.")[0]) == []
    assert names(three.replace("3. Neither", "3. All advertising materials mentioning features or use of this software must say so. 4. Neither")) == []
    assert names(isc.replace("provided that the above\ncopyright notice and this permission notice appear in all copies", "")) == []


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row = _next(row, x, b)
    return row[-1]


def _next(row, x, b):
    new = [0]
    for j, y in enumerate(b):
        new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
    return new


def test_coverage_against_the_longest_common_subsequence():
    """Alignment finds no more than there is, and all of it where changes are few."""
    draw = random.Random(6)
    for name in ("MIT (full text)", "GPL-3.0 (file header)", "ISC (full text)"):
        template = SPLIT[name]
        for _ in range(20):
            words = [w for w in template if draw.random() > 0.05]
            words.insert(draw.randrange(len(words)), "new")
            pairs = align(template, words)
            best = longest_common(template, words)
            assert all(template[i] == words[j] for i, j in pairs) and 0.95 * best <= len(pairs) <= best
