"""Find license texts in documents by patience alignment.

Words that occur once in the template and once in the text anchor the
alignment; the longest run of anchors in the same order is kept, and the gaps
between them are aligned the same way. The share of template words that find a
partner is the coverage, so added, missing and changed words only lower it.
Names and versions of licenses have to agree in any case.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Mapping
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.words import plain_spans, plain_words, slices

COVERAGE = 0.85
NOTICE = 100  # words; longer templates are full texts, which name other licenses too
OPENING = 30  # words of a full text in which its own name stands
NAMES = frozenset(
    "affero apache artistic bsd cc commons creative general gnu gpl lesser lgpl library mit mozilla mpl "
    "nc nd noncommercial noderivatives noderivs sa sharealike".split()
)
_FOUND = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))

_GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_VERSIONS = [("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")]


def _full_text(name: str) -> str:
    """The terms of a license, without the notices that its appendix proposes."""
    text = files("quarry.llm").joinpath("license_texts", f"{name}.txt").read_text(encoding="utf-8")
    return re.split(r"(?m)^\s*(?:END OF TERMS AND CONDITIONS|(?i:exhibit a) *-)", text)[0]


#: Notices by which texts and programs state their licenses, and the licenses themselves.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    **{f"CC-{short}-4.0": f"Licensed under CC {short} 4.0" for short in _COMMONS},
    **{f"CC-{short}-4.0 (in words)": f"Licensed under a Creative Commons {long} 4.0 International License" for short, long in _COMMONS.items()},
    **{f"{n}-{v}": f"Licensed under the GNU {_GNU[n]} Public License, version {v.removesuffix('.0')}" for n, v in _VERSIONS},
    **{
        f"{n}-{v} (file header)": (
            f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {_GNU[n]} Public License "
            f"as published by the Free Software Foundation; either version {v.removesuffix('.0')} of the License, or (at your option) any later version"
        )
        for n, v in _VERSIONS
    },
    "MIT": "Released under the MIT License",
    "MIT (licensed under)": "Licensed under the MIT License",
    "MIT (full text)": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    **{
        f"{name} (full text)": _full_text(name)
        for name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0")
    },
}


#: Words of the clause that tells a license from others with nearly the same text: most must be there, or most must not.
CLAUSES = {
    "BSD-2-Clause (full text)": [("reproduce documentation materials", True), ("endorse promote products", False), ("advertising materials mentioning", False)],
    "BSD-3-Clause (full text)": [("endorse promote products", True), ("advertising materials mentioning", False)],
    "ISC (full text)": [("provided notice appear copies", True)],
}


class Found(NamedTuple):
    license: str
    coverage: float
    first: int
    last: int


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs`` (rising in the first number) that also rises in the second."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tops, b)
        before.append(piles[at - 1] if at else -1)
        tops[at : at + 1] = [b]
        piles[at : at + 1] = [i]
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of places of equal words in ``a`` and ``b``, rising in both.

    A gap without a word that is unique on both sides matches only at its two ends.
    """
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        counts = Counter(a[a0:a1]), Counter(b[b0:b1])
        where = {w: i for i, w in enumerate(b[b0:b1], b0) if counts[1][w] == 1}
        anchors = _rising([(i, where[w]) for i, w in enumerate(a[a0:a1], a0) if counts[0][w] == 1 and w in where])
        if anchors:
            pairs += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


def _marks(words: list[str]) -> list[str]:
    return [w for w in words if w in NAMES or w.isdigit()]


def names_agree(template: list[str], words: list[str], pairs: list[tuple[int, int]]) -> bool:
    """Whether a notice has the names and numbers of its template, or a full text opens without another name."""
    first, last = pairs[0][1], pairs[-1][1]
    if len(template) <= NOTICE:
        return _marks(template) == _marks(words[first : last + 1])
    partners = {j for _, j in pairs}
    return all(j in partners or words[j] not in NAMES for j in range(first, min(first + OPENING, last)))


def clauses_agree(name: str, words: list[str]) -> bool:
    """Whether the words of a full text have the clauses of license ``name`` and no others."""
    there = set(words)
    return all((2 * sum(w in there for w in clause.split()) > len(clause.split())) == wanted for clause, wanted in CLAUSES.get(name, []))


def find_licenses(words: list[str], templates: Mapping[str, list[str]], coverage: float = COVERAGE) -> list[Found]:
    """Where ``words`` hold a template; of overlapping finds, the one that covers most."""
    places = defaultdict(list)
    for i, w in enumerate(words):
        places[w].append(i)
    found = []
    for name, template in templates.items():
        missing = int((1 - coverage) * len(template))
        if len(words) < len(template) - missing:
            continue
        if sum(w not in places for w in template) > missing:
            continue
        # of the missing + 1 template words that are rarest in the text, one at least has a partner
        rarest = sorted(range(len(template)), key=lambda i: (len(places.get(template[i], ())), i))
        starts = sorted({at - i for i in rarest[: missing + 1] for at in places.get(template[i], ())})
        done, reach = -1, len(template) // 100  # starts this close to each other share an alignment
        for start in starts:
            if start < done:
                continue
            low = max(0, start - missing - 2)
            part = words[low : start + reach + len(template) + missing + 2]
            pairs = align(template, part)
            done = start + reach + 1
            if len(pairs) < coverage * len(template):
                continue
            if names_agree(template, part, pairs) and clauses_agree(name, part[pairs[0][1] : pairs[-1][1] + 1]):
                found.append(Found(name, len(pairs) / len(template), low + pairs[0][1], low + pairs[-1][1]))
                done = found[-1].last
            elif len(template) > NOTICE:  # another license of the same family
                done = low + pairs[-1][1]
    kept: list[Found] = []
    for f in sorted(found, key=lambda f: (-f.coverage, f.first - f.last, f.license)):
        if all(f.last < k.first or f.first > k.last for k in kept):
            kept.append(f)
    return sorted(kept, key=lambda f: f.first)


def licenses(text: Column | str, templates: Mapping[str, str] = TEMPLATES, coverage: float = COVERAGE) -> Column:
    """Array of ``license``, ``coverage``, ``start``, ``end`` (characters) of the notices in each whole text.

    Every occurrence counts, however often a notice is repeated. The array is
    empty for an empty or null text.
    """
    split = {name: plain_words(t) for name, t in templates.items() if plain_words(t)}

    @F.arrow_udf("array<struct<license: string, coverage: double, start: int, end: int>>")
    def of_batch(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            for whole in part.to_pylist():
                found = find_licenses(plain_words(whole), split, coverage)
                spans = plain_spans(whole) if found else []
                out.append([{"license": f.license, "coverage": f.coverage, "start": spans[f.first][0], "end": spans[f.last][1]} for f in found])
        return pa.array(out, _FOUND)

    return of_batch(text)
