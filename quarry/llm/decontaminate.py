"""Find benchmark items inside documents, small edits included.

A test item of which at most k characters were changed, and which is cut into
k + 1 pieces, keeps at least one piece intact. All pieces of all items are
searched for at once; around each hit, a bit-parallel edit distance (Myers'
algorithm) tells whether the whole item is there. Case, punctuation and layout
are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import plain_spans, plain_words, slices
from quarry.session import run_folder

EDITS = 0.08  # characters of an item that may differ, as a share
SHORTEST = 30  # characters; shorter items count only unchanged and as whole words
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")  # scripts without spaces
GRAM = 5  # an edit changes at most so many runs of so many characters
BLOCK = 500_000  # characters of items that are searched for in one pass
_HIT = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("distance", pa.int32())]))


class Match(NamedTuple):
    start: int
    end: int
    distance: int


def _scan(pattern: str, text: str, limit: int) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text``, and where the first such part ends."""
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        places[c] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    more, less, score = full, 0, len(pattern)  # bits: where the distance rises or falls down the column
    best, end = min(limit + 1, len(pattern)), 0
    for i, c in enumerate(text, 1):
        same = places.get(c, 0)
        flat = same | less
        diagonal = (((same & more) + more) ^ more) | same
        up, down = (less | ~(diagonal | more)) & full, more & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1, down << 1
        more, less = (down | ~(flat | up)) & full, up & flat & full
        if score < best:
            best, end = score, i
    return best, end


def find_match(pattern: str, text: str, limit: int) -> Match | None:
    """The best place of ``pattern`` in ``text`` with at most ``limit`` edits."""
    distance, end = _scan(pattern, text, limit)
    if distance > limit:
        return None
    longest = text[max(0, end - len(pattern) - distance) : end]
    back = _scan(pattern[::-1], longest[::-1], distance)[1]
    return Match(end - back, end, distance)


def _between_words(text: str, at: int) -> bool:
    """Whether a word may end or begin at this place of a plain text."""
    around = text[max(0, at - 1) : at + 1]
    return len(around) < 2 or at == 0 or " " in around or _UNSPACED.search(around) is not None


class Items:
    """Search structure for a block of test items, built once per Python worker."""

    def __init__(self, items: Sequence[tuple[str, list[int | None]]], edits: float) -> None:
        self.items = [(text, ids, int(edits * len(text)) if len(text) >= SHORTEST else 0) for text, ids in items]
        self.grams = [{text[i : i + GRAM] for i in range(len(text) - GRAM + 1)} for text, _ in items]
        self.search = ahocorasick.Automaton()
        pieces = defaultdict(list)
        for n, (text, _, limit) in enumerate(self.items):
            cuts = [len(text) * i // (limit + 1) for i in range(limit + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((n, b))
        for piece, where in pieces.items():
            self.search.add_word(piece, where)
        self.search.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, Match]]:
        """Items in ``text`` (plain words joined by spaces), with their places."""
        starts = defaultdict(set)
        for end, where in self.search.iter(text):
            for n, offset in where:
                starts[n].add(end + 1 - offset)
        for n, found in starts.items():
            pattern, _, limit = self.items[n]
            found = sorted(found)
            if len(pattern) < SHORTEST:
                whole = [at for at in found if _between_words(text, at) and _between_words(text, at + len(pattern))]
                yield from ((n, Match(at, at + len(pattern), 0)) for at in whole)
                continue
            while found:
                last = next((i for i in range(1, len(found)) if found[i] - found[i - 1] > limit + 1), len(found))
                low = max(0, found[0] - limit)
                part = text[low : found[last - 1] + len(pattern) + limit]
                kept = sum(part[i : i + GRAM] in self.grams[n] for i in range(len(part) - GRAM + 1))
                enough = kept >= len(pattern) - GRAM + 1 - limit * GRAM  # what that many edits leave of the item
                if enough and (match := find_match(pattern, part, limit)):
                    yield n, Match(match.start + low, match.end + low, match.distance)
                found = found[last:]


@lru_cache(maxsize=1)
def _prepared(number: int, shared, edits: float) -> Items:
    return Items(shared.value, edits)


def item_matches(text: Column | str, items: Sequence[tuple[str, list[int | None]]], edits: float = EDITS) -> Column:
    """Array of ``item_id``, ``start``, ``end`` (characters of the text) and ``distance`` of the items in a text."""
    shared = SparkSession.active().sparkContext.broadcast(items)

    @F.arrow_udf("array<struct<item_id: bigint, start: int, end: int, distance: int>>")
    def of_batch(texts: pa.Array) -> pa.Array:
        search, out = _prepared(id(shared), shared, edits), []
        for part in slices(texts):
            for whole in part.to_pylist():
                words, rows = plain_words(whole), []
                if words:
                    for n, match in search.find(" ".join(words)):
                        if not rows:
                            spans, ends = plain_spans(whole), list(accumulate(len(w) + 1 for w in words))
                        first, last = bisect_right(ends, match.start), bisect_right(ends, match.end - 1)
                        place = {"start": spans[first][0], "end": spans[min(last, len(spans) - 1)][1], "distance": match.distance}
                        rows += [{"item_id": i} | place for i in search.items[n][1]]
                out.append(rows)
        return pa.array(out, _HIT)

    return of_batch(text)


def item_blocks(benchmark: DataFrame, size: int = BLOCK) -> Iterator[list[tuple[str, list[int | None]]]]:
    """Items (``item_id``, ``text``) as plain text with their ids, in blocks of about ``size`` characters."""
    block, held = {}, 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        plain = " ".join(plain_words(row.text))
        if plain:
            held += 0 if plain in block else len(plain)
            block.setdefault(plain, []).append(row.item_id)
        if held >= size:
            yield list(block.items())
            block, held = {}, 0
    if block:
        yield list(block.items())


def find_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``end``, ``distance`` for every test item found in a document.

    An item counts if at most ``edits`` of its characters were changed, one
    of under 30 characters only if it stands there unchanged and as whole words. Empty and null texts hold no items;
    repeated rows are reported as often as they occur. Each block of items is
    one pass over the documents, whose few hits are written to the shared folder.
    """
    at = run_folder(docs.sparkSession, "leaks")
    kept = docs.select("doc_id", F.lit(None).cast("array<struct<item_id: bigint, start: int, end: int, distance: int>>").alias("hits")).limit(0)
    kept.select("doc_id", F.inline("hits")).write.parquet(at)
    for items in item_blocks(benchmark, block):
        docs.select("doc_id", F.inline(item_matches("text", items, edits))).write.mode("append").parquet(at)
    return docs.sparkSession.read.parquet(at)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS, block: int = BLOCK) -> DataFrame:
    """``docs`` without the documents in which :func:`find_leaks` finds a test item."""
    for items in item_blocks(benchmark, block):
        docs = docs.where(F.size(item_matches("text", items, edits)) == 0)
    return docs
