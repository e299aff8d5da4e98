"""Exact token counts of whole texts, huge ones included.

A huge text is encoded in overlapping chunks. Neighbouring chunks are spliced
inside their overlap, where both end a token before white space and agree on
the tokens around: a splitting tokenizer never joins a word with the space
after it, so what stands on one side cannot change the tokens on the other. The
byte-level tokenizers also split after every run of letters. If an overlap holds no such
place, it is widened, up to the whole text; the chunks then double, so that
the time still grows with the length.

For the same reason the byte-level tokenizers give a word, with the space
before it, the same tokens wherever it stands. Each worker keeps the tokens of
the words it has met and asks the library for new ones only.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.words import slices

CHUNK = 20_000  # characters of a chunk
OVERLAP = 200
AGREE = 3  # tokens on either side of a splice that both chunks must share
KEPT_WORDS = 300_000  # words whose tokens a worker keeps, about 250 bytes each
LONGEST_KEPT = 40  # characters of such a word

WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # white space as Unicode defines it
_WORD = r"0-9A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"  # letters and digits of the Latin script
_MARK = r"!-/:-@\[-`{-~"
#: A Latin word up to a mark or white space, or else all up to white space; each with the white space before it.
_PIECE = re.compile(f"[{WHITE_SPACE}]*+(?:[{_WORD}]++(?=[{_MARK}{WHITE_SPACE}]|\\Z)|[^{WHITE_SPACE}]++)|[{WHITE_SPACE}]++")


class Tokens(NamedTuple):
    """Ids of the tokens of a text, and where each one ends."""

    ids: np.ndarray
    ends: np.ndarray


def words_stand_alone(definition: str) -> bool:
    """Whether a tokenizer surely gives a word and the space before it the same tokens in every text."""
    parts = json.loads(definition)
    split = parts.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
    return plain and parts.get("normalizer") is None


class Encoder:
    """A tokenizer without truncation, padding and added special tokens."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.by_word = words_stand_alone(definition)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.known: dict[str, tuple[int, ...]] = {}

    def _words(self, text: str) -> tuple[list[str], list[tuple[int, ...]]] | None:
        """The words of a text, and for each the ids of its tokens and then their ends; None if words may not stand alone."""
        if not self.by_word or any(s in text for s in self.special):
            return None
        words = _PIECE.findall(text)
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        new, fresh = list(set(words).difference(self.known)), {}
        if new:
            for word, found in zip(new, self.library.encode_batch(new, add_special_tokens=False)):
                (self.known if len(word) <= LONGEST_KEPT else fresh)[word] = (*found.ids, *[end for _, end in found.offsets])
        return words, [self.known.get(w) or fresh[w] for w in words] if fresh else [*map(self.known.__getitem__, words)]

    def encode(self, text: str) -> Tokens:
        if (split := self._words(text)) is None:
            found = self.library.encode(text, add_special_tokens=False)
            return Tokens(np.array(found.ids, np.int64), np.array([end for _, end in found.offsets], np.int64))
        words, found = split
        counts, lengths = np.fromiter(map(len, found), np.int64, len(found)) // 2, np.fromiter(map(len, words), np.int64, len(words))
        both = np.fromiter(chain.from_iterable(found), np.int64, 2 * counts.sum())
        ids = np.arange(counts.sum()) + np.repeat(np.cumsum(counts) - counts, counts)  # a word's ends stand after its ids
        return Tokens(both[ids], both[ids + np.repeat(counts, counts)] + np.repeat(np.cumsum(lengths) - lengths, counts))

    def count(self, text: str) -> int:
        if (split := self._words(text)) is None:
            return len(self.library.encode_batch_fast([text], add_special_tokens=False)[0])
        return sum(map(len, split[1])) // 2


#: Where a tokenizer may always split: before white space, and for the byte-level ones after letters too.
_BEFORE_SPACE, _AFTER_LETTER = re.compile(r"(?<=\S)(?=\s)"), re.compile(r"(?<=\S)(?=\s)|(?<=[^\W\d_])(?=[\W\d_])")


def _splits(text: str, place: int, by_word: bool) -> bool:
    """Whether the tokenizer surely splits a text here, so that neither side changes the tokens of the other."""
    before, after = text[place - 1], text[place]
    return (after.isspace() and not before.isspace()) or (by_word and before.isalpha() and not after.isalpha())


def _splice(left: Tokens, right: Tokens, left_at: int, right_at: int, text: str, by_word: bool) -> tuple[int, int] | None:
    """How many tokens of ``left`` and of ``right`` stand before a common stable boundary."""
    ends = [left.ends + left_at, right.ends + right_at]
    shared = np.intersect1d(ends[0][np.searchsorted(ends[0], right_at) :], ends[1][: np.searchsorted(ends[1], ends[0][-1], side="right")])
    for place in shared[np.argsort(np.abs(shared - (right_at + ends[0][-1]) / 2), kind="stable")].tolist():
        if 0 < place < len(text) and _splits(text, place, by_word):
            i, j = (int(np.searchsorted(e, place, side="right")) for e in ends)
            around = left.ids[max(0, i - AGREE) : i + AGREE]
            if i >= AGREE and j >= AGREE and len(around) == 2 * AGREE and np.array_equal(around, right.ids[j - AGREE : j + AGREE]):
                return i, j
    return None


def count_tokens(text: str, encoder: Encoder, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, without added special tokens, as one call for the whole text would give."""
    if len(text) <= chunk:
        return encoder.count(text)
    at, end, skip, total, step = 0, chunk, 0, 0, chunk
    left, place = encoder.encode(text[:end]), _AFTER_LETTER if encoder.by_word else _BEFORE_SPACE
    while end < len(text):
        width = overlap
        while True:
            start = max(at, end - width)
            if start > at and not place.search(text, start + 1, end):
                width *= 2
                continue
            if start == at:  # the overlap is all of this chunk: one that reaches past the next place takes its place
                following = place.search(text, end)
                end = max(end + step, following.start() + overlap) if following else len(text)
                left, step = encoder.encode(text[at:end]), 2 * step
                break
            right = encoder.encode(text[start : end + step])
            if len(left.ids) and len(right.ids) and (found := _splice(left, right, at, start, text, encoder.by_word)):
                total += found[0] - skip
                left, at, skip, end, step = right, start, found[1], end + step, chunk
                break
            width *= 2
    return total + len(left.ids) - skip


@lru_cache(maxsize=2)
def _load(definition: str) -> Encoder:
    return Encoder(definition)


def token_count(text: Column | str, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Column:
    """Number of tokens of each whole text (0 for an empty or null one).

    ``path`` names a ``tokenizers`` JSON file that the driver can read; tasks
    get its contents from the driver. Special strings inside a text are handled
    as the library does by default.
    """
    with open(path, encoding="utf-8") as file:
        shared = SparkSession.active().sparkContext.broadcast(file.read())

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        encoder = _load(shared.value)
        return pa.array([count_tokens(t, encoder, chunk, overlap) for part in slices(texts) for t in part.to_pylist()], pa.int64())

    return count(text)
