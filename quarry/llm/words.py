"""Words, word hashes and word shingles of whole Arrow batches of text, computed with numpy.

A word is a run of bytes other than space and the control characters 9 to 13,
with A-Z lower-cased; every other character counts as part of a word. All
work is done on the UTF-8 buffer of the batch, so no Python string is built.
Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000  # text handled at once; hashing needs about thirty times this much memory

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LETTERS_ONLY = np.zeros(256, bool)
LETTERS_ONLY[[c for c in range(128) if not chr(c).isalnum()]] = True  # separators for words without punctuation
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_U = np.uint64
_STEP = _U(0x5851F42D4C957F2D)  # odd, so it has an inverse modulo 2**64
_STEP_INVERSE = _U(pow(int(_STEP), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@functools.cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash step and of its inverse."""
    both = np.full((2, size), ((_STEP,), (_STEP_INVERSE,)), np.uint64)
    both[:, 0] = 1
    return tuple(np.cumprod(both, axis=1))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))


class Words(NamedTuple):
    """Words of a batch: byte ranges in ``data``, and ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The batch in runs of at most ``limit`` bytes of text (one text at least); nulls become empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else np.zeros(0, int)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a slice made by :func:`slices`, and where each text starts (one more for the end)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, separators: np.ndarray = _SPACE) -> Words:
    """Find the words of each text of a slice made by :func:`slices`; ``separators`` flags byte values."""
    data, text_start = text_bytes(texts)
    data = _LOWER[data]
    solid = ~separators[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    cut = text_start[(text_start > 0) & (text_start < len(data))]
    begins[cut] = solid[cut]
    ends[cut - 1] = solid[cut - 1]
    start = np.flatnonzero(begins)
    return Words(data, text_start, start, np.flatnonzero(ends) + 1, np.searchsorted(start, text_start))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are in order of their start."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        base = int(start[at])
        to = max(at + 1, int(np.searchsorted(start, base + SLICE_BYTES)))
        low, high = start[at:to] - base, end[at:to] - base
        span = data[base : base + int(high.max())]
        power, back = _powers(1 << max(20, len(span).bit_length()))
        total = np.zeros(len(span) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[span] * power[: len(span)], out=total[1:])
        out[at:to] = mix((total[high] - total[low]) * back[low])
        at = to
    return out


def word_hashes(words: Words) -> np.ndarray:
    return hash_ranges(words.data, words.start, words.end)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``width``-word shingles of each text, as 64-bit hashes.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words (or null) has none.
    """
    for part in slices(texts):
        words = split_words(part)
        hashes = word_hashes(words)
        rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for i in range(width):
            rolled += mix(hashes[i : i + len(rolled)] + _U(i + 1)) * _U(2 * i + 3)
        rolled = mix(rolled)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if b - a >= width:
                found = np.sort(rolled[a : b - width + 1])
                keep = np.ones(len(found), bool)
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield found[keep]
            elif b > a:
                place = np.arange(b - a, dtype=np.uint64)
                yield mix(np.sum(mix(hashes[a:b] + place), keepdims=True) + _U(b - a))
            else:
                yield hashes[:0]


_PLAIN = re.compile(r"[^\W_]+")


def _lower(text: str) -> str:
    """``text`` in lower case; the few letters whose lower case is longer stay, so that places do not move."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def plain_words(text: str) -> list[str]:
    """Runs of letters and digits, in lower case: text without punctuation and layout."""
    return _PLAIN.findall(_lower(text))


def plain_spans(text: str) -> list[tuple[int, int]]:
    """Where the words of :func:`plain_words` stand in ``text``."""
    return [m.span() for m in _PLAIN.finditer(_lower(text))]
