"""Align the tokens that two tokenizers give the same texts, and count which ids stand for each other.

The first tokenizer is byte-level and reads a space before the text, the second
is a sentencepiece model that puts this space there itself, so the tokens of
both cover the same bytes. Where a token of each ends on one byte, both
sequences can be cut. :func:`cuts` finds these places by divide and conquer: it
looks for a common end near the middle of an interval, cuts there and goes on
with both halves; an interval without one is a group.

Both tokenizers always end a token before a space that follows a visible
character, whatever else the text holds. So texts are first cut into the
stretches between such places. A worker aligns a stretch that it has met before
only once, and a text is a row of numbers of stretches. The tasks work through
blocks of texts. Only the distinct id pairs of a block are shuffled to count
them over the corpus, and only these counts come back to the block.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.tokens import WHITE_SPACE, words_stand_alone
from quarry.llm.words import slices
from quarry.session import run_folder

BLOCK = 4_000_000  # stretches in a block, about 25 MB of text
HELD = 40_000_000  # characters of the stretches whose alignment a worker keeps, with 100 more for each
TOGETHER = 20_000  # new stretches that are aligned at once
PART = 1_000_000  # characters of a long text that are cut into stretches at once

#: White space and words up to the next space after a visible character; a single last space belongs to the word before it.
_STRETCH = re.compile(f" [{WHITE_SPACE}]*+(?:[^{WHITE_SPACE}]++(?: \\Z|(?! )[{WHITE_SPACE}]++)?)*+")
_CUT = re.compile(f"(?<=[^{WHITE_SPACE}]) (?=.)", re.S)

ALIGNED = (
    "block string, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, stretches binary, "
    "pairs array<bigint>, links array<bigint>, used binary, ends binary, places binary"
)


def cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last token of each group in both sequences; both end on the same byte.

    All intervals of one depth are searched at once, each from its middle outwards.
    """
    found = [np.zeros(0, np.int64)]
    low, high = np.zeros(min(1, len(a_ends)), np.int64), np.full(min(1, len(a_ends)), len(a_ends) - 1)  # token ``high`` ends on a shared byte
    while len(low):
        middle, cut, left, step = (low + high) // 2, np.full(len(low), -1), np.flatnonzero(low < high), 0
        while len(left):
            for at in (middle[left] + step, middle[left] - step):
                ends = a_ends[np.clip(at, low[left], high[left] - 1)]
                shared = b_ends[np.searchsorted(b_ends, ends)] == ends
                cut[left[shared]] = np.clip(at, low[left], high[left] - 1)[shared]
            step += 1
            left = left[(cut[left] < 0) & (step <= high[left] - middle[left])]
        whole = cut < 0
        found.append(high[whole])
        low, cut, high = low[~whole], cut[~whole], high[~whole]
        low, high = np.concatenate([low, cut + 1]), np.concatenate([cut, high])
    last = np.sort(np.concatenate(found))
    return last, np.searchsorted(b_ends, a_ends[last])


def links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of tokens, by position, that share a byte: one for every stretch of bytes in which no token ends."""
    ends = np.union1d(a_ends, b_ends)
    return np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)


def byte_characters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: visible Latin-1 characters are themselves, the others follow from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Both tokenizers, and the alignment of every stretch met so far."""

    def __init__(self, a: str, b: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self.a, self.b = Tokenizer.from_str(a), sentencepiece.SentencePieceProcessor(model_proto=b)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        value = byte_characters()
        size = self.a.get_vocab_size(with_added_tokens=True)
        names = [self.a.id_to_token(i) or "" for i in range(size)]
        self.a_bytes = [bytes(value[c] for c in t) if value.keys() >= set(t) else t.encode() for t in names]
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.cuttable = words_stand_alone(a) and not any("▁" in p.lstrip("▁") for p in pieces)
        self.widths = [np.array([*map(len, w)], np.int64) for w in (self.a_bytes, self.b_bytes)]
        #: Every id with the mark after it: of the first tokenizer inside and at the end of a group, then of the second.
        self.text = np.array([f"{i}{mark}" for count, end in ((size, "|"), (len(pieces), ";")) for mark in (",", end) for i in range(count)], object)
        self.text_width = np.array([*map(len, self.text)], np.int64)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.sizes = np.zeros((0, 4), np.int32)  # tokens of both, groups, links; all 0 if the bytes differ
        self.written: list[str] = []  # the ids of the groups
        self.pairs: list[np.ndarray] = []  # the id pairs of the links, one stretch after the other
        self.held = 0

    def split(self, text: str) -> list[str]:
        """The stretches of a space and ``text``."""
        text, found, at = " " + text, [], 0
        if not self.cuttable:
            return [text]
        while at < len(text):
            cut = _CUT.search(text, at + PART)
            to = cut.start() if cut else len(text)
            found += _STRETCH.findall(text[at:to])
            at = to
        return found

    def learn(self, stretches: set[str]) -> None:
        """Align the stretches that are new."""
        new = sorted(stretches.difference(self.number))
        for i in range(0, len(new), TOGETHER):
            self._align(new[i : i + TOGETHER])

    def _align(self, new: list[str]) -> None:
        """Align stretches in one go; the end of each is a shared end."""
        ids = [e.ids for e in self.a.encode_batch_fast(new, add_special_tokens=False)], self.b.encode([s[1:] for s in new], num_threads=1)
        kept = np.array([
            b"".join(map(self.a_bytes.__getitem__, a)) == (raw := s.encode()) and b"".join(map(self.b_bytes.__getitem__, b)) == raw
            for s, a, b in zip(new, *ids)
        ])
        counts = [np.array([*map(len, side)], np.int64) * kept for side in ids]
        a, b = (np.array([i for row, k in zip(side, kept) if k for i in row], np.int64) for side in ids)
        a_ends, b_ends = np.cumsum(self.widths[0][a]), np.cumsum(self.widths[1][b])
        a_last, b_last = cuts(a_ends, b_ends)
        i, j = links(a_ends, b_ends)
        last = np.cumsum(counts[0])  # tokens before the end of each stretch
        ends = np.concatenate([[0], a_ends])[last]
        sizes = np.diff(np.stack([np.searchsorted(x, ends, side="right") for x in (a_ends, b_ends, a_ends[a_last], a_ends[i])]), prepend=0).T
        order = np.empty(len(a) + len(b), np.int64)  # a group's first ids, then its second ones
        for own, other, before, at, shift in ((a, b_last, a_last, 0, 0), (b, a_last, b_last, 2 * len(self.a_bytes), 1)):
            token = np.arange(len(own))
            group = np.searchsorted(before, token)
            place = token + np.concatenate([[0], other + 1])[group + shift]
            order[place] = own + at + (before[group] == token) * (len(self.b_bytes) if shift else len(self.a_bytes))
        text, to = "".join(self.text[order]), np.concatenate([[0], np.cumsum(self.text_width[order])])[np.cumsum(sizes[:, :2].sum(axis=1))]
        self.written += [text[low : max(low, high - 1)] for low, high in zip([0, *to.tolist()], to.tolist())]
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.sizes = np.concatenate([self.sizes, sizes.astype(np.int32)])
        self.pairs.append(a[i] << 32 | b[j])
        self.held += sum(map(len, new)) + 100 * len(new)


@lru_cache(maxsize=1)
def _load(a: str, b: bytes) -> Aligner:
    return Aligner(a, b)


def _rows(**columns: list) -> pa.RecordBatch:
    """A batch with the given columns of :data:`ALIGNED`, the others null."""
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    count = len(columns["block"])
    schema = [part.split(" ") for part in ALIGNED.split(", ")]
    return pa.RecordBatch.from_pydict({n: pa.array(columns.get(n, [None] * count), kinds[k]) for n, k in schema})


def _summary(block: str, aligner: Aligner, times: np.ndarray) -> pa.RecordBatch:
    """One row with the distinct id pairs of a block, and which of them each of its stretches has."""
    used = np.flatnonzero(times)
    each = aligner.sizes[used, 3].astype(np.int64)
    pairs = np.concatenate([np.zeros(0, np.int64), *aligner.pairs])[np.repeat(times > 0, aligner.sizes[: len(times), 3])]
    distinct, places = np.unique(pairs, return_inverse=True)
    count = np.zeros(len(distinct), np.int64)
    np.add.at(count, places, np.repeat(times[used], each))
    return _rows(
        block=[block], pairs=[distinct], links=[count], used=[used.astype(np.int32).tobytes()], ends=[np.cumsum(each).tobytes()],
        places=[places.astype(np.int32).tobytes()],
    )


def _align(load: Callable[[], Aligner]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load()
        block, times, total = uuid.uuid4().hex, np.zeros(0, np.int64), 0
        for batch in batches:
            at = 0
            for part in slices(batch["text"]):
                texts = [aligner.split(t) if t else [] for t in part.to_pylist()]
                aligner.learn(set().union(*texts))
                sizes = aligner.sizes
                times = np.pad(times, (0, len(sizes) - len(times)))
                sums, digests, rows = np.zeros((len(texts), 4), np.int64), [], []
                for n, stretches in enumerate(texts):
                    row = np.fromiter(map(aligner.number.__getitem__, stretches), np.int32, len(stretches))
                    if not len(row) or not sizes[row, 2].all():
                        row = row[:0]
                    sums[n] = sizes[row].sum(axis=0, dtype=np.int64)
                    text = ";".join(map(aligner.written.__getitem__, row.tolist()))
                    digests.append(hashlib.sha256(text.encode()).hexdigest() if text else "")
                    times += np.bincount(row, minlength=len(times))
                    total += len(row)
                    rows.append(row.tobytes())
                n_a, n_b, n_groups, n_links = sums.T
                yield _rows(
                    block=[block] * len(texts), doc_id=batch["doc_id"][at : at + len(texts)], n_a=n_a, n_b=n_b, n_groups=n_groups,
                    n_links=n_links, groups_sha256=digests, stretches=rows,
                )
                at += len(texts)
                if total >= BLOCK or aligner.held > HELD:
                    yield _summary(block, aligner, times)
                    if aligner.held > HELD:
                        aligner.forget()
                    block, times, total = uuid.uuid4().hex, np.zeros(0, np.int64), 0
        yield _summary(block, aligner, times)

    return align


def align_documents(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Align the tokens of each ``text``, and write the result to the shared folder: one row for each row of ``docs`` and one for each block.

    ``a`` is the path of a byte-level ``tokenizers`` JSON file, ``b`` that of a
    sentencepiece model; the tasks get their contents from the driver. Special
    strings inside a text are plain text. A text that is null, empty or not
    given back byte by byte by both tokenizers has no tokens.
    """
    spark = docs.sparkSession
    with open(a, encoding="utf-8") as first, open(b, "rb") as second:
        shared = spark.sparkContext.broadcast((first.read(), second.read()))
    at = run_folder(spark, "aligned_tokens")
    docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_align(lambda: _load(*shared.value)), ALIGNED).write.parquet(at)
    return spark.read.parquet(at)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, ``links``, ``best``: how many links of the corpus hold each id pair, and whether no other id suits ``b`` better."""
    pairs = aligned.where("pairs IS NOT NULL").select(F.inline(F.arrays_zip("pairs", "links")))
    counts = pairs.groupBy("pairs").agg(F.sum("links").alias("links"))
    counts = counts.select(F.shiftright("pairs", 32).alias("a"), F.col("pairs").bitwiseAND(0xFFFFFFFF).alias("b"), "links")
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))  # at most one row for each id of a


def _score(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """The sums of the texts of one block, from the corpus counts of its id pairs."""
    summary = rows.filter(pc.is_valid(rows["used"])).to_pylist()[0]
    used, ends, places = (np.frombuffer(summary[n], t) for n, t in (("used", np.int32), ("ends", np.int64), ("places", np.int32)))
    known = rows.filter(pc.is_valid(rows["at"]))
    value = np.zeros((len(known), 2), np.int64)
    value[known["at"].to_numpy()] = np.stack([known["count"].to_numpy(), known["best"].to_numpy()], axis=1)
    before = np.zeros((len(places) + 1, 2), np.int64)
    np.cumsum(value[places], axis=0, out=before[1:])
    of_stretch = np.zeros((int(used.max(initial=-1)) + 1, 2), np.int64)
    of_stretch[used] = np.diff(before[np.concatenate([[0], ends])], axis=0)
    texts = rows.filter(pc.is_valid(rows["stretches"]))
    sums = [of_stretch[np.frombuffer(s.as_py(), np.int32)].sum(axis=0) for s in texts["stretches"]]
    sums = np.array(sums, np.int64).reshape(-1, 2)
    texts = texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    return texts.append_column("n_best", pa.array(sums[:, 1])).append_column("count_sum", pa.array(sums[:, 0]))


def score_alignment(aligned: DataFrame) -> DataFrame:
    """How usual the links of each text are, from the rows that :func:`align_documents` wrote.

    ``doc_id``, numbers of tokens, groups and links, a checksum of the groups
    (written ``a1,a2|b1;a3|b2,b3``; empty without tokens), ``n_best`` (links to
    the id that the corpus links most often to the second tokenizer's id, ties
    included) and ``count_sum`` (the corpus counts of all links, summed).
    Repeated rows are separate texts.
    """
    pairs = aligned.where("pairs IS NOT NULL").select("block", F.posexplode("pairs").alias("at", "pair"))
    counts = pair_counts(aligned).select(
        F.shiftleft("a", 32).bitwiseOR(F.col("b")).alias("pair"), F.col("links").alias("count"), F.col("best").cast("bigint").alias("best")
    )
    known = pairs.join(counts, "pair").select("block", "at", "count", "best")
    names = ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "stretches", "used", "ends", "places"]
    return (
        aligned.select(names).unionByName(known, allowMissingColumns=True).groupBy("block")
        .applyInArrow(_score, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint")
    )
