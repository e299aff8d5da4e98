"""Quality classifier: kernel ridge regression on document statistics, calibrated by isotonic regression.

Random Fourier features approximate a Gaussian kernel over a dozen statistics
of the text (length, letter case, symbols, repetition). The normal equations of
the ridge fit are sums over rows, so each partition adds up its own and the
driver adds one small matrix per partition. Two folds give out-of-fold scores,
which choose the ridge penalty and calibrate the final score to the share of
good documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.groups import add_up
from quarry.llm.words import slices, split_words, text_bytes, word_hashes

FEATURES = 256  # random cosine features
BANDWIDTH = 2.5  # of the Gaussian kernel, in standard deviations of a statistic
PENALTIES = (0.1, 1.0, 10.0, 100.0)

_CLASSES = np.zeros((256, 5), np.float32)
_CLASSES[65:91, 0] = 1  # capitals
_CLASSES[48:58, 1] = 1  # digits
_CLASSES[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63], 2] = 1  # punctuation of prose
_CLASSES[[c for c in range(33, 127) if not chr(c).isalnum() and not _CLASSES[c, 2]], 3] = 1  # other symbols
_CLASSES[10, 4] = 1  # line ends


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; an empty or null text gives zeros."""
    rows = []
    for part in slices(texts):
        raw, at = text_bytes(part)
        words = split_words(part)
        hashes, length = word_hashes(words), (words.end - words.start).astype(np.float64)
        again = np.zeros(len(hashes), bool)
        again[1:] = hashes[1:] == hashes[:-1]
        for i in range(len(part)):
            a, b = words.first[i], words.first[i + 1]
            n, size = b - a, at[i + 1] - at[i]
            if not n:
                rows.append(np.zeros(12))
                continue
            share = np.bincount(raw[at[i] : at[i + 1]], minlength=256) @ _CLASSES / size
            seen = np.sort(hashes[a:b])
            _, copies = np.unique(np.diff(np.flatnonzero(np.r_[True, seen[1:] != seen[:-1], True])), return_counts=True)
            mean = length[a:b].mean()
            rows.append(np.r_[np.sqrt(share), np.log(n), np.log(mean), length[a:b].std() / mean, copies.sum() / n,
                              again[a:b].mean(), np.sqrt(copies[0] / n), 1.0])
    return np.array(rows).reshape(-1, 12)


def statistics(text: Column | str) -> Column:
    """The statistics of a text column, which the classifier reads."""

    @F.arrow_udf("array<double>")
    def of_batch(texts: pa.Array) -> pa.Array:
        rows = text_statistics(texts)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * 12, rows.ravel())

    return of_batch(text)


class QualityModel(NamedTuple):
    """Everything a score needs; about 30 KB."""

    mean: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_knots: np.ndarray
    score_knots: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of statistics rows, and a constant."""
        scaled = np.clip((rows - self.mean) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(rows))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated scores from 0 to 1, higher for better documents."""
        return np.interp(self.features(rows) @ self.weights, self.raw_knots, self.score_knots)


def _matrix(rows: pa.Array) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows), np.float64).reshape(-1, 12)


def _partial_sums(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, FEATURES + 2, FEATURES + 2))
        for batch in batches:
            fold, target = np.asarray(batch["fold"]), np.asarray(batch["label"], np.float64)
            for i in range(0, len(fold), 4096):
                x = np.column_stack([model.features(_matrix(batch["stats"].slice(i, 4096))), target[i : i + 4096]])
                for k in (0, 1):
                    part = x[fold[i : i + 4096] == k]
                    sums[k] += part.T @ part
        yield pa.RecordBatch.from_pydict({"sums": pa.array([sums.tobytes()], pa.binary())})

    return add_up


def _isotonic(low: np.ndarray, count: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps that fit the share of good rows best (pool adjacent violators), as knots to interpolate."""
    blocks: list[list[float]] = []
    for x, n, g in zip(low, count, good):
        blocks.append([x * n, n, g])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [p + q for p, q in zip(blocks[-1], last)]
    total, n, g = np.array(blocks).T
    return total / n, (g + 0.5) / (n + 1)


def fit_quality(examples: DataFrame, seed: int = 7) -> QualityModel | None:
    """Fit the classifier on ``examples``: ``stats`` (from :func:`statistics`) and ``label`` (1 good, 0 bad).

    All rows are used, whatever their number; rows with a null in either column
    are left out. Without rows the result is None.
    """
    examples = examples.where("stats IS NOT NULL AND label IS NOT NULL").select(
        F.pmod(F.xxhash64("stats"), F.lit(2)).cast("int").alias("fold"), F.col("label").cast("double").alias("label"), "stats"
    )
    scale = (
        examples.select(F.posexplode("stats").alias("at", "value"))
        .groupBy("at").agg(F.avg("value"), F.stddev_pop("value")).orderBy("at").collect()
    )
    if not scale:
        return None
    draw = np.random.default_rng(seed)
    model = QualityModel(
        np.array([r[1] for r in scale]), np.maximum([r[2] for r in scale], 1e-6),
        draw.normal(size=(12, FEATURES)) / BANDWIDTH, draw.uniform(0, 2 * np.pi, FEATURES), np.zeros(0), np.zeros(0), np.zeros(0),
    )
    sums = add_up(examples.mapInArrow(_partial_sums(model), "sums binary")).reshape(2, FEATURES + 2, -1)

    def solve(total: np.ndarray, penalty: float) -> np.ndarray:
        ridge = np.diag(np.r_[np.full(FEATURES, penalty), 1e-6])
        return np.linalg.solve(total[:-1, :-1] + ridge, total[:-1, -1])

    def loss(total: np.ndarray, w: np.ndarray) -> float:
        w = np.r_[w, -1.0]
        return w @ total @ w

    penalty = min(PENALTIES, key=lambda p: loss(sums[0], solve(sums[1], p)) + loss(sums[1], solve(sums[0], p)))
    halves = [solve(sums[1], penalty), solve(sums[0], penalty)]  # each fold is scored by the other's fit

    @F.arrow_udf("double")
    def out_of_fold(fold: pa.Array, stats: pa.Array) -> pa.Array:
        x, k = model.features(_matrix(stats)), np.asarray(fold)
        return pa.array(np.where(k == 0, x @ halves[0], x @ halves[1]))

    bins = (
        examples.select("label", F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), out_of_fold("fold", "stats"))), 3).alias("raw"))
        .groupBy("raw").agg(F.count("*"), F.sum("label")).orderBy("raw").collect()
    )
    raw, score = _isotonic(*np.array(bins, np.float64).T)
    return model._replace(weights=solve(sums[0] + sums[1], penalty), raw_knots=raw, score_knots=score)


def quality_score(stats: Column, model: QualityModel | None) -> Column:
    """Score from 0 to 1 for a column of :func:`statistics`; 0.5 for every row if there is no model."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(stats: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(stats)))

    return score(stats)
