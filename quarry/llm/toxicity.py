"""Toxicity: a convolutional text classifier over hashed word embeddings, learnt from every labelled document.

Every word of the whole text has an embedding, the sum of one for its hash and
one for the hash of its first bytes (which relates inflected and compound
forms). Filters one, two and three words wide slide over them; the strongest
response of each filter feeds a logistic output, so one toxic passage counts
however long the text around it is. Training starts from smoothed log-odds of
each hash in toxic documents, which makes small label sets enough.

Training runs in Spark tasks. In each pass over the documents every task starts
from the same model and learns from its own documents; what they have changed
is averaged before the next pass. So memory depends on neither the number nor the length of the
documents. A fifth of the documents is kept from training to calibrate the scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.groups import add_slices, cut_slices
from quarry.llm.words import LETTERS_ONLY, hash_ranges, slices, split_words, word_hashes
from quarry.session import run_folder

BUCKETS = 1 << 17  # hash buckets of words; as many again for word beginnings
STEM_BYTES = 4
DEPTH = 8  # numbers in an embedding
WIDTHS = (1, 2, 3)
FILTERS = 8  # of each width
LEARNER_ROWS = 12_000  # documents for which one task learns alone
LEARNERS = 32  # tasks that learn at once, at most
RUN_WORDS = 1 << 22  # words of the documents that are learnt in mixed order, 8 bytes each
EPOCHS = 6
BATCH = 32
SPAN = 65_536  # words whose filter responses are held at once


class ToxicityModel(NamedTuple):
    """About 8 MB, whatever the corpus."""

    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    slope: np.ndarray
    thresholds: dict[str | None, float]


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows (word bucket, beginning bucket) of all words, and where each text's words begin."""
    codes, first = [], [0]
    for part in slices(texts):
        words = split_words(part, LETTERS_ONLY)
        stems = hash_ranges(words.data, words.start, np.minimum(words.end, words.start + STEM_BYTES))
        codes.append(np.column_stack([word_hashes(words) % BUCKETS, stems % BUCKETS + BUCKETS]).astype(np.int32))
        first.extend((words.first[1:] + first[-1]).tolist())
    return np.concatenate(codes) if codes else np.zeros((0, 2), np.int32), np.array(first)


def _embed(embedding: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return embedding.take(codes[:, 0], 0) + embedding.take(codes[:, 1], 0)


def _responses(x: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """A row of responses for each filter, at every place of ``x`` (padded at its end)."""
    width = len(kernel)
    out = kernel[0].T @ x[: len(x) - width + 1].T
    for i in range(1, width):
        out += kernel[i].T @ x[i : len(x) - width + 1 + i].T
    return out


def _strongest(embedding: np.ndarray, filters: dict[int, np.ndarray], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strongest response of each filter in one text, and where it begins."""
    best, place = np.full(len(WIDTHS) * FILTERS, -np.inf, np.float32), np.zeros(len(WIDTHS) * FILTERS, np.int64)
    pad = max(WIDTHS)  # so that even a text without words has responses
    for at in range(0, max(1, len(codes)), SPAN):
        part = codes[at : at + SPAN + pad]
        ends = at + SPAN + pad >= len(codes)
        x = np.zeros((len(part) + pad * ends, DEPTH), np.float32)
        x[: len(part)] = _embed(embedding, part)
        found = [_responses(x, filters[w]) for w in WIDTHS]
        top = np.concatenate([r.max(1) for r in found])
        place = np.where(top > best, np.concatenate([r.argmax(1) for r in found]) + at, place)
        best = np.maximum(best, top)
    return best, place


def _pool(embedding: np.ndarray, filters: dict[int, np.ndarray], codes: np.ndarray) -> np.ndarray:
    return _strongest(embedding, filters, codes)[0]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def raw_scores(model: ToxicityModel, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    pooled = np.array([_pool(model.embedding, model.filters, codes[a:b]) for a, b in zip(first[:-1], first[1:])])
    return np.tanh(pooled.reshape(-1, len(model.bias)) + model.bias) @ model.output[:-1] + model.output[-1]


class Weights(NamedTuple):
    """What training changes. ``history`` and ``speed`` add up squared steps and set the length of the next ones."""

    embedding: np.ndarray
    history: np.ndarray
    filters: np.ndarray  # of all widths, one after another
    bias: np.ndarray
    output: np.ndarray
    speed: np.ndarray

    def by_width(self) -> dict[int, np.ndarray]:
        ends = np.cumsum(WIDTHS)
        return {w: self.filters[end - w : end] for w, end in zip(WIDTHS, ends)}


def first_weights(prior: float, seen: np.ndarray, bad: np.ndarray, seed: int = 7) -> Weights:
    """Start from the log-odds of each bucket: ``seen`` in so many documents, ``bad`` of them toxic."""
    draw, prior = np.random.default_rng(seed), np.clip(prior, 0.01, 0.99)
    share = (bad + 4 * prior) / (seen + 4)
    embedding = draw.normal(0, 0.05, (2 * BUCKETS, DEPTH)).astype(np.float32)
    embedding[:, 0] = (np.log(share / (1 - share)) - np.log(prior / (1 - prior))) / 4
    filters = [draw.normal(0, 0.1, (w, DEPTH, FILTERS)).astype(np.float32) for w in WIDTHS]
    for w, part in zip(WIDTHS, filters):
        part[:, 0, : FILTERS // 2] += 1 / w
    size = len(WIDTHS) * FILTERS
    bias, output = np.full(size, -0.7, np.float32), np.full(size + 1, 0.3, np.float32)
    output[-1] = 0
    filters = np.concatenate(filters)
    return Weights(embedding, np.full(2 * BUCKETS, 1e-3, np.float32), filters, bias, output, np.zeros(filters.size + 2 * size + 1, np.float32))


def learn(weights: Weights, codes: list[np.ndarray], toxic: np.ndarray, rate: float, draw: np.random.Generator) -> None:
    """Change ``weights`` by one pass over the word codes of documents, in mixed order; ``toxic`` holds 0 or 1."""
    embedding, history, _, bias, output, _ = weights
    dense, filters = [weights.filters, bias, output], weights.by_width()
    speed = [v.reshape(p.shape) for v, p in zip(np.split(weights.speed, np.cumsum([p.size for p in dense])[:-1]), dense)]
    first = np.cumsum(WIDTHS) - WIDTHS
    for at in np.array_split(draw.permutation(len(codes)), max(1, len(codes) // BATCH)):
        grads = [np.zeros_like(p) for p in dense]
        touched, steps = [], []
        for i in at:
            pooled, places = _strongest(embedding, filters, codes[i])
            active = np.tanh(pooled + bias)
            error = _logistic(active @ output[:-1] + output[-1]) - toxic[i]
            grads[2] += error * np.r_[active, 1]
            back = error * output[:-1] * (1 - active**2)
            grads[1] += back
            for k, w in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(w):
                    place = places[own] + j
                    inside = place < len(codes[i])
                    words = codes[i][place[inside]]
                    grads[0][first[k] + j][:, inside] += (_embed(embedding, words) * back[own][inside, None]).T
                    touched.append(words)
                    steps.append((filters[w][j] * back[own]).T[inside])
        for p, g, v in zip(dense, grads, speed):
            g = g / len(at) + 1e-4 * p
            v *= 0.99
            v += 0.01 * g**2
            p -= rate * 0.2 * g / (np.sqrt(v) + 1e-3)
        rows, step = np.concatenate(touched), np.concatenate(steps)
        for half in (0, 1):
            distinct, where = np.unique(rows[:, half], return_inverse=True)
            total = np.zeros((len(distinct), DEPTH), np.float32)
            np.add.at(total, where, step)
            history[distinct] += (total**2).mean(1)
            embedding[distinct] -= rate * total / np.sqrt(history[distinct])[:, None]


def runs(words: np.ndarray, limit: int) -> list[slice]:
    """Cut texts of so many ``words`` into runs of at most ``limit`` words, or one text; every text is in one run."""
    out, at, total = [], 0, 0
    for i, n in enumerate(np.asarray(words).tolist()):
        if i > at and total + n > limit:
            out.append(slice(at, i))
            at, total = i, 0
        total += n
    return [*out, slice(at, len(words))] if len(words) else out


def _codes(stored: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.int32).reshape(-1, 2) for x in stored]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    for batch in batches:
        yield _codes(batch["codes"]), np.asarray(batch["toxic"], np.float64)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each bucket, and toxic ones with it."""
    counts = np.zeros((2, 2 * BUCKETS))
    for codes, toxic in _examples(batches):
        for x, y in zip(codes, toxic):
            found = np.unique(x)
            counts[0, found] += 1
            counts[1, found] += y
    yield cut_slices(counts.ravel(), TaskContext.get().partitionId())


def _learn_apart(shared, epoch: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What one pass over a task's documents changes, which buckets it has changed, and 1 for the task."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, task = shared.value, TaskContext.get().partitionId()
        own, draw, any_rows = Weights(*[w.copy() for w in start]), np.random.default_rng([7, epoch, task]), False
        codes, toxic = [], []

        def learn_run() -> None:
            order = sorted(range(len(codes)), key=lambda i: codes[i].tobytes())  # the same fit however Spark returns the rows
            learn(own, [codes[i] for i in order], np.array(toxic)[order], 0.05 / (1 + epoch), draw)

        words = 0
        for some, labels in _examples(batches):
            for run in runs(np.array([len(x) for x in some]), RUN_WORDS):
                more = sum(map(len, some[run]))
                if codes and words + more > RUN_WORDS:
                    learn_run()
                    codes, toxic, words = [], [], 0
                codes, toxic, words, any_rows = codes + some[run], [*toxic, *labels[run]], words + more, True
        if codes:
            learn_run()
        changed = own.history != start.history
        if any_rows:
            yield cut_slices(np.concatenate([*[(a - b).ravel() for a, b in zip(own, start)], changed, [1]]), task)

    return of


def train(rows: DataFrame, prior: float) -> Weights:
    """Train on all ``rows``: ``codes`` (binary, from :func:`word_codes`) and ``toxic`` (0 or 1)."""
    seen, bad = add_slices(rows.mapInArrow(_count_buckets, "task int, slice int, sums binary")).reshape(2, -1)
    weights = first_weights(prior, seen, bad)
    for epoch in range(EPOCHS):
        shared = rows.sparkSession.sparkContext.broadcast(weights)
        total = add_slices(rows.mapInArrow(_learn_apart(shared, epoch), "task int, slice int, sums binary"))
        *parts, changed, tasks = np.split(total, np.cumsum([*[w.size for w in weights], 2 * BUCKETS]))
        changed = np.maximum(changed, 1)  # a bucket that few tasks have seen moves as far as they say
        share = [changed[:, None], changed] + [tasks[0]] * 4
        weights = Weights(*[(w + p.reshape(w.shape) / n).astype(np.float32) for w, p, n in zip(weights, parts, share)])
        shared.unpersist()
    return weights


def calibrate(raw: np.ndarray, toxic: np.ndarray, count: np.ndarray, damping: float = 2.0) -> np.ndarray:
    """Slope and offset that turn raw scores into probabilities (logistic regression, damped towards no change).

    ``count`` documents have each raw score, ``toxic`` of them are toxic.
    """
    w, x = np.array([1.0, 0.0]), np.column_stack([raw, np.ones(len(raw))])
    for _ in range(50):
        p = _logistic(x @ w)
        slope = x.T @ (toxic - count * p) - damping * (w - [1.0, 0.0])
        w = w + np.linalg.solve((x.T * (count * p * (1 - p))) @ x + damping * np.eye(2), slope)
    return w if w[0] > 0 else np.array([1.0, 0.0])


def best_threshold(score: np.ndarray, toxic: np.ndarray, count: np.ndarray, default: float) -> float:
    """The threshold with the best F1 score, midway between neighbours; ``default`` if fewer than 10 documents are toxic."""
    if toxic.sum() < 10:
        return default
    order = np.argsort(-score)
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(count[order]) + toxic.sum())
    at = int(f1.argmax())
    below = score[order[at + 1]] if at + 1 < len(order) else 0.0
    return float((score[order[at]] + below) / 2)


def fit_toxicity(examples: DataFrame, default_threshold: float = 0.7) -> ToxicityModel | None:
    """Fit on ``examples``: ``text``, ``toxic`` (0 or 1) and ``lang``.

    All rows are used, whatever their number and length: four fifths to train, and a fifth, by the words of
    the text, to calibrate the score and the threshold of each language. Word codes are stored in the
    shared folder. None if the rows to train on do not hold both classes.
    """

    @F.arrow_udf("binary")
    def codes_of(texts: pa.Array) -> pa.Array:
        codes, first = word_codes(texts)
        return pa.array([codes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())

    spark, at = examples.sparkSession, run_folder(examples.sparkSession, "toxicity_examples")
    coded = examples.where("toxic IS NOT NULL").select(codes_of("text").alias("codes"), F.col("toxic").cast("int").alias("toxic"), "lang")
    coded.withColumn("held", F.pmod(F.xxhash64("codes"), F.lit(5)) == 0).write.parquet(at)
    coded = spark.read.parquet(at)
    counts = {r.held: r for r in coded.groupBy("held").agg(F.count("*").alias("rows"), F.sum("toxic").alias("toxic")).collect()}
    if False not in counts or not 0 < counts[False].toxic < counts[False].rows:
        return None
    rows, toxic = counts[False].rows, counts[False].toxic
    learners = min(LEARNERS, -(-rows // LEARNER_ROWS))
    weights = train(coded.where("NOT held").select("codes", "toxic").coalesce(learners), toxic / rows)
    model = ToxicityModel(weights.embedding, weights.by_width(), weights.bias, weights.output, np.array([1.0, 0.0]), {})
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def raw(codes: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([[], *[raw_scores(shared.value, x, np.array([0, len(x)])) for x in _codes(codes)]]))

    bins = (
        coded.where("held").select("lang", "toxic", F.round(raw("codes"), 2).alias("raw"))
        .groupBy("lang", "raw").agg(F.count("*").alias("count"), F.sum("toxic").alias("toxic")).orderBy("lang", "raw").toArrow()
    )  # steps of a hundredth, so their number is bounded
    lang = np.array(bins["lang"].to_pylist(), object)
    at_raw, count, bad = (np.asarray(bins[c], np.float64) for c in ("raw", "count", "toxic"))
    slope = calibrate(at_raw, bad, count)
    score = _logistic(slope[0] * at_raw + slope[1])
    thresholds = {k: best_threshold(score[lang == k], bad[lang == k], count[lang == k], default_threshold) for k in set(lang) - {None}}
    return model._replace(slope=slope, thresholds=thresholds)


def toxicity_score(text: Column | str, model: ToxicityModel | None) -> Column:
    """Score from 0 to 1 of each whole text, an empty or null one included; 0 for every row if there is no model."""
    if model is None:
        return F.lit(0.0)
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own = shared.value
        parts = [raw_scores(own, *word_codes(part)) for part in slices(texts)]
        return pa.array(_logistic(own.slope[0] * np.concatenate([[], *parts]) + own.slope[1]))

    return score(text)


def language_threshold(lang: Column | str, model: ToxicityModel | None, default: float = 0.7) -> Column:
    """The calibrated threshold of each row's language; ``default`` for a null or unknown one."""
    lang = F.col(lang) if isinstance(lang, str) else lang
    found = F.lit(default)
    for name, value in sorted((model.thresholds if model else {}).items()):
        found = F.when(lang == name, F.lit(value)).otherwise(found)
    return found
