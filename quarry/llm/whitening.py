"""Whiten vectors: turn and scale them so that their components are uncorrelated and vary equally.

Equal vectors are grouped first, and each distinct one is worked on once: it
enters the covariance with the number of its rows as weight (or with one), and
its whitened form is joined back to all its rows. The vectors hold whole numbers, so
their sums, and with them the centre, are exact. Every task adds up the
products of its centred vectors, and a tree of tasks adds up these matrices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.groups import add_up, join_groups
from quarry.session import run_folder

RESULT = "id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
LARGEST = 1 << 40  # whole numbers are kept within this, so that no product of two of them overflows a double's range


def whole_numbers(vector: Column | str, scale: float, shift: int = 0) -> Column:
    """floor(``scale`` * x) + ``shift`` for each component x, held within 2**40 on either side."""
    limit = F.lit(float(LARGEST))
    return F.transform(vector, lambda x: F.floor(F.greatest(-limit, F.least(limit, x.cast("double") * scale))) + shift)


def _exact(values: np.ndarray, largest: int) -> np.ndarray:
    """``values`` as 64-bit integers if results up to ``largest`` fit, else as Python integers."""
    return values.astype(np.int64 if largest < 1 << 62 else object)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(batch["vector"]), np.int64).reshape(batch.num_rows, -1)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weighted sum of each component, exactly."""
    total: np.ndarray | int = 0
    for batch in batches:
        if batch.num_rows:
            x, weight = _matrix(batch), np.asarray(batch["weight"], np.int64)
            largest = int(np.abs(x).max(initial=0)) * int(weight.sum())
            total = total + (_exact(x, largest) * _exact(weight, largest)[:, None]).sum(axis=0).astype(object)
    sums = [] if isinstance(total, int) else [Decimal(int(v)) for v in total]
    yield pa.RecordBatch.from_pydict({"at": pa.array(range(len(sums)), pa.int32()), "total": pa.array(sums, pa.decimal128(38, 0))})


def _products(column: str, centre: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The weighted products of all pairs of centred components, summed over a task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            x = np.asarray(pc.list_flatten(batch[column]), np.float64).reshape(-1, len(centre)) - centre
            total += (x * np.asarray(batch["weight"], np.float64)[:, None]).T @ x
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    return add


def _covariance(rows: DataFrame, column: str, centre: np.ndarray, count: int) -> np.ndarray:
    parts = rows.select(column, "weight").mapInArrow(_products(column, centre), "sums binary")
    return add_up(parts).reshape(len(centre), -1) / count


def principal(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns, each with its largest entry positive.

    Directions in which nothing varies, but for rounding, are left out.
    """
    value, vector = np.linalg.eigh((covariance + covariance.T) / 2)
    value, vector = value[::-1][:components], vector[:, ::-1][:, :components]
    real = value > np.abs(value).max(initial=0) * len(covariance) * np.finfo(float).eps
    value, vector = value[real], vector[:, real]
    return value, vector * np.sign(vector[np.abs(vector).argmax(axis=0), np.arange(len(value))]) if len(value) else vector


def _whiten(totals: list[int], count: int, turn: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    centre = np.array([t / count for t in totals])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            largest = count * int(np.abs(x).max(initial=0)) + max(map(abs, totals), default=0)
            apart = _exact(x, largest) * count - _exact(np.array(totals, object), largest)
            furthest = int(np.abs(apart).max(initial=0))
            apart = _exact(apart, furthest**2 * len(totals))
            deviation = [int(d) for d in (apart * apart).sum(axis=1)]
            whitened = (x - centre) @ turn
            yield pa.RecordBatch.from_pydict({
                "key": batch["key"], "copies": batch["copies"], "weight": batch["weight"],
                "deviation": pa.array([Decimal(d) if d < 10**38 else None for d in deviation], pa.decimal128(38, 0)),
                "whitened": pa.FixedSizeListArray.from_arrays(pa.array(whitened.ravel()), turn.shape[1]).cast(pa.list_(pa.float64())),
            })

    return of


def whiten(vectors: DataFrame, components: int = 8, count_copies: bool = True) -> DataFrame:
    """One row for each row of ``vectors`` and each of the first ``components`` principal components, in order from 1.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers up to 2**40
    in size (see :func:`whole_numbers`). The fit sees every row, or every
    distinct vector once if ``count_copies`` is false; ``n`` is their number.
    ``whitened`` is the centred vector projected on the component, divided by
    the standard deviation there. ``deviation`` is the squared distance of ``n``
    times the vector from the sum of all, exactly (null from 10**38 on).
    ``explained`` is the component's share of the variance, and
    ``identity_error`` the largest entry of the whitened rows' covariance minus
    the identity, one value for all.

    Vectors that are null or empty or hold a null take no part, nor do those of
    another length than most (of equally frequent lengths, the longest counts).
    Components without variance are left out: if all vectors are equal, there
    are no rows. Ids may repeat or be null.
    """
    spark, at = vectors.sparkSession, run_folder(vectors.sparkSession, "whitening")
    rows = vectors.select("id", F.col("vector").cast("array<bigint>").alias("vector")).where("size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    rows = rows.withColumn("key", F.sha2(F.array_join("vector", " "), 256))
    weight = F.col("copies") if count_copies else F.lit(1).cast("bigint")
    rows.groupBy("key", "vector").agg(F.count("*").alias("copies")).withColumn("weight", weight).write.parquet(f"{at}/distinct")
    distinct = spark.read.parquet(f"{at}/distinct")
    usual = distinct.groupBy(F.size("vector").alias("length")).agg(F.sum("weight").alias("n"), F.sum("copies").alias("rows"))
    usual = usual.orderBy(F.desc("rows"), F.desc("length")).first()
    if usual is None:
        return spark.createDataFrame([], RESULT)
    distinct, n = distinct.where(F.size("vector") == usual.length), int(usual.n)
    sums = distinct.select("vector", "weight").mapInArrow(_totals, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total"))
    totals = [int(r.total) for r in sums.orderBy("at").collect()]
    covariance = _covariance(distinct, "vector", np.array([t / n for t in totals]), n)
    value, vector = principal(covariance, components)
    if not len(value):
        return spark.createDataFrame([], RESULT)
    done = distinct.mapInArrow(_whiten(totals, n, vector / np.sqrt(value)), "key string, copies bigint, weight bigint, deviation decimal(38,0), whitened array<double>")
    done.write.parquet(f"{at}/whitened")
    done = spark.read.parquet(f"{at}/whitened")
    error = float(np.abs(_covariance(done, "whitened", np.zeros(len(value)), n) - np.eye(len(value))).max())  # their mean is zero
    share = F.array(*[F.lit(float(v)) for v in value / np.trace(covariance)])
    return (
        join_groups(rows.select("id", "key"), done.drop("weight"), "key").select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select("id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                F.get(share, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
    )
