"""Helpers for groups of any size: joins that no large group slows down, fixed-size marks, and sums over many tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGE = 1000  # a group is large if it has more than this part of all rows, so there are fewer large groups than this
MARKS = 1 << 27  # bits of a map of marks: 16 MB
SUM_TASKS = 16
SLICE = 1 << 16  # numbers of a long row that are added up in one place


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of the row of ``groups`` that has their ``key``, a string, or else nulls.

    ``groups`` is a stored table with one row for each key and the number of
    its rows, ``copies``. Large groups are broadcast, fewer than 1000 rows
    whatever the data; only the rows of all others are shuffled by their key.
    """
    names = [c for c in groups.columns if c != key]
    found = groups.select(key, F.struct(*names).alias("_found"))
    total = groups.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    large = found.where(F.col("_found.copies") * LARGE > total)
    apart = F.concat(F.lit("found "), F.xxhash64(*rows.columns).cast("string"))  # no key, but spread over all tasks
    joined = (
        rows.join(F.broadcast(large.withColumnRenamed("_found", "_large")), key, "left")
        .withColumn("_key", F.when(F.col("_large").isNull(), F.col(key)).otherwise(apart))
        .join(found.withColumnRenamed(key, "_key"), "_key", "left")
        .withColumn("_found", F.coalesce("_large", "_found"))
    )
    return joined.select(*rows.columns, *[F.col("_found").getField(n).alias(n) for n in names])


def marks(keys: DataFrame) -> np.ndarray:
    """A map with a bit for each ``key`` (bigint) of a table; other keys may share a bit."""
    place = F.col("key").bitwiseAND(F.lit(MARKS - 1))
    words = (
        keys.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(key & 63 AS int))").alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    found = np.zeros(MARKS // 64, np.int64)
    found[np.asarray(words["word"])] = np.asarray(words["bits"])
    return found


def is_marked(key: Column, keys: DataFrame) -> Column:
    """True for every key (bigint, not null) in the ``key`` column of ``keys``, and for a few others."""
    shared = keys.sparkSession.sparkContext.broadcast(marks(keys))

    @F.arrow_udf("boolean")
    def marked(key: pa.Array) -> pa.Array:
        at = np.asarray(key, np.int64)
        return pa.array((shared.value[(at & (MARKS - 1)) >> 6] >> (at & 63)) & 1 == 1)

    return marked(key)


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for row in batch["sums"]:
            part = np.frombuffer(row.as_buffer(), np.float64)
            total = part.copy() if total is None else total + part
    yield pa.RecordBatch.from_pydict({"sums": pa.array([] if total is None else [total.tobytes()], pa.binary())})


def add_up(parts: DataFrame, tasks: int = SUM_TASKS) -> np.ndarray | None:
    """The sum of equally long rows of numbers, ``sums`` (float64 as binary), one from each task; None without rows.

    ``tasks`` tasks add up the rows, the driver only their results.
    """
    found = parts.repartition(tasks).mapInArrow(_add, "sums binary").collect()
    return sum(np.frombuffer(r.sums, np.float64) for r in found) if found else None


def cut_slices(numbers: np.ndarray, task: int) -> pa.RecordBatch:
    """A task's long row of numbers as rows ``task``, ``slice``, ``sums`` for :func:`add_slices`."""
    parts = [numbers[i : i + SLICE].astype(np.float64).tobytes() for i in range(0, len(numbers), SLICE)]
    columns = [pa.array([task] * len(parts), pa.int32()), pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["task", "slice", "sums"])


def _add_slice(rows: pa.Table) -> pa.Table:
    ordered = rows.sort_by("task")  # so that the last digits do not depend on which task ends first
    total = sum(np.frombuffer(x.as_buffer(), np.float64) for chunk in ordered["sums"].chunks for x in chunk)
    return pa.table({"slice": ordered["slice"][:1], "sums": pa.array([total.tobytes()], pa.binary())})


def add_slices(parts: DataFrame) -> np.ndarray:
    """The sum of long rows of numbers, one from each task, in slices; the driver gets no more than one such row."""
    found = parts.groupBy("slice").applyInArrow(_add_slice, "slice int, sums binary").collect()
    return np.concatenate([np.frombuffer(r.sums, np.float64) for r in sorted(found, key=lambda r: r.slice)])
