"""Delimited text whose quoted values hold line breaks, read by many tasks per file.

Spark reads such a file in one task, since a line break may or may not end a
record. The number of quotation marks before it tells: it ends one if the
number is even. A first pass counts the marks in each piece of a file, and
running sums say which pieces begin inside a value. With that, each piece finds
its own records; the few that cross from one piece to the next are put together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MIN_PARTITIONS = "spark.sql.files.minPartitionNum"
HEADER, HEAD, TAIL = -1, 0, 1  # fragments: a header's beginning, the rest of an earlier record, the beginning of one
FRAGMENT = "file int, start bigint, part int, closed boolean, text string"


class Piece(NamedTuple):
    """Where a piece of a file begins, and whether that is inside a quoted value."""

    file: int
    start: int
    inside: bool


def _lines(spark: SparkSession, path: str) -> DataFrame:
    piece = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    return spark.read.option("lineSep", "\n").text(path).select(
        "value", piece.alias("piece"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start")
    )


def _pieces(lines: DataFrame) -> tuple[dict[int, Piece], bool]:
    """All pieces by their hash, one small entry each, and whether any piece ends inside a value."""
    marks = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counted = lines.groupBy("piece", "path", "start").agg(F.sum(marks).alias("marks"))
    before = F.sum("marks").over(Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    rows = counted.withColumn("before", F.coalesce(before, F.lit(0))).collect()
    files = {path: i for i, path in enumerate(sorted({r.path for r in rows}))}
    return {r.piece: Piece(files[r.path], r.start, r.before % 2 == 1) for r in rows}, any((r.before + r.marks) % 2 for r in rows)


def _records(pieces: dict[int, Piece], fragments: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lines to whole records without header lines, or to ``fragments`` of records that cross into another piece."""

    def emit(piece: Piece, part: int, closed: bool, text: str) -> pa.RecordBatch:
        kinds = {"file": pa.int32(), "start": pa.int64(), "part": pa.int32(), "closed": pa.bool_(), "text": pa.string()}
        values = (piece.file, piece.start, part, closed, text)
        return pa.RecordBatch.from_pydict({name: pa.array([value], kind) for (name, kind), value in zip(kinds.items(), values)})

    def unfinished(piece: Piece, first: bool, held: list[str]) -> Iterator[pa.RecordBatch]:
        if held and fragments:
            part = HEADER if first and piece.start == 0 else HEAD if first and piece.inside else TAIL
            yield emit(piece, part, False, "\n".join(held))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, piece, held, first = None, None, [], True
        for batch in batches:
            names = np.asarray(batch["piece"])
            cuts = [0, *(np.flatnonzero(np.diff(names)) + 1).tolist(), len(names)] if len(names) else [0]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if names[a] != name:
                    yield from unfinished(piece, first, held)
                    name, held, first = names[a], [], True
                    if int(name) not in pieces:
                        raise RuntimeError(f"The text files or {MIN_PARTITIONS} have changed since they were opened; read them again")
                    piece = pieces[int(name)]
                values = batch["value"].slice(a, b - a)
                is_open = bool(held) or (first and piece.inside)
                ends = np.flatnonzero((np.cumsum(np.asarray(pc.count_substring(values, '"'))) + is_open) % 2 == 0) + 1
                if not len(ends):
                    held += values.to_pylist()
                    continue
                groups = pa.ListArray.from_arrays(pa.array([0, *ends.tolist()], pa.int32()), values.slice(0, int(ends[-1])))
                found = groups.values if len(groups) == ends[-1] else pc.binary_join(groups, "\n")
                if held:
                    found = pa.concat_arrays([pa.array(["\n".join([*held, found[0].as_py()])], found.type), found.slice(1)])
                held = values.slice(int(ends[-1])).to_pylist()
                if first and piece.inside and fragments:
                    yield emit(piece, HEAD, True, found[0].as_py())
                if first and (piece.inside or piece.start == 0):  # the end of an earlier record, or the header
                    found = found.slice(1)
                first = False
                if not fragments:
                    yield pa.RecordBatch.from_arrays([found], ["text"])
        yield from unfinished(piece, first, held)

    return of


def read_quoted_text(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Delimited text with a header line in every file, bound by position to a declared schema.

    Quotation marks may stand only around values, and doubled inside them; line
    breaks there belong to the value. Values that do not fit their type become
    null, empty lines are skipped. Files are read twice, those in which a record
    crosses from one piece to another three times. Spark must cut the files alike each
    time, so ``spark.sql.files.minPartitionNum`` is set for the session where it is not.
    """
    if spark.conf.get(MIN_PARTITIONS, None) is None:
        spark.conf.set(MIN_PARTITIONS, str(spark.sparkContext.defaultParallelism))
    lines = _lines(spark, path)
    pieces, crossing = _pieces(lines)
    records = lines.select("value", "piece").mapInArrow(_records(pieces, False), "text string")
    if crossing:
        crossed = lines.select("value", "piece").mapInArrow(_records(pieces, True), FRAGMENT)
        order = Window.partitionBy("file").orderBy("start", "part")
        earlier = F.sum(F.col("closed").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, -1))
        parts = F.array_sort(F.collect_list(F.struct("start", "part", "text")))
        joined = crossed.withColumn("record", F.coalesce(earlier, F.lit(0))).groupBy("file", "record").agg(parts.alias("parts"))
        whole = joined.where(F.col("parts")[0]["part"] != HEADER)
        records = records.unionByName(whole.select(F.array_join("parts.text", "\n").alias("text")))
    text = F.regexp_replace("text", r"\r\z", "")
    options = {"sep": sep, "escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}
    return records.select(text.alias("text")).where("text != ''").select(F.from_csv("text", schema.simpleString(), options).alias("row")).select("row.*")
