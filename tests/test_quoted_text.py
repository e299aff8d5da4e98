"""Large quoted text files, cut into pieces anywhere, against one plain reader of the whole file."""

from __future__ import annotations

import csv
import os
import random

import pytest
from pyspark.sql.types import StructType

from quarry.sources import read_quoted_text
from quarry.sources.quoted import MIN_PARTITIONS


def write(path, rows, ends, header=("id", "text", "mark")):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator=ends).writerows([header, *rows])


@pytest.fixture()
def small_pieces(spark):
    """Pieces of about 150 bytes, shorter than many of the values."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", MIN_PARTITIONS)
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in zip(names, ("150", "1", "1")):
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("ends", ["\n", "\r\n"])
def test_records_survive_every_cut(spark, tmp, small_pieces, ends):
    # Made-up values full of what separates values and records.
    draw = random.Random(5)
    bits = ["a", "é", ",", '"', "\n", "\r\n", " ", "\n\n", "word " * 9]
    rows = [(i, "x" + "".join(draw.choices(bits, k=draw.randrange(40))) + "x", draw.choice(["m", "", "\n"])) for i in range(300)]
    write(os.path.join(tmp, "a.csv"), rows[:200], ends)
    write(os.path.join(tmp, "b.csv"), rows[200:], ends, ("id", "a header\n" * 40, "mark"))
    write(os.path.join(tmp, "c.csv"), [], ends)
    got = read_quoted_text(spark, tmp, StructType.fromDDL("id bigint, text string, mark string"))
    assert got.rdd.getNumPartitions() > 100
    assert sorted((r.id, r.text, r.mark or "") for r in got.collect()) == rows


def test_one_piece_and_a_value_without_end(spark, tmp):
    path = os.path.join(tmp, "a.csv")
    with open(path, "w") as out:
        out.write('id,text\n1,"one\ntwo"\n\nx,three\n4,"without end\n')
    rows = sorted(map(tuple, read_quoted_text(spark, path, StructType.fromDDL("id bigint, text string")).collect()), key=str)
    assert (1, "one\ntwo") in rows and (None, "three") in rows and len(rows) == 3
