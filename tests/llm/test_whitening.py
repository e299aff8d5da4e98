"""Whitening against a direct calculation in numpy over all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import jobs
from quarry.llm.groups import add_up, join_groups
from quarry.llm.whitening import whiten, whole_numbers


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else int(x) for x in v], 1.0) for i, v in rows], "id bigint, vector array<bigint>, key double")


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitened_rows(spark, count_copies):
    draw = np.random.default_rng(2)
    x = (draw.normal(size=(80, 5)) * [50, 20, 9, 4, 2] + draw.normal(size=(80, 1)) * 30).round().astype(np.int64) + 100_000
    rows = [*enumerate(np.concatenate([x, np.repeat(x[:1], 150, 0), x[:9]])), (900, None), (901, [1, None, 1, 1, 1]), (902, []), (903, [1, 2]), (None, x[3])]
    fitted = np.array([v for i, v in rows if i is None or i < 900])
    fitted = fitted if count_copies else np.unique(fitted, axis=0)
    n, total = len(fitted), fitted.sum(0)
    value, vector = np.linalg.eigh(np.cov(fitted.T, bias=True))
    got = whiten(table(spark, rows).repartition(5), 3, count_copies).collect()
    assert len(got) == 3 * 240 and {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    signs = {}
    for r in got:
        v = np.asarray(x[3] if r.id is None else rows[r.id][1])
        want = (v - total / n) @ vector[:, -r.component] / np.sqrt(value[-r.component])
        assert abs(abs(r.whitened) - abs(want)) < 1e-9
        if abs(want) > 1e-6:
            signs.setdefault(r.component, set()).add(np.sign(want) == np.sign(r.whitened))
        assert int(r.deviation) == ((n * v - total) ** 2).sum()
        assert r.explained == pytest.approx(value[-r.component] / value.sum(), rel=1e-9)
    assert all(len(s) == 1 for s in signs.values())


def test_degenerate_vectors(spark):
    assert whiten(table(spark, []).where("false")).count() == 0
    assert whiten(table(spark, [(1, [5, 5]), (2, [5, 5])])).count() == 0
    line = whiten(table(spark, [(i, [i, 2 * i, 7]) for i in range(6)])).collect()  # all on one line
    assert {r.component for r in line} == {1} and line[0].explained == pytest.approx(1)
    huge = {r.id: r.deviation for r in whiten(table(spark, [(i, [i << 38, -i]) for i in range(4)]), 1).collect()}
    assert huge[3] == (4 * (3 << 38) - (6 << 38)) ** 2 + (4 * -3 + 6) ** 2
    row = spark.range(1).select(whole_numbers(F.expr("array(0.5D, -0.001D, 1e300D, -1e300D)"), 1024, 7).alias("x")).first()
    assert row.x == [519, 5, (1 << 40) + 7, 7 - (1 << 40)]


def test_every_vector_of_the_tables(spark, data_dir):
    vectors = jobs.table(spark, f"{data_dir}/odd", "embeddings")
    got = jobs.whitened_vectors(spark, f"{data_dir}/odd")
    assert got.count() == 8 * vectors.where("embedding IS NOT NULL").count() and got.where("identity_error > 1e-4").count() == 0


def test_groups_of_all_sizes_are_joined(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") < 9000, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 4000)).alias("key"))
    counts = rows.where("key <> 'k7'").groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("first")).persist()
    got = {r.id: (r.copies, r.first) for r in join_groups(rows, counts, "key").collect()}
    known = {r.key: (r.copies, r.first) for r in counts.collect()}
    assert got == {r.id: known.get(r.key, (None, None)) for r in rows.collect()} and len(got) == 20_000


def test_sums_over_many_tasks(spark):
    parts = spark.range(100).repartition(40).select(F.udf(lambda i: np.array([i, 1.0]).tobytes(), "binary")("id").alias("sums"))
    assert add_up(parts, 3).tolist() == [4950.0, 100.0]
