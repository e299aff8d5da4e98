"""Rankings, extremes, per-group limits, ordinals and merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import (
    asc,
    best_row,
    desc,
    extremes,
    first_n_per_group,
    row_ordinal,
    sort_rows,
    top_k,
)


def test_top_k_puts_nulls_last_and_breaks_ties(spark):
    df = spark.createDataFrame([(1, None), (2, 0.5), (3, 0.1), (4, 0.1), (5, 0.9)], "id int, pd double")
    low = [r.id for r in top_k(df, [asc("pd"), asc("id")], 3).collect()]
    high = [r.id for r in top_k(df, [desc("pd"), asc("id")], 5).collect()]
    assert low == [3, 4, 2]
    assert high == [5, 2, 3, 4, 1]


def test_top_k_plans_a_bounded_sort(spark):
    df = spark.range(1000).withColumn("v", F.col("id") % 7)
    plan = top_k(df, [desc("v"), asc("id")], 5)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_best_row_empty_in_empty_out(spark):
    df = spark.createDataFrame([], "user_id bigint, n bigint")
    assert best_row(df, [desc("n")]).count() == 0


def test_extremes_small_inputs(spark):
    three = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, None)], "id int, p double")
    got = sorted((r.id for r in extremes(three, "p", 2, tie=[asc("id")]).collect()))
    # Fewer than 2k rows: rows repeat across the two lists; the null fills only the leftover place.
    assert got == [1, 1, 2, 2]
    empty = spark.createDataFrame([], "id int, p double")
    assert extremes(empty, "p", 5).count() == 0


def test_extremes_per_group(spark):
    rows = [("a", i, float(i)) for i in range(20)] + [("b", 100, 1.0)]
    df = spark.createDataFrame(rows, "g string, id int, p double")
    out = extremes(df, "p", 3, tie=[asc("id")], keys=["g"])
    got = sorted((r.g, r.id) for r in out.collect())
    assert got == sorted([("a", i) for i in (0, 1, 2, 17, 18, 19)] + [("b", 100), ("b", 100)])


def test_first_n_per_group_uses_group_limit(spark):
    df = spark.range(10_000).select((F.col("id") % 3).alias("g"), "id")
    out = first_n_per_group(df, ["g"], [desc("id")], 2)
    assert sorted((r.g, r.id) for r in out.collect()) == [(0, 9996), (0, 9999), (1, 9994), (1, 9997), (2, 9995), (2, 9998)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("parts", [1, 7])
def test_row_ordinal_blocks_with_gaps(spark, parts):
    ids = [i * 3 + (i % 5) for i in range(250)]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(parts)
    out = row_ordinal(df, "id", partitions=4)
    pos = {r.id: r.ordinal for r in out.collect()}
    assert sorted(pos.values()) == list(range(250))
    assert [pos[i] for i in sorted(ids)] == list(range(250))
    blocks = out.groupBy(F.floor(F.col("ordinal") / 100)).count().collect()
    assert sorted(r["count"] for r in blocks) == [50, 100, 100]


def test_row_ordinal_copies_and_nulls(spark):
    rows = [(5,), (5,), (1,), (None,), (9,), (5,)]
    df = spark.createDataFrame(rows, "id bigint")
    got = sorted((r.ordinal, r.id) for r in row_ordinal(df, "id", partitions=3).collect())
    assert got == [(0, 1), (1, 5), (2, 5), (3, 5), (4, 9), (5, None)]


def test_row_ordinal_has_no_single_task_window_over_rows(spark):
    df = spark.range(100_000).withColumn("v", F.col("id") * 2)
    plan = row_ordinal(df, "id", partitions=8)._jdf.queryExecution().executedPlan().toString()
    # The only single-partition step is over the per-range counts, after an aggregate.
    assert plan.count("SinglePartition") == 1
    assert "hashpartitioning(__range" in plan


def test_sort_rows_defaults_to_ascending_nulls_last(spark):
    df = spark.createDataFrame([(None, 1), (2, 2), (1, 3), (2, 1)], "a int, b int")
    assert [tuple(r) for r in sort_rows(df, ["a", desc("b")]).collect()] == [(1, 3), (2, 2), (2, 1), (None, 1)]


def test_row_ordinal_spreads_a_hot_key(spark):
    # A third of the rows share one key; they differ in another column, so they can be spread.
    rows = [(i, i) for i in range(3000)] + [(1500, 10_000 + j) for j in range(1500)]
    df = spark.createDataFrame(rows, "k bigint, other bigint").repartition(5)
    out = row_ordinal(df, "k", partitions=8)
    got = sorted((r.ordinal, r.k) for r in out.collect())
    assert [o for o, _ in got] == list(range(4500))
    assert [k for _, k in got] == sorted(k for k, _ in rows)
    # The hot key's rows are numbered in more than one task.
    tasks = out.filter("k = 1500").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1


def test_row_ordinal_with_a_third_of_rows_exact_copies(spark):
    # One row repeated as a third of the table: collapsed map-side, then expanded in chunks.
    rows = [(i, f"r{i}") for i in range(2000)] + [(777, "r777")] * 1000
    df = spark.createDataFrame(rows, "k bigint, v string").repartition(6)
    out = row_ordinal(df, "k", partitions=8, expand_chunk=64)
    got = sorted((r.ordinal, r.k, r.v) for r in out.collect())
    assert [o for o, _, _ in got] == list(range(3000))
    assert [(k, v) for _, k, v in got] == sorted(rows)
    tasks = out.filter("k = 777").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1


@pytest.mark.parametrize("ranges", [8, 200])
def test_row_ordinal_of_ids_beyond_double_precision(spark, ranges):
    base = 1 << 60
    df = spark.range(base, base + 5000, numPartitions=7).unionAll(spark.range(-3, 0)).select(F.col("id"))
    got = sorted((r.ordinal, r.id) for r in row_ordinal(df, "id", partitions=ranges).collect())
    assert got == list(enumerate([-3, -2, -1, *range(base, base + 5000)]))


def test_row_ordinal_of_a_hot_id_beyond_double_precision(spark):
    base = (1 << 60) + 7
    df = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit(base)).otherwise(F.lit(base - 1500) + F.col("id")).alias("id"))
    got = sorted((r.ordinal, r.id) for r in row_ordinal(df, "id", partitions=16).collect())
    assert got == list(enumerate(sorted(r.id for r in df.collect())))
