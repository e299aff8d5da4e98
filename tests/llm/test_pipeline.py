"""The whole pipeline on made-up documents with nulls, repeated rows and awkward column names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm.mixing import copies, plan_mix
from quarry.llm.sharding import number_in_shards, rendezvous_shard
from quarry.llm.shingle_join import keep_one_of_each

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars int, _shard int, _run string, _source string, _row int, slot string"
ITEM = "which of these seven rivers flows through the made up city of northern aldenham before it meets the sea"


def document(i, text, source="web"):
    return (i, text, "en", source, len(text or ""), i, f"run {i}", None, 1, "old")


def prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randrange(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    plain = [document(i, prose(i), ["web", "books", None][i % 3]) for i in range(90)]
    same = [document(200 + i, prose(5)) for i in range(40)]
    near = [document(300 + i, prose(6, 200) + f" end{i}") for i in range(5)]
    leaks = [document(400 + i, f"{prose(400 + i)} {ITEM} {prose(i)}") for i in range(3)]
    return plain + same + near + leaks + plain[:7] + [document(500, None), document(501, ""), document(None, prose(501))]


def write(spark, tmp_path, rows):
    for name, data, schema in (("documents", rows, DOCUMENT), ("labels", [], "doc_id bigint, quality int, toxic int"), ("benchmark", [(1, ITEM)], "item_id bigint, text string")):
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_run(spark, tmp_path, rows):
    docs = corpus_pipeline.run(spark, write(spark, tmp_path, rows))
    got = docs.collect()
    assert set(docs.columns) == {c.split()[0] for c in DOCUMENT.split(", ")} | {"shard"}
    ids = {r.doc_id for r in got}
    assert not ids & {*range(200, 240), *range(301, 305), 400, 401, 402}  # copies of 5, near copies of 300, and leaks
    assert all((r._shard, r._run, r._row, r._source) == (r.doc_id, f"run {r.doc_id}", 1, None) for r in got if r.doc_id is not None)
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == [*range(len(slots))]


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [])).count() == 0


def test_one_of_each_group_stays(spark, rows):
    kept = [r.doc_id for r in keep_one_of_each(spark.createDataFrame(rows, DOCUMENT).repartition(5)).collect()]
    assert sorted(kept, key=str) == sorted([*range(90), 300, 400, 401, 402, 500, 501, None], key=str)


def test_runs_of_any_length_give_gapless_positions(spark, rows):
    docs = spark.createDataFrame(rows, DOCUMENT).withColumn("shard", F.when(F.col("source") == "web", 1))
    for per_run in (7, 10**6):
        got = number_in_shards(docs, "shard", ["doc_id", F.xxhash64("text")], per_run=per_run).collect()
        for shard in (1, None):
            slots = sorted(r.slot for r in got if r.shard == shard)
            assert slots == [*range(len(slots))] and slots
        assert all(r._shard == r.doc_id for r in got) and len(got) == len(rows)


def shares(sizes, weights=(5, 2, 1), budget=1.5, limit=2):
    """Targets of the sources, in order: what is above the limit of one is shared by the others until none is."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    full, left = {}, {s: 0.0 for s in sizes}
    while left:
        rest = budget * sum(sizes.values()) - sum(full.values())
        left = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        over = [s for s in left if left[s] > limit * sizes[s]]
        if not over:
            break
        for s in over:
            full[s] = limit * sizes[s]
            del left[s]
    return full | left


def test_mix_against_plain_python(spark, rows):
    docs = spark.createDataFrame(rows, DOCUMENT)
    sizes = {}
    for r in rows:
        sizes[r[3]] = sizes.get(r[3], 0) + len((r[1] or "").split())
    want = shares(sizes)
    for r in plan_mix(docs).collect():
        rate = want[r.source] / sizes[r.source]
        assert r.size == len((r.text or "").split()) and r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert r.copies in (int(rate), int(rate) + 1) and r._shard == r.doc_id
    draws = spark.range(20_000).select(copies(F.lit(1.3), F.col("id")).alias("n")).groupBy("n").count().collect()
    assert {r.n for r in draws} == {1, 2} and abs(next(r["count"] for r in draws if r.n == 2) / 20_000 - 0.3) < 0.02


def test_a_new_shard_only_takes_rows(spark):
    keys = spark.range(4000).select("id", *[rendezvous_shard("id", n).alias(f"s{n}") for n in (4, 5)], rendezvous_shard("id", [1, 3]).alias("w")).collect()
    assert all(r.s5 in (r.s4, 4) for r in keys) and abs(sum(r.s5 == 4 for r in keys) / 4000 - 0.2) < 0.03
    assert abs(sum(r.w for r in keys) / 4000 - 0.75) < 0.03
