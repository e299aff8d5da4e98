"""URL rules and vector search on small made-up rows, and jobs over the test tables."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import jobs
from quarry.llm.components import components
from quarry.llm.url_rules import Rule, build_cascade, is_listed, judge_urls
from quarry.llm.vector_search import top_k


def test_cascade_is_exact(spark):
    keys = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = [f"k{i}" for i in range(0, 5000, 7)] + ["elsewhere"]
    levels = build_cascade(spark, listed, keys, 5000)
    assert len(levels) > 2
    assert {r.key for r in keys.where(is_listed(F.col("key"), levels)).collect()} == set(listed) - {"elsewhere"}


def judge_by_hand(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.key), default=None)
    return host, path, best and best.key, "block" if best and not best.allow else "allow"


PAGE_RULES = [Rule("org", "/", True), Rule("example.org", "/es/", False), Rule("example.org", "/en/1", False), Rule("com", "/fr/", True), Rule("com", "/de/", False)]


def test_urls(spark):
    urls = ["http://A.Example.org/es/x?q#f", "https://example.org/en/12", "http://example.org", "x.com/de/", "s://u://v.com/de/", "http://org/", None, "",
            "http://notexample.org/es/", "http://b.com/fr/#a", "http://b.com/de/\nx", "http://example.org?/es/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls * 2)], "page_id int, url string, rule string")
    got = judge_urls(pages, jobs.URL_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [judge_by_hand(u, PAGE_RULES) for u in urls * 2]
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}
    assert judge_urls(pages.where("false"), [Rule("a", "/", False)]).count() == 0


@pytest.mark.parametrize("large, block", [(False, 100), (False, 2), (True, 100)])
def test_top_k(spark, large, block):
    draw = np.random.default_rng(1)
    rows = [(int(i), [float(x) for x in draw.normal(size=4).round(1) * (1e12 if large else 1)]) for i in range(300)]
    odd = [(1000, None), (1001, [1.0, None, 1.0, 1.0]), (1002, [float("nan")] * 4), (1003, [float("inf")] * 4), (None, [9.0] * 4), (1004, [1.0]), rows[3]]
    data = spark.createDataFrame(rows + odd, "id bigint, vector array<double>").repartition(7)
    got = top_k(data, data.where("id % 50 = 0"), 5, block).collect()
    own = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows}
    want = []
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(own[q], own[i])), i) for i, _ in [*rows, rows[3]] if i != q)
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    kept = sorted(map(tuple, got))
    assert large or [k for k in kept if k[0] < 1000] == want
    assert {k[0] for k in kept} == set(range(0, 300, 50))
    assert top_k(data.where("false"), data, 5).count() == top_k(data, data.where("false"), 5).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert {got[i] for i in range(1, 41)} == {got[1]} != {got[100]} == {got[i] for i in range(101, 140)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_return_every_document(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    count = jobs.table(spark, root, "documents").count()
    for job in (jobs.source_mix, jobs.document_shards, jobs.token_counts, jobs.document_components, jobs.document_quality, jobs.document_toxicity):
        assert job(spark, root).count() == count, job.__name__


def test_quality_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scored = jobs.document_quality(spark, root).join(jobs.table(spark, root, "labels"), "doc_id").where("held_out")
    assert scored.where("predicted = quality").count() / scored.count() > 0.95
