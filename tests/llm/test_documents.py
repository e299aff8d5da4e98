"""Document operators on small made-up rows, compared with plain Python."""

from __future__ import annotations

import base64
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import decontaminate, license_scan, mixing, sharding, shingle_join, tokens, toxicity
from quarry.llm.link_counts import count_links, count_similar
from quarry.llm.quality import fit_quality, quality_score, statistics

SCHEMA = "doc_id bigint, text string, source string, score int, slot string"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def edited(text, places):
    words = text.split()
    for p in places:
        words[p] = "edit"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    """Near and exact copies, a repeated row, nulls, texts without words, a very long one and clashing column names."""
    base, passage = prose(1, 120), prose(2, 60)
    texts = [base, edited(base, [5]), edited(base, [5, 60]), base.upper(), base, None, "", " \n\t", "one two", "One  TWO",
             *[f"{passage} {prose(10 + i, 80)}" for i in range(12)], prose(3, 60_000), *[edited(base, [i]) for i in range(40, 70)]]
    rows = [(i, t, f"s{i % 5}" if i % 7 else None, i, "x") for i, t in enumerate(texts)]
    rows += [rows[0], (None, prose(4, 50), "s1", 1, "x"), (7, prose(5, 50), "s1", 1, "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def components_by_hand(rows, width, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()})
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i], links[j] = links[i] + 1, links[j] + 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], len(s), least[g], n) for r, s, g, n in zip(rows, sets, group, links)]


@pytest.mark.parametrize(("width", "percent", "part"), [(4, 85, 100_000), (5, 80, 100_000), (4, 85, 600)])
def test_similar_documents(docs, width, percent, part):
    want = components_by_hand([(r.doc_id, r.text) for r in docs.collect()], width, percent)
    got = shingle_join.similar_documents(docs, width, percent, part).collect()
    assert Counter(map(tuple, got)) == Counter(want)


def test_texts_of_similar_nodes_are_joined_where_they_lie(spark, docs):
    nodes = docs.select(shingle_join.shingle_node("text", 4).alias("of")).select("of.*")
    tables = spark.catalog.listTables()
    links, texts = shingle_join.similar_links(docs, nodes, 4, 85)
    ends = links.select(F.col("a").alias("node")).distinct()
    joined = ends.join(texts.hint("merge"), "node")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and joined.count() == ends.count() > 0  # only the links are shuffled
    assert spark.catalog.listTables() == tables


def test_sketches_of_huge_sets_rule_nothing_out():
    full = np.full(shingle_join.BINS, (1 << 16) - 1, np.uint16).tobytes()
    rows = pa.RecordBatch.from_pydict({"block": [1, 1], "node": [1, 2], "size": [25_000_000] * 2, "sketch": [full] * 2})
    assert sum(b.num_rows for b in shingle_join._promising(80)(iter([rows]))) == 2


@pytest.mark.parametrize("cut", [0, 25])
def test_similar_sets_are_counted(cut):
    draw = np.random.default_rng(4)
    usual, reference = np.arange(40, dtype=np.uint64), np.arange(20, 60, dtype=np.uint64)
    sets = [np.setxor1d(usual, draw.choice(80, draw.integers(0, 9), replace=False).astype(np.uint64)) for _ in range(60)]
    copies, size = draw.integers(1, 4, 60), np.array([len(s) for s in sets])
    got = count_similar([np.setxor1d(s, reference) for s in sets], size, copies, 80, cut)
    plain = [set(s.tolist()) for s in sets]
    alike = [[i != j and (not cut or (i < cut) != (j < cut)) and 100 * len(a & b) >= 80 * len(a | b) for j, b in enumerate(plain)] for i, a in enumerate(plain)]
    assert got.tolist() == (np.array(alike) @ copies).tolist() and got.any()


def test_links_across_pools(spark):
    base = prose(1, 120)
    texts = [edited(base, [i]) for i in range(30)]
    members = spark.createDataFrame([(i, 0, 117, 1 + i % 2) for i in range(30)], "node bigint, root bigint, size bigint, copies bigint")
    known = spark.createDataFrame(list(enumerate(texts)), "node bigint, text string")
    got = {r.node: r.links for r in count_links(members, known, 4, 85, 600, pool=100).collect()}
    assert got == {i: 45 - (1 + i % 2) for i in range(30)}


def test_keep_one_of_each(docs):
    kept = shingle_join.keep_one_of_each(docs, 5, 80)
    assert kept.columns == docs.columns
    want = {c for _, _, c, _ in components_by_hand([(r.doc_id, r.text) for r in docs.collect()], 5, 80)}
    got = [r.doc_id for r in kept.collect()]
    assert set(got) == want and Counter(got)[0] == 1 and Counter(got)[7] == 2  # 7 names two different texts


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert shingle_join.similar_documents(none).count() == 0
    assert shingle_join.keep_one_of_each(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert decontaminate.find_leaks(docs, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert toxicity.fit_toxicity(none.select("text", F.lit(1).alias("toxic"), F.lit("en").alias("lang"))) is None
    assert fit_quality(none.select(statistics("text").alias("stats"), F.lit(1).alias("label"))) is None


def test_mix(docs):
    plan = mixing.plan_mix(docs).collect()
    assert Counter(r.copies for r in plan).keys() <= {0, 1, 2}
    totals = {r.source: (r.source_size, r.target) for r in plan}
    assert sum(t for _, t in totals.values()) == pytest.approx(1.5 * sum(s for s, _ in totals.values()))
    assert all(t <= 2 * s for s, t in totals.values())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == sum((Counter({r.doc_id: r.copies}) for r in plan), Counter())


def test_source_targets_reach_their_level(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 500), ("d", 0)], "source string, size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # weights 5, 2, 1, 5, 2: a, d and null are full; b and c share the other 2745 words 2 : 1
    assert got == pytest.approx({"a": 20, "b": 1830, "c": 915, "d": 0, None: 1000})


def test_shards(docs):
    at = docs.select("doc_id", *[sharding.rendezvous_shard("doc_id", n).alias(f"s{n}") for n in (7, 8)]).collect()
    assert all(r.s7 == r.s8 or r.s8 == 7 for r in at)
    keys = docs.sparkSession.range(20_000).select(sharding.rendezvous_shard("id", [1, 1, 2]).alias("shard"))
    share = {r.shard: r["count"] / 20_000 for r in keys.groupBy("shard").count().collect()}
    assert share == pytest.approx({0: 0.25, 1: 0.25, 2: 0.5}, abs=0.02)
    placed = sharding.number_in_shards(docs.withColumn("shard", F.lit(1)), "shard", ["doc_id", "text"])
    assert sorted(r.slot for r in placed.collect()) == list(range(docs.count()))


def test_leaks(spark, docs):
    item = prose(50, 30)
    close, far = edited(item, [12]), edited(item, range(0, 30, 3))
    texts = [f"{prose(i, 30)} {t.upper().replace(' ', ', ')}! {prose(60 + i, 30)}" for i, t in enumerate([item, close, far, ""])] + [None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "short"), (1, item)], "item_id int, text string")
    found = decontaminate.find_leaks(rows, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1)}
    assert {r.doc_id: r.distance == 0 for r in found} == {0: True, 1: False}
    assert texts[0][found[0].start : found[0].end].lower().replace(",", "") == item or found[0].doc_id == 1
    assert {r.doc_id for r in decontaminate.drop_leaks(rows, items).collect()} == {2, 3, 4, 5}


def test_edit_distance_search():
    draw = random.Random(3)
    for _ in range(300):
        pattern, text = ("".join(draw.choices("abc", k=draw.randint(1, n))) for n in (12, 30))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(pattern, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        assert decontaminate.find_match(pattern, text, 99).distance == min(row)


def test_licenses(spark):
    notice = license_scan.TEMPLATES["Apache-2.0"]
    texts = [f"{notice} {prose(1, 500)}\n{notice.upper()}.", prose(2, 50), None, "", license_scan.TEMPLATES["MIT (full text)"].replace("charge", "cost")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = rows.select("doc_id", F.inline(license_scan.licenses("text"))).collect()
    assert [(r.doc_id, r.license) for r in found] == [(0, "Apache-2.0"), (0, "Apache-2.0"), (4, "MIT (full text)")]
    assert texts[0][found[0].start : found[0].end] == notice and found[0].coverage == 1 > found[2].coverage


def test_patience_alignment_keeps_order():
    a, b = "x a b c d e y".split(), "a b q d c e z".split()
    pairs = license_scan.align(a, b)
    assert all(a[i] == b[j] for i, j in pairs)
    assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:])) and len(pairs) >= 4


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_of_chunks(spark, docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    texts = [prose(1, 3000), "x" * 3000, "a  b\n\n  c " * 400, "naïve café \u00a0 \u2003 déjà-vu 123,45 " * 100, "y <|endoftext|> z " * 200, "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in rows.coalesce(1).select(tokens.token_count("text", path, chunk=700, overlap=40)).collect()]
    assert got == [len(whole.encode(t or "", add_special_tokens=False)) for t in texts]


def test_words_keep_their_tokens_in_every_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, encoder = Tokenizer.from_file(path), tokens.Encoder(open(path, encoding="utf-8").read())
    parts = [" ", "  ", "\n", "\x1c", "\x85", "\xa0", "\u3000", "\u200b", "word", "Ab9", "'s", ",", "-", "_", "\u00e9", "\u0300", "\u65e5", "<|endoftext|>", "<|end"]
    draw = random.Random(5)
    for _ in range(2000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        want, got = whole.encode(text, add_special_tokens=False), encoder.encode(text)
        assert got.ids.tolist() == want.ids and got.ends.tolist() == [end for _, end in want.offsets], text
        assert encoder.count(text) == len(want.ids)


def test_classifiers_learn(spark):
    # Made-up labels: shouting is bad, and one invented word is toxic.
    rows = [(prose(i, 40 + i % 50) + (" grumblefoo" if i % 4 == 0 else ""), int(i % 4 == 0), int(i % 3 > 0), "en") for i in range(400)]
    rows = [(t if good else t.upper().replace(" ", "!! "), bad, good, lang) for t, bad, good, lang in rows]
    data = spark.createDataFrame(rows, "text string, toxic int, quality int, lang string")
    train, test = data.limit(300), spark.createDataFrame([*rows[300:], ("", 0, 1, "en"), (None, 0, 1, "en")], data.schema)
    model = toxicity.fit_toxicity(train)
    scored = test.select("toxic", toxicity.toxicity_score("text", model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored]) > 0.95 and all(0 <= r.score <= 1 for r in scored)
    stats = train.select(statistics("text").alias("stats"), F.col("quality").alias("label"))
    scored = test.limit(100).select("quality", quality_score(statistics("text"), fit_quality(stats)).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.95


def test_long_texts_without_spaces_take_linear_time():
    """Made-up texts: the same count as one call, in at most three times as long (and a second for slow machines)."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = tokens.Encoder(file.read())
    draw = random.Random(7)
    letters = "".join(chr(draw.randrange(0x4E00, 0x5200)) for _ in range(400_000))
    for text in (letters, re.sub("(.{20})", r"\1。", letters), base64.b64encode(draw.randbytes(300_000)).decode(), "it's a'b 'll\n" * 30_000):
        start = time.process_time()
        want = len(encoder.library.encode(text, add_special_tokens=False))
        once = time.process_time() - start
        assert tokens.count_tokens(text, encoder) == want
        assert time.process_time() - start - once < 3 * once + 1


def test_few_sets_of_a_batch_are_held_at_once():
    texts = [f"word{i} and {i} more words of it" for i in range(1300)]
    parts = list(shingle_join._distinct_texts(iter([pa.RecordBatch.from_pydict({"text": texts + texts[:100]})]), 4))
    assert max(len(sets) for *_, sets in parts) <= 500 and sum(len(nodes) for _, _, nodes, _ in parts) == 1300
    assert [t for batch, rows, *_ in parts for t in batch["text"].take(pa.array(rows, pa.int64())).to_pylist()] == texts
