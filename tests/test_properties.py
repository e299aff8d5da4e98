"""Property checks: results equal a plain Python answer whatever the data and its partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions import parse_decimal_comma
from quarry.operators import asc, desc, extremes, first_n_per_group, row_ordinal, top_k

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=0, max_size=60)
hot_keys = st.lists(st.one_of(st.none(), st.integers(0, 3)), min_size=0, max_size=80)


@SETTINGS
@given(values=keys, parts=st.integers(1, 6), ranges=st.integers(1, 5))
def test_row_ordinal_is_the_sorted_position(spark, values, parts, ranges):
    df = spark.createDataFrame([(v,) for v in values], "k bigint").repartition(parts)
    got = sorted((r.ordinal, r.k) for r in row_ordinal(df, "k", partitions=ranges).collect())
    want = sorted(values, key=lambda v: (v is None, v if v is not None else 0))
    assert [o for o, _ in got] == list(range(len(values)))
    assert [k for _, k in got] == want


@SETTINGS
@given(values=hot_keys, parts=st.integers(1, 6), ranges=st.integers(2, 8))
def test_row_ordinal_with_hot_keys(spark, values, parts, ranges):
    rows = [(v, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k bigint, i int").repartition(parts)
    got = sorted((r.ordinal, r.k) for r in row_ordinal(df, "k", partitions=ranges).collect())
    assert [o for o, _ in got] == list(range(len(values)))
    assert [k for _, k in got] == sorted(values, key=lambda v: (v is None, v if v is not None else 0))


@SETTINGS
@given(values=hot_keys, parts=st.integers(1, 6), ranges=st.integers(2, 8), chunk=st.integers(1, 7))
def test_row_ordinal_with_copies(spark, values, parts, ranges, chunk):
    df = spark.createDataFrame([(v,) for v in values], "k bigint").repartition(parts)
    got = sorted((r.ordinal, r.k) for r in row_ordinal(df, "k", partitions=ranges, expand_chunk=chunk).collect())
    assert [o for o, _ in got] == list(range(len(values)))
    assert [k for _, k in got] == sorted(values, key=lambda v: (v is None, v if v is not None else 0))


@SETTINGS
@given(values=keys, k=st.integers(1, 8), parts=st.integers(1, 4))
def test_top_k_and_extremes(spark, values, k, parts):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, v bigint").repartition(parts)
    def order_key(r, sign):
        return (r[1] is None, sign * (r[1] or 0), r[0])
    hi = [r[0] for r in sorted(rows, key=lambda r: order_key(r, -1))[:k]]
    lo = [r[0] for r in sorted(rows, key=lambda r: order_key(r, 1))[:k]]
    assert [r.id for r in top_k(df, [desc("v"), asc("id")], k).collect()] == hi
    assert sorted(r.id for r in extremes(df, "v", k, tie=[asc("id")]).collect()) == sorted(hi + lo)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 20)), max_size=50), n=st.integers(1, 4))
def test_first_n_per_group(spark, rows, n):
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(rows)], "g int, v int, i int")
    got = sorted((r.g, r.i) for r in first_n_per_group(df, ["g"], [desc("v"), asc("i")], n).collect())
    want = []
    for g in {g for g, _ in rows}:
        members = sorted(((-v, i) for i, (gg, v) in enumerate(rows) if gg == g))[:n]
        want += [(g, i) for _, i in members]
    assert got == sorted(want)


@SETTINGS
@given(texts=st.lists(st.one_of(st.none(), st.from_regex(r"-?[0-9]{1,6}(,[0-9]{1,3})?", fullmatch=True),
                                 st.text(alphabet="0123456789,.n/d ", max_size=8)), max_size=30))
def test_decimal_comma_parse(spark, texts):
    import re

    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(parse_decimal_comma("p")).collect()]
    want = [float(t.replace(",", ".")) if t is not None and re.fullmatch(r"-?[0-9]+(,[0-9]+)?", t) else None for t in texts]
    assert got == want
