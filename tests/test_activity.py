"""Reports and operators that follow events over time, against plain Python answers on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from quarry.jobs.app_usage import daily_mart
from quarry.jobs.loans import extend_history
from quarry.operators import positions, running_total
from quarry.plans.app_usage import ride_conversion, sessions
from quarry.plans.credit import pd_backtest, recalibrated_pd
from quarry.plans.loans import FEED_SCHEMA, loan_versions, version_history
from quarry.plans.rides import RIDES_SCHEMA, double_bookings, peak_rides_daily, retention
from quarry.sinks import switch_table

UTC = dt.timezone.utc
START = dt.datetime(2018, 2, 27, 23, 58, tzinfo=UTC)


def moments(draw, count, span_minutes):
    """Instants in steps of 15 seconds, so that many are equal."""
    return [START + dt.timedelta(seconds=15 * draw.randrange(4 * span_minutes)) for _ in range(count)]


def ride_rows(draw, count, span_minutes=5 * 1440):
    rows = []
    for i, start in enumerate(moments(draw, count, span_minutes)):
        length = draw.choice([-60, 0, 15, 60, 600, 3600, 3 * 86400])
        finish = None if i % 17 == 0 else start + dt.timedelta(seconds=length)
        rows.append((i, draw.randrange(6), None, start, finish, "1,5"))
    return rows + rows[:20]


def test_peak_rides(spark):
    rows = ride_rows(random.Random(1), 400)
    real = {r for r in rows if r[4] and r[4] > r[3]}
    want = {}
    for _, _, _, start, _, _ in real:
        under_way = sum(s <= start < f for _, _, _, s, f, _ in real)
        count, peak = want.get(start.strftime("%Y-%m-%d"), (0, 0))
        want[start.strftime("%Y-%m-%d")] = (count + 1, max(peak, under_way))
    got = peak_rides_daily(spark.createDataFrame(rows, RIDES_SCHEMA).repartition(5))
    assert {r.day: (r.rides_started, r.peak_rides) for r in got.collect()} == want
    assert peak_rides_daily(spark.createDataFrame([], RIDES_SCHEMA)).count() == 0


def test_peak_rides_are_shuffled_once_by_instant(spark):
    report = peak_rides_daily(spark.createDataFrame(ride_rows(random.Random(6), 50), RIDES_SCHEMA))
    report.collect()
    plan = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("- Exchange hashpartitioning(at#") == 1 and plan.count("- Exchange hashpartitioning(id#") == 1


def test_peak_rides_of_repeated_and_missing_ids(spark):
    end = START + dt.timedelta(days=2)
    rows = [(None, 1, None, START, end, None)] * 2 + [(1, 2, None, START, end, None)] * 3 + [(2, 3, None, START, None, None), (3, 3, None, None, end, None)]
    got = peak_rides_daily(spark.createDataFrame(rows, RIDES_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("2018-02-27", 2, 2)]


def test_ride_conversion(spark):
    draw = random.Random(2)
    rides = ride_rows(draw, 150)
    opens = [(draw.randrange(7), t) for t in moments(draw, 400, 5 * 1440)] + [(None, START), (1, None)]
    opens += [(r[1], r[3] - dt.timedelta(minutes=30)) for r in rides[:9]] + [(r[1], r[3]) for r in rides[:9]]  # just too early, and just in time
    want = {}
    for user, at in opens:
        if user is not None and at is not None:
            led = any(r[1] == user and at <= r[3] < at + dt.timedelta(minutes=30) for r in rides)
            count, converted = want.get(at.strftime("%Y-%m"), (0, 0))
            want[at.strftime("%Y-%m")] = (count + 1, converted + led)
    got = ride_conversion(spark.createDataFrame(opens, "user_id bigint, open_time timestamp"), spark.createDataFrame(rides, RIDES_SCHEMA)).collect()
    assert [(r.month, r.opens, r.converted, r.share) for r in got] == [(m, n, c, c / n) for m, (n, c) in sorted(want.items(), reverse=True)]


def test_retention(spark):
    rows = ride_rows(random.Random(3), 60, 400 * 1440)
    months = {}
    for r in rows:
        months.setdefault(r[1], set()).add(r[3].year * 12 + r[3].month - 1)
    want = {}
    for own in months.values():
        for m in own:
            want.setdefault((min(own), m - min(own)), []).append(1)
    got = retention(spark.createDataFrame(rows, RIDES_SCHEMA)).collect()
    assert {(r.cohort, r.months_since): (r.riders, r.cohort_size, r.share) for r in got} == {
        (f"{c // 12}-{c % 12 + 1:02d}", since): (len(v), len(want[c, 0]), len(v) / len(want[c, 0])) for (c, since), v in want.items()
    }


@pytest.mark.parametrize("partitions", [1, 7])
def test_positions_over_several_keys(spark, tmp, partitions):
    draw = random.Random(4)
    rows = [(draw.choice([None, 0.5, 0.5, 0.25, draw.random()]), draw.choice("ab"), i) for i in range(500)]
    order = [F.col("x").asc_nulls_last(), F.col("y").desc(), "i"]
    got = positions(spark.createDataFrame(rows, "x double, y string, i int").repartition(partitions), order, os.path.join(tmp, "ranges")).orderBy("position").collect()
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, -ord(r[1]), r[2]))
    assert [(r.x, r.y, r.i) for r in got] == want and [r.position for r in got] == [*range(500)]


def test_running_total(spark):
    draw = random.Random(5)
    rows = [(t, draw.randrange(-5, 9)) for t in moments(draw, 300, 3000)]
    got = running_total(spark.createDataFrame(rows, "at timestamp, n int"), "at", "n", "total").collect()
    assert sorted((r["at"].astimezone(UTC), r.n, r.total) for r in got) == sorted((t, n, sum(m for u, m in rows if u <= t)) for t, n in rows)


def test_running_total_of_each_key(spark):
    draw = random.Random(7)
    rows = [(draw.choice("ab"), t, draw.randrange(-5, 9)) for t in moments(draw, 300, 3000)]
    odd = [(None, START, 1), ("a", None, 1)]  # belong to no key or instant
    got = running_total(spark.createDataFrame(rows + odd, "k string, at timestamp, n int"), "at", "n", "total", by=["k"]).collect()
    want = sorted((k, t, n, sum(m for j, u, m in rows if j == k and u <= t)) for k, t, n in rows)
    assert sorted((r.k, r["at"].astimezone(UTC), r.n, r.total) for r in got) == want


def test_risk_bands_are_equally_large(spark, tmp):
    rows = [(i, 0.5 if i % 3 else i / 100, i % 2) for i in range(47)]
    odd = [rows[3], (100, None, 1), (101, float("nan"), 1), (102, 0.1, None)]
    got = pd_backtest(spark.createDataFrame(rows + odd, "ID bigint, PD float, DEFAULT int"), os.path.join(tmp, "bands")).orderBy("band").collect()
    assert [r.band for r in got] == [*range(1, 11)] and {r.clients for r in got} == {4, 5} and sum(r.clients for r in got) == 47
    first = sorted(rows, key=lambda r: (r[1], r[0]))[:5]
    assert (got[0].defaults, got[0].default_rate) == (sum(r[2] for r in first), sum(r[2] for r in first) / 5)


def test_history_takes_late_rows_and_repeats(spark, tmp):
    hour = [START + dt.timedelta(hours=10 * i) for i in range(9)]
    loans = spark.createDataFrame([(1, 100, 9.0, "CA"), (2, 200, None, None)], "loan_id bigint, funded_amnt int, paid_amnt double, addr_state string")
    rows = [(1, 100 + i, 5.0, "TX", "AB"[i % 2], hour[i]) for i in (3, 1, 7, 5)] + [(1, 50, None, None, "A", hour[3]), (3, 1, 1.0, "NY", "B", hour[0])]
    feed = spark.createDataFrame(rows + rows[:2], FEED_SCHEMA)
    late = spark.createDataFrame([(1, 104, 5.0, "TX", "A", hour[4]), (2, 7, 7.0, "CA", "B", hour[8])], FEED_SCHEMA)
    spark.sql("CREATE DATABASE IF NOT EXISTS tests_history")

    def stored():
        return sorted(map(tuple, spark.table("tests_history.loans").collect()))

    switch_table(version_history(loan_versions(loans, feed)), "tests_history.loans", os.path.join(tmp, "0"))
    before = stored()
    assert [(v[0], v[1], v[2]) for v in before] == [(1, 1, 100), (1, 2, 101), (1, 3, 50), (1, 4, 103), (1, 5, 105), (1, 6, 107), (2, 1, 200), (3, 1, 1)]
    for (loan, *_, end), following in zip(before, before[1:]):
        assert end == (following[6] if following[0] == loan else None)
    extend_history(spark, "tests_history.loans", feed, os.path.join(tmp, "1"))
    assert stored() == before
    extend_history(spark, "tests_history.loans", late, os.path.join(tmp, "2"))
    assert stored() == sorted(map(tuple, version_history(loan_versions(loans, feed.union(late))).collect())) and len(stored()) == len(before) + 2
    spark.sql("DROP TABLE tests_history.loans")


def test_daily_mart_is_replaced(spark, tmp):
    """Made-up text exports."""
    head, day = "id,user_id,scooter_id,start_time,finish_time,price\n", "2018-03-0{}T10:00:00.000000Z"
    for name, text in {
        "rides.csv": head + "".join(f'{i},{i % 2},z,{day.format(1 + i // 4)},,"{p}"\n' for i, p in enumerate(["1,5", "2", "n/d", "1.234,50", ""])),
        "opens.csv": f"user_id,open_time\n7,{day.format(1)}\n7,{day.format(1)}\n,{day.format(1)}\n8,\n,{day.format(3)}\n",
    }.items():
        with open(os.path.join(tmp, name), "w") as file:
            file.write(text)
    for _ in range(2):
        got = daily_mart(spark, os.path.join(tmp, "rides.csv"), os.path.join(tmp, "opens.csv"), "tests_mart.daily").orderBy("day").collect()
        assert [tuple(r) for r in got] == [("2018-03-01", 3, 1, 4, 2, 3.5), ("2018-03-02", 0, 0, 1, 1, None), ("2018-03-03", 1, 0, 0, 0, None)]
        assert spark.table("tests_mart.daily").count() == 3
    spark.sql("DROP TABLE tests_mart.daily")


def test_double_bookings(spark):
    draw = random.Random(6)
    rows = [(i, u, draw.choice(["A", "a", "B ", "B", None]), s, f, p) for i, u, _, s, f, p in ride_rows(draw, 300, 3 * 1440)[:300]]
    rows += [(900, 1, "C", START, START + dt.timedelta(seconds=1), None), (901, 2, "C", START + dt.timedelta(seconds=1), START + dt.timedelta(days=900), None)]
    real = [r for r in rows if r[2] and r[4] and r[4] > r[3]]
    want = {r[0]: sum(o[2] == r[2] and o[0] != r[0] and o[3] < r[4] and r[3] < o[4] for o in real) for r in real}
    got = double_bookings(spark.createDataFrame(rows + rows[:30], RIDES_SCHEMA).repartition(5)).collect()
    assert {r.id: r.conflicts for r in got} == {i: n for i, n in want.items() if n} and len(got) == len({r.id for r in got})
    assert all((r.id, r.scooter_id) in {(o[0], o[2]) for o in real} for r in got)


def test_double_bookings_move_rides_few_times(spark):
    plan = double_bookings(spark.createDataFrame([], RIDES_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 5  # only those by period (listed twice, run once) and by ride move every ride


def test_sessions(spark):
    draw = random.Random(7)
    opens = [(draw.randrange(5), t) for t in moments(draw, 500, 3 * 1440)] + [(None, START), (1, None)]
    opens += [(9, START + dt.timedelta(minutes=30 * i)) for i in range(3)] + [(8, START + dt.timedelta(minutes=30 * i, microseconds=-i)) for i in range(3)]
    want = []
    for user, at in sorted(o for o in opens if None not in o):
        if want and want[-1][0] == user and at - want[-1][2] < dt.timedelta(minutes=30):
            want[-1] = (user, want[-1][1], at, want[-1][3] + 1)
        else:
            want.append((user, at, at, 1))
    got = sessions(spark.createDataFrame(opens, "user_id bigint, open_time timestamp")).collect()
    assert sorted((r.user_id, r.session_start.astimezone(UTC), r.session_end.astimezone(UTC), r.opens) for r in got) == want


def test_recalibrated_pd(spark):
    draw = random.Random(8)
    rows = [(i, draw.choice([None, float("nan"), 0.125, 1.5, draw.randrange(60) / 64]), draw.choice([None, 7, 0, 0, 1])) for i in range(400)]
    rows += [(900, -1.0, None), (901, 99.0, None)]
    clients = spark.createDataFrame(rows + rows[:50], "ID bigint, PD float, DEFAULT int")
    kept = [r for r in rows if r[1] is not None and r[1] == r[1]]
    known = {}
    for _, pd, outcome in kept:
        if outcome in (0, 1):
            known.setdefault(pd, []).append(outcome)
    steps = sorted(known)

    def mean(a, b):
        values = [v for pd in steps[a : b + 1] for v in known[pd]]
        return sum(values) / len(values)

    # The highest, over all beginnings, of the lowest mean up to any end.
    best = [max(min(mean(a, b) for b in range(i, len(steps))) for a in range(i + 1)) for i in range(len(steps))]
    want = {i: best[max(sum(s <= pd for s in steps) - 1, 0)] for i, pd, _ in kept}
    got = recalibrated_pd(clients).collect()
    assert len(got) == len(want) and {r.ID: r.calibrated_pd for r in got} == pytest.approx(want)
    unknown = recalibrated_pd(clients.withColumn("DEFAULT", F.lit(None).cast("int"))).collect()
    assert len(unknown) == len(want) and {r.calibrated_pd for r in unknown} == {None}
