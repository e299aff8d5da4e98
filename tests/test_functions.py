"""Column expressions: decimal-comma prices, durations, calendar ranges and repeatable draws."""

from __future__ import annotations

import datetime as dt

from quarry.functions import (
    add_seconds,
    block_of,
    in_year,
    minutes_elapsed,
    minutes_rounded,
    parse_decimal_comma,
    round_half_up,
    time_label,
    valid_decimal_comma,
)

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_parse_decimal_comma(spark):
    texts = ["9,5", "100,0", "7", "1.234,5", "", None, "n/d", "12,35", "-3,5"]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(parse_decimal_comma("p")).collect()]
    assert got == [9.5, 100.0, 7.0, None, None, None, None, 12.35, -3.5]
    # Ranking is numeric: "9,5" is below "100,0".
    top = df.orderBy(parse_decimal_comma("p").desc_nulls_last()).first()[0]
    assert top == "100,0"


def test_parse_decimal_comma_rounds(spark):
    df = spark.createDataFrame([("2,675",), ("1,005",)], "p string")
    assert [r[0] for r in df.select(parse_decimal_comma("p", 2)).collect()] == [2.68, 1.01]


def test_export_price_validation(spark):
    texts = ["12,35", "12,3", "12", "1.234,50", "", None, "n/d", "12,345"]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    assert [r[0] for r in df.select(valid_decimal_comma("p")).collect()] == [
        True, True, True, False, True, True, False, False,
    ]


def test_durations(spark):
    start = ts(2018, 5, 1, 10, 0, 0, 900_000)
    rows = [
        (start, start + dt.timedelta(seconds=29)),
        (start, start + dt.timedelta(seconds=30)),
        (start, start + dt.timedelta(seconds=59)),
        (start, start + dt.timedelta(seconds=60)),
        (start, start + dt.timedelta(seconds=90)),
        (start, start + dt.timedelta(seconds=89, microseconds=900_000)),
        (start, start - dt.timedelta(seconds=90)),
        (start, None),
        (start, ts(2040, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "s timestamp, f timestamp")
    got = df.select(minutes_rounded("s", "f"), minutes_elapsed("s", "f")).collect()
    rounded = [r[0] for r in got]
    elapsed = [r[1] for r in got]
    # Whole-second ends: 10:00:00 -> 10:00:29 is 29 s.
    assert rounded[:7] == [0, 1, 1, 1, 2, 2, -2]
    assert elapsed[:7] == [0, 0, 0, 1, 1, 1, -1]
    assert rounded[7] is None and elapsed[7] is None
    # 64-bit seconds: 2040 is fine.
    assert rounded[8] > 11_000_000 and elapsed[8] > 11_000_000


def test_in_year_is_half_open(spark):
    rows = [(ts(2017, 12, 31, 23, 59, 59, 999_999),), (ts(2018, 1, 1),), (ts(2018, 12, 31, 23, 59, 59),), (ts(2019, 1, 1),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp")
    assert [r[0] for r in df.select(in_year("t", 2018)).collect()] == [False, True, True, False, None]


def test_year_filter_reaches_parquet_scan(spark, sf001):
    df = spark.read.parquet(f"{sf001}/rides.parquet").filter(in_year("start_time", 2018))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time" in plan


def test_time_labels(spark):
    df = spark.createDataFrame([(ts(2018, 9, 10, 7, 5, 59),)], "t timestamp")
    r = df.select(time_label("t", "month"), time_label("t", "day"), time_label("t", "minute")).first()
    assert tuple(r) == ("2018-09", "2018-09-10", "2018-09-10 07:05")


def test_add_seconds_drops_fraction(spark):
    df = spark.createDataFrame([(ts(2020, 3, 1, 0, 0, 0, 700_000), 61)], "t timestamp, n int")
    got = df.select(add_seconds("t", "n")).first()[0]
    assert got.replace(tzinfo=None) == dt.datetime(2020, 3, 1, 0, 1, 1)


def test_block_of(spark):
    df = spark.range(0, 250).select(block_of("id", 100).alias("b"))
    counts = {r["b"]: r["count"] for r in df.groupBy("b").count().collect()}
    assert counts == {1: 100, 2: 100, 3: 50}


def test_round_half_up(spark):
    df = spark.createDataFrame([(1.005,), (-2.5,), (35.105,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_up("x", 2)).collect()] == [1.01, -2.5, 35.11, None]
    assert df.select(round_half_up("x", 0)).collect()[1][0] == -3.0


def test_command_line_runs_a_job(spark, sf0001, tmp):
    import os

    from quarry.cli import main, resolve

    assert resolve("rides.priciest_rides").__name__ == "priciest_rides"
    out = os.path.join(tmp, "out")
    main(["rides.user_ride_counts_2018", sf0001, out])
    assert spark.read.parquet(out).count() > 0


def test_epoch_helpers(spark):
    from quarry.functions import epoch_seconds, from_epoch, whole_seconds

    df = spark.createDataFrame([("2018-01-01 00:01:30.250", 1514764890.75)], "s string, e double")
    r = df.select(
        epoch_seconds("s", "yyyy-MM-dd HH:mm:ss.SSS").alias("parsed"),
        from_epoch("e").alias("ts"),
        whole_seconds(from_epoch("e")).alias("whole"),
    ).first()
    assert r.parsed == 1514764890
    assert r.ts.replace(tzinfo=None) == dt.datetime(2018, 1, 1, 0, 1, 30, 750_000)
    assert r.whole.replace(tzinfo=None) == dt.datetime(2018, 1, 1, 0, 1, 30)
