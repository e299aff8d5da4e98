"""Jobs without a SQL statement, checked against brute force, round trips or their own rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.functions import minutes_rounded
from quarry.jobs import app_usage, loans, rides
from quarry.plans import rides as R
from quarry.plans.loans import FEED_SCHEMA, tag_feed
from quarry.session import run_folder


def test_duration_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r.year: (r.p50, r.p90) for r in rides.ride_duration_quantiles_approx(spark, sf001).collect()}
    df = rides.rides_table(spark, sf001).filter("finish_time IS NOT NULL")
    values = df.select(F.year("start_time").alias("y"), minutes_rounded("start_time", "finish_time").alias("m")).toPandas()
    assert set(got) == set(values.y.unique())
    for year, group in values.groupby("y"):
        v = sorted(group.m.tolist())
        n = len(v)
        for q, est in zip((0.5, 0.9), got[year]):
            lo = v.index(est)
            hi = n - 1 - v[::-1].index(est)
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n - 1, (year, q, est)


def test_daily_distinct_users_within_five_percent(spark, sf001):
    approx = {r.day: r.users for r in app_usage.app_open_daily_distinct_users_approx(spark, sf001).collect()}
    opens = app_usage.app_opens(spark, sf001).filter("open_time IS NOT NULL AND user_id IS NOT NULL")
    exact = {
        r.day: r.n
        for r in opens.groupBy(F.date_format("open_time", "yyyy-MM-dd").alias("day"))
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_ride_report_job_counts_and_rerun(spark, sf001, tmp):
    table = rides.rides_table(spark, sf001)
    first = {r.report: r.row_count for r in rides.publish_ride_reports(spark, table, tmp).collect()}
    again = {r.report: r.row_count for r in rides.publish_ride_reports(spark, table, tmp).collect()}
    want = {name: df.count() for name, df in rides.six_reports(table).items()}
    assert first == again == want
    assert sorted(os.listdir(tmp)) == sorted(want)
    second = {r.report: r.row_count for r in rides.publish_block_and_extremes(spark, table, os.path.join(tmp, "b")).collect()}
    assert second == {"ride_block_averages": R.block_averages(table).count(), "ride_price_extremes": 200}


def test_running_count_resumes_with_an_empty_catalog(spark, sf0001):
    first = {r.type: r["count"] for r in loans.loan_running_count(spark, sf0001).collect()}
    spark.sql("DROP DATABASE loan_book CASCADE")  # the tables have locations of their own, so their files stay
    again = {r.type: r["count"] for r in loans.loan_running_count(spark, sf0001).collect()}
    assert again == first and len(first) == 3


def test_loan_jobs(spark, sf0001):
    seeded = loans.loan_seed_ingest(spark, sf0001)
    again = loans.loan_seed_ingest(spark, sf0001)
    n = spark.read.parquet(os.path.join(sf0001, "loans.parquet")).count()
    assert again.count() == n and seeded.select("timestamp").distinct().count() == 1
    assert again.select("type").distinct().collect()[0].type == "batch"
    book = loans.loan_stream_fan_in(spark, sf0001)
    feed = spark.read.schema(FEED_SCHEMA).parquet(os.path.join(sf0001, "loan_feed.parquet"))
    streamed = book.filter("type != 'batch'")
    want = tag_feed(feed, "A").unionByName(tag_feed(feed, "B"))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, want.collect()))
    assert book.filter("type = 'batch'").count() == n
    copy = loans.loan_ctas_copy(spark, sf0001)
    assert copy.count() == n
    name = [t.name for t in spark.catalog.listTables("loan_book") if t.name.startswith("loans_copy")][0]
    with pytest.raises(Exception):
        loans.copy_by_sql(spark, f"loan_book.{name}", os.path.join(sf0001, "loans.parquet"))
    state = loans.loan_current_state(spark, sf0001)
    assert state.count() == state.select("loan_id").distinct().count()
    twice = loans.merge_feed(
        spark, "loan_book.loans_current", feed, os.path.join(run_folder(spark, "merged_again"), "table")
    )
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, state.collect()))


def test_top_user_rerun_appends(spark, sf0001, tmp):
    opens = app_usage.app_opens(spark, sf0001)
    results = os.path.join(tmp, "winners")
    first = app_usage.top_app_user(spark, opens, results)
    app_usage.top_app_user(spark, opens, results)
    stored = spark.read.parquet(results).collect()
    assert len(stored) == 2 and stored[0] == stored[1] == first.first()
