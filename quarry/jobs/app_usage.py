"""App-usage jobs over app opens (``app_opens``), some beside rides."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.jobs.common import load
from quarry.jobs.rides import load_ride_text, rides_table
from quarry.plans import app_usage as A
from quarry.plans.rides import volume
from quarry.session import output_folder, pin_utc, run_folder
from quarry.sinks import append_parquet, ensure_database, share_view, switch_table
from quarry.sources import read_csv_typed

_LABEL = "strftime(timezone('UTC', open_time), '{fmt}')"


def load_app_open_text(spark: SparkSession, path: str) -> DataFrame:
    """The app's export of its openings: comma-separated text with a header."""
    pin_utc(spark)
    return read_csv_typed(spark, path, A.APP_OPENS_SCHEMA, ",")


def app_opens(spark: SparkSession, root: str) -> DataFrame:
    """The app-open log."""
    return load(spark, root, "app_opens")


def app_open_volume_month(spark: SparkSession, root: str) -> DataFrame:
    """App opens per month, newest first."""
    return volume(app_opens(spark, root), "open_time", "month", "app_open_count")


APP_OPEN_VOLUME_MONTH_SQL = f"""
SELECT {_LABEL.format(fmt='%Y-%m')} AS minute_time, count(*) AS app_open_count
FROM app_opens GROUP BY 1 ORDER BY 1 DESC NULLS LAST
"""


def app_open_volume_day_after(spark: SparkSession, root: str) -> DataFrame:
    """App opens per day after 31 July 2018, newest first."""
    return volume(app_opens(spark, root), "open_time", "day", "app_open_count", after="2018-07-31")


APP_OPEN_VOLUME_DAY_AFTER_SQL = f"""
SELECT * FROM (SELECT {_LABEL.format(fmt='%Y-%m-%d')} AS minute_time, count(*) AS app_open_count
               FROM app_opens GROUP BY 1)
WHERE minute_time > '2018-07-31' ORDER BY 1 DESC
"""


def app_open_volume_minute_after(spark: SparkSession, root: str) -> DataFrame:
    """App opens per minute from 10 September 2018 onward, newest first."""
    return volume(app_opens(spark, root), "open_time", "minute", "app_open_count", after="2018-09-10")


APP_OPEN_VOLUME_MINUTE_AFTER_SQL = f"""
SELECT * FROM (SELECT {_LABEL.format(fmt='%Y-%m-%d %H:%M')} AS minute_time, count(*) AS app_open_count
               FROM app_opens GROUP BY 1)
WHERE minute_time > '2018-09-10' ORDER BY 1 DESC
"""


def app_open_daily_distinct_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per day."""
    return A.daily_distinct_users(app_opens(spark, root))


def user_opens_vs_rides_2018(spark: SparkSession, root: str) -> DataFrame:
    """Per user in 2018: app opens beside rides."""
    return A.opens_vs_rides(app_opens(spark, root), rides_table(spark, root), 2018)


USER_OPENS_VS_RIDES_2018_SQL = """
WITH o AS (SELECT user_id, count(*) AS opens FROM app_opens
           WHERE user_id IS NOT NULL AND year(timezone('UTC', open_time)) = 2018 GROUP BY 1),
     r AS (SELECT user_id, count(*) AS rides FROM rides
           WHERE year(timezone('UTC', start_time)) = 2018 GROUP BY 1)
SELECT user_id, coalesce(opens, 0) AS opens, coalesce(rides, 0) AS rides
FROM o FULL OUTER JOIN r USING (user_id)
"""


def publish_opens(opens: DataFrame, name: str = "app_opens") -> str:
    """Step one of the top-user job: expose the opens to later steps of the application."""
    return share_view(opens, name)


def rank_and_append(spark: SparkSession, view: str, results: str, year: int = 2018) -> DataFrame:
    """Step two: the top user of ``year`` from the shared view, appended to ``results``."""
    winner = A.top_user(spark.table(view), year)
    winner = spark.createDataFrame(winner.collect(), winner.schema)  # one row, ranked once
    append_parquet(winner, results)
    return winner


def top_app_user(spark: SparkSession, opens: DataFrame, results: str, year: int = 2018) -> DataFrame:
    """Both steps of the top-user job; returns the winner (one row, or none)."""
    return rank_and_append(spark, publish_opens(opens), results, year)


def top_app_user_2018(spark: SparkSession, root: str) -> DataFrame:
    """The 2018 top app user, appended to the job's results folder (a rerun appends it again)."""
    results = os.path.join(output_folder(spark, "top_app_user"), "winners")
    return top_app_user(spark, app_opens(spark, root), results, 2018)


TOP_APP_USER_2018_SQL = """
SELECT user_id, count(open_time) AS num_visit FROM app_opens
WHERE user_id IS NOT NULL AND year(timezone('UTC', open_time)) = 2018
GROUP BY user_id ORDER BY num_visit DESC, user_id LIMIT 1
"""


def app_open_ride_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per month, how many app opens lead to a ride within 30 minutes."""
    return A.ride_conversion(app_opens(spark, root), rides_table(spark, root))


APP_OPEN_RIDE_CONVERSION_SQL = """
WITH o AS (SELECT open_time, EXISTS (SELECT 1 FROM rides r WHERE r.user_id = a.user_id AND r.start_time >= a.open_time
                                     AND r.start_time < a.open_time + INTERVAL 30 MINUTE) AS led
           FROM app_opens a WHERE user_id IS NOT NULL AND open_time IS NOT NULL)
SELECT strftime(timezone('UTC', open_time), '%Y-%m') AS month, count(*) AS opens, count(*) FILTER (led) AS converted,
       count(*) FILTER (led) / count(*) AS share
FROM o GROUP BY 1 ORDER BY 1 DESC
"""


def daily_mart(spark: SparkSession, rides_path: str, opens_path: str, table: str = "usage.daily") -> DataFrame:
    """Build catalog table ``table`` (``database.name``) from the text exports of rides and app opens, replacing it in one step."""
    ensure_database(spark, table.split(".")[0])
    daily = A.usage_daily(load_ride_text(spark, rides_path), load_app_open_text(spark, opens_path))
    return switch_table(daily, table, run_folder(spark, "usage_daily"))


def app_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of every user: openings less than 30 minutes apart count as one."""
    return A.sessions(app_opens(spark, root))


APP_SESSIONS_SQL = """
WITH o AS (SELECT user_id, open_time, open_time - lag(open_time) OVER (PARTITION BY user_id ORDER BY open_time) < INTERVAL 30 MINUTE AS goes_on
           FROM app_opens WHERE user_id IS NOT NULL AND open_time IS NOT NULL),
     s AS (SELECT user_id, open_time, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY open_time ROWS UNBOUNDED PRECEDING) AS visit FROM o)
SELECT user_id, min(open_time) AS session_start, max(open_time) AS session_end, count(*) AS opens FROM s GROUP BY user_id, visit
"""
