"""App-usage reports: opening volumes, the most active user and opens beside rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from quarry.functions import in_year, parse_decimal_comma, time_label
from quarry.operators import asc, best_row, desc
from quarry.sinks import sql_over_views

APP_OPENS_SCHEMA = StructType([StructField("user_id", LongType()), StructField("open_time", TimestampType())])


def top_user(opens: DataFrame, year: int = 2018) -> DataFrame:
    """The user with most non-null opens in ``year`` (ties to the smallest id); one row or none."""
    counted = (
        opens.filter(in_year("open_time", year) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("open_time").alias("num_visit"))
    )
    return best_row(counted, [desc("num_visit"), asc("user_id")])


def daily_distinct_users(opens: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per ``yyyy-MM-dd`` day from a DataSketches HLL sketch.

    Small days are counted from exact coupons and large ones with a relative
    standard error of about ``1.04 / sqrt(2 ** lg_config_k)`` (0.8% at 14), so a
    quiet day is not off by one user. Sketches merge map-side, so no day's user
    ids are ever gathered in one task.
    """
    return (
        opens.filter(F.col("open_time").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(time_label("open_time", "day").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("users"))
    )


def usage_daily(rides: DataFrame, opens: DataFrame) -> DataFrame:
    """Per UTC day with a ride or an app open: opens, users, rides, riders and the sum of the prices that are numbers.

    Each side is reduced to one row for each day and user before users are counted.
    """
    o = opens.where("open_time IS NOT NULL").groupBy(time_label("open_time", "day").alias("day"), "user_id").agg(F.count("*").alias("n"))
    o = o.groupBy("day").agg(F.sum("n").alias("app_opens"), F.count("user_id").alias("app_users"))
    r = rides.groupBy(time_label("start_time", "day").alias("day"), "user_id").agg(F.count("*").alias("n"), F.sum(parse_decimal_comma("price")).alias("paid"))
    r = r.groupBy("day").agg(F.sum("n").alias("rides"), F.count("user_id").alias("riders"), F.sum("paid").alias("revenue"))
    return o.join(r, "day", "full_outer").select("day", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("app_opens", "app_users", "rides", "riders")], "revenue")


RIDE_CONVERSION = """
WITH slots AS (
  SELECT user_id, slot, max(last) AS last, min(next) AS next
  FROM (SELECT user_id, floor(unix_seconds(start_time) / 1800) AS slot, start_time AS last, NULL AS next FROM rides
        UNION ALL
        SELECT user_id, floor(unix_seconds(start_time) / 1800) - 1 AS slot, NULL AS last, start_time AS next FROM rides)
  GROUP BY user_id, slot
), asked AS (
  SELECT user_id, open_time, floor(unix_seconds(open_time) / 1800) AS slot
  FROM app_opens WHERE user_id IS NOT NULL AND open_time IS NOT NULL
)
SELECT date_format(open_time, 'yyyy-MM') AS month, count(*) AS opens,
       count_if(last >= open_time OR next < open_time + INTERVAL 30 MINUTES) AS converted,
       count_if(last >= open_time OR next < open_time + INTERVAL 30 MINUTES) / count(*) AS share
FROM asked LEFT JOIN slots USING (user_id, slot)
GROUP BY month ORDER BY month DESC
"""


def ride_conversion(opens: DataFrame, rides: DataFrame) -> DataFrame:
    """Per month, newest first: app opens with user and time, and how many led to a ride of this user in the next 30 minutes.

    Time is cut into half hours. Of a user's rides, the last one in a half hour
    and the first one in the next decide for every open in it, so each open
    meets one row, and the rows of a busy user are spread over their half hours.
    """
    return sql_over_views(opens.sparkSession, RIDE_CONVERSION, app_opens=opens, rides=rides)


def opens_vs_rides(opens: DataFrame, rides: DataFrame, year: int = 2018) -> DataFrame:
    """Per user in ``year``: app opens beside rides taken (a missing side counts 0).

    Both sides are aggregated before the join, so a user holding a tenth of all
    rows joins as a single row.
    """
    o = (
        opens.filter(in_year("open_time", year) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("opens"))
    )
    r = rides.filter(in_year("start_time", year)).groupBy("user_id").agg(F.count(F.lit(1)).alias("rides"))
    return o.join(r, "user_id", "full_outer").select(
        "user_id",
        F.coalesce("opens", F.lit(0)).cast("bigint").alias("opens"),
        F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"),
    )


def sessions(opens: DataFrame, minutes: int = 30) -> DataFrame:
    """Visits: a user's openings, each less than ``minutes`` after the one before, with first, last and number.

    Openings without user or time are left out; repeated rows count each time. Openings in one slot of ``minutes``
    always belong together, so each slot is reduced to one row before any rows are ordered, even for the busiest user.
    """
    length = minutes * 60_000_000
    slots = (
        opens.where("user_id IS NOT NULL AND open_time IS NOT NULL")
        .groupBy("user_id", F.floor(F.unix_micros("open_time") / length).alias("slot"))
        .agg(F.min("open_time").alias("first"), F.max("open_time").alias("last"), F.count("*").alias("opens"))
    )
    order = Window.partitionBy("user_id").orderBy("slot")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    begun = slots.withColumn("begins", F.coalesce((gap >= length).cast("int"), F.lit(1)))
    return (
        begun.withColumn("visit", F.sum("begins").over(order)).groupBy("user_id", "visit")
        .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("opens").alias("opens")).drop("visit")
    )
