"""Ride-usage jobs over the raw ride export (``rides``).

The ``*_SQL`` constants state the same results in DuckDB's SQL dialect over tables
registered under their names; the test suite checks each job against them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.jobs.common import load, sql_round
from quarry.plans import rides as R
from quarry.session import output_folder, pin_utc, run_folder
from quarry.sinks import ensure_database, overwrite_parquet, publish_reports, save_table, save_table_path
from quarry.sources import empty_as_null, read_quoted_text, read_table_path

# Shared SQL fragments: whole-second epoch, parsed decimal-comma price, the two duration measures.
_SEC = "(epoch_us({c}) // 1000000)"
_PRICE = "CASE WHEN regexp_full_match(price, '-?[0-9]+(,[0-9]+)?') THEN CAST(replace(price, ',', '.') AS DOUBLE) END"
_ROUNDED = f"CAST(round(({_SEC.format(c='finish_time')} - {_SEC.format(c='start_time')}) / 60.0) AS BIGINT)"
_ELAPSED = "CAST(trunc((epoch_us(finish_time) - epoch_us(start_time)) / 60000000.0) AS BIGINT)"
_UTC = "timezone('UTC', {c})"


def load_ride_text(spark: SparkSession, path: str) -> DataFrame:
    """The ride export: comma-separated text with a header; values may hold commas, quotes and line breaks."""
    pin_utc(spark)
    return empty_as_null(read_quoted_text(spark, path, R.RIDES_SCHEMA))


def rides_table(spark: SparkSession, root: str) -> DataFrame:
    """The raw ride export with its declared schema."""
    return load(spark, root, "rides", R.RIDES_SCHEMA)


def ride_monthly_duration(spark: SparkSession, root: str) -> DataFrame:
    """Mean completed minutes per month number of the start, all years pooled."""
    return R.monthly_duration(rides_table(spark, root))


RIDE_MONTHLY_DURATION_SQL = f"""
SELECT CAST(month({_UTC.format(c='start_time')}) AS INTEGER) AS MES_2018,
       {sql_round(f"avg({_ELAPSED})", 0)} AS PROMEDIO_VIAJE
FROM rides GROUP BY 1 ORDER BY 1
"""


def ride_monthly_duration_2018(spark: SparkSession, root: str) -> DataFrame:
    """Mean completed minutes per month of 2018."""
    return R.monthly_duration(rides_table(spark, root), year=2018)


RIDE_MONTHLY_DURATION_2018_SQL = f"""
SELECT CAST(month({_UTC.format(c='start_time')}) AS INTEGER) AS MES_2018,
       {sql_round(f"avg({_ELAPSED})", 0)} AS PROMEDIO_VIAJE
FROM rides WHERE year({_UTC.format(c='start_time')}) = 2018 GROUP BY 1 ORDER BY 1
"""


def priciest_rides(spark: SparkSession, root: str) -> DataFrame:
    """The 500 dearest rides with their rounded minutes."""
    return R.priciest_rides(rides_table(spark, root))


PRICIEST_RIDES_SQL = f"""
SELECT id, user_id, scooter_id, start_time, finish_time, price, tiempo_uso FROM (
  SELECT *, {_PRICE} AS p, {_ROUNDED} AS tiempo_uso FROM rides)
ORDER BY p DESC NULLS LAST, tiempo_uso DESC NULLS LAST, id ASC LIMIT 500
"""


def scooter_averages(spark: SparkSession, root: str) -> DataFrame:
    """Per scooter: mean rounded minutes and mean price."""
    return R.scooter_averages(rides_table(spark, root))


SCOOTER_AVERAGES_SQL = f"""
SELECT scooter_id, {sql_round(f"avg({_ROUNDED})", 2)} AS prom_tiempo_min, {sql_round(f"avg({_PRICE})", 2)} AS prom_costo
FROM rides GROUP BY scooter_id
"""


def user_ride_counts_2018(spark: SparkSession, root: str) -> DataFrame:
    """Rides per user started in 2018, busiest first."""
    return R.user_ride_counts(rides_table(spark, root), 2018)


USER_RIDE_COUNTS_2018_SQL = f"""
SELECT user_id AS Usuario, count(*) AS CantUso FROM rides
WHERE year({_UTC.format(c='start_time')}) = 2018
GROUP BY user_id ORDER BY CantUso DESC, Usuario ASC
"""


def user_ride_counts_all(spark: SparkSession, root: str) -> DataFrame:
    """Rides per user over all years, busiest first."""
    return R.user_ride_counts(rides_table(spark, root), None)


USER_RIDE_COUNTS_ALL_SQL = """
SELECT user_id AS Usuario, count(*) AS CantUso FROM rides
GROUP BY user_id ORDER BY CantUso DESC, Usuario ASC
"""


def least_active_users(spark: SparkSession, root: str) -> DataFrame:
    """For every start year, the 100 users with fewest rides."""
    return R.least_active_users(rides_table(spark, root))


LEAST_ACTIVE_USERS_SQL = f"""
SELECT "AñoUso", Usuario, CantUso FROM (
  SELECT *, row_number() OVER (PARTITION BY "AñoUso" ORDER BY CantUso, Usuario) AS rn FROM (
    SELECT CAST(year({_UTC.format(c='start_time')}) AS INTEGER) AS "AñoUso", user_id AS Usuario,
           count(*) AS CantUso
    FROM rides GROUP BY 1, 2))
WHERE rn <= 100 ORDER BY "AñoUso", CantUso, Usuario
"""


def usage_share_2018(spark: SparkSession, root: str) -> DataFrame:
    """Rides per user in 2018 with each user's percentage share of those rides."""
    return R.usage_share(rides_table(spark, root), 2018)


USAGE_SHARE_2018_SQL = f"""
WITH c AS (SELECT user_id AS Usuario, count(*) AS CantUso FROM rides
           WHERE year({_UTC.format(c='start_time')}) = 2018 GROUP BY user_id)
SELECT Usuario, CantUso, {sql_round("CantUso / (SELECT sum(CantUso) FROM c) * 100.0", 4)} AS "Distr%"
FROM c ORDER BY CantUso DESC, Usuario
"""


def ride_block_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean rounded minutes per block of 100 consecutive rides in ride-number order."""
    return R.block_averages(rides_table(spark, root))


RIDE_BLOCK_AVERAGES_SQL = f"""
SELECT id_new, avg(m) AS avg_ride_time FROM (
  SELECT CAST((row_number() OVER (ORDER BY id) - 1) // 100 + 1 AS BIGINT) AS id_new, {_ROUNDED} AS m
  FROM rides)
GROUP BY id_new
"""


def ride_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Zero-based position of every ride row in ride-number order."""
    return R.ride_ordinal(rides_table(spark, root))


RIDE_ORDINAL_SQL = """
SELECT id, CAST(row_number() OVER (ORDER BY id) - 1 AS BIGINT) AS ordinal FROM rides
"""


def ride_price_extremes(spark: SparkSession, root: str) -> DataFrame:
    """The 100 dearest and 100 cheapest rides by rounded parsed price."""
    return R.price_extremes(rides_table(spark, root))


RIDE_PRICE_EXTREMES_SQL = f"""
WITH p AS (SELECT id, user_id, scooter_id, start_time, finish_time, {sql_round(_PRICE, 2)} AS price FROM rides)
(SELECT * FROM p ORDER BY price DESC NULLS LAST, id LIMIT 100)
UNION ALL
(SELECT * FROM p ORDER BY price ASC NULLS LAST, id LIMIT 100)
"""


def ride_durations(spark: SparkSession, root: str) -> DataFrame:
    """Rounded and completed minutes for every ride row."""
    return R.ride_durations(rides_table(spark, root))


RIDE_DURATIONS_SQL = f"""
SELECT id, {_ROUNDED} AS minutes_rounded, {_ELAPSED} AS minutes_elapsed FROM rides
"""


def ride_volume_month(spark: SparkSession, root: str) -> DataFrame:
    """Rides started per ``yyyy-MM`` month, newest first."""
    return R.volume(rides_table(spark, root), "start_time", "month", "ride_count")


RIDE_VOLUME_MONTH_SQL = f"""
SELECT strftime({_UTC.format(c='start_time')}, '%Y-%m') AS minute_time, count(*) AS ride_count
FROM rides GROUP BY 1 ORDER BY 1 DESC
"""


def ride_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rides with exact repeated rows removed."""
    return rides_table(spark, root).distinct()


RIDE_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM rides"


def distinct_scooters(spark: SparkSession, root: str) -> DataFrame:
    """Every scooter code that appears in rides."""
    return rides_table(spark, root).select("scooter_id").distinct()


DISTINCT_SCOOTERS_SQL = "SELECT DISTINCT scooter_id FROM rides"


def ride_duration_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of rounded minutes per start year."""
    return R.duration_quantiles(rides_table(spark, root))


def scooter_monthly_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per scooter and month: rides and mean rounded minutes."""
    return R.scooter_monthly_usage(rides_table(spark, root))


SCOOTER_MONTHLY_USAGE_SQL = f"""
SELECT scooter_id, strftime({_UTC.format(c='start_time')}, '%Y-%m') AS month, count(*) AS rides,
       {sql_round(f"avg({_ROUNDED})", 2)} AS mean_minutes
FROM rides GROUP BY 1, 2
"""


def ride_tier_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rides per tariff tier of their duration, with mean price."""
    return R.tier_profile(rides_table(spark, root))


RIDE_TIER_PROFILE_SQL = f"""
SELECT tier, count(*) AS rides, {sql_round("avg(p)", 2)} AS mean_price FROM (
  SELECT CASE WHEN s < 60 THEN 'short' WHEN s <= 300 THEN 'medium' WHEN s > 300 THEN 'long' END AS tier,
         {_PRICE} AS p
  FROM (SELECT *, {_SEC.format(c='finish_time')} - {_SEC.format(c='start_time')} AS s FROM rides))
GROUP BY tier
"""


def ride_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Rides, priced rides and parsed revenue per start month."""
    return R.revenue_by_month(rides_table(spark, root))


RIDE_REVENUE_BY_MONTH_SQL = f"""
SELECT strftime({_UTC.format(c='start_time')}, '%Y-%m') AS month, count(*) AS rides, count({_PRICE}) AS priced_rides,
       {sql_round(f"sum({_PRICE})", 2)} AS revenue
FROM rides GROUP BY 1 ORDER BY 1 DESC
"""


def six_reports(rides: DataFrame) -> dict[str, DataFrame]:
    """The six reports of the ride reporting job, by folder name."""
    return {
        "ride_monthly_duration": R.monthly_duration(rides),
        "priciest_rides": R.priciest_rides(rides),
        "scooter_averages": R.scooter_averages(rides),
        "user_ride_counts_2018": R.user_ride_counts(rides, 2018),
        "least_active_users": R.least_active_users(rides),
        "usage_share_2018": R.usage_share(rides, 2018),
    }


def publish_ride_reports(spark: SparkSession, rides: DataFrame, out_root: str) -> DataFrame:
    """Write the six ride reports under ``out_root`` (replacing them); ``(report, row_count)``."""
    return publish_reports(spark, six_reports(rides), out_root)


def ride_report_batch(spark: SparkSession, root: str) -> DataFrame:
    """The whole ride reporting job; each run replaces the reports in the job's output folder."""
    return publish_ride_reports(spark, rides_table(spark, root), output_folder(spark, "ride_reports"))


def publish_block_and_extremes(spark: SparkSession, rides: DataFrame, out_root: str) -> DataFrame:
    """Write block averages and price extremes under ``out_root``; ``(report, row_count)``."""
    reports = {
        "ride_block_averages": R.block_averages(rides),
        "ride_price_extremes": R.price_extremes(rides),
    }
    return publish_reports(spark, reports, out_root)


def ride_block_and_extremes_publish(spark: SparkSession, root: str) -> DataFrame:
    """The second ride job; each run replaces the reports in the job's output folder."""
    return publish_block_and_extremes(spark, rides_table(spark, root), output_folder(spark, "ride_blocks"))


def load_validated(
    spark: SparkSession, rides: DataFrame, table: str, quarantine: str, location: str | None = None
) -> DataFrame:
    """Load rides into ``table`` with numeric prices; rejected rows go to ``quarantine`` with a reason.

    The distinct, classified rows are kept (memory, spilling to disk) for the
    two writes, so the de-duplicating shuffle runs once.
    """
    validated = R.validate_rides(rides).persist()
    try:
        overwrite_parquet(R.rejected_rides(validated), quarantine)
        save_table(R.accepted_rides(validated), table, path=location, rebalance=True)
    finally:
        validated.unpersist()
    return spark.table(table)


def ride_load_validated(spark: SparkSession, root: str) -> DataFrame:
    """Validated load of the ride export into ``ride_store.rides_validated``."""
    rides = rides_table(spark, root)
    out = run_folder(spark, "ride_load")
    ensure_database(spark, "ride_store")
    return load_validated(
        spark, rides, "ride_store.rides_validated", os.path.join(out, "quarantine"), os.path.join(out, "table")
    )


RIDE_LOAD_VALIDATED_SQL = """
SELECT id, user_id, scooter_id, start_time, finish_time,
       CASE WHEN regexp_full_match(price, '[0-9]+(,[0-9]{1,2})?') THEN CAST(replace(price, ',', '.') AS DOUBLE) END AS price
FROM (SELECT DISTINCT * FROM rides)
WHERE (price IS NULL OR price = '' OR regexp_full_match(price, '[0-9]+(,[0-9]{1,2})?'))
  AND NOT coalesce(finish_time < start_time, false)
"""


def table_path_roundtrip(
    spark: SparkSession, report: DataFrame, path: str, name: str, location: str | None = None
) -> DataFrame:
    """Store ``report`` as a table at ``path``, read it back by location, save it as catalog table ``name``."""
    save_table_path(report, path)
    save_table(read_table_path(spark, path), name, path=location)
    return spark.table(name)


def report_table_path_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Per-user 2018 ride counts stored at a path, then registered as ``ride_store.user_ride_counts_2018``."""
    report = R.user_ride_counts(rides_table(spark, root), 2018)
    ensure_database(spark, "ride_store")
    run = run_folder(spark, "ride_counts_table")
    return table_path_roundtrip(
        spark, report, os.path.join(run, "report"), "ride_store.user_ride_counts_2018", os.path.join(run, "table")
    )


REPORT_TABLE_PATH_ROUNDTRIP_SQL = USER_RIDE_COUNTS_2018_SQL


def fleet_peak_rides_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the largest number of rides under way at once."""
    return R.peak_rides_daily(rides_table(spark, root))


FLEET_PEAK_RIDES_DAILY_SQL = f"""
WITH r AS (SELECT DISTINCT id, start_time, finish_time FROM rides WHERE finish_time > start_time),
     e AS (SELECT start_time AS instant, 1 AS started, 1 AS change FROM r UNION ALL SELECT finish_time, 0, -1 FROM r),
     i AS (SELECT instant, sum(started) AS started, sum(sum(change)) OVER (ORDER BY instant) AS under_way FROM e GROUP BY instant)
SELECT strftime({_UTC.format(c='instant')}, '%Y-%m-%d') AS day, CAST(sum(started) AS BIGINT) AS rides_started,
       CAST(max(under_way) AS BIGINT) AS peak_rides
FROM i WHERE started > 0 GROUP BY 1
"""


def rider_retention(spark: SparkSession, root: str) -> DataFrame:
    """Riders of each first month who ride again in later months."""
    return R.retention(rides_table(spark, root))


RIDER_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', {_UTC.format(c='start_time')}) AS month FROM rides),
     c AS (SELECT user_id, min(month) AS cohort FROM m GROUP BY user_id),
     s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS riders, cohort_size, count(*) / cohort_size AS share
FROM m JOIN c USING (user_id) JOIN s USING (cohort) GROUP BY cohort, month, cohort_size
"""


def scooter_double_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Rides that overlap others on the same scooter, with the number of those."""
    return R.double_bookings(rides_table(spark, root))


SCOOTER_DOUBLE_BOOKINGS_SQL = """
WITH r AS (SELECT DISTINCT id, scooter_id, start_time, finish_time FROM rides WHERE scooter_id IS NOT NULL AND finish_time > start_time)
SELECT a.id, a.scooter_id, a.start_time, a.finish_time, count(*) AS conflicts
FROM r a JOIN r b ON a.scooter_id = b.scooter_id AND a.id != b.id AND a.start_time < b.finish_time AND b.start_time < a.finish_time
GROUP BY ALL
"""
