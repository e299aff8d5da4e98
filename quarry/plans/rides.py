"""Scooter-ride reports.

Raw rides carry prices as decimal-comma text and two timestamps. Two duration
measures are used, on purpose: *rounded minutes* (whole-second ends, nearest
minute) and *completed minutes* (exact instants, truncated).
"""

from __future__ import annotations

import re

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from quarry.functions import (
    block_of,
    in_year,
    minutes_elapsed,
    minutes_rounded,
    parse_decimal_comma,
    seconds_between,
    time_label,
    valid_decimal_comma,
)
from quarry.functions.numbers import EXPORT_PRICE
from quarry.operators import asc, attach_scalar, desc, extremes, first_n_per_group, row_ordinal, running_total, top_k

# The ride export as declared by its source.
RIDES_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("user_id", LongType()),
        StructField("scooter_id", StringType()),
        StructField("start_time", TimestampType()),
        StructField("finish_time", TimestampType()),
        StructField("price", StringType()),
    ]
)

PERIOD_SECONDS = 30 * 86_400  # of a scooter's rides that are counted together


@dataclass(frozen=True)
class Tariff:
    """Ride tariff by duration in seconds.

    Short rides (below ``short_limit``) cost ``short_factor`` x U[short_range);
    medium rides (up to ``medium_limit`` inclusive) ``medium_factor`` x U[medium_range);
    longer rides ``long_factor`` x the historical maximum price.
    """

    short_limit: int = 60
    medium_limit: int = 300
    short_factor: float = 2.5
    short_range: tuple[float, float] = (1.0, 5.0)
    medium_factor: float = 3.0
    medium_range: tuple[float, float] = (5.0, 10.0)
    long_factor: float = 2.0


DEFAULT_TARIFF = Tariff()


def _rounded() -> F.Column:
    return minutes_rounded("start_time", "finish_time")


def ride_durations(rides: DataFrame) -> DataFrame:
    """Both duration measures for every ride row."""
    return rides.select(
        "id",
        minutes_rounded("start_time", "finish_time").alias("minutes_rounded"),
        minutes_elapsed("start_time", "finish_time").alias("minutes_elapsed"),
    )


def monthly_duration(rides: DataFrame, year: int | None = None) -> DataFrame:
    """Mean completed minutes per month number of the start, rounded to 0 places, month ascending.

    With ``year=None`` every year is pooled by month number.
    """
    df = rides if year is None else rides.filter(in_year("start_time", year))
    return (
        df.groupBy(F.month("start_time").alias("MES_2018"))
        .agg(F.round(F.avg(minutes_elapsed("start_time", "finish_time")), 0).alias("PROMEDIO_VIAJE"))
        .orderBy(asc("MES_2018"))
    )


def priciest_rides(rides: DataFrame, k: int = 500) -> DataFrame:
    """The ``k`` dearest rides by parsed price, then rounded minutes (both descending), then id."""
    ranked = rides.withColumn("tiempo_uso", _rounded()).withColumn(
        "__price", parse_decimal_comma("price")
    )
    return top_k(ranked, [desc("__price"), desc("tiempo_uso"), asc("id")], k).drop("__price")


def scooter_averages(rides: DataFrame) -> DataFrame:
    """Per scooter: mean rounded minutes and mean parsed price, each rounded to 2 places."""
    return rides.groupBy("scooter_id").agg(
        F.round(F.avg(_rounded()), 2).alias("prom_tiempo_min"),
        F.round(F.avg(parse_decimal_comma("price")), 2).alias("prom_costo"),
    )


def user_ride_counts(rides: DataFrame, year: int | None = 2018) -> DataFrame:
    """Rides per user (in ``year``, or all years when None), busiest first, then by user."""
    df = rides if year is None else rides.filter(in_year("start_time", year))
    return (
        df.groupBy(F.col("user_id").alias("Usuario"))
        .agg(F.count(F.lit(1)).alias("CantUso"))
        .orderBy(desc("CantUso"), asc("Usuario"))
    )


def least_active_users(rides: DataFrame, n: int = 100) -> DataFrame:
    """For every start year, the ``n`` users with fewest rides among those who rode (ties by user)."""
    per_year = rides.groupBy(
        F.year("start_time").alias("AñoUso"), F.col("user_id").alias("Usuario")
    ).agg(F.count(F.lit(1)).alias("CantUso"))
    return first_n_per_group(per_year, ["AñoUso"], [asc("CantUso"), asc("Usuario")], n).orderBy(
        asc("AñoUso"), asc("CantUso"), asc("Usuario")
    )


def usage_share(rides: DataFrame, year: int | None = 2018) -> DataFrame:
    """Rides per user plus ``Distr%``: that user's share of all counted rides, in percent, 4 places."""
    counts = rides if year is None else rides.filter(in_year("start_time", year))
    counts = counts.groupBy(F.col("user_id").alias("Usuario")).agg(F.count(F.lit(1)).alias("CantUso"))
    with_total = attach_scalar(counts, counts, F.sum("CantUso").alias("__total"))
    return with_total.select(
        "Usuario",
        "CantUso",
        F.round(F.try_divide(F.col("CantUso"), F.col("__total")) * F.lit(100.0), 4).alias("Distr%"),
    ).orderBy(desc("CantUso"), asc("Usuario"))


def ride_ordinal(rides: DataFrame, partitions: int | None = None) -> DataFrame:
    """Zero-based position of every ride row in ride-number order, without a one-task window."""
    return row_ordinal(rides.select("id"), "id", "ordinal", partitions)


def block_averages(
    rides: DataFrame, size: int = 100, order_col: str = "id", partitions: int | None = None
) -> DataFrame:
    """Unrounded mean of rounded minutes per block of ``size`` consecutive rides in ``order_col`` order."""
    minutes = rides.select(order_col, _rounded().alias("__minutes"))
    numbered = row_ordinal(minutes, order_col, "__pos", partitions)
    return numbered.groupBy(block_of("__pos", size).alias("id_new")).agg(
        F.avg("__minutes").alias("avg_ride_time")
    )


def price_extremes(rides: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` dearest and ``k`` cheapest rides by price rounded to 2 places; ties by id."""
    priced = rides.withColumn("price", parse_decimal_comma("price", 2))
    return extremes(priced, "price", k, tie=[asc("id")])


def tier_of(seconds: F.Column, tariff: Tariff = DEFAULT_TARIFF) -> F.Column:
    """Tariff tier ('short', 'medium', 'long') of a duration in seconds; null stays null."""
    return (
        F.when(seconds < tariff.short_limit, "short")
        .when(seconds <= tariff.medium_limit, "medium")
        .when(seconds > tariff.medium_limit, "long")
    )


def tier_profile(rides: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Rides per tariff tier of their whole-second duration, with mean parsed price (2 places)."""
    tier = tier_of(seconds_between("start_time", "finish_time"), tariff)
    return rides.groupBy(tier.alias("tier")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.round(F.avg(parse_decimal_comma("price")), 2).alias("mean_price"),
    )


def scooter_monthly_usage(rides: DataFrame) -> DataFrame:
    """Per scooter and ``yyyy-MM`` month: ride count and mean rounded minutes (2 places)."""
    return rides.groupBy("scooter_id", time_label("start_time", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.round(F.avg(_rounded()), 2).alias("mean_minutes"),
    )


def volume(df: DataFrame, ts: str, grain: str, count_name: str, after: str | None = None) -> DataFrame:
    """Rows per month, day or minute label of ``ts``, newest first.

    ``after`` keeps labels greater than that text in plain string order, so a
    day cut-off excludes the day itself at day grain but includes it at minute grain.
    """
    if after is not None and re.match(r"\d{4}-\d\d-\d\d", after):
        # A label after the cut-off needs an instant on that day or later; the scan can skip the rest.
        df = df.filter(F.col(ts) >= F.lit(after[:10]).cast("date").cast("timestamp"))
    out = df.groupBy(time_label(ts, grain).alias("minute_time")).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    if after is not None:
        out = out.filter(F.col("minute_time") > F.lit(after))
    return out.orderBy(desc("minute_time"))


def revenue_by_month(rides: DataFrame) -> DataFrame:
    """Per ``yyyy-MM`` start month: rides, priced rides and revenue (sum of parsed prices, 2 places), newest first."""
    price = parse_decimal_comma("price")
    return (
        rides.groupBy(time_label("start_time", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count(price).alias("priced_rides"),
            F.round(F.sum(price), 2).alias("revenue"),
        )
        .orderBy(desc("month"))
    )


def duration_quantiles(rides: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of rounded minutes per start year.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot year is
    summarised map-side; relative rank error is about ``1 / accuracy``.
    """
    df = rides.filter(F.col("finish_time").isNotNull())
    q = F.percentile_approx(_rounded(), [0.5, 0.9], accuracy)
    return (
        df.groupBy(F.year("start_time").alias("year"))
        .agg(q.alias("__q"))
        .select("year", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))
    )


def validate_rides(rides: DataFrame) -> DataFrame:
    """Distinct raw rows with ``reason``: null when accepted, else why the row is rejected."""
    return rides.distinct().withColumn(
        "reason",
        F.when(~valid_decimal_comma("price"), F.lit("invalid price")).when(
            F.col("finish_time") < F.col("start_time"), F.lit("finish before start")
        ),
    )


def accepted_rides(validated: DataFrame) -> DataFrame:
    """Accepted rows with the price parsed to a number."""
    price = F.when(F.col("price").rlike(EXPORT_PRICE), F.regexp_replace("price", ",", ".").cast("double"))
    return validated.filter(F.col("reason").isNull()).select(
        "id", "user_id", "scooter_id", "start_time", "finish_time", price.alias("price")
    )


def rejected_rides(validated: DataFrame) -> DataFrame:
    """Rejected rows, raw, with their reason."""
    return validated.filter(F.col("reason").isNotNull())


def peak_rides_daily(rides: DataFrame) -> DataFrame:
    """Per UTC day on which a ride starts: rides started, and the most rides under way at the start of one of them.

    A ride counts once however often it is reported. It is under way from its
    start until just before its finish; rides without a finish after their
    start are left out.
    """
    real = rides.where("finish_time > start_time").select("id", "start_time", "finish_time").dropDuplicates(["id"])
    ends = F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("started"), F.lit(0).alias("finished")),
        F.struct(F.col("finish_time").alias("at"), F.lit(0).alias("started"), F.lit(1).alias("finished")),
    )
    instants = real.select(F.inline(ends)).groupBy("at").agg(F.sum("started").alias("started"), F.sum("finished").alias("finished"))
    # the total reads the instants twice: as both reads need both counts, Spark shuffles the instants once
    instants = instants.withColumn("change", F.col("started") - F.col("finished"))
    return (
        running_total(instants, "at", "change", "under_way").where("started > 0")
        .groupBy(time_label("at", "day").alias("day"))
        .agg(F.sum("started").alias("rides_started"), F.max("under_way").alias("peak_rides"))
    )


def retention(rides: DataFrame) -> DataFrame:
    """Per month of the first ride and month since then: riders who rode in it, and their share of all who began together."""
    month = F.year("start_time") * 12 + F.month("start_time") - 1
    active = rides.select("user_id", month.alias("month")).distinct()  # at most one row for each rider and month from here on
    since = active.withColumn("first", F.min("month").over(Window.partitionBy("user_id"))).groupBy("first", "month").agg(F.count("*").alias("riders"))
    size = F.max(F.when(F.col("month") == F.col("first"), F.col("riders"))).over(Window.partitionBy("first"))
    return since.withColumn("cohort_size", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
        (F.col("month") - F.col("first")).alias("months_since"), "riders", "cohort_size", (F.col("riders") / F.col("cohort_size")).alias("share"),
    )


def double_bookings(rides: DataFrame) -> DataFrame:
    """Rides that overlap another ride on the same scooter, and how many such ``conflicts`` each has.

    A ride counts once however often it is reported; those without a scooter or a finish after their
    start are left out. Overlapping rides are those that start before this one finishes, less those that have
    finished when it starts. Both are running counts, so no pair of rides is formed. They run within the periods of
    each scooter and go on from its earlier ones. Most rides lie in one period, and so are moved and sorted only once.
    """
    def period(at: str) -> Column:
        return F.floor(F.unix_seconds(at) / PERIOD_SECONDS)

    def change(at: str, started: int) -> Column:
        return F.struct(F.col(at).alias("_at"), F.lit(started).alias("_started"), F.lit(1 - started).alias("_finished"))

    real = rides.where("scooter_id IS NOT NULL AND finish_time > start_time").select("id", "scooter_id", "start_time", "finish_time")
    held = real.withColumn("_period", F.explode(F.array_distinct(F.array(period("start_time"), period("finish_time")))))
    held = held.repartition("scooter_id", "_period").distinct()  # copies are in the same period
    changes = held.select("*", F.inline(F.array(change("start_time", 1), change("finish_time", 0)))).where(period("_at") == F.col("_period"))

    earlier = Window.partitionBy("scooter_id").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    totals = changes.groupBy("scooter_id", "_period").agg(F.sum("_started").alias("_started"), F.sum("_finished").alias("_finished"))
    before = totals.select(
        "scooter_id", "_period", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("_started", "_finished")]
    )
    so_far = Window.partitionBy("scooter_id", "_period").orderBy("_at", "_started").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = changes.withColumns({"_starts": F.sum("_started").over(so_far), "_finishes": F.sum("_finished").over(so_far)})
    part = F.when(F.col("_started") == 1, -F.col("_finished_before") - F.col("_finishes")).otherwise(F.col("_started_before") + F.col("_starts"))
    return (
        counted.join(before, ["scooter_id", "_period"])
        .groupBy("id", "scooter_id", "start_time", "finish_time").agg((F.sum(part) - 1).alias("conflicts"))
        .where("conflicts > 0")
    )
