"""The loan book: a batch seed plus rows arriving from tagged writers.

Each origin keeps its own storage (seed table, one folder per stream writer)
and readers see their union. Writers never share a folder, so concurrent
commits cannot hide each other's files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from quarry.operators import latest_per_key

LOAN_COLUMNS = ["loan_id", "funded_amnt", "paid_amnt", "addr_state"]
BOOK_SCHEMA = StructType(
    [
        StructField("loan_id", LongType()),
        StructField("funded_amnt", IntegerType()),
        StructField("paid_amnt", DoubleType()),
        StructField("addr_state", StringType()),
        StructField("type", StringType()),
        StructField("timestamp", TimestampType()),
    ]
)
FEED_SCHEMA = StructType(
    [
        StructField("loan_id", LongType()),
        StructField("funded_amnt", IntegerType()),
        StructField("paid_amnt", DoubleType()),
        StructField("addr_state", StringType()),
        StructField("writer", StringType()),
        StructField("event_time", TimestampType()),
    ]
)
SEED_TAG = "batch"


def stream_tag(writer: str) -> str:
    """Origin tag of a feed writer: 'A' -> 'stream A'."""
    return f"stream {writer}"


def tag_seed(loans: DataFrame, load_time: dt.datetime | None = None, tag: str = SEED_TAG) -> DataFrame:
    """Seed rows tagged with their origin and one load instant shared by the whole load."""
    ts = F.lit(load_time) if load_time is not None else F.current_timestamp()
    return loans.select(*LOAN_COLUMNS, F.lit(tag).alias("type"), ts.cast("timestamp").alias("timestamp"))


def tag_feed(feed: DataFrame, writer: str) -> DataFrame:
    """Feed rows of one writer in loan-book shape; stateless, so it serves batch and streams."""
    return feed.filter(F.col("writer") == writer).select(
        *LOAN_COLUMNS, F.lit(stream_tag(writer)).alias("type"), F.col("event_time").alias("timestamp")
    )


def amounts_by_state(book: DataFrame) -> DataFrame:
    """Per state and origin: rows, funded total and paid total."""
    return book.groupBy("addr_state", "type").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("funded_amnt").cast("bigint").alias("funded"),
        F.sum("paid_amnt").alias("paid"),
    )


def current_state(book: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert ``feed`` into ``book`` (loan_id, amounts, state, last_event_time, source).

    The winner per loan is the latest ``event_time`` (seed versions, with none,
    lose to any feed row), then the larger paid amount (nulls lowest), then
    'stream B' over 'stream A'. Exact copies are one version, and re-applying
    a feed to its own result changes nothing.
    """
    incoming = feed.select(
        *LOAN_COLUMNS,
        F.col("event_time").alias("last_event_time"),
        F.concat(F.lit("stream "), F.col("writer")).alias("source"),
    )
    versions = book.select(*LOAN_COLUMNS, "last_event_time", "source").unionByName(incoming)
    return latest_per_key(
        versions,
        "loan_id",
        rank=["last_event_time", "paid_amnt", "source"],
        payload=["funded_amnt", "addr_state"],
    ).select(*LOAN_COLUMNS, "last_event_time", "source")


def seed_versions(loans: DataFrame) -> DataFrame:
    """Seed rows as loan-book versions with no event time."""
    return loans.select(
        *LOAN_COLUMNS,
        F.lit(None).cast("timestamp").alias("last_event_time"),
        F.lit(SEED_TAG).alias("source"),
    )


def feed_daily_by_writer(feed: DataFrame) -> DataFrame:
    """Per UTC event day and writer: rows, distinct loans, funded and paid totals, newest day first.

    The paid total is rounded to cents, so it does not depend on the order the amounts are added in.
    """
    return (
        feed.groupBy(
            F.date_format("event_time", "yyyy-MM-dd").alias("day"),
            F.concat(F.lit("stream "), F.col("writer")).alias("type"),
        )
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("loan_id").alias("loans"),
            F.sum("funded_amnt").cast("bigint").alias("funded"),
            F.round(F.sum("paid_amnt"), 2).alias("paid"),
        )
        .orderBy(F.col("day").desc_nulls_last(), F.col("type").asc_nulls_last())
    )


VERSION_COLUMNS = [*LOAN_COLUMNS, "source", "valid_from"]


def loan_versions(loans: DataFrame, feed: DataFrame) -> DataFrame:
    """Every known state of every loan: the seed rows, without a time, and all feed rows."""
    seed = loans.select(*LOAN_COLUMNS, F.lit(SEED_TAG).alias("source"), F.lit(None).cast("timestamp").alias("valid_from"))
    return seed.unionByName(feed_versions(feed))


def feed_versions(feed: DataFrame) -> DataFrame:
    """Feed rows as states of their loans."""
    return feed.select(*LOAN_COLUMNS, F.concat(F.lit("stream "), F.col("writer")).alias("source"), F.col("event_time").alias("valid_from"))


def version_history(versions: DataFrame) -> DataFrame:
    """Number the versions of each loan by time, and add when each ceased to apply.

    The seed, which has no time, comes first. Versions of one instant follow in
    order of paid amount, source, funded amount and state, nulls first. Exact
    copies are one version. A loan's versions are numbered within their day,
    after a count of those of earlier days, so no task has to hold a whole loan.
    """
    rows = versions.select(VERSION_COLUMNS).distinct().withColumn("_day", F.coalesce(F.to_date("valid_from"), F.lit("0001-01-01").cast("date")))
    by_day = Window.partitionBy("loan_id").orderBy("_day")
    days = rows.groupBy("loan_id", "_day").agg(F.count("*").alias("_rows"), F.min("valid_from").alias("_first"))
    days = days.select(
        "loan_id", "_day", F.coalesce(F.sum("_rows").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(by_day).alias("_next"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("valid_from", "paid_amnt", "source", "funded_amnt", "addr_state")]
    within = Window.partitionBy("loan_id", "_day").orderBy(*order)
    return rows.join(days, ["loan_id", "_day"]).select(
        "loan_id", (F.col("_before") + F.row_number().over(within)).cast("int").alias("version"), "funded_amnt", "paid_amnt", "addr_state", "source",
        "valid_from", F.coalesce(F.lead("valid_from").over(within), "_next").alias("valid_to"),
    )
