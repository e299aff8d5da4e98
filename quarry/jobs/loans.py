"""Loan-book jobs: seed load, streamed writers, live queries, upserts and SQL copies."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.jobs.common import load, sql_round
from quarry.plans import loans as L
from quarry.session import input_folder, run_folder, unique_name
from quarry.sinks import create_table_as, drop_tables, ensure_database, is_stored_in, save_table, switch_table
from quarry.sources import table_path
from quarry.streaming import AVAILABLE_NOW, EVERY_5_SECONDS, drain
from quarry.streaming.loans import LoanBook, publish_view, reset_catalog, restore_seed, running_count_by_type, start_writers, write_seed

DATABASE = "loan_book"


def ingest_seed(
    spark: SparkSession,
    loans: DataFrame,
    table: str,
    database: str = DATABASE,
    location: str | None = None,
    tag: str = L.SEED_TAG,
) -> DataFrame:
    """Tag seed rows with their origin (``tag``) and the load time, replacing ``database.table``."""
    ensure_database(spark, database)
    name = f"{database}.{table}"
    save_table(L.tag_seed(loans, tag=tag), name, path=location)
    return spark.table(name)


def loan_seed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The loan seed loaded into ``loan_book.loans``."""
    location = os.path.join(run_folder(spark, "loan_seed"), "table")
    return ingest_seed(spark, load(spark, root, "loans"), "loans", location=location)


def run_fan_in(spark: SparkSession, root: str, feed_path: str, trigger: dict | None = None) -> LoanBook:
    """Seed plus both writers over ``feed_path``; a later start resumes them and adds only what is new.

    Writers append a micro-batch every 5 seconds by default; once everything
    that has arrived is committed they are stopped. ``AVAILABLE_NOW`` commits
    the same rows without waiting for a tick. The book of another ``root``
    leaves the catalog, but its files stay.
    """
    at = input_folder(spark, "loan_book", root)
    book = LoanBook(DATABASE, os.path.join(at, "tables"), os.path.join(at, "checkpoints"))
    if not all(is_stored_in(spark, t, book.storage) for t in book.members):
        reset_catalog(spark, book)
        if not restore_seed(spark, book):
            write_seed(spark, book, load(spark, root, "loans"))
    drain(start_writers(spark, book, feed_path, trigger or EVERY_5_SECONDS))
    publish_view(spark, book)
    return book


def open_book(spark: SparkSession, root: str) -> LoanBook:
    """The live loan book of ``root`` as it stands; it is started if there is none yet."""
    at = input_folder(spark, "loan_book", root)
    book = LoanBook(DATABASE, os.path.join(at, "tables"), os.path.join(at, "checkpoints"))
    if spark.catalog.tableExists(book.view) and all(is_stored_in(spark, t, book.storage) for t in book.members):
        return book
    return run_fan_in(spark, root, table_path(root, "loan_feed"), AVAILABLE_NOW)


def loan_stream_fan_in(spark: SparkSession, root: str) -> DataFrame:
    """The loan book after the seed and both streamed writers committed the whole feed."""
    book = run_fan_in(spark, root, table_path(root, "loan_feed"), EVERY_5_SECONDS)
    return spark.table(book.view)


_BOOK_ROWS_SQL = """
SELECT loan_id, funded_amnt, paid_amnt, addr_state, 'batch' AS type, NULL::TIMESTAMPTZ AS timestamp FROM loans
UNION ALL
SELECT loan_id, funded_amnt, paid_amnt, addr_state, 'stream ' || writer AS type, event_time AS timestamp
FROM loan_feed WHERE writer IN ('A', 'B')
"""


def loan_live_stream_a(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the live loan book written by stream A."""
    book = open_book(spark, root)
    return spark.table(book.view).where("type = 'stream A'")


LOAN_LIVE_STREAM_A_SQL = """
SELECT loan_id, funded_amnt, paid_amnt, addr_state, 'stream A' AS type, event_time AS timestamp
FROM loan_feed WHERE writer = 'A'
"""


def loan_running_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows per origin tag, counted by a checkpointed stream over the loan book."""
    book = open_book(spark, root)
    out = os.path.join(book.storage, "type_counts")
    q = running_count_by_type(spark, book, out, os.path.join(book.checkpoints, "type_counts"), AVAILABLE_NOW)
    q.awaitTermination()
    return spark.read.parquet(out)


LOAN_RUNNING_COUNT_SQL = """
SELECT 'batch' AS type, count(*) AS count FROM loans
UNION ALL
SELECT 'stream ' || writer AS type, count(*) AS count FROM loan_feed WHERE writer IN ('A', 'B') GROUP BY writer
"""


def loan_amounts_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state and origin over the live loan book: rows, funded and paid totals."""
    book = open_book(spark, root)
    return L.amounts_by_state(spark.table(book.view))


LOAN_AMOUNTS_BY_STATE_SQL = f"""
SELECT addr_state, type, count(*) AS loans, CAST(sum(funded_amnt) AS BIGINT) AS funded, sum(paid_amnt) AS paid
FROM ({_BOOK_ROWS_SQL}) GROUP BY addr_state, type
"""


def merge_feed(spark: SparkSession, table: str, feed: DataFrame, location: str) -> DataFrame:
    """Upsert ``feed`` into loan-book table ``table`` by loan_id; idempotent.

    The merged state is written once, to the unused folder ``location``, where
    ``table`` is then found. Its former files stay where they are.
    """
    merged = L.current_state(spark.table(table), feed)
    merged.write.parquet(location)
    drop_tables(spark, [table])
    return spark.catalog.createTable(table, location, "parquet")


def loan_current_state(spark: SparkSession, root: str) -> DataFrame:
    """One current row per loan after upserting the feed into the seed."""
    ensure_database(spark, DATABASE)
    table = f"{DATABASE}.loans_current"
    run = run_folder(spark, "loan_merge")
    save_table(L.seed_versions(load(spark, root, "loans")), table, path=os.path.join(run, "seed"))
    feed = load(spark, root, "loan_feed", L.FEED_SCHEMA)
    return merge_feed(spark, table, feed, os.path.join(run, "merged"))


LOAN_CURRENT_STATE_SQL = """
SELECT loan_id, funded_amnt, paid_amnt, addr_state, last_event_time, source FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY last_event_time DESC NULLS LAST,
                               paid_amnt DESC NULLS LAST, source DESC, funded_amnt DESC, addr_state DESC NULLS LAST) AS rn
  FROM (SELECT loan_id, funded_amnt, paid_amnt, addr_state, NULL::TIMESTAMPTZ AS last_event_time, 'batch' AS source FROM loans
        UNION ALL
        SELECT loan_id, funded_amnt, paid_amnt, addr_state, event_time, 'stream ' || writer FROM loan_feed))
WHERE rn = 1
"""


def copy_by_sql(spark: SparkSession, name: str, source_path: str, location: str | None = None) -> DataFrame:
    """``CREATE TABLE name AS SELECT * FROM parquet.`source_path```; fails if ``name`` exists."""
    return create_table_as(spark, name, f"SELECT * FROM parquet.`{source_path}`", location=location)


def loan_ctas_copy(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """A new catalog table holding the loan seed files' rows, created by one SQL statement.

    It fails if ``table`` exists; without a name, an unused one is taken.
    """
    ensure_database(spark, DATABASE)
    name = f"{DATABASE}.{table or unique_name('loans_copy')}"
    location = os.path.join(run_folder(spark, "loan_copy"), "table")
    return copy_by_sql(spark, name, table_path(root, "loans"), location)


LOAN_CTAS_COPY_SQL = "SELECT * FROM loans"


def loan_feed_daily_by_writer(spark: SparkSession, root: str) -> DataFrame:
    """Per event day and writer over the loan feed: rows, distinct loans, funded and paid totals."""
    return L.feed_daily_by_writer(load(spark, root, "loan_feed", L.FEED_SCHEMA))


LOAN_FEED_DAILY_BY_WRITER_SQL = f"""
SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d') AS day, 'stream ' || writer AS type,
       count(*) AS rows, count(DISTINCT loan_id) AS loans, CAST(sum(funded_amnt) AS BIGINT) AS funded,
       {sql_round("sum(paid_amnt)", 2)} AS paid
FROM loan_feed GROUP BY 1, 2 ORDER BY day DESC NULLS LAST, type
"""


def extend_history(spark: SparkSession, table: str, feed: DataFrame, location: str) -> DataFrame:
    """Add the rows of ``feed`` to the history in ``table``; late rows take their place, and known ones change nothing.

    ``location`` is a new folder for the table's files.
    """
    versions = spark.table(table).select(L.VERSION_COLUMNS).unionByName(L.feed_versions(feed))
    return switch_table(L.version_history(versions), table, location)


def loan_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every loan and the time during which it applied, as a catalog table."""
    ensure_database(spark, DATABASE)
    versions = L.loan_versions(load(spark, root, "loans"), load(spark, root, "loan_feed", L.FEED_SCHEMA))
    return switch_table(L.version_history(versions), f"{DATABASE}.loan_history", run_folder(spark, "loan_history"))


LOAN_VERSION_HISTORY_SQL = """
WITH v AS (SELECT loan_id, funded_amnt, paid_amnt, addr_state, 'batch' AS source, NULL::TIMESTAMPTZ AS valid_from FROM loans
           UNION
           SELECT loan_id, funded_amnt, paid_amnt, addr_state, 'stream ' || writer, event_time FROM loan_feed)
SELECT loan_id, CAST(row_number() OVER w AS INTEGER) AS version, funded_amnt, paid_amnt, addr_state, source, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY loan_id ORDER BY valid_from NULLS FIRST, paid_amnt NULLS FIRST, source, funded_amnt, addr_state NULLS FIRST)
"""
