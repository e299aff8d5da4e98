"""The loan book fed by a batch seed and concurrent tagged writers.

Each origin has its own table and folder: the seed table and one table per
writer, each writer with its own checkpoint. The loan book is a view over
their union, so concurrent commits never hide each other's files.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.loans import BOOK_SCHEMA, FEED_SCHEMA, tag_feed, tag_seed
from quarry.sinks import drop_tables, ensure_database
from quarry.streaming.core import (
    EVERY_5_SECONDS,
    align_to,
    read_stream_files,
    read_stream_table,
    running_count,
    stream_to_table,
)

WRITERS = ("A", "B")


@dataclass(frozen=True)
class LoanBook:
    """Where a loan book lives: a database, a storage folder and a checkpoint folder."""

    database: str
    storage: str
    checkpoints: str
    writers: Sequence[str] = WRITERS

    @property
    def seed_table(self) -> str:
        return f"{self.database}.loans_seed"

    def writer_table(self, writer: str) -> str:
        return f"{self.database}.loans_stream_{writer.lower()}"

    @property
    def view(self) -> str:
        return f"{self.database}.loan_book"

    @property
    def members(self) -> list[str]:
        return [self.seed_table, *[self.writer_table(w) for w in self.writers]]


def write_seed(spark: SparkSession, book: LoanBook, loans: DataFrame, load_time: dt.datetime | None = None) -> None:
    """Replace the seed table with the tagged seed rows (origin tag and one load instant)."""
    ensure_database(spark, book.database)
    (
        tag_seed(loans, load_time)
        .write.mode("overwrite")
        .format("parquet")
        .option("path", os.path.join(book.storage, "seed"))
        .saveAsTable(book.seed_table)
    )


def restore_seed(spark: SparkSession, book: LoanBook) -> bool:
    """Put a stored seed back into the catalog as it is; false if the book's writers never started.

    Streams over the book know its files, so a seed written again would count as new rows.
    """
    started = spark._jvm.org.apache.hadoop.fs.Path(book.checkpoints)
    if not started.getFileSystem(spark._jsc.hadoopConfiguration()).exists(started):
        return False
    spark.catalog.createTable(book.seed_table, os.path.join(book.storage, "seed"), "parquet")
    return True


def start_writers(
    spark: SparkSession,
    book: LoanBook,
    feed_path: str | Mapping[str, str],
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start one checkpointed append stream per writer tag, reading the feed as it arrives.

    ``feed_path`` is one shared feed (each writer keeps its own rows) or a
    mapping from writer to that writer's own feed. A row of a writer that the
    book does not list stops the stream with an error; one without a writer is
    left out. ``max_files_per_trigger`` bounds a batch, also the first one.
    """
    ensure_database(spark, book.database)
    queries = []
    for w in book.writers:
        path = feed_path[w] if isinstance(feed_path, Mapping) else feed_path
        feed = read_stream_files(spark, path, FEED_SCHEMA, max_files_per_trigger=max_files_per_trigger)
        unlisted = F.raise_error(F.concat(F.lit("the loan book does not list writer "), "writer"))
        feed = feed.withColumn("writer", F.when(F.col("writer").isNull() | F.col("writer").isin(*book.writers), F.col("writer")).otherwise(unlisted))
        queries.append(
            stream_to_table(
                align_to(tag_feed(feed, w), BOOK_SCHEMA),
                book.writer_table(w),
                checkpoint=os.path.join(book.checkpoints, f"writer_{w}"),
                path=os.path.join(book.storage, f"stream_{w}"),
                trigger=trigger or EVERY_5_SECONDS,
            )
        )
    return queries


def publish_view(spark: SparkSession, book: LoanBook) -> DataFrame:
    """The loan-book view: seed plus every writer's rows, as committed so far.

    Publish it once the writers have started (their tables exist from their
    first start); reads through it always see the latest commits.
    """
    union = " UNION ALL ".join(f"SELECT * FROM {t}" for t in book.members)
    spark.sql(f"CREATE OR REPLACE VIEW {book.view} AS {union}")
    return spark.table(book.view)


def reset_catalog(spark: SparkSession, book: LoanBook) -> None:
    """Forget catalog entries of an earlier book with these names (their folders stay)."""
    ensure_database(spark, book.database)
    spark.sql(f"DROP VIEW IF EXISTS {book.view}")
    drop_tables(spark, book.members)


def read_book_stream(spark: SparkSession, book: LoanBook) -> DataFrame:
    """The loan book as a stream: every member table's existing rows, then its new ones."""
    streams = [read_stream_table(spark, t) for t in book.members]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    return union


def running_count_by_type(
    spark: SparkSession, book: LoanBook, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Continuously updated rows per origin tag over the loan book read as a stream."""
    return running_count(read_book_stream(spark, book), ["type"], out_path, checkpoint, trigger=trigger)
