"""Parquet folders, catalog tables, databases and views."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def rebalanced(df: DataFrame) -> DataFrame:
    """Ask adaptive execution for evenly sized output partitions (no tiny or huge files)."""
    return df.hint("rebalance")


def overwrite_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = False
) -> None:
    """Replace a Parquet dataset; a rerun leaves one copy.

    ``partition_by`` lays files out by column value so later filters prune
    folders; ``rebalance`` evens out file sizes for large outputs.
    """
    w = (rebalanced(df) if rebalance else df).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Add rows to a Parquet dataset; a rerun adds them again."""
    df.write.mode("append").parquet(path)


def save_table(
    df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None, rebalance: bool = False
) -> None:
    """Create or replace a catalog table; managed, or stored at ``path`` when given."""
    w = (rebalanced(df) if rebalance else df).write.format(fmt).mode("overwrite")
    if path is not None:
        w = w.option("path", path)
    w.saveAsTable(name)


def switch_table(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Write ``df`` to the new folder ``folder``, then point catalog table ``name`` at it.

    An existing table changes in one catalog step: readers find the old rows or
    the new ones, never none, and running queries keep the old files, which
    stay where they are. ``df`` may read the table itself. New columns or types take two steps,
    between which the table is missing.
    """
    spark = df.sparkSession
    df.write.parquet(folder)
    written = spark.read.parquet(folder).schema
    if spark.catalog.tableExists(name):
        if [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in written]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        drop_tables(spark, [name])
    return spark.catalog.createTable(name, folder, "parquet")


def save_table_path(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a table stored at a path."""
    df.write.format(fmt).mode("overwrite").save(path)


def create_table_as(
    spark: SparkSession, name: str, query: str, fmt: str = "parquet", location: str | None = None
) -> DataFrame:
    """``CREATE TABLE name USING fmt AS query``; fails, leaving it untouched, if ``name`` exists."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {name} USING {fmt}{where} AS {query}")
    return spark.table(name)


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create a database if missing, leaving the session's current database as it is."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def use_database(spark: SparkSession, name: str) -> None:
    """Create a database if missing and make it current."""
    ensure_database(spark, name)
    spark.catalog.setCurrentDatabase(name)


def drop_tables(spark: SparkSession, names: Sequence[str]) -> None:
    """Idempotent drop of catalog tables."""
    for n in names:
        spark.sql(f"DROP TABLE IF EXISTS {n}")


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Register DataFrames as session views under the given names and run SQL over them."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)


def share_view(df: DataFrame, name: str) -> str:
    """Expose a relation to other sessions of the same application; returns its qualified name."""
    df.createOrReplaceGlobalTempView(name)
    db = df.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return f"{db}.{name}"


def publish_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], root: str, concurrency: int = 4
) -> DataFrame:
    """Write each report to ``root/<name>`` (replacing it) and return ``(report, row_count)``.

    The reports are independent jobs, so up to ``concurrency`` of them are
    submitted at once and their stages share the executors. The counts are
    read back from the written folders, so they are what landed on storage.
    """
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        writes = [
            pool.submit(overwrite_parquet, frame, os.path.join(root, name)) for name, frame in reports.items()
        ]
        for w in writes:
            w.result()
    counts = [
        spark.read.parquet(os.path.join(root, name))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("report"), "row_count")
        for name in reports
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def is_stored_in(spark: SparkSession, name: str, folder: str) -> bool:
    """Whether catalog table ``name`` exists and its files lie in ``folder``."""
    if not spark.catalog.tableExists(name):
        return False
    place = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return place is not None and folder.split(":")[-1].rstrip("/") + "/" in place["data_type"].split(":")[-1] + "/"
