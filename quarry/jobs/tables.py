"""Building tables from tuples held locally or in a distributed collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.jobs.common import load
from quarry.sources import from_rdd


def rows_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Store receipts turned into plain tuples and rebuilt as a table with a declared schema.

    The tuples stay distributed (an RDD), so the rebuild scales with the table.
    """
    receipts = load(spark, root, "store_receipts")
    tuples = receipts.rdd.map(tuple)
    return from_rdd(tuples, receipts.schema)


ROWS_TO_TABLE_SQL = "SELECT * FROM store_receipts"
