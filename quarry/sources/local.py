"""Tables from local rows or from a distributed collection of tuples."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_rows(
    spark: SparkSession, rows: Iterable, schema: StructType | Sequence[str] | None = None
) -> DataFrame:
    """A table from tuples or ``Row`` objects, with column names or a full schema.

    With only names, types are inferred from the Python values (quoted digits stay strings).
    """
    return spark.createDataFrame(list(rows), schema=schema)


def from_rdd(rdd: RDD, schema: StructType | Sequence[str]) -> DataFrame:
    """A table from an RDD of tuples, naming columns or declaring the schema."""
    if isinstance(schema, StructType):
        return rdd.toDF(schema)
    return rdd.toDF(list(schema))
