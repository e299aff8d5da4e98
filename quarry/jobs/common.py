"""Table loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.session import pin_utc
from quarry.sources import read_parquet, table_path


def load(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Table ``name`` from ``root``, with calendar functions pinned to UTC."""
    pin_utc(spark)
    return read_parquet(spark, table_path(root, name), schema)


def sql_round(expr: str, places: int) -> str:
    """DuckDB SQL for rounding a double half away from zero at its shortest decimal form.

    Spark rounds a double through its shortest decimal text (35.105 -> 35.11,
    0.8302499999999999 -> 0.8302), so the statement rounds that text as a decimal.
    """
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE)"
