"""File and catalog readers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return os.path.join(root, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet file or folder; with ``schema`` the columns are bound and typed as declared."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table, qualified (``db.t``) or not."""
    return spark.read.table(name)


def read_table_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A table stored at a location, read by that location."""
    return spark.read.format(fmt).load(path)


def read_path_sql(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Query files in SQL without registering them: ``SELECT * FROM fmt.`path```."""
    return spark.sql(f"SELECT * FROM {fmt}.`{path}`")


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, sep: str = ",", multi_line: bool = False) -> DataFrame:
    """CSV with a header line, bound by position to a declared schema.

    Header names are ignored; values that do not fit their declared type become
    null (permissive mode). No inference pass runs over the data. A quote inside a
    quoted field is written twice. ``multi_line`` allows line breaks there too, at
    the price of one task per file.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(path)
    )


def read_csv_inferred(
    spark: SparkSession, path: str, sep: str = ",", sampling_ratio: float = 1.0, multi_line: bool = False
) -> DataFrame:
    """CSV with a header line and types inferred from the data.

    Inference costs one extra pass over the rows it samples; the default
    reads them all so every value fits its inferred type. Quotes and
    ``multi_line`` are as in :func:`read_csv_typed`.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .csv(path)
    )


def empty_as_null(df: DataFrame) -> DataFrame:
    """Text columns with null for the empty string; delimited text cannot tell the two apart."""
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema])
