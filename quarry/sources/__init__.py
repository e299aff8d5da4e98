"""Readers: files, catalog tables, JDBC databases and local rows."""

from quarry.sources.files import (
    empty_as_null,
    read_csv_inferred,
    read_csv_typed,
    read_parquet,
    read_path_sql,
    read_table,
    read_table_path,
    table_path,
)
from quarry.sources.local import from_rdd, from_rows
from quarry.sources.quoted import read_quoted_text

__all__ = [
    "empty_as_null",
    "from_rdd",
    "from_rows",
    "read_csv_inferred",
    "read_csv_typed",
    "read_parquet",
    "read_path_sql",
    "read_quoted_text",
    "read_table",
    "read_table_path",
    "table_path",
]
