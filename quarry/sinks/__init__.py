"""Writers and catalog operations."""

from quarry.sinks.writers import (
    append_parquet,
    create_table_as,
    drop_tables,
    ensure_database,
    is_stored_in,
    overwrite_parquet,
    publish_reports,
    save_table,
    save_table_path,
    share_view,
    sql_over_views,
    switch_table,
    use_database,
)

__all__ = [
    "append_parquet",
    "create_table_as",
    "drop_tables",
    "ensure_database",
    "is_stored_in",
    "overwrite_parquet",
    "publish_reports",
    "save_table",
    "save_table_path",
    "share_view",
    "sql_over_views",
    "switch_table",
    "use_database",
]
