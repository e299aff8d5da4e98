"""Runnable jobs: each reads the named tables from a folder, runs a report and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` is the folder holding one
Parquet table per name (``root/<name>.parquet``). Report jobs write to a fixed
output folder per job under the shared checkpoint folder (a rerun replaces it);
table loads and streams use a new run folder per run.

Constants named ``*_SQL`` beside a job state its result in DuckDB's SQL over
the same tables (registered as views under their names); the test suite runs
both and compares them.
"""
