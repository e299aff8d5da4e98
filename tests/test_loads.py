"""Text-file loads: stored tables written out as delimited files and read back by the load jobs."""

from __future__ import annotations

import os

from duck_sql import rows_key

from quarry.jobs.credit import load_portfolio, portfolio
from quarry.jobs.sales import load_ticket_lines, ticket_lines
from quarry.jobs.schools import load_registry
from quarry.plans.schools import REGISTRY_COLUMNS


def write_text(df, path, sep):
    df.write.option("header", True).option("sep", sep).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(path)
    return path


def test_portfolio_file_round_trip(spark, data_dir, tmp):
    for scale in ("sf0.01", "odd"):
        root = os.path.join(data_dir, scale)
        raw = spark.read.parquet(os.path.join(root, "credit_portfolio.parquet"))
        loaded = load_portfolio(spark, write_text(raw, os.path.join(tmp, scale), ";"))
        assert loaded.columns == portfolio(spark, root).columns
        assert rows_key(loaded.collect()) == rows_key(portfolio(spark, root).collect())


def test_ticket_lines_file_round_trip(spark, sf001, tmp):
    raw = spark.read.parquet(os.path.join(sf001, "ticket_lines.parquet"))
    loaded = load_ticket_lines(spark, write_text(raw, os.path.join(tmp, "t"), ","))
    assert loaded.dtypes == ticket_lines(spark, sf001).dtypes
    assert rows_key(loaded.collect()) == rows_key(raw.collect())


def test_registry_load_recreates_its_table(spark, sf001, tmp):
    raw = spark.read.parquet(os.path.join(sf001, "schools.parquet"))
    path = write_text(raw, os.path.join(tmp, "s"), ";")
    first = load_registry(spark, path, "tests_schools", "registry", location=os.path.join(tmp, "t1"))
    again = load_registry(spark, path, "tests_schools", "registry", location=os.path.join(tmp, "t2"))
    assert first.columns == again.columns == REGISTRY_COLUMNS
    assert again.count() == raw.count()
    types = dict(again.dtypes)
    assert types["CODLOCAL"] == "int" and types["NLAT_IE"] == "double" and types["CEN_EDU"] == "string"
    names = {r.CEN_EDU for r in again.select("CEN_EDU").collect()}
    assert names == {r.CEN_EDU for r in raw.select("CEN_EDU").collect()}
