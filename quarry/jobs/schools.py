"""School-registry jobs (``schools``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.jobs.common import load
from quarry.plans import schools as K
from quarry.sinks import drop_tables, save_table, use_database
from quarry.sources import read_csv_inferred


def load_registry(
    spark: SparkSession,
    path: str,
    database: str = "schools_db",
    table: str = "colegios",
    location: str | None = None,
    columns: list[str] | None = None,
    sep: str = ";",
) -> DataFrame:
    """Registry file (header, inferred types) -> catalog table of the analytic columns, recreated each run."""
    raw = read_csv_inferred(spark, path, sep=sep)
    use_database(spark, database)
    name = f"{database}.{table}"
    drop_tables(spark, [name])
    save_table(raw.select(*(columns or K.REGISTRY_COLUMNS)), name, path=location)
    return spark.table(name)


def school_enrolment_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Per department: services, buildings, pupils by sex and teachers."""
    return K.enrolment_by_department(load(spark, root, "schools"))


SCHOOL_ENROLMENT_BY_DEPARTMENT_SQL = """
SELECT D_DPTO, count(*) AS services, count(DISTINCT CODLOCAL) AS buildings,
       CAST(coalesce(sum(TALUM_HOM), 0) AS BIGINT) AS boys,
       CAST(coalesce(sum(TALUM_MUJ), 0) AS BIGINT) AS girls,
       CAST(coalesce(sum(TDOCENTE), 0) AS BIGINT) AS teachers
FROM schools GROUP BY D_DPTO
"""


def school_largest_per_department(spark: SparkSession, root: str) -> DataFrame:
    """The three services with most pupils in each department."""
    return K.largest_per_department(load(spark, root, "schools"))


SCHOOL_LARGEST_PER_DEPARTMENT_SQL = """
SELECT D_DPTO, COD_MOD, CEN_EDU, pupils FROM (
  SELECT *, row_number() OVER (PARTITION BY D_DPTO ORDER BY pupils DESC NULLS LAST, COD_MOD) AS rn FROM (
    SELECT D_DPTO, COD_MOD, CEN_EDU,
           CAST(CASE WHEN TALUM_HOM IS NULL AND TALUM_MUJ IS NULL THEN NULL
                ELSE coalesce(TALUM_HOM, 0) + coalesce(TALUM_MUJ, 0) END AS INTEGER) AS pupils
    FROM schools))
WHERE rn <= 3
"""
