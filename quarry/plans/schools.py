"""School-registry load and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import asc, desc, first_n_per_group

# The registry columns kept for analysis, in this order.
REGISTRY_COLUMNS = [
    "CODLOCAL", "CEN_EDU", "D_NIV_MOD", "D_FORMA", "D_COD_CAR", "D_TIPSSEXO", "D_GESTION",
    "D_GES_DEP", "DIRECTOR", "TELEFONO", "EMAIL", "PAGWEB", "DIR_CEN", "CEN_POB", "DAREACENSO",
    "D_DPTO", "D_PROV", "D_DIST", "D_REGION", "NLAT_IE", "NLONG_IE", "CODOOII", "D_DREUGEL",
    "D_COD_TUR", "ESTADO", "TALUM_HOM", "TALUM_MUJ", "TDOCENTE", "TSECCION",
]


def _sum_or_zero(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def enrolment_by_department(schools: DataFrame) -> DataFrame:
    """Per department: services, distinct buildings, boys, girls and teachers."""
    return schools.groupBy("D_DPTO").agg(
        F.count(F.lit(1)).alias("services"),
        F.count_distinct("CODLOCAL").alias("buildings"),
        _sum_or_zero("TALUM_HOM").alias("boys"),
        _sum_or_zero("TALUM_MUJ").alias("girls"),
        _sum_or_zero("TDOCENTE").alias("teachers"),
    )


def pupils() -> F.Column:
    """Boys plus girls, a missing part counting 0; null only when both are missing."""
    h, m = F.col("TALUM_HOM"), F.col("TALUM_MUJ")
    return F.when(h.isNull() & m.isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(h, F.lit(0)) + F.coalesce(m, F.lit(0))
    )


def largest_per_department(schools: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` services with most pupils in each department (ties by service code)."""
    df = schools.select("D_DPTO", "COD_MOD", "CEN_EDU", pupils().alias("pupils"))
    return first_n_per_group(df, ["D_DPTO"], [desc("pupils"), asc("COD_MOD")], k)
