"""Credit-risk jobs over the client portfolio (``credit_portfolio``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from quarry.jobs.common import load, sql_round
from quarry.plans import credit as C
from quarry.session import run_folder
from quarry.sources import empty_as_null, read_csv_typed

_COLS12 = (
    "ID, NIVEL_EDUCATIVO, SEXO, CATEGORIA_EMPLEO, EXPERIENCIA_LABORAL, ESTADO_CIVIL, EDAD, "
    "UTILIZACION_TARJETAS, NUMERO_ENTIDADES, \"DEFAULT\", PD, RPD"
)
_UNI = "'Estudios Universitarios'"
_TEC = "'Estudios Tecnicos'"


def load_portfolio(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read the portfolio file (header, 18 declared columns bound by position) and keep the 12 analytic ones."""
    return C.analytic_columns(read_csv_typed(spark, path, C.PORTFOLIO_SCHEMA, sep))


def load_portfolio_second_id(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The portfolio file in its other layout: the second column is the client's id, and experience is text."""
    fields = [StructField(f.name, StringType()) if f.name == "EXPERIENCIA_LABORAL" else f for f in C.PORTFOLIO_SCHEMA]
    rows = read_csv_typed(spark, path, StructType(fields), sep)
    return empty_as_null(rows.drop("ID").withColumnRenamed("ID_1", "ID"))


def portfolio(spark: SparkSession, root: str) -> DataFrame:
    """The 12 analytic portfolio columns from the stored table."""
    return C.analytic_columns(load(spark, root, "credit_portfolio", C.PORTFOLIO_SCHEMA))


def portfolio_risk_ceilings(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio with age and default-probability ceilings."""
    return C.risk_ceilings(portfolio(spark, root))


PORTFOLIO_RISK_CEILINGS_SQL = f"""
SELECT {_COLS12},
       {sql_round("CAST(EDAD AS DOUBLE) * CAST(1.05 AS DOUBLE)", 1)} AS EDAD_MAXIMA_ENDEUDAMIENTO,
       {sql_round("CAST(RPD AS DOUBLE) * CAST(1.08 AS DOUBLE)", 2)} AS PROBABILIDAD_MAXIMA_DEFAULT
FROM credit_portfolio
"""


def safest_older_clients(spark: SparkSession, root: str) -> DataFrame:
    """The five lowest-PD clients older than 35."""
    return C.safest_older(portfolio(spark, root))


SAFEST_OLDER_CLIENTS_SQL = f"""
SELECT {_COLS12} FROM credit_portfolio WHERE EDAD > 35 ORDER BY PD ASC NULLS LAST, ID LIMIT 5
"""


def safest_young_singles(spark: SparkSession, root: str) -> DataFrame:
    """The ten lowest-PD single clients under 35 with card use above 3."""
    return C.safest_young_singles(portfolio(spark, root))


SAFEST_YOUNG_SINGLES_SQL = f"""
SELECT {_COLS12} FROM credit_portfolio
WHERE ESTADO_CIVIL = 'SOLTERO' AND EDAD < 35 AND UTILIZACION_TARJETAS > 3
ORDER BY PD ASC NULLS LAST, ID LIMIT 10
"""


def mean_age_last_sex(spark: SparkSession, root: str) -> DataFrame:
    """Mean age of the sex group whose label sorts last."""
    return C.mean_age_last_group(portfolio(spark, root), "SEXO")


MEAN_AGE_LAST_SEX_SQL = """
SELECT SEXO, avg(EDAD) AS EDAD_PROMEDIO FROM credit_portfolio GROUP BY SEXO
ORDER BY SEXO DESC NULLS LAST LIMIT 1
"""


def segment_ranking_university(spark: SparkSession, root: str) -> DataFrame:
    """University-educated clients by PD, highest first."""
    return C.segment_ranking(portfolio(spark, root), C.UNIVERSITY)


SEGMENT_RANKING_UNIVERSITY_SQL = f"""
SELECT {_COLS12} FROM credit_portfolio WHERE NIVEL_EDUCATIVO = {_UNI}
ORDER BY PD DESC NULLS LAST, ID
"""


def segment_riskiest_university(spark: SparkSession, root: str) -> DataFrame:
    """The five highest-PD university-educated clients."""
    return C.segment_riskiest(portfolio(spark, root), C.UNIVERSITY)


SEGMENT_RISKIEST_UNIVERSITY_SQL = SEGMENT_RANKING_UNIVERSITY_SQL.rstrip() + " LIMIT 5\n"


def segment_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clients per education level."""
    return C.segment_headcount(portfolio(spark, root))


SEGMENT_HEADCOUNT_SQL = """
SELECT NIVEL_EDUCATIVO, count(DISTINCT ID) AS CANTIDAD_PERSONAS FROM credit_portfolio GROUP BY NIVEL_EDUCATIVO
"""


def segment_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Level and PD of the five highest and five lowest PD rows per main segment."""
    return C.segment_extremes(portfolio(spark, root))


_RANKED = f"""
SELECT NIVEL_EDUCATIVO, PD,
       row_number() OVER (PARTITION BY NIVEL_EDUCATIVO ORDER BY PD DESC, ID) AS hi,
       row_number() OVER (PARTITION BY NIVEL_EDUCATIVO ORDER BY PD ASC, ID) AS lo
FROM credit_portfolio WHERE NIVEL_EDUCATIVO IN ({_TEC}, {_UNI}) AND PD IS NOT NULL
"""
_EXTREMES = f"""
SELECT NIVEL_EDUCATIVO, PD FROM ({_RANKED}) WHERE hi <= 5
UNION ALL
SELECT NIVEL_EDUCATIVO, PD FROM ({_RANKED}) WHERE lo <= 5
"""
SEGMENT_EXTREMES_SQL = _EXTREMES


def segment_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Mean PD of each main segment beside the mean PD of its extreme sample."""
    return C.segment_comparison(portfolio(spark, root))


SEGMENT_COMPARISON_SQL = f"""
SELECT w.NIVEL_EDUCATIVO, w.PROMEDIO_PD_TOTAL, e.PROMEDIO_PD_TOP5 FROM
  (SELECT NIVEL_EDUCATIVO, avg(PD) AS PROMEDIO_PD_TOTAL FROM credit_portfolio
   WHERE NIVEL_EDUCATIVO IN ({_TEC}, {_UNI}) GROUP BY 1) w
LEFT JOIN (SELECT NIVEL_EDUCATIVO, avg(PD) AS PROMEDIO_PD_TOP5 FROM ({_EXTREMES}) GROUP BY 1) e
USING (NIVEL_EDUCATIVO)
"""


def stressed(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio rows with stressed age and PD and the variation flag."""
    return C.flag_variation(C.stress_portfolio(portfolio(spark, root)))


def portfolio_stress(spark: SparkSession, root: str) -> DataFrame:
    """Stress test of every portfolio row."""
    return stressed(spark, root)


_STRESS = f"""
SELECT ID, NIVEL_EDUCATIVO, SEXO, EDAD, PD, EDAD_MODF, PD_MODF,
       CAST(CASE WHEN EDAD_MODF - CAST(EDAD AS DOUBLE) >= 3 AND PD_MODF - CAST(PD AS DOUBLE) >= 0.05
            THEN 1 ELSE 0 END AS INTEGER) AS VARIACION
FROM (
  SELECT *, {sql_round("CAST(EDAD AS DOUBLE) + CAST(EDAD AS DOUBLE) * f", 2)} AS EDAD_MODF,
         CASE WHEN CAST(PD AS DOUBLE) <= 1 THEN {sql_round("CAST(PD AS DOUBLE) + CAST(PD AS DOUBLE) * f", 6)}
              ELSE {sql_round("CAST(PD AS DOUBLE)", 6)} END AS PD_MODF
  FROM (SELECT *, CAST(ID AS DOUBLE) * CAST(0.0001 AS DOUBLE) AS f FROM credit_portfolio))
"""
PORTFOLIO_STRESS_SQL = _STRESS


def stress_impact(spark: SparkSession, root: str) -> DataFrame:
    """Flagged rows of the stress test and their share of all rows."""
    return C.stress_impact(stressed(spark, root))


STRESS_IMPACT_SQL = f"""
SELECT count(*) FILTER (WHERE VARIACION = 1) AS flagged, count(*) AS total,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE VARIACION = 1)) / count(*) END AS share
FROM ({_STRESS})
"""


def segment_stress_share(spark: SparkSession, root: str) -> DataFrame:
    """Stress-test outcome per education level."""
    return C.segment_stress_share(stressed(spark, root))


SEGMENT_STRESS_SHARE_SQL = f"""
SELECT NIVEL_EDUCATIVO, count(*) AS total, count(*) FILTER (WHERE VARIACION = 1) AS flagged,
       (count(*) FILTER (WHERE VARIACION = 1)) / count(*) AS share
FROM ({_STRESS}) GROUP BY NIVEL_EDUCATIVO
"""


def portfolio_distinct_clients(spark: SparkSession, root: str) -> DataFrame:
    """The full portfolio with exact repeated rows removed."""
    return load(spark, root, "credit_portfolio", C.PORTFOLIO_SCHEMA).distinct()


PORTFOLIO_DISTINCT_CLIENTS_SQL = "SELECT DISTINCT * FROM credit_portfolio"


def credit_default_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Observed default rate beside mean PD per education level."""
    return C.default_rate_by_segment(load(spark, root, "credit_portfolio", C.PORTFOLIO_SCHEMA))


CREDIT_DEFAULT_RATE_BY_SEGMENT_SQL = """
SELECT NIVEL_EDUCATIVO, count(*) AS clients, avg("DEFAULT") AS default_rate, avg(PD) AS mean_pd
FROM (SELECT DISTINCT * FROM credit_portfolio) GROUP BY NIVEL_EDUCATIVO
"""


def portfolio_pd_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Predicted and observed defaults in ten equally large risk bands."""
    return C.pd_backtest(portfolio(spark, root), run_folder(spark, "pd_backtest"))


PORTFOLIO_PD_BACKTEST_SQL = """
WITH c AS (SELECT DISTINCT ID, PD, "DEFAULT" AS d FROM credit_portfolio WHERE PD IS NOT NULL AND NOT isnan(PD) AND "DEFAULT" IS NOT NULL),
     p AS (SELECT *, row_number() OVER (ORDER BY PD, ID) - 1 AS p, count(*) OVER () AS n FROM c)
SELECT CAST(10 * p // n + 1 AS INTEGER) AS band, count(*) AS clients, min(PD) AS min_pd, max(PD) AS max_pd, avg(CAST(PD AS DOUBLE)) AS mean_pd,
       count(*) FILTER (d = 1) AS defaults, count(*) FILTER (d = 1) / count(*) AS default_rate
FROM p GROUP BY 1
"""


def portfolio_pd_recalibration(spark: SparkSession, root: str) -> DataFrame:
    """Every client's PD, corrected by the defaults observed."""
    return C.recalibrated_pd(portfolio(spark, root))
