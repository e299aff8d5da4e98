"""Credit-risk reports over a client portfolio with a probability of default (PD)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, LongType, StringType, StructField, StructType

from quarry.functions import round_half_up, widen
from quarry.operators import asc, desc, extremes, positions, top_k

# The portfolio file's 18 columns, in file order, as its source declares them.
PORTFOLIO_SCHEMA = StructType(
    [
        StructField("ID", LongType()),
        StructField("ID_1", LongType()),
        StructField("NIVEL_EDUCATIVO", StringType()),
        StructField("SEXO", StringType()),
        StructField("CATEGORIA_EMPLEO", StringType()),
        StructField("EXPERIENCIA_LABORAL", IntegerType()),
        StructField("ESTADO_CIVIL", StringType()),
        StructField("EDAD", IntegerType()),
        StructField("UTILIZACION_TARJETAS", IntegerType()),
        StructField("NUMERO_ENTIDADES", StringType()),
        StructField("DEFAULT", IntegerType()),
        StructField("NUM_ENT_W", FloatType()),
        StructField("EDUC_W", FloatType()),
        StructField("EXP_LAB_W", FloatType()),
        StructField("EDAD_W", FloatType()),
        StructField("UTIL_TC_W", FloatType()),
        StructField("PD", FloatType()),
        StructField("RPD", FloatType()),
    ]
)

UNIVERSITY = "Estudios Universitarios"
TECHNICAL = "Estudios Tecnicos"
# The two main education segments compared by the segment reports.
MAIN_SEGMENTS = (TECHNICAL, UNIVERSITY)


def drop_by_suffix(df: DataFrame, suffix: str = "_W") -> DataFrame:
    """Remove every column whose name ends with ``suffix``."""
    return df.drop(*[c for c in df.columns if c.endswith(suffix)])


def analytic_columns(portfolio: DataFrame) -> DataFrame:
    """The 12 analytic columns: drop the spare id and the weight columns."""
    return drop_by_suffix(portfolio.drop("ID_1"), "_W")


def risk_ceilings(df: DataFrame, age_factor: float = 1.05, pd_factor: float = 1.08) -> DataFrame:
    """Age ceiling ``round(1.05 * EDAD, 1)`` and default ceiling ``round(1.08 * RPD, 2)``."""
    return df.withColumns(
        {
            "EDAD_MAXIMA_ENDEUDAMIENTO": round_half_up(widen("EDAD") * F.lit(age_factor), 1),
            "PROBABILIDAD_MAXIMA_DEFAULT": round_half_up(widen("RPD") * F.lit(pd_factor), 2),
        }
    )


def safest_older(df: DataFrame, age: int = 35, k: int = 5) -> DataFrame:
    """The ``k`` lowest-PD clients older than ``age`` (ties by ID)."""
    return top_k(df.filter(F.col("EDAD") > age), [asc("PD"), asc("ID")], k)


def safest_young_singles(df: DataFrame, age: int = 35, uses: int = 3, k: int = 10) -> DataFrame:
    """The ``k`` lowest-PD single (exactly 'SOLTERO') clients under ``age`` with card use above ``uses``."""
    keep = (F.col("ESTADO_CIVIL") == "SOLTERO") & (F.col("EDAD") < age) & (F.col("UTILIZACION_TARJETAS") > uses)
    return top_k(df.filter(keep), [asc("PD"), asc("ID")], k)


def mean_age_last_group(df: DataFrame, key: str = "SEXO") -> DataFrame:
    """Mean age of the group whose label sorts last (null lowest); chosen by label, not by mean."""
    return top_k(df.groupBy(key).agg(F.avg("EDAD").alias("EDAD_PROMEDIO")), [desc(key)], 1)


def segment_ranking(df: DataFrame, segment: str = UNIVERSITY, cols: Sequence[str] | None = None) -> DataFrame:
    """One education level by PD descending (nulls last), then ID."""
    out = df.filter(F.col("NIVEL_EDUCATIVO") == segment).orderBy(desc("PD"), asc("ID"))
    return out.select(*cols) if cols else out


def segment_riskiest(df: DataFrame, segment: str = UNIVERSITY, k: int = 5) -> DataFrame:
    """The ``k`` highest-PD rows of one education level."""
    return top_k(df.filter(F.col("NIVEL_EDUCATIVO") == segment), [desc("PD"), asc("ID")], k)


def segment_headcount(df: DataFrame) -> DataFrame:
    """Distinct non-null client ids per education level."""
    return df.groupBy("NIVEL_EDUCATIVO").agg(F.count_distinct("ID").alias("CANTIDAD_PERSONAS"))


def segment_extremes(df: DataFrame, segments: Sequence[str] = MAIN_SEGMENTS, k: int = 5) -> DataFrame:
    """Level and PD of the ``k`` highest and ``k`` lowest PD rows in each segment (null PD ignored)."""
    rows = df.filter(F.col("NIVEL_EDUCATIVO").isin(list(segments)) & F.col("PD").isNotNull())
    return extremes(rows, "PD", k, tie=[asc("ID")], keys=["NIVEL_EDUCATIVO"]).select("NIVEL_EDUCATIVO", "PD")


def segment_comparison(df: DataFrame, segments: Sequence[str] = MAIN_SEGMENTS, k: int = 5) -> DataFrame:
    """Mean PD of each whole segment beside the mean PD of its extreme sample."""
    whole = (
        df.filter(F.col("NIVEL_EDUCATIVO").isin(list(segments)))
        .groupBy("NIVEL_EDUCATIVO")
        .agg(F.avg("PD").alias("PROMEDIO_PD_TOTAL"))
    )
    sample = (
        segment_extremes(df, segments, k)
        .groupBy("NIVEL_EDUCATIVO")
        .agg(F.avg("PD").alias("PROMEDIO_PD_TOP5"))
    )
    return whole.join(F.broadcast(sample), "NIVEL_EDUCATIVO", "left")


def stress_portfolio(df: DataFrame, step: float = 0.0001) -> DataFrame:
    """Stress age and PD in proportion to the client id, f = ID * step.

    ``EDAD_MODF = round(EDAD + EDAD * f, 2)``; ``PD_MODF = round(PD + PD * f, 6)``
    when the input PD is at most 1, else ``round(PD, 6)`` (not clamped).
    """
    f = widen("ID") * F.lit(step)
    age = widen("EDAD")
    pd = widen("PD")
    return df.select(
        "ID",
        "NIVEL_EDUCATIVO",
        "SEXO",
        "EDAD",
        "PD",
        F.round(age + age * f, 2).alias("EDAD_MODF"),
        F.when(pd <= 1, F.round(pd + pd * f, 6)).otherwise(F.round(pd, 6)).alias("PD_MODF"),
    )


def flag_variation(stressed: DataFrame, age_delta: float = 3.0, pd_delta: float = 0.05) -> DataFrame:
    """``VARIACION`` = 1 when the age moved by at least ``age_delta`` and PD by at least ``pd_delta``."""
    moved = ((F.col("EDAD_MODF") - widen("EDAD")) >= age_delta) & (
        (F.col("PD_MODF") - widen("PD")) >= pd_delta
    )
    return stressed.withColumn("VARIACION", F.when(moved, 1).otherwise(0).cast("int"))


def stress_impact(flagged: DataFrame) -> DataFrame:
    """One row: flagged rows, all rows and the flagged share (null when there are no rows)."""
    return flagged.agg(
        F.count_if(F.col("VARIACION") == 1).alias("flagged"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("share", F.try_divide(F.col("flagged"), F.col("total")))


def segment_stress_share(flagged: DataFrame) -> DataFrame:
    """Per education level: rows, flagged rows and flagged share."""
    return (
        flagged.groupBy("NIVEL_EDUCATIVO")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("VARIACION") == 1).alias("flagged"))
        .withColumn("share", F.try_divide(F.col("flagged"), F.col("total")))
    )


def default_rate_by_segment(portfolio: DataFrame) -> DataFrame:
    """Distinct clients, observed default rate and mean PD per education level."""
    return (
        portfolio.distinct()
        .groupBy("NIVEL_EDUCATIVO")
        .agg(
            F.count(F.lit(1)).alias("clients"),
            F.avg("DEFAULT").alias("default_rate"),
            F.avg("PD").alias("mean_pd"),
        )
    )


def pd_backtest(portfolio: DataFrame, folder: str, bands: int = 10) -> DataFrame:
    """Predicted beside observed defaults in ``bands`` equally large groups of clients, from the safest on.

    A client counts once. Clients without a PD or a known outcome are left out.
    Equal PDs are ordered by client number, so the bands do not depend on the
    order of the rows. ``folder`` is a new folder for the ordered clients.
    """
    known = portfolio.where("PD IS NOT NULL AND NOT isnan(PD) AND DEFAULT IS NOT NULL").select("ID", "PD", "DEFAULT").dropDuplicates(["ID"])
    placed = positions(known, ["PD", "ID"], folder)
    band = F.expr(f"cast(position * {bands} div count + 1 AS int)")
    return (
        placed.crossJoin(F.broadcast(placed.agg(F.count("*").alias("count")))).groupBy(band.alias("band"))  # one row
        .agg(
            F.count("*").alias("clients"), F.min("PD").alias("min_pd"), F.max("PD").alias("max_pd"), F.avg("PD").alias("mean_pd"),
            F.count_if(F.col("DEFAULT") == 1).alias("defaults"),
        )
        .withColumn("default_rate", F.col("defaults") / F.col("clients"))
    )


def recalibrated_pd(portfolio: DataFrame) -> DataFrame:
    """Each client's PD beside the rate at which clients of such PDs defaulted, in the same order of risk.

    The rates are the least-squares fit that never falls as the PD rises. A client counts once; those without a
    PD are left out. The fit learns from clients with outcome 0 or 1; a PD that none of them has takes the rate of the next
    lower one, or else of the lowest. Without any outcome, all rates are null. Clients are reduced to one row for each PD
    before the fit, whose steps (for n clients, some n^(2/3) at most) are all that leaves the executors.
    """
    clients = portfolio.where("PD IS NOT NULL AND NOT isnan(PD)").select("ID", "PD", "DEFAULT").dropDuplicates(["ID"])
    known = clients.where("DEFAULT IN (0, 1)").groupBy(F.col("PD").cast("double").alias("features"))
    known = known.agg(F.avg("DEFAULT").alias("label"), F.count("*").cast("double").alias("weight"))
    if known.isEmpty():
        return clients.withColumn("calibrated_pd", F.lit(None).cast("double"))
    fitted = IsotonicRegression(weightCol="weight").fit(known)
    lowest, rates = fitted.boundaries.toArray(), fitted.predictions.toArray()

    @F.arrow_udf("double")
    def rate(pd: pa.Array) -> pa.Array:
        return pa.array(rates[np.maximum(np.searchsorted(lowest, np.asarray(pd), "right") - 1, 0)])

    return clients.withColumn("calibrated_pd", rate(F.col("PD").cast("double")))
