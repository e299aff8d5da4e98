"""Mix sources to target weights by repeating or leaving out documents.

Each source has a target number of words. Its repetition rate is that target
over its own size; every document is taken floor(rate) times, and once more
with a probability equal to the fraction. The draw hashes the document's id,
so reruns and retried tasks agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in order of their names, again and again
BUDGET = 1.5  # words of the mix, as a multiple of all words
LIMIT = 2.0  # most repetitions of a source


def word_count(text: Column | str) -> Column:
    """Words of a text (0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, limit: float = LIMIT
) -> DataFrame:
    """``source``, ``source_size``, ``target`` from rows ``source``, ``size``; null is a source too, the last in order.

    ``budget`` times all words are shared out by weight. No target exceeds
    ``limit`` times its source; what a full source cannot take is shared by the
    others, again by weight. A full source is one whose limit per unit of
    weight lies below the common level, so sorting by that finds the level.
    """
    by_name, by_level = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("level", "at")
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.col("source_size") * F.lit(float(limit))
    return (
        sums.withColumn("at", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(turn, F.col("at") % len(weights) + 1))
        .withColumn("level", full / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * budget - (F.sum(full).over(by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - full))
        .withColumn("common", F.col("left") / F.sum("weight").over(after))
        .withColumn("common", F.max(F.when(F.col("common") <= F.col("level"), F.col("common"))).over(everything))
        .select("source", "source_size", F.least(full, F.coalesce(F.col("common") * F.col("weight"), full)).alias("target"))
    )  # the windows see one row for each source


def copies(rate: Column, key: Column, seed: int = 0) -> Column:
    """How often to take a document: floor(rate) times, and once more with the fraction's probability."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, limit: float = LIMIT, seed: int = 0
) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``, ``source``, ...) with ``size``, ``source_size``, ``target``, ``copies``.

    Input columns of those four names are replaced. The targets are written to
    the shared folder first, so that Spark knows their size and broadcasts them
    only if they are small.
    """
    names = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    docs = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct(*names).alias("_row"))
    at = run_folder(docs.sparkSession, "mix_targets")
    source_targets(docs.select("source", "size"), weights, budget, limit).withColumnRenamed("source", "_source").write.parquet(at)
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    return (
        docs.join(docs.sparkSession.read.parquet(at), F.col("source").eqNullSafe(F.col("_source")))
        .select(*[F.col("_row").getField(n).alias(n) for n in names], "size", "source_size", "target", copies(rate, F.col("doc_id"), seed).alias("copies"))
    )


def mix(docs: DataFrame, **plan) -> DataFrame:
    """The mixed corpus: each document as often as :func:`plan_mix` says, with the columns of ``docs``."""
    names = docs.columns
    whole = docs.select("doc_id", "text", "source", F.struct("*").alias("_row"))
    repeated = plan_mix(whole, **plan).where("copies > 0").select(F.explode(F.array_repeat("_row", F.col("copies"))).alias("_row"))
    return repeated.select(*[F.col("_row").getField(n).alias(n) for n in names])
