"""Weighted rendezvous sharding: each key goes to the shard with the highest score for it.

A shard's score for a key depends on that key and shard alone, so a new shard
only takes keys into itself and a removed one only gives its own away. Every
row then gets a gapless position within its shard, so that shards can be read
in order or split into files of equal length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PER_RUN = 100_000  # rows of a shard that are numbered together


def rendezvous_shard(key: Column | str, weights: int | Sequence[float]) -> Column:
    """The shard (from 0) of each key; ``weights`` gives their shares, or how many equal ones there are.

    Equal keys share a shard. All null keys do as well.
    """
    weights = [1.0] * weights if isinstance(weights, int) else [float(w) for w in weights]
    if not weights or min(weights) <= 0:
        raise ValueError("shards need positive weights")
    key = F.col(key) if isinstance(key, str) else key
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(w).alias("weight")) for i, w in enumerate(weights)])

    def score(shard: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, shard["shard"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-shard["weight"] / F.ln(draw)).alias("score"), shard["shard"].alias("shard"))

    return F.array_max(F.transform(shards, score))["shard"]


def number_in_shards(rows: DataFrame, shard: str, order: Sequence[Column | str], name: str = "slot", per_run: int = PER_RUN) -> DataFrame:
    """Add ``name``: positions 0, 1, ... within each shard, without gaps.

    The rows of a shard are numbered in runs of about ``per_run`` rows, dealt by
    a hash of the ``order`` columns, each run after the ones before it. Rows equal in those
    columns are interchangeable. ``order`` must determine a row well enough to
    spread the rows; a column called ``name`` is replaced, all others are kept whatever their names.
    """
    largest = rows.groupBy(shard).count().agg(F.max("count")).first()[0] or 1
    names, keys = [c for c in rows.columns if c != name], [f"_key{i}" for i in range(len(order))]
    sorted_by = [F.col(c) if isinstance(c, str) else c for c in order]
    rows = rows.select(
        F.struct(*names).alias("_row"), F.col(shard).alias("_shard"), F.pmod(F.xxhash64(*order), F.lit(-(-largest // per_run))).alias("_run"),
        *[c.alias(k) for c, k in zip(sorted_by, keys)],
    )
    lengths = rows.groupBy(F.col("_shard").alias("_in"), F.col("_run").alias("_of")).agg(F.count("*").alias("_rows"))
    before = lengths.withColumn("_before", F.sum("_rows").over(Window.partitionBy("_in").orderBy("_of")) - F.col("_rows")).drop("_rows")
    numbered = rows.withColumn("_at", F.row_number().over(Window.partitionBy("_shard", "_run").orderBy(*keys)) - 1)
    placed = numbered.join(F.broadcast(before), F.col("_shard").eqNullSafe(F.col("_in")) & (F.col("_run") == F.col("_of")))  # a small row for each run
    return placed.select(*[F.col("_row").getField(n).alias(n) for n in names], (F.col("_at") + F.col("_before")).alias(name))
