"""Consecutive zero-based row positions without a single-task window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the order key is cut into ranges at approximate quantiles (a small,
mergeable sketch; only the cut points reach the driver). Each row's range is a
deterministic function of the row, so every branch of the plan agrees on it
however often it is recomputed. Rows are numbered inside their range by a
window partitioned on the range, the per-range row counts (one row per range)
are prefix-summed, and those offsets are broadcast back.

A key value that covers several quantile steps (a hot key) gets special care:
its exact copies are first collapsed into one weighted record (map-side, so a
huge group of copies never meets in one task), its distinct rows are spread
over as many sub-ranges as it covers by a hash of the row, and weighted
records are expanded back into rows in chunks spread across tasks. Rows tied
on the key are interchangeable, so the block they occupy is the same
whichever order they are numbered in.
"""

from __future__ import annotations

from collections import Counter

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

EXPAND_CHUNK = 1_000_000  # rows generated per task when a collapsed group is expanded


def row_ordinal(
    df: DataFrame,
    order_col: str,
    name: str = "ordinal",
    partitions: int | None = None,
    expand_chunk: int = EXPAND_CHUNK,
) -> DataFrame:
    """Add ``name``: the row's position 0..n-1 in ascending ``order_col`` order (nulls last).

    ``order_col`` must be numeric and the columns groupable (no maps). Rows
    that tie on it must be interchangeable, since their mutual order is not
    defined. The result does not depend on the input's partitioning. The
    offsets table has one row per range, so its broadcast is bounded by
    ``partitions``, not by the data.
    """
    spark = df.sparkSession
    columns = df.columns
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ranges are cut by the distance from the smallest key, which a double holds exactly for any usual span
    # of ids. Where it does not, it still rises with the key, and only exact comparisons decide positions.
    low = df.agg(F.min(order_col)).first()[0]
    exact = isinstance(df.schema[order_col].dataType, (IntegralType, DecimalType))
    distance = F.col(order_col).cast("decimal(38,0)") - F.lit(low).cast("decimal(38,0)") if exact else F.col(order_col)
    keyed = df.withColumn("__key", distance.cast("double"))
    probs = [i / n for i in range(1, n)]
    raw = keyed.approxQuantile("__key", probs, 0.2 / n) if probs else []
    cuts = sorted(set(raw))
    splits = [float("-inf"), *cuts, float("inf")]
    # A cut repeated m times may mark a key holding about m / n of the rows; a count tells.
    suspects = {v: m for v, m in Counter(raw).items() if m > 1}
    hot: dict[float, tuple] = {}
    if suspects:
        counted = keyed.filter(F.col("__key").isin(list(suspects))).groupBy("__key", order_col).count()
        for row in counted.filter(F.col("count") >= df.count() / n).orderBy("count").collect():  # n rows at most
            hot[row["__key"]] = (row[order_col], suspects[row["__key"]])

    if hot:
        is_hot = F.coalesce(F.col(order_col).isin([v for v, _ in hot.values()]), F.lit(False))
        cold = keyed.filter(~is_hot).withColumn("__copies", F.lit(1).cast("long"))
        collapsed = keyed.filter(is_hot).groupBy(*columns, "__key").agg(F.count(F.lit(1)).alias("__copies"))
        weighted = cold.unionByName(collapsed)
    else:
        weighted = keyed.withColumn("__copies", F.lit(1).cast("long"))

    if cuts:
        bucketed = Bucketizer(
            splits=splits, inputCol="__key", outputCol="__bucket", handleInvalid="keep"
        ).transform(weighted)
    else:
        bucketed = weighted.withColumn("__bucket", F.when(F.col("__key").isNotNull(), F.lit(0.0)))
    # Null keys land in the last bucket.
    bucket = F.coalesce(F.col("__bucket").cast("int"), F.lit(len(splits) - 1))

    width = max((m for _, m in hot.values()), default=0) + 2
    if hot:
        # Bucket j + 1 starts at cuts[j]: keys below its hot one come first, then that one, spread out, then the rest.
        by_bucket = {cuts.index(k) + 1: v for k, v in hot.items()}
        spread = F.create_map(*[x for b, (_, m) in by_bucket.items() for x in (F.lit(b), F.lit(m))])
        start = F.create_map(*[x for b, (v, _) in by_bucket.items() for x in (F.lit(b), F.lit(v).cast(df.schema[order_col].dataType))])
        m_b, v_b = F.element_at(spread, bucket), F.element_at(start, bucket)
        row_hash = F.xxhash64(*[F.col(c) for c in columns])
        sub = (
            F.when(m_b.isNull() | (F.col(order_col) < v_b), F.lit(0))
            .when(F.col(order_col) == v_b, F.pmod(row_hash, m_b).cast("int") + 1)
            .otherwise(m_b + 1)
        )
    else:
        sub = F.lit(0)
    ranged = bucketed.withColumn("__range", bucket.cast("long") * F.lit(width) + sub.cast("long")).drop(
        "__key", "__bucket"
    )

    sizes = ranged.groupBy("__range").agg(F.sum("__copies").alias("__size"))
    offsets = sizes.select(
        "__range",
        F.coalesce(
            F.sum("__size").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    before = F.sum("__copies").over(
        Window.partitionBy("__range")
        .orderBy(F.col(order_col).asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = (
        ranged.repartition(n, "__range")
        .withColumn("__local", F.coalesce(before, F.lit(0)))
        .join(F.broadcast(offsets), "__range")
        .withColumn("__first", F.col("__offset") + F.col("__local"))
    )
    single = numbered.filter(F.col("__copies") == 1).select(
        *columns, F.col("__first").cast("bigint").alias(name)
    )
    if not hot:
        return single
    # Expand each collapsed group: first into chunks (spread over tasks), then into rows.
    chunks = (
        numbered.filter(F.col("__copies") > 1)
        .withColumn(
            "__chunk",
            F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("__copies") - 1) / expand_chunk).cast("long"))),
        )
        .repartition(n, "__range", "__chunk")
    )
    rows = chunks.withColumn(
        "__i",
        F.explode(
            F.sequence(
                F.col("__chunk") * expand_chunk,
                F.least(F.col("__copies"), (F.col("__chunk") + 1) * expand_chunk) - 1,
            )
        ),
    )
    multi = rows.select(*columns, (F.col("__first") + F.col("__i")).cast("bigint").alias(name))
    return single.unionByName(multi)
