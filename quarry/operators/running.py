"""Running sums over time and positions over several keys, for tables too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(events: DataFrame, at: str, amount: str, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows whose instant ``at`` is not later than the row's own.

    With ``by``, only rows with equal values there count. Rows with a null in ``at`` or ``by`` are left out. Rows are summed within their hour, and the sum of
    all earlier hours is added. Each task reduces its rows to one for each hour before hours are put in order, so the widest window sees one row for each hour.
    """
    events, hour = events.where(" AND ".join(f"`{c}` IS NOT NULL" for c in (at, *by))), F.date_trunc("hour", at)
    hours = events.groupBy(*by, hour.alias("_hour")).agg(F.sum(amount).alias("_sum"))
    earlier = F.sum("_sum").over(Window.partitionBy(*by).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select(*by, "_hour", F.coalesce(earlier, F.lit(0)).alias("_earlier"))
    within = F.sum(amount).over(Window.partitionBy(*by, "_hour").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    rows = events.repartition(*by, hour).withColumn("_hour", hour).withColumn("_within", within)  # the hour itself is not moved
    # every row has its hour; an inner join would filter one read of the events and not the other, and Spark would shuffle them twice
    return rows.join(hours, [*by, "_hour"], "left").withColumn(name, F.col("_earlier") + F.col("_within")).drop("_hour", "_earlier", "_within")


def positions(df: DataFrame, order: Sequence[Column | str], folder: str, name: str = "position") -> DataFrame:
    """Add ``name``: the row's place 0..n-1 in ``order``, over keys of any number and type.

    Spark cuts the rows into ranges of all keys together, so a value that many
    rows share in one key is split by the next. Rows equal in all keys share a range and are
    interchangeable. The ranges are stored in the new folder ``folder``, since
    Spark may cut differently when it repeats a step.
    """
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    earlier = F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    before = rows.groupBy("_range").agg(F.count("*").alias("_rows")).select("_range", F.coalesce(earlier, F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    numbered = rows.withColumn(name, within).join(F.broadcast(before), "_range")  # one small row for each range
    return numbered.withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before")
