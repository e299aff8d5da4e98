"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import run_folder


def components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (``a``, ``b``, both bigint); a component shares one root.

    Each round merges every node into its smallest neighbour (or itself) and
    keeps the links between what is left. With node numbers that are hashes,
    each round removes a fixed share of the nodes on average, so rounds grow
    with the logarithm of the longest chain. Rounds are written to the shared
    folder, which survives lost executors.
    """
    spark, at = links.sparkSession, run_folder(links.sparkSession, "components")
    links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().write.parquet(f"{at}/links-0")
    rounds = 0
    while True:
        left = spark.read.parquet(f"{at}/links-{rounds}")
        if rounds and left.isEmpty():
            return spark.read.parquet(f"{at}/roots-{rounds}")
        ends = left.union(left.select("b", "a"))
        ends.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("into")).write.parquet(f"{at}/merged-{rounds}")
        merged = spark.read.parquet(f"{at}/merged-{rounds}")
        if rounds:
            roots = spark.read.parquet(f"{at}/roots-{rounds}").join(merged.withColumnRenamed("node", "root"), "root", "left")
            roots = roots.select("node", F.coalesce("into", "root").alias("root"))
        else:
            roots = merged.withColumnRenamed("into", "root")
        rounds += 1
        roots.write.parquet(f"{at}/roots-{rounds}")
        a, b = merged.toDF("a", "a_into"), merged.toDF("b", "b_into")
        moved = left.join(a, "a").join(b, "b").where("a_into <> b_into")
        moved.select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b")).distinct().write.parquet(f"{at}/links-{rounds}")
