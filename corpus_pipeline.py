"""From raw documents to shards of training data, in five stages.

Documents of low quality go, one of each group of near copies stays, documents
that hold benchmark items go, sources are mixed to target weights, and the rest
is dealt into shards. Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, jobs, mixing, quality, sharding, shingle_join
from quarry.session import run_folder

SHARDS = 40


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them if there are no labels to learn from.

    A null text is scored like an empty one. Equal texts get equal scores, so they stay or go together.
    """
    _, model = jobs.learn_quality(spark, docs, sf_dir)
    return docs.where(quality.quality_score(quality.statistics("text"), model) >= 0.5)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its 5-word shingles."""
    return shingle_join.keep_one_of_each(docs, width=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item stands, not even with small edits."""
    return decontaminate.drop_leaks(docs, jobs.table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights.

    A null source is a source too. Rows with equal ids are taken equally often; null and empty texts
    have no words, and are taken as often as others of their source.
    """
    return mixing.mix(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their ``shard`` and their position in it, ``slot`` (columns of these names are replaced).

    Rows with equal ids share a shard, and so do all rows without one; equal rows have neighbouring or
    interchangeable positions. A null text counts as empty.
    """
    placed = docs.drop("shard").withColumn("shard", sharding.rendezvous_shard("doc_id", SHARDS))
    return sharding.number_in_shards(placed, "shard", [F.col("doc_id"), F.xxhash64("text")])


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("mixing sources", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written to the shared folder."""
    at = run_folder(spark, "corpus_pipeline")
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{at}/{number}")
        docs = spark.read.parquet(f"{at}/{number}")
    return docs
