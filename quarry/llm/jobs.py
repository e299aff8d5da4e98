"""Jobs ``(spark, root) -> DataFrame`` over the corpus tables in ``root``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    decontaminate, license_scan, mixing, quality, sharding, shingle_join, token_alignment, tokens, toxicity, url_rules, vector_search, warc,
    whitening,
)
from quarry.llm.groups import is_marked
from quarry.session import run_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Every third document by a checksum of its id: its labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learn_quality(spark: SparkSession, docs: DataFrame, root: str) -> tuple[DataFrame, quality.QualityModel | None]:
    """The statistics of ``docs`` and a quality model learnt from those labelled in ``root`` and not held out."""
    stats_at = run_folder(spark, "document_statistics")
    docs.select("doc_id", quality.statistics("text").alias("stats")).write.parquet(stats_at)
    stats = spark.read.parquet(stats_at)
    labels = table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    return stats, quality.fit_quality(stats.where(~held_out(F.col("doc_id"))).join(labels, "doc_id").select("stats", "label"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of documents that are not held out."""
    stats, model = learn_quality(spark, table(spark, root, "documents"), root)
    scored = stats.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(F.col("stats"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, and whether it passes the calibrated threshold of its language."""
    documents = table(spark, root, "documents")
    labels = table(spark, root, "labels").where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    labelled = documents.where("doc_id IS NOT NULL").where(is_marked(F.xxhash64("doc_id"), labels.select(F.xxhash64("doc_id").alias("key"))))
    model = toxicity.fit_toxicity(labelled.join(labels, "doc_id").select("text", "toxic", "lang"))  # no other texts are moved
    score = toxicity.toxicity_score("text", model)
    return (
        documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), "lang")
        .select(
            "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
            (F.col("score") >= toxicity.language_threshold("lang", model)).alias("flagged"),
        )
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    planned = mixing.plan_mix(table(spark, root, "documents").select("doc_id", "text", "source"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


URL_RULES = [
    url_rules.Rule("org", "/", True), url_rules.Rule("example.org", "/es/", False), url_rules.Rule("example.org", "/en/1", False),
    url_rules.Rule("com", "/fr/", True), url_rules.Rule("com", "/de/", False),
]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by the longest rule that fits its URL."""
    return url_rules.judge_urls(table(spark, root, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Shard and position of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        sharding.rendezvous_shard("doc_id", shards).alias("shard"), sharding.rendezvous_shard("doc_id", shards + 1).alias("grown_shard"),
    )
    placed = sharding.number_in_shards(rows, "shard", ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("bigint").alias("slot"), "grown_shard")


def token_counts(spark: SparkSession, root: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of every document, and whether they exceed ``limit``.

    ``tokenizer`` is the path of a tokenizer file; without it, ``byte_bpe_50k.json`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = table(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), tokens.token_count("text", path).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def nearest_vectors(spark: SparkSession, root: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` best other vectors for each vector whose id is divisible by ``every``."""
    vectors = table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return vector_search.top_k(vectors, vectors.where(F.col("id") % every == 0), k)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that stands in a document, with its place and the number of changed characters."""
    return decontaminate.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice in a document, with its place and how much of the notice is there."""
    return table(spark, root, "documents").select("doc_id", F.inline(license_scan.licenses("text")))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their 4-word shingles, and how many others each is linked to."""
    return shingle_join.similar_documents(table(spark, root, "documents"), width=4, percent=85)


def aligned_tokens(spark: SparkSession, root: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual these matches are in all documents.

    The paths of the tokenizer files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    a, b = (given or os.path.join(os.environ["TOKENIZER_DIR"], name) for given, name in ((byte_level, "byte_bpe_50k.json"), (pieces, "piece_bpe_32k.model")))
    return token_alignment.score_alignment(token_alignment.align_documents(table(spark, root, "documents"), a, b))


def whitened_vectors(spark: SparkSession, root: str, components: int = 8) -> DataFrame:
    """The first whitened components of every vector, in steps of 1/1024."""
    vectors = table(spark, root, "embeddings").where(vector_search.usable(F.col("embedding")))
    whole = vectors.select(F.col("vec_id").alias("id"), whitening.whole_numbers("embedding", 1024, 100_000).alias("vector"))
    done = whitening.whiten(whole, components)
    return done.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").try_cast("bigint"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it stands in deduplicated WARC files, which are written to the shared folder and read back."""
    pages = table(spark, root, "pages").select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    at = run_folder(spark, "page_archives")
    warc.write_archives(pages, at)
    return warc.resolve_revisits(warc.read_archives(spark, at)).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to"
    )
