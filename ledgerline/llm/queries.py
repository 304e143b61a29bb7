"""The operators of this package applied to a folder of tables, with their
production parameters. Each function takes (spark, folder) and returns the full
result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    boilerplate, centroids, credentials, decontamination, fingerprints, learning, minhash, mixing, personal_data,
    quality, sharding, simhash, spans, toxicity,
)
from ledgerline.session import store_table


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with counts, spans and a digest of the strong ones."""
    found = credentials.scan_credentials(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *[spans.count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in credentials.STRONG],
        spans.digest(F.col("spans"), credentials.STRONG).alias("base_sha256"), spans.joined(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    docs = _table(spark, folder, "documents")
    sized = store_table(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"),
                                    F.xxhash64("text").alias("text_key")), "word-counts")
    return mixing.plan_mix(sized, "doc_id", "source", "size", tie_col="text_key").select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def shard_assignment(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Shard and slot of each document, with shards of near equal bytes."""
    docs = _table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = store_table(docs.select(
        "doc_id", "lang", "source", (sharding.text_bytes(text) + 1).alias("size"), F.crc32(text).alias("text_crc32")),
        "document-sizes").withColumn("log_size", F.log2("size"))
    tree = sharding.fit_tree(rows, ["source", "lang", "log_size", "doc_id"], "doc_id", "size", shards=shards)
    return sharding.with_slots(sharding.with_shards(rows, tree), "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source", "lang")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with counts, spans and a digest of the base kinds."""
    found = personal_data.scan_personal_data(_table(spark, folder, "documents"))
    base = personal_data.KINDS[:4]
    return found.select(
        "doc_id", *[spans.count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in base],
        spans.digest(F.col("spans"), base).alias("base_sha256"), spans.joined(F.col("spans")).alias("spans"))


def page_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's text without the lines that its site repeats."""
    return boilerplate.drop_site_boilerplate(_table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, verbatim or with other values."""
    return decontamination.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).select(
        F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "share", "verbatim")


def fingerprint_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of a half-edited copy, with their likeness."""
    return fingerprints.edit_sensitivity(_table(spark, folder, "documents"))


def _classified(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", learning.held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return _classified(toxicity.score_toxicity(docs, labels), 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return _classified(quality.score_quality(docs, labels), 0.3)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of each embedding, with the spread of its cluster and of all."""
    found, centres = centroids.cluster_vectors(_table(spark, folder, "embeddings"))
    spread = {r["cluster"]: int(r["spread"]) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("spread")).collect()}
    clusters = spark.createDataFrame(
        [(i, s, sum(spread.values()), ",".join(map(str, centres[i]))) for i, s in spread.items()],
        "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of documents that share most of their three-word shingles; the
    one with the smallest id is kept."""
    groups = minhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
