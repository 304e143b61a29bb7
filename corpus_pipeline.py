"""From raw documents to training shards.

Five stages, each working on all that the one before kept: toxic documents go,
one document of each near-duplicate group stays, documents that contain
benchmark items go, sources are mixed to their target weights, and the mix is
cut into shards of near equal bytes. ``run`` stores every stage as Parquet in
the shared checkpoint folder and reads it again for the next one.

Documents need the columns doc_id, text, lang, source and n_chars; any others,
whatever their names, come through unchanged. NULL and empty texts aren't toxic
and contain no benchmark item; all of them count as copies of one another, and as
they have no words, the mix takes none. Rows repeated in full leave one row. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, mixing, sharding, simhash, toxicity
from ledgerline.session import store_table

SHARDS = 16
#: Columns that the stages read; the others travel in one struct.
READ = ["doc_id", "text", "lang", "source", "n_chars"]


def _apart(docs: DataFrame, stage: Callable[[DataFrame], DataFrame], added: dict[str, str] | None = None) -> DataFrame:
    """Apply a stage to documents whose further columns are packed into a
    struct, so no name can clash with those that the stage uses. ``added``
    maps columns of its result to their names in the output."""
    others = [c for c in docs.columns if c not in READ]
    packed = docs.select(*READ, F.struct(*[F.col(f"`{c}`") for c in others] or [F.lit(None).alias("none")]).alias("others"))
    return stage(packed).select(
        *[F.col(c) if c in READ else F.col("others").getField(c).alias(c) for c in docs.columns],
        *[F.col(c).alias(name) for c, name in (added or {}).items()])


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _apart(docs, lambda packed: toxicity.drop_toxic(packed, labels))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of close SimHash fingerprints."""
    return _apart(docs, lambda packed: simhash.drop_near_duplicates(packed, shingle_words=4, max_bits=4))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _apart(docs, lambda packed: decontamination.drop_leaks(packed, benchmark))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The words that the mix takes: a row for each whole copy of a document
    and for each part of one."""
    def mix(packed: DataFrame) -> DataFrame:
        sized = packed.withColumn("words", mixing.word_count(F.col("text")))
        texts = mixing.mixed_texts(mixing.plan_mix(sized, "doc_id", "source", "words", tie_col="text"))
        return texts.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))

    return _apart(docs, mix)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row with the number of its shard, in a column ``shard``; if the
    documents have one already, underscores make the name free."""
    def shard(packed: DataFrame) -> DataFrame:
        sized = packed.withColumn("bytes", sharding.text_bytes(F.col("text")) + 1).withColumn("log_bytes", F.log2("bytes"))
        metadata = store_table(sized.select("doc_id", "source", "lang", "bytes", "log_bytes"), "metadata")
        tree = sharding.fit_tree(metadata, ["source", "lang", "log_bytes", "doc_id"], "doc_id", "bytes", shards=SHARDS)
        return sharding.with_shards(sized, tree, "shard")

    name = "shard"
    while name in docs.columns:
        name += "_"
    return _apart(docs, shard, {"shard": name})


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
