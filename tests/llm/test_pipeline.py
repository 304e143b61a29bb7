"""The corpus pipeline and the queries of its operators on made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [a + b for a in ("ka", "lo", "mi", "ten", "ru", "sol") for b in ("na", "pe", "dim", "gor", "shi", "ba")]
#: Names that the operators use for columns of their own.
CLASHING = ["node", "leaves", "bound", "dimension", "shard", "target", "taken", "passes", "source_size", "first_word", "words", "bytes",
            "log_bytes", "others", "id", "text_key", "_key", "_id", "_order", "_keys", "_node", "size", "score", "fingerprint", "a.b"]
ITEM = "How many apples does Anna Smith buy if she pays 12 dollars for 3 bags and gives Peter 5 apples?"


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    """Documents with insults, copies, a benchmark item, NULLs and further columns; all made up for the test."""
    rng = random.Random(11)

    def text(n, extra=()):
        words = rng.choices(WORDS, k=n) + list(extra)
        rng.shuffle(words)
        return " ".join(words)

    rows = [(i, text(80), "ab"[i % 2]) for i in range(200)]
    rows += [(i, text(40, ["you", "stupid", "idiot"] * 6), "a") for i in range(200, 260)]
    rows += [(300, rows[0][1], "a"), (301, f"{text(30)}. {ITEM} {text(30)}", "b"), (302, None, "a"), (303, "", None), (304, "", "b")]
    docs = documents(rows)
    for name in CLASHING:
        docs = docs.withColumn(name, F.concat(F.lit(f"{name} of "), F.col("doc_id").cast("string")))
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(200 <= i < 260)) for i in range(0, 260)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect_and_keeps_other_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.store_table(stage(spark, docs, folder), f"test-{name}")
        rows = docs.collect()
        kept[name] = {r.doc_id for r in rows}
        assert docs.columns == (columns if name != "sharding" else [*columns, "shard_"])
        assert all(r[c] == f"{c} of {r.doc_id}" for r in rows for c in CLASHING)
    clean = set(range(200))
    assert kept["toxicity"] == clean | {300, 301, 302, 303, 304}
    assert kept["near_duplicates"] == clean | {301, 302}
    assert kept["decontamination"] == clean | {302}
    assert kept["mixing"] <= clean and len(kept["mixing"]) > 150
    sizes = Counter()
    for r in rows:
        sizes[r.shard_] += len(r.text) + 1
    assert set(sizes) == set(range(16)) and max(sizes.values()) < 1.5 * min(sizes.values())


def test_empty_table(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        (table.limit(0) if name == "documents" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
