"""Continuous ingest of line-item files, exactly once per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.staging import ITEMS, SCHEMAS
from ledgerline.streaming.common import drain, read_arrivals


def start_item_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                      files_per_batch: int | None = None):
    """Append every new ``itemid`` arriving under ``source`` to the Parquet
    table ``target``. Repeats, in the same or a later batch, are dropped by
    the streaming de-duplication state kept in ``checkpoint``; the file sink
    commits each batch once, so a restart neither loses nor repeats items."""
    items = read_arrivals(spark, source, SCHEMAS[ITEMS], files_per_batch)
    return (
        items.dropDuplicates(["itemid"])
        .writeStream.format("parquet").outputMode("append")
        .option("path", target).option("checkpointLocation", checkpoint)
        .start()
    )


def incremental_item_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    drain(start_item_ingest(spark, source, target, checkpoint, files_per_batch))
    return spark.read.parquet(target)
