"""The current status of every order, maintained from the status event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import capitalise_status
from ledgerline.sources.staging import ORDER_EVENTS, SCHEMAS
from ledgerline.streaming.common import bucket, drain, read_arrivals, stored_batch, upsert_partitions

STATUS_BUCKETS = 64


def start_order_status(spark: SparkSession, source: str, target: str, checkpoint: str,
                       files_per_batch: int | None = None, buckets: int = STATUS_BUCKETS):
    """Upsert the latest status of each order into ``target``.

    Events without a status are ignored; repeats are removed by a streaming
    de-duplication on (order, status time), whose state is spread by both
    columns so a busy order does not load one task. A streaming aggregate per
    order keeps the event with the greatest ``status_at`` and the number of
    distinct events, so an event arriving after a newer one never replaces
    it. Each batch writes the changed orders' absolute values into the hash
    buckets they belong to, which makes replays harmless.
    """
    events = read_arrivals(spark, source, SCHEMAS[ORDER_EVENTS], files_per_batch)
    latest = (
        events.filter(F.col("orderstatus").isNotNull())
        .withColumn("orderstatus", capitalise_status("orderstatus"))
        .dropDuplicates(["orderid", "status_at"])
        .groupBy("orderid")
        .agg(F.max(F.struct("status_at", "orderstatus", "customerid", "orderdate")).alias("_l"),
             F.count(F.lit(1)).alias("event_count"))
    )

    def apply(batch: DataFrame, _batch_id: int) -> None:
        updates = stored_batch(spark, batch.select(
            "orderid", F.col("_l.customerid").alias("customerid"), F.col("_l.orderdate").alias("orderdate"),
            F.col("_l.orderstatus").alias("orderstatus"), F.col("_l.status_at").alias("status_at"),
            F.col("event_count").cast("bigint"),
        ).withColumn("bucket", bucket("orderid", buckets)))
        upsert_partitions(spark, target, updates, "orderid", "bucket")

    return (
        latest.writeStream.outputMode("update").foreachBatch(apply)
        .option("checkpointLocation", checkpoint).start()
    )


def streaming_order_status(spark: SparkSession, source: str, target: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    drain(start_order_status(spark, source, target, checkpoint, files_per_batch))
    return spark.read.parquet(target).select(
        "orderid", "customerid", "orderdate", "orderstatus", "status_at", "event_count")
