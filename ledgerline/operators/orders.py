"""Order status: the current status of each order from its status events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import capitalise_status

ORDER_STATUSES = ["Pending", "Processing", "Shipped", "Delivered", "Cancelled"]


def order_status_current(events: DataFrame) -> DataFrame:
    """One row per order: the normalised status of its latest event by
    ``status_at`` (events without a status ignored, repeats counted once).

    The latest event is a ``max`` over a struct led by ``status_at``, so the
    result does not depend on the order in which events arrived, and events
    are combined on each map task before the shuffle.
    """
    latest = F.max(F.struct(
        F.col("status_at"), F.col("orderstatus"), F.col("customerid"), F.col("orderdate")))
    return (
        events.filter(F.col("orderstatus").isNotNull())
        .withColumn("orderstatus", capitalise_status("orderstatus"))
        .groupBy("orderid")
        .agg(latest.alias("_l"), F.count_distinct("status_at").alias("event_count"))
        .select(
            "orderid",
            F.col("_l.customerid").alias("customerid"),
            F.col("_l.orderdate").alias("orderdate"),
            F.col("_l.orderstatus").alias("orderstatus"),
            F.col("_l.status_at").alias("status_at"),
            F.col("event_count").cast("bigint"),
        )
    )


def status_rows(events: DataFrame) -> DataFrame:
    """Each event as the status of its order, with its time in ``seen``."""
    return events.filter(F.col("orderstatus").isNotNull()).select(
        "orderid", "customerid", "orderdate", capitalise_status("orderstatus").alias("orderstatus"), "status_at",
        F.array("status_at").alias("seen"))


def merge_status(rows: DataFrame) -> DataFrame:
    """One row per order from rows like those of ``status_rows``: the latest
    status, all event times and their number."""
    latest = F.max(F.struct("status_at", "orderstatus", "customerid", "orderdate")).alias("_l")
    merged = rows.groupBy("orderid").agg(latest, F.array_sort(F.array_distinct(F.flatten(F.collect_set("seen")))).alias("seen"))
    return merged.select(
        "orderid", "_l.customerid", "_l.orderdate", "_l.orderstatus", "_l.status_at",
        F.size("seen").cast("bigint").alias("event_count"), "seen")


def order_status_summary(status: DataFrame, current_transactions: DataFrame) -> DataFrame:
    """Orders, matched orders and order value per current status."""
    amounts = current_transactions.select(
        F.col("transactionid").alias("orderid"), F.col("totalamount"), F.lit(True).alias("_matched"))
    return (
        status.select("orderid", "orderstatus")
        .join(amounts, "orderid", "left")
        .groupBy("orderstatus")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("_matched").alias("matched_orders"),
            F.sum("totalamount").cast("decimal(16,2)").alias("order_value"),
        )
    )


def seed_orders(spark: SparkSession, n: int = 5000) -> DataFrame:
    """The arithmetic seed orders 1..n: ``ORD`` + i, customer (i mod 1000) + 1,
    date 2024-01-01 + (i mod 365) days, status by i mod 5."""
    i = F.col("id")
    status = F.element_at(F.array(*[F.lit(s) for s in ORDER_STATUSES]), (F.pmod(i, F.lit(5)) + 1).cast("int"))
    return spark.range(1, n + 1).select(
        F.format_string("ORD%04d", i).alias("orderid"),
        F.format_string("CUST%04d", F.pmod(i, F.lit(1000)) + 1).alias("customerid"),
        F.date_add(F.lit("2024-01-01").cast("date"), F.pmod(i, F.lit(365)).cast("int")).alias("orderdate"),
        status.alias("orderstatus"),
    )
