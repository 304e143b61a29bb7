"""Approximate and skew-finding aggregates for dashboards at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import strip


def approx_monthly_buyers(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Transactions and approximate distinct buyers per month (HyperLogLog++
    with relative standard deviation ``rsd``; exact for small months)."""
    return (
        current.filter(F.col("transactiondate").isNotNull())
        .groupBy(F.date_format("transactiondate", "yyyy-MM").alias("year_month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("transactions"),
             F.approx_count_distinct("customerid", rsd).cast("bigint").alias("approx_buyers"))
    )


def approx_order_value_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile order value per payment method
    (stripped, upper case) over positive totals."""
    q = F.percentile_approx("totalamount", [0.5, 0.9], accuracy)
    return (
        current.filter(F.col("totalamount") > 0)
        .groupBy(F.upper(strip("paymentmethod")).alias("payment_method"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("_q"))
        .select("payment_method", "orders", F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
                F.col("_q")[1].cast("decimal(12,2)").alias("p90"))
    )


def frequent_products(distinct_items: DataFrame, share: float = 0.05) -> DataFrame:
    """Products holding at least ``share`` of all line items, with exact counts.

    Counting per product is a grouped count that Spark combines on each map
    task, so a product with a third of all lines costs one row per task in the
    shuffle. The grand total is a scalar subquery.
    """
    lines = distinct_items.filter(F.col("productid").isNotNull())
    counts = lines.groupBy("productid").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    total = lines.agg(F.count(F.lit(1)).alias("n")).scalar()
    return (
        counts.withColumn("line_share", F.col("lines").cast("double") / total.cast("double"))
        .filter(F.col("line_share") >= share)
    )
