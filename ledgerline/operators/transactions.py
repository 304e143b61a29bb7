"""Transaction header checks against their line items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def line_sums(distinct_items: DataFrame) -> DataFrame:
    """Per exact transaction id: summed non-NULL line totals and distinct lines."""
    return distinct_items.groupBy("transactionid").agg(
        F.sum("linetotal").alias("_lines_total"), F.count(F.lit(1)).alias("line_count"))


def transaction_totals(current: DataFrame, distinct_items: DataFrame) -> DataFrame:
    """Each transaction's total replaced by the sum of its line totals (0.00
    without lines); lines naming no transaction are ignored."""
    return current.join(line_sums(distinct_items), "transactionid", "left").select(
        "transactionid", "customerid", "transactiondate",
        F.coalesce(F.col("_lines_total"), F.lit(0)).cast("decimal(14,2)").alias("totalamount"),
    )


def transaction_total_mismatches(current: DataFrame, distinct_items: DataFrame,
                                 tolerance: str = "0.01") -> DataFrame:
    """Transactions whose header total is NULL or more than a cent away from
    the sum of their lines."""
    joined = current.join(line_sums(distinct_items), "transactionid", "left").select(
        "transactionid", F.col("totalamount").alias("header_total"),
        F.coalesce(F.col("_lines_total"), F.lit(0)).cast("decimal(14,2)").alias("line_total"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
    )
    diff = (F.col("header_total") - F.col("line_total")).cast("decimal(15,2)")
    return joined.withColumn("difference", diff).filter(
        F.col("header_total").isNull() | (F.abs(F.col("difference")) > F.lit(tolerance).cast("decimal(3,2)")))


def late_transactions_by_day(transactions: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per business day: rows, rows loaded more than a day late, largest lag."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("transactiondate"))
    return (
        transactions.filter(F.col("transactiondate").isNotNull())
        .groupBy("transactiondate")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
             F.count_if(lag > late_after_days).cast("bigint").alias("late_rows"),
             F.max(lag).cast("int").alias("max_lag_days"))
    )
