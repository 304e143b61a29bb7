"""Revenue per order month as it was known at the end of every month.

The tables are not read again for each month. A line counts while its
transaction has a version that is current, so each line and version add to an
order month once and leave it at most once. Summing these changes in time gives
all figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.versions import distinct_items, first_per_key


def _month(column: str):
    return F.trunc(column, "month")


def revenue_changes(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """(order_month, changed, lines, revenue): what loads of month ``changed``
    add to an order month, or take from it when a correction moves an order."""
    versions = first_per_key(
        transactions.select("transactionid", "transactiondate", "loaded_at", _month("loaded_at").alias("since")),
        ["transactionid", "since"], [F.desc("loaded_at")])
    versions = versions.select("transactionid", _month("transactiondate").alias("order_month"), "since", F.lead("since").over(
        Window.partitionBy("transactionid").orderBy("since")).alias("until"))
    sold = distinct_items(items).filter((F.col("quantity") > 0) & (F.col("linetotal") > 0)).groupBy(
        "transactionid", _month("loaded_at").alias("loaded")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("linetotal").alias("revenue"))

    start = F.greatest("since", "loaded")
    change = F.explode(F.array(
        F.struct(start.alias("changed"), F.col("lines"), F.col("revenue")),
        F.struct(F.col("until").alias("changed"), (-F.col("lines")).alias("lines"), (-F.col("revenue")).alias("revenue"))))
    counted = sold.join(versions, "transactionid").filter(
        F.col("order_month").isNotNull() & (F.col("until").isNull() | (start < F.col("until"))))
    return counted.select("order_month", change.alias("change")).select("order_month", "change.*").filter(
        F.col("changed").isNotNull()).groupBy("order_month", "changed").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))


def revenue_restatements(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Lines and revenue of every order month at the end of each month with
    loads, beside the revenue known last."""
    loads = transactions.select(_month("loaded_at").alias("known")).union(items.select(_month("loaded_at"))).distinct()
    newest = loads.agg(F.max("known")).scalar()
    in_time = Window.partitionBy("order_month").orderBy("changed")
    whole = Window.partitionBy("order_month")
    until = F.coalesce(F.add_months(F.lead("changed").over(in_time), -1), newest)
    figures = revenue_changes(transactions, items).select(
        "order_month", F.sum("lines").over(in_time).alias("lines"), F.sum("revenue").over(in_time).alias("revenue"),
        F.sum("revenue").over(whole).alias("final_revenue"),
        F.sequence("changed", until, F.expr("interval 1 month")).alias("months")).filter(F.col("lines") > 0)
    return figures.withColumn("known", F.explode("months")).join(loads, "known").select(
        F.date_format("order_month", "yyyy-MM").alias("order_month"), F.date_format("known", "yyyy-MM").alias("known_month"),
        "lines", F.col("revenue").cast("decimal(16,2)").alias("revenue"),
        F.col("final_revenue").cast("decimal(16,2)").alias("final_revenue"))
