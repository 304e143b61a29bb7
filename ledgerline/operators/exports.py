"""The ten exported reports over the order-grain fact.

These reports read only the order fact and label some groups with
placeholders (an order key standing in for a product, a single payment method
or state). The placeholders are kept as parameters with their usual defaults.

Input: the order fact with business keys, one row per sales order with
``orderid``, ``customerid``, ``orderdate``, ``quantity``, ``unitprice`` and
``totalamount``. Grouping by order or customer key equals grouping by order or
customer id, so keys are only looked up for the ten rows a top-10 report
prints (:func:`ledgerline.functions.keys.keys_for`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.keys import keys_for
from ledgerline.functions.money import round_div, round_money, round_ratio
from ledgerline.operators.reports import ASSUMED_MARGIN, spend_band

VOLUME_BANDS = ["Low Volume (0%)", "Medium Volume (1-10%)", "High Volume (11-25%)",
                "Very High Volume (26%+)"]


def _margin(margin: float):
    return F.col("totalamount") * F.lit(margin).cast("decimal(4,4)")


def export_top_products(fact: DataFrame, order_ids: DataFrame, k: int = 10) -> DataFrame:
    """The k orders with the highest revenue, labelled by order key."""
    ok = F.col("quantity") != 0
    grouped = fact.groupBy("orderid").agg(
        F.sum("totalamount").alias("_rev"), F.sum("quantity").alias("units_sold"),
        F.sum(F.when(ok, F.col("totalamount") / F.col("quantity"))).alias("_rs"),
        F.count(F.when(ok, F.lit(1))).alias("_rn"))
    top = grouped.orderBy(F.desc("_rev"), F.asc("orderid")).limit(k)
    keyed = keys_for(order_ids, "orderid", top, "orderid", "orderkey")
    return keyed.select(
        F.col("orderkey").cast("string").alias("product_name"),
        F.lit("Generic Product").alias("category"),
        round_money("_rev").alias("total_revenue"),
        F.col("units_sold").cast("bigint"),
        F.round(F.col("_rs") / F.col("_rn"), 2).cast("decimal(14,2)").alias("avg_price"),
    ).orderBy(F.desc("total_revenue"), F.col("orderkey"))


def export_monthly_trend(fact: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """One row over all facts labelled with the month of ``as_of``."""
    return fact.agg(
        F.sum("totalamount").alias("_rev"), F.count(F.lit(1)).alias("_n"),
        F.count_distinct("orderid").alias("unique_customers"),
    ).select(
        F.date_format(F.lit(as_of).cast("date"), "yyyy-MM").alias("year_month"),
        round_money("_rev").alias("total_revenue"),
        F.col("_n").cast("bigint").alias("total_transactions"),
        round_div(F.col("_rev"), F.col("_n")).alias("average_order_value"),
        F.col("unique_customers").cast("bigint"),
    )


def export_customer_segmentation(fact: DataFrame) -> DataFrame:
    spend = fact.groupBy("customerid").agg(F.sum("totalamount").alias("_spend"))
    return (
        spend.groupBy(spend_band(F.col("_spend")).alias("spending_segment"))
        .agg(F.count(F.lit(1)).alias("customer_count"), F.sum("_spend").alias("_rev"))
        .select(
            "spending_segment", F.col("customer_count").cast("bigint"),
            round_money("_rev").alias("total_revenue"),
            round_div(F.col("_rev"), F.col("customer_count")).alias("avg_transaction_value"),
        )
        .orderBy(F.desc("total_revenue"))
    )


def export_category_performance(fact: DataFrame, margin: float = ASSUMED_MARGIN,
                                label: str = "All Categories") -> DataFrame:
    return fact.agg(
        F.sum("totalamount").alias("_rev"), F.sum(_margin(margin)).alias("_profit"),
        F.sum("quantity").alias("units_sold"),
    ).select(
        F.lit(label).alias("category"),
        round_money("_rev").alias("total_revenue"),
        round_money("_profit").alias("total_profit"),
        F.lit(round(margin * 100, 2)).cast("decimal(5,2)").alias("profit_margin_pct"),
        F.col("units_sold").cast("bigint"),
    )


def export_payment_distribution(fact: DataFrame, label: str = "Credit Card") -> DataFrame:
    return fact.agg(F.count(F.lit(1)).alias("_n"), F.sum("totalamount").alias("_rev")).select(
        F.lit(label).alias("payment_method"),
        F.col("_n").cast("bigint").alias("transaction_count"),
        round_money("_rev").alias("total_revenue"),
        F.lit(100.0).cast("decimal(5,1)").alias("pct_of_transactions"),
        F.lit(100.0).cast("decimal(5,1)").alias("pct_of_revenue"),
    )


def export_geographic_analysis(fact: DataFrame, label: str = "Haryana") -> DataFrame:
    return fact.agg(
        F.sum("totalamount").alias("_rev"), F.count_distinct("customerid").alias("_c"),
    ).select(
        F.lit(label).alias("state"),
        round_money("_rev").alias("total_revenue"),
        F.col("_c").cast("bigint").alias("total_customers"),
        round_div(F.col("_rev"), F.col("_c")).alias("avg_revenue_per_customer"),
    )


def export_customer_lifetime_value(fact: DataFrame, customer_ids: DataFrame, k: int = 10,
                                   tenure_days: int = 365) -> DataFrame:
    """The k customer keys with the highest total spend."""
    grouped = fact.groupBy("customerid").agg(
        F.sum("totalamount").alias("_spent"), F.count(F.lit(1)).alias("_n"))
    top = grouped.orderBy(F.desc("_spent"), F.asc("customerid")).limit(k)
    keyed = keys_for(customer_ids, "customerid", top, "customerid", "customerkey")
    return keyed.select(
        F.col("customerkey").alias("customer_id"),
        F.concat(F.lit("Customer_"), F.col("customerkey").cast("string")).alias("full_name"),
        round_money("_spent").alias("total_spent"),
        F.col("_n").cast("bigint").alias("transaction_count"),
        F.lit(tenure_days).cast("int").alias("days_since_registration"),
        round_div(F.col("_spent"), F.col("_n")).alias("avg_order_value"),
    ).orderBy(F.desc("total_spent"), F.col("customer_id"))


def export_product_profitability(fact: DataFrame, order_ids: DataFrame, margin: float = ASSUMED_MARGIN,
                                 k: int = 10) -> DataFrame:
    grouped = fact.groupBy("orderid").agg(
        F.sum(_margin(margin)).alias("_profit"), F.sum("totalamount").alias("_rev"),
        F.sum("quantity").alias("units_sold"),
    ).withColumn("total_profit", round_money("_profit"))
    top = grouped.orderBy(F.desc("total_profit"), F.asc("orderid")).limit(k)
    keyed = keys_for(order_ids, "orderid", top, "orderid", "orderkey")
    return keyed.select(
        F.col("orderkey").cast("string").alias("product_name"),
        F.lit("Generic Product").alias("category"),
        "total_profit",
        F.lit(round(margin * 100, 1)).cast("decimal(5,1)").alias("profit_margin"),
        round_money("_rev").alias("revenue"),
        F.col("units_sold").cast("bigint"),
    ).orderBy(F.desc("total_profit"), F.col("orderkey"))


def export_day_of_week_pattern(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy(F.date_format("orderdate", "EEEE").alias("day_name"))
        .agg(F.sum("totalamount").alias("_rev"), F.count(F.lit(1)).alias("_n"),
             F.avg(F.col("quantity").cast("double")).alias("avg_daily_transactions"))
        .select(
            "day_name", round_div(F.col("_rev"), F.col("_n")).alias("avg_daily_revenue"),
            "avg_daily_transactions", round_money("_rev").alias("total_revenue"),
        )
        .orderBy(F.desc("avg_daily_revenue"))
    )


def volume_band(q):
    return (
        F.when(q < 5, VOLUME_BANDS[0]).when(q < 10, VOLUME_BANDS[1])
        .when(q < 20, VOLUME_BANDS[2]).otherwise(VOLUME_BANDS[3])
    )


def export_discount_impact(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy(volume_band(F.col("quantity")).alias("discount_range"))
        .agg(F.sum("quantity").alias("_q"), F.count(F.lit(1)).alias("_n"),
             F.sum("totalamount").alias("_rev"))
        .select(
            "discount_range",
            round_ratio(F.col("_q"), F.col("_n"), num_scale=0, den_scale=0, out="decimal(10,2)").alias("avg_volume_pct"),
            F.col("_q").cast("bigint").alias("total_quantity_sold"),
            round_money("_rev").alias("total_revenue"),
            round_div(F.col("_rev"), F.col("_n")).alias("avg_line_total"),
        )
        .orderBy(F.asc("avg_volume_pct"))
    )
