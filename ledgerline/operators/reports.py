"""The analytical report library over the line fact.

Each report takes sales lines with business keys: one row per conformed line
of a sales order with ``orderid``, ``customerid``, ``orderdate``,
``paymentmethod``, ``productid``, ``quantity``, ``discountpct`` and
``totalamount`` (net of discount), plus customer attributes where a report
needs them (``state``, ``country``, ``fullname``, ``registrationdate``).
Surrogate keys map one-to-one to these business keys, so distinct counts and
groupings over business keys equal those over keys and no key is computed.

Money is summed exactly and rounded half away from zero to 2 places; means
are computed exactly before rounding (:mod:`ledgerline.functions.money`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import mean_ratio, round_div, round_money, round_ratio

SPEND_BANDS = ["$0-$1,000", "$1,000-$5,000", "$5,000-$10,000", "$10,000+"]
ASSUMED_MARGIN = 0.15


def spend_band(spend: Column) -> Column:
    """Spend below 1,000 / 5,000 / 10,000 / above."""
    return (
        F.when(spend < 1000, SPEND_BANDS[0])
        .when(spend < 5000, SPEND_BANDS[1])
        .when(spend < 10000, SPEND_BANDS[2])
        .otherwise(SPEND_BANDS[3])
    )


def discount_band(pct: Column) -> Column:
    """Fractional discount = 0, <= 0.10, <= 0.25, <= 0.50, else (NULL included)."""
    return (
        F.when(pct == 0, "0%")
        .when(pct <= 0.10, "1-10%")
        .when(pct <= 0.25, "11-25%")
        .when(pct <= 0.50, "26-50%")
        .otherwise("50%+")
    )


def _money_sum(c: str = "totalamount") -> Column:
    return F.sum(c)


def _margin_amount(margin: float) -> Column:
    return F.col("totalamount") * F.lit(margin).cast("decimal(4,4)")


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k orders with the highest line revenue, the order id standing in
    for the product."""
    grouped = lines.groupBy("orderid").agg(
        _money_sum().alias("_rev"), F.sum("quantity").alias("units_sold"),
        mean_ratio("totalamount", "quantity").alias("avg_price"))
    return (
        grouped.orderBy(F.desc("_rev"), F.asc("orderid")).limit(k)
        .select(
            F.col("orderid").alias("product_name"),
            F.lit("Generic Product").alias("category"),
            round_money("_rev").alias("total_revenue"),
            F.col("units_sold").cast("bigint"),
            "avg_price",
        )
        .orderBy(F.desc("total_revenue"), F.asc("product_name"))
    )


def monthly_trend(orders: DataFrame) -> DataFrame:
    """Per calendar month with sales: revenue, orders, revenue per order and
    distinct buyers. ``orders`` has one row per sales order with lines, so the
    month level needs a single distinct count."""
    return (
        orders.groupBy(F.date_format("orderdate", "yyyy-MM").alias("year_month"))
        .agg(_money_sum().alias("_rev"), F.count(F.lit(1)).alias("total_transactions"),
             F.count_distinct("customerid").alias("unique_customers"))
        .select(
            "year_month", round_money("_rev").alias("total_revenue"),
            F.col("total_transactions").cast("bigint"),
            round_div(F.col("_rev"), F.col("total_transactions")).alias("average_order_value"),
            F.col("unique_customers").cast("bigint"),
        )
        .orderBy("year_month")
    )


def _segment(spend_per_customer: DataFrame) -> DataFrame:
    return (
        spend_per_customer.groupBy(spend_band(F.col("_spend")).alias("spending_segment"))
        .agg(F.count(F.lit(1)).alias("customer_count"), F.sum("_spend").alias("_rev"))
        .select(
            "spending_segment", F.col("customer_count").cast("bigint"),
            round_money("_rev").alias("total_revenue"),
            round_div(F.col("_rev"), F.col("customer_count")).alias("avg_transaction_value"),
        )
        .orderBy(F.desc("total_revenue"))
    )


def customer_segmentation(lines: DataFrame) -> DataFrame:
    """Customers banded by total spend, with counts and revenue per band."""
    spend = lines.groupBy("customerid").agg(_money_sum().alias("_spend"))
    return _segment(spend)


def category_performance(lines: DataFrame, margin: float = ASSUMED_MARGIN) -> DataFrame:
    """One row over all lines: revenue, assumed profit and its margin."""
    return lines.agg(
        _money_sum().alias("_rev"), F.sum(_margin_amount(margin)).alias("_profit"),
        F.sum("quantity").alias("units_sold"),
    ).select(
        F.lit("All Categories").alias("category"),
        round_money("_rev").alias("total_revenue"),
        round_money("_profit").alias("total_profit"),
        round_ratio(F.col("_profit"), F.col("_rev"), num_scale=4, den_scale=2, factor=100,
                    out="decimal(7,2)").alias("profit_margin_pct"),
        F.col("units_sold").cast("bigint"),
    )


def payment_distribution(lines: DataFrame) -> DataFrame:
    """Orders and revenue per payment method with each method's share. The
    grand totals are scalar subqueries over the grouped rows."""
    grouped = lines.groupBy(F.col("paymentmethod").alias("payment_method")).agg(
        F.count_distinct("orderid").alias("transaction_count"), _money_sum().alias("_rev"))
    totals = grouped.agg(F.sum("transaction_count").alias("n"), F.sum("_rev").alias("r"))
    all_orders = totals.select("n").scalar()
    all_revenue = totals.select("r").scalar()
    return grouped.select(
        "payment_method", F.col("transaction_count").cast("bigint"),
        round_money("_rev").alias("total_revenue"),
        round_ratio(F.col("transaction_count"), all_orders, num_scale=0, den_scale=0, factor=100,
                    out="decimal(5,2)").alias("pct_of_transactions"),
        round_ratio(F.col("_rev"), all_revenue, factor=100, out="decimal(5,2)").alias("pct_of_revenue"),
    ).orderBy(F.desc("total_revenue"))


def geographic_analysis(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k customer states with the highest revenue."""
    grouped = lines.groupBy("state").agg(
        _money_sum().alias("_rev"), F.count_distinct("customerid").alias("total_customers"))
    return (
        grouped.orderBy(F.desc("_rev"), F.asc_nulls_last("state")).limit(k)
        .select(
            "state", round_money("_rev").alias("total_revenue"),
            F.col("total_customers").cast("bigint"),
            round_div(F.col("_rev"), F.col("total_customers")).alias("avg_revenue_per_customer"),
        )
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("state"))
    )


def customer_lifetime_value(lines: DataFrame, as_of: str = "2026-01-01", k: int = 10) -> DataFrame:
    """The k customers with the highest total spend, with orders, tenure in
    days at ``as_of`` and average order value."""
    # Name and registration date depend on the customer id alone, so grouping
    # by them as well keeps one group per customer.
    grouped = lines.groupBy("customerid", F.col("fullname").alias("full_name"),
                            F.col("registrationdate").alias("_reg")).agg(
        _money_sum().alias("_spent"), F.count_distinct("orderid").alias("transaction_count"))
    return (
        grouped.orderBy(F.desc("_spent"), F.asc("customerid")).limit(k)
        .select(
            "customerid", "full_name", round_money("_spent").alias("total_spent"),
            F.col("transaction_count").cast("bigint"),
            F.datediff(F.lit(as_of).cast("date"), F.col("_reg")).cast("int").alias("days_since_registration"),
            round_div(F.col("_spent"), F.col("transaction_count")).alias("avg_order_value"),
        )
        .orderBy(F.desc("total_spent"), F.asc("customerid"))
    )


def product_profitability(lines: DataFrame, margin: float = ASSUMED_MARGIN, k: int = 10) -> DataFrame:
    """The k orders with the highest assumed profit at a fixed margin."""
    grouped = lines.groupBy("orderid").agg(
        F.sum(_margin_amount(margin)).alias("_profit"), _money_sum().alias("_rev"),
        F.sum("quantity").alias("units_sold"))
    ranked = grouped.withColumn("total_profit", round_money("_profit"))
    return (
        ranked.orderBy(F.desc("total_profit"), F.asc("orderid")).limit(k)
        .select(
            F.col("orderid").alias("product_name"), F.lit("Generic Product").alias("category"),
            "total_profit", F.lit(round(margin * 100, 1)).cast("decimal(5,1)").alias("profit_margin"),
            round_money("_rev").alias("revenue"), F.col("units_sold").cast("bigint"),
        )
        .orderBy(F.desc("total_profit"), F.asc("product_name"))
    )


def day_of_week_pattern(lines: DataFrame) -> DataFrame:
    """Mean daily revenue and orders per weekday over dates with sales."""
    daily = lines.groupBy("orderdate").agg(
        _money_sum().alias("_day_rev"), F.count_distinct("orderid").alias("_day_orders"))
    return (
        daily.groupBy(F.date_format("orderdate", "EEEE").alias("dayname"))
        .agg(F.sum("_day_rev").alias("_rev"), F.count(F.lit(1)).alias("_days"),
             F.avg(F.col("_day_orders").cast("double")).alias("avg_daily_transactions"))
        .select(
            "dayname", round_div(F.col("_rev"), F.col("_days")).alias("avg_daily_revenue"),
            "avg_daily_transactions", round_money("_rev").alias("total_revenue"),
        )
        .orderBy(F.desc("avg_daily_revenue"))
    )


def discount_impact(lines: DataFrame) -> DataFrame:
    """Quantity and revenue per discount band."""
    return (
        lines.groupBy(discount_band(F.col("discountpct")).alias("discount_range"))
        .agg(
            F.sum(F.col("discountpct") * 100).alias("_disc"), F.count("discountpct").alias("_dn"),
            F.sum("quantity").alias("total_quantity_sold"), _money_sum().alias("_rev"),
            F.count(F.lit(1)).alias("_n"),
        )
        .select(
            "discount_range",
            round_div(F.col("_disc"), F.col("_dn"), scale=4, places=2, out="decimal(7,2)").alias("avg_discount_pct"),
            F.col("total_quantity_sold").cast("bigint"),
            round_money("_rev").alias("total_revenue"),
            round_div(F.col("_rev"), F.col("_n")).alias("avg_line_total"),
        )
        .orderBy(F.asc_nulls_last("avg_discount_pct"))
    )


# ---------------------------------------------------------------- dashboard datasets

def sales_overview(lines: DataFrame) -> DataFrame:
    """Headline figures: total sales, orders and lines."""
    return lines.agg(
        round_money(_money_sum()).alias("total_sales"),
        F.count_distinct("orderid").cast("bigint").alias("total_orders"),
        F.count(F.lit(1)).cast("bigint").alias("total_lines"),
    )


def product_sales(lines: DataFrame) -> DataFrame:
    """Lines combined per product id before any join with the catalogue: a
    best seller is reduced on each map task instead of skewing a join."""
    return lines.groupBy("productid").agg(
        _money_sum().alias("_rev"), F.sum("quantity").alias("_units"),
        mean_ratio("totalamount", "quantity").alias("avg_price"))


def sales_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost (quantity x catalogue cost), profit and margin per real
    product category; lines without a catalogue product are left out."""
    per_product = product_sales(lines).filter(F.col("productid").isNotNull())
    catalogue = products.select("productid", "category", "cost")
    joined = per_product.join(catalogue, "productid")
    return (
        joined.groupBy("category").agg(
            F.sum("_rev").alias("_rev"),
            F.sum(F.col("_units") * F.col("cost")).alias("_cost"),
            F.sum("_units").alias("units_sold"),
        )
        .select(
            "category", round_money("_rev").alias("total_revenue"),
            round_money("_cost").alias("total_cost"),
            round_money(F.col("_rev") - F.col("_cost")).alias("total_profit"),
            round_ratio(F.col("_rev") - F.col("_cost"), F.col("_rev"), factor=100,
                        out="decimal(9,2)").alias("profit_margin_pct"),
            F.col("units_sold").cast("bigint"),
        )
    )


def top_selling_products(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k real products with the highest revenue, named from the catalogue."""
    top = (
        product_sales(lines).filter(F.col("productid").isNotNull())
        .orderBy(F.desc("_rev"), F.asc("productid")).limit(k)
    )
    names = products.select("productid", "productname", "category")
    return (
        top.join(names, "productid", "left")
        .select(
            "productid", "productname", "category", round_money("_rev").alias("total_revenue"),
            F.col("_units").cast("bigint").alias("units_sold"),
            "avg_price",
        )
        .orderBy(F.desc("total_revenue"), F.asc("productid"))
    )


def sales_by_country(lines: DataFrame) -> DataFrame:
    """Revenue, buyers and revenue per buyer for every customer country."""
    return (
        lines.groupBy("country").agg(
            _money_sum().alias("_rev"), F.count_distinct("customerid").alias("total_customers"))
        .select(
            "country", round_money("_rev").alias("total_revenue"),
            F.col("total_customers").cast("bigint"),
            round_div(F.col("_rev"), F.col("total_customers")).alias("avg_revenue_per_customer"),
        )
    )
