"""Analyses of prices and of returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import round_ratio

#: A best seller can hold a large share of all lines, so each price is joined as this many rows.
PRICE_PARTS = 8


def prices_in_force(products: DataFrame) -> DataFrame:
    """(productid, list_price, valid_from, valid_until): the last price loaded
    on a day holds from that day until the day of the next one. The earliest
    price also holds for all time before."""
    daily = products.groupBy("productid", F.to_date("loaded_at").alias("_day")).agg(
        F.max(F.struct("loaded_at", "price")).alias("_last"))
    by_day = Window.partitionBy("productid").orderBy("_day")
    return daily.select(
        "productid", F.col("_last.price").alias("list_price"),
        F.when(F.row_number().over(by_day) > 1, F.col("_day")).alias("valid_from"),
        F.lead("_day").over(by_day).alias("valid_until"))


def off_price_lines(items: DataFrame, transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose unit price differs from the catalogue price in force
    on the order's day, with the money gained or lost by it. Lines without a
    known price are left out."""
    dated = transactions.filter(F.col("transactiondate").isNotNull()).select("transactionid", "transactiondate")
    lines = items.filter(F.col("productid").isNotNull() & F.col("unitprice").isNotNull()).join(dated, "transactionid")
    lines = lines.withColumn("_part", F.pmod(F.xxhash64("itemid"), F.lit(PRICE_PARTS)).cast("int"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(PRICE_PARTS - 1))).alias("_part")
    difference = F.col("unitprice") - F.col("list_price")
    return (
        lines.join(prices_in_force(products).select("*", parts), ["productid", "_part"])
        .filter(F.col("valid_from").isNull() | (F.col("transactiondate") >= F.col("valid_from")))
        .filter(F.col("valid_until").isNull() | (F.col("transactiondate") < F.col("valid_until")))
        .filter(F.col("unitprice") != F.col("list_price"))
        .select("itemid", "productid", "transactiondate", "unitprice", "list_price",
                difference.cast("decimal(11,2)").alias("difference"),
                (difference * F.col("quantity")).cast("decimal(22,2)").alias("impact")))


def cohort_retention(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """For each month of registration and each later month with sales data:
    the cohort's size, its buyers, and those of them who had bought in an
    earlier month, also as a share of the cohort."""
    months = lines.select("customerid", F.trunc("orderdate", "month").alias("month")).distinct()
    firsts = months.groupBy("customerid").agg(F.min("month").alias("first_month"))
    cohorts = customers.groupBy("customerid").agg(F.min("registrationdate").alias("_date")).filter(
        F.col("_date").isNotNull()).select("customerid", F.trunc("_date", "month").alias("cohort"))
    bought = months.join(firsts, "customerid").join(cohorts, "customerid").groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("month") > F.col("first_month")).alias("returning_buyers"))

    span = months.agg(F.min("month").alias("low"), F.max("month").alias("high"))
    start, end = F.greatest(F.add_months("cohort", 1), span.select("low").scalar()), span.select("high").scalar()
    later = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    grid = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size")).select(
        "cohort", "cohort_size", F.explode(later).alias("month"))
    returning = F.coalesce("returning_buyers", F.lit(0))
    return grid.join(bought, ["cohort", "month"], "left").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), F.date_format("month", "yyyy-MM").alias("order_month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"), "cohort_size",
        F.coalesce("buyers", F.lit(0)).alias("buyers"), returning.alias("returning_buyers"),
        round_ratio(returning, F.col("cohort_size"), num_scale=0, den_scale=0, factor=100, out="decimal(5,2)")
        .alias("retention_pct"))
