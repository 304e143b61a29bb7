"""Units that each product will sell in the next four weeks.

A product's level is what it sold per four weeks over the last 52 weeks, which
varies far less than its last four weeks. Quantities above nearly all others are
counted as the usual maximum, since a rare bulk order says little about the next weeks.
All products share a season: how much the last four weeks were above the year's
average, times the change at the same time a year earlier. Levels and season
are the model; nothing after the cutoff is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD, YEAR = 28, 364
#: Share of quantities that count in full.
USUAL = 0.99


def dated_sales(items: DataFrame, transactions: DataFrame) -> DataFrame:
    """(productid, quantity, day) of every sold line with a dated order;
    ``items`` are distinct, ``transactions`` current."""
    days = transactions.select("transactionid", F.col("transactiondate").alias("day")).filter(F.col("day").isNotNull())
    sold = items.filter(F.col("productid").isNotNull() & (F.col("quantity") > 0))
    return sold.join(days, "transactionid").select("productid", "quantity", "day")


def fit(sales: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """The levels (productid, recent_units, level) of all products sold in the
    52 weeks up to the cutoff, and the season, one row."""
    age = F.datediff(F.lit(cutoff).cast("date"), "day")
    past = sales.withColumn("age", age).filter(F.col("age").between(0, YEAR + PERIOD - 1))
    usual = past.agg(F.percentile_approx("quantity", USUAL, 10_000)).first()[0] or 1
    past = past.withColumn("units", F.least("quantity", F.lit(usual)))

    def total(value: str, first: int, last: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("age").between(first, last), F.col(value))), F.lit(0))

    levels = past.filter(F.col("age").between(0, YEAR - 1)).groupBy("productid").agg(
        total("quantity", 0, PERIOD - 1).cast("bigint").alias("recent_units"),
        (F.sum("units") * PERIOD / YEAR).alias("level"))

    def ratio(a: Column, b: Column) -> Column:
        return F.when((a > 0) & (b > 0), a / b).otherwise(F.lit(1.0))

    season = past.agg(
        ratio(total("units", 0, PERIOD - 1), total("units", 0, YEAR - 1) * PERIOD / YEAR).alias("recent"),
        ratio(total("units", YEAR - PERIOD, YEAR - 1), total("units", YEAR, YEAR + PERIOD - 1)).alias("change"))
    return levels, season.withColumn("cutoff", F.lit(cutoff).cast("date"))


def forecast(levels: DataFrame, season: DataFrame) -> DataFrame:
    """(productid, recent_units, forecast_units) from a fitted model."""
    factor = season.select((F.col("recent") * F.col("change")).alias("factor")).first()["factor"]
    return levels.select("productid", "recent_units", (F.col("level") * factor).cast("double").alias("forecast_units"))
