"""When counted stock was sold out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.versions import first_per_key


def stock_counts(products: DataFrame) -> DataFrame:
    """(productid, day, stockquantity): the last count of each day."""
    counted = products.filter(F.col("stockquantity").isNotNull()).select(
        "productid", F.to_date("loaded_at").alias("day"), "stockquantity", "loaded_at")
    return first_per_key(counted, ["productid", "day"], [F.desc("loaded_at")]).drop("loaded_at")


def stock_out_dates(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Units sold since each stock count, the day on which they reached it and
    what was sold beyond it.

    ``sales`` has (productid, day, units) rows. They are summed per day first, so a
    best seller has one row a day when its days are put in order. A
    count is taken at the end of its day: sales of that day belong to the count before.
    """
    daily = sales.filter(F.col("productid").isNotNull() & F.col("day").isNotNull()).groupBy("productid", "day").agg(
        F.sum("units").alias("units"))
    days = daily.withColumn("stockquantity", F.lit(None).cast("int")).unionByName(
        stock_counts(products).withColumn("units", F.lit(None).cast("bigint")))
    is_count = F.col("units").isNull()
    in_time = Window.partitionBy("productid").orderBy("day", is_count).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = Window.partitionBy("productid", "counted_on").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    covered = days.withColumn("counted_on", F.last(F.when(is_count, F.col("day")), ignorenulls=True).over(in_time)).filter(
        F.col("counted_on").isNotNull()).select(
        "productid", "counted_on", "day", "stockquantity", F.coalesce("units", F.lit(0)).alias("units"),
        F.coalesce(F.sum("units").over(since), F.lit(0)).alias("sold"),
        F.first("stockquantity").over(since).alias("stock"))
    return covered.groupBy("productid", "counted_on").agg(
        F.max("stockquantity").alias("stockquantity"), F.sum("units").alias("units_sold"),
        F.min(F.when(F.col("sold") >= F.col("stock"), F.col("day"))).alias("sold_out_on")).select(
        "productid", "counted_on", "stockquantity", "units_sold", "sold_out_on",
        F.greatest(F.col("units_sold") - F.greatest("stockquantity", F.lit(0)), F.lit(0)).cast("bigint").alias("missing_units"))
