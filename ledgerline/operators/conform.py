"""The second (SQL-style) cleansing rule set.

Text is trimmed of spaces only (tabs, newlines and no-break spaces stay),
there is no title case, and line-item values are forced into their valid
ranges instead of rows being dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import is_clock_time, space_trim


def conform_customers(current: DataFrame) -> DataFrame:
    return current.filter(F.col("customerid").isNotNull()).select(
        space_trim("customerid").alias("customerid"),
        space_trim("firstname").alias("firstname"),
        space_trim("lastname").alias("lastname"),
        F.lower(space_trim("email")).alias("email"),
        space_trim("phone").alias("phone"),
        F.col("registrationdate"),
        space_trim("city").alias("city"),
        space_trim("state").alias("state"),
        space_trim("country").alias("country"),
        F.col("agegroup"),
    )


def conform_products(current: DataFrame) -> DataFrame:
    stock = F.col("stockquantity")
    return current.filter(F.col("productid").isNotNull()).select(
        space_trim("productid").alias("productid"),
        space_trim("productname").alias("productname"),
        space_trim("category").alias("category"),
        F.coalesce(space_trim("subcategory"), F.lit("Unknown")).alias("subcategory"),
        F.col("price"),
        F.col("cost"),
        space_trim("brand").alias("brand"),
        F.when(stock.isNull() | (stock < 0), F.lit(0)).otherwise(stock).cast("int").alias("stockquantity"),
        space_trim("supplierid").alias("supplierid"),
    )


def conform_transactions(current: DataFrame) -> DataFrame:
    time = space_trim("transactiontime")
    return current.filter(F.col("totalamount") > 0).select(
        space_trim("transactionid").alias("transactionid"),
        space_trim("customerid").alias("customerid"),
        F.col("transactiondate"),
        F.when(is_clock_time(time), time).alias("transactiontime"),
        F.upper(space_trim("paymentmethod")).alias("paymentmethod"),
        space_trim("shippingaddress").alias("shippingaddress"),
        F.col("totalamount"),
    )


def conform_items(distinct: DataFrame) -> DataFrame:
    """Every line kept: quantity at least 1 (NULL -> 1), discount clamped to
    0..100 (NULL -> 100), line total at least 0.01 (NULL -> 0.01)."""
    discount = F.greatest(F.least(F.col("discountpercentage"), F.lit(100)), F.lit(0))
    return distinct.select(
        space_trim("itemid").alias("itemid"),
        space_trim("transactionid").alias("transactionid"),
        space_trim("productid").alias("productid"),
        F.greatest(F.col("quantity"), F.lit(1)).cast("int").alias("quantity"),
        F.col("unitprice"),
        discount.cast("decimal(5,2)").alias("discountpercentage"),
        F.greatest(F.col("linetotal"), F.lit(0.01).cast("decimal(3,2)")).cast("decimal(12,2)").alias("linetotal"),
    )
