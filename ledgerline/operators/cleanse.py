"""The first cleansing rule set (production load of customers and products).

Text is stripped of Unicode white space; names are title-cased with a capital
after any non-letter; money cannot go negative and cost is capped at price.
Transactions and line items have simple positive-value filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import strip, title_case

CUSTOMER_COLUMNS = [
    "customerid", "firstname", "lastname", "email", "phone", "registrationdate",
    "city", "state", "country", "agegroup",
]
PRODUCT_COLUMNS = [
    "productid", "productname", "category", "subcategory", "price", "cost", "brand",
    "stockquantity", "supplierid",
]
TRANSACTION_COLUMNS = [
    "transactionid", "customerid", "transactiondate", "transactiontime", "paymentmethod",
    "shippingaddress", "totalamount",
]
ITEM_COLUMNS = [
    "itemid", "transactionid", "productid", "quantity", "unitprice", "discountpercentage",
    "linetotal",
]


def cleanse_customers(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stripped ids and places, title-cased names, lower-case e-mail, NULL age
    group as 'Unknown'. Phone and registration date pass unchanged; no row is
    dropped. Idempotent. Columns named in ``keep`` are carried unchanged."""
    return current.select(
        strip("customerid").alias("customerid"),
        title_case(strip("firstname")).alias("firstname"),
        title_case(strip("lastname")).alias("lastname"),
        F.lower(strip("email")).alias("email"),
        F.col("phone"),
        F.col("registrationdate"),
        strip("city").alias("city"),
        strip("state").alias("state"),
        strip("country").alias("country"),
        F.coalesce(F.col("agegroup"), F.lit("Unknown")).alias("agegroup"),
        *[F.col(c) for c in keep],
    )


def cleanse_products(current: DataFrame) -> DataFrame:
    """Stripped text, title-cased names ('Unknown Product' when missing), price
    floored at 0, cost capped at the new price (ignoring a NULL side) and
    floored at 0."""
    price = F.when(F.col("price") < 0, F.lit(0)).otherwise(F.col("price")).cast("decimal(10,2)")
    capped = F.least(F.col("cost"), price)
    cost = F.when(capped < 0, F.lit(0)).otherwise(capped).cast("decimal(10,2)")
    return current.select(
        strip("productid").alias("productid"),
        F.coalesce(title_case(strip("productname")), F.lit("Unknown Product")).alias("productname"),
        strip("category").alias("category"),
        strip("subcategory").alias("subcategory"),
        price.alias("price"),
        cost.alias("cost"),
        strip("brand").alias("brand"),
        F.col("stockquantity"),
        F.col("supplierid"),
    )


def profit_margin(products: DataFrame) -> DataFrame:
    """(price - cost) / price * 100, unrounded; 0 when price is 0 or either is NULL."""
    margin = (F.col("price") - F.col("cost")).cast("double") / F.col("price").cast("double") * 100.0
    ok = F.col("price").isNotNull() & F.col("cost").isNotNull() & (F.col("price") != 0)
    return products.select(
        "productid", F.when(ok, margin).otherwise(F.lit(0.0)).alias("profit_margin"))


def price_band(price) -> F.Column:
    """'Budget' for (-0.01, 50], 'Mid-range' for (50, 200], 'Premium' above 200."""
    return (
        F.when((price > -0.01) & (price <= 50), "Budget")
        .when((price > 50) & (price <= 200), "Mid-range")
        .when(price > 200, "Premium")
    )


def price_category(products: DataFrame) -> DataFrame:
    return products.select("productid", "price", price_band(F.col("price")).alias("price_category"))


def filter_transactions(current: DataFrame) -> DataFrame:
    """Transactions with a positive total; NULL totals are dropped."""
    return current.filter(F.col("totalamount") > 0).select(*TRANSACTION_COLUMNS)


def filter_items(distinct: DataFrame) -> DataFrame:
    """Line items with a positive quantity; NULL quantities are dropped."""
    return distinct.filter(F.col("quantity") > 0).select(*ITEM_COLUMNS)
