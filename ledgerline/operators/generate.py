"""Synthetic sales tables of any size, generated as distributed Spark jobs.

Rows come from ``spark.range`` and every field is a seeded draw of its row
(:mod:`ledgerline.functions.draws`), so the same parameters and seed give the
same rows however the work is split. Transactions draw a customer and items
draw a product by ordinal, joined to the given tables numbered with dense keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.draws import draw, draw_choice, draw_int
from ledgerline.functions.keys import dense_keys

# Value lists of the generated sales tables: age groups, country, product
# category and subcategory pairs, payment methods and discount percentages.
AGE_GROUPS = ["18-25", "26-35", "36-45", "46-60", "60+"]
COUNTRY = "India"
CATEGORY_PAIRS = [
    ("Electronics", "Mobiles"), ("Electronics", "Laptops"), ("Clothing", "Men"), ("Clothing", "Women"),
    ("Home & Kitchen", "Appliances"), ("Books", "Fiction"), ("Sports", "Outdoor"), ("Beauty", "Skincare"),
]
PAYMENT_METHODS = ["Credit Card", "Debit Card", "UPI", "Cash on Delivery", "Net Banking"]
DISCOUNTS = [0, 5, 10, 15, 20]

# Invented name parts and places for generated rows.
NAME_STARTS = ["Ar", "Be", "Cha", "Da", "Ela", "Fa", "Ga", "Ha", "Ish", "Ja", "Ka", "La", "Ma", "Na",
               "Om", "Pa", "Ra", "Sa", "Ta", "Va", "Ya", "Za"]
NAME_ENDS = ["an", "ara", "av", "ena", "esh", "ia", "ika", "in", "ir", "ita", "na", "ol", "un", "ya"]
STATES = ["Maharashtra", "Karnataka", "Tamil Nadu", "Gujarat", "Rajasthan", "Kerala", "Punjab",
          "Haryana", "West Bengal", "Telangana"]
CITIES = ["Mumbai", "Bengaluru", "Chennai", "Ahmedabad", "Jaipur", "Kochi", "Amritsar", "Gurugram",
          "Kolkata", "Hyderabad"]
PRODUCT_WORDS = ["Classic", "Smart", "Ultra", "Eco", "Prime", "Compact", "Deluxe", "Essential"]
PRODUCT_NOUNS = ["Kit", "Set", "Pack", "Edition", "Model", "Series", "Collection", "Bundle"]
BRANDS = ["Northwind", "Sunrise", "Bluepeak", "Greenleaf", "Ironwood", "Silverline"]
STREETS = ["Station", "Temple", "Market", "Lake", "Hill", "Park", "Church", "Mill"]


def _name(seed: int, i, field: str):
    return F.concat(draw_choice(seed, i, field + "a", NAME_STARTS), draw_choice(seed, i, field + "b", NAME_ENDS))


def gen_customers(spark: SparkSession, n: int, seed: int = 42, as_of: str = "2026-01-01",
                  partitions: int | None = None) -> DataFrame:
    i = F.col("id")
    first, last = _name(seed, i, "first"), _name(seed, i, "last")
    phone = F.format_string("%d%09d", draw_int(seed, i, "phone1", 6, 9),
                            (draw(seed, i, "phone2") % F.lit(1_000_000_000)))
    place = draw_int(seed, i, "place", 0, len(STATES) - 1)
    return spark.range(1, n + 1, numPartitions=partitions).select(
        F.format_string("CUST%04d", i).alias("customerid"),
        first.alias("firstname"), last.alias("lastname"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), i.cast("string"), F.lit("@example.com")).alias("email"),
        phone.alias("phone"),
        F.date_sub(F.lit(as_of).cast("date"), draw_int(seed, i, "registered", 0, 365)).alias("registrationdate"),
        F.element_at(F.array(*[F.lit(c) for c in CITIES]), place + 1).alias("city"),
        F.element_at(F.array(*[F.lit(s) for s in STATES]), place + 1).alias("state"),
        F.lit(COUNTRY).alias("country"),
        draw_choice(seed, i, "age", AGE_GROUPS).alias("agegroup"),
    )


def gen_products(spark: SparkSession, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    i = F.col("id")
    pair = draw_int(seed, i, "category", 1, len(CATEGORY_PAIRS))
    cats = F.array(*[F.lit(c) for c, _ in CATEGORY_PAIRS])
    subs = F.array(*[F.lit(s) for _, s in CATEGORY_PAIRS])
    price = (draw(seed, i, "price") % F.lit(495_001) + 5_000).cast("decimal(12,0)") / 100
    share = draw_int(seed, i, "cost", 51, 89)
    return spark.range(1, n + 1, numPartitions=partitions).select(
        F.format_string("PROD%04d", i).alias("productid"),
        F.concat_ws(" ", draw_choice(seed, i, "word", PRODUCT_WORDS),
                    draw_choice(seed, i, "noun", PRODUCT_NOUNS), i.cast("string")).alias("productname"),
        F.element_at(cats, pair).alias("category"),
        F.element_at(subs, pair).alias("subcategory"),
        price.cast("decimal(10,2)").alias("price"),
        F.round(price * share / 100, 2).cast("decimal(10,2)").alias("cost"),
        draw_choice(seed, i, "brand", BRANDS).alias("brand"),
        draw_int(seed, i, "stock", 0, 1000).alias("stockquantity"),
        F.format_string("SUPP%04d", i).alias("supplierid"),
    )


def _numbered(df: DataFrame, key: str, ordinal: str) -> DataFrame:
    return dense_keys(df.select(key), [key], ordinal)


def gen_transactions(spark: SparkSession, n: int, customers: DataFrame, seed: int = 42,
                     as_of: str = "2026-01-01", partitions: int | None = None) -> DataFrame:
    """n headers, each for a customer drawn uniformly from ``customers``;
    totals stay 0.00 until :func:`ledgerline.operators.transactions.transaction_totals`."""
    i = F.col("id")
    numbered = _numbered(customers, "customerid", "_ord")
    m = customers.select("customerid").agg(F.count(F.lit(1))).scalar()
    time = F.format_string("%02d:%02d:%02d", draw_int(seed, i, "h", 0, 23), draw_int(seed, i, "m", 0, 59),
                           draw_int(seed, i, "s", 0, 59))
    address = F.format_string("%d %s Road, %s", draw_int(seed, i, "house", 1, 999),
                              draw_choice(seed, i, "street", STREETS), draw_choice(seed, i, "city", CITIES))
    headers = spark.range(1, n + 1, numPartitions=partitions).select(
        F.format_string("TXN%05d", i).alias("transactionid"),
        (F.lit(1) + draw(seed, i, "customer") % m).alias("_ord"),
        F.date_sub(F.lit(as_of).cast("date"), draw_int(seed, i, "date", 0, 365)).alias("transactiondate"),
        time.alias("transactiontime"),
        draw_choice(seed, i, "payment", PAYMENT_METHODS).alias("paymentmethod"),
        address.alias("shippingaddress"),
        F.lit(0).cast("decimal(12,2)").alias("totalamount"),
    )
    return headers.join(numbered, "_ord").select(
        "transactionid", "customerid", "transactiondate", "transactiontime", "paymentmethod",
        "shippingaddress", "totalamount")


def gen_items(transactions: DataFrame, products: DataFrame, seed: int = 42) -> DataFrame:
    """One to five lines per transaction priced from the catalogue; item ids
    run from 1 in transaction id order, then line order, without gaps."""
    t = F.col("transactionid")
    m = products.select("productid").agg(F.count(F.lit(1))).scalar()
    numbered = dense_keys(products.select("productid", "price"), ["productid"], "_ord")
    lines = transactions.select(
        "transactionid",
        F.explode(F.sequence(F.lit(1), draw_int(seed, F.xxhash64(t), "lines", 1, 5))).alias("line"))
    row = F.xxhash64(t, F.col("line"))
    drawn = lines.select(
        "transactionid", "line",
        (F.lit(1) + draw(seed, row, "product") % m).alias("_ord"),
        draw_int(seed, row, "quantity", 1, 5).alias("quantity"),
        F.element_at(F.array(*[F.lit(d) for d in DISCOUNTS]), draw_int(seed, row, "discount", 1, len(DISCOUNTS)))
        .cast("decimal(5,2)").alias("discountpercentage"),
    )
    priced = drawn.join(numbered, "_ord")
    total = F.round(F.col("quantity") * F.col("price") * (100 - F.col("discountpercentage")) / 100, 2)
    keyed = dense_keys(priced, ["transactionid", "line"], "_item")
    return keyed.select(
        F.format_string("ITEM%05d", F.col("_item")).alias("itemid"),
        "transactionid", "productid", F.col("quantity").cast("int"),
        F.col("price").cast("decimal(10,2)").alias("unitprice"),
        "discountpercentage",
        total.cast("decimal(12,2)").alias("linetotal"),
    )
