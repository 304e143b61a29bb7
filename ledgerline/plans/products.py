"""Jobs on products: pairs bought together, recommendations, expected demand, sold-out stock, and deliveries whose files differ in their columns."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import space_trim
from ledgerline.operators import baskets, forecast, recommendations, stock
from ledgerline.operators.versions import current_customers, current_products, current_transactions, distinct_items, first_per_key
from ledgerline.session import work_folder
from ledgerline.sources.staging import PRODUCTS, SCHEMAS, SalesTables
from ledgerline.sources.store import TableStore

#: Values for columns that a delivery lacks; others become NULL.
DEFAULTS = {"stockquantity": 0}


def basket_product_pairs(spark: SparkSession, folder: str, min_support: float = 0.002) -> DataFrame:
    """Products that consumers and business buyers often order together."""
    tables = SalesTables(spark, folder)
    return baskets.product_pairs(tables.items.unionByName(tables.bulk_items), min_support)


def purchases(tables: SalesTables) -> DataFrame:
    """(customerid, productid, day) of every line sold."""
    orders = current_transactions(tables.transactions).select(
        "transactionid", space_trim("customerid").alias("customerid"), F.col("transactiondate").alias("day"))
    return distinct_items(tables.items).filter(F.col("quantity") > 0).join(orders, "transactionid").select(
        "customerid", "productid", "day")


def product_recommendations(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """For each customer, the products they are most likely to buy for the first time."""
    tables = SalesTables(spark, folder)
    return recommendations.recommend(
        purchases(tables), current_customers(tables.customers), current_products(tables.products), count)


def product_demand_forecast(spark: SparkSession, folder: str, cutoff: str = "2025-12-03", target: str | None = None) -> DataFrame:
    """Fit the demand model on sales up to ``cutoff``, store it, and forecast from the stored model."""
    store = TableStore(spark, target or work_folder(spark, "demand"))
    tables = SalesTables(spark, folder)
    levels, season = forecast.fit(
        forecast.dated_sales(distinct_items(tables.items), current_transactions(tables.transactions)), cutoff)
    store.publish({"demand_levels": levels, "demand_season": season})
    return forecast.forecast(store.read("demand_levels"), store.read("demand_season"))


def stock_out_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The day on which each counted stock was sold out, and the units sold beyond it."""
    tables = SalesTables(spark, folder)
    sold = distinct_items(tables.items).filter(F.col("quantity") > 0).join(
        current_transactions(tables.transactions).select("transactionid", F.col("transactiondate").alias("day")), "transactionid")
    return stock.stock_out_dates(tables.products, sold.select("productid", "day", F.col("quantity").alias("units")))


def read_deliveries(spark: SparkSession, deliveries: list[str], schema: str, defaults: dict) -> DataFrame:
    """The rows of all deliveries with the declared columns, bound by name.
    A column that a delivery lacks gets its default; a delivered NULL stays.

    The columns of each delivery come from its Parquet footers. Deliveries
    with the same columns are read together, so the plan has as many scans as
    there are different headers.
    """
    declared = spark.createDataFrame([], schema).schema
    with ThreadPoolExecutor(16) as pool:
        headers = pool.map(lambda path: frozenset(spark.read.parquet(path).columns), deliveries)
    alike = defaultdict(list)
    for path, header in zip(deliveries, headers):
        alike[header & frozenset(declared.names)].append(path)

    def bound(header: frozenset, paths: list[str]) -> DataFrame:
        rows = spark.read.schema(", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in declared if f.name in header)).parquet(*paths)
        return rows.select(*[F.col(f.name) if f.name in header else F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name)
                             for f in declared])

    return reduce(DataFrame.unionByName, [bound(header, paths) for header, paths in alike.items()])


def load_product_deliveries(spark: SparkSession, deliveries: list[str], target: str | None = None) -> DataFrame:
    """Merge deliveries (folders of Parquet files) into the stored production
    table of products and return it. The newest row of a product replaces
    older ones whole, whatever the order of loading."""
    store = TableStore(spark, target or work_folder(spark, "products"))
    rows = read_deliveries(spark, deliveries, SCHEMAS[PRODUCTS], DEFAULTS).withColumn(
        "created_at", F.current_timestamp()).withColumn("updated_at", F.col("created_at"))
    if "products" in store.tables():
        rows = store.read("products").unionByName(rows)
    # Of equal load times the row stored first stays, so loading a delivery again changes nothing.
    newest = first_per_key(rows, "productid", [F.desc("loaded_at"), F.asc("updated_at")])
    created = rows.groupBy("productid").agg(F.min("created_at").alias("created_at"))
    store.publish({"products": newest.drop("created_at").join(created, "productid")})
    return store.read("products").drop("loaded_at", "created_at", "updated_at")


# ---------------------------------------------------------------- DuckDB statements of the queries above

BASKET_PRODUCT_PAIRS_SQL = """
WITH l AS (
  SELECT DISTINCT transactionid, productid
  FROM (SELECT * FROM stg_transaction_items UNION ALL SELECT * FROM bulk_order_items) WHERE productid IS NOT NULL),
n AS (SELECT count(DISTINCT transactionid) AS n FROM l),
o AS (SELECT productid, count(*) AS c FROM l GROUP BY productid),
f AS (SELECT l.* FROM l JOIN o USING (productid), n WHERE 1000 * c >= 2 * n),
p AS (
  SELECT a.productid AS product_a, b.productid AS product_b, count(*) AS together
  FROM f a JOIN f b ON a.transactionid = b.transactionid AND a.productid < b.productid GROUP BY 1, 2)
SELECT product_a, product_b, together AS orders_together, a.c AS orders_a, b.c AS orders_b,
       together / n AS support, (together / n) / ((a.c / n) * (b.c / n)) AS lift
FROM p JOIN o a ON a.productid = product_a JOIN o b ON b.productid = product_b, n
WHERE 1000 * together >= 2 * n
"""

LOAD_PRODUCT_DELIVERIES_SQL = """
SELECT productid, productname, category, subcategory, price, cost, brand,
       CASE WHEN day(loaded_at) % 2 = 0 THEN 0 ELSE stockquantity END AS stockquantity, supplierid
FROM stg_products
QUALIFY row_number() OVER (PARTITION BY productid ORDER BY loaded_at DESC) = 1
"""

STOCK_OUT_DATES_SQL = """
WITH t AS (SELECT * FROM stg_transactions QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY loaded_at DESC) = 1),
s AS (
  SELECT productid, transactiondate AS day, sum(quantity) AS units
  FROM (SELECT DISTINCT ON (itemid) * FROM stg_transaction_items) JOIN t USING (transactionid) WHERE quantity > 0 GROUP BY ALL),
c AS (
  SELECT productid, CAST(loaded_at AS DATE) AS counted_on, stockquantity FROM stg_products WHERE stockquantity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY productid, CAST(loaded_at AS DATE) ORDER BY loaded_at DESC) = 1),
p AS (SELECT *, lead(counted_on) OVER (PARTITION BY productid ORDER BY counted_on) AS next_count FROM c),
d AS (
  SELECT p.*, day, units, sum(units) OVER (PARTITION BY p.productid, counted_on ORDER BY day) AS sold
  FROM p LEFT JOIN s ON s.productid = p.productid AND day > counted_on AND (next_count IS NULL OR day <= next_count))
SELECT productid, counted_on, stockquantity, coalesce(sum(units), 0) AS units_sold,
       CASE WHEN stockquantity <= 0 THEN counted_on ELSE min(day) FILTER (sold >= stockquantity) END AS sold_out_on,
       greatest(coalesce(sum(units), 0) - greatest(stockquantity, 0), 0) AS missing_units
FROM d GROUP BY productid, counted_on, stockquantity
"""
