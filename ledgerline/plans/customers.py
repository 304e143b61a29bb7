"""Jobs on customers: segments for the customer dimension, the erasure of personal data, and the merging of duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import erasure, identity, segments
from ledgerline.operators.versions import current_customers, current_transactions
from ledgerline.plans.star import SalesStar
from ledgerline.plans.star_sql import strip, with_star
from ledgerline.session import store_table, work_folder
from ledgerline.sources.staging import SalesTables
from ledgerline.sources.store import TableStore

CUSTOMERS, TRANSACTIONS, ERASURES = "customers", "transactions", "erased_customers"


def customer_rfm_segments(spark: SparkSession, folder: str, as_of: str = "2026-01-01", target: str | None = None) -> DataFrame:
    """Score all customers with orders, and store the scores together with
    the customer dimension that carries their segments."""
    store = TableStore(spark, target or work_folder(spark, "segments"))
    star = SalesStar(spark, folder)
    found = store_table(segments.rfm_segments(star.lines, as_of), "segments")
    store.publish({"customer_segments": found, "dimcustomers": segments.with_segments(star.dim_customers, found)})
    return store.read("customer_segments")


def erase_stored(store: TableStore, as_of: str, inactive_days: int) -> DataFrame:
    """Erase inactive customers from the stored tables. Customers, transactions
    and the log of erased ids become current together, or not at all."""
    customers, transactions = store.read(CUSTOMERS), store.read(TRANSACTIONS)
    gone = store_table(erasure.inactive_customers(customers, transactions, as_of, inactive_days), "inactive-customers")
    log = gone.select(F.col("id").alias("customerid"), F.lit(as_of).cast("date").alias("erased_on"))
    if ERASURES in store.tables():
        earlier = store.read(ERASURES)
        log = earlier.unionByName(log.join(earlier.select("customerid"), "customerid", "left_anti"))
    store.publish({CUSTOMERS: erasure.erase_customers(customers, gone), ERASURES: log,
                   TRANSACTIONS: erasure.erase_addresses(transactions, gone)})
    return store.read(CUSTOMERS)


def erase_inactive_customers(spark: SparkSession, folder: str, as_of: str = "2026-01-01", inactive_days: int = 180,
                             target: str | None = None) -> DataFrame:
    """Store the delivered customers and transactions, unless ``target`` has
    them already, and erase the inactive customers there."""
    store = TableStore(spark, target or work_folder(spark, "erasure"))
    if CUSTOMERS not in store.tables():
        tables = SalesTables(spark, folder)
        store.publish({CUSTOMERS: tables.customers, TRANSACTIONS: tables.transactions})
    return erase_stored(store, as_of, inactive_days)


def merge_duplicate_customers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge customer records that share an e-mail or phone, and store the merged
    customers together with the transactions that now point to them."""
    store = TableStore(spark, target or work_folder(spark, "merged-customers"))
    tables = SalesTables(spark, folder)
    current = store_table(current_customers(tables.customers), "current-customers")
    survivor_of = store_table(identity.survivors(current), "survivors")
    version = store.new_version()
    store.write(version, TRANSACTIONS, identity.move_orders(tables.transactions, survivor_of))
    orders = current_transactions(store.read(TRANSACTIONS, version)).groupBy("customerid").agg(F.count(F.lit(1)).alias("orders"))
    merged = identity.merged_customers(current, survivor_of).join(orders, "customerid", "left").withColumn(
        "orders", F.coalesce("orders", F.lit(0)))
    store.write(version, CUSTOMERS, merged.select(
        *[c for c in current.columns if c != "loaded_at"], "merged_records", "orders"))
    store.commit(version, [CUSTOMERS, TRANSACTIONS])
    return store.read(CUSTOMERS)


# ---------------------------------------------------------------- DuckDB statements of the queries above

CUSTOMER_RFM_SEGMENTS_SQL = with_star("""
, m AS (
  SELECT customerid, CAST(datediff('day', max(orderdate), DATE '2026-01-01') AS INTEGER) AS recency_days,
         count(DISTINCT orderid) AS frequency, CAST(sum(totalamount) AS DECIMAL(16,2)) AS monetary
  FROM lines GROUP BY customerid),
s AS (
  SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
         CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
         CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
  FROM m)
SELECT *, recency_score || '' || frequency_score || '' || monetary_score AS customersegment FROM s
""")

ERASE_INACTIVE_CUSTOMERS_SQL = f"""
WITH active AS (
  SELECT {strip('customerid')} AS id FROM stg_transactions WHERE transactiondate >= DATE '2026-01-01' - 180
  UNION SELECT {strip('customerid')} FROM stg_customers WHERE registrationdate >= DATE '2026-01-01' - 180),
c AS (
  SELECT *, {strip('customerid')} NOT IN (SELECT id FROM active WHERE id IS NOT NULL) AS erased
  FROM (SELECT DISTINCT ON (customerid, loaded_at) * FROM stg_customers))
SELECT customerid, CASE WHEN NOT erased THEN firstname END AS firstname, CASE WHEN NOT erased THEN lastname END AS lastname,
       CASE WHEN NOT erased THEN email END AS email, CASE WHEN NOT erased THEN phone END AS phone, registrationdate,
       CASE WHEN NOT erased THEN city END AS city, state, country, agegroup, loaded_at, erased
FROM c
"""

MERGE_DUPLICATE_CUSTOMERS_SQL = f"""
WITH RECURSIVE c AS (
  SELECT * FROM stg_customers QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY loaded_at DESC) = 1),
l AS (
  SELECT customerid, lower({strip('email')}) AS v FROM c WHERE contains(email, '@')
  UNION SELECT customerid, regexp_replace(phone, '[^0-9]', '', 'g') FROM c WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10),
e AS (SELECT DISTINCT a.customerid AS a, b.customerid AS b FROM l a JOIN l b USING (v)),
r AS (SELECT customerid AS a, customerid AS b FROM c UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b),
g AS (SELECT a AS customerid, min(b) AS survivor FROM r GROUP BY a),
o AS (
  SELECT survivor, count(*) AS orders
  FROM (SELECT * FROM stg_transactions QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY loaded_at DESC) = 1)
  JOIN g USING (customerid) GROUP BY survivor),
m AS (
  SELECT survivor AS customerid,
         {", ".join(f"first({x} ORDER BY loaded_at DESC, customerid) FILTER ({x} IS NOT NULL) AS {x}" for x in ("firstname", "lastname", "email", "phone"))},
         min(registrationdate) AS registrationdate,
         {", ".join(f"first({x} ORDER BY loaded_at DESC, customerid) FILTER ({x} IS NOT NULL) AS {x}" for x in ("city", "state", "country", "agegroup"))},
         count(*) AS merged_records
  FROM c JOIN g USING (customerid) GROUP BY survivor)
SELECT m.*, coalesce(orders, 0) AS orders FROM m LEFT JOIN o ON m.customerid = o.survivor
"""
