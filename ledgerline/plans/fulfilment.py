"""Jobs on the way of orders: the time between statuses, orders that the warehouse load leaves out, and order documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import documents, fulfilment, versions
from ledgerline.plans.star import SalesStar
from ledgerline.plans.star_sql import capitalise, space_trim, with_star
from ledgerline.session import work_folder
from ledgerline.sources.files import JSON_OPTIONS, write_json
from ledgerline.sources.staging import SalesTables
from ledgerline.sources.store import TableStore


def order_step_times(spark: SparkSession, folder: str) -> DataFrame:
    """Number, exact median and maximum of the hours from one status to the next, per month."""
    return fulfilment.step_times(SalesTables(spark, folder).order_events)


def rejected_orders(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the orders that the warehouse load leaves out, replacing those of
    the load before, with a report of orders and money per reason."""
    store = TableStore(spark, target or work_folder(spark, "rejected-orders"))
    star = SalesStar(spark, folder)
    version = store.new_version()
    store.write(version, "rejected_orders", fulfilment.rejected_orders(
        star.current_transactions, star.cleansed_customers, star.conformed_items, star.start, star.end))
    rejected = store.read("rejected_orders", version)
    store.write(version, "rejections_by_reason", fulfilment.rejections_by_reason(rejected))
    store.commit(version, ["rejected_orders", "rejections_by_reason"])
    return rejected


def order_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write one JSON document per order, one a line, to gzip files in the folder ``target`` and read them back."""
    target = target or work_folder(spark, "order-documents")
    tables = SalesTables(spark, folder)
    found = documents.order_documents(
        versions.current_transactions(tables.transactions), versions.current_customers(tables.customers),
        versions.current_products(tables.products), versions.distinct_items(tables.items), tables.order_events)
    write_json(found, target, compression="gzip")
    return spark.read.schema(found.schema).options(**JSON_OPTIONS, mode="FAILFAST").json(target)


# ---------------------------------------------------------------- DuckDB statements of the queries above

ORDER_STEP_TIMES_SQL = f"""
WITH e AS (
  SELECT DISTINCT orderid, status_at, {capitalise('orderstatus')} AS s FROM order_events WHERE orderstatus IS NOT NULL),
w AS (
  SELECT strftime(min(status_at) OVER (PARTITION BY orderid), '%Y-%m') AS order_month, s AS from_status,
         lead(s) OVER o AS to_status, (epoch_us(lead(status_at) OVER o) - epoch_us(status_at)) / 3.6e9 AS hours
  FROM e WINDOW o AS (PARTITION BY orderid ORDER BY status_at))
SELECT order_month, from_status, to_status, count(*) AS steps, median(hours) AS median_hours, max(hours) AS max_hours
FROM w WHERE to_status IS NOT NULL GROUP BY ALL
"""

REJECTED_ORDERS_SQL = with_star(f"""
, l AS (SELECT transactionid AS t, sum(linetotal) AS line_total FROM conformed_items GROUP BY 1),
r AS (
  SELECT x.transactionid, x.customerid, x.transactiondate, x.totalamount,
         CASE WHEN coalesce(totalamount, 0) <= 0 THEN 'no_amount'
              WHEN c.customerid IS NULL THEN 'no_customer'
              WHEN coalesce(transactiondate NOT BETWEEN DATE '2024-01-01' AND DATE '2026-12-31', true) THEN 'no_calendar_day'
              WHEN l.t IS NULL THEN 'no_lines' END AS reason,
         CAST(coalesce(l.line_total, 0) AS DECIMAL(16,2)) AS line_total
  FROM current_tx x LEFT JOIN l ON {space_trim('x.transactionid')} = l.t
  LEFT JOIN (SELECT DISTINCT customerid FROM dim_customers) c ON {space_trim('x.customerid')} = c.customerid)
SELECT * FROM r WHERE reason IS NOT NULL
""")

ORDER_DOCUMENTS_SQL = """
WITH c AS (SELECT * FROM stg_customers QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY loaded_at DESC) = 1),
p AS (SELECT * FROM stg_products QUALIFY row_number() OVER (PARTITION BY productid ORDER BY loaded_at DESC) = 1),
t AS (SELECT * FROM stg_transactions QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY loaded_at DESC) = 1),
l AS (
  SELECT i.transactionid, list(row(itemid, i.productid, productname, quantity, unitprice, linetotal) ORDER BY itemid) AS lines
  FROM (SELECT DISTINCT ON (itemid) * FROM stg_transaction_items) i LEFT JOIN p USING (productid) GROUP BY 1),
s AS (
  SELECT orderid, list(row(orderstatus, status_at) ORDER BY status_at) AS statuses
  FROM (SELECT DISTINCT orderid, orderstatus, status_at FROM order_events) GROUP BY 1)
SELECT t.transactionid, transactiondate, paymentmethod, totalamount, t.customerid, firstname, lastname, email,
       coalesce(lines, []) AS lines, coalesce(statuses, []) AS statuses
FROM t LEFT JOIN c ON t.customerid = c.customerid LEFT JOIN l ON t.transactionid = l.transactionid LEFT JOIN s ON t.transactionid = s.orderid
"""
