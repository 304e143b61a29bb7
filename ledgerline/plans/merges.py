"""Jobs that merge a delivery into a stored table. Repeating one with the same
rows changes nothing.

Without a ``target`` they start from an empty table in the shared checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import orders, versions
from ledgerline.plans.months import MONTH, changed_months, part, store_months, with_month
from ledgerline.session import cut_lineage, work_folder
from ledgerline.sources.staging import SalesTables
from ledgerline.sources.store import TableStore

ORDERS = "orders"


def insert_if_absent_load(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Append to the customer table stored at ``target`` (Parquet) the
    delivered customers whose id it does not hold yet, earliest version
    first; existing rows are never touched, so running it again adds
    nothing. Returns the rows appended."""
    incoming = SalesTables(spark, folder).customers
    try:
        existing = spark.read.parquet(target)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        existing = incoming.limit(0)
    additions = cut_lineage(versions.insert_if_absent(existing, incoming, "customerid"))
    additions.write.mode("append").parquet(target)
    return additions


def insert_if_absent_customers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The stored customer table after adding the delivered customers that it lacked."""
    target = target or work_folder(spark, "customers")
    insert_if_absent_load(spark, folder, target)
    return spark.read.parquet(target)


def order_status_current(spark: SparkSession, folder: str, target: str | None = None,
                         loaded_until: str | None = None) -> DataFrame:
    """Merge the delivered status events (up to ``loaded_until``) into the
    stored orders table and return it: the current status of every order.

    Next to each order the table keeps the times of its few events, which
    tells repeated events from new ones. It is stored by month of order, and
    only months with an order that changes are written anew."""
    store = TableStore(spark, target or work_folder(spark, "orders"))
    arrived = cut_lineage(orders.merge_status(orders.status_rows(SalesTables(spark, folder, loaded_until=loaded_until).order_events)))
    if not store.parts(ORDERS):
        store_months(store, ORDERS, arrived, "orderdate", set())
        return store.read_parts(ORDERS, arrived.schema).drop("seen")

    ids = arrived.select(F.col("orderid").alias("_id"))
    same_order = F.col("orderid").eqNullSafe(F.col("_id"))
    before = cut_lineage(store.read_parts(ORDERS, arrived.schema).join(ids, same_order, "left_semi"))
    after = cut_lineage(orders.merge_status(before.unionByName(arrived)))
    months = changed_months(before, after, "orderdate")
    if months:
        others = store.read_parts(ORDERS, arrived.schema, [part(m) for m in months]).join(ids, same_order, "left_anti")
        moved = with_month(after, "orderdate").filter(F.col(MONTH).isin(*months)).drop(MONTH)
        store_months(store, ORDERS, others.unionByName(moved), "orderdate", months)
    return store.read_parts(ORDERS, arrived.schema).drop("seen")


ORDER_COLUMNS = ["orderid", "customerid", "orderdate", "orderstatus"]


def seed_orders(spark: SparkSession, folder: str, n: int = 5000, target: str | None = None) -> DataFrame:
    """Add the seed orders to the stored orders table and return all of it.
    Orders already there stay as they are. The table starts with the current
    status of every order; seeds are stored beside it, so nothing is rewritten."""
    store = TableStore(spark, target or work_folder(spark, "seeded-orders"))
    if not store.parts(ORDERS):
        current = orders.order_status_current(SalesTables(spark, folder).order_events)
        store.publish({f"{ORDERS}/delivered": current.select(*ORDER_COLUMNS)})
    seeds = orders.seed_orders(spark, n)
    stored = store.read_parts(ORDERS, seeds.schema)
    absent = cut_lineage(seeds.join(stored.select("orderid"), "orderid", "left_anti").select(*ORDER_COLUMNS))
    if not absent.isEmpty():
        store.publish({f"{ORDERS}/{store.new_version()}": absent})
    return store.read_parts(ORDERS, seeds.schema)
