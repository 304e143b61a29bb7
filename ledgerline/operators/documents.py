"""Orders as documents: everything known about an order in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE = ["itemid", "productid", "productname", "quantity", "unitprice", "linetotal"]


def order_documents(transactions: DataFrame, customers: DataFrame, products: DataFrame, items: DataFrame,
                    events: DataFrame) -> DataFrame:
    """Each of ``transactions`` with its customer, its lines by item id and its
    statuses in time. A list without entries is empty, not NULL.

    The tables hold current rows, one per id; copies in ``events`` count once. Lines
    get their product's name before they are gathered, while a best seller's rows can
    still be split over tasks. A document holds its whole order, so the longest order
    has to fit in a task's memory.
    """
    lines = items.join(products.select("productid", "productname"), "productid", "left").groupBy("transactionid").agg(
        F.sort_array(F.collect_list(F.struct(*LINE))).alias("lines"))
    statuses = events.select(F.col("orderid").alias("transactionid"), "orderstatus", "status_at").distinct().groupBy(
        "transactionid").agg(F.sort_array(F.collect_list(F.struct("status_at", "orderstatus"))).alias("statuses"))
    orders = transactions.select("transactionid", "transactiondate", "paymentmethod", "totalamount", "customerid").join(
        customers.select("customerid", "firstname", "lastname", "email"), "customerid", "left")
    return orders.join(lines, "transactionid", "left").join(statuses, "transactionid", "left").select(
        "transactionid", "transactiondate", "paymentmethod", "totalamount", "customerid", "firstname", "lastname", "email",
        F.coalesce("lines", F.array()).alias("lines"),
        F.transform(F.coalesce("statuses", F.array()), lambda s: F.struct(s.orderstatus.alias("orderstatus"), s.status_at.alias("status_at"))).alias("statuses"))
