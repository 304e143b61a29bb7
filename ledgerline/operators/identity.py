"""Probable duplicate customers: records linked by a shared e-mail or phone.

Links are transitive, so the groups are the connected components of a graph.
Emitting every pair of customers that share a value would be quadratic in the
size of a popular value; instead each customer is linked to its normalised
e-mail and phone *values*, with one link per customer and attribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import strip
from ledgerline.operators.components import connected_components

VALUE_MARK = "~"


def contact_links(customers: DataFrame) -> DataFrame:
    """(customerid, value) edges: normalised e-mail (stripped, lower case,
    must contain '@') and phone (digits only, exactly 10)."""
    email = F.lower(strip("email"))
    digits = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    by_email = customers.select(
        "customerid", F.when(email.contains("@"), F.concat(F.lit("e:"), email)).alias("value"))
    by_phone = customers.select(
        "customerid", F.when(F.length(digits) == 10, F.concat(F.lit("p:"), digits)).alias("value"))
    return by_email.unionByName(by_phone).filter(F.col("value").isNotNull()).distinct()


def connected_labels(edges: DataFrame) -> DataFrame:
    """(customerid, label): the smallest customer id reachable through shared
    values, for every customer that has at least one edge."""
    # The mark sorts values behind all customer ids, so a component is named by a customer.
    links = edges.select("customerid", F.concat(F.lit(VALUE_MARK), "value").alias("value"))
    return connected_components(links, "customerid", "value").filter(~F.col("node").startswith(VALUE_MARK)).select(
        F.col("node").alias("customerid"), F.col("component").alias("label"))


def customer_duplicate_groups(current: DataFrame) -> DataFrame:
    """Customers in a linked group of two or more, with the group's smallest
    customer id as its id and the group size."""
    labels = connected_labels(contact_links(current))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return (
        labels.join(sizes, "label").filter(F.col("group_size") >= 2)
        .select("customerid", F.col("label").alias("group_id"), "group_size")
    )


def survivors(current: DataFrame) -> DataFrame:
    """(customerid, survivor) of every customer: the smallest id of the group
    of records of the same person, or the own id."""
    groups = customer_duplicate_groups(current).select("customerid", F.col("group_id").alias("survivor"))
    return current.select("customerid").join(groups, "customerid", "left").select(
        "customerid", F.coalesce("survivor", "customerid").alias("survivor"))


def merged_customers(current: DataFrame, survivor_of: DataFrame) -> DataFrame:
    """One record per survivor. Each column has the newest value that any of the
    group's records gives; of equally new ones, that of the smallest id. The
    registration date is the earliest. ``merged_records`` counts the group."""
    def newest(column: str):
        given = F.struct((-F.unix_micros(F.col("loaded_at").cast("timestamp"))).alias("age"), "customerid", F.col(column).alias("value"))
        return F.min(F.when(F.col(column).isNotNull(), given))["value"].alias(column)

    columns = [c for c in current.columns if c not in ("customerid", "loaded_at")]
    return current.join(survivor_of, "customerid").groupBy("survivor").agg(
        *[F.min(c).alias(c) if c == "registrationdate" else newest(c) for c in columns],
        F.count(F.lit(1)).alias("merged_records")).withColumnRenamed("survivor", "customerid")


def move_orders(transactions: DataFrame, survivor_of: DataFrame) -> DataFrame:
    """All versions of all transactions, with the surviving customer's id where
    the customer was merged into another record."""
    moved = survivor_of.filter(F.col("survivor") != F.col("customerid"))
    return transactions.join(moved, "customerid", "left").withColumn(
        "customerid", F.coalesce("survivor", "customerid")).select(*transactions.columns)
