"""Erase the personal data of customers who stopped buying."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import strip

PERSONAL = ["firstname", "lastname", "email", "phone", "city"]


def inactive_customers(customers: DataFrame, transactions: DataFrame, as_of: str, inactive_days: int) -> DataFrame:
    """Ids, without surrounding white space, of customers that neither bought
    nor registered within ``inactive_days`` before ``as_of``."""
    cutoff = F.date_sub(F.lit(as_of).cast("date"), inactive_days)
    ids = strip("customerid").alias("id")
    active = transactions.filter(F.col("transactiondate") >= cutoff).select(ids).union(
        customers.filter(F.col("registrationdate") >= cutoff).select(ids))
    return customers.select(ids).distinct().join(active.distinct(), "id", "left_anti")


def erase_customers(customers: DataFrame, erased: DataFrame) -> DataFrame:
    """Every stored version once, without personal data if its customer is
    among the ``erased`` ids or was erased before."""
    before = F.col("erased") if "erased" in customers.columns else F.lit(False)
    marked = customers.withColumn("_before", before).dropDuplicates(["customerid", "loaded_at"]).join(
        erased.select(F.col("id").alias("_id")), strip("customerid") == F.col("_id"), "left")
    marked = marked.withColumn("erased", F.col("_id").isNotNull() | F.col("_before"))
    kept = [c for c in customers.columns if c != "erased"]
    return marked.select(*[
        F.when(~F.col("erased"), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in kept], "erased")


def erase_addresses(transactions: DataFrame, erased: DataFrame) -> DataFrame:
    """All transactions, without the shipping address of erased customers."""
    marked = transactions.join(erased.select(F.col("id").alias("_id")), strip("customerid") == F.col("_id"), "left")
    return marked.withColumn("shippingaddress", F.when(F.col("_id").isNull(), F.col("shippingaddress"))).select(
        *transactions.columns)
