"""Customer segments by recency, frequency and spend.

Each measure gives 1 to 5 points: 1 + the whole part of 5 * w / n, where w of
the n customers are strictly worse. Equal values get equal points, so each
score begins at some value. Only those few starting values are needed to
score all customers, and they come from exact global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.ranking import with_rows_before
from ledgerline.session import store_table

SCORES = 5


def points(customers: DataFrame, value: Column, n: int) -> Column:
    """The score of each row by ``value``, where more is better."""
    counts = customers.select(value.alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    starts = with_rows_before(counts, [], "value").groupBy(
        F.floor(SCORES * F.col("before") / n).alias("score")).agg(F.min("value").alias("start")).collect()
    return F.coalesce(*[F.when(value >= F.lit(r["start"]), F.lit(r["score"] + 1)) for r in sorted(
        starts, key=lambda r: -r["score"])]).cast("int") if starts else F.lit(1)


def rfm_segments(lines: DataFrame, as_of: str) -> DataFrame:
    """One row per customer of ``lines`` (orderid, customerid, orderdate,
    totalamount): measures, scores and the segment, such as '543'."""
    # Orders first: a busy account's lines are combined before it is grouped.
    placed = lines.groupBy("customerid", "orderid").agg(F.max("orderdate").alias("day"), F.sum("totalamount").alias("spent"))
    measures = store_table(placed.groupBy("customerid").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("day")).alias("recency_days"), F.count(F.lit(1)).alias("frequency"),
        F.sum("spent").cast("decimal(16,2)").alias("monetary")), "customer-measures")
    n = measures.count()
    scored = measures.select(
        "*", points(measures, -F.col("recency_days"), n).alias("recency_score"),
        points(measures, F.col("frequency"), n).alias("frequency_score"),
        points(measures, F.col("monetary"), n).alias("monetary_score"))
    return scored.withColumn("customersegment", F.concat(*[
        F.col(f"{m}_score").cast("string") for m in ("recency", "frequency", "monetary")]))


def with_segments(dim_customers: DataFrame, segments: DataFrame) -> DataFrame:
    """The customer dimension with the segments; customers without orders stay 'Regular'."""
    found = segments.select("customerid", F.col("customersegment").alias("_segment"))
    return dim_customers.join(found, "customerid", "left").withColumn(
        "customersegment", F.coalesce("_segment", "customersegment")).select(*dim_customers.columns)
