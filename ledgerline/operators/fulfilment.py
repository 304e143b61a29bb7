"""How orders move from status to status, and which orders never reach the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.ranking import medians
from ledgerline.functions.text import capitalise_status, space_trim
from ledgerline.operators import warehouse

HOUR = 3_600_000_000  # microseconds


def status_steps(events: DataFrame) -> DataFrame:
    """(order_month, from_status, to_status, took) of every two consecutive
    events of an order, in microseconds. An order belongs to the month of its
    first event. Orders have a handful of events, so a window holds each."""
    seen = events.filter(F.col("orderstatus").isNotNull()).select(
        "orderid", "status_at", capitalise_status("orderstatus").alias("from_status")).distinct()
    in_time = Window.partitionBy("orderid").orderBy("status_at")
    after = F.lead("status_at").over(in_time)
    return seen.select(
        F.date_format(F.first("status_at").over(in_time), "yyyy-MM").alias("order_month"), "from_status",
        F.lead("from_status").over(in_time).alias("to_status"),
        (F.unix_micros(after.cast("timestamp")) - F.unix_micros(F.col("status_at").cast("timestamp"))).alias("took"),
    ).filter(F.col("to_status").isNotNull())


def step_times(events: DataFrame) -> DataFrame:
    """Number, exact median and greatest length of the steps per month and pair of statuses."""
    return medians(status_steps(events), ["order_month", "from_status", "to_status"], "took").select(
        "order_month", "from_status", "to_status", F.col("n").alias("steps"),
        (F.col("twice_median") / 2 / HOUR).alias("median_hours"), (F.col("largest") / HOUR).alias("max_hours"))


def rejected_orders(transactions: DataFrame, customers: DataFrame, items: DataFrame, start: str = warehouse.CALENDAR_START,
                    end: str = warehouse.CALENDAR_END) -> DataFrame:
    """Current transactions that the order fact leaves out, each with the first
    reason that holds and the money of its lines. ``customers`` and ``items``
    are the cleansed customers and conformed lines that the warehouse is built from."""
    known = customers.select(F.col("customerid").alias("_customer")).filter(F.col("_customer").isNotNull()).distinct()
    lines = items.groupBy(F.col("transactionid").alias("_order")).agg(F.sum("linetotal").alias("_lines"))
    day = F.col("transactiondate")
    reason = (
        F.when(F.col("totalamount").isNull() | (F.col("totalamount") <= 0), "no_amount")
        .when(F.col("_customer").isNull(), "no_customer")
        .when(day.isNull() | ~warehouse.in_calendar(day, start, end), "no_calendar_day")
        .when(F.col("_lines").isNull(), "no_lines"))
    return (
        transactions.join(lines, space_trim("transactionid") == F.col("_order"), "left")
        .join(known, space_trim("customerid") == F.col("_customer"), "left")
        .withColumn("reason", reason).filter(F.col("reason").isNotNull())
        .select("transactionid", "customerid", "transactiondate", "totalamount", "reason",
                F.coalesce("_lines", F.lit(0)).cast("decimal(16,2)").alias("line_total")))


def rejections_by_reason(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("reason").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("totalamount").alias("order_value"), F.sum("line_total").alias("line_value"))
