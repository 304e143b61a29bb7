"""Star schema: calendar, customer and order dimensions, order and line facts,
and the summary tables built on them.

Surrogate keys are dense integers from 1 in ascending order of the business
key (:func:`ledgerline.functions.keys.dense_keys`), so reloading the same data
gives the same keys.

Joins to the calendar are replaced by arithmetic: the calendar has one row per
day of ``[start, end]``, so "the order date is a calendar day" is a range
filter and the date key is ``days since start + 1``. Dimension lookups are made
unique per business key before they meet the facts (the row with the smallest
surrogate key wins), so a business key that repeats after trimming can never
multiply fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.keys import dense_keys
from ledgerline.functions.money import round_div
from ledgerline.operators.versions import first_per_key

CALENDAR_START = "2024-01-01"
CALENDAR_END = "2026-12-31"
DIMENSION_EFFECTIVE_DATE = "2024-01-01"

CUSTOMER_ORDER = ["customerid", "firstname", "lastname", "email", "phone", "registrationdate",
                  "city", "state", "country", "agegroup"]
ORDER_ORDER = ["orderid", "customerid", "orderdate", "paymentmethod", "orderstatus"]


# ---------------------------------------------------------------- calendar

def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day of [start, end]; key = days since start + 1, weekday
    Sunday = 0, month and day names right-padded to 9 characters."""
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return (
        spark.range(0, max(days, 0))
        .select((F.col("id") + 1).alias("datekey"), d.alias("fulldate"))
        .select(
            "datekey", "fulldate",
            F.year("fulldate").alias("year"),
            F.quarter("fulldate").alias("quarter"),
            F.month("fulldate").alias("month"),
            F.rpad(F.date_format("fulldate", "MMMM"), 9, " ").alias("monthname"),
            F.dayofmonth("fulldate").alias("day"),
            (F.dayofweek("fulldate") - 1).alias("weekday"),
            F.rpad(F.date_format("fulldate", "EEEE"), 9, " ").alias("weekdayname"),
            F.dayofweek("fulldate").isin(1, 7).alias("isweekend"),
        )
    )


def in_calendar(date: Column, start: str = CALENDAR_START, end: str = CALENDAR_END) -> Column:
    return date.between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def date_key(date: Column, start: str = CALENDAR_START) -> Column:
    return (F.datediff(date, F.lit(start).cast("date")) + 1).cast("bigint")


def key_date(datekey: Column, start: str = CALENDAR_START) -> Column:
    return F.date_add(F.lit(start).cast("date"), (datekey - 1).cast("int"))


# ---------------------------------------------------------------- dimensions

def full_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; NULL when either is NULL."""
    return F.concat(first, F.lit(" "), last)


def dim_customers(cleansed: DataFrame) -> DataFrame:
    """Type-1 customer dimension over cleansed customers."""
    keyed = dense_keys(cleansed, CUSTOMER_ORDER, "customerkey")
    return keyed.select(
        "customerkey", "customerid", "firstname", "lastname",
        full_name(F.col("firstname"), F.col("lastname")).alias("fullname"),
        "city", "state", "country", "agegroup",
        F.lit("Regular").alias("customersegment"),
        F.lit(DIMENSION_EFFECTIVE_DATE).cast("date").alias("effectivedate"),
        F.lit(None).cast("date").alias("enddate"),
        F.lit(True).alias("iscurrent"),
        "registrationdate",
    )


def orders_with_status(conformed_transactions: DataFrame, status: DataFrame | None) -> DataFrame:
    """Conformed transactions as orders, with the current status when given."""
    orders = conformed_transactions.select(
        F.col("transactionid").alias("orderid"), "customerid",
        F.col("transactiondate").alias("orderdate"), "paymentmethod")
    if status is None:
        return orders.withColumn("orderstatus", F.lit(None).cast("string"))
    return orders.join(status.select("orderid", "orderstatus"), "orderid", "left")


def dim_orders(conformed_transactions: DataFrame, status: DataFrame) -> DataFrame:
    """Every conformed transaction as an order with its payment method and
    current status (NULL without status events)."""
    orders = orders_with_status(conformed_transactions, status)
    keyed = dense_keys(orders, ORDER_ORDER, "orderkey")
    return keyed.select("orderkey", "orderid", "customerid", "orderdate", "orderstatus", "paymentmethod")


def unique_by(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the first row in ``order`` (the row a dense key
    over ``[key, *order]`` would number first)."""
    rest = [c for c in df.columns if c not in (key, *order)]
    return first_per_key(df, key, [F.asc(c) for c in [*order, *rest]])


def customer_lookup(customers: DataFrame) -> DataFrame:
    """Current customers, one row per customerid (keyed dimension or cleansed rows)."""
    if "iscurrent" in customers.columns:
        current = customers.filter(F.col("iscurrent"))
        return unique_by(current, "customerid", ["customerkey"])
    return unique_by(customers, "customerid", CUSTOMER_ORDER[1:])


def order_lookup(orders: DataFrame) -> DataFrame:
    if "orderkey" in orders.columns:
        return unique_by(orders, "orderid", ["orderkey"])
    return unique_by(orders, "orderid", ORDER_ORDER[1:])


CUSTOMER_PARTS = 4


def sales_orders(orders: DataFrame, customers: DataFrame, start: str = CALENDAR_START,
                 end: str = CALENDAR_END, customer_columns: list[str] | None = None) -> DataFrame:
    """Orders that belong in the facts: dated inside the calendar and placed by
    a current customer. ``customer_columns`` are carried from the customer
    side (the customer key when the dimensions are keyed).

    One guest account can hold a large share of all orders. Each customer is
    therefore joined as ``CUSTOMER_PARTS`` rows, its orders dealt over them;
    as neither side is laid out that way before, both are shuffled for the
    join, and adaptive execution can split what is still too large."""
    cust = customer_lookup(customers)
    wanted = ["customerid", *(customer_columns or [])]
    if "customerkey" in cust.columns and "customerkey" not in wanted:
        wanted.append("customerkey")
    o = order_lookup(orders).filter(in_calendar(F.col("orderdate"), start, end))
    parts = F.explode(F.sequence(F.lit(0), F.lit(CUSTOMER_PARTS - 1))).alias("_part")
    return (
        o.withColumn("_part", F.pmod(F.xxhash64("orderid"), F.lit(CUSTOMER_PARTS)).cast("int"))
        .join(cust.select(*wanted, parts), ["customerid", "_part"]).drop("_part")
        .withColumn("datekey", date_key(F.col("orderdate"), start))
    )


# ---------------------------------------------------------------- facts

LINE_FACT_COLUMNS = ["itemid", "orderkey", "customerkey", "datekey", "productid", "quantity",
                     "unitprice", "discountpct", "totalamount", "orderstatus"]


def order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Conformed lines of the given sales orders, with the line measures."""
    lines = items.select(
        "itemid", F.col("transactionid").alias("orderid"), "productid", "quantity", "unitprice",
        (F.col("discountpercentage") / 100).cast("decimal(5,4)").alias("discountpct"),
        F.col("linetotal").alias("totalamount"),
    )
    return lines.join(orders, "orderid")


def fact_order_lines(items: DataFrame, dim_orders_: DataFrame, dim_customers_: DataFrame,
                     start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Line-grain fact: one row per conformed line of a sales order."""
    orders = sales_orders(dim_orders_, dim_customers_, start, end)
    return order_lines(items, orders).select(*LINE_FACT_COLUMNS)


def order_measures(items: DataFrame) -> DataFrame:
    """Per order id: summed quantity and line totals, and the line count.
    Aggregated before any join, so each order's lines are combined on the map
    side and only one row per order crosses the network."""
    return items.groupBy(F.col("transactionid").alias("orderid")).agg(
        F.sum("quantity").alias("quantity"),
        F.sum("linetotal").alias("linetotal"),
        F.count(F.lit(1)).alias("lines"),
    )


FACT_COLUMNS = ["orderkey", "customerkey", "datekey", "quantity", "unitprice", "totalamount", "orderstatus"]


def sold_orders(items: DataFrame, dim_orders_: DataFrame, dim_customers_: DataFrame,
                start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """The order fact with the ids and the date of each order beside its keys."""
    orders = sales_orders(dim_orders_, dim_customers_, start, end)
    return _priced(order_measures(items).join(orders, "orderid"))


def _priced(measures: DataFrame) -> DataFrame:
    """Orders with their summed quantity and line totals, as rows of the order fact."""
    unitprice = round_div(F.col("linetotal"), F.col("quantity"), out="decimal(10,2)")
    return (
        measures.select(
            *[c for c in ORDER_IDS if c in measures.columns], "orderkey", "customerkey", "datekey",
            F.col("quantity").cast("int").alias("quantity"),
            unitprice.alias("unitprice"),
            "orderstatus",
        )
        .withColumn("totalamount", (F.col("quantity") * F.col("unitprice")).cast("decimal(12,2)"))
    )


def fact_orders(items: DataFrame, dim_orders_: DataFrame, dim_customers_: DataFrame,
                start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Order-grain fact: sales orders with at least one line; quantity = summed
    line quantities, unitprice = line totals / quantity rounded half up,
    totalamount = quantity * unitprice."""
    return sold_orders(items, dim_orders_, dim_customers_, start, end).select(*FACT_COLUMNS)


ORDER_IDS = ["orderid", "customerid", "orderdate"]
SOLD_ORDER_COLUMNS = [*ORDER_IDS, "orderkey", "customerkey", "datekey", "orderstatus"]


def sold_lines(items: DataFrame, dim_orders_: DataFrame, dim_customers_: DataFrame,
               start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """The line fact with the ids and the date of each order beside its keys."""
    lines = order_lines(items, sales_orders(dim_orders_, dim_customers_, start, end))
    return lines.select("orderid", "customerid", "orderdate", *LINE_FACT_COLUMNS)


def orders_of(lines: DataFrame) -> DataFrame:
    """The rows of :func:`sold_orders` from those of :func:`sold_lines`, which
    has every line of each sales order. Lines without the ids and the date give
    orders without them: an order's key stands for them as well."""
    return _priced(lines.groupBy(*[c for c in SOLD_ORDER_COLUMNS if c in lines.columns]).agg(
        F.sum("quantity").alias("quantity"), F.sum("totalamount").alias("linetotal")))


# ---------------------------------------------------------------- summary tables

def agg_daily_sales(fact: DataFrame) -> DataFrame:
    """Per date key with sales: orders, revenue, NULL profit, distinct customers.
    The order fact has one row per order key, so orders are counted as rows."""
    return fact.groupBy("datekey").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("totalamount").cast("decimal(14,2)").alias("total_revenue"),
        F.lit(None).cast("decimal(14,2)").alias("total_profit"),
        F.count_distinct("customerkey").alias("unique_customers"),
    )


def agg_customer_metrics(fact: DataFrame, start: str = CALENDAR_START) -> DataFrame:
    """Per customer key: orders, spend, mean spend per fact row and the last
    purchase date (the calendar day of the latest date key)."""
    return fact.groupBy("customerkey").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("totalamount").alias("_spent"),
        F.count(F.lit(1)).alias("_rows"),
        F.max("datekey").alias("_last"),
    ).select(
        "customerkey",
        F.col("total_transactions").cast("bigint"),
        F.col("_spent").cast("decimal(14,2)").alias("total_spent"),
        round_div(F.col("_spent"), F.col("_rows")).alias("avg_order_value"),
        key_date(F.col("_last"), start).alias("last_purchase_date"),
    )


def agg_product_performance(line_fact: DataFrame) -> DataFrame:
    """Per product id (NULL its own group): units, revenue and the mean
    discount percentage rounded half up to 2 places."""
    return line_fact.groupBy("productid").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        F.sum("totalamount").cast("decimal(14,2)").alias("total_revenue"),
        F.sum(F.col("discountpct") * 100).alias("_disc"),
        F.count("discountpct").alias("_n"),
    ).select(
        "productid", "total_quantity_sold", "total_revenue",
        round_div(F.col("_disc"), F.col("_n"), scale=4, places=2, out="decimal(5,2)")
        .alias("avg_discount_percentage"),
    )


# ---------------------------------------------------------------- history

def dim_customers_history(versions: DataFrame, keep_load_time: bool = False) -> DataFrame:
    """Type-2 customer dimension: one dated row per delivered version.

    ``versions`` holds cleansed customer rows with their ``loaded_at``, exact
    repeats removed. Keys number versions by customer id, then load time
    (``keep_load_time`` also keeps the load time, phone and registration date
    a stored history needs to be merged again). The
    next version of key k is key k + 1 when it has the same customer id, so the
    end date comes from an equi-join on ``key + 1`` rather than a window per
    customer, which would put all versions of one customer in one task.
    """
    keyed = dense_keys(versions, ["customerid", "loaded_at", *CUSTOMER_ORDER[1:]], "customerkey")
    nxt = keyed.select(
        (F.col("customerkey") - 1).alias("customerkey"),
        F.col("customerid").alias("_next_id"),
        F.col("loaded_at").alias("_next_at"),
    )
    joined = keyed.join(nxt, "customerkey", "left")
    has_next = F.col("_next_id").isNotNull() & (F.col("_next_id") == F.col("customerid"))
    return joined.select(
        "customerkey", "customerid", "firstname", "lastname",
        full_name(F.col("firstname"), F.col("lastname")).alias("fullname"),
        "email", "city", "state", "country", "agegroup",
        F.lit("Regular").alias("customersegment"),
        F.to_date("loaded_at").alias("effectivedate"),
        F.when(has_next, F.to_date("_next_at")).alias("enddate"),
        (~has_next).alias("iscurrent"),
        *([F.col("loaded_at"), F.col("phone"), F.col("registrationdate")] if keep_load_time else []),
    )
