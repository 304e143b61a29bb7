"""The sales star: the chain from raw staging tables to facts, built lazily.

Each property is a DataFrame; nothing runs until a caller writes or collects
a result, so Catalyst sees the whole chain and prunes columns and pushes
filters down to the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import round_div
from ledgerline.session import store_table
from ledgerline.operators import cleanse, conform, orders, versions, warehouse
from ledgerline.sources.staging import SalesTables

# Customer attributes the reports read from the current customer.
CUSTOMER_ATTRIBUTES = ["state", "country", "registrationdate", "fullname"]


class SalesStar:
    def __init__(self, spark: SparkSession, folder: str,
                 start: str = warehouse.CALENDAR_START, end: str = warehouse.CALENDAR_END,
                 tables: SalesTables | None = None):
        self.spark = spark
        self.tables = tables or SalesTables(spark, folder)
        self.start = start
        self.end = end

    # ------------------------------------------------------------ cleansed inputs
    @cached_property
    def current_customers(self) -> DataFrame:
        return versions.current_customers(self.tables.customers)

    @cached_property
    def cleansed_customers(self) -> DataFrame:
        return cleanse.cleanse_customers(self.current_customers)

    @cached_property
    def current_products(self) -> DataFrame:
        return versions.current_products(self.tables.products)

    @cached_property
    def cleansed_products(self) -> DataFrame:
        return cleanse.cleanse_products(self.current_products)

    @cached_property
    def product_catalogue(self) -> DataFrame:
        """Cleansed products, one row per product id."""
        return warehouse.unique_by(self.cleansed_products, "productid", cleanse.PRODUCT_COLUMNS[1:])

    @cached_property
    def current_transactions(self) -> DataFrame:
        return versions.current_transactions(self.tables.transactions)

    @cached_property
    def conformed_transactions(self) -> DataFrame:
        return conform.conform_transactions(self.current_transactions)

    @cached_property
    def distinct_items(self) -> DataFrame:
        return versions.distinct_items(self.tables.items)

    @cached_property
    def conformed_items(self) -> DataFrame:
        return conform.conform_items(self.distinct_items)

    @cached_property
    def order_status(self) -> DataFrame:
        return orders.order_status_current(self.tables.order_events)

    # ------------------------------------------------------------ keyed warehouse
    @cached_property
    def dim_customers(self) -> DataFrame:
        return warehouse.dim_customers(self.cleansed_customers)

    @cached_property
    def dim_orders(self) -> DataFrame:
        return warehouse.dim_orders(self.conformed_transactions, self.order_status)

    @cached_property
    def dim_date(self) -> DataFrame:
        return warehouse.dim_date(self.spark, self.start, self.end)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return warehouse.fact_orders(self.conformed_items, self.dim_orders, self.dim_customers,
                                     self.start, self.end)

    @cached_property
    def fact_order_lines(self) -> DataFrame:
        return warehouse.fact_order_lines(self.conformed_items, self.dim_orders, self.dim_customers,
                                          self.start, self.end)

    def materialised(self, store: Callable[[DataFrame, str], DataFrame] = store_table,
                     with_lines: bool = False) -> dict[str, DataFrame]:
        """The keyed dimensions and the order fact, each computed once and
        stored (by default in the shared checkpoint folder), for jobs that read
        them several times. The fact is built from the stored dimensions, so its
        keys are the ones that readers look up; it keeps the orders' ids and dates.
        ``with_lines`` also stores the line fact and sums the order fact from it,
        so repeated lines are removed and orders looked up once for both."""
        dims_c = store(self.dim_customers, "dim_customers")
        dims_o = store(self.dim_orders, "dim_orders")
        star = {"dim_customers": dims_c, "dim_orders": dims_o, "dim_date": self.dim_date}
        if not with_lines:
            fact = warehouse.sold_orders(self.conformed_items, dims_o, dims_c, self.start, self.end)
            return star | {"fact": store(fact, "fact")}
        lines = store(warehouse.sold_lines(self.conformed_items, dims_o, dims_c, self.start, self.end), "lines")
        return star | {"lines": lines, "fact": store(warehouse.orders_of(lines), "fact")}

    # ------------------------------------------------------------ business-key star
    @cached_property
    def report_customers(self) -> DataFrame:
        return self.cleansed_customers.withColumn(
            "fullname", warehouse.full_name(F.col("firstname"), F.col("lastname")))

    def sales_orders(self, with_status: bool = False) -> DataFrame:
        """Sales orders (in the calendar, placed by a current customer) with
        the customer attributes the reports use."""
        o = warehouse.orders_with_status(
            self.conformed_transactions, self.order_status if with_status else None)
        return warehouse.sales_orders(o, self.report_customers, self.start, self.end,
                                      customer_columns=CUSTOMER_ATTRIBUTES)

    @cached_property
    def lines(self) -> DataFrame:
        """The line fact with business keys and customer attributes."""
        return warehouse.order_lines(self.conformed_items, self.sales_orders())

    @cached_property
    def order_revenue(self) -> DataFrame:
        """One row per sales order with lines: the sum of its line totals. Lines
        are summed before the join, which sorts a row per order, not per line."""
        totals = warehouse.order_measures(self.conformed_items).select("orderid", F.col("linetotal").alias("totalamount"))
        return totals.join(self.sales_orders(), "orderid")

    @cached_property
    def order_fact(self) -> DataFrame:
        """The order fact with business keys: one row per sales order with lines."""
        measures = warehouse.order_measures(self.conformed_items)
        unitprice = round_div(F.col("linetotal"), F.col("quantity"), out="decimal(10,2)")
        return (
            measures.join(self.sales_orders(), "orderid")
            .select("orderid", "customerid", "orderdate",
                    F.col("quantity").cast("int").alias("quantity"), unitprice.alias("unitprice"))
            .withColumn("totalamount", (F.col("quantity") * F.col("unitprice")).cast("decimal(12,2)"))
        )

    @cached_property
    def business_line_fact(self) -> DataFrame:
        """The line fact with business values in place of surrogate keys."""
        return self.lines_with_status.select(
            "itemid", "orderid", "customerid", F.col("orderdate").alias("fulldate"), "productid",
            "quantity", "unitprice", "discountpct", "totalamount", "orderstatus")

    @cached_property
    def lines_with_status(self) -> DataFrame:
        return warehouse.order_lines(self.conformed_items, self.sales_orders(with_status=True))

    @cached_property
    def order_ids(self) -> DataFrame:
        """Every order id of the order dimension (for key labels)."""
        return self.conformed_transactions.select(F.col("transactionid").alias("orderid"))

    @cached_property
    def customer_ids(self) -> DataFrame:
        return self.cleansed_customers.select("customerid")
