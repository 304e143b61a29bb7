"""Raw sales and run-log tables.

Each raw table is one Parquet file ``<folder>/<name>.parquet``. They are read
with declared schemas so that a file with a drifted type fails loudly instead
of flowing on as the wrong type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CUSTOMERS = "stg_customers"
PRODUCTS = "stg_products"
TRANSACTIONS = "stg_transactions"
ITEMS = "stg_transaction_items"
BULK_ITEMS = "bulk_order_items"
ORDER_EVENTS = "order_events"
STEP_RUNS = "step_runs"
REPORT_OUTPUTS = "report_outputs"
LOAD_COUNTS = "load_counts"

SCHEMAS = {
    CUSTOMERS: (
        "customerid string, firstname string, lastname string, email string, phone string, "
        "registrationdate date, city string, state string, country string, agegroup string, "
        "loaded_at timestamp_ntz"
    ),
    PRODUCTS: (
        "productid string, productname string, category string, subcategory string, "
        "price decimal(10,2), cost decimal(10,2), brand string, stockquantity int, "
        "supplierid string, loaded_at timestamp_ntz"
    ),
    TRANSACTIONS: (
        "transactionid string, customerid string, transactiondate date, transactiontime string, "
        "paymentmethod string, shippingaddress string, totalamount decimal(12,2), "
        "loaded_at timestamp_ntz"
    ),
    ITEMS: (
        "itemid string, transactionid string, productid string, quantity int, "
        "unitprice decimal(10,2), discountpercentage decimal(5,2), linetotal decimal(12,2), "
        "loaded_at timestamp_ntz"
    ),
    ORDER_EVENTS: (
        "orderid string, customerid string, orderdate date, orderstatus string, "
        "status_at timestamp_ntz, ingested_at timestamp_ntz"
    ),
    STEP_RUNS: (
        "pipeline_id string, run_id string, step_name string, step_no int, "
        "start_time timestamp_ntz, status string, duration_seconds decimal(12,2), error string, "
        "retry_attempts int, log_file string"
    ),
    REPORT_OUTPUTS: (
        "pipeline_id string, run_id string, query_name string, rows bigint, columns int, "
        "execution_time_ms double, csv_file string, written_at timestamp_ntz"
    ),
    LOAD_COUNTS: (
        "pipeline_id string, run_id string, table_name string, input_rows bigint, "
        "output_rows bigint, loaded_at timestamp_ntz"
    ),
}

#: Tables delivered apart, with the columns of another one.
SAME_COLUMNS = {BULK_ITEMS: ITEMS}

# The four sales files and the production table each one feeds.
SALES_TABLES = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "transactions": TRANSACTIONS,
    "transactionitems": ITEMS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder`` with its declared schema."""
    reader = spark.read
    columns = SAME_COLUMNS.get(name, name)
    if columns in SCHEMAS:
        reader = reader.schema(SCHEMAS[columns])
    return reader.parquet(table_path(folder, name))


class SalesTables:
    """Lazy access to the raw tables of one folder.

    With ``loaded_until`` only rows that had arrived by then are seen
    (``loaded_at``, or ``ingested_at`` for status events), which replays the
    state of the files at an earlier time.
    """

    def __init__(self, spark: SparkSession, folder: str, loaded_until: str | None = None,
                 loaded_after: str | None = None):
        self.spark = spark
        self.folder = folder
        self.loaded_until = loaded_until
        self.loaded_after = loaded_after

    def __getattr__(self, attr: str) -> DataFrame:
        names = {
            "customers": CUSTOMERS, "products": PRODUCTS, "transactions": TRANSACTIONS,
            "items": ITEMS, "bulk_items": BULK_ITEMS, "order_events": ORDER_EVENTS, "step_runs": STEP_RUNS,
            "report_outputs": REPORT_OUTPUTS, "load_counts": LOAD_COUNTS,
        }
        if attr not in names:
            raise AttributeError(attr)
        df = read_table(self.spark, self.folder, names[attr])
        stamp = {"customers": "loaded_at", "products": "loaded_at", "transactions": "loaded_at",
                 "items": "loaded_at", "bulk_items": "loaded_at", "order_events": "ingested_at"}.get(attr)
        if stamp and self.loaded_until is not None:
            df = df.filter(F.col(stamp) <= F.lit(self.loaded_until).cast("timestamp_ntz"))
        if stamp and self.loaded_after is not None:
            df = df.filter(F.col(stamp) > F.lit(self.loaded_after).cast("timestamp_ntz"))
        return df
