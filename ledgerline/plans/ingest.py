"""Loading the four raw sales files into staging tables, all or nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import store_table, work_folder
from ledgerline.sources.files import bind_by_name, read_text_columns
from ledgerline.sources.staging import SALES_TABLES, SCHEMAS
from ledgerline.sources.store import TableStore

RAW_FILES = {table: f"{table}.csv" for table in SALES_TABLES}


class IngestError(RuntimeError):
    """Raised when the batch is rejected; nothing has been written."""


def file_schema(table: str) -> str:
    """The declared columns of a raw file: the staging schema without the
    load stamp, which the job adds."""
    cols = [c.strip() for c in SCHEMAS[SALES_TABLES[table]].split(",")]
    return ", ".join(c for c in cols if not c.startswith("loaded_at"))


def ingest_staging_files(spark: SparkSession, raw_folder: str, target: str | None = None,
                         load_time: str | None = None) -> DataFrame:
    """Read the four raw files of ``raw_folder``, check every value against
    its declared type, and publish four staging tables stamped with one load
    time, or nothing at all. Returns the reconciliation of rows read against
    rows stored."""
    load_time = load_time or dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")
    typed, source_rows = {}, {}
    for table, name in RAW_FILES.items():
        path = f"{raw_folder.rstrip('/')}/{name}"
        try:
            raw = read_text_columns(spark, path)
            frame, bad_count = bind_by_name(raw, file_schema(table))
            frame = store_table(frame, f"typed-{table}")  # read and parsed once, for the checks and for the load
            counts = frame.agg(F.count(F.lit(1)).alias("n"), bad_count.alias("bad")).first()
        except Exception as exc:
            raise IngestError(f"cannot read {path}: {exc}") from exc
        if counts["bad"]:
            raise IngestError(f"{counts['bad']} rows of {name} have values that do not fit their types")
        source_rows[table] = counts["n"]
        typed[table] = frame.drop("_bad").withColumn("loaded_at", F.lit(load_time).cast("timestamp_ntz"))
    store = TableStore(spark, target or work_folder(spark, "staging"))
    version = store.publish({SALES_TABLES[t]: df for t, df in typed.items()})
    staged = {t: store.read(SALES_TABLES[t], version).count() for t in typed}
    rows = [(t, source_rows[t], staged[t], source_rows[t] == staged[t]) for t in typed]
    status = "success" if all(r[3] for r in rows) else "failure"
    return spark.createDataFrame(
        [(*r, status) for r in rows],
        "table_name string, source_rows bigint, staging_rows bigint, match boolean, status string")
