"""Jobs that write: production loads, file ingest, exports, reports, the daily
run and the streaming jobs, on small rows built here or the smallest tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import runlog
from ledgerline.plans import fulfilment, jobs, merges, pipeline
from ledgerline.plans.ingest import IngestError, ingest_staging_files
from ledgerline.plans.star import SalesStar
from ledgerline.sources.staging import read_table
from ledgerline.sources.store import TableStore
from ledgerline.streaming import items as item_stream
from ledgerline.streaming import order_status as status_stream


def _write_parquet_folder(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def test_rejected_load_writes_nothing(spark, sf001, scratch):
    summary = {r.table_name: r for r in jobs.cleanse_to_production(spark, sf001, scratch).collect()}
    assert summary["customers"].status == "rejected" and summary["customers"].output_rows == 0
    assert summary["customers"].filtered_rows == summary["customers"].input_rows
    if all(r.status == "rejected" for r in summary.values()):
        assert TableStore(spark, scratch).latest() is None


def test_clean_load_is_published_with_audit_columns(spark, scratch):
    folder = os.path.join(scratch, "raw")
    now = dt.datetime(2025, 1, 1)
    cust = [("C1", "ann", "lee", "a@x.com", "1234567890", dt.date(2024, 1, 1), "X", "Y", "Z", "18-25", now)]
    prod = [("P1", "kit", "c", "s", 10, 5, "b", 3, "S1", now)]
    _write_parquet_folder(spark, cust, checks_schema("stg_customers"), f"{folder}/stg_customers.parquet")
    prod_df = spark.createDataFrame(prod, "productid string, productname string, category string, subcategory string, "
                                          "price int, cost int, brand string, stockquantity int, supplierid string, "
                                          "loaded_at timestamp_ntz")
    prod_df.withColumn("price", F.col("price").cast("decimal(10,2)")).withColumn(
        "cost", F.col("cost").cast("decimal(10,2)")).coalesce(1).write.parquet(f"{folder}/stg_products.parquet")
    target = os.path.join(scratch, "prod")
    summary = {r.table_name: r.status for r in jobs.cleanse_to_production(spark, folder, target).collect()}
    assert summary == {"customers": "loaded", "products": "loaded"}
    stored = TableStore(spark, target).read("customers")
    assert "created_at" in stored.columns and "loaded_at" not in stored.columns
    assert stored.first().firstname == "Ann"


def checks_schema(name):
    from ledgerline.sources.staging import SCHEMAS
    return SCHEMAS[name]


def _csv(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def _raw_files(folder, bad_quantity=False, drop=None):
    files = {
        # Made-up raw files for the test; the customers file lacks two columns.
        "customers.csv": "customerid,firstname,lastname,email,agegroup,city,state,country\n"
                         'C1, Ann ,Lee,a@x.com,18-25,"Pune, West",MH,India\n'
                         'C2,"O\'Neil",,"",26-35,X,Y,Z\n',
        "products.csv": "productid,productname,category,subcategory,price,cost,brand,stockquantity,supplierid\n"
                        "P1,Kit,c,s,10.50,5.25,b,3,S1\n",
        "transactions.csv": "transactionid,customerid,transactiondate,transactiontime,paymentmethod,shippingaddress,totalamount\n"
                            'T1,C1,2025-01-02,10:00:00,UPI,"1 Road\nTown",10.50\n',
        "transactionitems.csv": "itemid,transactionid,productid,quantity,unitprice,discountpercentage,linetotal\n"
                                f"I1,T1,P1,{'many' if bad_quantity else '1'},10.50,0,10.50\n",
    }
    for name, text in files.items():
        if name != drop:
            _csv(os.path.join(folder, name), text)
    return folder


def test_ingest_binds_by_name_and_reconciles(spark, scratch):
    raw = _raw_files(os.path.join(scratch, "raw"))
    target = os.path.join(scratch, "stg")
    rec = ingest_staging_files(spark, raw, target, load_time="2025-01-03 02:00:00").collect()
    assert {r.table_name: (r.source_rows, r.staging_rows, r.match, r.status) for r in rec} == {
        "customers": (2, 2, True, "success"), "products": (1, 1, True, "success"),
        "transactions": (1, 1, True, "success"), "transactionitems": (1, 1, True, "success")}
    store = TableStore(spark, target)
    c = {r.customerid: r for r in store.read("stg_customers").collect()}
    assert c["C1"].firstname == " Ann " and c["C1"].city == "Pune, West" and c["C1"].phone is None
    assert c["C2"].email == "" and c["C2"].lastname is None
    assert store.read("stg_transactions").first().shippingaddress == "1 Road\nTown"
    assert store.read("stg_transaction_items").first().loaded_at == dt.datetime(2025, 1, 3, 2)


@pytest.mark.parametrize("fault", ["bad_value", "missing_file"])
def test_ingest_is_all_or_nothing(spark, scratch, fault):
    raw = _raw_files(os.path.join(scratch, "raw"), bad_quantity=fault == "bad_value",
                     drop="products.csv" if fault == "missing_file" else None)
    target = os.path.join(scratch, "stg")
    with pytest.raises(IngestError):
        ingest_staging_files(spark, raw, target)
    assert TableStore(spark, target).latest() is None


def test_json_run_reports_skip_unreadable_files(spark, sf0001, scratch):
    first = pipeline.json_run_reports(spark, sf0001, scratch)
    # A deliberately corrupted report file, made up for the test.
    with open(os.path.join(scratch, "run_reports", "broken.json"), "w") as fh:
        fh.write('{"pipeline_id": "p", "run_id": \n not json at all')
    back = pipeline.read_json_documents(spark, os.path.join(scratch, "run_reports"), pipeline.RUN_REPORT_SCHEMA,
                                        ["pipeline_id", "run_id", "start_time", "status"])
    want = runlog.run_summary(read_table(spark, sf0001, "step_runs"))
    assert sorted(back.collect()) == sorted(want.collect()) == sorted(first.collect())


def test_analytics_export_writes_ten_reports(spark, sf0001, scratch):
    manifest = jobs.analytics_export(spark, sf0001, scratch).collect()
    assert len(manifest) == 10
    for row in manifest:
        csv = spark.read.option("header", True).csv(row.csv_file)
        assert csv.count() == row.rows and len(csv.columns) == row.columns
    assert glob.glob(os.path.join(scratch, "manifest_*", "*.json"))


def test_health_monitor_keeps_history(spark, sf0001, scratch):
    first = jobs.etl_health_monitor(spark, sf0001, scratch).collect()
    jobs.etl_health_monitor(spark, sf0001, scratch).collect()
    reports = spark.read.json(os.path.join(scratch, "monitoring_reports"))
    pipelines = {r.pipeline_id for r in first}
    assert reports.count() == 2 * len(pipelines)
    assert all(r.alert == (r.status == "critical") for r in first)


def test_order_fact_summed_from_stored_lines(spark, sf0001):
    star = SalesStar(spark, sf0001)
    summed, joined = star.materialised(with_lines=True)["fact"], star.materialised()["fact"]
    assert summed.dtypes == joined.dtypes and summed.count() > 0
    assert summed.exceptAll(joined).count() == joined.exceptAll(summed).count() == 0


def test_status_merge_ignores_repeated_and_late_events(spark, scratch):
    day, folder = dt.date(2025, 1, 1), os.path.join(scratch, "raw")
    at = lambda d: dt.datetime(2025, 1, d)
    rows = [("O1", "C", day, "Shipped", at(3), at(3)), ("O1", "C", day, " pending", at(1), at(9)),
            ("O1", "C", day, None, at(8), at(8)), ("O2", "C", day, "DELIVERED", at(4), at(9))]
    _write_parquet_folder(spark, rows, EVENT_SCHEMA, f"{folder}/order_events.parquet")
    target = os.path.join(scratch, "orders")
    seen = lambda df: sorted((r.orderid, r.orderstatus, r.event_count) for r in df.collect())
    assert seen(merges.order_status_current(spark, folder, target, "2025-01-05 00:00:00")) == [("O1", "Shipped", 1)]
    for _ in range(2):
        assert seen(merges.order_status_current(spark, folder, target)) == [("O1", "Shipped", 2), ("O2", "Delivered", 1)]


def test_status_merge_rewrites_only_months_with_changes(spark, scratch):
    at = lambda m, d=1: dt.datetime(2025, m, d)
    first = [("O1", "C", dt.date(2025, 1, 5), "Pending", at(1), at(1)), ("O2", "C", dt.date(2025, 2, 5), "Pending", at(2), at(2)),
             ("O3", "C", None, "Pending", at(2), at(2)), (None, "C", dt.date(2025, 3, 1), "Pending", at(3), at(3)),
             ("O4", "C", dt.date(2025, 2, 7), "Pending", at(2), at(2))]
    later = [("O2", "C", dt.date(2025, 4, 5), "Shipped", at(5), at(5)), ("O1", "C", dt.date(2025, 1, 5), "Pending", at(1), at(6))]
    target = os.path.join(scratch, "orders")
    states = []
    for name, rows in [("first", first), ("later", later), ("again", later)]:
        _write_parquet_folder(spark, rows, EVENT_SCHEMA, f"{scratch}/{name}/order_events.parquet")
        result = merges.order_status_current(spark, f"{scratch}/{name}", target)
        states.append((TableStore(spark, target).parts("orders"), {r.orderid: (r.orderstatus, r.event_count) for r in result.collect()},
                       result.count()))
    (parts, _, _), (merged, status, rows), repeated = states
    assert rows == 5 and status == {None: ("Pending", 1), "O1": ("Pending", 1), "O2": ("Shipped", 2), "O3": ("Pending", 1), "O4": ("Pending", 1)}
    assert {m for m in merged if merged[m] != parts.get(m)} == {"order_month=2025-02", "order_month=2025-04"}
    assert repeated == states[1]


ITEM_SCHEMA = ("itemid string, transactionid string, productid string, quantity int, unitprice decimal(10,2), "
               "discountpercentage decimal(5,2), linetotal decimal(12,2), loaded_at timestamp_ntz")


def test_item_stream_is_exactly_once_across_restarts(spark, scratch):
    from decimal import Decimal as D
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))

    def rows(ids, day):
        return [(i, "T", "P", 1, D("1"), D("0"), D("1"), dt.datetime(2025, 1, day)) for i in ids]

    _write_parquet_folder(spark, rows(["I1", "I2", "I2"], 1), ITEM_SCHEMA, f"{src}/batch=1")
    item_stream.incremental_item_ingest(spark, src, out, ck)
    _write_parquet_folder(spark, rows(["I2", "I3"], 2), ITEM_SCHEMA, f"{src}/batch=2")
    _write_parquet_folder(spark, rows(["I1", "I4"], 3), ITEM_SCHEMA, f"{src}/batch=3")
    result = item_stream.incremental_item_ingest(spark, src, out, ck)
    assert sorted(r.itemid for r in result.collect()) == ["I1", "I2", "I3", "I4"]


EVENT_SCHEMA = ("orderid string, customerid string, orderdate date, orderstatus string, status_at timestamp_ntz, "
                "ingested_at timestamp_ntz")


def test_order_documents_are_stored_compressed(spark, sf0001, scratch):
    stored = fulfilment.order_documents(spark, sf0001, f"{scratch}/documents")
    assert stored.inputFiles() and all(name.endswith(".json.gz") for name in stored.inputFiles())


def test_status_stream_never_lets_a_late_event_win(spark, scratch):
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    d = dt.date(2025, 1, 1)
    _write_parquet_folder(spark, [("O1", "C", d, "Shipped", dt.datetime(2025, 1, 3), dt.datetime(2025, 1, 3))],
                          EVENT_SCHEMA, f"{src}/b=1")
    status_stream.streaming_order_status(spark, src, out, ck)
    _write_parquet_folder(spark, [("O1", "C", d, " pending ", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 9)),
                                  ("O1", "C", d, "Shipped", dt.datetime(2025, 1, 3), dt.datetime(2025, 1, 9)),
                                  ("O2", "C", d, "DELIVERED", dt.datetime(2025, 1, 4), dt.datetime(2025, 1, 9))],
                          EVENT_SCHEMA, f"{src}/b=2")
    got = {r.orderid: (r.orderstatus, r.event_count) for r in status_stream.streaming_order_status(spark, src, out, ck).collect()}
    assert got == {"O1": ("Shipped", 2), "O2": ("Delivered", 1)}


@pytest.mark.parametrize("name", ["cleanse_to_production", "conform_to_production", "quality_check_report",
                                  "etl_health_monitor"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_summary_matches_sql(spark, request, scratch, name, which):
    from tests.oracle import assert_same, duck
    folder = request.getfixturevalue(which)
    sql = getattr(jobs, name.upper() + "_SQL")
    assert_same(getattr(jobs, name)(spark, folder, scratch), duck(folder), sql)


def test_insert_if_absent_keeps_existing_rows(spark, sf0001, scratch):
    target = os.path.join(scratch, "customers")
    first = merges.insert_if_absent_load(spark, sf0001, target)
    stored = spark.read.parquet(target)
    assert stored.count() == stored.select("customerid").distinct().count() == first.count()
    assert merges.insert_if_absent_load(spark, sf0001, target).count() == 0
    assert spark.read.parquet(target).count() == first.count()


def test_seed_orders_are_added_once(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    some = merges.seed_orders(spark, sf0001, 10, scratch)
    assert some.filter("orderid like 'ORD%'").count() == 10 and some.count() > 10
    merges.seed_orders(spark, sf0001, 12, scratch)
    latest = store.latest()
    assert merges.seed_orders(spark, sf0001, 12, scratch).count() == some.count() + 2 and store.latest() == latest
