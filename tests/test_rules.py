"""Boundary and NULL cases of the cleansing, banding, scoring and money rules,
on small rows built here."""

from __future__ import annotations

import datetime as dt
import sys
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerline.functions.money import round_div, round_ratio
from ledgerline.functions.text import strip, title_case
from ledgerline.operators import cleanse, conform, exports, orders, quality, reports, runlog, transactions, warehouse

CUSTOMER_SCHEMA = ("customerid string, firstname string, lastname string, email string, phone string, "
                   "registrationdate date, city string, state string, country string, agegroup string")


def test_strip_removes_exactly_python_white_space(spark):
    spaces = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())
    rows = [(spaces + "a b" + spaces,), ("​x​",), ("",), (None,)]
    df = spark.createDataFrame(rows, "s string").select(strip("s").alias("s"))
    assert [r.s for r in df.collect()] == ["a b", "​x​", "", None]


def test_title_case_capitalises_after_any_non_letter(spark):
    rows = [("o'neil",), ("mary-jane",), ("MCDONALD",), ("élise d'arc",), ("1abc",), ("",), (None,)]
    df = spark.createDataFrame(rows, "s string").select(title_case("s").alias("s"))
    assert [r.s for r in df.collect()] == ["O'Neil", "Mary-Jane", "Mcdonald", "Élise D'Arc", "1Abc", "", None]


def test_cleanse_customers_edge_rows(spark):
    rows = [("C1", "\to'neil\n", "mary-jane", " A@B.COM ", "98 765", None, " Pune ", "MH", "India", None)]
    out = cleanse.cleanse_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA)).first()
    assert (out.firstname, out.lastname, out.email, out.phone, out.city, out.agegroup) == \
        ("O'Neil", "Mary-Jane", "a@b.com", "98 765", "Pune", "Unknown")
    again = cleanse.cleanse_customers(cleanse.cleanse_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA)))
    assert again.first() == out


PRODUCT_SCHEMA = ("productid string, productname string, category string, subcategory string, "
                  "price decimal(10,2), cost decimal(10,2), brand string, stockquantity int, supplierid string")


def test_cleanse_products_money_rules(spark):
    pairs = [(D("-5"), D("3")), (D("10"), D("12")), (D("10"), None), (None, D("4"))]
    rows = [(f"P{i}", None, "c", "s", p, c, "b", 1, "S") for i, (p, c) in enumerate(pairs)]
    out = {r.productid: (r.price, r.cost, r.productname)
           for r in cleanse.cleanse_products(spark.createDataFrame(rows, PRODUCT_SCHEMA)).collect()}
    assert out == {"P0": (D("0.00"), D("0.00"), "Unknown Product"), "P1": (D("10.00"), D("10.00"), "Unknown Product"),
                   "P2": (D("10.00"), D("10.00"), "Unknown Product"), "P3": (None, D("4.00"), "Unknown Product")}


def test_profit_margin_and_price_bands(spark):
    rows = [("A", D("0"), D("0")), ("B", D("200"), D("150")), ("C", D("50000"), D("40000")), ("D", None, D("1"))]
    df = spark.createDataFrame(rows, "productid string, price decimal(10,2), cost decimal(10,2)")
    assert {r.productid: r.profit_margin for r in cleanse.profit_margin(df).collect()} == \
        {"A": 0.0, "B": 25.0, "C": 20.0, "D": 0.0}
    prices = ["0", "50", "50.01", "200", "200.01", "-0.01", None]
    pdf = spark.createDataFrame([(str(i), D(p) if p else None) for i, p in enumerate(prices)],
                                "productid string, price decimal(10,2)")
    got = [r.price_category for r in cleanse.price_category(pdf).orderBy(F.col("productid").cast("int")).collect()]
    assert got == ["Budget", "Budget", "Mid-range", "Mid-range", "Premium", None, None]


ITEM_SCHEMA = ("itemid string, transactionid string, productid string, quantity int, unitprice decimal(10,2), "
               "discountpercentage decimal(5,2), linetotal decimal(12,2)")


def test_item_rules(spark):
    rows = [("I1", "T", "P", 0, D("1"), D("-5"), D("0")), ("I2", "T", "P", None, D("1"), D("120"), None),
            ("I3", "T", "P", 2, D("1"), None, D("5"))]
    df = spark.createDataFrame(rows, ITEM_SCHEMA)
    assert [r.itemid for r in cleanse.filter_items(df).collect()] == ["I3"]
    got = {r.itemid: (r.quantity, r.discountpercentage, r.linetotal) for r in conform.conform_items(df).collect()}
    assert got == {"I1": (1, D("0.00"), D("0.01")), "I2": (1, D("100.00"), D("0.01")), "I3": (2, D("100.00"), D("5.00"))}


def test_transaction_without_lines_totals_zero(spark):
    tx = spark.createDataFrame([("T1", "C", dt.date(2025, 1, 1)), ("T2", "C", dt.date(2025, 1, 1))],
                               "transactionid string, customerid string, transactiondate date")
    items = spark.createDataFrame([("I1", "T1", "P", 1, D("1"), D("0"), D("2.50")),
                                   ("I2", "T1", "P", 1, D("1"), D("0"), None)], ITEM_SCHEMA)
    got = {r.transactionid: r.totalamount for r in transactions.transaction_totals(tx, items).collect()}
    assert got == {"T1": D("2.50"), "T2": D("0.00")}


def test_seed_order_examples(spark):
    rows = {r.orderid: r for r in orders.seed_orders(spark, 5000).filter(
        F.col("orderid").isin("ORD0001", "ORD5000")).collect()}
    assert tuple(rows["ORD0001"]) == ("ORD0001", "CUST0002", dt.date(2024, 1, 2), "Processing")
    assert tuple(rows["ORD5000"]) == ("ORD5000", "CUST0001", dt.date(2024, 9, 12), "Pending")


def test_full_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("a", "b", None)], "firstname string, lastname string, x string")
    assert df.select(warehouse.full_name(F.col("firstname"), F.lit(None).cast("string")).alias("n")).first().n is None


def test_duplicate_keys_count_values_not_rows(spark):
    df = spark.createDataFrame([(k,) for k in "aaabbc"], "customerid string")
    assert quality.duplicate_keys(df, "customerid").count() == 2


def test_null_foreign_key_is_an_orphan(spark):
    child = spark.createDataFrame([("T1", None), ("T2", "C1"), ("T3", "C9")], "transactionid string, customerid string")
    parent = spark.createDataFrame([("C1",)], "customerid string")
    assert quality.orphan_count(child, "customerid", parent, "customerid").first().orphans == 2


def test_fact_amount_tolerance(spark):
    fact = spark.createDataFrame([(1, D("10.00"), D("10.01")), (1, D("10.00"), D("10.02")), (0, D("-1"), D("0"))],
                                 "quantity int, unitprice decimal(10,2), totalamount decimal(12,2)")
    r = quality.dq_fact_ranges(fact).first()
    assert (r.negative_quantity, r.negative_price, r.total_mismatch) == (1, 1, 1)


def test_score_and_grades(spark):
    totals = spark.createDataFrame([("nulls", 3), ("duplicates", 3), ("orphans", 4), ("item_ranges", 3)],
                                   "family string, total bigint")
    assert quality.dq_score(totals).first().score == 86.0
    clean = spark.createDataFrame([("nulls", 0)], "family string, total bigint")
    assert quality.dq_score(clean).first().score == 100.0
    scores = spark.createDataFrame([(s,) for s in [95.0, 94.5, 85.0, 70.0, 50.0, 49.5]], "s double")
    assert [r.g for r in scores.select(quality.grade(F.col("s")).alias("g")).collect()] == ["A", "B", "B", "C", "D", "F"]


def test_exact_rounding(spark):
    df = spark.createDataFrame([(D("1.00"), 3), (D("2.00"), 3), (D("-0.05"), 2), (D("0.05"), 2), (D("0.04"), 8),
                                (D("5"), 0), (None, 1)], "t decimal(12,2), n bigint")
    got = [r.v for r in df.select(round_div("t", "n").alias("v")).collect()]
    assert got == [D("0.33"), D("0.67"), D("-0.03"), D("0.03"), D("0.01"), None, None]
    ratio = spark.createDataFrame([(1, 3), (2, 3), (1, 0)], "a bigint, b bigint").select(
        round_ratio("a", "b", num_scale=0, den_scale=0, factor=100, out="decimal(5,2)").alias("p"))
    assert [r.p for r in ratio.collect()] == [D("33.33"), D("66.67"), None]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "orderid string, customerid string, totalamount decimal(12,2), "
                                       "quantity int, discountpct decimal(5,4)")


def test_spend_bands(spark):
    lines = _lines(spark, [(f"O{i}", f"C{i}", D(v), 1, D("0")) for i, v in enumerate(["999.99", "1000", "5000", "10000"])])
    got = {r.spending_segment: r.customer_count for r in reports.customer_segmentation(lines).collect()}
    assert got == {"$0-$1,000": 1, "$1,000-$5,000": 1, "$5,000-$10,000": 1, "$10,000+": 1}


def test_discount_bands(spark):
    values = ["0", "0.10", "0.25", "0.50", "0.51", None]
    lines = _lines(spark, [(f"O{i}", "C", D("1"), 1, D(v) if v else None) for i, v in enumerate(values)])
    got = {r.discount_range: r.total_quantity_sold for r in reports.discount_impact(lines).collect()}
    assert got == {"0%": 1, "1-10%": 1, "11-25%": 1, "26-50%": 1, "50%+": 2}


def test_empty_fact_gives_one_row(spark):
    fact = spark.createDataFrame([], "orderid string, customerid string, orderdate date, quantity int, "
                                     "unitprice decimal(10,2), totalamount decimal(12,2)")
    r = exports.export_monthly_trend(fact).first()
    assert (r.total_transactions, r.unique_customers, r.total_revenue, r.average_order_value) == (0, 0, None, None)
    assert exports.export_category_performance(fact).first().total_revenue is None
    assert exports.export_payment_distribution(fact).first().transaction_count == 0
    g = exports.export_geographic_analysis(fact).first()
    assert (g.total_customers, g.avg_revenue_per_customer) == (0, None)


RUNS = "pipeline_id string, run_id string, start_time timestamp_ntz, status string, total_duration_seconds double"


def test_staleness_and_completeness_boundaries(spark):
    runs = spark.createDataFrame([("p", "r1", dt.datetime(2025, 12, 30, 23, 0), "success", 1.0)], RUNS)
    r = runlog.run_staleness(runs, "2026-01-01 00:00:00").first()
    assert (r.hours_since_last_run, r.status) == (25.0, "critical")
    outputs = spark.createDataFrame([("p", "r1", f"q{i}") for i in range(5)], "pipeline_id string, run_id string, query_name string")
    assert runlog.output_completeness(runs, outputs).first().status == "warning"


def test_newest_slow_run_is_a_spike_but_not_an_anomaly(spark):
    rows = [("p", f"r{i}", dt.datetime(2025, 1, 1 + i), "success", 10.0) for i in range(9)]
    rows.append(("p", "r9", dt.datetime(2025, 1, 20), "success", 1000.0))
    recent = runlog.recent_runs(spark.createDataFrame(rows, RUNS), 10)
    r = runlog.duration_anomaly(recent).first()
    assert (r.anomaly_detected, r.anomaly_type, r.latest_duration_seconds) == (False, "duration_spike", 1000.0)


def test_health_score_example(spark):
    st = spark.createDataFrame([("p", "critical")], "pipeline_id string, status string")
    comp = spark.createDataFrame([("p", "warning")], "pipeline_id string, status string")
    anom = spark.createDataFrame([("p", "anomaly_detected")], "pipeline_id string, status string")
    assert runlog.health_score(st, comp, anom).first().health_score == 55


EVENTS = "orderid string, customerid string, orderdate date, orderstatus string, status_at timestamp_ntz, ingested_at timestamp_ntz"


def test_order_status_ignores_arrival_order(spark):
    base = [("O1", "C", dt.date(2025, 1, 1), " pending", dt.datetime(2025, 1, 1, 1), dt.datetime(2025, 1, 9)),
            ("O1", "C", dt.date(2025, 1, 1), "SHIPPED\n", dt.datetime(2025, 1, 3, 1), dt.datetime(2025, 1, 3)),
            ("O1", "C", dt.date(2025, 1, 1), "SHIPPED\n", dt.datetime(2025, 1, 3, 1), dt.datetime(2025, 1, 3)),
            ("O1", "C", dt.date(2025, 1, 1), None, dt.datetime(2025, 1, 5, 1), dt.datetime(2025, 1, 5))]
    for rows in (base, list(reversed(base))):
        r = orders.order_status_current(spark.createDataFrame(rows, EVENTS)).first()
        assert (r.orderstatus, r.event_count, r.status_at) == ("Shipped", 2, dt.datetime(2025, 1, 3, 1))
