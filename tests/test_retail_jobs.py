"""Baskets, segments, fulfilment, forecasts and erasure against SQL, laws and plain Python."""

from __future__ import annotations

import json
import random
from collections import Counter
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.ranking import medians
from ledgerline.operators import baskets, identity, restatements, stock
from ledgerline.plans import customers, fulfilment, products, reports
from ledgerline.plans.star import SalesStar
from ledgerline.sources.staging import SalesTables
from ledgerline.sources.store import TableStore
from tests.oracle import assert_same, duck

QUERIES = {
    "basket_product_pairs": products, "customer_rfm_segments": customers, "erase_inactive_customers": customers,
    "order_step_times": fulfilment, "rejected_orders": fulfilment, "order_documents": fulfilment,
    "merge_duplicate_customers": customers, "stock_out_dates": products, "revenue_restatements": reports,
}


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, name, which):
    folder, module = request.getfixturevalue(which), QUERIES[name]
    assert_same(getattr(module, name)(spark, folder), duck(folder), getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("long_basket", [0, 5, 10_000])
def test_pairs_are_counted_alike_in_long_and_short_baskets(spark, long_basket):
    rng = random.Random(4)
    orders = {f"T{i}": {f"P{int(rng.paretovariate(0.3)) % 700:03d}" for _ in range(rng.choice([1, 2, 4, 30]))} for i in range(200)}
    orders["T0"] = {f"P{i:03d}" for i in range(700)}
    orders["T1"] = {f"P{i:03d}" for i in range(0, 700, 2)}
    lines = [(o, p) for o, held in orders.items() for p in held for _ in range(rng.choice([1, 1, 2]))] + [("T9", None), ("T-none", None)]
    counts = Counter(pair for held in orders.values() for pair in combinations(sorted(held), 2))
    found = baskets.product_pairs(spark.createDataFrame(lines, "transactionid string, productid string"), 0.01, long_basket)
    assert {(r.product_a, r.product_b): r.orders_together for r in found.collect()} == {p: n for p, n in counts.items() if n >= 2}


def test_medians_match_plain_python(spark):
    rng = random.Random(5)
    rows = [(g, rng.choice([rng.randrange(10), rng.randrange(10 ** 12)])) for g in "aabc" for _ in range(rng.randrange(1, 900))]
    found = medians(spark.createDataFrame([*rows, ("a", None)], "g string, v long").repartition(7), ["g"], "v").collect()
    values = {g: [v for k, v in rows if k == g] for g in "abc"}
    assert {r.g: (r.n, r.twice_median / 2, r.largest) for r in found} == {
        g: (len(v), median(v), max(v)) for g, v in values.items()}


def test_segments_reach_the_dimension(spark, sf0001, scratch):
    found = customers.customer_rfm_segments(spark, sf0001, target=scratch)
    dim = TableStore(spark, scratch).read("dimcustomers")
    assert dim.count() == SalesStar(spark, sf0001).dim_customers.count()
    expected = {r.customerid: r.customersegment for r in found.collect()}
    assert all(r.customersegment == expected.get(r.customerid, "Regular") for r in dim.collect())


def test_every_order_is_in_the_fact_or_rejected(spark, sf001, scratch):
    star = SalesStar(spark, sf001)
    rejected = fulfilment.rejected_orders(spark, sf001, scratch).select(F.trim("transactionid").alias("orderid"))
    both = rejected.unionByName(star.order_fact.select("orderid"))
    assert both.count() == both.distinct().count() == star.current_transactions.count()
    report = TableStore(spark, scratch).read("rejections_by_reason")
    assert report.agg(F.sum("orders")).first()[0] == rejected.count()


def test_erasing_twice_changes_nothing(spark, sf001, scratch):
    once = customers.erase_inactive_customers(spark, sf001, target=scratch)
    store = TableStore(spark, scratch)
    tables = [customers.CUSTOMERS, customers.TRANSACTIONS, customers.ERASURES]
    before = {t: sorted(store.read(t).collect(), key=str) for t in tables}
    customers.erase_inactive_customers(spark, sf001, target=scratch)
    assert before == {t: sorted(store.read(t).collect(), key=str) for t in tables}
    erased = {r.customerid.strip() for r in once.filter("erased").collect()}
    assert erased == {r.customerid for r in store.read(customers.ERASURES).collect()} != set()
    kept = {(r.customerid or "").strip() for r in store.read(customers.TRANSACTIONS).filter("shippingaddress is not null").collect()}
    assert kept and not kept & erased


@pytest.mark.parametrize("cutoff", ["2025-12-03", "2025-06-11"])
def test_forecast_beats_the_last_weeks(spark, sf001, cutoff):
    actual = f"""
        WITH t AS (SELECT * FROM stg_transactions QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY loaded_at DESC) = 1)
        SELECT productid, sum(quantity) FROM (SELECT DISTINCT ON (itemid) * FROM stg_transaction_items) JOIN t USING (transactionid)
        WHERE quantity > 0 AND productid IS NOT NULL AND transactiondate > DATE '{cutoff}' AND transactiondate <= DATE '{cutoff}' + 28
        GROUP BY 1"""
    sold = {p: int(n) for p, n in duck(sf001).execute(actual).fetchall()}
    rows = products.product_demand_forecast(spark, sf001, cutoff).collect()
    assert len(rows) > 100 and all(r.forecast_units >= 0 for r in rows)
    assert sum(abs(r.forecast_units - sold.get(r.productid, 0)) for r in rows) < 0.9 * sum(
        abs(r.recent_units - sold.get(r.productid, 0)) for r in rows)


def test_deliveries_bind_by_name_in_any_order(spark, scratch):
    full = "productid string, stockquantity int, productname string, loaded_at timestamp_ntz, extra int"
    first = spark.createDataFrame([("P1", 5, "a", None, 1), ("P2", None, "b", None, 1), ("P3", 7, " c ", None, 1)], full).withColumn(
        "loaded_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    later = first.filter("productid != 'P2'").drop("stockquantity").withColumn("loaded_at", F.lit("2024-01-02 00:00:00").cast("timestamp_ntz"))
    paths = [f"{scratch}/first", f"{scratch}/later"]
    first.write.parquet(paths[0])
    later.write.parquet(paths[1])
    expected = {"P1": (0, "a"), "P2": (None, "b"), "P3": (0, " c ")}
    for name, batches in {"one": [paths], "ahead": [paths[:1], paths[1:]], "back": [paths[1:], paths[:1], paths]}.items():
        for batch in batches:
            found = products.load_product_deliveries(spark, batch, f"{scratch}/{name}")
        assert {r.productid: (r.stockquantity, r.productname) for r in found.collect()} == expected


def test_merged_customers_share_no_contact_and_take_their_orders_along(spark, sf001, scratch):
    merged = customers.merge_duplicate_customers(spark, sf001, scratch)
    before = SalesStar(spark, sf001)
    assert merged.agg(F.sum("merged_records")).first()[0] == before.current_customers.count() > merged.count()
    assert identity.customer_duplicate_groups(merged).isEmpty()
    stored = TableStore(spark, scratch).read(customers.TRANSACTIONS)
    delivered = SalesTables(spark, sf001).transactions
    assert stored.count() == delivered.count() and stored.schema == delivered.schema
    gone = before.current_customers.join(merged, "customerid", "left_anti")
    assert stored.join(gone, "customerid", "left_semi").isEmpty() and not delivered.join(gone, "customerid", "left_semi").isEmpty()


def test_corrections_move_revenue_from_the_month_they_arrive(spark):
    stamp = F.col("loaded_at").cast("timestamp_ntz")
    orders = spark.createDataFrame([
        ("T1", "2024-01-05", "2024-02-01"), ("T1", "2024-03-05", "2024-04-01"), ("T1", None, "2024-06-01"),
        ("T2", "2024-01-09", "2024-01-10"), ("T2", "2024-01-08", "2024-01-11")], "transactionid string, transactiondate string, loaded_at string")
    items = spark.createDataFrame([
        ("I1", "T1", "2024-01-01"), ("I2", "T1", "2024-05-01"), ("I2", "T1", "2024-05-01"), ("I3", "T2", "2024-02-01"), ("I4", "T9", "2024-02-01")],
        "itemid string, transactionid string, loaded_at string")
    found = restatements.revenue_restatements(
        orders.withColumn("transactiondate", F.to_date("transactiondate")).withColumn("loaded_at", stamp),
        items.withColumn("loaded_at", stamp).withColumn("productid", F.lit("P")).withColumn("quantity", F.lit(1)).withColumn(
            "linetotal", F.lit(2).cast("decimal(12,2)")))
    assert {(r.order_month[5:], r.known_month[5:]): (r.lines, int(r.revenue), int(r.final_revenue)) for r in found.collect()} == {
        ("01", "02"): (2, 4, 2), ("01", "04"): (1, 2, 2), ("01", "05"): (1, 2, 2), ("01", "06"): (1, 2, 2),
        ("03", "04"): (1, 2, 0), ("03", "05"): (2, 4, 0)}


def test_stock_lasts_until_the_next_count(spark):
    day = F.col("day").cast("date")
    counts = spark.createDataFrame(
        [("P1", 5, "2024-01-01 08:00:00"), ("P1", 9, "2024-01-01 07:00:00"), ("P1", 3, "2024-01-05 00:00:00"), ("P2", -2, "2024-01-01 00:00:00"),
         ("P3", None, "2024-01-01 00:00:00"), ("P4", 1, "2024-01-01 00:00:00")], "productid string, stockquantity int, loaded_at string")
    sales = spark.createDataFrame(
        [("P1", "2024-01-01", 50), ("P1", "2024-01-03", 2), ("P1", "2024-01-03", 2), ("P1", "2024-01-05", 2), ("P1", "2024-01-06", 2),
         ("P2", "2024-01-02", 4), ("P3", "2024-01-02", 4), ("P5", "2024-01-02", 4), (None, "2024-01-02", 4), ("P4", None, 4)],
        "productid string, day string, units int").withColumn("day", day)
    found = stock.stock_out_dates(counts.withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz")), sales)
    assert {(r.productid, r.counted_on.day): (r.stockquantity, r.units_sold, r.sold_out_on and r.sold_out_on.day, r.missing_units)
            for r in found.collect()} == {
        ("P1", 1): (5, 6, 5, 1), ("P1", 5): (3, 2, None, 0), ("P2", 1): (-2, 4, 1, 4), ("P4", 1): (1, 0, None, 0)}


def test_documents_are_one_json_line_each(spark, sf0001, scratch):
    folder = f"{scratch}/documents"
    found = fulfilment.order_documents(spark, sf0001, folder)
    lines = [json.loads(r.value) for r in spark.read.text(folder).collect()]
    assert sorted(d["transactionid"] for d in lines) == sorted(r.transactionid for r in found.collect())
    assert all(isinstance(d["lines"], list) and isinstance(d["statuses"], list) for d in lines)
