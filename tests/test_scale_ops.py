"""Operators built for scale, checked against brute-force versions: dense
keys, key lookups, generators, duplicate-customer groups and sketches."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.functions.keys import dense_keys, keys_for
from ledgerline.operators import generate, identity, sketches, runlog
from ledgerline.plans import checks
from ledgerline.plans.star import SalesStar
from ledgerline.sources.staging import SalesTables


def test_dense_keys_equal_a_global_row_number_for_any_partition_count(spark):
    rng = random.Random(7)
    ids = [f"K{rng.randrange(10**6):07d}" for _ in range(3000)] + [None, "K0000001", "K0000001"]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(ids)], "k string, tie int")
    want = df.withColumn("want", F.row_number().over(Window.orderBy(F.asc_nulls_first("k"), "tie")))
    for n in (1, 3, 7, 16):
        got = dense_keys(df, ["k", "tie"], "key", partitions=n)
        assert got.join(want, ["k", "tie"]).filter(F.col("key") != F.col("want")).count() == 0
        assert got.count() == len(ids)


def test_stored_dense_keys_of_many_wide_rows(spark, scratch):
    rows = spark.range(200_000).select(
        F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("other"), "id")
    dense_keys(rows, ["k"], "key").write.parquet(f"{scratch}/keys")
    stored = spark.read.parquet(f"{scratch}/keys")
    span = stored.agg(F.count("*"), F.count_distinct("key"), F.min("key"), F.max("key"), F.count_distinct("id")).first()
    assert tuple(span) == (200_000, 200_000, 1, 200_000, 200_000)
    assert stored.filter(F.col("other") != F.sha2(F.col("id").cast("string"), 256)).count() == 0
    sample = stored.filter(F.col("key").isin(1, 2, 100_000, 200_000)).orderBy("key").collect()
    assert [r.k for r in sample] == sorted(r.k for r in sample)


def test_key_lookup_of_more_rows_than_one_aggregate_takes(spark):
    ids = spark.range(1000).select(F.format_string("K%04d", "id").alias("orderid"))
    found = keys_for(ids, "orderid", ids.limit(500), "orderid", "orderkey").collect()
    assert len(found) == 500 and all(int(r.orderid[1:]) + 1 == r.orderkey for r in found)


def test_key_lookup_matches_numbering(spark, sf001):
    star = SalesStar(spark, sf001)
    dim = star.dim_orders
    targets = star.order_ids.orderBy(F.xxhash64("orderid")).limit(10)
    got = keys_for(star.order_ids, "orderid", targets, "orderid", "orderkey")
    joined = got.join(dim.select("orderid", F.col("orderkey").alias("want")), "orderid")
    assert joined.count() == 10 and joined.filter(F.col("orderkey") != F.col("want")).count() == 0


def test_generated_tables_follow_their_laws_and_ignore_partitioning(spark):
    a = generate.gen_customers(spark, 300, seed=5, partitions=2)
    b = generate.gen_customers(spark, 300, seed=5, partitions=9)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert len(rows) == 300 and rows[0].customerid == "CUST0001"
    assert len({r.email for r in rows}) == 300 and all("@" in r.email for r in rows)
    assert all(len(r.phone) == 10 and r.phone.isdigit() for r in rows)
    assert {r.country for r in rows} == {"India"}
    products = generate.gen_products(spark, 40, seed=5)
    for p in products.collect():
        assert 50 <= p.price <= 5000 and p.price * 50 / 100 <= p.cost <= p.price * 90 / 100
        assert (p.category, p.subcategory) in generate.CATEGORY_PAIRS and 0 <= p.stockquantity <= 1000
    headers = generate.gen_transactions(spark, 500, a, seed=5, partitions=3)
    headers2 = generate.gen_transactions(spark, 500, b, seed=5, partitions=7)
    assert sorted(headers.collect()) == sorted(headers2.collect())
    assert headers.join(a, "customerid", "left_anti").count() == 0
    items = generate.gen_items(headers, products, seed=5)
    per = items.groupBy("transactionid").count().agg(F.min("count"), F.max("count"), F.count(F.lit(1))).first()
    assert per[0] >= 1 and per[1] <= 5 and per[2] == 500
    numbers = sorted(int(r.itemid[4:]) for r in items.select("itemid").collect())
    assert numbers == list(range(1, len(numbers) + 1))
    bad = items.join(products.select("productid", "price"), "productid").filter(
        (F.col("unitprice") != F.col("price"))
        | (F.col("linetotal") != F.round(F.col("quantity") * F.col("price") * (100 - F.col("discountpercentage")) / 100, 2)))
    assert bad.count() == 0


def _union_find_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cid, value in rows:
        parent.setdefault(cid, cid)
        a, b = find(cid), find(value)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for cid, _ in rows:
        members.setdefault(find(cid), set()).add(cid)
    out = {}
    for group in members.values():
        if len(group) >= 2:
            for cid in group:
                out[cid] = (min(group), len(group))
    return out


def _links(rows):
    links = []
    for cid, email, phone in rows:
        e = email.strip().lower() if email is not None else None
        if e and "@" in e:
            links.append((cid, "e:" + e))
        digits = "".join(ch for ch in (phone or "") if ch.isdigit())
        if len(digits) == 10:
            links.append((cid, "p:" + digits))
    return links


CUSTOMERS = ("customerid string, firstname string, lastname string, email string, phone string, registrationdate date, "
             "city string, state string, country string, agegroup string, loaded_at timestamp_ntz")


def test_duplicate_groups_follow_chains(spark):
    # Made-up contact details for the test.
    rows = [("C1", "a@x.com", "1111111111"), ("C2", " A@X.com\t", "2222222222"), ("C3", "b@x.com", "22222 22222"),
            ("C4", "b@x.com", None), ("C5", "nobody", "123"), ("C6", "c@x.com", "9999999999"),
            ("C7", None, "9999999999"), ("C8", "solo@x.com", "5555555555")]
    df = spark.createDataFrame([(c, None, None, e, p, None, None, None, None, None, None) for c, e, p in rows], CUSTOMERS)
    got = {r.customerid: (r.group_id, r.group_size) for r in identity.customer_duplicate_groups(df).collect()}
    assert got == {"C1": ("C1", 4), "C2": ("C1", 4), "C3": ("C1", 4), "C4": ("C1", 4),
                   "C6": ("C6", 2), "C7": ("C6", 2)}


def test_duplicate_groups_match_union_find_on_delivered_customers(spark, sf001):
    star = SalesStar(spark, sf001)
    rows = [(r.customerid, r.email, r.phone) for r in star.current_customers.select("customerid", "email", "phone").collect()]
    want = _union_find_groups(_links(rows))
    got = {r.customerid: (r.group_id, r.group_size) for r in checks.customer_duplicate_groups(spark, sf001).collect()}
    assert got == want


def test_sketches_stay_within_their_error(spark, sf001):
    current = SalesStar(spark, sf001).current_transactions
    exact = current.filter(F.col("transactiondate").isNotNull()).groupBy(
        F.date_format("transactiondate", "yyyy-MM").alias("year_month")).agg(
        F.count_distinct("customerid").alias("exact"))
    approx = sketches.approx_monthly_buyers(current).join(exact, "year_month")
    assert approx.filter(F.abs(F.col("approx_buyers") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0

    q = sketches.approx_order_value_quantiles(current).collect()
    values = {}
    for r in current.filter(F.col("totalamount") > 0).select(
            F.upper(F.regexp_replace("paymentmethod", r"^\s+|\s+$", "")).alias("m"), "totalamount").collect():
        values.setdefault(r.m, []).append(r.totalamount)
    for row in q:
        data = sorted(values.get(row.payment_method, []))
        if not data:
            continue
        n = len(data)
        for p, got in ((0.5, row.p50), (0.9, row.p90)):
            lo = max(0, int(p * n - 0.01 * n) - 1)
            hi = min(n - 1, int(p * n + 0.01 * n) + 1)
            assert data[lo] <= got <= data[hi]


def test_frequent_products_threshold(spark, sf001):
    items = SalesTables(spark, sf001).items.distinct().filter(F.col("productid").isNotNull())
    total = items.count()
    shares = {r.productid: r["count"] / total for r in items.groupBy("productid").count().collect()}
    got = {r.productid for r in checks.frequent_products(spark, sf001).collect()}
    assert {p for p, s in shares.items() if s >= 0.05} <= got
    assert not any(shares[p] < 0.04 for p in got)


def test_step_quantiles_rank_error(spark, sf001):
    steps = SalesTables(spark, sf001).step_runs
    rows = runlog.step_duration_quantiles(steps).collect()
    data = {}
    for r in steps.filter("status = 'success'").distinct().select("step_name", "duration_seconds").collect():
        data.setdefault(r.step_name, []).append(float(r.duration_seconds))
    for r in rows:
        d = sorted(data[r.step_name])
        n = len(d)
        assert r.executions == n
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = max(0, int(p * n - 0.01 * n) - 1), min(n - 1, int(p * n + 0.01 * n) + 1)
            assert d[lo] <= got <= d[hi]
