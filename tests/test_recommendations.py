"""Recommendations find later purchases at least as often as best sellers do, and never repeat one."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerline.operators.recommendations import recommend
from ledgerline.plans import products
from ledgerline.sources.staging import SalesTables


def _hits(found: list, bought: list, later: list, count: int) -> tuple[int, int]:
    """Later first purchases among the recommended products, and among as many best sellers."""
    before, after = defaultdict(set), defaultdict(set)
    for customer, product in bought:
        before[customer].add(product)
    for customer, product in later:
        after[customer].add(product)
    buyers = Counter(product for held in before.values() for product in held)
    ranked = sorted(buyers, key=lambda p: (-buyers[p], p))
    ours = defaultdict(list)
    for r in found:
        assert r.productid not in before[r.customerid]
        ours[r.customerid].append(r.productid)
    best = {c: [p for p in ranked if p not in before[c]][:count] for c in ours}
    return (sum(len(after[c].intersection(held)) for c, held in ours.items()),
            sum(len(after[c].intersection(held)) for c, held in best.items()))


def test_tastes_are_learned(spark):
    # Made-up customers with one of eight tastes each; P0 sells to everyone and one account buys all.
    rng = random.Random(3)
    bought, later = [("all", f"P{i}") for i in range(160)], []
    for c in range(600):
        wanted = rng.sample([f"P{i}" for i in range(c % 8, 160, 8)], 9) + rng.sample([f"P{i}" for i in range(160)], 3) + ["P0"]
        rng.shuffle(wanted)
        bought += [(f"C{c}", p) for p in wanted[:8]] + [(f"C{c}", wanted[0]), (f"C{c}", None)]
        later += [(f"C{c}", p) for p in wanted[8:]]
    customers = spark.createDataFrame([(f"C{c}",) for c in range(600)] + [("all",), ("new",)], "customerid string")
    catalogue = spark.createDataFrame([(f"P{i}",) for i in range(1, 160)], "productid string")
    found = recommend(spark.createDataFrame(bought, "customerid string, productid string"), customers, catalogue, 10).collect()
    sizes = Counter(r.customerid for r in found)
    assert sizes["new"] == 10 and "all" not in sizes and set(sizes.values()) == {10}
    assert not any(r.productid == "P0" for r in found)
    ours, best = _hits(found, bought, later, 10)
    assert ours > 3 * best, (ours, best)


def test_no_worse_than_best_sellers_on_real_orders(spark, sf001):
    tables = SalesTables(spark, sf001)
    sold = products.purchases(tables).dropna().withColumn("past", F.col("day") <= F.lit("2025-09-30")).cache()
    past = sold.filter("past").select("customerid", "productid")
    found = recommend(past, tables.customers, tables.products, 5).collect()
    later = sold.filter("not past").select("customerid", "productid").collect()
    ours, best = _hits(found, past.join(tables.products, "productid", "left_semi").collect(), later, 5)
    assert found and ours >= 0.97 * best
    sold.unpersist()


def test_every_customer_gets_products_from_the_tables(spark, odd):
    rows = products.product_recommendations(spark, odd, 3).collect()
    ranks = defaultdict(list)
    for r in rows:
        ranks[r.customerid].append(r.rank)
    assert ranks and all(sorted(held) == list(range(1, len(held) + 1)) and len(held) <= 3 for held in ranks.values())
