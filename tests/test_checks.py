"""Cleansing, quality, order and run-log queries agree with their SQL statements."""

from __future__ import annotations

import pytest

from ledgerline.plans import checks
from tests.oracle import assert_same, duck

QUERIES = [
    "current_customers", "insert_if_absent_customers", "cleanse_customers", "cleanse_products",
    "profit_margin", "price_category", "filter_transactions", "filter_items", "conform_customers",
    "conform_products", "conform_transactions", "conform_items", "transaction_totals",
    "transaction_total_mismatches", "late_transactions_by_day", "order_status_current",
    "order_status_summary", "dq_nulls", "dq_duplicates", "dq_orphans", "dq_integrity_gate",
    "dq_product_ranges", "dq_item_ranges", "dq_fact_orphans", "dq_fact_ranges", "dq_score",
    "staging_constraint_violations", "table_row_counts", "run_summary", "recent_runs", "run_staleness",
    "output_completeness", "volume_check", "duration_anomaly", "health_score", "step_failure_stats",
    "load_volume_anomaly", "frequent_products", "seed_orders", "off_price_lines",
    "customer_cohort_retention",
]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    sql = getattr(checks, name.upper() + "_SQL")
    assert_same(getattr(checks, name)(spark, folder), duck(folder), sql)
