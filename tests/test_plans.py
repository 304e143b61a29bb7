"""Scale properties of the physical plans: scans read only the columns a
report uses, and no report joins rows pairwise."""

from __future__ import annotations

import pytest

from ledgerline.plans import checks, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [reports.monthly_trend, reports.top_products, reports.discount_impact,
                                   reports.sales_by_category, reports.export_top_products,
                                   checks.dq_orphans, checks.order_status_current,
                                   checks.customer_duplicate_groups])
def test_no_pairwise_joins(spark, sf0001, build):
    text = plan_text(build(spark, sf0001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_line_item_scan_is_pruned(spark, sf0001):
    text = reports.monthly_trend(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    item_scans = [line for line in text.splitlines() if "stg_transaction_items" in line]
    assert item_scans
    for line in item_scans:
        assert "unitprice" not in line and "discountpercentage" not in line and "quantity" not in line


def test_monthly_trend_sums_lines_before_it_joins_orders(spark, sf0001):
    above_join = plan_text(reports.monthly_trend(spark, sf0001)).split("Join")[0]
    assert "customerid" in above_join and "orderid" not in above_join
