"""Reports and dashboard datasets agree with their SQL statements."""

from __future__ import annotations

import pytest

from ledgerline.plans import reports
from tests.oracle import assert_same, duck

REPORTS = [
    "top_products", "monthly_trend", "customer_segmentation", "category_performance",
    "payment_distribution", "geographic_analysis", "customer_lifetime_value", "product_profitability",
    "day_of_week_pattern", "discount_impact", "sales_overview", "sales_by_category",
    "top_selling_products", "sales_by_country", "export_top_products", "export_monthly_trend",
    "export_customer_segmentation", "export_category_performance", "export_payment_distribution",
    "export_geographic_analysis", "export_customer_lifetime_value", "export_product_profitability",
    "export_day_of_week_pattern", "export_discount_impact",
]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_same(getattr(reports, name)(spark, folder), duck(folder), sql)


def test_ordered_reports_keep_their_order(spark, sf001):
    con = duck(sf001)
    for name in ["monthly_trend", "top_products", "customer_lifetime_value"]:
        sql = getattr(reports, name.upper() + "_SQL")
        assert_same(getattr(reports, name)(spark, sf001), con, sql, ordered=True)
