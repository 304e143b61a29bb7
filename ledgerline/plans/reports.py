"""Business reports, one function per report taking ``(spark, folder)``.

The analytical reports and dashboard datasets read the line fact; the
exported reports read the order fact. Restatements read the delivered versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import exports, reports, restatements
from ledgerline.plans.star import SalesStar
from ledgerline.plans.star_sql import mean_of_ratios, money, round_div, round_ratio, with_star
from ledgerline.sources.staging import SalesTables


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(SalesStar(spark, folder).lines)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_trend(SalesStar(spark, folder).order_revenue)


def customer_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_segmentation(SalesStar(spark, folder).lines)


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_performance(SalesStar(spark, folder).lines)


def payment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_distribution(SalesStar(spark, folder).lines)


def geographic_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.geographic_analysis(SalesStar(spark, folder).lines)


def customer_lifetime_value(spark: SparkSession, folder: str, as_of: str = "2026-01-01") -> DataFrame:
    return reports.customer_lifetime_value(SalesStar(spark, folder).lines, as_of)


def product_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_profitability(SalesStar(spark, folder).lines)


def day_of_week_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return reports.day_of_week_pattern(SalesStar(spark, folder).lines)


def discount_impact(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discount_impact(SalesStar(spark, folder).lines)


def sales_overview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_overview(SalesStar(spark, folder).lines)


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    star = SalesStar(spark, folder)
    return reports.sales_by_category(star.lines, star.product_catalogue)


def top_selling_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    star = SalesStar(spark, folder)
    return reports.top_selling_products(star.lines, star.product_catalogue, k)


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_country(SalesStar(spark, folder).lines)


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue as it was known at the end of every month."""
    tables = SalesTables(spark, folder)
    return restatements.revenue_restatements(tables.transactions, tables.items)


# ---------------------------------------------------------------- exported reports

def export_top_products(spark: SparkSession, folder: str) -> DataFrame:
    star = SalesStar(spark, folder)
    return exports.export_top_products(star.order_fact, star.order_ids)


def export_monthly_trend(spark: SparkSession, folder: str, as_of: str = "2026-01-01") -> DataFrame:
    return exports.export_monthly_trend(SalesStar(spark, folder).order_fact, as_of)


def export_customer_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_customer_segmentation(SalesStar(spark, folder).order_fact)


def export_category_performance(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_category_performance(SalesStar(spark, folder).order_fact)


def export_payment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_payment_distribution(SalesStar(spark, folder).order_fact)


def export_geographic_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_geographic_analysis(SalesStar(spark, folder).order_fact)


def export_customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    star = SalesStar(spark, folder)
    return exports.export_customer_lifetime_value(star.order_fact, star.customer_ids)


def export_product_profitability(spark: SparkSession, folder: str) -> DataFrame:
    star = SalesStar(spark, folder)
    return exports.export_product_profitability(star.order_fact, star.order_ids)


def export_day_of_week_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_day_of_week_pattern(SalesStar(spark, folder).order_fact)


def export_discount_impact(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_discount_impact(SalesStar(spark, folder).order_fact)




# ---------------------------------------------------------------- DuckDB statements of the reports
# Each constant states in SQL what the report of the same name returns; the
# tests compare the Spark result with it over the same tables.

TOP_PRODUCTS_SQL = with_star(f"""
SELECT orderid AS product_name, 'Generic Product' AS category, {money('sum(totalamount)')} AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold, {mean_of_ratios()} AS avg_price
FROM lines GROUP BY orderid ORDER BY sum(totalamount) DESC, orderid LIMIT 10
""")

MONTHLY_TREND_SQL = with_star(f"""
, per_order AS (
  SELECT orderid, any_value(orderdate) AS orderdate, any_value(customerid) AS customerid,
         sum(totalamount) AS rev
  FROM lines GROUP BY orderid)
SELECT strftime(orderdate, '%Y-%m') AS year_month, {money('sum(rev)')} AS total_revenue,
       count(*) AS total_transactions, {round_div('sum(rev)', 'count(*)')} AS average_order_value,
       count(DISTINCT customerid) AS unique_customers
FROM per_order GROUP BY 1 ORDER BY 1
""")

SPEND_BANDS_SQL = """CASE WHEN spend < 1000 THEN '$0-$1,000' WHEN spend < 5000 THEN '$1,000-$5,000'
  WHEN spend < 10000 THEN '$5,000-$10,000' ELSE '$10,000+' END"""

CUSTOMER_SEGMENTATION_SQL = with_star(f"""
, spend AS (SELECT customerid, sum(totalamount) AS spend FROM lines GROUP BY customerid)
SELECT {SPEND_BANDS_SQL} AS spending_segment, count(*) AS customer_count,
       {money('sum(spend)')} AS total_revenue, {round_div('sum(spend)', 'count(*)')} AS avg_transaction_value
FROM spend GROUP BY 1 ORDER BY sum(spend) DESC
""")

CATEGORY_PERFORMANCE_SQL = with_star(f"""
SELECT 'All Categories' AS category, {money('sum(totalamount)')} AS total_revenue,
       {money('sum(totalamount * 0.15)')} AS total_profit,
       {round_ratio('sum(totalamount * CAST(0.15 AS DECIMAL(4,4)))', 'sum(totalamount)', num_scale=4, factor=100, out='DECIMAL(7,2)')} AS profit_margin_pct,
       CAST(sum(quantity) AS BIGINT) AS units_sold
FROM lines
""")

PAYMENT_DISTRIBUTION_SQL = with_star(f"""
, g AS (SELECT paymentmethod AS payment_method, count(DISTINCT orderid) AS n, sum(totalamount) AS rev
        FROM lines GROUP BY paymentmethod),
t AS (SELECT sum(n) AS n, sum(rev) AS rev FROM g)
SELECT g.payment_method, g.n AS transaction_count, {money('g.rev')} AS total_revenue,
       {round_ratio('g.n', 't.n', num_scale=0, den_scale=0, factor=100, out='DECIMAL(5,2)')} AS pct_of_transactions,
       {round_ratio('g.rev', 't.rev', factor=100, out='DECIMAL(5,2)')} AS pct_of_revenue
FROM g, t ORDER BY g.rev DESC
""")

GEOGRAPHIC_ANALYSIS_SQL = with_star(f"""
SELECT state, {money('sum(totalamount)')} AS total_revenue, count(DISTINCT customerid) AS total_customers,
       {round_div('sum(totalamount)', 'count(DISTINCT customerid)')} AS avg_revenue_per_customer
FROM lines GROUP BY state ORDER BY sum(totalamount) DESC, state NULLS LAST LIMIT 10
""")

CUSTOMER_LIFETIME_VALUE_SQL = with_star(f"""
SELECT customerid, any_value(fullname) AS full_name, {money('sum(totalamount)')} AS total_spent,
       count(DISTINCT orderid) AS transaction_count,
       CAST(datediff('day', any_value(registrationdate), DATE '2026-01-01') AS INTEGER) AS days_since_registration,
       {round_div('sum(totalamount)', 'count(DISTINCT orderid)')} AS avg_order_value
FROM lines GROUP BY customerid ORDER BY sum(totalamount) DESC, customerid LIMIT 10
""")

PRODUCT_PROFITABILITY_SQL = with_star(f"""
SELECT orderid AS product_name, 'Generic Product' AS category, {money('sum(totalamount * 0.15)')} AS total_profit,
       CAST(15.0 AS DECIMAL(5,1)) AS profit_margin, {money('sum(totalamount)')} AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold
FROM lines GROUP BY orderid ORDER BY round(sum(totalamount * 0.15), 2) DESC, orderid LIMIT 10
""")

DAY_OF_WEEK_PATTERN_SQL = with_star(f"""
, daily AS (SELECT orderdate, sum(totalamount) AS rev, count(DISTINCT orderid) AS orders
            FROM lines GROUP BY orderdate)
SELECT strftime(orderdate, '%A') AS dayname, {round_div('sum(rev)', 'count(*)')} AS avg_daily_revenue,
       avg(CAST(orders AS DOUBLE)) AS avg_daily_transactions, {money('sum(rev)')} AS total_revenue
FROM daily GROUP BY 1 ORDER BY 2 DESC
""")

DISCOUNT_IMPACT_SQL = with_star(f"""
, banded AS (
  SELECT *, CASE WHEN discountpct = 0 THEN '0%' WHEN discountpct <= 0.10 THEN '1-10%'
                 WHEN discountpct <= 0.25 THEN '11-25%' WHEN discountpct <= 0.50 THEN '26-50%'
                 ELSE '50%+' END AS discount_range
  FROM lines)
SELECT discount_range,
       {round_div('sum(discountpct * 100)', 'count(discountpct)', scale=4, places=2, out='DECIMAL(7,2)')} AS avg_discount_pct,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, {money('sum(totalamount)')} AS total_revenue,
       {round_div('sum(totalamount)', 'count(*)')} AS avg_line_total
FROM banded GROUP BY discount_range ORDER BY 2 NULLS LAST
""")

SALES_OVERVIEW_SQL = with_star(f"""
SELECT {money('sum(totalamount)')} AS total_sales, count(DISTINCT orderid) AS total_orders,
       count(*) AS total_lines
FROM lines
""")

SALES_BY_CATEGORY_SQL = with_star(f"""
, per_product AS (SELECT productid, sum(totalamount) AS rev, sum(quantity) AS units
                  FROM lines WHERE productid IS NOT NULL GROUP BY productid),
j AS (SELECT p.category, pp.rev, pp.units, pp.units * p.cost AS cost
      FROM per_product pp JOIN product_catalogue p ON pp.productid = p.productid)
SELECT category, {money('sum(rev)')} AS total_revenue, {money('sum(cost)')} AS total_cost,
       {money('sum(rev) - sum(cost)')} AS total_profit,
       {round_ratio('sum(rev) - sum(cost)', 'sum(rev)', factor=100, out='DECIMAL(9,2)')} AS profit_margin_pct,
       CAST(sum(units) AS BIGINT) AS units_sold
FROM j GROUP BY category
""")

TOP_SELLING_PRODUCTS_SQL = with_star(f"""
, top AS (
  SELECT productid, sum(totalamount) AS rev, CAST(sum(quantity) AS BIGINT) AS units_sold,
         {mean_of_ratios()} AS avg_price
  FROM lines WHERE productid IS NOT NULL GROUP BY productid ORDER BY rev DESC, productid LIMIT 10)
SELECT t.productid, p.productname, p.category, {money('t.rev')} AS total_revenue, t.units_sold, t.avg_price
FROM top t LEFT JOIN product_catalogue p ON t.productid = p.productid
ORDER BY t.rev DESC, t.productid
""")

SALES_BY_COUNTRY_SQL = with_star(f"""
SELECT country, {money('sum(totalamount)')} AS total_revenue, count(DISTINCT customerid) AS total_customers,
       {round_div('sum(totalamount)', 'count(DISTINCT customerid)')} AS avg_revenue_per_customer
FROM lines GROUP BY country
""")

EXPORT_TOP_PRODUCTS_SQL = with_star(f"""
, keyed AS (SELECT f.*, k.orderkey FROM order_fact f
            JOIN (SELECT orderid, min(orderkey) AS orderkey FROM dim_orders GROUP BY orderid) k USING (orderid))
SELECT CAST(orderkey AS VARCHAR) AS product_name, 'Generic Product' AS category,
       {money('sum(totalamount)')} AS total_revenue, CAST(sum(quantity) AS BIGINT) AS units_sold,
       {mean_of_ratios()} AS avg_price
FROM keyed GROUP BY orderkey ORDER BY sum(totalamount) DESC, orderkey LIMIT 10
""")

EXPORT_MONTHLY_TREND_SQL = with_star(f"""
SELECT '2026-01' AS year_month, {money('sum(totalamount)')} AS total_revenue, count(*) AS total_transactions,
       {round_div('sum(totalamount)', 'count(*)')} AS average_order_value,
       count(DISTINCT orderid) AS unique_customers
FROM order_fact
""")

EXPORT_CUSTOMER_SEGMENTATION_SQL = with_star(f"""
, spend AS (SELECT customerid, sum(totalamount) AS spend FROM order_fact GROUP BY customerid)
SELECT {SPEND_BANDS_SQL} AS spending_segment, count(*) AS customer_count,
       {money('sum(spend)')} AS total_revenue, {round_div('sum(spend)', 'count(*)')} AS avg_transaction_value
FROM spend GROUP BY 1 ORDER BY sum(spend) DESC
""")

EXPORT_CATEGORY_PERFORMANCE_SQL = with_star(f"""
SELECT 'All Categories' AS category, {money('sum(totalamount)')} AS total_revenue,
       {money('sum(totalamount * 0.15)')} AS total_profit, CAST(15.00 AS DECIMAL(5,2)) AS profit_margin_pct,
       CAST(sum(quantity) AS BIGINT) AS units_sold
FROM order_fact
""")

EXPORT_PAYMENT_DISTRIBUTION_SQL = with_star(f"""
SELECT 'Credit Card' AS payment_method, count(*) AS transaction_count, {money('sum(totalamount)')} AS total_revenue,
       CAST(100.0 AS DECIMAL(5,1)) AS pct_of_transactions, CAST(100.0 AS DECIMAL(5,1)) AS pct_of_revenue
FROM order_fact
""")

EXPORT_GEOGRAPHIC_ANALYSIS_SQL = with_star(f"""
SELECT 'Haryana' AS state, {money('sum(totalamount)')} AS total_revenue,
       count(DISTINCT customerid) AS total_customers,
       {round_div('sum(totalamount)', 'count(DISTINCT customerid)')} AS avg_revenue_per_customer
FROM order_fact
""")

EXPORT_CUSTOMER_LIFETIME_VALUE_SQL = with_star(f"""
, keyed AS (SELECT f.*, k.customerkey FROM order_fact f
            JOIN (SELECT customerid, min(customerkey) AS customerkey FROM dim_customers GROUP BY customerid) k
            USING (customerid))
SELECT customerkey AS customer_id, 'Customer_' || CAST(customerkey AS VARCHAR) AS full_name,
       {money('sum(totalamount)')} AS total_spent, count(*) AS transaction_count,
       365 AS days_since_registration, {round_div('sum(totalamount)', 'count(*)')} AS avg_order_value
FROM keyed GROUP BY customerkey ORDER BY sum(totalamount) DESC, customerkey LIMIT 10
""")

EXPORT_PRODUCT_PROFITABILITY_SQL = with_star(f"""
, keyed AS (SELECT f.*, k.orderkey FROM order_fact f
            JOIN (SELECT orderid, min(orderkey) AS orderkey FROM dim_orders GROUP BY orderid) k USING (orderid))
SELECT CAST(orderkey AS VARCHAR) AS product_name, 'Generic Product' AS category,
       {money('sum(totalamount * 0.15)')} AS total_profit, CAST(15.0 AS DECIMAL(5,1)) AS profit_margin,
       {money('sum(totalamount)')} AS revenue, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM keyed GROUP BY orderkey ORDER BY round(sum(totalamount * 0.15), 2) DESC, orderkey LIMIT 10
""")

EXPORT_DAY_OF_WEEK_PATTERN_SQL = with_star(f"""
SELECT strftime(orderdate, '%A') AS day_name, {round_div('sum(totalamount)', 'count(*)')} AS avg_daily_revenue,
       avg(CAST(quantity AS DOUBLE)) AS avg_daily_transactions, {money('sum(totalamount)')} AS total_revenue
FROM order_fact GROUP BY 1 ORDER BY 2 DESC
""")

EXPORT_DISCOUNT_IMPACT_SQL = with_star(f"""
, banded AS (
  SELECT *, CASE WHEN quantity < 5 THEN 'Low Volume (0%)' WHEN quantity < 10 THEN 'Medium Volume (1-10%)'
                 WHEN quantity < 20 THEN 'High Volume (11-25%)' ELSE 'Very High Volume (26%+)' END AS discount_range
  FROM order_fact)
SELECT discount_range,
       {round_ratio('sum(quantity)', 'count(*)', num_scale=0, den_scale=0, out='DECIMAL(10,2)')} AS avg_volume_pct,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, {money('sum(totalamount)')} AS total_revenue,
       {round_div('sum(totalamount)', 'count(*)')} AS avg_line_total
FROM banded GROUP BY discount_range ORDER BY 2
""")

REVENUE_RESTATEMENTS_SQL = """
WITH k AS (
  SELECT DISTINCT date_trunc('month', loaded_at) AS known
  FROM (SELECT loaded_at FROM stg_transactions UNION ALL SELECT loaded_at FROM stg_transaction_items)),
v AS (
  SELECT known, transactionid, transactiondate FROM k JOIN stg_transactions ON date_trunc('month', loaded_at) <= known
  QUALIFY row_number() OVER (PARTITION BY known, transactionid ORDER BY loaded_at DESC) = 1),
r AS (
  SELECT strftime(transactiondate, '%Y-%m') AS order_month, known, count(*) AS lines, sum(linetotal) AS revenue
  FROM (SELECT DISTINCT ON (itemid) * FROM stg_transaction_items) JOIN v USING (transactionid)
  WHERE quantity > 0 AND linetotal > 0 AND transactiondate IS NOT NULL AND date_trunc('month', loaded_at) <= known GROUP BY ALL)
SELECT order_month, strftime(r.known, '%Y-%m') AS known_month, r.lines, r.revenue, coalesce(f.revenue, 0) AS final_revenue
FROM r LEFT JOIN (SELECT order_month, revenue FROM r WHERE known = (SELECT max(known) FROM k)) f USING (order_month)
"""
