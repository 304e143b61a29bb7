"""Data quality, cleansing, transaction, run-log and sketch queries taking
``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import (cleanse, conform, constraints, generate, identity, orders, quality,
                                  runlog, sales, sketches, transactions, versions)
from ledgerline.plans import merges
from ledgerline.plans.star import SalesStar
from ledgerline.session import cut_lineage
from ledgerline.plans.star_sql import RUNS_CTE, round1, round_ratio, with_star
from ledgerline.sources.staging import SALES_TABLES, SCHEMAS, SalesTables, read_table


def raw_sales(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four staging sales tables as delivered, by production table name."""
    return {table: read_table(spark, folder, name) for table, name in SALES_TABLES.items()}


# ---------------------------------------------------------------- versions and cleansing

def current_customers(spark, folder):
    return versions.current_customers(SalesTables(spark, folder).customers)


def insert_if_absent_customers(spark, folder):
    """Customers applied in load order to a stored table where existing keys
    win: the earliest delivered version of each customer."""
    return merges.insert_if_absent_customers(spark, folder)


def cleanse_customers(spark, folder):
    return SalesStar(spark, folder).cleansed_customers


def cleanse_products(spark, folder):
    return SalesStar(spark, folder).cleansed_products


def profit_margin(spark, folder):
    return cleanse.profit_margin(SalesStar(spark, folder).cleansed_products)


def price_category(spark, folder):
    return cleanse.price_category(SalesStar(spark, folder).cleansed_products)


def filter_transactions(spark, folder):
    return cleanse.filter_transactions(SalesStar(spark, folder).current_transactions)


def filter_items(spark, folder):
    return cleanse.filter_items(SalesStar(spark, folder).distinct_items)


def conform_customers(spark, folder):
    return conform.conform_customers(SalesStar(spark, folder).current_customers)


def conform_products(spark, folder):
    return conform.conform_products(SalesStar(spark, folder).current_products)


def conform_transactions(spark, folder):
    return SalesStar(spark, folder).conformed_transactions


def conform_items(spark, folder):
    return SalesStar(spark, folder).conformed_items


def transaction_totals(spark, folder):
    star = SalesStar(spark, folder)
    return transactions.transaction_totals(star.current_transactions, star.distinct_items)


def transaction_total_mismatches(spark, folder):
    star = SalesStar(spark, folder)
    return transactions.transaction_total_mismatches(star.current_transactions, star.distinct_items)


def late_transactions_by_day(spark, folder):
    return transactions.late_transactions_by_day(SalesTables(spark, folder).transactions)


# ---------------------------------------------------------------- orders

def order_status_current(spark, folder):
    return merges.order_status_current(spark, folder)


def off_price_lines(spark, folder):
    """Order lines not charged at the catalogue price of their day."""
    star = SalesStar(spark, folder)
    return sales.off_price_lines(star.distinct_items, star.current_transactions, star.tables.products)


def customer_cohort_retention(spark, folder):
    """How many of each month's new customers buy again in later months."""
    star = SalesStar(spark, folder)
    return sales.cohort_retention(star.lines, star.cleansed_customers)


def order_status_summary(spark, folder):
    star = SalesStar(spark, folder)
    return orders.order_status_summary(star.order_status, star.current_transactions)


# ---------------------------------------------------------------- data quality

def dq_nulls(spark, folder):
    return quality.dq_nulls(raw_sales(spark, folder))


def dq_duplicates(spark, folder):
    return quality.dq_duplicates(raw_sales(spark, folder))


def dq_orphans(spark, folder):
    return quality.dq_orphans(raw_sales(spark, folder))


def dq_integrity_gate(spark, folder):
    return quality.dq_integrity_gate(raw_sales(spark, folder))


def dq_product_ranges(spark, folder):
    return quality.dq_product_ranges(SalesTables(spark, folder).products)


def dq_item_ranges(spark, folder):
    return quality.dq_item_ranges(SalesTables(spark, folder).items)


def star_tables(star: SalesStar) -> dict[str, DataFrame]:
    return star.materialised()


def dq_fact_orphans(spark, folder):
    s = star_tables(SalesStar(spark, folder))
    return quality.dq_fact_orphans(s["fact"], s["dim_customers"], s["dim_orders"], s["dim_date"])


def dq_fact_ranges(spark, folder):
    return quality.dq_fact_ranges(star_tables(SalesStar(spark, folder))["fact"])


def dq_score(spark, folder):
    star = SalesStar(spark, folder)
    totals = cut_lineage(quality.family_totals(raw_sales(spark, folder), star_tables(star)))
    return quality.dq_score(totals)


def staging_constraint_violations(spark, folder):
    raw = raw_sales(spark, folder)
    parts = [constraints.constraint_violations(raw[t], t) for t in SALES_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(spark, folder):
    """Row count of every raw table, repeats and NULL-bearing rows included."""
    parts = [read_table(spark, folder, name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in SCHEMAS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- run logs

def _runs(spark, folder):
    return runlog.run_summary(SalesTables(spark, folder).step_runs)


def run_summary(spark, folder):
    return _runs(spark, folder)


def recent_runs(spark, folder, n: int = 10):
    return runlog.recent_runs(_runs(spark, folder), n)


def run_staleness(spark, folder, as_of: str = "2026-01-01 00:00:00"):
    return runlog.run_staleness(_runs(spark, folder), as_of)


def output_completeness(spark, folder):
    return runlog.output_completeness(_runs(spark, folder), SalesTables(spark, folder).report_outputs)


def volume_check(spark, folder):
    return runlog.volume_check(_runs(spark, folder), SalesTables(spark, folder).load_counts)


def duration_anomaly(spark, folder):
    return runlog.duration_anomaly(runlog.recent_runs(_runs(spark, folder), 10))


def _health_parts(spark, folder):
    runs = _runs(spark, folder)
    t = SalesTables(spark, folder)
    staleness = runlog.run_staleness(runs)
    completeness = runlog.output_completeness(runs, t.report_outputs)
    anomaly = runlog.duration_anomaly(runlog.recent_runs(runs, 10))
    return runs, staleness, completeness, anomaly


def health_score(spark, folder):
    _, staleness, completeness, anomaly = _health_parts(spark, folder)
    return runlog.health_score(staleness, completeness, anomaly)


def step_failure_stats(spark, folder):
    return runlog.step_failure_stats(SalesTables(spark, folder).step_runs)


def step_duration_quantiles(spark, folder):
    return runlog.step_duration_quantiles(SalesTables(spark, folder).step_runs)


def load_volume_anomaly(spark, folder):
    return runlog.load_volume_anomaly(SalesTables(spark, folder).load_counts)


# ---------------------------------------------------------------- sketches and identity

def approx_monthly_buyers(spark, folder):
    return sketches.approx_monthly_buyers(SalesStar(spark, folder).current_transactions)


def approx_order_value_quantiles(spark, folder):
    return sketches.approx_order_value_quantiles(SalesStar(spark, folder).current_transactions)


def frequent_products(spark, folder):
    return sketches.frequent_products(SalesStar(spark, folder).distinct_items)


def customer_duplicate_groups(spark, folder):
    return identity.customer_duplicate_groups(SalesStar(spark, folder).current_customers)


# ---------------------------------------------------------------- generation sized by the raw tables

def _distinct(df: DataFrame, key: str) -> int:
    return df.select(key).distinct().count()


def gen_customers(spark, folder, seed: int = 42):
    n = _distinct(SalesTables(spark, folder).customers, "customerid")
    return generate.gen_customers(spark, n, seed)


def gen_products(spark, folder, seed: int = 42):
    n = _distinct(SalesTables(spark, folder).products, "productid")
    return generate.gen_products(spark, n, seed)


def gen_transactions(spark, folder, seed: int = 42):
    t = SalesTables(spark, folder)
    customers = generate.gen_customers(spark, _distinct(t.customers, "customerid"), seed)
    return generate.gen_transactions(spark, _distinct(t.transactions, "transactionid"), customers, seed)


def gen_items(spark, folder, seed: int = 42):
    t = SalesTables(spark, folder)
    customers = generate.gen_customers(spark, _distinct(t.customers, "customerid"), seed)
    headers = generate.gen_transactions(spark, _distinct(t.transactions, "transactionid"), customers, seed)
    products = generate.gen_products(spark, _distinct(t.products, "productid"), seed)
    return generate.gen_items(headers, products, seed)


def seed_orders(spark, folder, n: int = 5000):
    """The stored orders after adding the seed orders whose ids they lacked."""
    return merges.seed_orders(spark, folder, n)


# ---------------------------------------------------------------- DuckDB statements of the queries above
# Each constant states in SQL what the query of the same name returns; the
# tests compare the Spark result with it over the same tables.

CURRENT_CUSTOMERS_SQL = with_star("SELECT * FROM current_customers")

INSERT_IF_ABSENT_CUSTOMERS_SQL = """
SELECT * FROM stg_customers
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY loaded_at) = 1
"""

CLEANSE_CUSTOMERS_SQL = with_star("SELECT * FROM cleansed_customers")
CLEANSE_PRODUCTS_SQL = with_star("SELECT * FROM cleansed_products")

PROFIT_MARGIN_SQL = with_star("""
SELECT productid,
       CASE WHEN price IS NOT NULL AND cost IS NOT NULL AND price <> 0
            THEN CAST(price - cost AS DOUBLE) / CAST(price AS DOUBLE) * 100.0 ELSE 0.0 END AS profit_margin
FROM cleansed_products
""")

PRICE_CATEGORY_SQL = with_star("""
SELECT productid, price,
       CASE WHEN price > -0.01 AND price <= 50 THEN 'Budget' WHEN price > 50 AND price <= 200 THEN 'Mid-range'
            WHEN price > 200 THEN 'Premium' END AS price_category
FROM cleansed_products
""")

FILTER_TRANSACTIONS_SQL = with_star("SELECT * EXCLUDE (loaded_at) FROM current_tx WHERE totalamount > 0")
FILTER_ITEMS_SQL = with_star("SELECT * EXCLUDE (loaded_at) FROM distinct_items WHERE quantity > 0")

CONFORM_CUSTOMERS_SQL = with_star("SELECT * FROM conformed_customers")
CONFORM_PRODUCTS_SQL = with_star("SELECT * FROM conformed_products")

CONFORM_TRANSACTIONS_SQL = with_star("SELECT * FROM conformed_tx")
CONFORM_ITEMS_SQL = with_star("SELECT * FROM conformed_items")

TRANSACTION_TOTALS_SQL = with_star("""
SELECT t.transactionid, t.customerid, t.transactiondate, CAST(coalesce(s.total, 0) AS DECIMAL(14,2)) AS totalamount
FROM current_tx t LEFT JOIN (SELECT transactionid, sum(linetotal) AS total FROM distinct_items GROUP BY 1) s
  ON t.transactionid = s.transactionid
""")

TRANSACTION_TOTAL_MISMATCHES_SQL = with_star("""
, j AS (
  SELECT t.transactionid, t.totalamount AS header_total, CAST(coalesce(s.total, 0) AS DECIMAL(14,2)) AS line_total,
         CAST(coalesce(s.n, 0) AS BIGINT) AS line_count
  FROM current_tx t LEFT JOIN (SELECT transactionid, sum(linetotal) AS total, count(*) AS n
                               FROM distinct_items GROUP BY 1) s ON t.transactionid = s.transactionid)
SELECT *, CAST(header_total - line_total AS DECIMAL(15,2)) AS difference FROM j
WHERE header_total IS NULL OR abs(header_total - line_total) > 0.01
""")

LATE_TRANSACTIONS_BY_DAY_SQL = """
SELECT transactiondate, count(*) AS rows,
       count(*) FILTER (WHERE datediff('day', transactiondate, CAST(loaded_at AS DATE)) > 1) AS late_rows,
       CAST(max(datediff('day', transactiondate, CAST(loaded_at AS DATE))) AS INTEGER) AS max_lag_days
FROM stg_transactions WHERE transactiondate IS NOT NULL GROUP BY transactiondate
"""

ORDER_STATUS_CURRENT_SQL = with_star("SELECT * FROM order_status")

ORDER_STATUS_SUMMARY_SQL = with_star("""
SELECT s.orderstatus, count(*) AS orders, count(t.transactionid) AS matched_orders,
       CAST(sum(t.totalamount) AS DECIMAL(16,2)) AS order_value
FROM order_status s LEFT JOIN current_tx t ON s.orderid = t.transactionid GROUP BY s.orderstatus
""")

_RAW = {"customers": "stg_customers", "products": "stg_products", "transactions": "stg_transactions",
        "transactionitems": "stg_transaction_items"}

DQ_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {_RAW[t]}"
    for t, cols in quality.MANDATORY_COLUMNS.items() for c in cols)

DQ_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM (SELECT {k} FROM {_RAW[t]} GROUP BY {k} HAVING count(*) > 1)) "
    f"AS duplicate_keys"
    for t, k in quality.PRIMARY_KEYS.items())

_ORPHANS_CTE = """
WITH o AS (
  SELECT
    (SELECT count(*) FROM stg_transactions t WHERE NOT EXISTS
       (SELECT 1 FROM stg_customers c WHERE c.customerid = t.customerid)) AS t_c,
    (SELECT count(*) FROM stg_transaction_items i WHERE NOT EXISTS
       (SELECT 1 FROM stg_transactions t WHERE t.transactionid = i.transactionid)) AS i_t,
    (SELECT count(*) FROM stg_transaction_items i WHERE NOT EXISTS
       (SELECT 1 FROM stg_products p WHERE p.productid = i.productid)) AS i_p)
"""

DQ_ORPHANS_SQL = _ORPHANS_CTE + """
SELECT 'transactions_customers' AS check_name, t_c AS orphans FROM o
UNION ALL SELECT 'items_transactions', i_t FROM o
UNION ALL SELECT 'items_products', i_p FROM o
UNION ALL SELECT 'total', t_c + i_t + i_p FROM o
"""

DQ_INTEGRITY_GATE_SQL = _ORPHANS_CTE + """
SELECT t_c AS orphan_transactions, i_t AS orphan_items_transactions, i_p AS orphan_items_products,
       t_c + i_t + i_p AS total_orphans, CASE WHEN t_c + i_t + i_p = 0 THEN 100 ELSE 0 END AS data_quality_score
FROM o
"""

DQ_PRODUCT_RANGES_SQL = """
SELECT count(*) FILTER (WHERE price < 0 OR cost < 0 OR cost > price) AS violations FROM stg_products
"""

DQ_ITEM_RANGES_SQL = """
SELECT count(*) FILTER (WHERE quantity <= 0 OR unitprice < 0 OR discountpercentage < 0
                         OR discountpercentage > 100 OR linetotal <= 0) AS violations
FROM stg_transaction_items
"""

_FACT_CHECKS = """
, d AS (SELECT row_number() OVER () AS datekey FROM range(1096)),
fo AS (
  SELECT
    (SELECT count(*) FROM fact_orders f WHERE NOT EXISTS
       (SELECT 1 FROM dim_customers c WHERE c.customerkey = f.customerkey)) AS missing_customer,
    (SELECT count(*) FROM fact_orders f WHERE NOT EXISTS
       (SELECT 1 FROM dim_orders o WHERE o.orderkey = f.orderkey)) AS missing_order,
    (SELECT count(*) FROM fact_orders f WHERE NOT EXISTS
       (SELECT 1 FROM d WHERE d.datekey = f.datekey)) AS missing_date),
fr AS (
  SELECT count(*) FILTER (WHERE quantity <= 0) AS negative_quantity,
         count(*) FILTER (WHERE unitprice <= 0) AS negative_price,
         count(*) FILTER (WHERE abs(totalamount - quantity * unitprice) > 0.01) AS total_mismatch
  FROM fact_orders)
"""

DQ_FACT_ORPHANS_SQL = with_star(_FACT_CHECKS + """
SELECT missing_customer, missing_order, missing_date, missing_customer + missing_order + missing_date AS total FROM fo
""")

DQ_FACT_RANGES_SQL = with_star(_FACT_CHECKS + "SELECT * FROM fr")

QUALITY_CTES = _FACT_CHECKS + f"""
, o AS (
  SELECT
    (SELECT count(*) FROM stg_transactions t WHERE NOT EXISTS
       (SELECT 1 FROM stg_customers c WHERE c.customerid = t.customerid)) AS t_c,
    (SELECT count(*) FROM stg_transaction_items i WHERE NOT EXISTS
       (SELECT 1 FROM stg_transactions t WHERE t.transactionid = i.transactionid)) AS i_t,
    (SELECT count(*) FROM stg_transaction_items i WHERE NOT EXISTS
       (SELECT 1 FROM stg_products p WHERE p.productid = i.productid)) AS i_p),
n AS (SELECT sum(null_count) AS nulls FROM ({DQ_NULLS_SQL})),
dup AS (SELECT sum(duplicate_keys) AS duplicates FROM ({DQ_DUPLICATES_SQL})),
pr AS ({DQ_PRODUCT_RANGES_SQL}),
ir AS ({DQ_ITEM_RANGES_SQL}),
c AS (
  SELECT CAST(o.t_c + o.i_t + o.i_p + fo.missing_customer + fo.missing_order + fo.missing_date AS BIGINT) AS orphans,
         CAST(n.nulls AS BIGINT) AS nulls,
         CAST(pr.violations + ir.violations + fr.negative_quantity + fr.negative_price + fr.total_mismatch AS BIGINT)
           AS ranges,
         CAST(dup.duplicates AS BIGINT) AS duplicates
  FROM o, fo, fr, n, dup, pr, ir),
score AS (
  SELECT *, greatest(100.0 - least(2.0 * orphans, 40.0) - least(0.5 * nulls, 30.0) - least(0.5 * ranges, 20.0)
                     - least(CAST(duplicates AS DOUBLE), 10.0), 0.0) AS score
  FROM c)
"""

DQ_SCORE_SQL = with_star(QUALITY_CTES + "SELECT * FROM score")


def violation_sql(relations: dict[str, str]) -> str:
    """(table_name, rule, column_name, violations) of the production
    constraints, for the relation named for each table."""
    parts = []
    for table, raw in relations.items():
        for c in constraints.NOT_NULL[table]:
            parts.append(f"SELECT '{table}', 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {raw}")
        k = constraints.PRIMARY_KEY[table]
        parts.append(f"SELECT '{table}', 'primary_key', '{k}', count({k}) - count(DISTINCT {k}) FROM {raw}")
        for c in constraints.UNIQUE.get(table, []):
            parts.append(f"SELECT '{table}', 'unique', '{c}', count({c}) - count(DISTINCT {c}) FROM {raw}")
        for c, limit in constraints.MAX_LENGTH[table].items():
            parts.append(f"SELECT '{table}', 'max_length', '{c}', count(*) FILTER (WHERE length({c}) > {limit}) FROM {raw}")
    checks = [
        ("products", "price", "price < 0"), ("products", "cost", "cost < 0"),
        ("products", "stockquantity", "stockquantity < 0"), ("transactions", "totalamount", "totalamount <= 0"),
        ("transactionitems", "unitprice", "unitprice < 0"), ("transactionitems", "quantity", "quantity <= 0"),
        ("transactionitems", "linetotal", "linetotal <= 0"),
        ("transactionitems", "discountpercentage", "discountpercentage < 0 OR discountpercentage > 100"),
    ]
    for table, c, rule in checks:
        if table in relations:
            parts.append(f"SELECT '{table}', 'check', '{c}', count(*) FILTER (WHERE {rule}) FROM {relations[table]}")
    body = "\nUNION ALL\n".join(parts)
    return (f"SELECT col0 AS table_name, col1 AS rule, col2 AS column_name, CAST(col3 AS BIGINT) AS violations "
            f"FROM ({body}) t(col0, col1, col2, col3)")


STAGING_CONSTRAINT_VIOLATIONS_SQL = violation_sql(_RAW)

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ["stg_customers", "stg_products", "stg_transactions", "stg_transaction_items", "order_events",
              "step_runs", "report_outputs", "load_counts"])

RUN_SUMMARY_SQL = f"WITH {RUNS_CTE} SELECT * FROM runs"
RECENT_RUNS_SQL = f"WITH {RUNS_CTE} SELECT * FROM recent"

RUN_STALENESS_SQL = f"""WITH {RUNS_CTE}
SELECT pipeline_id, last_run, {round1('hours')} AS hours_since_last_run,
       CASE WHEN hours < 25 THEN 'ok' ELSE 'critical' END AS status, 25 AS threshold_hours
FROM staleness
"""

OUTPUT_COMPLETENESS_SQL = f"""WITH {RUNS_CTE}
SELECT pipeline_id, run_id, analytics_files, status, 5 AS expected_minimum FROM completeness
"""

VOLUME_CHECK_SQL = f"""WITH {RUNS_CTE}
, v AS (
  SELECT l.pipeline_id, l.run_id,
         coalesce(max(c.output_rows) FILTER (WHERE c.table_name = 'customers'), 0) AS customers,
         coalesce(max(c.output_rows) FILTER (WHERE c.table_name = 'products'), 0) AS products
  FROM latest l LEFT JOIN load_counts c ON l.pipeline_id = c.pipeline_id AND l.run_id = c.run_id
  GROUP BY l.pipeline_id, l.run_id)
SELECT pipeline_id, run_id, customers, products, 1000 AS expected_customers, 500 AS expected_products,
       customers - 1000 AS customers_diff, products - 500 AS products_diff, 'ok' AS status
FROM v
"""

DURATION_ANOMALY_SQL = f"""WITH {RUNS_CTE}
SELECT pipeline_id, {round1('mean_')} AS avg_duration_seconds, {round1('latest_')} AS latest_duration_seconds,
       CAST(ok_ AS INTEGER) AS runs_analyzed, {round1('ok_ / runs_ * 100.0')} AS success_rate_percent,
       anomaly_detected, CASE WHEN latest_ > 1.5 * mean_ THEN 'duration_spike' END AS anomaly_type, status
FROM anomaly
"""

HEALTH_SCORE_SQL = f"""WITH {RUNS_CTE}
, w AS (
  SELECT pipeline_id, count(*) FILTER (WHERE status IN ('warning', 'anomaly_detected')) AS warnings
  FROM (SELECT pipeline_id, status FROM completeness UNION ALL SELECT pipeline_id, status FROM anomaly)
  GROUP BY pipeline_id),
s AS (SELECT pipeline_id, CASE WHEN hours < 25 THEN 0 ELSE 1 END AS critical_alerts FROM staleness)
SELECT s.pipeline_id, s.critical_alerts, coalesce(w.warnings, 0) AS warnings,
       greatest(0, 100 - 25 * s.critical_alerts - 10 * coalesce(w.warnings, 0)) AS health_score
FROM s LEFT JOIN w ON s.pipeline_id = w.pipeline_id
"""

STEP_FAILURE_STATS_SQL = """
SELECT step_name, count(*) AS executions, count(*) FILTER (WHERE status = 'failed') AS failures,
       count(*) FILTER (WHERE status = 'failed') / count(*) AS failure_rate,
       count(*) FILTER (WHERE ends_with(error, 'TIMEOUT after 120s')) AS timeouts,
       avg(CAST(retry_attempts AS DOUBLE)) AS avg_retries, count(DISTINCT pipeline_id) AS pipelines
FROM (SELECT DISTINCT * FROM step_runs) GROUP BY step_name
"""

LOAD_VOLUME_ANOMALY_SQL = """
WITH s AS (
  SELECT pipeline_id, table_name, run_id, output_rows,
         count(output_rows) OVER w AS n, avg(CAST(output_rows AS DOUBLE)) OVER w AS baseline_mean,
         stddev_samp(CAST(output_rows AS DOUBLE)) OVER w AS baseline_stddev
  FROM load_counts
  WINDOW w AS (PARTITION BY pipeline_id, table_name ORDER BY loaded_at, run_id
               ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT pipeline_id, table_name, run_id, output_rows, baseline_mean, baseline_stddev FROM s
WHERE n >= 2 AND abs(output_rows - baseline_mean) > 3 * baseline_stddev
"""

FREQUENT_PRODUCTS_SQL = with_star("""
, l AS (SELECT productid FROM distinct_items WHERE productid IS NOT NULL),
c AS (SELECT productid, count(*) AS lines FROM l GROUP BY productid)
SELECT productid, lines, lines / (SELECT count(*) FROM l) AS line_share FROM c
WHERE lines / (SELECT count(*) FROM l) >= 0.05
""")

SEED_ORDERS_SQL = with_star("""
, seeds AS (
  SELECT 'ORD' || lpad(CAST(i AS VARCHAR), 4, '0') AS orderid,
         'CUST' || lpad(CAST(i % 1000 + 1 AS VARCHAR), 4, '0') AS customerid,
         CAST(DATE '2024-01-01' + CAST(i % 365 AS INTEGER) AS DATE) AS orderdate,
         ['Pending', 'Processing', 'Shipped', 'Delivered', 'Cancelled'][i % 5 + 1] AS orderstatus
  FROM range(1, 5001) r(i))
SELECT orderid, customerid, orderdate, orderstatus FROM order_status
UNION ALL
SELECT * FROM seeds WHERE orderid NOT IN (SELECT orderid FROM order_status)
""")

OFF_PRICE_LINES_SQL = with_star("""
, priced AS (
  SELECT i.itemid, i.productid, t.transactiondate, i.unitprice, i.quantity, p.price AS list_price
  FROM distinct_items i JOIN current_tx t ON i.transactionid = t.transactionid
  JOIN stg_products p ON p.productid = i.productid
  WHERE i.unitprice IS NOT NULL AND t.transactiondate IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY i.itemid ORDER BY CAST(p.loaded_at AS DATE) <= t.transactiondate DESC,
    CASE WHEN CAST(p.loaded_at AS DATE) <= t.transactiondate THEN p.loaded_at END DESC, p.loaded_at) = 1)
SELECT itemid, productid, transactiondate, unitprice, list_price,
       CAST(unitprice - list_price AS DECIMAL(11,2)) AS difference,
       CAST((unitprice - list_price) * quantity AS DECIMAL(22,2)) AS impact
FROM priced WHERE unitprice <> list_price
""")

CUSTOMER_COHORT_RETENTION_SQL = with_star(f"""
, m AS (SELECT DISTINCT customerid, CAST(date_trunc('month', orderdate) AS DATE) AS month FROM lines),
c AS (SELECT customerid, CAST(date_trunc('month', min(registrationdate)) AS DATE) AS cohort FROM dim_customers
      WHERE registrationdate IS NOT NULL GROUP BY customerid),
b AS (SELECT c.cohort, m.month, m.month > (min(m.month) OVER (PARTITION BY m.customerid)) AS again
      FROM m JOIN c ON m.customerid = c.customerid),
span AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
g AS (SELECT s.cohort, span.month, s.n FROM (SELECT cohort, count(*) AS n FROM c GROUP BY cohort) s
      JOIN span ON span.month > s.cohort),
r AS (SELECT g.cohort, g.month, g.n, count(b.month) AS buyers, count(*) FILTER (b.again) AS returning_buyers
      FROM g LEFT JOIN b ON g.cohort = b.cohort AND g.month = b.month GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, strftime(month, '%Y-%m') AS order_month,
       CAST(datediff('month', cohort, month) AS INTEGER) AS months_since, n AS cohort_size, buyers, returning_buyers,
       {round_ratio('returning_buyers', 'n', num_scale=0, den_scale=0, factor=100, out='DECIMAL(5,2)')} AS retention_pct
FROM r
""")
