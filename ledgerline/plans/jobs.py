"""Batch jobs that write tables and reports.

Every job takes the folder of raw tables and an output root (by default a
fresh folder under the session's shared checkpoint folder) and returns a
small DataFrame describing what it did. Table sets are published through
:class:`ledgerline.sources.store.TableStore`, so a rejected or failed load
never replaces the tables readers see.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import conform, constraints, exports, quality, runlog
from ledgerline.plans.checks import raw_sales, star_tables
from ledgerline.plans.checks import QUALITY_CTES, violation_sql
from ledgerline.plans.star import SalesStar
from ledgerline.plans.star_sql import RUNS_CTE, with_star
from ledgerline.session import cut_lineage, work_folder
from ledgerline.sources.files import read_json_documents, write_csv, write_json
from ledgerline.sources.staging import SalesTables
from ledgerline.sources.store import TableStore

LOAD_SUMMARY = "table_name string, input_rows bigint, output_rows bigint, filtered_rows bigint, status string"
CONFORM_SUMMARY = "table_name string, input_rows bigint, conformed_rows bigint, output_rows bigint, status string"


def _run_stamp() -> str:
    return dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")


def stamp_audit(df: DataFrame, run_ts: str) -> DataFrame:
    """Add ``created_at`` and ``updated_at`` set to the run time."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return df.withColumn("created_at", ts).withColumn("updated_at", ts)


def _violations(df: DataFrame, table: str) -> int:
    row = constraints.violation_totals(constraints.constraint_violations(df, table)).first()
    return int(row["violations"]) if row else 0


def _load_tables(spark: SparkSession, store: TableStore, candidates: dict[str, DataFrame],
                 run_ts: str) -> dict[str, tuple[int, int, str]]:
    """Check each candidate table against the production constraints and
    publish the accepted ones as one version: (rows, violations, status)."""
    results, accepted = {}, {}
    for table, df in candidates.items():
        observed = Observation(f"rows_{table}")
        counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
        bad = _violations(counted, table)
        rows = observed.get["rows"]
        status = "loaded" if bad == 0 else "rejected"
        results[table] = (rows, bad, status)
        if status == "loaded":
            accepted[table] = stamp_audit(df, run_ts)
    if accepted:
        store.publish(accepted)
    return results


def _stored_report(report: DataFrame, root: str, name: str, key: str) -> DataFrame:
    """Write a report of a few rows as JSON into a folder of its own run, and read it back."""
    folder = work_folder(report.sparkSession, name, f"{root}/{name}")
    write_json(report.coalesce(1), folder)
    return read_json_documents(report.sparkSession, folder, report.schema, [key])


def cleanse_to_production(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Cleanse current customers and products, check the production
    constraints, and replace each production table whole only if it passes."""
    star = SalesStar(spark, folder)
    store = TableStore(spark, target or work_folder(spark, "production"))
    run_ts = _run_stamp()
    candidates = {"customers": star.cleansed_customers, "products": star.cleansed_products}
    results = _load_tables(spark, store, candidates, run_ts)
    rows = []
    for table, (n, _bad, status) in results.items():
        out = n if status == "loaded" else 0
        rows.append((table, n, out, n - out, status))
    return _stored_report(spark.createDataFrame(rows, LOAD_SUMMARY), store.root, "load_summary", "table_name")


def conform_to_production(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Conform all four staging tables by the second rule set and load the
    ones that pass the production constraints."""
    star = SalesStar(spark, folder)
    store = TableStore(spark, target or work_folder(spark, "production"))
    run_ts = _run_stamp()
    inputs = {"customers": star.current_customers, "products": star.current_products,
              "transactions": star.current_transactions, "transactionitems": star.distinct_items}
    candidates = {
        "customers": conform.conform_customers(star.current_customers),
        "products": conform.conform_products(star.current_products),
        "transactions": star.conformed_transactions,
        "transactionitems": star.conformed_items,
    }
    results = _load_tables(spark, store, candidates, run_ts)
    input_counts = {t: df.count() for t, df in inputs.items()}
    rows = []
    for table, (n, _bad, status) in results.items():
        rows.append((table, input_counts[table], n, n if status == "loaded" else 0, status))
    return _stored_report(spark.createDataFrame(rows, CONFORM_SUMMARY), store.root, "load_summary", "table_name")


def export_reports(fact: DataFrame, order_ids: DataFrame, customer_ids: DataFrame) -> dict[str, DataFrame]:
    """The ten exported reports over one order fact, by report name."""
    return {
        "top_products": exports.export_top_products(fact, order_ids),
        "monthly_trend": exports.export_monthly_trend(fact),
        "customer_segmentation": exports.export_customer_segmentation(fact),
        "category_performance": exports.export_category_performance(fact),
        "payment_distribution": exports.export_payment_distribution(fact),
        "geographic_analysis": exports.export_geographic_analysis(fact),
        "customer_lifetime_value": exports.export_customer_lifetime_value(fact, customer_ids),
        "product_profitability": exports.export_product_profitability(fact, order_ids),
        "day_of_week_pattern": exports.export_day_of_week_pattern(fact),
        "discount_impact": exports.export_discount_impact(fact),
    }


def analytics_export(spark: SparkSession, folder: str, target: str | None = None,
                     built: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run the ten exported reports, write each as one CSV file with a header
    and quoted text, and write a JSON manifest. Returns the manifest.

    The order fact and the id lists the reports label rows with are stored
    once in the checkpoint folder, so the ten reports read them instead of
    rebuilding the star ten times. ``built``, the stored star of the same
    tables, has them already."""
    root = target or work_folder(spark, "analytics")
    stamp = dt.datetime.now().strftime("%Y%m%d_%H%M%S")
    if built:
        fact = built["fact"].select("orderid", "customerid", "orderdate", "quantity", "unitprice", "totalamount")
        order_ids, customer_ids = built["dim_orders"].select("orderid"), built["dim_customers"].select("customerid")
    else:
        star = SalesStar(spark, folder)
        fact, order_ids, customer_ids = map(cut_lineage, [star.order_fact, star.order_ids, star.customer_ids])
    rows, started = [], time.perf_counter()
    for name, df in export_reports(fact, order_ids, customer_ids).items():
        t0 = time.perf_counter()
        observed = Observation(f"export_{name}")
        path = f"{root}/{name}_{stamp}"
        # Exported reports are bounded (top 10, bands, weekdays or one row),
        # so one output file per report is cheap.
        write_csv(df.observe(observed, F.count(F.lit(1)).alias("rows")), path, single_file=True, quote_all=True)
        elapsed = (time.perf_counter() - t0) * 1000.0
        rows.append((name, int(observed.get["rows"]), len(df.columns), path, elapsed))
    manifest = spark.createDataFrame(
        rows, "query_name string, rows bigint, columns int, csv_file string, execution_time_ms double")
    total_seconds = time.perf_counter() - started
    summary = manifest.agg(
        F.count(F.lit(1)).alias("reports_run"),
        F.lit(total_seconds).alias("total_seconds"),
        F.collect_list(F.struct(*manifest.columns)).alias("reports"),
    )
    write_json(summary.coalesce(1), f"{root}/manifest_{stamp}")
    return manifest


def _fused_family_totals(spark: SparkSession, folder: str, star: dict[str, DataFrame] | None) -> DataFrame:
    """Check family totals with the row rules of each table (NULLs and value
    ranges) evaluated in a single aggregate per table."""
    raw = raw_sales(spark, folder)
    per_table = []
    for table, cols in quality.MANDATORY_COLUMNS.items():
        aggs = [F.count_if(F.col(c).isNull()) for c in cols]
        nulls = aggs[0]
        for a in aggs[1:]:
            nulls = nulls + a
        ranges = F.lit(0)
        if table == "products":
            ranges = F.count_if(quality.product_range_rule())
        elif table == "transactionitems":
            ranges = F.count_if(quality.item_range_rule())
        per_table.append(raw[table].agg(nulls.alias("nulls"), ranges.alias("ranges"))
                         .withColumn("table", F.lit(table)))
    rows = per_table[0]
    for p in per_table[1:]:
        rows = rows.unionByName(p)
    row_families = rows.select(
        F.inline(F.array(
            F.struct(F.lit("nulls").alias("family"), F.col("nulls").alias("total")),
            F.struct(F.when(F.col("table") == "products", "product_ranges")
                     .when(F.col("table") == "transactionitems", "item_ranges").alias("family"),
                     F.col("ranges").alias("total")),
        ))
    ).filter(F.col("family").isNotNull()).groupBy("family").agg(F.sum("total").alias("total"))
    others = quality.family_totals(raw, star).filter(
        ~F.col("family").isin("nulls", "product_ranges", "item_ranges"))
    return row_families.select("family", F.col("total").cast("bigint")).unionByName(others)


def quality_check_report(spark: SparkSession, folder: str, target: str | None = None,
                         include_warehouse: bool = True, built: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run every staging check (and the warehouse checks when the warehouse is
    included), score and grade the data, write the report as JSON and return
    it. A low score never raises. ``built`` is the stored star of the same
    tables, if there is one."""
    star = (built or star_tables(SalesStar(spark, folder))) if include_warehouse else None
    totals = cut_lineage(_fused_family_totals(spark, folder, star))
    report = quality.quality_report(totals)
    root = target or work_folder(spark, "quality")
    return _stored_report(report, root, "quality_report", "family")


def etl_health_monitor(spark: SparkSession, folder: str, target: str | None = None,
                       as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Evaluate every health check for every pipeline and append one JSON
    monitoring report per pipeline to the history under ``target``."""
    t = SalesTables(spark, folder)
    runs = runlog.run_summary(t.step_runs)
    staleness = runlog.run_staleness(runs, as_of)
    completeness = runlog.output_completeness(runs, t.report_outputs)
    volumes = runlog.volume_check(runs, t.load_counts)
    anomaly = runlog.duration_anomaly(runlog.recent_runs(runs, 10))
    scores = runlog.health_score(staleness, completeness, anomaly)
    checks = runlog.health_checks(staleness, completeness, volumes, anomaly, scores)
    root = target or work_folder(spark, "monitoring")
    report = checks.groupBy("pipeline_id").agg(
        F.first("health_score").alias("health_score"),
        F.collect_list(F.struct("check_name", "status", "alert")).alias("checks"),
    ).withColumn("generated_at", F.lit(_run_stamp()).cast("timestamp_ntz"))
    write_json(report, f"{root}/monitoring_reports", mode="append", partition_by=["pipeline_id"])
    return checks


# ---------------------------------------------------------------- DuckDB statements of the job summaries

_LOAD_RULE_TABLES = {"customers": "cleansed_customers", "products": "cleansed_products"}

CLEANSE_TO_PRODUCTION_SQL = with_star(f"""
, v AS ({violation_sql(_LOAD_RULE_TABLES)}),
bad AS (SELECT table_name, sum(violations) AS bad FROM v GROUP BY table_name),
n AS (SELECT 'customers' AS table_name, count(*) AS n FROM cleansed_customers
      UNION ALL SELECT 'products', count(*) FROM cleansed_products)
SELECT n.table_name, n.n AS input_rows, CASE WHEN bad.bad = 0 THEN n.n ELSE 0 END AS output_rows,
       CASE WHEN bad.bad = 0 THEN 0 ELSE n.n END AS filtered_rows,
       CASE WHEN bad.bad = 0 THEN 'loaded' ELSE 'rejected' END AS status
FROM n JOIN bad ON n.table_name = bad.table_name
""")

_CONFORMED = {"customers": "conformed_customers", "products": "conformed_products",
              "transactions": "conformed_tx", "transactionitems": "conformed_items"}

CONFORM_TO_PRODUCTION_SQL = with_star(f"""
, v AS ({violation_sql(_CONFORMED)}),
bad AS (SELECT table_name, sum(violations) AS bad FROM v GROUP BY table_name),
n AS (SELECT 'customers' AS table_name, (SELECT count(*) FROM current_customers) AS input_rows,
             (SELECT count(*) FROM conformed_customers) AS conformed_rows
      UNION ALL SELECT 'products', (SELECT count(*) FROM current_products), (SELECT count(*) FROM conformed_products)
      UNION ALL SELECT 'transactions', (SELECT count(*) FROM current_tx), (SELECT count(*) FROM conformed_tx)
      UNION ALL SELECT 'transactionitems', (SELECT count(*) FROM distinct_items),
                       (SELECT count(*) FROM conformed_items))
SELECT n.table_name, n.input_rows, n.conformed_rows,
       CASE WHEN bad.bad = 0 THEN n.conformed_rows ELSE 0 END AS output_rows,
       CASE WHEN bad.bad = 0 THEN 'loaded' ELSE 'rejected' END AS status
FROM n JOIN bad ON n.table_name = bad.table_name
""")

QUALITY_CHECK_REPORT_SQL = with_star(QUALITY_CTES + """
, families AS (
  SELECT 'nulls' AS family, CAST(n.nulls AS BIGINT) AS total FROM n
  UNION ALL SELECT 'duplicates', CAST(dup.duplicates AS BIGINT) FROM dup
  UNION ALL SELECT 'orphans', CAST(o.t_c + o.i_t + o.i_p AS BIGINT) FROM o
  UNION ALL SELECT 'product_ranges', CAST(pr.violations AS BIGINT) FROM pr
  UNION ALL SELECT 'item_ranges', CAST(ir.violations AS BIGINT) FROM ir
  UNION ALL SELECT 'fact_orphans', CAST(missing_customer + missing_order + missing_date AS BIGINT) FROM fo
  UNION ALL SELECT 'fact_ranges', CAST(negative_quantity + negative_price + total_mismatch AS BIGINT) FROM fr)
SELECT f.family, f.total, CASE WHEN f.total = 0 THEN 'passed' ELSE 'failed' END AS status,
       s.score AS quality_score,
       CASE WHEN s.score >= 95 THEN 'A' WHEN s.score >= 85 THEN 'B' WHEN s.score >= 70 THEN 'C'
            WHEN s.score >= 50 THEN 'D' ELSE 'F' END AS grade
FROM families f, score s
""")

ETL_HEALTH_MONITOR_SQL = f"""WITH {RUNS_CTE}
, w AS (
  SELECT pipeline_id, count(*) FILTER (WHERE status IN ('warning', 'anomaly_detected')) AS warnings
  FROM (SELECT pipeline_id, status FROM completeness UNION ALL SELECT pipeline_id, status FROM anomaly)
  GROUP BY pipeline_id),
hs AS (
  SELECT s.pipeline_id,
         greatest(0, 100 - 25 * CASE WHEN s.hours < 25 THEN 0 ELSE 1 END - 10 * coalesce(w.warnings, 0)) AS health_score
  FROM staleness s LEFT JOIN w ON s.pipeline_id = w.pipeline_id),
c AS (
  SELECT pipeline_id, 'last_execution' AS check_name, CASE WHEN hours < 25 THEN 'ok' ELSE 'critical' END AS status
  FROM staleness
  UNION ALL SELECT pipeline_id, 'data_freshness', status FROM completeness
  UNION ALL SELECT pipeline_id, 'data_volumes', 'ok' FROM latest
  UNION ALL SELECT pipeline_id, 'execution_trends', status FROM anomaly)
SELECT c.pipeline_id, c.check_name, c.status, c.status = 'critical' AS alert, hs.health_score
FROM c LEFT JOIN hs ON c.pipeline_id = hs.pipeline_id
"""
