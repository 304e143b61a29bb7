"""ETL run-log analytics: run roll-ups, recent history and health checks.

The step, report-output and load-count tables cover any number of pipelines;
every check is computed per ``pipeline_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.keys import dense_keys

TIMEOUT_SUFFIX = "TIMEOUT after 120s"
STALE_AFTER_HOURS = 25
MIN_REPORT_FILES = 5
EXPECTED_CUSTOMERS = 1000
EXPECTED_PRODUCTS = 500


def _seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 1e6


def run_summary(steps: DataFrame) -> DataFrame:
    """One row per (pipeline_id, run_id): first start, end of the latest step,
    duration, steps, status, score, failed steps and the sorted non-empty errors.

    A run holds at most one row per step name once repeats are removed, so the
    collected error list is bounded by the number of pipeline steps.
    """
    last_step = F.max(F.struct(F.col("start_time"), F.col("duration_seconds")))
    failed = F.col("status") == "failed"
    agg = steps.dropDuplicates().groupBy("pipeline_id", "run_id").agg(
        F.min("start_time").alias("start_time"),
        last_step.alias("_last"),
        F.count(F.lit(1)).alias("steps_executed"),
        F.count_if(failed).alias("critical_issues"),
        F.sort_array(F.collect_list(F.when(F.col("error") != "", F.col("error")))).alias("errors"),
    )
    end = F.timestamp_add(
        "MICROSECOND", (F.col("_last.duration_seconds") * 1_000_000).cast("bigint"), F.col("_last.start_time"))
    status = F.when(F.col("critical_issues") > 0, "failed").otherwise("success")
    return agg.select(
        "pipeline_id", "run_id", "start_time", end.alias("end_time"),
        "steps_executed", "critical_issues", "errors",
    ).select(
        "pipeline_id", "run_id", "start_time", "end_time",
        _seconds_between(F.col("start_time"), F.col("end_time")).alias("total_duration_seconds"),
        F.col("steps_executed").cast("bigint"),
        status.alias("status"),
        F.when(status == "success", 100).otherwise(0).cast("int").alias("quality_score"),
        F.col("critical_issues").cast("bigint"),
        "errors",
    )


def recent_runs(runs: DataFrame, n: int = 10) -> DataFrame:
    """The n newest runs of each pipeline (ties by run id, newest first).

    The filter on the rank lets Spark keep only the top n per pipeline on
    each map task before the shuffle, so a busy pipeline is cut down early.
    """
    w = Window.partitionBy("pipeline_id").orderBy(F.desc("start_time"), F.desc("run_id"))
    return (
        runs.withColumn("run_rank", F.row_number().over(w))
        .filter(F.col("run_rank") <= n)
        .select("pipeline_id", "run_id", F.col("run_rank").cast("int"), "start_time", "status",
                "total_duration_seconds")
    )


def latest_runs(runs: DataFrame) -> DataFrame:
    """Each pipeline's newest run (greatest start, ties by greatest run id)."""
    newest = F.max(F.struct(F.col("start_time"), F.col("run_id")))
    return runs.groupBy("pipeline_id").agg(newest.alias("_n")).select(
        "pipeline_id", F.col("_n.run_id").alias("run_id"), F.col("_n.start_time").alias("start_time"))


def run_staleness(runs: DataFrame, as_of: str = "2026-01-01 00:00:00",
                  threshold_hours: int = STALE_AFTER_HOURS) -> DataFrame:
    hours = _seconds_between(F.col("last_run"), F.lit(as_of).cast("timestamp_ntz")) / 3600.0
    return runs.groupBy("pipeline_id").agg(F.max("start_time").alias("last_run")).select(
        "pipeline_id", "last_run",
        F.round(hours, 1).alias("hours_since_last_run"),
        F.when(hours < threshold_hours, "ok").otherwise("critical").alias("status"),
        F.lit(threshold_hours).cast("int").alias("threshold_hours"),
    )


def output_completeness(runs: DataFrame, outputs: DataFrame, minimum: int = MIN_REPORT_FILES) -> DataFrame:
    """Distinct report files of each pipeline's latest run; 'ok' above the minimum."""
    files = outputs.groupBy("pipeline_id", "run_id").agg(
        F.count_distinct("query_name").alias("analytics_files"))
    return (
        latest_runs(runs).join(files, ["pipeline_id", "run_id"], "left")
        .select(
            "pipeline_id", "run_id",
            F.coalesce(F.col("analytics_files"), F.lit(0)).cast("bigint").alias("analytics_files"),
        )
        .withColumn("status", F.when(F.col("analytics_files") > minimum, "ok").otherwise("warning"))
        .withColumn("expected_minimum", F.lit(minimum).cast("int"))
    )


def volume_check(runs: DataFrame, loads: DataFrame, expected_customers: int = EXPECTED_CUSTOMERS,
                 expected_products: int = EXPECTED_PRODUCTS) -> DataFrame:
    """Customer and product rows loaded by each pipeline's latest run beside
    the expected volumes (the status is informational and always 'ok')."""
    per_run = loads.groupBy("pipeline_id", "run_id").agg(
        F.max(F.when(F.col("table_name") == "customers", F.col("output_rows"))).alias("customers"),
        F.max(F.when(F.col("table_name") == "products", F.col("output_rows"))).alias("products"),
    )
    customers = F.coalesce(F.col("customers"), F.lit(0)).cast("bigint")
    products = F.coalesce(F.col("products"), F.lit(0)).cast("bigint")
    return latest_runs(runs).join(per_run, ["pipeline_id", "run_id"], "left").select(
        "pipeline_id", "run_id", customers.alias("customers"), products.alias("products"),
        F.lit(expected_customers).cast("int").alias("expected_customers"),
        F.lit(expected_products).cast("int").alias("expected_products"),
        (customers - expected_customers).cast("bigint").alias("customers_diff"),
        (products - expected_products).cast("bigint").alias("products_diff"),
        F.lit("ok").alias("status"),
    )


def duration_anomaly(recent: DataFrame, sigma: float = 3.0, spike: float = 1.5) -> DataFrame:
    """Compare each pipeline's newest run with the mean of its recent
    successful runs; needs two recent runs and one success."""
    ok = F.col("status") == "success"
    dur = F.col("total_duration_seconds")
    agg = recent.groupBy("pipeline_id").agg(
        F.count(F.lit(1)).alias("_runs"),
        F.count_if(ok).alias("_ok"),
        F.avg(F.when(ok, dur)).alias("_mean"),
        F.coalesce(F.stddev_samp(F.when(ok, dur)), F.lit(0.0)).alias("_sd"),
        F.coalesce(F.max(F.when((F.col("run_rank") == 1) & ok, dur)), F.lit(0.0)).alias("_latest"),
    ).filter((F.col("_runs") >= 2) & (F.col("_ok") >= 1))
    anomaly = F.abs(F.col("_latest") - F.col("_mean")) > sigma * F.col("_sd")
    return agg.select(
        "pipeline_id",
        F.round("_mean", 1).alias("avg_duration_seconds"),
        F.round("_latest", 1).alias("latest_duration_seconds"),
        F.col("_ok").cast("int").alias("runs_analyzed"),
        F.round(F.col("_ok") / F.col("_runs") * 100.0, 1).alias("success_rate_percent"),
        anomaly.alias("anomaly_detected"),
        F.when(F.col("_latest") > spike * F.col("_mean"), "duration_spike").alias("anomaly_type"),
        F.when(anomaly, "anomaly_detected").otherwise("ok").alias("status"),
    )


def health_score(staleness: DataFrame, completeness: DataFrame, anomaly: DataFrame) -> DataFrame:
    """max(0, 100 - 25 x critical alerts - 10 x warning checks) per pipeline."""
    warn = F.col("status").isin("warning", "anomaly_detected")
    warnings = (
        completeness.select("pipeline_id", "status").unionByName(anomaly.select("pipeline_id", "status"))
        .groupBy("pipeline_id").agg(F.count_if(warn).alias("_w"))
    )
    critical = F.when(F.col("status") == "critical", 1).otherwise(0)
    w = F.coalesce(F.col("_w"), F.lit(0))
    return staleness.select("pipeline_id", critical.alias("critical_alerts")).join(
        warnings, "pipeline_id", "left").select(
        "pipeline_id", F.col("critical_alerts").cast("int"), w.cast("int").alias("warnings"),
        F.greatest(F.lit(0), 100 - 25 * F.col("critical_alerts") - 10 * w).cast("int").alias("health_score"),
    )


def health_checks(staleness: DataFrame, completeness: DataFrame, volumes: DataFrame,
                  anomaly: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per pipeline and check with its status, alert flag and the
    pipeline's health score."""
    checks = (
        staleness.select("pipeline_id", F.lit("last_execution").alias("check_name"), "status")
        .unionByName(completeness.select("pipeline_id", F.lit("data_freshness").alias("check_name"), "status"))
        .unionByName(volumes.select("pipeline_id", F.lit("data_volumes").alias("check_name"), "status"))
        .unionByName(anomaly.select("pipeline_id", F.lit("execution_trends").alias("check_name"), "status"))
    )
    return checks.join(scores.select("pipeline_id", "health_score"), "pipeline_id", "left").select(
        "pipeline_id", "check_name", "status", (F.col("status") == "critical").alias("alert"), "health_score")


def step_failure_stats(steps: DataFrame, timeout_suffix: str = TIMEOUT_SUFFIX) -> DataFrame:
    failed = F.col("status") == "failed"
    return steps.dropDuplicates().groupBy("step_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("executions"),
        F.count_if(failed).cast("bigint").alias("failures"),
        (F.count_if(failed) / F.count(F.lit(1))).cast("double").alias("failure_rate"),
        F.count_if(F.col("error").endswith(timeout_suffix)).cast("bigint").alias("timeouts"),
        F.avg(F.col("retry_attempts").cast("double")).alias("avg_retries"),
        F.count_distinct("pipeline_id").cast("bigint").alias("pipelines"),
    )


def step_duration_quantiles(steps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of successful step durations. The
    mergeable quantile sketch has rank error at most n / accuracy."""
    q = F.percentile_approx(F.col("duration_seconds").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        steps.filter(F.col("status") == "success").dropDuplicates()
        .groupBy("step_name").agg(F.count(F.lit(1)).cast("bigint").alias("executions"), q.alias("_q"))
        .select("step_name", "executions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def load_volume_anomaly(loads: DataFrame, window: int = 30, sigma: float = 3.0) -> DataFrame:
    """Loads whose output row count is more than ``sigma`` sample deviations
    from the mean of the same pipeline's and table's ``window`` earlier loads
    (at least two earlier loads needed).

    Loads are numbered consecutively in (pipeline, table, load time, run)
    order with dense keys, so the ``window`` loads before load k are keys
    k - window .. k - 1 of the same pipeline and table. Each load hands its
    count to the ``window`` loads after it and every load then aggregates at
    most ``window`` values: no window runs over a whole pipeline's history in
    one task, however many loads one pipeline has.
    """
    numbered = dense_keys(loads.select("pipeline_id", "table_name", "run_id", "loaded_at", "output_rows"),
                          ["pipeline_id", "table_name", "loaded_at", "run_id"], "_k")
    handed = numbered.select(
        "pipeline_id", "table_name", F.col("output_rows").cast("double").alias("_x"),
        F.explode(F.sequence(F.col("_k") + 1, F.col("_k") + window)).alias("_k"))
    baseline = handed.groupBy("_k", "pipeline_id", "table_name").agg(
        F.count("_x").alias("_n"), F.avg("_x").alias("baseline_mean"),
        F.stddev_samp("_x").alias("baseline_stddev"))
    x = F.col("output_rows").cast("double")
    return (
        numbered.join(baseline, ["_k", "pipeline_id", "table_name"])
        .filter((F.col("_n") >= 2) & (F.abs(x - F.col("baseline_mean")) > sigma * F.col("baseline_stddev")))
        .select("pipeline_id", "table_name", "run_id", F.col("output_rows").cast("bigint"),
                "baseline_mean", "baseline_stddev")
    )
