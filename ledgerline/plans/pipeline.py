"""The daily ETL run: six stages in order, each retried, stopping at the
first failure, with one step record per stage written to a run log.

Stages (the same names as in the step-run logs):

1. ``data_generation``: row counts of the delivered raw tables;
2. ``ingestion_staging``: the delivered tables stored as one version of the
   staging tables, which all later stages read;
3. ``data_quality``: the quality report;
4. ``staging_to_production``: the cleansing load;
5. ``warehouse_load``: the warehouse rebuild;
6. ``analytics_generation``: the exported reports.

The quality, warehouse and analytics stages read one star of dimensions,
orders and lines, which the first of them stores for the staged version. The quality report
thus checks the very rows that the warehouse load takes, and a resumed run doesn't
build them again.

Every stage writes a new version of its output and never appends to an
earlier one, so repeating a stage cannot duplicate loaded rows; a resumed run
skips the stages its log already records as successful. Every attempt ends with
a run report: times, status, quality score and errors.
"""

from __future__ import annotations

import datetime as dt
import decimal
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import checks, jobs, warehouse
from ledgerline.plans.star import SalesStar
from ledgerline.sources.files import read_json_documents, write_json
from ledgerline.sources.staging import ORDER_EVENTS, SALES_TABLES, read_table
from ledgerline.sources.store import TableStore
from ledgerline.operators import runlog
from ledgerline.session import work_folder

STAGES = ["data_generation", "ingestion_staging", "data_quality", "staging_to_production",
          "warehouse_load", "analytics_generation"]
STEP_SCHEMA = ("pipeline_id string, run_id string, step_name string, step_no int, start_time timestamp_ntz, "
               "status string, duration_seconds decimal(12,2), error string, retry_attempts int, log_file string")
MAX_ATTEMPTS = 4
STAR_TABLES = ["dim_customers", "dim_orders", "lines", "fact"]


def _stage_actions(spark: SparkSession, folder: str, out: str) -> dict[str, Callable[[], None]]:
    staging = TableStore(spark, f"{out}/staging")

    def staged() -> str:
        return f"{staging.root}/{staging.latest()}"

    def star() -> dict[str, DataFrame]:
        store = TableStore(spark, f"{out}/star/{staging.latest()}")
        sales = SalesStar(spark, staged())
        if not store.tables().keys() >= set(STAR_TABLES):
            version = store.new_version()

            def keep(df: DataFrame, name: str) -> DataFrame:
                store.write(version, name, df)
                return store.read(name, version)

            sales.materialised(keep, with_lines=True)
            store.commit(version, STAR_TABLES)
        return {name: store.read(name) for name in STAR_TABLES} | {"dim_date": sales.dim_date}

    def counts():
        write_json(checks.table_row_counts(spark, folder), f"{out}/data_generation", mode="overwrite")

    def ingest():
        staging.publish({f"{name}.parquet": read_table(spark, folder, name)
                         for name in [*SALES_TABLES.values(), ORDER_EVENTS]})

    def quality():
        jobs.quality_check_report(spark, staged(), f"{out}/quality", built=star())

    def production():
        jobs.cleanse_to_production(spark, staged(), f"{out}/production").collect()

    def load():
        warehouse.warehouse_load(spark, staged(), f"{out}/warehouse", built=star()).collect()

    def analytics():
        jobs.analytics_export(spark, staged(), f"{out}/analytics", built=star())

    return dict(zip(STAGES, [counts, ingest, quality, production, load, analytics]))


def run_log(spark: SparkSession, target: str) -> DataFrame:
    """All step records written under ``target`` (unreadable files skipped)."""
    return read_json_documents(spark, f"{target}/step_runs", STEP_SCHEMA,
                               ["pipeline_id", "run_id", "step_name", "status"])


def _record(spark: SparkSession, target: str, row: tuple) -> None:
    write_json(spark.createDataFrame([row], STEP_SCHEMA), f"{target}/step_runs", mode="append")


def _run_stages(spark: SparkSession, folder: str, target: str, pipeline_id: str, run_id: str,
                stages: list[str], fail_stage: str | None) -> None:
    actions = _stage_actions(spark, folder, f"{target}/{run_id}")
    for name in stages:
        started = dt.datetime.now()
        t0 = time.perf_counter()
        error, attempts = "", 0
        for attempt in range(MAX_ATTEMPTS):
            attempts = attempt
            try:
                if name == fail_stage:
                    raise RuntimeError(f"{name} failed on request")
                actions[name]()
                error = ""
                break
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
        status = "failed" if error else "success"
        duration = decimal.Decimal(f"{time.perf_counter() - t0:.2f}")
        _record(spark, target, (pipeline_id, run_id, name, STAGES.index(name) + 1, started, status,
                                duration, error, attempts, f"{target}/{run_id}/{name}"))
        if status == "failed":
            break
    _write_run_report(spark, target, pipeline_id, run_id)


def _write_run_report(spark: SparkSession, target: str, pipeline_id: str, run_id: str) -> None:
    """Add the run's roll-up, with the score of its quality stage once that has
    succeeded, to the reports under ``target``."""
    steps = latest_steps(run_log(spark, target).filter(
        (F.col("pipeline_id") == pipeline_id) & (F.col("run_id") == run_id)))
    report = runlog.run_summary(steps)
    checked = steps.filter((F.col("step_name") == "data_quality") & (F.col("status") == "success")).count()
    score = read_json_documents(
        spark, f"{target}/{run_id}/quality/quality_report/*", "family string, quality_score double", ["family"]
    ).agg(F.max("quality_score")).first()[0] if checked else None
    write_json(report.withColumn("quality_score", F.lit(score).cast("double")), f"{target}/run_reports", mode="append")


def daily_etl_run(spark: SparkSession, folder: str, target: str | None = None, pipeline_id: str = "ledgerline",
                  run_start: dt.datetime | None = None, fail_stage: str | None = None) -> DataFrame:
    """Run all six stages once and return the run's step records.
    ``fail_stage`` makes that stage fail every attempt (for drills)."""
    target = target or work_folder(spark, "daily-run")
    run_start = run_start or dt.datetime.now()
    run_id = run_start.strftime("PIPE_%Y%m%d_%H%M%S")
    _run_stages(spark, folder, target, pipeline_id, run_id, STAGES, fail_stage)
    return run_log(spark, target).filter((F.col("pipeline_id") == pipeline_id) & (F.col("run_id") == run_id))


def resume_after_failure(spark: SparkSession, folder: str, target: str, pipeline_id: str = "ledgerline",
                         run_id: str | None = None) -> DataFrame:
    """Continue a stopped run from its failed stage; stages already recorded
    as successful are not repeated. Returns the run's step records, the
    latest record per stage."""
    log = run_log(spark, target).filter(F.col("pipeline_id") == pipeline_id)
    if run_id is None:
        run_id = log.agg(F.max("run_id")).first()[0]
        if run_id is None:
            raise RuntimeError(f"no run of {pipeline_id} to resume")
    done = {r.step_name for r in log.filter((F.col("run_id") == run_id) & (F.col("status") == "success"))
            .select("step_name").distinct().collect()}
    remaining = [s for s in STAGES if s not in done]
    _run_stages(spark, folder, target, pipeline_id, run_id, remaining, None)
    return latest_steps(run_log(spark, target).filter(
        (F.col("pipeline_id") == pipeline_id) & (F.col("run_id") == run_id)))


def latest_steps(steps: DataFrame) -> DataFrame:
    """The latest record of each stage of each run."""
    newest = F.max(F.struct(*[F.col(c) for c in ["start_time", "status", "step_no", "duration_seconds",
                                                  "error", "retry_attempts", "log_file"]]))
    return steps.groupBy("pipeline_id", "run_id", "step_name").agg(newest.alias("_s")).select(
        "pipeline_id", "run_id", "step_name", "_s.step_no", "_s.start_time", "_s.status", "_s.duration_seconds",
        "_s.error", "_s.retry_attempts", "_s.log_file")


RUN_REPORT_SCHEMA = (
    "pipeline_id string, run_id string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "total_duration_seconds double, steps_executed bigint, status string, quality_score int, "
    "critical_issues bigint, errors array<string>")


def json_run_reports(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write each run's roll-up as a JSON document and each step as a stage
    report, then read the folder of run reports back with a declared schema,
    skipping unreadable files and documents without their key fields."""
    target = target or work_folder(spark, "run-reports")
    steps = read_table(spark, folder, "step_runs")
    write_json(steps, f"{target}/stage_reports", mode="append")
    write_json(runlog.run_summary(steps), f"{target}/run_reports", mode="append")
    return read_json_documents(spark, f"{target}/run_reports", RUN_REPORT_SCHEMA,
                               ["pipeline_id", "run_id", "start_time", "status"])
