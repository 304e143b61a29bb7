"""One alert per failed ETL step as step records stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.runlog import TIMEOUT_SUFFIX
from ledgerline.sources.staging import SCHEMAS, STEP_RUNS
from ledgerline.streaming.common import drain, read_arrivals

ALERT_COLUMNS = ["pipeline_id", "run_id", "step_name", "start_time", "retry_attempts", "error", "timeout"]


def start_step_alerts(spark: SparkSession, source: str, target: str, checkpoint: str,
                      files_per_batch: int | None = None):
    """Append one alert row per failed (pipeline, run, step) to ``target``;
    repeats are dropped by streaming de-duplication and the file sink commits
    each batch once, so a restart emits no alert twice."""
    steps = read_arrivals(spark, source, SCHEMAS[STEP_RUNS], files_per_batch)
    alerts = (
        steps.filter(F.col("status") == "failed")
        .dropDuplicates(["pipeline_id", "run_id", "step_name"])
        .withColumn("timeout", F.coalesce(F.col("error").endswith(TIMEOUT_SUFFIX), F.lit(False)))
        .select(*ALERT_COLUMNS)
    )
    return (
        alerts.writeStream.format("parquet").outputMode("append")
        .option("path", target).option("checkpointLocation", checkpoint).start()
    )


def failed_step_alerts(spark: SparkSession, source: str, target: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    drain(start_step_alerts(spark, source, target, checkpoint, files_per_batch))
    return spark.read.parquet(target)
