"""Session helpers: where jobs keep their working and checkpoint data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # getCheckpointDir() returns a per-application child folder.
        return current.rstrip("/").rsplit("/", 1)[0]
    return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is set."""
    root = checkpoint_root(spark)
    if root is None:
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback.rstrip("/")
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh, unique folder for one run of a job under ``base`` or the shared
    checkpoint folder. Nothing is created until a job writes into it."""
    root = base or checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            "no output folder given and spark.checkpoint.dir is not set")
    return f"{root.rstrip('/')}/ledgerline-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame
    reading it back, so retries and later stages start from stored data."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        root = checkpoint_root(spark)
        if root is None:
            raise RuntimeError("spark.checkpoint.dir is not set")
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared checkpoint
    folder and read it back.

    Like a checkpoint it cuts lineage, but the result is an ordinary table
    scan: later joins shuffle it as they need, which lets adaptive execution
    split a hot key on either side.
    """
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
