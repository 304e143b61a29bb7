"""Relational database tables through Spark's JDBC data source.

Reads split a numeric column into ranges so that each executor reads its own
slice; writes append in batches, one connection per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table_or_query: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int = 8, fetch_size: int = 10_000) -> DataFrame:
    """Read a table, or a query given as ``(SELECT ...) AS alias``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query) \
        .option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower is None or upper is None:
            raise ValueError("a partitioned read needs lower and upper bounds")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 1000, max_connections: int | None = None) -> None:
    """Append rows to a table in batches of ``batch_size`` inserts."""
    if max_connections is not None:
        df = df.coalesce(max_connections)
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table) \
        .option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
