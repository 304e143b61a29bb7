"""Versioned table sets: write a whole set of tables, then publish it at once.

A job writes every table of a set into a fresh version folder
``<root>/v-<stamp>-<id>/<table>`` and only then writes a small commit record
``<root>/_commits/<version>``. The record names the version of every table of
the store: the new one for tables just written, the earlier one for the rest,
so a table that a load rejects stays readable. A large table can be kept in
parts, named ``<table>/<part>``, of which a load replaces only some. Readers resolve all tables by
the newest record and never see half a load; a job that dies half-way leaves
only an uncommitted folder behind.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "_commits"
RECORD = "version string, tables map<string,string>, committed_at timestamp"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_version(self) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"v-{stamp}-{uuid.uuid4().hex[:8]}"

    def path(self, version: str, table: str) -> str:
        return f"{self.root}/{version}/{table}"

    def write(self, version: str, table: str, df: DataFrame, partition_by: list[str] | None = None,
              sort_by: list[str] | None = None) -> str:
        target = self.path(version, table)
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def commit(self, version: str, tables: list[str], dropped: list[str] = ()) -> None:
        """Make ``tables`` of this version current and forget those ``dropped``; others stay as they are."""
        current = {t: v for t, v in self.tables().items() if t not in dropped} | dict.fromkeys(tables, version)
        record = self.spark.range(1).select(
            F.lit(version).alias("version"),
            F.create_map(*[F.lit(x) for pair in current.items() for x in pair]).alias("tables"),
            F.current_timestamp().alias("committed_at"),
        )
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/{COMMITS}/{version}")

    def versions(self) -> DataFrame:
        """Committed versions, oldest first (reads only the small commit records)."""
        try:
            return self.spark.read.schema(RECORD).json(f"{self.root}/{COMMITS}/*").orderBy("version")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return self.spark.createDataFrame([], RECORD)
            raise

    def latest(self) -> str | None:
        row = self.versions().agg(F.max("version").alias("v")).first()
        return row["v"] if row else None

    def tables(self) -> dict[str, str]:
        """The current version of each table."""
        row = self.versions().orderBy(F.desc("version")).first()
        return dict(row["tables"]) if row else {}

    def read(self, table: str, version: str | None = None) -> DataFrame:
        version = version or self.tables().get(table)
        if version is None:
            raise FileNotFoundError(f"no committed version of {table} under {self.root}")
        return self.spark.read.parquet(self.path(version, table))

    def parts(self, table: str) -> dict[str, str]:
        """Path of each current part of a table."""
        start = f"{table}/"
        return {t.removeprefix(start): self.path(v, t) for t, v in self.tables().items() if t.startswith(start)}

    def read_parts(self, table: str, schema: str | StructType, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of a table kept in parts, or of some of its parts."""
        paths = [path for part, path in self.parts(table).items() if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def publish(self, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None,
                sort_by: dict[str, list[str]] | None = None) -> str:
        """Write all tables into a new version and commit it."""
        version = self.new_version()
        for name, df in tables.items():
            self.write(version, name, df, (partition_by or {}).get(name), (sort_by or {}).get(name))
        self.commit(version, list(tables))
        return version
