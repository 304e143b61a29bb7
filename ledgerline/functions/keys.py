"""Dense surrogate keys.

Warehouse keys are dense integers from 1 in ascending order of a business key,
recomputed on every load, so a reload of the same data gives the same keys.

A global ``row_number()`` over an ordered window runs in a single task. Here
the rows are range-partitioned on the business key instead: each partition
holds a contiguous key range and is sorted inside, ``monotonically_increasing_id``
gives every row its partition index and position, a tiny table of per-partition
row counts gives each partition its starting offset, and that table (one row per
partition, so its size is bounded by the partition count) is broadcast back.

A range shuffle samples its own boundaries, so two of them over the same rows
may cut differently. The placed rows are therefore stored once, and both the
counts and the final keys are read from that one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.session import store_table

_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def dense_keys(df: DataFrame, order: list[str | Column], key: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``key``: 1, 2, 3, ... in ascending ``order`` (NULLs first).

    ``order`` must give every row a distinct position (add tie-breaking
    columns when the business key can repeat); otherwise tied rows still get
    distinct keys but their relative order is not fixed.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = store_table(
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_dk_id", F.monotonically_increasing_id())
        .withColumn("_dk_part", F.shiftright("_dk_id", _ROW_BITS)), "keyed-rows")
    offsets = (
        ranged.groupBy("_dk_part").agg(F.count(F.lit(1)).alias("_dk_rows"))
        .withColumn(
            "_dk_offset",
            F.coalesce(
                F.sum("_dk_rows").over(
                    Window.orderBy("_dk_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0)),
        )
        .select("_dk_part", "_dk_offset")
    )
    position = F.col("_dk_id") - F.shiftleft(F.col("_dk_part"), _ROW_BITS)
    return (
        ranged.join(F.broadcast(offsets), "_dk_part")
        .withColumn(key, (F.col("_dk_offset") + position + 1).cast("bigint"))
        .drop("_dk_id", "_dk_part", "_dk_offset")
    )


def keys_for(dimension_ids: DataFrame, id_col: str, targets: DataFrame, target_col: str,
             key: str, max_targets: int = 100) -> DataFrame:
    """The dense key of each row of ``targets``.

    The key of an id is 1 + the number of dimension ids below it. For up to
    ``max_targets`` rows, such as a short top-k report, one aggregate over the
    dimension counts that for all targets at once. More rows are joined with
    the numbered dimension instead.
    """
    spark = targets.sparkSession
    rows = targets.limit(max_targets + 1).collect()
    if len(rows) > max_targets:
        numbered = dense_keys(dimension_ids.select(F.col(id_col).alias("_dk_target")), ["_dk_target"], key)
        return targets.join(numbered, targets[target_col] == numbered["_dk_target"], "left").drop("_dk_target")
    ids = sorted({r[target_col] for r in rows if r[target_col] is not None})
    counts = []
    if ids:
        counts = list(dimension_ids.agg(*[
            F.count_if(F.col(id_col) < F.lit(t)).alias(f"_b{i}") for i, t in enumerate(ids)]).first())
    key_of = {t: n + 1 for t, n in zip(ids, counts)}
    schema = StructType([*targets.schema.fields, StructField(key, LongType())])
    return spark.createDataFrame([(*r, key_of.get(r[target_col])) for r in rows], schema)
