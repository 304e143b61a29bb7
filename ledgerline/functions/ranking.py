"""Exact positions in a global order, without bringing a group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import store_table


def with_rows_before(counts: DataFrame, group: list[str], value: str, n: str = "n", before: str = "before") -> DataFrame:
    """Add to (group, value, n) rows, one for each value of a group, how many
    of the group's ``n`` belong to smaller values.

    Rows are laid out by ranges of group and value and stored. Sums within a
    range run in its own task; what earlier ranges hold of the same group is
    one number per range and group.
    """
    laid = store_table(
        counts.repartitionByRange(*group, value).withColumn("_range", F.spark_partition_id()), "value-ranges")
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = laid.groupBy(*group, "_range").agg(F.sum(n).alias("_held")).select(
        *group, "_range", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return laid.withColumn("_inside", F.coalesce(F.sum(n).over(inside), F.lit(0))).join(
        F.broadcast(offsets) if not group else offsets, [*group, "_range"]).withColumn(
        before, F.col("_offset") + F.col("_inside")).drop("_range", "_offset", "_inside")


def medians(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """(group, n, twice_median, largest) of whole-number values: the exact
    median is the mean of the two middle values, so twice it is whole as well.
    NULL values don't count; group columns must not be NULL."""
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("n"))
    placed = store_table(with_rows_before(counts, group, value), "placed-values")
    totals = placed.groupBy(*group).agg(F.sum("n").alias("_all"), F.max(value).alias("largest"))

    def holds(place):
        return (F.col("before") <= place) & (place < F.col("before") + F.col("n"))

    low, high = F.floor((F.col("_all") - 1) / 2), F.floor(F.col("_all") / 2)
    return placed.join(totals, group).filter(holds(low) | holds(high)).groupBy(*group).agg(
        F.first("_all").alias("n"),
        (F.min(value) + F.max(value)).alias("twice_median"), F.first("largest").alias("largest"))
