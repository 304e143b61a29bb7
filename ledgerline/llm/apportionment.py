"""Sainte-Laguë apportionment: whole seats for parties of given weights.

Seats go one by one to the highest quotient ``weight / (2 * seats held + 1)``.
Handing out seats singly takes as many steps as there are seats. All quotients
above a common threshold can be counted at once, though: for a threshold just
low enough not to overshoot, a party holds ``round(weight * threshold)`` seats.
That leaves fewer open seats than there are parties, and only for those are the
next quotients of each party listed and ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def apportion(parties: DataFrame, group: list[str], party: str, weight: str, seats: str, quota: str) -> DataFrame:
    """Add ``quota``: the party's share of its group's ``seats``.

    ``parties`` has one row per party of each group; ``seats`` repeats on all
    rows of a group. Equal quotients go to the party that sorts first. Parties
    without weight get nothing.
    """
    whole = Window.partitionBy(*group)
    votes = F.greatest(F.sum(weight).over(whole), F.lit(1e-9))
    half = F.count(F.lit(1)).over(whole) / 2
    counted = parties.withColumn(
        "_sure", F.greatest(F.lit(0), F.floor(F.col(weight) * (F.col(seats) - half) / votes + 0.5))).withColumn(
        "_most", F.greatest("_sure", F.floor(F.col(weight) * (F.col(seats) + half) / votes + 0.5))).withColumn(
        "_open", F.col(seats) - F.sum("_sure").over(whole))
    next_seats = F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure") + 1, F.col("_most")))
    ranked = counted.select("*", F.explode_outer(next_seats).alias("_seat")).withColumn(
        "_rank", F.row_number().over(whole.orderBy(
            (F.col(weight) / (2 * F.col("_seat") - 1)).desc_nulls_last(), F.col(party).asc_nulls_last())))
    won = F.count_if(F.col("_seat").isNotNull() & (F.col("_rank") <= F.col("_open")))
    return ranked.groupBy(*parties.columns, "_sure").agg(won.alias("_won")).withColumn(
        quota, F.col("_sure") + F.col("_won")).drop("_sure", "_won")
