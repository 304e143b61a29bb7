"""Connected components of a graph given as a table of links.

Alternating star contraction: every link (node, smaller neighbour) is moved to
the smallest neighbour known so far, first seen from the smaller end, then from
the larger one. Each round at least halves the distance to the component's
smallest node, so the number of rounds grows with the logarithm of the longest
chain, and the number of links never grows.

A component may hold a third of all nodes, and then its smallest node is an end
of a third of all links. Smallest neighbours are grouped minimums, combined on
the map side; both sides of each join are stored tables, so adaptive execution
can split the hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import store_table


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    nearest = store_table(
        both.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("nearest"))
        .filter(F.col("nearest") < F.col("low")), "nearest")
    return links.join(nearest, "low", "left").select(
        "high", F.coalesce("nearest", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    nearest = store_table(links.groupBy("high").agg(F.min("low").alias("nearest")), "nearest")
    moved = links.join(nearest, "high").filter(F.col("low") > F.col("nearest")).select(
        F.col("low").alias("high"), F.col("nearest").alias("low"))
    return moved.union(nearest.select("high", F.col("nearest").alias("low"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): the smallest node reachable over ``links``, for every
    node that has a link to another one. Loops, repeated links and links with a
    NULL end are ignored; ids may be of any ordered type."""
    current = store_table(
        links.filter(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct(), "links")
    before, now = None, _state(current)
    while now != before:
        current = store_table(_small_star(_large_star(current)), "links")
        before, now = now, _state(current)
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
