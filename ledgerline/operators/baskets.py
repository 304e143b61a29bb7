"""Products that are often bought together.

Only products in at least ``min_support`` of all orders can be part of a pair
that frequent. There are at most (products per order / min_support) of them,
however many orders there are, and all others leave the baskets first.

A basket with few frequent products lists its pairs. One with many would list
the square of their number; such baskets are counted by matrices instead. The
frequent products are numbered and cut into tiles. For two tiles, the baskets
form two tables of zeros and ones, and the product of these counts all pairs
between the tiles at once. A basket is sent to each pair of tiles that it touches,
with its products there; its pairs never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import store_table

TILE = 256
#: Baskets that one task counts for one pair of tiles.
BASKETS_PER_TASK = 100_000
PAIR_COUNTS = pa.schema([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])


def _listed_pairs(baskets: DataFrame) -> DataFrame:
    return baskets.select("products", F.posexplode("products").alias("at", "a")).select(
        "a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"))


def _indicator(lists: pa.ListArray) -> np.ndarray:
    """One row per basket, one for each product of the tile that it holds."""
    sizes = np.diff(lists.offsets.to_numpy())
    held = np.zeros((len(lists), TILE), dtype=np.float32)
    held[np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy() % TILE] = 1
    return held


def _count_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair counts of rows sorted by their two tiles."""
    tiles, counts = None, np.zeros((TILE, TILE), dtype=np.int64)

    def found() -> pa.RecordBatch:
        a, b = np.nonzero(np.triu(counts, 1) if tiles[0] == tiles[1] else counts)
        return pa.RecordBatch.from_arrays([pa.array(a + tiles[0] * TILE, pa.int32()), pa.array(b + tiles[1] * TILE, pa.int32()),
                                           pa.array(counts[a, b])], schema=PAIR_COUNTS)

    for batch in batches:
        keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for start, end in zip(starts, starts[1:]):
            if start == end:
                continue
            if tiles is not None and tuple(keys[start]) != tiles:
                yield found()
                counts[:] = 0
            tiles = tuple(keys[start])
            left, right = (_indicator(pa.concat_arrays([batch.column(i).slice(start, end - start)])) for i in (2, 3))
            counts += (left.T @ right).astype(np.int64)
    if tiles is not None:
        yield found()


def _tiled_pairs(baskets: DataFrame) -> DataFrame:
    tile_of = F.array_distinct(F.transform("products", lambda p: F.floor(p / TILE).cast("int")))
    tiles = F.transform(tile_of, lambda t: F.struct(
        t.alias("tile"), F.filter("products", lambda p: F.floor(p / TILE) == t).alias("held")))
    parts = ceil(baskets.count() / BASKETS_PER_TASK) or 1
    both = baskets.select(F.pmod(F.xxhash64("transactionid"), F.lit(parts)).alias("part"), tiles.alias("tiles")).select(
        "part", "tiles", F.posexplode("tiles").alias("at", "x")).select(
        "part", "x", F.explode(F.slice("tiles", F.col("at") + 1, F.size("tiles"))).alias("y"))
    dealt = both.select(F.col("x.tile").alias("x_tile"), F.col("y.tile").alias("y_tile"), F.col("x.held").alias("x_held"),
                        F.col("y.held").alias("y_held"), "part").repartition("x_tile", "y_tile", "part")
    return dealt.sortWithinPartitions("x_tile", "y_tile").drop("part").mapInArrow(_count_tiles, "a int, b int, n long")


def product_pairs(lines: DataFrame, min_support: float = 0.002, long_basket: int = 40) -> DataFrame:
    """Pairs of products in at least ``min_support`` of all orders, with their
    lift. ``lines`` has a row for each order line; repeats don't matter."""
    baskets = store_table(
        lines.filter(F.col("productid").isNotNull()).select("transactionid", "productid").distinct(), "baskets")
    orders = baskets.select("transactionid").distinct().count()
    least = max(1, ceil(Decimal(str(min_support)) * orders))
    # At most (products per order / min_support) rows.
    frequent = store_table(
        baskets.groupBy("productid").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= least)
        .withColumn("product", F.row_number().over(Window.orderBy("productid")) - 1), "frequent-products")

    held = store_table(
        baskets.join(frequent, "productid").groupBy("transactionid").agg(F.array_sort(F.collect_list("product")).alias("products"))
        .filter(F.size("products") > 1), "frequent-baskets")
    is_long = F.size("products") > long_basket
    counts = _listed_pairs(held.filter(~is_long)).union(_tiled_pairs(held.filter(is_long))).groupBy("a", "b").agg(
        F.sum("n").alias("orders_together")).filter(F.col("orders_together") >= least)

    a = frequent.select(F.col("product").alias("a"), F.col("productid").alias("product_a"), F.col("orders").alias("orders_a"))
    b = frequent.select(F.col("product").alias("b"), F.col("productid").alias("product_b"), F.col("orders").alias("orders_b"))
    support = F.col("orders_together") / F.lit(orders)
    return counts.join(a, "a").join(b, "b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", support.alias("support"),
        (support / ((F.col("orders_a") / F.lit(orders)) * (F.col("orders_b") / F.lit(orders)))).alias("lift"))
