"""Shards of near equal bytes by a k-d tree over document metadata.

The tree starts with all documents and splits a node at the weighted median of
its widest dimension until each leaf holds the target bytes. Numbers are spread
over a common scale by their range, texts by a hash, so widths compare. Nodes
that must yield an odd number of leaves split at the matching fraction instead
of the middle.

The medians of all nodes of a level are found together: each pass sums bytes
over 4,096 intervals of the values that may still hold the median, and keeps
the interval where the sum crosses it. Equal values are told apart by a hash of
the row, so a source with a third of all rows is split like any other. Only the
sums travel; the driver sees one row per node.

NULL texts have no bytes and NULL metadata is a value like any other. An empty
table has a tree without splits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a dimension's value and of the hash that tells equal values apart.
VALUE_BITS, TIE_BITS, STEP_BITS = 30, 30, 12
KEY_BITS = VALUE_BITS + TIE_BITS
#: A median is good enough once the interval it lies in weighs this share of its node.
TOLERANCE = 0.0005
CELLS = 4096
SPLIT = "_node int, _dimension int, _bound long, _leaves int"


@dataclass
class Tree:
    """Dimensions as expressions, and the splits of each level."""
    keys: list[Column]
    levels: list[list[tuple]]
    leaves: int


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def dimension_keys(docs: DataFrame, dimensions: list[str], tie: Column) -> list[Column]:
    """Each dimension as a whole number: its value on a common scale, then the
    tie-breaking hash."""
    numeric = [c for c in dimensions if docs.schema[c].dataType.typeName() != "string"]
    bounds = docs.agg(*[f(F.col(c).cast("double")).alias(f"{n}_{c}") for c in numeric
                        for n, f in (("min", F.min), ("max", F.max))]).first() if numeric else {}
    top = (1 << VALUE_BITS) - 1
    keys = []
    for c in dimensions:
        if c in numeric:
            low, high = bounds[f"min_{c}"] or 0.0, bounds[f"max_{c}"] or 0.0
            value = (F.coalesce(F.col(c).cast("double"), F.lit(low)) - low) / ((high - low) or 1.0) * top
        else:
            value = F.pmod(F.xxhash64(F.coalesce(F.col(c), F.lit(""))), F.lit(top))
        keys.append(F.shiftleft(value.cast("long"), TIE_BITS) + F.pmod(tie, F.lit(1 << TIE_BITS)))
    return keys


def _descend(rows: DataFrame, splits: list[tuple]) -> DataFrame:
    """Move the rows of each split node to one of its two children."""
    table = F.broadcast(rows.sparkSession.createDataFrame(splits, SPLIT))
    right = F.element_at("_keys", F.col("_dimension")) >= F.col("_bound")
    children = F.when(F.col("_bound").isNull(), 2 * F.col("_node")).otherwise(2 * F.col("_node") + right.cast("int"))
    return rows.join(table, "_node").withColumn("_node", children).drop("_dimension", "_bound", "_leaves")


def _split_level(rows: DataFrame, leaves: dict[int, int], weight: str, dimensions: int) -> list[tuple]:
    """(node, dimension, bound, leaves of the left child) for every node."""
    keys = [F.element_at("_keys", i + 1) for i in range(dimensions)]
    found = {r["_node"]: r for r in rows.groupBy("_node").agg(
        F.sum(weight).alias("_total"), *[(F.max(k) - F.min(k)).alias(f"w{i}") for i, k in enumerate(keys)]).collect()}
    state = {}
    for node, parts in leaves.items():
        if parts > 1 and node in found:
            r = found[node]
            widest = max(range(dimensions), key=lambda i: r[f"w{i}"] >> TIE_BITS)
            state[node] = [widest + 1, 0, 0, r["_total"] * (parts // 2) / parts, r["_total"]]
    ends, open_nodes = {}, dict(state)
    bits = KEY_BITS
    while open_nodes:
        bits = max(0, bits - STEP_BITS)
        asked = F.broadcast(rows.sparkSession.createDataFrame(
            [(n, s[0], s[1]) for n, s in open_nodes.items()], "_node int, _dimension int, _low long"))
        place = F.shiftright(F.element_at("_keys", F.col("_dimension")) - F.col("_low"), bits)
        sums = rows.join(asked, "_node").select("_node", place.alias("_place"), F.col(weight).alias("_weight")).filter(
            F.col("_place").between(0, (1 << STEP_BITS) - 1)).groupBy("_node", "_place").agg(F.sum("_weight").alias("_sum"))
        wanted = F.broadcast(rows.sparkSession.createDataFrame(
            [(n, float(s[3] - s[2])) for n, s in open_nodes.items()], "_node int, _wanted double"))
        upto = F.sum("_sum").over(Window.partitionBy("_node").orderBy("_place"))
        crossing = sums.join(wanted, "_node").withColumn("_upto", upto).filter(F.col("_upto") >= F.col("_wanted")).groupBy(
            "_node").agg(F.min(F.struct("_place", "_sum", "_upto")).alias("at")).collect()
        for r in crossing:
            s, at = open_nodes[r["_node"]], r["at"]
            low = s[1] + (at["_place"] << bits)
            before, inside = s[2] + at["_upto"] - at["_sum"], at["_sum"]
            if bits == 0 or inside <= TOLERANCE * s[4]:
                keep_left = before + inside - s[3] < s[3] - before
                ends[r["_node"]] = low + (1 << bits) if keep_left else low
                del open_nodes[r["_node"]]
            else:
                s[1], s[2] = low, before
    return [(n, state[n][0] if n in ends else 1, ends.get(n), parts // 2) for n, parts in leaves.items()]


def fit_tree(docs: DataFrame, dimensions: list[str], id_col: str, weight: str, shards: int | None = None,
             target_bytes: int | None = None) -> Tree:
    """Learn the splits from the metadata of ``docs``; ``weight`` names its
    column of bytes. Give the number of shards or the bytes each should hold."""
    if shards is None:
        total = docs.agg(F.sum(weight)).first()[0] or 0
        shards = max(1, -(-total // target_bytes))
    keys = dimension_keys(docs, dimensions, F.xxhash64(F.col(id_col), F.col(weight)))
    rows = docs.select(weight, F.array(*keys).alias("_keys"), F.lit(1).alias("_node"))
    leaves, levels = {1: shards}, []
    while max(leaves.values()) > 1:
        splits = _split_level(rows, leaves, weight, len(dimensions))
        levels.append(splits)
        rows = _descend(rows, splits)
        below = {}
        for node, _, bound, left in splits:
            if leaves[node] == 1 or bound is None:
                below[2 * node] = 1
            else:
                below |= {2 * node: left, 2 * node + 1: leaves[node] - left}
        leaves = below
    return Tree(keys, levels, shards)


def with_shards(docs: DataFrame, tree: Tree, column: str = "shard") -> DataFrame:
    """Add each row's leaf, numbered from 0 in the order of the tree. It replaces an input column of that name."""
    rows = docs.withColumn("_keys", F.array(*tree.keys)).withColumn("_node", F.lit(1)).drop(column)
    for splits in tree.levels:
        rows = _descend(rows, splits)
    last = sorted({child for node, _, bound, _ in (tree.levels or [[]])[-1]
                   for child in ([2 * node] if bound is None else [2 * node, 2 * node + 1])})
    names = docs.sparkSession.createDataFrame([(n, i) for i, n in enumerate(last or [1])], f"_node int, `{column}` int")
    return rows.join(F.broadcast(names), "_node").drop("_node", "_keys")


def with_slots(rows: DataFrame, group: str, id_col: str, column: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a random order
    fixed by their ids. Rows are numbered within small cells, and the cells'
    counts give each its offset, so no task holds a whole group."""
    order = F.xxhash64(F.lit(1), F.col(id_col))
    rows = rows.withColumn("_order", order).withColumn("_cell", F.pmod("_order", F.lit(CELLS)))
    counts = rows.groupBy(group, "_cell").count()
    before = F.sum("count").over(Window.partitionBy(group).orderBy("_cell")) - F.col("count")
    offsets = counts.select(group, "_cell", before.alias("_before"))
    place = F.row_number().over(Window.partitionBy(group, "_cell").orderBy("_order", id_col))
    return rows.withColumn("_place", place).join(offsets, [group, "_cell"]).withColumn(
        column, F.col("_before") + F.col("_place") - 1).drop("_order", "_cell", "_place", "_before")
