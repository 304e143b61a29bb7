"""Near-duplicate documents by SimHash fingerprints.

A text is lower-cased (A-Z only) and cut into words at ASCII white space; its
features are all word shingles with repeats. Each bit of the 64-bit fingerprint
is the majority of that bit over the shingles' XXH64 values, so texts that
share most shingles differ in few bits.

Finding all pairs within ``max_bits`` uses pigeonhole blocks: the fingerprint
is cut into ``max_bits + 3`` blocks, of which at least three are untouched by
``max_bits`` differing bits. Every choice of three blocks is a join key, so
close fingerprints always meet under some key while unrelated ones share about
27 bits by chance only. The Hamming distance is checked inside the join.

Equal fingerprints are joined once, whatever the number of their documents.
When one key gathers more distinct fingerprints than ``busy_key``, pairs would
grow with the square of the group. Those fingerprints are linked through
midpoints instead: two of them are within ``max_bits`` exactly if some value is
within half of that from both, so each is listed under every such value and
tied to the smallest one there. Both ways find every link.

NULL and wordless texts have the fingerprint zero and link like any other.
Rows with equal or NULL ids each keep their row; a NULL id never names a group
unless the group has no other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import map_texts
from ledgerline.operators.components import connected_components
from ledgerline.session import store_table

SEED = 42
BITS = 64
_STEP = 1 << 15  # shingles whose bits are counted at a time


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit majority fingerprint of one UTF-8 text, as a signed integer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(ends), _STEP):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + _STEP], ends[at:at + _STEP])],
                          dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 4) -> DataFrame:
    """(id, fingerprint) of every row."""
    return map_texts(docs, id_col, F.col(text_col).cast("binary"), "fingerprint long", lambda texts: {
        "fingerprint": [text_fingerprint(text, shingle_words) for text in texts]})


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask


def _block_masks(max_bits: int) -> list[int]:
    """One mask for each choice of three of ``max_bits + 3`` blocks."""
    blocks = max_bits + 3
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [_signed(x | y | z) for x, y, z in combinations(masks, 3)]


def _flips(bits: int) -> list[int]:
    """All values with at most ``bits`` bits set."""
    return [_signed(sum(1 << i for i in chosen)) for n in range(bits + 1) for chosen in combinations(range(BITS), n)]


def _first_key(difference: Column, masks: list[int]) -> Column:
    """Number of the first key that two fingerprints share."""
    return F.coalesce(*[F.when(difference.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])


def close_fingerprints(prints: DataFrame, max_bits: int = 4, busy_key: int = 2000) -> DataFrame:
    """(a, b) links that connect every two distinct ``fingerprint`` values at
    most ``max_bits`` apart, directly or, in crowded keys, through links to a
    common neighbour. ``max_bits`` must be even for the midpoints to be exact.

    Each fingerprint is listed under dozens of keys or thousands of midpoints,
    which Spark's size estimates leave out. Merge joins keep it from broadcasting
    these tables through the driver as if they were as small as ``prints``."""
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = _block_masks(max_bits)
    keys = prints.select("fingerprint", F.posexplode(F.lit(masks)).alias("key_no", "mask")).select(
        "fingerprint", "key_no", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
    busy = store_table(
        keys.groupBy("key_no", "key").count().filter(F.col("count") > busy_key).select("key_no", "key"), "busy-keys")

    quiet = keys.join(busy, ["key_no", "key"], "left_anti")
    left, right = quiet.alias("l"), quiet.alias("r")
    difference = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    pairs = left.join(right.hint("merge"), [
        F.col("l.key_no") == F.col("r.key_no"), F.col("l.key") == F.col("r.key"),
        F.col("l.fingerprint") < F.col("r.fingerprint"),
        F.when(F.bit_count(difference) <= max_bits, _first_key(difference, masks) == F.col("l.key_no")),
    ]).select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))

    crowded = keys.join(busy, ["key_no", "key"], "left_semi").select("fingerprint").distinct()
    around = crowded.select("fingerprint", F.explode(F.lit(_flips(max_bits // 2))).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint"))
    smallest = around.groupBy("midpoint").agg(F.min("fingerprint").alias("a"))
    through = around.join(smallest.hint("merge"), "midpoint").filter(F.col("a") < F.col("fingerprint")).select(
        "a", F.col("fingerprint").alias("b")).distinct()
    return pairs.union(through)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_bits: int = 4, busy_key: int = 2000) -> DataFrame:
    """(id, fingerprint, component_id) of every row: the component is the
    smallest id reachable over links of at most ``max_bits`` differing bits."""
    prints = store_table(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    values = store_table(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprint-values")
    grouped = connected_components(close_fingerprints(values, max_bits, busy_key), "a", "b")
    named = values.join(grouped.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    named = store_table(named, "fingerprint-groups")
    smallest = store_table(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "group-ids")
    groups = store_table(named.join(smallest, "component").select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """One document of each group: the one with the smallest id. Documents are
    told apart by id and text, so rows may share an id; of rows equal in both,
    one stays."""
    keyed = docs.withColumn("_key", F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    groups = store_table(near_duplicates(keyed, "_key", text_col, shingle_words, max_bits), "near-duplicates")
    copies = groups.filter(F.col("_key") != F.col("component_id")).select("_key").distinct()
    repeated = store_table(groups.groupBy("_key").count().filter(F.col("count") > 1).select("_key"), "repeated-rows")
    kept = keyed.join(copies, "_key", "left_anti")
    single = kept.join(repeated, "_key", "left_anti")
    return single.union(kept.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])).select(*docs.columns)
