"""Near-duplicate documents by the Jaccard similarity of their shingle sets.

A text is lower-cased (A-Z only) and cut into words at ASCII white space; its
set holds the distinct shingles of ``shingle_words`` words, or the whole text
if it has fewer. Two documents are linked when their sets share at least
``percent`` of their union, and linked documents form groups.

Candidates come from SuperMinHash signatures: each shingle hands out the ranks
0, 1, 2, ... to the signature's places in an order of its own, so its values are
correlated and the estimate varies less than with independent hashes. All
shingles of a document give their rank 0 first, then their rank 1, and so on; a
document is done as soon as every place holds a lower rank than the next one.
Signatures are cut into bands, and equal bands make a bucket. With the default
bands a pair at the threshold of 80 % is missed once in 10^8.

A bucket may hold a third of all documents, so its members aren't compared in
pairs. Each is compared with one pivot, the member that shares most buckets with
others. Two members that are both linked to the pivot need no further look. A
member x that is not can still be linked to a member y, in two ways only:

* they share a shingle that the pivot lacks, or
* y is so small that what x has of the pivot could suffice:
  |y| <= |x and pivot| * (1 + t) / t - |x| for the threshold t.

Both are equi-joins, on the first such shingles in hash order and on cells of
near equal size, and their pairs are compared on full sets as well. So every
pair of a bucket is settled without listing it.

NULL and wordless texts have an empty set and are linked with nothing, not even
each other. Rows with equal ids each keep their row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import map_texts
from ledgerline.operators.components import connected_components
from ledgerline.session import store_table

BANDS, BAND_ROWS = 48, 5
PLACES = BANDS * BAND_ROWS
#: Shingles whose orders of places are held in memory at a time.
STEP = 10_000
SEED = 42
#: Sets of a size cell differ by at most this factor.
CELL = 1.01
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, shingle_words: int) -> np.ndarray:
    """The distinct shingle hashes of a UTF-8 text in ascending order."""
    words = np.frombuffer(b"".join(map(xxhash.xxh64_digest, (text or b"").lower().split())), dtype=">u8").astype(np.uint64)
    if not len(words):
        return words
    length = min(shingle_words, len(words))
    hashes = np.full(len(words) - length + 1, length, dtype=np.uint64)
    for i in range(length):
        hashes = _mixed(hashes * _ODD + words[i:len(words) - length + 1 + i])
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def signatures(sets: list[np.ndarray], places: int = PLACES) -> np.ndarray:
    """One SuperMinHash signature for each non-empty set, as rows of a matrix."""
    hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    lowest = np.full(len(sets) * places, np.iinfo(np.uint64).max)
    order = row = None
    for rank in range(places):
        draw = _mixed(hashes + np.array([rank + 1], dtype=np.uint64) * _ODD)
        pick = rank + (draw % np.uint64(places - rank)).astype(np.int64)
        place = owner * places + (pick if order is None else order[row, pick])
        # A place that holds a lower rank keeps it; most do after a few ranks.
        least = np.uint64(rank) << np.uint64(32)
        free = np.flatnonzero(lowest[place] >= least)
        np.minimum.at(lowest, place[free], least | (draw[free] >> np.uint64(32)))
        done = lowest.reshape(-1, places).max(axis=1) >> np.uint64(32) <= rank
        still = np.flatnonzero(~done[owner])
        if not len(still):
            break
        hashes, owner, pick = hashes[still], owner[still], pick[still]
        if order is None:
            order, row = np.tile(np.arange(places, dtype=np.uint16), (len(still), 1)), np.arange(len(still))
        else:
            row = row[still]
        order[row, pick] = order[row, rank]
    return lowest.reshape(-1, places)


def band_hashes(rows: np.ndarray) -> np.ndarray:
    """A hash for each band of each signature."""
    parts = rows.reshape(len(rows), BANDS, BAND_ROWS)
    hashes = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(rows), BANDS))
    for i in range(BAND_ROWS):
        hashes = _mixed(hashes * _ODD + parts[:, :, i])
    return hashes.view(np.int64)


def _described(texts: list[bytes | None], shingle_words: int) -> dict:
    """Size, identity and bands of each text's set, and a hash of the text."""
    sets = [shingle_set(text, shingle_words) for text in texts]
    bands: list[np.ndarray | None] = [None] * len(sets)
    # Small sets need many more ranks than large ones, so sets of like size go together.
    filled = sorted((i for i, s in enumerate(sets) if len(s)), key=lambda i: len(sets[i]))
    ends = np.cumsum([len(sets[i]) for i in filled]) // STEP
    for _, part in groupby(zip(ends, filled), key=lambda pair: pair[0]):
        chosen = [i for _, i in part]
        for i, row in zip(chosen, band_hashes(signatures([sets[i] for i in chosen]))):
            bands[i] = row
    return {
        "n_shingles": [len(s) for s in sets], "bands": bands,
        "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
        "text_key": [np.uint64(xxhash.xxh64_intdigest(t or b"", SEED)).astype(np.int64) for t in texts]}


def _compared(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Compare the full sets of (a, b) pairs: sizes, common shingles, whether
    they are linked, and the first shingles of ``b`` that ``a`` lacks."""
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary()), ("a_size", pa.int64()), ("b_size", pa.int64()),
                        ("common", pa.int64()), ("linked", pa.bool_()), ("outside", pa.list_(pa.int64()))])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = None, np.array([], dtype=np.uint64)
        for batch in batches:
            rows = []
            for a, b, a_text, b_text in zip(*(batch.column(i) for i in range(4))):
                if a.as_py() != last:
                    last, first = a.as_py(), shingle_set(a_text.as_py(), shingle_words)
                second = shingle_set(b_text.as_py(), shingle_words)
                at = np.minimum(np.searchsorted(first, second), len(first) - 1)
                outside = second[first[at] != second]
                common = len(second) - len(outside)
                # So many shingles outside the pivot must a partner share, if it shares any.
                shared = max(1, -(-percent * len(second) // 100) - common)
                rows.append((last, b.as_py(), len(first), len(second), common,
                             100 * common >= percent * (len(first) + len(second) - common),
                             outside[:max(0, len(outside) - shared + 1)].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*rows), schema)]
                                             if rows else [pa.array([], f.type) for f in schema], schema=schema)

    one = texts.select(F.col("set_key").alias("b"), F.col("text").alias("b_text"))
    other = texts.select(F.col("set_key").alias("a"), F.col("text").alias("a_text"))
    return pairs.join(one, "b").join(other, "a").select("a", "b", "a_text", "b_text").mapInArrow(
        compare, "a binary, b binary, a_size long, b_size long, common long, linked boolean, outside array<long>")


def _pivot_pairs(classes: DataFrame) -> DataFrame:
    """(a, b): each member ``b`` of a bucket with the bucket's pivot ``a``."""
    keys = classes.select("set_key", F.explode("bands").alias("bucket"))
    crowds = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > 1)
    members = store_table(keys.join(crowds, "bucket"), "bucket-members")
    company = members.groupBy("set_key").agg(F.sum("members").alias("company"))
    pivots = members.join(company, "set_key").groupBy("bucket").agg(
        F.max(F.struct("company", "set_key"))["set_key"].alias("pivot"))
    return members.join(pivots, "bucket").filter(F.col("set_key") != F.col("pivot")).select(
        F.col("pivot").alias("a"), F.col("set_key").alias("b")).distinct()


def _other_pairs(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of one pivot that may be linked though one of them
    isn't linked to the pivot."""
    def side(name: str, rows: DataFrame) -> DataFrame:
        return rows.select("pivot", "key", F.struct("b", "b_size", "linked", "reach").alias(name))

    # Without shingles outside the pivot in common, a partner has at most this size.
    reach = F.col("common") * (100 + percent) / percent - F.col("b_size")
    rows = compared.withColumn("reach", reach).withColumnRenamed("a", "pivot")
    apart = ~F.col("linked")
    x, y = F.col("x"), F.col("y")
    near = (x["b"] != y["b"]) & (100 * y["b_size"] >= percent * x["b_size"]) & (100 * x["b_size"] >= percent * y["b_size"])
    once = y["linked"] | (x["b"] < y["b"])

    outside = rows.withColumn("key", F.explode("outside"))
    sharing = side("x", outside.filter(apart)).join(side("y", outside), ["pivot", "key"]).filter(near & once)

    def cell(size):
        return F.floor(F.log(size) / float(np.log(CELL)))

    least = F.col("b_size") * percent / 100
    wanting = rows.filter(apart & (F.col("reach") >= least)).withColumn(
        "key", F.explode(F.sequence(cell(least) - 1, cell(F.col("reach")) + 1)))
    small = rows.filter(F.col("b_size") < F.col("a_size")).withColumn("key", cell(F.col("b_size")))
    fitting = side("x", wanting).join(side("y", small), ["pivot", "key"]).filter(
        near & once & (y["b_size"] <= x["reach"] + 1e-6) & (y["linked"] | (x["b_size"] <= y["reach"] + 1e-6)))
    return sharing.union(fitting).select(F.least(x["b"], y["b"]).alias("a"), F.greatest(x["b"], y["b"]).alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) of every row: the component is the
    smallest id reachable over links."""
    rows = store_table(map_texts(
        docs, id_col, F.col(text_col).cast("binary"), "n_shingles long, set_key binary, text_key long, bands array<long>",
        lambda texts: _described(texts, shingle_words)), "shingle-sets")
    filled = rows.filter(F.col("set_key").isNotNull())
    classes = store_table(filled.groupBy("set_key").agg(
        F.min(F.struct("id", "text_key", "bands")).alias("first")).select("set_key", "first.*"), "distinct-sets")

    pairs = store_table(_pivot_pairs(classes), "pivot-pairs")
    involved = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
    wanted = classes.join(involved, "set_key").select("set_key", F.col("id").alias("_id"), "text_key")
    texts = store_table(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                    F.xxhash64(F.col(text_col).cast("binary")).alias("_key"))
        .join(wanted, F.col("id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("text_key")))
        .select("set_key", "text").dropDuplicates(["set_key"]), "compared-texts")

    compared = store_table(_compared(pairs, texts, shingle_words, percent), "compared")
    others = store_table(_other_pairs(compared, percent), "other-pairs")
    links = compared.filter("linked").select("a", "b").union(
        _compared(others, texts, shingle_words, percent).filter("linked").select("a", "b"))

    grouped = connected_components(links, "a", "b")
    named = store_table(classes.join(grouped.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "set_key", "id", F.coalesce("component", "set_key").alias("component")), "set-groups")
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = store_table(named.join(smallest, "component").select("set_key", "component_id"), "groups")
    return rows.join(groups, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
