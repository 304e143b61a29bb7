"""Clusters of embeddings around centroids, in exact integer arithmetic.

Components are scaled and floored to integers, so sums and distances don't
depend on the order of rows or machines. Centroids start as ``clusters``
vectors drawn by a seeded hash of their ids. Each round assigns every vector to
its nearest centroid and moves the centroids to the floored means.

The nearest centroid is found by equal-average equal-variance search. For
vectors of k components with sums S and deviations V (root of the squared
distance from their own mean), the squared distance is at least
(S1 - S2)^2 / k + (V1 - V2)^2. Centroids are sorted by mean; a vector starts at
the one whose mean is closest and goes outward until the first term alone
exceeds the best distance so far. Of those on the way, only centroids that also pass the
second term have their distance computed, in integers. Bounds are floating
point and get a margin, so rounding never rejects a nearest centroid. A whole
batch takes each step at once.

Only vectors of ``dimensions`` finite components are kept. Scaled components
beyond +-2^27 are set to that bound, so that distances fit a long. Repeated rows
count as often as they occur. Fewer kept vectors than ``clusters`` make fewer
centroids; an empty table gives no rows. The centroids, at most ``clusters``
rows, are all that the driver sees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from ledgerline.session import store_table

LIMIT = 1 << 27
#: Part of a bound that floating-point rounding may add.
MARGIN = 1e-9


def scaled(vector: Column, scale: int) -> Column:
    """Components times ``scale``, floored and held within the limit."""
    return F.transform(vector, lambda x: F.least(F.greatest(
        F.floor(F.least(F.greatest(x.cast("double") * scale, F.lit(-2.0 * LIMIT)), F.lit(2.0 * LIMIT))), F.lit(-LIMIT)), F.lit(LIMIT)))


def usable(vector: Column, dimensions: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def _shape(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of each vector, and its deviation from its own mean."""
    exact = vectors.astype(np.float64)
    sums = exact.sum(axis=1)
    return sums, np.sqrt(((exact - sums[:, None] / vectors.shape[1]) ** 2).sum(axis=1))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each vector;
    of equally near ones, the smallest number."""
    size = vectors.shape[1]
    sums, spreads = _shape(vectors)
    centre_sums, centre_spreads = _shape(centroids)
    by_mean = np.argsort(centre_sums, kind="stable")
    ordered = centre_sums[by_mean]
    above = np.searchsorted(ordered, sums)
    below = above - 1
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    chosen = np.full(len(vectors), len(centroids))
    open_rows = np.arange(len(vectors))
    while len(open_rows):
        up, down, mean = above[open_rows], below[open_rows], sums[open_rows]
        gap_up = np.where(up < len(ordered), ordered[np.minimum(up, len(ordered) - 1)] - mean, np.inf)
        gap_down = np.where(down >= 0, mean - ordered[np.maximum(down, 0)], np.inf)
        upward = gap_up <= gap_down
        gap = np.where(upward, gap_up, gap_down) ** 2 / size
        within = gap * (1 - MARGIN) <= best[open_rows]
        within &= np.isfinite(gap)
        open_rows, upward, gap = open_rows[within], upward[within], gap[within]
        centre = by_mean[np.where(upward, above[open_rows], below[open_rows])]
        above[open_rows] += upward
        below[open_rows] -= ~upward

        bound = gap + (spreads[open_rows] - centre_spreads[centre]) ** 2
        slack = MARGIN * (spreads[open_rows] + centre_spreads[centre] + 1) ** 2
        close = bound * (1 - MARGIN) - slack <= best[open_rows]
        rows, centre = open_rows[close], centre[close]
        distance = ((vectors[rows] - centroids[centre]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (centre < chosen[rows]))
        best[rows[better]], chosen[rows[better]] = distance[better], centre[better]
    return chosen, best


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(id, cluster, distance) of each (id, vector) row."""
    ddl = f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance long"
    schema = to_arrow_schema(DataType.fromDDL(ddl))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            cluster, distance = nearest(_matrix(batch.column(1), centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], schema=schema)

    return vectors.select("id", "vector").mapInArrow(batches, ddl)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored means of the vectors nearest to each centroid. Batches are
    summed where they are read, so only sums are shuffled."""
    dimensions = centroids.shape[1]
    schema = pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))])

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, dtype=np.int64), np.zeros(len(centroids), dtype=np.int64)
        for batch in source:
            rows = _matrix(batch.column(0), dimensions)
            cluster, _ = nearest(rows, centroids)
            np.add.at(sums, cluster, rows)
            counts += np.bincount(cluster, minlength=len(centroids))
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([
            pa.array(filled, pa.int32()), pa.array(counts[filled]), pa.array(list(sums[filled]), pa.list_(pa.int64()))], schema=schema)

    parts = vectors.select("vector").mapInArrow(batches, "cluster int, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[
        F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(dimensions)])
    after = centroids.copy()
    for r in totals.collect():
        after[r["cluster"]] = [int(r[f"s{i}"]) // r["n"] for i in range(dimensions)]
    return after


def cluster_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = 64,
                    clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of every kept vector, and the centroids."""
    vectors = store_table(embeddings.filter(usable(F.col(vector_col), dimensions)).select(
        F.col(id_col).alias("id"), scaled(F.col(vector_col), scale).alias("vector")), "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(drawn, "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], dtype=np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids)
    return store_table(assign(vectors, centroids).withColumnRenamed("id", id_col), "clusters"), centroids
