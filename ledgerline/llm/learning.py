"""What the text classifiers share: labelled samples, calibration, scoring."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import map_texts


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(margins: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that maps margins to
    probabilities; targets are kept off 0 and 1 by the class sizes, as in
    Platt's method."""
    n = positive.sum()
    target = np.where(positive, (n + 1) / (n + 2), 1 / (len(positive) - n + 2))
    scale = margins.std() or 1.0
    x = np.column_stack((margins / scale, np.ones(len(margins))))
    w = np.zeros(2)
    for _ in range(50):
        p = logistic(x @ w)
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * w)
    return float(w[0] / scale), float(w[1])


def held_out(id_col: str) -> Column:
    """One id in five is kept from training, by the checksum of its text form."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: dict[int, int], most_chars: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(_id, _label, _text) of at most ``most[label]`` documents of each class, in a
    random order fixed by their ids. Held-out documents, missing labels, empty
    texts and those above ``most_chars`` are left out; an id that has several
    labels or texts takes the largest label and the text that sorts first."""
    usable = labels.filter(F.col(label_col).isin(list(most)) & ~held_out(id_col)).groupBy(
        F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_label"))
    order = F.xxhash64(F.lit(3), F.col("_id"))
    chosen = reduce(DataFrame.union, [
        usable.filter(F.col("_label") == label).orderBy(order).limit(rows) for label, rows in most.items()])
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return texts.join(F.broadcast(chosen), "_id").filter(F.length("_text").between(1, most_chars)).groupBy(
        "_id", "_label").agg(F.min("_text").alias("_text"))


def train(sample: DataFrame, fit: Callable[[list, np.ndarray], dict]) -> dict:
    """Fit a model on a labelled sample, whose size is bounded, in one task;
    only the model comes to the driver."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        model = fit([text for _, _, text in rows], np.array([label for _, label, _ in rows], dtype=bool))
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    found = sample.repartition(1).mapInArrow(learn, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else fit([], np.zeros(0, dtype=bool))


def score_texts(docs: DataFrame, model: dict, score: Callable[[list, dict], np.ndarray], id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(id, score) of every row. The model is broadcast once."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, id_col, F.col(text_col), "score double",
                     lambda texts: {"score": score(texts, shared.value)}).withColumnRenamed("id", id_col)


def filter_texts(docs: DataFrame, model: dict, keep: Callable[[list, dict], np.ndarray],
                 text_col: str = "text") -> DataFrame:
    """The rows whose texts the model keeps, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            yield batch.filter(pa.array(keep(batch.column(place).to_pylist(), shared.value), pa.bool_()))

    return docs.mapInArrow(batches, docs.schema)
