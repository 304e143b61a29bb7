"""Run numpy or plain Python code over the texts of a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType


def arrow_batch(values: dict, schema: pa.Schema) -> pa.RecordBatch:
    """A batch with the columns of ``schema``; those not given are NULL."""
    size = len(next(iter(values.values())))
    return pa.RecordBatch.from_arrays(
        [v if isinstance(v := values.get(f.name, [None] * size), pa.Array) else pa.array(v, f.type) for f in schema],
        schema=schema)


def map_texts(docs: DataFrame, id_col: str, text: Column, result: str,
              scan: Callable[[list], dict]) -> DataFrame:
    """(id, *result) of every row. ``scan`` gets the texts of a batch and
    returns its columns by name; ``result`` declares their types."""
    schema = to_arrow_schema(DataType.fromDDL(f"id {docs.schema[id_col].dataType.simpleString()}, {result}"))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            yield arrow_batch({"id": batch.column(0)} | scan(batch.column(1).to_pylist()), schema)

    return docs.select(F.col(id_col).alias("id"), text.alias("text")).mapInArrow(
        batches, f"id {docs.schema[id_col].dataType.simpleString()}, {result}")
