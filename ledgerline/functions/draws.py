"""Seeded, partition-independent random draws for table generation.

``rand(seed)`` depends on how rows are split into partitions. A draw here is
a 64-bit hash of ``(seed, row id, field name)``, so a generated value depends
only on its row and the seed, however the work is split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, row_id: Column, field: str) -> Column:
    """A non-negative 63-bit integer drawn for (seed, row, field)."""
    return F.abs(F.xxhash64(F.lit(seed), row_id, F.lit(field)) % F.lit(1 << 62))


def draw_int(seed: int, row_id: Column, field: str, low: int, high: int) -> Column:
    """A whole number between low and high inclusive."""
    return (F.lit(low) + draw(seed, row_id, field) % F.lit(high - low + 1)).cast("int")


def draw_unit(seed: int, row_id: Column, field: str) -> Column:
    """A double in [0, 1)."""
    return (draw(seed, row_id, field) % F.lit(1 << 52)).cast("double") / float(1 << 52)


def draw_choice(seed: int, row_id: Column, field: str, values: list[str]) -> Column:
    """One of ``values``, uniformly."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, draw_int(seed, row_id, field, 1, len(values)))
