"""Reports of spans found in texts, shared by the scanning operators.

A span is a struct with at least ``kind``, ``start`` and ``end``; offsets are
code points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), result)[0]


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, [kind])).cast("long")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined in the array's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(spans: Column, kinds: list[str]) -> Column:
    """SHA-256 of the joined spans of some kinds, in lower-case hex."""
    return F.sha2(joined(of_kinds(spans, kinds)), 256)
