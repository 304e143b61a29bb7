"""Document fingerprints by locally consistent parsing.

A text is a sequence of characters that is parsed into phrases, the phrases'
names form the next sequence, and so on upwards. Where a phrase ends is decided
by deterministic coin tossing: every symbol is labelled by the lowest bit in
which it differs from its left neighbour, which shrinks any alphabet to a few
labels within four rounds, and a phrase starts at each local maximum. A cut
thus depends on a handful of neighbouring symbols only, never on the offset, so
equal passages are parsed alike except near their ends and share the names of
all their inner phrases. Runs of one symbol are merged first, since equal
neighbours can't be told apart.

The fingerprint keeps, for each of ``SLOTS`` classes of phrase names, the
smallest hash. The share of equal slots estimates how much of two texts'
phrases is common. Phrases of the first level, about three characters long, are
left out: unrelated texts share them.

NULL counts as the empty text, whose slots are all empty; two empty texts are
fully alike. Whole batches of texts are parsed in one go with numpy. A task's
memory grows with its longest text, at about 60 bytes a character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from ledgerline.llm.texts import arrow_batch, map_texts
from ledgerline.session import store_table

SLOTS = 64
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Characters parsed at a time; a longer text is parsed alone.
PIECE = 1_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _coin(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which neighbours differ, plus the right one's bit."""
    low = (left ^ right) & (~(left ^ right) + 1)
    return (2 * np.bitwise_count(low - 1) + ((right & low) != 0)).astype(np.uint8)


_SMALL = np.arange(256, dtype=np.uint16)
#: The same for labels below 128, as a table.
_NEXT = _coin(np.repeat(_SMALL[:128], 128), np.tile(_SMALL[:128], 128)).reshape(-1)


def _phrases(symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and owners of the phrases of the next level."""
    new_text = np.concatenate(([True], owner[1:] != owner[:-1]))
    starts = np.flatnonzero(new_text | np.concatenate(([True], symbols[1:] != symbols[:-1])))
    lengths = np.diff(starts, append=len(symbols)).astype(np.uint64)
    symbols, owner, new_text = symbols[starts], owner[starts], new_text[starts]
    symbols = np.where(lengths > 1, _mix(symbols + lengths * np.uint64(0xD6E8FEB86659FD93)), symbols)

    left = np.concatenate((symbols[:1], symbols[:-1]))
    labels = np.where(new_text, 127, _coin(left, symbols)).astype(np.uint8)
    for _ in range(3):
        before = np.concatenate((labels[:1], labels[:-1])).astype(np.uint16)
        labels = np.where(new_text, 127, _NEXT[before * np.uint16(128) + labels]).astype(np.uint8)
    rises = labels > np.concatenate((labels[:1], labels[:-1]))
    falls = np.append(new_text[1:] | (labels[:-1] >= labels[1:]), True)
    cuts = np.flatnonzero(new_text | (rises & falls))

    sizes = np.diff(cuts, append=len(symbols))
    place = np.arange(len(symbols)) - np.repeat(cuts, sizes)
    weights = _mix(np.arange(1, sizes.max() + 1, dtype=np.uint64)) | np.uint64(1)
    return _mix(np.add.reduceat(_mix(symbols) * weights[place], cuts)), owner[cuts]


def _sketch(texts: list[str]) -> np.ndarray:
    """One row of slots for each text."""
    slots = np.full(len(texts) * SLOTS, EMPTY)
    symbols = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    level = 0
    while len(symbols):
        symbols, owner = _phrases(symbols, owner)
        level += 1
        if level > 1:
            np.minimum.at(slots, owner * SLOTS + (symbols >> np.uint64(58)).astype(np.int64), symbols << np.uint64(6))
            alone = np.concatenate(([True], owner[1:] != owner[:-1])) & np.concatenate((owner[1:] != owner[:-1], [True]))
            symbols, owner = symbols[~alone], owner[~alone]  # a text that is one phrase is done
    return slots.reshape(-1, SLOTS)


def fingerprints(texts: list[str]) -> np.ndarray:
    """(texts, SLOTS) array of 16-bit slots, 0 where empty."""
    parts, piece, size = [np.zeros((0, SLOTS), dtype=np.uint64)], [], 0
    for text in texts:
        if piece and size + len(text) > PIECE:
            parts.append(_sketch(piece))
            piece, size = [], 0
        piece.append(text)
        size += len(text)
    slots = np.concatenate([*parts, _sketch(piece)])
    return np.where(slots == EMPTY, 0, 1 + _mix(slots) % np.uint64(65535)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal slots, row by row, among those that either text fills."""
    filled = ((a != 0) | (b != 0)).sum(axis=1)
    return np.where(filled == 0, 1.0, ((a == b) & (a != 0)).sum(axis=1) / np.maximum(filled, 1))


def _hex(slots: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in slots]


RESULT = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, "
          "near_next double")


def compare_with_next(texts: list[str], following: list[str]) -> dict:
    """Fingerprint each text and a half-edited copy of it, whose last half is
    replaced by the beginning of the following text."""
    edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, following)]
    own, other = fingerprints(texts), fingerprints(edited)
    after = np.concatenate((own[1:], fingerprints(following[-1:]))) if following[:-1] == texts[1:] else fingerprints(following)
    return {
        "n_chars": [len(t) for t in texts],
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": _hex(own), "edited_fingerprint": _hex(other),
        "near_edited": likeness(own, other), "near_next": likeness(own, after)}


def _scan_range(schema: pa.Schema, source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it. The first and the last row of
    the range come out with their texts, for the neighbouring ranges."""
    id_type, waiting = schema.field("id").type, None
    for batch in source:
        ids, ranges, texts = (batch.column(i).to_pylist() for i in range(3))
        if not texts:
            continue
        if waiting is None:
            yield arrow_batch({"id": ids[:1], "range": ranges[:1], "role": ["first"], "text": texts[:1]}, schema)
        else:
            ids, texts = [waiting[0], *ids], [waiting[2], *texts]
        if len(texts) > 1:
            done = compare_with_next(texts[:-1], texts[1:])
            yield arrow_batch(done | {"id": pa.array(ids[:-1], id_type), "role": ["done"] * (len(ids) - 1)}, schema)
        waiting = ids[-1], ranges[0], texts[-1]
    if waiting is not None:
        yield arrow_batch({"id": [waiting[0]], "range": [waiting[1]], "role": ["last"], "text": [waiting[2]]}, schema)


def edit_sensitivity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy that takes over the next
    document, by descending id; the first follows the last.

    Texts are shuffled once, by ranges of the id. A task streams through its
    range and leaves its first and last text in the stored result, from which a
    small second pass completes the last row of each range.
    """
    spark, id_type = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    descending = F.col("id").desc_nulls_last()
    ordered = (
        docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), descending)
        .sortWithinPartitions(descending, "text")
        .select("id", F.spark_partition_id().alias("range"), "text"))
    columns = f"id {id_type}, range int, role string, text string, {RESULT}"
    schema = to_arrow_schema(DataType.fromDDL(columns))
    found = store_table(ordered.mapInArrow(partial(_scan_range, schema), columns), "fingerprints")

    firsts = found.filter(F.col("role") == "first").select(F.col("range").alias("next_range"), F.col("text").alias("following"))
    filled = sorted(r["next_range"] for r in firsts.select("next_range").collect())
    links = spark.createDataFrame(list(zip(filled, filled[1:] + filled[:1])), "range int, next_range int")
    last = found.filter(F.col("role") == "last").select("id", "range", "text").join(links, "range").join(firsts, "next_range")
    completed = map_texts(last, "id", F.struct("text", "following"), RESULT, lambda rows: compare_with_next(
        [r["text"] for r in rows], [r["following"] for r in rows]))
    return found.filter(F.col("role") == "done").select(*completed.columns).union(completed).withColumnRenamed("id", id_col)
