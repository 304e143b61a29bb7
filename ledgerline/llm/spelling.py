"""Spelling variants: words that differ from a more frequent one by one letter.

Two words are near if one inserted, deleted or replaced code point turns one
into the other. Near pairs are found by pivotal bigrams. A word's bigrams are
ranked by the number of words that have them, rare ones first; its prefix holds
the three rarest, with all that tie with the third. An edit touches at most one
of two bigrams that don't overlap, so of any two such bigrams from the prefix, the
pivots, one survives in every near word. Dynamic programming picks the two with
the fewest words. A word's pivots are looked up among the prefixes of other words, at
the positions and lengths that one edit can lead to. As the edit lies on one
side of the surviving pivot, the words also agree in all that is on its other side and in
half of the edited side, which keeps frequent bigrams from bringing together many words. Of two words, only the one whose
prefix ends at the rarer bigram has to ask. The distance of the words that meet is verified.

Words are padded, one sign in front and two behind, so that one letter is enough
to have three bigrams. The vocabulary is a table like any other: it is never
broadcast or held in one task.

NULL texts have no words. Case follows the caller: ``variant_groups`` compares
words as given.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import store_table

#: a-z and À-ÿ in Latin-1.
RUN = re.compile(rb"[a-z\xc0-\xff]+")
#: Signs that no word has.
FRONT, BEHIND = "\u0002", "\u0003\u0003"


def letter_runs(text: str) -> list[bytes]:
    """The runs of Latin letters of a text in Latin-1, one byte a letter, with A-Z in lower case."""
    return RUN.findall(text.encode("latin-1", "replace").lower())


def word_counts(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) of all words that are long and frequent enough. ``words`` has
    (word, n) rows, where a word may come in any number of rows."""
    return words.filter(F.length("word") >= least_length).groupBy("word").agg(
        F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def anchors(grams: list[tuple[int, int]]) -> tuple[list[int], list[int], int]:
    """Places of a word's prefix bigrams and of its two pivots, and the rank at
    which the prefix ends, from (rank, place) of all its bigrams.

    Going through the prefix by place, ``one`` is the rarest bigram that the
    current one doesn't overlap, and ``pair`` the rarest two so far.
    """
    ranked = sorted(grams)
    prefix = sorted((g for g in ranked if g[0] <= ranked[2][0]), key=lambda g: g[1])
    one = pair = None
    passed = 0
    for gram in prefix:
        while prefix[passed][1] <= gram[1] - 2:
            one = min(one or prefix[passed], prefix[passed])
            passed += 1
        if one and (pair is None or one[0] + gram[0] < pair[0][0] + pair[1][0]):
            pair = one, gram
    return [g[1] for g in prefix], [g[1] for g in pair], ranked[2][0]


def _with_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = batch.column(1)
        ranked = list(zip(*(grams.values.field(name).to_numpy().tolist() for name in ("rank", "at"))))
        ends = grams.offsets.to_numpy().tolist()
        found = [anchors(ranked[start:end]) for start, end in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array([f[i] for f in found], pa.list_(pa.int32())) for i in (0, 1)),
             pa.array([f[2] for f in found], pa.int64())], names=["word", "prefix", "pivots", "last"])


def _kept_texts(words: DataFrame, bigrams: str) -> DataFrame:
    """(word, last, kept): hashes of what one edit can leave in place around each of the ``bigrams``.

    An edit behind a bigram keeps the text up to it, and an edit before it the text from there on.
    On the edited side the shorter of both words has ``rest`` letters; one of their
    two halves, counted from its own end, is kept as well. The other word may be as long or
    one letter longer, so every word takes part with both lengths.
    """
    size = F.col("size")
    at = words.select("word", "last", "padded", "size", F.explode(bigrams).alias("at")).select(
        "*", F.xxhash64(F.substring("padded", F.lit(1), F.col("at") + 2)).alias("up_to"),
        F.xxhash64(F.substring("padded", F.col("at") + 1, size)).alias("onward"))

    def kept(behind: bool, less: int) -> list[Column]:
        start, end = (F.col("at") + 2, size) if behind else (F.lit(0), F.col("at"))  # of the edited side
        rest = end - start - less
        half = F.floor(rest / 2).cast("int")
        halves = F.substring("padded", start + 1, half), F.substring("padded", end - (rest - half) + 1, rest - half)
        return [F.xxhash64(F.lit(i), rest, "up_to" if behind else "onward", part) for i, part in enumerate(halves)]

    return at.select("word", "last", F.explode(F.array(
        *[hashed for behind in (True, False) for less in (0, 1) for hashed in kept(behind, less)])).alias("kept"))


def near_words(vocabulary: DataFrame, broadcast_rows: int = 500_000) -> DataFrame:
    """(word, near) for every two distinct words of ``vocabulary`` that are one
    edit apart, in both directions. The counts of bigrams are broadcast if there
    are at most ``broadcast_rows``, so a frequent bigram doesn't load one task."""
    words = vocabulary.select("word").filter(F.col("word") != "").distinct()
    padded = F.concat(F.lit(FRONT), "word", F.lit(BEHIND))
    grams = store_table(words.select("word", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.length(padded) - 1), lambda i: F.substring(padded, i, 2))).alias("at", "gram")), "bigrams")
    frequency = store_table(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("words")), "bigram-counts")
    if frequency.count() <= broadcast_rows:
        frequency = F.broadcast(frequency)
    rank = F.shiftleft("words", 32) + F.crc32("gram")  # rare bigrams first; equally rare ones in any fixed order
    prefixes = store_table(
        grams.join(frequency, "gram").groupBy("word").agg(F.collect_list(F.struct(rank.alias("rank"), "at")).alias("grams"))
        .mapInArrow(_with_anchors, "word string, prefix array<int>, pivots array<int>, last long")
        .select("*", padded.alias("padded"), F.length(padded).alias("size")), "prefixes")

    asked = _kept_texts(prefixes, "pivots").select("kept", F.col("word").alias("a"), F.col("last").alias("a_last"))
    held = _kept_texts(prefixes, "prefix").select("kept", F.col("word").alias("b"), F.col("last").alias("b_last"))
    found = asked.join(held, "kept").filter(
        (F.col("a_last") <= F.col("b_last")) & (F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")
    return found.union(found.select("b", "a")).distinct().toDF("word", "near")


def variant_groups(vocabulary: DataFrame, least_ratio: float = 2) -> DataFrame:
    """Add to (word, n) rows: ``form``, the most frequent near word if it has at
    least ``least_ratio`` times the word's count; ``form_n``; ``n_near``, the
    number of near words; and ``root``, reached by following forms to the last.

    Of equally frequent near words the one first in code-point order counts. Counts
    grow along forms, so they never lead back, and each round of
    following doubles the steps taken.
    """
    if least_ratio <= 1:
        raise ValueError("least_ratio must be above 1")
    vocabulary = store_table(vocabulary.select("word", "n"), "vocabulary")
    near = near_words(vocabulary).join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    follows = -F.col("best.col1") >= least_ratio * F.col("n")
    forms = store_table(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(follows, F.col("best.near")).alias("form"), F.when(follows, -F.col("best.col1")).alias("form_n")), "forms")

    steps = forms.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        steps = store_table(steps, "roots")
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            break
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
