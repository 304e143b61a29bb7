"""Mix sources to target weights by equal blocks of words.

Every source has a weight and a size in words. The mix as a whole takes a share
of all words; each source's target is its part by weight, but at most
``max_repeats`` times its own size, and what it can't take is shared among the
others by weight. Targets become whole blocks of ``block_words`` words by
Sainte-Laguë apportionment, first among sources, then among the shards of each
source, so every shard knows its integer quota before anything is selected.

Within a shard the documents stand in a seeded random order as one ring of
words. The shard gives its quota by passing over the whole ring as often as it
fits and then over consecutive blocks from a seeded starting block. How often
each document is taken, and which part of it in the last pass, follows from its
place in the ring by arithmetic; no block is ever a row.

A source has as many shards as the square root of its documents, so neither the
rows of one shard nor the shards of one source outgrow a task, also when one
source holds a third of all rows. A source of very short texts has fewer, so that
a shard holds many blocks. One whose target is all that it may give gives just that.
The results depend only on the rows and the seed. Rows with equal ids stand in
the order of ``tie_col``. A NULL source is a source of its own; documents without
words take none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.apportionment import apportion
from ledgerline.session import store_table

#: A word and the white space after it.
WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE = WORD + r"[\x20\x09-\x0D]*"
#: A shard has at least so many blocks, if its source does.
LEAST_BLOCKS = 64
ADDED = ["source_size", "target", "passes", "first_word", "first_words", "second_word", "second_words", "taken"]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[float], share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` words to (source, source_size) rows, one per source.

    Sources take the weights in turn, ordered by code point, NULL last. In
    order of size per weight, sources fill up to their limit as long as the
    level that the remaining words allow is above it; the rest stop there.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    limit, weight = F.col("source_size") * max_repeats, F.col("_weight")
    by_fill = Window.orderBy(limit / weight, F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum(limit).over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum(weight).over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * share
    first_open = F.min(F.when(limit / weight > F.col("_level"), F.struct("_fill", "_level"))).over(everything)
    return (
        sources.withColumn("_weight", F.element_at(F.lit([float(w) for w in weights]), (place - 1) % len(weights) + 1))
        .withColumn("_level", (budget - filled) / open_weight).withColumn("_fill", F.row_number().over(by_fill))
        .withColumn("_stop", first_open["_level"])
        .withColumn("target", F.least(limit.cast("double"), F.coalesce(weight * F.col("_stop"), limit.cast("double"))))
        .drop("_weight", "_level", "_fill", "_stop"))


def _overlap(start: Column, size: Column, low: Column, high: Column) -> tuple[Column, Column]:
    """First word and number of words of a document inside [low, high)."""
    first = F.greatest(low - start, F.lit(0))
    return first, F.greatest(F.least(high - start, size) - first, F.lit(0))


def plan_mix(docs: DataFrame, id_col: str, source_col: str, size_col: str, weights: list[float] = (5, 2, 1),
             share: float = 1.5, max_repeats: int = 2, block_words: int = 32, seed: int = 17,
             tie_col: str | None = None) -> DataFrame:
    """Add to ``docs``: source_size, target, passes (whole copies), two ranges
    of further words (first_word, first_words, second_word, second_words; the
    second only where the ring closes inside the document) and taken, the
    number of words taken in all. They replace input columns of these names."""
    docs = docs.drop(*ADDED)
    rows = docs.withColumn("_order", F.xxhash64(F.lit(seed), F.col(id_col)))
    sources = rows.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(size_col).alias("source_size"), F.ceil(F.sqrt(F.count(F.lit(1)))).alias("_spread"))
    sources = source_targets(sources, list(weights), share, max_repeats).withColumn(
        "_blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"))
    sources = store_table(apportion(sources, [], "source", "target", "_blocks", "_source_blocks"), "mix-sources")

    sources = sources.select(F.col("source").alias("_source"), "source_size", "target", "_spread", F.greatest(F.lit(1), F.least(
        "_spread", F.floor(F.col("source_size") / (block_words * LEAST_BLOCKS)))).alias("_shards"), "_source_blocks")
    placed = rows.join(sources, F.col(source_col).eqNullSafe(F.col("_source")))
    placed = placed.withColumn("_shard", F.pmod("_order", F.col("_shards")))
    shards = placed.groupBy("_source", "_source_blocks", "_shard").agg(F.sum(size_col).alias("_ring"))
    shards = store_table(apportion(shards, ["_source"], "_shard", "_ring", "_source_blocks", "_quota"), "mix-shards")
    quotas = shards.select(F.col("_source").alias("_of"), F.col("_shard").alias("_at"), "_ring", "_quota")

    ring, size = F.greatest("_ring", F.lit(1)), F.col(size_col)
    # Documents without words take no place in the ring, and there may be many of them.
    idle = F.when(size == 0, F.pmod("_order", F.col("_spread")))
    in_ring = Window.partitionBy("_source", "_shard", idle).orderBy(
        "_order", id_col, size_col, *([tie_col] if tie_col else [])).rowsBetween(Window.unboundedPreceding, -1)
    start_block = F.pmod(F.xxhash64(F.lit(seed), "_source", "_shard"), F.ceil(ring / block_words))
    most = F.col("_ring") * max_repeats
    full = F.col("target") >= F.col("source_size") * max_repeats
    taken_words = F.when(full, most).otherwise(F.least(F.col("_quota") * block_words, most))
    mixed = (
        placed.join(quotas, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_shard") == F.col("_at")))
        .withColumn("_start", F.coalesce(F.sum(size_col).over(in_ring), F.lit(0)))
        .withColumn("_low", start_block * block_words).withColumn("passes", F.floor(taken_words / ring))
        .withColumn("_high", F.col("_low") + taken_words - F.col("passes") * ring))
    start, low, high = F.col("_start"), F.col("_low"), F.col("_high")
    first, first_words = _overlap(start, size, low, high)
    second, second_words = _overlap(start, size, F.lit(0), high - ring)
    return (
        mixed.withColumn("first_word", first).withColumn("first_words", first_words)
        .withColumn("second_word", second).withColumn("second_words", second_words)
        .withColumn("taken", F.col("passes") * size + F.col("first_words") + F.col("second_words"))
        .select(*docs.columns, *ADDED))


def mixed_texts(plan: DataFrame, text_col: str = "text") -> DataFrame:
    """One row for each whole copy and each partial range that a plan takes,
    with the text it stands for. White space inside a range is kept."""
    text = F.col(text_col)
    words = F.regexp_extract_all(text, F.lit(WORD_AND_SPACE), F.lit(0))

    def part(first: str, number: str) -> Column:
        return F.when(F.col(number) > 0, F.array_join(
            F.slice(words, F.col(first).cast("int") + 1, F.col(number).cast("int")), ""))

    pieces = F.array_compact(F.concat(
        F.array_repeat(text, F.col("passes").cast("int")),
        F.array(part("first_word", "first_words"), part("second_word", "second_words"))))
    return plan.withColumn("_piece", F.explode(pieces)).withColumn(text_col, F.col("_piece")).drop("_piece")
