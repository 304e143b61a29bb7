"""Large delimited files split over many tasks, line breaks in quoted values included.

A file can be cut at any line, but a line may lie inside a quoted value, which
only the text before it tells. So each line states whether it leaves a value
open, for both cases: begun outside a value and begun inside one. Chaining these
statements, first within each part of a file and then over its parts, gives the
case that holds. Lines that begin and end outside a value are whole records; the
others are put together again.

Up to the first line of a file that leaves a value open, every line is a record.
Parts before the one with that line are passed on as they are, without a shuffle.
Later lines are chained in short blocks, and they carry a number for their file
instead of its path, so that a task sorts and buffers little more than their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import store_table

#: Lines are chained in blocks of at most 2 to this power.
BLOCK_BITS = 16
#: As many tasks sort lines for each task that reads text. Sizes after compression would ask for too few.
SORTING_TASKS = 2
_BLOCK = ["number", "start", "block"]

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'  # up to the closing quote
_FIELDS = rf'(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+'
_OPENED = rf"{_FIELDS}{_QUOTED}\z"
#: A line that leaves a quoted value open, if begun outside of one or inside.
OPENS = rf"\A{_OPENED}"
STAYS_OPEN = rf'\A[^"]*+(?:""[^"]*+)*+(?:\z|"[^,]*+,{_OPENED})'


def _chained(rows: DataFrame, part: list[str], order: list[str], starts: dict[str, bool]) -> DataFrame:
    """Add a column for each of ``starts``: whether a value is open before a row,
    if that is how it was before the first row of the part.

    A row either settles the case, keeps it or turns it round. So the last settling row counts,
    turned round as often as rows since then say.
    """
    past = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    turns = F.sum((F.col("from_outside") & ~F.col("from_inside")).cast("long"))
    counted = rows.withColumn("_turns", F.coalesce(turns.over(past), F.lit(0)))
    settled = F.when(F.col("from_outside") == F.col("from_inside"), F.struct("from_outside", "_turns"))
    known = counted.withColumn("_settled", F.last(settled, ignorenulls=True).over(past))
    odd = (F.col("_turns") - F.coalesce("_settled._turns", F.lit(0))) % 2 == 1
    return known.select(*rows.columns, *[
        (F.coalesce("_settled.from_outside", F.lit(start)) != odd).alias(name) for name, start in starts.items()])


def _after(before: Column) -> Column:
    return F.when(before, F.col("from_inside")).otherwise(F.col("from_outside"))


def quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """(line, record): every record of the delimited files at ``path`` as text,
    without each file's header. ``line`` is a number for the record's first line.

    Fails on a file that ends inside a quoted value.
    """
    has_quote = F.col("value").contains('"')
    opens = has_quote & F.col("value").rlike(OPENS)
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), "value")
    # One row for each file. Its header is its first line that isn't blank.
    begins_file = (F.col("start") == 0) & ~F.col("value").isin("", "\r")
    files = store_table(text.groupBy("file").agg(
        F.min("line").alias("number"), F.min(F.when(begins_file, F.col("line"))).alias("header"),
        F.min(F.when(opens, F.col("start"))).alias("first_open")), "delimited-files")
    tasks = SORTING_TASKS * text.rdd.getNumPartitions()
    text = text.join(F.broadcast(files.select("file", "number", "first_open")), "file").drop("file")
    plain = text.filter(F.col("first_open").isNull() | (F.col("start") < F.col("first_open")))
    lines = _chained(
        text.filter(F.col("start") >= F.col("first_open")).select(
            "number", "start", F.shiftright("line", BLOCK_BITS).alias("block"), "line", "value",
            opens.alias("from_outside"), (~has_quote | F.col("value").rlike(STAYS_OPEN)).alias("from_inside"))
        .repartition(tasks, *_BLOCK),
        _BLOCK, ["line"], {"if_outside": False, "if_inside": True})

    # One row for each block of lines.
    blocks = _chained(lines.groupBy(*_BLOCK).agg(
        F.max_by(_after(F.col("if_outside")), "line").alias("from_outside"),
        F.max_by(_after(F.col("if_inside")), "line").alias("from_inside")), ["number"], ["start", "block"], {"begins_open": False})
    in_file = Window.partitionBy("number").orderBy("start", "block")
    whole_file = in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.withColumn("unclosed", F.last(_after(F.col("begins_open"))).over(whole_file)).join(
        F.broadcast(files.select("number", "file")), "number").select(
        *_BLOCK, "begins_open", F.when(F.col("unclosed"), F.col("file")).alias("unclosed"))

    open_before = F.when(F.col("begins_open"), F.col("if_inside")).otherwise(F.col("if_outside"))
    lines = lines.join(F.broadcast(blocks), _BLOCK).select(
        *_BLOCK, "line", "value", "from_outside", F.when(F.col("unclosed").isNotNull(), F.raise_error(
            F.concat(F.lit("a quoted value is never closed in "), "unclosed")).cast("boolean")).otherwise(open_before).alias("inside"))
    is_whole = ~F.col("inside") & ~F.col("from_outside")
    whole = lines.filter(is_whole).select("line", F.col("value").alias("record"))

    # A piece belongs to the last record begun before it, which may lie in an earlier block.
    pieces = lines.filter(~is_whole)
    begins = F.when(~F.col("inside"), F.col("line"))
    here = Window.partitionBy(*_BLOCK).orderBy("line")
    carried = pieces.groupBy(*_BLOCK).agg(F.max(begins).alias("last")).select(*_BLOCK, F.last("last", ignorenulls=True).over(
        in_file.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    joined = pieces.withColumn("begun", F.last(begins, ignorenulls=True).over(here)).join(carried, _BLOCK).groupBy(
        F.coalesce("begun", "carried").alias("line")).agg(
        F.array_sort(F.collect_list(F.struct("start", "line", "value"))).alias("pieces"))
    records = plain.select("line", F.col("value").alias("record")).unionByName(whole).unionByName(
        joined.select("line", F.array_join("pieces.value", "\n").alias("record")))
    return records.join(F.broadcast(files.select(F.col("header").alias("line"))), "line", "left_anti")
