"""Benchmark questions in documents, also with other numbers, names or units.

Texts are brought to templates: numbers, names (capitalised words other than
common ones like "what") and units of measure become typed placeholders, all
else lower-case words. Every window of ``window`` template words of a document
is looked up among those of the benchmark by its hash, so a question that was
copied with other values still matches. A stretch of a document, about as long
as the item, that covers at least ``least_share`` of the item's windows is a
candidate; a single window is enough only for an item that has no more.

Candidates are read once more for the values behind the placeholders: each
value of the item must stand for one and the same value in that stretch, in at
least ``least_consistency`` of the places it is used. Texts that share phrasing
by chance fail that test. One stretch that passes is enough.

The windows of a benchmark are broadcast only when counted to be at most
``broadcast_rows``, and so are the candidates; beyond that, both are joined by
shuffling.

NULL and wordless texts match nothing. An item shorter than a window is found
anywhere by its very words, and with other values only in texts that consist of
it; one or two words prove nothing inside a longer text, so such an item must be all of it. Repeated rows are reported once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.spans import once
from ledgerline.session import store_table

#: Shorter items aren't looked for inside other texts.
LEAST_WORDS = 3
#: A letter that no text uses; it starts every placeholder.
MARK = "ǀ"
#: Words that begin sentences and aren't names, in the languages of the corpus.
COMMON = ("an|the|this|that|these|those|there|if|in|on|at|to|of|for|from|by|with|and|or|but|so|as|after|before|then|when|while"
          "|where|who|whom|whose|what|which|why|how|is|are|was|were|do|does|did|can|could|would|should|has|have|had|he|she|it"
          "|they|we|you|his|her|its|their|our|your|my|no|not|all|each|every|some"
          "|der|die|das|ein|eine|wer|was|wann|wo|wie|warum|welche[rsmn]?|wenn|ist|sind|und|oder|aber|im|am|auf|mit|von|für|er|sie|wir|es"
          "|el|la|los|las|un|una|qué|que|quién|quien|cuál|cuándo|cuánt[oa]s?|dónde|cómo|por|para|si|son|en|de|con|su|se"
          "|le|les|une|des|qui|quoi|quand|où|comment|pourquoi|quel(?:le)?s?|combien|est|sont|et|ou|dans|du|il|elle|ils|elles|ce|cette")
#: The capital is asked for first, as the list of words takes long to compare at every place.
NAME = rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{N}}])(?!(?iu:{COMMON})(?!\p{{L}}))\p{{L}}++"
#: Possessive, so that long lists of numbers don't fill the stack.
NUMBER = r"[0-9]++(?:[.,:/][0-9]++)*+"
#: Units that make the word after a number a placeholder.
UNITS = ("kg|g|mg|km|m|cm|mm|ml|l|kmh|mph|miles?|feet|foot|inch(?:es)?|pounds?|lbs?|ounces?|dollars?|euros?|cents?"
         "|hours?|minutes?|seconds?|days?|weeks?|months?|years?|percent|degrees?|watts?|volts?")


def template_values(text: Column) -> Column:
    """The words of a text in lower case; names, numbers and units are marked and keep their values."""
    named = F.regexp_replace(text, NAME, f"{MARK}p$0")
    numbered = F.regexp_replace(named, NUMBER, f" {MARK}n$0 ")
    measured = F.regexp_replace(numbered, rf"({MARK}n[0-9.,:/]+\x20+)({UNITS})\b", f"$1{MARK}u$2")
    return F.regexp_extract_all(F.lower(measured), F.lit(rf"{MARK}n[0-9.,:/]+|[\p{{L}}\p{{N}}]+"), F.lit(0))


def _template(word: Column) -> Column:
    return F.when(word.startswith(MARK), F.substring(word, 1, 2)).otherwise(word)


def _value(word: Column) -> Column:
    return F.when(word.startswith(MARK), word.substr(F.lit(3), F.length(word))).otherwise(word)


def template_words(text: Column) -> Column:
    """The same words with a bare placeholder for each name, number and unit."""
    return F.transform(template_values(text), _template)


def _window_hashes(hashes: Column, window: int) -> Column:
    """A hash for each window of an array of word hashes."""
    last = F.greatest(F.size(hashes) - window, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)]))


def _windows(rows: DataFrame, key: list[str], window: int) -> DataFrame:
    """(key, place, hash) of every window of ``tokens``; one with names also
    has the hash of its plain words, as a copy may be in other case."""
    def plain(word: Column) -> Column:
        return F.when(word.startswith(f"{MARK}p"), _value(word)).otherwise(_template(word))

    words = rows.select(*key, F.transform("tokens", lambda w: F.xxhash64(_template(w))).alias("typed"),
                        F.transform("tokens", lambda w: F.xxhash64(plain(w))).alias("plain"))
    both = F.arrays_zip(_window_hashes(F.col("typed"), window).alias("typed"), _window_hashes(F.col("plain"), window).alias("plain"))
    return words.select(*key, F.posexplode(both).alias("place", "both")).select(
        *key, "place", F.explode(F.array_distinct(F.array("both.typed", "both.plain"))).alias("hash"))


def _small(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if table.count() <= rows else table


def _paired(theirs: Column, ours: Column, shifts: Column, window: int) -> Column:
    """(theirs, ours) for each word of an item that the document covers. Where
    windows match at several places, the shift that explains most words counts."""
    def reach(s: Column) -> Column:
        covered = F.array_distinct(F.flatten(F.transform(s["places"], lambda i: F.sequence(
            i, F.least(i + window, F.size(theirs)) - 1))))
        return once(covered, lambda words: F.struct(
            (-F.size(words) - F.size(F.filter(words, lambda j: F.get(theirs, j) == F.get(ours, j + s["shift"])))).alias("rank"),
            s["shift"].alias("shift"), words.alias("words")))

    return once(F.array_sort(F.transform(shifts, reach)), lambda ranked: F.filter(
        F.transform(theirs, lambda word, j: F.struct(word.alias("theirs"), F.get(
            ours, j + F.get(F.filter(ranked, lambda s: F.array_contains(s["words"], j)), F.lit(0))["shift"]).alias("ours"))),
        lambda pair: pair["ours"].isNotNull()))


def _agreed(slots: Column) -> Column:
    """How many slots have the value that most often stands for theirs."""
    def most(value: Column) -> Column:
        return once(F.transform(F.filter(slots, lambda s: s["theirs"] == value), lambda s: s["ours"]), lambda found: F.array_max(
            F.transform(found, lambda one: F.size(F.filter(found, lambda other: other == one)))))

    return F.aggregate(F.array_distinct(F.transform(slots, lambda s: s["theirs"])), F.lit(0), lambda n, value: n + most(value))


def _short_items(rows: DataFrame, items: DataFrame, window: int, broadcast_rows: int) -> DataFrame:
    """(id, text_key, item) where a document has all words of an item shorter than a window, in order."""
    short = items.filter(F.size("tokens") < window)
    sizes = [r[0] for r in short.select(F.size("tokens")).distinct().collect()]

    words = F.transform("tokens", lambda w: F.xxhash64(_value(w))).alias("words")
    # Missing words don't change a hash, so a whole short item has that of a window of its own length.
    wanted = short.select("item", words).select("item", _window_hashes(F.col("words"), window)[0].alias("hash"))
    none = F.array().cast("array<bigint>")
    runs = F.array_distinct(F.concat(*[F.when(
        (F.size("words") == n) | (F.lit(n) >= LEAST_WORDS), _window_hashes(F.col("words"), n)).otherwise(none) for n in sizes]))
    return rows.select("id", "text_key", words).select("id", "text_key", F.explode(runs).alias("hash")).join(
        _small(wanted, broadcast_rows), "hash").select("id", "text_key", "item")


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", window: int = 5, least_share: float = 0.5,
                 least_consistency: float = 0.8, broadcast_rows: int = 500_000) -> DataFrame:
    """(id, text_key, item, share, verbatim): which documents contain which
    items. ``text_key`` is the hash of the document's text."""
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    tokens = template_values(F.col("text")).alias("tokens")
    items = store_table(benchmark.select(F.col(item_col).alias("item"), F.xxhash64(item_text_col).alias("item_key"),
                                         F.col(item_text_col).alias("text")).distinct().select("item", "item_key", tokens)
                        .filter(F.size("tokens") > 0), "benchmark-words")
    windows = F.greatest(F.size("tokens") - window, F.lit(0)) + 1
    wanted = store_table(_windows(items.withColumn("windows", windows), ["item", "item_key", "windows"], window)
                         .withColumnRenamed("place", "item_place"), "benchmark-windows")

    # Copies of an item differ in their shift, the place in the document less that in the item.
    # Words put in or left out change it a little, so near shifts are taken together, in cells that overlap by half.
    key = ["id", "text_key", "item", "item_key", "windows"]
    cell = F.floor(F.col("shift") / F.ceil(F.col("windows") / 2))
    found = F.size(F.array_distinct(F.flatten("shifts.places")))
    candidates = store_table(
        _windows(rows.select("id", "text_key", tokens), ["id", "text_key"], window)
        .join(_small(wanted, broadcast_rows), "hash")
        .groupBy(*key, (F.col("place") - F.col("item_place")).alias("shift")).agg(F.collect_set("item_place").alias("places"))
        .select(*key, "shift", "places", F.explode(F.array(cell - 1, cell)).alias("cell"))
        .groupBy(*key, "cell").agg(F.collect_list(F.struct("shift", "places")).alias("shifts"))
        .withColumn("found", found).withColumn("share", F.col("found") / F.col("windows"))
        .filter((F.col("share") >= least_share) & (F.col("found") >= F.least("windows", F.lit(2)))), "leak-candidates")

    suspects = _small(candidates.select(F.col("id").alias("_id"), F.col("text_key").alias("_key")).distinct(), broadcast_rows)
    same_text = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    texts = rows.join(suspects, same_text, "left_semi").distinct().select(
        F.col("id").alias("_id"), F.col("text_key").alias("_key"), tokens.alias("ours"))
    theirs = items.select("item_key", F.col("tokens").alias("theirs")).dropDuplicates(["item_key"])
    pairs = store_table(candidates.join(theirs, "item_key").join(texts, same_text).select(
        "id", "text_key", "item", "share", F.exists("theirs", lambda w: w.startswith(MARK)).alias("has_slots"),
        _paired(F.col("theirs"), F.col("ours"), F.col("shifts"), window).alias("pairs")), "leak-words")
    slots = F.transform(F.filter("pairs", lambda p: p["theirs"].startswith(MARK)), lambda p: F.struct(
        _value(p["theirs"]).alias("theirs"), _value(p["ours"]).alias("ours")))
    judged = pairs.select("*", once(slots, lambda s: F.struct(
        F.size(s).alias("slots"), _agreed(s).alias("agreed"),
        F.forall(s, lambda p: p["theirs"] == p["ours"]).alias("verbatim"))).alias("fit")).select("*", "fit.*")
    # Placeholders alone match anything, so without a common word the values must be the same.
    leaks = judged.filter(
        (F.col("agreed") >= least_consistency * F.col("slots")) & (~F.col("has_slots") | (F.col("slots") > 0))
        & (F.col("verbatim") | (F.col("slots") < F.size("pairs")))).select("id", "text_key", "item", "share", "verbatim")
    if not items.filter(F.size("tokens") < window).isEmpty():
        short = _short_items(rows.select("id", "text_key", tokens), items, window, broadcast_rows)
        leaks = leaks.unionByName(short.select("*", F.lit(1.0).alias("share"), F.lit(True).alias("verbatim")))
    return leaks.groupBy(
        "id", "text_key", "item").agg(F.max("share").alias("share"), F.max("verbatim").alias("verbatim"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that contain no benchmark item."""
    leaks = store_table(leaked_items(docs, benchmark, id_col, text_col).select(
        F.col("id").alias("_id"), F.col("text_key").alias("_key")).distinct(), "leaks")
    return docs.join(leaks, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_key")), "left_anti")
