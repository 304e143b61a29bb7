"""Credentials in texts, with weak parts linked into whole ones.

Strong patterns are reported wherever they stand: a value assigned to a name
like ``password`` (assign), a cloud access key id (access) and a long run of
hex digits (hex). A user name (account), a random-looking string (opaque) or a
URL with a scheme (endpoint) proves nothing by itself. Such a weak part is
reported only when the parts that complete it stand within ``reach`` characters
in the same text:

* an account needs a secret (assign, hex or opaque);
* an opaque string needs an identifier (access or account);
* an endpoint needs both.

The link is an interval join on the gap between two parts. Each text is cut into
cells as wide as the reach, and a part belongs to every cell it covers. A cell
keeps the least start and greatest end of each role, so a weak part meets one
row for each role it needs in the cells it covers and those beside them, however
many parts crowd together. The test is still exact: parts too far to the left
and to the right of a weak part are never in one cell.

Everything runs as DataFrame functions. NULL texts count as empty. Repeated
rows each get the same result; texts never travel, only the spans do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.spans import once
from ledgerline.session import store_table

#: Kinds in the order of the report.
STRONG = ["assign", "access", "hex"]
WEAK = ["account", "opaque", "endpoint"]
KINDS = [*STRONG, *WEAK]

PATTERNS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "account": r"""(?i:\b(user(?:name)?|login|account|client_?id))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""",
    "opaque": r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40,}={0,2}",
    "endpoint": r"""\b(?:https?|ftps?|s3|jdbc:[a-z]+|amqps?|postgresql|postgres|mysql|mongodb|redis)://[^\s"'<>]+""",
}
#: Least length of the value in the second group.
LEAST_VALUE = {"assign": 12, "account": 3}

#: Matches whose offsets are summed up at a time.
BLOCK = 200

ROLE = {"assign": "secret", "hex": "secret", "opaque": "secret", "access": "identifier", "account": "identifier",
        "endpoint": "endpoint"}
NEEDS = {"account": ["secret"], "opaque": ["identifier"], "endpoint": ["identifier", "secret"]}


def _matches(text: Column, kind: str) -> Column:
    return F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))


def _blocks(steps: Column) -> Column:
    """The steps in blocks, each with the offset at which it begins. Appending
    to an array copies it, so only short arrays are built one by one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))

    def begin(state: Column, block: Column) -> Column:
        return F.struct(F.aggregate(block, state["at"], lambda at, step: at + step["gap"] + step["size"]).alias("at"),
                        F.concat(state["starts"], F.array(state["at"])).alias("starts"))

    cut = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int")),
                      lambda i: F.slice(steps, i * BLOCK + 1, BLOCK))
    return once(cut, lambda blocks: F.zip_with(
        blocks, F.aggregate(blocks, start, begin)["starts"], lambda block, at: F.struct(block.alias("steps"), at.alias("at"))))


def _located(text: Column, matches: Column, kind: str) -> Column:
    """Spans of the matches: the text between them gives their offsets."""
    gaps = F.slice(F.split(text, PATTERNS[kind], -1), F.lit(1), F.size(matches))
    empty = F.array().cast("array<struct<kind:string, start:int, end:int, value:int>>")

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + step["size"]
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def located(block: Column) -> Column:
        return F.aggregate(block["steps"], F.struct(block["at"].alias("at"), empty.alias("spans")), add)["spans"]

    least = LEAST_VALUE.get(kind)
    value = (lambda m: F.length(F.regexp_extract(m, PATTERNS[kind], 2))) if least else F.length
    steps = F.zip_with(gaps, matches, lambda gap, m: F.struct(
        F.length(gap).alias("gap"), F.length(m).alias("size"), value(m).alias("value")))
    spans = F.flatten(F.transform(once(steps, _blocks), located))
    kept = F.filter(spans, lambda s: s["value"] >= (least or 1))
    return F.when(F.size(matches) > 0, F.transform(kept, lambda s: F.struct(s["kind"], s["start"], s["end"])))


def candidate_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text_key, spans): strong and weak candidates of every row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "id", text.alias("text"), F.xxhash64(text).alias("text_key"), *[_matches(text, kind).alias(kind) for kind in KINDS])
    none = F.array().cast("array<struct<kind:string, start:int, end:int>>")
    return found.select("id", "text_key", F.concat(*[
        F.coalesce(_located(F.col("text"), F.col(kind), kind), none) for kind in KINDS]).alias("spans"))


def _by_kind(values: dict, kind: Column) -> Column:
    pairs = [F.when(kind == k, F.lit(v)) for k, v in values.items()]
    return F.coalesce(*pairs)


def linked_parts(parts: DataFrame, reach: int) -> DataFrame:
    """The weak rows of ``parts`` (id, text_key, kind, start, end) that have
    every role they need within ``reach``."""
    first_cell, last_cell = F.floor(F.col("start") / reach), F.floor(F.col("end") / reach)
    covered = parts.select("*", _by_kind(ROLE, F.col("kind")).alias("role"), F.explode(F.sequence(first_cell, last_cell)).alias("cell"))
    cells = store_table(covered.groupBy("id", "text_key", "role", "cell").agg(
        F.min("start").alias("first"), F.max("end").alias("last")), "credential-cells")
    wanted = (
        parts.filter(F.col("kind").isin(WEAK))
        .withColumn("needs", _by_kind(NEEDS, F.col("kind")))
        .select("*", F.explode("needs").alias("role"))
        .select("*", F.explode(F.sequence(first_cell - 1, last_cell + 1)).alias("cell")))
    near = (F.col("first") - F.col("end") <= reach) & (F.col("start") - F.col("last") <= reach)
    same = [wanted[c].eqNullSafe(cells[c]) for c in ("id", "text_key", "role", "cell")]
    return (
        wanted.join(cells, [*same, near])
        .groupBy(*[wanted[c] for c in ("id", "text_key", "kind", "start", "end")], F.size("needs").alias("needed"))
        .agg(F.count_distinct(wanted["role"]).alias("met"))
        .filter(F.col("met") == F.col("needed")).drop("met", "needed"))


def scan_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 300) -> DataFrame:
    """(id, spans) of every row; spans are ordered by start, then kind."""
    found = store_table(candidate_spans(docs, id_col, text_col), "credential-candidates")
    parts = found.select("id", "text_key", F.inline("spans")).distinct()
    linked = linked_parts(parts, reach).groupBy(F.col("id").alias("linked_id"), F.col("text_key").alias("linked_key")).agg(
        F.collect_list(F.struct("kind", "start", "end")).alias("linked"))
    same = found["id"].eqNullSafe(F.col("linked_id")) & (found["text_key"] == F.col("linked_key"))
    strong = F.filter("spans", lambda s: s["kind"].isin(STRONG))
    none = F.array().cast(found.schema["spans"].dataType)
    ranked = F.transform(F.concat(strong, F.coalesce("linked", none)), lambda s: F.struct(
        s["start"].alias("start"), _by_kind({k: i for i, k in enumerate(KINDS)}, s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return found.join(linked, same, "left").select(
        F.col("id").alias(id_col),
        F.transform(F.array_sort(ranked), lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("spans"))
