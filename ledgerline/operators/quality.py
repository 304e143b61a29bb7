"""Data quality checks over the staging tables and the star schema.

Row-level rules for one table are evaluated as conditional counts inside a
single aggregate, so each table is scanned once per check family. Orphan
checks first count child rows per foreign key value (combined on the map
side, so a very common key is reduced before the shuffle) and then anti-join
the distinct keys with the parent keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mandatory staging columns per production table.
MANDATORY_COLUMNS = {
    "customers": ["customerid", "firstname", "lastname", "email", "registrationdate"],
    "products": ["productid", "productname", "category", "price", "cost"],
    "transactions": ["transactionid", "customerid", "transactiondate", "paymentmethod"],
    "transactionitems": ["itemid", "transactionid", "productid", "quantity", "unitprice", "linetotal"],
}

PRIMARY_KEYS = {
    "customers": "customerid",
    "products": "productid",
    "transactions": "transactionid",
    "transactionitems": "itemid",
}

GRADES = [(95, "A"), (85, "B"), (70, "C"), (50, "D")]


def _unpivot(row: DataFrame, pairs: list[tuple[str, str]], names: tuple[str, str, str]) -> DataFrame:
    """Turn a one-row frame of counts into (label1, label2, value) rows."""
    entries = F.array(*[
        F.struct(F.lit(a).alias(names[0]), F.lit(b).alias(names[1]),
                 F.col(f"`{a}.{b}`").cast("bigint").alias(names[2]))
        for a, b in pairs
    ])
    return row.select(F.inline(entries))


def dq_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every mandatory column (empty text is not NULL)."""
    parts = []
    for table, cols in MANDATORY_COLUMNS.items():
        counts = tables[table].agg(*[
            F.count_if(F.col(c).isNull()).alias(f"{table}.{c}") for c in cols])
        parts.append(_unpivot(counts, [(table, c) for c in cols],
                              ("table_name", "column_name", "null_count")))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """The key values seen in more than one row, with their row counts; their
    number is the duplicate count (key values, not surplus rows)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)


def dq_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, key in PRIMARY_KEYS.items():
        dup = duplicate_keys(tables[table], key)
        parts.append(dup.agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_keys"))
                     .select(F.lit(table).alias("table_name"), "duplicate_keys"))
    return _union(parts)


def orphan_count(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One-row frame: child rows whose foreign key is NULL or matches no parent key."""
    per_key = child.groupBy(F.col(fk).alias("_fk")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(pk).alias("_fk"))
    missing = per_key.join(parents, (per_key["_fk"] == parents["_fk"]), "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphans"))


def orphan_checks(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame]]:
    return [
        ("transactions_customers",
         orphan_count(tables["transactions"], "customerid", tables["customers"], "customerid")),
        ("items_transactions",
         orphan_count(tables["transactionitems"], "transactionid", tables["transactions"], "transactionid")),
        ("items_products",
         orphan_count(tables["transactionitems"], "productid", tables["products"], "productid")),
    ]


def dq_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    checks = orphan_checks(tables)
    rows = [df.select(F.lit(name).alias("check_name"), "orphans") for name, df in checks]
    counts = _union(rows)
    total = counts.agg(F.sum("orphans").cast("bigint").alias("orphans")).select(
        F.lit("total").alias("check_name"), "orphans")
    return counts.unionByName(total)


def dq_integrity_gate(tables: dict[str, DataFrame]) -> DataFrame:
    """The three orphan counts, their total and an all-or-nothing score."""
    (_, t), (_, it), (_, ip) = orphan_checks(tables)
    one = tables["customers"].sparkSession.range(1)
    row = one.select(
        t.select("orphans").scalar().alias("orphan_transactions"),
        it.select("orphans").scalar().alias("orphan_items_transactions"),
        ip.select("orphans").scalar().alias("orphan_items_products"),
    )
    total = F.col("orphan_transactions") + F.col("orphan_items_transactions") + F.col("orphan_items_products")
    return row.select(
        "orphan_transactions", "orphan_items_transactions", "orphan_items_products",
        total.cast("bigint").alias("total_orphans"),
        F.when(total == 0, F.lit(100)).otherwise(F.lit(0)).cast("int").alias("data_quality_score"),
    )


def product_range_rule() -> Column:
    return (F.col("price") < 0) | (F.col("cost") < 0) | (F.col("cost") > F.col("price"))


def item_range_rule() -> Column:
    d = F.col("discountpercentage")
    return ((F.col("quantity") <= 0) | (F.col("unitprice") < 0) | (d < 0) | (d > 100)
            | (F.col("linetotal") <= 0))


def dq_product_ranges(products: DataFrame) -> DataFrame:
    """Product rows with negative money or cost above price, each counted once."""
    return products.agg(F.count_if(product_range_rule()).cast("bigint").alias("violations"))


def dq_item_ranges(items: DataFrame) -> DataFrame:
    return items.agg(F.count_if(item_range_rule()).cast("bigint").alias("violations"))


def dq_fact_orphans(fact: DataFrame, dim_customers: DataFrame, dim_orders: DataFrame,
                    dim_date: DataFrame) -> DataFrame:
    """Fact rows lacking a current customer, an order or a calendar day."""
    def missing(key: str, dim: DataFrame) -> DataFrame:
        per_key = fact.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        keys = dim.select(F.col(key).alias("_k"))
        return per_key.join(keys, "_k", "left_anti").agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n"))

    c = missing("customerkey", dim_customers.filter(F.col("iscurrent")))
    o = missing("orderkey", dim_orders)
    d = missing("datekey", dim_date)
    row = fact.sparkSession.range(1).select(
        c.select("n").scalar().alias("missing_customer"),
        o.select("n").scalar().alias("missing_order"),
        d.select("n").scalar().alias("missing_date"),
    )
    return row.withColumn(
        "total", (F.col("missing_customer") + F.col("missing_order") + F.col("missing_date")).cast("bigint"))


def dq_fact_ranges(fact: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Fact rows with non-positive quantity or price, or an amount more than
    ``tolerance`` away from quantity x price."""
    diff = F.abs(F.col("totalamount") - F.col("quantity") * F.col("unitprice"))
    return fact.agg(
        F.count_if(F.col("quantity") <= 0).cast("bigint").alias("negative_quantity"),
        F.count_if(F.col("unitprice") <= 0).cast("bigint").alias("negative_price"),
        F.count_if(diff > F.lit(tolerance).cast("decimal(10,2)")).cast("bigint").alias("total_mismatch"),
    )


def quality_score(orphans: Column, nulls: Column, ranges: Column, duplicates: Column) -> Column:
    """100 - min(2 x orphans, 40) - min(0.5 x nulls, 30) - min(0.5 x ranges, 20)
    - min(duplicates, 10), at least 0. Uses counts, not rates."""
    penalty = (
        F.least(orphans.cast("double") * 2, F.lit(40.0))
        + F.least(nulls.cast("double") * 0.5, F.lit(30.0))
        + F.least(ranges.cast("double") * 0.5, F.lit(20.0))
        + F.least(duplicates.cast("double"), F.lit(10.0))
    )
    return F.greatest(F.lit(100.0) - penalty, F.lit(0.0))


def grade(score: Column) -> Column:
    out = F.lit("F")
    for threshold, letter in reversed(GRADES):
        out = F.when(score >= threshold, letter).otherwise(out)
    return out


def dq_score(family_totals: DataFrame) -> DataFrame:
    """One row with the four penalised counts and the score, from a frame of
    (family, total) rows: families 'orphans', 'fact_orphans', 'nulls',
    'product_ranges', 'item_ranges', 'fact_ranges' and 'duplicates'."""
    f = F.col("family")
    t = F.col("total")

    def total(*families: str) -> Column:
        return F.coalesce(F.sum(F.when(f.isin(*families), t)), F.lit(0)).cast("bigint")

    counts = family_totals.agg(
        total("orphans", "fact_orphans").alias("orphans"),
        total("nulls").alias("nulls"),
        total("product_ranges", "item_ranges", "fact_ranges").alias("ranges"),
        total("duplicates").alias("duplicates"),
    )
    return counts.withColumn(
        "score", quality_score(F.col("orphans"), F.col("nulls"), F.col("ranges"), F.col("duplicates")))


def family_totals(tables: dict[str, DataFrame], star: dict[str, DataFrame] | None) -> DataFrame:
    """(family, total) per check family; the two warehouse families only when
    the star is given."""
    parts = [
        dq_nulls(tables).agg(F.sum("null_count").alias("total")).select(F.lit("nulls").alias("family"), "total"),
        dq_duplicates(tables).agg(F.sum("duplicate_keys").alias("total")).select(F.lit("duplicates").alias("family"), "total"),
        dq_orphans(tables).filter(F.col("check_name") == "total").select(F.lit("orphans").alias("family"), F.col("orphans").alias("total")),
        dq_product_ranges(tables["products"]).select(F.lit("product_ranges").alias("family"), F.col("violations").alias("total")),
        dq_item_ranges(tables["transactionitems"]).select(F.lit("item_ranges").alias("family"), F.col("violations").alias("total")),
    ]
    if star is not None:
        parts.append(
            dq_fact_orphans(star["fact"], star["dim_customers"], star["dim_orders"], star["dim_date"])
            .select(F.lit("fact_orphans").alias("family"), F.col("total")))
        parts.append(
            dq_fact_ranges(star["fact"]).select(
                F.lit("fact_ranges").alias("family"),
                (F.col("negative_quantity") + F.col("negative_price") + F.col("total_mismatch")).alias("total")))
    return _union([p.select("family", F.col("total").cast("bigint").alias("total")) for p in parts])


def quality_report(totals: DataFrame) -> DataFrame:
    """Per family: total, passed/failed, and the overall score and grade."""
    score = dq_score(totals).select("score").scalar()
    return totals.select(
        "family", "total",
        F.when(F.col("total") == 0, "passed").otherwise("failed").alias("status"),
        score.alias("quality_score"),
        grade(score).alias("grade"),
    )
