"""Current versions of delivered rows.

Staging files carry every delivered version of a record, stamped with
``loaded_at``. The current version of a record is the one with the greatest
``loaded_at`` for its id; rows equal in id and ``loaded_at`` are copies.

Both directions rank the versions of each id with ``row_number`` and keep the
first. Spark plans a filter on ``row_number() = 1`` as a partial group limit
on each map task before the shuffle, so an id delivered millions of times is
cut to one row per task locally and never lands whole on one task; the
ranking sorts rather than buffering whole rows in an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """One row per ``key``: the first row in ``order``."""
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")


def _pick_version(df: DataFrame, key: str, version: str, newest: bool) -> DataFrame:
    # Rows equal in key and version are copies, so the version alone decides.
    # Ordering by nothing else lets Catalyst read only the columns a caller
    # uses.
    return first_per_key(df, key, [F.desc(version) if newest else F.asc(version)])


def latest_by_key(df: DataFrame, key: str, version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``."""
    return _pick_version(df, key, version, newest=True)


def earliest_by_key(df: DataFrame, key: str, version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the smallest ``version``."""
    return _pick_version(df, key, version, newest=False)


def current_customers(customers: DataFrame) -> DataFrame:
    """Latest delivered version of every customer (id as given, case and padding kept)."""
    return latest_by_key(customers, "customerid")


def current_products(products: DataFrame) -> DataFrame:
    return latest_by_key(products, "productid")


def current_transactions(transactions: DataFrame) -> DataFrame:
    return latest_by_key(transactions, "transactionid")


def distinct_items(items: DataFrame) -> DataFrame:
    """Line items with exact repeats removed: one row per ``itemid``.

    Rows equal in ``itemid`` are copies, so grouping by the item's text
    columns and taking the maximum of its fixed-width ones gives one row per
    item. All aggregation buffers are fixed-width, so Spark uses hash
    aggregation with map-side combining, and the values a caller does not use
    are pruned from the scan."""
    text = ["itemid", "transactionid", "productid"]
    rest = [c for c in items.columns if c not in text]
    return items.groupBy(*text).agg(*[F.max(c).alias(c) for c in rest]).select(*items.columns)


def insert_if_absent(target: DataFrame, incoming: DataFrame, key: str,
                     version: str | None = "loaded_at") -> DataFrame:
    """Rows of ``incoming`` whose key is not yet in ``target``, one per key
    (the earliest ``version`` when a key arrives more than once). Existing
    target rows always win; appending the result to the target is the
    insert-if-absent load, and running it again adds nothing."""
    first = earliest_by_key(incoming, key, version) if version else incoming.dropDuplicates([key])
    return first.join(target.select(key), key, "left_anti")
