"""Single values and stored tables with hand-worked answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.text import is_clock_time, title_case
from ledgerline.operators.warehouse import sales_orders
from ledgerline.sources.store import TableStore


def test_title_case_twice_changes_nothing(spark):
    names = spark.createDataFrame([("D\u0130LARA",), ("o'neil-smith",), ("",), (None,)], "name string")
    once = names.withColumn("name", title_case("name"))
    assert [r.name for r in once.collect()] == ["Di\u0307lara", "O'Neil-Smith", "", None]
    assert once.withColumn("name", title_case("name")).collect() == once.collect()


def test_clock_time_takes_no_line_break(spark):
    times = spark.createDataFrame([("10:00:00",), ("10:00:00\n",), ("24:00:00",)], "t string")
    assert [r.ok for r in times.select(is_clock_time("t").alias("ok")).collect()] == [True, False, False]


def test_a_table_left_out_of_a_load_stays_readable(spark, scratch):
    store = TableStore(spark, scratch)
    with pytest.raises(FileNotFoundError):
        store.read("a")
    store.publish({"a": spark.range(1), "b": spark.range(2)})
    store.publish({"b": spark.range(3)})
    assert store.read("a").count() == 1 and store.read("b").count() == 3


def test_orders_of_a_hot_customer_are_split(spark):
    """Broadcasts off and one customer with a third of all orders."""
    orders = spark.range(9000).select(
        F.format_string("T%05d", "id").alias("orderid"), F.lit("2024-05-01").cast("date").alias("orderdate"),
        F.when(F.col("id") % 3 == 0, "C0").otherwise(F.format_string("C%d", F.col("id") % 500)).alias("customerid"),
        F.col("id").alias("orderkey"))
    customers = spark.range(400).select(F.format_string("C%d", "id").alias("customerid"), F.lit(True).alias("iscurrent"),
                                        F.col("id").alias("customerkey"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = sales_orders(orders, customers)
        by_task = found.filter("customerid = 'C0'").groupBy(F.spark_partition_id()).count().collect()
        assert found.count() == orders.join(customers, "customerid").count() == found.select("orderid").distinct().count()
        assert len(by_task) > 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_mean_unit_price_rounds_the_exact_mean(spark):
    # 0.10 / 3 three times and 0.04 / 1 have the mean 0.035.
    lines = spark.createDataFrame([("0.10", 3)] * 3 + [("0.04", 1), ("9.00", 0)], "t string, n int").withColumn(
        "t", F.col("t").cast("decimal(12,2)"))
    assert str(lines.agg(money.mean_ratio("t", "n")).first()[0]) == "0.04"
    assert lines.filter("n = 0").agg(money.mean_ratio("t", "n")).first()[0] is None


def test_title_case_of_plain_words_is_not_split(spark):
    words = ["zelhe", "GAURGA", "mc donald", "d'arc", "éMILE", "a1b", "x", ""]
    got = spark.createDataFrame([(w,) for w in words], "w string").select(title_case("w").alias("w"))
    assert [r.w for r in got.collect()] == ["Zelhe", "Gaurga", "Mc Donald", "D'Arc", "Émile", "A1B", "X", ""]
