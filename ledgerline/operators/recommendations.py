"""Products that a customer hasn't bought yet but is likely to buy.

What customers share is learned as links between products: of those who bought
one, the share who bought the other too. Active customers buy more of everything, which
makes every pair a little more frequent than chance would, so a pair is a link only if it is
clearly above the average of all pairs. A customer's score for a product starts from the share
of all customers who bought it. Each link to something they bought adds what its share has
above that, all taken as independent reasons to buy. Where purchases have no pattern, that
leaves the best sellers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.keys import dense_keys
from ledgerline.operators.baskets import product_pairs
from ledgerline.session import store_table

#: Standard deviations by which a link exceeds the customers expected to buy both.
CLEARLY_ABOVE = 4


def product_links(purchases: DataFrame, min_support: float = 0.001, strongest: int = 50) -> DataFrame:
    """(bought, productid, share, overall): the ``strongest`` links of each product, from
    (customerid, productid) rows. ``share`` is of those who bought the first product, ``overall`` of
    all customers. Both products were bought by at least ``min_support`` of them."""
    pairs = store_table(product_pairs(purchases.withColumnRenamed("customerid", "transactionid"), min_support).withColumn(
        "by_chance", F.col("orders_together") / F.col("lift")), "bought-by-the-same")
    usual = pairs.agg(F.sum("orders_together") / F.sum("by_chance")).first()[0] or 1.0
    expected = F.col("by_chance") * usual
    linked = pairs.filter(F.col("orders_together") > expected + CLEARLY_ABOVE * F.sqrt(expected))
    both = [linked.select(F.col(f"product_{a}").alias("bought"), F.col(f"product_{b}").alias("productid"),
                          (F.col("orders_together") / F.col(f"orders_{a}")).alias("share"),
                          (F.col("by_chance") / F.col(f"orders_{a}")).alias("overall")) for a, b in ("ab", "ba")]
    order = Window.partitionBy("bought").orderBy(F.desc("share"), "productid")
    return both[0].union(both[1]).withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= strongest).drop("_place")


def recommend(purchases: DataFrame, customers: DataFrame, catalogue: DataFrame, count: int = 10,
              min_support: float = 0.001) -> DataFrame:
    """(customerid, rank, productid, score, because_of) for every customer.

    ``purchases`` has (customerid, productid) rows, repeats allowed; only products of the
    ``catalogue`` are recommended. ``because_of`` is the bought product with the strongest link,
    NULL for a best seller. A customer gets fewer than ``count`` products only after buying nearly all.
    """
    bought = store_table(purchases.select("customerid", "productid").dropna().distinct(), "purchases")
    buyers = bought.select("customerid").distinct().count()
    offered = catalogue.select("productid").distinct()
    popular = dense_keys(
        bought.join(offered, "productid", "left_semi").groupBy("productid").agg(F.count(F.lit(1)).alias("buyers"))
        .withColumn("_rest", -F.col("buyers")), ["_rest", "productid"], "place").select(
        "place", "productid", (F.col("buyers") / F.lit(buyers)).alias("overall"))

    # So many best sellers that enough are left without those already bought.
    people = customers.select("customerid").distinct().join(
        bought.groupBy("customerid").agg(F.count(F.lit(1)).alias("held")), "customerid", "left")
    places = F.sequence(F.lit(1).cast("long"), F.coalesce("held", F.lit(0)) + count)
    best_sellers = people.select("customerid", F.explode(places).alias("place")).join(popular, "place").drop("place")
    linked = bought.join(people, "customerid", "left_semi").withColumnRenamed("productid", "bought").join(
        product_links(bought, min_support).join(offered, "productid", "left_semi"), "bought").select(
        "customerid", "productid", "overall", F.struct("share", "bought").alias("link"))

    added = F.greatest(F.col("link.share") - F.col("overall"), F.lit(0.0))
    not_bought = (1 - F.max("overall")) * F.exp(F.coalesce(F.sum(F.log1p(-F.least(added, F.lit(0.999)))), F.lit(0.0)))
    scored = best_sellers.unionByName(linked, allowMissingColumns=True).groupBy("customerid", "productid").agg(
        F.round(1 - not_bought, 9).alias("score"), F.max("link")["bought"].alias("because_of")).join(
        bought, ["customerid", "productid"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customerid").orderBy(F.desc("score"), "productid"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= count).select(
        "customerid", "rank", "productid", "score", "because_of")
