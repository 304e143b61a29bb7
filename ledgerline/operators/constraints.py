"""Production table constraints checked against delivered rows.

The production tables declare NOT NULL columns, primary keys, a unique e-mail,
length limits and value checks. Databases abort a load on the first
violation; here every rule is counted in one aggregate per table so a load can
be accepted or rejected as a whole before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = {
    "customers": ["customerid", "firstname", "lastname", "email", "registrationdate"],
    "products": ["productid", "productname", "category", "price", "cost"],
    "transactions": ["transactionid", "customerid", "transactiondate", "paymentmethod", "totalamount"],
    "transactionitems": ["itemid", "transactionid", "productid", "quantity", "unitprice",
                         "discountpercentage", "linetotal"],
}
PRIMARY_KEY = {"customers": "customerid", "products": "productid", "transactions": "transactionid",
               "transactionitems": "itemid"}
UNIQUE = {"customers": ["email"]}
# Maximum length in characters of the production text columns.
MAX_LENGTH = {
    "customers": {"customerid": 20, "phone": 20, "agegroup": 50, "email": 255, "firstname": 100,
                  "lastname": 100, "city": 100, "state": 100, "country": 100},
    "products": {"productid": 20, "productname": 255, "category": 100, "subcategory": 100,
                 "brand": 100, "supplierid": 20},
    "transactions": {"transactionid": 20, "customerid": 20, "paymentmethod": 50},
    "transactionitems": {"itemid": 20, "transactionid": 20, "productid": 20},
}


def _value_rules(table: str) -> dict[str, Column]:
    def outside(c: str, lo: int, hi: int) -> Column:
        return (F.col(c) < lo) | (F.col(c) > hi)

    rules = {
        "products": {"price": F.col("price") < 0, "cost": F.col("cost") < 0,
                     "stockquantity": F.col("stockquantity") < 0},
        "transactions": {"totalamount": F.col("totalamount") <= 0},
        "transactionitems": {"unitprice": F.col("unitprice") < 0, "quantity": F.col("quantity") <= 0,
                             "linetotal": F.col("linetotal") <= 0,
                             "discountpercentage": outside("discountpercentage", 0, 100)},
    }
    return rules.get(table, {})


def constraint_violations(df: DataFrame, table: str) -> DataFrame:
    """(table_name, rule, column_name, violations) for every rule of ``table``;
    zero counts included. NULL passes every rule but not_null."""
    aggs, labels = [], []
    for c in NOT_NULL[table]:
        aggs.append(F.count_if(F.col(c).isNull()))
        labels.append(("not_null", c))
    key = PRIMARY_KEY[table]
    aggs.append(F.count(key) - F.count_distinct(key))
    labels.append(("primary_key", key))
    for c in UNIQUE.get(table, []):
        aggs.append(F.count(c) - F.count_distinct(c))
        labels.append(("unique", c))
    for c, limit in MAX_LENGTH[table].items():
        aggs.append(F.count_if(F.char_length(F.col(c)) > limit))
        labels.append(("max_length", c))
    for c, rule in _value_rules(table).items():
        aggs.append(F.count_if(rule))
        labels.append(("check", c))
    row = df.agg(*[a.cast("bigint").alias(f"v{i}") for i, a in enumerate(aggs)])
    entries = F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"), F.lit(c).alias("column_name"),
                 F.col(f"v{i}").alias("violations"))
        for i, (r, c) in enumerate(labels)
    ])
    return row.select(F.inline(entries))


def violation_totals(violations: DataFrame) -> DataFrame:
    return violations.groupBy("table_name").agg(F.sum("violations").cast("bigint").alias("violations"))
