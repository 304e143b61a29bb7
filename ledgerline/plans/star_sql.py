"""The sales star written as DuckDB SQL, used as an independent statement of
what the Spark plans in :mod:`ledgerline.plans.star` compute.

Tests run query SQL built from these pieces over the same Parquet tables
(registered as views under their table names) and compare the results with
the Spark DataFrames. Money is divided in whole cents with integer
arithmetic, as in :mod:`ledgerline.functions.money`, because DuckDB turns
decimal division into floating point.
"""

from __future__ import annotations

import math

# Characters Python's str.isspace() accepts, for the RE2 engine.
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}\x{0B}]"

CALENDAR_START = "2024-01-01"
#: A multiple of 1 to 30 and of 1,000.
CENT_PARTS = math.lcm(*range(1, 31), 1000)
CALENDAR_END = "2026-12-31"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def space_trim(x: str) -> str:
    return f"trim({x}, ' ')"


def title(x: str) -> str:
    return (
        f"array_to_string(list_transform(range(1, length({x}) + 1), lambda i: "
        f"CASE WHEN i = 1 OR NOT regexp_matches(substr({x}, i - 1, 1), '\\p{{L}}') "
        f"THEN upper(substr({x}, i, 1)) ELSE lower(substr({x}, i, 1)) END), '')"
    )


def capitalise(x: str) -> str:
    s = strip(x)
    return f"(upper(substr({s}, 1, 1)) || lower(substr({s}, 2)))"


def _unit(places: int) -> str:
    return f"CAST('{1 / 10 ** places:.{places}f}' AS DECIMAL({places + 1},{places}))"


def round_div(total: str, n: str, scale: int = 2, places: int = 2, out: str = "DECIMAL(14,2)") -> str:
    """total / n rounded half away from zero, in integers."""
    c = f"CAST(({total}) * {10 ** scale} AS HUGEINT)"
    d = f"(CAST({n} AS HUGEINT) * {10 ** (scale - places)})"
    q = f"(sign({c}) * sign({d}) * ((2 * abs({c}) + abs({d})) // (2 * abs({d}))))"
    return f"CAST(CASE WHEN {d} <> 0 THEN CAST({q} AS DECIMAL(38,0)) * {_unit(places)} END AS {out})"


def round_ratio(num: str, den: str, num_scale: int = 2, den_scale: int = 2, factor: int = 1,
                places: int = 2, out: str = "DECIMAL(14,2)") -> str:
    n = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {10 ** (den_scale + places) * factor})"
    d = f"(CAST(({den}) * {10 ** den_scale} AS HUGEINT) * {10 ** num_scale})"
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    return f"CAST(CASE WHEN {d} <> 0 THEN CAST({q} AS DECIMAL(38,0)) * {_unit(places)} END AS {out})"


def money(x: str, out: str = "DECIMAL(14,2)") -> str:
    return f"CAST(round({x}, 2) AS {out})"


def mean_of_ratios(t: str = "totalamount", q: str = "quantity", out: str = "DECIMAL(14,2)") -> str:
    """Mean over rows with q <> 0 of t / q, rounded to cents. Ratios are summed
    in parts of a cent that every usual quantity divides."""
    c = f"CAST(({t}) * 100 AS HUGEINT)"
    ratio = (f"CASE WHEN {q} <> 0 THEN sign({c}) * sign({q}) * "
             f"((2 * abs({c}) * {CENT_PARTS} + abs({q})) // (2 * abs({q}))) END")
    s, n = f"sum({ratio})", f"count({ratio})"
    unit = CENT_PARTS
    return (f"CAST(CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((2 * abs({s}) + {n} * {unit}) // "
            f"(2 * {n} * {unit})) AS DECIMAL(38,0)) * {_unit(2)} END AS {out})")


def _nulls_first(cols: list[str]) -> str:
    return ", ".join(f"{c} NULLS FIRST" for c in cols)


CUSTOMER_ORDER = ["customerid", "firstname", "lastname", "email", "phone", "registrationdate",
                  "city", "state", "country", "agegroup"]
ORDER_ORDER = ["orderid", "customerid", "orderdate", "paymentmethod", "orderstatus"]

STAR_CTES = f"""
current_customers AS (
  SELECT * FROM stg_customers
  QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY loaded_at DESC) = 1),
cleansed_customers AS (
  SELECT {strip('customerid')} AS customerid, {title(strip('firstname'))} AS firstname,
         {title(strip('lastname'))} AS lastname, lower({strip('email')}) AS email, phone, registrationdate,
         {strip('city')} AS city, {strip('state')} AS state, {strip('country')} AS country,
         coalesce(agegroup, 'Unknown') AS agegroup
  FROM current_customers),
current_products AS (
  SELECT * FROM stg_products
  QUALIFY row_number() OVER (PARTITION BY productid ORDER BY loaded_at DESC) = 1),
floored_products AS (
  SELECT *, CASE WHEN price < 0 THEN 0 ELSE price END AS new_price FROM current_products),
cleansed_products AS (
  SELECT {strip('productid')} AS productid,
         coalesce({title(strip('productname'))}, 'Unknown Product') AS productname,
         {strip('category')} AS category, {strip('subcategory')} AS subcategory,
         CAST(new_price AS DECIMAL(10,2)) AS price,
         CAST(CASE WHEN least(cost, new_price) < 0 THEN 0 ELSE least(cost, new_price) END AS DECIMAL(10,2)) AS cost,
         {strip('brand')} AS brand, stockquantity, supplierid
  FROM floored_products),
product_catalogue AS (
  SELECT DISTINCT ON (productid) * FROM cleansed_products
  ORDER BY productid, {_nulls_first(['productname', 'category', 'subcategory', 'price', 'cost', 'brand', 'stockquantity', 'supplierid'])}),
conformed_customers AS (
  SELECT {space_trim('customerid')} AS customerid, {space_trim('firstname')} AS firstname,
         {space_trim('lastname')} AS lastname, lower({space_trim('email')}) AS email, {space_trim('phone')} AS phone,
         registrationdate, {space_trim('city')} AS city, {space_trim('state')} AS state,
         {space_trim('country')} AS country, agegroup
  FROM current_customers WHERE customerid IS NOT NULL),
conformed_products AS (
  SELECT {space_trim('productid')} AS productid, {space_trim('productname')} AS productname,
         {space_trim('category')} AS category, coalesce({space_trim('subcategory')}, 'Unknown') AS subcategory,
         price, cost, {space_trim('brand')} AS brand,
         CAST(CASE WHEN stockquantity IS NULL OR stockquantity < 0 THEN 0 ELSE stockquantity END AS INTEGER) AS stockquantity,
         {space_trim('supplierid')} AS supplierid
  FROM current_products WHERE productid IS NOT NULL),
current_tx AS (
  SELECT * FROM stg_transactions
  QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY loaded_at DESC) = 1),
conformed_tx AS (
  SELECT {space_trim('transactionid')} AS transactionid, {space_trim('customerid')} AS customerid, transactiondate,
         CASE WHEN regexp_full_match({space_trim('transactiontime')}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN {space_trim('transactiontime')} END AS transactiontime,
         upper({space_trim('paymentmethod')}) AS paymentmethod, {space_trim('shippingaddress')} AS shippingaddress,
         totalamount
  FROM current_tx WHERE totalamount > 0),
distinct_items AS (SELECT DISTINCT ON (itemid) * FROM stg_transaction_items),
conformed_items AS (
  SELECT {space_trim('itemid')} AS itemid, {space_trim('transactionid')} AS transactionid,
         {space_trim('productid')} AS productid,
         CAST(greatest(coalesce(quantity, 1), 1) AS INTEGER) AS quantity, unitprice,
         CAST(coalesce(greatest(least(discountpercentage, 100), 0), 100) AS DECIMAL(5,2)) AS discountpercentage,
         CAST(greatest(coalesce(linetotal, 0.01), 0.01) AS DECIMAL(12,2)) AS linetotal
  FROM distinct_items),
status_events AS (
  SELECT DISTINCT orderid, customerid, orderdate, {capitalise('orderstatus')} AS orderstatus, status_at
  FROM order_events WHERE orderstatus IS NOT NULL),
order_status AS (
  SELECT orderid, customerid, orderdate, orderstatus, status_at,
         count(*) OVER (PARTITION BY orderid) AS event_count
  FROM status_events
  QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY status_at DESC) = 1),
conformed_orders AS (
  SELECT transactionid AS orderid, customerid, transactiondate AS orderdate, paymentmethod
  FROM conformed_tx),
customer_lookup AS (
  SELECT DISTINCT ON (customerid) *,
         firstname || ' ' || lastname AS fullname
  FROM cleansed_customers ORDER BY customerid, {_nulls_first(CUSTOMER_ORDER[1:])}),
order_lookup AS (
  SELECT DISTINCT ON (orderid) * FROM conformed_orders
  ORDER BY orderid, {_nulls_first(['customerid', 'orderdate', 'paymentmethod'])}),
sales_orders AS (
  SELECT o.orderid, o.customerid, o.orderdate, o.paymentmethod,
         c.state, c.country, c.registrationdate, c.fullname
  FROM order_lookup o JOIN customer_lookup c ON o.customerid = c.customerid
  WHERE o.orderdate BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}'),
lines AS (
  SELECT i.itemid, i.transactionid AS orderid, i.productid, i.quantity, i.unitprice,
         CAST(i.discountpercentage / 100 AS DECIMAL(5,4)) AS discountpct, i.linetotal AS totalamount,
         o.customerid, o.orderdate, o.paymentmethod, o.state, o.country, o.registrationdate, o.fullname
  FROM conformed_items i JOIN sales_orders o ON i.transactionid = o.orderid),
order_measures AS (
  SELECT transactionid AS orderid, sum(quantity) AS quantity, sum(linetotal) AS linetotal, count(*) AS lines
  FROM conformed_items GROUP BY transactionid),
order_fact_base AS (
  SELECT m.orderid, o.customerid, o.orderdate, CAST(m.quantity AS INTEGER) AS quantity,
         {round_div('m.linetotal', 'm.quantity', out='DECIMAL(10,2)')} AS unitprice
  FROM order_measures m JOIN sales_orders o ON m.orderid = o.orderid),
order_fact AS (
  SELECT *, CAST(quantity * unitprice AS DECIMAL(12,2)) AS totalamount FROM order_fact_base),
dim_customers AS (
  SELECT row_number() OVER (ORDER BY {_nulls_first(CUSTOMER_ORDER)}) AS customerkey, *
  FROM cleansed_customers),
orders_with_status AS (
  SELECT o.*, s.orderstatus FROM conformed_orders o LEFT JOIN order_status s ON o.orderid = s.orderid),
dim_orders AS (
  SELECT row_number() OVER (ORDER BY {_nulls_first(ORDER_ORDER)}) AS orderkey, *
  FROM orders_with_status),
keyed_sales_orders AS (
  SELECT o.orderkey, o.orderid, o.orderstatus, o.orderdate, c.customerkey,
         CAST(datediff('day', DATE '{CALENDAR_START}', o.orderdate) + 1 AS BIGINT) AS datekey
  FROM (SELECT DISTINCT ON (orderid) * FROM dim_orders ORDER BY orderid, orderkey) o
  JOIN (SELECT DISTINCT ON (customerid) * FROM dim_customers ORDER BY customerid, customerkey) c
    ON o.customerid = c.customerid
  WHERE o.orderdate BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}'),
fact_orders AS (
  SELECT o.orderkey, o.customerkey, o.datekey, CAST(m.quantity AS INTEGER) AS quantity,
         {round_div('m.linetotal', 'm.quantity', out='DECIMAL(10,2)')} AS unitprice,
         CAST(CAST(m.quantity AS INTEGER) * {round_div('m.linetotal', 'm.quantity', out='DECIMAL(10,2)')} AS DECIMAL(12,2)) AS totalamount,
         o.orderstatus
  FROM order_measures m JOIN keyed_sales_orders o ON m.orderid = o.orderid),
fact_order_lines AS (
  SELECT i.itemid, o.orderkey, o.customerkey, o.datekey, i.productid, i.quantity, i.unitprice,
         CAST(i.discountpercentage / 100 AS DECIMAL(5,4)) AS discountpct, i.linetotal AS totalamount,
         o.orderstatus
  FROM conformed_items i JOIN keyed_sales_orders o ON i.transactionid = o.orderid)
"""


def with_star(body: str) -> str:
    """A full statement: the star CTEs, then ``body`` (which may start with
    further CTEs as ``, name AS (...)``)."""
    body = body.strip()
    if body.startswith(","):
        return f"WITH {STAR_CTES}{body}"
    return f"WITH {STAR_CTES}\n{body}"


def round1(x: str) -> str:
    """Round a double to one place half away from zero on its shortest
    decimal form, as Spark's ``round`` does."""
    return f"CAST(round(CAST({x} AS DECIMAL(38,10)), 1) AS DOUBLE)"


RUNS_CTE = """
steps AS (SELECT DISTINCT * FROM step_runs),
run_rollup AS (
  SELECT pipeline_id, run_id, min(start_time) AS start_time,
         arg_max(start_time + to_microseconds(CAST(duration_seconds * 1000000 AS BIGINT)), start_time) AS end_time,
         count(*) AS steps_executed, count(*) FILTER (WHERE status = 'failed') AS critical_issues,
         coalesce(list_sort(list(error) FILTER (WHERE error <> '')), []::VARCHAR[]) AS errors
  FROM steps GROUP BY pipeline_id, run_id),
runs AS (
  SELECT pipeline_id, run_id, start_time, end_time,
         (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS total_duration_seconds,
         steps_executed, CASE WHEN critical_issues > 0 THEN 'failed' ELSE 'success' END AS status,
         CASE WHEN critical_issues > 0 THEN 0 ELSE 100 END AS quality_score, critical_issues, errors
  FROM run_rollup),
recent AS (
  SELECT pipeline_id, run_id,
         CAST(row_number() OVER (PARTITION BY pipeline_id ORDER BY start_time DESC, run_id DESC) AS INTEGER) AS run_rank,
         start_time, status, total_duration_seconds
  FROM runs
  QUALIFY row_number() OVER (PARTITION BY pipeline_id ORDER BY start_time DESC, run_id DESC) <= 10),
latest AS (
  SELECT pipeline_id, run_id, start_time FROM runs
  QUALIFY row_number() OVER (PARTITION BY pipeline_id ORDER BY start_time DESC, run_id DESC) = 1),
staleness AS (
  SELECT pipeline_id, max(start_time) AS last_run,
         (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(max(start_time))) / 1e6 / 3600.0 AS hours
  FROM runs GROUP BY pipeline_id),
completeness AS (
  SELECT l.pipeline_id, l.run_id, coalesce(f.n, 0) AS analytics_files,
         CASE WHEN coalesce(f.n, 0) > 5 THEN 'ok' ELSE 'warning' END AS status
  FROM latest l LEFT JOIN (SELECT pipeline_id, run_id, count(DISTINCT query_name) AS n FROM report_outputs
                           GROUP BY pipeline_id, run_id) f
    ON l.pipeline_id = f.pipeline_id AND l.run_id = f.run_id),
anomaly_stats AS (
  SELECT pipeline_id, count(*) AS runs_, count(*) FILTER (WHERE status = 'success') AS ok_,
         avg(total_duration_seconds) FILTER (WHERE status = 'success') AS mean_,
         coalesce(stddev_samp(total_duration_seconds) FILTER (WHERE status = 'success'), 0.0) AS sd_,
         coalesce(max(total_duration_seconds) FILTER (WHERE run_rank = 1 AND status = 'success'), 0.0) AS latest_
  FROM recent GROUP BY pipeline_id
  HAVING count(*) >= 2 AND count(*) FILTER (WHERE status = 'success') >= 1),
anomaly AS (
  SELECT *, abs(latest_ - mean_) > 3 * sd_ AS anomaly_detected,
         CASE WHEN abs(latest_ - mean_) > 3 * sd_ THEN 'anomaly_detected' ELSE 'ok' END AS status
  FROM anomaly_stats)
"""
