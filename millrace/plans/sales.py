"""Period sales reports: line detail, order headers, sellers, customers, products, quotes, invoices, months.

All reports start from the sales population of `operators.population`. Most keep sale type 23 (they exclude only the
other seventeen non-sale codes); `sales_month_check` drops whole orders that have a type-23 line.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import days_from, in_period, on_or_after
from millrace.functions.numbers import dbl
from millrace.operators.ordered import global_running, ranked_top
from millrace.operators.population import (
    DEFAULT_POLICY,
    KEEP_TYPE_23,
    NON_SALE_TYPES,
    ORDER_TYPE_23,
    TYPE_23,
    domestic,
    order_headers,
    product_line_tests,
    sale_lines,
    valid_sales as valid_sales_population,
)
from millrace.plans import defaults as D
from millrace.sources.tables import Tables

DEC = "decimal(18,4)"


def _customers(t: Tables) -> DataFrame:
    return t.party.select(
        F.col("party_id").alias("customer_id"),
        F.col("name").alias("customer_name"),
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
    )


def _sellers(t: Tables) -> DataFrame:
    return t.seller.select("seller_id", F.col("name").alias("seller_name"))


def valid_sales(t: Tables, start: date | None = None, end: date | None = None) -> DataFrame:
    """The core population: one row per valid part-sale line of orders placed in [start, end]."""
    return valid_sales_population(t, start, end, DEFAULT_POLICY)


def sales_lines(t: Tables, start: date, end: date) -> DataFrame:
    """Part-sale lines of the period (type 23 kept) with customer, seller, and the quantity still to invoice."""
    lines = sale_lines(t, start, end, KEEP_TYPE_23)
    return (
        lines.join(_customers(t), "customer_id", "left")
        .join(_sellers(t), "seller_id", "left")
        .select(
            "item_id", "order_id", "internal_no", "order_status", "ordered_at",
            "customer_name", "customer_city", "customer_state", "seller_name",
            "seq", "material", "description", "uom", "sale_type_id", "qty", "qty_invoiced",
            (F.col("qty") - F.col("qty_invoiced")).cast(DEC).alias("remaining_qty"),
            "unit_price", "total", "due_at", F.col("status").alias("line_status"),
        )
    )


def order_summary(t: Tables, start: date, end: date) -> DataFrame:
    """Headers of uncancelled domestic orders of the period that hold at least one part-sale line.

    The line status is not tested: a cancelled part line still qualifies its order.
    """
    headers = order_headers(t).filter(in_period("ordered_at", start, end) & (F.col("order_status") != "C"))
    headers = domestic(headers, t)
    qualifying = t.sales_order_item.filter(product_line_tests(KEEP_TYPE_23)).select("order_id")
    quotes = t.quote.select(
        "quote_id", F.col("number").alias("quote_number"), F.col("created_at").alias("quote_created_at")
    )
    return (
        headers.join(qualifying, "order_id", "left_semi")
        .join(_customers(t), "customer_id", "left")
        .join(_sellers(t), "seller_id", "left")
        .join(quotes, "quote_id", "left")
        .select(
            "order_id", "ordered_at", "internal_no", "customer_po", F.col("order_status").alias("status"),
            "status_at", "customer_name", "customer_city", "customer_state", "seller_name", "delivery_at",
            "gross", F.col("order_discount").alias("discount"), F.col("order_total").alias("total"),
            "commission", "commission_pct", "quote_number", "quote_created_at",
        )
    )


def sales_by_seller_month(t: Tables, start: date, end: date) -> DataFrame:
    """Revenue, orders, mean unit price and commission per seller name and calendar month.

    The header commission is counted once per order: lines are first reduced to order grain, which also turns the
    distinct order count into a plain count.
    """
    lines = sale_lines(t, start, end, KEEP_TYPE_23).join(_sellers(t), "seller_id", "left")
    per_order = lines.groupBy(
        "seller_name",
        F.year("ordered_at").alias("year"),
        F.month("ordered_at").alias("month"),
        "order_id",
    ).agg(
        F.sum("total").alias("revenue"),
        F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_n"),
        F.max("commission").alias("commission"),
    )
    return per_order.groupBy("seller_name", "year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        dbl(F.sum("revenue")).alias("revenue"),
        F.try_divide(dbl(F.sum("price_sum")), F.sum("price_n").cast("double")).alias("mean_unit_price"),
        dbl(F.sum("commission")).alias("commission"),
    )


def customer_ranking(t: Tables, start: date, end: date) -> DataFrame:
    """Customers by revenue with orders, mean unit price, first and last order date, and rank."""
    lines = sale_lines(t, start, end, KEEP_TYPE_23)
    per_customer = lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        dbl(F.sum("total")).alias("revenue"),
        dbl(F.avg("unit_price")).alias("mean_unit_price"),
        F.min("ordered_at").alias("first_order_at"),
        F.max("ordered_at").alias("last_order_at"),
    )
    ranked = global_running(
        per_customer, [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()], position="rank"
    )
    party = t.party.select(F.col("party_id").alias("customer_id"), "name", "tax_id", "city", "state")
    return ranked.join(party, "customer_id", "left").select(
        "customer_id", "name", "tax_id", "city", "state", "orders", "revenue", "mean_unit_price",
        "first_order_at", "last_order_at", "rank",
    )


def top_products(t: Tables, start: date, end: date, top: int = 50) -> DataFrame:
    """The best-selling (material, description, unit, sale type) groups by revenue."""
    lines = sale_lines(t, start, end, KEEP_TYPE_23)
    groups = lines.groupBy("material", "description", "uom", "sale_type_id").agg(
        dbl(F.sum("qty")).alias("qty"),
        dbl(F.sum("total")).alias("revenue"),
        dbl(F.avg("unit_price")).alias("mean_unit_price"),
        F.count_distinct("order_id").alias("orders"),
    )
    order = [
        F.col("revenue").desc_nulls_last(), F.col("material").asc_nulls_first(),
        F.col("description").asc_nulls_first(), F.col("uom").asc_nulls_first(),
        F.col("sale_type_id").asc_nulls_first(),
    ]
    return ranked_top(groups, order, top).select(
        F.col("rank").cast("int"), "material", "description", "uom", "sale_type_id", "qty", "revenue",
        "mean_unit_price", "orders",
    )


def order_quote_origin(t: Tables, start: date, end: date) -> DataFrame:
    """Uncancelled domestic orders of the period that came from an existing quote, with both values."""
    headers = order_headers(t).filter(in_period("ordered_at", start, end) & (F.col("order_status") != "C"))
    headers = domestic(headers, t)
    quotes = t.quote.select(
        "quote_id", F.col("number").alias("quote_number"), F.col("status").alias("quote_status"),
        F.col("created_at").alias("quote_created_at"), "quoted", "effective",
    )
    return headers.join(quotes, "quote_id", "inner").select(
        "order_id", "ordered_at", "order_status", F.col("order_total"), "quote_id", "quote_number",
        "quote_status", "quote_created_at", "quoted", "effective",
        F.datediff(F.to_date("ordered_at"), F.to_date("quote_created_at")).alias("days_quote_to_order"),
    )


def invoices_for_orders(t: Tables, start: date, end: date) -> DataFrame:
    """Uncancelled invoices of orders placed in the period that have a valid part-sale line."""
    orders = sale_lines(t, start, end, KEEP_TYPE_23).select("order_id", "ordered_at").distinct()
    inv = t.invoice.filter(F.col("status") != "C")
    return inv.join(orders, "order_id", "inner").select(
        "invoice_id", "number", "order_id", "ordered_at", "customer_id", "issued_at", "status",
        "goods", "ipi", "icms", "net", "total",
    )


def monthly_comparison(t: Tables, as_of: date) -> DataFrame:
    """Orders and revenue per month from 1 January of the previous year through as_of."""
    lines = sale_lines(t, date(as_of.year - 1, 1, 1), as_of, KEEP_TYPE_23)
    return lines.groupBy(F.year("ordered_at").alias("year"), F.month("ordered_at").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"), dbl(F.sum("total")).alias("revenue")
    )


def sales_month_check(t: Tables, start: date, end: date) -> DataFrame:
    """Audit totals of a month, dropping whole orders that have any type-23 line.

    One aggregation over grouping sets: total; order status; line status and sale type; seller name.
    """
    lines = sale_lines(t, start, end, ORDER_TYPE_23).join(_sellers(t), "seller_id", "left")
    lines = lines.select(
        "item_id", "order_id", "order_status", F.col("status").alias("line_status"), "sale_type_id",
        "seller_name", "total",
    )
    agg = lines.groupingSets(
        [[], ["order_status"], ["line_status", "sale_type_id"], ["seller_name"]],
        "order_status", "line_status", "sale_type_id", "seller_name",
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        dbl(F.sum("total")).alias("value"),
    )
    # grouping_id bits follow the column list: order_status, line_status, sale_type_id, seller_name.
    label = (
        F.when(F.col("_gid") == 15, "total")
        .when(F.col("_gid") == 7, "order_status")
        .when(F.col("_gid") == 9, "line_status_type")
        .otherwise("seller")
    )
    return agg.select(
        label.alias("grouping"), "order_status", "line_status", "sale_type_id", "seller_name", "lines", "orders",
        "value",
    )


def order_status_ticket(t: Tables, start: date) -> DataFrame:
    """Order count, value and average ticket by month and status for all orders since `start`."""
    orders = t.sales_order.filter(on_or_after("ordered_at", start))
    agg = orders.groupBy(F.trunc(F.to_date("ordered_at"), "month").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("orders"),
        dbl(F.sum(F.coalesce(F.col("total"), F.lit(0)))).alias("value"),
    )
    return agg.withColumn(
        "average_ticket", F.coalesce(F.try_divide(F.col("value"), F.col("orders").cast("double")), F.lit(0.0))
    )


def undelivered_lines(t: Tables, as_of: date) -> DataFrame:
    """Part-sale lines of open orders still to deliver, with balance and days late against the order delivery."""
    lines = sale_lines(t, None, None, KEEP_TYPE_23,
                       (~F.col("order_status").isin("C", "F")) & (F.col("qty") > F.col("qty_invoiced")))
    balance = (F.col("qty") - F.col("qty_invoiced")).cast(DEC)
    return (
        lines.join(_customers(t), "customer_id", "left")
        .join(_sellers(t), "seller_id", "left")
        .select(
            "item_id", "order_id", "customer_name", "seller_name", "material", "qty", "qty_invoiced",
            balance.alias("balance_qty"), "unit_price",
            dbl(balance * F.col("unit_price")).alias("balance_value"),
            "delivery_at", days_from(as_of, F.col("delivery_at")).alias("days_late"),
        )
    )


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, used by the tests to check each report independently.

NON_SALE_SQL = ", ".join(str(c) for c in NON_SALE_TYPES)
NON_SALE_KEEP_23_SQL = ", ".join(str(c) for c in NON_SALE_TYPES if c != TYPE_23)


def valid_lines_sql(codes: str = NON_SALE_SQL, period: str = "TRUE") -> str:
    """A SELECT of distinct valid lines joined to their order header (DuckDB dialect)."""
    return f"""
    SELECT DISTINCT i.*, o.customer_id, o.seller_id, o.quote_id, o.status AS order_status, o.internal_no,
           o.ordered_at, o.delivery_at, o.commission
    FROM sales_order_item i JOIN sales_order o ON i.order_id = o.order_id
    WHERE o.status <> 'C' AND i.status <> 'C' AND i.sale_type_id NOT IN ({codes})
      AND NOT starts_with(i.material, '8') AND i.split_flag <> 'S'
      AND NOT EXISTS (SELECT 1 FROM party p WHERE p.party_id = o.customer_id AND p.state = 'EX')
      AND ({period})"""


PERIOD_SQL = "o.ordered_at >= {start} AND o.ordered_at < {end_excl}"

VALID_SALES_SQL = D.render_sql(f"""
SELECT item_id, order_id, customer_id, seller_id, ordered_at, material, qty, unit_price, total
FROM ({valid_lines_sql(NON_SALE_SQL, PERIOD_SQL)}) v""")

SALES_LINES_SQL = D.render_sql(f"""
SELECT v.item_id, v.order_id, v.internal_no, v.order_status, v.ordered_at, p.name AS customer_name,
       p.city AS customer_city, p.state AS customer_state, s.name AS seller_name, v.seq, v.material, v.description,
       v.uom, v.sale_type_id, v.qty, v.qty_invoiced, CAST(v.qty - v.qty_invoiced AS DECIMAL(18,4)) AS remaining_qty,
       v.unit_price, v.total, v.due_at, v.status AS line_status
FROM ({valid_lines_sql(NON_SALE_KEEP_23_SQL, PERIOD_SQL)}) v
LEFT JOIN party p ON p.party_id = v.customer_id LEFT JOIN seller s ON s.seller_id = v.seller_id""")

ORDER_SUMMARY_SQL = D.render_sql(f"""
SELECT o.order_id, o.ordered_at, o.internal_no, o.customer_po, o.status, o.status_at, p.name AS customer_name,
       p.city AS customer_city, p.state AS customer_state, s.name AS seller_name, o.delivery_at, o.gross, o.discount,
       o.total, o.commission, o.commission_pct, q.number AS quote_number, q.created_at AS quote_created_at
FROM sales_order o
LEFT JOIN party p ON p.party_id = o.customer_id
LEFT JOIN seller s ON s.seller_id = o.seller_id
LEFT JOIN quote q ON q.quote_id = o.quote_id
WHERE o.status <> 'C' AND o.ordered_at >= {{start}} AND o.ordered_at < {{end_excl}}
  AND NOT EXISTS (SELECT 1 FROM party x WHERE x.party_id = o.customer_id AND x.state = 'EX')
  AND EXISTS (SELECT 1 FROM sales_order_item i WHERE i.order_id = o.order_id
              AND i.sale_type_id NOT IN ({NON_SALE_KEEP_23_SQL}) AND NOT starts_with(i.material, '8')
              AND i.split_flag <> 'S')""")

SALES_BY_SELLER_MONTH_SQL = D.render_sql(f"""
WITH v AS ({valid_lines_sql(NON_SALE_KEEP_23_SQL, PERIOD_SQL)}),
l AS (SELECT v.*, s.name AS seller_name FROM v LEFT JOIN seller s ON s.seller_id = v.seller_id),
c AS (SELECT seller_name, year(ordered_at) AS y, month(ordered_at) AS m, order_id, max(commission) AS commission
      FROM l GROUP BY ALL),
cs AS (SELECT seller_name, y, m, CAST(sum(commission) AS DOUBLE) AS commission FROM c GROUP BY ALL),
g AS (SELECT seller_name, year(ordered_at) AS y, month(ordered_at) AS m, count(DISTINCT order_id) AS orders,
             CAST(sum(total) AS DOUBLE) AS revenue, avg(unit_price)::DOUBLE AS mean_unit_price FROM l GROUP BY ALL)
SELECT g.seller_name, CAST(g.y AS INTEGER) AS year, CAST(g.m AS INTEGER) AS month, orders, revenue, mean_unit_price,
       cs.commission
FROM g JOIN cs ON cs.seller_name IS NOT DISTINCT FROM g.seller_name AND cs.y = g.y AND cs.m = g.m""")

CUSTOMER_RANKING_SQL = D.render_sql(f"""
WITH v AS ({valid_lines_sql(NON_SALE_KEEP_23_SQL, PERIOD_SQL)}),
g AS (SELECT customer_id, count(DISTINCT order_id) AS orders, CAST(sum(total) AS DOUBLE) AS revenue,
             avg(unit_price)::DOUBLE AS mean_unit_price, min(ordered_at) AS first_order_at,
             max(ordered_at) AS last_order_at FROM v GROUP BY customer_id)
SELECT g.customer_id, p.name, p.tax_id, p.city, p.state, orders, revenue, mean_unit_price, first_order_at,
       last_order_at,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, g.customer_id) AS INTEGER) AS rank
FROM g LEFT JOIN party p ON p.party_id = g.customer_id""")

TOP_PRODUCTS_SQL = D.render_sql(f"""
WITH v AS ({valid_lines_sql(NON_SALE_KEEP_23_SQL, PERIOD_SQL)}),
g AS (SELECT material, description, uom, sale_type_id, CAST(sum(qty) AS DOUBLE) AS qty,
             CAST(sum(total) AS DOUBLE) AS revenue, avg(unit_price)::DOUBLE AS mean_unit_price,
             count(DISTINCT order_id) AS orders FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, material NULLS FIRST,
             description NULLS FIRST, uom NULLS FIRST, sale_type_id NULLS FIRST) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, material, description, uom, sale_type_id, qty, revenue, mean_unit_price, orders
FROM r WHERE rank <= 50""")

ORDER_QUOTE_ORIGIN_SQL = D.render_sql("""
SELECT o.order_id, o.ordered_at, o.status AS order_status, o.total AS order_total, q.quote_id,
       q.number AS quote_number, q.status AS quote_status, q.created_at AS quote_created_at, q.quoted, q.effective,
       CAST(date_diff('day', CAST(q.created_at AS DATE), CAST(o.ordered_at AS DATE)) AS INTEGER)
         AS days_quote_to_order
FROM sales_order o JOIN quote q ON q.quote_id = o.quote_id
WHERE o.status <> 'C' AND o.ordered_at >= {start} AND o.ordered_at < {end_excl}
  AND NOT EXISTS (SELECT 1 FROM party x WHERE x.party_id = o.customer_id AND x.state = 'EX')""")

INVOICES_FOR_ORDERS_SQL = D.render_sql(f"""
WITH q AS (SELECT DISTINCT order_id, ordered_at FROM ({valid_lines_sql(NON_SALE_KEEP_23_SQL, PERIOD_SQL)}) v)
SELECT n.invoice_id, n.number, n.order_id, q.ordered_at, n.customer_id, n.issued_at, n.status, n.goods, n.ipi,
       n.icms, n.net, n.total
FROM invoice n JOIN q ON q.order_id = n.order_id WHERE n.status <> 'C'""")

MONTHLY_COMPARISON_SQL = D.render_sql(f"""
WITH v AS ({valid_lines_sql(NON_SALE_KEEP_23_SQL,
                            "o.ordered_at >= make_timestamp(year({as_of}) - 1, 1, 1, 0, 0, 0) "
                            "AND o.ordered_at < {as_of_next}")})
SELECT CAST(year(ordered_at) AS INTEGER) AS year, CAST(month(ordered_at) AS INTEGER) AS month,
       count(DISTINCT order_id) AS orders, CAST(sum(total) AS DOUBLE) AS revenue
FROM v GROUP BY ALL""")

SALES_MONTH_CHECK_SQL = D.render_sql(f"""
WITH v AS (SELECT * FROM ({valid_lines_sql(NON_SALE_SQL, PERIOD_SQL)}) x
           WHERE order_id NOT IN (SELECT order_id FROM sales_order_item WHERE sale_type_id = 23
                                  AND order_id IS NOT NULL)),
l AS (SELECT v.*, s.name AS seller_name FROM v LEFT JOIN seller s ON s.seller_id = v.seller_id)
SELECT CASE grouping(order_status, status, sale_type_id, seller_name)
         WHEN 15 THEN 'total' WHEN 7 THEN 'order_status' WHEN 9 THEN 'line_status_type' ELSE 'seller' END
         AS "grouping",
       order_status, status AS line_status, sale_type_id, seller_name, count(*) AS lines,
       count(DISTINCT order_id) AS orders, CAST(sum(total) AS DOUBLE) AS value
FROM l GROUP BY GROUPING SETS ((), (order_status), (status, sale_type_id), (seller_name))""")

ORDER_STATUS_TICKET_SQL = D.render_sql("""
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, status, count(*) AS orders,
       CAST(sum(coalesce(total, 0)) AS DOUBLE) AS value,
       coalesce(CAST(sum(coalesce(total, 0)) AS DOUBLE) / nullif(count(*), 0), 0) AS average_ticket
FROM sales_order WHERE ordered_at >= {ticket_start} GROUP BY ALL""")

UNDELIVERED_LINES_SQL = D.render_sql(f"""
WITH v AS ({valid_lines_sql(NON_SALE_KEEP_23_SQL)})
SELECT v.item_id, v.order_id, p.name AS customer_name, s.name AS seller_name, v.material, v.qty, v.qty_invoiced,
       CAST(v.qty - v.qty_invoiced AS DECIMAL(18,4)) AS balance_qty, v.unit_price,
       CAST((v.qty - v.qty_invoiced) * v.unit_price AS DOUBLE) AS balance_value, v.delivery_at,
       CAST(date_diff('day', CAST(v.delivery_at AS DATE), {{as_of}}) AS INTEGER) AS days_late
FROM v LEFT JOIN party p ON p.party_id = v.customer_id LEFT JOIN seller s ON s.seller_id = v.seller_id
WHERE v.order_status NOT IN ('C', 'F') AND v.qty > v.qty_invoiced""")


# ---------------------------------------------------------------------------------------------------------------
# Runs with the default parameters over a table folder.

def run_valid_sales(spark: SparkSession, root: str) -> DataFrame:
    return valid_sales(Tables(spark, root), D.PERIOD_START, D.PERIOD_END)


def run_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    return sales_lines(Tables(spark, root), D.PERIOD_START, D.PERIOD_END)


def run_order_summary(spark: SparkSession, root: str) -> DataFrame:
    return order_summary(Tables(spark, root), D.PERIOD_START, D.PERIOD_END)


def run_sales_by_seller_month(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_seller_month(Tables(spark, root), D.PERIOD_START, D.PERIOD_END)


def run_customer_ranking(spark: SparkSession, root: str) -> DataFrame:
    return customer_ranking(Tables(spark, root), D.PERIOD_START, D.PERIOD_END)


def run_top_products(spark: SparkSession, root: str) -> DataFrame:
    return top_products(Tables(spark, root), D.PERIOD_START, D.PERIOD_END)


def run_order_quote_origin(spark: SparkSession, root: str) -> DataFrame:
    return order_quote_origin(Tables(spark, root), D.PERIOD_START, D.PERIOD_END)


def run_invoices_for_orders(spark: SparkSession, root: str) -> DataFrame:
    return invoices_for_orders(Tables(spark, root), D.PERIOD_START, D.PERIOD_END)


def run_monthly_comparison(spark: SparkSession, root: str) -> DataFrame:
    return monthly_comparison(Tables(spark, root), D.AS_OF)


def run_sales_month_check(spark: SparkSession, root: str) -> DataFrame:
    return sales_month_check(Tables(spark, root), D.PERIOD_START, D.PERIOD_END)


def run_order_status_ticket(spark: SparkSession, root: str) -> DataFrame:
    return order_status_ticket(Tables(spark, root), D.TICKET_START)


def run_undelivered_lines(spark: SparkSession, root: str) -> DataFrame:
    return undelivered_lines(Tables(spark, root), D.AS_OF)
