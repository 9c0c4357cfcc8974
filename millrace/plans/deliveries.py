"""How orders flow: punctuality of deliveries per material, and the days from quote to order, invoice and payment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import in_period, month_of
from millrace.functions.numbers import dbl, ratio_pct
from millrace.operators.population import sale_lines
from millrace.plans import defaults as D
from millrace.plans.receivables import invoice_orders
from millrace.plans.sales import PERIOD_SQL, NON_SALE_SQL, valid_lines_sql
from millrace.session import scratch_path
from millrace.sources.reports import ReportRun, run_stamp
from millrace.sources.tables import Tables


def delivery_performance(t: Tables, start: date, end: date) -> DataFrame:
    """Punctuality per material of the part lines delivered in [start, end], whenever they were ordered.

    A line is delivered when the invoice that bills it is shipped; it is late if that is on a later day than its due date.
    """
    shipped = t.invoice.filter((F.col("status") != "C") & in_period("shipped_at", start, end)).select(
        "invoice_id", F.to_date("shipped_at").alias("delivered"))
    billed = t.invoice_item.select("invoice_item_id", "invoice_id").join(shipped, "invoice_id")
    due, original = F.to_date("due_at"), F.to_date("original_due_at")
    lines = sale_lines(t).filter(F.col("due_at").isNotNull()).join(billed, "invoice_item_id").select(
        "material", F.datediff("delivered", due).alias("days"), F.trunc("delivered", "month").alias("month"),
        (due > original).alias("postponed"), (F.col("delivered") > F.coalesce(original, due)).alias("late_to_original"))
    late = F.col("days") > 0
    # A material has few months: they are counted from one row per month, without a distinct count.
    months = lines.groupBy("material", "month").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late"), F.sum(F.when(late, F.col("days"))).alias("days"),
        F.max(F.when(late, F.col("days"))).alias("most"), F.count_if("postponed").alias("postponed"),
        F.count_if("late_to_original").alias("late_to_original"))
    n, late_lines = F.sum("n"), F.sum("late")
    return months.groupBy("material").agg(
        n.alias("deliveries"), late_lines.alias("late"), ratio_pct(n - late_lines, n).alias("on_time_pct"),
        F.try_divide(dbl(F.sum("days")), dbl(late_lines)).alias("mean_days_late"), F.max("most").alias("max_days_late"),
        F.count(F.lit(1)).alias("months"), F.count_if(F.col("late") > 0).alias("late_months"),
        F.sum("postponed").alias("postponed"), F.sum("late_to_original").alias("late_to_original"))


def delivery_performance_report(t: Tables, start: date, end: date, out_root: str) -> DataFrame:
    """Write the materials as one report run; return them as written."""
    run = ReportRun(t.spark, out_root, "delivery_performance", f"{run_stamp(start)}_{run_stamp(end)}")
    materials = run.write("materials", delivery_performance(t, start, end))
    run.publish()
    return materials


def order_steps(t: Tables, start: date, end: date) -> DataFrame:
    """One row per part order of the period with the dates of its quote, first invoice and last payment, and the days between.

    An order's invoices name the order or any of its lines; an invoice of several orders counts for each. paid_at is set
    only for orders whose invoices have instalments, all of them paid.
    """
    orders = sale_lines(t, start, end).select("order_id", "ordered_at", "quote_id").distinct()
    quotes = t.quote.select("quote_id", F.col("created_at").alias("quoted_at"))
    invoices = t.invoice.filter((F.col("status") != "C") & F.col("issued_at").isNotNull()).select("invoice_id", "issued_at")
    payments = t.receivable.filter(F.col("cancelled_at").isNull()).groupBy("invoice_id").agg(
        F.bool_and(F.col("paid_at").isNotNull()).alias("all_paid"), F.max("paid_at").alias("paid_at"))
    billed = invoice_orders(t).join(orders.select("order_id"), "order_id", "left_semi").join(invoices, "invoice_id").join(
        payments, "invoice_id", "left").groupBy("order_id").agg(
        F.min("issued_at").alias("invoiced_at"), F.when(F.bool_and("all_paid"), F.max("paid_at")).alias("paid_at"))

    def days(first: str, last: str) -> F.Column:
        return F.datediff(F.to_date(last), F.to_date(first))

    return orders.join(quotes, "quote_id", "left").join(billed, "order_id", "left").select(
        "order_id", "quoted_at", "ordered_at", "invoiced_at", "paid_at", days("quoted_at", "ordered_at").alias("quote_days"),
        days("ordered_at", "invoiced_at").alias("invoice_days"), days("invoiced_at", "paid_at").alias("payment_days"),
        days("ordered_at", "paid_at").alias("cash_days"))


def order_to_cash(steps: DataFrame) -> DataFrame:
    """Orders, invoiced and paid ones, and the mean days of each step, per month of order."""
    means = [F.avg(c).alias(c) for c in ("quote_days", "invoice_days", "payment_days", "cash_days")]
    orders, invoiced = F.count(F.lit(1)), F.count("invoiced_at")
    return steps.groupBy(month_of(F.col("ordered_at")).alias("order_month")).agg(
        orders.alias("orders"), invoiced.alias("invoiced"), F.count("paid_at").alias("paid"),
        ratio_pct(invoiced, orders).alias("invoiced_pct"), *means)


def order_to_cash_report(t: Tables, start: date, end: date, out_root: str) -> DataFrame:
    """Write the orders with their dates and the monthly table as one run; return the months as written."""
    run = ReportRun(t.spark, out_root, "order_to_cash", f"{run_stamp(start)}_{run_stamp(end)}")
    months = run.write("months", order_to_cash(run.write("orders", order_steps(t, start, end))))
    run.publish()
    return months


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

DELIVERY_PERFORMANCE_SQL = D.render_sql(f"""
WITH v AS ({valid_lines_sql(NON_SALE_SQL)}),
l AS (SELECT v.*, CAST(n.shipped_at AS DATE) AS d, CAST(v.due_at AS DATE) AS due, CAST(v.original_due_at AS DATE) AS original
      FROM v JOIN invoice_item i ON i.invoice_item_id = v.invoice_item_id JOIN invoice n ON n.invoice_id = i.invoice_id
      WHERE v.due_at IS NOT NULL AND n.status <> 'C' AND n.shipped_at >= {{start}} AND n.shipped_at < {{end_excl}})
SELECT material, count(*) AS deliveries, count(*) FILTER (WHERE d > due) AS late,
       count(*) FILTER (WHERE d <= due) / count(*) * 100 AS on_time_pct, avg(d - due) FILTER (WHERE d > due) AS mean_days_late,
       max(d - due) FILTER (WHERE d > due) AS max_days_late, count(DISTINCT date_trunc('month', d)) AS months,
       count(DISTINCT date_trunc('month', d)) FILTER (WHERE d > due) AS late_months, count(*) FILTER (WHERE due > original) AS postponed,
       count(*) FILTER (WHERE d > coalesce(original, due)) AS late_to_original
FROM l GROUP BY material""")

ORDER_TO_CASH_SQL = D.render_sql(f"""
WITH o AS (SELECT DISTINCT order_id, CAST(ordered_at AS DATE) AS d, quote_id FROM ({valid_lines_sql(NON_SALE_SQL, PERIOD_SQL)}) v),
n AS (SELECT * FROM invoice WHERE status <> 'C' AND issued_at IS NOT NULL),
b AS (SELECT order_id, invoice_id, issued_at FROM n WHERE order_id IS NOT NULL
      UNION SELECT i.order_id, n.invoice_id, n.issued_at FROM n JOIN invoice_item l ON l.invoice_id = n.invoice_id
      JOIN sales_order_item i ON i.item_id = l.item_id),
f AS (SELECT order_id, CAST(min(issued_at) AS DATE) AS i FROM b GROUP BY order_id),
r AS (SELECT order_id, CAST(max(paid_at) AS DATE) AS p FROM b JOIN receivable c ON c.invoice_id = b.invoice_id WHERE cancelled_at IS NULL
      GROUP BY order_id HAVING bool_and(paid_at IS NOT NULL)),
x AS (SELECT o.*, o.d - CAST(q.created_at AS DATE) AS q, f.i, r.p FROM o LEFT JOIN quote q ON q.quote_id = o.quote_id
      LEFT JOIN f ON f.order_id = o.order_id LEFT JOIN r ON r.order_id = o.order_id)
SELECT CAST(date_trunc('month', d) AS DATE) AS order_month, count(*) AS orders, count(i) AS invoiced, count(p) AS paid,
       count(i) / count(*) * 100 AS invoiced_pct, avg(q) AS quote_days, avg(i - d) AS invoice_days, avg(p - i) AS payment_days,
       avg(p - d) AS cash_days FROM x GROUP BY 1""")


def run_delivery_performance_report(spark: SparkSession, root: str) -> DataFrame:
    return delivery_performance_report(Tables(spark, root), D.PERIOD_START, D.PERIOD_END, scratch_path(spark, "reports"))


def run_order_to_cash_report(spark: SparkSession, root: str) -> DataFrame:
    return order_to_cash_report(Tables(spark, root), D.PERIOD_START, D.PERIOD_END, scratch_path(spark, "reports"))
