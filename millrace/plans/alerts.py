"""Lists of what needs attention today: due orders, expiring quotes, quiet customers, waiting lines, customers at risk."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import closed_months, days_from, days_until, in_period
from millrace.functions.numbers import dbl, ratio_pct
from millrace.operators.population import sale_lines
from millrace.plans import defaults as D
from millrace.plans.sales import valid_lines_sql
from millrace.session import scratch_path
from millrace.sources.reports import read_report, run_stamp, write_report
from millrace.sources.tables import Tables

DAYS_AHEAD = 7
CLOSED_QUOTES = ("E", "P", "X", "C")


def _invoiced_orders(t: Tables, orders: DataFrame) -> DataFrame:
    """Ids of those orders that an uncancelled invoice reaches by its header or by one of its lines."""
    invoices = t.invoice.filter(F.coalesce(F.col("status") != "C", F.lit(True)))
    items = t.sales_order_item.select("item_id", "order_id").join(orders.select("order_id"), "order_id", "left_semi")
    by_line = (t.invoice_item.filter(F.col("item_id").isNotNull()).select("invoice_id", "item_id").join(items, "item_id")
               .join(invoices.select("invoice_id"), "invoice_id", "left_semi"))
    return invoices.filter(F.col("order_id").isNotNull()).select("order_id").unionByName(by_line.select("order_id"))


def daily_alerts(t: Tables, as_of: date, inactive_days: int = 180, waiting_days: int = 10) -> DataFrame:
    """One row per alert and subject, with the days until or since its date and the money at stake.

    order_due: an order without an invoice is due within a week. quote_expiring: an open quote ends within a week.
    customer_inactive: the latest sale is over inactive_days old. released_waiting: a line was released over waiting_days
    ago and still has that status. Missing dates raise no alert.
    """
    week = as_of + timedelta(days=DAYS_AHEAD)
    value = dbl(F.coalesce(F.sum("total"), F.lit(0))).alias("value")
    due = sale_lines(t, only=in_period("delivery_at", as_of, week)).groupBy("order_id", "customer_id", "delivery_at").agg(value)
    due = due.join(_invoiced_orders(t, due), "order_id", "left_anti")
    state = F.upper(F.trim("status"))
    quotes = t.quote.filter(in_period("valid_until", as_of, week) & (state.isNull() | ~state.isin(*CLOSED_QUOTES)))
    quiet = sale_lines(t).filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("ordered_at").alias("latest"), value).filter(days_from(as_of, F.col("latest")) > inactive_days)
    waiting = sale_lines(t, only=(F.col("status") == "L") & (days_from(as_of, F.col("released_at")) > waiting_days))

    def alert(name: str, rows: DataFrame, subject: str, days: F.Column, amount: str = "value") -> DataFrame:
        return rows.select(F.lit(name).alias("alert"), F.col(subject).alias("subject_id"), "customer_id", days.alias("days"),
                           dbl(F.coalesce(amount, F.lit(0))).alias("value"))

    return reduce(DataFrame.unionByName, [
        alert("order_due", due, "order_id", days_until(F.col("delivery_at"), as_of)),
        alert("quote_expiring", quotes, "quote_id", days_until(F.col("valid_until"), as_of), "quoted"),
        alert("customer_inactive", quiet, "customer_id", days_from(as_of, F.col("latest"))),
        alert("released_waiting", waiting, "item_id", days_from(as_of, F.col("released_at")), "total")])


def customers_at_risk(t: Tables, as_of: date, drop: float = 30) -> DataFrame:
    """Customers whose revenue fell by more than drop per cent, or who missed the month in which they usually buy.

    Revenue compares the last 12 complete months with the 12 before. A customer usually buys in the month of as_of if it did
    so in two of the last three years.
    """
    first, last = closed_months(as_of, 12)
    earlier, _ = closed_months(as_of, 24)
    at, total = F.col("ordered_at"), F.coalesce("total", F.lit(0))
    this_month = F.month(at) == as_of.month

    def revenue(start: date, end: date) -> F.Column:
        return F.sum(F.when(in_period("ordered_at", start, end), total).otherwise(0))

    bought = [F.max(F.when(this_month & (F.year(at) == as_of.year - k), 1).otherwise(0)) for k in range(4)]
    customers = sale_lines(t, None, as_of).filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        revenue(first, last).alias("recent"), revenue(earlier, first - timedelta(days=1)).alias("before"),
        (bought[1] + bought[2] + bought[3]).alias("usual_years"), bought[0].alias("now"), F.max(at).alias("last_ordered_at"))
    drop_pct = F.when(F.col("before") > 0, ratio_pct(F.col("before") - F.col("recent"), F.col("before")))
    judged = customers.withColumn("drop_pct", drop_pct).select(
        "customer_id", dbl(F.col("recent")).alias("revenue_recent"), dbl(F.col("before")).alias("revenue_before"), "drop_pct",
        # In exact decimals: a fall from 0.70 to 0.49 is one of 30 per cent, not of slightly more.
        ((F.col("before") > 0) & ((F.col("before") - F.col("recent")) * 100 > F.lit(Decimal(str(drop))) * F.col("before"))
         ).alias("falling"), "usual_years",
        ((F.col("usual_years") >= 2) & (F.col("now") == 0)).alias("month_missed"), "last_ordered_at")
    names = t.party.select(F.col("party_id").alias("customer_id"), "name")
    return judged.filter("falling or month_missed").join(names, "customer_id", "left").select(
        "customer_id", "name", *judged.columns[1:])


def written_report(table: DataFrame, out_root: str, report: str, as_of: date) -> DataFrame:
    """Write the table as one report run; return it as written."""
    write_report({report: table}, out_root, report, run_stamp(as_of))
    return read_report(table.sparkSession, out_root, report, report, run_stamp(as_of))


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

DAILY_ALERTS_SQL = D.render_sql(f"""
WITH v AS ({valid_lines_sql()}),
n AS (SELECT * FROM invoice WHERE status IS DISTINCT FROM 'C'),
b AS (SELECT order_id FROM n WHERE order_id IS NOT NULL UNION
      SELECT i.order_id FROM invoice_item l JOIN n ON n.invoice_id = l.invoice_id JOIN sales_order_item i ON i.item_id = l.item_id
      WHERE i.order_id IS NOT NULL),
u AS (SELECT 'order_due' AS alert, order_id AS subject_id, any_value(customer_id) AS customer_id,
             CAST(any_value(delivery_at) AS DATE) - {{as_of}} AS days, sum(total) AS value
      FROM v WHERE CAST(delivery_at AS DATE) BETWEEN {{as_of}} AND {{as_of}} + {DAYS_AHEAD}
        AND order_id NOT IN (SELECT order_id FROM b) GROUP BY order_id
      UNION ALL SELECT 'quote_expiring', quote_id, customer_id, CAST(valid_until AS DATE) - {{as_of}}, quoted FROM quote
      WHERE CAST(valid_until AS DATE) BETWEEN {{as_of}} AND {{as_of}} + {DAYS_AHEAD}
        AND coalesce(upper(trim(status)), '') NOT IN {CLOSED_QUOTES}
      UNION ALL SELECT 'customer_inactive', customer_id, customer_id, {{as_of}} - CAST(max(ordered_at) AS DATE), sum(total)
      FROM v WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING {{as_of}} - CAST(max(ordered_at) AS DATE) > 180
      UNION ALL SELECT 'released_waiting', item_id, customer_id, {{as_of}} - CAST(released_at AS DATE), total
      FROM v WHERE status = 'L' AND {{as_of}} - CAST(released_at AS DATE) > 10)
SELECT alert, subject_id, customer_id, days, coalesce(value, 0) AS value FROM u""")

CUSTOMERS_AT_RISK_SQL = D.render_sql(f"""
WITH v AS (SELECT *, date_trunc('month', ordered_at) AS m FROM ({valid_lines_sql()}) x
           WHERE CAST(ordered_at AS DATE) <= {{as_of}} AND customer_id IS NOT NULL),
g AS (SELECT customer_id, max(ordered_at) AS last_ordered_at,
             coalesce(sum(total) FILTER (WHERE m >= {{as_of_month}} - INTERVAL 12 MONTH AND m < {{as_of_month}}), 0) AS r,
             coalesce(sum(total) FILTER (WHERE m >= {{as_of_month}} - INTERVAL 24 MONTH
                                           AND m < {{as_of_month}} - INTERVAL 12 MONTH), 0) AS b,
             count(DISTINCT m) FILTER (WHERE m IN ({{as_of_month}} - INTERVAL 12 MONTH, {{as_of_month}} - INTERVAL 24 MONTH,
                                                   {{as_of_month}} - INTERVAL 36 MONTH)) AS usual_years,
             count(*) FILTER (WHERE m = {{as_of_month}}) AS now FROM v GROUP BY customer_id),
d AS (SELECT *, CASE WHEN b > 0 THEN CAST(b - r AS DOUBLE) * 100 / CAST(b AS DOUBLE) END AS drop_pct FROM g)
SELECT customer_id, p.name, r AS revenue_recent, b AS revenue_before, drop_pct, coalesce(b > 0 AND (b - r) * 100 > 30 * b, FALSE) AS falling,
       usual_years, usual_years >= 2 AND now = 0 AS month_missed, last_ordered_at
FROM d LEFT JOIN party p ON p.party_id = d.customer_id WHERE coalesce(b > 0 AND (b - r) * 100 > 30 * b, FALSE) OR (usual_years >= 2 AND now = 0)""")


def run_daily_alerts_report(spark: SparkSession, root: str) -> DataFrame:
    return written_report(daily_alerts(Tables(spark, root), D.AS_OF), scratch_path(spark, "reports"), "daily_alerts", D.AS_OF)


def run_customer_risk_report(spark: SparkSession, root: str) -> DataFrame:
    return written_report(customers_at_risk(Tables(spark, root), D.AS_OF), scratch_path(spark, "reports"), "customer_risk",
                          D.AS_OF)
