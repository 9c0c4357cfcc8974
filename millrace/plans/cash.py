"""Money that is still to come: expected receipts per week, and invoices that disagree with what they are made of."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import add_months, date_lit, in_period
from millrace.functions.numbers import dbl
from millrace.plans import defaults as D
from millrace.plans.aging import open_instalments
from millrace.session import scratch_path
from millrace.sources.reports import ReportRun, run_stamp
from millrace.sources.tables import Tables

MONEY = "decimal(28,4)"


def payment_delays(t: Tables, as_of: date) -> tuple[DataFrame, int]:
    """Whole days by which each customer paid late (or early, below 0) on average in the 12 months up to `as_of`, and the
    same over all customers, for those who paid nothing."""
    paid = t.receivable.filter(
        F.col("cancelled_at").isNull() & F.col("due_at").isNotNull()
        & in_period("paid_at", add_months(as_of, -12) + timedelta(days=1), as_of))
    late = paid.select("invoice_id", F.datediff(F.to_date("paid_at"), F.to_date("due_at")).alias("days")).join(
        t.invoice.filter(F.col("status") != "C").select("invoice_id", "customer_id"), "invoice_id")
    sums = late.groupBy("customer_id").agg(F.sum("days").alias("days"), F.count(F.lit(1)).alias("n"))
    mean = F.expr("cast(floor((2 * days + n) / (2 * n)) as int)")  # halves upwards
    overall = sums.agg(F.sum("days").alias("days"), F.sum("n").alias("n")).select(F.coalesce(mean, F.lit(0))).first()[0]
    return sums.select("customer_id", mean.alias("delay")), overall


def cash_forecast(t: Tables, as_of: date) -> DataFrame:
    """Open amounts per week, by due date and by the date at which each customer's habits let expect the payment.

    A row per week (its Monday) from that of `as_of` to the last one with an amount, and one row with week NULL for amounts
    due or expected before `as_of`, or without a date.
    """
    delays, usual = payment_delays(t, as_of)
    own = delays.withColumnRenamed("customer_id", "payer")
    amounts = open_instalments(t, as_of).join(own, F.col("customer_id").eqNullSafe(F.col("payer")), "left").select(
        "amount", F.to_date("due_at").alias("due"),
        F.date_add(F.to_date("due_at"), F.coalesce("delay", F.lit(usual))).alias("expected"))
    today, monday = date_lit(as_of), as_of - timedelta(days=as_of.weekday())

    def week(day: str) -> F.Column:
        return F.when(F.col(day) >= today, F.trunc(day, "week"))

    none = F.lit(0).cast("decimal(18,4)")
    moves = amounts.select(F.explode(F.array(
        F.struct(week("due").alias("week"), F.col("amount").alias("due"), none.alias("expected"), F.lit(0).alias("n")),
        F.struct(week("expected").alias("week"), none.alias("due"), F.col("amount").alias("expected"), F.lit(1).alias("n")),
    )).alias("m")).select("m.*")
    weeks = moves.groupBy("week").agg(F.sum("due").alias("due"), F.sum("expected").alias("expected"), F.sum("n").alias("n"))
    last = weeks.agg(F.coalesce(F.max("week"), date_lit(monday))).scalar()
    calendar = t.spark.range(1).select(F.explode(F.sequence(date_lit(monday), last, F.expr("interval 7 days"))).alias("day"))
    every = calendar.unionByName(t.spark.range(1).select(F.lit(None).cast("date").alias("day")))
    return every.join(weeks, F.col("day").eqNullSafe(F.col("week")), "left").select(
        F.col("day").alias("week"), dbl(F.coalesce("due", F.lit(0))).alias("due_amount"),
        dbl(F.coalesce("expected", F.lit(0))).alias("expected_amount"), F.coalesce("n", F.lit(0)).alias("instalments"))


def cash_forecast_report(t: Tables, as_of: date, out_root: str) -> DataFrame:
    """Write the weekly forecast as one report run; return it as written."""
    run = ReportRun(t.spark, out_root, "cash_forecast", run_stamp(as_of))
    forecast = run.write("weeks", cash_forecast(t, as_of))
    run.publish()
    return forecast


def invoice_checks(t: Tables, start: date, end: date) -> DataFrame:
    """Every invoice of the period against its own lines, the order lines it bills and its instalments.

    One row per invoice and check with the expected and the actual amount, missing ones as 0. The check `order` is made only
    for invoices with a line that names a known order line; each order line counts once.
    """
    invoices = t.invoice.filter(in_period("issued_at", start, end) & (F.col("status") != "C")).select(
        "invoice_id", F.col("number").alias("invoice_number"), "customer_id", "issued_at", "goods", F.col("total").alias("invoiced"))
    billed = t.invoice_item.join(invoices.select("invoice_id"), "invoice_id", "left_semi").select(
        "invoice_id", "item_id", F.coalesce("total", F.lit(0)).alias("total"))
    ordered = t.sales_order_item.groupBy("item_id").agg(F.coalesce(F.max("total"), F.lit(0)).alias("ordered"))
    per_item = billed.groupBy("invoice_id", "item_id").agg(F.sum("total").alias("total")).join(ordered, "item_id", "left")
    known = F.col("ordered").isNotNull()
    lines = per_item.groupBy("invoice_id").agg(
        F.sum("total").alias("lines"), F.sum("ordered").alias("ordered"), F.sum(F.when(known, F.col("total"))).alias("of_orders"))
    due = t.receivable.filter(F.col("cancelled_at").isNull()).groupBy("invoice_id").agg(F.sum("amount_due").alias("due"))
    checks = [("lines", "goods", "lines"), ("order", "ordered", "of_orders"), ("receivable", "invoiced", "due")]
    rows = invoices.join(lines, "invoice_id", "left").join(due, "invoice_id", "left").select(
        "invoice_id", "invoice_number", "customer_id", "issued_at", "ordered", F.inline(F.array(*(
            F.struct(F.lit(name).alias("check_name"), F.coalesce(expected, F.lit(0)).cast(MONEY).alias("expected"),
                     F.coalesce(actual, F.lit(0)).cast(MONEY).alias("actual")) for name, expected, actual in checks))))
    return rows.filter((F.col("check_name") != "order") | F.col("ordered").isNotNull()).select(
        "invoice_id", "check_name", "invoice_number", "customer_id", "issued_at", "expected", "actual",
        (F.col("actual") - F.col("expected")).cast(MONEY).alias("difference"))


def billing_reconciliation_report(t: Tables, start: date, end: date, out_root: str, tolerance: float = 0.01) -> DataFrame:
    """Write the checks that differ by more than the tolerance, and per check how many invoices agree and differ."""
    path = scratch_path(t.spark, "invoice-checks")
    invoice_checks(t, start, end).write.parquet(path)
    checks = t.spark.read.parquet(path)
    differs = F.abs("difference") > F.lit(str(tolerance)).cast(MONEY)
    run = ReportRun(t.spark, out_root, "billing_reconciliation", f"{run_stamp(start)}_{run_stamp(end)}")
    found = run.write("differences", checks.filter(differs))
    run.write("summary", checks.groupBy("check_name").agg(
        F.count_if(~differs).alias("agree"), F.count_if(differs).alias("differ"), F.sum("expected").alias("expected"),
        F.sum("actual").alias("actual")))
    run.publish()
    return found


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

CASH_FORECAST_SQL = D.render_sql("""
WITH i AS (SELECT r.*, n.customer_id FROM receivable r JOIN invoice n ON n.invoice_id = r.invoice_id
           WHERE r.cancelled_at IS NULL AND n.status <> 'C'),
p AS (SELECT customer_id, date_diff('day', CAST(due_at AS DATE), CAST(paid_at AS DATE)) AS days FROM i
      WHERE due_at IS NOT NULL AND CAST(paid_at AS DATE) > {as_of} - INTERVAL 12 MONTH AND CAST(paid_at AS DATE) <= {as_of}),
d AS (SELECT customer_id, CAST(floor(avg(days) + 0.5) AS INTEGER) AS delay FROM p GROUP BY customer_id),
o AS (SELECT coalesce(amount_due, 0) AS amount, CAST(due_at AS DATE) AS due, CAST(due_at AS DATE) + coalesce(
          (SELECT delay FROM d WHERE d.customer_id IS NOT DISTINCT FROM i.customer_id), (SELECT CAST(floor(avg(days) + 0.5) AS INTEGER) FROM p), 0) AS expected
      FROM i WHERE (issued_at IS NULL OR CAST(issued_at AS DATE) <= {as_of}) AND (paid_at IS NULL OR CAST(paid_at AS DATE) > {as_of})),
m AS (SELECT CASE WHEN due >= {as_of} THEN CAST(date_trunc('week', due) AS DATE) END AS week, amount AS d, 0 AS e, 0 AS n FROM o
      UNION ALL SELECT CASE WHEN expected >= {as_of} THEN CAST(date_trunc('week', expected) AS DATE) END, 0, amount, 1 FROM o),
w AS (SELECT CAST(unnest(generate_series(date_trunc('week', {as_of}), coalesce((SELECT max(week) FROM m), date_trunc('week', {as_of})),
                                         INTERVAL 7 DAY)) AS DATE) AS week UNION ALL SELECT NULL)
SELECT w.week, coalesce(sum(d), 0) AS due_amount, coalesce(sum(e), 0) AS expected_amount, coalesce(sum(n), 0) AS instalments
FROM w LEFT JOIN m ON m.week IS NOT DISTINCT FROM w.week GROUP BY w.week""")

BILLING_RECONCILIATION_SQL = D.render_sql("""
WITH n AS (SELECT * FROM invoice WHERE issued_at >= {start} AND issued_at < {end_excl} AND status <> 'C'),
o AS (SELECT DISTINCT item_id, total FROM sales_order_item),
k AS (SELECT l.invoice_id, l.item_id, l.total, o.total AS ordered FROM invoice_item l JOIN o ON o.item_id = l.item_id),
c AS (SELECT invoice_id, 'lines' AS check_name, coalesce(goods, 0) AS expected,
             coalesce((SELECT sum(total) FROM invoice_item l WHERE l.invoice_id = n.invoice_id), 0) AS actual FROM n
      UNION ALL SELECT invoice_id, 'order', coalesce((SELECT sum(ordered) FROM (SELECT DISTINCT invoice_id, item_id, ordered FROM k) x
                                                      WHERE x.invoice_id = n.invoice_id), 0),
                       coalesce((SELECT sum(total) FROM k WHERE k.invoice_id = n.invoice_id), 0)
      FROM n WHERE invoice_id IN (SELECT invoice_id FROM k)
      UNION ALL SELECT invoice_id, 'receivable', coalesce(total, 0), coalesce((SELECT sum(amount_due) FROM receivable r
                       WHERE r.invoice_id = n.invoice_id AND cancelled_at IS NULL), 0) FROM n)
SELECT c.invoice_id, check_name, n.number AS invoice_number, customer_id, issued_at, expected, actual, actual - expected AS difference
FROM c JOIN n ON n.invoice_id = c.invoice_id WHERE abs(actual - expected) > 0.01""")


def run_cash_forecast_report(spark: SparkSession, root: str) -> DataFrame:
    return cash_forecast_report(Tables(spark, root), D.AS_OF, scratch_path(spark, "reports"))


def run_billing_reconciliation_report(spark: SparkSession, root: str) -> DataFrame:
    return billing_reconciliation_report(Tables(spark, root), D.PERIOD_START, D.PERIOD_END, scratch_path(spark, "reports"))
