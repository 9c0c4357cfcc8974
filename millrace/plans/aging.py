"""Open receivables by how long they are overdue, per customer and for the company."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import days_from, ts_lit
from millrace.functions.numbers import dbl, ratio_pct
from millrace.plans import defaults as D
from millrace.session import scratch_path
from millrace.sources.reports import ReportRun, run_stamp
from millrace.sources.tables import Tables

BANDS = {"not_due": (None, 0), "overdue_1_30": (1, 30), "overdue_31_60": (31, 60), "overdue_61_90": (61, 90),
         "overdue_over_90": (91, None)}


def open_instalments(t: Tables, as_of: date) -> DataFrame:
    """Instalments open at the end of `as_of`: customer_id, due_at, amount (NULL as 0) and days overdue (0 if not due).

    Open means issued by then (or without an issue date), not paid by then, not cancelled, and on an uncancelled invoice.
    Instalments without a due date are not due.
    """
    tomorrow = ts_lit(as_of + timedelta(days=1))
    instalments = t.receivable.filter(
        F.col("cancelled_at").isNull() & (F.col("issued_at").isNull() | (F.col("issued_at") < tomorrow))
        & (F.col("paid_at").isNull() | (F.col("paid_at") >= tomorrow))
    ).select("invoice_id", "due_at", F.coalesce("amount_due", F.lit(0)).alias("amount"),
             F.greatest(F.coalesce(days_from(as_of, F.col("due_at")), F.lit(0)), F.lit(0)).alias("days"))
    return instalments.join(t.invoice.filter(F.col("status") != "C").select("invoice_id", "customer_id"), "invoice_id")


def receivables_aging(t: Tables, as_of: date) -> DataFrame:
    """One row per customer with instalments that were open at the end of `as_of`, invoices without a customer being one."""
    def band(low: int | None, high: int | None) -> F.Column:
        inside = F.col("days") >= (low or 0)
        if high is not None:
            inside = inside & (F.col("days") <= high)
        return F.sum(F.when(inside, F.col("amount")).otherwise(0))

    customers = open_instalments(t, as_of).groupBy("customer_id").agg(
        F.count("*").alias("instalments"), *(band(*limits).alias(name) for name, limits in BANDS.items()),
        F.sum("amount").alias("open_total"), F.max("days").alias("max_days_overdue"))
    company = customers.agg(F.sum("open_total")).scalar()
    names = t.party.select(F.col("party_id").alias("customer_id"), F.col("name").alias("customer_name"))
    return customers.join(names, "customer_id", "left").select(
        "customer_id", "customer_name", "instalments", *(dbl(F.col(name)).alias(name) for name in BANDS),
        dbl(F.col("open_total")).alias("open_total"),
        ratio_pct(F.col("open_total") - F.col("not_due"), F.col("open_total")).alias("overdue_pct"),
        ratio_pct(F.col("open_total"), company).alias("share_pct"), "max_days_overdue")


def receivables_aging_report(t: Tables, as_of: date, out_root: str) -> DataFrame:
    """Write the customers and the company's total per band as one run; return the customers as written."""
    run = ReportRun(t.spark, out_root, "receivables_aging", run_stamp(as_of))
    customers = run.write("customers", receivables_aging(t, as_of))
    totals = customers.agg(*(F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in BANDS))
    run.write("bands", totals.unpivot([], list(BANDS), "band", "total"))
    run.publish()
    return customers


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

RECEIVABLES_AGING_SQL = D.render_sql("""
WITH r AS (SELECT n.customer_id, coalesce(r.amount_due, 0) AS amount,
                  coalesce(greatest(date_diff('day', CAST(r.due_at AS DATE), {as_of}), 0), 0) AS days
           FROM receivable r JOIN invoice n ON n.invoice_id = r.invoice_id
           WHERE r.cancelled_at IS NULL AND n.status <> 'C'
             AND (r.issued_at IS NULL OR CAST(r.issued_at AS DATE) <= {as_of})
             AND (r.paid_at IS NULL OR CAST(r.paid_at AS DATE) > {as_of})),
c AS (SELECT customer_id, count(*) AS instalments, coalesce(sum(amount) FILTER (WHERE days = 0), 0) AS not_due,
             coalesce(sum(amount) FILTER (WHERE days BETWEEN 1 AND 30), 0) AS overdue_1_30,
             coalesce(sum(amount) FILTER (WHERE days BETWEEN 31 AND 60), 0) AS overdue_31_60,
             coalesce(sum(amount) FILTER (WHERE days BETWEEN 61 AND 90), 0) AS overdue_61_90,
             coalesce(sum(amount) FILTER (WHERE days > 90), 0) AS overdue_over_90, sum(amount) AS open_total,
             max(days) AS max_days_overdue FROM r GROUP BY customer_id)
SELECT c.*, p.name AS customer_name,
       CASE WHEN open_total <> 0 THEN CAST(open_total - not_due AS DOUBLE) * 100 / CAST(open_total AS DOUBLE) END AS overdue_pct,
       CASE WHEN sum(open_total) OVER () <> 0
            THEN CAST(open_total AS DOUBLE) * 100 / CAST(sum(open_total) OVER () AS DOUBLE) END AS share_pct
FROM c LEFT JOIN party p ON p.party_id = c.customer_id""")


def run_receivables_aging_report(spark: SparkSession, root: str) -> DataFrame:
    return receivables_aging_report(Tables(spark, root), D.AS_OF, scratch_path(spark, "reports"))
