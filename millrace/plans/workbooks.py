"""Whole report jobs: each builds a report's tables, writes them as one run, and returns what it wrote.

What a job needs more than once it computes once: reports over the same sales start from one written population, and
summaries read the table they summarise back as written. Output goes under `out_root` (on a cluster, a folder
every executor can reach, such as one under `spark.checkpoint.dir`).
"""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import add_months, month_end, month_start, trailing_start
from millrace.operators.population import with_stored_sales
from millrace.plans import backlog as B
from millrace.plans import commissions as CM
from millrace.plans import fiscal as FI
from millrace.plans import defaults as D
from millrace.plans import inventory as I
from millrace.plans import margins as M
from millrace.plans import sales as S
from millrace.plans import trends as TR
from millrace.plans.commercial import territory_audit_tables
from millrace.plans.quality import check_constraints
from millrace.plans.receivables import (
    PRODUCT_CLASSES,
    collection_list,
    collection_summaries,
    ledger_totals,
    payment_allocation,
    payment_summaries,
    receivables_control_totals,
    receivables_ledger,
    reconcile,
)
from millrace.plans.salaries import salary_report_tables
from millrace.session import scratch_path, shared_dir
from millrace.sources.reports import (
    ReportRun,
    read_report,
    read_text,
    run_stamp,
    write_by_owner,
    write_report,
    write_text,
)
from millrace.sources.tables import Tables


class ReportCheckFailed(RuntimeError):
    """A check that must pass before a report is written did not."""


def default_out_root(spark: SparkSession) -> str:
    return os.path.join(shared_dir(spark), "reports")


def backlog_workbook(t: Tables, as_of: date, production_orders: DataFrame, out_root: str) -> DataFrame:
    """The daily backlog report: six tables written under the as_of run stamp."""
    t = with_stored_sales(t, only=~F.col("status").isin("C", "F"))
    tables = {
        "backlog": B.backlog(t, as_of),
        "awaiting_invoice": B.awaiting_invoice(t, as_of),
        "lines_in_production": B.lines_in_production(t, production_orders, as_of),
        "stock_availability": B.stock_availability(t),
        "backlog_summary": B.backlog_summary(t, as_of),
        "backlog_top_customers": B.backlog_top_customers(t, as_of),
    }
    return write_report(tables, out_root, "backlog", run_stamp(as_of))


def margin_workbook(t: Tables, month: date, out_root: str, threshold: float = 20) -> DataFrame:
    """The monthly margin report for the calendar month starting at `month`."""
    start, end = month_start(month), month_end(month)
    t = with_stored_sales(t, start, end)
    tables = {
        "line_margins": M.line_margins(t, start, end),
        "margin_by_seller": M.margin_by_seller(t, start, end),
        "margin_by_customer": M.margin_by_customer(t, start, end),
        "margin_alerts": M.margin_alerts(t, start, end, threshold),
        "last_purchase_margin": M.last_purchase_margin(t, start, end),
        "margin_summary": M.margin_summary(t, start, end, threshold),
    }
    return write_report(tables, out_root, "margins", run_stamp(start))


def sales_workbook(t: Tables, as_of: date, out_root: str, start: date | None = None, end: date | None = None
                   ) -> DataFrame:
    """The period sales report (default: month to date of as_of)."""
    start = start or month_start(as_of)
    end = end or as_of
    period = with_stored_sales(t, start, end)
    tables = {
        "sales_lines": S.sales_lines(period, start, end),
        "order_summary": S.order_summary(period, start, end),
        "sales_by_seller_month": S.sales_by_seller_month(period, start, end),
        "customer_ranking": S.customer_ranking(period, start, end),
        "top_products": S.top_products(period, start, end, 50),
        "undelivered_lines": S.undelivered_lines(t, as_of),
        "order_quote_origin": S.order_quote_origin(t, start, end),
        "invoices_for_orders": S.invoices_for_orders(period, start, end),
        "monthly_comparison": S.monthly_comparison(t, as_of),
    }
    return write_report(tables, out_root, "sales", f"{run_stamp(start)}_{run_stamp(end)}")


def comparatives_workbook(t: Tables, year: int, out_root: str) -> DataFrame:
    """The yearly comparison report."""
    t = with_stored_sales(t, date(year - 1, 1, 1), date(year, 12, 31))
    tables = {
        "monthly_sales_yoy": TR.monthly_sales_yoy(t, year),
        "abc_customers": TR.abc_customers(t, year),
        "abc_materials": TR.abc_materials(t, year),
        "customer_retention": TR.customer_retention(t, year),
        "retention_summary": TR.retention_summary(t, year),
        "quote_conversion_monthly": TR.quote_conversion_monthly(t, date(year - 1, 1, 1), date(year, 12, 31)),
        "seller_ranking_yoy": TR.seller_ranking_yoy(t, year),
    }
    return write_report(tables, out_root, "comparatives", str(year))


def order_count_series(t: Tables, start_month: date, end_month: date) -> DataFrame:
    """Uncancelled orders per calendar month in [start_month, end_month], zero-filled by a calendar spine."""
    first, last = month_start(start_month), month_start(end_month)
    orders = t.sales_order.filter(
        (F.col("status") != "C")
        & (F.col("ordered_at") >= F.lit(f"{first} 00:00:00").cast("timestamp_ntz"))
        & (F.col("ordered_at") < F.lit(f"{add_months(last, 1)} 00:00:00").cast("timestamp_ntz"))
    )
    counts = orders.groupBy(F.trunc(F.to_date("ordered_at"), "month").alias("month")).agg(
        F.count_distinct("order_id").alias("orders")
    )
    spine = t.spark.range(1).select(
        F.explode(F.sequence(F.lit(first.isoformat()).cast("date"), F.lit(last.isoformat()).cast("date"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return spine.join(counts, "month", "left").select(
        F.year("month").alias("year"), F.month("month").alias("month"),
        F.date_format("month", "MM/yyyy").alias("label"), F.coalesce("orders", F.lit(0)).alias("orders"),
    )


def order_count_yearly(series: DataFrame) -> DataFrame:
    """Yearly totals of a zero-filled monthly series: total, mean (2 dp), max and min, zero months included."""
    return series.groupBy("year").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.round(F.avg("orders"), 2).alias("mean_monthly"),
        F.max("orders").cast("bigint").alias("max_monthly"),
        F.min("orders").cast("bigint").alias("min_monthly"),
    )


def order_count_history(t: Tables, start_month: date, end_month: date, out_root: str) -> DataFrame:
    """Write the zero-filled monthly order series and its yearly summary; return the summary as written."""
    series = order_count_series(t, start_month, end_month)
    stamp = f"{run_stamp(month_start(start_month))}_{run_stamp(month_start(end_month))}"
    run = ReportRun(t.spark, out_root, "order_counts", stamp)
    yearly = run.write("yearly", order_count_yearly(run.write("monthly", series)))
    run.publish()
    return yearly


def _fail_on(checks: DataFrame, what: str) -> None:
    bad = checks.filter(~F.col("ok")).collect()
    if bad:
        detail = "; ".join(f"{r['check']}: {r['violations']} (e.g. {', '.join(r['examples'])})" for r in bad)
        raise ReportCheckFailed(f"{what} failed its checks: {detail}")


def receivables_ledger_job(t: Tables, start: date, end: date, out_root: str, include_foreign: bool = False,
                           tolerance: float = 0.01) -> DataFrame:
    """Check, reconcile and write the receivables ledger of invoices issued in [start, end].

    The ledger is checkpointed first; the key and class checks and the reconciliation read that copy, so the joins run
    once. If a check fails, nothing is written.
    """
    shared_dir(t.spark)
    stamp = f"{run_stamp(start)}_{run_stamp(end)}"
    ledger = receivables_ledger(t, start, end, include_foreign).checkpoint()
    _fail_on(check_constraints(ledger, ["receivable_id"], {"product_class": list(PRODUCT_CLASSES)}), "ledger")
    totals = ledger_totals(ledger)
    recon = reconcile(totals, receivables_control_totals(t, start, end, include_foreign), tolerance)
    write_report({"ledger": ledger, "summary": totals, "reconciliation": recon}, out_root, "receivables", stamp)
    return read_report(t.spark, out_root, "receivables", "ledger", stamp)


def paid_receivables_job(t: Tables, month: int, year: int, out_root: str, include_foreign: bool = False) -> DataFrame:
    """Write the month's payment allocation and its summaries; return the allocation as written."""
    run = ReportRun(t.spark, out_root, "paid_receivables", f"{year:04d}{month:02d}")
    allocation = run.write("allocation", payment_allocation(t, month, year, include_foreign))
    run.write("summaries", payment_summaries(allocation))
    run.publish()
    return allocation


def warehouse_minimums_job(t: Tables, as_of: date, out_root: str, days: int = 90, stock_type: str = "AL",
                           sheet: DataFrame | None = None) -> DataFrame:
    """Load the minimum-stock sheet, write the prioritised replenishment plan, its issues and its summaries."""
    sheet = sheet if sheet is not None else t.stock_minimum
    run = ReportRun(t.spark, out_root, "warehouse_minimums", run_stamp(as_of))
    plan = run.write("plan", I.replenishment(t, as_of, sheet, days, stock_type).orderBy(*I.plan_order("consumption_qty")))
    run.write("sheet_issues", I.minimum_issues(sheet))
    classed = plan.withColumn("class", I.item_class(F.col("description")))
    run.write("summaries", I.inventory_summaries(classed, "consumption_qty"))
    run.publish()
    return plan


def rotor_stator_job(t: Tables, as_of: date, out_root: str, months: int = 24, cover: float = 2.0) -> DataFrame:
    """Write the suggested-minimum plan and its summaries; return the plan as written."""
    run = ReportRun(t.spark, out_root, "rotor_stator", run_stamp(as_of))
    plan = run.write("plan", I.suggested_minimums(t, as_of, None, months, cover).orderBy(*I.plan_order("total")))
    run.write("summaries", I.inventory_summaries(plan))
    run.publish()
    return plan


def director_stock_job(t: Tables, as_of: date, out_root: str, months: int = 24,
                       cover_by_class: dict[str, float] | None = None, floor: float = 0.35) -> DataFrame:
    """Write minimums by class with the seasonal minimums and profile beside them; return the plan."""
    t = with_stored_sales(t, trailing_start(as_of, months=months))
    run = ReportRun(t.spark, out_root, "director_stock", run_stamp(as_of))
    plan = run.write("plan", I.minimums_by_class(t, as_of, None, months, cover_by_class))
    seasonal = run.write("seasonal_minimums", I.seasonal_minimums(t, as_of, None, months, cover_by_class, floor))
    run.write("seasonal_minimums_by_month", I.seasonal_minimums_wide(seasonal))
    run.write("seasonal_profile", I.seasonal_profile(t, as_of, months))
    run.publish()
    return plan


def commission_rules_job(spark: SparkSession, rule_sheet: str, out_root: str, stamp: str = "current") -> DataFrame:
    """Load the rule sheet and write its rules and the rows whose rate or year failed to parse; return the rules as
    written."""
    raw = CM.read_rule_sheet(spark, rule_sheet)
    write_report({"rules": CM.conform_rules(raw), "issues": CM.rule_parse_issues(raw)}, out_root, "commission_rules", stamp)
    return read_report(spark, out_root, "commission_rules", "rules", stamp)


def commission_statement_job(t: Tables, month: int, year: int, rule_sheet: str, out_root: str, house: str = "HOUSE",
                             seller: str | None = None, include_foreign: bool = False, sep: str = ",") -> DataFrame:
    """Load and validate the rule sheet, price the month's commissionable invoices, write detail and summaries.

    Rows of the sheet whose rate or year failed to parse are written beside the statement. Returns the statement as
    written.
    """
    raw = CM.read_rule_sheet(t.spark, rule_sheet, sep)
    rules = CM.conform_rules(raw)
    run = ReportRun(t.spark, out_root, "commissions", f"{year:04d}{month:02d}")
    statement = run.write("statement", CM.commissions(t, month, year, rules, house, seller, include_foreign))
    run.write("summaries", CM.commission_summaries(statement))
    run.write("rule_issues", CM.rule_parse_issues(raw))
    run.write("rules", rules)
    run.publish()
    return statement


def fiscal_ledger_job(t: Tables, start: date, end: date, lists, folder: str, stamp: str | None = None
                      ) -> tuple[DataFrame, DataFrame]:
    """Write the fiscal ledger of a period as ';'-separated UTF-8 text with a header, and its net revenue beside
    it. Returns the ledger and the (path, rows) of both files. The ledger is computed once, into the shared folder."""
    stamp = stamp or datetime.now().strftime("%Y%m%dT%H%M%S%f")
    path = scratch_path(t.spark, "fiscal-ledger")
    FI.fiscal_ledger(t, start, end, lists).write.parquet(path)
    ledger = t.spark.read.parquet(path)
    name = f"fiscal_ledger_{run_stamp(start)}_{run_stamp(end)}"
    files = write_text(ledger, folder, name, stamp).unionByName(
        write_text(FI.net_revenue_of(ledger.select("kind", "total")), folder, name + "_net", stamp)
    )
    return ledger, files


def revenue_forecast_job(t: Tables, as_of: date, lists, out_root: str, years: int = 5, reset_trend: bool = False
                         ) -> DataFrame:
    """Write the monthly base, its mean growth and the forecast row; return the forecast as written."""
    run = ReportRun(t.spark, out_root, "revenue_forecast", run_stamp(as_of))
    monthly = run.write("monthly", FI.net_revenue_monthly(t, as_of, lists, years))
    run.write("mean_growth", FI.mean_growth(monthly))
    forecast = run.write("forecast", FI.revenue_forecast(monthly, as_of, years, reset_trend))
    run.publish()
    return forecast


def collection_job(t: Tables, start: date, end: date, out_root: str, rules: DataFrame | None = None,
                   excluded: DataFrame | None = None, house: str = "HOUSE", filters=None,
                   states: list[str] | None = None) -> DataFrame:
    """Write the collection list once per representative (safe folder names, a fallback for a missing one) and its
    summaries; return the list."""
    stamp = f"{run_stamp(start)}_{run_stamp(end)}"
    listing = collection_list(t, start, end, rules, excluded, house, filters)
    write_by_owner(listing, "representative", out_root, "collections_by_representative", stamp)
    written = t.spark.read.parquet(os.path.join(out_root, "collections_by_representative")).filter(
        F.col("run") == stamp).drop("run", "owner")
    write_report({"summaries": collection_summaries(written, states)}, out_root, "collections", stamp)
    return written


def salary_report_job(hr, as_of: date, out_root: str, months: int = 12, limit_pct: float = 30) -> DataFrame:
    """Write the salary report's tables as one run; return the active workforce as written."""
    tables = salary_report_tables(hr, as_of, months, limit_pct)
    spark = tables["active_workforce"].sparkSession
    write_report(tables, out_root, "salaries", run_stamp(as_of))
    return read_report(spark, out_root, "salaries", "active_workforce", run_stamp(as_of))


def territory_audit_job(t: Tables, year: int, state: str, settings, out_root: str) -> DataFrame:
    """Write one state's order detail and its totals by city and by representative; return the city totals."""
    stamp = f"{year}_{run_stamp(state.strip().upper())}"
    write_report(territory_audit_tables(t, year, state, settings), out_root, "territory_audit", stamp)
    return read_report(t.spark, out_root, "territory_audit", "by_city", stamp)


def report_run_read(t: Tables, out_root: str) -> DataFrame:
    """Write two runs of the order-count history, then read the newest run of its monthly table back."""
    order_count_history(t, date(2021, 1, 1), date(2021, 12, 1), out_root)
    order_count_history(t, date(2022, 1, 1), date(2022, 12, 1), out_root)
    return read_report(t.spark, out_root, "order_counts", "monthly")


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB): row counts of the tables each job writes.

def _counts_sql(parts: dict[str, str]) -> str:
    return "\nUNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({sql}) x"
                               for name, sql in parts.items())


MARGIN_MONTH = date(D.YEAR, 6, 1)


def _for_month(sql: str, month: date) -> str:
    """The period SQL of the margin reports moved from the default period to one calendar month."""
    period = (f"TIMESTAMP '{D.PERIOD_START} 00:00:00'", f"TIMESTAMP '{date(D.PERIOD_END.year + 1, 1, 1)} 00:00:00'")
    return sql.replace(period[0], f"TIMESTAMP '{month} 00:00:00'").replace(
        period[1], f"TIMESTAMP '{add_months(month, 1)} 00:00:00'")


MARGIN_WORKBOOK_SQL = _counts_sql({
    "line_margins": _for_month(M.LINE_MARGINS_SQL, MARGIN_MONTH),
    "margin_by_seller": _for_month(M.MARGIN_BY_SELLER_SQL, MARGIN_MONTH),
    "margin_by_customer": _for_month(M.MARGIN_BY_CUSTOMER_SQL, MARGIN_MONTH),
    "margin_alerts": _for_month(M.MARGIN_ALERTS_SQL, MARGIN_MONTH),
    "last_purchase_margin": _for_month(M.LAST_PURCHASE_MARGIN_SQL, MARGIN_MONTH),
    "margin_summary": "SELECT 1",
})

def _for_period(sql: str, start: date, end: date) -> str:
    """Period SQL moved from the default period to [start, end]."""
    period = (f"TIMESTAMP '{D.PERIOD_START} 00:00:00'", f"TIMESTAMP '{date(D.PERIOD_END.year + 1, 1, 1)} 00:00:00'")
    nxt = date.fromordinal(end.toordinal() + 1)
    return sql.replace(period[0], f"TIMESTAMP '{start} 00:00:00'").replace(period[1], f"TIMESTAMP '{nxt} 00:00:00'")


_MTD = (month_start(D.AS_OF), D.AS_OF)

SALES_WORKBOOK_SQL = _counts_sql({
    "sales_lines": _for_period(S.SALES_LINES_SQL, *_MTD),
    "order_summary": _for_period(S.ORDER_SUMMARY_SQL, *_MTD),
    "sales_by_seller_month": _for_period(S.SALES_BY_SELLER_MONTH_SQL, *_MTD),
    "customer_ranking": _for_period(S.CUSTOMER_RANKING_SQL, *_MTD),
    "top_products": _for_period(S.TOP_PRODUCTS_SQL, *_MTD),
    "undelivered_lines": S.UNDELIVERED_LINES_SQL,
    "order_quote_origin": _for_period(S.ORDER_QUOTE_ORIGIN_SQL, *_MTD),
    "invoices_for_orders": _for_period(S.INVOICES_FOR_ORDERS_SQL, *_MTD),
    "monthly_comparison": S.MONTHLY_COMPARISON_SQL,
})

COMPARATIVES_WORKBOOK_SQL = _counts_sql({
    "monthly_sales_yoy": TR.MONTHLY_SALES_YOY_SQL, "abc_customers": TR.ABC_CUSTOMERS_SQL,
    "abc_materials": TR.ABC_MATERIALS_SQL, "customer_retention": TR.CUSTOMER_RETENTION_SQL,
    "retention_summary": TR.RETENTION_SUMMARY_SQL, "quote_conversion_monthly": TR.QUOTE_CONVERSION_MONTHLY_SQL,
    "seller_ranking_yoy": TR.SELLER_RANKING_YOY_SQL,
})

ORDER_COUNT_HISTORY_SQL = f"""
WITH m AS (SELECT CAST(r.month AS DATE) AS month FROM range(DATE '{D.HISTORY_START_MONTH}',
                  DATE '{add_months(D.HISTORY_END_MONTH, 1)}', INTERVAL 1 MONTH) r(month)),
c AS (SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, count(DISTINCT order_id) AS n FROM sales_order
      WHERE status <> 'C' GROUP BY 1),
s AS (SELECT year(m.month) AS year, coalesce(c.n, 0) AS n FROM m LEFT JOIN c ON c.month = m.month)
SELECT CAST(year AS INTEGER) AS year, CAST(sum(n) AS BIGINT) AS orders, round(avg(n), 2) AS mean_monthly,
       CAST(max(n) AS BIGINT) AS max_monthly, CAST(min(n) AS BIGINT) AS min_monthly FROM s GROUP BY year"""


# ---------------------------------------------------------------------------------------------------------------
# Runs with the default parameters, writing under the session's shared folder.

def _stamped_root(spark: SparkSession) -> str:
    return default_out_root(spark)


def run_margin_workbook_export(spark: SparkSession, root: str) -> DataFrame:
    return margin_workbook(Tables(spark, root), MARGIN_MONTH, _stamped_root(spark))


def run_sales_workbook_export(spark: SparkSession, root: str) -> DataFrame:
    return sales_workbook(Tables(spark, root), D.AS_OF, _stamped_root(spark))


def run_comparatives_workbook_export(spark: SparkSession, root: str) -> DataFrame:
    return comparatives_workbook(Tables(spark, root), D.YEAR, _stamped_root(spark))


def run_order_count_history_report(spark: SparkSession, root: str) -> DataFrame:
    return order_count_history(Tables(spark, root), D.HISTORY_START_MONTH, D.HISTORY_END_MONTH, _stamped_root(spark))


def run_receivables_ledger_export(spark: SparkSession, root: str) -> DataFrame:
    return receivables_ledger_job(Tables(spark, root), D.PERIOD_START, D.PERIOD_END, _stamped_root(spark))


def run_paid_receivables_by_state_export(spark: SparkSession, root: str) -> DataFrame:
    return paid_receivables_job(Tables(spark, root), D.PAID_MONTH, D.PAID_YEAR, _stamped_root(spark))


def run_warehouse_minimums_report(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_minimums_job(Tables(spark, root), D.AS_OF, _stamped_root(spark))


def run_rotor_stator_minimums_report(spark: SparkSession, root: str) -> DataFrame:
    return rotor_stator_job(Tables(spark, root), D.AS_OF, _stamped_root(spark))


def run_director_stock_report(spark: SparkSession, root: str) -> DataFrame:
    return director_stock_job(Tables(spark, root), D.AS_OF, _stamped_root(spark))


def run_order_count_monthly(spark: SparkSession, root: str) -> DataFrame:
    return order_count_series(Tables(spark, root), D.HISTORY_START_MONTH, D.HISTORY_END_MONTH)


ORDER_COUNT_MONTHLY_SQL = f"""
WITH m AS (SELECT CAST(r.month AS DATE) AS month FROM range(DATE '{D.HISTORY_START_MONTH}',
                  DATE '{add_months(D.HISTORY_END_MONTH, 1)}', INTERVAL 1 MONTH) r(month)),
c AS (SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, count(DISTINCT order_id) AS n FROM sales_order
      WHERE status <> 'C' GROUP BY 1)
SELECT CAST(year(m.month) AS INTEGER) AS year, CAST(month(m.month) AS INTEGER) AS month,
       strftime(m.month, '%m/%Y') AS label, coalesce(c.n, 0) AS orders
FROM m LEFT JOIN c ON c.month = m.month"""


def run_report_run_read(spark: SparkSession, root: str) -> DataFrame:
    return report_run_read(Tables(spark, root), _stamped_root(spark))


REPORT_RUN_READ_SQL = """
WITH m AS (SELECT CAST(r.month AS DATE) AS month FROM range(DATE '2022-01-01', DATE '2023-01-01', INTERVAL 1 MONTH) r(month)),
c AS (SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, count(DISTINCT order_id) AS n FROM sales_order
      WHERE status <> 'C' GROUP BY 1)
SELECT CAST(year(m.month) AS INTEGER) AS year, CAST(month(m.month) AS INTEGER) AS month, strftime(m.month, '%m/%Y') AS label,
       coalesce(c.n, 0) AS orders
FROM m LEFT JOIN c ON c.month = m.month"""


def run_table_snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    stamp = datetime.now().strftime("%Y%m%dT%H%M%S%f")
    return write_text(Tables(spark, root).sales_order, os.path.join(_stamped_root(spark), "snapshots"),
                      "sales_order", stamp)


ORDERS_OF_YEAR = """
SELECT order_id, customer_id, status, internal_no, customer_po, ordered_at, total FROM sales_order
WHERE ordered_at >= make_timestamp_ntz(:year, 1, 1, 0, 0, 0) AND ordered_at < make_timestamp_ntz(:year + 1, 1, 1, 0, 0, 0)
  AND status = :status"""


def query_text_export(t: Tables, sql: str, params: dict, folder: str, run_time: datetime) -> DataFrame:
    """Write the result of a query with named parameters as text under the run's time; return it as read back."""
    result = t.query(sql, params)
    written = write_text(result, folder, "query", run_time.strftime("%Y%m%dT%H%M%S%f"))
    return read_text(t.spark, written.first()["path"], result.schema)


QUERY_TEXT_EXPORT_SQL = """
SELECT order_id, customer_id, nullif(status, '') AS status, nullif(internal_no, '') AS internal_no,
       nullif(customer_po, '') AS customer_po, date_trunc('second', ordered_at) AS ordered_at, total
FROM sales_order WHERE year(ordered_at) = 2025 AND status = 'F'"""


def run_query_text_export(spark: SparkSession, root: str) -> DataFrame:
    return query_text_export(Tables(spark, root), ORDERS_OF_YEAR, {"year": D.YEAR, "status": "F"},
                             os.path.join(_stamped_root(spark), "queries"), datetime.now())
