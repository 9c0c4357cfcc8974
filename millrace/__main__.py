"""Command line for the whole report jobs.

    python -m millrace <job> --tables DIR --out DIR --as-of YYYY-MM-DD [--year N] [--start D --end D] [--month N]

`python -m millrace --help` lists the jobs. commissions needs --rules, dashboard and dashboard_checks --settings. Each job
prints the (table_name, rows) or the rows it wrote. intraday picks up where its last run stopped. dashboard_checks ends with a
failing exit status when a check fails.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import month_start
from millrace.plans import cash, deliveries, income, opportunities, stock_use
from millrace.plans import workbooks as W
from millrace.plans.aging import receivables_aging_report
from millrace.plans.alerts import customers_at_risk, daily_alerts, written_report
from millrace.plans.commercial import load_settings
from millrace.plans.dashboard import commercial_dashboard_refresh, dashboard_validation, failed_checks
from millrace.session import local_session
from millrace.sources.tables import Tables, table_path
from millrace.streaming.intraday_sales import refresh_intraday_sales


def _dashboard(t: Tables, a: argparse.Namespace):
    settings, contract_patterns = load_settings(t.spark, a.settings)
    return commercial_dashboard_refresh(t, a.as_of, settings, contract_patterns, a.out)


def _dashboard_checks(t: Tables, a: argparse.Namespace):
    settings, contract_patterns = load_settings(t.spark, a.settings)
    return dashboard_validation(t, a.as_of, settings, contract_patterns, a.out)


def _backlog(t: Tables, a: argparse.Namespace):
    orders = t.get("production_order").withColumn("production_qty", F.col("qty"))
    return W.backlog_workbook(t, a.as_of, orders, a.out)


def _intraday(t: Tables, a: argparse.Namespace):
    return refresh_intraday_sales(t.spark, t, table_path(a.tables, "sales_order"), table_path(a.tables, "sales_order_item"),
                                  a.out, f"{a.out}/intraday_checkpoint")


JOBS = {
    "sales": lambda t, a: W.sales_workbook(t, a.as_of, a.out, a.start, a.end),
    "comparatives": lambda t, a: W.comparatives_workbook(t, a.year or a.as_of.year, a.out),
    "dashboard": _dashboard,
    "dashboard_checks": _dashboard_checks,
    "intraday": _intraday,
    "backlog": _backlog,
    "margins": lambda t, a: W.margin_workbook(t, month_start(a.start or a.as_of), a.out),
    "income": lambda t, a: income.income_statement_report(t, a.start, a.end, a.out),
    "receivables": lambda t, a: W.receivables_ledger_job(t, a.start, a.end, a.out),
    "paid_receivables": lambda t, a: W.paid_receivables_job(t, a.month or a.as_of.month, a.year or a.as_of.year, a.out),
    "collections": lambda t, a: W.collection_job(t, a.start or month_start(a.as_of), a.end or a.as_of, a.out),
    "commissions": lambda t, a: W.commission_statement_job(t, a.month or a.as_of.month, a.year or a.as_of.year, a.rules, a.out),
    "aging": lambda t, a: receivables_aging_report(t, a.as_of, a.out),
    "cash_forecast": lambda t, a: cash.cash_forecast_report(t, a.as_of, a.out),
    "billing": lambda t, a: cash.billing_reconciliation_report(t, a.start, a.end, a.out),
    "alerts": lambda t, a: written_report(daily_alerts(t, a.as_of), a.out, "daily_alerts", a.as_of),
    "customer_risk": lambda t, a: written_report(customers_at_risk(t, a.as_of), a.out, "customer_risk", a.as_of),
    "opportunities": lambda t, a: opportunities.quote_opportunity_report(t, a.as_of, a.out),
    "deliveries": lambda t, a: deliveries.delivery_performance_report(t, a.start, a.end, a.out),
    "order_to_cash": lambda t, a: deliveries.order_to_cash_report(t, a.start, a.end, a.out),
    "warehouse_minimums": lambda t, a: W.warehouse_minimums_job(t, a.as_of, a.out),
    "rotor_stator": lambda t, a: W.rotor_stator_job(t, a.as_of, a.out),
    "director_stock": lambda t, a: W.director_stock_job(t, a.as_of, a.out),
    "stock_allocation": lambda t, a: stock_use.stock_allocation_report(t, a.as_of, a.out),
    "stock_turnover": lambda t, a: stock_use.stock_turnover_report(t, a.as_of, a.out),
    "order_history": lambda t, a: W.order_count_history(t, a.start, a.end, a.out),
}
NEEDED = {"commissions": ("rules",), "dashboard": ("settings",), "dashboard_checks": ("settings",)} | dict.fromkeys(
    ("income", "receivables", "billing", "deliveries", "order_to_cash", "order_history"), ("start", "end"))


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="millrace")
    p.add_argument("job", choices=JOBS)
    p.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    p.add_argument("--out", required=True, help="folder the report runs are written under")
    p.add_argument("--as-of", type=date.fromisoformat, required=True, help="the reference date of the run")
    p.add_argument("--year", type=int, default=None)
    p.add_argument("--month", type=int, default=None)
    p.add_argument("--start", type=date.fromisoformat, default=None)
    p.add_argument("--end", type=date.fromisoformat, default=None)
    p.add_argument("--rules", default=None, help="commission rule sheet, a comma-separated file with a header")
    p.add_argument("--settings", default=None, help="folder of territories, excluded cities, targets and contract customers")
    p.add_argument("--master", default=None, help="local[N] to run on this machine; omit under spark-submit")
    a = p.parse_args(argv)
    if missing := [name for name in NEEDED.get(a.job, ()) if getattr(a, name) is None]:
        p.error(f"{a.job} needs " + " and ".join(f"--{name}" for name in missing))
    if a.master:
        spark = local_session(cores=a.master.removeprefix("local[").removesuffix("]"))
    else:
        spark = SparkSession.builder.getOrCreate()
    result = JOBS[a.job](Tables(spark, a.tables), a)
    result.show(50, truncate=False)
    if a.job == "dashboard_checks" and (failed := failed_checks(result)):
        raise SystemExit("failed: " + ", ".join(failed))


if __name__ == "__main__":
    main()
