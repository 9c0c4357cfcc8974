"""The commercial dashboard: its datasets under two scenarios, the headline figures, and the consistency checks.

Scenario 'all' uses every customer; 'without_contract' drops customers matched by the contract-customer name patterns.
The refresh writes the sales population once, with a flag for contract customers, and every dataset of both scenarios starts
from that copy or from the part of it that it needs. A dataset that summarises another reads it back as written. Each
scenario's datasets are published together under the as_of run stamp; the newest run is the latest copy that readers get.
The checks run on what was written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import in_period, month_end, previous_month
from millrace.functions.text import normalize_text
from millrace.operators.abc import abc_classify
from millrace.operators.ordered import materialize
from millrace.operators.population import (
    KEEP_TYPE_23,
    STORED_SALES,
    exclude_customers,
    excluded_customers,
    sale_lines,
    with_stored_sales,
)
from millrace.plans import backlog as B
from millrace.plans import commercial as C
from millrace.plans import defaults as D
from millrace.plans import margins as M
from millrace.plans.sales import NON_SALE_SQL, valid_lines_sql
from millrace.session import scratch_path
from millrace.sources.reports import ReportRun, run_stamp
from millrace.sources.tables import Tables

CHECKS = ("backlog_loaded", "lights_cover_backlog", "sla_queue_matches", "sla_counts_non_negative",
          "mtd_at_least_today", "projection_non_negative", "quote_classes_add_up", "win_rate_in_range",
          "decided_rate_in_range", "won_matches_recount")


def abc_customers_by_name(t: Tables, year: int, exclude: list[str] | None, top: int = 30) -> DataFrame:
    """The dashboard's ABC curve: customers grouped by name, first `top` by revenue."""
    lines = exclude_customers(sale_lines(t, date(year, 1, 1), date(year, 12, 31)), t, exclude)
    names = t.party.select(F.col("party_id").alias("customer_id"), F.col("name").alias("customer_name"))
    per_name = lines.join(names, "customer_id", "inner").groupBy("customer_name").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("total").alias("revenue")
    )
    classified = abc_classify(per_name, "revenue",
                              [F.col("revenue").desc_nulls_last(), F.col("customer_name").asc_nulls_last()])
    return classified.filter(F.col("rank") <= top).withColumn("revenue", F.col("revenue").cast("double"))


def run_abc_customers_by_name(spark, root: str) -> DataFrame:
    return abc_customers_by_name(Tables(spark, root), previous_month(D.AS_OF).year, None)


def _abc_by_name_sql() -> str:
    year = previous_month(D.AS_OF).year
    order = "rev DESC NULLS LAST, customer_name NULLS LAST"
    return f"""
WITH v AS ({valid_lines_sql(NON_SALE_SQL, f"year(o.ordered_at) = {year}")}),
g AS (SELECT p.name AS customer_name, count(DISTINCT v.order_id) AS orders, sum(total) AS rev
      FROM v JOIN party p ON p.party_id = v.customer_id GROUP BY p.name),
t AS (SELECT CAST(sum(rev) AS DOUBLE) AS tot FROM g),
r AS (SELECT g.*, t.tot, sum(rev) OVER (ORDER BY {order} ROWS UNBOUNDED PRECEDING) AS running,
             CASE WHEN t.tot <> 0 THEN round(CAST(rev AS DOUBLE) / t.tot * 100, 2) END AS share_pct,
             row_number() OVER (ORDER BY {order}) AS rank FROM g, t),
s AS (SELECT customer_name, orders, CAST(rev AS DOUBLE) AS revenue,
             CASE WHEN tot IS NULL OR tot = 0 THEN NULL WHEN CAST(running AS DOUBLE) / tot * 100 <= 80 THEN 'A'
                  WHEN CAST(running AS DOUBLE) / tot * 100 <= 95 THEN 'B' ELSE 'C' END AS class, share_pct,
             round(sum(share_pct) OVER (ORDER BY {order} ROWS UNBOUNDED PRECEDING), 2) AS cumulative_pct,
             CAST(rank AS INTEGER) AS rank FROM r)
SELECT * FROM s WHERE rank <= 30"""


ABC_CUSTOMERS_BY_NAME_SQL = _abc_by_name_sql()


def _checks_base(t: Tables, as_of: date, s: C.CommercialSettings) -> DataFrame:
    """Independent counts the checks compare against: awaiting-invoice lines before the customer and seller joins,
    and the month's won quotes counted straight from the quote table."""
    l_lines = exclude_customers(sale_lines(t), t, s.exclude).filter(F.col("status") == "L").agg(
        F.count(F.lit(1))).scalar()
    ref = previous_month(as_of)
    q = t.quote.filter(in_period("created_at", ref, month_end(ref)) & F.col("branch").isin(*s.branches))
    won = exclude_customers(q, t, s.exclude).agg(F.count_if(normalize_text(F.col("status")) == "E")).scalar()
    return t.spark.range(1).select(l_lines.alias("l_lines"), won.alias("won_recount"))


def dashboard_datasets(t: Tables, as_of: date, s: C.CommercialSettings, store: Callable[[str, DataFrame], DataFrame],
                       names: tuple[str, ...] | None = None, recent: Tables | None = None, unbilled: Tables | None = None
                       ) -> dict[str, DataFrame]:
    """The datasets of the dashboard for one scenario (its exclusion is `s.exclude`): all, or those in `names`.

    Each is stored by `store`, which returns the stored copy; datasets that summarise an earlier one start from its copy.
    `recent` and `unbilled` are the tables with only the sales of `recent_period`, and only the lines not yet invoiced.
    """
    ex = s.exclude
    ref = previous_month(as_of)
    recent, unbilled = recent or t, unbilled or t
    done: dict[str, DataFrame] = {}
    builders = {
        "closed_month_sales": lambda: C.closed_month_sales(recent, as_of, ex),
        "month_to_date": lambda: C.month_to_date(recent, as_of, s.targets, ex),
        "month_growth_yoy": lambda: C.month_growth_yoy(recent, as_of, ex),
        "sales_vs_target": lambda: C.sales_vs_target(recent, as_of, s.targets, ex),
        "backlog": lambda: B.backlog(unbilled, as_of, ex),
        "backlog_summary": lambda: B.backlog_summary(unbilled, as_of, ex, done.get("backlog")),
        "action_queue": lambda: B.action_queue(unbilled, as_of, 20, ex, done.get("backlog")),
        "awaiting_invoice": lambda: B.awaiting_invoice(unbilled, as_of, 10, ex),
        "invoicing_sla": lambda: B.invoicing_sla(t, as_of, ex),
        "abc_customers": lambda: abc_customers_by_name(recent, ref.year, ex),
        "margin_alerts": lambda: M.margin_alerts(recent, ref, month_end(ref), 20, 20, ex),
        "territory_ranking": lambda: C.territory_ranking(recent, as_of, s),
        "territory_growth_yoy": lambda: C.territory_growth_yoy(recent, as_of, s),
        "top_movers": lambda: C.top_movers(recent, as_of, s, done.get("territory_growth_yoy")),
        "month_quotes": lambda: C.month_quotes(t, as_of, s),
        "quote_funnel": lambda: C.quote_funnel(t, as_of, s, done.get("month_quotes")),
        "quote_conversion_by_state": lambda: C.quote_conversion_by_state(t, as_of, s, quotes=done.get("month_quotes")),
        "open_quote_queue": lambda: C.open_quote_queue(t, as_of, s, quotes=done.get("month_quotes")),
        "checks_base": lambda: _checks_base(unbilled, as_of, s),
    }
    for name, build in builders.items():
        if names is None or name in names:
            done[name] = store(name, build())
    return done


def headline(scenario: str, d: dict[str, DataFrame]) -> DataFrame:
    """One row of headline figures of a scenario, each taken from its dataset."""
    spark = d["closed_month_sales"].sparkSession
    return spark.range(1).select(
        F.lit(scenario).alias("scenario"),
        d["closed_month_sales"].select("revenue").scalar().alias("closed_month_revenue"),
        d["month_to_date"].select("revenue_mtd").scalar().alias("revenue_mtd"),
        d["month_to_date"].select("projection").scalar().alias("projection"),
        d["month_growth_yoy"].select("revenue_growth_pct").scalar().alias("revenue_growth_pct"),
        d["backlog_summary"].select("lines").scalar().alias("backlog_lines"),
        d["backlog_summary"].select("value").scalar().alias("backlog_value"),
        d["quote_funnel"].select("created").scalar().alias("quotes_created"),
        d["quote_funnel"].select("won").scalar().alias("quotes_won"),
    )


def validate(scenario: str, d: dict[str, DataFrame]) -> DataFrame:
    """The ten consistency checks of one scenario: OK, WARN (no quotes created) or FAIL, with a detail text."""
    spark = d["backlog_summary"].sparkSession
    bs, sla, mtd, qf, base = (d["backlog_summary"], d["invoicing_sla"], d["month_to_date"], d["quote_funnel"],
                              d["checks_base"])
    v = spark.range(1).select(
        bs.select("lines").scalar().alias("lines"),
        bs.select(F.col("late_lines") + F.col("urgent_lines") + F.col("on_time_lines") + F.col("no_deadline_lines"))
        .scalar().alias("lights"),
        sla.select("queued_lines").scalar().alias("queued"),
        sla.select(F.least("entered_lines", "resolved_lines", "queued_lines")).scalar().alias("sla_min"),
        base.select("l_lines").scalar().alias("l_lines"),
        mtd.select("revenue_mtd").scalar().alias("mtd"),
        mtd.select("revenue_today").scalar().alias("today"),
        mtd.select("projection").scalar().alias("projection"),
        qf.select("created").scalar().alias("created"),
        qf.select(F.col("open") + F.col("won") + F.col("lost")).scalar().alias("classes"),
        qf.select("win_rate_pct").scalar().alias("win"),
        qf.select("decided_win_rate_pct").scalar().alias("decided"),
        qf.select("won").scalar().alias("won"),
        base.select("won_recount").scalar().alias("recount"),
    )

    def status(ok: F.Column, quote: bool = False) -> F.Column:
        s = F.when(ok, "OK").otherwise("FAIL")
        return F.when(F.col("created") == 0, "WARN").otherwise(s) if quote else s

    checks = [
        ("backlog_loaded", F.lit("OK"), F.format_string("%d lines", F.col("lines"))),
        ("lights_cover_backlog", status(F.col("lights") == F.col("lines")),
         F.format_string("%d of %d", F.col("lights"), F.col("lines"))),
        ("sla_queue_matches", status(F.col("queued") == F.col("l_lines")),
         F.format_string("queue %d, released lines %d", F.col("queued"), F.col("l_lines"))),
        ("sla_counts_non_negative", status(F.col("sla_min") >= 0), F.format_string("smallest %d", F.col("sla_min"))),
        ("mtd_at_least_today", status(F.col("mtd") >= F.col("today")),
         F.format_string("%.2f >= %.2f", F.col("mtd"), F.col("today"))),
        ("projection_non_negative", status(F.col("projection") >= 0),
         F.format_string("%.2f", F.col("projection"))),
        ("quote_classes_add_up", status(F.col("classes") == F.col("created"), True),
         F.format_string("%d of %d", F.col("classes"), F.col("created"))),
        ("win_rate_in_range", status(F.col("win").between(0, 100), True), F.format_string("%.2f", F.col("win"))),
        ("decided_rate_in_range", status(F.col("decided").between(0, 100), True),
         F.format_string("%.2f", F.col("decided"))),
        ("won_matches_recount", status(F.col("won") == F.col("recount"), True),
         F.format_string("%d and %d", F.col("won"), F.col("recount"))),
    ]
    return v.select(F.inline(F.array(*[
        F.struct(F.lit(scenario).alias("scenario"), F.lit(name).alias("check"), st.alias("status"),
                 detail.alias("detail"))
        for name, st, detail in checks
    ])))


def flagged_sales(t: Tables, contract_patterns: list[str]) -> Tables:
    """The tables with the sales population computed once, each line flagged by whether its customer has a contract, and
    written to the shared folder."""
    lines = sale_lines(t, policy=KEEP_TYPE_23)
    contract = excluded_customers(t, contract_patterns)
    if contract is None:
        lines = lines.withColumn("has_contract", F.lit(False))
    else:
        flagged = contract.distinct().withColumn("has_contract", F.lit(True))
        lines = lines.join(flagged, "customer_id", "left").fillna(False, ["has_contract"])
    path = scratch_path(t.spark, "dashboard-sales")
    lines.write.parquet(path)
    return t.with_tables(**{STORED_SALES: t.spark.read.parquet(path)})


def scenario_tables(sales: Tables, contract_patterns: list[str]) -> dict[str, Tables]:
    """The tables of `flagged_sales` as each scenario sees them: the one without contract customers leaves their lines and
    quotes out."""
    lines = sales.stored(STORED_SALES).filter(~F.col("has_contract"))
    quotes = exclude_customers(sales.quote, sales, contract_patterns)
    return {"all": sales, "without_contract": sales.with_tables(**{STORED_SALES: lines}, quote=quotes)}


def recent_period(as_of: date) -> tuple[date, date]:
    """The dates that the dashboard's sales figures look at: the reference year, the year before, and the month of as_of."""
    year = previous_month(as_of).year
    return date(year - 1, 1, 1), max(date(year, 12, 31), as_of)


def with_invoices_of(t: Tables, day: date) -> Tables:
    """The tables with only one day's invoices and their lines, written to the shared folder."""
    path = scratch_path(t.spark, "invoices-of-the-day")
    t.invoice.filter(in_period("issued_at", day, day)).write.parquet(f"{path}/invoice")
    invoices = t.spark.read.parquet(f"{path}/invoice")
    t.invoice_item.join(invoices, "invoice_id", "left_semi").write.parquet(f"{path}/invoice_item")
    return t.with_tables(invoice=invoices, invoice_item=t.spark.read.parquet(f"{path}/invoice_item"))


class DashboardCheckFailed(RuntimeError):
    """At least one dashboard check failed."""


def failed_checks(checks: DataFrame) -> list[str]:
    """The failed ones of the checks, as scenario/check."""
    failed = checks.filter(F.col("status") == "FAIL").select(F.concat_ws("/", "scenario", "check").alias("name"))
    return sorted(row.name for row in failed.collect())


def _report_checks(result: DataFrame, out_root: str, report: str, stamp: str, fail_on_check: bool) -> DataFrame:
    """Publish the checks and their counts per scenario and outcome, then raise if one failed; returns the checks."""
    run = ReportRun(result.sparkSession, out_root, report, stamp)
    written = run.write("checks", result)
    run.write("check_summary", written.groupBy("scenario").agg(
        F.count_if(F.col("status") == "OK").alias("ok"),
        F.count_if(F.col("status") == "WARN").alias("warn"),
        F.count_if(F.col("status") == "FAIL").alias("fail"),
    ))
    run.publish()
    if fail_on_check and (failed := failed_checks(written)):
        raise DashboardCheckFailed(f"dashboard checks failed for run {stamp}: {', '.join(failed)}")
    return written


def dashboard_validation(t: Tables, as_of: date, s: C.CommercialSettings, contract_patterns: list[str], out_root: str,
                         fail_on_check: bool = False) -> DataFrame:
    """The checks of both scenarios, computed from freshly built datasets and written with their counts per outcome.

    A failed check is a row of the result like any other. With `fail_on_check` it also raises `DashboardCheckFailed` after
    everything has been written; the command line job dashboard_checks ends with a failing exit status.
    """
    needed = ("backlog_summary", "invoicing_sla", "month_to_date", "quote_funnel", "checks_base")
    every = replace(s, exclude=[])
    checks = []
    for scenario, tables in scenario_tables(flagged_sales(t, contract_patterns), contract_patterns).items():
        # Each figure the checks read is computed once (one-row results, checkpointed), not once per check.
        checks.append(validate(scenario, dashboard_datasets(tables, as_of, every, lambda _, df: materialize(df), needed)))
    return _report_checks(checks[0].unionByName(checks[1]), out_root, "dashboard_validation", run_stamp(as_of), fail_on_check)


def commercial_dashboard_refresh(t: Tables, as_of: date, s: C.CommercialSettings, contract_patterns: list[str],
                                 out_root: str, fail_on_check: bool = False) -> DataFrame:
    """Build, write and check the dashboard datasets of both scenarios; return one headline row per scenario.

    Scenarios are published as the reports dashboard/all and dashboard/without_contract. With `fail_on_check`, a failing
    check raises `DashboardCheckFailed` after everything has been written.
    """
    stamp = run_stamp(as_of)
    every = replace(s, exclude=[])
    runs = {}
    sales = flagged_sales(with_invoices_of(t, as_of), contract_patterns)
    recent = scenario_tables(with_stored_sales(sales, *recent_period(as_of)), contract_patterns)
    unbilled = scenario_tables(with_stored_sales(sales, only=~F.col("status").isin("C", "F")), contract_patterns)
    for scenario, tables in scenario_tables(sales, contract_patterns).items():
        runs[scenario] = ReportRun(t.spark, out_root, f"dashboard/{scenario}", stamp)
        dashboard_datasets(tables, as_of, every, runs[scenario].write, recent=recent[scenario], unbilled=unbilled[scenario])
    for run in runs.values():
        run.publish()
    checks = [validate(scenario, run.written) for scenario, run in runs.items()]
    _report_checks(checks[0].unionByName(checks[1]), out_root, "dashboard/validation", stamp, fail_on_check)
    heads = [headline(scenario, run.written) for scenario, run in runs.items()]
    return heads[0].unionByName(heads[1])
