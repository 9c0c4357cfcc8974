"""Net invoiced revenue: the fiscal sales-less-returns ledger, its totals, monthly series and forecast.

A user's saved filter lists (document types, statuses, states, materials, sale CFOPs, return CFOPs) decide which
outbound invoice lines count. An empty list passes nothing, NULL is in no list, and a value listed twice never
repeats a row: each list is applied as a semi-join (or an `isin` for short literal lists).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import add_months, closed_months, in_period, month_start
from millrace.functions.numbers import dbl
from millrace.operators.forecast import seasonal_trend_fit
from millrace.operators.population import DEFAULT_POLICY, sale_lines
from millrace.plans import defaults as D
from millrace.plans.receivables import invoice_sellers, uncancelled_invoices
from millrace.plans.sales import NON_SALE_SQL, valid_lines_sql
from millrace.sources.reports import read_report, report_runs, run_stamp, write_report
from millrace.sources.tables import Tables

TAXES = ("icms", "ipi", "ipi_returned", "icms_subst", "pis", "cofins")


@dataclass
class FilterLists:
    """Allowed values per field. Each is a list of text values or a one-column DataFrame of values."""

    doc_types: list | DataFrame = field(default_factory=list)
    statuses: list | DataFrame = field(default_factory=list)
    states: list | DataFrame = field(default_factory=list)
    materials: list | DataFrame = field(default_factory=list)
    outbound_cfops: list | DataFrame = field(default_factory=list)
    return_cfops: list | DataFrame = field(default_factory=list)


# Saved-filter list ids of the ERP, per field of `FilterLists`.
SAVED_FILTER_IDS = {
    "outbound_cfops": 6958,
    "doc_types": 6959,
    "states": 6962,
    "materials": 6963,
    "statuses": 6965,
    "return_cfops": 6966,
}


def saved_filter_lists(saved_filter: DataFrame, user_id: int) -> FilterLists:
    """A user's saved lists from saved-filter rows (user_id, filter_id, value), each kept as a DataFrame so a long
    list is applied by a semi-join and never collected."""
    mine = saved_filter.filter(F.col("user_id") == user_id)
    lists = {field: mine.filter(F.col("filter_id") == fid).select(F.col("value")) for field, fid in
             SAVED_FILTER_IDS.items()}
    return FilterLists(**lists)


def _member(df: DataFrame, col: Column, allowed: list | DataFrame, name: str) -> DataFrame:
    """Keep rows whose `col` is in `allowed` (NULL never is); never repeats a row."""
    if isinstance(allowed, DataFrame):
        values = allowed.select(allowed.columns[0]).distinct().withColumnRenamed(allowed.columns[0], f"_v_{name}")
        return df.join(values, col == F.col(f"_v_{name}"), "left_semi")
    vals = sorted({v for v in allowed if v is not None})
    if not vals:
        return df.limit(0)
    return df.filter(col.isin(*vals))


def _flag(df: DataFrame, col: Column, allowed: list | DataFrame, name: str) -> DataFrame:
    """Add boolean `_in_<name>`: whether `col` is in `allowed` (a left join to distinct values, never fanning out)."""
    flag = f"_in_{name}"
    if isinstance(allowed, DataFrame):
        values = (allowed.select(allowed.columns[0]).distinct().withColumnRenamed(allowed.columns[0], f"_v_{name}")
                  .withColumn(flag, F.lit(True)))
        return df.join(values, col == F.col(f"_v_{name}"), "left").withColumn(
            flag, F.coalesce(F.col(flag), F.lit(False))
        ).drop(f"_v_{name}")
    vals = sorted({v for v in allowed if v is not None})
    return df.withColumn(flag, F.coalesce(col.isin(*vals), F.lit(False)) if vals else F.lit(False))


def filtered_lines(t: Tables, start: date, end: date, lists: FilterLists, apply_materials: bool = True) -> DataFrame:
    """Outbound invoice lines of invoices issued in the period whose document type, status and customer state
    (NULL as '') pass their lists, and (optionally) whose material passes the material list."""
    inv = t.invoice.filter(in_period("issued_at", start, end)).select(
        "invoice_id", F.col("number").alias("invoice_number"), "customer_id", "doc_type",
        F.col("status").alias("invoice_status"), "issued_at",
    )
    inv = _member(inv, F.col("doc_type"), lists.doc_types, "doc")
    inv = _member(inv, F.col("invoice_status"), lists.statuses, "status")
    party = t.party.select(F.col("party_id").alias("customer_id"), F.col("name").alias("customer_name"),
                          F.coalesce(F.col("state"), F.lit("")).alias("party_state"))
    inv = inv.join(party, "customer_id", "left").withColumn("state", F.coalesce(F.col("party_state"), F.lit("")))
    inv = _member(inv, F.col("state"), lists.states, "state")
    lines = t.invoice_item.join(inv, "invoice_id", "inner")
    if apply_materials:
        lines = _member(lines, F.col("material"), lists.materials, "material")
    return lines


def fiscal_ledger(t: Tables, start: date, end: date, lists: FilterLists) -> DataFrame:
    """Sales rows (S) and return rows (D) of the period's filtered outbound lines, taxes and total NULL as 0.

    A line whose CFOP is in both lists gives one row of each kind. Only S rows carry the last due date and sellers.
    """
    lines = filtered_lines(t, start, end, lists)
    lines = _flag(lines, F.col("cfop"), lists.outbound_cfops, "out")
    lines = _flag(lines, F.col("cfop"), lists.return_cfops, "ret")
    kinds = F.filter(
        F.array(F.when(F.col("_in_out"), F.lit("S")), F.when(F.col("_in_ret"), F.lit("D"))),
        lambda k: k.isNotNull(),
    )
    rows = lines.withColumn("kind", F.explode(kinds))
    due = (
        t.receivable.filter(F.col("cancelled_at").isNull() & F.col("invoice_id").isNotNull())
        .groupBy("invoice_id").agg(F.max("due_at").alias("_due"))
    )
    sellers = invoice_sellers(t).select("invoice_id", F.col("internal_seller").alias("_int"),
                                        F.col("external_seller").alias("_ext"))
    rows = rows.join(due, "invoice_id", "left").join(sellers, "invoice_id", "left")
    is_s = F.col("kind") == "S"
    return rows.select(
        "kind", F.col("invoice_item_id").alias("line_id"), "invoice_number", F.col("issued_at").alias("dated_at"),
        "customer_name", "state", "cfop", F.col("invoice_status").alias("status"),
        *[dbl(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in TAXES],
        dbl(F.coalesce(F.col("total"), F.lit(0))).alias("total"),
        F.when(is_s, F.col("_due")).alias("due_at"),
        F.when(is_s, F.col("_int")).alias("internal_seller"),
        F.when(is_s, F.col("_ext")).alias("external_seller"),
    )


def net_revenue_of(ledger: DataFrame) -> DataFrame:
    """Three rows, always present: S, D and NET = S - D (an absent side is 0)."""
    agg = ledger.agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "S", F.col("total"))), F.lit(0.0)).alias("S"),
        F.coalesce(F.sum(F.when(F.col("kind") == "D", F.col("total"))), F.lit(0.0)).alias("D"),
    )
    return agg.select(F.inline(F.array(
        F.struct(F.lit("S").alias("kind"), F.col("S").alias("total")),
        F.struct(F.lit("D").alias("kind"), F.col("D").alias("total")),
        F.struct(F.lit("NET").alias("kind"), (F.col("S") - F.col("D")).alias("total")),
    )))


def net_revenue(t: Tables, start: date, end: date, lists: FilterLists) -> DataFrame:
    """Sales, returns and net invoiced revenue of a period for the filter lists."""
    return net_revenue_of(fiscal_ledger(t, start, end, lists).select("kind", "total"))


def net_revenue_scenarios(t: Tables, start: date, end: date, lists: FilterLists) -> DataFrame:
    """Net revenue with the material list applied to both sides, to sales only, or to neither, in one pass."""
    lines = filtered_lines(t, start, end, lists, apply_materials=False)
    lines = _flag(lines, F.col("cfop"), lists.outbound_cfops, "out")
    lines = _flag(lines, F.col("cfop"), lists.return_cfops, "ret")
    lines = _flag(lines, F.col("material"), lists.materials, "mat")
    total = F.coalesce(F.col("total"), F.lit(0))

    def s(cond: Column) -> Column:
        return dbl(F.coalesce(F.sum(F.when(cond, total)), F.lit(0)))

    out, ret, mat = F.col("_in_out"), F.col("_in_ret"), F.col("_in_mat")
    agg = lines.agg(
        s(out & mat).alias("s_mat"), s(ret & mat).alias("r_mat"), s(out).alias("s_all"), s(ret).alias("r_all"),
    )
    return agg.select(F.inline(F.array(
        F.struct(F.lit("both").alias("scenario"), F.col("s_mat").alias("sales"), F.col("r_mat").alias("returns")),
        F.struct(F.lit("sales_only").alias("scenario"), F.col("s_mat").alias("sales"),
                 F.col("r_all").alias("returns")),
        F.struct(F.lit("none").alias("scenario"), F.col("s_all").alias("sales"), F.col("r_all").alias("returns")),
    ))).withColumn("net", F.col("sales") - F.col("returns"))


def parts_invoiced(t: Tables, start: date, end: date, include_foreign: bool = True) -> DataFrame:
    """Invoices with part lines and their part-line value; parts-only invoices and their header value."""
    inv = uncancelled_invoices(t, include_foreign).filter(in_period("issued_at", start, end)).select(
        "invoice_id", F.col("total").alias("header_total")
    )
    unit = F.col("material").startswith(DEFAULT_POLICY.unit_prefix)
    part = F.col("material").isNotNull() & ~unit
    per_inv = t.invoice_item.groupBy("invoice_id").agg(
        F.count_if(part).alias("part_lines"),
        F.count_if(unit).alias("unit_lines"),
        F.sum(F.when(part, F.coalesce(F.col("total"), F.lit(0)))).alias("part_value"),
    )
    j = inv.join(per_inv, "invoice_id", "inner")
    has_part = F.col("part_lines") > 0
    only_parts = has_part & (F.col("unit_lines") == 0)
    return j.agg(
        F.count_if(has_part).alias("invoices_with_parts"),
        dbl(F.coalesce(F.sum(F.when(has_part, F.col("part_value"))), F.lit(0))).alias("parts_line_value"),
        F.count_if(only_parts).alias("parts_only_invoices"),
        dbl(F.coalesce(F.sum(F.when(only_parts, F.coalesce(F.col("header_total"), F.lit(0)))), F.lit(0)))
        .alias("parts_only_value"),
    )


def monthly_growth(monthly: DataFrame, value: str = "net") -> DataFrame:
    """Add mom_pct and yoy_pct against the previous calendar month and the month a year earlier (NULL when that
    month is absent or its value is 0). Calendar months, not row positions, so a missing month shifts nothing."""
    prev = monthly.select(F.add_months("month", 1).alias("month"), F.col(value).alias("_prev"))
    year_ago = monthly.select(F.add_months("month", 12).alias("month"), F.col(value).alias("_ago"))
    j = monthly.join(prev, "month", "left").join(year_ago, "month", "left")
    return j.select(
        *monthly.columns,
        F.when(F.col("_prev") != 0, (F.col(value) - F.col("_prev")) / F.col("_prev") * F.lit(100.0)).alias("mom_pct"),
        F.when(F.col("_ago") != 0, (F.col(value) - F.col("_ago")) / F.col("_ago") * F.lit(100.0)).alias("yoy_pct"),
    )


def net_revenue_monthly(t: Tables, as_of: date, lists: FilterLists, years: int = 5) -> DataFrame:
    """Monthly sales, returns and net over the 12 x years complete months before as_of, with growth."""
    first, last = closed_months(as_of, 12 * years)
    ledger = fiscal_ledger(t, first, last, lists)
    monthly = ledger.groupBy(F.trunc(F.to_date("dated_at"), "month").alias("month")).agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "S", F.col("total"))), F.lit(0.0)).alias("sales"),
        F.coalesce(F.sum(F.when(F.col("kind") == "D", F.col("total"))), F.lit(0.0)).alias("returns"),
    ).withColumn("net", F.col("sales") - F.col("returns"))
    return monthly_growth(monthly)


def mean_growth(monthly: DataFrame) -> DataFrame:
    """Means of the month-on-month and year-on-year growth columns, NULLs skipped."""
    return monthly.agg(F.avg("mom_pct").alias("mean_mom_pct"), F.avg("yoy_pct").alias("mean_yoy_pct"))


def _month_index(month: Column, first: date) -> Column:
    return (F.year(month) - F.lit(first.year)) * 12 + (F.month(month) - F.lit(first.month))


def revenue_forecast(monthly: DataFrame, as_of: date, years: int = 5, reset_trend: bool = False) -> DataFrame:
    """Forecast next month's net revenue from `net_revenue_monthly` with trend and month effects, with a 95% band.

    Always one row; without any month in the window its figures are NULL and months_used is 0.
    """
    first, last = closed_months(as_of, 12 * years)
    in_window = monthly.filter((F.col("month") >= F.lit(first.isoformat()).cast("date"))
                               & (F.col("month") <= F.lit(last.isoformat()).cast("date")))
    series = in_window.select(
        F.lit("all").alias("key"), _month_index(F.col("month"), first).alias("t"), F.month("month").alias("m"),
        F.col("net").alias("y"),
    )
    target = month_start(as_of)
    target_t = 0 if reset_trend else 12 * years
    targets = monthly.sparkSession.range(1).select(
        F.lit("all").alias("key"), F.lit(target_t).alias("target_t"), F.lit(target.month).alias("target_m")
    )
    fit = seasonal_trend_fit(series, targets)
    last_year = add_months(target, -12)
    ly = in_window.filter(F.col("month") == F.lit(last_year.isoformat()).cast("date")).select(
        F.lit("all").alias("key"), F.col("net").alias("last_year_net")
    )
    out = targets.join(fit, "key", "left").join(ly, "key", "left").fillna(0, ["months_used"])
    return out.select(
        F.lit(target.isoformat()).cast("date").alias("target_month"), "forecast", "low", "high", "residual_sd",
        "slope", "months_used", "last_year_net",
        F.when(F.col("last_year_net") != 0,
               (F.col("forecast") - F.col("last_year_net")) / F.col("last_year_net") * F.lit(100.0)).alias(
            "growth_pct"
        ),
    )


def revenue_forecast_by_key(t: Tables, as_of: date, key: str = "state", years: int = 5) -> DataFrame:
    """Forecast next month's part-sale revenue separately for every value of `key` (NULL is a key).

    `key` is a column of the sales population or 'state' for the customer's stored state. All series are fitted
    at once by grouped sums; no series is ever collected.
    """
    first, last = closed_months(as_of, 12 * years)
    lines = sale_lines(t, first, last)
    if key == "state":
        party = t.party.select(F.col("party_id").alias("customer_id"), F.col("state").alias("_key"))
        lines = lines.join(party, "customer_id", "left")
    else:
        lines = lines.withColumn("_key", F.col(key))
    lines = lines.withColumn("key", F.coalesce(F.col("_key").cast("string"), F.lit("\u0000null")))
    monthly = lines.groupBy("key", F.trunc(F.to_date("ordered_at"), "month").alias("month")).agg(
        dbl(F.sum("total")).alias("y")
    )
    series = monthly.select("key", _month_index(F.col("month"), first).alias("t"), F.month("month").alias("m"), "y")
    target = month_start(as_of)
    targets = series.select("key").distinct().select(
        "key", F.lit(12 * years).alias("target_t"), F.lit(target.month).alias("target_m")
    )
    fit = seasonal_trend_fit(series, targets)
    return fit.select(
        F.when(F.col("key") == "\u0000null", F.lit(None).cast("string")).otherwise(F.col("key")).alias("key_value"),
        F.lit(target.isoformat()).cast("date").alias("target_month"), "forecast", "low", "high", "slope",
        "months_used",
    )


@dataclass
class RegressionCase:
    """A frozen period with its filter lists and expected totals; totals left out are frozen by the first run."""

    name: str
    start: date
    end: date
    lists: FilterLists
    sales: float | None = None
    returns: float | None = None
    net: float | None = None


def case_totals(t: Tables, cases: list[RegressionCase]) -> DataFrame:
    """case_name, sales, returns and net of every case.

    Cases with the same lists share one pass over the invoice lines: lines are summed per day of issue, and the days are
    joined to the periods that contain them.
    """
    frames = []
    for lists in {id(c.lists): c.lists for c in cases}.values():
        own = [c for c in cases if c.lists is lists]
        lines = filtered_lines(t, min(c.start for c in own), max(c.end for c in own), lists)
        lines = _flag(_flag(lines, F.col("cfop"), lists.outbound_cfops, "out"), F.col("cfop"), lists.return_cfops, "ret")
        daily = lines.groupBy(F.to_date("issued_at").alias("day")).agg(
            *(F.sum(F.when(F.col(flag), F.col("total"))).alias(side) for flag, side in (("_in_out", "sales"), ("_in_ret", "returns"))))
        days = t.spark.createDataFrame([(c.name, c.start, c.end) for c in own], "case_name string, first date, last date").select(
            "case_name", F.explode(F.sequence("first", "last")).alias("day"))
        sums = [F.coalesce(F.sum(side), F.lit(0)) for side in ("sales", "returns")]
        frames.append(days.join(daily, "day", "left").groupBy("case_name").agg(
            dbl(sums[0]).alias("sales"), dbl(sums[1]).alias("returns"), dbl(sums[0] - sums[1]).alias("net")))
    return reduce(DataFrame.unionByName, frames)


def net_revenue_regression_check(t: Tables, cases: list[RegressionCase], tolerance: float = 0.01) -> DataFrame:
    """Compare net revenue of frozen periods and lists with expected totals; status OK within tolerance."""
    sides = ("sales", "returns", "net")
    expected = t.spark.createDataFrame([(c.name, float(c.sales), float(c.returns), float(c.net)) for c in cases],
                                       "case_name string, " + ", ".join(f"expected_{side} double" for side in sides))
    diffs = [F.col(side) - F.col(f"expected_{side}") for side in sides]
    near = reduce(Column.__and__, (F.abs(diff) <= tolerance for diff in diffs))
    return expected.join(case_totals(t, cases), "case_name").select(
        "*", *(diff.alias(f"diff_{side}") for diff, side in zip(diffs, sides, strict=True)),
        F.when(near, "OK").otherwise("FAIL").alias("status"))


class RegressionFailed(RuntimeError):
    """A frozen net-revenue case no longer matches its expected totals."""


FROZEN_TOTALS = "net_revenue_frozen"


def frozen_cases(t: Tables, cases: list[RegressionCase], out_root: str) -> list[RegressionCase]:
    """The cases with all totals: those that were left out come from the totals stored below out_root.

    A case that has none there yet is computed from the tables and stored now, for this run and all later ones.
    """
    stored = {}
    if report_runs(t.spark, out_root, FROZEN_TOTALS, "totals"):
        stored = {row.case_name: row for row in read_report(t.spark, out_root, FROZEN_TOTALS, "totals").collect()}
    new = [c for c in cases if c.sales is None and c.name not in stored]
    if new:
        rows = case_totals(t, new).collect()
        stored |= {row.case_name: row for row in rows}
        kept = t.spark.createDataFrame(list(stored.values()), "case_name string, sales double, returns double, net double")
        write_report({"totals": kept}, out_root, FROZEN_TOTALS, run_stamp(datetime.now()))
    return [c if c.sales is not None else replace(c, sales=stored[c.name].sales, returns=stored[c.name].returns,
                                                  net=stored[c.name].net) for c in cases]


def regression_check_job(t: Tables, cases: list[RegressionCase], out_root: str, stamp: str,
                         tolerance: float = 0.01) -> DataFrame:
    """Write the case results, then fail (raise `RegressionFailed`) when any case is outside the tolerance."""
    checked = net_revenue_regression_check(t, frozen_cases(t, cases, out_root), tolerance)
    write_report({"cases": checked}, out_root, "net_revenue_regression", stamp)
    written = read_report(t.spark, out_root, "net_revenue_regression", "cases", stamp)
    failed = [r["case_name"] for r in written.filter(F.col("status") == "FAIL").select("case_name").collect()]
    if failed:
        raise RegressionFailed(f"net revenue differs from the frozen totals for: {', '.join(sorted(failed))}")
    return written


def _forecast_by_state_sql(years: int = 5) -> str:
    first, last = closed_months(D.AS_OF, 12 * years)
    target = month_start(D.AS_OF)
    period = (f"o.ordered_at >= TIMESTAMP '{first} 00:00:00' AND "
              f"o.ordered_at < TIMESTAMP '{add_months(month_start(last), 1)} 00:00:00'")
    same = "IS NOT DISTINCT FROM"
    return f"""
WITH v AS ({valid_lines_sql(NON_SALE_SQL, period)}),
l AS (SELECT v.ordered_at, v.total, p.state AS key FROM v LEFT JOIN party p ON p.party_id = v.customer_id),
mo AS (SELECT key, date_trunc('month', ordered_at) AS month, CAST(sum(total) AS DOUBLE) AS y FROM l GROUP BY ALL),
s AS (SELECT key, (year(month) - {first.year}) * 12 + (month(month) - {first.month}) AS t, month(month) AS cm, y
      FROM mo),
mm AS (SELECT key, cm, avg(t) AS tb, avg(y) AS yb FROM s GROUP BY ALL),
c AS (SELECT s.key, s.t - mm.tb AS dt, s.y - mm.yb AS dy FROM s JOIN mm ON mm.key {same} s.key AND mm.cm = s.cm),
k AS (SELECT key, CASE WHEN sum(dt * dt) > 1e-12 THEN sum(dt * dy) / sum(dt * dt) END AS b, count(*) AS n
      FROM c GROUP BY key),
r AS (SELECT c.key, CASE WHEN count(*) <= 1 THEN 0 ELSE stddev_samp(c.dy - coalesce(k.b, 0) * c.dt) END AS sd
      FROM c JOIN k ON k.key {same} c.key GROUP BY c.key),
tg AS (SELECT key, tb, yb FROM mm WHERE cm = {target.month}),
f AS (SELECT k.key, k.b, k.n, r.sd, tg.yb + k.b * ({12 * years} - tg.tb) AS fc FROM k JOIN r ON r.key {same} k.key
      LEFT JOIN tg ON tg.key {same} k.key)
SELECT key AS key_value, DATE '{target}' AS target_month, fc AS forecast, fc - 1.96 * sd AS low, fc + 1.96 * sd AS high,
       b AS slope, CAST(n AS INTEGER) AS months_used
FROM f"""


REVENUE_FORECAST_BY_STATE_SQL = _forecast_by_state_sql()


def run_parts_invoiced(spark: SparkSession, root: str) -> DataFrame:
    return parts_invoiced(Tables(spark, root), D.PERIOD_START, D.PERIOD_END)


def run_revenue_forecast_by_key(spark: SparkSession, root: str) -> DataFrame:
    return revenue_forecast_by_key(Tables(spark, root), D.AS_OF, "state")
