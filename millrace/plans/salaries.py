"""Salary reports over employees, contracts and salary events: workforce, history, payroll, adjustments, alerts.

Inputs are three DataFrames (employee, contract, salary_event) so that any HR extract can be conformed to them.
The salary of a row is salary1, else salary2.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import add_months, days_from, on_or_after
from millrace.functions.numbers import dbl
from millrace.operators.ordered import global_running, materialize, previous_within

RAISE_LIST_SIZE = 100
DAYS_PER_MONTH = 30.44


@dataclass
class HrTables:
    employee: DataFrame
    contract: DataFrame
    salary_event: DataFrame


def active_workforce(hr: HrTables) -> DataFrame:
    """Active contracts (flagged 'S' or without a dismissal date) with their employee and salary."""
    c = hr.contract.filter((F.col("active") == "S") | F.col("dismissed_at").isNull())
    e = hr.employee.select("employee_id", "name")
    return c.join(e, "employee_id", "inner").select(
        "contract_id", "employee_id", "name", "department", "sector", "job", "role", "hired_at", "dismissed_at",
        F.coalesce(F.col("salary1"), F.col("salary2")).cast("decimal(18,4)").alias("salary"),
    )


def _change() -> F.Column:
    return F.col("salary") - F.col("previous_salary")


def _change_pct() -> F.Column:
    return F.when(F.col("previous_salary") != 0, _change() / F.col("previous_salary") * F.lit(100.0))


def salary_history(hr: HrTables) -> DataFrame:
    """Every salary event with the contract's previous salary, the change and the change in percent.

    Events of a contract are ordered by event_at (NULL first) then event_id.
    """
    ev = hr.salary_event.select(
        "event_id", "contract_id", "employee_id", "event_at", "status", "reason",
        dbl(F.coalesce(F.col("salary1"), F.col("salary2"))).alias("salary"),
    )
    with_prev = previous_within(ev, ["contract_id"], ["event_at", "event_id"], "salary", "previous_salary")
    c = hr.contract.select("contract_id", "department", "sector")
    e = hr.employee.select("employee_id", "name")
    return (
        with_prev.join(c, "contract_id", "left")
        .join(e, "employee_id", "left")
        .select(
            "event_id", "contract_id", "employee_id", "name", "department", "sector", "event_at", "status", "reason",
            "salary", "previous_salary", _change().alias("change"), _change_pct().alias("change_pct"),
        )
    )


def _history(hr: HrTables, history: DataFrame | None) -> DataFrame:
    """The history a caller has already built, or a new one."""
    return salary_history(hr) if history is None else history


def _recent(history: DataFrame, as_of: date, months: int) -> DataFrame:
    return history.filter(on_or_after("event_at", add_months(as_of, -months)))


def payroll_summary(hr: HrTables, as_of: date, months: int = 12, history: DataFrame | None = None) -> DataFrame:
    """Headcount and salary totals of active contracts by department and sector, plus an overall row that also
    counts the recent events and raises."""
    w = active_workforce(hr)

    def measures():
        return (
            F.count_distinct("employee_id").alias("employees"),
            F.count_distinct("contract_id").alias("contracts"),
            dbl(F.sum("salary")).alias("salary_total"),
            dbl(F.avg("salary")).alias("salary_mean"),
        )

    by_group = w.groupBy("department", "sector").agg(*measures()).select(
        "*", F.lit(None).cast("bigint").alias("events"), F.lit(None).cast("bigint").alias("raises")
    )
    recent = _recent(_history(hr, history), as_of, months).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("change") > 0).alias("raises")
    )
    overall = w.agg(*measures()).select(
        F.lit(None).cast("string").alias("department"), F.lit(None).cast("string").alias("sector"), "*",
        recent.select("events").scalar().alias("events"), recent.select("raises").scalar().alias("raises"),
    )
    return by_group.unionByName(overall)


def recent_adjustments(hr: HrTables, as_of: date, months: int = 12, history: DataFrame | None = None) -> DataFrame:
    """Events of the last months, newest first; `top_raise` marks the first 100 raises in that order."""
    # The changes follow from the two salaries, so they are left out while the events are put in order.
    recent = _recent(_history(hr, history), as_of, months).select(
        "event_id", "contract_id", "event_at", "salary", "previous_salary"
    )
    order = [F.col("event_at").desc(), _change().desc_nulls_last(), F.col("event_id").asc()]
    ranked = global_running(
        recent, order, sums={"_raises": F.when(_change() > 0, F.lit(1)).otherwise(F.lit(0))}, position="rank"
    )
    top = (_change() > 0) & (F.col("_raises") <= RAISE_LIST_SIZE)
    return ranked.select(
        "rank", "event_id", "contract_id", "event_at", "salary", "previous_salary",
        _change().alias("change"), _change_pct().alias("change_pct"),
        F.coalesce(top, F.lit(False)).alias("top_raise"),
    )


def salary_alerts(hr: HrTables, limit_pct: float = 30, history: DataFrame | None = None) -> DataFrame:
    """Events that cut pay ('cut') or change it by at least `limit_pct` percent ('outlier'); both give two rows."""
    h = _history(hr, history).filter(F.col("event_at").isNotNull() & F.col("salary").isNotNull())
    cut = F.when(F.col("change") < 0, F.lit("cut"))
    outlier = F.when(
        F.col("previous_salary").isNotNull() & F.col("change_pct").isNotNull()
        & (F.abs(F.col("change_pct")) >= limit_pct),
        F.lit("outlier"),
    )
    alerts = F.filter(F.array(cut, outlier), lambda a: a.isNotNull())
    return h.select("*", F.explode(alerts).alias("alert")).select(
        "event_id", "alert", "contract_id", "event_at", "salary", "previous_salary", "change", "change_pct"
    )


def overdue_adjustments(hr: HrTables, as_of: date, months: int = 12, history: DataFrame | None = None) -> DataFrame:
    """Active contracts with no salary event, or none since as_of minus `months`, and the months since the last.

    The last event per contract is a `max_by` aggregate, which combines map-side, so a contract with very many
    events is never gathered in one task.
    """
    h = _history(hr, history).filter(F.col("event_at").isNotNull() & F.col("salary").isNotNull())
    last = h.groupBy("contract_id").agg(
        F.max_by(F.struct("event_at", "salary", "change"), F.struct("event_at", "event_id")).alias("_last")
    )
    w = active_workforce(hr).select("contract_id", "employee_id", "name", "department")
    j = w.join(last, "contract_id", "left")
    cutoff = F.lit(f"{add_months(as_of, -months).isoformat()} 00:00:00").cast("timestamp_ntz")
    j = j.filter(F.col("_last").isNull() | (F.col("_last.event_at") < cutoff))
    return j.select(
        "contract_id", "employee_id", "name", "department",
        F.col("_last.event_at").alias("last_event_at"), F.col("_last.salary").alias("last_salary"),
        F.col("_last.change").alias("last_change"),
        F.round(days_from(as_of, F.col("_last.event_at")) / F.lit(DAYS_PER_MONTH), 1).alias("months_since"),
    )


def salary_report_tables(hr: HrTables, as_of: date, months: int = 12, limit_pct: float = 30) -> dict[str, DataFrame]:
    """The salary report's tables, for writing as one run. The history behind four of them is computed once."""
    history = materialize(salary_history(hr))
    return {
        "active_workforce": active_workforce(hr),
        "salary_history": history,
        "payroll_summary": payroll_summary(hr, as_of, months, history),
        "recent_adjustments": recent_adjustments(hr, as_of, months, history),
        "salary_alerts": salary_alerts(hr, limit_pct, history),
        "overdue_adjustments": overdue_adjustments(hr, as_of, months, history),
    }
