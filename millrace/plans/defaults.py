"""Default report parameters used when a report is run on a table folder without explicit arguments.

Reports never read the clock: the reference date `AS_OF` and the periods below are explicit, so a rerun gives the
same answer. `render_sql` substitutes the same values into the reference SQL kept beside each report.
"""

from __future__ import annotations

from datetime import date, timedelta

from millrace.functions.dates import closed_months, month_start, previous_month

AS_OF = date(2026, 10, 15)
PERIOD_START = date(2025, 1, 1)
PERIOD_END = date(2025, 12, 31)
YEAR = 2025
# Accrual month of commissions (paid in the month before), and the month of paid receivables.
ACCRUAL_MONTH, ACCRUAL_YEAR = 7, 2025
PAID_MONTH, PAID_YEAR = 6, 2025
HISTORY_START_MONTH = date(2020, 1, 1)
HISTORY_END_MONTH = date(2026, 12, 1)
TICKET_START = date(2024, 1, 1)


def _ts(d: date) -> str:
    return f"TIMESTAMP '{d.isoformat()} 00:00:00'"


def sql_params() -> dict[str, str]:
    ref_month = previous_month(AS_OF)
    win_first, win_last = closed_months(AS_OF, 60)
    return {
        "start": _ts(PERIOD_START),
        "end_excl": _ts(PERIOD_END + timedelta(days=1)),
        "as_of": f"DATE '{AS_OF.isoformat()}'",
        "as_of_ts": _ts(AS_OF),
        "as_of_next": _ts(AS_OF + timedelta(days=1)),
        "as_of_month": _ts(month_start(AS_OF)),
        "year": str(YEAR),
        "prev_year": str(YEAR - 1),
        "year_start": _ts(date(YEAR - 1, 1, 1)),
        "year_end_excl": _ts(date(YEAR + 1, 1, 1)),
        "ref_month": _ts(ref_month),
        "ref_month_date": f"DATE '{ref_month.isoformat()}'",
        "ticket_start": _ts(TICKET_START),
        "win_first": _ts(win_first),
        "win_end_excl": _ts(win_last + timedelta(days=1)),
    }


def render_sql(template: str, **extra: str) -> str:
    params = sql_params()
    params.update(extra)
    out = template
    for key, value in params.items():
        out = out.replace("{" + key + "}", value)
    return out
