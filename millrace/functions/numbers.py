"""Numeric column helpers: casts to double and guarded percentages.

Rounding follows two rules in the reports: SQL-style half away from zero (`F.round`) for shares, margins and growth,
and half to even (`F.bround`) where money is split into commission parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dbl(c: Column) -> Column:
    return c.cast("double")


def ratio_pct(num: Column, den: Column) -> Column:
    """num / den x 100 as double; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))
