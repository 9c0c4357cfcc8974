"""Classifications of a value into ordered bands, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def deadline_light(days_to_deadline: Column, urgent_days: int = 7) -> Column:
    """Traffic light on days left until a deadline: none, late (< 0), urgent (<= urgent_days), on_time."""
    return (
        F.when(days_to_deadline.isNull(), "none")
        .when(days_to_deadline < 0, "late")
        .when(days_to_deadline <= urgent_days, "urgent")
        .otherwise("on_time")
    )


def waiting_urgency(days_waiting: Column, critical: int = 10, attention: int = 5) -> Column:
    """Urgency of a line waiting for invoicing: critical, attention, recent, or unknown without a date."""
    return (
        F.when(days_waiting.isNull(), "unknown")
        .when(days_waiting >= critical, "critical")
        .when(days_waiting >= attention, "attention")
        .otherwise("recent")
    )


def margin_pct_raw(unit_price: Column, unit_cost: Column) -> Column:
    """(price - cost) / price x 100, defined only when both price and cost are positive."""
    return F.when(
        (unit_cost > 0) & (unit_price > 0),
        F.try_divide((unit_price - unit_cost).cast("double") * F.lit(100.0), unit_price.cast("double")),
    )


def margin_pct(unit_price: Column, unit_cost: Column) -> Column:
    """The margin of `margin_pct_raw` to 2 decimal places, half away from zero; ties are exact, as prices are decimals."""
    price, cost = unit_price.cast("decimal(18,4)"), unit_cost.cast("decimal(18,4)")
    return F.when((cost > 0) & (price > 0), F.round(F.try_divide((price - cost) * 100, price), 2)).cast("double")


def margin_band(margin: Column, unit_cost: Column) -> Column:
    """Band of an unrounded line margin: no_cost, negative, critical (< 20), low (< 40), normal (< 60), high."""
    return (
        F.when(unit_cost.isNull() | (unit_cost <= 0), "no_cost")
        .when(margin.isNull(), F.lit(None).cast("string"))
        .when(margin < 0, "negative")
        .when(margin < 20, "critical")
        .when(margin < 40, "low")
        .when(margin < 60, "normal")
        .otherwise("high")
    )
