"""Assignment of orders, quotes and invoices to an external representative's territory.

Rules are data: one row per state (state, representative, valid_from). A rule with `valid_from` applies only on or
after that date; some states also exclude listed cities. Whatever no rule covers goes to the house account.

The rule table should hold at most one row per state; it is broadcast after a bounded count confirms it is small.
The excluded-city list is left to adaptive execution, which broadcasts it when it measures it small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import normalize_text

HOUSE = "HOUSE"


def normalize_rules(rules: DataFrame) -> DataFrame:
    """Rules keyed by normalised state (accents kept)."""
    return rules.select(
        normalize_text(F.col("state")).alias("_rule_state"),
        F.col("representative").alias("_rule_rep"),
        F.col("valid_from").cast("date").alias("_rule_from"),
    )


def normalize_excluded(excluded: DataFrame) -> DataFrame:
    """Distinct normalised (state, city) pairs a territory does not serve."""
    return excluded.select(
        normalize_text(F.col("state")).alias("_ex_state"),
        normalize_text(F.col("city")).alias("_ex_city"),
        F.lit(True).alias("_ex_flag"),
    ).distinct()


def assign_territory(
    df: DataFrame,
    state: Column,
    city: Column,
    on_date: Column,
    rules: DataFrame,
    excluded: DataFrame | None,
    house: str = HOUSE,
) -> DataFrame:
    """Add `state_norm`, `city_norm`, `representative` and `excluded_city` to `df`.

    A rule applies when its state equals the normalised state and it has no `valid_from`, or the date of `on_date`
    is on or after it (a NULL date fails). An excluded (state, city) pair, or no applicable rule, gives `house`.
    """
    staged = df.withColumn("state_norm", normalize_text(state)).withColumn("city_norm", normalize_text(city))
    staged = staged.withColumn("_on", F.to_date(on_date))
    r = normalize_rules(rules)
    joined = staged.join(r, F.col("state_norm") == F.col("_rule_state"), "left")
    if excluded is not None:
        ex = normalize_excluded(excluded)
        joined = joined.join(
            ex, (F.col("state_norm") == F.col("_ex_state")) & (F.col("city_norm") == F.col("_ex_city")), "left"
        )
        is_excluded = F.coalesce(F.col("_ex_flag"), F.lit(False))
    else:
        is_excluded = F.lit(False)
    applies = F.col("_rule_rep").isNotNull() & (
        F.col("_rule_from").isNull() | F.coalesce(F.col("_on") >= F.col("_rule_from"), F.lit(False))
    )
    rep = F.when(is_excluded, F.lit(house)).when(applies, F.col("_rule_rep")).otherwise(F.lit(house))
    out = joined.withColumn("representative", rep).withColumn("excluded_city", is_excluded)
    return out.drop("_on", "_rule_state", "_rule_rep", "_rule_from", "_ex_state", "_ex_city", "_ex_flag")
