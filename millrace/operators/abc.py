"""ABC (Pareto) classification by value share, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.ordered import global_running, materialize


def abc_classify(
    df: DataFrame,
    value: str,
    order_by: list[Column],
    a_limit: float = 80.0,
    b_limit: float = 95.0,
) -> DataFrame:
    """Class A while the running share including the row is <= a_limit %, B while <= b_limit %, else C.

    Adds `class`, `share_pct` (2 dp), `cumulative_pct` (running sum of the rounded shares, 2 dp) and `rank`.
    A leader holding more than a_limit % alone is therefore B. A zero or NULL grand total gives NULL class and
    shares. The grand total is a scalar subquery, computed once and shipped to every task as a value.
    """
    # Computed once into the checkpoint folder: the grand total and the ranking both read it.
    df = materialize(df)
    total = df.agg(F.sum(value).cast("double")).scalar()
    share = F.round(F.col(value).cast("double") / total * F.lit(100.0), 2)
    valid_total = total.isNotNull() & (total != 0)
    staged = df.withColumn("share_pct", F.when(valid_total, share))
    ranked = global_running(
        staged,
        order_by,
        sums={"_running": F.col(value), "_running_share": F.col("share_pct")},
        position="rank",
        checkpoint_input=False,
    )
    pct = F.col("_running").cast("double") / total * F.lit(100.0)
    klass = F.when(~valid_total, F.lit(None).cast("string")).when(pct <= a_limit, "A").when(pct <= b_limit, "B")
    klass = klass.otherwise("C")
    return ranked.select(
        *[c for c in df.columns],
        klass.alias("class"),
        F.col("share_pct").cast("double").alias("share_pct"),
        F.when(valid_total, F.round(F.col("_running_share"), 2)).cast("double").alias("cumulative_pct"),
        "rank",
    )
