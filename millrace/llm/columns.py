"""Keeping a table's own columns apart from those that an operator adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(table: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """The used columns, with all others in the column `others`, and the columns that give the table back as it was.

    Whatever names the other columns have, none clashes with one that is added meanwhile.
    """
    others = {c: f"c{k}" for k, c in enumerate(table.columns) if c not in used}
    held = table.select(*used, F.struct(F.lit(0).alias("any"), *(F.col(f"`{c}`").alias(k) for c, k in others.items())).alias("others"))
    return held, [F.col("others")[others[c]].alias(c) if c in others else F.col(f"`{c}`") for c in table.columns]
