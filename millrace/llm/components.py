"""Connected components of a graph whose links are rows, without gathering links or components in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    links has the columns a and b, in any direction and with repeats. Returns one row (id, component_id) per id that
    takes part in a link between two different ids. Each pass hangs ids below the smallest id around them (once over
    all neighbours, once over the smaller ones), which shortens paths by half or more; it ends when no link changes.
    Passes are checkpointed, so a lost executor costs one pass at most.
    """
    shared_dir(links.sparkSession)
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    pairs, before = pairs.checkpoint(), None
    while (state := _fingerprint(pairs)) != before and state[0]:
        before = state
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        pairs = (hung.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low).distinct().checkpoint())
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        pairs.select("b", "b").distinct())


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
