"""How likely each open quote is to be won, learned from decided quotes, and what it is worth to follow it up."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import in_period
from millrace.functions.numbers import dbl
from millrace.functions.text import normalize_text
from millrace.operators.ordered import global_running
from millrace.plans import defaults as D
from millrace.session import scratch_path
from millrace.sources.reports import ReportRun, run_stamp
from millrace.sources.tables import Tables

HELD_BACK = 5  # decided quotes whose id this divides are not learned from, but used to judge the result
# What is known of an open quote, from coarse to fine, and by how many quotes each group leans on the one above it. Sellers
# differ much and soon speak for themselves; branches and amounts need many quotes to show a difference.
GROUPS = (("seller_id",), ("seller_id", "branch"), ("seller_id", "branch", "value_band"))
LEANS = (5, 200, 200)


def quote_classes(t: Tables, as_of: date) -> DataFrame:
    """Quotes created up to `as_of` with their class (won, lost, open) and the bands of value that the rates go by."""
    status = normalize_text(F.col("status"))
    quoted = F.coalesce("quoted", F.lit(0))
    band = F.floor(F.log10(F.greatest(dbl(quoted), F.lit(1.0)))).cast("int")
    return t.quote.filter(in_period("created_at", None, as_of)).select(
        "quote_id", "customer_id", F.when(status == "E", "won").when(status.isin("P", "X", "C"), "lost").otherwise("open").alias("class"),
        dbl(quoted).alias("quoted"), "seller_id", "branch", band.alias("value_band"))


def win_rates(decided: DataFrame) -> list[DataFrame]:
    """Won share of each group of GROUPS among decided quotes, drawn towards the share of the group above it.

    A group of few quotes keeps close to the one above, so that chance successes do not count as skill.
    """
    won = F.count_if(F.col("class") == "won")
    above = decided.agg(won.alias("won"), F.count(F.lit(1)).alias("n")).select(
        (F.col("won") + 1) / (F.col("n") + 2)).scalar()
    rates: list[DataFrame] = []
    for keys, lean in zip(GROUPS, LEANS, strict=True):
        group = decided.groupBy(*keys).agg(won.alias("won"), F.count(F.lit(1)).alias("n"))
        if rates:
            group, above = _with_rate(group, rates[-1], len(rates) - 1), F.col(f"rate{len(rates) - 1}")
        rates.append(group.select(*keys, ((F.col("won") + lean * above) / (F.col("n") + lean)).alias(f"rate{len(rates)}")))
    return rates


def _with_rate(quotes: DataFrame, rates: DataFrame, level: int) -> DataFrame:
    """Add the rate of each row's group at this level; a missing key is a value like any other."""
    keys = GROUPS[level]
    named = rates.select(*(F.col(k).alias(f"_{k}") for k in keys), f"rate{level}")
    return quotes.join(named, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left").drop(*(f"_{k}" for k in keys))


def quote_opportunities(t: Tables, as_of: date) -> DataFrame:
    """Open quotes, ranked by expected value, and the decided ones held back, each with its chance of being won."""
    quotes = quote_classes(t, as_of)
    is_open, held = F.col("class") == "open", F.col("quote_id") % HELD_BACK == 0
    decided = quotes.filter(~is_open & ~held)
    scored = quotes.filter(is_open | held)
    for level, rates in enumerate(win_rates(decided)):
        scored = _with_rate(scored, rates, level)
    overall = decided.agg((F.count_if(F.col("class") == "won") + 1) / (F.count(F.lit(1)) + 2)).scalar()
    chance = F.coalesce(*(f"rate{level}" for level in reversed(range(len(GROUPS)))), overall)
    scored = scored.select("quote_id", "customer_id", "class", "quoted", chance.alias("win_probability")).withColumn(
        "expected_value", F.col("quoted") * F.col("win_probability"))
    path = scratch_path(t.spark, "scored-quotes")
    scored.write.parquet(path)
    scored = t.spark.read.parquet(path)
    ranked = global_running(scored.filter(is_open), [F.desc("expected_value"), F.asc("quote_id")], position="rank", checkpoint_input=False)
    return ranked.withColumn("rank", F.col("rank").cast("long")).unionByName(
        scored.filter(~is_open).withColumn("rank", F.lit(None).cast("long")))


def forecast_quality(opportunities: DataFrame) -> DataFrame:
    """On the decided quotes held back: their number, won share, mean chance and mean log loss."""
    won = (F.col("class") == "won").cast("int")
    loss = -F.log(F.when(won == 1, F.col("win_probability")).otherwise(1 - F.col("win_probability")))
    return opportunities.filter(F.col("class") != "open").agg(
        F.count(F.lit(1)).alias("quotes"), F.avg(won).alias("won_share"), F.avg("win_probability").alias("mean_probability"),
        F.avg(loss).alias("log_loss"))


def quote_opportunity_report(t: Tables, as_of: date, out_root: str) -> DataFrame:
    """Write the ranked open quotes and the quality on those held back as one run; return all scored quotes."""
    run = ReportRun(t.spark, out_root, "quote_opportunities", run_stamp(as_of))
    scored = run.write("scored_quotes", quote_opportunities(t, as_of))
    run.write("open_quotes", scored.filter("rank is not null").orderBy("rank"))
    run.write("quality", forecast_quality(scored))
    run.publish()
    return scored


def run_quote_opportunity_report(spark: SparkSession, root: str) -> DataFrame:
    return quote_opportunity_report(Tables(spark, root), D.AS_OF, scratch_path(spark, "reports"))
