"""Commercial KPIs: closed month, month to date, growth, targets, territories and the quote funnel.

The reference month is the last complete calendar month before `as_of`. Business settings (territory rules,
excluded cities, house account, monthly targets, contract-customer name patterns, branches) are passed in as
`CommercialSettings`; nothing here is hard-coded.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.bands import margin_pct_raw
from millrace.functions.dates import add_months, in_period, month_end, month_start, previous_month
from millrace.functions.numbers import dbl
from millrace.functions.text import normalize_text
from millrace.operators.ordered import materialize, ranked_top
from millrace.operators.population import exclude_customers, sale_lines
from millrace.operators.territory import HOUSE, assign_territory
from millrace.plans import defaults as D
from millrace.plans.sales import NON_SALE_SQL, valid_lines_sql
from millrace.sources.sheets import read_side_file
from millrace.sources.tables import Tables


@dataclass
class CommercialSettings:
    """Business settings of the commercial reports."""

    rules: DataFrame | None = None
    excluded: DataFrame | None = None
    house: str = HOUSE
    targets: dict[int, float] = field(default_factory=dict)
    exclude: list[str] = field(default_factory=list)
    branches: tuple[int, ...] = (1, 2)


def load_settings(spark: SparkSession, folder: str, house: str = HOUSE) -> tuple[CommercialSettings, list[str]]:
    """The settings kept by hand in a folder of ';'-separated files with headers, and the contract-customer name patterns.

    territories.csv: state, representative, valid_from (yyyy-MM-dd or empty); excluded_cities.csv: state, city; targets.csv:
    year, target; contract_customers.csv: pattern. An absent file leaves its setting empty.
    """
    def rows(name: str, schema: str) -> DataFrame:
        found = read_side_file(spark, f"{folder}/{name}.csv")
        kinds = [column.split() for column in schema.split(", ")]
        if found is None:
            return spark.createDataFrame([], schema)
        return found.select(*(F.trim(c).try_cast(kind).alias(c) for c, kind in kinds))

    targets = {row.year: row.target for row in rows("targets", "year int, target double").collect()}
    patterns = [row.pattern for row in rows("contract_customers", "pattern string").collect()]
    return CommercialSettings(rows("territories", "state string, representative string, valid_from date"),
                              rows("excluded_cities", "state string, city string"), house, targets), patterns


def customer_exclusion(t: Tables, patterns: list[str] | None) -> DataFrame:
    """Orders whose customer's legal or trade name contains none of the patterns (case-insensitive)."""
    orders = t.sales_order.select("order_id", "customer_id", "ordered_at")
    return exclude_customers(orders, t, patterns)


def _month_lines(t: Tables, first: date, exclude: list[str] | None) -> DataFrame:
    lines = sale_lines(t, first, month_end(first))
    return exclude_customers(lines, t, exclude)


def closed_month_sales(t: Tables, as_of: date, exclude: list[str] | None = None) -> DataFrame:
    """Orders, lines and revenue of the last complete month before as_of."""
    ref = previous_month(as_of)
    lines = _month_lines(t, ref, exclude)
    return lines.agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        dbl(F.coalesce(F.sum("total"), F.lit(0))).alias("revenue"),
    ).select(F.lit(ref.isoformat()).cast("date").alias("month"), "orders", "lines", "revenue")


def month_to_date(
    t: Tables, as_of: date, targets: dict[int, float] | None = None, exclude: list[str] | None = None
) -> DataFrame:
    """Month-to-date and today's sales with run rate, projection, target gap and attainment."""
    first = month_start(as_of)
    lines = exclude_customers(sale_lines(t, first, as_of), t, exclude)
    today = F.to_date("ordered_at") == F.lit(as_of.isoformat()).cast("date")
    day = as_of.day
    days_in_month = month_end(as_of).day
    target = float((targets or {}).get(as_of.year, 0.0) or 0.0)
    agg = lines.agg(
        F.count_distinct("order_id").alias("orders_mtd"),
        F.count(F.lit(1)).alias("lines_mtd"),
        dbl(F.coalesce(F.sum("total"), F.lit(0))).alias("revenue_mtd"),
        F.count_distinct(F.when(today, F.col("order_id"))).alias("orders_today"),
        dbl(F.coalesce(F.sum(F.when(today, F.col("total"))), F.lit(0))).alias("revenue_today"),
    )
    run_rate = F.col("revenue_mtd") / F.lit(float(day))
    projection = run_rate * F.lit(float(days_in_month))
    return agg.select(
        F.lit(day).alias("day"), F.lit(days_in_month).alias("days_in_month"),
        "orders_mtd", "lines_mtd", "revenue_mtd", "orders_today", "revenue_today",
        run_rate.alias("run_rate"), projection.alias("projection"),
        F.lit(target).alias("target"), (F.lit(target) - projection).alias("gap"),
        (projection / F.lit(target) * F.lit(100.0) if target != 0 else F.lit(0.0)).alias("attainment_pct"),
    )


def month_growth_yoy(t: Tables, as_of: date, exclude: list[str] | None = None) -> DataFrame:
    """The reference month against the same month a year earlier; growth is 0 on a zero base."""
    ref = previous_month(as_of)
    prior = add_months(ref, -12)
    lines = exclude_customers(sale_lines(t), t, exclude).filter(
        in_period("ordered_at", ref, month_end(ref)) | in_period("ordered_at", prior, month_end(prior))
    )
    is_ref = F.col("ordered_at") >= F.lit(f"{ref.isoformat()} 00:00:00").cast("timestamp_ntz")
    per_order = lines.groupBy("order_id").agg(F.sum("total").alias("total"), F.max(is_ref).alias("is_ref"))
    agg = per_order.agg(
        dbl(F.coalesce(F.sum(F.when(F.col("is_ref"), F.col("total"))), F.lit(0))).alias("revenue"),
        F.count_if(F.col("is_ref")).alias("orders"),
        dbl(F.coalesce(F.sum(F.when(~F.col("is_ref"), F.col("total"))), F.lit(0))).alias("prior_revenue"),
        F.count_if(~F.col("is_ref")).alias("prior_orders"),
    )

    def growth(cur: str, base: str) -> F.Column:
        return F.when(F.col(base) != 0, (F.col(cur) - F.col(base)) / F.col(base).cast("double") * F.lit(100.0))\
            .otherwise(F.lit(0.0))

    return agg.select(
        F.lit(ref.isoformat()).cast("date").alias("month"), "revenue", "orders", "prior_revenue", "prior_orders",
        (F.col("revenue") - F.col("prior_revenue")).alias("revenue_diff"),
        growth("revenue", "prior_revenue").alias("revenue_growth_pct"),
        (F.col("orders") - F.col("prior_orders")).alias("orders_diff"),
        growth("orders", "prior_orders").alias("orders_growth_pct"),
    )


def _targets_frame(t: Tables, targets: dict[int, float]) -> DataFrame:
    rows = [(int(y), float(v)) for y, v in (targets or {}).items()]
    return t.spark.createDataFrame(rows, "year int, target double")


def sales_vs_target(
    t: Tables, as_of: date, targets: dict[int, float] | None = None, exclude: list[str] | None = None
) -> DataFrame:
    """Monthly revenue and orders of the reference year and the year before, beside each year's monthly target."""
    year = previous_month(as_of).year
    lines = exclude_customers(sale_lines(t, date(year - 1, 1, 1), date(year, 12, 31)), t, exclude)
    monthly = lines.groupBy(F.year("ordered_at").alias("year"), F.month("ordered_at").alias("month")).agg(
        dbl(F.sum("total")).alias("revenue"), F.count_distinct("order_id").alias("orders")
    )
    tf = F.broadcast(_targets_frame(t, targets or {}))
    out = monthly.join(tf, "year", "left")
    return out.select(
        "year", "month", "revenue", "orders", "target",
        F.when(F.col("target") != 0, F.col("revenue") / F.col("target") * F.lit(100.0)).alias("attainment_pct"),
    )


def _party_geo(t: Tables) -> DataFrame:
    return t.party.select(F.col("party_id").alias("customer_id"), F.col("state").alias("_state"),
                          F.col("city").alias("_city"))


def territory_assignment(t: Tables, s: CommercialSettings) -> DataFrame:
    """Each order with a valid part-sale line (all dates) assigned to a representative."""
    orders = sale_lines(t).select("order_id", "customer_id", "ordered_at").distinct()
    geo = orders.join(_party_geo(t), "customer_id", "left")
    out = assign_territory(geo, F.col("_state"), F.col("_city"), F.col("ordered_at"), s.rules, s.excluded, s.house)
    return out.select("order_id", "customer_id", "ordered_at", "state_norm", "city_norm", "representative",
                      "excluded_city")


def _assigned_orders(lines: DataFrame, t: Tables, s: CommercialSettings) -> DataFrame:
    """Lines (with `m`) reduced to orders and assigned to a territory."""
    per_order = lines.groupBy("order_id", "customer_id", "ordered_at").agg(
        F.sum("total").alias("revenue"),
        F.round(F.avg("m"), 1).alias("order_margin"),
    )
    geo = per_order.join(_party_geo(t), "customer_id", "inner")
    return assign_territory(geo, F.col("_state"), F.col("_city"), F.col("ordered_at"), s.rules, s.excluded, s.house)


def territory_ranking(t: Tables, as_of: date, s: CommercialSettings) -> DataFrame:
    """Representatives by revenue, orders and mean order margin, for the reference year and the year before."""
    year = previous_month(as_of).year
    lines = exclude_customers(sale_lines(t, date(year - 1, 1, 1), date(year, 12, 31)), t, s.exclude)
    lines = lines.withColumn("m", margin_pct_raw(F.col("unit_price"), F.col("unit_cost")))
    orders = _assigned_orders(lines, t, s)
    per_rep = orders.groupBy("representative", F.year("ordered_at").alias("year")).agg(
        F.round(dbl(F.sum("revenue")), 1).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.round(F.avg("order_margin"), 1).alias("mean_margin_pct"),
    )
    # per_rep has at most two rows per representative, and representatives come from the territory rules (at most
    # one per state) plus the house account, so a window over all of it is bounded; a scalar subquery instead would
    # run the whole pipeline a second time.
    headline = F.avg(F.when(F.col("year") == year, F.col("mean_margin_pct"))).over(Window.partitionBy())
    return per_rep.withColumn("headline_margin_pct", headline)


def territory_growth_yoy(t: Tables, as_of: date, s: CommercialSettings) -> DataFrame:
    """Per representative: revenue of the reference month against the same month a year earlier."""
    ref = previous_month(as_of)
    prior = add_months(ref, -12)
    lines = exclude_customers(sale_lines(t), t, s.exclude).filter(
        in_period("ordered_at", ref, month_end(ref)) | in_period("ordered_at", prior, month_end(prior))
    ).withColumn("m", F.lit(None).cast("double"))
    orders = _assigned_orders(lines, t, s)
    is_ref = F.col("ordered_at") >= F.lit(f"{ref.isoformat()} 00:00:00").cast("timestamp_ntz")
    agg = orders.groupBy("representative").agg(
        dbl(F.coalesce(F.sum(F.when(is_ref, F.col("revenue"))), F.lit(0))).alias("revenue"),
        dbl(F.coalesce(F.sum(F.when(~is_ref, F.col("revenue"))), F.lit(0))).alias("prior_revenue"),
        F.count_if(is_ref).alias("orders"),
        F.count_if(~is_ref).alias("prior_orders"),
    )
    diff = F.col("revenue") - F.col("prior_revenue")
    return agg.select(
        "representative", "revenue", "prior_revenue", "orders", "prior_orders", diff.alias("diff"),
        F.when(F.col("prior_revenue") > 0, F.round(diff / F.col("prior_revenue") * F.lit(100.0), 1)).alias(
            "growth_pct"
        ),
    )


def top_movers(t: Tables, as_of: date, s: CommercialSettings, growth: DataFrame | None = None) -> DataFrame:
    """The representative with the largest rise ('up') and the one with the largest fall ('down').

    `growth` is the territory growth when the caller has already built it.
    """
    growth = territory_growth_yoy(t, as_of, s) if growth is None else growth
    g = growth.select("representative", "diff", "growth_pct")
    up = ranked_top(g, [F.col("diff").desc(), F.col("representative").asc()], 1).withColumn("movement", F.lit("up"))
    down = ranked_top(g, [F.col("diff").asc(), F.col("representative").asc()], 1).withColumn(
        "movement", F.lit("down")
    )
    return up.unionByName(down).select("movement", "representative", "diff", "growth_pct")


def territory_audit_tables(t: Tables, year: int, state: str, s: CommercialSettings) -> dict[str, DataFrame]:
    """One state's orders of a year: order detail, totals by city and totals by representative."""
    lines = sale_lines(t, date(year, 1, 1), date(year, 12, 31)).join(_party_geo(t), "customer_id", "left")
    lines = lines.filter(normalize_text(F.col("_state")) == normalize_text(F.lit(state)))
    per_order = lines.groupBy("order_id", "customer_id", "ordered_at", "_state", "_city").agg(
        F.sum("total").alias("revenue")
    )
    detail = assign_territory(
        per_order, F.col("_state"), F.col("_city"), F.col("ordered_at"), s.rules, s.excluded, s.house
    ).drop("_state", "_city")
    by_city = detail.groupBy("city_norm").agg(
        F.count(F.lit(1)).alias("orders"),
        dbl(F.sum("revenue")).alias("revenue"),
        F.min("ordered_at").alias("first_order_at"),
        F.max("ordered_at").alias("last_order_at"),
        F.max("excluded_city").alias("excluded_city"),
        F.array_sort(F.collect_set("representative")).alias("representatives"),
    )
    by_rep = detail.groupBy("representative").agg(
        F.count_distinct("city_norm").alias("cities"),
        F.count(F.lit(1)).alias("orders"),
        dbl(F.sum("revenue")).alias("revenue"),
    )
    return {"detail": detail.withColumn("revenue", dbl(F.col("revenue"))), "by_city": by_city,
            "by_representative": by_rep}


def territory_audit(t: Tables, year: int, state: str, s: CommercialSettings) -> DataFrame:
    """Totals by normalised city of one state's part-sale orders of a year."""
    return territory_audit_tables(t, year, state, s)["by_city"]


def month_quotes(t: Tables, as_of: date, s: CommercialSettings) -> DataFrame:
    """Quotes created in the reference month at the chosen branches, with territory and outcome class."""
    ref = previous_month(as_of)
    q = t.quote.filter(in_period("created_at", ref, month_end(ref)) & F.col("branch").isin(*s.branches))
    q = exclude_customers(q, t, s.exclude)
    party = t.party.select(F.col("party_id").alias("customer_id"), F.col("name").alias("customer_name"),
                          "state", "city")
    sellers = t.seller.select("seller_id", F.col("name").alias("seller_name"))
    joined = q.join(party, "customer_id", "left").join(sellers, "seller_id", "left")
    assigned = assign_territory(joined, F.col("state"), F.col("city"), F.col("created_at"), s.rules, s.excluded,
                                s.house)
    st = normalize_text(F.col("status"))
    klass = F.when(st == "E", "won").when(st.isin("P", "X", "C"), "lost").otherwise("open")
    return assigned.select(
        "quote_id", "number", "created_at", "valid_until", "status",
        dbl(F.coalesce(F.col("quoted"), F.lit(0))).alias("quoted"),
        dbl(F.coalesce(F.col("effective"), F.lit(0))).alias("effective"),
        "customer_name", "state", "city", "seller_name", "representative", klass.alias("class"),
    )


def _month_quotes(t: Tables, as_of: date, s: CommercialSettings, quotes: DataFrame | None) -> DataFrame:
    """The month's quotes a caller has already built, or new ones."""
    return month_quotes(t, as_of, s) if quotes is None else quotes


def _rate(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den != 0, num.cast("double") / den.cast("double") * F.lit(100.0)).otherwise(F.lit(0.0))


def quote_funnel(t: Tables, as_of: date, s: CommercialSettings, quotes: DataFrame | None = None) -> DataFrame:
    """Created, open, won and lost quotes of the reference month with win rates by count and by quoted value."""
    mq = _month_quotes(t, as_of, s, quotes)
    agg = mq.agg(
        F.count(F.lit(1)).alias("created"),
        F.count_if(F.col("class") == "open").alias("open"),
        F.count_if(F.col("class") == "won").alias("won"),
        F.count_if(F.col("class") == "lost").alias("lost"),
        F.coalesce(F.sum("quoted"), F.lit(0.0)).alias("quoted_created"),
        F.coalesce(F.sum(F.when(F.col("class") == "won", F.col("quoted"))), F.lit(0.0)).alias("quoted_won"),
        F.coalesce(F.sum(F.when(F.col("class") == "lost", F.col("quoted"))), F.lit(0.0)).alias("quoted_lost"),
    )
    return agg.select(
        "*",
        _rate(F.col("won"), F.col("created")).alias("win_rate_pct"),
        _rate(F.col("won"), F.col("won") + F.col("lost")).alias("decided_win_rate_pct"),
        _rate(F.col("quoted_won"), F.col("quoted_created")).alias("value_win_rate_pct"),
        _rate(F.col("quoted_won"), F.col("quoted_won") + F.col("quoted_lost")).alias("value_decided_win_rate_pct"),
    )


def quote_conversion_by_state(t: Tables, as_of: date, s: CommercialSettings, top: int = 12, quotes: DataFrame | None = None
                              ) -> DataFrame:
    """Quote outcomes and win rates per normalised customer state ('-' when blank), largest states first."""
    mq = _month_quotes(t, as_of, s, quotes)
    st = normalize_text(F.col("state"))
    agg = mq.groupBy(F.when(st == "", "-").otherwise(st).alias("state")).agg(
        F.count(F.lit(1)).alias("created"),
        F.count_if(F.col("class") == "won").alias("won"),
        F.count_if(F.col("class") == "lost").alias("lost"),
        F.count_if(F.col("class") == "open").alias("open"),
        F.sum("quoted").alias("quoted"),
    )
    agg = agg.select(
        "*",
        _rate(F.col("won"), F.col("created")).alias("win_rate_pct"),
        _rate(F.col("won"), F.col("won") + F.col("lost")).alias("decided_win_rate_pct"),
    )
    ranked = ranked_top(agg, [F.col("quoted").desc(), F.col("created").desc(), F.col("state").asc()], top)
    return ranked.select("rank", "state", "created", "won", "lost", "open", "quoted", "win_rate_pct",
                         "decided_win_rate_pct")


def open_quote_queue(t: Tables, as_of: date, s: CommercialSettings, top: int = 15, quotes: DataFrame | None = None
                     ) -> DataFrame:
    """Open quotes of the reference month, oldest first then largest; all of the month's quotes if none is open.

    `quotes` are the month's quotes when the caller has already stored them.
    """
    # Computed once into the checkpoint folder: the "any open" test and the queue both read it.
    mq = materialize(month_quotes(t, as_of, s)) if quotes is None else quotes
    any_open = mq.agg(F.count_if(F.col("class") == "open") > 0).scalar()
    candidates = mq.filter((F.col("class") == "open") | ~any_open)
    ranked = ranked_top(
        candidates, [F.col("created_at").asc(), F.col("quoted").desc(), F.col("quote_id").asc()], top
    )
    return ranked.select("rank", "quote_id", "number", "created_at", "customer_name", "seller_name",
                         "representative", "quoted", "class")


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

REF_MONTH_SQL = "o.ordered_at >= {ref_month} AND o.ordered_at < {ref_month} + INTERVAL 1 MONTH"

CLOSED_MONTH_SALES_SQL = D.render_sql(f"""
WITH v AS ({valid_lines_sql(NON_SALE_SQL, REF_MONTH_SQL)})
SELECT {{ref_month_date}} AS month, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(coalesce(sum(total), 0) AS DOUBLE) AS revenue FROM v""")

MONTH_GROWTH_YOY_SQL = D.render_sql(f"""
WITH v AS ({valid_lines_sql(NON_SALE_SQL,
                            "(" + REF_MONTH_SQL + ") OR (o.ordered_at >= {ref_month} - INTERVAL 12 MONTH "
                            "AND o.ordered_at < {ref_month} - INTERVAL 11 MONTH)")}),
a AS (SELECT CAST(coalesce(sum(total) FILTER (WHERE ordered_at >= {{ref_month}}), 0) AS DOUBLE) AS revenue,
             count(DISTINCT order_id) FILTER (WHERE ordered_at >= {{ref_month}}) AS orders,
             CAST(coalesce(sum(total) FILTER (WHERE ordered_at < {{ref_month}}), 0) AS DOUBLE) AS prior_revenue,
             count(DISTINCT order_id) FILTER (WHERE ordered_at < {{ref_month}}) AS prior_orders FROM v)
SELECT {{ref_month_date}} AS month, revenue, orders, prior_revenue, prior_orders, revenue - prior_revenue AS revenue_diff,
       CASE WHEN prior_revenue <> 0 THEN (revenue - prior_revenue) / prior_revenue * 100 ELSE 0 END
         AS revenue_growth_pct,
       orders - prior_orders AS orders_diff,
       CASE WHEN prior_orders <> 0 THEN (orders - prior_orders) * 100.0 / prior_orders ELSE 0 END AS orders_growth_pct
FROM a""")


def run_closed_month_sales(spark: SparkSession, root: str) -> DataFrame:
    return closed_month_sales(Tables(spark, root), D.AS_OF)


def run_month_growth_yoy(spark: SparkSession, root: str) -> DataFrame:
    return month_growth_yoy(Tables(spark, root), D.AS_OF)
