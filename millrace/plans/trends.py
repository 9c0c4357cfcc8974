"""Yearly comparisons: monthly trend, ABC curves, customer retention, seller ranking and quote conversion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.dates import in_period
from millrace.functions.numbers import dbl, ratio_pct
from millrace.operators.abc import abc_classify
from millrace.operators.population import sale_lines
from millrace.plans import defaults as D
from millrace.plans.sales import NON_SALE_SQL, valid_lines_sql
from millrace.sources.tables import Tables


def _two_years(t: Tables, year: int) -> DataFrame:
    return sale_lines(t, date(year - 1, 1, 1), date(year, 12, 31))


def _growth(current: str, prior: str) -> F.Column:
    return F.when(F.col(prior) != 0, F.round(
        (F.col(current).cast("double") - F.col(prior).cast("double")) / F.col(prior).cast("double") * F.lit(100.0), 1
    ))


def monthly_sales_yoy(t: Tables, year: int) -> DataFrame:
    """Orders, lines, revenue and quantity per month of `year - 1` and `year`, with year-on-year growth."""
    monthly = _two_years(t, year).groupBy(
        F.year("ordered_at").alias("year"), F.month("ordered_at").alias("month")
    ).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        dbl(F.sum("total")).alias("revenue"),
        dbl(F.sum("qty")).alias("qty"),
    )
    year_before = Window.partitionBy("month").orderBy("year")  # at most two rows a month
    return monthly.withColumns({f"prior_{c}": F.lag(c).over(year_before) for c in ("revenue", "orders")}).select(
        "year", "month", "orders", "lines", "revenue", "qty", "prior_revenue", "prior_orders",
        _growth("revenue", "prior_revenue").alias("revenue_growth_pct"),
        _growth("orders", "prior_orders").alias("order_growth_pct"),
    )


def abc_customers(t: Tables, year: int) -> DataFrame:
    """ABC curve of customers (known to the party table) by part-sale revenue in a calendar year."""
    lines = sale_lines(t, date(year, 1, 1), date(year, 12, 31))
    per_customer = lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        dbl(F.sum("qty")).alias("qty"),
        F.sum("total").alias("revenue_dec"),
    )
    party = t.party.select(F.col("party_id").alias("customer_id"), "name", "city", "state")
    known = per_customer.join(party, "customer_id", "inner")
    classified = abc_classify(
        known, "revenue_dec", [F.col("revenue_dec").desc_nulls_last(), F.col("customer_id").asc()]
    )
    return classified.select(
        "customer_id", "name", "city", "state", "orders", "qty", dbl(F.col("revenue_dec")).alias("revenue"),
        "class", "share_pct", "cumulative_pct", "rank",
    )


def abc_materials(t: Tables, year: int) -> DataFrame:
    """ABC curve of materials by part-sale revenue in a calendar year."""
    lines = sale_lines(t, date(year, 1, 1), date(year, 12, 31))
    per_material = lines.groupBy("material").agg(
        F.max("description").alias("description"),
        F.count_distinct("order_id").alias("orders"),
        dbl(F.sum("qty")).alias("qty"),
        F.sum("total").alias("revenue_dec"),
    )
    classified = abc_classify(
        per_material, "revenue_dec", [F.col("revenue_dec").desc_nulls_last(), F.col("material").asc_nulls_first()]
    )
    return classified.select(
        "material", "description", "orders", "qty", dbl(F.col("revenue_dec")).alias("revenue"),
        "class", "share_pct", "cumulative_pct", "rank",
    )


def customer_retention(t: Tables, year: int) -> DataFrame:
    """Customers of `year - 1` or `year` classed new, retained or lost, in one grouping by customer."""
    lines = _two_years(t, year).withColumn("is_current", F.year("ordered_at") == year)
    per_order = lines.groupBy("customer_id", "order_id", "is_current").agg(F.sum("total").alias("total"))
    per_customer = per_order.groupBy("customer_id").agg(
        dbl(F.sum(F.when(F.col("is_current"), F.col("total")))).alias("rev_cur"),
        F.count_if(F.col("is_current")).alias("orders_current"),
        dbl(F.sum(F.when(~F.col("is_current"), F.col("total")))).alias("rev_prior"),
        F.count_if(~F.col("is_current")).alias("orders_prior"),
    )
    status = (
        F.when((F.col("orders_current") > 0) & (F.col("orders_prior") > 0), "retained")
        .when(F.col("orders_current") > 0, "new")
        .otherwise("lost")
    )
    party = t.party.select(F.col("party_id").alias("customer_id"), "name")
    out = per_customer.withColumn("status", status).join(party, "customer_id", "left")
    rev_cur = F.coalesce(F.col("rev_cur"), F.lit(0.0))
    rev_prior = F.coalesce(F.col("rev_prior"), F.lit(0.0))
    lost = F.col("status") == "lost"
    return out.select(
        "customer_id", "name", "status",
        F.when(lost, rev_prior).otherwise(rev_cur).alias("revenue"),
        F.when(lost, F.col("orders_prior")).otherwise(F.col("orders_current")).alias("orders"),
        rev_cur.alias("revenue_current"), "orders_current",
        rev_prior.alias("revenue_prior"), "orders_prior",
    )


def retention_summary(t: Tables, year: int) -> DataFrame:
    """Customer counts per year and retention class with retention and churn rates."""
    r = customer_retention(t, year)
    counts = r.agg(
        F.count_if(F.col("orders_prior") > 0).alias("customers_prior"),
        F.count_if(F.col("orders_current") > 0).alias("customers_current"),
        F.count_if(F.col("status") == "new").alias("new"),
        F.count_if(F.col("status") == "retained").alias("retained"),
        F.count_if(F.col("status") == "lost").alias("lost"),
    )
    base = F.greatest(F.col("customers_prior"), F.lit(1)).cast("double")
    return counts.select(
        F.lit(year).cast("int").alias("year"), "customers_prior", "customers_current", "new", "retained", "lost",
        F.round(F.col("retained") / base * F.lit(100.0), 1).alias("retention_pct"),
        F.round(F.col("lost") / base * F.lit(100.0), 1).alias("churn_pct"),
    )


def seller_ranking_yoy(t: Tables, year: int) -> DataFrame:
    """Order sellers (by stored name) with revenue and orders in both years and the growth between them."""
    sellers = t.seller.select("seller_id", F.col("name").alias("seller_name"))
    lines = _two_years(t, year).join(sellers, "seller_id", "inner").withColumn(
        "is_current", F.year("ordered_at") == year
    )
    per_order = lines.groupBy("seller_name", "order_id", "is_current").agg(F.sum("total").alias("total"))
    agg = per_order.groupBy("seller_name").agg(
        dbl(F.sum(F.when(~F.col("is_current"), F.col("total")))).alias("revenue_prior"),
        F.count_if(~F.col("is_current")).alias("orders_prior"),
        dbl(F.sum(F.when(F.col("is_current"), F.col("total")))).alias("revenue_current"),
        F.count_if(F.col("is_current")).alias("orders_current"),
    )
    return agg.select(
        "seller_name",
        F.when(F.col("orders_prior") > 0, F.col("revenue_prior")).alias("revenue_prior"),
        F.when(F.col("orders_prior") > 0, F.col("orders_prior")).alias("orders_prior"),
        F.when(F.col("orders_current") > 0, F.col("revenue_current")).alias("revenue_current"),
        F.when(F.col("orders_current") > 0, F.col("orders_current")).alias("orders_current"),
        F.when(
            (F.col("orders_prior") > 0) & (F.col("orders_current") > 0),
            _growth("revenue_current", "revenue_prior"),
        ).alias("growth_pct"),
    )


def quote_conversion_monthly(t: Tables, start: date, end: date) -> DataFrame:
    """Quotes per month of creation by outcome, with count and value conversion rates."""
    q = t.quote.filter(in_period("created_at", start, end))
    agg = q.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "A").alias("approved"),
        F.count_if(F.col("status") == "P").alias("lost"),
        F.count_if(F.col("status").isNotNull() & ~F.col("status").isin("A", "P")).alias("open"),
        F.count_if(F.col("order_id").isNotNull()).alias("with_order"),
        F.sum("quoted").alias("quoted_dec"),
        F.sum("effective").alias("effective_dec"),
    )
    return agg.select(
        "year", "month", "total", "approved", "lost", "open", "with_order",
        dbl(F.col("quoted_dec")).alias("quoted"), dbl(F.col("effective_dec")).alias("effective"),
        F.round(ratio_pct(F.col("approved"), F.col("total")), 1).alias("count_rate_pct"),
        F.round(ratio_pct(F.col("effective_dec"), F.col("quoted_dec")), 1).alias("value_rate_pct"),
    )


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

TWO_YEARS_SQL = "o.ordered_at >= {year_start} AND o.ordered_at < {year_end_excl}"
ONE_YEAR_SQL = "year(o.ordered_at) = {year}"

MONTHLY_SALES_YOY_SQL = D.render_sql(f"""
WITH v AS ({valid_lines_sql(NON_SALE_SQL, TWO_YEARS_SQL)}),
m AS (SELECT CAST(year(ordered_at) AS INTEGER) AS year, CAST(month(ordered_at) AS INTEGER) AS month,
             count(DISTINCT order_id) AS orders, count(DISTINCT item_id) AS lines,
             CAST(sum(total) AS DOUBLE) AS revenue, CAST(sum(qty) AS DOUBLE) AS qty FROM v GROUP BY ALL)
SELECT m.*, p.revenue AS prior_revenue, p.orders AS prior_orders,
       CASE WHEN p.revenue <> 0 THEN round((m.revenue - p.revenue) / p.revenue * 100, 1) END AS revenue_growth_pct,
       CASE WHEN p.orders <> 0 THEN round((m.orders - p.orders) / p.orders * 100, 1) END AS order_growth_pct
FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month = m.month""")


def _abc_sql(group_cols: str, select_cols: str, order: str, source_join: str) -> str:
    return f"""
WITH v AS ({valid_lines_sql(NON_SALE_SQL, ONE_YEAR_SQL)}),
g AS (SELECT {group_cols}, count(DISTINCT v.order_id) AS orders, CAST(sum(qty) AS DOUBLE) AS qty,
             sum(total) AS rev FROM v {source_join} GROUP BY ALL),
t AS (SELECT CAST(sum(rev) AS DOUBLE) AS tot FROM g),
r AS (SELECT g.*, t.tot, sum(rev) OVER (ORDER BY {order} ROWS UNBOUNDED PRECEDING) AS running,
             CASE WHEN t.tot <> 0 THEN round(CAST(rev AS DOUBLE) / t.tot * 100, 2) END AS share_pct,
             row_number() OVER (ORDER BY {order}) AS rank
      FROM g, t)
SELECT {select_cols}, orders, qty, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN tot IS NULL OR tot = 0 THEN NULL
            WHEN CAST(running AS DOUBLE) / tot * 100 <= 80 THEN 'A'
            WHEN CAST(running AS DOUBLE) / tot * 100 <= 95 THEN 'B' ELSE 'C' END AS class,
       share_pct,
       round(sum(share_pct) OVER (ORDER BY {order} ROWS UNBOUNDED PRECEDING), 2) AS cumulative_pct,
       CAST(rank AS INTEGER) AS rank
FROM r"""


ABC_CUSTOMERS_SQL = D.render_sql(_abc_sql(
    "v.customer_id, p.name, p.city, p.state", "customer_id, name, city, state", "rev DESC NULLS LAST, customer_id",
    "JOIN party p ON p.party_id = v.customer_id",
))

ABC_MATERIALS_SQL = D.render_sql(_abc_sql(
    "material, max(description) AS description", "material, description", "rev DESC NULLS LAST, material NULLS FIRST",
    "",
).replace("GROUP BY ALL", "GROUP BY material"))

CUSTOMER_RETENTION_SQL = D.render_sql(f"""
WITH v AS ({valid_lines_sql(NON_SALE_SQL, TWO_YEARS_SQL)}),
c AS (SELECT customer_id,
             CAST(sum(total) FILTER (WHERE year(ordered_at) = {{year}}) AS DOUBLE) AS rc,
             count(DISTINCT order_id) FILTER (WHERE year(ordered_at) = {{year}}) AS oc,
             CAST(sum(total) FILTER (WHERE year(ordered_at) = {{prev_year}}) AS DOUBLE) AS rp,
             count(DISTINCT order_id) FILTER (WHERE year(ordered_at) = {{prev_year}}) AS op
      FROM v GROUP BY customer_id)
SELECT c.customer_id, p.name,
       CASE WHEN oc > 0 AND op > 0 THEN 'retained' WHEN oc > 0 THEN 'new' ELSE 'lost' END AS status,
       CASE WHEN oc > 0 THEN coalesce(rc, 0) ELSE coalesce(rp, 0) END AS revenue,
       CASE WHEN oc > 0 THEN oc ELSE op END AS orders,
       coalesce(rc, 0) AS revenue_current, oc AS orders_current, coalesce(rp, 0) AS revenue_prior, op AS orders_prior
FROM c LEFT JOIN party p ON p.party_id = c.customer_id""")

RETENTION_SUMMARY_SQL = D.render_sql(f"""
WITH r AS ({CUSTOMER_RETENTION_SQL})
SELECT CAST({{year}} AS INTEGER) AS year, count(*) FILTER (WHERE orders_prior > 0) AS customers_prior,
       count(*) FILTER (WHERE orders_current > 0) AS customers_current,
       count(*) FILTER (WHERE status = 'new') AS new, count(*) FILTER (WHERE status = 'retained') AS retained,
       count(*) FILTER (WHERE status = 'lost') AS lost,
       round(count(*) FILTER (WHERE status = 'retained') * 100.0
             / greatest(count(*) FILTER (WHERE orders_prior > 0), 1), 1) AS retention_pct,
       round(count(*) FILTER (WHERE status = 'lost') * 100.0
             / greatest(count(*) FILTER (WHERE orders_prior > 0), 1), 1) AS churn_pct
FROM r""")

SELLER_RANKING_YOY_SQL = D.render_sql(f"""
WITH v AS ({valid_lines_sql(NON_SALE_SQL, TWO_YEARS_SQL)}),
s AS (SELECT s.name AS seller_name,
             CAST(sum(total) FILTER (WHERE year(ordered_at) = {{prev_year}}) AS DOUBLE) AS rp,
             count(DISTINCT order_id) FILTER (WHERE year(ordered_at) = {{prev_year}}) AS op,
             CAST(sum(total) FILTER (WHERE year(ordered_at) = {{year}}) AS DOUBLE) AS rc,
             count(DISTINCT order_id) FILTER (WHERE year(ordered_at) = {{year}}) AS oc
      FROM v JOIN seller s ON s.seller_id = v.seller_id GROUP BY s.name)
SELECT seller_name, CASE WHEN op > 0 THEN rp END AS revenue_prior, CASE WHEN op > 0 THEN op END AS orders_prior,
       CASE WHEN oc > 0 THEN rc END AS revenue_current, CASE WHEN oc > 0 THEN oc END AS orders_current,
       CASE WHEN op > 0 AND oc > 0 AND rp <> 0 THEN round((rc - rp) / rp * 100, 1) END AS growth_pct
FROM s""")

QUOTE_CONVERSION_MONTHLY_SQL = D.render_sql("""
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, count(*) AS total,
       count(*) FILTER (WHERE status = 'A') AS approved, count(*) FILTER (WHERE status = 'P') AS lost,
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('A', 'P')) AS open,
       count(*) FILTER (WHERE order_id IS NOT NULL) AS with_order,
       CAST(sum(quoted) AS DOUBLE) AS quoted, CAST(sum(effective) AS DOUBLE) AS effective,
       CASE WHEN count(*) <> 0 THEN round(count(*) FILTER (WHERE status = 'A') * 100.0 / count(*), 1) END
         AS count_rate_pct,
       CASE WHEN sum(quoted) <> 0 THEN round(CAST(sum(effective) AS DOUBLE) * 100 / CAST(sum(quoted) AS DOUBLE), 1)
       END AS value_rate_pct
FROM quote WHERE created_at >= {year_start} AND created_at < {year_end_excl} GROUP BY ALL""")


def run_monthly_sales_yoy(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales_yoy(Tables(spark, root), D.YEAR)


def run_abc_customers(spark: SparkSession, root: str) -> DataFrame:
    return abc_customers(Tables(spark, root), D.YEAR)


def run_abc_materials(spark: SparkSession, root: str) -> DataFrame:
    return abc_materials(Tables(spark, root), D.YEAR)


def run_customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return customer_retention(Tables(spark, root), D.YEAR)


def run_retention_summary(spark: SparkSession, root: str) -> DataFrame:
    return retention_summary(Tables(spark, root), D.YEAR)


def run_seller_ranking_yoy(spark: SparkSession, root: str) -> DataFrame:
    return seller_ranking_yoy(Tables(spark, root), D.YEAR)


def run_quote_conversion_monthly(spark: SparkSession, root: str) -> DataFrame:
    return quote_conversion_monthly(Tables(spark, root), date(D.YEAR - 1, 1, 1), date(D.YEAR, 12, 31))
