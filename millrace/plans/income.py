"""The monthly management income statement: invoiced sales less returns, taxes and cost, by sales channel and product class."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import add_months, date_lit, in_period, month_end, month_of, month_start
from millrace.functions.numbers import dbl, ratio_pct
from millrace.operators.population import DEFAULT_POLICY
from millrace.plans import defaults as D
from millrace.session import scratch_path
from millrace.sources.reports import ReportRun, run_stamp
from millrace.sources.tables import Tables

SALE_CFOPS = ("5101", "5102", "6101", "6102", "7101")
RETURN_CFOPS = ("5202", "6202")
TAXES = ("icms", "pis", "cofins")
AMOUNTS = ("gross_sales", "returns", "taxes", "cost", "costed_revenue")
KEYS = ("channel", "product_class")


def invoiced_amounts(t: Tables, start: date, end: date, sale_cfops: Sequence[str] = SALE_CFOPS,
                     return_cfops: Sequence[str] = RETURN_CFOPS) -> DataFrame:
    """Amounts per month, channel, product class and customer, in exact decimals, from the month of start to that of end.

    Cost and costed revenue cover the sale lines whose order line has a unit cost.
    """
    sellers = t.seller.select("seller_id", F.col("kind").alias("channel"))
    invoices = t.invoice.filter(in_period("issued_at", month_start(start), month_end(end)) & (F.col("status") != "C")).select(
        "invoice_id", "customer_id", "seller_id", month_of(F.col("issued_at")).alias("month")).join(sellers, "seller_id", "left")
    costs = t.sales_order_item.filter("unit_cost > 0").groupBy("item_id").agg(
        F.max(F.struct("unit_cost", F.coalesce("qty", F.lit(0)).alias("qty"))).alias("item"))
    sale, back = F.col("cfop").isin(*sale_cfops), F.col("cfop").isin(*return_cfops)
    total = F.coalesce("total", F.lit(0))
    tax = sum((F.coalesce(c, F.lit(0)) for c in TAXES), F.lit(0))
    unit = F.col("material").startswith(DEFAULT_POLICY.unit_prefix)
    lines = t.invoice_item.filter(sale | back).join(invoices, "invoice_id").join(costs, "item_id", "left")
    costed = sale & F.col("item").isNotNull()

    def amount(when: F.Column, value: F.Column) -> F.Column:
        return F.sum(F.when(when, value).otherwise(0))

    return lines.groupBy(
        "month", "channel", F.when(unit, "unit").when(F.col("material").isNull(), "unclassified").otherwise("part").alias("product_class"),
        "customer_id").agg(
        amount(sale, total).alias("gross_sales"), amount(back, total).alias("returns"),
        (amount(sale, tax) - amount(back, tax)).alias("taxes"),
        amount(costed, F.col("item.unit_cost") * F.col("item.qty")).alias("cost"), amount(costed, total - tax).alias("costed_revenue"))


def income_statement(amounts: DataFrame, start: date, *more_keys: str) -> DataFrame:
    """The statement from `invoiced_amounts`, by month, channel and product class, and by more of its columns if wanted.

    The amounts must begin a year before `start`, the first month shown, so that each row can name the net revenue of the same
    month a year earlier.
    """
    keys = [*more_keys, *KEYS]
    rows = amounts.groupBy("month", *keys).agg(*(F.sum(c).alias(c) for c in AMOUNTS)).withColumn(
        "net_revenue", F.col("gross_sales") - F.col("returns") - F.col("taxes"))
    earlier = rows.select(F.add_months("month", 12).alias("_month"), *(F.col(k).alias(f"_{k}") for k in keys),
                          dbl(F.col("net_revenue")).alias("net_year_earlier"))
    same = [F.col("month") == F.col("_month"), *(F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys)]
    profit = F.col("costed_revenue") - F.col("cost")
    return rows.filter(F.col("month") >= date_lit(month_start(start))).join(earlier, same, "left").select(
        "month", *keys, *(dbl(F.col(c)).alias(c) for c in ("gross_sales", "returns", "taxes", "net_revenue", "cost", "costed_revenue")),
        dbl(profit).alias("gross_profit"), ratio_pct(profit, F.col("costed_revenue")).alias("margin_pct"), "net_year_earlier")


def income_statement_report(t: Tables, start: date, end: date, out_root: str) -> DataFrame:
    """Write the statement and the same per customer as one run; return the statement as written."""
    path = scratch_path(t.spark, "invoiced-amounts")
    invoiced_amounts(t, add_months(start, -12), end).write.parquet(path)
    amounts = t.spark.read.parquet(path)
    run = ReportRun(t.spark, out_root, "income_statement", f"{run_stamp(start)}_{run_stamp(end)}")
    statement = run.write("statement", income_statement(amounts, start))
    run.write("customers", income_statement(amounts, start, "customer_id"))
    run.publish()
    return statement


# Reference SQL (DuckDB).
INCOME_STATEMENT_SQL = D.render_sql("""
WITH l AS (SELECT i.*, CAST(date_trunc('month', n.issued_at) AS DATE) AS month, s.kind AS channel, i.cfop IN ('5202', '6202') AS back,
                  coalesce(i.icms, 0) + coalesce(i.pis, 0) + coalesce(i.cofins, 0) AS tax,
                  CASE WHEN i.material IS NULL THEN 'unclassified' WHEN starts_with(i.material, '8') THEN 'unit' ELSE 'part' END AS product_class
           FROM invoice_item i JOIN invoice n ON n.invoice_id = i.invoice_id LEFT JOIN seller s ON s.seller_id = n.seller_id
           WHERE n.status <> 'C' AND i.cfop IN ('5101', '5102', '6101', '6102', '7101', '5202', '6202')),
o AS (SELECT DISTINCT item_id, unit_cost * coalesce(qty, 0) AS cost FROM sales_order_item WHERE unit_cost > 0),
g AS (SELECT month, channel, product_class, coalesce(sum(total) FILTER (WHERE NOT back), 0) AS sales, coalesce(sum(total) FILTER (WHERE back), 0) AS returns,
             sum(CASE WHEN back THEN -tax ELSE tax END) AS taxes, coalesce(sum(o.cost) FILTER (WHERE NOT back), 0) AS cost,
             coalesce(sum(coalesce(total, 0) - tax) FILTER (WHERE NOT back AND o.cost IS NOT NULL), 0) AS costed
      FROM l LEFT JOIN o ON o.item_id = l.item_id GROUP BY ALL),
n AS (SELECT *, sales - returns - taxes AS net FROM g)
SELECT n.month, n.channel, n.product_class, n.sales AS gross_sales, n.returns, n.taxes, n.net AS net_revenue, n.cost, n.costed AS costed_revenue,
       n.costed - n.cost AS gross_profit, CAST(n.costed - n.cost AS DOUBLE) / nullif(CAST(n.costed AS DOUBLE), 0) * 100 AS margin_pct, e.net AS net_year_earlier
FROM n LEFT JOIN n e ON e.month = n.month - INTERVAL 12 MONTH AND e.channel IS NOT DISTINCT FROM n.channel AND e.product_class = n.product_class
WHERE n.month >= {start} AND n.month < {end_excl}""")


def run_income_statement_report(spark: SparkSession, root: str) -> DataFrame:
    return income_statement_report(Tables(spark, root), D.PERIOD_START, D.PERIOD_END, scratch_path(spark, "reports"))
