"""Use of the stock: shared out among open order lines by deadline, and turned over by each material in a year."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.dates import add_months, date_lit, ts_lit
from millrace.functions.numbers import dbl
from millrace.operators.abc import abc_classify
from millrace.operators.ordered import global_running
from millrace.operators.population import sale_lines
from millrace.plans import defaults as D
from millrace.plans.sales import NON_SALE_SQL, valid_lines_sql
from millrace.session import scratch_path
from millrace.sources.reports import ReportRun, run_stamp
from millrace.sources.tables import Tables

QTY, TOTAL = "decimal(18,4)", "decimal(28,4)"


def stock_allocation(t: Tables, stock_type: str = "AL") -> DataFrame:
    """Open lines with their part of the warehouse stock: a material's lines are served one after another by due date.

    What earlier lines of a material need comes from running sums over ranges of the sorted lines, so that a material with
    most of the lines is split over many tasks.
    """
    zero = F.lit(0).cast(QTY)
    lines = sale_lines(t, only=F.col("status") == "V").join(
        t.party.select(F.col("party_id").alias("customer_id")), "customer_id", "left_semi").join(
        t.seller.select("seller_id"), "seller_id", "left_semi").select(
        "item_id", "order_id", "customer_id", "material", "due_at", F.greatest(F.coalesce("qty", zero), zero).alias("needed_qty"))
    running = global_running(lines, [F.col("material").asc(), F.col("due_at").asc_nulls_last(), F.col("item_id").asc()],
                             sums={"_so_far": F.col("needed_qty")}, position=None)
    path = scratch_path(t.spark, "stock-needs")
    running.withColumn("_before", F.col("_so_far") - F.col("needed_qty")).drop("_so_far").write.parquet(path)
    running = t.spark.read.parquet(path)
    first = running.groupBy("material").agg(F.min("_before").alias("_first"))
    stock = t.stock.filter(F.col("stock_type") == stock_type).groupBy("material").agg(F.sum("qty").alias("_stock"))
    left = F.coalesce("_stock", F.lit(0)) - (F.col("_before") - F.col("_first"))
    served = running.join(first, "material").join(stock, "material", "left").withColumn(
        "allocated_qty", F.greatest(F.least(F.col("needed_qty"), left), F.lit(0)).cast(QTY)).withColumn(
        "short_qty", (F.col("needed_qty") - F.col("allocated_qty")).cast(QTY))
    status = F.when(F.col("short_qty") == 0, "covered").when(F.col("allocated_qty") > 0, "partial").otherwise("none")
    order = Window.partitionBy("order_id")
    worst, best = F.min(status == "covered").over(order), F.max(status != "none").over(order)
    return served.select(
        "item_id", "order_id", "customer_id", "material", "due_at", "needed_qty", "allocated_qty", "short_qty",
        status.alias("line_status"), F.when(worst, "complete").when(best, "partial").otherwise("none").alias("order_status"))


def stock_allocation_report(t: Tables, as_of: date, out_root: str) -> DataFrame:
    """Write the lines, one row per order and the short quantity per material as one run; return the lines as written."""
    run = ReportRun(t.spark, out_root, "stock_allocation", run_stamp(as_of))
    lines = run.write("lines", stock_allocation(t))
    run.write("orders", lines.groupBy("order_id", "customer_id", "order_status").agg(
        F.count(F.lit(1)).alias("lines"), F.min("due_at").alias("first_due_at"), F.sum("short_qty").alias("short_qty")))
    run.write("short_materials", lines.filter("short_qty > 0").groupBy("material").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("short_qty").alias("short_qty")))
    run.publish()
    return lines


def stock_turnover(t: Tables, as_of: date) -> DataFrame:
    """Turnover, cover and ABC class of every material that is in stock or has moved.

    The mean stock is that of 13 month-ends up to `as_of`. Each balance is today's with later movements undone, so a movement
    enters the mean by the number of balances before it, and one pass over the movements is enough.
    """
    points = F.array(*(date_lit(add_months(as_of, -k)) for k in range(13)))
    moves = t.stock_movement.filter(
        F.col("material").isNotNull() & (F.col("status") != "C") & F.col("event").isin(1, 2, 3, 5)
        & (F.col("moved_at") < ts_lit(as_of + timedelta(days=1))))
    issue, this_year = F.col("event").isin(1, 2), F.to_date("moved_at") > date_lit(add_months(as_of, -12))
    qty, undone = F.coalesce("qty", F.lit(0)), F.size(F.filter(points, lambda p: p < F.to_date("moved_at")))

    def issued(column: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(issue & this_year, column)), F.lit(0)).cast(TOTAL)

    used = moves.groupBy("material").agg(
        issued(qty).alias("issued_qty"), issued(F.coalesce("total", F.lit(0))).alias("issued_value"),
        F.sum(F.when(issue, -qty).otherwise(qty) * undone).alias("_undone"), F.max(F.when(issue, F.col("moved_at"))).alias("last_issued_at"))
    stock = t.stock.groupBy("material").agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("stock_qty"))
    nothing = F.lit(0).cast(TOTAL)
    both = stock.join(used, "material", "full").select(
        "material", F.coalesce("stock_qty", nothing).cast(TOTAL).alias("stock_qty"), F.coalesce("issued_qty", nothing).alias("issued_qty"),
        F.coalesce("issued_value", nothing).alias("issued_value"), F.coalesce("_undone", F.lit(0)).alias("_undone"), "last_issued_at")
    classed = abc_classify(both, "issued_value", [F.col("issued_value").desc(), F.col("material").asc()])
    mean = dbl(13 * F.col("stock_qty") - F.col("_undone")) / 13
    return classed.withColumn("mean_stock", mean).select(
        "material", "stock_qty", "issued_qty", "issued_value", "mean_stock",
        F.when(F.col("mean_stock") > 0, dbl(F.col("issued_qty")) / F.col("mean_stock")).alias("turnover"),
        F.when(F.col("issued_qty") > 0, dbl(F.col("stock_qty")) / dbl(F.col("issued_qty")) * 365).alias("cover_days"),
        "class", "last_issued_at")


def stock_turnover_report(t: Tables, as_of: date, out_root: str) -> DataFrame:
    """Write the materials, and stock and issued value per class, as one run; return the materials as written."""
    run = ReportRun(t.spark, out_root, "stock_turnover", run_stamp(as_of))
    materials = run.write("materials", stock_turnover(t, as_of))
    run.write("classes", materials.groupBy("class").agg(
        F.count(F.lit(1)).alias("materials"), F.sum("stock_qty").alias("stock_qty"), F.sum("issued_value").alias("issued_value")))
    run.publish()
    return materials


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

STOCK_ALLOCATION_SQL = f"""
WITH v AS (SELECT * FROM ({valid_lines_sql(NON_SALE_SQL)}) x WHERE status = 'V' AND customer_id IN (SELECT party_id FROM party)
           AND seller_id IN (SELECT seller_id FROM seller)),
s AS (SELECT material, greatest(sum(qty), 0) AS stock FROM stock WHERE stock_type = 'AL' GROUP BY material),
n AS (SELECT v.*, greatest(coalesce(qty, 0), 0) AS need, coalesce(s.stock, 0) AS stock FROM v LEFT JOIN s ON s.material = v.material),
a AS (SELECT *, greatest(0, least(need, stock + need - sum(need) OVER (PARTITION BY material ORDER BY due_at NULLS LAST, item_id
                                                                  ROWS UNBOUNDED PRECEDING))) AS got FROM n),
l AS (SELECT *, CASE WHEN got = need THEN 'covered' WHEN got > 0 THEN 'partial' ELSE 'none' END AS line_status FROM a)
SELECT item_id, order_id, customer_id, material, due_at, need AS needed_qty, got AS allocated_qty, need - got AS short_qty, line_status,
       CASE WHEN bool_and(line_status = 'covered') OVER o THEN 'complete' WHEN bool_and(line_status = 'none') OVER o THEN 'none'
            ELSE 'partial' END AS order_status FROM l WINDOW o AS (PARTITION BY order_id)"""

STOCK_TURNOVER_SQL = D.render_sql("""
WITH m AS (SELECT DISTINCT * FROM stock_movement WHERE material IS NOT NULL AND status <> 'C' AND event IN (1, 2, 3, 5)
           AND CAST(moved_at AS DATE) <= {as_of}),
k AS (SELECT material FROM stock UNION SELECT material FROM m),
s AS (SELECT k.material, coalesce((SELECT sum(qty) FROM stock x WHERE x.material = k.material), 0) AS stock FROM k),
d AS (SELECT CAST({as_of} - to_months(CAST(g AS INTEGER)) AS DATE) AS day FROM range(13) r(g)),
b AS (SELECT s.material, d.day, s.stock - coalesce(sum(CASE WHEN m.event IN (1, 2) THEN -coalesce(m.qty, 0) ELSE coalesce(m.qty, 0) END), 0) AS b
      FROM s CROSS JOIN d LEFT JOIN m ON m.material = s.material AND CAST(m.moved_at AS DATE) > d.day GROUP BY s.material, d.day, s.stock),
a AS (SELECT material, CAST(avg(b) AS DOUBLE) AS mean FROM b GROUP BY material),
i AS (SELECT material, sum(qty) FILTER (WHERE CAST(moved_at AS DATE) > {as_of} - INTERVAL 12 MONTH) AS q,
             sum(total) FILTER (WHERE CAST(moved_at AS DATE) > {as_of} - INTERVAL 12 MONTH) AS v, max(moved_at) AS l
      FROM m WHERE event IN (1, 2) GROUP BY material),
j AS (SELECT s.*, a.mean, coalesce(i.q, 0) AS q, coalesce(i.v, 0) AS v, i.l FROM s JOIN a ON a.material = s.material
      LEFT JOIN i ON i.material = s.material),
r AS (SELECT *, CAST(sum(v) OVER (ORDER BY v DESC, material ROWS UNBOUNDED PRECEDING) AS DOUBLE) / nullif(CAST(sum(v) OVER () AS DOUBLE), 0) * 100 AS c FROM j)
SELECT material, stock AS stock_qty, q AS issued_qty, v AS issued_value, mean AS mean_stock, CASE WHEN mean > 0 THEN CAST(q AS DOUBLE) / mean END AS turnover,
       CASE WHEN q > 0 THEN CAST(stock AS DOUBLE) / CAST(q AS DOUBLE) * 365 END AS cover_days,
       CASE WHEN c <= 80 THEN 'A' WHEN c <= 95 THEN 'B' WHEN c IS NOT NULL THEN 'C' END AS class, l AS last_issued_at FROM r""")


def run_stock_allocation_report(spark: SparkSession, root: str) -> DataFrame:
    return stock_allocation_report(Tables(spark, root), D.AS_OF, scratch_path(spark, "reports"))


def run_stock_turnover_report(spark: SparkSession, root: str) -> DataFrame:
    return stock_turnover_report(Tables(spark, root), D.AS_OF, scratch_path(spark, "reports"))
