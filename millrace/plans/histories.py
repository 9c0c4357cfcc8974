"""Histories rebuilt from single events: the invoicing queue by day, stock by month, routings against their orders."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.dates import date_lit, month_of
from millrace.functions.numbers import dbl
from millrace.operators.population import sale_lines
from millrace.plans import defaults as D
from millrace.plans.sales import valid_lines_sql
from millrace.sources.tables import Tables

QTY = "decimal(28,4)"


def invoicing_queue_history(t: Tables, start: date, end: date) -> DataFrame:
    """Released sale lines waiting for their invoice, one row per day from `start` to `end`.

    A line enters on its release day and leaves on the day of its invoice, at the earliest on the release day. Lines
    without a valid invoice wait as long as their status is released; with another status they don't count.
    """
    known = t.party.select(F.col("party_id").alias("customer_id"))
    lines = (sale_lines(t).filter(F.col("released_at").isNotNull()).join(known, "customer_id", "left_semi")
             .select("invoice_item_id", "status", F.to_date("released_at").alias("entered_on"),
                     F.coalesce("total", F.lit(0)).alias("total")))
    issued = t.invoice.filter(F.col("issued_at").isNotNull() & F.coalesce(F.col("status") != "C", F.lit(True)))
    billed = t.invoice_item.select("invoice_item_id", "invoice_id").join(
        issued.select("invoice_id", F.to_date("issued_at").alias("issued_on")), "invoice_id").drop("invoice_id")
    # Lines without an invoice line stay out of the join: they would all meet in one partition.
    linked = lines.filter(F.col("invoice_item_id").isNotNull()).join(billed, "invoice_item_id", "left")
    unlinked = lines.filter(F.col("invoice_item_id").isNull()).withColumn("issued_on", F.lit(None).cast("date"))
    queued = linked.unionByName(unlinked).filter(F.col("issued_on").isNotNull() | (F.col("status") == "L")).withColumn(
        "left_on", F.when(F.col("issued_on").isNotNull(), F.greatest("issued_on", "entered_on")))

    before = date_lit(start - timedelta(days=1))
    events = queued.select("entered_on", "left_on", "total", F.explode(F.array(F.lit(True), F.lit(False))).alias("enters"))
    day = F.when(F.col("enters"), F.col("entered_on")).otherwise(F.col("left_on"))
    changes = (events.withColumn("day", F.when(day.isNotNull(), F.greatest(day, before))).filter(F.col("day") <= date_lit(end))
               .groupBy("day").agg(
                   F.count_if("enters").alias("entered"), F.count_if(~F.col("enters")).alias("resolved"),
                   F.sum(F.when(F.col("enters"), F.col("total")).otherwise(-F.col("total"))).alias("value"),
                   F.avg(F.when(~F.col("enters"), F.datediff("left_on", "entered_on"))).alias("mean_days")))
    days = t.spark.range(1).select(F.explode(F.sequence(before, date_lit(end))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a day
    counted = days.join(changes, "day", "left").fillna(0, ["entered", "resolved"])
    return counted.select(
        "day", "entered", "resolved", F.sum(F.col("entered") - F.col("resolved")).over(so_far).alias("closing"),
        dbl(F.coalesce(F.sum("value").over(so_far), F.lit(0))).alias("closing_value"), "mean_days",
    ).filter(F.col("day") > before).select(
        "day", (F.col("closing") - F.col("entered") + F.col("resolved")).alias("opening"), "entered", "resolved",
        "closing", "closing_value", "mean_days")


def stock_movement_balance(t: Tables) -> DataFrame:
    """Stock of each material month by month, added up from its movements and compared with the stock table at the end.

    Sale and production issues (events 1 and 2) leave the stock, receipts (3) enter it, adjustments (5) count as signed;
    transfers change no total. Undated movements form a month NULL that comes first. The stock table's quantity and its
    difference stand on a material's last row; materials without movements have that row only.
    """
    moves = t.stock_movement.filter(
        F.col("material").isNotNull() & (F.col("status") != "C") & F.col("event").isin(1, 2, 3, 5))

    def total(*events: int) -> F.Column:
        return F.sum(F.when(F.col("event").isin(*events), F.coalesce("qty", F.lit(0))).otherwise(0)).cast(QTY)

    months = moves.groupBy("material", month_of(F.col("moved_at")).alias("month")).agg(
        total(3).alias("received"), total(1, 2).alias("issued"), total(5).alias("adjusted"))
    in_order = Window.partitionBy("material").orderBy(F.col("month").asc_nulls_first())  # one row a month
    balances = months.withColumn("balance", F.sum(F.col("received") - F.col("issued") + F.col("adjusted")).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(QTY)).withColumn(
        "last", F.lead(F.lit(True), 1, False).over(in_order) == F.lit(False))
    stock = t.stock.filter(F.col("material").isNotNull()).groupBy(F.col("material").alias("stocked")).agg(
        F.coalesce(F.sum("qty"), F.lit(0)).cast(QTY).alias("in_stock"))
    both = balances.join(stock, (F.col("material") == F.col("stocked")) & F.col("last"), "full")
    nothing = F.lit(0).cast(QTY)
    quantity = F.when(F.coalesce("last", F.lit(True)), F.coalesce("in_stock", nothing))
    return both.select(
        F.coalesce("material", "stocked").alias("material"), "month",
        *(F.coalesce(name, nothing).alias(name) for name in ("received", "issued", "adjusted", "balance")),
        quantity.alias("stock_qty"), (quantity - F.coalesce("balance", nothing)).cast(QTY).alias("difference"))


def order_routing_lag(production_orders: DataFrame, routings: DataFrame, routing_items: DataFrame) -> DataFrame:
    """Days from a production order's creation to the design of its routings, per drawing and weighted by routing items.

    Above 0, a routing was drawn up after its order. Orders without a drawing number and items that reach no order are left
    out; repeated items count once.
    """
    orders = production_orders.select("production_id", F.trim("drawing_no").alias("drawing_no"),
                                      F.to_date("created_at").alias("created_on")).filter(F.col("drawing_no") != "")
    sizes = (routing_items.filter(F.col("order_routing_id").isNotNull()).select("routing_item_id", "order_routing_id")
             .distinct().groupBy("order_routing_id").agg(F.count("*").alias("n")))
    designed = routings.filter(F.col("production_id").isNotNull()).join(sizes, "order_routing_id").select(
        "production_id", F.to_date("designed_at").alias("designed_on"), "n")
    lag = F.datediff("designed_on", "created_on")
    # An order has few routings: its own row comes first, so that orders are counted without a distinct count.
    per_order = orders.join(designed, "production_id", "left").withColumn("lag", lag).groupBy(
        "production_id", "drawing_no").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("items"), F.sum(F.when(F.col("lag").isNotNull(), F.col("n"))).alias("dated"),
        F.sum(F.when(F.col("lag") > 0, F.col("n"))).alias("late"), F.sum(F.col("lag") * F.col("n")).alias("days"),
        F.min("lag").alias("low"), F.max("lag").alias("high"))
    return per_order.groupBy("drawing_no").agg(
        F.count("*").alias("production_orders"), F.sum("items").alias("items"),
        F.coalesce(F.sum("dated"), F.lit(0)).alias("dated_items"), F.coalesce(F.sum("late"), F.lit(0)).alias("late_items"),
        F.min("low").alias("min_lag_days"), F.try_divide(dbl(F.sum("days")), dbl(F.sum("dated"))).alias("mean_lag_days"),
        F.max("high").alias("max_lag_days"))


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

INVOICING_QUEUE_HISTORY_SQL = f"""
WITH v AS (SELECT * FROM ({valid_lines_sql()}) x
           WHERE released_at IS NOT NULL AND customer_id IN (SELECT party_id FROM party)),
b AS (SELECT l.invoice_item_id, CAST(n.issued_at AS DATE) AS issued_on FROM invoice_item l
      JOIN invoice n ON n.invoice_id = l.invoice_id WHERE n.issued_at IS NOT NULL AND n.status IS DISTINCT FROM 'C'),
q AS (SELECT CAST(v.released_at AS DATE) AS e, coalesce(v.total, 0) AS total,
             CASE WHEN b.issued_on IS NOT NULL THEN greatest(b.issued_on, CAST(v.released_at AS DATE)) END AS l
      FROM v LEFT JOIN b ON b.invoice_item_id = v.invoice_item_id WHERE b.issued_on IS NOT NULL OR v.status = 'L'),
d AS (SELECT CAST(r.day AS DATE) AS day
      FROM range(DATE '{D.PERIOD_START}', DATE '{D.PERIOD_END + timedelta(days=1)}', INTERVAL 1 DAY) r(day))
SELECT d.day, count(*) FILTER (WHERE e < day AND (l IS NULL OR l >= day)) AS opening,
       count(*) FILTER (WHERE e = day) AS entered, count(*) FILTER (WHERE l = day) AS resolved,
       count(*) FILTER (WHERE e <= day AND (l IS NULL OR l > day)) AS closing,
       coalesce(sum(total) FILTER (WHERE e <= day AND (l IS NULL OR l > day)), 0) AS closing_value,
       avg(l - e) FILTER (WHERE l = day) AS mean_days
FROM d LEFT JOIN q ON q.e <= d.day GROUP BY d.day"""

STOCK_MOVEMENT_BALANCE_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movement),
g AS (SELECT material, CAST(date_trunc('month', moved_at) AS DATE) AS month,
             coalesce(sum(qty) FILTER (WHERE event = 3), 0) AS received,
             coalesce(sum(qty) FILTER (WHERE event IN (1, 2)), 0) AS issued,
             coalesce(sum(qty) FILTER (WHERE event = 5), 0) AS adjusted
      FROM m WHERE material IS NOT NULL AND status <> 'C' AND event IN (1, 2, 3, 5) GROUP BY 1, 2),
s AS (SELECT material, coalesce(sum(qty), 0) AS qty FROM stock WHERE material IS NOT NULL GROUP BY 1),
a AS (SELECT * FROM g UNION ALL
      SELECT material, NULL, 0, 0, 0 FROM s WHERE material NOT IN (SELECT material FROM g)),
b AS (SELECT *, sum(received - issued + adjusted) OVER (PARTITION BY material ORDER BY month NULLS FIRST) AS balance,
             row_number() OVER (PARTITION BY material ORDER BY month DESC NULLS LAST) = 1 AS final FROM a)
SELECT b.material, month, received, issued, adjusted, balance, CASE WHEN final THEN coalesce(s.qty, 0) END AS stock_qty,
       CASE WHEN final THEN coalesce(s.qty, 0) - balance END AS difference
FROM b LEFT JOIN s ON s.material = b.material"""

ORDER_ROUTING_LAG_SQL = """
WITH o AS (SELECT production_id, trim(drawing_no, ' ') AS drawing_no, CAST(created_at AS DATE) AS created
           FROM production_order WHERE trim(drawing_no, ' ') <> ''),
i AS (SELECT o.drawing_no, CAST(r.designed_at AS DATE) - o.created AS lag
      FROM (SELECT DISTINCT * FROM order_routing_item) x JOIN order_routing r ON r.order_routing_id = x.order_routing_id
      JOIN o ON o.production_id = r.production_id),
g AS (SELECT drawing_no, count(*) AS items, count(lag) AS dated_items, count(*) FILTER (WHERE lag > 0) AS late_items,
             min(lag) AS min_lag_days, avg(lag) AS mean_lag_days, max(lag) AS max_lag_days FROM i GROUP BY 1)
SELECT o.drawing_no, count(*) AS production_orders, coalesce(any_value(g.items), 0) AS items,
       coalesce(any_value(dated_items), 0) AS dated_items, coalesce(any_value(late_items), 0) AS late_items,
       any_value(min_lag_days) AS min_lag_days, any_value(mean_lag_days) AS mean_lag_days,
       any_value(max_lag_days) AS max_lag_days
FROM o LEFT JOIN g ON g.drawing_no = o.drawing_no GROUP BY o.drawing_no"""


def run_invoicing_queue_history(spark: SparkSession, root: str) -> DataFrame:
    return invoicing_queue_history(Tables(spark, root), D.PERIOD_START, D.PERIOD_END)


def run_stock_movement_balance(spark: SparkSession, root: str) -> DataFrame:
    return stock_movement_balance(Tables(spark, root))


def run_order_routing_lag(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_routing_lag(t.get("production_order"), t.get("order_routing"), t.get("order_routing_item"))
