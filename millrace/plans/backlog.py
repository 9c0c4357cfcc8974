"""Daily backlog reports: open lines with lights, invoicing queue, production, stock cover and the action queue.

The backlog population is the valid part-sale lines (all dates) whose line status is not cancelled or invoiced,
whose customer exists in the party table and whose order seller exists in the seller table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.bands import deadline_light, waiting_urgency
from millrace.functions.dates import days_from, days_until, in_period
from millrace.functions.numbers import dbl
from millrace.operators.ordered import ranked_top
from millrace.operators.population import exclude_customers, sale_lines
from millrace.plans import defaults as D
from millrace.plans.sales import NON_SALE_SQL, valid_lines_sql
from millrace.sources.tables import Tables

OPEN_BALANCE_STATUSES = ("L", "V", "A")


def _party(t: Tables) -> DataFrame:
    return t.party.select(F.col("party_id").alias("customer_id"), F.col("name").alias("customer_name"), "state")


def _sellers(t: Tables) -> DataFrame:
    return t.seller.select("seller_id", F.col("name").alias("seller_name"))


def backlog_lines(t: Tables, exclude: list[str] | None = None) -> DataFrame:
    """Valid lines (all dates) not cancelled or invoiced, with known customer and seller."""
    lines = sale_lines(t, only=~F.col("status").isin("C", "F"))
    lines = exclude_customers(lines, t, exclude)
    return lines.join(_party(t), "customer_id", "inner").join(_sellers(t), "seller_id", "inner")


def backlog(t: Tables, as_of: date, exclude: list[str] | None = None) -> DataFrame:
    """Open backlog lines with balance, days to the line deadline, a traffic light and days waiting."""
    lines = backlog_lines(t, exclude)
    full = F.col("status").isin(*OPEN_BALANCE_STATUSES)
    rest = F.col("qty") - F.col("qty_invoiced")
    days_to_deadline = days_until(F.col("due_at"), as_of)
    return lines.select(
        "item_id", "order_id", "customer_id", "customer_name", "state", "seller_name", "material",
        F.col("status").alias("line_status"),
        dbl(F.when(full, F.col("qty")).otherwise(rest)).alias("balance_qty"),
        dbl(F.when(full, F.col("total")).otherwise(rest * F.col("unit_price"))).alias("balance_value"),
        "due_at",
        days_to_deadline.alias("days_to_deadline"),
        deadline_light(days_to_deadline).alias("light"),
        F.when(F.col("status") == "L", days_from(as_of, F.col("released_at"))).alias("days_waiting"),
    )


def awaiting_invoice(t: Tables, as_of: date, top: int | None = None, exclude: list[str] | None = None) -> DataFrame:
    """Lines released for invoicing (status L) with days waiting and urgency, oldest release first."""
    lines = sale_lines(t, only=F.col("status") == "L")
    lines = exclude_customers(lines, t, exclude)
    lines = lines.join(_party(t), "customer_id", "inner").join(_sellers(t), "seller_id", "inner")
    waiting = days_from(as_of, F.col("released_at"))
    rows = lines.select(
        "item_id", "order_id", "customer_name", "seller_name", "material", "qty", "total", "released_at",
        waiting.alias("days_waiting"), waiting_urgency(waiting).alias("urgency"),
    )
    ranked = ranked_top(rows, [F.col("released_at").asc_nulls_first(), F.col("item_id").asc()], top)
    return ranked.select(
        "rank", "item_id", "order_id", "customer_name", "seller_name", "material", "qty", "total", "released_at",
        "days_waiting", "urgency",
    )


def lines_in_production(t: Tables, production_orders: DataFrame, as_of: date) -> DataFrame:
    """Backlog lines paired with their order's production orders that are waiting (1) or in production (2).

    Production orders join on the sales order alone, so each line of an order repeats once per production order
    of that order: the grain is (line, production order).
    """
    lines = backlog_lines(t).select("item_id", "order_id", "material", F.col("due_at").alias("line_due_at"))
    prod = production_orders.filter(F.col("status").isin(1, 2)).select(
        "production_id", "order_id", F.col("status").alias("production_status"), "production_qty",
        "qty_produced", F.col("due_at").alias("production_due_at"),
    )
    prod_days = days_until(F.col("production_due_at"), as_of)
    return lines.join(prod, "order_id", "inner").select(
        "item_id", "production_id", "order_id", "material", F.col("production_status").cast("int"),
        "production_qty", "qty_produced",
        days_until(F.col("line_due_at"), as_of).alias("line_days_to_deadline"),
        prod_days.alias("production_days_to_deadline"),
        deadline_light(prod_days).alias("production_light"),
    )


def stock_on_hand(t: Tables, stock_type: str = "AL") -> DataFrame:
    """Total stock per material for rows whose stock type equals `stock_type` (trimmed, upper-cased) exactly."""
    wanted = (stock_type or "").strip().upper()
    return (
        t.stock.filter(F.col("stock_type") == wanted)
        .groupBy("material")
        .agg(dbl(F.sum(F.coalesce(F.col("qty"), F.lit(0)))).alias("qty"))
    )


def stock_availability(t: Tables, stock_type: str = "AL") -> DataFrame:
    """Open (status V) lines against the whole warehouse stock of their material; stock is not allocated.

    Stock is reduced to one row per material before the join, so a line never fans out over stock rows.
    """
    lines = sale_lines(t, only=F.col("status") == "V")
    lines = lines.join(_party(t), "customer_id", "inner").join(_sellers(t), "seller_id", "inner")
    stock = stock_on_hand(t, stock_type).withColumnRenamed("qty", "warehouse_qty")
    joined = lines.join(stock, "material", "left")
    wq = F.coalesce(F.col("warehouse_qty"), F.lit(0.0))
    return joined.select(
        "item_id", "order_id", "customer_name", "material", "qty", wq.alias("warehouse_qty"),
        F.when(wq >= F.col("qty"), "covered").when(wq > 0, "partial").otherwise("none").alias("availability"),
    )


def _backlog(t: Tables, as_of: date, exclude: list[str] | None, lines: DataFrame | None) -> DataFrame:
    """The backlog a caller has already built, or a new one."""
    return backlog(t, as_of, exclude) if lines is None else lines


def backlog_summary(t: Tables, as_of: date, exclude: list[str] | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Headline backlog figures in one aggregation: totals, per light, awaiting invoice, waiting ten days or more."""
    b = _backlog(t, as_of, exclude, lines)

    def light(name: str) -> F.Column:
        return F.col("light") == name

    def value_where(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col("balance_value"))), F.lit(0.0))

    return b.agg(
        F.count(F.lit(1)).alias("lines"),
        value_where(F.lit(True)).alias("value"),
        F.count_if(light("late")).alias("late_lines"),
        value_where(light("late")).alias("late_value"),
        F.count_if(light("urgent")).alias("urgent_lines"),
        value_where(light("urgent")).alias("urgent_value"),
        F.count_if(light("on_time")).alias("on_time_lines"),
        value_where(light("on_time")).alias("on_time_value"),
        F.count_if(light("none")).alias("no_deadline_lines"),
        F.count_if(F.col("line_status") == "L").alias("awaiting_lines"),
        value_where(F.col("line_status") == "L").alias("awaiting_value"),
        F.count_if((F.col("line_status") == "L") & (F.col("days_waiting") >= 10)).alias("waiting_10_plus"),
    )


def backlog_top_customers(t: Tables, as_of: date, top: int = 5, exclude: list[str] | None = None) -> DataFrame:
    """Customer names with the largest open balances."""
    b = backlog(t, as_of, exclude)
    groups = b.groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("balance_value").alias("balance")
    )
    ranked = ranked_top(groups, [F.col("balance").desc_nulls_last(), F.col("customer_name").asc_nulls_last()], top)
    return ranked.select("rank", "customer_name", "lines", "balance")


ACTIONS = {
    1: ("invoice_critical", "Invoice now: released ten or more days ago"),
    2: ("late", "Renegotiate the deadline with the customer or expedite delivery"),
    3: ("invoice_attention", "Schedule invoicing of the released line"),
    4: ("urgent", "Confirm material and capacity to meet the deadline this week"),
}


def action_queue(t: Tables, as_of: date, top: int = 20, exclude: list[str] | None = None, lines: DataFrame | None = None
                 ) -> DataFrame:
    """Backlog lines needing action, by priority then balance; first matching rule wins."""
    b = _backlog(t, as_of, exclude, lines).filter(
        (F.col("line_status") == "L") | F.col("light").isin("late", "urgent")
    )
    is_l = F.col("line_status") == "L"
    priority = (
        F.when(is_l & (F.col("days_waiting") >= 10), 1)
        .when(F.col("light") == "late", 2)
        .when(is_l, 3)
        .otherwise(4)
    )
    label = F.element_at(F.create_map(*[x for k, (lab, _) in ACTIONS.items() for x in (F.lit(k), F.lit(lab))]),
                         F.col("priority"))
    action = F.element_at(F.create_map(*[x for k, (_, act) in ACTIONS.items() for x in (F.lit(k), F.lit(act))]),
                          F.col("priority"))
    rows = b.select(
        "item_id", priority.alias("priority"), F.coalesce(F.col("balance_value"), F.lit(0.0)).alias("balance_value"),
        "days_waiting", "days_to_deadline",
    ).withColumn("label", label).withColumn("action", action)
    ranked = ranked_top(
        rows, [F.col("priority").asc(), F.col("balance_value").desc(), F.col("item_id").asc()], top
    )
    return ranked.select(
        "rank", "item_id", "priority", "label", "action", "balance_value", "days_waiting", "days_to_deadline"
    )


def invoicing_sla(t: Tables, as_of: date, exclude: list[str] | None = None,
                  invoice_lines: DataFrame | None = None) -> DataFrame:
    """Lines released today (entered), invoiced today on an uncancelled invoice (resolved) and awaiting (queued).

    One pass over the base: invoice lines of today's uncancelled invoices are reduced to distinct invoice-line ids
    before a left join, and every measure is a conditional aggregate. `invoice_lines` (invoice_item_id, invoice_id)
    defaults to the outbound invoice lines.
    """
    base = sale_lines(t)
    base = exclude_customers(base, t, exclude)
    base = base.join(t.party.select(F.col("party_id").alias("customer_id")), "customer_id", "left_semi")
    today = t.invoice.filter(
        in_period("issued_at", as_of, as_of) & F.coalesce(F.col("status") != "C", F.lit(True))
    ).select("invoice_id")
    billed = (
        (invoice_lines if invoice_lines is not None else t.invoice_item).join(today, "invoice_id", "left_semi")
        .select(F.col("invoice_item_id"), F.lit(True).alias("billed_today"))
        .distinct()
    )
    unbilled = base.filter(F.col("invoice_item_id").isNull()).withColumn("billed_today", F.lit(False))
    linked = base.filter(F.col("invoice_item_id").isNotNull()).join(billed, "invoice_item_id", "left")
    rows = linked.unionByName(unbilled).select(
        "item_id", "status", "released_at", F.coalesce(F.col("total"), F.lit(0)).alias("total"),
        F.coalesce(F.col("billed_today"), F.lit(False)).alias("billed_today"),
    )
    entered = (F.col("status") == "L") & (F.to_date("released_at") == F.lit(as_of.isoformat()).cast("date"))
    queued = F.col("status") == "L"
    resolved = F.col("billed_today")
    agg = rows.agg(
        F.count_if(entered).alias("entered_lines"),
        dbl(F.coalesce(F.sum(F.when(entered, F.col("total"))), F.lit(0))).alias("entered_value"),
        F.count_if(resolved).alias("resolved_lines"),
        dbl(F.coalesce(F.sum(F.when(resolved, F.col("total"))), F.lit(0))).alias("resolved_value"),
        F.count_if(queued).alias("queued_lines"),
        dbl(F.coalesce(F.sum(F.when(queued, F.col("total"))), F.lit(0))).alias("queued_value"),
    )
    return agg.select(
        "*",
        (F.col("entered_lines") - F.col("resolved_lines")).alias("net_lines"),
        F.coalesce(
            F.try_divide(F.col("resolved_lines") * F.lit(100.0), F.col("entered_lines").cast("double")), F.lit(0.0)
        ).alias("exit_rate_pct"),
    )


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

BACKLOG_SQL = D.render_sql(f"""
WITH v AS ({valid_lines_sql(NON_SALE_SQL)}),
b AS (SELECT v.*, p.name AS customer_name, p.state, s.name AS seller_name FROM v
      JOIN party p ON p.party_id = v.customer_id JOIN seller s ON s.seller_id = v.seller_id
      WHERE v.status NOT IN ('C', 'F')),
c AS (SELECT *, CAST(date_diff('day', {{as_of}}, CAST(due_at AS DATE)) AS INTEGER) AS dtd FROM b)
SELECT item_id, order_id, customer_id, customer_name, state, seller_name, material, status AS line_status,
       CAST(CASE WHEN status IN ('L', 'V', 'A') THEN qty ELSE qty - qty_invoiced END AS DOUBLE) AS balance_qty,
       CAST(CASE WHEN status IN ('L', 'V', 'A') THEN total ELSE (qty - qty_invoiced) * unit_price END AS DOUBLE)
         AS balance_value,
       due_at, dtd AS days_to_deadline,
       CASE WHEN dtd IS NULL THEN 'none' WHEN dtd < 0 THEN 'late' WHEN dtd <= 7 THEN 'urgent' ELSE 'on_time' END
         AS light,
       CASE WHEN status = 'L' THEN CAST(date_diff('day', CAST(released_at AS DATE), {{as_of}}) AS INTEGER) END
         AS days_waiting
FROM c""")

AWAITING_INVOICE_SQL = D.render_sql(f"""
WITH v AS ({valid_lines_sql(NON_SALE_SQL)}),
b AS (SELECT v.*, p.name AS customer_name, s.name AS seller_name,
             CAST(date_diff('day', CAST(released_at AS DATE), {{as_of}}) AS INTEGER) AS dw FROM v
      JOIN party p ON p.party_id = v.customer_id JOIN seller s ON s.seller_id = v.seller_id WHERE v.status = 'L')
SELECT CAST(row_number() OVER (ORDER BY released_at NULLS FIRST, item_id) AS INTEGER) AS rank, item_id, order_id,
       customer_name, seller_name, material, qty, total, released_at, dw AS days_waiting,
       CASE WHEN dw IS NULL THEN 'unknown' WHEN dw >= 10 THEN 'critical' WHEN dw >= 5 THEN 'attention'
            ELSE 'recent' END AS urgency
FROM b""")

STOCK_ON_HAND_SQL = """
SELECT material, CAST(sum(coalesce(qty, 0)) AS DOUBLE) AS qty FROM stock WHERE stock_type = 'AL' GROUP BY material"""

STOCK_AVAILABILITY_SQL = D.render_sql(f"""
WITH v AS ({valid_lines_sql(NON_SALE_SQL)}),
s AS ({STOCK_ON_HAND_SQL}),
b AS (SELECT v.*, p.name AS customer_name, coalesce(s.qty, 0) AS wq FROM v
      JOIN party p ON p.party_id = v.customer_id JOIN seller x ON x.seller_id = v.seller_id
      LEFT JOIN s ON s.material = v.material WHERE v.status = 'V')
SELECT item_id, order_id, customer_name, material, qty, wq AS warehouse_qty,
       CASE WHEN wq >= qty THEN 'covered' WHEN wq > 0 THEN 'partial' ELSE 'none' END AS availability
FROM b""")

BACKLOG_SUMMARY_SQL = f"""
WITH b AS ({BACKLOG_SQL})
SELECT count(*) AS lines, coalesce(sum(balance_value), 0) AS value,
       count(*) FILTER (WHERE light = 'late') AS late_lines,
       coalesce(sum(balance_value) FILTER (WHERE light = 'late'), 0) AS late_value,
       count(*) FILTER (WHERE light = 'urgent') AS urgent_lines,
       coalesce(sum(balance_value) FILTER (WHERE light = 'urgent'), 0) AS urgent_value,
       count(*) FILTER (WHERE light = 'on_time') AS on_time_lines,
       coalesce(sum(balance_value) FILTER (WHERE light = 'on_time'), 0) AS on_time_value,
       count(*) FILTER (WHERE light = 'none') AS no_deadline_lines,
       count(*) FILTER (WHERE line_status = 'L') AS awaiting_lines,
       coalesce(sum(balance_value) FILTER (WHERE line_status = 'L'), 0) AS awaiting_value,
       count(*) FILTER (WHERE line_status = 'L' AND days_waiting >= 10) AS waiting_10_plus
FROM b"""

BACKLOG_TOP_CUSTOMERS_SQL = f"""
WITH b AS ({BACKLOG_SQL}),
g AS (SELECT customer_name, count(*) AS lines, sum(balance_value) AS balance FROM b GROUP BY customer_name),
r AS (SELECT *, row_number() OVER (ORDER BY balance DESC NULLS LAST, customer_name NULLS LAST) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, customer_name, lines, balance FROM r WHERE rank <= 5"""

ACTION_QUEUE_SQL = f"""
WITH b AS ({BACKLOG_SQL}),
c AS (SELECT item_id,
             CASE WHEN line_status = 'L' AND days_waiting >= 10 THEN 1 WHEN light = 'late' THEN 2
                  WHEN line_status = 'L' THEN 3 ELSE 4 END AS priority,
             coalesce(balance_value, 0) AS balance_value, days_waiting, days_to_deadline
      FROM b WHERE line_status = 'L' OR light IN ('late', 'urgent')),
r AS (SELECT *, row_number() OVER (ORDER BY priority, balance_value DESC, item_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, item_id, priority,
       CASE priority WHEN 1 THEN 'invoice_critical' WHEN 2 THEN 'late' WHEN 3 THEN 'invoice_attention'
                     ELSE 'urgent' END AS label,
       CASE priority WHEN 1 THEN '""" + ACTIONS[1][1] + """' WHEN 2 THEN '""" + ACTIONS[2][1] + """'
                     WHEN 3 THEN '""" + ACTIONS[3][1] + """' ELSE '""" + ACTIONS[4][1] + """' END AS action,
       balance_value, days_waiting, days_to_deadline
FROM r WHERE rank <= 20"""

INVOICING_SLA_SQL = D.render_sql(f"""
WITH v AS ({valid_lines_sql(NON_SALE_SQL)}),
b AS (SELECT v.* FROM v WHERE EXISTS (SELECT 1 FROM party p WHERE p.party_id = v.customer_id)),
billed AS (SELECT DISTINCT ii.invoice_item_id FROM invoice_item ii JOIN invoice n ON n.invoice_id = ii.invoice_id
           WHERE CAST(n.issued_at AS DATE) = {{as_of}} AND coalesce(n.status <> 'C', TRUE)),
x AS (SELECT b.*, (billed.invoice_item_id IS NOT NULL) AS resolved,
             (status = 'L' AND CAST(released_at AS DATE) = {{as_of}}) AS entered
      FROM b LEFT JOIN billed ON billed.invoice_item_id = b.invoice_item_id)
SELECT count(*) FILTER (WHERE entered) AS entered_lines,
       CAST(coalesce(sum(coalesce(total, 0)) FILTER (WHERE entered), 0) AS DOUBLE) AS entered_value,
       count(*) FILTER (WHERE resolved) AS resolved_lines,
       CAST(coalesce(sum(coalesce(total, 0)) FILTER (WHERE resolved), 0) AS DOUBLE) AS resolved_value,
       count(*) FILTER (WHERE status = 'L') AS queued_lines,
       CAST(coalesce(sum(coalesce(total, 0)) FILTER (WHERE status = 'L'), 0) AS DOUBLE) AS queued_value,
       count(*) FILTER (WHERE entered) - count(*) FILTER (WHERE resolved) AS net_lines,
       coalesce(count(*) FILTER (WHERE resolved) * 100.0 / nullif(count(*) FILTER (WHERE entered), 0), 0)
         AS exit_rate_pct
FROM x""")


def run_backlog(spark: SparkSession, root: str) -> DataFrame:
    return backlog(Tables(spark, root), D.AS_OF)


def run_awaiting_invoice(spark: SparkSession, root: str) -> DataFrame:
    return awaiting_invoice(Tables(spark, root), D.AS_OF)


def run_stock_on_hand(spark: SparkSession, root: str) -> DataFrame:
    return stock_on_hand(Tables(spark, root))


def run_stock_availability(spark: SparkSession, root: str) -> DataFrame:
    return stock_availability(Tables(spark, root))


def run_backlog_summary(spark: SparkSession, root: str) -> DataFrame:
    return backlog_summary(Tables(spark, root), D.AS_OF)


def run_backlog_top_customers(spark: SparkSession, root: str) -> DataFrame:
    return backlog_top_customers(Tables(spark, root), D.AS_OF)


def run_action_queue(spark: SparkSession, root: str) -> DataFrame:
    return action_queue(Tables(spark, root), D.AS_OF)


def run_invoicing_sla(spark: SparkSession, root: str) -> DataFrame:
    return invoicing_sla(Tables(spark, root), D.AS_OF)
