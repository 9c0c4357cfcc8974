"""Production and purchasing audits: stale routings, raw materials not bought recently, priorities, and traces.

Inputs are the production tables as DataFrames (`ProductionTables`), so any extract conformed to these columns works:

- production_order: production_id, order_id, number, status (1 waiting, 2 in production, 3 closed, 4 cancelled),
  material, drawing_no, description, qty, qty_produced, created_at, started_at, due_at, closed_at
- drawing: drawing_id, drawing_no, description, status
- bom_line: bom_line_id, drawing_id, position ('00' is the root line), raw_material, description
- routing_option: routing_id, bom_line_id, is_default ('S'), revision, designed_at
- order_routing: order_routing_id, production_id, designed_at; order_routing_item: order_routing_id, material, qty
- purchase_order: purchase_id, party_id, status, ordered_at; purchase_order_item: purchase_id, material, status, qty,
  unit_price, total

The bill of materials is read one level deep, as plain joins; there is no recursion.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.dates import add_months, days_from, ts_lit
from millrace.operators.ordered import ranked_top
from millrace.sources.reports import ReportRun, run_stamp

IN_PRODUCTION = 2
ROOT_POSITION = "00"


@dataclass
class ProductionTables:
    production_order: DataFrame
    drawing: DataFrame
    bom_line: DataFrame
    routing_option: DataFrame
    order_routing: DataFrame
    order_routing_item: DataFrame
    purchase_order: DataFrame
    purchase_order_item: DataFrame


def _in_production(p: ProductionTables) -> DataFrame:
    return p.production_order.filter(F.col("status") == IN_PRODUCTION)


def stale_routings(p: ProductionTables, as_of: date, cutoff: date, top: int = 0) -> DataFrame:
    """Production orders in progress whose drawing's root line has its latest default routing before `cutoff`.

    Oldest routing first, then order creation; `top` <= 0 keeps every row.
    """
    orders = _in_production(p)
    root = p.bom_line.filter(F.col("position") == ROOT_POSITION).select("bom_line_id", "drawing_id")
    defaults = p.routing_option.filter((F.col("is_default") == "S") & F.col("designed_at").isNotNull())
    latest = (
        p.drawing.select("drawing_id", "drawing_no")
        .join(root, "drawing_id")
        .join(defaults.select("bom_line_id", "designed_at"), "bom_line_id")
        .groupBy("drawing_no").agg(F.max("designed_at").alias("routing_designed_at"))
    )
    rows = orders.join(latest, "drawing_no", "inner").filter(F.col("routing_designed_at") < ts_lit(cutoff)).select(
        "production_id", "number", "drawing_no", "description", "status", "created_at", "started_at",
        "routing_designed_at", days_from(as_of, F.col("routing_designed_at")).alias("days_since_routing"),
    )
    order = [F.col("routing_designed_at").asc(), F.col("created_at").asc_nulls_last(), F.col("production_id").asc()]
    return ranked_top(rows, order, top if top > 0 else None)


def stale_raw_materials(p: ProductionTables, as_of: date, months: int = 6, top: int = 0) -> DataFrame:
    """Distinct non-root raw materials of orders in progress never bought, or last bought before as_of - months.

    A purchase counts when both the purchase order and its line have status E. Never-bought first, then oldest.
    """
    orders = _in_production(p).select("production_id", "number", "drawing_no", "description").distinct()
    comps = (
        p.drawing.select("drawing_id", "drawing_no")
        .join(p.bom_line.filter((F.col("position") != ROOT_POSITION) & F.col("raw_material").isNotNull()),
              "drawing_id")
        .select("drawing_no", "raw_material", F.col("description").alias("raw_description")).distinct()
    )
    bought = (
        p.purchase_order_item.filter(F.col("status") == "E")
        .join(p.purchase_order.filter(F.col("status") == "E").select("purchase_id", "ordered_at"), "purchase_id")
        .groupBy(F.col("material").alias("raw_material")).agg(F.max("ordered_at").alias("last_purchase_at"))
    )
    limit = ts_lit(add_months(as_of, -months))
    # Materials are judged before they meet the orders: only the rows of the result are ever repeated per order.
    stale = comps.join(bought, "raw_material", "left").filter(
        F.col("last_purchase_at").isNull() | (F.col("last_purchase_at") < limit)
    )
    rows = orders.join(stale, "drawing_no").select(
        "production_id", "number", "drawing_no", "description", "raw_material", "raw_description", "last_purchase_at",
        days_from(as_of, F.col("last_purchase_at")).alias("days_without_purchase"),
    )
    order = [F.col("last_purchase_at").isNotNull().asc(), F.col("last_purchase_at").asc(),
             F.col("production_id").asc(), F.col("raw_material").asc()]
    return ranked_top(rows, order, top if top > 0 else None, checkpoint_input=False)


def routing_priorities(stale: DataFrame) -> DataFrame:
    """Stale routings by drawing and description: orders, oldest routing, largest age, lowest order number."""
    return stale.groupBy("drawing_no", "description").agg(
        F.count_distinct("production_id").alias("orders"),
        F.min("routing_designed_at").alias("oldest_routing_at"),
        F.max("days_since_routing").alias("max_days_since_routing"),
        F.min("number").alias("lowest_number"),
    )


def oldest_stale_routings(stale: DataFrame, top: int = 100) -> DataFrame:
    """The `top` oldest detail rows, by age then routing date, drawing and order."""
    order = [F.col("days_since_routing").desc(), F.col("routing_designed_at").asc(), F.col("drawing_no").asc(),
             F.col("production_id").asc()]
    return ranked_top(stale.drop("rank") if "rank" in stale.columns else stale, order, top)


def stale_routing_report(p: ProductionTables, as_of: date, cutoff: date, out_root: str) -> DataFrame:
    """Write the stale-routing detail, the priorities by drawing and the 100 oldest rows as one run; return the
    priorities as written."""
    detail = stale_routings(p, as_of, cutoff).drop("rank")
    run = ReportRun(detail.sparkSession, out_root, "stale_routings", f"{run_stamp(as_of)}_{run_stamp(cutoff)}")
    stale = run.write("detail", detail)
    priorities = run.write("priorities", routing_priorities(stale))
    run.write("oldest", oldest_stale_routings(stale))
    run.publish()
    return priorities


def production_trace(p: ProductionTables, keys: DataFrame) -> DataFrame:
    """Trace production orders (a one-column frame of production_id) to what they are made from, as linked steps.

    Every order, drawing, BOM line, routing option, routing item and purchase history appears once, however many orders lead
    to it. (step, ref) names a step and belongs_to the step it hangs on, as 'step:ref': an order belongs to its drawing, as do
    the drawing's BOM lines; routing options belong to BOM lines, routing items to orders. Purchases are summed per material,
    which is their ref; BOM lines and routing items name the material they need.
    """
    def steps(df: DataFrame, step: str, ref: str, parent: str | None = None, parent_ref: str = "", **facts: str) -> DataFrame:
        types = {"material": "string", "description": "string", "event_at": "timestamp_ntz", "qty": "double", "value": "double"}
        link = F.concat(F.lit(f"{parent}:"), F.col(parent_ref).cast("string")) if parent else F.lit(None).cast("string")
        return df.select(F.lit(step).alias("step"), F.col(ref).cast("string").alias("ref"), link.alias("belongs_to"),
                         *(F.expr(facts.get(name, "null")).cast(kind).alias(name) for name, kind in types.items()))

    ids = keys.select(F.col(keys.columns[0]).alias("production_id")).distinct()
    orders = p.production_order.join(ids, "production_id", "left_semi")
    drawings = p.drawing.join(orders, "drawing_no", "left_semi")
    bom = p.bom_line.join(drawings, "drawing_id", "left_semi")
    routings = p.order_routing.join(ids, "production_id", "left_semi").select("order_routing_id", "production_id", "designed_at")
    items = p.order_routing_item.join(routings, "order_routing_id").groupBy(
        "production_id", "designed_at", "material", F.concat_ws("/", "order_routing_id", "material").alias("item")).agg(F.sum("qty").alias("qty"))
    needed = bom.select(F.col("raw_material").alias("material")).union(items.select("material"))
    purchases = (
        p.purchase_order_item.select("purchase_id", "material", "qty", "total").join(needed, "material", "left_semi")
        .join(p.purchase_order.select("purchase_id", "ordered_at", "status"), "purchase_id")
        .groupBy("material")
        .agg(F.count(F.lit(1)).alias("purchases"), F.max("ordered_at").alias("last_ordered_at"), F.sum("qty").alias("qty"),
             F.sum("total").alias("total"), F.max_by("status", "ordered_at").alias("last_status"))
    )
    known = drawings.select("drawing_no", F.min("drawing_id").over(Window.partitionBy("drawing_no")).alias("drawing_id")).distinct()
    return reduce(DataFrame.unionByName, [
        steps(orders.join(known, "drawing_no", "left"), "order", "production_id", "drawing", "drawing_id", material="material",
              description="description", event_at="created_at", qty="qty"),
        steps(drawings, "drawing", "drawing_id", description="description"),
        steps(bom, "bom_line", "bom_line_id", "drawing", "drawing_id", material="raw_material", description="description"),
        steps(p.routing_option.join(bom, "bom_line_id", "left_semi"), "routing_option", "routing_id", "bom_line", "bom_line_id",
              description="concat_ws(' ', 'default', is_default, 'revision', revision)", event_at="designed_at"),
        steps(items, "routing_item", "item", "order", "production_id", material="material", event_at="designed_at", qty="qty"),
        steps(purchases, "purchase", "material", material="material", qty="qty", value="total", event_at="last_ordered_at",
              description="concat(purchases, ' purchases, last status ', coalesce(last_status, 'unknown'))"),
    ])
