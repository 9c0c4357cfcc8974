"""Inventory planning: consumption, the minimum-stock sheet, replenishment priorities and suggested minimums.

"Consumption" is the quantity of valid part-sale lines. Planning rows are driven by the hand-kept minimum-stock sheet;
measures absent for an item are 0. Suggested minimums multiply a mean by a cover and take the ceiling; both are kept
in decimal so that, for example, 0.07 x 100 is exactly 7 and never rounds up to 8.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import trailing_start
from millrace.functions.numbers import dbl
from millrace.operators.population import sale_lines
from millrace.plans import defaults as D
from millrace.plans.backlog import stock_on_hand
from millrace.plans.sales import NON_SALE_SQL, valid_lines_sql
from millrace.sources.tables import Tables

SHEET_COLUMNS = ("material", "description", "uom", "minimum")
DEFAULT_COVER_BY_CLASS = {"ROTOR": 2.0, "ESTATOR": 2.0}
PRIORITY_ORDER = {"critical": 1, "high": 2, "medium": 3, "ok": 4}


def conform_sheet(sheet: DataFrame) -> DataFrame:
    """Match the sheet's headers ignoring case and padding; fail when a required column is missing."""
    by_name = {c.strip().lower(): c for c in sheet.columns}
    missing = [c for c in ("row_no",) + SHEET_COLUMNS if c not in by_name]
    if missing:
        raise ValueError(f"minimum-stock sheet lacks required columns: {missing}")
    return sheet.select(*[F.col(by_name[c]).alias(c) for c in ("row_no",) + SHEET_COLUMNS])


def minimums(sheet: DataFrame) -> DataFrame:
    """One row per material: trimmed text, the lowest sheet row kept, minimum read as a decimal ('.' separator,
    sign allowed) or 0 when unreadable. Rows without a material are set aside (see `minimum_issues`)."""
    s = conform_sheet(sheet).select(
        F.col("row_no").cast("int").alias("row_no"),
        F.trim("material").alias("material"),
        F.trim("description").alias("description"),
        F.trim("uom").alias("uom"),
        F.coalesce(F.trim("minimum").try_cast("decimal(18,4)"), F.lit(0).cast("decimal(18,4)")).alias("minimum"),
    ).filter(F.col("material").isNotNull() & (F.col("material") != ""))
    first = s.groupBy("material").agg(F.min_by(F.struct("description", "uom", "minimum"), F.col("row_no")).alias("r"))
    return first.select("material", "r.description", "r.uom", "r.minimum")


def minimum_issues(sheet: DataFrame) -> DataFrame:
    """Sheet rows without a material, and rows of materials listed more than once (all but the first)."""
    s = conform_sheet(sheet).select(F.col("row_no").cast("int").alias("row_no"), F.trim("material").alias("material"))
    blank = s.filter(F.col("material").isNull() | (F.col("material") == "")).select(
        "row_no", "material", F.lit("no_material").alias("issue")
    )
    firsts = s.filter(F.col("material") != "").groupBy("material").agg(F.min("row_no").alias("_first"))
    repeated = s.join(firsts, "material").filter(F.col("row_no") != F.col("_first")).select(
        "row_no", "material", F.lit("repeated_material").alias("issue")
    )
    return blank.unionByName(repeated)


def material_consumption(
    t: Tables, as_of: date, days: int | None = None, months: int | None = None, grain: str = "total"
) -> DataFrame:
    """Part consumption per material since as_of minus the window: in total, by month or by year."""
    start = trailing_start(as_of, days=days, months=months)
    lines = sale_lines(t, start, None)
    if grain == "total":
        period = F.lit(None).cast("date")
    elif grain == "month":
        period = F.trunc(F.to_date("ordered_at"), "month")
    elif grain == "year":
        period = F.trunc(F.to_date("ordered_at"), "year")
    else:
        raise ValueError("grain must be 'total', 'month' or 'year'")
    return lines.groupBy("material", period.alias("period")).agg(
        dbl(F.sum("qty")).alias("qty"),
        dbl(F.coalesce(F.sum(F.coalesce(F.col("total"), F.lit(0))), F.lit(0))).alias("value"),
        F.count_distinct("order_id").alias("orders"),
    )


def _priority(status: F.Column, cover: F.Column, high_at: float) -> F.Column:
    return (
        F.when(status == "stock_out", "critical")
        .when((status == "below_minimum") & cover.isNotNull() & (cover <= high_at), "high")
        .when(status == "below_minimum", "medium")
        .otherwise("ok")
    )


def replenishment(t: Tables, as_of: date, sheet: DataFrame | None = None, days: int = 90,
                  stock_type: str = "AL") -> DataFrame:
    """Replenishment plan of the sheet's items from warehouse stock and recent consumption.

    daily_use = consumption / days (4 dp); cover_days = stock / daily_use (1 dp); gap = max(minimum - stock, 0).
    """
    items = minimums(sheet if sheet is not None else t.stock_minimum)
    stock = stock_on_hand(t, stock_type).withColumnRenamed("qty", "stock")
    cons = material_consumption(t, as_of, days=days).select(
        "material", F.col("qty").alias("consumption_qty"), F.col("value").alias("consumption_value"), "orders"
    )
    purchases = t.stock_movement.filter(F.col("event") == 3).groupBy("material").agg(
        F.max("moved_at").alias("last_purchase_at")
    )
    j = items.join(stock, "material", "left").join(cons, "material", "left").join(purchases, "material", "left")
    stock_c = F.coalesce(F.col("stock"), F.lit(0.0))
    qty = F.coalesce(F.col("consumption_qty"), F.lit(0.0))
    daily = F.round(qty / F.lit(float(max(1, days))), 4)
    minimum = dbl(F.col("minimum"))
    staged = j.select(
        "material", "description", "uom", minimum.alias("minimum"), stock_c.alias("stock"),
        qty.alias("consumption_qty"), F.coalesce(F.col("consumption_value"), F.lit(0.0)).alias("consumption_value"),
        F.coalesce(F.col("orders"), F.lit(0).cast("bigint")).alias("orders"), daily.alias("daily_use"),
        "last_purchase_at",
    )
    cover = F.when(F.col("daily_use") > 0, F.round(F.col("stock") / F.col("daily_use"), 1))
    status = (
        F.when(F.col("stock") <= 0, "stock_out").when(F.col("stock") < F.col("minimum"), "below_minimum")
        .otherwise("ok")
    )
    out = staged.withColumn("cover_days", cover).withColumn("status", status)
    out = out.withColumn("priority", _priority(F.col("status"), F.col("cover_days"), 15))
    return out.select(
        "material", "description", "uom", "minimum", "stock", "consumption_qty", "consumption_value", "orders",
        "daily_use", "cover_days", F.greatest(F.col("minimum") - F.col("stock"), F.lit(0.0)).alias("gap"),
        "last_purchase_at", "status", "priority",
    )


def plan_order(consumption: str = "consumption_qty") -> list[F.Column]:
    """Sort of a plan: priority, then gap and consumption descending, then material."""
    rank = F.create_map(*[x for k, v in PRIORITY_ORDER.items() for x in (F.lit(k), F.lit(v))])
    return [F.coalesce(F.element_at(rank, F.col("priority")), F.lit(9)), F.col("gap").desc(),
            F.col(consumption).desc(), F.col("material")]


def item_class(description: F.Column) -> F.Column:
    """ROTOR when the upper-cased description contains ROTOR, else ESTATOR when it contains ESTATOR, else OTHER."""
    d = F.upper(F.coalesce(description, F.lit("")))
    return F.when(d.contains("ROTOR"), "ROTOR").when(d.contains("ESTATOR"), "ESTATOR").otherwise("OTHER")


def monthly_consumption(t: Tables, as_of: date, months: int) -> DataFrame:
    """Quantity per material and month since as_of minus `months` (only months with sales)."""
    start = trailing_start(as_of, months=months)
    return sale_lines(t, start, None).groupBy(
        "material", F.trunc(F.to_date("ordered_at"), "month").alias("month")
    ).agg(F.sum("qty").alias("qty"))


def _item_consumption(t: Tables, as_of: date, months: int, sheet: DataFrame | None) -> DataFrame:
    items = minimums(sheet if sheet is not None else t.stock_minimum).withColumnRenamed("minimum", "base_minimum")
    per_item = monthly_consumption(t, as_of, months).groupBy("material").agg(
        F.sum("qty").alias("total"),
        F.count(F.lit(1)).alias("active_months"),
        F.max("qty").alias("peak"),
        F.max("month").alias("last_month"),
    )
    stock = stock_on_hand(t).withColumnRenamed("qty", "stock")
    return (items.join(per_item, "material", "left").join(stock, "material", "left")
            .withColumn("class", item_class(F.col("description"))))


def suggested_minimums(t: Tables, as_of: date, sheet: DataFrame | None = None, months: int = 24,
                       cover: float = 2.0) -> DataFrame:
    """Suggested minimum per sheet item from its monthly consumption and a cover in months, with priorities."""
    j = _item_consumption(t, as_of, months, sheet)
    mean = F.round(F.col("total") / F.col("active_months"), 2)
    staged = j.select(
        "material", "description", "class", dbl(F.col("base_minimum")).alias("base_minimum"),
        F.coalesce(F.col("stock"), F.lit(0.0)).alias("stock"),
        F.coalesce(dbl(F.col("total")), F.lit(0.0)).alias("total"),
        F.coalesce(F.col("active_months"), F.lit(0)).cast("int").alias("active_months"),
        mean.alias("_mean"),
        F.coalesce(dbl(F.col("peak")), F.lit(0.0)).alias("peak_monthly"),
        F.col("last_month"),
        F.col("base_minimum").alias("_base"),
    )
    from_use = F.ceil(F.coalesce(F.col("_mean"), F.lit(0)) * F.lit(cover).cast("decimal(10,4)"))
    suggested = dbl(F.greatest(F.col("_base"), from_use.cast("decimal(38,4)")))
    out = staged.withColumn("suggested", suggested).withColumn("mean_monthly", dbl(F.col("_mean")))
    cov = F.when(F.col("mean_monthly") > 0, F.col("stock") / F.col("mean_monthly"))
    status = (
        F.when(F.col("stock") <= 0, "stock_out").when(F.col("stock") < F.col("suggested"), "below_minimum")
        .otherwise("ok")
    )
    out = out.withColumn("cover_months", cov).withColumn("status", status)
    out = out.withColumn("priority", _priority(F.col("status"), F.col("cover_months"), 1))
    return out.select(
        "material", "description", "class", "base_minimum", "stock", "total", "active_months", "mean_monthly",
        "peak_monthly", "last_month", "suggested",
        F.greatest(F.col("suggested") - F.col("stock"), F.lit(0.0)).alias("gap"), "cover_months", "status",
        "priority",
    )


def inventory_summaries(plan: DataFrame, consumption: str = "total") -> DataFrame:
    """Item counts by status, class and both (with subtotals and grand total), critical items, gap and consumption."""
    p = plan if "class" in plan.columns else plan.withColumn("class", F.lit(None).cast("string"))
    return p.cube("status", "class").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("priority") == "critical").alias("critical_items"),
        F.sum("gap").alias("gap"),
        F.sum(consumption).alias("consumption"),
    )


def _cover_for(cover_by_class: dict[str, float]) -> F.Column:
    largest = max(cover_by_class.values()) if cover_by_class else 0.0
    m = F.create_map(*[x for k, v in cover_by_class.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(F.element_at(m, F.col("class")), F.lit(float(largest)))


def minimums_by_class(t: Tables, as_of: date, sheet: DataFrame | None = None, months: int = 24,
                      cover_by_class: dict[str, float] | None = None) -> DataFrame:
    """Suggested minimums with an unrounded mean and a cover per item class (the largest for other items)."""
    covers = cover_by_class or dict(DEFAULT_COVER_BY_CLASS)
    j = _item_consumption(t, as_of, months, sheet).withColumn("cover", _cover_for(covers))
    mean = F.col("total") / F.col("active_months")
    # ceil(total x cover / months): multiplying first keeps the product exact, so a whole number is never pushed up.
    from_use = F.ceil(F.coalesce(F.col("total") * F.col("cover").cast("decimal(10,4)") / F.col("active_months"),
                                 F.lit(0)))
    suggested = dbl(F.greatest(F.col("base_minimum"), from_use.cast("decimal(38,4)")))
    stock = F.coalesce(F.col("stock"), F.lit(0.0))
    out = j.select(
        "material", "description", "class", dbl(F.col("base_minimum")).alias("base_minimum"), stock.alias("stock"),
        dbl(mean).alias("mean_monthly"), "cover", suggested.alias("suggested"),
    )
    status = F.when(F.col("stock") <= 0, "stock_out").when(F.col("stock") < F.col("suggested"), "below").otherwise(
        "ok")
    return out.select(
        "*", F.greatest(F.col("suggested") - F.col("stock"), F.lit(0.0)).alias("gap"), status.alias("status")
    ).select("material", "description", "class", "base_minimum", "stock", "mean_monthly", "cover", "suggested",
             "gap", "status")


def seasonal_minimums(t: Tables, as_of: date, sheet: DataFrame | None = None, months: int = 24,
                      cover_by_class: dict[str, float] | None = None, floor: float = 0.35) -> DataFrame:
    """Month-by-month minimums of ROTOR and ESTATOR items from each calendar month's mean consumption."""
    covers = cover_by_class or dict(DEFAULT_COVER_BY_CLASS)
    fl = min(max(float(floor), 0.0), 1.0)
    items = minimums(sheet if sheet is not None else t.stock_minimum).withColumn("class", item_class(F.col("description")))
    items = items.filter(F.col("class").isin("ROTOR", "ESTATOR")).withColumn("cover", _cover_for(covers))
    per_month = monthly_consumption(t, as_of, months).groupBy("material", F.month("month").alias("calendar_month")).agg(
        F.avg("qty").alias("month_mean"), F.sum("qty").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    spine = items.select("material", "class", "minimum", "cover", F.explode(F.sequence(F.lit(1), F.lit(12)))
                         .alias("calendar_month"))
    j = spine.join(per_month, ["material", "calendar_month"], "left")
    base_floor = F.ceil(F.col("minimum") * F.lit(fl).cast("decimal(10,4)"))
    from_use = F.ceil(F.col("_sum") * F.col("cover").cast("decimal(10,4)") / F.col("_n"))
    minimum = F.when(F.col("month_mean").isNull(), base_floor).otherwise(F.greatest(base_floor, from_use))
    return j.select("material", "class", "calendar_month", dbl(F.col("month_mean")).alias("month_mean"),
                    dbl(minimum).alias("minimum"))


def seasonal_minimums_wide(seasonal: DataFrame) -> DataFrame:
    """The month-by-month minimums as one row per item with twelve month columns (m01 .. m12).

    The pivot lists its twelve values explicitly, so Spark needs no extra pass to discover them.
    """
    wide = seasonal.groupBy("material", "class").pivot("calendar_month", list(range(1, 13))).agg(F.max("minimum"))
    return wide.select("material", "class", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


def seasonal_profile(t: Tables, as_of: date, months: int = 24) -> DataFrame:
    """Mean company-wide part consumption per calendar month over the years of the window (12 rows)."""
    start = trailing_start(as_of, months=months)
    monthly = sale_lines(t, start, None).groupBy(
        F.year("ordered_at").alias("year"), F.month("ordered_at").alias("calendar_month")
    ).agg(F.sum("qty").alias("qty"))
    per_cm = monthly.groupBy("calendar_month").agg(F.avg("qty").alias("mean"))
    spine = t.spark.range(1, 13).select(F.col("id").cast("int").alias("calendar_month"))
    return spine.join(F.broadcast(per_cm), "calendar_month", "left").select(
        "calendar_month", F.coalesce(dbl(F.bround(F.col("mean"), 0)), F.lit(0.0)).alias("mean_qty")
    )


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

SHEET_SQL = """
WITH s AS (SELECT row_no, trim(material) AS material, trim(description) AS description, trim(uom) AS uom,
                  coalesce(TRY_CAST(trim(minimum) AS DECIMAL(18,4)), 0) AS minimum FROM stock_minimum
           WHERE material IS NOT NULL AND trim(material) <> '')
SELECT material, arg_min_null(description, row_no) AS description, arg_min_null(uom, row_no) AS uom,
       arg_min_null(minimum, row_no) AS minimum FROM s GROUP BY material"""

STOCK_SQL = "SELECT material, CAST(sum(coalesce(qty, 0)) AS DOUBLE) AS stock FROM stock WHERE stock_type = 'AL' GROUP BY 1"

MATERIAL_CONSUMPTION_SQL = D.render_sql(f"""
WITH v AS ({valid_lines_sql(NON_SALE_SQL, "o.ordered_at >= {as_of_ts} - INTERVAL 90 DAY")})
SELECT material, NULL::DATE AS period, CAST(sum(qty) AS DOUBLE) AS qty,
       CAST(coalesce(sum(coalesce(total, 0)), 0) AS DOUBLE) AS value, count(DISTINCT order_id) AS orders
FROM v GROUP BY material""")

WAREHOUSE_MINIMUMS_SQL = f"""
WITH m AS ({SHEET_SQL}), s AS ({STOCK_SQL}), c AS ({MATERIAL_CONSUMPTION_SQL}),
p AS (SELECT material, max(moved_at) AS last_purchase_at FROM stock_movement WHERE event = 3 GROUP BY material),
j AS (SELECT m.material, m.description, m.uom, CAST(m.minimum AS DOUBLE) AS minimum, coalesce(s.stock, 0) AS stock,
             coalesce(c.qty, 0) AS consumption_qty, coalesce(c.value, 0) AS consumption_value,
             coalesce(c.orders, 0) AS orders, round(coalesce(c.qty, 0) / 90.0, 4) AS daily_use, p.last_purchase_at
      FROM m LEFT JOIN s ON s.material = m.material LEFT JOIN c ON c.material = m.material
      LEFT JOIN p ON p.material = m.material),
k AS (SELECT *, CASE WHEN daily_use > 0 THEN round(stock / daily_use, 1) END AS cover_days,
             CASE WHEN stock <= 0 THEN 'stock_out' WHEN stock < minimum THEN 'below_minimum' ELSE 'ok' END AS status
      FROM j)
SELECT material, description, uom, minimum, stock, consumption_qty, consumption_value, orders, daily_use, cover_days,
       greatest(minimum - stock, 0) AS gap, last_purchase_at, status,
       CASE WHEN status = 'stock_out' THEN 'critical'
            WHEN status = 'below_minimum' AND cover_days IS NOT NULL AND cover_days <= 15 THEN 'high'
            WHEN status = 'below_minimum' THEN 'medium' ELSE 'ok' END AS priority
FROM k"""

_MONTHLY_24 = f"""
SELECT material, date_trunc('month', ordered_at) AS month, sum(qty) AS qty
FROM ({valid_lines_sql(NON_SALE_SQL, "o.ordered_at >= {as_of_ts} - INTERVAL 24 MONTH")}) v GROUP BY ALL"""

_CLASS = ("CASE WHEN contains(upper(coalesce(description, '')), 'ROTOR') THEN 'ROTOR' "
          "WHEN contains(upper(coalesce(description, '')), 'ESTATOR') THEN 'ESTATOR' ELSE 'OTHER' END")

ROTOR_STATOR_MINIMUMS_SQL = D.render_sql(f"""
WITH m AS ({SHEET_SQL}), s AS ({STOCK_SQL}), mm AS ({_MONTHLY_24}),
a AS (SELECT material, sum(qty) AS total, count(*) AS am, max(qty) AS peak, max(month) AS last_month FROM mm GROUP BY 1),
j AS (SELECT m.material, m.description, {_CLASS} AS class, CAST(m.minimum AS DOUBLE) AS base_minimum, m.minimum AS bm,
             coalesce(s.stock, 0) AS stock, CAST(coalesce(a.total, 0) AS DOUBLE) AS total,
             CAST(coalesce(a.am, 0) AS INTEGER) AS active_months,
             round(CAST(a.total AS DECIMAL(38,4)) / a.am, 2) AS mean_dec,
             CAST(coalesce(a.peak, 0) AS DOUBLE) AS peak_monthly, CAST(a.last_month AS DATE) AS last_month
      FROM m LEFT JOIN a ON a.material = m.material LEFT JOIN s ON s.material = m.material),
k AS (SELECT *, CAST(mean_dec AS DOUBLE) AS mean_monthly,
             CAST(greatest(bm, ceil(coalesce(CAST(mean_dec AS DECIMAL(18,2)), 0) * 2.0)) AS DOUBLE) AS suggested FROM j),
l AS (SELECT *, CASE WHEN mean_monthly > 0 THEN stock / mean_monthly END AS cover_months,
             CASE WHEN stock <= 0 THEN 'stock_out' WHEN stock < suggested THEN 'below_minimum' ELSE 'ok' END AS status
      FROM k)
SELECT material, description, class, base_minimum, stock, total, active_months, mean_monthly, peak_monthly,
       last_month, suggested, greatest(suggested - stock, 0) AS gap, cover_months, status,
       CASE WHEN status = 'stock_out' THEN 'critical'
            WHEN status = 'below_minimum' AND cover_months IS NOT NULL AND cover_months <= 1 THEN 'high'
            WHEN status = 'below_minimum' THEN 'medium' ELSE 'ok' END AS priority
FROM l""")

def _exact_ceil_ratio(num: str, den: str) -> str:
    """ceil(num / den) for a decimal(.,4) numerator and an integer denominator, on scaled integers (exact)."""
    a = f"CAST(({num}) * 10000 AS HUGEINT)"
    b = f"(CAST({den} AS HUGEINT) * 10000)"
    return f"(CASE WHEN {a} >= 0 THEN ({a} + {b} - 1) // {b} ELSE -((-{a}) // {b}) END)"


DIRECTOR_STOCK_SQL = D.render_sql(f"""
WITH m AS ({SHEET_SQL}), s AS ({STOCK_SQL}), mm AS ({_MONTHLY_24}),
a AS (SELECT material, sum(qty) AS total, count(*) AS am FROM mm GROUP BY 1),
j AS (SELECT m.material, m.description, {_CLASS} AS class, m.minimum AS bm, coalesce(s.stock, 0) AS stock,
             a.total, a.am FROM m LEFT JOIN a ON a.material = m.material LEFT JOIN s ON s.material = m.material),
k AS (SELECT *, CAST(greatest(bm, coalesce({_exact_ceil_ratio("total * 2", "am")}, 0)) AS DOUBLE) AS suggested FROM j)
SELECT material, description, class, CAST(bm AS DOUBLE) AS base_minimum, stock,
       CAST(total AS DOUBLE) / am AS mean_monthly, 2.0 AS cover, suggested, greatest(suggested - stock, 0) AS gap,
       CASE WHEN stock <= 0 THEN 'stock_out' WHEN stock < suggested THEN 'below' ELSE 'ok' END AS status
FROM k""")

SEASONAL_MINIMUMS_SQL = D.render_sql(f"""
WITH m AS (SELECT *, {_CLASS} AS class FROM ({SHEET_SQL}) x),
i AS (SELECT * FROM m WHERE class IN ('ROTOR', 'ESTATOR')),
mm AS ({_MONTHLY_24}),
pm AS (SELECT material, month(month) AS cm, avg(qty) AS month_mean, sum(qty) AS sq, count(*) AS n FROM mm GROUP BY ALL),
sp AS (SELECT i.material, i.class, i.minimum, r.cm FROM i, range(1, 13) r(cm)),
j AS (SELECT sp.*, pm.month_mean, pm.sq, pm.n,
             {_exact_ceil_ratio("sp.minimum * 0.35", "1")} AS base_floor FROM sp
      LEFT JOIN pm ON pm.material = sp.material AND pm.cm = sp.cm)
SELECT material, class, CAST(cm AS INTEGER) AS calendar_month, CAST(month_mean AS DOUBLE) AS month_mean,
       CAST(CASE WHEN month_mean IS NULL THEN base_floor
                 ELSE greatest(base_floor, {_exact_ceil_ratio("sq * 2", "n")}) END AS DOUBLE) AS minimum
FROM j""")

INVENTORY_SUMMARIES_SQL = f"""
SELECT status, class, count(*) AS items, count(*) FILTER (WHERE priority = 'critical') AS critical_items,
       sum(gap) AS gap, sum(total) AS consumption
FROM ({ROTOR_STATOR_MINIMUMS_SQL}) p GROUP BY CUBE (status, class)"""

SEASONAL_PROFILE_SQL = D.render_sql(f"""
WITH v AS ({valid_lines_sql(NON_SALE_SQL, "o.ordered_at >= {as_of_ts} - INTERVAL 24 MONTH")}),
m AS (SELECT year(ordered_at) AS y, month(ordered_at) AS cm, sum(qty) AS q FROM v GROUP BY ALL),
a AS (SELECT cm, avg(q) AS mean FROM m GROUP BY cm)
SELECT CAST(r.cm AS INTEGER) AS calendar_month, CAST(coalesce(round_even(a.mean, 0), 0) AS DOUBLE) AS mean_qty
FROM range(1, 13) r(cm) LEFT JOIN a ON a.cm = r.cm""")


def run_material_consumption(spark: SparkSession, root: str) -> DataFrame:
    return material_consumption(Tables(spark, root), D.AS_OF, days=90)


def run_warehouse_minimums(spark: SparkSession, root: str) -> DataFrame:
    return replenishment(Tables(spark, root), D.AS_OF)


def run_rotor_stator_minimums(spark: SparkSession, root: str) -> DataFrame:
    return suggested_minimums(Tables(spark, root), D.AS_OF)


def run_inventory_summaries(spark: SparkSession, root: str) -> DataFrame:
    return inventory_summaries(suggested_minimums(Tables(spark, root), D.AS_OF))


def run_director_stock(spark: SparkSession, root: str) -> DataFrame:
    return minimums_by_class(Tables(spark, root), D.AS_OF)


def run_seasonal_minimums(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_minimums(Tables(spark, root), D.AS_OF)


def run_seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_profile(Tables(spark, root), D.AS_OF)
