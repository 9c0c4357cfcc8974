"""Invoice-grain building blocks and the receivables, payment and collection reports.

Invoices, orders, sellers and instalments are many-to-many. Every building block here reduces its input to one row
per invoice (or per order) *before* joining, so an invoice never fans out over instalments, lines or sellers.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import as_date, in_period, month_end
from millrace.functions.numbers import dbl
from millrace.functions.text import quote_reference
from millrace.operators.ordered import materialize
from millrace.operators.population import DEFAULT_POLICY, line_tests
from millrace.operators.territory import HOUSE, assign_territory
from millrace.plans import defaults as D
from millrace.sources.tables import Tables

PRODUCT_CLASSES = ("part", "unit", "both", "unclassified")


def uncancelled_invoices(t: Tables, include_foreign: bool = True) -> DataFrame:
    """Invoices with a status other than C; without `include_foreign`, customers of state EX are dropped."""
    inv = t.invoice.filter(F.col("status") != "C")
    if not include_foreign:
        foreign = t.party.filter(F.col("state") == "EX").select(F.col("party_id").alias("customer_id"))
        inv = inv.join(foreign, "customer_id", "left_anti")
    return inv


def invoice_orders(t: Tables) -> DataFrame:
    """Distinct (invoice_id, order_id) pairs reached by the header, by the invoice lines, and by the link table."""
    header = t.invoice.filter(F.col("order_id").isNotNull()).select("invoice_id", "order_id")
    item_order = t.sales_order_item.select("item_id", "order_id").filter(F.col("order_id").isNotNull())
    by_lines = (
        t.invoice_item.filter(F.col("item_id").isNotNull())
        .select("invoice_id", "item_id")
        .join(item_order, "item_id", "inner")
        .select("invoice_id", "order_id")
    )
    pairs = header.unionByName(by_lines)
    link = t.invoice_order_link
    if link is not None:
        pairs = pairs.unionByName(link.select("invoice_id", "order_id").filter(F.col("order_id").isNotNull()))
    return pairs.distinct()


def order_sellers(t: Tables) -> DataFrame:
    """Per order: the greatest principal and the greatest of any seller name, for external and internal kinds."""
    credited = t.order_seller.join(t.seller.select("seller_id", "name", "kind"), "seller_id", "inner")
    principal = F.col("principal") == "S"

    def pick(kind: str, only_principal: bool) -> F.Column:
        cond = F.col("kind") == kind
        if only_principal:
            cond = cond & principal
        return F.max(F.when(cond, F.col("name")))

    return credited.groupBy("order_id").agg(
        pick("E", True).alias("external_principal"),
        pick("E", False).alias("external_any"),
        pick("I", True).alias("internal_principal"),
        pick("I", False).alias("internal_any"),
    )


def invoice_sellers(t: Tables) -> DataFrame:
    """External and internal sellers of each invoice over every order it reaches."""
    per_invoice = invoice_orders(t).join(order_sellers(t), "order_id", "inner").groupBy("invoice_id").agg(
        F.max("external_principal").alias("external_principal"),
        F.max("external_any").alias("external_any"),
        F.max("internal_principal").alias("internal_principal"),
        F.max("internal_any").alias("internal_any"),
    )
    return per_invoice.select(
        "*",
        F.coalesce("external_principal", "external_any").alias("external_seller"),
        F.coalesce("internal_principal", "internal_any").alias("internal_seller"),
    )


def invoice_settlement(t: Tables) -> DataFrame:
    """Per invoice, counts and dates of its uncancelled instalments and whether all are paid."""
    r = t.receivable.filter(F.col("invoice_id").isNotNull() & F.col("cancelled_at").isNull())
    agg = r.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("instalments"),
        F.count("paid_at").alias("paid"),
        F.count_if(F.col("paid_at").isNull()).alias("open"),
        F.min("due_at").alias("first_due_at"),
        F.max("due_at").alias("last_due_at"),
        F.max("paid_at").alias("last_paid_at"),
    )
    return agg.withColumn("settlement", F.when(F.col("open") == 0, "settled").otherwise("pending"))


def invoice_product_mix(t: Tables, unit_prefix: str = DEFAULT_POLICY.unit_prefix) -> DataFrame:
    """Classify invoices by their lines: both, unit, part, or unclassified when every material is NULL."""
    unit = F.col("material").startswith(unit_prefix)
    agg = t.invoice_item.groupBy("invoice_id").agg(
        F.count_if(unit).alias("unit_lines"),
        F.count_if(F.col("material").isNotNull() & ~unit).alias("part_lines"),
    )
    klass = (
        F.when((F.col("unit_lines") > 0) & (F.col("part_lines") > 0), "both")
        .when(F.col("unit_lines") > 0, "unit")
        .when(F.col("part_lines") > 0, "part")
        .otherwise("unclassified")
    )
    return agg.withColumn("product_class", klass)


def _ledger_selection(t: Tables, start: date, end: date, include_foreign: bool) -> DataFrame:
    inv = uncancelled_invoices(t, include_foreign).filter(in_period("issued_at", start, end)).select(
        "invoice_id", F.col("number").alias("invoice_number"), "issued_at", "customer_id", "seller_id",
        F.col("total").alias("invoice_total"),
    )
    r = t.receivable.filter(F.col("invoice_id").isNotNull() & F.col("cancelled_at").isNull())
    mix = invoice_product_mix(t).select("invoice_id", "product_class")
    return (
        r.select("receivable_id", "invoice_id", "due_at", "paid_at", "amount_due", "amount_paid", "discount")
        .join(inv, "invoice_id", "inner")
        .join(mix, "invoice_id", "left")
        .withColumn("product_class", F.coalesce(F.col("product_class"), F.lit("part")))
    )


def receivables_ledger(t: Tables, start: date, end: date, include_foreign: bool = False) -> DataFrame:
    """One row per uncancelled instalment of uncancelled invoices issued in the period."""
    base = _ledger_selection(t, start, end, include_foreign)
    settle = invoice_settlement(t).select("invoice_id", "settlement", "instalments")
    sellers = invoice_sellers(t).select("invoice_id", "external_seller", F.col("internal_seller").alias("_int"))
    inv_seller = t.seller.select("seller_id", F.col("name").alias("_inv_seller"), F.col("kind").alias("_inv_kind"))
    party = t.party.select(F.col("party_id").alias("customer_id"), F.col("name").alias("customer_name"), "city",
                          "state")
    zero = F.lit(0).cast("decimal(18,4)")
    out = (
        base.join(settle, "invoice_id", "left")
        .join(sellers, "invoice_id", "left")
        .join(inv_seller, "seller_id", "left")
        .join(party, "customer_id", "left")
    )
    return out.select(
        "receivable_id", "invoice_id", "invoice_number", "issued_at", "due_at", "paid_at",
        F.col("paid_at").isNotNull().alias("paid"), "settlement", "instalments",
        F.coalesce("amount_due", zero).alias("amount_due"),
        F.coalesce("amount_paid", zero).alias("amount_paid"),
        F.coalesce("discount", zero).alias("discount"),
        F.coalesce("invoice_total", zero).alias("invoice_total"),
        "customer_name", "city", "state", "product_class", "external_seller",
        F.coalesce(F.col("_int"), F.when(F.col("_inv_kind") == "I", F.col("_inv_seller"))).alias("internal_seller"),
    )


def receivables_control_totals(t: Tables, start: date, end: date, include_foreign: bool = False) -> DataFrame:
    """The ledger's totals by product class, recomputed from the tables with a selection of their own.

    Nothing is shared with the ledger, so that a mistake in its selection shows as a difference. Invoices without a status
    are left out, as those with status C are.
    """
    last = F.lit(end.isoformat()).cast("date")
    invoices = t.invoice.where((F.col("issued_at") >= F.lit(start.isoformat()).cast("timestamp_ntz"))
                               & (F.col("issued_at") < F.date_add(last, 1).cast("timestamp_ntz"))
                               & (F.col("status") != "C")).select("invoice_id", "customer_id")
    if not include_foreign:
        abroad = t.party.where("state = 'EX'").select(F.col("party_id").alias("customer_id"))
        invoices = invoices.join(abroad, "customer_id", "left_anti")
    kinds = t.invoice_item.join(invoices, "invoice_id", "left_semi").groupBy("invoice_id").agg(
        F.collect_set(F.col("material").startswith("8")).alias("unit"))
    product_class = F.expr("""case when unit is null then 'part' when size(unit) = 2 then 'both'
        when size(unit) = 0 then 'unclassified' when unit[0] then 'unit' else 'part' end""")
    base = (t.receivable.where("cancelled_at is null").join(invoices, "invoice_id").join(kinds, "invoice_id", "left")
            .withColumn("product_class", product_class))
    return base.groupBy("product_class").agg(
        F.count(F.lit(1)).alias("instalments"),
        F.count_distinct("invoice_id").alias("invoices"),
        dbl(F.coalesce(F.sum(F.coalesce("amount_due", F.lit(0))), F.lit(0))).alias("amount_due"),
        dbl(F.coalesce(F.sum(F.coalesce("amount_paid", F.lit(0))), F.lit(0))).alias("amount_received"),
    )


def reconcile(report: DataFrame, control: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Full outer match of report and control totals per product class, plus a TOTAL row, with a status.

    Both inputs have product_class, instalments, invoices, amount_due, amount_received. Amounts are rounded to
    2 dp before differencing; status is OK when counts are equal and both amount differences are within tolerance.
    """
    rep = report.select(
        "product_class", F.col("instalments").alias("instalments_report"), F.col("invoices").alias("invoices_report"),
        F.col("amount_due").alias("due_report"), F.col("amount_received").alias("received_report"),
    )
    ctl = control.select(
        "product_class", F.col("instalments").alias("instalments_control"),
        F.col("invoices").alias("invoices_control"), F.col("amount_due").alias("due_control"),
        F.col("amount_received").alias("received_control"),
    )
    joined = rep.join(ctl, "product_class", "full")
    measures = ["instalments_report", "instalments_control", "invoices_report", "invoices_control",
                "due_report", "due_control", "received_report", "received_control"]
    filled = joined.select("product_class", *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in measures])
    total = filled.agg(*[F.sum(m).alias(m) for m in measures]).select(F.lit("TOTAL").alias("product_class"),
                                                                        *measures)
    both = filled.unionByName(total)
    due_r, due_c = F.round(F.col("due_report").cast("double"), 2), F.round(F.col("due_control").cast("double"), 2)
    rec_r, rec_c = (F.round(F.col("received_report").cast("double"), 2),
                    F.round(F.col("received_control").cast("double"), 2))
    due_diff = F.round(due_r - due_c, 2)
    rec_diff = F.round(rec_r - rec_c, 2)
    ok = (
        (F.col("instalments_report") == F.col("instalments_control"))
        & (F.col("invoices_report") == F.col("invoices_control"))
        & (F.abs(due_diff) <= tolerance + 1e-9)
        & (F.abs(rec_diff) <= tolerance + 1e-9)
    )
    return both.select(
        "product_class",
        F.col("instalments_report").cast("bigint"), F.col("instalments_control").cast("bigint"),
        F.col("invoices_report").cast("bigint"), F.col("invoices_control").cast("bigint"),
        due_r.alias("due_report"), due_c.alias("due_control"), due_diff.alias("due_diff"),
        rec_r.alias("received_report"), rec_c.alias("received_control"), rec_diff.alias("received_diff"),
        F.when(ok, "OK").otherwise("DIVERGENT").alias("status"),
    )


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """The receivables ledger summed per product class, in the shape `reconcile` takes."""
    return ledger.groupBy("product_class").agg(
        F.count(F.lit(1)).alias("instalments"),
        F.count_distinct("invoice_id").alias("invoices"),
        dbl(F.sum("amount_due")).alias("amount_due"),
        dbl(F.sum("amount_paid")).alias("amount_received"),
    )


def ledger_reconciliation(
    t: Tables, start: date, end: date, include_foreign: bool = False, tolerance: float = 0.01
) -> DataFrame:
    """Reconcile the ledger's totals by product class with the independently computed control totals."""
    report = ledger_totals(receivables_ledger(t, start, end, include_foreign))
    control = receivables_control_totals(t, start, end, include_foreign)
    return reconcile(report, control, tolerance)


def _month_bounds(month: int, year: int) -> tuple[date, date]:
    first = date(year, month, 1)
    return first, month_end(first)


def invoice_class_values(t: Tables, unit_prefix: str = DEFAULT_POLICY.unit_prefix,
                         lines: DataFrame | None = None) -> DataFrame:
    """Per invoice: line value of units (material starting with the unit prefix) and of everything else.

    `lines` (invoice_id, material, total) defaults to the outbound invoice lines; another line table, such as the
    inbound one, can be passed where an extract keys its lines that way.
    """
    total = F.coalesce(F.col("total"), F.lit(0))
    unit = F.coalesce(F.col("material").startswith(unit_prefix), F.lit(False))
    source = lines if lines is not None else t.invoice_item
    return source.groupBy("invoice_id").agg(
        F.sum(F.when(unit, total).otherwise(F.lit(0))).alias("unit_value"),
        F.sum(F.when(~unit, total).otherwise(F.lit(0))).alias("part_value"),
    )


def header_order_sellers(t: Tables) -> DataFrame:
    """Per invoice, the sellers of its own header order, else the invoice seller's name when of that kind."""
    inv = t.invoice.select("invoice_id", "order_id", "seller_id")
    os_ = order_sellers(t)
    inv_seller = t.seller.select("seller_id", F.col("name").alias("_n"), F.col("kind").alias("_k"))
    with_order = inv.filter(F.col("order_id").isNotNull()).join(os_, "order_id", "left")
    without = inv.filter(F.col("order_id").isNull())
    j = with_order.unionByName(without, allowMissingColumns=True).join(inv_seller, "seller_id", "left")
    return j.select(
        "invoice_id",
        F.coalesce("external_principal", "external_any", F.when(F.col("_k") == "E", F.col("_n"))).alias(
            "external_seller"
        ),
        F.coalesce("internal_principal", "internal_any", F.when(F.col("_k") == "I", F.col("_n"))).alias(
            "internal_seller"
        ),
    )


def payment_allocation(t: Tables, month: int, year: int, include_foreign: bool = False,
                       lines: DataFrame | None = None) -> DataFrame:
    """Split each instalment paid in the month between parts and units in proportion to invoice line value.

    Two rows per instalment come from an `inline` of a two-element array; shares <= 0 are dropped, so invoices
    without lines vanish. `lines` selects the invoice line table (outbound lines by default).
    """
    first, last = _month_bounds(month, year)
    inv = uncancelled_invoices(t, include_foreign).select("invoice_id", "customer_id")
    r = t.receivable.filter(F.col("cancelled_at").isNull() & in_period("paid_at", first, last)).select(
        "receivable_id", "invoice_id", "paid_at", "amount_paid"
    )
    values = invoice_class_values(t, lines=lines)
    party = t.party.select(F.col("party_id").alias("customer_id"), "state", "city")
    base = (
        r.join(inv, "invoice_id", "inner")
        .join(values, "invoice_id", "left")
        .join(header_order_sellers(t), "invoice_id", "left")
        .join(party, "customer_id", "left")
    )
    paid = F.coalesce(F.col("amount_paid"), F.lit(0)).cast("double")
    whole = (F.col("unit_value") + F.col("part_value")).cast("double")
    shares = F.array(
        F.struct(F.lit("part").alias("product_class"), F.try_divide(paid * F.col("part_value").cast("double"), whole)
                 .alias("allocated")),
        F.struct(F.lit("unit").alias("product_class"), F.try_divide(paid * F.col("unit_value").cast("double"), whole)
                 .alias("allocated")),
    )
    exploded = base.select("*", F.inline(shares))
    return exploded.filter(F.col("allocated") > 0).select(
        "receivable_id", "invoice_id", "product_class", "paid_at", paid.alias("amount_paid"), "allocated",
        "customer_id", "state", "city", "external_seller", "internal_seller",
    )


def payment_summaries(allocation: DataFrame) -> DataFrame:
    """Stacked summaries of allocated payments by state, state x class, city x class and each seller kind x class.

    The allocation is computed once into the checkpoint folder; the five groupings all read that copy.
    """
    allocation = materialize(allocation)

    def summary(label: str, keys: dict[str, F.Column], customers: bool = False) -> DataFrame:
        g = allocation.groupBy(*[c.alias(k) for k, c in keys.items()]).agg(
            (F.count_distinct("customer_id") if customers else F.lit(None).cast("bigint")).alias("customers"),
            F.count_distinct("receivable_id").alias("instalments"),
            F.count_distinct("invoice_id").alias("invoices"),
            F.sum("allocated").alias("paid"),
        )
        cols = []
        for name, dtype in (("state", "string"), ("city", "string"), ("seller_name", "string"),
                            ("product_class", "string")):
            cols.append(F.col(name) if name in keys else F.lit(None).cast(dtype).alias(name))
        return g.select(F.lit(label).alias("grouping"), *cols, "customers", "instalments", "invoices", "paid")

    c = F.col
    parts = [
        summary("state", {"state": c("state")}, customers=True),
        summary("state_class", {"state": c("state"), "product_class": c("product_class")}),
        summary("city_class", {"state": c("state"), "city": c("city"), "product_class": c("product_class")}),
        summary("external_class", {"seller_name": c("external_seller"), "product_class": c("product_class")}),
        summary("internal_class", {"seller_name": c("internal_seller"), "product_class": c("product_class")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class CollectionFilters:
    state: str | None = None
    due_by: date | None = None
    overdue_only: bool = False
    as_of: date | None = None


def collection_list(
    t: Tables,
    start: date,
    end: date,
    rules: DataFrame | None = None,
    excluded: DataFrame | None = None,
    house: str = HOUSE,
    filters: CollectionFilters | None = None,
) -> DataFrame:
    """Invoices of the period to collect: open amounts, quote reference and the representative's territory."""
    f = filters or CollectionFilters()
    inv = t.invoice.filter((F.col("status") != "C") & in_period("issued_at", start, end))
    foreign = t.party.filter(F.col("state") == "EX").select(F.col("party_id").alias("customer_id"))
    inv = inv.join(foreign, "customer_id", "left_anti")
    valid_order = t.sales_order_item.filter(line_tests(DEFAULT_POLICY)).select("order_id")
    inv = inv.join(valid_order, "order_id", "left_semi")
    r = t.receivable.filter(F.col("invoice_id").isNotNull())
    live = F.col("cancelled_at").isNull()
    due = F.coalesce(F.col("amount_due"), F.lit(0))
    per_inv = r.groupBy("invoice_id").agg(
        F.max("due_at").alias("last_due_at"),
        F.sum(F.when(live, due)).alias("instalment_total"),
        F.sum(F.when(live & F.col("paid_at").isNull(), due)).alias("open_amount"),
    )
    orders = t.sales_order.select("order_id", "internal_no", "quote_id")
    quotes = t.quote.select("quote_id", F.col("number").alias("_qn"), F.col("seq").alias("_qs"))
    party = t.party.select(F.col("party_id").alias("customer_id"), F.col("name").alias("customer_name"), "state",
                          "city")
    j = (
        inv.join(per_inv, "invoice_id", "left")
        .join(orders, "order_id", "left")
        .join(quotes, "quote_id", "left")
        .join(party, "customer_id", "left")
    )
    if rules is None:
        rules = t.spark.createDataFrame([], "state string, representative string, valid_from date")
    j = assign_territory(j, F.col("state"), F.col("city"), F.col("issued_at"), rules, excluded, house)
    out = j.select(
        "invoice_id", F.col("number").alias("invoice_number"), "customer_name", "state", "city",
        "issued_at", "last_due_at",
        dbl(F.coalesce(F.col("net"), F.col("total"), F.lit(0))).alias("value"),
        dbl(F.coalesce(F.col("instalment_total"), F.lit(0))).alias("instalment_total"),
        dbl(F.coalesce(F.col("open_amount"), F.lit(0))).alias("open_amount"),
        quote_reference(F.col("internal_no"), F.col("_qn"), F.col("_qs")).alias("quote_reference"),
        "representative", "excluded_city",
    )
    if f.state is not None:
        out = out.filter(F.col("state") == f.state)
    if f.due_by is not None:
        out = out.filter(F.col("last_due_at") < F.lit(f"{as_date(f.due_by).isoformat()} 00:00:00")
                         .cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY"))
    if f.overdue_only and f.as_of is not None:
        out = out.filter(F.col("last_due_at") < F.lit(f"{as_date(f.as_of).isoformat()} 00:00:00")
                         .cast("timestamp_ntz"))
    return out


def collection_summaries(collection: DataFrame, states: list[str] | None = None) -> DataFrame:
    """Invoice counts, distinct customer names and value by representative, state, and state x city.

    The list is computed once into the checkpoint folder; the three groupings read that copy.
    """
    rows = materialize(collection if not states else collection.filter(F.col("state").isin(*states)))

    def summary(label: str, keys: list[str]) -> DataFrame:
        g = rows.groupBy(*keys).agg(
            F.count_distinct("invoice_id").alias("invoices"),
            F.count_distinct("customer_name").alias("customers"),
            F.sum("value").alias("value"),
        )
        cols = [F.col(k) if k in keys else F.lit(None).cast("string").alias(k)
                for k in ("representative", "state", "city")]
        return g.select(F.lit(label).alias("grouping"), *cols, "invoices", "customers", "value")

    return summary("representative", ["representative"]).unionByName(summary("state", ["state"])).unionByName(
        summary("city", ["state", "city"])
    )


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

INVOICE_ORDERS_SQL = """
SELECT DISTINCT invoice_id, order_id FROM (
  SELECT invoice_id, order_id FROM invoice WHERE order_id IS NOT NULL
  UNION ALL
  SELECT ii.invoice_id, i.order_id FROM invoice_item ii JOIN sales_order_item i ON i.item_id = ii.item_id
  WHERE i.order_id IS NOT NULL)"""

ORDER_SELLERS_SQL = """
SELECT os.order_id,
       max(s.name) FILTER (WHERE s.kind = 'E' AND os.principal = 'S') AS external_principal,
       max(s.name) FILTER (WHERE s.kind = 'E') AS external_any,
       max(s.name) FILTER (WHERE s.kind = 'I' AND os.principal = 'S') AS internal_principal,
       max(s.name) FILTER (WHERE s.kind = 'I') AS internal_any
FROM order_seller os JOIN seller s ON s.seller_id = os.seller_id GROUP BY os.order_id"""

INVOICE_SELLERS_SQL = f"""
WITH p AS ({INVOICE_ORDERS_SQL}), o AS ({ORDER_SELLERS_SQL}),
g AS (SELECT p.invoice_id, max(external_principal) AS external_principal, max(external_any) AS external_any,
             max(internal_principal) AS internal_principal, max(internal_any) AS internal_any
      FROM p JOIN o ON o.order_id = p.order_id GROUP BY p.invoice_id)
SELECT *, coalesce(external_principal, external_any) AS external_seller,
       coalesce(internal_principal, internal_any) AS internal_seller FROM g"""

INVOICE_SETTLEMENT_SQL = """
SELECT invoice_id, count(*) AS instalments, count(paid_at) AS paid, count(*) - count(paid_at) AS open,
       min(due_at) AS first_due_at, max(due_at) AS last_due_at, max(paid_at) AS last_paid_at,
       CASE WHEN count(*) = count(paid_at) THEN 'settled' ELSE 'pending' END AS settlement
FROM receivable WHERE invoice_id IS NOT NULL AND cancelled_at IS NULL GROUP BY invoice_id"""

INVOICE_PRODUCT_MIX_SQL = """
WITH g AS (SELECT invoice_id, count(*) FILTER (WHERE starts_with(material, '8')) AS unit_lines,
                  count(*) FILTER (WHERE material IS NOT NULL AND NOT starts_with(material, '8')) AS part_lines
           FROM invoice_item GROUP BY invoice_id)
SELECT *, CASE WHEN unit_lines > 0 AND part_lines > 0 THEN 'both' WHEN unit_lines > 0 THEN 'unit'
               WHEN part_lines > 0 THEN 'part' ELSE 'unclassified' END AS product_class FROM g"""

LEDGER_BASE_SQL = f"""
SELECT r.*, n.number AS invoice_number, n.issued_at AS inv_issued_at, n.customer_id, n.seller_id,
       n.total AS inv_total, coalesce(m.product_class, 'part') AS product_class
FROM receivable r JOIN invoice n ON n.invoice_id = r.invoice_id
LEFT JOIN ({INVOICE_PRODUCT_MIX_SQL}) m ON m.invoice_id = r.invoice_id
WHERE r.invoice_id IS NOT NULL AND r.cancelled_at IS NULL AND n.status <> 'C'
  AND n.issued_at >= {{start}} AND n.issued_at < {{end_excl}}
  AND NOT EXISTS (SELECT 1 FROM party x WHERE x.party_id = n.customer_id AND x.state = 'EX')"""

RECEIVABLES_LEDGER_SQL = D.render_sql(f"""
WITH b AS ({LEDGER_BASE_SQL}), st AS ({INVOICE_SETTLEMENT_SQL}), sl AS ({INVOICE_SELLERS_SQL})
SELECT b.receivable_id, b.invoice_id, b.invoice_number, b.inv_issued_at AS issued_at, b.due_at, b.paid_at,
       b.paid_at IS NOT NULL AS paid, st.settlement, st.instalments,
       coalesce(b.amount_due, 0)::DECIMAL(18,4) AS amount_due, coalesce(b.amount_paid, 0)::DECIMAL(18,4) AS amount_paid,
       coalesce(b.discount, 0)::DECIMAL(18,4) AS discount, coalesce(b.inv_total, 0)::DECIMAL(18,4) AS invoice_total,
       p.name AS customer_name, p.city, p.state, b.product_class, sl.external_seller,
       coalesce(sl.internal_seller, CASE WHEN s.kind = 'I' THEN s.name END) AS internal_seller
FROM b LEFT JOIN st ON st.invoice_id = b.invoice_id LEFT JOIN sl ON sl.invoice_id = b.invoice_id
LEFT JOIN seller s ON s.seller_id = b.seller_id LEFT JOIN party p ON p.party_id = b.customer_id""")

RECEIVABLES_CONTROL_TOTALS_SQL = D.render_sql(f"""
WITH b AS ({LEDGER_BASE_SQL})
SELECT product_class, count(*) AS instalments, count(DISTINCT invoice_id) AS invoices,
       CAST(coalesce(sum(coalesce(amount_due, 0)), 0) AS DOUBLE) AS amount_due,
       CAST(coalesce(sum(coalesce(amount_paid, 0)), 0) AS DOUBLE) AS amount_received
FROM b GROUP BY product_class""")

PAYMENT_ALLOCATION_SQL_TEMPLATE = f"""
WITH inv AS (SELECT n.* FROM invoice n WHERE n.status <> 'C'
             AND NOT EXISTS (SELECT 1 FROM party x WHERE x.party_id = n.customer_id AND x.state = 'EX')),
v AS (SELECT invoice_id,
             sum(CASE WHEN coalesce(starts_with(material, '8'), FALSE) THEN coalesce(total, 0) ELSE 0 END) AS uv,
             sum(CASE WHEN coalesce(starts_with(material, '8'), FALSE) THEN 0 ELSE coalesce(total, 0) END) AS pv
      FROM invoice_item GROUP BY invoice_id),
o AS ({ORDER_SELLERS_SQL}),
b AS (SELECT r.receivable_id, r.invoice_id, r.paid_at, CAST(coalesce(r.amount_paid, 0) AS DOUBLE) AS paid,
             inv.customer_id, p.state, p.city, CAST(v.uv AS DOUBLE) AS uv, CAST(v.pv AS DOUBLE) AS pv,
             coalesce(o.external_principal, o.external_any, CASE WHEN s.kind = 'E' THEN s.name END) AS external_seller,
             coalesce(o.internal_principal, o.internal_any, CASE WHEN s.kind = 'I' THEN s.name END) AS internal_seller
      FROM receivable r JOIN inv ON inv.invoice_id = r.invoice_id
      LEFT JOIN v ON v.invoice_id = r.invoice_id LEFT JOIN o ON o.order_id = inv.order_id
      LEFT JOIN seller s ON s.seller_id = inv.seller_id LEFT JOIN party p ON p.party_id = inv.customer_id
      WHERE r.cancelled_at IS NULL AND r.paid_at >= {{paid_first}} AND r.paid_at < {{paid_next}}),
x AS (SELECT receivable_id, invoice_id, 'part' AS product_class, paid_at, paid AS amount_paid,
             CASE WHEN uv + pv <> 0 THEN paid * pv / (uv + pv) END AS allocated, customer_id, state, city,
             external_seller, internal_seller FROM b
      UNION ALL
      SELECT receivable_id, invoice_id, 'unit', paid_at, paid, CASE WHEN uv + pv <> 0 THEN paid * uv / (uv + pv) END,
             customer_id, state, city, external_seller, internal_seller FROM b)
SELECT * FROM x WHERE allocated > 0"""


def _paid_month_params() -> dict[str, str]:
    first = date(D.PAID_YEAR, D.PAID_MONTH, 1)
    nxt = date(D.PAID_YEAR + (D.PAID_MONTH == 12), D.PAID_MONTH % 12 + 1, 1)
    return {"paid_first": f"TIMESTAMP '{first} 00:00:00'", "paid_next": f"TIMESTAMP '{nxt} 00:00:00'"}


PAYMENT_ALLOCATION_SQL = D.render_sql(PAYMENT_ALLOCATION_SQL_TEMPLATE, **_paid_month_params())

PAYMENT_SUMMARIES_SQL = f"""
WITH a AS ({PAYMENT_ALLOCATION_SQL})
SELECT 'state' AS "grouping", state, NULL AS city, NULL AS seller_name, NULL AS product_class,
       count(DISTINCT customer_id) AS customers, count(DISTINCT receivable_id) AS instalments,
       count(DISTINCT invoice_id) AS invoices, sum(allocated) AS paid FROM a GROUP BY state
UNION ALL SELECT 'state_class', state, NULL, NULL, product_class, NULL, count(DISTINCT receivable_id),
       count(DISTINCT invoice_id), sum(allocated) FROM a GROUP BY state, product_class
UNION ALL SELECT 'city_class', state, city, NULL, product_class, NULL, count(DISTINCT receivable_id),
       count(DISTINCT invoice_id), sum(allocated) FROM a GROUP BY state, city, product_class
UNION ALL SELECT 'external_class', NULL, NULL, external_seller, product_class, NULL, count(DISTINCT receivable_id),
       count(DISTINCT invoice_id), sum(allocated) FROM a GROUP BY external_seller, product_class
UNION ALL SELECT 'internal_class', NULL, NULL, internal_seller, product_class, NULL, count(DISTINCT receivable_id),
       count(DISTINCT invoice_id), sum(allocated) FROM a GROUP BY internal_seller, product_class"""

LEDGER_RECONCILIATION_SQL = f"""
WITH l AS ({RECEIVABLES_LEDGER_SQL}),
rep AS (SELECT product_class, count(*) AS ir, count(DISTINCT invoice_id) AS nr, CAST(sum(amount_due) AS DOUBLE) AS dr,
               CAST(sum(amount_paid) AS DOUBLE) AS rr FROM l GROUP BY product_class),
ctl AS ({RECEIVABLES_CONTROL_TOTALS_SQL}),
j AS (SELECT coalesce(rep.product_class, ctl.product_class) AS product_class, coalesce(ir, 0) AS ir,
             coalesce(ctl.instalments, 0) AS ic, coalesce(nr, 0) AS nr, coalesce(ctl.invoices, 0) AS nc,
             coalesce(dr, 0) AS dr, coalesce(ctl.amount_due, 0) AS dc, coalesce(rr, 0) AS rr,
             coalesce(ctl.amount_received, 0) AS rc
      FROM rep FULL JOIN ctl ON ctl.product_class = rep.product_class),
u AS (SELECT * FROM j UNION ALL
      SELECT 'TOTAL', sum(ir), sum(ic), sum(nr), sum(nc), sum(dr), sum(dc), sum(rr), sum(rc) FROM j)
SELECT product_class, CAST(ir AS BIGINT) AS instalments_report, CAST(ic AS BIGINT) AS instalments_control,
       CAST(nr AS BIGINT) AS invoices_report, CAST(nc AS BIGINT) AS invoices_control,
       round(dr, 2) AS due_report, round(dc, 2) AS due_control, round(round(dr, 2) - round(dc, 2), 2) AS due_diff,
       round(rr, 2) AS received_report, round(rc, 2) AS received_control,
       round(round(rr, 2) - round(rc, 2), 2) AS received_diff,
       CASE WHEN ir = ic AND nr = nc AND abs(round(round(dr, 2) - round(dc, 2), 2)) <= 0.01 + 1e-9
                 AND abs(round(round(rr, 2) - round(rc, 2), 2)) <= 0.01 + 1e-9 THEN 'OK' ELSE 'DIVERGENT' END AS status
FROM u"""


def run_invoice_sellers(spark: SparkSession, root: str) -> DataFrame:
    return invoice_sellers(Tables(spark, root))


def run_invoice_settlement(spark: SparkSession, root: str) -> DataFrame:
    return invoice_settlement(Tables(spark, root))


def run_invoice_product_mix(spark: SparkSession, root: str) -> DataFrame:
    return invoice_product_mix(Tables(spark, root))


def run_receivables_ledger(spark: SparkSession, root: str) -> DataFrame:
    return receivables_ledger(Tables(spark, root), D.PERIOD_START, D.PERIOD_END)


def run_receivables_control_totals(spark: SparkSession, root: str) -> DataFrame:
    return receivables_control_totals(Tables(spark, root), D.PERIOD_START, D.PERIOD_END)


def run_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return ledger_reconciliation(Tables(spark, root), D.PERIOD_START, D.PERIOD_END)


def run_payment_allocation(spark: SparkSession, root: str) -> DataFrame:
    return payment_allocation(Tables(spark, root), D.PAID_MONTH, D.PAID_YEAR)


def run_payment_summaries(spark: SparkSession, root: str) -> DataFrame:
    return payment_summaries(payment_allocation(Tables(spark, root), D.PAID_MONTH, D.PAID_YEAR))
