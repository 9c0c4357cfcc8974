"""The sales populations every sales, trend, margin and KPI report starts from.

A line counts as a real part sale when its order is not cancelled, the line is not cancelled, its sale type is a
sale, its material is a part (not a complete pump), it is not a split parent, and the customer is domestic.

Scale notes: the line table is the largest input. Filters are row-wise and reach the scan; the join to order headers
shuffles lines by `order_id` (or broadcasts the headers when adaptive execution measures them small). Identical
copies of a line are removed *after* that join with a key of (order_id, item_id): the hash partitioning on
`order_id` already satisfies that grouping, so removing copies costs no second shuffle of the line table.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import in_period
from millrace.functions.text import contains_any
from millrace.session import scratch_path
from millrace.sources.tables import Tables

# Sale-type codes that are not sales (transfers, samples, returns, consignment and similar).
NON_SALE_TYPES = (5, 6, 7, 8, 9, 11, 12, 15, 16, 17, 18, 19, 21, 23, 24, 26, 53, 65)
STORED_SALES = "sales_population"  # the table set's name for the population written by with_stored_sales
# The one code that reports treat three ways: dropped by line, kept, or dropped with its whole order.
TYPE_23 = 23


@dataclass(frozen=True)
class SalesPolicy:
    """Business constants of the sales population."""

    excluded_sale_types: tuple[int, ...] = NON_SALE_TYPES
    unit_prefix: str = "8"
    foreign_state: str = "EX"
    cancelled: str = "C"
    split_parent: str = "S"
    # How sale type 23 is treated: 'line' drops such lines, 'keep' keeps them, 'order' drops whole orders having one.
    type_23: str = "line"

    def with_type_23(self, mode: str) -> "SalesPolicy":
        return replace(self, type_23=mode)

    @property
    def line_excluded_types(self) -> tuple[int, ...]:
        if self.type_23 == "line":
            return self.excluded_sale_types
        return tuple(t for t in self.excluded_sale_types if t != TYPE_23)


DEFAULT_POLICY = SalesPolicy()
KEEP_TYPE_23 = DEFAULT_POLICY.with_type_23("keep")
ORDER_TYPE_23 = DEFAULT_POLICY.with_type_23("order")


def order_headers(t: Tables) -> DataFrame:
    """Order header columns under names that do not clash with line columns."""
    o = t.sales_order
    return o.select(
        "order_id", "customer_id", "seller_id", "quote_id",
        F.col("status").alias("order_status"), "internal_no", "customer_po",
        "ordered_at", "delivery_at", "status_at",
        "gross", F.col("discount").alias("order_discount"), F.col("total").alias("order_total"),
        "commission", "commission_pct",
    )


def foreign_customers(t: Tables, policy: SalesPolicy = DEFAULT_POLICY) -> DataFrame:
    """Ids of customers whose stored state is exactly the foreign marker."""
    return t.party.filter(F.col("state") == policy.foreign_state).select(F.col("party_id").alias("customer_id"))


def domestic(df: DataFrame, t: Tables, policy: SalesPolicy = DEFAULT_POLICY, key: str = "customer_id") -> DataFrame:
    """Drop rows whose customer is foreign; an unknown customer or a NULL state is kept."""
    foreign = foreign_customers(t, policy).withColumnRenamed("customer_id", key)
    return df.join(foreign, key, "left_anti")


def line_tests(policy: SalesPolicy = DEFAULT_POLICY, prefix: str = ""):
    """Row-wise tests of a line: status, sale type, material, split flag. NULL in any operand fails."""
    def c(name: str):
        return F.col(prefix + name)

    return (
        (c("status") != policy.cancelled)
        & (~c("sale_type_id").isin(*policy.line_excluded_types))
        & (~c("material").startswith(policy.unit_prefix))
        & (c("split_flag") != policy.split_parent)
    )


def product_line_tests(policy: SalesPolicy = DEFAULT_POLICY):
    """Line tests without the line status: sale type, material and split flag."""
    return (
        (~F.col("sale_type_id").isin(*policy.line_excluded_types))
        & (~F.col("material").startswith(policy.unit_prefix))
        & (F.col("split_flag") != policy.split_parent)
    )


def sale_lines(
    t: Tables,
    start: date | str | None = None,
    end: date | str | None = None,
    policy: SalesPolicy = DEFAULT_POLICY,
    only: Column | None = None,
) -> DataFrame:
    """Valid part-sale lines joined to their order header, one row per item_id.

    `start`/`end` are inclusive dates on the order's `ordered_at` (half-open on timestamps). Columns: every line
    column plus the header columns of `order_headers`. `only` keeps the lines for which it holds; unlike a filter on
    the result it applies before copies are removed, so that no task holds lines that the report drops anyway.
    """
    base = sales_base(t, policy, only)
    if start is not None or end is not None:
        base = base.filter(in_period("ordered_at", start, end))
    return base


def sales_base(t: Tables, policy: SalesPolicy = DEFAULT_POLICY, only: Column | None = None) -> DataFrame:
    """The population over all dates, or the copy that `with_stored_sales` wrote.

    `ordered_at` is part of the copy-removal key (it depends on `order_id` alone), which lets a period filter on
    it move below the aggregate and reach the order scan.
    """
    stored = t.stored(STORED_SALES)
    if stored is not None and policy in (DEFAULT_POLICY, KEEP_TYPE_23):
        stored = stored if only is None else stored.filter(only)
        return stored if policy == KEEP_TYPE_23 else stored.filter(F.col("sale_type_id") != TYPE_23)
    headers = order_headers(t).filter(F.col("order_status") != policy.cancelled)
    headers = domestic(headers, t, policy)
    lines = t.sales_order_item.filter(line_tests(policy))
    joined = lines.join(headers, "order_id", "inner")
    if policy.type_23 == "order":
        # Drop every line of an order that has any type-23 line anywhere in the extract.
        orders_23 = t.sales_order_item.filter(F.col("sale_type_id") == TYPE_23).select("order_id")
        joined = joined.join(orders_23, "order_id", "left_anti")
    if only is not None:
        joined = joined.filter(only)
    return joined.dropDuplicates(["order_id", "item_id", "ordered_at"])


def with_stored_sales(t: Tables, start: date | None = None, end: date | None = None, only: Column | None = None) -> Tables:
    """The tables with the sales population of [start, end] computed once and written to the shared folder.

    A job whose reports all start from the population joins lines to orders once instead of once per report. Its reports
    must not look beyond the given dates and the lines for which `only` holds. Both treatments of sale type 23 by line read the copy.
    """
    path = scratch_path(t.spark, "sales-population")
    lines = sale_lines(t, start, end, KEEP_TYPE_23)
    (lines if only is None else lines.filter(only)).write.parquet(path)
    return t.with_tables(**{STORED_SALES: t.spark.read.parquet(path)})


def valid_sales(t: Tables, start=None, end=None, policy: SalesPolicy = DEFAULT_POLICY) -> DataFrame:
    """The core population with the columns reports share."""
    return sale_lines(t, start, end, policy).select(
        "item_id", "order_id", "customer_id", "seller_id", "ordered_at", "material", "qty", "unit_price", "total"
    )


def excluded_customers(t: Tables, patterns: list[str] | None) -> DataFrame | None:
    """Customers whose legal or trade name contains any non-blank pattern (case-insensitive); None if no pattern."""
    cleaned = [p for p in (patterns or []) if p is not None and p.strip()]
    if not cleaned:
        return None
    p = t.party
    return p.filter(contains_any(F.col("name"), cleaned) | contains_any(F.col("trade_name"), cleaned)).select(
        F.col("party_id").alias("customer_id")
    )


def exclude_customers(df: DataFrame, t: Tables, patterns: list[str] | None, key: str = "customer_id") -> DataFrame:
    """Drop rows (orders, quotes, lines) of customers matched by `excluded_customers`; unknown customers stay."""
    excluded = excluded_customers(t, patterns)
    if excluded is None:
        return df
    return df.join(excluded.withColumnRenamed("customer_id", key), key, "left_anti")
