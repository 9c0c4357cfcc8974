"""Declared schemas of the ERP extract.

Every source table is read with its schema stated here, never inferred, so that
digit-only codes (materials, quote numbers) stay text and money stays decimal.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DEC = T.DecimalType(18, 4)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "party": _schema(
        ("party_id", LONG), ("name", STR), ("trade_name", STR), ("tax_id", STR), ("city", STR), ("state", STR)
    ),
    "seller": _schema(
        ("seller_id", LONG), ("name", STR), ("kind", STR), ("active", STR), ("state", STR), ("billing_state", STR)
    ),
    "sales_order": _schema(
        ("order_id", LONG), ("customer_id", LONG), ("seller_id", LONG), ("quote_id", LONG),
        ("status", STR), ("internal_no", STR), ("customer_po", STR),
        ("ordered_at", TS), ("delivery_at", TS), ("status_at", TS),
        ("gross", DEC), ("discount", DEC), ("total", DEC), ("commission", DEC), ("commission_pct", DEC),
    ),
    "sales_order_item": _schema(
        ("item_id", LONG), ("order_id", LONG), ("parent_item_id", LONG), ("invoice_item_id", LONG),
        ("seq", INT), ("sale_type_id", INT),
        ("material", STR), ("description", STR), ("uom", STR), ("status", STR), ("split_flag", STR),
        ("qty", DEC), ("qty_invoiced", DEC), ("unit_price", DEC), ("unit_cost", DEC), ("total", DEC),
        ("unit_discount", DEC), ("discount_pct", DEC),
        ("due_at", TS), ("original_due_at", TS), ("customer_due_at", TS), ("released_at", TS),
    ),
    "order_seller": _schema(("order_id", LONG), ("seller_id", LONG), ("principal", STR)),
    "quote": _schema(
        ("quote_id", LONG), ("customer_id", LONG), ("seller_id", LONG), ("order_id", LONG),
        ("branch", INT), ("seq", INT), ("number", STR), ("status", STR), ("description", STR),
        ("created_at", TS), ("valid_until", TS), ("quoted", DEC), ("effective", DEC),
    ),
    "invoice": _schema(
        ("invoice_id", LONG), ("number", LONG), ("order_id", LONG), ("customer_id", LONG), ("seller_id", LONG),
        ("status", STR), ("doc_type", STR), ("issued_at", TS), ("shipped_at", TS),
        ("goods", DEC), ("ipi", DEC), ("icms", DEC), ("net", DEC), ("total", DEC),
    ),
    "invoice_item": _schema(
        ("invoice_item_id", LONG), ("invoice_id", LONG), ("item_id", LONG), ("material", STR), ("cfop", STR),
        ("total", DEC), ("icms", DEC), ("ipi", DEC), ("ipi_returned", DEC), ("icms_subst", DEC),
        ("pis", DEC), ("cofins", DEC),
    ),
    "receivable": _schema(
        ("receivable_id", LONG), ("invoice_id", LONG), ("branch", INT), ("seq", INT),
        ("document_no", STR), ("status", STR),
        ("issued_at", TS), ("due_at", TS), ("paid_at", TS), ("cancelled_at", TS),
        ("amount_due", DEC), ("amount_paid", DEC), ("discount", DEC), ("commission_base", DEC),
    ),
    "stock": _schema(("branch", INT), ("lot", LONG), ("material", STR), ("stock_type", STR), ("qty", DEC)),
    "stock_movement": _schema(
        ("movement_id", LONG), ("event", INT), ("material", STR), ("status", STR), ("moved_at", TS),
        ("qty", DEC), ("total", DEC),
    ),
    "stock_minimum": _schema(
        ("row_no", INT), ("material", STR), ("description", STR), ("uom", STR), ("minimum", STR)
    ),
    "invoice_order_link": _schema(("invoice_id", LONG), ("order_id", LONG)),
}

# Tables whose rows may arrive more than once as identical copies, with the key that identifies a copy.
COPY_KEYS: dict[str, list[str]] = {
    "sales_order_item": ["item_id"],
    "stock_movement": ["movement_id"],
}

# Reference tables of fixed size: safe to broadcast regardless of the data volume.
FIXED_SIZE_TABLES = frozenset({"seller", "stock_minimum"})
