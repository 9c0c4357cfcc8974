"""Sales and trend reports against their reference SQL at sf0.01."""

import pytest

from compare import assert_same
from millrace.plans import sales, trends

CASES = [
    (sales.run_valid_sales, sales.VALID_SALES_SQL),
    (sales.run_sales_lines, sales.SALES_LINES_SQL),
    (sales.run_order_summary, sales.ORDER_SUMMARY_SQL),
    (sales.run_sales_by_seller_month, sales.SALES_BY_SELLER_MONTH_SQL),
    (sales.run_customer_ranking, sales.CUSTOMER_RANKING_SQL),
    (sales.run_top_products, sales.TOP_PRODUCTS_SQL),
    (sales.run_order_quote_origin, sales.ORDER_QUOTE_ORIGIN_SQL),
    (sales.run_invoices_for_orders, sales.INVOICES_FOR_ORDERS_SQL),
    (sales.run_monthly_comparison, sales.MONTHLY_COMPARISON_SQL),
    (sales.run_sales_month_check, sales.SALES_MONTH_CHECK_SQL),
    (sales.run_order_status_ticket, sales.ORDER_STATUS_TICKET_SQL),
    (sales.run_undelivered_lines, sales.UNDELIVERED_LINES_SQL),
    (trends.run_monthly_sales_yoy, trends.MONTHLY_SALES_YOY_SQL),
    (trends.run_abc_customers, trends.ABC_CUSTOMERS_SQL),
    (trends.run_abc_materials, trends.ABC_MATERIALS_SQL),
    (trends.run_customer_retention, trends.CUSTOMER_RETENTION_SQL),
    (trends.run_retention_summary, trends.RETENTION_SUMMARY_SQL),
    (trends.run_seller_ranking_yoy, trends.SELLER_RANKING_YOY_SQL),
    (trends.run_quote_conversion_monthly, trends.QUOTE_CONVERSION_MONTHLY_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, run, sql):
    assert_same(run(spark, sf001), duck001, sql)


def test_retention_laws_hold(spark, sf001):
    r = trends.run_retention_summary(spark, sf001).collect()[0]
    assert r["new"] + r["retained"] == r["customers_current"]
    assert r["retained"] + r["lost"] == r["customers_prior"]


def test_abc_shares_add_up(spark, sf001):
    rows = trends.run_abc_customers(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert abs(rows[-1]["cumulative_pct"] - 100.0) < 0.5
    classes = [r["class"] for r in rows]
    assert classes == sorted(classes)
