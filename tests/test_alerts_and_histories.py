"""Aging, alerts and histories against their reference SQL."""

import pytest

from compare import assert_same
from millrace.plans import aging, alerts, histories

CASES = [
    (aging.run_receivables_aging_report, aging.RECEIVABLES_AGING_SQL),
    (alerts.run_daily_alerts_report, alerts.DAILY_ALERTS_SQL),
    (alerts.run_customer_risk_report, alerts.CUSTOMERS_AT_RISK_SQL),
    (histories.run_invoicing_queue_history, histories.INVOICING_QUEUE_HISTORY_SQL),
    (histories.run_stock_movement_balance, histories.STOCK_MOVEMENT_BALANCE_SQL),
    (histories.run_order_routing_lag, histories.ORDER_ROUTING_LAG_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, run, sql):
    assert assert_same(run(spark, sf001), duck001, sql) > 0
