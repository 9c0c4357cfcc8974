"""Invoice-grain blocks and receivables reports against their reference SQL at sf0.01."""

import pytest

from compare import assert_same
from millrace.plans import receivables as R

CASES = [
    (R.run_invoice_sellers, R.INVOICE_SELLERS_SQL),
    (R.run_invoice_settlement, R.INVOICE_SETTLEMENT_SQL),
    (R.run_invoice_product_mix, R.INVOICE_PRODUCT_MIX_SQL),
    (R.run_receivables_ledger, R.RECEIVABLES_LEDGER_SQL),
    (R.run_receivables_control_totals, R.RECEIVABLES_CONTROL_TOTALS_SQL),
    (R.run_ledger_reconciliation, R.LEDGER_RECONCILIATION_SQL),
    (R.run_payment_allocation, R.PAYMENT_ALLOCATION_SQL),
    (R.run_payment_summaries, R.PAYMENT_SUMMARIES_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, run, sql):
    assert_same(run(spark, sf001), duck001, sql)


def test_ledger_has_one_row_per_instalment(spark, sf001):
    ledger = R.run_receivables_ledger(spark, sf001)
    assert ledger.count() == ledger.select("receivable_id").distinct().count()


def test_reconciliation_is_ok(spark, sf001):
    rows = R.run_ledger_reconciliation(spark, sf001).collect()
    assert rows and all(r["status"] == "OK" for r in rows)
