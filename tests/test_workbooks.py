"""Whole report jobs: written row counts against reference SQL, rerun idempotence and run history."""

import pytest

from compare import assert_same
from millrace.plans import inventory, receivables, workbooks as W
from millrace.sources.reports import read_report, report_runs

CASES = [
    (W.run_margin_workbook_export, W.MARGIN_WORKBOOK_SQL),
    (W.run_sales_workbook_export, W.SALES_WORKBOOK_SQL),
    (W.run_comparatives_workbook_export, W.COMPARATIVES_WORKBOOK_SQL),
    (W.run_order_count_history_report, W.ORDER_COUNT_HISTORY_SQL),
    (W.run_receivables_ledger_export, receivables.RECEIVABLES_LEDGER_SQL),
    (W.run_paid_receivables_by_state_export, receivables.PAYMENT_ALLOCATION_SQL),
    (W.run_warehouse_minimums_report, inventory.WAREHOUSE_MINIMUMS_SQL),
    (W.run_rotor_stator_minimums_report, inventory.ROTOR_STATOR_MINIMUMS_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, run, sql):
    assert_same(run(spark, sf001), duck001, sql)


def test_rerun_replaces_only_its_own_run(spark, sf001, tmp_path):
    from datetime import date

    from millrace.sources.tables import Tables

    t = Tables(spark, sf001)
    out = str(tmp_path)
    W.comparatives_workbook(t, 2024, out)
    first = {r["table_name"]: r["rows"] for r in W.comparatives_workbook(t, 2025, out).collect()}
    again = {r["table_name"]: r["rows"] for r in W.comparatives_workbook(t, 2025, out).collect()}
    assert first == again
    assert report_runs(spark, out, "comparatives", "abc_customers") == ["2024", "2025"]
    newest = read_report(spark, out, "comparatives", "abc_customers")
    assert newest.count() == first["abc_customers"]
    older = read_report(spark, out, "comparatives", "abc_customers", run="2024")
    assert older.count() > 0


def test_snapshot_export_counts_every_row(spark, sf001):
    row = W.run_table_snapshot_export(spark, sf001).collect()[0]
    from millrace.sources.tables import Tables

    assert row["rows"] == Tables(spark, sf001).sales_order.count()
