"""Receipts, billing, deliveries, stock and income: reference SQL on the test tables, and small examples worked out by hand."""

import os
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from compare import assert_same, duck
from millrace.__main__ import main
from millrace.plans import alerts, cash, commercial, dashboard, deliveries, income, opportunities, stock_use
from millrace.sources.reports import read_report, report_runs
from millrace.sources.schemas import SCHEMAS
from millrace.sources.tables import Tables

CASES = [
    (cash.run_cash_forecast_report, cash.CASH_FORECAST_SQL),
    (cash.run_billing_reconciliation_report, cash.BILLING_RECONCILIATION_SQL),
    (deliveries.run_delivery_performance_report, deliveries.DELIVERY_PERFORMANCE_SQL),
    (deliveries.run_order_to_cash_report, deliveries.ORDER_TO_CASH_SQL),
    (stock_use.run_stock_allocation_report, stock_use.STOCK_ALLOCATION_SQL),
    (stock_use.run_stock_turnover_report, stock_use.STOCK_TURNOVER_SQL),
    (income.run_income_statement_report, income.INCOME_STATEMENT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, run, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(run(spark, root), duck(root), sql)


@pytest.fixture
def made_up(spark):
    """Tables of a few made-up rows; every table that is not given is empty."""
    def tables(**rows):
        frames = {}
        for name, schema in SCHEMAS.items():
            given = [{k: Decimal(v) if "decimal" in schema[k].dataType.simpleString() and v is not None else v for k, v in row.items()}
                     for row in rows.get(name, [])]
            frames[name] = spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in given], schema)
        return Tables(spark, "", frames)
    return tables


PART = {"status": "V", "sale_type_id": 1, "material": "1", "split_flag": "N", "order_id": 1}
ORDER = {"order_id": 1, "status": "V", "customer_id": 1, "seller_id": 1, "ordered_at": datetime(2026, 3, 1, 9)}
PEOPLE = {"party": [{"party_id": 1, "state": "PR"}], "seller": [{"seller_id": 1, "kind": "I"}]}


def test_stock_is_shared_out_by_deadline(made_up):
    lines = [{**PART, "item_id": k, "order_id": order, "qty": qty, "due_at": due} for k, order, qty, due in [
        (1, 2, "1", None), (2, 1, "6", datetime(2026, 3, 5)), (3, 1, "6", datetime(2026, 3, 5)), (4, 3, None, None), (5, 4, "2", datetime(2026, 1, 1))]]
    lines[-1]["material"] = "2"
    t = made_up(sales_order_item=lines, sales_order=[{**ORDER, "order_id": k} for k in range(1, 5)], **PEOPLE,
                stock=[{"branch": 1, "material": "1", "stock_type": "AL", "qty": "7"}, {"branch": 2, "material": "1", "stock_type": "AL", "qty": "3"},
                       {"branch": 1, "material": "2", "stock_type": "AL", "qty": "-4"}, {"branch": 1, "material": "1", "stock_type": "PR", "qty": "99"}])
    found = {r.item_id: (int(r.allocated_qty), int(r.short_qty), r.line_status, r.order_status) for r in stock_use.stock_allocation(t).collect()}
    assert found == {2: (6, 0, "covered", "partial"), 3: (4, 2, "partial", "partial"), 1: (0, 1, "none", "none"),
                     4: (0, 0, "covered", "complete"), 5: (0, 2, "none", "none")}


def test_receipts_shift_by_the_customers_habit(made_up):
    as_of, friday = date(2026, 3, 4), datetime(2026, 3, 6)
    t = made_up(invoice=[{"invoice_id": k, "customer_id": customer, "status": "A"} for k, customer in [(1, 1), (2, 2), (3, None)]], receivable=[
        {"receivable_id": 1, "invoice_id": 1, "due_at": datetime(2026, 1, 1), "paid_at": datetime(2026, 1, 3, 20), "amount_due": "9"},
        {"receivable_id": 2, "invoice_id": 1, "due_at": datetime(2026, 1, 1), "paid_at": datetime(2026, 1, 4), "amount_due": "9"},
        {"receivable_id": 3, "invoice_id": 1, "due_at": friday, "amount_due": "100"},  # 2.5 days late on average: 3
        {"receivable_id": 4, "invoice_id": 3, "due_at": datetime(2026, 2, 28), "amount_due": "7"},
        {"receivable_id": 5, "invoice_id": 2, "due_at": None, "amount_due": "5"}])
    found = {r.week: (r.due_amount, r.expected_amount, r.instalments) for r in cash.cash_forecast(t, as_of).collect()}
    assert found == {None: (12, 12, 2), date(2026, 3, 2): (100, 0, 0), date(2026, 3, 9): (0, 100, 1)}
    nothing = cash.cash_forecast(made_up(), as_of).collect()
    assert {(r.week, r.due_amount, r.instalments) for r in nothing} == {(None, 0, 0), (date(2026, 3, 2), 0, 0)}


def test_billing_differences_above_a_cent(made_up, tmp_path):
    day = datetime(2026, 3, 1)
    t = made_up(invoice=[{"invoice_id": k, "status": "A", "issued_at": day, "goods": "100", "total": "100"} for k in (1, 2)],
                receivable=[{"receivable_id": k, "invoice_id": k, "amount_due": "100"} for k in (1, 2)],
                invoice_item=[{"invoice_item_id": 10 * k + j, "invoice_id": k, "item_id": j, "total": total}
                              for k, last in ((1, "39.99"), (2, "39.98")) for j, total in ((1, "60"), (2, last))],
                sales_order_item=[{"item_id": 1, "total": "60"}, {"item_id": 1, "total": "60"}])
    found = cash.billing_reconciliation_report(t, day.date(), day.date(), str(tmp_path)).collect()
    assert [(r.invoice_id, r.check_name, r.difference) for r in found] == [(2, "lines", Decimal("-0.0200"))]
    summary = {r.check_name: (r.agree, r.differ) for r in read_report(t.spark, str(tmp_path), "billing_reconciliation", "summary").collect()}
    assert summary == {"lines": (1, 1), "order": (2, 0), "receivable": (2, 0)}


def test_days_from_quote_to_cash_and_punctuality(made_up):
    billed = {"invoice_item_id": 5, "item_id": 1}
    t = made_up(sales_order=[{**ORDER, "quote_id": 1}, {**ORDER, "order_id": 2}], quote=[{"quote_id": 1, "created_at": datetime(2026, 2, 27)}],
                sales_order_item=[{**PART, "item_id": 1, "invoice_item_id": 5, "due_at": datetime(2026, 3, 10, 8), "original_due_at": datetime(2026, 3, 8)},
                                  {**PART, "item_id": 2, "order_id": 2}], invoice_item=[{**billed, "invoice_id": 1}],
                invoice=[{"invoice_id": 1, "status": "A", "issued_at": datetime(2026, 3, 9), "shipped_at": datetime(2026, 3, 10, 17)}],
                receivable=[{"receivable_id": 1, "invoice_id": 1, "paid_at": datetime(2026, 4, 9)}], **PEOPLE)
    march = date(2026, 3, 1), date(2026, 3, 31)
    assert tuple(deliveries.delivery_performance(t, *march).first()) == ("1", 1, 0, 100.0, None, None, 1, 0, 1, 1)
    month = deliveries.order_to_cash(deliveries.order_steps(t, *march)).first()
    assert tuple(month) == (date(2026, 3, 1), 2, 1, 1, 50.0, 2.0, 8.0, 31.0, 39.0)


def test_quotes_alike_get_the_same_chance(spark, tmp_path):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    rows = opportunities.quote_opportunity_report(t, date(2026, 10, 15), str(tmp_path)).collect()
    open_quotes = sorted((r for r in rows if r["class"] == "open"), key=lambda r: r["rank"])
    assert [r["rank"] for r in open_quotes] == list(range(1, len(open_quotes) + 1))
    assert [r.quote_id for r in open_quotes] == [r.quote_id for r in sorted(open_quotes, key=lambda r: (-r.expected_value, r.quote_id))]
    assert all(0 < r.win_probability < 1 and (r["class"] == "open" or r.quote_id % 5 == 0 and r["rank"] is None) for r in rows)
    quality = read_report(spark, str(tmp_path), "quote_opportunities", "quality").first()
    seller_shares = duck(t.root).sql("""
        WITH q AS (SELECT quote_id, seller_id, CAST(upper(trim(status)) = 'E' AS INTEGER) AS won FROM quote
                   WHERE created_at < '2026-10-16' AND upper(trim(status)) IN ('E', 'P', 'X', 'C')),
        s AS (SELECT seller_id, avg(won) AS p FROM q WHERE quote_id % 5 <> 0 GROUP BY seller_id)
        SELECT avg(-ln(greatest(CASE won WHEN 1 THEN p ELSE 1 - p END, 1e-9))) FROM q JOIN s ON s.seller_id IS NOT DISTINCT FROM q.seller_id
        WHERE quote_id % 5 = 0""").fetchall()[0][0]
    assert quality.quotes > 1000 and abs(quality.mean_probability - quality.won_share) < 0.05 and quality.log_loss < 1.02 * seller_shares
    assert opportunities.quote_opportunities(t.with_tables(quote=t.quote.limit(0)), date(2026, 1, 1)).count() == 0


def test_a_fall_of_exactly_the_limit_is_no_risk(made_up):
    def customer(k, recent):
        orders = [{**ORDER, "order_id": 2 * k + j, "customer_id": k, "ordered_at": datetime(2025 - j, 5, 1)} for j in (0, 1)]
        return orders, [{**PART, "item_id": o["order_id"], "order_id": o["order_id"], "total": total} for o, total in zip(orders, (recent, "0.70"), strict=True)]

    given = [customer(1, "0.49"), customer(2, "0.48")]
    t = made_up(sales_order=[o for orders, _ in given for o in orders], sales_order_item=[i for _, items in given for i in items])
    assert [(r.customer_id, r.falling) for r in alerts.customers_at_risk(t, date(2026, 1, 15)).collect()] == [(2, True)]


def test_dashboard_and_backlog_from_the_command_line(spark, tmp_path, capsys):
    settings = tmp_path / "settings"
    settings.mkdir()
    # Made-up settings.
    (settings / "territories.csv").write_text("state;representative;valid_from\nPR;REP SUL;\nMG;REP MINAS;2024-07-01\n")
    (settings / "targets.csv").write_text("year;target\n2026;1000000\n")
    (settings / "contract_customers.csv").write_text("pattern\nhidro\n")
    common = ["--tables", os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "--out", str(tmp_path / "out"), "--as-of", "2026-10-15", "--master", "local[*]"]
    main(["dashboard", *common, "--settings", str(settings)])
    main(["backlog", *common])
    printed = capsys.readouterr().out
    assert "without_contract" in printed and "lines_in_production" in printed
    assert report_runs(spark, str(tmp_path / "out"), "dashboard/all", "territory_ranking") == ["20261015"]
    with pytest.raises(SystemExit):
        main(["dashboard", *common])


def test_a_failed_dashboard_check_is_a_row_and_a_failing_exit_status(made_up, tmp_path, capsys):
    order = {**ORDER, "order_id": 1, "customer_id": 9, "ordered_at": datetime(2026, 3, 2)}  # no such customer
    t = made_up(sales_order=[order], sales_order_item=[{**PART, "item_id": 1, "order_id": 1, "status": "L", "total": "5"}])
    for name in SCHEMAS:
        t.get(name).write.parquet(str(tmp_path / f"{name}.parquet"))
    (tmp_path / "settings").mkdir()
    with pytest.raises(SystemExit, match="failed: all/sla_queue_matches, without_contract/sla_queue_matches"):
        main(["dashboard_checks", "--tables", str(tmp_path), "--out", str(tmp_path / "out"), "--as-of", "2026-03-10", "--master", "local[*]",
              "--settings", str(tmp_path / "settings")])
    assert capsys.readouterr().out.count("FAIL") == 2


def test_dashboard_copies_hold_every_line_its_datasets_need(spark, made_up, tmp_path):
    # Made up: a customer without an id, one with a contract, missing amounts and dates, a line stored twice, orders just inside
    # and outside the dates that the sales figures look at, and lines invoiced on the day, earlier and never.
    days = [datetime(2023, 12, 31, 23), datetime(2024, 1, 1), datetime(2024, 12, 5), datetime(2025, 12, 31, 23), datetime(2026, 1, 9, 8), None]
    orders = [{**ORDER, "order_id": k, "ordered_at": day, "customer_id": customer}
              for k, (day, customer) in enumerate(((day, customer) for day in days for customer in (1, 2, None)), 1)]
    lines = [{**PART, "item_id": 10 * o["order_id"] + k, "order_id": o["order_id"], "status": status, "total": total, "qty": "2", "unit_price": total,
              "unit_cost": "9", "qty_invoiced": "1", "released_at": day, "invoice_item_id": billed, "sale_type_id": kind}
             for o in orders for k, (status, total, day, billed, kind) in enumerate([
                 ("L", "10", datetime(2026, 1, 9), None, 1), ("F", "20", None, 1, 1), ("F", None, None, 2, 1), ("V", "5", None, 1, 23), ("A", None, None, None, 1)])]
    quotes = [{"quote_id": k, "created_at": datetime(2025, 12, k), "branch": 1, "customer_id": customer, "status": status, "quoted": quoted}
              for k, (customer, status, quoted) in enumerate([(1, "E", "7"), (2, "P", None), (None, None, "3")], 1)]
    t = made_up(sales_order=orders, sales_order_item=[*lines, lines[0]], quote=quotes, seller=PEOPLE["seller"],
                party=[{"party_id": 1, "name": "ONE", "state": "PR"}, {"party_id": 2, "name": "HIDRO TWO", "state": None}],
                invoice=[{"invoice_id": 1, "issued_at": datetime(2026, 1, 9, 7)}, {"invoice_id": 2, "issued_at": datetime(2026, 1, 8), "status": "V"}],
                invoice_item=[{"invoice_item_id": 1, "invoice_id": 1}, {"invoice_item_id": 2, "invoice_id": 2}])
    for name in SCHEMAS:
        t.get(name).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    t, day, out = Tables(spark, str(tmp_path)), date(2026, 1, 9), str(tmp_path / "out")
    settings, _ = commercial.load_settings(spark, str(tmp_path))
    dashboard.commercial_dashboard_refresh(t, day, settings, ["hidro"], out)
    for scenario, patterns in (("all", []), ("without_contract", ["hidro"])):
        plain = dashboard.dashboard_datasets(t, day, replace(settings, exclude=patterns), lambda _, df: df)
        for name, df in plain.items():
            written = read_report(spark, out, f"dashboard/{scenario}", name)
            assert sorted(map(str, written.collect())) == sorted(map(str, df.collect())), (scenario, name)


def test_dashboard_summaries_start_from_stored_datasets(spark, tmp_path):
    t, read = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")), {}

    def store(name, df):
        read[name] = df.inputFiles()
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    summaries = {"backlog": ("backlog_summary", "action_queue"), "territory_growth_yoy": ("top_movers",),
                 "month_quotes": ("quote_funnel", "quote_conversion_by_state", "open_quote_queue")}
    settings, _ = commercial.load_settings(spark, str(tmp_path))
    dashboard.dashboard_datasets(t, date(2026, 10, 15), settings, store, (*summaries, *sum(summaries.values(), ())))
    for source, names in summaries.items():
        for name in names:
            assert read[name] and all(f"/{source}/" in path for path in read[name]), name
