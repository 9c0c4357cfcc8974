"""Hand-computed cases for the business rules, on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace.functions.text import normalize_text, quote_reference, region_states
from millrace.operators.abc import abc_classify
from millrace.operators.forecast import seasonal_trend_fit
from millrace.operators.population import sale_lines, with_stored_sales
from millrace.plans import alerts, backlog, commercial, fiscal, inventory, receivables, salaries, trends
from millrace.sources.schemas import SCHEMAS
from millrace.sources.tables import Tables

AS_OF = date(2026, 3, 10)


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    out = []
    for r in rows:
        vals = []
        for f in schema.fields:
            v = r.get(f.name)
            if v is not None and f.dataType.typeName() == "decimal":
                v = Decimal(str(v))
            vals.append(v)
        out.append(tuple(vals))
    return spark.createDataFrame(out, schema)


def tables(spark, **frames):
    base = {name: frame(spark, name, []) for name in SCHEMAS}
    base.update({k: frame(spark, k, v) for k, v in frames.items()})
    return Tables(spark, "/nonexistent", base)


def line(item_id, order_id=1, **kw):
    row = dict(item_id=item_id, order_id=order_id, status="V", sale_type_id=1, material="3000000001",
               split_flag="N", qty=1, qty_invoiced=0, unit_price=100, total=100)
    row.update(kw)
    return row


def order(order_id=1, customer_id=1, **kw):
    row = dict(order_id=order_id, customer_id=customer_id, seller_id=1, status="V",
               ordered_at=datetime(2026, 3, 2, 10, 30))
    row.update(kw)
    return row


def test_valid_sales_keeps_only_the_clean_line(spark):
    lines = [
        line(1, status="C"), line(2, sale_type_id=7), line(3, material="8000000001"), line(4, split_flag="S"),
        line(5, split_flag=None), line(6, order_id=2), line(7, order_id=3), line(8, status=None),
        line(9, order_id=4), line(9, order_id=4),
    ]
    t = tables(
        spark,
        sales_order_item=lines,
        sales_order=[order(1), order(2, status="C"), order(3, customer_id=2), order(4, customer_id=3)],
        party=[dict(party_id=1, state="SP"), dict(party_id=2, state="EX"), dict(party_id=3, state=None)],
        seller=[dict(seller_id=1, name="ANA")],
    )
    got = sorted(r["item_id"] for r in trends.sale_lines(t).collect())
    assert got == [9]


def test_sale_lines_of_one_status_come_once(spark):
    lines = [line(1), line(2, status="L"), line(3, status="L"), line(3, status="L"), line(4, status=None)]
    t = tables(spark, sales_order_item=lines, sales_order=[order(1)])
    for source in (t, with_stored_sales(t)):
        assert sorted(r["item_id"] for r in sale_lines(source, only=F.col("status") == "L").collect()) == [2, 3]


def test_alerts_read_only_due_orders_and_released_lines(spark, tmp_path, capsys):
    for name in ("sales_order", "sales_order_item", "party", "quote", "invoice", "invoice_item"):
        frame(spark, name, []).write.parquet(str(tmp_path / f"{name}.parquet"))
    alerts.daily_alerts(Tables(spark, str(tmp_path)), AS_OF).explain("formatted")
    pushed = [x for x in capsys.readouterr().out.splitlines() if x.startswith("PushedFilters")]
    assert any("EqualTo(status,L)" in x for x in pushed)
    assert any("GreaterThanOrEqual(delivery_at," in x for x in pushed)


def test_abc_classes(spark):
    for values, expected in (([80, 15, 5], ["A", "B", "C"]), ([90, 10], ["B", "C"])):
        df = spark.createDataFrame([(i, Decimal(v)) for i, v in enumerate(values)], "k int, v decimal(18,4)")
        out = abc_classify(df, "v", [F.col("v").desc(), F.col("k")]).orderBy("rank").collect()
        assert [r["class"] for r in out] == expected
        assert out[-1]["cumulative_pct"] == pytest.approx(100.0)


def test_retention_counts_and_rates(spark):
    def o(oid, cust, year):
        return order(oid, cust, ordered_at=datetime(year, 5, 1))

    orders = [o(1, 1, 2024), o(2, 2, 2024), o(3, 3, 2024), o(4, 2, 2025), o(5, 3, 2025), o(6, 4, 2025)]
    t = tables(spark, sales_order=orders, sales_order_item=[line(i, i) for i in range(1, 7)],
               party=[dict(party_id=i, state="SP") for i in range(1, 5)])
    row = trends.retention_summary(t, 2025).collect()[0]
    assert (row["new"], row["retained"], row["lost"]) == (1, 2, 1)
    assert (row["retention_pct"], row["churn_pct"]) == (66.7, 33.3)


def _backlog_tables(spark, lines):
    return tables(spark, sales_order_item=lines, sales_order=[order(1)], party=[dict(party_id=1, name="X")],
                  seller=[dict(seller_id=1, name="ANA")])


def test_deadline_lights(spark):
    due = [AS_OF + timedelta(days=d) for d in (-1, 0, 7, 8)]
    lines = [line(i + 1, due_at=datetime.combine(d, datetime.min.time())) for i, d in enumerate(due)]
    lines.append(line(5, due_at=None))
    got = {r["item_id"]: r["light"] for r in backlog.backlog(_backlog_tables(spark, lines), AS_OF).collect()}
    assert got == {1: "late", 2: "urgent", 3: "urgent", 4: "on_time", 5: "none"}


def test_awaiting_invoice_urgency(spark):
    ago = [4, 5, 9, 10]
    lines = [line(i + 1, status="L", released_at=datetime.combine(AS_OF - timedelta(days=d), datetime.min.time()))
             for i, d in enumerate(ago)]
    lines.append(line(5, status="L", released_at=None))
    got = {r["item_id"]: r["urgency"] for r in
           backlog.awaiting_invoice(_backlog_tables(spark, lines), AS_OF).collect()}
    assert got == {1: "recent", 2: "attention", 3: "attention", 4: "critical", 5: "unknown"}


def test_action_queue_ranks_long_waiting_first(spark):
    late = datetime.combine(AS_OF - timedelta(days=3), datetime.min.time())
    lines = [
        line(1, status="L", due_at=late, released_at=datetime.combine(AS_OF - timedelta(days=9), datetime.min.time())),
        line(2, status="L", due_at=late, released_at=datetime.combine(AS_OF - timedelta(days=10), datetime.min.time())),
    ]
    rows = backlog.action_queue(_backlog_tables(spark, lines), AS_OF).orderBy("rank").collect()
    assert [(r["item_id"], r["rank"], r["priority"]) for r in rows] == [(2, 1, 1), (1, 2, 2)]


def test_month_to_date_run_rate(spark):
    as_of = date(2026, 4, 10)
    t = tables(spark, sales_order=[order(1, ordered_at=datetime(2026, 4, 3))],
               sales_order_item=[line(1, total=1000)], party=[dict(party_id=1, state="SP")])
    r = commercial.month_to_date(t, as_of, {2026: 4000.0}).collect()[0]
    assert (r["run_rate"], r["projection"], r["gap"], r["attainment_pct"]) == (100.0, 3000.0, 1000.0, 75.0)


def test_quote_funnel_rates(spark):
    created = datetime(2026, 2, 10)
    quotes = [dict(quote_id=i + 1, branch=1, status=s, created_at=created, quoted=100)
              for i, s in enumerate(["E", "E", "P", "A", None])]
    t = tables(spark, quote=quotes)
    s = commercial.CommercialSettings(rules=spark.createDataFrame([], "state string, representative string, "
                                                                       "valid_from date"))
    r = commercial.quote_funnel(t, AS_OF, s).collect()[0]
    assert (r["won"], r["lost"], r["open"]) == (2, 1, 2)
    assert r["win_rate_pct"] == pytest.approx(40.0)
    assert r["decided_win_rate_pct"] == pytest.approx(66.6667, abs=1e-3)


def test_settlement_pending_with_one_open(spark):
    rows = [dict(receivable_id=i, invoice_id=1, due_at=datetime(2025, i, 1),
                 paid_at=datetime(2025, i, 2) if i < 8 else None) for i in range(1, 9)]
    r = receivables.invoice_settlement(tables(spark, receivable=rows)).collect()[0]
    assert (r["settlement"], r["open"], r["instalments"]) == ("pending", 1, 8)


def test_payment_allocation_by_line_value(spark):
    t = tables(
        spark,
        invoice=[dict(invoice_id=1, status="A", customer_id=1)],
        invoice_item=[dict(invoice_item_id=1, invoice_id=1, material="3000000001", total=300),
                      dict(invoice_item_id=2, invoice_id=1, material="8000000001", total=100)],
        receivable=[dict(receivable_id=1, invoice_id=1, paid_at=datetime(2025, 6, 5), amount_paid=100)],
        party=[dict(party_id=1, state="SP")],
    )
    got = {r["product_class"]: r["allocated"] for r in receivables.payment_allocation(t, 6, 2025).collect()}
    assert got == {"part": 75.0, "unit": 25.0}


def test_net_revenue_with_no_returns(spark):
    ledger = spark.createDataFrame([("S", 500.0)], "kind string, total double")
    got = {r["kind"]: r["total"] for r in fiscal.net_revenue_of(ledger).collect()}
    assert got == {"S": 500.0, "D": 0.0, "NET": 500.0}


def test_forecast_continues_the_trend(spark):
    series = spark.createDataFrame([("k", t, t % 12 + 1, 100.0 + 10 * t) for t in range(24)],
                                   "key string, t int, m int, y double")
    for target_t, expected in ((24, 340.0), (0, 100.0)):
        targets = spark.createDataFrame([("k", target_t, 1)], "key string, target_t int, target_m int")
        r = seasonal_trend_fit(series, targets).collect()[0]
        assert r["forecast"] == pytest.approx(expected)
        assert r["residual_sd"] == pytest.approx(0.0, abs=1e-9)


def test_forecast_is_null_when_no_month_repeats(spark):
    series = spark.createDataFrame([("k", t, t + 1, float(t)) for t in range(6)], "key string, t int, m int, y double")
    targets = spark.createDataFrame([("k", 6, 7)], "key string, target_t int, target_m int")
    assert seasonal_trend_fit(series, targets).collect()[0]["forecast"] is None


def _sheet(spark, rows):
    return frame(spark, "stock_minimum", rows)


def test_replenishment_cover_and_priority(spark):
    as_of = date(2026, 6, 30)
    t = tables(
        spark,
        stock_minimum=[dict(row_no=1, material=" 3000000001 ", description="ROTOR X", minimum="20")],
        stock=[dict(branch=1, material="3000000001", stock_type="AL", qty=15)],
        sales_order=[order(1, ordered_at=datetime(2026, 5, 1))],
        sales_order_item=[line(1, qty=90, material="3000000001")],
        party=[dict(party_id=1, state="SP")],
    )
    r = inventory.replenishment(t, as_of, days=90).collect()[0]
    assert (r["daily_use"], r["cover_days"], r["gap"], r["priority"]) == (1.0, 15.0, 5.0, "high")


def test_suggested_minimum(spark):
    as_of = date(2026, 6, 30)
    t = tables(
        spark,
        stock_minimum=[dict(row_no=1, material="3000000001", description="estator y", minimum="5")],
        stock=[dict(branch=1, material="3000000001", stock_type="AL", qty=12)],
        sales_order=[order(1, ordered_at=datetime(2026, 1, 5)), order(2, ordered_at=datetime(2026, 3, 5))],
        sales_order_item=[line(1, 1, qty=10), line(2, 2, qty=20)],
        party=[dict(party_id=1, state="SP")],
    )
    r = inventory.suggested_minimums(t, as_of, months=24, cover=2.0).collect()[0]
    assert (r["mean_monthly"], r["suggested"], r["gap"], r["priority"], r["class"]) == (
        15.0, 30.0, 18.0, "high", "ESTATOR")


def test_salary_alerts(spark):
    events = spark.createDataFrame(
        [(i, 1, 1, datetime(2025, i, 1), "A", "R", Decimal(s), None) for i, s in ((1, 1000), (2, 1300), (3, 1200))],
        "event_id long, contract_id long, employee_id long, event_at timestamp_ntz, status string, reason string, "
        "salary1 decimal(18,4), salary2 decimal(18,4)",
    )
    contract = spark.createDataFrame([(1, 1, "D", "S")], "contract_id long, employee_id long, department string, "
                                                         "sector string")
    employee = spark.createDataFrame([(1, "E")], "employee_id long, name string")
    hr = salaries.HrTables(employee, contract, events)
    got = sorted((r["event_id"], r["alert"], round(r["change_pct"], 2)) for r in salaries.salary_alerts(hr).collect())
    assert got == [(2, "outlier", 30.0), (3, "cut", -7.69)]


def test_reconciliation_tolerance(spark):
    def totals(due):
        return spark.createDataFrame([("part", 1, 1, due, 10.0)], "product_class string, instalments long, "
                                     "invoices long, amount_due double, amount_received double")

    for diff, status in ((0.01, "OK"), (0.02, "DIVERGENT")):
        rows = receivables.reconcile(totals(100.0 + diff), totals(100.0)).collect()
        assert {r["product_class"]: r["status"] for r in rows} == {"part": status, "TOTAL": status}


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("  são   paulo ", "sp, rj e Nordeste", None, "123", 7),
         (None, "todas as regiões", " 9 ", " 00042 ", None),
         ("x", "MG / ES / XX", "", "ABC", 3)],
        "t string, region string, internal string, number string, seq int",
    )
    rows = df.select(
        normalize_text(F.col("t")).alias("n"), normalize_text(F.col("t"), True).alias("f"),
        region_states(F.col("region")).alias("s"),
        quote_reference(F.col("internal"), F.col("number"), F.col("seq")).alias("q"),
    ).collect()
    assert [r["n"] for r in rows] == ["SÃO PAULO", "", "X"]
    assert rows[0]["f"] == "SAO PAULO"
    assert [r["s"] for r in rows] == [["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"], ["*"], ["ES", "MG"]]
    assert [r["q"] for r in rows] == ["123.00007", "9", "ABC"]


def test_saved_filter_lists_pass_only_listed_values(spark):
    saved = spark.createDataFrame(
        [(7, 6959, "NF"), (7, 6965, "A"), (7, 6962, "SP"), (7, 6963, "3000000001"), (7, 6963, "3000000001"),
         (7, 6958, "5101"), (7, 6966, "5202"), (8, 6959, "ND")],
        "user_id int, filter_id int, value string",
    )
    lists = fiscal.saved_filter_lists(saved, 7)
    t = tables(
        spark,
        invoice=[dict(invoice_id=1, number=10, status="A", doc_type="NF", customer_id=1,
                      issued_at=datetime(2025, 3, 1))],
        invoice_item=[dict(invoice_item_id=1, invoice_id=1, material="3000000001", cfop="5101", total=500),
                      dict(invoice_item_id=2, invoice_id=1, material="3000000002", cfop="5101", total=70),
                      dict(invoice_item_id=3, invoice_id=1, material="3000000001", cfop="5202", total=20)],
        party=[dict(party_id=1, state="SP")],
    )
    got = {r["kind"]: r["total"] for r in fiscal.net_revenue(t, date(2025, 3, 1), date(2025, 3, 31), lists).collect()}
    assert got == {"S": 500.0, "D": 20.0, "NET": 480.0}


def test_query_and_preview(spark):
    t = tables(spark, party=[dict(party_id=i, state="SP" if i % 2 else "RJ") for i in range(1, 6)])
    got = t.query("SELECT count(*) AS n FROM party WHERE state = :st", {"st": "SP"}).collect()[0]["n"]
    assert got == 3
    assert t.preview("party", 2).count() == 2


def test_territory_rules_cut_off_and_excluded_cities(spark):
    from millrace.operators.territory import assign_territory

    rules = spark.createDataFrame(
        [("SP", "REP A", None), ("MG", "REP B", date(2025, 7, 1))], "state string, representative string, valid_from date")
    excluded = spark.createDataFrame([("mg", " belo   horizonte ")], "state string, city string")
    rows = spark.createDataFrame(
        [(1, " sp", "Santos", datetime(2025, 1, 1)), (2, "MG", "Uberaba", datetime(2025, 6, 30)),
         (3, "MG", "Uberaba", datetime(2025, 7, 1)), (4, "MG", "Uberaba", None),
         (5, "MG", "BELO HORIZONTE", datetime(2025, 8, 1)), (6, None, None, datetime(2025, 8, 1))],
        "id int, state string, city string, at timestamp_ntz",
    )
    out = assign_territory(rows, F.col("state"), F.col("city"), F.col("at"), rules, excluded, "CASA")
    got = {r["id"]: (r["representative"], r["excluded_city"]) for r in out.collect()}
    assert got == {1: ("REP A", False), 2: ("CASA", False), 3: ("REP B", False), 4: ("CASA", False),
                   5: ("CASA", True), 6: ("CASA", False)}


def test_invoice_product_mix_classes(spark):
    items = [dict(invoice_item_id=i, invoice_id=inv, material=m) for i, (inv, m) in enumerate(
        [(1, "3000000001"), (1, "8000000001"), (2, "8000000002"), (3, "3000000003"), (4, None), (5, None),
         (5, "3000000004")])]
    got = {r["invoice_id"]: r["product_class"] for r in
           receivables.invoice_product_mix(tables(spark, invoice_item=items)).collect()}
    assert got == {1: "both", 2: "unit", 3: "part", 4: "unclassified", 5: "part"}


def test_conform_matches_headers_and_fails_on_missing_columns(spark):
    from millrace.sources.tables import conform

    src = spark.createDataFrame([("7", " SP ", "Ana")], "PARTY_ID string, State string, NAME string")
    src = src.withColumn("trade_name", F.lit(None)).withColumn("tax_id", F.lit(None)).withColumn("City", F.lit("X"))
    row = conform(src, "party").collect()[0]
    assert (row["party_id"], row["state"], row["city"]) == (7, " SP ", "X")
    with pytest.raises(ValueError):
        conform(src.drop("City"), "party")


def test_constraint_check_reports_sorted_examples(spark):
    from millrace.plans.quality import check_constraints

    rows = [(i % 12, s) for i, s in enumerate(["A", "R", None, "X", "A", "Y"] * 3)]
    df = spark.createDataFrame(rows, "id int, status string")
    got = {r["check"]: r for r in check_constraints(df, ["id"], {"status": ["A", "R", None]}).collect()}
    assert got["duplicate_key"]["violations"] == 6
    assert got["duplicate_key"]["examples"] == ["0", "1", "2", "3", "4", "5"]
    assert (got["domain:status"]["violations"], got["domain:status"]["examples"]) == (6, ["X", "X", "X", "Y", "Y", "Y"])
    assert not got["domain:status"]["ok"]
