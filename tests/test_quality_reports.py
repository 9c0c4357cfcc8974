"""Data-quality tools against reference SQL at sf0.01, plus property checks."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from millrace.plans import quality as Q
from millrace.sources.reports import read_report

CASES = [
    (Q.run_duplicate_columns, Q.DUPLICATE_COLUMNS_SQL),
    (Q.run_row_rule_check, Q.ROW_RULE_CHECK_SQL),
    (Q.run_column_profile, Q.COLUMN_PROFILE_SQL),
    (Q.run_table_census, Q.TABLE_CENSUS_SQL),
    (Q.run_entity_search, Q.ENTITY_SEARCH_SQL),
    (Q.run_invoice_link_audit, Q.INVOICE_LINK_AUDIT_SQL),
    (Q.run_order_lines_conform, Q.ORDER_LINES_CONFORM_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, run, sql):
    assert_same(run(spark, sf001), duck001, sql)


def test_constraint_check_on_receivables(spark, sf001):
    rows = {r["check"]: r for r in Q.run_constraint_check(spark, sf001).collect()}
    assert rows["duplicate_key"]["ok"] and rows["duplicate_key"]["examples"] == []
    dom = rows["domain:status"]
    assert dom["ok"] == (dom["violations"] == 0)
    assert len(dom["examples"]) <= 10


def test_conformed_plus_quarantine_cover_every_distinct_row(spark, sf001):
    parts = Q.conform_order_lines(spark, sf001)
    counts = parts["counts"].collect()[0]
    assert counts["written"] == parts["conformed"].count()
    distinct_in = counts["read"] - counts["repeated"]
    assert counts["written"] + counts["quarantined"] == distinct_in


def test_entity_rows_are_written_once_per_matching_row(spark, sf001):
    from pyspark.sql import functions as F

    from millrace.sources.tables import Tables

    t = Tables(spark, sf001)
    keys = t.sales_order.groupBy("customer_id").count().orderBy(F.col("count").desc(), "customer_id").limit(1)
    rows = Q.entity_rows(t, Q.ENTITY_TABLES, Q.ENTITY_KEY_COLUMNS, keys.select("customer_id"), "hidro")
    per_table = {r["table_name"]: r["count"] for r in rows.groupBy("table_name").count().collect()}
    counts = Q.run_entity_search(spark, sf001).collect()
    for table in per_table:
        by_col = [r["rows"] for r in counts if r["table_name"] == table]
        assert max(by_col) <= per_table[table] <= sum(by_col)


def test_conform_job_counts_match_the_split(spark, sf001, tmp_path):
    Q.order_lines_conform_job(spark, sf001, str(tmp_path), "x")
    written = read_report(spark, str(tmp_path), "order_lines", "counts", "x").collect()[0]
    direct = Q.conform_order_lines(spark, sf001)["counts"].collect()[0]
    assert written.asDict() == direct.asDict()


def test_duplicate_columns_by_hand(spark):
    rows = [(1, "1", 2.50, " a", None), (2, "2", 2.00, "b ", ""), (2, "2", 2.00, "b ", ""), (3, "3", None, None, None)]
    df = spark.createDataFrame(rows, "n int, t string, x double, s string, empty string")
    df = df.withColumn("x_text", F.expr("case when x = 2.5 then '2.5' when x = 2 then '2' end")).withColumn("swapped", F.expr("4 - n"))
    pairs = {("n", "t"), ("x", "x_text")}
    assert {tuple(r) for r in Q.duplicate_columns(df).collect()} == pairs
    assert Q.duplicate_columns(df.limit(0)).count() == 21


def test_order_lines_are_judged_once(spark, tmp_path):
    # Made-up rows: a repeated good line, an unknown order, one item with two versions, and one that is wrong in both ways.
    from millrace.sources.schemas import SCHEMAS

    def write(table, rows):
        names = SCHEMAS[table].names
        full = [tuple(dict(row).get(name) for name in names) for row in rows]
        spark.createDataFrame(full, SCHEMAS[table]).write.parquet(str(tmp_path / "in" / f"{table}.parquet"))

    write("sales_order", [{"order_id": 1}])
    write("sales_order_item", [{"item_id": 1, "order_id": 1}] * 3 + [
        {"item_id": 2, "order_id": 9}, {"item_id": 3, "order_id": 1, "seq": 1}, {"item_id": 3, "order_id": 9, "seq": 2}])
    assert [r.item_id for r in Q.order_lines_conform_job(spark, str(tmp_path / "in"), str(tmp_path), "x").collect()] == [1]
    bad = read_report(spark, str(tmp_path), "order_lines", "quarantine", "x").select("item_id", "seq", "reason").collect()
    assert sorted(map(tuple, bad), key=str) == sorted([(2, None, "unknown_order"), (3, 1, "conflicting_copies"), (
        3, 2, "conflicting_copies"), (3, 2, "unknown_order")], key=str)
    assert tuple(read_report(spark, str(tmp_path), "order_lines", "counts", "x").first()) == (6, 2, 3, 1)
