"""Text exports read back unchanged."""

import datetime as dt

from compare import assert_same
from millrace.plans import workbooks
from millrace.sources.tables import Tables


def test_query_export_matches_its_sql(spark, sf001, duck001):
    assert assert_same(workbooks.run_query_text_export(spark, sf001), duck001, workbooks.QUERY_TEXT_EXPORT_SQL) > 0


def test_odd_text_survives(spark, tmp_path):
    # Made up for the test: text with all that separates, quotes or escapes fields.
    texts = ["  ", " a ", 'say "hi"', '"', "a;b", "back\\slash\\", 'mixed\\";"', "two\nlines", "\r", "a\r\nb\r", "ação", "#x", "''", "", None]
    orders = spark.createDataFrame([(k, text) for k, text in enumerate(texts)] * 2, "order_id long, internal_no string")
    t = Tables(spark, str(tmp_path), {"sales_order": orders})
    query, now = "SELECT * FROM sales_order WHERE order_id < :most OR internal_no = :text", dt.datetime(2026, 1, 2)
    back = workbooks.query_text_export(t, query, {"most": 99, "text": "' OR 1 = 1"}, str(tmp_path / "out"), now)
    assert sorted(map(tuple, back.collect()), key=lambda row: row[0]) == [
        (k, text or None) for k, text in enumerate(texts) for _ in range(2)]
    none = workbooks.query_text_export(t, query, {"most": -1, "text": "' OR 1 = 1"}, str(tmp_path / "out2"), now)
    assert none.columns == ["order_id", "internal_no"] and none.count() == 0
    written = [file.read_text() for file in (tmp_path / "out2").rglob("*.csv")]
    assert written == ["order_id;internal_no\n"]
