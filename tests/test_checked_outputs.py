"""Checks that stop a run before it writes, values that must be exact, and text that must read back unchanged."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from millrace.functions.bands import margin_pct
from millrace.functions.text import quote_reference
from millrace.plans import workbooks as W
from millrace.sources.reports import report_runs, write_text
from millrace.sources.tables import Tables, read_table

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_missing_column_stops_the_read(spark, tmp_path):
    Tables(spark, SMALL).stock_minimum.drop("minimum").write.parquet(str(tmp_path / "stock_minimum.parquet"))
    with pytest.raises(ValueError, match="minimum"):
        read_table(spark, str(tmp_path), "stock_minimum")


def test_repeated_instalment_leaves_no_run(spark, tmp_path):
    t = Tables(spark, SMALL)
    period = date(2025, 1, 1), date(2025, 12, 31)
    twice = t.with_tables(receivable=t.receivable.union(t.receivable))
    with pytest.raises(W.ReportCheckFailed):
        W.receivables_ledger_job(twice, *period, str(tmp_path))
    assert report_runs(spark, str(tmp_path), "receivables", "ledger") == []
    assert W.receivables_ledger_job(t, *period, str(tmp_path)).count() > 0
    assert report_runs(spark, str(tmp_path), "receivables", "ledger") == ["20250101_20251231"]


def test_margin_tie_rounds_away_from_zero(spark):
    row = spark.sql("select 16.64bd as price, 7.592bd as cost").select(margin_pct(F.col("price"), F.col("cost"))).first()
    assert row[0] == 54.38


@pytest.mark.parametrize(("number", "seq", "want"), [
    ("123D", 1, "123D"), ("0042", 3, "42.00003"), ("12345678901234567", None, "12345678901234567")])
def test_quote_reference_keeps_codes_and_digits(spark, number, seq, want):
    row = spark.createDataFrame([(None, number, seq)], "internal string, number string, seq int")
    assert row.select(quote_reference(F.col("internal"), F.col("number"), F.col("seq"))).first()[0] == want


def test_text_export_keeps_padding(spark, tmp_path):
    path = write_text(spark.createDataFrame([("  pad  ",)], "v string"), str(tmp_path), "t", "1").first()["path"]
    back = spark.read.option("header", True).option("sep", ";").csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    assert back.first()["v"] == "  pad  "
