"""Report sinks: per-owner outputs with safe names, text snapshots, and run history."""

import os
from datetime import datetime
from decimal import Decimal

import pytest

from millrace.sources.reports import ReportRun, read_report, report_runs, write_by_owner, write_report, write_text


def test_write_by_owner_uses_safe_names_and_a_fallback(spark, tmp_path):
    df = spark.createDataFrame(
        [("REP SÃO/PAULO", 1), ("REP SÃO/PAULO", 2), (None, 3), ("   ", 4), ("ok-name_1", 5)],
        "representative string, invoice_id int",
    )
    got = {r["owner"]: r["rows"] for r in write_by_owner(df, "representative", str(tmp_path), "lists", "r1").collect()}
    assert got == {"REP_S_O_PAULO": 2, "UNASSIGNED": 2, "ok-name_1": 1}
    assert os.path.isdir(os.path.join(str(tmp_path), "lists", "run=r1", "owner=UNASSIGNED"))


def test_write_text_formats_and_refuses_to_overwrite(spark, tmp_path):
    df = spark.createDataFrame([(datetime(2025, 1, 2, 3, 4, 5), Decimal("12.5000"), "a;b")],
                               "at timestamp_ntz, value decimal(18,4), note string")
    row = write_text(df, str(tmp_path), "snap", "20250102").collect()[0]
    assert row["rows"] == 1
    files = [f for f in os.listdir(row["path"]) if f.endswith(".csv")]
    text = "".join(open(os.path.join(row["path"], f), encoding="utf-8").read() for f in files)
    lines = text.splitlines()
    assert lines[0] == "at;value;note"
    data = [line for line in lines if line != "at;value;note"]
    assert len(data) == 1 and data[0].startswith("2025-01-02 03:04:05;12.5000;")
    try:
        write_text(df, str(tmp_path), "snap", "20250102")
        raised = False
    except Exception:
        raised = True
    assert raised


def test_empty_table_run_stays_readable(spark, tmp_path):
    empty = spark.createDataFrame([], "a int, b string")
    full = spark.createDataFrame([(1, "x")], "a int, b string")
    write_report({"t": empty}, str(tmp_path), "rep", "1")
    write_report({"t": full}, str(tmp_path), "rep", "2")
    assert report_runs(spark, str(tmp_path), "rep", "t") == ["1", "2"]
    assert read_report(spark, str(tmp_path), "rep", "t", run="1").count() == 0
    assert read_report(spark, str(tmp_path), "rep", "t").count() == 1


def test_a_run_is_seen_only_once_it_is_complete(spark, tmp_path):
    root, numbers = str(tmp_path), [spark.range(n) for n in range(4)]
    with pytest.raises(FileNotFoundError):
        read_report(spark, root, "rep", "t")
    write_report({"t": numbers[1], "u": numbers[1]}, root, "rep", "1")
    later, again = ReportRun(spark, root, "rep", "2"), ReportRun(spark, root, "rep", "1")
    later.write("t", numbers[2])
    again.write("t", numbers[3])
    # Neither a newer run nor a repeated stamp shows while tables are missing, or if it fails here.
    assert report_runs(spark, root, "rep", "t") == ["1"]
    assert read_report(spark, root, "rep", "t").count() == 1
    reader = read_report(spark, root, "rep", "t", "1")
    again.publish()
    assert read_report(spark, root, "rep", "t", "1").count() == 3
    assert reader.count() == 1  # what a reader holds stays whole
    later.write("u", numbers[2])
    assert {tuple(r) for r in later.publish().collect()} == {("t", 2), ("u", 2)}
    assert report_runs(spark, root, "rep", "t") == ["1", "2"] and read_report(spark, root, "rep", "t").count() == 2
