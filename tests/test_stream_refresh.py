"""The streamed daily totals equal the batch totals, whatever the batch sizes, repeats, late rows and restarts."""

import os

from pyspark.sql import functions as F

from compare import assert_same
from millrace.sources.reports import read_report
from millrace.sources.tables import Tables
from millrace.streaming import sales_kpis as K


def test_stream_matches_reference_sql(spark, sf001, duck001):
    assert_same(K.run_sales_kpi_stream_refresh(spark, sf001), duck001, K.DAILY_SALES_SQL)


def _rows(df):
    return sorted(tuple(r) for r in df.select("order_date", "lines", "orders", F.round("revenue", 4)).collect())


def test_split_late_repeated_and_restarted_stream_equals_batch(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, root)
    lines = t.sales_order_item
    # Arrival order is made up for the test: newest orders first (so older dates arrive late), with a block of
    # lines sent twice, split into several files.
    ordered = lines.join(t.sales_order.select("order_id", "ordered_at"), "order_id", "left").orderBy(
        F.col("ordered_at").desc_nulls_last(), "item_id").drop("ordered_at")
    src = str(tmp_path / "src")
    parts = ordered.randomSplit([1.0] * 4, seed=7)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(os.path.join(src, f"batch{i}"))
    state, chk = str(tmp_path / "state"), str(tmp_path / "chk")
    K.refresh_daily_sales(spark, t, src, state, chk, glob="*.parquet", files_per_batch=1)
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(os.path.join(src, f"batch{i}"))
    parts[0].limit(50).coalesce(1).write.parquet(os.path.join(src, "repeat"))
    got = K.refresh_daily_sales(spark, t, src, state, chk, glob="*.parquet", files_per_batch=1)
    assert _rows(got) == _rows(K.daily_sales_batch(t))


def test_table_in_part_files_and_late_order_header(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    whole = Tables(spark, root)
    src, state, chk = str(tmp_path / "sales_order_item.parquet"), str(tmp_path / "state"), str(tmp_path / "chk")
    lines = whole.sales_order_item
    late = lines.filter("order_id % 7 = 0")
    lines.filter("item_id % 2 = 0").repartition(3).write.parquet(src)
    # Made up for the test: every seventh order header arrives after its lines.
    early = whole.with_tables(sales_order=whole.sales_order.filter("order_id % 7 <> 0"))
    first = K.refresh_daily_sales(spark, early, src, state, chk)
    assert late.count() > 0 and first.count() > 0
    lines.filter("item_id % 2 = 1").repartition(2).write.mode("append").parquet(src)
    got = K.refresh_daily_sales(spark, whole, src, state, chk)
    assert _rows(got) == _rows(K.daily_sales_batch(whole))


def test_repeated_batch_changes_nothing(spark, tmp_path):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    halves = t.sales_order_item.filter("item_id % 2 = 0"), t.sales_order_item.filter("item_id % 2 = 1")
    for batch_id, half in enumerate(halves):
        K.apply_batch(half, t, str(tmp_path), batch_id)
    before = _rows(K.read_daily_sales(spark, str(tmp_path)))
    K.apply_batch(halves[1], t, str(tmp_path), 1)
    assert _rows(K.read_daily_sales(spark, str(tmp_path))) == before == _rows(K.daily_sales_batch(t))


def test_written_table_has_one_row_per_date_and_keeps_missing_amounts(spark, tmp_path):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    # Made up for the test: the lines of one day have no amount at first, and get theirs later.
    day = K.daily_sales_batch(t).orderBy(F.desc("lines"), "order_date").first().order_date
    orders = t.sales_order.where(F.to_date("ordered_at") == day).select("order_id")
    lines = t.sales_order_item.join(orders, "order_id", "left_semi")
    K.apply_batch(lines.withColumn("total", F.lit(None).cast("decimal(18,4)")), t, str(tmp_path), 0)
    assert [(r.order_date, r.revenue) for r in K.read_daily_sales(spark, str(tmp_path)).collect()] == [(day, None)]
    K.apply_batch(lines, t, str(tmp_path), 1)
    written = read_report(spark, str(tmp_path), K.REPORT, "daily").collect()
    assert len(written) == 1 and written[0].order_date == day and written[0].revenue > 0


def test_only_columns_behind_the_totals_are_stored(spark, tmp_path, monkeypatch):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    halves = t.sales_order_item.filter("item_id % 2 = 0"), t.sales_order_item.filter("item_id % 2 = 1")
    # A state folder may still hold whole lines from an earlier version, waiting ones among them.
    late = t.with_tables(sales_order=t.sales_order.filter("order_id % 7 <> 0"))
    with monkeypatch.context() as earlier:
        earlier.setattr(K, "LINE_COLUMNS", tuple(t.sales_order_item.columns))
        K.apply_batch(halves[0], late, str(tmp_path), 0)
    K.apply_batch(halves[1], t, str(tmp_path), 1)
    assert read_report(spark, str(tmp_path), K.REPORT, "lines").columns == [*K.LINE_COLUMNS, "order_date", "held_in"]
    assert _rows(K.read_daily_sales(spark, str(tmp_path))) == _rows(K.daily_sales_batch(t))
