"""Intraday sales from two streams: either may run ahead, orders may change or be cancelled, and a stop changes nothing."""

import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from millrace.sources.reports import read_report, report_runs
from millrace.sources.schemas import SCHEMAS
from millrace.sources.tables import Tables
from millrace.streaming import intraday_sales as I


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(I.run_intraday_sales_refresh(spark, root), duck(root), I.INTRADAY_SALES_SQL)


class Feed:
    """Made-up orders and lines, written one file at a time into the folders that the streams read."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.files = spark, str(folder), 0
        self.party = spark.createDataFrame([(1, "PR"), (2, "EX"), (3, None)], "party_id long, state string")

    def add(self, table, *rows):
        names = SCHEMAS[table].names
        self.files += 1
        self.spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], SCHEMAS[table]).coalesce(1).write.parquet(
            os.path.join(self.folder, table, f"{self.files}"))

    def order(self, order_id, day, status="V", customer_id=1):
        self.add("sales_order", {"order_id": order_id, "customer_id": customer_id, "status": status,
                                 "ordered_at": day and datetime(2026, 4, day, 13)})

    def line(self, *ids, order_id, total="100", **other):
        valid = {"status": "V", "sale_type_id": 1, "material": "1", "split_flag": "N"}
        self.add("sales_order_item", *({**valid, "item_id": i, "order_id": order_id, "total": total and Decimal(total), **other} for i in ids))

    def refresh(self, files_per_batch=None):
        t = Tables(self.spark, self.folder, {"party": self.party})
        table = I.refresh_intraday_sales(self.spark, t, *(os.path.join(self.folder, x) for x in (
            "sales_order", "sales_order_item", "state", "checkpoint")), files_per_batch)
        return {r.order_date.day: (r.orders, r.lines, r.revenue, r.orders_mtd, r.lines_mtd, r.revenue_mtd, r.projection) for r in table.collect()}


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_orders_and_lines_wait_change_and_cancel(spark, tmp_path, files_per_batch):
    feed = Feed(spark, tmp_path)
    feed.line(1, 2, order_id=10, total="450")
    feed.order(11, day=4)
    assert feed.refresh(files_per_batch) == {}  # lines without order, order without lines
    feed.order(10, day=10)
    feed.line(3, order_id=11)
    assert feed.refresh(files_per_batch) == {4: (1, 1, 100, 1, 1, 100, 750), 10: (1, 2, 900, 2, 3, 1000, 3000)}
    feed.line(3, 3, order_id=11)  # repeated
    feed.line(4, order_id=11, total=None)
    feed.line(5, order_id=11, material="8")  # a complete pump
    feed.line(6, order_id=12)
    feed.order(12, day=4, customer_id=2)  # a foreign customer
    assert feed.refresh(files_per_batch)[4] == (1, 2, 100, 1, 2, 100, 750)
    feed.order(11, day=4, status="C")  # cancelled: no new line comes
    assert feed.refresh(files_per_batch) == {10: (1, 2, 900, 1, 2, 900, 2700)}
    feed.order(11, day=5)  # valid again, on another day
    feed.line(1, order_id=10, total="450", status="C")
    found = feed.refresh(files_per_batch)
    assert found == {5: (1, 2, 100, 1, 2, 100, 600), 10: (1, 1, 450, 2, 3, 550, 1650)} == feed.refresh(files_per_batch)
    written = read_report(spark, os.path.join(str(tmp_path), "state"), I.REPORT, "daily")
    assert sorted(r.order_date for r in written.collect()) == [date(2026, 4, 5), date(2026, 4, 10)]


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    changes = [spark.createDataFrame([(date(2026, 4, day), 1, 1, Decimal(5))], I.CHANGE) for day in (1, 2, 2, 3)]
    table = I.DailyTable(spark, str(tmp_path))
    for batch_id, change in enumerate(changes):
        table.apply(change, batch_id)
    before = I.read_intraday_sales(spark, str(tmp_path)).collect()
    I.DailyTable(spark, str(tmp_path)).apply(changes[3], 3)  # after a stop, by a new process
    assert sorted(I.read_intraday_sales(spark, str(tmp_path)).collect()) == sorted(before)
    assert [r.orders_mtd for r in sorted(before)] == [1, 3, 4]
    assert len(report_runs(spark, str(tmp_path), I.REPORT, "daily")) == 2  # older versions are gone


def test_python_calls_do_not_grow_with_the_orders(spark):
    placed = [F.current_timestamp().alias("arrived_at"), F.lit("f").alias("file"), F.col("id").alias("row")]
    orders = spark.range(20_000).select(F.col("id").alias("order_id"), F.lit(1).alias("customer_id"), F.lit("V").alias("status"),
                                        F.current_timestamp().alias("ordered_at"), *placed)
    lines = spark.createDataFrame([], SCHEMAS["sales_order_item"]).withColumn("id", F.lit(0)).select("*", *placed)
    party = spark.createDataFrame([(1, "PR")], "party_id long, state string")
    groups = I.order_events(orders, lines, Tables(spark, "", {"party": party})).groupBy("orders").count()
    assert 1000 < groups.count() <= I.GROUPS
