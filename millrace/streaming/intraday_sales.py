"""Part sales of each day and month to date, kept current while orders and order lines both arrive as streams.

Both streams meet in a state that holds the latest version of each order (its date, if it counts) and of each line that counts.
Whichever of order and line comes first waits there for the other, however long. When orders or their lines change (a new
line, a cancelled order, another date), their old shares of a day are taken off and the new ones added. These changes are summed
per day and applied to the daily table, which is published anew after every batch; they are exact decimals, so any order of
arrival, batch size or restart gives the totals of a batch computation.

Orders are kept in a fixed number of groups, so that a batch costs one Python call per group and not one per order. The state
grows with the orders, and a group that changes is stored anew. On a cluster, keep the state on disk: set
`spark.sql.streaming.stateStore.providerClass` to `org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider`.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from millrace.operators.population import DEFAULT_POLICY, foreign_customers, line_tests
from millrace.plans.sales import NON_SALE_SQL, valid_lines_sql
from millrace.session import scratch_path, shared_dir
from millrace.sources.reports import ReportRun, read_report, report_runs
from millrace.sources.tables import Tables, table_path
from millrace.streaming.sales_kpis import batch_stamp, last_run_before, read_table_stream

REPORT = "intraday_sales"
SUMS = ("orders", "lines", "revenue")
ARRIVAL = ["arrived_at", "file", "row"]
CHANGE = "order_date date, orders bigint, lines bigint, revenue decimal(28,4)"
GROUPS = 4096  # a stream's checkpoint is bound to this number
VERSION = ["order_id", "is_line", "item_id"]
HELD = [*VERSION, "value"]
SHARES = "day int, orders bigint, lines bigint, units bigint"
STATE = "held binary"
UNITS = 10_000  # of the smallest amount in 1


def _arrivals(stream: DataFrame) -> DataFrame:
    """The stream with the place of each row in the order of arrival: when its file was written, the file, the row."""
    return stream.select("*", F.col("_metadata.file_modification_time").alias("arrived_at"),
                         F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def order_events(orders: DataFrame, lines: DataFrame, t: Tables) -> DataFrame:
    """Orders and lines as one stream of events, with the group of their order.

    The value of an order is its date as a day number, that of a line its total (NULL as 0) in units. `counts` tells whether
    the order (dated, not cancelled, domestic) or the line counts.
    """
    foreign = foreign_customers(t).distinct().withColumn("foreign", F.lit(True))
    counts = (F.col("status") != DEFAULT_POLICY.cancelled) & F.col("foreign").isNull()
    headers = orders.join(foreign, "customer_id", "left").select(
        "order_id", F.lit(False).alias("is_line"), F.lit(0).cast("long").alias("item_id"),
        F.when(counts, F.unix_date(F.to_date("ordered_at"))).cast("long").alias("value"), *ARRIVAL)
    items = lines.filter("order_id is not null").select(
        "order_id", F.lit(True).alias("is_line"), "item_id",
        F.when(line_tests(), F.coalesce((F.col("total") * UNITS).cast("long"), F.lit(0))).alias("value"), *ARRIVAL)
    return headers.unionByName(items).select(
        F.pmod(F.xxhash64("order_id"), F.lit(GROUPS)).alias("orders"), *VERSION, F.col("value").isNotNull().alias("counts"),
        F.coalesce("value", F.lit(0)).alias("value"), *ARRIVAL)


def _shares(held: pd.DataFrame, sign: int) -> pd.DataFrame:
    """What each line of a counting order adds to its day, or takes off; the order itself comes with its first line."""
    days = held[~held.is_line].set_index("order_id").value
    lines = held[held.is_line & held.order_id.isin(days.index)]
    return pd.DataFrame({"day": lines.order_id.map(days).astype("int32"), "orders": sign * (~lines.order_id.duplicated()).astype("int64"),
                         "lines": np.full(len(lines), sign), "units": sign * lines.value})


def changed_shares(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply the events of a group of orders to its state; the old shares of the orders they touch, negative, and the new ones."""
    stored = np.frombuffer(state.get[0] if state.exists else b"", "int64").reshape(-1, len(HELD))
    held = pd.DataFrame(stored, columns=HELD).astype({"is_line": bool})
    arrived = pd.concat(list(events)).sort_values(ARRIVAL)
    touched = held.order_id.isin(arrived.order_id)
    latest = pd.concat([held[touched].assign(counts=True), arrived[[*HELD, "counts"]]]).drop_duplicates(VERSION, keep="last")
    latest = latest.loc[latest.counts, HELD]
    state.update((pd.concat([held[~touched], latest]).to_numpy("int64").tobytes(),))
    yield pd.concat([_shares(held[touched], -1), _shares(latest, 1)])


def month_to_date(daily: DataFrame) -> DataFrame:
    """Daily totals with their running totals since the first of the month, run rate and projection to its last day."""
    so_far = Window.partitionBy(F.trunc("order_date", "month")).orderBy("order_date")
    running = daily.select("*", *(F.sum(c).over(so_far).alias(f"{c}_mtd") for c in SUMS))
    rate = F.col("revenue_mtd").cast("double") / F.dayofmonth("order_date")
    return running.select("*", rate.alias("run_rate"), (rate * F.dayofmonth(F.last_day("order_date"))).alias("projection"))


class DailyTable:
    """The published daily table. Each batch publishes it whole; versions that this object replaced are removed."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state_dir = spark, state_dir
        self.replaced: list[ReportRun] = []

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Add a batch's changes to the table of the batch before it; a repeated batch gives the same table again."""
        before = last_run_before(self.spark, self.state_dir, REPORT, "daily", batch_id)
        if before:
            changes = changes.unionByName(read_report(self.spark, self.state_dir, REPORT, "daily", before).select(*changes.columns))
        daily = changes.groupBy("order_date").agg(*(F.sum(c).cast(changes.schema[c].dataType).alias(c) for c in SUMS))
        run = ReportRun(self.spark, self.state_dir, REPORT, batch_stamp(batch_id))
        run.write("daily", month_to_date(daily.filter("orders > 0")).coalesce(1))
        run.publish()
        self.replaced.append(run)
        for old in self.replaced[:-2]:  # the last but one stays for readers and for repeating the last batch
            old.withdraw()
        self.replaced = self.replaced[-2:]


def refresh_intraday_sales(spark: SparkSession, t: Tables, order_folder: str, line_folder: str, state_dir: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Process all orders and order lines that have arrived (trigger availableNow) and return the daily table.

    `checkpoint` keeps the progress of both streams and the state of the orders; running again resumes from it.
    """
    shared_dir(spark)
    orders, lines = (_arrivals(read_table_stream(spark, table, folder, files_per_batch=files_per_batch))
                     for table, folder in (("sales_order", order_folder), ("sales_order_item", line_folder)))
    shares = order_events(orders, lines, t).groupBy("orders").applyInPandasWithState(
        changed_shares, SHARES, STATE, "append", GroupStateTimeout.NoTimeout)
    changes = shares.select(F.date_from_unix_date("day").alias("order_date"), "orders", "lines",
                            (F.col("units").cast("decimal(20,0)") / UNITS).cast("decimal(28,4)").alias("revenue"))
    query = (changes.writeStream.foreachBatch(DailyTable(spark, state_dir).apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_intraday_sales(spark, state_dir)


def read_intraday_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current daily table, with amounts as doubles."""
    if not report_runs(spark, state_dir, REPORT, "daily"):
        empty = spark.createDataFrame([], CHANGE)
        return month_to_date(empty).withColumns({c: F.col(c).cast("double") for c in ("revenue", "revenue_mtd")})
    daily = read_report(spark, state_dir, REPORT, "daily")
    return daily.withColumns({c: F.col(c).cast("double") for c in ("revenue", "revenue_mtd")})


def run_intraday_sales_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stream both tables of a table folder into a fresh state folder and return the daily table."""
    state = scratch_path(spark, "intraday-sales")
    return refresh_intraday_sales(spark, Tables(spark, root), table_path(root, "sales_order"), table_path(root, "sales_order_item"),
                                  os.path.join(state, "state"), os.path.join(state, "checkpoint"))


# Reference SQL (DuckDB): the same table from both tables at once.
INTRADAY_SALES_SQL = f"""
WITH v AS ({valid_lines_sql(NON_SALE_SQL)}),
d AS (SELECT CAST(ordered_at AS DATE) AS order_date, count(DISTINCT order_id) AS orders, count(DISTINCT item_id) AS lines,
             coalesce(sum(total), 0) AS revenue FROM v WHERE ordered_at IS NOT NULL GROUP BY 1),
m AS (SELECT *, sum(orders) OVER w AS orders_mtd, sum(lines) OVER w AS lines_mtd, sum(revenue) OVER w AS revenue_mtd
      FROM d WINDOW w AS (PARTITION BY date_trunc('month', order_date) ORDER BY order_date))
SELECT *, CAST(revenue_mtd AS DOUBLE) / day(order_date) AS run_rate,
       CAST(revenue_mtd AS DOUBLE) / day(order_date) * day(last_day(order_date)) AS projection FROM m"""
