"""Daily part-sales totals kept current from order lines arriving as a stream.

Order lines change after they are first written (a line is released, invoiced or cancelled), so an append-only
aggregate would be wrong. Each micro-batch instead:

1. places its lines on their order date (a join with the order table), one version per item_id, the latest to arrive;
   lines whose order is not there yet wait and are tried again with every later batch;
2. merges them with the stored lines of the dates it touches, and stores those dates anew;
3. publishes the whole daily table, with new totals for the touched dates.

Each batch is one run of the report `daily_sales`: readers see the table of the last complete batch, with one row per
date. A row names the run that holds its date's lines, so a batch reads only the current lines of the dates it touches. A
batch that is repeated after a stop starts from the run before its own number: no line is lost or counted twice, whatever
the arrival order or batch sizes. There is no watermark, so a late line always updates its own date.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.population import DEFAULT_POLICY, domestic, line_tests, order_headers
from millrace.session import scratch_path, shared_dir
from millrace.sources.reports import ReportRun, read_report, report_runs
from millrace.sources.schemas import SCHEMAS
from millrace.sources.tables import Tables, table_path

REPORT = "daily_sales"
TOTALS = ("order_date", "lines", "orders", "revenue")
# What the totals need of an order line; nothing else is shuffled or stored.
LINE_COLUMNS = ("item_id", "order_id", "status", "sale_type_id", "material", "split_flag", "total")


def read_table_stream(spark: SparkSession, table: str, folder: str, glob: str = "*.parquet", files_per_batch: int | None = None
                      ) -> DataFrame:
    """Files of a table arriving in `folder`, read as a stream with the table's declared schema."""
    reader = (spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def batch_stamp(batch_id: int) -> str:
    """The run stamp of a micro-batch; stamps sort like batch numbers."""
    return f"{batch_id:012d}"


def last_run_before(spark: SparkSession, state_dir: str, report: str, table: str, batch_id: int) -> str | None:
    """The newest published run of an earlier batch."""
    return max((run for run in report_runs(spark, state_dir, report, table) if run < batch_stamp(batch_id)), default=None)


def daily_totals(lines: DataFrame, t: Tables) -> DataFrame:
    """Daily valid part-sale totals of stored lines (one row per order date with at least one valid line)."""
    headers = order_headers(t).filter(F.col("order_status") != DEFAULT_POLICY.cancelled)
    headers = domestic(headers, t).select("order_id", "customer_id")
    valid = lines.filter(line_tests(DEFAULT_POLICY)).join(headers, "order_id", "left_semi")
    return valid.groupBy("order_date").agg(
        F.count_distinct("item_id").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("total").cast("double").alias("revenue"),
    )


def _newest(lines: DataFrame, arrival: str) -> DataFrame:
    """One version of each line, the last to arrive."""
    latest = Window.partitionBy("item_id").orderBy(F.desc(arrival))
    return lines.withColumn("_rn", F.row_number().over(latest)).filter("_rn = 1").drop("_rn", arrival)


def apply_batch(batch: DataFrame, t: Tables, state_dir: str, batch_id: int) -> None:
    """Merge one micro-batch of order lines into the stored ones and publish the daily table with the dates it touches."""
    spark = batch.sparkSession
    run = ReportRun(spark, state_dir, REPORT, batch_stamp(batch_id))
    before = last_run_before(spark, state_dir, REPORT, "daily", batch_id)
    arriving = batch.select(*LINE_COLUMNS, F.monotonically_increasing_id().alias("_arrival"))
    if before:
        # Every batch carries all waiting lines on, so the last one has them all.
        waiting = read_report(spark, state_dir, REPORT, "arrived", before).filter("order_date is null")
        arriving = arriving.unionByName(waiting.select(*LINE_COLUMNS, F.lit(-1).cast("long").alias("_arrival")))
    dates = t.sales_order.select("order_id", F.to_date("ordered_at").alias("order_date"))
    arrived = run.write("arrived", _newest(arriving, "_arrival").join(dates, "order_id", "left").select(*LINE_COLUMNS, "order_date"))

    touched = [r[0] for r in arrived.filter("order_date is not null").select("order_date").distinct().collect()]  # calendar days
    current = arrived.filter("order_date is not null").withColumn("_arrival", F.lit(1))
    rest = None
    if before:
        daily = read_report(spark, state_dir, REPORT, "daily", before)
        rest = daily.filter(~F.col("order_date").isin(touched))
        held = daily.filter(F.col("order_date").isin(touched)).select("order_date", "held_in")
        folders = [os.path.join(run.report_path, r[0], "lines") for r in held.select("held_in").distinct().collect()]
        if folders:
            stored = spark.read.parquet(*folders).filter(F.col("order_date").isin(touched)).join(
                held, ["order_date", "held_in"], "left_semi")
            current = current.unionByName(stored.select(*LINE_COLUMNS, "order_date", F.lit(0).alias("_arrival")))
    lines = run.write("lines", _newest(current, "_arrival").withColumn("held_in", F.lit(run.attempt)).hint("rebalance", "order_date"))

    # A touched date left without any valid line gets zero counts, so that older totals do not stay.
    days = spark.createDataFrame([(d,) for d in touched], "order_date date")
    refreshed = days.join(daily_totals(lines, t), "order_date", "left").fillna(0, ["lines", "orders"]).select(
        *TOTALS, F.lit(run.attempt).alias("held_in"))
    run.write("daily", (refreshed if rest is None else refreshed.unionByName(rest)).coalesce(1))
    run.publish()


def refresh_daily_sales(
    spark: SparkSession,
    t: Tables,
    source_folder: str,
    state_dir: str,
    checkpoint: str,
    glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every line file available in `source_folder` (trigger availableNow) and return the daily totals.

    `checkpoint` keeps the stream's progress; running again after a stop resumes from it.
    """
    shared_dir(spark)
    stream = read_table_stream(spark, "sales_order_item", source_folder, glob, files_per_batch).select(*LINE_COLUMNS)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: apply_batch(df, t, state_dir, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_daily_sales(spark, state_dir)


def read_daily_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current daily totals: dates with at least one valid line."""
    if not report_runs(spark, state_dir, REPORT, "daily"):
        return spark.createDataFrame([], "order_date date, lines bigint, orders bigint, revenue double")
    return read_report(spark, state_dir, REPORT, "daily").select(*TOTALS).filter(F.col("lines") > 0)


def run_sales_kpi_stream_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order-line table of a table folder into a fresh state folder and return the daily totals."""
    state = scratch_path(spark, "sales-kpi-stream")
    return refresh_daily_sales(spark, Tables(spark, root), table_path(root, "sales_order_item"),
                               os.path.join(state, "state"), os.path.join(state, "checkpoint"))


DAILY_SALES_SQL = """
WITH v AS (SELECT DISTINCT i.item_id, i.order_id, i.total, CAST(o.ordered_at AS DATE) AS order_date
           FROM sales_order_item i JOIN sales_order o ON o.order_id = i.order_id
           WHERE o.status <> 'C' AND i.status <> 'C' AND i.sale_type_id NOT IN (""" + ", ".join(
    str(c) for c in DEFAULT_POLICY.excluded_sale_types) + """)
             AND NOT starts_with(i.material, '8') AND i.split_flag <> 'S' AND o.ordered_at IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM party p WHERE p.party_id = o.customer_id AND p.state = 'EX'))
SELECT order_date, count(DISTINCT item_id) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(total) AS DOUBLE) AS revenue
FROM v GROUP BY order_date"""


def daily_sales_batch(t: Tables) -> DataFrame:
    """The same totals computed in one batch over the whole line table, for comparison."""
    dates = t.sales_order.select("order_id", F.to_date("ordered_at").alias("order_date"))
    lines = t.sales_order_item.dropDuplicates(["item_id"]).join(dates, "order_id", "inner")
    return daily_totals(lines, t).select("order_date", "lines", "orders", "revenue")
