"""Report sinks and the report history: run-stamped tables, text snapshots, per-owner outputs, reading runs back.

A report's tables are written into a folder of their own for each attempt, and the attempt joins the report's run list only
once all of them are complete. Readers go by that list: they see whole runs only, never one that is being written, has
failed half-way, or is about to be replaced by a repeated stamp. The newest listed run is the latest copy.
"""

from __future__ import annotations

import os
import re
import uuid
from datetime import date, datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RUN_COLUMN = "run"
RUN_LIST = "runs"
RUN_LIST_SCHEMA = "run string, published_at timestamp, table_name string, rows bigint, attempt string"


def run_stamp(value: date | datetime | str) -> str:
    """A sortable run stamp: yyyyMMdd for a date, yyyyMMddTHHmmss for a timestamp."""
    if isinstance(value, datetime):
        return value.strftime("%Y%m%dT%H%M%S")
    if isinstance(value, date):
        return value.strftime("%Y%m%d")
    return re.sub(r"[^0-9A-Za-z_-]", "", str(value))


class ReportRun:
    """One run of a report, written table by table and published as a whole.

    `write` returns the table as written, so that later tables of the run can start from it. Until `publish`, no reader
    sees any of them; a run that fails before that leaves the report as it was.
    """

    def __init__(self, spark: SparkSession, root: str, report: str, stamp: str):
        self.spark, self.stamp = spark, stamp
        self.report_path = os.path.join(root, report)
        self.attempt = f"{stamp}-{uuid.uuid4().hex[:12]}"
        self.written: dict[str, DataFrame] = {}

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write one table; an empty one still leaves a file carrying its schema."""
        path = os.path.join(self.report_path, self.attempt, table)
        df.write.parquet(path)
        self.written[table] = self.spark.read.parquet(path)
        return self.written[table]

    def publish(self) -> DataFrame:
        """Add the run to the report's run list; returns (table_name, rows), counted from what was written."""
        counts = reduce(DataFrame.unionByName, (
            df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), "rows")
            for table, df in self.written.items()))
        entry = os.path.join(self.report_path, RUN_LIST, f"attempt={self.attempt}")
        counts.select(F.lit(self.stamp).alias("run"), F.current_timestamp().alias("published_at"), "table_name", "rows"
                      ).coalesce(1).write.parquet(entry)
        return self.spark.read.parquet(entry).select("table_name", "rows")

    def withdraw(self) -> None:
        """Take this run off the list again and remove what it wrote, once a newer one has replaced it."""
        for folder in (os.path.join(RUN_LIST, f"attempt={self.attempt}"), self.attempt):
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.report_path, folder))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def write_report(tables: dict[str, DataFrame], root: str, report: str, stamp: str) -> DataFrame:
    """Write and publish a run of independent tables; return (table_name, rows)."""
    run = ReportRun(next(iter(tables.values())).sparkSession, root, report, stamp)
    for name, df in tables.items():
        run.write(name, df)
    return run.publish()


def run_list(spark: SparkSession, root: str, report: str) -> DataFrame:
    """Every table of every published run of a report, repeated stamps included."""
    try:
        return spark.read.schema(RUN_LIST_SCHEMA).parquet(os.path.join(root, report, RUN_LIST))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RUN_LIST_SCHEMA)


def report_runs(spark: SparkSession, root: str, report: str, table: str) -> list[str]:
    """The stamps of the published runs that hold a table, oldest first."""
    runs = run_list(spark, root, report).filter(F.col("table_name") == table).select("run").distinct()
    return sorted(row.run for row in runs.collect())


def read_report(spark: SparkSession, root: str, report: str, table: str, run: str | None = None) -> DataFrame:
    """One table of the newest published run, or of a named earlier one; of a repeated stamp the last published."""
    found = run_list(spark, root, report).filter(F.col("table_name") == table)
    if run is not None:
        found = found.filter(F.col("run") == run)
    newest = found.orderBy(F.desc("run"), F.desc("published_at"), "attempt").first()
    if newest is None:
        raise FileNotFoundError(f"no run {run or ''} of {report}/{table} under {root}")
    return spark.read.parquet(os.path.join(root, report, newest.attempt, table))


def write_text(df: DataFrame, folder: str, name: str, stamp: str, sep: str = ";") -> DataFrame:
    """Write `df` as UTF-8 text with a header under a name carrying the run stamp; never overwrite another run.

    Timestamps are written as yyyy-MM-dd HH:mm:ss and decimals in plain form. Returns (path, rows) with the rows
    read back from the written files.
    """
    spark = df.sparkSession
    path = os.path.join(folder, f"{name}_{stamp}")
    plain = df.select(*[
        F.col(f.name).cast("string").alias(f.name) if f.dataType.typeName() == "decimal" else F.col(f.name)
        for f in df.schema.fields
    ])
    (
        plain.write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("encoding", "UTF-8")
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
    back = read_text(spark, path, df.schema, sep)
    return back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(path).alias("path"), "rows")


def read_text(spark: SparkSession, path: str, schema: StructType, sep: str = ";") -> DataFrame:
    """Read text that `write_text` wrote, with its values unchanged; empty fields are NULL. A broken row is an error."""
    return (
        spark.read.schema(schema).option("header", True).option("sep", sep).option("multiLine", True)
        .option("lineSep", "\n").option("escape", '"').option("mode", "FAILFAST")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
    )


def safe_key(c, fallback: str) -> F.Column:
    """A folder-safe version of a text key: other characters become '_', blank or NULL becomes `fallback`."""
    cleaned = F.regexp_replace(F.trim(c), r"[^A-Za-z0-9_-]+", "_")
    return F.when(cleaned.isNull() | (cleaned == "") | (cleaned == "_"), F.lit(fallback)).otherwise(cleaned)


def write_by_owner(df: DataFrame, key: str, root: str, name: str, stamp: str, fallback: str = "UNASSIGNED"
                   ) -> DataFrame:
    """Write one output per owner (e.g. representative) under `<root>/<name>/run=<stamp>/owner=<safe key>/`.

    Rows are gathered by owner, so each owner's folder has few files; a large owner is split over several tasks. Returns (owner, rows).
    """
    spark = df.sparkSession
    path = os.path.join(root, name)
    keyed = df.withColumn("owner", safe_key(F.col(key), fallback)).withColumn(RUN_COLUMN, F.lit(stamp))
    (
        keyed.hint("rebalance", "owner")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(RUN_COLUMN, "owner")
        .parquet(path)
    )
    back = spark.read.parquet(path).filter(F.col(RUN_COLUMN) == stamp)
    return back.groupBy("owner").agg(F.count(F.lit(1)).alias("rows"))
