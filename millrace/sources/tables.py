"""Access to the ERP extract as lazy DataFrames.

`Tables(spark, root)` reads `<root>/<name>.parquet` (a file or a folder of part files) with the declared
schema of `schemas.SCHEMAS`. Nothing is read until a report triggers an action; column pruning and
predicate pushdown reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.schemas import FIXED_SIZE_TABLES, SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on its Hadoop file system (local disk, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; fails if the files lack a declared column."""
    schema = SCHEMAS.get(name)
    path = table_path(root, name)
    found = spark.read.parquet(path)
    if schema is None:
        return found
    missing = {f.name for f in schema.fields} - set(found.columns)
    if missing:
        raise ValueError(f"{name} lacks declared columns: {sorted(missing)}")
    return spark.read.schema(schema).parquet(path)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a source frame to the declared schema of `name`, matching column names ignoring case and padding.

    Fails when a declared column is missing, so a changed extract stops the run instead of producing wrong reports.
    """
    schema = SCHEMAS[name]
    by_name = {c.strip().lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_name]
    if missing:
        raise ValueError(f"{name} lacks declared columns: {missing}")
    return df.select(*[F.col(by_name[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    source: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict | None = None,
    column_map: dict[str, str] | None = None,
) -> DataFrame:
    """Read an ERP table straight from its database in `num_partitions` parallel range queries on a numeric key.

    `source` is the database table or view; `column_map` renames its columns to the declared names before the frame
    is conformed to the declared schema of `name`.
    """
    df = spark.read.jdbc(url, source, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                         numPartitions=num_partitions, properties=properties or {})
    for src, dst in (column_map or {}).items():
        df = df.withColumnRenamed(src, dst)
    return conform(df, name)


class Tables:
    """The table set one report run reads. Attributes are lazy DataFrames."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._overrides = dict(overrides or {})

    def get(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        df = read_table(self.spark, self.root, name)
        if name in FIXED_SIZE_TABLES:
            # Fixed-size reference data: broadcasting it never grows with the fact tables.
            df = F.broadcast(df)
        return df

    def has(self, name: str) -> bool:
        return name in self._overrides or path_exists(self.spark, table_path(self.root, name))

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._overrides)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)

    def stored(self, name: str) -> DataFrame | None:
        """A frame given by `with_tables`, if any."""
        return self._overrides.get(name)

    def register_views(self, names: tuple[str, ...] | None = None) -> list[str]:
        """Register the tables as temporary views under their names, for ad hoc SQL; returns the names."""
        done = []
        for name in names or tuple(n for n in SCHEMAS if self.has(n)):
            self.get(name).createOrReplaceTempView(name)
            done.append(name)
        return done

    def query(self, sql: str, params: dict | None = None) -> DataFrame:
        """Run ad hoc Spark SQL with named parameters (`:name`) over the registered tables."""
        self.register_views()
        return self.spark.sql(sql, args=params or {})

    def preview(self, name: str, n: int = 10) -> DataFrame:
        """Any `n` rows of a table."""
        return self.get(name).limit(n)

    @cached_property
    def party(self) -> DataFrame:
        return self.get("party")

    @cached_property
    def seller(self) -> DataFrame:
        return self.get("seller")

    @cached_property
    def sales_order(self) -> DataFrame:
        return self.get("sales_order")

    @cached_property
    def sales_order_item(self) -> DataFrame:
        """Order lines as extracted; identical copies are still present (see `operators.population`)."""
        return self.get("sales_order_item")

    @cached_property
    def order_seller(self) -> DataFrame:
        return self.get("order_seller")

    @cached_property
    def quote(self) -> DataFrame:
        return self.get("quote")

    @cached_property
    def invoice(self) -> DataFrame:
        return self.get("invoice")

    @cached_property
    def invoice_item(self) -> DataFrame:
        return self.get("invoice_item")

    @cached_property
    def receivable(self) -> DataFrame:
        return self.get("receivable")

    @cached_property
    def stock(self) -> DataFrame:
        return self.get("stock")

    @cached_property
    def stock_movement(self) -> DataFrame:
        """Movements without identical copies.

        Copies are whole-row identical, so a whole-row `distinct` removes them: every column is a grouping key, which
        lets filters (event, status, material) move below the de-duplication to the scan, and the aggregate is
        hash-based. The table is narrow, so reading all of its columns costs little.
        """
        return self.get("stock_movement").distinct()

    @cached_property
    def stock_minimum(self) -> DataFrame:
        return self.get("stock_minimum")

    @cached_property
    def invoice_order_link(self) -> DataFrame | None:
        """Optional extra invoice-to-order links; None when the extract has none."""
        if self.has("invoice_order_link"):
            return self.get("invoice_order_link")
        return None
