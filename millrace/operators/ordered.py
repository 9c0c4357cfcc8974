"""Order-dependent operators that must not funnel a whole table through one task.

A window ordered over the whole table (`Window.orderBy(...)` without `partitionBy`) runs in a single partition.
`global_running` instead range-partitions the rows on the sort key, computes positions and running sums inside each
range, and adds the totals of all earlier ranges. Those per-range totals have one row per partition, so their size is
bounded by the partition count and broadcasting them is safe.

The range-partitioned frame feeds two branches (the rows and the per-range totals). Spark may plan its exchange once
per branch, and each plan samples its own range bounds, so partition ids would disagree. `_pin` therefore turns the
frame into one checkpointed RDD (written to the shared checkpoint folder) that both branches read: one set of bounds,
and a lost executor's partitions are read back from the checkpoint instead of being re-partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import scratch_path, shared_dir


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _pin(df: DataFrame) -> DataFrame:
    """One copy for every branch that reads `df`, written to the shared folder at once.

    A lazy checkpoint would read the shuffled rows again for each branch and once more to write them.
    """
    return materialize(df)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into the shared checkpoint folder.

    Range partitioning samples its input before it shuffles it; without this the input's whole plan (scans, joins,
    aggregation) would run twice. The input of an ordered operator is usually an aggregate far smaller than the
    tables behind it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def global_running(
    df: DataFrame,
    order_by: list[Column],
    sums: dict[str, Column] | None = None,
    position: str | None = "position",
    partitions: int | None = None,
    checkpoint_input: bool = True,
) -> DataFrame:
    """Add the 1-based position of each row in a total order and inclusive running sums of value columns.

    `order_by` must make the order total (end it with a unique key), so positions are deterministic. Pass
    `checkpoint_input=False` when `df` already reads from a checkpoint.
    """
    sums = sums or {}
    n = _partitions(df, partitions)
    value_cols = {f"_val_{name}": expr for name, expr in sums.items()}
    source = df.select("*", *[expr.alias(alias) for alias, expr in value_cols.items()])
    if checkpoint_input:
        source = materialize(source)
    ranged = _pin(
        source
        .repartitionByRange(n, *order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    in_range = Window.partitionBy("_range").orderBy(*order_by)
    running = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        "*",
        F.row_number().over(in_range).alias("_local_pos"),
        *[F.sum(F.col(alias)).over(running).alias(f"_local{alias}") for alias in value_cols],
    )
    totals = ranged.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_range_rows"),
        *[F.sum(F.col(alias)).alias(f"_range{alias}") for alias in value_cols],
    )
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_range_rows").over(earlier), F.lit(0)).alias("_offset_rows"),
        *[F.sum(f"_range{alias}").over(earlier).alias(f"_offset{alias}") for alias in value_cols],
    )
    out = local.join(F.broadcast(offsets), "_range", "left")
    extra = []
    if position:
        extra.append((F.col("_offset_rows") + F.col("_local_pos")).cast("int").alias(position))
    for name, alias in zip(sums, value_cols):
        # An earlier range whose sum is NULL (all values NULL) contributes nothing, as a running SUM would.
        extra.append(
            F.when(F.col(f"_local{alias}").isNull() & F.col(f"_offset{alias}").isNull(), F.lit(None))
            .otherwise(F.coalesce(F.col(f"_offset{alias}"), F.lit(0)) + F.coalesce(F.col(f"_local{alias}"), F.lit(0)))
            .alias(name)
        )
    keep = [c for c in df.columns]
    return out.select(*keep, *extra)


def positions(df: DataFrame, order_by: list[Column], position: str, checkpoint_input: bool = True) -> DataFrame:
    """Add the 1-based position of each row in a total order, as `global_running` does, when no sums are needed.

    The rows are shuffled once, into sorted ranges, and written to the shared folder with their range and place in it.
    With `checkpoint_input=False` the last step of `df` runs twice, since its rows are sampled for the ranges; that is
    cheaper than storing them when this step is a join whose result is far larger than its inputs.
    """
    source = materialize(df) if checkpoint_input else df
    path = scratch_path(df.sparkSession, "positions")
    # The generated id counts the rows of a partition in its lower 33 bits.
    (source.repartitionByRange(_partitions(df, None), *order_by).sortWithinPartitions(*order_by)
     .withColumns({"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1})
     .write.parquet(path))
    placed = df.sparkSession.read.parquet(path)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").agg(F.max("_place").alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_before") + F.col("_place")).cast("int").alias(position))


def _has_large_key(df: DataFrame, keys: list[str], partitions: int) -> bool:
    """Whether one key holds more rows than half an evenly filled partition.

    Keys are counted by their hash in a frequent-items sketch, so only one small row per task is shuffled. The sketch names no
    key when none stands out.
    """
    found = df.select(F.xxhash64(*keys).alias("_key")).agg(
        F.count(F.lit(1)).alias("rows"), F.expr("get(approx_top_k(_key, 1), 0).count").alias("largest")).first()
    return 2 * partitions * (found.largest or 0) > found.rows


def previous_within(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    value: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add `out`: the `value` of the preceding row of the same key in `order_by` order (NULL for the first row).

    A window partitioned by the key shuffles the rows once, but would put a hot key (say, a third of all rows) into one
    task. If there is such a key, rows are range-partitioned on (keys, order) instead: a hot key spreads over several
    ranges. Inside a range the previous row is a plain lag; the first row of a key in a range takes the last row of the
    nearest earlier non-empty range when that row has the same key. Those per-range last rows are one row per partition,
    a bounded table that is broadcast.
    `order_cols` sort ascending with NULL first and must make the order within a key total.
    """
    n = _partitions(df, partitions)
    key_cols = [F.col(k) for k in keys]
    order_by = [F.col(c).asc_nulls_first() for c in order_cols]
    source = materialize(df)
    if not _has_large_key(source, keys, n):
        return source.withColumn(out, F.lag(value).over(Window.partitionBy(*keys).orderBy(*order_by)))
    ranged = _pin(source.repartitionByRange(n, *[k.asc_nulls_first() for k in key_cols], *order_by).withColumn(
        "_range", F.spark_partition_id()
    ))
    w = Window.partitionBy("_range", *keys).orderBy(*order_by)
    local = ranged.select(
        "*", F.lag(F.col(value)).over(w).alias("_local_prev"), F.row_number().over(w).alias("_pos_in_range")
    )
    order_struct = F.struct(*[F.col(k) for k in keys], *[F.col(c) for c in order_cols])
    last = ranged.groupBy("_range").agg(
        F.max_by(F.struct(F.struct(*key_cols).alias("k"), F.col(value).alias("v")), order_struct).alias("_last")
    )
    carried = last.select(
        "_range",
        F.last("_last", ignorenulls=True).over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_before"),
    )
    joined = local.join(F.broadcast(carried), "_range", "left")
    same_key = F.col("_before.k") == F.struct(*key_cols)
    prev = F.when(
        F.col("_pos_in_range") == 1, F.when(F.coalesce(same_key, F.lit(False)), F.col("_before.v"))
    ).otherwise(F.col("_local_prev"))
    return joined.select(*df.columns, prev.alias(out))


def ranked_top(df: DataFrame, order_by: list[Column], top: int | None, rank: str = "rank", checkpoint_input: bool = True) -> DataFrame:
    """The first `top` rows in a total order (all rows when `top` is None or <= 0) with a 1-based rank.

    With a limit Spark plans a distributed top-k (`TakeOrderedAndProject`), and only `top` rows reach the rank window.
    """
    if top is not None and top > 0:
        limited = df.orderBy(*order_by).limit(top)
        return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))
    return positions(df, order_by, rank, checkpoint_input)
