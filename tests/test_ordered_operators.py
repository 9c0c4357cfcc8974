"""The range-partitioned ordered operators against a plain single-task window (brute force) on small rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators.ordered import global_running, previous_within, ranked_top


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _data(spark):
    # A hot key holding most rows, several small keys, NULL order values and ties broken by id.
    rows = [(0 if i % 4 else i % 7 + 1, (i * 37) % 50 if i % 11 else None, i, float(i % 13)) for i in range(600)]
    return spark.createDataFrame(rows, "k int, day int, id int, v double")


def test_previous_within_equals_window_lag(spark):
    df = _data(spark)
    got = previous_within(df, ["k"], ["day", "id"], "v", "prev", partitions=7)
    w = Window.partitionBy("k").orderBy(F.col("day").asc_nulls_first(), "id")
    want = df.withColumn("prev", F.lag("v").over(w))
    cols = ["k", "day", "id", "v", "prev"]
    assert _rows(got, cols) == _rows(want, cols)


def test_previous_within_shuffles_once_when_no_key_is_large(spark):
    # Small keys only, one of them NULL, with NULL order values and NULL amounts.
    df = spark.range(3000).selectExpr("if(id % 300 = 7, null, id % 300) as k", "if(id % 11 = 0, null, id * 37 % 50) as day", "id",
                                      "if(id % 13 = 0, null, id % 17) as v")
    got = previous_within(df, ["k"], ["day", "id"], "v", "prev", partitions=7)
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy(F.col("day").asc_nulls_first(), "id")))
    cols = ["k", "day", "id", "v", "prev"]
    assert _rows(got, cols) == _rows(want, cols)
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    none = previous_within(df.limit(0), ["k"], ["day", "id"], "v", "prev")
    assert none.columns == cols and none.count() == 0


def test_global_running_equals_single_window(spark):
    df = _data(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = global_running(df, order, sums={"run": F.col("v")}, position="pos", partitions=5)
    w = Window.orderBy(*order)
    want = df.select("*", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
                     F.row_number().over(w).alias("pos"))
    cols = ["k", "day", "id", "v", "run", "pos"]
    assert _rows(got, cols) == _rows(want, cols)


def test_ranked_top_with_and_without_limit(spark):
    df = _data(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    top = ranked_top(df, order, 10).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    every = ranked_top(df, order, None)
    assert every.count() == 600
    assert every.agg(F.max("rank")).collect()[0][0] == 600


def test_positions_without_sums_follow_the_whole_order(spark):
    from millrace.operators.ordered import positions

    rows = spark.range(5000).selectExpr("id", "if(id % 7 = 0, null, id % 50) as a")
    order = [F.col("a").asc_nulls_last(), F.col("id").desc()]
    for given in (rows, rows.limit(0)):
        wanted = sorted(given.collect(), key=lambda r: (r.a is None, r.a or 0, -r.id))
        found = positions(given, order, "rank", checkpoint_input=False).orderBy("rank").collect()
        assert [(r["rank"], r.id, r.a) for r in found] == [(k, r.id, r.a) for k, r in enumerate(wanted, 1)]
