"""Data-quality checks, profiles, audits and the conforming of the raw order-line extract.

Every check is a distributed aggregate. Examples of offending values are capped at ten *after* filtering (a
`limit` on the offenders), so no unbounded group is ever collected.
"""

from __future__ import annotations

import os
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators.ordered import materialize
from millrace.session import scratch_path, shared_dir
from millrace.sources.reports import read_report, write_report
from millrace.sources.schemas import SCHEMAS
from millrace.sources.tables import Tables, read_table

# Run stamp of the checks written for the extract a job reads.
EXTRACT_RUN = "extract"

EXAMPLES = 10
ERP_TABLES = ("party", "seller", "sales_order", "sales_order_item", "order_seller", "quote", "invoice",
              "invoice_item", "receivable", "stock", "stock_movement", "stock_minimum")


def _one_check(name: str, offenders: DataFrame, value: Column, count: Column | None = None) -> DataFrame:
    # The offenders are computed once into the checkpoint folder; the count and the examples both read that copy.
    offenders = materialize(offenders)
    violations = offenders.agg((count if count is not None else F.count(F.lit(1))).alias("v")).scalar()
    # The ten smallest offending values (a distributed top-k), sorted, so a rerun shows the same examples.
    examples = offenders.select(value.cast("string").alias("x")).orderBy("x").limit(EXAMPLES).agg(
        F.array_sort(F.collect_list("x"))
    ).scalar()
    spark = offenders.sparkSession
    return spark.range(1).select(
        F.lit(name).alias("check"),
        F.coalesce(violations, F.lit(0)).cast("bigint").alias("violations"),
        (F.coalesce(violations, F.lit(0)) == 0).alias("ok"),
        F.when(F.coalesce(violations, F.lit(0)) == 0, F.array().cast("array<string>"))
        .otherwise(F.coalesce(examples, F.array().cast("array<string>"))).alias("examples"),
    )


def check_constraints(df: DataFrame, key: list[str], domains: dict[str, list] | None = None) -> DataFrame:
    """Repeated key values ('duplicate_key') and values outside allowed sets ('domain:<column>')."""
    dup = df.groupBy(*key).count().filter(F.col("count") > 1)
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in key])
    out = _one_check("duplicate_key", dup, key_text)
    for col, allowed in (domains or {}).items():
        values = [v for v in allowed if v is not None]
        inside = F.col(col).isin(*values) if values else F.lit(False)
        if any(v is None for v in allowed):
            inside = F.col(col).isNull() | inside
        else:
            inside = F.col(col).isNotNull() & inside
        bad = df.filter(~F.coalesce(inside, F.lit(False)))
        out = out.unionByName(_one_check(f"domain:{col}", bad, F.coalesce(F.col(col).cast("string"), F.lit("NULL"))))
    return out


def _as_text(field: T.StructField) -> Column:
    c = F.col(field.name)
    dt = field.dataType
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        txt = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dt, (T.DecimalType, T.DoubleType, T.FloatType)):
        plain = c.cast("decimal(38,10)").cast("string") if not isinstance(dt, T.DecimalType) else c.cast("string")
        txt = F.when(plain.contains("."), F.regexp_replace(F.regexp_replace(plain, "0+$", ""), r"\.$", "")).otherwise(
            plain)
    elif isinstance(dt, T.StringType):
        txt = F.trim(c)
    else:
        txt = c.cast("string")
    return F.coalesce(txt, F.lit(""))


def duplicate_columns(df: DataFrame) -> DataFrame:
    """Unordered pairs of distinct columns whose normalised text is equal on every row (all pairs when empty).

    Each column is first reduced to a fingerprint, the sum over all rows of a hash of its text and its row. Only columns
    with equal fingerprints are then compared row by row.
    """
    names = df.columns
    texts = df.select(*[_as_text(f).alias(f"_{i}") for i, f in enumerate(df.schema.fields)])
    row = F.xxhash64(*texts.columns)
    prints = texts.withColumn("_row", row).agg(*[
        F.sum(F.xxhash64("_row", c).cast("decimal(20,0)")).alias(c) for c in texts.columns]).first() or []
    likely = [(i, j) for i, j in combinations(range(len(names)), 2) if prints[i] == prints[j]]
    if not likely:
        return df.sparkSession.createDataFrame([], "left_column string, right_column string")
    same = texts.agg(*[F.coalesce(F.bool_and(F.col(f"_{i}") == F.col(f"_{j}")), F.lit(True)).alias(f"p{i}_{j}")
                       for i, j in likely])
    return same.select(F.inline(F.array(*[
        F.struct(F.lit(names[i]).alias("left_column"), F.lit(names[j]).alias("right_column"), F.col(f"p{i}_{j}").alias("same"))
        for i, j in likely
    ]))).filter("same").select("left_column", "right_column")


def check_rules(df: DataFrame, rules: dict[str, Column | str]) -> DataFrame:
    """Per rule: rows, holds (true), fails (false), unknown (NULL), and whether it always holds."""
    exprs = {name: (F.expr(r) if isinstance(r, str) else r) for name, r in rules.items()}
    aggs = []
    for i, (name, cond) in enumerate(exprs.items()):
        aggs += [F.count_if(cond).alias(f"h{i}"), F.count_if(~cond).alias(f"f{i}"),
                 F.count_if(cond.isNull()).alias(f"u{i}")]
    agg = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    rows = agg.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col("rows").alias("rows"), F.col(f"h{i}").alias("holds"),
                 F.col(f"f{i}").alias("fails"), F.col(f"u{i}").alias("unknown"))
        for i, name in enumerate(exprs)
    ])))
    return rows.withColumn("always", (F.col("fails") == 0) & (F.col("unknown") == 0))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: SQL type, rows, NULLs, NULL share, distinct values (NULL counted as one), numeric min/max/mean.

    Values are stacked as (column, value-as-text) pairs and reduced per pair with a map-side partial aggregate, so a
    hot value never gathers in one task; numeric summaries come from one separate aggregate.
    """
    fields = df.schema.fields
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value")) for f in fields
    ])))
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count(F.lit(1)).alias("distinct_values"),
    )
    numeric = [f for f in fields if isinstance(f.dataType, T.NumericType)]
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(fields)], "column_name string, data_type string, ord int"
    )
    out = F.broadcast(types).join(counts, "column_name", "left")
    if numeric:
        summary = df.agg(*[x for f in numeric for x in (
            F.min(F.col(f.name)).cast("double").alias(f"mn_{f.name}"),
            F.max(F.col(f.name)).cast("double").alias(f"mx_{f.name}"),
            F.avg(F.col(f.name)).cast("double").alias(f"av_{f.name}"))])
        stats = summary.select(F.inline(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"mn_{f.name}").alias("min"),
                     F.col(f"mx_{f.name}").alias("max"), F.col(f"av_{f.name}").alias("mean"))
            for f in numeric
        ])))
        out = out.join(stats, "column_name", "left")
    else:
        out = out.select("*", *[F.lit(None).cast("double").alias(c) for c in ("min", "max", "mean")])
    rows = F.coalesce(F.col("rows"), F.lit(0))
    return out.select(
        "column_name", "data_type", rows.cast("bigint").alias("rows"),
        F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("nulls"),
        F.when(rows == 0, F.lit(0.0)).otherwise(F.col("nulls") / rows * F.lit(100.0)).alias("null_pct"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        "min", "max", "mean",
    )


def table_census(t: Tables, name_patterns: list[str] = (), column_patterns: list[list[str]] = (),
                 tables: tuple[str, ...] = ERP_TABLES) -> DataFrame:
    """Exact row counts of the tables whose name matches a pattern, or that have, for every column-pattern group,
    a column whose name contains one of the group's patterns (all tables when no pattern is given)."""
    names = [p.lower() for p in name_patterns]
    groups = [[p.lower() for p in g] for g in column_patterns]
    frames = []
    for table in tables:
        if not t.has(table):
            continue
        df = t.get(table)
        cols = df.columns
        by_name = any(p in table.lower() for p in names)
        by_cols = bool(groups) and all(any(p in c.lower() for c in cols for p in g) for g in groups)
        if names or groups:
            if not (by_name or by_cols):
                continue
        matched = sorted({c for c in cols for g in groups for p in g if p in c.lower()})
        frames.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), "rows", F.lit(len(cols)).alias("columns"),
            F.array(*[F.lit(c) for c in matched]).cast("array<string>").alias("matched_columns"),
        ))
    if not frames:
        return t.spark.createDataFrame([], "table_name string, rows bigint, columns int, matched_columns array<string>")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def invoice_link_audit(t: Tables) -> DataFrame:
    """Per invoice: orders reached by the header, by the lines and by the link table, sellers, and agreement."""
    inv = t.invoice.select("invoice_id", "order_id")
    item_order = t.sales_order_item.select("item_id", "order_id").filter(F.col("order_id").isNotNull()).distinct()
    by_lines = (t.invoice_item.filter(F.col("item_id").isNotNull()).select("invoice_id", "item_id")
                .join(item_order, "item_id").select("invoice_id", "order_id").distinct())
    line_sets = by_lines.groupBy("invoice_id").agg(F.array_sort(F.collect_set("order_id")).alias("line_orders"))
    empty = F.array().cast("array<bigint>")
    link = t.invoice_order_link
    pairs = inv.filter(F.col("order_id").isNotNull()).unionByName(by_lines)
    if link is not None:
        link_pairs = link.select("invoice_id", "order_id").filter(F.col("order_id").isNotNull()).distinct()
        link_sets = link_pairs.groupBy("invoice_id").agg(F.array_sort(F.collect_set("order_id")).alias("link_orders"))
        pairs = pairs.unionByName(link_pairs)
    else:
        link_sets = None
    names = t.order_seller.join(t.seller.select("seller_id", "name"), "seller_id").select("order_id", "name")
    seller_sets = pairs.distinct().join(names, "order_id").groupBy("invoice_id").agg(
        F.array_sort(F.collect_set("name")).alias("sellers")
    )
    out = inv.join(line_sets, "invoice_id", "left").join(seller_sets, "invoice_id", "left")
    if link_sets is not None:
        out = out.join(link_sets, "invoice_id", "left")
    else:
        out = out.withColumn("link_orders", F.lit(None).cast("array<bigint>"))
    header = F.when(F.col("order_id").isNotNull(), F.array(F.col("order_id"))).otherwise(empty)
    out = out.select(
        "invoice_id", header.alias("header_orders"), F.coalesce("line_orders", empty).alias("line_orders"),
        F.coalesce("link_orders", empty).alias("link_orders"),
        F.coalesce("sellers", F.array().cast("array<string>")).alias("sellers"),
    )
    present = F.filter(F.array("header_orders", "line_orders", "link_orders"), lambda a: F.size(a) > 0)
    agree = F.size(F.array_distinct(present)) <= 1
    return out.withColumn("paths_agree", agree)


CONFORMED_LINE_COLUMNS = ("item_id", "order_id", "material", "status", "split_flag", "sale_type_id", "qty",
                          "qty_invoiced", "unit_price", "unit_cost", "total", "due_at", "released_at")


def judged_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct row of the raw order-line extract, read with its declared schema, with copies (how often it occurs)
    and reasons (why it cannot be used; empty for a good row).

    A row's order must be known, and all rows of its item_id must be equal, or else none of them counts.
    """
    raw = read_table(spark, root, "sales_order_item")
    orders = read_table(spark, root, "sales_order").select("order_id").distinct().withColumn("_known", F.lit(True))
    rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    versions = F.count(F.lit(1)).over(Window.partitionBy("item_id"))
    reasons = F.array_compact(F.array(F.when(F.col("_known").isNull(), "unknown_order"),
                                      F.when(F.col("_versions") > 1, "conflicting_copies")))
    return rows.withColumn("_versions", versions).join(orders, "order_id", "left").select(
        *raw.columns, "copies", reasons.alias("reasons"))


def split_order_lines(judged: DataFrame) -> dict[str, DataFrame]:
    """`conformed` rows, `quarantine` (a row for each reason) and `counts` (read, repeated, quarantined, written)."""
    good = F.size("reasons") == 0
    lines = SCHEMAS["sales_order_item"].names
    return {
        "conformed": judged.filter(good).select(*CONFORMED_LINE_COLUMNS),
        "quarantine": judged.select(*lines, F.explode("reasons").alias("reason")),
        "counts": judged.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).alias("read"),
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated"),
            F.count_if(~good).alias("quarantined"), F.count_if(good).alias("written")),
    }


def conform_order_lines(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The raw order-line extract split into conformed and quarantined rows, with their counts."""
    return split_order_lines(judged_order_lines(spark, root))


# ---------------------------------------------------------------------------------------------------------------
# Default checks over the extract, as a data team runs them before writing reports.

RECEIVABLE_DOMAINS = {"status": ["A", "R", None]}
RECEIVABLE_RULES = {
    "paid_has_amount": "paid_at IS NULL OR amount_paid IS NOT NULL",
    "due_after_issue": "due_at >= issued_at",
    "paid_after_issue": "paid_at IS NULL OR paid_at >= issued_at",
    "cancelled_not_paid": "cancelled_at IS NULL OR paid_at IS NULL",
}
CENSUS_NAME_PATTERNS = ["order"]
CENSUS_COLUMN_PATTERNS = [["customer", "party"], ["seller"]]
ENTITY_TABLES = ["party", "seller", "sales_order", "sales_order_item", "order_seller", "quote", "invoice",
                 "invoice_item", "receivable"]
ENTITY_KEY_COLUMNS = ["customer_id", "party_id"]


def run_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    return check_constraints(Tables(spark, root).receivable, ["receivable_id"], RECEIVABLE_DOMAINS)


def run_duplicate_columns(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_columns(Tables(spark, root).receivable)


def run_row_rule_check(spark: SparkSession, root: str) -> DataFrame:
    return check_rules(Tables(spark, root).receivable, RECEIVABLE_RULES)


def run_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile_columns(Tables(spark, root).sales_order_item)


def run_table_census(spark: SparkSession, root: str) -> DataFrame:
    return table_census(Tables(spark, root), CENSUS_NAME_PATTERNS, CENSUS_COLUMN_PATTERNS)


def run_entity_search(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    largest = t.sales_order.groupBy("customer_id").count().orderBy(F.col("count").desc(), "customer_id").limit(1)
    return entity_search_job(t, ENTITY_TABLES, ENTITY_KEY_COLUMNS, largest.select("customer_id"), "hidro",
                             os.path.join(shared_dir(spark), "reports"), EXTRACT_RUN)


def run_invoice_link_audit(spark: SparkSession, root: str) -> DataFrame:
    return invoice_link_audit(Tables(spark, root))


def order_lines_conform_job(spark: SparkSession, root: str, out_root: str, stamp: str) -> DataFrame:
    """Write the conformed order lines, the quarantined rows with their reason and the counts; return the
    conformed lines as written."""
    path = scratch_path(spark, "judged-order-lines")
    judged_order_lines(spark, root).write.parquet(path)
    write_report(split_order_lines(spark.read.parquet(path)), out_root, "order_lines", stamp)
    return read_report(spark, out_root, "order_lines", "conformed", stamp)


def entity_search_job(t: Tables, tables: list[str], key_columns: list[str], keys: DataFrame, name: str | None,
                      out_root: str, stamp: str) -> DataFrame:
    """Write every matching row of every table (stacked, missing columns as NULL); return the counts per table and
    column, taken from what was written."""
    path = scratch_path(t.spark, "entity-keys")
    keys.select(keys.columns[0]).distinct().write.parquet(path)
    write_report({"rows": entity_rows(t, tables, key_columns, t.spark.read.parquet(path), name)}, out_root,
                 "entity_search", stamp)
    return matched_column_counts(read_report(t.spark, out_root, "entity_search", "rows", stamp))


def matched_column_counts(rows: DataFrame) -> DataFrame:
    """Per table and column, the rows of `entity_rows` that refer to the entity through that column."""
    return rows.select("table_name", F.explode("matched_columns").alias("column_name")).groupBy(
        "table_name", "column_name").agg(F.count(F.lit(1)).alias("rows"))


def entity_rows(t: Tables, tables: list[str], key_columns: list[str], keys: DataFrame,
                         name: str | None = None) -> DataFrame:
    """Rows of every table that hold one of the keys, or the name, stacked with the columns that matched.

    keys is a one-column DataFrame. Each table is read once, whatever the number of its key columns.
    """
    key_vals = keys.select(F.col(keys.columns[0]).alias("_key")).distinct()
    out = t.spark.createDataFrame([], "table_name string, matched_columns array<string>")
    for table in tables:
        given = t.get(table)
        df, hits = given, []
        for i, column in enumerate(c for c in given.columns if c in key_columns):
            found = key_vals.select(F.col("_key").alias(f"_key{i}"))
            df = df.join(found, F.col(column) == F.col(f"_key{i}"), "left")
            hits.append(F.when(F.col(f"_key{i}").isNotNull(), column))
        if name:
            hits += [F.when(F.upper(f.name).contains(name.upper()), f.name) for f in given.schema.fields
                     if "name" in f.name.lower() and isinstance(f.dataType, T.StringType)]
        if hits:
            rows = df.select(F.lit(table).alias("table_name"), F.array_distinct(F.array_compact(F.array(*hits))).alias("matched_columns"),
                             *[F.col(c).cast("string").alias(c) for c in given.columns])
            out = out.unionByName(rows.filter(F.size("matched_columns") > 0), allowMissingColumns=True)
    return out


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default checks above.

def _duck_text(name: str, dtype: T.DataType) -> str:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        txt = f"strftime({name}, '%Y-%m-%d')"
    elif isinstance(dtype, T.DecimalType):
        txt = f"regexp_replace(regexp_replace(CAST({name} AS VARCHAR), '0+$', ''), '\\.$', '')"
    elif isinstance(dtype, T.StringType):
        txt = f"trim({name})"
    else:
        txt = f"CAST({name} AS VARCHAR)"
    return f"coalesce({txt}, '')"


def _duplicate_columns_sql(table: str) -> str:
    fields = SCHEMAS[table].fields
    parts = []
    for i in range(len(fields)):
        for j in range(i + 1, len(fields)):
            a, b = fields[i], fields[j]
            parts.append(
                f"SELECT '{a.name}' AS left_column, '{b.name}' AS right_column FROM {table} "
                f"HAVING coalesce(bool_and({_duck_text(a.name, a.dataType)} = {_duck_text(b.name, b.dataType)}), TRUE)"
            )
    return "\nUNION ALL ".join(parts)


DUPLICATE_COLUMNS_SQL = _duplicate_columns_sql("receivable")

CONSTRAINT_CHECK_SQL = """
WITH d AS (SELECT CAST(receivable_id AS VARCHAR) AS x FROM receivable GROUP BY receivable_id HAVING count(*) > 1),
b AS (SELECT coalesce(CAST(status AS VARCHAR), 'NULL') AS x FROM receivable
      WHERE NOT coalesce(status IS NULL OR status IN ('A', 'R'), FALSE)),
dd AS (SELECT count(*) AS v, (SELECT list(x ORDER BY x) FROM (SELECT x FROM d ORDER BY x LIMIT 10)) AS e FROM d),
bb AS (SELECT count(*) AS v, (SELECT list(x ORDER BY x) FROM (SELECT x FROM b ORDER BY x LIMIT 10)) AS e FROM b)
SELECT 'duplicate_key' AS "check", v AS violations, v = 0 AS ok,
       CASE WHEN v = 0 THEN []::VARCHAR[] ELSE e END AS examples FROM dd
UNION ALL
SELECT 'domain:status', v, v = 0, CASE WHEN v = 0 THEN []::VARCHAR[] ELSE e END FROM bb"""

ROW_RULE_CHECK_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS rule, count(*) AS rows, count(*) FILTER (WHERE ({cond})) AS holds, "
    f"count(*) FILTER (WHERE NOT ({cond})) AS fails, count(*) FILTER (WHERE ({cond}) IS NULL) AS unknown, "
    f"count(*) FILTER (WHERE NOT ({cond})) = 0 AND count(*) FILTER (WHERE ({cond}) IS NULL) = 0 AS always "
    f"FROM receivable"
    for name, cond in RECEIVABLE_RULES.items()
)


def _column_profile_sql(table: str) -> str:
    parts = []
    for f in SCHEMAS[table].fields:
        num = isinstance(f.dataType, T.NumericType)
        mn = f"CAST(min({f.name}) AS DOUBLE)" if num else "NULL::DOUBLE"
        mx = f"CAST(max({f.name}) AS DOUBLE)" if num else "NULL::DOUBLE"
        av = f"CAST(avg({f.name}) AS DOUBLE)" if num else "NULL::DOUBLE"
        parts.append(
            f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, count(*) AS rows, "
            f"count(*) - count({f.name}) AS nulls, "
            f"CASE WHEN count(*) = 0 THEN 0 ELSE (count(*) - count({f.name})) * 100.0 / count(*) END AS null_pct, "
            f"count(DISTINCT {f.name}) + CASE WHEN count(*) > count({f.name}) THEN 1 ELSE 0 END AS distinct_values, "
            f"{mn} AS min, {mx} AS max, {av} AS mean FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql("sales_order_item")


def _census_sql() -> str:
    names = [p.lower() for p in CENSUS_NAME_PATTERNS]
    groups = [[p.lower() for p in g] for g in CENSUS_COLUMN_PATTERNS]
    parts = []
    for table in ERP_TABLES:
        cols = SCHEMAS[table].names
        by_name = any(p in table for p in names)
        by_cols = all(any(p in c.lower() for c in cols for p in g) for g in groups)
        if not (by_name or by_cols):
            continue
        matched = sorted({c for c in cols for g in groups for p in g if p in c.lower()})
        arr = "[" + ", ".join(f"'{c}'" for c in matched) + "]::VARCHAR[]"
        parts.append(f"SELECT '{table}' AS table_name, count(*) AS rows, {len(cols)} AS columns, {arr} AS matched_columns "
                     f"FROM {table}")
    return "\nUNION ALL ".join(parts)


TABLE_CENSUS_SQL = _census_sql()


def _entity_sql() -> str:
    key = ("(SELECT customer_id FROM (SELECT customer_id, count(*) AS n FROM sales_order GROUP BY customer_id "
           "ORDER BY n DESC, customer_id NULLS LAST LIMIT 1))")
    parts = []
    for table in ENTITY_TABLES:
        for f in SCHEMAS[table].fields:
            if f.name in ENTITY_KEY_COLUMNS:
                parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows "
                             f"FROM {table} WHERE {f.name} IN {key}")
            if "name" in f.name and isinstance(f.dataType, T.StringType):
                parts.append(f"SELECT '{table}', '{f.name}', count(*) FROM {table} "
                             f"WHERE contains(upper({f.name}), 'HIDRO')")
    return "SELECT * FROM (" + "\nUNION ALL ".join(parts) + ") WHERE rows > 0"


ENTITY_SEARCH_SQL = _entity_sql()

INVOICE_LINK_AUDIT_SQL = """
WITH lp AS (SELECT DISTINCT ii.invoice_id, i.order_id FROM invoice_item ii JOIN sales_order_item i ON i.item_id = ii.item_id
            WHERE i.order_id IS NOT NULL),
ls AS (SELECT invoice_id, list_sort(list(order_id)) AS line_orders FROM lp GROUP BY invoice_id),
pairs AS (SELECT invoice_id, order_id FROM invoice WHERE order_id IS NOT NULL UNION SELECT * FROM lp),
sn AS (SELECT p.invoice_id, list_sort(list(DISTINCT s.name) FILTER (WHERE s.name IS NOT NULL)) AS sellers FROM pairs p
       JOIN order_seller os ON os.order_id = p.order_id JOIN seller s ON s.seller_id = os.seller_id GROUP BY p.invoice_id),
j AS (SELECT n.invoice_id, CASE WHEN n.order_id IS NOT NULL THEN [n.order_id] ELSE []::BIGINT[] END AS header_orders,
             coalesce(ls.line_orders, []::BIGINT[]) AS line_orders, []::BIGINT[] AS link_orders,
             coalesce(sn.sellers, []::VARCHAR[]) AS sellers
      FROM invoice n LEFT JOIN ls ON ls.invoice_id = n.invoice_id LEFT JOIN sn ON sn.invoice_id = n.invoice_id)
SELECT *, len(list_distinct(list_filter([header_orders, line_orders, link_orders], lambda x: len(x) > 0))) <= 1
          AS paths_agree
FROM j"""

ORDER_LINES_CONFORM_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM sales_order_item),
c AS (SELECT item_id FROM d GROUP BY item_id HAVING count(*) > 1)
SELECT {", ".join(CONFORMED_LINE_COLUMNS)} FROM d
WHERE item_id NOT IN (SELECT item_id FROM c) AND order_id IN (SELECT order_id FROM sales_order)"""


def run_order_lines_conform(spark: SparkSession, root: str) -> DataFrame:
    return order_lines_conform_job(spark, root, os.path.join(shared_dir(spark), "reports"), EXTRACT_RUN)
