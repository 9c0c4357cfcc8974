"""Passages of benchmark items inside training documents, found by their rarest terms.

For each benchmark passage the term that is rarest in the documents is looked up among their words. A place of that term
fixes where the passage would start; there the second rarest term must stand at its own distance, and then all the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import shared_dir

WINDOW = 13
NEAR_WORDS = 9
BROADCAST_WINDOWS = 50_000  # at about 250 bytes each, 12 MB
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def terms(text: Column) -> Column:
    """Words of a text: runs of letters, digits and other characters beyond ASCII, with A to Z in lower case."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def passages(benchmark: DataFrame, window: int) -> DataFrame:
    """Every run of `window` words of each item; an item with fewer words is one passage. Columns item_id, passage."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), terms(F.col("text")).alias("words"))
    return items.where("size(words) > 0").select("item_id", "words", F.explode(F.expr(
        f"sequence(1, greatest(size(words) - {window} + 1, 1))")).alias("at")).select(
        F.coalesce("item_id", F.lit("")).alias("item_id"), F.expr(f"slice(words, at, {window})").alias("passage")).distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, near_words: int = NEAR_WORDS,
                  broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """Matches of benchmark passages in documents: doc_id, start (word, from 0), n_words, item_id and exact.

    A match is exact if all words agree. If the two rarest stand in place and at least near_words different words of the
    passage lie within its length, in any order, it is a proximity match. docs needs doc_id and text, benchmark item_id and text. Passages are sent to the executors in blocks
    of at most broadcast_windows, each of which is held against all documents. The passages with their chosen terms are
    checkpointed.
    """
    shared_dir(docs.sparkSession)
    found = passages(benchmark, window)
    words = docs.where("doc_id is not null").select("doc_id", terms(F.col("text")).alias("words"))
    listed = found.select(F.explode("passage").alias("term")).distinct().checkpoint()
    places = words.select(F.explode("words").alias("term"))
    common = places.join(_small(listed, listed.count(), broadcast_windows), "term").groupBy("term").agg(
        F.count("*").alias("places"))
    # Terms that no document has drop out here; a passage with one of them can only have proximity matches.
    ranked = (found.select("item_id", "passage", F.posexplode("passage").alias("at", "term")).join(common, "term")
              .groupBy("item_id", "passage").agg(F.sort_array(F.collect_list(F.struct("places", "at", "term"))).alias("rare")))
    index = ranked.select("item_id", "passage", F.col("rare")[0]["term"].alias("term"), F.col("rare")[0]["at"].alias("at"),
                          F.coalesce(F.get("rare", F.lit(1)), F.col("rare")[0]).alias("second")).checkpoint()
    parts = -(-index.count() // broadcast_windows) or 1
    blocks = [index.where(F.pmod(F.xxhash64("item_id", "passage"), F.lit(parts)) == k) for k in range(parts)]
    return reduce(DataFrame.union, (_matches(words, block, near_words) for block in blocks))


def _small(table: DataFrame, rows: int, most: int) -> DataFrame:
    return F.broadcast(table) if rows <= most else table


def _matches(words: DataFrame, index: DataFrame, near_words: int) -> DataFrame:
    placed = words.select("doc_id", "words", F.posexplode("words").alias("place", "term"))
    lined_up = placed.join(F.broadcast(index), "term").withColumn("start", F.col("place") - F.col("at")).where(
        "start >= 0 and get(words, start + second.at) = second.term")
    # Only built-in array functions without lambdas: they run inside the join's loop, so no row takes all words along.
    there = F.expr("if(start >= 0, slice(words, start + 1, size(passage)), array())")
    return (lined_up.select("doc_id", "start", F.size("passage").alias("n_words"), "item_id",
                            (there == F.col("passage")).alias("exact"),
                            F.size(F.array_intersect(there, "passage")).alias("common"))
            .where(F.col("exact") | (F.col("common") >= near_words)).drop("common"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document stands in passages of benchmark items.

    Returns for every row doc_id, n_words, n_hit (words inside exact matches), items (ids of the matched items as text,
    sorted), n_near (starts of proximity matches that are not exact) and contaminated: one word in twenty is hit, or more.
    Null and empty texts have no words and are clean, as are rows with a null doc_id. Rows with the same doc_id must repeat
    its text.
    """
    matches = find_passages(docs, benchmark, window).groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("exact"), F.struct("start", "n_words"))).alias("hits"),
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
        F.countDistinct(F.when(~F.col("exact"), F.col("start"))).alias("n_near"))
    hit = matches.select("doc_id", "items", "n_near", F.expr("""cast(size(array_distinct(flatten(transform(hits,
        h -> sequence(h.start, h.start + h.n_words - 1))))) as bigint)""").alias("n_hit"))
    sizes = docs.select("doc_id", F.size(terms(F.col("text"))).cast("long").alias("n_words"))
    nothing = F.array().cast("array<string>")
    return (sizes.join(hit, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", nothing).alias("items"),
        F.coalesce("n_near", F.lit(0)).alias("n_near")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = contamination(docs, benchmark).where("contaminated").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)


def run_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in all documents: words hit, items matched with a digest of their ids, and the verdict."""
    found = contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near")
