"""Cleaning of texts line by line, and rejection of documents that lose too much of their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATORS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
RUN = 5  # words of a run that counts as repeated when it is found twice in a text
BOILERPLATE = (r"(?i)(?:all rights reserved|cookie policy|privacy policy|terms of (use|service)|click here|subscribe to our|"
               r"sign in to|javascript is disabled)")


def failed_line(line: Column) -> Column:
    """True for a line without sentences: a row of symbols or menu entries, shouting, or a site's standard phrases.

    Punctuation: a longer line has none at all, or every letter in it is a capital. Scripts without capitals are left out of
    this, as some of them do without punctuation. Navigation: more than one character in twenty is a symbol such as | or #.
    Boilerplate: a standard phrase makes up half of the line or more. A line without words never fails.
    """
    has_capitals = F.lower(line) != F.upper(line)
    return F.coalesce(
        ((F.length(line) >= 80) & has_capitals & ~line.rlike(r"\p{P}"))
        | ((F.length(line) >= 20) & (F.upper(line) == line) & (F.lower(line) != line))
        | (F.regexp_count(line, F.lit(SYMBOLS)) * 20 > F.length(line))
        | (F.length(F.regexp_extract(line, BOILERPLATE, 0)) * 2 >= F.length(line)), F.lit(False)) & line.rlike(r"[^\x20\x09-\x0D]")


def clean_lines(docs: DataFrame, most_lost: float = 0.5) -> DataFrame:
    """Remove failed lines and judge the documents.

    docs needs doc_id and text; other columns are ignored. Returns for every row doc_id, text without its failed lines,
    the figures n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal an earlier one) and
    n_repeat_words (words in runs of five found more than once), base_failed (fewer than 10 words, or over a fifth of them
    repeated) and kept. A document is kept unless it failed on these figures or lost more than the share most_lost of its
    characters. A null text counts as an empty one and is not kept. Everything is computed inside the row, whatever the
    length of the text, so no data is shuffled.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.split("text", "\n").alias("lines"),
        F.expr(f"transform(array_remove(split(text, r'{SEPARATORS}'), ''), w -> xxhash64(w))").alias("words"))
    figures = lines.select(
        "doc_id",
        F.length("text").alias("size"),
        F.filter("lines", lambda line: ~failed_line(line)).alias("left"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SEPARATORS, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("filled"),
        F.expr(f"""if(size(words) < {RUN}, cast(array() as array<bigint>), transform(sequence(0, size(words) - {RUN}),
            i -> xxhash64({", ".join(f"words[i + {k}]" for k in range(RUN))})))""").alias("runs"))
    # Most texts repeat no run; only the others are sorted to find where the repeated ones start.
    placed = figures.withColumn("runs", F.expr("""if(size(array_distinct(runs)) = size(runs),
        cast(array() as array<struct<run: bigint, at: int>>),
        sort_array(transform(runs, (r, i) -> struct(r as run, i as at))))"""))
    again = placed.withColumn("runs", F.expr("""sort_array(transform(filter(runs, (r, i) ->
        coalesce(get(runs, i - 1).run = r.run, false) or coalesce(get(runs, i + 1).run = r.run, false)), r -> r.at))"""))
    counted = again.select(
        "doc_id", "size", F.array_join("left", "\n").alias("text"), "n_words", "word_chars", "n_symbols",
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        F.expr(f"""aggregate(transform(runs, (at, i) -> least({RUN}, coalesce(get(runs, i + 1) - at, {RUN}))),
            0L, (sum, n) -> sum + n)""").alias("n_repeat_words"))
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.length("text") >= (1 - most_lost) * F.col("size"))).drop("size")


def run_clean_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line-cleaning figures and verdict of all documents."""
    return clean_lines(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.length("text").alias("chars_left"))
