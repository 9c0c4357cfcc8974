"""Sampling of documents so that the tokens of a corpus match target shares by source, language and topic at once.

Iterative proportional fitting scales the weights of all groups to the targets of one property after the other, until all
three hold. It works on one row per combination of source, language and topic, not on documents.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tiktoken import Encoding

from millrace.llm.columns import set_aside
from millrace.llm.token_trees import PieceCounts, read_vocabulary
from millrace.llm.topics import as_lists, sketches, with_topics
from millrace.llm.words import text_bytes
from millrace.session import scratch_path, shared_dir

SIDES = ("source", "lang", "topic")
EVENNESS = 0.7  # target share of a group: its own share to this power, scaled to a sum of 1
KEPT_TOKENS = 0.5
TOLERANCE = 1e-3  # of a target share
PATIENCE = 10  # rounds in which the largest gap must shrink by a twentieth


def measured(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """The documents with all their columns, n_tokens and _sketch, the vector that topics are learned from."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("n_tokens long, sketch array<smallint>")
    def measure(texts: pa.Array) -> pa.Array:
        encoding = _encoding(sent.value)
        tokens = pa.array([len(encoding.encode_ordinary(text or "")) for text in texts.to_pylist()], pa.int64())
        return pa.StructArray.from_arrays([tokens, as_lists(sketches(text_bytes(texts)))], ["n_tokens", "sketch"])

    figures = docs.withColumn("_figures", measure(F.col("text").cast("string")))
    return figures.withColumn("n_tokens", F.col("_figures.n_tokens")).withColumn("_sketch", F.col("_figures.sketch")).drop("_figures")


@cache
def _encoding(vocabulary: bytes) -> Encoding:
    return PieceCounts(vocabulary).encoding


def fitted_weights(groups: DataFrame, evenness: float = EVENNESS, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Weight of each group of documents: rows (source, lang, topic, n_tokens) get the column weight.

    targets may give a table (value, share) for any of the three properties; values that it lacks get no weight. The others
    aim at shares that are more even than the given ones. Targets that the documents cannot meet are a ValueError. The even
    shares are only aims: where they contradict the targets or each other, they are met as far as possible, with a warning.
    """
    shared_dir(groups.sparkSession)
    total = F.sum("n_tokens").over(Window.partitionBy(F.lit(0)))
    goals = groups
    for side in SIDES:
        if targets and side in targets:
            wanted = targets[side].select(F.col("value").alias(side), (F.col("share") / F.sum("share").over(
                Window.partitionBy(F.lit(0)))).alias(f"_{side}"))
            goals = goals.join(wanted, side, "left").fillna(0.0, [f"_{side}"])
            lost = wanted.join(groups.where("n_tokens > 0"), side, "left_anti").where(F.col(f"_{side}") > 0)
            if not groups.isEmpty() and (missing := [row[0] for row in lost.select(side).take(5)]):
                raise ValueError(f"targets for {side} name values without tokens: {missing}")
        else:
            own = groups.groupBy(side).agg(F.pow(F.sum("n_tokens").cast("double"), evenness).alias("power"))
            goals = goals.join(own.select(side, (F.col("power") / F.sum("power").over(
                Window.partitionBy(F.lit(0)))).alias(f"_{side}")), side)
    fitted = goals.withColumn("_total", total).withColumn("_fit", F.col("n_tokens").cast("double")).checkpoint()
    fitted, gap = _raked(fitted, SIDES)
    given = [side for side in SIDES if targets and side in targets]
    if gap > TOLERANCE and given:
        fitted, missed = _raked(fitted, given)
        if missed > TOLERANCE:
            raise ValueError(f"targets for {', '.join(given)} contradict each other: a share stays {missed:.1%} off its target")
    if gap > TOLERANCE:
        warnings.warn(f"even shares of {', '.join(SIDES)} cannot all be met: one stays {gap:.1%} off its aim", stacklevel=2)
    return fitted.select(*SIDES, "n_tokens", F.coalesce(F.try_divide("_fit", "n_tokens"), F.lit(1.0)).alias("weight"))


def _raked(fitted: DataFrame, sides: Sequence[str]) -> tuple[DataFrame, float]:
    """Scale _fit to the shares of each side in turn until all hold or come no closer; also the largest gap found last."""
    gaps: list[float] = []
    while True:
        scaled = fitted.withColumn("_gap", F.lit(0.0))
        for side in sides:
            goal = F.col(f"_{side}") * F.col("_total")
            scaled = (scaled.withColumn("_now", F.sum("_fit").over(Window.partitionBy(side)))
                      .withColumn("_gap", F.greatest("_gap", F.try_divide(F.abs(F.col("_now") - goal), goal)))
                      .withColumn("_fit", F.coalesce(F.try_divide(F.col("_fit") * goal, F.col("_now")), F.lit(0.0))))
        scaled = scaled.checkpoint()
        gaps.append(scaled.agg(F.max("_gap")).first()[0] or 0.0)
        fitted = scaled.drop("_gap", "_now")
        if gaps[-1] <= TOLERANCE or len(gaps) > PATIENCE and gaps[-1] > 0.95 * gaps[-1 - PATIENCE]:
            return fitted, gaps[-1]


def mixing_probabilities(docs: DataFrame, topic: Column | None = None, kept_tokens: float = KEPT_TOKENS,
                         evenness: float = EVENNESS, targets: dict[str, DataFrame] | None = None,
                         vocabulary: bytes | None = None) -> DataFrame:
    """The documents with all their columns, n_tokens, topic, weight, expected_copies, probability, copies and sampled.

    docs needs doc_id, text, source and lang; columns of the added names are replaced. Without a given topic, topics are
    learned from the texts. expected_copies is in proportion to the weight of a document's group, such that the tokens of all
    copies are expected to make up the share kept_tokens of all tokens and to meet the targets. Where a group has too few
    tokens for its part, its documents are taken more than once: copies is expected_copies, rounded down or up at random.
    sampled marks documents with a copy, probability is the chance of that. The draw is a hash of the doc_id (of the text
    where that is null), so it is the same in every run and for repeated rows. Null sources, languages and topics are groups
    of their own; texts without tokens weigh 1. The documents are stored once with their token counts, since topics and
    weights take several passes.
    """
    spark, text = docs.sparkSession, F.col("text").cast("string")
    path = scratch_path(spark, "mixing-documents")
    measured(docs if topic is None else docs.withColumn("topic", topic), vocabulary or read_vocabulary()).write.parquet(path)
    docs = spark.read.parquet(path)
    docs = with_topics(docs, F.col("lang")) if topic is None else docs.drop("_sketch")
    names = {side: F.coalesce(F.col(side).cast("string"), F.lit("")) for side in SIDES}
    groups = docs.groupBy(*(c.alias(k) for k, c in names.items())).agg(F.sum("n_tokens").alias("n_tokens")).checkpoint()
    # Read back from a written table, whose size the planner knows: it is sent to all executors only if it is small.
    path = scratch_path(spark, "mixing-weights")
    weights = fitted_weights(groups, evenness, targets)
    weights.select(*(F.col(side).alias(f"_{side}") for side in SIDES), "n_tokens", "weight").write.parquet(path)
    weights = spark.read.parquet(path)
    draw = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), text)), F.lit(1 << 40)) / (1 << 40)
    match = [names[side] == F.col(f"_{side}") for side in SIDES]
    added = ("weight", "expected_copies", "probability", "copies", "sampled")
    expected, whole = F.col("expected_copies"), F.floor("expected_copies")
    return (docs.drop(*added).join(weights.drop("n_tokens"), match).drop(*(f"_{side}" for side in SIDES))
            .withColumn("expected_copies", F.col("weight") * kept_tokens).withColumn("probability", F.least(F.lit(1.0), expected))
            .withColumn("copies", whole + (draw < expected - whole).cast("long")).withColumn("sampled", F.col("copies") > 0))


def sample_mixture(docs: DataFrame) -> DataFrame:
    """The sampled documents with all their columns unchanged, one row for each copy."""
    held, given = set_aside(docs, "doc_id", "text", "source", "lang")
    mixed = mixing_probabilities(held).where("sampled")
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(*given)


def run_mixing_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight, expected and drawn copies of all documents."""
    return mixing_probabilities(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "weight", "expected_copies", "probability", "copies", "sampled")
