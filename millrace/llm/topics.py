"""Topics of texts, learned from the words of all documents by k-means.

A text becomes a short vector: each of its different words adds one to, or takes one from, the place that its hash names.
Less the usual vector of its language, in which the words that every text has stand out, texts on the same subject point the
same way. Vectors and centroids are whole numbers, so that a topic doesn't depend on the order in which sums are formed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import blocks, distinct, hash_words
from millrace.session import scratch_path

PLACES = 128
LENGTH = 4096  # of each vector before rounding
TOPICS = 12
ROUNDS = 6

_HASH_BITS = 40


def sketches(texts: list[bytes]) -> np.ndarray:
    """One vector of PLACES whole numbers for each text; all zeros without words."""
    parts = [np.zeros((0, PLACES), np.int16)]
    for _, part in blocks(texts):
        words = hash_words(part, fold_case=True)
        kinds = distinct(words.owner << _HASH_BITS | (words.hashes >> np.uint64(64 - _HASH_BITS)).astype(np.int64))
        sign = (kinds >> 20 & 1) * 2 - 1
        counts = np.bincount((kinds >> _HASH_BITS) * PLACES + kinds % PLACES, sign, len(part) * PLACES).reshape(-1, PLACES)
        size = np.sqrt((counts ** 2).sum(1, keepdims=True))
        parts.append(np.rint(counts * LENGTH / np.maximum(size, 1)).astype(np.int16))
    return np.concatenate(parts)


def as_lists(vectors: np.ndarray) -> pa.Array:
    """Rows of a matrix as an Arrow array of lists."""
    return pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * PLACES, pa.array(vectors.ravel(), pa.int16()))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, PLACES).astype(np.float64)


def _nearest(centroids: np.ndarray, sketch: Column, usual: Column) -> Column:
    """Number of the centroid nearest to a text's vector less the usual one of its language; of equals the first."""
    @F.arrow_udf("int")
    def nearest(own: pa.Array, language: pa.Array) -> pa.Array:
        nearness = 2 * (_matrix(own) - _matrix(language)) @ centroids.T - (centroids ** 2).sum(1)
        return pa.array(nearness.argmax(1), pa.int32())
    return nearest(sketch, usual)


def _means(part: str) -> Column:
    """Mean vector of a group, rounded; part is the SQL of one place, with {} for its number."""
    return F.expr(f"array({', '.join(f'cast(round(sum({part.format(k)}) / count(1)) as smallint)' for k in range(PLACES))})")


def with_topics(table: DataFrame, language: Column, topics: int = TOPICS, rounds: int = ROUNDS) -> DataFrame:
    """The rows with all their columns but _sketch, and the column topic.

    table must be a stored one, since every round reads it, and hold the vector of each text as _sketch. Topics are named
    "topic 0", "topic 1" and so on; texts without words have the topic "none". Each round sums the vectors of every topic over all
    rows; only the centroids, a fixed number, reach the driver.
    """
    spark = table.sparkSession
    worded = F.exists("_sketch", lambda x: x != 0)
    named = table.withColumn("_language", F.coalesce(language.cast("string"), F.lit("")))
    # Read back from a written table, whose size the planner knows: it is sent to all executors only if it is small.
    path = scratch_path(spark, "usual-words")
    named.where(worded).groupBy("_language").agg(_means("_sketch[{}]").alias("_usual")).write.parquet(path)
    placed = named.join(spark.read.parquet(path), "_language", "left").withColumn("_usual", F.coalesce("_usual", "_sketch"))
    centroids = np.random.default_rng(0).choice([-1.0, 1.0], (topics, PLACES)) * round(LENGTH / PLACES ** 0.5)
    for _ in range(rounds):
        assigned = placed.where(worded).select(_nearest(centroids, F.col("_sketch"), F.col("_usual")).alias("topic"), "_sketch", "_usual")
        for number, mean in assigned.groupBy("topic").agg(_means("_sketch[{0}] - _usual[{0}]")).collect():
            centroids[number] = mean
    number = _nearest(centroids, F.col("_sketch"), F.col("_usual"))
    return placed.withColumn("topic", F.when(worded, F.concat(F.lit("topic "), number)).otherwise("none")).drop(
        "_sketch", "_language", "_usual")
