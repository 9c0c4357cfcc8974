"""Quality scores from a factorisation machine over hashed words and figures on a text's structure.

Besides a weight per feature the model has a short vector per feature; the product of two vectors is the weight of that
pair, so that pairs never seen together still get one. The sum over all pairs equals half of the squared sum minus the sum
of squares, which takes time in proportion to the number of features.
"""

from __future__ import annotations

import io

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import labelled
from millrace.llm.words import blocks, hash_words

WORD_BITS = 14
FACTORS = 4
MAX_TRAINING_ROWS = 10_000
EPOCHS, BATCH, RATE, DECAY = 8, 50, 0.05, 1e-4
FOLDS, HELD_OUT_FOLD = 4, 2
STRUCTURE = 10
PAIR = np.dtype([("at", np.int32), ("value", np.float64)])


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of a block of texts: (text, feature, value) of hashed words by their share, and of the structure figures."""
    words = hash_words(texts)
    n, owner, count = len(texts), words.owner, np.diff(words.bounds)
    total = np.maximum(count, 1)
    kinds, times = np.unique(owner << WORD_BITS | (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64),
                             return_counts=True)
    row = kinds >> WORD_BITS
    share = times / np.sqrt(np.bincount(row, times.astype(float) ** 2, n))[row]
    size = np.array([len(t) + 1 for t in texts])
    firsts = np.concatenate([[0], np.cumsum(size)[:-1]])
    data = words.data

    def bytes_like(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask.astype(np.int64), firsts) / total

    again = np.concatenate([[False], (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])])
    last = data[np.maximum(words.ends - 1, 0)] if len(owner) else np.zeros(0, np.uint8)
    figures = np.stack([
        np.ones(n),
        np.log1p(count) / 5,
        (size - 1) / total / 10,
        bytes_like((data >= ord("A")) & (data <= ord("Z"))),
        bytes_like(np.isin(data, np.frombuffer(b"#*$%&<>@{}[]=_~^\\", np.uint8))),
        bytes_like(data == ord("|")),
        bytes_like(data == ord("!")),
        np.bincount(owner, again, n) / total,
        1 - np.bincount(row, minlength=n) / total,
        np.bincount(owner, np.isin(last, np.frombuffer(b".,;:?", np.uint8)), n) / total,
    ])
    rows = np.concatenate([row, np.tile(np.arange(n), STRUCTURE)])
    columns = np.concatenate([kinds & ((1 << WORD_BITS) - 1), (1 << WORD_BITS) + np.repeat(np.arange(STRUCTURE), n)])
    return rows, columns, np.concatenate([share, figures.ravel()])


def margins(weight: np.ndarray, vectors: np.ndarray, rows, columns, values, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of n texts, and the sum of their feature vectors."""
    scaled = vectors[columns] * values[:, None]
    sums = np.stack([np.bincount(rows, scaled[:, f], n) for f in range(FACTORS)], 1)
    squares = np.bincount(rows, (scaled ** 2).sum(1), n)
    return np.bincount(rows, weight[columns] * values, n) + ((sums ** 2).sum(1) - squares) / 2, sums


def describe(texts: list[bytes]) -> list[bytes]:
    """Features of each text, as pairs of index and value."""
    found = []
    for _, part in blocks(texts):
        rows, columns, values = features(part)
        order = np.argsort(rows, kind="stable")
        pairs = np.rec.fromarrays([columns[order].astype(np.int32), values[order]], PAIR)
        found += [row.tobytes() for row in np.split(pairs, np.searchsorted(rows[order], np.arange(1, len(part))))]
    return found


def learn(described: list[bytes], targets: list[int]) -> bytes:
    """Weights and vectors of all features, by gradient descent with a rate per feature."""
    size, random = (1 << WORD_BITS) + STRUCTURE, np.random.default_rng(0)
    weight, vectors = np.zeros(size), random.normal(0, 0.05, (size, FACTORS))
    seen = np.full((size, 1 + FACTORS), 1e-2)
    wanted = np.array(targets, float)
    held = []
    for k in range(0, len(described), BATCH):
        parts = [np.frombuffer(row, PAIR) for row in described[k:k + BATCH]]
        pairs = np.concatenate(parts)
        held.append((np.repeat(np.arange(len(parts)), [len(part) for part in parts]), pairs["at"], pairs["value"]))
    for _ in range(EPOCHS):
        for k in random.permutation(len(held)):
            rows, columns, values = held[k]
            target = wanted[k * BATCH:(k + 1) * BATCH]
            odds, sums = margins(weight, vectors, rows, columns, values, len(target))
            slope = (1 / (1 + np.exp(-np.clip(odds, -35, 35))) - target)[rows] * values / len(target)
            step = np.concatenate([slope[:, None], slope[:, None] * (sums[rows] - vectors[columns] * values[:, None])], 1)
            used, at = np.unique(columns, return_inverse=True)
            slopes = np.stack([np.bincount(at, step[:, f], len(used)) for f in range(1 + FACTORS)], 1)
            slopes += DECAY * np.column_stack([weight[used], vectors[used]])
            seen[used] += slopes ** 2
            move = RATE * slopes / np.sqrt(seen[used])
            weight[used] -= move[:, 0]
            vectors[used] -= move[:, 1:]
    out = io.BytesIO()
    np.save(out, np.column_stack([weight, vectors]).astype(np.float32))
    return out.getvalue()


def scorer(model: bytes):
    """Function from texts to scores."""
    table = np.load(io.BytesIO(model)).astype(float)

    def score(texts: list[bytes]) -> np.ndarray:
        parts = [margins(table[:, 0], table[:, 1:], *features(part), len(part))[0] for _, part in blocks(texts)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(parts or [np.zeros(0)]), -35, 35)))
    return score


def quality_scores(docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """The documents with all their columns and score, the likelihood (0 to 1) that the text is of good quality.

    docs needs doc_id and text, labels doc_id and quality (0 or 1). Words, structure and length of the text enter a score,
    nothing else. Documents of the held-out fold are never learned from; at most max_training_rows of the others are. Null
    and empty texts are scored as texts without words. Without labels scores lie near one half.
    """
    known = labels.where(~labelled.held_out(FOLDS, HELD_OUT_FOLD))
    model = docs.sparkSession.sparkContext.broadcast(labelled.fit(docs, known, "quality", max_training_rows, describe, learn))
    return labelled.scored(docs, lambda texts: scorer(model.value)(texts))


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents: score, and 1 from a score of 0.7 on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scores = quality_scores(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scores.select("doc_id", labelled.held_out(FOLDS, HELD_OUT_FOLD).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
