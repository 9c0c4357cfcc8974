"""Toxicity scores from a logistic regression over hashed words, word beginnings, word pairs and skipped pairs.

The model learns by FTRL-proximal: every feature has its own learning rate, and weights whose evidence stays below the L1
penalty are exactly zero. Few weights remain, so the model is small enough to send to every executor.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import labelled
from millrace.llm.columns import set_aside
from millrace.llm.words import Words, blocks, distinct, hash_words, mix

BITS = 20  # features are hashed to 2 ** BITS weights
MAX_TRAINING_ROWS = 10_000
EPOCHS = 3
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 3.0, 0.1
FOLDS, HELD_OUT_FOLD = 5, 0


def gram_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every word, its first four and five bytes, and its pairs with the next word and the one after."""
    owner, found = words.owner, [words.hashes]
    owners = [owner]
    start = np.zeros(len(owner), np.uint64)
    for k in range(5):
        at = words.starts + k
        start = (start << np.uint64(8)) | np.where(at < words.ends, words.data[np.minimum(at, len(words.data) - 1)], 0).astype(np.uint64)
        if k >= 3:
            found.append(mix(start + np.uint64(k)))
            owners.append(owner)
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        found.append(mix(words.hashes[:-gap] * np.uint64(2 * gap + 1) + words.hashes[gap:])[same])
        owners.append(owner[gap:][same])
    return np.concatenate(owners), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


def describe(texts: list[bytes]) -> list[bytes]:
    """Distinct features of each text, as 32-bit numbers."""
    found = []
    for _, part in blocks(texts):
        owner, feature = gram_features(hash_words(part, fold_case=True))
        pairs = distinct(owner << BITS | feature)
        cuts = np.searchsorted(pairs, np.arange(1, len(part)) << BITS)
        found += [row.astype(np.int32).tobytes() for row in np.split(pairs & ((1 << BITS) - 1), cuts)]
    return found


def learn(features: list[bytes], targets: list[int]) -> bytes:
    """Weights, and the bias as the last one, as pairs of index and value."""
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    rows = [np.append(np.frombuffer(row, np.int32), np.int32(size - 1)) for row in features]
    rate = (sum(targets) + 1) / (len(targets) + 10)
    base = np.log(rate / (1 - rate))

    def weights(row: np.ndarray) -> np.ndarray:
        zr = z[row]
        w = -(zr - np.sign(zr) * L1) / ((SMOOTHING + np.sqrt(n[row])) / RATE + L2)
        return np.where(np.abs(zr) <= L1, 0.0, w)

    for _ in range(EPOCHS):
        for row, target in zip(rows, targets, strict=True):
            w = weights(row)
            slope = 1 / (1 + np.exp(-np.clip(base + w.sum(), -35, 35))) - target
            grown = n[row] + slope * slope
            z[row] += slope - (np.sqrt(grown) - np.sqrt(n[row])) / RATE * w
            n[row] = grown
    w = weights(np.arange(size))
    w[-1] += base
    used = np.flatnonzero(w)
    return np.rec.fromarrays([used.astype(np.int32), w[used].astype(np.float32)], names="at,weight").tobytes()


def scorer(model: bytes):
    """Function from texts to scores."""
    pairs = np.frombuffer(model, [("at", np.int32), ("weight", np.float32)])
    weight = np.zeros((1 << BITS) + 1)
    weight[pairs["at"]] = pairs["weight"]

    def score(texts: list[bytes]) -> np.ndarray:
        out = np.full(len(texts), weight[-1])
        for first, part in blocks(texts):
            owner, feature = gram_features(hash_words(part, fold_case=True))
            used = weight[feature] != 0
            pairs = distinct(owner[used] << BITS | feature[used])
            out[first:first + len(part)] += np.bincount(pairs >> BITS, weight[pairs & ((1 << BITS) - 1)], len(part))
        return 1 / (1 + np.exp(-np.clip(out, -35, 35)))
    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """The documents with all their columns and score, the likelihood (0 to 1) that the text is toxic.

    docs needs doc_id and text, labels doc_id and toxic (0 or 1). Only the text enters a score. Documents of the held-out
    fold are never learned from; at most max_training_rows of the others are. Null and empty texts get the score of a text
    without known features. Without labels all texts get the same low score.
    """
    known = labels.where(~labelled.held_out(FOLDS, HELD_OUT_FOLD))
    model = docs.sparkSession.sparkContext.broadcast(labelled.fit(docs, known, "toxic", max_training_rows, describe, learn))
    return labelled.scored(docs, lambda texts: scorer(model.value)(texts))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose toxicity score is below the threshold, with all their columns unchanged."""
    held, given = set_aside(docs, "doc_id", "text")
    return toxicity_scores(held, labels).where(F.col("score") < threshold).select(*given)


def run_toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents: score, and 1 from a score of 0.5 on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scores = toxicity_scores(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scores.select("doc_id", labelled.held_out(FOLDS, HELD_OUT_FOLD).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
