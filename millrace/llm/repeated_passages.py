"""Removal of passages that already occurred earlier in the corpus.

A difference cover of a period holds positions such that any two offsets can be shifted by the same amount onto covered
positions. Runs of words are hashed only where they start at a covered position of their document. Two equal passages of
`length` words then share at least one such anchor at the same place inside both. Anchors found once in the corpus rule
out almost all of the text; only passages around repeated anchors are hashed in full and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.words import blocks, hash_words, mix, runs, text_bytes

PERIOD = 13
COVER = (0, 1, 3, 9)  # every difference modulo 13 is a difference of two of these
PLACES = "key long, doc_id long, start int, repeated boolean"


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove each word covered by a run of `length` words that also starts earlier in the corpus.

    docs needs doc_id and text. Earlier means in a document with a smaller doc_id, or further ahead in the same one; runs
    are judged on the texts as given, so a removed passage still counts as an earlier one. Words are runs of characters
    that are not white space. `length` must be at least the period of the anchors, 13.

    Returns doc_id, text (the words left, joined by single spaces), n_words and n_removed for every row. A null or empty
    text has no words and gives an empty one. Rows with the same doc_id must repeat its text and are one document; rows
    with a null doc_id take no part and keep their words.
    """
    if length < PERIOD:
        raise ValueError(f"length must be at least {PERIOD}")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    unknown = docs.where("doc_id is null").select("doc_id", "text", F.lit(False).alias("copy"),
                                                  F.lit(None).cast("array<int>").alias("starts"))
    docs = docs.where("doc_id is not null")
    # A text that an earlier document has as a whole repeats all of its runs there; it needs no search.
    digests = docs.select("doc_id", F.md5("text").alias("digest")).where("digest is not null")
    copies = (digests.join(digests.groupBy("digest").agg(F.min("doc_id").alias("first")), "digest")
              .where("doc_id > first").select("doc_id").distinct().withColumn("copy", F.lit(True)))
    # One exchange of the texts serves all steps.
    docs = docs.repartition("doc_id").join(copies, "doc_id", "left").withColumn("copy", F.coalesce("copy", F.lit(False)))
    new = docs.where("not copy").select("doc_id", "text")
    by_key = Window.partitionBy("key")
    near = _repeated(new.mapInArrow(_anchors(length - PERIOD + 1), PLACES), F.count("*").over(by_key) > 1)
    windows = new.join(near, "doc_id").mapInArrow(_windows(length), PLACES)
    later = _repeated(windows, F.rank().over(by_key.orderBy("doc_id", "start")) > 1)
    result = "doc_id long, text string, n_words long, n_removed long"
    return docs.join(later, "doc_id", "left").mapInArrow(_remover(length), result).union(
        unknown.mapInArrow(_remover(length), result))


def _repeated(places: DataFrame, test: Column) -> DataFrame:
    """Starts of each document's places that are known to be repeated or pass the test."""
    return (places.withColumn("found", F.col("repeated") | test).where("found")
            .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))


def _places(keys: np.ndarray, ids: np.ndarray, starts: np.ndarray, first_only: bool) -> pa.RecordBatch:
    """Rows for places with their keys.

    Of equal keys in one batch only the earliest place keeps its key; the others are known to be repeated and get a key
    of their own, so that a passage found everywhere sends one row from each batch to its key's task. With first_only the
    earliest place is not itself a repeat.
    """
    order = np.lexsort((starts, ids, keys))
    keys, ids, starts = keys[order], ids[order], starts[order]
    follows = np.concatenate([[False], keys[1:] == keys[:-1]]) if len(keys) else np.zeros(0, bool)
    repeated = follows.copy()
    if first_only:
        lead = np.maximum.accumulate(np.where(follows, 0, np.arange(len(keys)))) if len(keys) else order
        repeated &= (ids != ids[lead]) | (starts != starts[lead])
    elif len(keys):
        repeated[:-1] |= follows[1:]
    own = mix(ids.astype(np.uint64) * np.uint64(1_000_003) + starts.astype(np.uint64))
    keys = np.where(follows & repeated, own, keys)
    back = np.argsort(order)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[back].view(np.int64)), pa.array(ids[back], pa.int64()),
         pa.array(starts[back].astype(np.int32)), pa.array(repeated[back])], ["key", "doc_id", "start", "repeated"])


def _gather(parts: list[tuple], first_only: bool) -> pa.RecordBatch:
    keys, ids, starts = (np.concatenate(c) for c in zip(*parts, strict=True))
    return _places(keys, ids, starts, first_only)


def _anchors(length: int):
    covered = np.isin(np.arange(PERIOD), COVER)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column("doc_id").to_numpy(zero_copy_only=False), []
            for at, texts in blocks(text_bytes(batch.column("text"))):
                words = hash_words(texts)
                keys, first = runs(words, length)
                owner = words.owner[first]
                start = first - words.bounds[owner]
                use = covered[start % PERIOD]
                parts.append((keys[use], ids[at + owner[use]], start[use]))
            if parts:
                yield _gather(parts, first_only=False)
    return find


def _windows(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, near = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("starts")
            parts = []
            for at, texts in blocks(text_bytes(batch.column("text"))):
                words = hash_words(texts)
                keys, first = runs(words, length)
                change = np.zeros(len(words.hashes) + PERIOD + 1, np.int64)
                for k in range(len(texts)):
                    anchors = near[at + k].values.to_numpy()
                    anchors = anchors[anchors < words.bounds[k + 1] - words.bounds[k]] + words.bounds[k]
                    np.add.at(change, np.maximum(anchors - PERIOD + 1, words.bounds[k]), 1)
                    np.add.at(change, anchors + 1, -1)
                use = np.cumsum(change)[first] > 0
                owner = words.owner[first[use]]
                parts.append((keys[use], ids[at + owner], first[use] - words.bounds[owner]))
            if parts:
                yield _gather(parts, first_only=True)
    return find


def _remover(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, copy, out = batch.column("starts"), batch.column("copy"), []
            for k, text in enumerate(text_bytes(batch.column("text"))):
                words = text.split()  # of bytes: at ASCII white space only
                total, gone = len(words), 0
                if copy[k].as_py():
                    words, gone = ([], total) if total >= length else (words, 0)
                elif starts[k].is_valid:
                    change = np.zeros(total + length + 1, np.int64)
                    found = starts[k].values.to_numpy()
                    found = found[found < total]
                    np.add.at(change, found, 1)
                    np.add.at(change, found + length, -1)
                    kept = np.cumsum(change)[:total] == 0
                    words = [w for w, keep in zip(words, kept.tolist(), strict=True) if keep]
                    gone = total - len(words)
                out.append((b" ".join(words).decode(), total, gone))
            texts, totals, removed = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()),
                 pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])
    return remove


def run_remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words kept of every document, as a digest, after removal of repeated passages of 20 words or more."""
    left = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
