"""Fitting of text classifiers on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import text_bytes


def held_out(folds: int, fold: int):
    """True for documents of the fold that no model learns from: crc32 of the doc_id as text, modulo folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, describe: Callable[[list[bytes]], list[bytes]],
        learn: Callable[[list[bytes], list[int]], bytes]) -> bytes:
    """The model that learn(features, targets) makes from at most max_rows labelled documents.

    The sample takes the labelled documents that come first by a hash of their doc_id, so it is the same in every run.
    Labels other than 0 and 1 and labels without a document are ignored; of repeated labels the larger counts, of documents
    with the same doc_id one. describe turns texts into their features where the documents lie. One task learns from the
    features, and only the model travels to the driver. Without labelled documents the model is made from empty lists.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    targets = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("target"))
               .where("doc_id is not null and target in (0, 1)").groupBy("doc_id").agg(F.max("target").alias("target"))
               .join(texts.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(describe(text_bytes(batch.column("text"))), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("target"), found], ["doc_id", "target", "features"])

    described = texts.join(F.broadcast(targets), "doc_id").mapInArrow(extract, "doc_id long, target int, features binary")
    rows = (described.groupBy("doc_id", "target").agg(F.max("features").alias("features"))
            .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, wanted = [], []
        for batch in batches:
            features += batch.column("features").to_pylist()
            wanted += batch.column("target").to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array([learn(features, wanted)], pa.binary())], ["model"])

    model = rows.mapInArrow(train, "model binary").first()
    return bytes(model[0]) if model else learn([], [])


def scored(docs: DataFrame, score: Callable[[list[bytes]], list[float]]) -> DataFrame:
    """The documents with all their columns and a score between 0 and 1."""
    source = docs.withColumn("score", F.lit(0.0))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(score(text_bytes(batch.column("text").cast(pa.string()))), pa.float64())
            yield batch.set_column(batch.schema.get_field_index("score"), "score", scores)

    return source.mapInArrow(add, source.schema)
