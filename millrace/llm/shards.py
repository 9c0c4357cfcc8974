"""Assignment of documents to shards by jump consistent hashing.

A document's key alone decides its shard; no table of shards is kept. When a shard is appended, every shard gives up the
same small share of its documents to the new one, and no document moves between old shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.columns import set_aside

SHARDS = 24
PARTS = 256  # groups of a shard that are numbered on their own


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key: the last jump target below the number of shards."""
    keys = keys.astype(np.uint64)
    shard, target = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = target[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = 2.0 ** 31 / ((keys[moving] >> np.uint64(33)) + np.uint64(1)).astype(float)
        target[moving] = ((shard[moving] + 1) * step).astype(np.int64)
        moving = moving[target[moving] < shards]
    return shard


def shard_of(key, shards: int):
    """Column with the shard of a long key column."""
    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards))
    return jump(key)


def assign_shards(docs: DataFrame, shards: int = SHARDS, parts: int = PARTS) -> DataFrame:
    """The documents with all their columns, their shard (from 0) and their slot, a gapless number from 0 in the shard.

    docs needs doc_id and text. The shard depends on the doc_id and the number of shards only; rows with a null doc_id go
    by their text. Slots follow a hash of the key, then doc_id and a checksum of the text, so equal rows may swap slots.
    Columns named shard or slot are replaced. Each shard is numbered in parts, whose sizes are counted first: no task has
    to sort a whole shard.
    """
    held, given = set_aside(docs.drop("shard", "slot"), "doc_id", "text")
    return _numbered(_keyed(held, shards, parts)).select(*given, "shard", "slot")


def _keyed(docs: DataFrame, shards: int, parts: int) -> DataFrame:
    docs = docs.withColumn("_key", F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("text").cast("string"))))
    return docs.withColumn("shard", shard_of(F.col("_key"), shards)).withColumn(
        "_part", F.pmod(F.xxhash64("_key"), F.lit(parts)))


def _numbered(keyed: DataFrame) -> DataFrame:
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    inside = Window.partitionBy("shard", "_part").orderBy("_key", "doc_id", F.xxhash64("text"))
    return (keyed.withColumn("slot", F.row_number().over(inside) - 1).join(offsets, ["shard", "_part"])
            .withColumn("slot", F.col("slot") + F.col("_offset")).drop("_offset"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents as Parquet below path, one folder per shard."""
    assign_shards(docs, shards).write.partitionBy("shard").parquet(path)


def run_assign_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of all documents in 24 shards, with their size and checksum and their shard if there were 25."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.when(F.col("doc_id").isNull(), F.col("text")).alias("text"))
    placed = _numbered(_keyed(slim, SHARDS, PARTS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"),
                         shard_of(F.col("_key"), SHARDS + 1).alias("grown_shard"))
