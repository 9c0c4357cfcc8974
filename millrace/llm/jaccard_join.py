"""Similarity join of documents on the Jaccard similarity of their word shingles, reduced to groups of linked documents.

Jaccard distance is a metric, so documents that are close to each other have nearly the same distance to any third one.
Almost all documents share no shingle with almost all others, though, and no choice of document pivots can tell apart
things that all lie at distance 1. The first level therefore takes shingles as pivots: under a random ranking of all
shingles a document lies in the region of its lowest-ranked ones. Twenty rankings copy each document into twenty
regions; a pair at the similarity bound misses all of them with a chance of about 1e-9, and more similar pairs with less.
Inside a region, documents are pivots: every link is decided by the exact similarity, and the triangle inequality shows
which documents a later pivot need not be compared with. Regions with too many shingles for one task are split into
blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.llm.words import blocks, distinct, hash_words, mix, runs, text_bytes
from millrace.session import shared_dir

RANKINGS = 20  # chance to miss a pair of similarity s: (1 - s * s) ** RANKINGS
REGION_SHINGLES = 2_000_000  # shingles of one block, 16 MB
PIVOTS = 8  # distances kept to skip comparisons

_SEEDS = mix(np.arange(1, 2 * RANKINGS + 1, dtype=np.uint64)) | np.uint64(1)


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, similarity: int = 80,
                          region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar sets of word shingles.

    docs needs doc_id and text; other columns are ignored. Words are runs of characters that are not white space, with
    A to Z in lower case. A document with fewer words than a shingle has one shingle, its whole sequence; one without
    words, or with a null text, has none and is linked with nothing. Two documents link when 100 * shared shingles >=
    similarity * all shingles of both.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the group, for every row. Rows that repeat a
    doc_id are one document with the links of all its rows; a null doc_id takes part in no group and keeps a null
    component_id.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = docs.mapInArrow(_signer(shingle), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")
    signed = signed.checkpoint()
    same_set = ["n_shingles", "set_a", "set_b"]
    sets = (signed.where("doc_id is not null and n_shingles > 0").groupBy(*same_set)
            .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")).checkpoint())
    equal = signed.where("doc_id is not null and n_shingles > 0").join(sets.drop("bands"), same_set)

    regions = _regions(sets)
    links = _compare(docs, _deal(regions, region_shingles), shingle, similarity).checkpoint()
    groups = connected_components(links.union(equal.select("doc_id", "id")))
    split = regions.groupBy("region").agg(F.sum("n_shingles").alias("load")).where(F.col("load") > region_shingles)
    rest = _unsettled(regions.join(split.select("region"), "region"), groups).checkpoint()
    if not rest.isEmpty():
        more = _compare(docs, _deal(rest, region_shingles), shingle, similarity)
        groups = connected_components(links.union(more).union(equal.select("doc_id", "id")))
    return (signed.select("doc_id", "n_shingles").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_per_group(docs: DataFrame, shingle: int = 5, similarity: int = 80) -> DataFrame:
    """The documents without near copies: of each group only the one with the smallest doc_id stays, with all columns."""
    groups = near_duplicate_groups(docs, shingle, similarity)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def _regions(sets: DataFrame) -> DataFrame:
    """Rows (region, id, n_shingles, spread): the documents of each region that has more than one.

    Of regions with the same documents one is enough. spread marks the pivots of a region, about as many as one block
    takes; they are compared with all the others.
    """
    members = sets.select("id", "n_shingles", F.explode("bands").alias("region"))
    kinds = (members.groupBy("region").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(id))").alias("who"))
             .where("n > 1").groupBy("n", "who").agg(F.min("region").alias("region")))
    return members.join(kinds.select("region"), "region").withColumn("spread", F.lit(None).cast("boolean")).checkpoint()


def _deal(regions: DataFrame, load: int) -> DataFrame:
    """Blocks of each region: rows (id, blocks), so that documents marked spread meet all others of their region.

    Without marks, a region of more than one block takes a hashed share of its documents as pivots.
    """
    size = regions.groupBy("region").agg(
        F.ceil(F.sum("n_shingles") / load).alias("tall"),
        F.greatest(F.lit(1), F.ceil(F.sum(F.when(F.col("spread"), F.col("n_shingles"))) / load)).alias("wide"))
    dealt = regions.join(size, "region").withColumn(
        "spread", F.coalesce("spread", F.expr("tall > 1 and pmod(xxhash64(id, 1), tall) = 0")))
    return dealt.select("id", F.explode(F.expr("""
        array_distinct(concat(
            transform(sequence(0, wide - 1), j -> xxhash64(region, pmod(xxhash64(id, 2), tall), j)),
            if(spread and tall > 1,
               transform(sequence(0, tall - 1), i -> xxhash64(region, i, pmod(xxhash64(id, 3), wide))),
               cast(array() as array<bigint>))))""")).alias("block")).groupBy("id").agg(
        F.collect_set("block").alias("blocks"))


def _unsettled(regions: DataFrame, groups: DataFrame) -> DataFrame:
    """Split regions whose documents are not all in one group yet; documents outside the largest group are spread."""
    known = regions.drop("spread").join(groups, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    largest = (known.groupBy("region", "component_id").agg(F.sum("n_shingles").alias("n"))
               .groupBy("region").agg(F.max_by("component_id", "n").alias("largest"), F.count("*").alias("parts"))
               .where("parts > 1"))
    return known.join(largest, "region").select("region", "id", "n_shingles",
                                                (F.col("component_id") != F.col("largest")).alias("spread"))


def _compare(docs: DataFrame, dealt: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """Links (a, b) found inside the blocks."""
    members = docs.join(dealt, docs["doc_id"] == dealt["id"]).select("doc_id", "text", "blocks")
    return (members.mapInArrow(_packer(shingle), "block long, id long, shingles binary")
            .repartition("block").sortWithinPartitions("block")
            .mapInArrow(_linker(similarity), "a long, b long"))


def shingle_sets(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, one text after the other, and the bounds of each text's part."""
    words = hash_words(texts, fold_case=True)
    hashes, first = runs(words, n)
    cuts = np.searchsorted(first, words.bounds)
    parts = []
    for k in range(len(texts)):
        if cuts[k + 1] > cuts[k]:
            parts.append(distinct(hashes[cuts[k]:cuts[k + 1]]))
        elif words.bounds[k + 1] > words.bounds[k]:
            whole = np.uint64(words.bounds[k + 1] - words.bounds[k])
            for h in words.hashes[words.bounds[k]:words.bounds[k + 1]]:
                whole = mix(np.array([whole], np.uint64) ^ h)[0]
            parts.append(np.array([whole], np.uint64))
        else:
            parts.append(np.zeros(0, np.uint64))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), np.cumsum([0, *map(len, parts)])


def _signer(shingle: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], [], []]
            for _, texts in blocks(text_bytes(batch.column("text"))):
                shingles, bounds = shingle_sets(texts, shingle)
                size, filled = np.diff(bounds), np.diff(bounds) > 0
                sums = np.zeros((2, len(texts)), np.uint64)
                bands = np.zeros((len(texts), RANKINGS), np.uint64)
                if filled.any():
                    at = bounds[:-1][filled]
                    for k, salt in enumerate(_SEEDS[:2]):
                        sums[k, filled] = np.add.reduceat(mix(shingles ^ salt), at)
                    for k in range(RANKINGS):
                        low = [np.minimum.reduceat((shingles * seed) ^ (shingles >> np.uint64(29)), at)
                               for seed in _SEEDS[2 * k:2 * k + 2]]
                        bands[filled, k] = mix(low[0] ^ mix(low[1] + np.uint64(k)))
                for column, values in zip(out, (size, *sums.view(np.int64), bands.view(np.int64)), strict=True):
                    column.append(values)
            size, set_a, set_b, bands = (np.concatenate(c) if c else np.zeros(0, np.int64) for c in out)
            offsets = np.arange(len(size) + 1, dtype=np.int32) * RANKINGS
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(set_a), pa.array(set_b),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel(), pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return sign


def _packer(shingle: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, where = batch.column("doc_id").to_pylist(), batch.column("blocks").to_pylist()
            for first, texts in blocks(text_bytes(batch.column("text"))):
                shingles, bounds = shingle_sets(texts, shingle)
                rows = [(b, ids[first + k], shingles[bounds[k]:bounds[k + 1]].tobytes())
                        for k in range(len(texts)) for b in where[first + k]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    ["block", "id", "shingles"])
    return pack


def _linker(similarity: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, sets, found = None, [], [], []
        for batch in batches:
            for key, doc_id, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != block:
                    found += link_block(ids, sets, similarity)
                    block, ids, sets = key, [], []
                ids.append(doc_id)
                sets.append(np.frombuffer(shingles, np.uint64))
            if len(found) > 10_000:
                yield _pairs(found)
                found = []
        yield _pairs(found + link_block(ids, sets, similarity))
    return link


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def link_block(ids: list[int], sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Links that connect the documents of one block exactly as all its links would, at most one per document.

    Each document in turn is the pivot. It is compared only if some document of another group could be near it: one
    whose distances to all earlier pivots differ by no more than the distance of a link.
    """
    if len(ids) < 2:
        return []
    size = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(size)[:-1]])
    kinds, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    group = np.arange(len(ids))
    reach, seen = 1 - similarity / 100 + 1e-9, np.zeros((0, len(ids)))
    for pivot in range(len(ids)):
        other = group != group[pivot]
        for row in seen:
            other &= np.abs(row - row[pivot]) <= reach
        if not other.any():
            continue
        mark = np.zeros(len(kinds), np.int64)
        mark[shingles[starts[pivot]:starts[pivot] + size[pivot]]] = 1
        shared = np.add.reduceat(mark[shingles], starts)
        whole = size + size[pivot] - shared
        if len(seen) < PIVOTS:
            seen = np.vstack([seen, 1 - shared / whole])
        near = np.unique(group[100 * shared >= similarity * whole])
        if len(near) > 1:
            group[np.isin(group, near)] = near[0]
    low = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(low, group, np.array(ids))
    return [(i, int(low[g])) for i, g in zip(ids, group, strict=True) if i != low[g]]


def run_near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of five words, similarity 0.8 or more."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
