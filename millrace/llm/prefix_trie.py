"""A tree of the openings that conversations share, with the tokens that could be computed once for all of them.

The tree is built by peeling. At the deepest turn that two different conversations share, conversations are grouped by
their whole course; every group is a node. Its last turn is stripped, conversations that end one turn earlier join in, and
the rest is grouped again, up to the root. Below that deepest turn each branch is a single course, so that its turns are
stripped in one step however long it is. Every level is written before the next one reads it: a lost executor costs one level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import WORD_SQL
from millrace.session import scratch_path

RUN = 10_000  # conversations ending at a node are listed in runs of so many ids at most

# For the root and each turn: a digest of all turns up to there, and their number of words.
_PATH = f"""aggregate(turns, array(named_struct('key', X'', 'words', 0L)), (path, turn) -> concat(path, array(named_struct(
    'key', unhex(md5(concat(element_at(path, -1).key, encode(concat(
        length(coalesce(turn.role, '')), ':', coalesce(turn.role, ''), coalesce(turn.text, '')), 'UTF-8')))),
    'words', element_at(path, -1).words + regexp_count(coalesce(turn.text, ''), r'{WORD_SQL}')))))"""


def gather_turns(turns: DataFrame) -> DataFrame:
    """Conversations as prefix_trie takes them, from one row per turn: conv_id, turn (its number), role and text.

    A null number comes first; equal numbers are ordered by role, then text. Rows without conv_id belong to none.
    """
    row = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))


def _end_digests(courses: DataFrame) -> DataFrame:
    """key and ends_sha256: SHA-256 of all ids that end at a node, ascending and joined by commas.

    The runs of a node pass by in order, so that even a node where most conversations end takes no memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for next_key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if next_key == key:
                    digest.update(b"," + ids.encode())
                    continue
                done.append((key, digest))
                key, digest = next_key, hashlib.sha256(ids.encode())
            yield table(done)
        yield table([(key, digest)])

    def table(done: list) -> pa.RecordBatch:
        done = [(key, digest.hexdigest()) for key, digest in done if digest]
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()),
                                           pa.array([d for _, d in done], pa.string())], ["key", "ends_sha256"])

    runs = courses.select(F.expr("element_at(path, -1).key").alias("key"), "run", "ids")
    return runs.repartition("key").sortWithinPartitions("key", "run").mapInArrow(digest, "key binary, ends_sha256 string")


def _courses(conversations: DataFrame, path: str) -> DataFrame:
    """The different courses of conversations, written to path: path (see _PATH), depth, conv_id, n_convs, run and ids.

    Conversations of the same course make one row for each run of RUN ids.
    """
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce("turns", F.array()).alias("turns"))
    merged = rows.select("conv_id", F.expr(_PATH).alias("path")).groupBy("path", F.expr(f"floor(conv_id / {RUN})").alias("run")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    merged = merged.withColumn("depth", F.size("path") - 1)
    merged.hint("rebalance", "depth").write.partitionBy("depth").parquet(path)
    return conversations.sparkSession.read.schema(merged.schema).parquet(path)


def _deepest_shared(courses: DataFrame) -> int:
    """The depth of the deepest node that two different courses go through."""
    nodes = courses.select(F.expr("element_at(path, -1).key").alias("end"), F.posexplode("path").alias("depth", "node"))
    shared = nodes.groupBy("node.key", "depth").agg(F.min("end").alias("one"), F.max("end").alias("other")).where("one <> other")
    return shared.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]


def _branches(courses: DataFrame, top: int) -> DataFrame:
    """Nodes of depth top and more, where each branch is a single course; only its first node keeps the path."""
    whole = courses.where(F.col("depth") >= top).groupBy("path", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return whole.withColumn("at", F.explode(F.sequence(F.lit(top), "depth"))).selectExpr(
        f"if(at = {top}, slice(path, 1, at + 1), null) path", "path[at].key key", "path[at - 1].key parent", "at depth", "conv_id",
        "n_convs", "if(at = depth, 0L, 1L) n_children", "1L n_leaves",
        "(n_convs - 1) * (path[depth].words - path[at - 1].words) saved_tokens")


def _merged(ending: DataFrame, below: DataFrame, depth: int) -> DataFrame:
    """Nodes of this depth, from the courses that end here and the nodes one turn deeper."""
    ended = ending.selectExpr("path", "conv_id", "n_convs", "0L n_children", "0L n_leaves", "0L saved_tokens")
    stripped = below.where("path is not null").selectExpr(
        f"slice(path, 1, {depth + 1}) path", "conv_id", "n_convs", "1L n_children", "n_leaves", "saved_tokens")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    return ended.union(stripped).groupBy("path").agg(F.min("conv_id").alias("conv_id"), *sums).selectExpr(
        "path", f"path[{depth}].key key", f"get(path, {depth - 1}).key parent", f"{depth} depth", "conv_id", "n_convs", "n_children",
        "greatest(n_leaves, 1L) n_leaves",
        f"saved_tokens + (n_convs - 1) * (path[{depth}].words - coalesce(get(path, {depth - 1}).words, 0L)) saved_tokens")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the tree, a distinct sequence of first turns.

    conversations needs conv_id and turns, an array of structs with role and text; null ones count as empty, and so do
    null turns. Rows with a null conv_id are left out, other columns ignored. Repeated ids count each time. Without
    conversations there are no nodes. Columns:
    - conv_id: the smallest of the conversations that start with the node
    - depth: its number of turns
    - parent_conv_id: conv_id of the node one turn shorter, null for the root
    - n_convs, n_children: conversations that start with the node, and nodes one turn longer that do
    - n_leaves: childless nodes from here down
    - saved_tokens: words of the last turns from here down, as often as later conversations repeat them
    - ends_sha256: a digest of the ids of the conversations that end here
    """
    spark = conversations.sparkSession
    folder = scratch_path(spark, "prefix-trie")
    courses = _courses(conversations, f"{folder}/courses")
    deepest = _deepest_shared(courses)
    levels = [f"{folder}/{depth}" for depth in range(deepest + 1, -1, -1)]
    _branches(courses, deepest + 1).write.parquet(levels[0])
    for depth, (below, level) in zip(range(deepest, -1, -1), pairwise(levels), strict=True):
        _merged(courses.where(F.col("depth") == depth), spark.read.parquet(below), depth).write.parquet(level)

    nodes = spark.read.parquet(*levels)
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").join(_end_digests(courses), "key", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
