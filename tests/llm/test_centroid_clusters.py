"""Clusters of small made-up vectors against plain Python."""

import hashlib
import math
import random

from millrace.llm.centroid_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def by_hand(rows, clusters, rounds, size):
    kept = [(vec_id, [math.floor(64 * x) for x in v]) for vec_id, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((x - c) ** 2 for x, c in zip(v, centroid, strict=True)), k) for k, centroid in enumerate(centroids))

    for _ in range(rounds):
        groups = [[v for _, v in kept if nearest(v)[1] == k] for k in range(len(centroids))]
        centroids = [[sum(xs) // len(group) for xs in zip(*group, strict=True)] if group else c for group, c in zip(groups, centroids, strict=True)]
    placed = [(vec_id, *nearest(v)) for vec_id, v in kept]
    return sorted((vec_id or -1, k, d, sum(e for _, e, j in placed if j == k), sum(e for _, e, _ in placed), centroids[k]) for vec_id, d, k in placed)


def test_equals_plain_rounds(spark):
    rng = random.Random(2)
    rows = [(k, [rng.gauss(k % 5, 0.4) for _ in range(4)]) for k in range(1, 150)]
    rows = [(k, [float(int(x * 1024)) / 1024 for x in v]) for k, v in rows]  # exact as float
    rows += [rows[0], rows[0], (500, None), (501, [1.0]), (502, [1.0, None, 0.0, 0.0]), (503, [math.nan] * 4), (504, [math.inf] * 4),
             (505, [1e30, 0.0, 0.0, 0.0]), (None, [0.5] * 4), (506, []), (507, [-0.0] * 4), (508, [0.0] * 4)]
    table = spark.createDataFrame([(*row, "own", "columns") for row in rows], SCHEMA).repartition(3)
    for clusters, rounds in ((6, 3), (200, 1), (1, 0)):
        found = cluster_vectors(table, clusters, rounds, dimensions=4).collect()
        assert sorted((r.vec_id or -1, r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in found) == by_hand(rows, clusters, rounds, 4)


def test_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([(1, [1.0], "", "")], SCHEMA)).count() == 0
