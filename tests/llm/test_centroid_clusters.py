"""Clusters against plain k-means on whole numbers."""

from __future__ import annotations

import hashlib

import numpy as np

from postlens.llm import jobs
from postlens.llm.centroid_clusters import LARGEST, cluster_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, cluster string, distance int"


def table(spark, vectors, first_id=0):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1, "other", 7)
                                  for i, v in enumerate(vectors, first_id)], SCHEMA).repartition(3)


def plain_clusters(rows, k=16, rounds=3):
    """{(id, cluster, distance, cluster inertia, inertia, digest)} by comparing every pair."""
    ids = [i for i, _ in rows]
    whole = np.array([np.floor(64 * np.array(v, np.float64)) for _, v in rows]).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centroids = whole[order[:k]]
    for done in range(rounds + 1):
        far = ((whole[:, None] - centroids) ** 2).sum(2)
        cluster = far.argmin(1)
        if done < rounds:
            centroids = np.array([whole[cluster == c].sum(0) // max(1, (cluster == c).sum()) if (cluster == c).any()
                                  else centroids[c] for c in range(len(centroids))])
    near = far.min(1)
    return {(i, int(c), int(d), int(near[cluster == c].sum()), int(near.sum()),
             hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
            for i, c, d in zip(ids, cluster, near)}


def test_equals_plain_clusters_with_ties_copies_and_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = [*(rng.normal(size=64) * 0.3 + c % 7 for c in range(300)), *np.eye(64)[:20], *[np.zeros(64)] * 30]
    vectors = [np.float32(v) for v in vectors]
    odd = [None, [], [1.0] * 63, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63]
    table(spark, vectors + odd).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert set(map(tuple, jobs.embedding_clusters(spark, str(tmp_path)).collect())) == plain_clusters(list(enumerate(vectors)))


def test_few_rows_and_empty_tables(spark):
    one = np.full(64, 0.5)
    assert [(r.cluster, r.distance, r.inertia, r.centroid) for r in cluster_vectors(table(spark, [one])).collect()] == [
        (0, 0, 0, [32] * 64)]
    assert cluster_vectors(table(spark, [None, []])).count() == 0
    same = cluster_vectors(table(spark, [one] * 5)).collect()
    assert [r.cluster for r in same] == [0] * 5


def test_values_too_large_for_a_long_are_held(spark):
    rows = cluster_vectors(table(spark, [np.full(64, 3e38), np.full(64, -3e38), np.zeros(64)]), k=2, rounds=1).collect()
    assert len(rows) == 3 and all(0 <= r.distance <= 64 * (2 * LARGEST) ** 2 for r in rows)
