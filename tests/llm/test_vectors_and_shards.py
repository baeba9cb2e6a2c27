"""Clusters, hard negatives and shards against plain versions, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.llm import centroid_clusters, hard_negatives, ring_shards

VECTORS = "vec_id long, label long, vector array<long>, cluster int, rank int"  # the last two clash with results


@pytest.fixture(scope="module")
def rows():
    """Ties, repeated rows, and nulls in every column."""
    rng = random.Random(5)
    rows = [(i, i % 4, [rng.randint(-40, 40) for _ in range(8)] if i % 6 else [3] * 8, 1, i) for i in range(240)]
    return [*rows, rows[17], rows[20], (None, 1, [9] * 8, 1, 1), (500, None, [9] * 8, 1, 1), (510, 2, None, None, 1)]


def plain_clusters(rows, k, rounds):
    points = sorted(((hashlib.sha256(f"3:{i}".encode()).hexdigest() if i is not None else "~", v, i) for i, _, v, *_ in rows if v), key=lambda p: p[:2])
    centroids = [v for _, v, _ in points[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[v for _, v, _ in points if nearest(v)[1] == n] for n in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return Counter((i, *nearest(v)[::-1], hashlib.sha256(",".join(map(str, centroids[nearest(v)[1]])).encode()).hexdigest()) for _, v, i in points)


@pytest.mark.parametrize("k", [1, 5])
def test_clusters_equal_measuring_every_centroid(spark, rows, k):
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = centroid_clusters.cluster_vectors(vectors, 8, k, 4).collect()
    assert Counter((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in got) == plain_clusters(rows, k, 4)
    by_cluster = Counter()
    for r in got:
        by_cluster[r.cluster] += r.distance
    assert all((r.cluster_inertia, r.inertia) == (by_cluster[r.cluster], by_cluster.total()) for r in got)


def test_clusters_of_few_and_no_vectors(spark, rows):
    vectors = spark.createDataFrame(rows[:2], VECTORS)
    assert {r.distance for r in centroid_clusters.cluster_vectors(vectors, 8).collect()} == {0}
    assert centroid_clusters.cluster_vectors(vectors.limit(0), 8).collect() == []
    assert centroid_clusters.cluster_vectors(vectors, 16).collect() == []


def test_worse_centroids_are_dropped_before_all_coefficients_are_summed():
    rng = np.random.default_rng(1)
    points, centroids = rng.integers(-99, 99, (50, 64)), rng.integers(-99, 99, (9, 64))
    order = centroid_clusters.coarse_first(64)
    found, sums = centroid_clusters.nearest_centroids(*(centroid_clusters.walsh_hadamard(x)[:, order] for x in (points, centroids)))
    squares = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (found == squares.argmin(axis=1)).all() and (sums == 64 * squares.min(axis=1)).all()


@pytest.mark.parametrize("at_once", [8192, 7])
def test_negatives_equal_scoring_every_pair(spark, rows, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    known = [r for r in rows if None not in r[:3]]
    expected, score = Counter(), lambda a, b: sum(x * y for x, y in zip(a, b))
    for anchor in {r[0]: r for r in known if r[0] % 10 == 0}.values():
        others = sorted((-score(anchor[2], v), i, label) for i, label, v, *_ in known if i != anchor[0])
        for s, p, _ in [o for o in others if o[2] == anchor[1]][:5]:
            close = [(i, -n) for n, i, label in others if label != anchor[1] and 30 * -s <= 100 * -n <= 90 * -s]
            expected.update((anchor[0], p, rank, i, -s, n) for rank, (i, n) in enumerate(close[:3], 1))
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = hard_negatives.mine_negatives(vectors, F.col("vec_id") % 10 == 0, negatives=3)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert Counter(map(tuple, got.collect())) == expected
    assert hard_negatives.mine_negatives(vectors.limit(0), F.lit(True)).collect() == []


def test_segment_bounds_hold_every_score():
    rng = np.random.default_rng(2)
    a, b = (rng.integers(-300, 300, (40, 30)) + rng.integers(-200, 200, (40, 1)) for _ in range(2))
    for segments in (1, 4, 16):
        low, high = hard_negatives.score_bounds(hard_negatives.summarise(a, segments), hard_negatives.summarise(b, segments))
        assert (low <= a @ b.T).all() and (a @ b.T <= high).all()


def test_shards_are_of_equal_size_and_numbered(spark, odd_docs, odd_rows, no_docs):
    # The odd rows hold one text that alone outweighs a shard, so only the others can be of equal size.
    dealt = ring_shards.shard_rows(odd_docs, 4, keep=["doc_id"]).collect()
    sizes = Counter({r[0]: len((r[1] or "").encode()) + 1 for r in odd_rows})
    assert len(dealt) == len(odd_rows) and all(r["size"] == sizes[r.row.doc_id] for r in dealt)
    for shard in {r.shard for r in dealt}:
        slots = sorted(r.slot for r in dealt if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert ring_shards.shard_rows(no_docs, 4).count() == 0

    texts = [(i if i % 3 else None, "x" * (i % 90), "en", "a", i) for i in range(6000)]
    docs = spark.createDataFrame(texts, odd_docs.schema).repartition(5)
    total = ring_shards.shard_rows(docs, 5).groupBy("shard").agg(F.sum("size").alias("n")).collect()
    assert len(total) == 5 and max(r.n for r in total) < 1.01 * min(r.n for r in total)


def test_another_shard_moves_few_documents(spark, odd_docs):
    docs = spark.createDataFrame([(i, "x" * (i % 90), "en", "a", i) for i in range(6000)], odd_docs.schema)
    before, after, again = ({r.row.doc_id: r.shard for r in ring_shards.shard_rows(docs.repartition(n), n, 0.1).collect()} for n in (8, 9, 8))
    assert sum(before[i] != after[i] for i in before) < 0.25 * len(before)
    assert before == again
