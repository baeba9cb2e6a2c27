"""Cluster vectors of whole numbers around centroids, with exact arithmetic throughout.

The Walsh-Hadamard transform, sums and differences only, turns vectors and centroids into coefficients
whose squared differences add up to a fixed multiple of the squared distance. Added from coarse to fine they are a
lower bound that only grows: a centroid whose bound passes the whole distance of another is strictly worse
and drops out, and only those left are summed over all coefficients.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.tables import kept, read, whole_vectors

LARGEST = 1 << 24  # components below this keep every sum of squares within 64 bits
ROWS_AT_ONCE = 4096
CHECKPOINTS = (4, 16)  # coefficients summed before worse centroids are dropped


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, whose length is a power of two. Applied twice it gives the rows times that length."""
    width, step = rows.shape[1], 1
    while step < width:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), width)
        step *= 2
    return rows


def coarse_first(width: int) -> np.ndarray:
    """The order of coefficients from patterns with few changes of sign to those with many."""
    return np.argsort((np.diff(walsh_hadamard(np.eye(width, dtype=np.int64)), axis=0) != 0).sum(axis=0), kind="stable")


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of coefficients the nearest centroid, ties to the smaller number, and the sum of squared differences."""
    number = np.repeat(np.arange(len(points)), len(centroids))
    centroid = np.tile(np.arange(len(centroids)), len(points))
    sums, done, whole = np.zeros(len(number), np.int64), 0, None
    for end in (*(c for c in CHECKPOINTS if c < points.shape[1]), points.shape[1]):
        sums += ((points[number, done:end] - centroids[centroid, done:end]) ** 2).sum(axis=1)
        if whole is None:  # the leader so far is measured to the end, which is what the others have to beat
            leader = sums.reshape(len(points), -1).argmin(axis=1)
            whole = ((points - centroids[leader]) ** 2).sum(axis=1)
        open_still = sums <= whole[number]
        number, centroid, sums, done = number[open_still], centroid[open_still], sums[open_still], end
    order = np.lexsort((centroid, sums, number))
    first = order[np.diff(number[order], prepend=-1) > 0]
    return centroid[first], sums[first]


def cluster_vectors(vectors: DataFrame, width: int = 64, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Return (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for each vector of ``width`` components.

    ``vectors`` has vec_id and vector, an array<long> whose components lie below 2**24 in size; larger ones are an
    error. ``width`` is a power of two; null vectors and those of another length take no part. The ``clusters``
    vectors with the smallest SHA-256 of "seed:vec_id" are the first centroids, fewer if there are not as many.
    Each round moves a centroid to the mean of its vectors, rounded down, or leaves it if it has none. Distances
    are squared. Repeated rows count each, a null id starts no centroid unless too few others do, and an
    empty table gives an empty result. The driver holds the centroids and their sums.
    """
    spark, order = vectors.sparkSession, coarse_first(width)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, width)
            if np.abs(rows).max(initial=0) >= LARGEST:
                raise ValueError(f"a vector has a component of {LARGEST} or more")
            data = walsh_hadamard(rows)[:, order].tobytes()
            stored = [data[i : i + 8 * width] for i in range(0, len(data), 8 * width)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(stored, pa.binary())], ["vec_id", "coefficients"])

    chosen = vectors.where(F.size("vector") == width).select(F.col("vec_id").cast("long"), "vector")
    data = kept(chosen.mapInArrow(transform, "vec_id long, coefficients binary"), "coefficients")
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    start = data.orderBy(first, "coefficients").limit(clusters).collect()
    if not start:
        return data.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    centroids = np.stack([np.frombuffer(r.coefficients, np.int64) for r in start])

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                points = np.frombuffer(b"".join(part.column("coefficients").to_pylist()), np.int64).reshape(-1, width)
                yield part.column("vec_id"), points, *nearest_centroids(points, centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, points, cluster, _ in assigned(batches):
            counts += np.bincount(cluster, minlength=len(centroids))
            for c in np.unique(cluster):
                sums[c] += points[cluster == c].sum(axis=0)
        cluster, place = np.divmod(np.arange(sums.size), width)
        columns = [cluster, place, np.repeat(counts, width), sums.reshape(-1)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["cluster", "place", "n", "total"])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, squares in assigned(batches):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(squares // width)], ["vec_id", "cluster", "distance"])

    def components(coefficients: np.ndarray) -> np.ndarray:
        """Back from coefficients, in Python's own integers, as sums over all vectors may be large."""
        plain = np.zeros(coefficients.shape, object)
        plain[:, order] = coefficients
        return walsh_hadamard(plain) // width

    for _ in range(rounds):
        parts = data.mapInArrow(add_up, "cluster long, place long, n long, total long")
        sums, counts = np.zeros(centroids.shape, object), np.zeros((len(centroids), 1), object)
        for r in parts.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            sums[r.cluster, r.place], counts[r.cluster, 0] = r.total, r.n
        means = walsh_hadamard((components(sums) // np.maximum(counts, 1)).astype(np.int64))[:, order]
        moved = np.where(counts > 0, means, centroids)
        if (moved == centroids).all():  # further rounds would change nothing
            break
        centroids = moved

    labelled = kept(data.mapInArrow(label, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.inertia for r in labelled.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in components(centroids).tolist()]
    lines = [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()]
    described = spark.createDataFrame(lines, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    result = labelled.join(F.broadcast(described), "cluster")  # one line per cluster
    return result.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, root: str, scale: float = 1024.0) -> DataFrame:
    """Eight clusters of the embeddings with 64 components, on components scaled by ``scale`` and rounded down."""
    return cluster_vectors(whole_vectors(read(spark, root, "embeddings"), "embedding", scale))
