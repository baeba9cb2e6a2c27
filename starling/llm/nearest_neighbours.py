"""Exact top-k search by inner product, as a join of Voronoi cells.

Vectors belong to the cell of their nearest pivot. A cell's summary, its pivot and radius, bounds every
inner product with its members; the pivots themselves, being real vectors, bound the k-th best from below.
A query travels only to cells that can still improve its list, and tasks solve cells by matrix products.
Large cells and large query sets are cut into tiles that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.arrays import exact_products, padded_rows
from starling.llm.tables import kept, read, whole_vectors

PIVOTS = 64
TILE = 16_384
ROWS_AT_ONCE = 256


def best_matches(ids: np.ndarray, data: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
    """(query numbers, data ids, scores) of each query's ``k`` highest products, ties to smaller ids, its own id left out."""
    order = np.argsort(ids, kind="stable")
    ids, data = ids[order], data[order]
    for start in range(0, len(queries), ROWS_AT_ONCE):
        scores = exact_products(queries[start : start + ROWS_AT_ONCE], data)
        other = ids[None, :] != query_ids[start : start + ROWS_AT_ONCE, None]
        if np.abs(scores).max(initial=0) < 2**62 // len(ids):  # one number ranks by score, then id
            ranked = np.where(other, scores * len(ids) - np.arange(len(ids)), -np.iinfo(np.int64).max)
            top = np.argpartition(-ranked, min(k, len(ids)) - 1, axis=1)[:, :k]
        else:
            top = np.stack([np.lexsort((np.arange(len(ids)), -s, ~o))[:k] for s, o in zip(scores, other)])
        rows = np.repeat(np.arange(len(scores)), top.shape[1])
        valid = other[rows, top.reshape(-1)]
        rows, top = rows[valid], top.reshape(-1)[valid]
        yield start + rows, ids[top], scores[rows, top]


def join_nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the ``k`` other vectors with the highest inner product for each query.

    ``vectors`` has vec_id and vector, an array<long>; ``is_query`` is a condition on vec_id. Ties go to the
    smaller vec_id. Null ids and vectors take no part; missing components of shorter vectors are zeros.
    Of repeated query ids one row asks, the least vector; repeated candidates each count. A query with fewer
    than ``k`` candidates gets them all.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("vec_id is not null and vector is not null")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    pivot_ids = np.array([r.vec_id for r in sample], np.int64)
    pivots = np.zeros((len(sample), width), np.int64)
    for row, r in zip(pivots, sample):
        row[: len(r.vector)] = r.vector

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = pivots.astype(float)
        for batch in batches:
            lists = batch.column("vector")
            values, offsets = lists.flatten().to_numpy().astype(np.int64), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            rows = pa.array([values[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())
            points = padded_rows(rows, width).astype(float)
            cell = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1) if len(points) else np.zeros(0, np.int64)
            radius = np.sqrt(((points - centres[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), rows, pa.array(cell, pa.int32()), pa.array(radius)], ["vec_id", "vector", "cell", "radius"])

    data = kept(vectors.select(F.col("vec_id").cast("long"), "vector").mapInArrow(assign, "vec_id long, vector binary, cell int, radius double"), "cells")
    queries = data.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    summary = {r.cell: r for r in data.groupBy("cell").agg(F.max("radius").alias("radius"), F.count("*").alias("n")).collect()}
    asked = queries.count()
    tiles = {c: -(-r.n // TILE) for c, r in summary.items()}
    chunks = max(1, -(-asked // TILE))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.array(sorted(summary))
        radius = np.array([summary[c].radius for c in cells])
        for batch in batches:
            ids, rows = batch.column("vec_id").to_numpy(), padded_rows(batch.column("vector"), width)
            scores = (rows.astype(float) @ pivots.astype(float).T) if len(rows) else np.zeros((0, len(pivots)))
            others = np.sort(np.where(pivot_ids[None, :] != ids[:, None], scores, -np.inf), axis=1)
            least = others[:, -k] if len(pivots) >= k else np.full(len(ids), -np.inf)
            most = scores[:, cells] + np.sqrt((rows.astype(float) ** 2).sum(axis=1))[:, None] * radius
            slack = 0.5 + 1e-9 * np.abs(most)  # scores are whole numbers
            row, cell = np.nonzero(most + slack >= least[:, None])
            parts = np.array([tiles[c] for c in cells])[cell]
            at = np.repeat(np.arange(len(row)), parts)
            tile = np.arange(len(at)) - np.repeat(np.cumsum(parts) - parts, parts)
            chosen = pa.array(row[at])
            arrays = [batch.column("vec_id").take(chosen), batch.column("vector").take(chosen), pa.array(cells[cell[at]], pa.int32()), pa.array(tile, pa.int32())]
            yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "vector", "cell", "tile"])

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if left.num_rows and right.num_rows:
            ids, query_ids = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
            matches = best_matches(ids, padded_rows(left.column("vector"), width), query_ids, padded_rows(right.column("vector"), width), k)
            found += [np.stack([query_ids[rows], others, scores]) for rows, others, scores in matches]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.concatenate(found, axis=1))))

    chunk = F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(chunks)).cast("int")
    parts = spark.createDataFrame([(c, n) for c, n in tiles.items()], "cell int, parts int")
    tile = F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.col("parts")).cast("int")
    placed = data.join(F.broadcast(parts), "cell").withColumn("tile", tile)  # one line per pivot
    placed = placed.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    routed = queries.mapInArrow(route, "vec_id long, vector binary, cell int, tile int").withColumn("chunk", chunk)
    keys = ["cell", "tile", "chunk"]
    partial = placed.select("vec_id", "vector", *keys).groupBy(keys).cogroup(routed.groupBy(keys)).applyInArrow(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, root: str, every: int = 50, scale: float = 256.0) -> DataFrame:
    """The 5 vectors most similar to each ``every``-th one, on components scaled by ``scale`` and rounded down."""
    vectors = whole_vectors(read(spark, root, "embeddings"), "embedding", scale)
    return join_nearest(vectors.select("vec_id", "vector"), F.col("vec_id") % every == 0)
