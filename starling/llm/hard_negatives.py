"""Mine hard negatives: rows of other labels that score close below an anchor's best rows of its own label.

Scores are inner products. Each vector is cut into segments, and of each segment the table stores the mean
and the deviation (the length of what remains without the mean). The product of two means, plus or minus the product of
the deviations, bounds what a segment adds to a score. Rows whose bounds rule them out for every anchor are
dropped at four segments, more of them at sixteen, and only the rest are scored exactly.

Anchors are taken in passes of a fixed number, so that what travels to the tasks has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.arrays import exact_products, padded_rows
from starling.llm.tables import kept
from starling.session import work_dir

SEGMENTS = (4, 16)
ANCHORS_AT_ONCE = 8192
ANCHORS, ROWS = 256, 4096  # compared at a time within a task
FOUND = "anchor_id long, positive int, vec_id long, score long"


def summarise(rows: np.ndarray, segments: int) -> np.ndarray:
    """Mean of each segment, scaled so that products of means add up to a score, then the deviation of each."""
    cut = np.pad(rows.astype(float), ((0, 0), (0, -rows.shape[1] % segments))).reshape(len(rows), segments, -1)
    means = cut.mean(axis=2)
    deviations = np.sqrt(((cut - means[:, :, None]) ** 2).sum(axis=2))
    return np.concatenate([means * np.sqrt(cut.shape[2]), deviations], axis=1).astype(np.float32)


def score_bounds(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the highest inner product that each pair of summarised vectors can have."""
    half, a, b = a.shape[1] // 2, a.astype(float), b.astype(float)
    middle, spread = a[:, :half] @ b[:, :half].T, a[:, half:] @ b[:, half:].T
    slack = 0.5 + 1e-6 * np.sqrt((a**2).sum(axis=1)[:, None] * (b**2).sum(axis=1))  # for rounding, scores are whole
    return middle - spread - slack, middle + spread + slack


@dataclass
class Vectors:
    """Rows of the stored table as arrays."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    summaries: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.RecordBatch | pa.Table, width: int) -> Vectors:
        columns = {name: table.column(name) for name in table.schema.names}
        stored = (b"".join(columns[f"segments_{n}"].to_pylist()) for n in SEGMENTS)
        summaries = [np.frombuffer(s, np.float32).reshape(-1, 2 * n) for s, n in zip(stored, SEGMENTS)]
        return cls(columns["vec_id"].to_numpy(), columns["label"].to_numpy(), padded_rows(columns["vector"], width), summaries)

    def take(self, places) -> Vectors:
        return Vectors(self.ids[places], self.labels[places], self.rows[places], [s[places] for s in self.summaries])


def _best(window: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each window, ties to smaller ids."""
    order = np.lexsort((ids, -scores, window))
    window, ids, scores = window[order], ids[order], scores[order]
    start = np.flatnonzero(np.diff(window, prepend=-1))
    rank = np.arange(len(window)) - np.repeat(start, np.diff(start, append=len(window)))
    return window[rank < k], ids[rank < k], scores[rank < k]


class Search:
    """The best rows of one task for each anchor and each of its windows of scores."""

    def __init__(self, anchors: Vectors, low: np.ndarray, high: np.ndarray, k: int, same_label: bool):
        self.anchors, self.low, self.high, self.k, self.same_label = anchors, low.copy(), high, k, same_label
        self.found = tuple(np.zeros(0, np.int64) for _ in range(3))

    def _candidates(self, part: slice, rows: Vectors) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, id, score) of pairs that the summaries leave open and whose score lies in a window."""
        anchors, low, high = self.anchors.take(part), self.low[part], self.high[part]
        least, most = low.min(axis=1)[:, None], high.max(axis=1)[:, None]
        open_still = (anchors.labels[:, None] == rows.labels) == self.same_label
        open_still &= anchors.ids[:, None] != rows.ids
        for level in range(len(SEGMENTS)):
            left = open_still.any(axis=0)
            rows, open_still = rows.take(left), open_still[:, left]
            lowest, highest = score_bounds(anchors.summaries[level], rows.summaries[level])
            open_still &= (highest >= least) & (lowest <= most)
        left = open_still.any(axis=0)
        rows, open_still = rows.take(left), open_still[:, left]
        scores = exact_products(anchors.rows, rows.rows)
        anchor, row = np.nonzero(open_still & (scores >= least) & (scores <= most))
        ids, scores = rows.ids[row], scores[anchor, row]
        pair, window = np.nonzero((scores[:, None] >= low[anchor]) & (scores[:, None] <= high[anchor]))
        return (part.start + anchor[pair]) * self.low.shape[1] + window, ids[pair], scores[pair]

    def add(self, rows: Vectors) -> None:
        new = [_best(*self._candidates(slice(at, at + ANCHORS), rows), self.k) for at in range(0, len(self.anchors.ids), ANCHORS)]
        self.found = _best(*(np.concatenate(c) for c in zip(self.found, *new)), self.k)
        window, _, scores = self.found
        full = np.flatnonzero(np.bincount(window, minlength=self.low.size) == self.k)
        last = np.searchsorted(window, full, side="right") - 1
        self.low.reshape(-1)[full] = scores[last]  # a full window only takes scores as high as its last


def _search(table: DataFrame, width: int, anchors: Vectors, low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of ``table`` in each window: (anchor_id, positive, vec_id, score, rank)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(anchors, low, high, k, same_label)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                search.add(Vectors.of(batch.slice(at, ROWS), width))
        window, ids, scores = search.found
        anchor, positive = np.divmod(window, low.shape[1])
        columns = [anchors.ids[anchor], positive.astype(np.int32), ids, scores]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor_id", "positive", "vec_id", "score"])

    order = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("score"), "vec_id")
    return table.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90)) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label (a whole number) and vector, an array<long>; ``is_anchor`` is a condition on
    vec_id. An anchor's positives are the ``positives`` other rows of its label with the highest scores. For
    each of them the ``negatives`` highest-scoring rows of other labels follow whose score is from ``band[0]``
    to ``band[1]`` percent of the positive's. Ties go to the smaller vec_id. Rows with a null in any of the
    three columns take no part; shorter vectors are filled up with zeros. Of the rows that repeat an anchor's id
    the least one asks and none answers; other repeated rows count each. An empty table, or an anchor without
    a positive or a fitting negative, gives no row.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("vec_id is not null and label is not null and vector is not null")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    names = ["vec_id", "label", "vector", *(f"segments_{n}" for n in SEGMENTS)]

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            values, ends = lists.flatten().to_numpy().astype(np.int64), np.cumsum(lists.value_lengths().to_numpy())
            stored = pa.array([values[a:b].tobytes() for a, b in zip([0, *ends.tolist()], ends.tolist())], pa.binary())
            rows = padded_rows(stored, width)
            summaries = [pa.array([s.tobytes() for s in summarise(rows, n)], pa.binary()) for n in SEGMENTS]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), stored, *summaries], names)

    schema = "vec_id long, label long, vector binary, " + ", ".join(f"segments_{n} binary" for n in SEGMENTS)
    chosen = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector")
    table = kept(chosen.mapInArrow(store, schema), "segments")
    asking = table.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct(*names[1:])).alias("row")).select("vec_id", "row.*")
    passes = max(1, -(-asking.count() // ANCHORS_AT_ONCE))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(passes))

    out = work_dir(spark, "hard-negatives")
    for number in range(passes):
        # Rows of one label lie together, so that most blocks of anchors meet only their own label's rows.
        anchors = Vectors.of(asking.where(part == number).toArrow().sort_by("label"), width)
        shape = (len(anchors.ids), 1)
        anywhere = np.full(shape, np.iinfo(np.int64).min), np.full(shape, np.iinfo(np.int64).max)
        best = _search(table, width, anchors, *anywhere, positives, True).collect()
        place = {a: i for i, a in enumerate(anchors.ids.tolist())}
        ids, scores = np.zeros((2, shape[0], positives), np.int64)
        low, high = np.full(ids.shape, np.iinfo(np.int64).max), np.full(ids.shape, np.iinfo(np.int64).min)
        for r in best:
            at = place[r.anchor_id], r.rank - 1
            ids[at], scores[at] = r.vec_id, r.score
            low[at], high[at] = -(-band[0] * r.score // 100), band[1] * r.score // 100
        known = [(a, p, int(ids[place[a], p]), int(scores[place[a], p])) for a, p in ((r.anchor_id, r.rank - 1) for r in best)]
        known = spark.createDataFrame(known, "anchor_id long, positive int, positive_id long, positive_score long")
        found = _search(table, width, anchors, low, high, negatives, False).join(F.broadcast(known), ["anchor_id", "positive"])  # at most ANCHORS_AT_ONCE * positives
        result = found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        result.write.parquet(f"{out}/{number}")
    return spark.read.schema(result.schema).option("recursiveFileLookup", "true").parquet(out)
