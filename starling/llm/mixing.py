"""Mix sources to target shares, in blocks that are dealt exactly to output shards.

Each source's documents fall into blocks of equal expected size, in a permuted order. A source's target
decides how many blocks the mix draws from it, some of them more than once. A tree then splits all
quotas among the output shards: every node draws its left half's quotas from a multivariate
hypergeometric distribution, so shards are random mixes and every quota is met exactly. Shards take
disjoint runs of each source's permuted blocks and shuffle their documents among themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.tables import kept, read

WORD = r"[^\x20\x09-\x0D]+"
MOST_BLOCKS = 1 << 16  # per source; a power of two
BLOCK_DOCUMENTS = 256  # fewer blocks are made where they would hold fewer documents
MOST_COPIES = 3


def fill_targets(sizes: Sequence[int], weights: Sequence[float], most_copies: int = MOST_COPIES) -> list[float]:
    """Share the total of ``sizes`` by ``weights``; what exceeds ``most_copies`` times a size is shared again."""
    targets, left, total = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while left:
        share = total / sum(weights[i] for i in left)
        full = {i for i in left if share * weights[i] > most_copies * sizes[i]}
        for i in full or left:
            targets[i] = float(most_copies * sizes[i]) if full else share * weights[i]
        if not full:
            break
        total -= sum(targets[i] for i in full)
        left -= full
    return targets


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Deal each source's quota to the shards: rows of quotas per shard that add up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    left = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.concatenate([split_quotas(left, half, random), split_quotas(quotas - left, shards - half, random)])


def _fill_gap(block: pa.Table) -> pa.Table:
    """Choose those documents of a source's last block that together come close to what is missing.

    Documents are tried in random order and taken while they fit; one more is taken if that comes closer.
    Where this misses by over 1%, as with few documents, the largest are tried first.
    """
    sizes, gap, random = block.column("size").to_numpy(), block.column("gap")[0].as_py(), block.column("key").to_numpy()
    tries = []
    for order in (np.lexsort((sizes, random)), np.lexsort((random, -sizes))):
        taken, left = np.zeros(len(sizes), bool), gap
        for i in order.tolist():
            if sizes[i] <= left:
                taken[i], left = True, left - sizes[i]
        skipped = order[~taken[order]]
        if len(skipped):
            best = skipped[np.abs(sizes[skipped] - left).argmin()]
            if abs(sizes[best] - left) < left:
                taken[best], left = True, abs(sizes[best] - left)
        tries.append((left, taken))
    taken = tries[0][1] if tries[0][0] <= max(tries[1][0], gap / 100) else tries[1][1]
    return block.select(["number"]).filter(pa.array(taken))


def draw_mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), shards: int = 64, seed: int = 11, keep: list[str] | None = None) -> DataFrame:
    """Return (row, size, source_size, target, shards) for each row of ``docs``; ``row`` holds ``keep``, or all columns.

    ``size`` counts words (a null text: 0). Sources in code-point order, null last, take ``weights`` in
    turn. ``shards`` lists the shard of each copy that the mix takes, so its length is the number of copies:
    at most 3, and 0 for a row that is left out. Whole documents are taken; a source misses its target
    by less than a document. Repeated rows are drawn each for itself. An empty table gives an empty mix.
    The driver holds one line per source.
    """
    spark = docs.sparkSession
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = docs.select(
        F.struct(*(keep or ["*"])).alias("row"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        key.alias("key"),
    )
    # Numbered when written, so that every later reader sees the same numbers.
    sized = kept(sized.withColumn("number", F.monotonically_increasing_id()), "mix-sizes")
    cells = sized.groupBy("source", F.pmod("key", F.lit(MOST_BLOCKS)).alias("cell")).agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
    cells = kept(cells, "mix-cells")
    sources = cells.groupBy("source").agg(F.sum("words").alias("words"), F.sum("docs").alias("docs")).collect()
    sources.sort(key=lambda s: (s.source is None, s.source or ""))

    random = np.random.default_rng(seed)
    targets = fill_targets([s.words for s in sources], [weights[i % len(weights)] for i in range(len(sources))])
    plan = []
    for s, target in zip(sources, targets):
        blocks = 1 << min(MOST_BLOCKS, max(1, s.docs // BLOCK_DOCUMENTS)).bit_length() - 1
        whole = min(MOST_COPIES, int(target / s.words + 1e-9)) if s.words else 0
        step, shift = int(random.integers(MOST_BLOCKS)) | 1, int(random.integers(MOST_BLOCKS))
        plan.append((s.source, s.words, target, blocks, step, shift, whole, max(0.0, target - whole * s.words)))
    fields = "name string, source_size long, target double, blocks long, step long, shift long, whole int, rest double"
    same_source = F.col("source").eqNullSafe(F.col("name"))
    # A permuted block order: the blocks' number is a power of two, so an odd factor reaches each place once.
    place = F.pmod(F.col("cell") * F.col("step") + F.col("shift"), F.col("blocks"))
    planned = F.broadcast(spark.createDataFrame(plan, fields))  # one line per source

    # The block in which each source reaches its target, and the words drawn before it.
    order = Window.partitionBy("name").orderBy("place")
    placed = cells.join(planned, same_source).groupBy("name", "rest", place.alias("place")).agg(F.sum("words").alias("words"))
    drawn = placed.withColumn("before", F.sum("words").over(order) - F.col("words"))
    edges = drawn.where(F.col("before") < F.col("rest")).groupBy("name").agg(F.max(F.struct("place", "before")).alias("edge")).collect()
    edge = {e.name: tuple(e.edge) for e in edges}

    quotas = np.array([p[6] * p[3] + edge.get(p[0], (-1, 0))[0] + 1 for p in plan], np.int64)
    bounds = np.cumsum(split_quotas(quotas, shards, random), axis=0) if plan else np.zeros((shards, 0), np.int64)
    lines = [(*p[:7], edge.get(p[0], (-1, 0))[0], p[7] - edge.get(p[0], (-1, 0))[1], bounds[:-1, i].tolist()) for i, p in enumerate(plan)]
    fields = "name string, source_size long, target double, blocks long, step long, shift long, whole int, edge long, gap double, bounds array<long>"
    lines = F.broadcast(spark.createDataFrame(lines, fields))  # one line per source
    rows = sized.withColumn("cell", F.pmod("key", F.lit(MOST_BLOCKS))).join(lines, same_source).withColumn("place", place)

    last = rows.where(F.col("place") == F.col("edge")).select("source", "number", "size", "key", "gap")
    # A block holds BLOCK_DOCUMENTS, or one in MOST_BLOCKS of a source's documents where that is more.
    fillers = F.broadcast(last.groupBy("source").applyInArrow(_fill_gap, "number long").withColumn("filler", F.lit(1)))
    copies = F.col("whole") + (F.col("place") < F.col("edge")).cast("int") + F.coalesce("filler", F.lit(0))
    taken = rows.join(fillers, "number", "left").withColumn("copies", copies)
    shard = lambda copy: F.size(F.filter("bounds", lambda b: b <= copy * F.col("blocks") + F.col("place")))
    dealt = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), shard)).otherwise(F.array().cast(T.ArrayType(T.IntegerType())))
    return taken.select("row", "size", "source_size", "target", dealt.alias("shards"))


def mixed_documents(docs: DataFrame, shards: int = 64, seed: int = 11) -> DataFrame:
    """The documents of the mix, copies repeated, with the columns of ``docs``: shard by shard, shuffled within each."""
    drawn = draw_mix(docs, shards=shards, seed=seed).select("row", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.col("copy"))
    return drawn.repartition(shards, "shard").sortWithinPartitions("shard", order).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document, next to its source's size and target."""
    drawn = draw_mix(read(spark, root, "documents"), keep=["doc_id"])
    return drawn.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")
