"""Graph analytics on the entity co-mention graph, as iterative DataFrame jobs.

Nodes are (text, label) structs; edges are undirected co-mention pairs. Both jobs
iterate joins and aggregations over the node and edge tables, never collecting the
graph: Spark's driver only sees a few numbers per round (remaining edges, rank change).
Each round is written to the session's checkpoint folder, so a lost executor recomputes at most one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.session import kept

TASK_EDGES = 1 << 12  # tasks with fewer edges than this are put together


def node_struct(text: str = "text", label: str = "label"):
    return F.struct(F.col(text).alias("text"), F.col(label).alias("label"))


def component_labels(edges: DataFrame, block: int = 1 << 18) -> DataFrame:
    """Label each node of the undirected ``edges`` (src, dst: long) with its component: (node, comp), comp one of its nodes.

    Each round joins up the edges of every block of about ``block`` nodes inside one task and names each
    node after a root of its block. Where a node got several roots, these are the edges of the next,
    smaller round. Roots are chosen by a hash that changes with the round, so even long chains shrink by
    a constant factor; a few rounds suffice. An empty table has no labels.
    """

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}
        rank: dict[int, int] = {}

        def root(node: int) -> int:
            while (up := parent.setdefault(node, node)) != node:
                parent[node] = node = parent[up]
            return node

        def named() -> pa.RecordBatch:
            roots = [root(node) for node in parent]
            columns = [list(parent), roots, [rank[r] for r in roots]]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "root", "rank"])

        for batch in batches:
            for a, b, rank_a, rank_b in zip(*(column.to_pylist() for column in batch.columns)):
                rank[a], rank[b] = rank_a, rank_b
                a, b = root(a), root(b)
                if a != b:
                    low, high = sorted((a, b), key=lambda node: (rank[node], node))
                    parent[high] = low
                if len(parent) >= block:
                    yield named()
                    parent.clear()
                    rank.clear()
        yield named()

    # Blocks must hold the same edges when a task runs again, so every round reads a written table.
    left, rounds = kept(edges.select("src", "dst"), "component-edges"), []
    while size := left.count():
        left = left.coalesce(1 + size // TASK_EDGES)  # what many small files hold is joined up in fewer rounds
        ranks = [F.xxhash64(F.lit(len(rounds)), end).alias(f"{end}_rank") for end in ("src", "dst")]
        named = left.select("src", "dst", *ranks).mapInArrow(join_up, "node long, root long, rank long")
        by_node = Window.partitionBy("node").orderBy("rank", "root")
        roots = named.select("node", "root", F.first("root").over(by_node).alias("comp"), F.row_number().over(by_node).alias("place"))
        roots = kept(roots, "component-roots")
        rounds.append(roots.where("place = 1").select("node", "comp"))
        left = roots.where("root != comp").select(F.col("root").alias("src"), F.col("comp").alias("dst"))
    if not rounds:
        return left.toDF("node", "comp")
    labels = rounds.pop()
    while rounds:
        later = labels.toDF("comp", "later")
        labels = rounds.pop().join(later, "comp", "left").select("node", F.coalesce("later", "comp").alias("comp"))
    return labels


def connected_components(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Label every node with the smallest member (by text, then label) of its connected component.

    ``nodes`` has (text, label); ``pairs`` has (text_a, label_a, text_b, label_b). Rounds run on hashed
    node ids, so only numbers are joined and compared.
    """
    key = lambda text, label: F.xxhash64(text, label)
    named = nodes.select("text", "label").distinct().withColumn("node", key("text", "label"))
    edges = pairs.select(key("text_a", "label_a").alias("src"), key("text_b", "label_b").alias("dst"))
    labelled = named.join(component_labels(edges), "node", "left").withColumn("comp", F.coalesce("comp", "node"))
    smallest = labelled.groupBy("comp").agg(F.min(node_struct()).alias("least"))
    return labelled.join(smallest, "comp").select(
        "text", "label", F.col("least.text").alias("component_text"), F.col("least.label").alias("component_label")
    )


def entity_rank(
    nodes: DataFrame,
    pairs: DataFrame,
    damping: float = 0.85,
    tolerance: float = 2e-5,
    max_rounds: int = 500,
) -> DataFrame:
    """Damped random-walk rank over the weighted, undirected co-mention graph.

    rank(v) = (1 - d)/N + d * (sum over edges u->v of rank(u) * w / W(u) + S/N), with S the
    rank held by nodes without edges. Rounds run on x(v) = rank(v) / W(v) and hashed node ids. As the graph is undirected,
    each is a Chebyshev step, and about a quarter of the rounds of plain power iteration suffice. They stop when the
    distance to the exact solution is below ``tolerance * d / (1 - d)``, relative.
    """
    key = lambda text, label: F.xxhash64(text, label)
    named = nodes.select("text", "label").distinct().withColumn("node", key("text", "label"))
    ends = pairs.select(key("text_a", "label_a").alias("src"), key("text_b", "label_b").alias("dst"), F.col("titles").alias("w"))
    edges = kept(ends.unionByName(ends.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w")), "rank-edges")
    weights = edges.groupBy(F.col("src").alias("node")).agg(F.sum("w").cast("double").alias("weight"))
    weighted = kept(named.join(weights, "node", "left"), "rank-nodes")
    n, linked, total = weighted.agg(F.count("*"), F.count("weight"), F.sum("weight")).first()
    # Each node without edges holds what every node gets wherever the walk stands.
    base = (1.0 - damping) / (n - damping * (n - linked)) if n else 0.0
    if not linked:
        return weighted.select("text", "label", F.lit(base).alias("rank"))
    x = F.lit((1.0 - (n - linked) * base) / total)
    state = weighted.where("weight is not null").select("node", "weight", x.alias("x"), x.alias("previous"))
    omega = 1.0
    for round_no in range(max_rounds):
        flow = edges.join(state.select(F.col("node").alias("src"), "x"), "src").groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("w") * F.col("x")).alias("inflow"))
        step = (F.lit(base) + F.lit(damping) * F.col("inflow")) / F.col("weight")
        moved = state.join(flow, "node").withColumn("step", step)
        following = F.lit(omega) * (F.col("step") - F.col("previous")) + F.col("previous")
        moved = kept(moved.select("node", "weight", following.alias("x"), F.col("x").alias("previous"), F.abs(F.col("step") - F.col("x")).alias("gap")), "rank-round")
        # No x is further from its exact value than the largest gap / (1 - d), because a step averages neighbours.
        gap, least = moved.agg(F.max("gap"), F.min("previous")).first()
        if gap < tolerance * damping * least:
            break
        state = moved.drop("gap")
        omega = 1.0 / (1.0 - damping**2 * (omega / 4 if round_no else 0.5))
    else:
        raise RuntimeError(f"rank did not converge in {max_rounds} rounds")
    ranks = moved.select("node", (F.col("previous") * F.col("weight")).alias("rank"))
    return named.join(ranks, "node", "left").select("text", "label", F.coalesce("rank", F.lit(base)).alias("rank"))
