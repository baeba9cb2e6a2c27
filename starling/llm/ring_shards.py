"""Deal documents to shards of equal size by a consistent-hash ring with bounded loads.

Every shard stands at many places of a ring, and a document belongs to the first shard clockwise of its id's
place. Large documents are placed first. Once a shard holds its share of all bytes it is full, and what
would still fall to it goes on clockwise to the next shard with room. Another shard therefore takes over the arcs
before its own places, and apart from overflow nothing else moves.

Documents of one arc and one class of size meet the same shards in the same order. So the filling is worked out on the
totals of these groups, whose number does not grow with the documents, and each document then looks up its shard.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.tables import kept, read

PLACES = 64  # of each shard on the ring
CLASSES = 4  # classes of size between one power of two and the next
POSITIONS = 1 << 30  # of the ring; a document also draws a number from this range
BLOCK_ROWS = 1 << 16  # rows numbered by one task


def ring(shards: int) -> tuple[np.ndarray, list[list[int]]]:
    """Where each arc of the ring ends, and the shards that follow it clockwise."""
    point = lambda shard, place: int.from_bytes(hashlib.sha256(f"{shard}:{place}".encode()).digest()[:4], "big") & (POSITIONS - 1)
    points = sorted((point(s, p), s) for s in range(shards) for p in range(PLACES))
    owners = [s for _, s in points]
    return np.array([p for p, _ in points]), [list(dict.fromkeys(owners[i:] + owners[:i])) for i in range(len(owners))]


def fill_shards(groups: list[tuple[int, int, int]], order: list[list[int]], shards: int, slack: float) -> dict[tuple[int, int], list[tuple[int, int]]]:
    """Give the bytes of each (arc, class, bytes) to the first shards clockwise that have room, large classes first.

    The result maps arc and class to (draw, shard) pairs: documents that draw a number below ``draw`` and not below
    the one before go to ``shard``.
    """
    total = sum(size for _, _, size in groups)
    room, plan = [total * (1 + slack) / shards] * shards, {}
    for arc, size_class, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        left, parts = float(size), []
        for shard in order[arc]:
            taken = min(left, room[shard])
            if taken > 0:
                room[shard], left = room[shard] - taken, left - taken
                parts.append((round(POSITIONS * (1 - left / size)), shard))
            if left <= 0:
                break
        last = parts.pop()[1] if parts else max(range(shards), key=room.__getitem__)
        plan[arc, size_class] = [*parts, (POSITIONS, last)]  # rounding may leave a byte without room
    return plan


def shard_rows(docs: DataFrame, shards: int, slack: float = 0.0, keep: list[str] | None = None) -> DataFrame:
    """Return (row, size, text_crc32, shard, slot) for each row of ``docs``; ``row`` holds ``keep``, or all columns.

    ``size`` is the UTF-8 bytes of the text (a null text has none) plus 1. A shard takes at most ``1 + slack`` times the
    mean size of all, give or take a small document; without slack their sizes are all about equal. With more slack
    fewer documents move when a shard is added. ``slot`` numbers the rows of each shard from 0 without a gap. Rows
    without an id are spread by their place in the table. Rows that repeat both id and text stay together. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    ends, order = ring(shards)

    @F.pandas_udf("int")
    def arc_of(place):
        import pandas as pd

        return pd.Series(np.searchsorted(ends, place) % len(ends)).astype("int32")

    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    number = F.monotonically_increasing_id().cast("string")
    rows = docs.select(
        F.struct(*(keep or ["*"])).alias("row"),
        F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("row "), number)).alias("key"),
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).select(
        "row",
        "size",
        "text_crc32",
        F.floor(F.log2("size") * CLASSES).cast("int").alias("class"),
        F.pmod(F.xxhash64("key"), F.lit(POSITIONS)).cast("int").alias("place"),
        F.pmod(F.xxhash64(F.lit(1), "key", "text_crc32"), F.lit(POSITIONS)).cast("int").alias("draw"),
    )
    rows = kept(rows.withColumn("arc", arc_of("place")), "ring-rows")

    groups = [tuple(r) for r in rows.groupBy("arc", "class").agg(F.sum("size")).collect()]
    plan = [(*group, *map(list, zip(*parts))) for group, parts in fill_shards(groups, order, shards, slack).items()]
    plan = F.broadcast(spark.createDataFrame(plan, "arc int, class int, below array<int>, shards array<int>"))  # one line per group
    chosen = F.get("shards", F.size(F.filter("below", lambda b: b <= F.col("draw"))))
    blocks = F.lit(max(1, rows.count() // BLOCK_ROWS))
    dealt = rows.join(plan, ["arc", "class"]).select(
        "row", "size", "text_crc32", "draw", chosen.alias("shard"), F.pmod("draw", blocks).cast("int").alias("block")
    )

    sizes = dealt.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    before = F.broadcast(sizes.select("shard", "block", before.alias("before")))  # one line per BLOCK_ROWS rows
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("draw", "text_crc32", "size"))
    numbered = dealt.withColumn("place", place).join(before, ["shard", "block"])
    return numbered.select("row", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """The shard of every document and its slot there; sizes in bytes are what the shards have in common."""
    dealt = shard_rows(read(spark, root, "documents"), shards, keep=["doc_id"])
    return dealt.select("row.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
