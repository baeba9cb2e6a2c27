"""Link documents whose sets of word n-grams overlap, and group what links connect.

The overlap of all pairs is the product of the document-by-n-gram incidence matrix with its transpose.
It is computed in blocks of n-grams, and only where the sizes of two sets leave room for enough
overlap: two similar sets must share one of their few rarest n-grams, so only those columns are
multiplied first, and parity bitmaps bound the remaining difference. Pairs that pass get their exact
overlap. Which n-grams are rare is read from a table of fixed size; it decides speed, never results.

Groups of near copies are not spelled out into all their pairs. The first round checks a spanning forest of
the closest pairs in each block; the second checks the pairs that are still in different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.arrays import GOLDEN, by_bytes, mix, ragged, segment_sums, shingle_hashes, texts_of, words_of
from starling.llm.tables import kept, read
from starling.operators.graph import component_labels

TASK_BYTES = 6 << 20
RANGE_BITS = 9  # the rarity table has 2^9 ranges
CELL_BITS = 16  # of 2^16 cells
TILE = 2048  # documents of one n-gram that meet in one task
BITMAP = 1024


def _cells(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - RANGE_BITS - CELL_BITS)).astype(np.int64)


def _rarity(texts: DataFrame, width: int) -> Broadcast:
    """A table of how many n-grams of the corpus fall into each cell, as powers of two; 32 MB at any size."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text", TASK_BYTES):
                cells = np.sort(_cells(shingle_hashes(words_of(texts_of(part), lower=True), width)[1]))
                cuts = np.searchsorted(cells, np.arange((1 << RANGE_BITS) + 1) << CELL_BITS)
                ranges = np.flatnonzero(np.diff(cuts))
                inside = ragged(cells.astype(np.uint16), cuts)
                yield pa.RecordBatch.from_arrays([pa.array(ranges, pa.int32()), pa.array([inside[r] for r in ranges], pa.binary())], ["range", "cells"])

    def count(group: pa.Table) -> pa.Table:
        cells = np.concatenate([np.frombuffer(c.as_buffer(), np.uint16) for c in group.column("cells")])
        table = np.log2(np.bincount(cells, minlength=1 << CELL_BITS) + 1).astype(np.uint8)
        return pa.table({"range": group.column("range").slice(0, 1), "table": pa.array([table.tobytes()], pa.binary())})

    dealt = texts.mapInArrow(deal, "range int, cells binary")
    table = np.zeros((1 << RANGE_BITS, 1 << CELL_BITS), np.uint8)
    for row in dealt.groupBy("range").applyInArrow(count, "range int, table binary").toLocalIterator():  # 2^9 rows of 64 KB
        table[row.range] = np.frombuffer(row.table, np.uint8)
    return texts.sparkSession.sparkContext.broadcast(table.reshape(-1))


def _set_hashes(numbers: np.ndarray, keys: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The offsets of each text's set among ``keys``, and a hash that tells different sets apart."""
    offsets = np.searchsorted(numbers, np.arange(texts + 1))
    return offsets, segment_sums(mix(keys ^ GOLDEN).view(np.int64), offsets)


def _index(texts: DataFrame, width: int, percent: int, rarity: Broadcast) -> DataFrame:
    """For each text: the size and hash of its set, its rarest n-grams, and its parity bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text", TASK_BYTES):
                numbers, keys = shingle_hashes(words_of(texts_of(part), lower=True), width)
                offsets, sets = _set_hashes(numbers, keys, part.num_rows)
                sizes = np.diff(offsets)
                order = np.lexsort((keys, rarity.value[_cells(keys)], numbers))
                # A similar set misses at most size - ceil(percent% of size) of the n-grams: one more must hit.
                most = sizes - -(-percent * sizes // 100) + 1
                rare = order[np.arange(len(keys)) - offsets[:-1][numbers] < most[numbers]]
                cuts = np.concatenate([[0], np.cumsum(np.where(sizes > 0, most, 0))])
                flips = numbers * BITMAP + (mix(keys) % np.uint64(BITMAP)).astype(np.int64)
                bitmaps = np.packbits(np.bincount(flips, minlength=part.num_rows * BITMAP).astype(np.uint8) & 1)
                columns = [pa.array(sizes), pa.array(sets), pa.array(ragged(keys[rare], cuts), pa.binary())]
                maps = pa.array(ragged(bitmaps, np.arange(part.num_rows + 1) * (BITMAP // 8)), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("text_key"), *columns, maps], names)

    names = ["id", "text_key", "size", "set", "rare", "bitmap"]
    schema = texts.select("id", "text_key").schema.add("size", "long").add("set", "long").add("rare", "binary").add("bitmap", "binary")
    return texts.mapInArrow(run, schema)


def _shared_ngrams(sets: DataFrame, buckets: int) -> DataFrame:
    """The rare n-grams that two or more of ``sets``, one row each, hold: (ngram, set, holders)."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = [np.frombuffer(r.as_buffer(), np.uint64) for r in batch.column("rare")]
            sets = np.repeat(batch.column("set").to_numpy(), [len(r) for r in rare])
            keys = np.concatenate(rare) if rare else np.zeros(0, np.uint64)
            bucket = (mix(keys) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(cuts))
            ngrams, sets = ragged(keys[order], cuts), ragged(sets[order], cuts)
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), *(pa.array([x[b] for b in full], pa.binary()) for x in (ngrams, sets))], ["bucket", "ngrams", "sets"])

    def match(group: pa.Table) -> pa.Table:
        ngrams, sets = (np.concatenate([np.frombuffer(v.as_buffer(), np.int64) for v in group.column(c)]) for c in ("ngrams", "sets"))
        _, which, holders = np.unique(ngrams, return_inverse=True, return_counts=True)
        shared = holders[which] > 1
        return pa.table({"ngram": ngrams[shared], "set": sets[shared], "holders": holders[which][shared]})

    dealt = sets.select("rare", "set").mapInArrow(deal, "bucket int, ngrams binary, sets binary")
    return dealt.groupBy("bucket").applyInArrow(match, "ngram long, set long, holders long")


def _forest(a: np.ndarray, b: np.ndarray) -> list[int]:
    """The pairs, taken in order, that connect what no earlier pair connects."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    chosen = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = root(x), root(y)
        if x != y:
            parent[x] = y
            chosen.append(i)
    return chosen


def _candidates(postings: DataFrame, percent: int, forest: bool) -> DataFrame:
    """Pairs of sets (a, b) in different components that may be similar; with ``forest``, only enough to connect them."""

    def run(group: pa.Table) -> pa.Table:
        key, ngram, side, name, comp, size = (group.column(c).to_numpy() for c in ("tile", "ngram", "side", "set", "comp", "size"))
        order = np.lexsort((size, key, ngram))
        key, ngram, side, name, comp, size = (x[order] for x in (key, ngram, side, name, comp, size))
        bitmap = np.frombuffer(b"".join(group.column("bitmap").to_pylist()), np.uint64).reshape(len(size), -1)[order]
        left, step, found = np.arange(len(size)), 1, []
        while len(left):
            left = left[left + step < len(size)]
            other = left + step
            # Sets are in order of size, so once one is too large, the later ones are too.
            near = (ngram[left] == ngram[other]) & (key[left] == key[other]) & (100 * size[left] >= percent * size[other])
            left, other = left[near], other[near]
            test = (comp[left] != comp[other]) & ((side[left] != side[other]) | (side[left] == 2))
            a, b = left[test], other[test]
            both = size[a] + size[b]
            differ = np.bitwise_count(bitmap[a] ^ bitmap[b]).sum(axis=1).astype(np.int64)
            good = differ <= both - 2 * -(-percent * both // (100 + percent))
            found.append(np.stack([np.minimum(name[a], name[b]), np.maximum(name[a], name[b]), differ])[:, good])
            step += 1
        a, b, differ = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((3, 0), np.int64)
        if forest:
            order = np.argsort(differ, kind="stable")
            chosen = order[_forest(a[order], b[order])]
            a, b = a[chosen], b[chosen]
        return pa.table({"a": a, "b": b})

    # An n-gram of many sets is cut into tiles, and each pair of tiles meets in a task of its own.
    tiles = F.ceil(F.col("holders") / TILE).cast("int")
    own = F.pmod(F.xxhash64("set"), tiles).cast("int")
    tiled = postings.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    tiled = tiled.select("ngram", "set", "comp", "size", "bitmap", side.alias("side"), F.xxhash64(low, high).alias("tile"))
    slots = max(64, postings.count() // (8 * TILE))
    slotted = tiled.withColumn("slot", F.pmod(F.xxhash64("ngram", "tile"), F.lit(slots)))
    return slotted.groupBy("slot").applyInArrow(run, "a long, b long").distinct()


def _verified(pairs: DataFrame, texts: DataFrame, index: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (src, dst) whose exact overlap makes them similar."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    chosen = kept(index.where("size > 0").join(wanted, "set").groupBy("set").agg(F.min("text_key").alias("text_key")), "join-texts")
    bits = 24  # a bitmap of fixed size keeps most texts that no pair needs out of the shuffle
    places = chosen.select((F.shiftrightunsigned("text_key", 64 - bits)).cast("int").alias("place"))

    def flags(group: pa.Table) -> pa.Table:
        marked = np.zeros(1 << 16, bool)
        marked[group.column("place").to_numpy() & 0xFFFF] = True
        return pa.table({"range": pa.array([group.column("place")[0].as_py() >> 16], pa.int32()), "marked": pa.array([np.packbits(marked).tobytes()], pa.binary())})

    bitmap = np.zeros((1 << bits - 16, 1 << 13), np.uint8)
    for row in places.groupBy(F.shiftright("place", 16)).applyInArrow(flags, "range int, marked binary").collect():  # 2^8 rows of 8 KB
        bitmap[row.range] = np.frombuffer(row.marked, np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("text_key").to_numpy().view(np.uint64) >> np.uint64(64 - bits)
            hit = (shared.value[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8)) & 1 > 0
            for part in by_bytes(batch.filter(pa.array(hit)), "text", TASK_BYTES) if hit.any() else ():
                numbers, keys = shingle_hashes(words_of(texts_of(part), lower=True), width)
                offsets, _ = _set_hashes(numbers, keys, part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("text_key"), pa.array(ragged(keys, offsets), pa.binary())], ["text_key", "ngrams"])

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["src", "dst"]).filter(pa.array(similar, pa.bool_()))

    found = texts.select("text_key", "text").mapInArrow(needed, "text_key long, ngrams binary")
    sets = kept(found.join(chosen, "text_key").dropDuplicates(["set"]).select("set", "ngrams"), "join-sets")
    shared.destroy()
    left = pairs.join(sets.withColumnsRenamed({"set": "a", "ngrams": "x"}), "a")
    both = left.join(sets.withColumnsRenamed({"set": "b", "ngrams": "y"}), "b")
    return both.select(F.col("a").alias("src"), F.col("b").alias("dst"), "x", "y").mapInArrow(overlap, "src long, dst long")


def _components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """What ``link_documents`` returns, and ``comp``: the component's own number, null for texts without n-grams."""
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"), "text")
    rarity = _rarity(texts.select("text"), width)
    index = kept(_index(texts, width, percent, rarity), "join-index")
    rarity.destroy()
    sets = index.where("size > 0").groupBy("set").agg(F.min("id").alias("least"), F.first("size").alias("size"), F.first("bitmap").alias("bitmap"))
    buckets = max(64, index.count() // 4096)
    distinct = index.where("size > 0").select("set", "rare").dropDuplicates(["set"])  # copies never meet in a bucket
    postings = kept(_shared_ngrams(distinct, buckets).join(sets.select("set", "size", "bitmap"), "set"), "join-postings")

    near = _candidates(postings.withColumn("comp", F.col("set")), percent, forest=True)
    links = kept(_verified(kept(near, "join-nearest"), texts, index, width, percent), "join-links")
    labels = kept(component_labels(links), "join-components")
    comp = F.coalesce("comp", "set").alias("comp")
    apart = postings.join(labels.withColumnRenamed("node", "set"), "set", "left").select(*postings.columns, comp)
    pairs = kept(_candidates(apart, percent, forest=False), "join-remaining")
    if not pairs.isEmpty():
        more = kept(_verified(pairs, texts, index, width, percent), "join-more-links")
        if not more.isEmpty():
            labels = kept(component_labels(links.union(more)), "join-components")

    named = sets.select("set", "least").join(labels.withColumnRenamed("node", "set"), "set", "left").select("set", "least", comp)
    smallest = named.groupBy("comp").agg(F.min("least").alias("component_id"))
    components = named.join(smallest, "comp").select("set", "component_id", "comp")
    linked = index.where("size > 0").join(components, "set").select("id", "text_key", "size", "component_id", "comp")
    alone = index.where("size = 0").select("id", "text_key", "size", F.col("id").alias("component_id"), F.lit(None).cast("long").alias("comp"))
    return linked.union(alone).toDF("doc_id", "text_key", "n_shingles", "component_id", "comp")


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return (doc_id, text_key, n_shingles, component_id) for each row of ``docs``.

    Two documents link when their sets of ``width``-word n-grams, A-Z lower-cased, have a Jaccard similarity
    of at least ``percent`` %; ``component_id`` is the smallest doc_id that links reach. A text of fewer
    words has its whole word sequence as its one n-gram. Null and empty texts have none and link with
    nothing. Repeated rows are copies of each other; null ids never name a component that has others.
    Sets are told apart by 64-bit hashes.
    """
    return _components(docs, width, percent).drop("comp")


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each group of linked ones: that with the smallest doc_id."""
    linked = _components(docs, width, percent)
    group = F.when(F.col("n_shingles") > 0, F.col("comp").cast("string")).otherwise(F.concat_ws(":", F.lit("alone"), "doc_id", "text_key"))
    first = F.min(F.struct("doc_id", "text_key")).alias("first")
    chosen = linked.groupBy(group.alias("group")).agg(first).select("first.*").withColumnsRenamed({"doc_id": "chosen_id", "text_key": "chosen_key"})
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    same = F.col("id").eqNullSafe(F.col("chosen_id")) & (F.col("key") == F.col("chosen_key"))
    return rows.join(chosen, same).dropDuplicates(["id", "key"]).select("row.*")


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy component of every document, by 4-word n-grams and a similarity of 0.85."""
    return link_documents(read(spark, root, "documents"), width=4, percent=85).drop("text_key")
