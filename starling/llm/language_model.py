"""Score texts with a word-pair language model whose counts live in a log-frequency Bloom filter.

Documents are cut into blocks, one row each, with their words as numbers. Each block sends its distinct
words and word pairs to buckets by hash. A bucket adds up the counts of the whole corpus, returns
the exact word counts to the blocks that asked, and writes its pairs into one segment of the filter:
a pair seen c times enters once for each of the levels 1, 2, 4, ... up to c. Probing the filter level by
level gives back a pair's count, rounded down. It holds every pair, so it grows with the corpus; it is
broadcast in passes, each a range of buckets of bounded size, and what a pass adds to each text is summed up.

A text's probability is an even mixture of five models, which differ in how far they trust pair counts over
single-word counts. It stays within a constant of the best of them, the single-word model included.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.arrays import GOLDEN, by_bytes, hash_texts, mix, ragged, segment_sums, texts_of, words_of
from starling.llm.tables import kept, read

BLOCK_BYTES = 4 << 20
BUCKET_TOKENS = 1 << 20
ENTRY_BITS = 10
PROBES = 6
PAIR_BYTES = 5  # what is sent of a pair's hash beside its bucket
TRUST = np.array([0.0, 0.1, 0.5, 0.9, 0.99])


def _blocks(docs: DataFrame, learn) -> DataFrame:
    """One row per block of documents, holding ids, text lengths, word numbers and the hashes of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in by_bytes(batch, "text", BLOCK_BYTES):
                words = words_of(texts_of(block), lower=True)
                end = len(words.dictionary)  # every text ends with a token of its own
                codes = np.insert(words.codes, words.offsets[1:], end).astype(np.uint32)
                hashes = np.append(hash_texts(words.dictionary), hash_texts(pa.array(["\n"])))
                lengths = np.diff(words.offsets) + 1
                learned = block.column("learn").to_numpy(zero_copy_only=False).astype(np.uint8)
                ids = pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column("id"))
                binary = [pa.array([x.tobytes()], pa.binary()) for x in (learned, lengths.astype(np.uint32), codes, hashes)]
                tokens = pa.array([len(codes)], pa.int64()), pa.array([int(lengths[learned > 0].sum())], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([f"{part}-{number}"]), ids, *binary, *tokens], names)
                number += 1

    chosen = docs.select(F.col("doc_id").alias("id"), F.coalesce(learn, F.lit(True)).alias("learn"), "text")
    names = ["block", "ids", "learned", "lengths", "codes", "hashes", "tokens", "learned_tokens"]
    kinds = [T.StringType(), T.ArrayType(chosen.schema["id"].dataType), *[T.BinaryType()] * 4, T.LongType(), T.LongType()]
    return chosen.mapInArrow(run, T.StructType([T.StructField(n, k) for n, k in zip(names, kinds)]))


def _array(value: pa.Scalar, kind) -> np.ndarray:
    return np.frombuffer(value.as_buffer() or b"", kind)


def _pair_hashes(codes: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token (before a text's first: the end token), and the hash of both."""
    before = np.empty_like(codes)
    before[1:] = codes[:-1]
    before[np.cumsum(lengths) - lengths] = len(hashes) - 1
    return before, mix(mix(hashes[before] + GOLDEN) + hashes[codes])


def _bucket_rows(blocks: DataFrame, bits: int) -> DataFrame:
    """For each block and bucket: its distinct words with their learned counts, and its learned pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        for batch in batches:
            for i in range(batch.num_rows):
                learned, lengths, codes, hashes = (_array(batch.column(c)[i], k) for c, k in (("learned", np.uint8), ("lengths", np.uint32), ("codes", np.uint32), ("hashes", np.uint64)))
                lengths = lengths.astype(np.int64)
                use = np.repeat(learned > 0, lengths)
                counts = np.bincount(codes[use], minlength=len(hashes)).astype(np.uint32)
                order = np.argsort(hashes)
                pairs, seen = np.unique(_pair_hashes(codes, lengths, hashes)[1][use], return_counts=True)
                word_cuts = np.concatenate([[0], np.searchsorted(hashes[order], edges), [len(hashes)]])
                pair_cuts = np.concatenate([[0], np.searchsorted(pairs, edges), [len(pairs)]])
                low = (pairs << np.uint64(bits)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :PAIR_BYTES]
                columns = [ragged(hashes[order], word_cuts), ragged(counts[order], word_cuts), ragged(np.ascontiguousarray(low).reshape(-1), pair_cuts * PAIR_BYTES), ragged(seen.astype(np.uint32), pair_cuts)]
                size = 1 << bits
                arrays = [pa.array([batch.column("block")[i].as_py()] * size), pa.array(np.arange(size, dtype=np.int32)), *(pa.array(c, pa.binary()) for c in columns)]
                yield pa.RecordBatch.from_arrays(arrays, ["block", "bucket", "words", "counts", "pairs", "seen"])

    return blocks.mapInArrow(run, "block string, bucket int, words binary, counts binary, pairs binary, seen binary")


def _bits(keys: np.ndarray, level, size: int) -> np.ndarray:
    """The ``PROBES`` places of each key at a level, one row per probe, in a segment of ``size`` bits."""
    first, step = mix(keys ^ mix(np.array([level], np.uint64))), mix(keys + GOLDEN) | np.uint64(1)
    return np.stack([(first + np.uint64(k) * step) % np.uint64(size) for k in range(PROBES)])


def _segment(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The filter segment of a bucket's pairs."""
    levels = np.floor(np.log2(counts)).astype(np.int64) + 1
    segment = np.zeros(max(64, int(levels.sum() * ENTRY_BITS) + 63 & ~63), bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        segment[_bits(keys[levels >= level], level, len(segment)).reshape(-1)] = True
    return np.packbits(segment).tobytes()


def _count_buckets(rows: DataFrame) -> DataFrame:
    """Corpus-wide counts: one row per block and bucket with the word counts, and one per bucket with its segment."""

    def run(group: pa.Table) -> pa.Table:
        words = [_array(v, np.uint64) for v in group.column("words")]
        found, places = np.unique(np.concatenate(words), return_inverse=True)
        totals = np.bincount(places, weights=np.concatenate([_array(v, np.uint32) for v in group.column("counts")]), minlength=len(found)).astype(np.int64)
        cuts = np.concatenate([[0], np.cumsum([len(w) for w in words])])
        low = np.concatenate([_array(v, np.uint8) for v in group.column("pairs")]).reshape(-1, PAIR_BYTES)
        keys = np.zeros((len(low), 8), np.uint8)
        keys[:, :PAIR_BYTES] = low
        pairs, where = np.unique(keys.reshape(-1).view(">u8").astype(np.uint64), return_inverse=True)
        seen = np.bincount(where, weights=np.concatenate([_array(v, np.uint32) for v in group.column("seen")]), minlength=len(pairs))
        return pa.table(
            {
                "block": [*group.column("block").to_pylist(), None],
                "bucket": pa.array([group.column("bucket")[0].as_py()] * (len(words) + 1), pa.int32()),
                "totals": pa.array([*ragged(totals[places], cuts), None], pa.binary()),
                "segment": pa.array([*[None] * len(words), _segment(pairs, seen)], pa.binary()),
                "known": pa.array([*[None] * len(words), int((totals > 0).sum())], pa.int64()),
            }
        )

    return rows.groupBy("bucket").applyInArrow(run, "block string, bucket int, totals binary, segment binary, known long")


def _passes(sizes: list[int], most_bytes: int) -> list[range]:
    """Ranges of buckets whose segments take at most ``most_bytes`` together; a larger segment stands alone."""
    starts, held = [0], 0
    for bucket, size in enumerate(sizes):
        if held and held + size > most_bytes:
            starts.append(bucket)
            held = 0
        held += size
    return [range(a, b) for a, b in zip(starts, [*starts[1:], len(sizes)])]


def _pair_counts(keys: np.ndarray, bits: int, buckets: range, segments: list[np.ndarray]) -> np.ndarray:
    """The rounded-down count of each pair, 0 if the filter does not hold it; ``keys`` are sorted and in ``buckets``."""
    cuts = np.searchsorted(keys, np.array(buckets[1:], np.uint64) << np.uint64(64 - bits))
    found = np.zeros(len(keys), np.int64)
    mask = ~np.uint64((1 << 64 - 8 * PAIR_BYTES) - 1)
    for segment, start, end in zip(segments, [0, *cuts], [*cuts, len(keys)]):
        left, level = np.arange(start, end), 1
        while len(left) and len(segment):
            low = (keys[left] << np.uint64(bits)) & mask
            here = np.ones(len(left), bool)
            for places in _bits(low, level, len(segment) * 8).astype(np.int64):
                here &= (segment[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 > 0
            left = left[here]
            found[left] = 1 << (level - 1)
            level += 1
    return found


def _with_counts(left: pa.Table, right: pa.Table) -> pa.Table:
    """The block in ``left`` with the corpus-wide counts of its words, which ``right`` holds by bucket."""
    order = np.argsort(_array(left.column("hashes")[0], np.uint64))
    counts, rows = np.zeros(len(order), np.int64), np.argsort(right.column("bucket").to_numpy())
    counts[order] = np.concatenate([_array(right.column("totals")[int(r)], np.int64) for r in rows])
    return left.append_column("counts", pa.array([counts.tobytes()], pa.binary())).combine_chunks()


def _sums(blocks: pa.RecordBatch, size: int, bits: int, buckets: range, segments: list[np.ndarray]) -> pa.RecordBatch:
    """Each text's log10 probability under each model, over those of its tokens whose pairs are in ``buckets``.

    One row per block; that of the first buckets also holds the ids, lengths and numbers of known tokens.
    """
    sums, known = [], []
    for i in range(blocks.num_rows):
        lengths, codes, hashes, counts = (_array(blocks.column(c)[i], k) for c, k in (("lengths", np.uint32), ("codes", np.uint32), ("hashes", np.uint64), ("counts", np.int64)))
        offsets = np.concatenate([[0], np.cumsum(lengths.astype(np.int64))])
        before, keys = _pair_hashes(codes, lengths.astype(np.int64), hashes)
        bucket = keys >> np.uint64(64 - bits)
        here = np.flatnonzero((bucket >= buckets.start) & (bucket < buckets.stop))
        keys, first, which = np.unique(keys[here], return_index=True, return_inverse=True)
        single, earlier = (counts[codes[here[first]]] + 1) / size, counts[before[here[first]]]
        pair = _pair_counts(keys, bits, buckets, segments) / np.maximum(earlier, 1)
        pair = np.where(earlier > 0, np.minimum(pair, 1.0), single)
        cuts = np.searchsorted(here, offsets)
        sums.append(np.stack([segment_sums(np.log10((1 - t) * single + t * pair)[which], cuts) for t in TRUST]).tobytes())
        known.append(segment_sums((counts[codes] > 0).view(np.uint8), offsets).tobytes() if buckets.start == 0 else None)
    about = [blocks.column(c) if buckets.start == 0 else pa.nulls(len(sums), blocks.column(c).type) for c in ("ids", "lengths")]
    columns = [blocks.column("block"), *about, pa.array([buckets.start] * len(sums), pa.int32()), pa.array(known, pa.binary()), pa.array(sums, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["block", "ids", "lengths", "start", "known", "sums"])


def score_texts(docs: DataFrame, learn, filter_bytes: int = 128 << 20) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs``.

    Rows for which the condition ``learn`` holds (null: holds) train the model; all are scored.
    ``base_score`` is the text's log10 probability under exact, add-one word counts, ``score`` under the
    model. A null or empty text is its end token alone. Repeated rows count and are scored each for
    themselves; other columns are ignored. ``filter_bytes`` is how much of the filter is broadcast at a time; it
    decides the number of passes, never which pairs count.
    """
    spark = docs.sparkSession
    blocks = kept(_blocks(docs, learn), "token-blocks")
    tokens, learned = blocks.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("learned_tokens"), F.lit(0))).first()
    bits = max(6, math.ceil(math.log2(max(1, tokens / BUCKET_TOKENS))))
    counted = kept(_count_buckets(_bucket_rows(blocks, bits)), "token-counts")
    filled = counted.where(F.col("block").isNull())
    sizes, known = [0] * (1 << bits), 0
    for row in filled.select("bucket", F.length("segment").alias("bytes"), "known").toLocalIterator():
        sizes[row.bucket], known = row.bytes, known + row.known
    size, passes = learned + known + 1, _passes(sizes, filter_bytes)

    scored = blocks.select("block", "ids", "lengths", "codes", "hashes")
    lookups = counted.where(F.col("block").isNotNull()).select("block", "bucket", "totals")
    pairs = scored.groupBy("block").cogroup(lookups.groupBy("block"))
    if len(passes) > 1:
        looked_up = kept(pairs.applyInArrow(_with_counts, scored.select("*").schema.add("counts", "binary")), "counted-blocks")
    parts = []
    for buckets in passes:
        segments = [np.zeros(0, np.uint8)] * len(buckets)
        for row in filled.where(F.col("bucket").between(buckets[0], buckets[-1])).select("bucket", "segment").toLocalIterator():
            segments[row.bucket - buckets.start] = np.frombuffer(row.segment, np.uint8)
        shared = spark.sparkContext.broadcast(segments)

        def look_up_and_add(left: pa.Table, right: pa.Table) -> pa.Table:
            (block,) = _with_counts(left, right).to_batches()
            return pa.Table.from_batches([_sums(block, size, bits, buckets, shared.value)])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _sums(batch, size, bits, buckets, shared.value)

        schema = scored.select("block", "ids", "lengths").schema.add("start", "integer").add("known", "binary").add("sums", "binary")
        added = looked_up.mapInArrow(add, schema) if len(passes) > 1 else pairs.applyInArrow(look_up_and_add, schema)
        parts.append(kept(added, "text-sums"))
        shared.destroy()

    def score(rows: pa.Table) -> pa.Table:
        order = np.argsort(rows.column("start").to_numpy())
        ids, lengths, known_tokens = (rows.column(c)[int(order[0])] for c in ("ids", "lengths", "known"))
        models = sum(_array(rows.column("sums")[int(i)], np.float64) for i in order).reshape(len(TRUST), -1)
        best = models.max(axis=0)
        mixed = best + np.log10(np.mean(10.0 ** np.maximum(models - best, -300), axis=0))
        lengths, known_tokens = _array(lengths, np.uint32).astype(np.int64), _array(known_tokens, np.int64)
        return pa.table([ids.values, pa.array(lengths), pa.array(known_tokens), pa.array(np.full(len(lengths), learned)), pa.array(models[0]), pa.array(mixed)], names)

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kinds = [docs.schema["doc_id"].dataType, *[T.LongType()] * 3, *[T.DoubleType()] * 2]
    schema = T.StructType([T.StructField(n, k) for n, k in zip(names, kinds)])
    return reduce(DataFrame.union, parts).groupBy("block").applyInArrow(score, schema)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning from six sevenths of the ids; ``held_out`` marks the others."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_texts(read(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
