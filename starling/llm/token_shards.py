"""Write token sequences in training order, as shards that are read from front to back and resumed anywhere.

Texts are tokenized, joined with an end token between them and cut into sequences of equal length. A
keyed permutation, a small Feistel network that walks its cycle until it lands inside the range, gives
every sequence its slot in the training order, without a sort and without a table. Each shard holds a range of
slots at a fixed stride: slot s lies in file s // size, at byte (s % size) * stride.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.arrays import by_bytes, gather, mix, segment_sums, texts_of
from starling.llm.tables import kept, read
from starling.llm.token_counts import SPACE
from starling.session import work_dir

TASK_BYTES = 4 << 20
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_RUN = 1 << 14


@lru_cache(maxsize=1)
def _encoding(ranks_file: str):
    """The byte-pair encoding of a rank file, and how many bytes each id stands for."""
    import tiktoken

    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for piece, rank in ranks.items():
        sizes[rank] = len(piece)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes


def encode(encoding, piece_bytes: np.ndarray, texts: pa.Array, count_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts and their number per text, each text followed by the end token (the first free id).

    With ``count_only`` the ids are left out.

    Single spaces between words are safe boundaries, so texts are put together from their distinct words.
    Those with a space next to other white space, or at an end, are encoded whole.
    """
    end = len(piece_bytes)
    whole = pc.match_substring_regex(texts, f"^$|^ | $| {SPACE}|{SPACE} ")
    whole = whole.to_numpy(zero_copy_only=False)
    parts: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
    counts = np.zeros(len(texts), np.int64)
    for place in np.flatnonzero(whole):
        parts[place] = np.array([*encoding.encode_ordinary(texts[int(place)].as_py()), end], np.uint32)
        counts[place] = len(parts[place])
    if not whole.all():
        # The first word of a text has no space before it, so it is encoded for itself.
        split = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
        offsets, flat = split.offsets.to_numpy().astype(np.int64), split.flatten()
        first = np.zeros(len(flat), bool)
        first[offsets[:-1]] = True
        coded = flat.filter(pa.array(~first)).dictionary_encode()
        words, starts = coded.dictionary.cast(pa.string()), flat.filter(pa.array(first)).to_pylist()
        cuts = pa.array([*range(0, len(words), WORD_RUN), len(words)], pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(cuts, words), " ") if len(words) else ()
        runs = [encoding.encode_ordinary(" " + run.as_py()) for run in joined]
        known = np.concatenate([np.array(r, np.uint32) for r in runs]) if runs else np.zeros(0, np.uint32)
        reached = np.cumsum(piece_bytes[known])
        ends = np.cumsum(pc.binary_length(coded.dictionary).to_numpy().astype(np.int64) + 1)
        sizes = np.diff(np.searchsorted(reached, ends, side="right"), prepend=0)
        heads = [encoding.encode_ordinary(word) for word in starts]
        head_sizes = np.array(list(map(len, heads)), np.int64)
        known = np.concatenate([known, np.array([i for h in heads for i in h], np.uint32)])
        lengths, at = np.zeros(len(flat), np.int64), np.zeros(len(flat), np.int64)
        codes = coded.indices.to_numpy()
        lengths[~first], at[~first] = sizes[codes], (np.cumsum(sizes) - sizes)[codes]
        lengths[first], at[first] = head_sizes, int(sizes.sum()) + np.cumsum(head_sizes) - head_sizes
        counts[~whole] = segment_sums(lengths, offsets) + 1
        if count_only:
            return np.zeros(0, np.uint32), counts
        ids, totals = known[gather(at, lengths)], np.cumsum(counts[~whole] - 1)
        for place, a, b in zip(np.flatnonzero(~whole), [0, *totals.tolist()], totals.tolist()):
            parts[place] = np.append(ids[a:b], np.uint32(end))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32), counts


def count_sequences(docs: DataFrame, ranks_file: str, length: int) -> dict[int, int]:
    """How many sequences of ``length`` tokens the texts of each part of ``docs`` fill; nothing is stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, piece_bytes = _encoding(ranks_file)
        total = sum(int(encode(encoding, piece_bytes, texts_of(block), count_only=True)[1].sum()) for batch in batches for block in by_bytes(batch, "text", TASK_BYTES))
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([-(-total // length)])], ["part", "n"])

    counted = docs.select(F.col("doc_id").alias("id"), "text").mapInArrow(run, "part long, n long")
    return {r.part: r.n for r in counted.collect()}  # one line per task


def token_sequences(docs: DataFrame, ranks_file: str, length: int, counts: dict[int, int]) -> DataFrame:
    """Return (number, doc_ids, n_tokens, tokens): sequences of ``length`` tokens, numbered over all parts.

    ``counts`` tells the sequences of each part, from :func:`count_sequences`. ``tokens`` are 16-bit little-endian numbers. Texts go on from one sequence to the next; the last of a part
    is filled up with end tokens that ``n_tokens`` does not count. A null or empty text is its end token
    alone. ``doc_ids`` lists the documents in the sequence, in order.
    """
    parts = sorted(counts)
    starts = dict(zip(parts, np.cumsum([0, *(counts[p] for p in parts)]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, piece_bytes = _encoding(ranks_file)
        part = TaskContext.get().partitionId()
        number = starts.get(part, 0)
        left, owners, ids = np.zeros(0, np.uint32), np.zeros(0, np.int64), pa.array([], kind)

        def cut(tokens: np.ndarray, owners: np.ndarray, ids: pa.Array, number: int) -> pa.RecordBatch:
            rows, filled = -(-len(tokens) // length), len(tokens)
            padded = np.full(rows * length, len(piece_bytes), "<u2")
            padded[:filled] = tokens
            starts = np.arange(rows) * length
            first, last = owners[starts], owners[np.minimum(starts + length, filled) - 1]
            held = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(last - first + 1)]).astype(np.int32), ids.take(pa.array(gather(first, last - first + 1))))
            values = padded.tobytes()
            stored = [values[2 * a : 2 * (a + length)] for a in starts.tolist()]
            counts = np.minimum(filled - starts, length)
            return pa.RecordBatch.from_arrays([pa.array(np.arange(number, number + rows)), held, pa.array(counts, pa.int64()), pa.array(stored, pa.binary())], names)

        for batch in batches:
            for block in by_bytes(batch, "text", TASK_BYTES):
                tokens, sizes = encode(encoding, piece_bytes, texts_of(block))
                owners = np.concatenate([owners, len(ids) + np.repeat(np.arange(len(sizes)), sizes)])
                left, ids = np.concatenate([left, tokens]), pa.concat_arrays([ids, block.column("id")])
                whole = len(left) // length * length
                if whole:
                    yield cut(left[:whole], owners[:whole], ids, number)
                    number += whole // length
                    left, owners = left[whole:], owners[whole:]
                    keep = int(owners[0]) if len(owners) else len(ids)
                    owners, ids = owners - keep, ids.slice(keep)
        if len(left):
            yield cut(left, owners, ids, number)
            number += 1
        if number != starts.get(part, 0) + counts.get(part, 0):
            raise RuntimeError(f"part {part} changed after its sequences were counted; documents must come from a written table")

    from pyspark.sql.pandas.types import to_arrow_type

    chosen = docs.select(F.col("doc_id").alias("id"), "text")
    names, kind = ["number", "doc_ids", "n_tokens", "tokens"], to_arrow_type(chosen.schema["id"].dataType)
    kinds = [T.LongType(), T.ArrayType(chosen.schema["id"].dataType), T.LongType(), T.BinaryType()]
    return chosen.mapInArrow(run, T.StructType([T.StructField(n, k) for n, k in zip(names, kinds)]))


def training_slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slot of each sequence number: a permutation of range(total) that ``key`` chooses."""
    half = np.uint64(max(1, (max(1, total - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    slots = numbers.astype(np.uint64)
    open_places = np.arange(len(slots))
    while len(open_places):
        left, right = slots[open_places] >> half, slots[open_places] & low
        for turn in range(4):
            secret = mix(np.array([key * 4 + turn], np.uint64))
            left, right = right, left ^ (mix(right + secret) & low)
        slots[open_places] = left << half | right
        open_places = open_places[slots[open_places] >= np.uint64(total)]
    return slots.astype(np.int64)


def shard_name(shard: int) -> str:
    return f"tokens-{shard:06d}.bin"


@contextmanager
def fixed_parts(docs: DataFrame) -> Iterator[None]:
    """Within this block files are cut into the same parts each time, also if executors come or go meanwhile."""
    conf, name = docs.sparkSession.conf, "spark.sql.files.minPartitionNum"
    before = conf.get(name, None)
    conf.set(name, str(before or docs.sparkSession.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            conf.unset(name)


def write_shards(docs: DataFrame, ranks_file: str, length: int, folder: str, shard_sequences: int, key: int = 17) -> DataFrame:
    """Write the texts of ``docs``, a written table, as token sequences in training order below ``folder``.

    Texts are tokenized twice, once to count the sequences and once on their way to the shards, so that tokens are
    stored nowhere else. ``folder`` is a URL that every executor can write to. A shard appears under its name only
    once it is complete, so a task that runs again replaces it by the same bytes. Returns where each sequence
    lies: (slot, shard, offset, doc_ids, n_tokens, sha256).
    """
    with fixed_parts(docs):
        counts = count_sequences(docs, ranks_file, length)
        sequences = token_sequences(docs, ranks_file, length, counts)
        return kept(_in_training_order(sequences, sum(counts.values()), folder, shard_sequences, key), "token-shards")


def _in_training_order(sequences: DataFrame, total: int, folder: str, shard_sequences: int, key: int) -> DataFrame:
    """Deal ``sequences`` to their shards and write these while the result is computed."""

    @F.pandas_udf("long")
    def slot(number):
        import pandas as pd

        return pd.Series(training_slots(number.to_numpy(), total, key))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        done, shard, stream, temporary = [], None, None, ""
        for batch in batches:
            at = batch.column("slot").to_numpy()
            if stream is None and len(at):
                shard = int(at[0]) // shard_sequences
                temporary = f"{path}/.{shard_name(shard)}-{TaskContext.get().taskAttemptId()}"
                stream = store.open_output_stream(temporary)
            digests = []
            for tokens in batch.column("tokens"):
                stream.write(tokens.as_buffer())
                digests.append(hashlib.sha256(tokens.as_buffer()).hexdigest())
            stride = len(batch.column("tokens")[0].as_buffer()) if len(at) else 0
            columns = [batch.column("slot"), pa.array(at // shard_sequences), pa.array(at % shard_sequences * stride), batch.column("doc_ids"), batch.column("n_tokens"), pa.array(digests, pa.string())]
            done.append(pa.RecordBatch.from_arrays(columns, names))
        if stream is not None:
            stream.close()
            store.move(temporary, f"{path}/{shard_name(shard)}")
        yield from done

    names = ["slot", "shard", "offset", "doc_ids", "n_tokens", "sha256"]
    placed = sequences.select(slot("number").alias("slot"), "doc_ids", "n_tokens", "tokens")
    shards = max(1, -(-total // shard_sequences))
    ranged = placed.repartitionById(shards, F.floor(F.col("slot") / shard_sequences).cast("int")).sortWithinPartitions("slot")
    schema = T.StructType([T.StructField(n, T.LongType()) for n in names[:3]] + [sequences.schema["doc_ids"], T.StructField("n_tokens", T.LongType()), T.StructField("sha256", T.StringType())])
    return ranged.mapInArrow(write, schema)


def read_shards(folder: str, length: int, shard_sequences: int, slot: int = 0) -> Iterator[np.ndarray]:
    """The sequences of ``folder`` in training order, from ``slot`` on."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(folder)
    shard, skip = divmod(slot, shard_sequences)
    while store.get_file_info(name := f"{path}/{shard_name(shard)}").type == fs.FileType.File:
        with store.open_input_file(name) as file:
            file.seek(skip * length * 2)
            while row := file.read(length * 2):
                yield np.frombuffer(row, "<u2")
        shard, skip = shard + 1, 0


def document_shards(spark: SparkSession, root: str, length: int = 2048, shard_sequences: int = 4096) -> DataFrame:
    """Tokenize all documents, write them as training shards, and list where each sequence lies."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    folder = work_dir(spark, "token-shards")
    return write_shards(read(spark, root, "documents"), ranks, length, folder, shard_sequences)
