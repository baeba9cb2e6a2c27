"""Array helpers that the Arrow functions of this package share; everything here runs inside one task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def by_bytes(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose ``column`` holds about ``most`` bytes; one long row is never cut."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    step = np.cumsum(sizes, dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The texts of a batch, a null read as the empty text, in an array that starts at its buffers' begin."""
    return pa.concat_arrays([pc.fill_null(batch.column(column).cast(pa.large_string()), "")])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between successive ``offsets``; an empty stretch sums to 0."""
    out = np.zeros(len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64)
    full = offsets[1:] > offsets[:-1]
    if full.any():
        out[full] = np.add.reduceat(values[: offsets[-1]], offsets[:-1][full], dtype=out.dtype)
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * GOLDEN
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def hash_texts(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text, the same in every process."""
    import pandas as pd

    if not len(values):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False)


@dataclass
class Words:
    """Words of several texts: ``codes[offsets[i]:offsets[i + 1]]`` index ``dictionary`` for text i."""

    codes: np.ndarray
    offsets: np.ndarray
    dictionary: pa.Array

    def text_numbers(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts at runs of ASCII white space (space, tab to carriage return); ``lower`` folds A-Z only."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    offsets, flat = lists.offsets.to_numpy().astype(np.int64), lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    if not full.all():  # white space at a text's begin or end leaves an empty piece
        flat = flat.filter(pa.array(full))
        offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
    coded = flat.dictionary_encode()
    return Words(coded.indices.to_numpy().astype(np.int64), offsets, coded.dictionary)


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``width``-word shingles of each text as (text number, hash), ordered by both.

    A text with fewer words gives its whole word sequence as one shingle, one without words gives none.
    """
    hashes, texts = hash_texts(words.dictionary)[words.codes], words.text_numbers()
    lengths = np.diff(words.offsets)
    last = words.offsets[1:][texts] if len(texts) else np.zeros(0, np.int64)
    place = np.arange(len(hashes))
    short = lengths[texts] < width
    starts = (place + width <= last) | (short & (place == words.offsets[:-1][texts]))
    keys = np.zeros(len(hashes), np.uint64)
    for step in range(width):
        inside = place + step < last
        following = hashes[np.minimum(place + step, max(0, len(hashes) - 1))]
        keys = np.where(inside, mix(keys + GOLDEN) + following, keys)
    keys, texts = mix(keys[starts]), texts[starts]
    order = np.lexsort((keys, texts))
    keys, texts = keys[order], texts[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])
    return texts[new], keys[new]


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of each stretch, one stretch after the other."""
    total = int(lengths.sum())
    ends = np.cumsum(lengths)
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def ragged(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """The bytes of each stretch of ``values``."""
    data, width = values.tobytes(), values.dtype.itemsize
    return [data[a * width : b * width] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def padded_rows(column: pa.Array, width: int) -> np.ndarray:
    """Whole-number vectors, stored as bytes, as the rows of a matrix; shorter ones are filled up with zeros."""
    rows = np.zeros((len(column), width), np.int64)
    for i, value in enumerate(column):
        vector = np.frombuffer(value.as_buffer() or b"", np.int64)
        rows[i, : len(vector)] = vector
    return rows


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices; in floating point only where every sum fits."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if most < 2**53 else a @ b.T
