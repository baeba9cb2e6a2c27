"""Statistics of whole texts that quality models read: counts of words, lines, symbols and repetitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.arrays import GOLDEN, by_bytes, mix, segment_sums, texts_of, words_of

TASK_BYTES = 8 << 20
WINDOW = 5

# Counts of one text, all of type long.
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
    "n_short_words",
    "n_lines",
    "n_ended_lines",
    "n_capitals",
    "n_digits",
    "n_stops",
    "n_long_words",
)


# What quality models decide on: the word count, and shares (part, whole) that do not depend on a text's length.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "long_word_share": ("n_long_words", "n_words"),
    "ended_line_share": ("n_ended_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_share": ("n_stops", "n_words"),
}


def feature_columns() -> dict[str, Column]:
    """The ``FEATURES`` as column expressions over the ``COUNTS``."""
    return {
        name: F.col(part) / F.greatest(F.col(whole), F.lit(1)) if whole else F.col(part).cast("double")
        for name, (part, whole) in FEATURES.items()
    }


def _byte_class(characters: str) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(characters.encode())] = 1
    return table


SYMBOLS, DIGITS, STOPS = _byte_class("#*$%&|<>"), _byte_class("0123456789"), _byte_class(".!?,;:")
CAPITALS = _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and its length, in a sorted array."""
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
    return starts, np.diff(np.r_[starts, len(values)])


def _repeated_words(words, texts: np.ndarray) -> np.ndarray:
    """For each word, whether a window of ``WINDOW`` words around it occurs twice or more in its text."""
    total = len(words.codes)
    marked = np.zeros(total, bool)
    if total < WINDOW:
        return marked
    keys = mix(texts[: total - WINDOW + 1].astype(np.uint64) + GOLDEN)
    for step in range(WINDOW):
        keys = mix(keys + words.codes[step : total - WINDOW + 1 + step].astype(np.uint64))
    inside = np.flatnonzero(texts[: total - WINDOW + 1] == texts[WINDOW - 1 :])
    order = inside[np.argsort(keys[inside])]
    starts, lengths = _runs(keys[order])
    again = order[np.repeat(lengths > 1, lengths)]
    for step in range(WINDOW):
        marked[again + step] = True
    return marked


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text."""
    size = len(texts)
    words = words_of(texts)
    numbers = words.text_numbers()
    chars = pc.utf8_length(words.dictionary).to_numpy().astype(np.int64)[words.codes]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + size + 1] if size else np.zeros(1, np.int64)
    found = {
        "n_words": np.diff(words.offsets),
        "word_chars": segment_sums(chars, words.offsets),
        "n_repeat_words": segment_sums(_repeated_words(words, numbers).view(np.uint8), words.offsets),
        "n_short_words": segment_sums((chars <= 3).view(np.uint8), words.offsets),
        "n_long_words": segment_sums((chars > 10).view(np.uint8), words.offsets),
    }
    for name, table in (("n_symbols", SYMBOLS), ("n_digits", DIGITS), ("n_stops", STOPS), ("n_capitals", CAPITALS)):
        found[name] = segment_sums(table[raw], edges)

    uses = np.sort(numbers * max(1, len(words.dictionary)) + words.codes)
    starts, lengths = _runs(uses)
    owners = uses[starts] // max(1, len(words.dictionary))
    found["n_distinct_words"] = np.bincount(owners, minlength=size)
    found["n_top_word"] = np.zeros(size, np.int64)
    np.maximum.at(found["n_top_word"], owners, lengths)

    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    owners = np.repeat(np.arange(size), np.diff(split.offsets.to_numpy()))
    full = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0).to_numpy(zero_copy_only=False)
    lines, owners = lines.filter(pa.array(full)), owners[full]
    coded = lines.dictionary_encode()
    distinct = np.unique(owners * max(1, len(coded.dictionary)) + coded.indices.to_numpy())
    found["n_lines"] = np.bincount(owners, minlength=size)
    found["n_dup_lines"] = found["n_lines"] - np.bincount(distinct // max(1, len(coded.dictionary)), minlength=size)
    ended = pc.match_substring_regex(coded.dictionary, r"[.!?]\s*$").to_numpy(zero_copy_only=False)
    found["n_ended_lines"] = np.bincount(owners[ended[coded.indices.to_numpy()]], minlength=size) if len(lines) else found["n_lines"]
    return found


def with_statistics(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Return (row, the ``COUNTS``) for each row of ``docs``; ``row`` holds the columns ``keep``, or all.

    A null text counts as empty; every count of an empty text is 0. Names of the table's columns cannot
    clash with the counts, since they stay inside ``row``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text", TASK_BYTES):
                found = count_statistics(texts_of(part))
                yield pa.RecordBatch.from_arrays([part.column("row"), *(pa.array(found[c].astype(np.int64)) for c in COUNTS)], ["row", *COUNTS])

    chosen = docs.select(F.struct(*(keep or ["*"])).alias("row"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(run, T.StructType([chosen.schema["row"], *(T.StructField(c, T.LongType()) for c in COUNTS)]))


def labelled_features(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Return the ``FEATURES`` and ``label`` (double) of up to ``rows`` labelled documents.

    Which documents is decided by a hash of their ids, so runs agree. Null labels and ids are left out;
    of several labels of one document the largest counts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    matched = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``rows`` small rows
    return with_statistics(matched, keep=["label"]).select(*(e.alias(n) for n, e in feature_columns().items()), F.col("row.label").alias(label))
