"""How many tokens a byte-level BPE tokenizer makes of each text, without keeping the tokens.

Texts fall apart at safe boundaries, where the tokenizer's own word splitting always cuts: before a
space that follows other text and precedes a word. The words between these boundaries repeat a lot,
so each task encodes every distinct word once, in batches of equal bytes, and adds up lengths.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.arrays import by_bytes, segment_sums, texts_of
from starling.llm.tables import read

TASK_BYTES = 16 << 20
ENCODE_BYTES = 1 << 20
WORD_RUN = 1 << 14
# White space as Unicode defines it, with the four separators that only some libraries count.
SPACE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# A space inside a longer run of white space: the tokenizer may join it with its neighbours.
JOINED_SPACE = f"{SPACE} (?:{SPACE}|$)"
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> tuple:
    """The tokenizer of a file, and how many bytes of text each of its ids stands for."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for piece, number in tokenizer.get_vocab().items():
        sizes[number] = len(piece)  # a byte-level vocabulary writes each byte as one character
    return tokenizer, sizes


def _batches(texts: list[str], most: int) -> Iterator[list[str]]:
    """Runs of texts of about ``most`` characters each."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


def _lengths(tokenizer, texts: list[str]) -> np.ndarray:
    found = [len(e.ids) for run in _batches(texts, ENCODE_BYTES) for e in tokenizer.encode_batch_fast(run, add_special_tokens=False)]
    return np.array(found, np.int64)


def _word_lengths(tokenizer, piece_bytes: np.ndarray, words: pa.Array) -> np.ndarray:
    """Tokens of each word that follows a space.

    Words are encoded as running text, since boundaries between them are safe, and told apart by bytes.
    Words that are empty or touch white space themselves are encoded alone.
    """
    odd = pc.match_substring_regex(words, f"^$|^{SPACE}|{SPACE}$").to_numpy(zero_copy_only=False)
    counts = np.zeros(len(words), np.int64)
    counts[odd] = _lengths(tokenizer, [" " + word for word in words.filter(pa.array(odd)).to_pylist()])
    plain = words.filter(pa.array(~odd))
    ends = np.cumsum(pc.binary_length(plain).to_numpy().astype(np.int64) + 1)
    texts = (" " + " ".join(run) for run in _batches(plain.to_pylist(), WORD_RUN))
    ids = [e.ids for run in _batches(list(texts), ENCODE_BYTES) for e in tokenizer.encode_batch_fast(run, add_special_tokens=False)]
    if ids:
        reached = np.cumsum(piece_bytes[np.concatenate([np.array(i) for i in ids])])
        counts[~odd] = np.diff(np.searchsorted(reached, ends, side="right"), prepend=0)
    return counts


def _pieces(text: str) -> list[str]:
    """Cut a long text at safe boundaries into pieces of at least 16K characters."""
    pieces, start = [], 0
    while len(text) - start > 1 << 15:
        cut = SAFE_CUT.search(text, start + (1 << 14))
        if not cut:
            break
        pieces.append(text[start : cut.start()])
        start = cut.start()
    return [*pieces, text[start:]]


def token_lengths(tokenizer, piece_bytes: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Tokens of each text, equal to encoding it whole."""
    specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    whole = pc.match_substring_regex(texts, JOINED_SPACE)
    for special in specials:  # such a token ends the text before it, where white space may join
        whole = pc.or_(whole, pc.match_substring(texts, special))
    whole = whole.to_numpy(zero_copy_only=False)
    counts = np.zeros(len(texts), np.int64)

    split = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
    offsets, flat = split.offsets.to_numpy().astype(np.int64), split.flatten()
    if len(flat):
        first = np.zeros(len(flat), bool)
        first[offsets[:-1]] = True
        lengths = np.zeros(len(flat), np.int64)
        lengths[first] = _lengths(tokenizer, flat.filter(pa.array(first)).to_pylist())
        coded = flat.filter(pa.array(~first)).dictionary_encode()
        lengths[~first] = _word_lengths(tokenizer, piece_bytes, coded.dictionary)[coded.indices.to_numpy()]
        counts[~whole] = segment_sums(lengths, offsets)
    for place in np.flatnonzero(whole):
        counts[place] = _lengths(tokenizer, _pieces(texts[int(place)].as_py())).sum()
    return counts


def count_tokens(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (id, n_bytes, n_tokens) for each row of ``docs``.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows and null ids are counted row by row.
    Other columns are ignored. ``tokenizer_file`` must exist on every executor and hold a byte-level BPE
    whose words start with at most one space; special strings in a text become their special token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, piece_bytes = _tokenizer(tokenizer_file)
        for batch in batches:
            for part in by_bytes(batch, "text", TASK_BYTES):
                texts = texts_of(part)
                size = pc.binary_length(texts).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("id"), size, pa.array(token_lengths(tokenizer, piece_bytes, texts))], names)

    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    names = ["id", "n_bytes", "n_tokens"]
    schema = T.StructType([chosen.schema["id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return chosen.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, root: str, context: int = 1024) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``context`` tokens."""
    counts = count_tokens(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > context)
