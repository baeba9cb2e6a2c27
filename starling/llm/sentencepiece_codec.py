"""SentencePiece encoding that knows which bytes of the original text each piece came from.

Normalization follows the model's compiled character map: at each position the longest known prefix is
replaced, and every output byte remembers the source bytes it stands for. Pieces are laid over the
normalized text and projected through that record. Pieces never reach past the start of the next word,
so each task encodes every distinct word once and joins the results.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.arrays import by_bytes, gather, segment_sums, texts_of
from starling.llm.tables import read

TASK_BYTES = 2 << 20
SPACE_MARK = "▁"


class CharacterMap:
    """The replacements of a compiled character map: byte prefixes and what they become.

    The compiled form is the byte length of a double-array trie, its 32-bit units, then the
    replacements, each ended by a zero byte. A unit holds its label in the low byte, a leaf flag in bit 8
    and the distance to its children from bit 10 (times 256 if bit 9 is set); a leaf's value is where its
    replacement starts.
    """

    def __init__(self, compiled: bytes):
        self.replacements: dict[bytes, bytes] = {}
        self.longest = 0
        if not compiled:
            return
        (size,) = struct.unpack_from("<I", compiled)
        units, texts = np.frombuffer(compiled, "<u4", size // 4, 4).tolist(), compiled[4 + size :]

        def children(unit: int) -> int:
            return (unit >> 10) << ((unit & 512) >> 6)

        open_nodes = [(children(units[0]), b"")]
        while open_nodes:
            base, prefix = open_nodes.pop()
            for label in range(1, 256):
                place = base ^ label
                if place < len(units) and units[place] & 0x800000FF == label:
                    key, below = prefix + bytes([label]), place ^ children(units[place])
                    if units[place] & 256:
                        start = units[below] & 0x7FFFFFFF
                        self.replacements[key] = texts[start : texts.index(b"\0", start)]
                    open_nodes.append((below, key))
        self.longest = max(map(len, self.replacements), default=0)

    def apply(self, text: bytes) -> tuple[bytes, list[int], list[int]]:
        """The normalized text and, for each of its bytes, where its source begins and ends."""
        out, begins, ends, at = bytearray(), [], [], 0
        while at < len(text):
            for size in range(min(self.longest, len(text) - at), 0, -1):
                if (new := self.replacements.get(text[at : at + size])) is not None:
                    break
            else:
                lead = text[at]
                size = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                new = text[at : at + size]
            out += new
            begins += [at] * len(new)
            ends += [at + size] * len(new)
            at += size
        return bytes(out), begins, ends


class PieceCodec:
    """A SentencePiece model with what is needed to encode by words and to find pieces in the source."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        spec = model.normalizer_spec
        if spec.remove_extra_whitespaces or not spec.add_dummy_prefix or not spec.escape_whitespaces:
            raise ValueError("the model must keep all white space, mark it, and mark the start of the text")
        self.map = CharacterMap(spec.precompiled_charsmap)
        pieces = [(p.piece, p.type) for p in model.pieces]
        # Encoding by words is exact when no piece and no replacement reaches from one word into the next.
        plain, user = sentencepiece_model_pb2.ModelProto.SentencePiece.NORMAL, sentencepiece_model_pb2.ModelProto.SentencePiece.USER_DEFINED
        self.by_words = not self.map.replacements and not any(
            SPACE_MARK in p.lstrip(SPACE_MARK) if kind == plain else kind == user for p, kind in pieces
        )
        byte = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        # Bytes of normalized text (a space counted as one) that each id covers; unknown pieces vary.
        self.piece_bytes = np.array([1 if kind == byte else len(p.replace(SPACE_MARK, " ").encode()) for p, kind in pieces])
        self.fixed_lengths = model.trainer_spec.byte_fallback

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and the offsets of each text, without begin and end ids."""
        lengths, parts = np.zeros(len(texts), np.int64), {}
        words = np.zeros(len(texts), bool)
        if self.by_words:
            odd = pc.match_substring_regex(texts, f"^ |  | $|^$|{SPACE_MARK}|\\x00")
            words = ~odd.to_numpy(zero_copy_only=False)
        if words.any():
            split = pc.split_pattern(texts.filter(pa.array(words)), " ")
            offsets, coded = split.offsets.to_numpy().astype(np.int64), split.flatten().dictionary_encode()
            known = self.processor.encode(coded.dictionary.to_pylist(), num_threads=1)
            sizes = np.fromiter(map(len, known), np.int64, len(known))
            flat = np.fromiter((i for ids in known for i in ids), np.uint32, int(sizes.sum()))
            codes = coded.indices.to_numpy()
            ids = flat[gather((np.cumsum(sizes) - sizes)[codes], sizes[codes])]
            lengths[words] = segment_sums(sizes[codes], offsets)
        else:
            ids = np.zeros(0, np.uint32)
        if not words.all():
            for place in np.flatnonzero(~words):
                parts[int(place)] = np.array(self.processor.encode(texts[int(place)].as_py(), num_threads=1), np.uint32)
                lengths[place] = len(parts[int(place)])
            done, runs = 0, []
            for place in range(len(texts)):
                if words[place]:
                    runs.append(ids[done : done + lengths[place]])
                    done += lengths[place]
                else:
                    runs.append(parts[place])
            ids = np.concatenate(runs)
        return ids, np.concatenate([[0], np.cumsum(lengths)])

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last (exclusive) source byte of each piece of one encoded text.

        Pieces made of bytes of one character each get that byte. A piece that stands for no source text,
        such as the mark put before the first word, gets an empty span.
        """
        if self.fixed_lengths:
            lengths = self.piece_bytes[ids]
        else:
            surfaces = self.processor.encode(text, out_type=str, num_threads=1)
            lengths = np.array([len(s.replace(SPACE_MARK, " ").encode()) for s in surfaces], np.int64)
        ends = np.cumsum(lengths) - 1  # the mark before the first word is not in the source
        begins = np.maximum(ends - lengths, 0)
        ends = np.maximum(ends, 0)
        if self.map.replacements or SPACE_MARK in text:
            source = text.encode()
            normal, first, last = self.map.apply(source)
            mark, at = SPACE_MARK.encode(), 0
            while (at := normal.find(mark, at)) >= 0:  # a mark in the text reads as a space: one byte
                normal = normal[:at] + b" " + normal[at + 3 :]
                first[at : at + 3], last[at : at + 3] = [first[at]], [last[at + 2]]
            first, last = np.array([*first, len(source)]), np.array([0, *last])
            begins, ends = first[begins], np.maximum(last[ends], first[begins])
        return begins, ends


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def _per_text(docs: DataFrame, id_column: str, text_column: str, model_file: str, fields: list[T.StructField], row) -> DataFrame:
    """Encode each text and return its id with the fields that ``row(codec, text, ids)`` gives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        for batch in batches:
            for part in by_bytes(batch, "text", TASK_BYTES):
                texts = texts_of(part)
                ids, offsets = pieces.encode(texts)
                rows = [row(pieces, text, ids[a:b]) for text, a, b in zip(texts.to_pylist(), offsets.tolist(), offsets[1:].tolist())]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", *(f.name for f in fields)])

    from pyspark.sql.pandas.types import to_arrow_type

    kinds = [to_arrow_type(f.dataType) for f in fields]
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(run, T.StructType([chosen.schema["id"], *fields])).withColumnRenamed("id", id_column)


def encode_documents(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (id, piece_ids, begins, ends) per row: the pieces and the source bytes that each one covers.

    A null text is encoded as the empty one: no pieces. Repeated rows are encoded row by row; other
    columns are ignored. ``model_file`` must exist on every executor.
    """
    numbers = T.ArrayType(T.IntegerType(), False)
    fields = [T.StructField(name, numbers) for name in ("piece_ids", "begins", "ends")]
    return _per_text(docs, id_column, text_column, model_file, fields, lambda c, text, ids: (ids.astype(np.int32), *(x.astype(np.int32) for x in c.spans(text, ids))))


def decode_documents(encoded: DataFrame, model_file: str, id_column: str = "doc_id", ids_column: str = "piece_ids") -> DataFrame:
    """Return (id, text) for rows of piece ids; null ids give the empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = codec(model_file).processor
        for batch in batches:
            texts = [processor.decode(ids) if ids else "" for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    chosen = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    return chosen.mapInArrow(run, T.StructType([chosen.schema["id"], T.StructField("text", T.StringType())])).withColumnRenamed("id", id_column)


def _round_trip(pieces: PieceCodec, text: str, ids: np.ndarray) -> tuple:
    processor = pieces.processor
    whole = np.concatenate([[processor.bos_id()], ids, [processor.eos_id()]]).astype("<u4")
    decoded = processor.decode(whole.tolist())
    covered = int(pieces.spans(text, ids)[1][-1]) if len(ids) else 0
    return len(whole), hashlib.sha256(whole.tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(), covered


def encoding_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode with begin and end ids, decode again, and return digests of both for each document.

    ``source_bytes`` is where the last piece ends in the source: the text's whole length. A null text is
    the empty one, which has just the begin and end ids.
    """
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType()), T.StructField("source_bytes", T.LongType())]
    return _per_text(docs, "doc_id", "text", model_file, fields, _round_trip)


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's encoding and of the text decoded from it."""
    return encoding_digests(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
