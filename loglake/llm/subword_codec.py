"""Encoding texts into the pieces of a SentencePiece model, with their byte spans.

The text is normalised here: at each position the longest entry of the
model's compiled character map is replaced, and every normalised byte
remembers where its source began.  The library then segments the normalised
text, and the piece lengths project each piece back onto the bytes of the
original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from loglake.llm.common import read_table, tokenizer_file, whole_text

SPACE, SHOWN_SPACE = b" ", "▁".encode()

PIECES = "struct<ids: array<int>, starts: array<int>, ends: array<int>>"

#: A worker hands its results on once they hold this many pieces.
PIECES_AT_ONCE = 1 << 18

DIGESTS = "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string, spans_sha256: string>"
DIGEST_TYPE = pa.struct({"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string(), "spans_sha256": pa.string()})


class CharacterMap:
    """The compiled character map: a double-array trie of sources and a blob of replacements.

    Four bytes give the trie's size.  A trie unit packs a label, an offset to
    its children and a flag for an entry that ends there, whose value is the
    place of the zero-terminated replacement in the blob.
    """

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[bytes, int] | None:
        """Replacement and end of the longest entry that starts at a byte, if there is one."""
        found, node = None, self._children(0)
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                found = self.units[node] & 0x7FFFFFFF, end + 1
        if found is None:
            return None
        return self.replacements[found[0] : self.replacements.index(0, found[0])], found[1]

    def _children(self, node: int) -> int:
        return node ^ self._offset(self.units[node])

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)


class PieceCodec:
    """One model: normalises with alignment, encodes and decodes."""

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = sentencepiece_model_pb2.NormalizerSpec.FromString(spec.normalizer_spec.SerializeToString())
        self.space_last = spec.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.own = [p.piece.encode() for p in spec.pieces if p.type == kinds.USER_DEFINED]
        self.lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in spec.pieces])
        self.numerals = [str(i) for i in range(len(spec.pieces))]
        plain = spec.normalizer_spec
        plain.name, plain.precompiled_charsmap = "identity", b""
        plain.add_dummy_prefix = plain.remove_extra_whitespaces = plain.escape_whitespaces = False
        self.segmenter = SentencePieceProcessor(model_proto=spec.SerializeToString())

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the source byte."""
        if self.map.units or self.rules.remove_extra_whitespaces or self.own or self.space_last:
            return self._normalise_by_map(text)
        space = SHOWN_SPACE if self.rules.escape_whitespaces else SPACE
        prefix = space if text and self.rules.add_dummy_prefix else b""
        source, widths = np.frombuffer(text, np.uint8), np.ones(len(text) + 1, np.int8)
        widths[:-1][source == SPACE[0]] = len(space)
        widths[0] += len(prefix)
        starts = np.arange(len(text) + 1, dtype=np.int32)
        starts[:-1][source & 0xC0 == 0x80] = 0  # bytes inside a character count from its start
        return prefix + text.replace(SPACE, space), np.repeat(np.maximum.accumulate(starts), widths)

    def _normalise_by_map(self, text: bytes) -> tuple[bytes, np.ndarray]:
        rules, out, origin = self.rules, bytearray(), []
        space = SHOWN_SPACE if rules.escape_whitespaces else SPACE

        def add(piece: bytes, source: int) -> None:
            out.extend(piece)
            origin.extend([source] * len(piece))

        at, after_space, begun = 0, rules.remove_extra_whitespaces, False
        while at < len(text):
            replaced, end = self._replacement(text, at)
            if after_space:
                replaced = replaced.lstrip(SPACE)
            if replaced:
                if not begun and rules.add_dummy_prefix and not self.space_last:
                    add(space, at)
                begun = True
                add(replaced.replace(SPACE, space), at)
                after_space = rules.remove_extra_whitespaces and replaced.endswith(SPACE)
            elif not rules.remove_extra_whitespaces and not begun and rules.add_dummy_prefix and not self.space_last:
                add(space, at)
                begun = True
            at = end
        stop = len(text)
        while rules.remove_extra_whitespaces and out.endswith(space):
            stop = origin[len(out) - len(space)]
            del out[-len(space) :], origin[-len(space) :]
        if begun and self.space_last and rules.add_dummy_prefix:
            add(space, stop)
        return bytes(out), np.array([*origin, stop])

    def _replacement(self, text: bytes, at: int) -> tuple[bytes, int]:
        if own := max((p for p in self.own if text.startswith(p, at)), key=len, default=None):
            return own, at + len(own)
        if self.map.units and (found := self.map.longest(text, at)):
            return found
        end = at + 1
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        return text[at:end], end

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids, and where each piece begins and ends in the bytes of the text."""
        normal, origin = self.normalise(text.encode())
        ids = np.array(self.segmenter.encode(normal.decode()), np.int32)
        lengths = self.lengths[ids]
        if (unknown := ids == self.segmenter.unk_id()).any():
            pieces = self.segmenter.encode(normal.decode(), out_type=str)
            lengths[unknown] = [len(pieces[i].encode()) for i in np.flatnonzero(unknown)]
        ends = np.cumsum(lengths)
        return ids, origin[ends - lengths], origin[ends]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())

    def digests(self, text: str) -> dict[str, int | str]:
        ids, starts, ends = self.encode(text)
        listed = ids.tolist()
        return {
            "n_tokens": len(listed),
            "ids_sha256": sha256(",".join(map(self.numerals.__getitem__, listed)).encode()).hexdigest(),
            "decoded_sha256": sha256(self.library.decode(listed).encode()).hexdigest(),
            "spans_sha256": sha256(starts.astype("<i4").tobytes() + ends.astype("<i4").tobytes()).hexdigest(),
        }


@lru_cache(maxsize=2)
def piece_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_texts(docs: DataFrame, model: Broadcast, text: str = "text", into: str = "pieces") -> DataFrame:
    """Add the pieces of each text as column ``into``, replacing a column of that name.

    ``into`` is a struct of ``ids``, ``starts`` and ``ends``: the piece ids and
    the bytes of the text that each piece stands for.  A null or empty text has
    no pieces.  Other columns and repeated rows pass through.  Results leave
    the worker in slices of about ``PIECES_AT_ONCE`` pieces, so its memory
    doesn't grow with the number of rows in a batch.
    """
    docs = docs.drop(into)
    kept = docs.columns
    named = docs.toDF(*[f"c{i}" for i in range(len(kept))])
    at = kept.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model.value)
        for batch in batches:
            start, rows, pieces = 0, [], 0
            for i, value in enumerate(batch.column(at)):
                rows.append(codec.encode(value.as_py() or ""))
                pieces += len(rows[-1][0])
                if pieces > PIECES_AT_ONCE or i + 1 == batch.num_rows:
                    part = batch.slice(start, len(rows))
                    yield pa.RecordBatch.from_arrays([*part.columns, piece_array(rows)], [*part.schema.names, "pieces"])
                    start, rows, pieces = i + 1, [], 0

    schema = StructType([*named.schema.fields, StructField("pieces", DataType.fromDDL(PIECES))])
    return named.mapInArrow(encode, schema).toDF(*kept, into)


def piece_array(rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.StructArray:
    offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in rows)]), pa.int32())
    columns = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(c).astype(np.int32))) for c in zip(*rows)]
    return pa.StructArray.from_arrays(columns, ["ids", "starts", "ends"])


def digested(text: Column, model: Broadcast) -> Column:
    """Encode a text, decode its ids again and keep only digests of both, in one step a text."""

    @F.arrow_udf(DIGESTS)
    def digest(texts: pa.Array) -> pa.Array:
        codec = piece_codec(model.value)
        return pa.array([codec.digests(t.as_py() or "") for t in texts], DIGEST_TYPE)

    return digest(text)


def piece_digests(docs: DataFrame, model: Broadcast) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256, spans_sha256`` of each row.

    The digests are over the ids joined by commas, the text decoded from
    them, and where the pieces start in the bytes of the text and then where
    they end, as 32-bit numbers.  A null text counts as empty.
    """
    return docs.select("doc_id", digested(whole_text(), model).alias("found")).select("doc_id", "found.*")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece count of every document, with digests of its ids and of the text decoded from them."""
    model = tokenizer_file(spark, "piece_bpe_32k.model")
    return piece_digests(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
