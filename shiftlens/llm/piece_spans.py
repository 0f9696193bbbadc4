"""SentencePiece ids with the bytes of the original text that each piece came from.

The library gives ids over a normalised text. Here the same normalisation runs
with a record of where each normalised byte came from, so pieces can be projected
back to byte spans of the untouched source.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "\N{LOWER ONE EIGHTH BLOCK}".encode()


class CharacterMap:
    """Longest-prefix replacement by a model's compiled character map.

    The map is a little-endian double-array trie over UTF-8 bytes, after its size
    in bytes, and then the zero-ended replacements that the trie's values point at.
    """

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.texts = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``data`` from ``at``."""
        if not self.units:
            return None
        step = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node, found = step(self.units[0]), None
        for i in range(at, len(data)):
            node ^= data[i]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != data[i]:
                break
            node ^= step(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        return found and (found[0], self.texts[found[1] : self.texts.index(b"\0", found[1])])


class PieceEncoder:
    """Encodes texts with a SentencePiece model and aligns the pieces."""

    def __init__(self, model_path: str) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        with open(model_path, "rb") as file:
            content = file.read()
        proto = sentencepiece_model_pb2.ModelProto.FromString(content)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.spec = proto.normalizer_spec
        if proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models with white space as a suffix aren't supported")
        self.map = CharacterMap(self.spec.precompiled_charsmap)
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.sizes = np.array([1 if p.type == kind.BYTE else -1 if p.type == kind.UNKNOWN else len(p.piece.encode()) for p in proto.pieces])
        self.decimal = [str(i) for i in range(len(proto.pieces))]

    def align(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Source start and end of every byte of the normalised text."""
        if not data:
            return np.zeros(0, "int64"), np.zeros(0, "int64")
        space = len(SPACE) if self.spec.escape_whitespaces else 1
        front = [0] * (space * self.spec.add_dummy_prefix)
        if not self.map.units and not self.spec.remove_extra_whitespaces:
            made = np.where(np.frombuffer(data, "u1") == 0x20, space, 1)
            start = np.repeat(np.arange(len(data)), made)
            return np.concatenate([front, start]).astype("int64"), np.concatenate([front, start + 1]).astype("int64")
        starts, ends, at, after_space, kept = list(front), list(front), 0, self.spec.remove_extra_whitespaces, len(front)
        while at < len(data):
            width = 1 if data[at] < 0x80 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
            length, text = self.map.longest(data, at) or (width, data[at : at + width])
            if after_space:
                text = text.lstrip(b" ")
            size = len(text) + (space - 1) * text.count(b" ")
            starts += [at] * size
            ends += [at + length] * size
            if text and self.spec.remove_extra_whitespaces:
                after_space = text.endswith(b" ")
            if text.strip(b" ") or not self.spec.remove_extra_whitespaces:
                kept = len(starts) - (space * (len(text) - len(text.rstrip(b" "))) if self.spec.remove_extra_whitespaces else 0)
            at += length
        if kept == len(front) and self.spec.remove_extra_whitespaces:
            kept = 0  # nothing but white space
        return np.array(starts[:kept], "int64"), np.array(ends[:kept], "int64")

    def encode(self, text: str) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Ids, and the source byte span of each piece."""
        ids = self.library.encode(text)
        starts, ends = self.align(text.encode())
        sizes = self.sizes[ids]
        if len(ids) and sizes.min() < 0:
            sizes = np.array([len(piece.encode()) for piece in self.library.encode(text, out_type=str)])
        last = np.cumsum(sizes)
        if (last[-1] if len(ids) else 0) != len(starts):
            raise ValueError("pieces and normalised text differ in length")
        return ids, starts[last - sizes], ends[last - 1]


def encode_documents(docs: DataFrame, model_path: str, keep_pieces: bool = True) -> DataFrame:
    """Encode and decode ``text``, one row per row of ``docs``.

    Returns ``doc_id``, ``n_tokens``, ``aligned_bytes`` (source bytes under some
    piece), ``ids_sha256`` of the decimal ids joined by commas, ``decoded_sha256`` of
    the decoded text and, if asked for, ``ids``, ``starts`` and ``ends``. A NULL text is
    an empty one, which has no pieces. Other columns are ignored.
    """
    arrays = ["ids", "starts", "ends"] * keep_pieces
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("aligned_bytes", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())] + [(n, pa.list_(pa.int64())) for n in arrays])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids, starts, ends = encoder.encode(text.as_py() or "")
                decimals = ",".join([encoder.decimal[i] for i in ids])
                decoded = encoder.library.decode(ids) if ids else ""
                row = {
                    "doc_id": doc_id.as_py(),
                    "n_tokens": len(ids),
                    "aligned_bytes": int(ends[-1] - starts[0]) if ids else 0,
                    "ids_sha256": hashlib.sha256(decimals.encode()).hexdigest(),
                    "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest(),
                }
                rows.append(row | ({"ids": ids, "starts": starts, "ends": ends} if keep_pieces else {}))
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    ddl = "doc_id long, n_tokens long, aligned_bytes long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ddl + "".join(f", {n} array<long>" for n in arrays))
