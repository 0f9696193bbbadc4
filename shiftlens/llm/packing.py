"""Packing of tokenized documents into fixed windows by best-fit decreasing.

Overlong documents are first cut into full windows. The remaining pieces go,
longest first, each into the open window with the least room that still takes it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.encoding import WordEncoder, bare_pieces

#: Windows that one group of pieces fills; each group is packed by one task.
GROUP_WINDOWS = 256


class OpenWindows:
    """Open windows in a segment tree over their remaining capacity."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.held: dict[int, list[int]] = {}

    def add(self, room: int, number: int) -> None:
        """Hold window ``number`` with ``room`` left."""
        self.held.setdefault(room, []).append(number)
        self._change(room, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the window with the least room of at least ``length``."""
        node = self.leaves + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.held[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset there of each piece; lengths are 1 to ``window``."""
    numbers, offsets = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
    windows, made = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        found = windows.tightest(length)
        if found is None:
            found, made = (window, made), made + 1
        room, number = found
        numbers[i], offsets[i] = number, window - room
        if room > length:
            windows.add(room - length, number)
    return numbers, offsets


def token_pieces(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1, keep_ids: bool = True) -> DataFrame:
    """Encode ``text`` and cut each document's ids into full windows and a rest.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and, if
    asked for, ``ids``. Every document ends with ``end_id``, so a NULL or empty text
    is one piece of one id. Repeated rows are all kept, other columns ignored.
    """
    end = int(end_id).to_bytes(4, "little")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    schema = pa.schema([(n, pa.int64()) for n in names] + [("ids", pa.list_(pa.int32()))] * keep_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path, bare_pieces)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = encoder.encode(text.as_py()) + end
                for at in range(0, len(ids), 4 * window):
                    part = ids[at : at + 4 * window]
                    row = {"doc_id": doc_id.as_py(), "start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part), "doc_tokens": len(ids) // 4}
                    rows.append(row | ({"ids": np.frombuffer(part, "<i4")} if keep_ids else {}))
                if len(rows) >= 1000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    ddl = ", ".join(f"{n} long" for n in names) + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, ddl)


def pack_pieces(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a written table of pieces.

    Pieces are dealt by hash into groups of about ``GROUP_WINDOWS`` windows, so
    that a task's share stays the same at any size and a long document is spread
    over many. ``sequence_id`` is the group in the upper 32 bits and the
    window's number there in the lower. No pieces give no rows.
    """
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, math.ceil(tokens / (window * GROUP_WINDOWS)))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start", "ids_crc32"], kind="stable")
        numbers, offsets = best_fit(group["length"].to_numpy(), window)
        return group.drop(columns="pack_group").assign(sequence_id=(int(key[0]) << 32) + numbers, offset=offsets)

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return dealt.groupBy("pack_group").applyInPandas(pack, ddl)
