"""Finds passages of benchmark items in documents, by a prefix-filtered set join.

An item is looked for by its windows of consecutive words. Every window must occur
whole, so any one of its shingles is a sufficient prefix: the one that is rarest in
all documents. Where a document holds it, the shingle's place in the window gives the
only place where the window can lie; it must fit into the document, and its words are
then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.shingles import WordHasher, shingle_hashes
from shiftlens.session import broadcast_if_small, stored

#: Everything but digits, letters and characters beyond ASCII ends a word.
GAPS = [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
#: Words in a shingle; shorter windows are one shingle.
SHINGLE = 4
#: Windows searched in one go, about 100 MB in each Python worker; more take more passes over the documents.
BLOCK = 500_000
#: Possible places of windows compared at once.
PLACES = 1 << 18

FOUND = "doc_id {id}, n_words long, n_hit long, spans array<struct<start:long,end:long>>, item_sets array<long>"


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``item_id`` and the hashed ``words`` of each of its windows; an item with fewer words is one window."""
    item = benchmark.schema["item_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(GAPS)
        for batch in batches:
            for i in range(batch.num_rows):
                for chunk in hasher.chunks([batch.column("text")[i].as_py()]):
                    words = chunk.hashes.view("int64")
                    size = min(window, len(words))
                    places = range(0, len(words) - size + 1 if size else 0, 10_000)
                    for start in places:
                        rows = np.lib.stride_tricks.sliding_window_view(words[start : start + 10_000 + size - 1], size)
                        yield pa.RecordBatch.from_arrays([pa.array([batch.column("item_id")[i].as_py()] * len(rows), batch.column("item_id").type), pa.array(list(rows), pa.list_(pa.int64()))], ["item_id", "words"])

    return benchmark.select("item_id", "text").mapInArrow(cut, f"item_id {item}, words array<long>")


@dataclass
class WindowBlock:
    """Windows in the order of their rarest shingles: words, padded with zeros, how many, and which items hold them."""

    words: np.ndarray
    size: np.ndarray
    item_set: np.ndarray
    rarest: np.ndarray
    place: np.ndarray


class Lookup:
    """Finds which of many hashes are among sorted ones; most others are ruled out by a bit table."""

    def __init__(self, known: np.ndarray) -> None:
        self.known = known
        self.mask = np.uint64((1 << max(16, (16 * len(known)).bit_length())) - 1)
        self.table = np.zeros(int(self.mask) + 1, bool)
        self.table[known & self.mask] = True

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` and in the sorted ones."""
        if not len(self.known):
            return np.zeros(0, "int64"), np.zeros(0, "int64")
        places = np.flatnonzero(self.table[hashes & self.mask])
        rows = np.minimum(np.searchsorted(self.known, hashes[places]), len(self.known) - 1)
        same = self.known[rows] == hashes[places]
        return places[same], rows[same]


def _shingles(words: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The shingles of each window, padded by repeating the first."""
    out = np.zeros((len(words), max(1, words.shape[1] - SHINGLE + 1)), "uint64")
    for n in np.unique(size):
        rows = size == n
        own = shingle_hashes(words[rows, :n], min(n, SHINGLE))
        out[rows] = own[:, :1]
        out[rows, : own.shape[1]] = own
    return out


def shingle_counts(docs: DataFrame, shingles: np.ndarray, lengths: list[int]) -> np.ndarray:
    """How often each of the sorted ``shingles``, of these numbers of words, occurs in all documents."""
    known = docs.sparkSession.sparkContext.broadcast(shingles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, lookup = WordHasher(GAPS), Lookup(known.value)
        total = np.zeros(len(known.value), "int64")
        for batch in batches:
            for chunk in hasher.chunks(t.as_py() for t in batch.column("text")):
                for n in lengths:
                    total += np.bincount(lookup(shingle_hashes(chunk.hashes, n))[1], minlength=len(total))
        rows = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(total[rows])], ["row", "n"])

    found = docs.select("text").mapInArrow(count, "row long, n long").groupBy("row").agg(F.sum("n").alias("n")).toPandas()
    known.unpersist()
    total = np.zeros(len(shingles), "int64")
    total[found["row"].to_numpy("int64")] = found["n"].to_numpy("int64")
    return total


def by_rarest_shingle(docs: DataFrame, windows: DataFrame) -> WindowBlock:
    """``windows``, at most a block of them, without those that hold a shingle found in no document."""
    rows = windows.select("words", "item_set").toPandas()
    size = np.array([len(w) for w in rows["words"]], "int64")
    words = np.zeros((len(rows), size.max(initial=1)), "uint64")
    words[np.arange(words.shape[1]) < size[:, None]] = np.concatenate([*rows["words"], np.zeros(0, "int64")]).astype("int64").view("uint64")
    shingles = _shingles(words, size)
    known, where = np.unique(shingles, return_inverse=True)
    counts = shingle_counts(docs, known, [int(n) for n in np.unique(np.minimum(size, SHINGLE))])[where.reshape(shingles.shape)]
    place = counts.argmin(1)
    rarest = shingles[np.arange(len(rows)), place]
    order = np.argsort(rarest, kind="stable")
    order = order[counts.min(1, initial=1 << 62)[order] > 0]
    return WindowBlock(words[order], size[order], rows["item_set"].to_numpy("int64")[order], rarest[order], place[order])


def _occurrences(hashes: np.ndarray, edges: np.ndarray, lookup: Lookup, firsts: np.ndarray, block: WindowBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First words and numbers of the windows that occur in the texts that begin at ``edges``."""
    for n in np.unique(np.minimum(block.size, SHINGLE)):
        places, rows = lookup(shingle_hashes(hashes, int(n)))
        many = np.diff(firsts)[rows]
        cuts = np.searchsorted(np.cumsum(many), np.arange(0, many.sum(), PLACES))
        for a, b in zip(cuts, [*cuts[1:], len(rows)]):
            repeat = many[a:b]
            window = np.repeat(firsts[rows[a:b]] - np.cumsum(repeat) + repeat, repeat) + np.arange(repeat.sum())
            start = np.repeat(places[a:b], repeat) - block.place[window]
            after = np.searchsorted(edges, np.repeat(places[a:b], repeat), "right")
            fits = (start >= edges[after - 1]) & (start + block.size[window] <= edges[after]) & (np.minimum(block.size[window], SHINGLE) == n)
            start, window = start[fits], window[fits]
            for k in range(block.words.shape[1]):
                same = k >= block.size[window]
                same[~same] = hashes[start[~same] + k] == block.words[window[~same], k]
                start, window = start[same], window[same]
            yield start, window


def find_windows(docs: DataFrame, shared: Broadcast, before: bool, after: bool) -> DataFrame:
    """The words of each document inside the shared block's windows, and the item sets of these.

    ``before``: results of earlier blocks are in ``docs`` and are added to. ``after``: the texts are handed on.
    """
    item = docs.schema["doc_id"].dataType.simpleString()
    schema = FOUND.format(id=item) + (", text string" if after else "")
    spans_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, hasher = shared.value, WordHasher(GAPS)
        known, firsts = np.unique(block.rarest, return_index=True)
        lookup, firsts = Lookup(known), np.append(firsts, len(block.rarest))
        for batch in batches:
            row = 0
            for chunk in hasher.chunks(t.as_py() for t in batch.column("text")):
                n, edges = len(chunk.edges) - 1, chunk.edges
                hit = np.zeros(len(chunk.hashes) + 1, "int64")
                pairs = [np.zeros((0, 2), "int64")]
                for start, window in _occurrences(chunk.hashes, edges, lookup, firsts, block):
                    hit += np.bincount(start, minlength=len(hit)) - np.bincount(start + block.size[window], minlength=len(hit))
                    pairs.append(np.unique(np.stack([np.searchsorted(edges, start, "right") - 1, block.item_set[window]], 1), axis=0))
                # characters before each byte; bytes that go on a character don't count
                letters = np.cumsum((chunk.data & 0xC0) != 0x80) - 1
                base = letters[chunk.offsets[:-1] + 1]
                if before:
                    old = batch.slice(row, n)
                    for i, (spans, sets) in enumerate(zip(old.column("spans").to_pylist(), old.column("item_sets").to_pylist())):
                        own = letters[chunk.starts[edges[i] : edges[i + 1]] + 1] - base[i]
                        for span in spans:
                            hit[edges[i] + np.searchsorted(own, span["start"])] += 1
                            hit[edges[i] + np.searchsorted(own, span["end"])] -= 1
                        pairs.append(np.array([(i, s) for s in sets], "int64").reshape(-1, 2))
                inside = np.cumsum(hit)[:-1] > 0
                first, last = inside.copy(), inside.copy()
                first[1:] &= ~inside[:-1]
                last[:-1] &= ~inside[1:]
                # a passage ends with its document, even if the next one begins with a passage
                begins = edges[:-1][np.diff(edges) > 0]
                first[begins] |= inside[begins]
                last[begins[1:] - 1] |= inside[begins[1:] - 1]
                first, last = np.flatnonzero(first), np.flatnonzero(last)
                text = np.searchsorted(edges, first, "right") - 1
                spans = pa.StructArray.from_arrays([pa.array(letters[chunk.starts[first] + 1] - base[text]), pa.array(letters[chunk.ends[last]] + 1 - base[text])], fields=list(spans_type))
                pairs = np.unique(np.concatenate(pairs), axis=0)
                counts = np.concatenate([[0], np.cumsum(inside)])
                listed = lambda owners, values: pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(n + 1)), pa.int32()), values)
                columns = [batch.column("doc_id").slice(row, n), pa.array(np.diff(edges)), pa.array(np.diff(counts[edges])), listed(text, spans), listed(pairs[:, 0], pa.array(pairs[:, 1]))]
                names = ["doc_id", "n_words", "n_hit", "spans", "item_sets"]
                yield pa.RecordBatch.from_arrays(columns + ([batch.column("text").slice(row, n)] if after else []), names + (["text"] if after else []))
                row += n

    return docs.select("doc_id", "text", *(["spans", "item_sets"] if before else [])).mapInArrow(search, schema)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``items`` for each row of ``docs``.

    ``spans`` are the stretches of the text, in characters with the end exclusive, that
    lie inside an occurrence of ``window`` consecutive words of an item, or of a whole
    shorter item; ``n_hit`` counts their words. ``items`` are the ids of the items with
    such windows, as sorted strings.

    NULL or empty texts have no words and hit nothing, on either side. Repeated documents
    are all reported, those without an id too. Items that repeat an id count as one;
    those without an id are found but not listed. Other columns are ignored.
    """
    rows = stored(item_windows(benchmark, window).distinct(), "item-windows")
    # the items that share a window are known by their number and two sums of hashes, so they are never gathered
    marks = rows.groupBy("words").agg(F.xxhash64(F.count("*"), F.sum(F.xxhash64("item_id") % 4_294_967_291), F.sum(F.xxhash64("item_id", F.lit(1)) % 4_294_967_279)).alias("item_set"))
    windows = stored(marks, "benchmark-windows")
    item_sets = stored(rows.where("item_id IS NOT NULL").join(windows, "words").select("item_set", F.col("item_id").cast("string").alias("item")).distinct(), "item-sets")

    blocks = max(1, -(-windows.count() // BLOCK))
    found = docs
    for i in range(blocks):
        block = by_rarest_shingle(docs, windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == i))
        shared = docs.sparkSession.sparkContext.broadcast(block)
        found = stored(find_windows(found, shared, before=i > 0, after=i + 1 < blocks), "benchmark-passages")
        shared.unpersist()

    groups = found.where("size(item_sets) > 0").select("item_sets").distinct()
    named = groups.select("item_sets", F.explode("item_sets").alias("item_set")).join(item_sets, "item_set").groupBy("item_sets").agg(F.array_sort(F.collect_set("item")).alias("items"))
    columns = ["doc_id", "n_words", "n_hit", "spans", F.coalesce("items", F.array().cast("array<string>")).alias("items")]
    hit = found.where("size(item_sets) > 0").join(broadcast_if_small(stored(named, "found-items"), 100_000), "item_sets", "left").select(columns)
    return hit.unionByName(found.where("size(item_sets) = 0").withColumn("items", F.lit(None).cast("array<string>")).select(columns))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``doc_id`` has no passage of ``benchmark``; those without an id stay."""
    found = find_benchmark_passages(docs, benchmark, window).where("n_hit > 0 AND doc_id IS NOT NULL")
    return docs.join(broadcast_if_small(stored(found.select("doc_id").distinct(), "contaminated")), "doc_id", "left_anti").select(docs.columns)
