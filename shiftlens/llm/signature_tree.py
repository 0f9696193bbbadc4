"""Exact n-gram Jaccard join by signature trees, and the groups that its links form.

Documents are compared as sets of five-word shingles. Two sets similar enough must
share one of their first shingles in any fixed order, so trees are rooted at such
shingles and only documents below the same root can link. Below a root, nodes hold
a size range and the combined bitmaps of their documents' shingles; pairs of nodes
are followed downwards as long as the largest possible overlap allows a link.

Groups of near copies would still give a pair for every two members. So each set is
first compared with one other set only, one that shares most of a small sketch with
it, and what stays apart once more. Trees are then searched only for links between
what is not connected yet, which loses none: first for the closest candidate of each
group, as one link joins two groups whatever their size, and then for all that is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.components import connected_components
from shiftlens.llm.shingles import Shingler
from shiftlens.session import broadcast_if_small, stored

#: Least bits of a document's bitmap, documents in a leaf, and documents that one task's node holds on average.
LEAST_BITS = 512
LEAF = 16
NODE = 512
#: Rounds in which sets are compared with a leader before trees are searched, the
#: shingles in a set's sketch, and how many of them must lead to the same set.
STAR_ROUNDS = 2
SKETCH = 8
LEAST_LED = 3
#: Roots of a set that its pairs are known by, so that a pair is given below one root only.
KNOWN_ROOTS = 32
#: Candidate pairs that a task holds to drop repeats among them.
COMBINED_PAIRS = 1_000_000
#: Two-number rows that may be broadcast, about 100 MB as a hash table.
BROADCAST_ROWS = 2_000_000
#: Shingles in so many documents of a batch come last in the order; at most COMMON_LISTED
#: are listed. The order changes the work, never the result.
COMMON_IN = 8
COMMON_LISTED = 100_000


def _key(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """A power of two of bits, at least four for each shingle; halves can be combined into a smaller bitmap."""
    size = max(LEAST_BITS, 1 << (4 * len(shingles) - 1).bit_length())
    bits = np.zeros(size, bool)
    bits[shingles & np.uint64(size - 1)] = True
    return np.packbits(bits).view("int64")


def _bitmaps(column: pa.ListArray, words: int) -> np.ndarray:
    """All bitmaps of a column, folded to ``words`` numbers each."""
    values, sizes = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
    folded, starts = np.empty((len(sizes), words), "int64"), np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        folded[rows] = np.bitwise_or.reduce(values[starts[rows, None] + np.arange(size)].reshape(len(rows), -1, words), 1)
    return folded


def _padded(column: pa.ListArray, filler: int) -> np.ndarray:
    """The lists of a column as rows of equal width, with ``filler`` behind the shorter ones."""
    values, sizes = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
    rows = np.full((len(sizes), max(1, sizes.max(initial=0))), filler, "int64")
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = values
    return rows


def _frequent(shingles: np.ndarray) -> np.ndarray:
    """The values that stand ``COMMON_IN`` times or more in ``shingles``, which gets sorted in place."""
    shingles.sort()
    last = shingles[COMMON_IN - 1:]
    return np.unique(last[last == shingles[:len(last)]])


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``bitmap`` and ``set_key``, equal for equal sets and NULL for empty ones.

    ``sketch`` has the set's smallest hashes. ``common`` has, in one row of each batch, the shingles that many of its documents share.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.int64()), ("bitmap", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64())), ("common", pa.list_(pa.int64()))])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes, keys, bitmaps, sketches, seen = [], [], [], [], {}
            for shingles in shingler.sets(t.as_py() for t in batch.column("text")):
                sizes.append(len(shingles))
                keys.append(_key(shingles) if len(shingles) else None)
                seen[keys[-1]] = shingles
                bitmaps.append(_bitmap(shingles))
                sketches.append(shingles[:SKETCH].view("int64").copy())
            common = [_frequent(np.concatenate(list(seen.values()))).view("int64"), *[None] * (batch.num_rows - 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(bitmaps, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64())), pa.array(common, pa.list_(pa.int64()))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, n_shingles long, set_key long, bitmap array<long>, sketch array<long>, common array<long>")


def tree_roots(docs: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """``root`` and ``set_key`` for the first shingles of every set; equal sets may repeat them.

    Sets of n shingles that link share at least ``percent`` of n, so all but that many,
    and one more, are enough.
    """
    common = np.sort(common.astype("int64").view("uint64"))
    rows = pa.schema([("root", pa.int64()), ("set_key", pa.int64())])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, done = Shingler(), set()
        for batch in batches:
            roots, keys, size = [], [], 0
            for shingles in shingler.sets(t.as_py() for t in batch.column("text")):
                key = _key(shingles)
                if not len(shingles) or key in done:
                    continue
                done.add(key)
                n = len(shingles) + (-percent * len(shingles) // 100) + 1
                if len(common):
                    late = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
                    shingles = np.concatenate([shingles[~late], shingles[late]])
                roots.append(shingles[:n].view("int64"))
                keys.append(np.full(n, key))
                size += n
                if size > 100_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(roots)), pa.array(np.concatenate(keys))], schema=rows)
                    roots, keys, size = [], [], 0
            if roots:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(roots)), pa.array(np.concatenate(keys))], schema=rows)

    return docs.select("text").mapInArrow(first, "root long, set_key long")


def _half(bitmap: Column) -> Column:
    """A bitmap's halves combined."""
    size = (F.size(bitmap) / 2).cast("int")
    return F.zip_with(F.slice(bitmap, F.lit(1), size), F.slice(bitmap, size + 1, size), lambda p, q: p.bitwiseOR(q))


def possible(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a`` and ``b`` that sizes and bitmaps don't rule out."""
    side = lambda name: marks.select(F.col("set_key").alias(name), F.col("size").alias(f"{name}_size"), F.col("bitmap").alias(f"{name}_bits"))
    absent = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))), F.lit(0), lambda n, m: n + m)
    fitted = lambda x, y: F.when(F.size(x) > F.size(y), _half(F.col(x))).otherwise(F.col(x))
    both = pairs.join(side("a"), "a").join(side("b"), "b").where(f"100 * least(a_size, b_size) >= {percent} * greatest(a_size, b_size)")
    both = both.select("a", "b", "a_size", "b_size", fitted("a_bits", "b_bits").alias("a_bits"), fitted("b_bits", "a_bits").alias("b_bits"))
    overlap = F.least(F.col("a_size") - absent("a_bits", "b_bits"), F.col("b_size") - absent("b_bits", "a_bits"))
    return both.where((100 + percent) * overlap >= percent * (F.col("a_size") + F.col("b_size"))).select("a", "b")


def linked(pairs: DataFrame, docs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a`` and ``b`` whose shared shingles are at least ``percent`` of all theirs.

    Texts travel to the comparison, as they compress and hashes don't.
    """
    named = lambda side: marks.select(F.col("set_key").alias(side), F.col("doc_id").alias(f"{side}_doc"))
    pairs = stored(pairs.join(named("a"), "a").join(named("b"), "b"), "pairs")
    texts = lambda side: docs.select(F.col("doc_id").cast("long").alias(f"{side}_doc"), F.col("text").alias(f"{side}_text"))
    leaders = texts("b").join(broadcast_if_small(pairs.select("b_doc").distinct(), BROADCAST_ROWS), "b_doc")
    both = texts("a").join(broadcast_if_small(pairs, BROADCAST_ROWS), "a_doc").join(leaders, "b_doc").select("a", "b", "a_text", "b_text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, known, other = Shingler(), None, None
        for batch in batches:
            links = []
            for a, b, own, text in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), shingler.sets(t.as_py() for t in batch.column("a_text")), batch.column("b_text")):
                if (b, text) != known:
                    known, other = (b, text), next(shingler.sets([text.as_py()]))
                shared = len(np.intersect1d(own, other, assume_unique=True))
                # rows that repeat an id can have another text than the one that was meant
                if 100 * shared >= percent * (len(own) + len(other) - shared) and (_key(own), _key(other)) == (a, b):
                    links.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return both.mapInArrow(compare, "a long, b long")


def star_pairs(members: DataFrame) -> DataFrame:
    """For each set outside its sketch's first component, at most one pair ``a`` and ``b`` with a set inside it.

    ``members`` has a row of ``root``, ``set_key`` and ``component`` for each hash in a
    sketch. The set that most of them lead to is taken.
    """
    leaders = members.groupBy("root").agg(F.min_by("set_key", F.struct("component", F.xxhash64("set_key"), "set_key")).alias("leader"), F.min("component").alias("low"), F.max("component").alias("high"))
    led = members.join(broadcast_if_small(leaders.where("low != high").select("root", "leader", "low"), BROADCAST_ROWS), "root").where("component != low").groupBy("set_key", "leader").count()
    return led.where(F.col("count") >= LEAST_LED).groupBy("set_key").agg(F.max_by("leader", F.struct("count", "leader")).alias("b")).withColumnRenamed("set_key", "a")


class Node:
    """Documents below one root, in leaves of similar size with combined bitmaps."""

    def __init__(self, rows: pa.RecordBatch, words: int) -> None:
        column = lambda name: rows.column(name).to_numpy(zero_copy_only=False)
        bits = _bitmaps(rows.column("bitmap"), words)
        order = np.lexsort([bits[:, 0], column("size")])
        self.key, self.size, self.group, self.bits = column("set_key")[order], column("size")[order], column("component")[order], bits[order].view("uint64")
        cuts = np.arange(0, len(order), LEAF)
        self.leaves = [slice(c, c + LEAF) for c in cuts]
        self.earlier = _padded(rows.column("earlier"), rows.column("root")[0].as_py())[order]
        self.any = np.bitwise_or.reduceat(self.bits, cuts)
        self.least, self.most = np.minimum.reduceat(self.size, cuts), np.maximum.reduceat(self.size, cuts)


def _may_link(own: np.ndarray, missing: np.ndarray, least: np.ndarray, most: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of ``own`` shingles, ``missing`` of them for sure absent on the other side, can link
    with a set of ``least`` to ``most`` shingles."""
    overlap = np.minimum(own - missing, most)
    return (100 + percent) * overlap >= percent * (own + np.maximum(least, overlap))


def search(left: Node, right: Node, root: int, percent: int) -> Iterator[np.ndarray]:
    """Pairs from different groups that the bitmaps don't rule out and that no earlier root has.

    One row for each: both keys, both groups, and how much of the two may be shared, in millionths.
    """
    for rows in left.leaves:
        own, bits = left.size[rows], left.bits[rows]
        missing = np.bitwise_count(bits[:, None] & ~right.any[None]).sum(2, dtype="int64")
        open_leaves = np.flatnonzero(_may_link(own[:, None], missing, right.least, right.most, percent).any(0))
        if not len(open_leaves):
            continue
        columns = np.concatenate([np.arange(len(right.key))[right.leaves[i]] for i in open_leaves])
        other, size = right.bits[columns], right.size[columns]
        here = np.bitwise_count(bits[:, None] & ~other[None]).sum(2, dtype="int64")
        there = np.bitwise_count(~bits[:, None] & other[None]).sum(2, dtype="int64")
        overlap = np.minimum(own[:, None] - here, size - there)
        may = ((100 + percent) * overlap >= percent * (own[:, None] + size)) & (left.group[rows][:, None] != right.group[columns])
        i, j = np.nonzero(may)
        earlier, others = left.earlier[rows][i][:, :, None], right.earlier[columns[j]][:, None]
        new = ~((earlier == others) & (earlier != root)).any((1, 2))
        i, j = i[new], j[new]
        shared = 1_000_000 * overlap[i, j] // (own[i] + size[j])
        yield np.stack([left.key[rows][i], right.key[columns[j]], left.group[rows][i], right.group[columns[j]], shared], 1)


def closest_of_each(pairs: np.ndarray) -> np.ndarray:
    """Each group's row with the most shared, among rows of ``search``; its own side comes first."""
    both = np.concatenate([pairs, pairs[:, [1, 0, 3, 2, 4]]])
    both = both[np.lexsort([both[:, 1], both[:, 0], -both[:, 4], both[:, 2]])]
    return both[np.concatenate([[True], both[1:, 2] != both[:-1, 2]])[:len(both)]]


def node_meetings(members: DataFrame, percent: int) -> DataFrame:
    """A row for each document of each two nodes to compare: ``members`` with ``meeting`` and the ``side`` it stands on, 3 for both.

    Up to ``NODE`` documents below a root are one node, which meets itself. More are dealt by size band and hash into nodes
    of about ``NODE``, so a root shared by very many of them becomes many meetings, not one task.
    """
    entry = ["root", "meeting", "side", "set_key", "size", "component", "bitmap", "earlier"]
    whole = members.where(F.col("n") <= NODE).withColumns({"meeting": F.lit(0).cast("long"), "side": F.lit(3)})
    crowded = members.where(F.col("n") > NODE).withColumn("band", F.floor(F.log("size") / F.log(F.lit(100 / percent))))
    parts = crowded.groupBy("root", "band").agg(F.ceil(F.count("*") / NODE).alias("parts"))
    dealt = crowded.join(parts, ["root", "band"]).withColumn("part", F.pmod(F.xxhash64("set_key"), "parts"))
    nodes = stored(dealt.groupBy("root", "band", "part").agg(F.min("component").alias("low"), F.max("component").alias("high")), "tree-nodes")
    own = nodes.select("root", F.explode(F.array("band", F.col("band") + 1)).alias("band"), *[F.col(c).alias(f"own_{c}") for c in ("band", "part", "low", "high")])
    met = own.join(nodes, ["root", "band"]).where("own_band < band OR own_part <= part").where("NOT (low = high AND own_low = own_high AND low = own_low)")
    met = met.withColumn("meeting", F.xxhash64("own_band", "own_part", "band", "part"))
    alone = (F.col("own_band") == F.col("band")) & (F.col("own_part") == F.col("part"))
    seats = met.select("root", "meeting", F.inline(F.when(alone, F.array(F.struct("band", "part", F.lit(3).alias("side")))).otherwise(
        F.array(F.struct(F.col("own_band").alias("band"), F.col("own_part").alias("part"), F.lit(1).alias("side")), F.struct("band", "part", F.lit(2).alias("side"))))))
    return whole.select(entry).unionByName(dealt.join(seats, ["root", "band", "part"]).select(entry))


def with_earlier_roots(members: DataFrame) -> DataFrame:
    """``members`` with ``earlier``, those of their set's first ``KNOWN_ROOTS`` roots that are smaller than the row's own."""
    known = members.groupBy("set_key").agg(F.slice(F.sort_array(F.collect_list("root")), 1, KNOWN_ROOTS).alias("known"))
    return members.join(known, "set_key").withColumn("earlier", F.filter("known", lambda r: r < F.col("root"))).drop("known")


def search_trees(members: DataFrame, percent: int, closest: bool = False) -> DataFrame:
    """Candidate pairs ``a`` and ``b`` among ``root``, its ``n`` members, ``set_key``, ``size``, ``component`` and ``bitmap``.

    Similar documents meet below many roots. A pair is given below the first one that both sides know, so hardly any
    is repeated. With ``closest``, each component gets its most similar candidate only: no more pairs than components.
    """
    place = ["root", "meeting"]
    columns = ["a", "b", "component", "shared"]

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for rows in _runs(batches, place):
            side, root = rows.column("side").to_numpy(), rows.column("root")[0].as_py()
            words = int(np.diff(rows.column("bitmap").offsets.to_numpy()).min())
            left = Node(rows.filter(pa.array(side & 1 > 0)), words)
            right = left if side[0] == 3 else Node(rows.filter(pa.array(side & 2 > 0)), words)
            for pairs in search(left, right, root, percent):
                found.append(closest_of_each(pairs) if closest else pairs)
                size += len(found[-1])
                if size > COMBINED_PAIRS:
                    yield from given(found)
                    found, size = [], 0
        if size:
            yield from given(found)

    def given(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        pairs = np.concatenate(found)
        pairs = closest_of_each(pairs) if closest else pairs[pairs[:, 0] != pairs[:, 1]]
        low, high = np.minimum(pairs[:, 0], pairs[:, 1]), np.maximum(pairs[:, 0], pairs[:, 1])
        rows = np.unique(np.stack([low, high, pairs[:, 2] if closest else low, pairs[:, 4]], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(rows[:, i]) for i in range(4)], columns)

    rows = node_meetings(with_earlier_roots(members), percent).repartitionByRange(*place).sortWithinPartitions(*place)
    pairs = rows.mapInArrow(descend, "a long, b long, component long, shared long")
    if closest:
        pairs = pairs.groupBy("component").agg(F.max_by(F.struct("a", "b"), F.struct("shared", "a", "b")).alias("pair")).select("pair.*")
    return pairs.select("a", "b").distinct()


def _runs(batches: Iterator[pa.RecordBatch], place: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of sorted batches, cut where a column of ``place`` changes."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        changes = np.zeros(rows.num_rows - 1, bool)
        for name in place:
            values = rows.column(name).to_numpy()
            changes |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(changes) + 1)]
        for start, end in zip(cuts, cuts[1:]):
            yield rows.slice(start, end - start)
        rest = rows.slice(cuts[-1])
    if rest is not None:
        yield rest


def in_groups(roots: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``root`` and ``set_key`` with the set's ``component`` so far, which is itself for a set without links."""
    if groups is None:
        return roots.select("root", "set_key", F.col("set_key").alias("component"))
    joined = roots.join(broadcast_if_small(groups.withColumnRenamed("node", "set_key"), BROADCAST_ROWS), "set_key", "left")
    return joined.select("root", "set_key", F.coalesce("component", "set_key").alias("component"))


def open_members(roots: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``root``, ``set_key`` and ``component`` of the roots whose sets are not all in one component yet."""
    members = in_groups(roots, groups)
    spread = members.groupBy("root").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return stored(members.join(broadcast_if_small(stored(spread.select("root"), "open-roots"), BROADCAST_ROWS), "root").distinct(), "tree-members")


def searched_members(members: DataFrame) -> DataFrame:
    """``members`` with their root's number ``n`` of them; of roots with the same members one is enough."""
    prints = members.groupBy("root").agg(F.count("*").alias("n"), F.min("set_key").alias("first"), F.sum(F.xxhash64("set_key") % 4_294_967_291).alias("x"), F.sum(F.xxhash64("set_key", F.lit(1)) % 4_294_967_279).alias("y"))
    searched = stored(prints.groupBy("n", "first", "x", "y").agg(F.min("root").alias("root")).select("root", "n"), "searched-roots")
    return members.join(broadcast_if_small(searched, BROADCAST_ROWS), "root")


def similar_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links reach, per row of ``docs``.

    Documents link when their shared shingles are at least ``percent`` of all theirs.
    Texts without words, NULL ones too, link with nothing. Rows with a NULL
    ``doc_id`` connect no others; they get the group of an equal set, or NULL.
    Repeated rows are all kept; other columns are ignored.
    """
    sets = stored(shingle_sets(docs), "shingle-sets")
    often = sets.select(F.explode("common").alias("shingle")).groupBy("shingle").count()
    listed = often.orderBy(F.desc("count"), "shingle").limit(COMMON_LISTED).toPandas()
    roots = stored(tree_roots(docs.where("doc_id IS NOT NULL"), listed["shingle"].to_numpy("int64"), percent), "tree-roots")
    marks = stored(sets.where("doc_id IS NOT NULL AND set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("bitmap").alias("bitmap"), F.first("sketch").alias("sketch")), "set-marks")

    links, groups = None, None
    sketches = marks.select(F.explode("sketch").alias("root"), "set_key")
    for _ in range(STAR_ROUNDS):
        found = linked(star_pairs(stored(in_groups(sketches, groups), "sketches")), docs, marks, percent)
        links = stored(found if links is None else links.unionByName(found), "links")
        groups = connected_components(links)

    coarse = marks.select("set_key", "size", F.when(F.size("bitmap") >= 32, _half(_half(F.col("bitmap")))).otherwise(F.col("bitmap")).alias("bitmap"))
    for closest in (True, False):
        # components only grow, so roots that are settled stay so
        members = open_members(roots, groups)
        roots = members.select("root", "set_key")
        pairs = stored(search_trees(searched_members(members).join(coarse, "set_key"), percent, closest), "pairs")
        links = stored(links.unionByName(linked(possible(pairs, marks, percent), docs, marks, percent)), "links")
        groups = connected_components(links)
    groups = groups.withColumnRenamed("node", "set_key")

    ids = sets.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = ids.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return ids.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their group, with all their columns.

    Rows repeated with the same ``doc_id`` and text are kept once. Those with a NULL
    ``doc_id`` stay.
    """
    groups = stored(similar_groups(docs, percent).where("doc_id IS NOT NULL").select("doc_id", "component_id"), "document-groups")
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-documents")
    kept = docs.join(broadcast_if_small(copies), "doc_id", "left_anti")
    once = kept.join(broadcast_if_small(repeated), "doc_id", "left_anti")
    again = kept.join(broadcast_if_small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(again).select(docs.columns)
