"""Personal data: identifiers by their form, and further ones by the words before them.

Emails, addresses, card and phone numbers have a form that a pattern can check. They
are the seeds. Words that come before many of them and before little else, such as
"reach me at", become patterns, and what follows such words elsewhere is personal too,
even in a form that nothing else would catch. Scores pass between patterns and the
identifiers they found for a few rounds.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.session import broadcast_if_small, stored

KINDS = ["email", "ip", "card", "phone", "context"]
#: Most words before an identifier that make up a pattern; the start of a line or text counts as one.
WORDS = 3
#: Different seeds that a pattern needs, the share of what follows it that must be identifiers, and scoring rounds.
LEAST_SEEDS = 5
CONFIDENT = 0.6
#: The share from which even a short word, or one without digits, is taken for an identifier.
SURE = 0.8
ROUNDS = 3
#: Slots of the table that picks out possible patterns while contexts are counted, and different contexts whose counts a task holds.
SLOTS = 1 << 20
HELD_COUNTS = 200_000

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+|\n(?!\n)")


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def formed(text: str) -> list[tuple[str, int, int]]:
    """Identifiers by form as kind, start and end, by kind and then start."""
    spans, at, last = [], text.find("@"), 0
    while at >= 0:
        start = last + len(text[last:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            spans.append(("email", start, last))
        at = text.find("@", max(at + 1, last))
    if DIGIT.search(text):
        spans += [("ip", m.start(), m.end()) for m in IP.finditer(text) if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split("."))]
        for kind, pattern, least, most in (("card", CARD, 16, 19), ("phone", PHONE, 8, 15)):
            for m in pattern.finditer(text):
                digits = "".join(DIGIT.findall(m[0]))
                if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                    spans.append((kind, m.start(), m.end()))
    return spans


def contexts(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Seeds, and other words with a digit or an at sign, each with the one, two and three words before it."""
    words = list(WORD.finditer(text))
    starts = [w.start() for w in words]
    lower = ["\n", *(w[0].lower() for w in words)]
    before = lambda i: [" ".join(lower[i + 1 - k : i + 1]) for k in range(1, min(WORDS, i + 1) + 1)]
    found, covered = [], set()
    for _, start, end in spans:
        first = bisect_right(starts, start) - 1
        covered.update(range(first, bisect_right(starts, end - 1)))
        found.append({"start": start, "end": end, "instance": text[start:end].lower(), "patterns": before(first), "seed": True})
    for i, word in enumerate(words):
        if i not in covered and ("@" in word[0] or DIGIT.search(word[0])):
            bare = word[0].strip("\"'()[]{}<>,;:.!?")
            if len(bare) >= 4:
                start = word.start() + word[0].index(bare)
                found.append({"start": start, "end": start + len(bare), "instance": bare.lower(), "patterns": before(i), "seed": False})
    return [{**f, "pattern": p, "slot": zlib.crc32(p.encode()) % SLOTS} for f in found for p in f.pop("patterns")]


def find_formed(docs: DataFrame) -> DataFrame:
    """``row_key`` (a hash of the row), ``doc_id``, base ``spans`` and ``contexts`` of each row."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    context = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("instance", pa.string()), ("pattern", pa.string()), ("seed", pa.bool_()), ("slot", pa.int64())])
    schema = pa.schema([("row_key", pa.int64()), ("doc_id", pa.int64()), ("spans", pa.list_(span)), ("contexts", pa.list_(context))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, doc_id, text in zip(*batch.columns):
                text = text.as_py() or ""
                spans = formed(text)
                near = contexts(text, spans) if spans or DIGIT.search(text) or "@" in text else []
                rows.append({"row_key": key.as_py(), "doc_id": doc_id.as_py(), "spans": [dict(zip(("kind", "start", "end"), s)) for s in spans], "contexts": near})
            yield pa.RecordBatch.from_pylist(rows, schema)

    ddl = "row_key long, doc_id long, spans array<struct<kind:string,start:long,end:long>>, contexts array<struct<start:long,end:long,instance:string,pattern:string,seed:boolean,slot:long>>"
    return docs.select(F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key"), F.col("doc_id").cast("long"), "text").mapInArrow(find, ddl)


def count_contexts(docs: DataFrame, slots: np.ndarray) -> DataFrame:
    """``pattern`` and ``total``, how often its words occur anywhere, for patterns in the given slots."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(SLOTS, bool)
        wanted[slots] = True
        wanted = wanted.tolist()
        counts: dict[str, int] = {}
        summed = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["pattern", "total"])
        for batch in batches:
            for text in batch.column("text"):
                words = ["\n", *WORD.findall((text.as_py() or "").lower())]
                for k in range(1, WORDS + 1):
                    for context in map(" ".join, zip(*(words[i : len(words) - k + i] for i in range(k)))):
                        if wanted[zlib.crc32(context.encode()) % SLOTS]:
                            counts[context] = counts.get(context, 0) + 1
                if len(counts) >= HELD_COUNTS:
                    yield summed()
                    counts.clear()
        yield summed()

    return docs.select("text").mapInArrow(count, "pattern string, total long").groupBy("pattern").agg(F.sum("total").alias("total"))


def followers(text: str, wanted: list[bool]) -> list[dict]:
    """What follows patterns in the given slots: neighbouring words with digits, or one word."""
    words = list(WORD.finditer(text))
    lower = ["\n", *(w[0].lower() for w in words)]
    found, spans = [], None
    for i, word in enumerate(words):
        before = [" ".join(lower[i + 1 - k : i + 1]) for k in range(1, min(WORDS, i + 1) + 1)] if word[0] != "\n" else []
        before = [p for p in before if wanted[zlib.crc32(p.encode()) % SLOTS]]
        if not before:
            continue
        spans = formed(text) if spans is None else spans
        free = lambda w: not any(start < w.end() and w.start() < end for _, start, end in spans)
        last = i
        while DIGIT.search(words[last][0]) and last + 1 < len(words) and words[last][0][-1] not in ",;:.!?" and DIGIT.search(words[last + 1][0]) and free(words[last + 1]):
            last += 1
        whole = text[word.start() : words[last].end()]
        bare = whole.strip("\"'[]{}<>,;:.!?" + "()" * (not ("(" in whole and ")" in whole)))
        if bare and free(word):
            start = word.start() + whole.index(bare)
            plain = len(bare) < 4 or not ("@" in bare or DIGIT.search(bare))
            found += [{"start": start, "end": start + len(bare), "pattern": p, "plain": plain} for p in before]
    return found


def find_followers(docs: DataFrame, slots: np.ndarray) -> DataFrame:
    """``row_key`` and the ``followers`` of each row."""
    schema = pa.schema([("row_key", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.string()), ("plain", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.zeros(SLOTS, bool)
        flags[slots] = True
        wanted = flags.tolist()
        for batch in batches:
            rows = [{"row_key": key.as_py(), **f} for key, text in zip(*batch.columns) for f in followers(text.as_py() or "", wanted)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    keyed = docs.select(F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key"), "text")
    return keyed.mapInArrow(find, "row_key long, start long, end long, pattern string, plain boolean")


def score_patterns(edges: DataFrame, totals: DataFrame) -> DataFrame:
    """Patterns whose confidence stays high, from ``pattern``, ``instance`` and ``seed`` rows.

    A pattern's confidence is the score of the identifiers it found over all that
    follows it; an identifier that isn't a seed scores as its best pattern does.
    """
    edges = stored(edges.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"), F.count("*").alias("n")).join(totals, "pattern"), "pattern-graph")
    known = edges.groupBy("instance").agg(F.max(F.col("seed").cast("double")).alias("score"))
    for _ in range(ROUNDS):
        scored = edges.join(known, "instance").groupBy("pattern").agg((F.sum(F.col("n") * F.col("score")) / F.max("total")).alias("confidence"), F.count_if("seed").alias("seeds"))
        patterns = stored(scored.where(F.col("seeds") >= LEAST_SEEDS).select("pattern", F.least("confidence", F.lit(1.0)).alias("confidence")), "pattern-scores")
        known = edges.join(patterns, "pattern", "left").groupBy("instance").agg(F.greatest(F.max(F.col("seed").cast("double")), F.coalesce(F.max("confidence"), F.lit(0.0))).alias("score"))
    return patterns.where(F.col("confidence") >= CONFIDENT)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``row_key``, ``doc_id``, ``base`` and ``spans`` (all) of every row of ``docs``.

    Spans have a kind, a start and an exclusive end in code points, by kind and start.
    Those of kind ``context`` were found by the words before them. A NULL text is an
    empty one. Repeated rows are all kept, other columns ignored.
    """
    found = stored(find_formed(docs), "formed-identifiers")
    near = found.select("row_key", F.explode("contexts").alias("c")).select("row_key", "c.*")
    possible = stored(near.where("seed").groupBy("pattern", "slot").agg(F.count_distinct("instance").alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS).select("pattern", "slot"), "possible-patterns")
    slots = possible.select("slot").distinct().toPandas()["slot"].to_numpy("int64")  # at most SLOTS
    totals = count_contexts(docs, slots).join(possible.select("pattern"), "pattern")
    patterns = score_patterns(near.select("pattern", "instance", "seed"), totals)
    sure = patterns.select(F.pmod(F.crc32(F.col("pattern").cast("binary")), F.lit(SLOTS)).alias("slot")).distinct().toPandas()["slot"].to_numpy("int64")  # at most SLOTS
    after = find_followers(docs if len(sure) else docs.limit(0), sure)
    learned = after.join(broadcast_if_small(patterns), "pattern").where(~F.col("plain") | (F.col("confidence") >= SURE)).select("row_key", F.struct(F.lit("context").alias("kind"), "start", "end").alias("span"))
    learned = learned.distinct().groupBy("row_key").agg(F.sort_array(F.collect_list("span")).alias("learned"))
    both = found.join(learned, "row_key", "left")
    return both.select("row_key", "doc_id", F.col("spans").alias("base"), F.when(F.col("learned").isNull(), F.col("spans")).otherwise(F.concat("spans", "learned")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets; all columns stay."""
    spans = stored(find_personal_data(docs).where(F.size("spans") > 0).select("row_key", "spans").dropDuplicates(["row_key"]), "personal-data")
    keyed = docs.withColumn("_row_key", F.xxhash64(F.col("doc_id").cast("long"), "text"))
    spans = spans.select(F.col("row_key").alias("_row_key"), F.sort_array(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"]))).alias("_spans"))
    # each step adds the text since the last span, unless this one overlaps it
    step = """aggregate(_spans, named_struct('at', 0L, 'done', ''),
        (a, s) -> if(s.start < a.at, a, named_struct('at', s.end, 'done', concat(a.done, substring(text, int(a.at + 1), int(s.start - a.at)), '<', s.kind, '>'))),
        a -> concat(a.done, substring(text, int(a.at + 1))))"""
    masked = keyed.join(broadcast_if_small(spans), "_row_key", "left").withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.expr(step)))
    return masked.select(docs.columns)
