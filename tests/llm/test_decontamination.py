"""Benchmark passages in documents against a plain search, on small made-up rows."""

import re

import numpy as np

from shiftlens.llm import decontamination
from shiftlens.llm.decontamination import find_benchmark_passages, without_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PLAIN = [f"w{i}" for i in range(40)] + ["É", "ß1", "x"]


def prose(rng, n):
    return "".join(rng.choice(PLAIN) + rng.choice([" ", ", ", "\n", " — ", "_"], p=[0.7, 0.1, 0.1, 0.05, 0.05]) for _ in range(n))


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_search(docs, items, size=10):
    """For each document its words, hit words, the text's hit stretches and the items found."""
    windows = {}
    for item, text in items:
        words = WORD.findall(lowered(text))
        n = min(size, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k : k + n]), set()).add(item)
    out = []
    for doc, text in docs:
        places = [(m[0], m.start(), m.end()) for m in WORD.finditer(lowered(text))]
        hit, found = set(), set()
        for k in range(len(places)):
            for n in range(1, size + 1):
                owners = windows.get(tuple(w for w, _, _ in places[k : k + n])) if k + n <= len(places) else None
                if owners:
                    hit |= set(range(k, k + n))
                    found |= owners
        spans = [(places[k][1], places[next(j for j in range(k, len(places) + 1) if j not in hit) - 1][2]) for k in sorted(hit) if k - 1 not in hit]
        out.append((doc, len(places), len(hit), spans, sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=repr)


def rows_of(found):
    return sorted([(r.doc_id, r.n_words, r.n_hit, [(s.start, s.end) for s in r.spans], list(r["items"])) for r in found.collect()], key=repr)


def made_up():
    rng = np.random.default_rng(5)
    items = [(i, prose(rng, n)) for i, n in enumerate([30, 12, 10, 9, 3, 15, 25])]
    items += [(7, None), (8, ""), (9, " . "), (None, prose(rng, 14)), (2, prose(rng, 11)), (10, items[0][1]), (11, items[0][1][:120])]
    docs = [(i, prose(rng, int(rng.integers(0, 60)))) for i in range(60)]
    for i, text in [(k, t) for k, t in items if t]:
        words = text.split(" ")
        docs.append((100 + len(docs), prose(rng, 5) + text.upper() + prose(rng, 5)))
        docs.append((100 + len(docs), " ".join(words[len(words) // 3 :])))
    docs += [(500, None), (501, ""), (502, "..."), (None, items[1][1]), (100, docs[-1][1]), (100, docs[-1][1]), (503, items[0][1] * 40), (504, items[3][1]), (505, items[4][1])]
    return docs, items


def test_passages_equal_a_plain_search(spark, monkeypatch):
    docs, items = made_up()
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, item_set string, items int")
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    want = plain_search(docs, items)
    assert sum(r[2] > 0 for r in want) > 15
    assert rows_of(find_benchmark_passages(table, benchmark)) == want
    # the same in several blocks of few windows
    monkeypatch.setattr(decontamination, "BLOCK", 40)
    monkeypatch.setattr(decontamination, "PLACES", 3)
    assert rows_of(find_benchmark_passages(table, benchmark)) == want

    kept = without_benchmark_passages(table, benchmark)
    dirty = {r[0] for r in want if r[2]} - {None}
    assert kept.columns == table.columns and kept.count() == sum(i not in dirty for i, _ in docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
    assert rows_of(find_benchmark_passages(docs, items.limit(0))) == [(1, 2, 0, [], [])]
