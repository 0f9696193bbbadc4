"""Repairs against a search through all edits, on small conversations made up for the test."""

import hashlib
import itertools
import random
import re

from shiftlens.llm import conversation_repair
from shiftlens.llm.conversation_repair import conversation_reports, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")
COLUMNS = "conv_id long, turn long, role string, text string, letters string, n int"


def faults(rows):
    """Rows in order, each with its first fault."""
    out, seen = [], set()
    for _, role, text in sorted(((t, r or " ", x or " ") if x != "" else (t, r or " ", "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])):
        said = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def all_repairs(rows, limit):
    """Cost, edits and result of every repair that costs at most ``limit``."""
    def go(i, cost, audit, kept, inserted):
        if cost > limit:
            return
        if i == len(rows) and SOUND.fullmatch("".join(r[:1] for r, _ in kept)):
            yield cost, audit, kept
        if inserted < 2:
            for role in ("user", "assistant"):
                yield from go(i, cost + 2, audit + "I", [*kept, (role, "")], inserted + 1)
        if i < len(rows):
            role, text, fault = rows[i]
            yield from go(i + 1, cost + 3, audit + "D", kept, 0)
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                yield from go(i + 1, cost + extra, audit + "K", [*kept, (role, text)], 0)
                for other in ("user", "assistant"):
                    yield from go(i + 1, cost + 2 + extra, audit + "R", [*kept, (other, text)], 0)
    return list(go(0, 0, "", [], 0))


def expected(rows):
    order = faults(rows)
    repairs = next(found for limit in itertools.count() if (found := all_repairs(order, limit)))
    cost, audit, kept = min(repairs, key=lambda r: (r[0], r[1]))
    turns = [t for t, _, _ in rows if t is not None]
    count = lambda name: sum(f == name for _, _, f in order)
    initials = [r[:1] for r, _, _ in order]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    return gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit, digest


def reported(spark, conversations):
    rows = [(i, *row, "x", 1) for i, turns in conversations.items() for row in turns]
    found = conversation_reports(repair_conversations(spark.createDataFrame(rows, COLUMNS)))
    return {r.conv_id: tuple(r)[1:] for r in found.collect()}


def made_up(rng, n):
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", None], ["Yes.", "No!", "well", "Why? ", "", " \n", None, "One.", "Two.", "Three."]
    return [(rng.choice([None, k, k, k, k + 1]), rng.choice(roles), rng.choice(texts)) for k in range(n)]


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(3)
    conversations = {i: made_up(rng, 1 + i % 5) for i in range(150)}
    conversations[200] = [(0, "user", "Hi."), (0, "user", "Hi."), (1, "assistant", "Hello.")]
    got = reported(spark, conversations)
    assert got == {i: expected(rows) for i, rows in conversations.items()}


def test_stretches_of_long_conversations_agree(spark, monkeypatch):
    rng = random.Random(4)
    long = {i: [(k, rng.choice(["user", "assistant", "tool"] if i else ["tool"]), f"text {rng.random()}{rng.choice('.,')}" if rng.random() < 0.9 else "Same.") for k in range(400)] for i in range(3)}
    long[3] = [(None, "user", "Same.")] * 50 + [(5, "user", "")] * 9
    whole = reported(spark, long)
    monkeypatch.setattr(conversation_repair, "STRETCH_TURNS", 7)
    assert reported(spark, long) == whole and len(whole) == 4


def test_empty_table_and_rows_without_conversation(spark):
    rows = spark.createDataFrame([(None, 1, "user", "Hi.", "x", 1)], COLUMNS)
    assert conversation_reports(repair_conversations(rows)).count() == 0
    assert conversation_reports(repair_conversations(rows.limit(0))).count() == 0
