"""Cheapest repair of damaged conversations, by a parallel Viterbi search.

A repaired conversation is empty, or has a system turn at most, followed by pairs of a
user's and an assistant's turn. A turn can be kept, given another role or deleted, and
empty turns can be inserted, each at a cost.

Conversations are cut into stretches, so that a very long one is spread over many
tasks. Each stretch first guesses the costs of what comes after it and works out the
costs before it. Where the next stretch then reports others, it runs again until they
differ from its earlier ones only by a constant, which changes no decision; that is
soon so, and only otherwise the stretch before has to run again too. With right costs
after each stretch, edits are traced forwards from its first turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.session import broadcast_if_small, stored

#: Most turns and, but for a longer turn, characters in a stretch.
STRETCH_TURNS = 4096
STRETCH_CHARS = 1 << 22

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: What was kept last: nothing, a system, a user's or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that a new or changed turn takes in each of these states.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: State after a turn is kept, by the initial of its role and the state before it.
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
#: Costs of ending in each state: turns to insert.
END = (0, 2 * INSERT, INSERT, 0)
SPACE = " \t\n\x0b\x0c\r"


class Costs:
    """Least costs of all that follows, for each state and less the least of them.

    Turns that may be kept are given as letters: the initial of the role, or x where
    no such role can be kept, in upper case for truncated turns.
    """

    def __init__(self) -> None:
        self.known: dict[tuple[str, tuple], tuple] = {}

    def edit(self, turn: str, after: tuple, state: int) -> list[tuple[int, str, int]]:
        """Cost, initial and next state of each edit of a turn."""
        extra = TRUNCATED * turn.isupper()
        edits = [(DELETE + after[state], "D", state), (REROLE + extra + after[NEXT[state]], "R", NEXT[state])]
        kept = KEPT.get((turn.lower(), state))
        return edits if kept is None else [*edits, (extra + after[kept], "K", kept)]

    def before(self, turn: str, after: tuple) -> tuple:
        """Costs before a turn, from those after it."""
        if (turn, after) not in self.known:
            own = [min(self.edit(turn, after, state))[0] for state in range(4)]
            # two insertions lead back to the same state, so one is enough between users and assistants
            own[USER], own[ASSISTANT] = min(own[USER], INSERT + own[ASSISTANT]), min(own[ASSISTANT], INSERT + own[USER])
            own[START], own[SYSTEM] = min(own[START], INSERT + own[USER]), min(own[SYSTEM], INSERT + own[USER])
            self.known[turn, after] = tuple(cost - min(own) for cost in own)
        return self.known[turn, after]

    def first(self, turns: str, last: tuple) -> tuple:
        """Costs before all ``turns``."""
        for turn in reversed(turns):
            last = self.before(turn, last)
        return last

    def again(self, turns: str, guessed: tuple, last: tuple, first: tuple) -> tuple:
        """The same, where ``guessed`` last costs gave ``first``: ends as soon as both agree."""
        for turn in reversed(turns):
            guessed, last = self.before(turn, guessed), self.before(turn, last)
            if guessed == last:
                return first
        return last

    def trace(self, turns: str, last: tuple, state: int) -> Iterator[list[tuple[str, int]]]:
        """For each turn the initials of its edits, insertions before it included, and the states after them.

        Of the cheapest edits those with the least initials in ASCII order are taken.
        """
        after = [last]
        for turn in reversed(turns):
            after.append(self.before(turn, after[-1]))
        for turn, costs in zip(turns, reversed(after[:-1])):
            steps: list[tuple[str, int]] = []
            while not steps or steps[-1][0] == "I":
                options = self.edit(turn, costs, state)
                other = min(self.edit(turn, costs, NEXT[state]))[0]
                if state in (START, SYSTEM):
                    other = min(other, INSERT + min(self.edit(turn, costs, ASSISTANT))[0])
                options.append((INSERT + other, "I", NEXT[state]))
                least = min(options)[0]
                _, initial, state = min((o for o in options if o[0] == least), key=lambda o: o[1])
                steps.append((initial, state))
            yield steps


def ending(state: int) -> list[tuple[str, int]]:
    """Insertions that complete a conversation."""
    steps = []
    while END[state]:
        state = NEXT[state]
        steps.append(("I", state))
    return steps


def judged_turns(turns: DataFrame) -> DataFrame:
    """Equal rows as one, with their number and what is wrong with the first of them."""
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("content", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    rows = stored(rows, "distinct-turns")
    again = rows.groupBy("conv_id", "content").agg(F.count("*").alias("n"), F.count("turn").alias("numbered"), F.min("turn").alias("first_turn")).where("n > 1")
    again = again.select("conv_id", "content", F.expr("if(numbered = n, first_turn, NULL)").alias("first_turn"), F.lit(True).alias("repeated"))
    said = F.rtrim("text", F.lit(SPACE))
    return rows.join(broadcast_if_small(stored(again, "repeated-turns")), ["conv_id", "content"], "left").select(
        "conv_id", "turn", "role", "text", "copies", (said == "").alias("blank"),
        (F.col("repeated").isNull() | F.col("turn").eqNullSafe(F.col("first_turn"))).alias("new"),
        (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("truncated"))


def stretches(turns: DataFrame) -> DataFrame:
    """Conversations in stretches of turns, in order of ``stretch``.

    ``letters`` has the turns that may be kept, as in ``Costs``. ``whole`` stretches are known to be all of
    their conversation. Neighbouring stretches are joined by their ``ends``: the first and the last role's initial and turn number.
    """
    turn_type = pa.struct([("role", pa.string()), ("text", pa.string()), ("copies", pa.int64()), ("open", pa.bool_())])
    conversation = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {conversation}, stretch long, whole boolean, letters string, blank long, duplicate long, truncated long, illegal long, numbers long, ends struct<first_role:string,last_role:string,first_turn:long,last_turn:long>, turns array<struct<role:string,text:string,copies:long,open:boolean>>"

    def letter(turn: dict) -> str:
        initial = turn["role"][:1] if turn["role"][:1] in ("s", "u", "a") else "x"
        return initial.upper() if turn["truncated"] else initial

    def row_of(number: int, whole: bool, turns: list[dict]) -> dict:
        kept = [t for t in turns if t["new"] and not t["blank"]]
        numbers = [t["turn"] for t in turns if t["turn"] is not None]
        initials = [t["role"][:1] for t in turns]
        return {
            "conv_id": turns[0]["conv_id"], "stretch": number, "whole": whole,
            "letters": "".join(letter(t) for t in kept),
            "blank": sum(t["copies"] for t in turns if t["blank"]),
            "duplicate": sum(t["copies"] - t["new"] for t in turns if not t["blank"]),
            "truncated": sum(t["truncated"] for t in kept),
            "illegal": sum(t["copies"] - 1 for t in turns) + sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "numbers": len(set(numbers)),
            "ends": {"first_role": initials[0], "last_role": initials[-1], "first_turn": numbers[0] if numbers else None, "last_turn": numbers[-1] if numbers else None},
            "turns": [{"role": t["role"], "text": t["text"], "copies": t["copies"], "open": t["new"] and not t["blank"]} for t in turns],
        }

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[dict] = []
        chars, first, begun, types = 0, True, False, None

        def emitted(whole: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([row_of(number, whole, held)], schema=types)

        for batch in batches:
            types = pa.schema([batch.schema.field("conv_id"), ("stretch", pa.int64()), ("whole", pa.bool_()), ("letters", pa.string()), *[(n, pa.int64()) for n in ("blank", "duplicate", "truncated", "illegal", "numbers")], ("ends", pa.struct([("first_role", pa.string()), ("last_role", pa.string()), ("first_turn", pa.int64()), ("last_turn", pa.int64())])), ("turns", pa.list_(turn_type))])
            for turn in batch.to_pylist():
                other = bool(held) and held[0]["conv_id"] != turn["conv_id"]
                if other or len(held) >= STRETCH_TURNS or (held and chars + len(turn["text"]) > STRETCH_CHARS):
                    # the first conversation of a partition may have begun before it
                    yield emitted(other and not first and not begun)
                    number += 1
                    first, begun = first and not other, not other
                    held, chars = [], 0
                held.append(turn)
                chars += len(turn["text"])
        if held:
            yield emitted(False)

    rows = judged_turns(turns)
    ranges = rows.repartitionByRange("conv_id", "turn", F.substring("role", 1, 16), F.substring("text", 1, 64))
    return ranges.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(cut, schema)


def costs_after(parts: DataFrame) -> DataFrame:
    """``last``, the right costs after each of ``parts``, up to a constant.

    ``parts`` has ``conv_id``, ``n`` counting its stretches from 1, and their ``letters``.
    """
    vector = "array<long>"
    first = F.udf(lambda letters, last: list(Costs().first(letters, tuple(last))), vector)
    again = F.udf(lambda letters, guessed, last, first: list(Costs().again(letters, tuple(guessed), tuple(last), tuple(first))), vector)
    end = F.array(*[F.lit(cost).cast("long") for cost in END])
    parts = stored(parts.withColumn("last", end).withColumn("first", first("letters", "last")), "stretch-costs")
    while True:
        reported = parts.select("conv_id", (F.col("n") - 1).alias("n"), F.col("first").alias("right"))
        met = parts.join(reported, ["conv_id", "n"], "left").withColumn("right", F.coalesce("right", end))
        if met.where("right != last").isEmpty():
            return parts.select("conv_id", "n", "letters", "last")
        rerun = F.when(F.expr("right = last"), F.col("first")).otherwise(again("letters", "last", "right", "first"))
        parts = stored(met.select("conv_id", "n", "letters", F.col("right").alias("last"), rerun.alias("first")), "stretch-costs")


def states_before(parts: DataFrame) -> DataFrame:
    """``state`` before each of ``parts``, which have their ``last`` costs.

    A stretch turns each state before it into one after it. These steps are combined over twice as many stretches each time.
    """
    def last_states(letters, last):
        ends = []
        for state in range(4):
            for steps in Costs().trace(letters, tuple(last), state):
                state = steps[-1][1]
            ends.append(state)
        return ends

    steps = stored(parts.select("conv_id", "n", F.udf(last_states, "array<int>")("letters", "last").alias("ends")), "stretch-states")
    reach, longest = 1, steps.agg(F.max("n")).first()[0] or 0
    while reach < longest:
        earlier = steps.select("conv_id", (F.col("n") + reach).alias("n"), F.col("ends").alias("earlier"))
        both = F.expr("if(earlier IS NULL, ends, transform(earlier, s -> ends[s]))")
        steps = stored(steps.join(earlier, ["conv_id", "n"], "left").select("conv_id", "n", both.alias("ends")), "stretch-states")
        reach *= 2
    before = steps.select("conv_id", (F.col("n") + 1).alias("n"), F.col("ends")[START].alias("state"))
    return parts.join(before, ["conv_id", "n"], "left").withColumn("state", F.coalesce("state", F.lit(START)))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repaired conversations, in one row for each stretch of up to ``STRETCH_TURNS`` turns.

    ``turns`` has rows of ``conv_id``, ``turn``, ``role`` and ``text``, in the order of ``turn``, then role and text;
    those without a number come first. NULL roles and texts count as one space. Rows without a ``conv_id`` are left
    out, and other columns ignored. A repeated row is a duplicate of the first.

    ``repaired`` has the turns after repair, ``audit`` the initials of the edits (keep, rerole, delete, insert) and
    ``cost`` their cost. Counts and ``ends`` describe the stretch as it was; ``conversation_reports`` adds them up.
    """
    cut = stored(stretches(turns), "conversation-stretches")
    order = Window.partitionBy("conv_id").orderBy("stretch")
    open_parts = stored(cut.where("NOT whole").select("conv_id", "stretch", "letters", F.row_number().over(order).alias("n"), F.lead("stretch").over(order).isNull().alias("final")), "open-stretches")
    placed = states_before(costs_after(open_parts.select("conv_id", "n", "letters"))).select("conv_id", "n", "last", "state")
    placed = stored(open_parts.join(placed, ["conv_id", "n"]).select("conv_id", "stretch", "n", "final", "last", "state"), "placed-stretches")
    known = cut.join(broadcast_if_small(placed, 100_000), ["conv_id", "stretch"], "left")

    kept = ["conv_id", "stretch", "blank", "duplicate", "truncated", "illegal", "numbers", "ends"]
    types = {f.name: f.dataType.simpleString() for f in cut.schema}
    schema = ", ".join(f"{name} {types[name]}" for name in kept) + ", single boolean, audit string, cost long, repaired array<struct<role:string,text:string>>"
    repaired_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def repair(row: dict, costs: Costs) -> tuple[str, int, list[dict]]:
        state = row["state"] or START
        edits = iter(costs.trace(row["letters"], tuple(row["last"] or END), state))
        letters = iter(row["letters"])
        audit, cost, repaired = [], 0, []
        for turn in row["turns"]:
            copies = turn["copies"]
            if turn["open"]:
                letter, copies = next(letters), copies - 1
                for initial, state in next(edits):
                    audit.append(initial)
                    cost += {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[initial] + TRUNCATED * (letter.isupper() and initial in "KR")
                    if initial != "D":
                        repaired.append({"role": turn["role"] if initial == "K" else ROLE[state], "text": "" if initial == "I" else turn["text"]})
            audit.append("D" * copies)
            cost += DELETE * copies
        if row["final"] is not False:
            for initial, state in ending(state):
                audit.append(initial)
                cost += INSERT
                repaired.append({"role": ROLE[state], "text": ""})
        return "".join(audit), cost, repaired

    def repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = Costs()
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                row = one.to_pylist()[0]
                audit, cost, repaired = repair(row, costs)
                single = row["n"] is None or (row["n"] == 1 and row["final"])
                yield pa.RecordBatch.from_arrays([*[one.column(name) for name in kept], pa.array([single]), pa.array([audit]), pa.array([cost], pa.int64()), pa.array([repaired], repaired_type)], [*kept, "single", "audit", "cost", "repaired"])

    return known.mapInArrow(repair_all, schema)


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``: what was wrong, the edits, and a digest of the result.

    ``gaps`` counts missing turn numbers. ``repaired_sha256`` is of lines of role, colon and text. The stretches of a
    long conversation pass through one task one after the other; only their edits are held.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    conversation = repaired.schema["conv_id"].dataType.simpleString()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict | None = None

        def done() -> pa.RecordBatch:
            total["gaps"] = 0 if total["low"] is None else total["high"] - total["low"] + 1 - total["numbers"]
            values = [total["id"], *[pa.array([total[n]], pa.int64()) for n in names], pa.array(["".join(total["audit"])]), pa.array([total["digest"].hexdigest()])]
            return pa.RecordBatch.from_arrays(values, ["conv_id", *names, "audit", "repaired_sha256"])

        for batch in batches:
            for i in range(batch.num_rows):
                row, key = batch.slice(i, 1).to_pylist()[0], batch.column("conv_id").slice(i, 1)
                ends = row["ends"]
                if total is None or total["id"] != key:
                    if total:
                        yield done()
                    total = {**dict.fromkeys([*names, "numbers"], 0), "id": key, "audit": [], "digest": hashlib.sha256(), "low": None, "high": None, "role": None, "lines": False}
                for name in [*names[1:], "numbers"]:
                    total[name] += row[name]
                total["illegal"] += total["role"] is not None and total["role"] + ends["first_role"] not in ("su", "ua", "au")
                total["role"] = ends["last_role"]
                if ends["first_turn"] is not None:
                    total["numbers"] -= total["high"] == ends["first_turn"]
                    total["low"] = ends["first_turn"] if total["low"] is None else total["low"]
                    total["high"] = ends["last_turn"]
                total["audit"].append(row["audit"])
                for turn in row["repaired"]:
                    total["digest"].update((("\n" if total["lines"] else "") + f"{turn['role']}:{turn['text']}").encode())
                    total["lines"] = True
        if total:
            yield done()

    schema = f"conv_id {conversation}, " + ", ".join(f"{n} long" for n in names) + ", audit string, repaired_sha256 string"
    repaired = stored(repaired, "repaired-conversations")
    long = repaired.where("NOT single").repartition("conv_id").sortWithinPartitions("conv_id", "stretch")
    return repaired.where("single").mapInArrow(report, schema).unionByName(long.mapInArrow(report, schema))
