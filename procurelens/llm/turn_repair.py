"""Repair conversations whose turns do not alternate, with as few edits as possible.

A well-formed conversation is an optional system turn and then pairs of a user and
an assistant turn.  Four things may stand before a turn (nothing, a system, a user or
an assistant turn), so the cheapest repair is a shortest path over turns and these
four states, a Viterbi search.  It runs from the end: each step turns the costs of
finishing after a turn, one per state, into the costs of finishing before it.

Long conversations are searched in parallel by rank convergence.  Turns are ordered
over all tasks and cut into chunks.  Each chunk first assumes that nothing follows it.
Where the next chunk's costs differ from that by more than a constant, a fix-up pass
reruns the chunk, until no chunk differs.  Constants don't matter for the choice of
edits, so costs are kept as differences to the least.  Every chunk then lists its
best edits for each state it may begin in, and a last pass strings the chunks together.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens import storage
from procurelens.llm.batches import WORD, map_batches, settle

#: What stands before a turn, and what may follow it.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The only turn that can be inserted, or that a turn can be changed to, in each state.
FITTING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
#: Extra cost of a truncated turn that stays.
TRUNCATED = 1
#: Costs of finishing when no turn is left, by state: a user turn lacks one insertion, a system turn two.
NOTHING_LEFT = (0, 2 * INSERT, INSERT, 0)

WORD_PATTERN = re.compile(WORD)

PLACED = {
    "conv_id": "bigint",
    "chunk": "bigint",
    "number": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
    "code": "string",
    "key": "binary",
}

REPORT = {
    "conv_id": "bigint",
    "gaps": "bigint",
    "blank": "bigint",
    "duplicate": "bigint",
    "truncated": "bigint",
    "illegal": "bigint",
    "cost": "bigint",
    "audit": "string",
    "repaired_sha256": "string",
}

TURNS = {"conv_id": "bigint", "number": "bigint", "role": "string", "text": "string", "edit": "string"}


# one turn


def turn_code(role: str, text: str) -> str:
    """A turn as one letter: its role's initial, in capitals if truncated; ``b`` if blank.

    Roles that don't begin like system, user or assistant are ``x``.  Duplicates get ``d``.
    """
    words = WORD_PATTERN.findall(text)
    if not words:
        return "b"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
    return initial if words[-1][-1] in ".!?" else initial.upper()


@lru_cache(maxsize=None)
def turn_edits(code: str, state: int) -> tuple[tuple[str, int, int], ...]:
    """Letter, cost and next state of everything that can be done with a turn."""
    edits = [("D", DELETE, state)]
    if code not in ("b", "d"):
        stays = TRUNCATED if code.isupper() else 0
        if code.lower() in FOLLOWS[state]:
            edits.append(("K", KEEP + stays, FOLLOWS[state][code.lower()]))
        edits.append(("R", REROLE + stays, FITTING[state]))
    return tuple(edits)


@lru_cache(maxsize=None)
def costs_before(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs of finishing before a turn, by state, from those after it."""
    costs = [min(cost + after[to] for _, cost, to in turn_edits(code, state)) for state in range(4)]
    for _ in range(3):  # turns inserted before this one
        costs = [min(cost, INSERT + costs[FITTING[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def level(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs as differences to the least: equal for vectors that differ by a constant."""
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=None)
def least_edits(code: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """Of the cheapest edits up to and with this turn the alphabetically least, and the next state."""
    before, letters = costs_before(code, after), ""
    while letters[-1:] in ("", "I"):
        best = [(letter, to) for letter, cost, to in turn_edits(code, state) if cost + after[to] == before[state]]
        if INSERT + before[FITTING[state]] == before[state]:
            best.append(("I", FITTING[state]))
        letter, state = min(best)
        letters += letter
    return letters, state


# one chunk


def search(codes: str, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Levelled costs after each turn of a chunk, and before the first as the last entry; from the end."""
    found = [after]
    for code in reversed(codes):
        found.append(level(costs_before(code, found[-1])))
    return found


def trace(codes: str, after: tuple[int, ...], state: int) -> str:
    """The best edits of a chunk entered in ``state``, turn by turn, parted by commas."""
    found = []
    for code, costs in zip(codes, reversed(search(codes, after)[:-1])):
        letters, state = least_edits(code, costs, state)
        found.append(letters)
    return ",".join(found)


# all conversations


def place_turns(conversations: DataFrame, chunk_turns: int) -> DataFrame:
    """Turns in order, each with its chunk and number there, its code and a key of what it says.

    The key stands for conversation, role and text.  Only the first of equal turns in a chunk has one; the others are duplicates
    whatever the chunks before hold.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role.alias("role"), text.alias("text"))
    # The start of a text and its digest order turns with the same number; the last column parts equal rows.
    order = [
        *(F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role")),
        F.substring("text", 1, 64),
        F.md5("text"),
        F.col("row"),
    ]
    ordered = turns.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)

    def place(batches: Iterable[dict]) -> Iterator[dict]:
        chunk = TaskContext.get().partitionId() << 32
        current, number, seen = (), 0, set()
        for batch in batches:
            out = {name: batch.get(name, []) for name in PLACED} | {"chunk": [], "number": [], "code": [], "key": []}
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if current != (conv,) or number == chunk_turns:
                    current, number, chunk = (conv,), 0, chunk + 1
                    seen.clear()
                code, key = turn_code(role, text), None
                if code != "b":
                    key = sha256(f"{conv}:{len(role)}:{role}{text}".encode()).digest()
                    if key in seen:
                        code, key = "d", None
                    else:
                        seen.add(key)
                for name, value in (("chunk", chunk), ("number", number), ("code", code), ("key", key)):
                    out[name].append(value)
                number += 1
            yield out

    return map_batches(ordered.select("conv_id", "turn", "role", "text"), place, PLACED)


def coded_chunks(placed: DataFrame) -> DataFrame:
    """One row per chunk with its turns' codes as a text; duplicates of earlier chunks are marked."""
    keyed = placed.where(F.col("key").isNotNull()).select("conv_id", "key", "chunk", "number")
    again = keyed.groupBy("key").agg(F.min("chunk").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = keyed.join(again, "key").where(F.col("chunk") > F.col("first"))
    marked = placed.select("conv_id", "chunk", "number", "code").union(later.select("conv_id", "chunk", "number", F.lit("d")))
    # A chunk has a bounded number of turns, so its list is bounded too.
    one_each = marked.groupBy("conv_id", "chunk", "number").agg(F.min(F.struct(F.col("code") != "d", "code")).alias("best"))
    codes = F.array_sort(F.collect_list(F.struct("number", "best.code")))
    return one_each.groupBy("conv_id", "chunk").agg(F.array_join(codes["code"], "").alias("codes"))


def converged_chunks(chunks: DataFrame) -> DataFrame:
    """Chunks with the costs that hold after them (``after``), found by fix-up passes.

    Each pass reruns only the chunks whose successor's costs changed by more than a
    constant.  Few passes are needed, since costs soon forget what follows far ahead.
    """

    def digits(costs: tuple[int, ...]) -> str:
        return "".join(map(str, costs))

    def rerun(batches: Iterable[dict]) -> Iterator[dict]:
        for batch in batches:
            before = [
                had if after == wanted else digits(search(codes, tuple(map(int, wanted)))[-1])
                for codes, after, wanted, had in zip(*(batch[c] for c in ("codes", "after", "wanted", "before")))
            ]
            yield batch | {"after": batch["wanted"], "before": before}

    columns = {"conv_id": "bigint", "chunk": "bigint", "codes": "string", "after": "string", "before": "string"}
    nothing, following = F.lit(digits(NOTHING_LEFT)), Window.partitionBy("conv_id").orderBy("chunk")
    state = chunks.select("*", F.lit("").alias("after"), F.lit("").alias("before"), nothing.alias("wanted"))
    while True:
        searched = map_batches(state, rerun, columns)
        state = settle(searched.withColumn("wanted", F.coalesce(F.lead("before").over(following), nothing)))
        if state.where("after != wanted").isEmpty():
            return state.select("conv_id", "chunk", "codes", "after")


def traced_chunks(chunks: DataFrame) -> DataFrame:
    """The best edits of every chunk for each of the four states it may begin in."""

    def traces(batches: Iterable[dict]) -> Iterator[dict]:
        for batch in batches:
            audits = [
                " ".join(trace(codes, tuple(map(int, after)), state) for state in range(4))
                for codes, after in zip(batch["codes"], batch["after"])
            ]
            yield batch | {"audits": audits}

    return map_batches(chunks, traces, {"conv_id": "bigint", "chunk": "bigint", "codes": "string", "audits": "string"})


def repaired(conversations: DataFrame, chunk_turns: int) -> DataFrame:
    """Turns together with their chunk's edits, each conversation in order within one partition."""
    storage.ensure_checkpoint_dir(conversations.sparkSession)
    path = f"{conversations.sparkSession.sparkContext.getCheckpointDir()}/turns-{uuid.uuid4()}"
    place_turns(conversations, chunk_turns).write.parquet(path)
    placed = conversations.sparkSession.read.parquet(path)
    traced = traced_chunks(converged_chunks(coded_chunks(placed)))
    rows = placed.select("conv_id", "chunk", "number", "turn", "role", "text").unionByName(
        traced.withColumn("number", F.lit(-1).cast("bigint")), allowMissingColumns=True
    )
    return rows.repartition("conv_id").sortWithinPartitions(F.col("conv_id"), "chunk", "number")


def replay(batches: Iterable[dict]) -> Iterator[tuple]:
    """Conversation, turn number, role, text, code and edits of every turn in order; then a closing item.

    The closing item has the missing turns at the end as edits and no code.
    """
    current, state = None, START

    def closing() -> tuple:
        missing = {SYSTEM: "II", USER: "I"}.get(state, "")
        return (current[0], None, None, None, None, missing, state)

    for batch in batches:
        for conv, number, turn, role, text, codes_here, audits in zip(
            *(batch[c] for c in ("conv_id", "number", "turn", "role", "text", "codes", "audits"))
        ):
            if current != (conv,):
                if current:
                    yield closing()
                current, state = (conv,), START
            if number < 0:
                codes, edits = codes_here, audits.split(" ")[state].split(",")
                continue
            entered = state
            for letter in edits[number]:
                if letter in "IR":
                    state = FITTING[state]
                elif letter == "K":
                    state = FOLLOWS[state][role[0]]
            yield conv, turn, role, text, codes[number], edits[number], entered
    if current:
        yield closing()


def edited_turns(role: str | None, text: str | None, letters: str, state: int) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of the turns that edits leave or insert, from the state before them."""
    for letter in letters:
        if letter == "K":
            yield role, text, letter
        elif letter != "D":
            state = FITTING[state]
            yield ROLES[state], text if letter == "R" else "", letter


def repair_conversations(conversations: DataFrame, chunk_turns: int = 2000) -> DataFrame:
    """The repaired turns: one row each, numbered from 0, with the edit that made it.

    ``conversations`` has conv_id, turn, role and text; other columns are ignored.  Turns
    are taken by number, nulls first, then by role and text.  Null roles and texts count
    as empty.  Blank turns and repetitions of an earlier turn's role and text always go.
    Of equally cheap repairs, the one whose edits (D, I, K, R) come first in the alphabet
    is taken.  A conversation may end up empty and then has no row.
    """

    def turns(batches: Iterable[dict]) -> Iterator[dict]:
        rows, number = [], 0
        for conv, _, role, text, code, letters, state in replay(batches):
            for new in edited_turns(role, text, letters, state):
                rows.append((conv, number, *new))
                number += 1
            if code is None:
                number = 0
            if len(rows) >= 1000:
                yield dict(zip(TURNS, zip(*rows)))
                rows = []
        if rows:
            yield dict(zip(TURNS, zip(*rows)))

    return map_batches(repaired(conversations, chunk_turns), turns, TURNS)


def repair_report(conversations: DataFrame, chunk_turns: int = 2000) -> DataFrame:
    """What is wrong with each conversation, the edits that repair it, and a digest of the result.

    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault, ``gaps`` the
    turn numbers missing between the smallest and the largest, ``illegal`` neighbours whose
    roles may not follow each other.  The digest covers the repaired turns as ``role:text``
    lines.  Rules and odd cases are those of ``repair_conversations``; every conversation
    with a turn has a row.
    """

    def report(batches: Iterable[dict]) -> Iterator[dict]:
        rows, fresh = [], lambda: {"digest": sha256(), "lines": 0, "audit": [], "cost": 0, "codes": {}, "illegal": 0, "last": None, "turns": []}
        found = fresh()
        for conv, turn, role, text, code, letters, state in replay(batches):
            for line_role, line_text, _ in edited_turns(role, text, letters, state):
                found["digest"].update(f"{chr(10) * bool(found['lines'])}{line_role}:{line_text}".encode())
                found["lines"] += 1
            found["audit"].append(letters)
            found["cost"] += DELETE * letters.count("D") + REROLE * letters.count("R") + INSERT * letters.count("I")
            if code is not None:
                kind = "truncated" if code.isupper() else {"b": "blank", "d": "duplicate"}.get(code)
                found["codes"][kind] = found["codes"].get(kind, 0) + 1
                found["cost"] += TRUNCATED * (kind == "truncated" and "D" not in letters)
                found["illegal"] += found["last"] is not None and (found["last"], role[:1]) not in {("s", "u"), ("u", "a"), ("a", "u")}
                found["last"] = role[:1]
                if turn is not None:
                    first, last, n = found["turns"] or (turn, None, 0)
                    found["turns"] = (first, turn, n + (turn != last))
                continue
            first, last, n = found["turns"] or (1, 0, 0)
            counts = [found["codes"].get(kind, 0) for kind in ("blank", "duplicate", "truncated")]
            rows.append((conv, last - first + 1 - n, *counts, found["illegal"], found["cost"], "".join(found["audit"]), found["digest"].hexdigest()))
            found = fresh()
            if len(rows) >= 1000:
                yield dict(zip(REPORT, zip(*rows)))
                rows = []
        if rows:
            yield dict(zip(REPORT, zip(*rows)))

    return map_batches(repaired(conversations, chunk_turns), report, REPORT)
