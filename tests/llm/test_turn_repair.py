"""Repair of conversations against a search through all edits, on turns made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

from procurelens.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, chunk string, code int"


def by_trying_all(turns):
    """Least cost, then least audit, and the repaired lines, over all edits with up to two insertions at a place."""
    inserts = ["", "u", "a", "ua", "au"]
    seen, choices = set(), []
    for role, text in turns:
        words = text.split()
        fixed = not words or (role, text) in seen
        seen.add((role, text))
        late = bool(words) and words[-1][-1] not in ".!?"
        line = (role[:1] or "-", f"{role}:{text}")
        keep = [] if fixed else [("K", late, line), ("R", 2 + late, ("u", f"user:{text}")), ("R", 2 + late, ("a", f"assistant:{text}"))]
        choices.append([("D", 3, None), *keep])
    best = None
    for picked in product(*choices):
        for added in product(inserts, repeat=len(turns) + 1):
            cost = sum(p[1] for p in picked) + 2 * sum(map(len, added))
            if best and cost > best[0]:
                continue
            lines, audit = [], ""
            for extra, pick in zip(added, [*picked, None]):
                lines += [(c, {"u": "user:", "a": "assistant:"}[c]) for c in extra]
                audit += "I" * len(extra)
                if pick:
                    audit += pick[0]
                    lines += [pick[2]] if pick[2] else []
            if re.fullmatch("(s?(ua)+)?", "".join(c for c, _ in lines)):
                found = (cost, audit, "\n".join(line for _, line in lines))
                best = min(best, found) if best else found
    return best


def test_small_conversations_get_the_cheapest_repair(spark):
    pick = random.Random(1)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["", " \t", "Yes.", "No!", "and then", "Why?"]
    conversations = {c: [(pick.choice(roles), pick.choice(texts)) for _ in range(pick.randrange(1, 4))] for c in range(150)}
    rows = [(c, t, *turn, "x", 1) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    pick.shuffle(rows)
    found = {r["conv_id"]: r for r in turn_repair.repair_report(spark.createDataFrame(rows, SCHEMA), chunk_turns=2).collect()}
    assert len(found) == 150
    for conv, turns in conversations.items():
        cost, audit, lines = by_trying_all(turns)
        assert (found[conv]["cost"], found[conv]["audit"]) == (cost, audit), turns
        assert found[conv]["repaired_sha256"] == sha256(lines.encode()).hexdigest()


def test_chunks_of_any_size_give_the_same_repair(spark):
    pick = random.Random(2)
    rows = [(c, t, pick.choice(["user", "assistant"]), f"{pick.randrange(90)}{pick.choice('.,')}", "x", 1) for c in range(2) for t in range(400)]
    rows += [(2, t, "user", "", "x", 1) for t in range(100)] + [(3, None, "user", "same.", "x", 1)] * 50
    df = spark.createDataFrame(rows, SCHEMA)
    whole, cut = (sorted(turn_repair.repair_report(df, n).collect()) for n in (10_000, 7))
    assert whole == cut
    assert whole[2]["blank"] == 100 and whole[2]["audit"] == "D" * 100
    assert (whole[3]["duplicate"], whole[3]["gaps"], whole[3]["audit"]) == (49, 0, "K" + "D" * 49 + "I")
    turns = turn_repair.repair_conversations(df, 7).orderBy("conv_id", "number").collect()
    for report in whole:
        lines = [f"{t['role']}:{t['text']}" for t in turns if t["conv_id"] == report["conv_id"]]
        assert sha256("\n".join(lines).encode()).hexdigest() == report["repaired_sha256"]


def test_faults_are_counted(spark):
    rows = [
        (7, None, "user", None), (7, 2, None, "Hm."), (7, 5, "user", "Hello."), (7, 5, "user", "Hello."), (7, 9, "assistant", "cut o"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    (found,) = turn_repair.repair_report(df).collect()
    assert (found["gaps"], found["blank"], found["duplicate"], found["truncated"], found["illegal"]) == (5, 1, 1, 1, 3)
    assert turn_repair.repair_report(df.limit(0)).count() == turn_repair.repair_conversations(df.limit(0)).count() == 0
