"""Repaired conversations against all edits of short ones and a table of states for long ones; all chat turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from churnkit.llm.conversation_repair import ASSISTANT, NOTHING, apply_edits, lightest_edits, repair_conversations, summarize_repairs

AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
ROLES = {"u": "user", "a": "assistant"}


def with_faults(rows: list[tuple]) -> list[tuple]:
    """(role, text, fault) of each row, in order."""
    rows = sorted(((t, role or "", text or "") for t, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, out = set(), []
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "b" if not visible else "d" if (role, text) in seen else "t" if visible[-1] not in ".!?" else " "
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def cheapest(rows: list[tuple]) -> tuple[int, str, list[str]]:
    """Cost, edits and repaired turns, by the best way to every state after every row."""
    def insert(best: dict) -> dict:
        for _ in range(4):
            for state, (cost, audit, turns) in list(best.items()):
                for role, name in ROLES.items():
                    if (state, role) in AFTER:
                        value, after = (cost + 3, audit + "I", turns + [f"{name}:"]), AFTER[state, role]
                        best[after] = min(value, best.get(after, value))
        return best

    best = insert({"": (0, "", [])})
    for role, text, fault in rows:
        after = defaultdict(list)
        for state, (cost, audit, turns) in best.items():
            after[state].append((cost + 4, audit + "D", turns))
            if fault not in "bd":
                more = 3 * (fault == "t")
                if (state, role[:1]) in AFTER:
                    after[AFTER[state, role[:1]]].append((cost + more, audit + "K", turns + [f"{role}:{text}"]))
                for initial, name in ROLES.items():
                    if (state, initial) in AFTER:
                        after[AFTER[state, initial]].append((cost + more + 3, audit + "R", turns + [f"{name}:{text}"]))
        best = insert({state: min(values) for state, values in after.items()})
    return min(best[state] for state in ("", "a") if state in best)


def made_up_conversations() -> dict:
    rnd = random.Random(6)
    texts = ["Hello.", "Why?", "cut off", " \n", "", None, "Yes!", "so. "]
    turn = lambda i: (rnd.choice([i, i, i, i + 1, None]), rnd.choice(["user", "assistant", "system", "tool", None]), rnd.choice(texts))
    talks = {k: [turn(i) for i in range(rnd.randint(1, 9))] for k in range(150)}
    orderly = [(i, "user" if i % 2 else "assistant", f"Line {i}.") for i in range(1, 2600)]
    talks[500] = [row for row in orderly if rnd.random() > 0.05]
    talks[501] = [(i, "system", "Again.") for i in range(40)] + [(3, "user", "Same.")] * 1500
    talks[None] = [(1, "user", "Who?"), (9, "assistant", "Nobody.")]
    return talks


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_repairs_are_the_cheapest(spark, partitions):
    talks = made_up_conversations()
    rows = [(key, *row, "other") for key, talk in talks.items() for row in talk]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {r["conv_id"]: r for r in summarize_repairs(repair_conversations(turns)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found.keys() == talks.keys()
    for key, talk in talks.items():
        judged, row = with_faults(talk), found[key]
        cost, audit, repaired = cheapest(judged)
        assert (row["cost"], row["audit"]) == (cost, audit)
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(repaired).encode()).hexdigest()
        faults = [fault for *_, fault in judged]
        assert [row["blank"], row["duplicate"], row["truncated"]] == [faults.count(f) for f in "bdt"]
        numbers = {t for t, *_ in talk if t is not None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [role[:1] for role, *_ in judged]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_an_empty_table_and_a_missing_answer(spark):
    turns = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert summarize_repairs(repair_conversations(turns)).count() == 0
    assert lightest_edits([("u", " ", 1)], NOTHING, closing=True) == {ASSISTANT: (3, "KI")}
    assert apply_edits([("user", "Hm?", 1)], "KI", NOTHING) == [("user", "Hm?"), ("assistant", "")]
