"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

import hashlib
import random
from heapq import heappop, heappush

import pytest

from keyledger.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, section string, `order` int"


def plain_audit(rows):
    """Cheapest edits and least letters by Dijkstra over whole strings: (cost, letters, repaired turns)."""
    seen, marks = set(), []
    for role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        marks.append("b" if not words else "d" if (role, text) in seen else "." if words[-1] in ".!?" else "t")
        seen.add((role, text))
    after = {"": "user", "s": "user", "u": "assistant", "a": "user"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, out = heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, edits, out, marks
        if (i, last) in done:
            continue
        done.add((i, last))
        new = after[last]
        heappush(heap, (cost + 5, edits + "I", i, new[0], (*out, (new, ""))))
        if i == len(rows):
            continue
        (role, text), mark = rows[i], marks[i]
        heappush(heap, (cost + 2, edits + "D", i + 1, last, out))
        if mark in ".t":
            cut = 5 * (mark == "t")
            heappush(heap, (cost + cut + 1, edits + "R", i + 1, new[0], (*out, (new, text))))
            if role[:1] == new[0] or (role[:1] == "s" and not last):
                heappush(heap, (cost + cut, edits + "K", i + 1, role[0], (*out, (role, text))))


def conversations():
    rng = random.Random(11)
    out = {0: [], 1: [("user", "Hi.")], 2: [("system", "Be kind.")], 3: [("", "One."), (" ", "Two.")], 4: [("user", " ")] * 3}
    for i in range(5, 60):
        roles = rng.choice([["user", "assistant"], ["user", "assistant", "system", "tool"]])
        n = rng.choice([1, 2, 5, 9, 30])
        out[i] = [(roles[k % 2] if rng.random() < 0.8 else rng.choice(roles),
                   rng.choice([f"Line {k}.", f"Line {k}!", "Yes.", "", " \n", f"cut {k}"] + [f"Say {k}?"] * 6)) for k in range(n)]
    return out


def test_search_finds_the_cheapest_least_edits():
    for rows in conversations().values():
        cost, edits, out, marks = plain_audit(rows)
        turns = [repair.Turn(repair.role_number(r), m) for (r, _), m in zip(rows, marks)]
        assert repair.cheapest(turns) == (cost, edits)
        assert [(t["role"], t["text"]) for t in repair.repaired(edits, 0, *(zip(*rows) if rows else ((), ())))] == list(out)


@pytest.mark.parametrize("section", [256, 3, 1])
def test_conversations_of_any_number_of_sections(spark, section):
    talks = conversations()
    rows = [(i, 2 * k if k else None, r, t, "x", 1) for i, talk in talks.items() for k, (r, t) in enumerate(talk)]
    random.Random(1).shuffle(rows)
    repairs = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA), section).cache()
    got = {r.conv_id: r for r in repair.audit_repairs(repairs).collect()}
    assert set(got) == {i for i, talk in talks.items() if talk}
    for i, r in got.items():
        cost, edits, out, marks = plain_audit(talks[i])
        initials = [role[:1] for role, _ in talks[i]]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbered = len(talks[i]) - 1
        assert (r.cost, r.audit, r.blank, r.duplicate, r.truncated, r.illegal, r.gaps) == (
            cost, edits, marks.count("b"), marks.count("d"), marks.count("t"), illegal, max(0, numbered - 1))
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
    turns = sorted(repair.repaired_turns(repairs).filter("conv_id = 30").collect(), key=lambda r: (r.section, r.place))
    assert [(t.role, t.text) for t in turns] == list(plain_audit(talks[30])[2])


def test_odd_conversations(spark):
    """No rows, null ids, roles and texts, equal rows, and a very long text."""
    empty = spark.createDataFrame([], SCHEMA)
    assert repair.audit_repairs(repair.repair_conversations(empty)).count() == 0
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (7, 1, "user", "Hi."), (7, 1, "user", "Hi."),
            (7, 2, "assistant", "Long. " * 400_000), (8, 3, "user", None)]
    got = {r.conv_id: (r.audit, r.cost, r.gaps, r.blank, r.duplicate) for r in repair.audit_repairs(
        repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert got == {None: ("DD", 4, 0, 1, 0), 7: ("KDK", 2, 0, 0, 1), 8: ("D", 2, 0, 1, 0)}
