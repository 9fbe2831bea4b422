"""Repair of conversations against a plain search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from tickforge.llm import repair

FOLLOWS = {("s", ""): "s", ("u", ""): "u", ("u", "s"): "u", ("u", "a"): "u", ("a", "u"): "a"}
FULL = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost, edits and result for turns of (role, text, cut off, must go), by search from the front."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit, out
        steps = [(3, "I", i, r, f"{FULL[r]}:") for r in "ua"]
        if i < len(turns):
            role, text, cut, must_go = turns[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, out))
            if not must_go:
                steps += [(3 * cut, "K", i + 1, role[:1], f"{role}:{text}")] + [(3 + 3 * cut, "R", i + 1, r, f"{FULL[r]}:{text}") for r in "ua"]
        for price, edit, at, r, line in steps:
            if (r, last) in FOLLOWS:
                heapq.heappush(heap, (cost + price, audit + edit, at, r, (*out, line)))


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] or ""))
    seen, turns, faults = set(), [], [0, 0, 0]
    for _, role, text in rows:
        shown = (text or "").strip(" \t\n\v\f\r")
        fault = 0 if not shown else 1 if (role, text) in seen else 2 if shown[-1] not in ".!?" else 3
        seen.add((role, text))
        if fault < 3:
            faults[fault] += 1
        turns.append((role or "-", text, fault == 2, fault < 2))
    numbers = [r[0] for r in rows if r[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum((a[0][0] + b[0][0]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, out = cheapest(turns)
    return gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def invented(seed, size):
    draw = random.Random(seed)
    texts = ["Yes.", "No?", "well", " \t", "", None, "ends with 😀", "two\nlines! ", *(f"text {i}." for i in range(size))]
    return [(draw.choice([None, *range(size * 2)]), draw.choice(["system", "user", "assistant", "tool", None, "user", "assistant"]), draw.choice(texts)) for _ in range(size)]


@pytest.mark.parametrize("parts", [1, 13])
def test_repairs_equal_a_plain_search(spark, parts):
    talks = {i: invented(i, i % 9 + 1) for i in range(120)} | {-1: invented(1000, 400), None: invented(1001, 5)}
    rows = [(c, *r, "x") for c, turns in talks.items() for r in turns]
    edits = repair.conversation_edits(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string"), parts)
    found = {r[0]: tuple(r[1:]) for r in repair.repair_report(edits).collect()}
    assert found == {c: expected(turns) for c, turns in talks.items()}
    turns = repair.repaired_turns(edits).where("conv_id = -1").orderBy("place", "nth").collect()
    assert hashlib.sha256("\n".join(f"{t.role}:{t.text}" for t in turns).encode()).hexdigest() == found[-1][-1]


def test_a_large_conversation_is_divided(spark):
    rows = spark.range(3000).selectExpr("7L conv_id", "id turn", "if(id % 5 < 3, 'user', 'assistant') role", "concat('turn ', id, '.') text")
    edits = repair.conversation_edits(rows, 10)
    sizes = [r["count"] for r in edits.selectExpr("place >> 33 AS part").groupBy("part").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 1000
    assert repair.repair_report(edits).first().cost == expected([(i, "user" if i % 5 < 3 else "assistant", f"turn {i}.") for i in range(3000)])[5]


def test_no_turns(spark):
    edits = repair.conversation_edits(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert edits.collect() == [] and repair.repair_report(edits).collect() == []


def test_parts_carry_costs_and_states_like_the_whole():
    draw = random.Random(9)
    codes = bytes(draw.choices(range(12), k=200))
    whole = list(repair.walk(codes))
    cut = 77
    back, forward = repair.carried(codes[cut:])
    end = repair._NUMBER[repair._END]
    first = list(repair.walk(codes[:cut], repair._COSTS[back[end]]))
    assert first == whole[:cut]
    assert list(repair.walk(codes[cut:], state=first[-1][2])) == whole[cut:]
    assert forward[4 * end + first[-1][2]] == whole[-1][2]
