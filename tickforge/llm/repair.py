"""Repair of conversations whose turns are empty, repeated, cut off or out of order.

The cheapest edits that give a proper conversation are found by dynamic
programming: from the last turn back to the first, each of four states holds what
the rest still costs. Only every so many turns are these costs kept, about the square
root of all; walking forward, the costs between two such checkpoints are worked out
again, and of the edits that lie on a cheapest way the first in the alphabet is taken.

A conversation can be larger than a task should hold. Turns are therefore sorted
into parts, and each part first tells how it carries costs and states from
one end to the other, whatever surrounds it. These few numbers fix the
border of every part, and then all parts are walked side by side.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.config import run_dir
from tickforge.sources.sinks import materialize

DELETE, INSERT, KEEP, REROLE = "DIKR"
PRICES = {KEEP: 0, INSERT: 3, REROLE: 3, DELETE: 4}
# A turn that breaks off and stays.
TRUNCATED_PRICE = 3

FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
_VISIBLE = r"[^\x20\x09-\x0D]"

# States: nothing yet, after the system, after the user, after the assistant. A conversation can end in the first and last.
_STATES = range(4)
_NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
_ADDED = {0: "u", 1: "u", 3: "u", 2: "a"}


def _with_insertions(costs: list[float]) -> list[float]:
    """Costs of the four states when turns can also be inserted."""
    more = PRICES[INSERT]
    user, assistant = min(costs[2], costs[3] + more), min(costs[3], costs[2] + more)
    return [min(costs[0], user + more), min(costs[1], user + more), user, assistant]


def _differences(costs: list[float]) -> tuple[int, ...]:
    """Costs less the smallest: all that decides which edits are cheapest."""
    return tuple(int(c - min(costs)) for c in costs)


def _edits(code: int) -> list[tuple[str, int, dict[int, int], str]]:
    """What can be done to a turn: edit, price, next state by state, and its role afterwards."""
    role, fault = "sua-"[code // 3], code % 3
    edits = [(DELETE, PRICES[DELETE], {q: q for q in _STATES}, "")]
    if fault < 2:
        more = TRUNCATED_PRICE * fault
        edits.append((KEEP, PRICES[KEEP] + more, _NEXT.get(role, {}), role))
        edits += [(REROLE, PRICES[REROLE] + more, _NEXT[to], to) for to in "ua"]
    return edits


_END = _differences(_with_insertions([0, math.inf, math.inf, 0]))


def _taken(after: tuple[int, ...], code: int) -> list[float]:
    """Costs before a turn for each state if the turn comes next."""
    return [min((price + after[to[q]] for _, price, to, _ in _edits(code) if q in to), default=math.inf) for q in _STATES]


@lru_cache(None)
def _before(after: tuple[int, ...], code: int) -> tuple[int, ...]:
    """Costs before a turn from the costs after it."""
    return _differences(_with_insertions(_taken(after, code)))


@lru_cache(None)
def _through(after: tuple[int, ...], code: int, state: int) -> tuple[str, str, int]:
    """The first of the cheapest ways through a turn: edits, roles of the turns that result, and the state after them."""
    costs = _with_insertions(_taken(after, code))
    edits, roles = "", ""
    while not edits or edits[-1] == INSERT:
        tight = [(edit, role, to[state]) for edit, price, to, role in _edits(code) if state in to and price + after[to[state]] == costs[state]]
        added = _NEXT[_ADDED[state]][state]
        if PRICES[INSERT] + costs[added] == costs[state]:
            tight.append((INSERT, _ADDED[state], added))
        edit, role, state = min(tight)
        edits, roles = edits + edit, roles + role
    return edits, roles, state


def _closing(state: int) -> str:
    """Roles to add at the end of a conversation."""
    return {0: "", 1: "ua", 2: "a", 3: ""}[state]


def _reachable() -> list[tuple[int, ...]]:
    """All cost differences that can occur; there are few, as edits have few prices."""
    found = [_END]
    for costs in found:
        found += [c for c in dict.fromkeys(_before(costs, code) for code in range(12)) if c not in found]
    return found


_COSTS = _reachable()
_NUMBER = {costs: i for i, costs in enumerate(_COSTS)}


def walk(codes: bytes, after: tuple[int, ...] = _END, state: int = 0) -> Iterator[tuple[str, str, int]]:
    """Edits, resulting roles and next state for each turn of a conversation, or of a part with the costs ``after`` it."""
    step = max(1, math.isqrt(len(codes)))
    checkpoints = {}
    for i in range(len(codes) - 1, -1, -1):
        if (i + 1) % step == 0 or i == len(codes) - 1:
            checkpoints[i // step] = after
        after = _before(after, codes[i])
    for block in range(len(checkpoints)):
        start, stop = block * step, min((block + 1) * step, len(codes))
        costs = [checkpoints[block]]
        for i in range(stop - 1, start, -1):
            costs.append(_before(costs[-1], codes[i]))
        for i in range(start, stop):
            found = _through(costs.pop(), codes[i], state)
            state = found[2]
            yield found


def carried(codes: bytes) -> tuple[list[int], list[int]]:
    """How a part carries costs back and states forward, for every cost that can follow it.

    The first list has the number of the costs before the part; the second, for
    each of them, the state in which the part is left by the state it is entered in.
    """
    now, ways = list(_COSTS), [list(_STATES) for _ in _COSTS]
    for code in reversed(codes):
        ways = [[way[_through(costs, code, q)[2]] for q in _STATES] for costs, way in zip(now, ways)]
        now = [_before(costs, code) for costs in now]
    return [_NUMBER[costs] for costs in now], [q for way in ways for q in way]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Rows of one part and conversation at a time; the rows come sorted."""
    held, key = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.column_stack([batch.column(c).to_numpy() for c in ("part", "conversation")])
        cuts = (np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1).tolist()
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
            if held and (keys[start] != key).any():
                yield held
                held = []
            key = keys[start]
            held.append(batch.slice(start, stop - start))
    if held:
        yield held


def _codes(held: list[pa.RecordBatch]) -> bytes:
    return np.concatenate([b.column("code").to_numpy() for b in held]).astype(np.uint8).tobytes()


def _carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for held in _parts(batches):
        costs, states = carried(_codes(held))
        key = {c: held[0].column(c)[:1] for c in ("conversation", "part")}
        yield pa.RecordBatch.from_pydict(key | {"costs": [costs], "states": [states]}, _CARRIED)


_CARRIED = pa.schema([("conversation", pa.int64()), ("part", pa.int64()), ("costs", pa.list_(pa.int32())), ("states", pa.list_(pa.int32()))])


def _borders(table: pa.Table) -> pa.Table:
    """The costs after each part of a conversation, and the state in which it is entered."""
    rows = sorted(table.to_pylist(), key=lambda r: r["part"])
    after = [_NUMBER[_END]]
    for row in reversed(rows[1:]):
        after.append(row["costs"][after[-1]])
    states = [0]
    for row, costs in zip(rows, reversed(after)):
        states.append(row["states"][4 * costs + states[-1]])
    return pa.table({"conversation": table["conversation"], "part": pa.array([r["part"] for r in rows], pa.int64()), "after": pa.array(after[::-1], pa.int32()), "state": pa.array(states[:-1], pa.int32())})


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, edits, roles = [], [], []

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(edits, pa.string()), pa.array(roles, pa.string())], ["place", "edits", "roles"])

    for held in _parts(batches):
        first = held[0]
        state, last = first.column("state")[0].as_py(), first.column("last")[0].as_py()
        taken = walk(_codes(held), _COSTS[first.column("after")[0].as_py()], state)
        for batch in held:
            for place in batch.column("place").to_pylist():
                edit, role, state = next(taken)
                if place == last:
                    role, edit = role + _closing(state), edit + INSERT * len(_closing(state))
                places.append(place)
                edits.append(edit)
                roles.append(role)
            if len(places) > 10_000:
                yield found()
                places, edits, roles = [], [], []
    yield found()


def conversation_edits(turns: DataFrame, parts: int | None = None) -> DataFrame:
    """Every turn with its fault and the cheapest edits that make its conversation a proper one.

    A proper conversation has at most one system turn, which comes first, and then user and
    assistant in turn, the assistant last; no turn is blank or a repeat. ``turns`` has ``conv_id,
    turn, role, text``. Turns are taken by number (nulls first), then role, then text. Roles count by
    their first letter; a null role fits nowhere and a null text is blank. A null ``conv_id`` is a
    conversation like any other.

    Result: these columns, ``place`` (ascending within a conversation), ``fault`` (0 none, 1 blank, 2
    repeat of an earlier turn, 3 breaks off), ``edits``, ``repaired`` (the turns that result, as
    ``role, text``) and ``conversation`` (the place of its first turn). Each letter of ``edits`` is one edit: inserted
    turns (I), then the turn itself kept (K), given another role (R) or deleted (D), and after the last turn perhaps more insertions.
    An empty table gives an empty result. ``parts`` is the number of parts (the session's shuffle partitions if not given).
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "repair")
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["conv_id", "turn", "role", F.left("text", F.lit(32))]
    placed = turns.select("conv_id", "turn", "role", "text").repartitionByRange(parts, *order).sortWithinPartitions("conv_id", "turn", "role", "text")
    placed = materialize(spark, placed.withColumn("place", F.monotonically_increasing_id()), f"{folder}/turns")

    last = F.regexp_extract("text", rf"({_VISIBLE})[\x20\x09-\x0D]*\z", 1)
    said = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    blank = F.coalesce(last == "", F.lit(True))
    spoken = placed.select("conv_id", "place", F.left("role", F.lit(1)).alias("role"), last.alias("last"), said.alias("said"), blank.alias("blank"))
    first = spoken.where("NOT blank").groupBy(F.col("conv_id").alias("id"), F.col("said").alias("words")).agg(F.min("place").alias("first"))
    fault = (
        F.when(F.col("blank"), BLANK).when(F.col("place") > F.col("first"), DUPLICATE).when(F.col("last").isin(".", "!", "?"), FINE).otherwise(TRUNCATED)
    )
    same = F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("said") == F.col("words")) & ~F.col("blank")
    faults = spoken.join(first, same, "left").withColumn("fault", fault)
    kind = F.when(F.col("role") == "s", 0).when(F.col("role") == "u", 3).when(F.col("role") == "a", 6).otherwise(9)
    burden = F.when(F.col("fault") == FINE, 0).when(F.col("fault") == TRUNCATED, 1).otherwise(2)
    # The place of its first turn names a conversation from here on.
    begins = placed.groupBy(F.col("conv_id").alias("id")).agg(F.min("place").alias("conversation"), F.max("place").alias("last"))
    coded = faults.select("conv_id", "place", "fault", (kind + burden).alias("code")).join(begins, F.col("conv_id").eqNullSafe(F.col("id")))
    coded = materialize(spark, coded.select("conversation", "place", "last", "fault", "code", F.shiftright("place", 33).alias("part")), f"{folder}/codes")

    divided = coded.where(F.shiftright("conversation", 33) != F.shiftright("last", 33))
    carried_over = divided.repartition("part").sortWithinPartitions("place").mapInArrow(_carry, "conversation long, part long, costs array<int>, states array<int>")
    borders = carried_over.groupBy("conversation").applyInArrow(_borders, "conversation long, part long, after int, state int")
    bordered = coded.join(borders, ["conversation", "part"], "left").fillna({"after": 0, "state": 0})
    walked = bordered.repartition("part").sortWithinPartitions("place").mapInArrow(_walk, "place long, edits string, roles string")
    repaired = F.transform(
        F.filter(F.split("edits", ""), lambda e: e.isin(INSERT, KEEP, REROLE)),
        lambda e, i: F.struct(
            F.when(e == KEEP, F.col("role")).when(F.substr("roles", i + 1, F.lit(1)) == "u", "user").otherwise("assistant").alias("role"),
            F.when(e == INSERT, "").otherwise(F.coalesce("text", F.lit(""))).alias("text"),
        ),
    )
    edited = placed.join(coded.select("conversation", "place", "fault"), "place").join(walked, "place").withColumn("repaired", repaired)
    return edited.select("conv_id", "turn", "role", "text", "conversation", "place", "fault", "edits", "repaired")


def repaired_turns(edits: DataFrame) -> DataFrame:
    """The turns after repair, ``conv_id, place, nth, role, text``; ``place`` and ``nth`` give their order."""
    return edits.select("conv_id", "place", F.posexplode("repaired").alias("nth", "turn")).select("conv_id", "place", "nth", "turn.role", "turn.text")


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation: what was wrong, what its repair costs, and a digest of the result.

    ``gaps`` counts turn numbers missing between the first and last, ``illegal`` neighbouring turns
    whose roles cannot follow each other. ``audit`` has all edits in order; ``repaired_sha256`` is
    taken over the repaired turns, each as ``role:text``, joined by line ends. The turns are read one after the
    other, so only the audit of one conversation is held.
    """
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    rows = edits.select(
        "conv_id", "conversation", F.lit(0).alias("part"), "place", "turn", F.coalesce(F.left("role", F.lit(1)), F.lit("")).alias("role"), "fault", "edits",
        F.when(F.size("repaired") > 0, F.array_join(lines, "\n")).alias("lines"),
    )
    kind = edits.schema["conv_id"].dataType.simpleString()
    return (
        rows.repartition("conversation").sortWithinPartitions("place").drop("place")
        .mapInArrow(_report, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    )


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows of one conversation, added up as they come."""
    report = None
    for batch in batches:
        done = []
        for row in zip(*(batch.column(c).to_pylist() for c in ("conversation", "conv_id", "turn", "role", "fault", "edits", "lines"))):
            if report is None or report.conversation != row[0]:
                done += [report] if report else []
                report = _Report(*row[:2])
            report.add(*row[2:])
        if done:
            yield _reported(done, batch.schema.field("conv_id").type)
    if report:
        yield _reported([report], batch.schema.field("conv_id").type)


def _reported(reports: list[_Report], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*(r.row() for r in reports)))
    return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:7]), *(pa.array(c, pa.string()) for c in columns[7:])], _REPORTED)


_REPORTED = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


class _Report:
    def __init__(self, conversation: int, conv_id: object):
        self.conversation, self.conv_id = conversation, conv_id
        self.faults, self.illegal, self.cost = [0, 0, 0, 0], 0, 0
        self.turn, self.gaps, self.role = None, 0, None
        self.audit, self.digest, self.lines = [], hashlib.sha256(), False

    def add(self, turn: int | None, role: str, fault: int, edits: str, lines: str | None) -> None:
        if turn is not None:
            # Turns come in order, so every step of more than one leaves a gap.
            self.gaps += max(0, turn - self.turn - 1) if self.turn is not None else 0
            self.turn = turn
        self.illegal += self.role is not None and self.role + role not in ("su", "ua", "au")
        self.role = role
        self.faults[fault] += 1
        self.cost += sum(map(PRICES.get, edits)) + TRUNCATED_PRICE * (fault == TRUNCATED and DELETE not in edits)
        self.audit.append(edits)
        if lines is not None:
            self.digest.update((("\n" if self.lines else "") + lines).encode())
            self.lines = True

    def row(self) -> tuple:
        return self.conv_id, self.gaps, *self.faults[1:], self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()
