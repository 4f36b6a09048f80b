"""Repair of conversations whose turns were lost, emptied, repeated, cut short or given to the wrong speaker.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Each turn is kept, deleted or given the other
role, and empty turns may be put in; the cheapest such edits are searched by
iterative-deepening A*: depth first, in the order of the edits' letters, under
a cost bound that rises until a path ends well.  What a failed visit learned
about the cost still to come is remembered, so later rounds turn back early.

Turns are sorted over the whole table and cut into sections.  A conversation
of several sections is searched section by section, for each role that may
come before and after one, and the cheapest chain is then picked from these
costs.  So no task searches more than a section at a time, however long a
conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.session import saved, ship_package

SECTION_TURNS, SECTION_BYTES = 256, 1 << 22
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, CUT_COST = 2, 5, 1, 5
SOUND, CUT, BLANK, REPEATED = ".tbd"
#: The role before the next turn; at the start there is none.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
NEXT = (USER, USER, ASSISTANT, USER)
MAY_END = (START, ASSISTANT)
NEVER = 1 << 60
SPACE = " \t\n\v\f\r"

_SECTIONS = "conv_id long, section long, whole boolean, turns array<long>, faults string, roles array<string>, texts array<string>"
_PLAN = "section long, enter int, leave int"
_REPAIRED = ("conv_id long, section long, turns array<long>, faults string, roles array<string>, edits string, "
             "cost long, repaired array<struct<role: string, text: string>>")
AUDIT_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                "audit string, repaired_sha256 string")


class Turn(NamedTuple):
    """What the search knows of a turn: its role (0: an unknown one) and its fault."""

    role: int
    fault: str


def role_number(role: str) -> int:
    """Roles are told by their first letter, as written."""
    return {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(role[:1], 0)


class Search:
    """Cheapest edits of some turns up to their end with one of ``goals`` as the last role.

    ``least[i][role]`` is a proven lower bound for the edits from turn ``i`` on.
    ``at_end`` allows new turns behind the last one.
    """

    def __init__(self, turns: list[Turn], goals: tuple[int, ...], at_end: bool):
        self.turns, self.goals, self.at_end = turns, goals, at_end
        costs = [0, 0]
        for i in range(len(turns) - 1, -1, -1):
            own = DELETE_COST if turns[i].fault != SOUND else REROLE_COST if not turns[i].role else 0
            alike = turns[i] == turns[i + 1] if i + 1 < len(turns) else False
            pair = REROLE_COST if alike and turns[i].fault == SOUND else 0  # two equal roles in a row need an edit
            costs.append(max(own + costs[-1], pair + costs[-2]))
        self.least = [[c] * 4 for c in reversed(costs[1:])]
        if max(goals) <= SYSTEM:  # no way back to these, so all turns go but for a first system turn
            rest = [DELETE_COST * n for n in range(len(turns), -1, -1)]
            self.least = [[max(0, r - DELETE_COST), r, NEVER, NEVER] if SYSTEM in goals else [r, NEVER, NEVER, NEVER]
                          for r in rest]

    def steps(self, i: int, last: int) -> Iterator[tuple[str, int, int, int]]:
        """The edits possible before or at turn ``i``, by letter: edit, cost, next turn, last role."""
        if i < len(self.turns):
            role, fault = self.turns[i]
            yield DELETE, DELETE_COST, i + 1, last
            yield INSERT, INSERT_COST, i, NEXT[last]
            if fault in (SOUND, CUT):
                cut = CUT_COST if fault == CUT else 0
                if role == NEXT[last] or (role == SYSTEM and last == START):
                    yield KEEP, cut, i + 1, role
                yield REROLE, cut + REROLE_COST, i + 1, NEXT[last]
        elif self.at_end:
            yield INSERT, INSERT_COST, i, NEXT[last]

    def visit(self, i: int, last: int, budget: int, path: list[str]) -> bool:
        """Extend ``path`` to a goal within ``budget``, or learn what it takes at least."""
        if i == len(self.turns) and last in self.goals:
            return True
        least = NEVER
        for edit, cost, j, role in self.steps(i, last):
            if cost + self.least[j][role] <= budget:
                path.append(edit)
                if self.visit(j, role, budget - cost, path):
                    return True
                path.pop()
            least = min(least, cost + self.least[j][role])
        self.least[i][last] = max(least, self.least[i][last])
        return False

    def run(self, last: int) -> tuple[int, str] | None:
        """Least cost and its first edits by letter; ``None`` if no goal can be reached from ``last``."""
        top = DELETE_COST * len(self.turns) + 2 * INSERT_COST
        bound = self.least[0][last]
        while bound <= top:
            path: list[str] = []
            if self.visit(0, last, bound, path):
                return bound, "".join(path)
            bound = max(bound + 1, self.least[0][last])
        return None


def cheapest(turns: list[Turn], enter: int = START, leave: int | None = None) -> tuple[int, str] | None:
    """Edits that lead from the role ``enter`` to ``leave``, or by default to a sound end."""
    return Search(turns, MAY_END if leave is None else (leave,), leave is None).run(enter)


def repaired(edits: str, last: int, roles: list[str], texts: list[str]) -> list[dict[str, str]]:
    """The turns that ``edits`` leave."""
    out, i = [], 0
    for edit in edits:
        if edit in (INSERT, REROLE):
            last = NEXT[last]
            out.append({"role": ROLES[last], "text": "" if edit == INSERT else texts[i]})
        elif edit == KEEP:
            last = role_number(roles[i])
            out.append({"role": roles[i], "text": texts[i]})
        i += edit != INSERT
    return out


def _table(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches; a few hundred become Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 256).columns))


def _arrow(spark, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(spark.createDataFrame([], ddl).schema)


def _parts(rows: Iterator[tuple], section_turns: int) -> Iterator[tuple[list, str, list, list]]:
    """The turns of one conversation, judged and cut: their numbers, faults, roles and texts."""
    part, size, before = [], 0, None
    for _, turn, role, same, text, repeated in rows:
        if len(part) == section_turns or size > SECTION_BYTES:
            numbers, faults, *rest = map(list, zip(*part))
            yield numbers, "".join(faults), *rest
            part, size = [], 0
        end = text.rstrip(SPACE)[-1:]
        fault = (BLANK if not end else REPEATED if repeated or (turn, same) == before
                 else SOUND if end in ".!?" else CUT)
        part.append((turn, fault, role, text))
        before, size = (turn, same), size + len(text)
    numbers, faults, *rest = map(list, zip(*part))
    yield numbers, "".join(faults), *rest


def cut_sections(turns: DataFrame, section_turns: int) -> DataFrame:
    """The turns in order, with their faults, in sections of bounded size, one row for each."""
    spark = turns.sparkSession
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = rows.withColumn("same", F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")))
    first = (rows.groupBy(F.col("conv_id").alias("_conv"), F.col("same").alias("_same"))
             .agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    marked = rows.join(first, rows.conv_id.eqNullSafe(first._conv) & (rows.same == first._same), "left").select(
        "conv_id", "turn", "role", "same", "text",
        F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("repeated"))
    order = ("conv_id", "turn", "role", "same")
    schema = _arrow(spark, _SECTIONS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = TaskContext.get().partitionId() << 32, None
        for at, (conv, own) in enumerate(groupby(_values(batches), key=lambda r: r[0])):
            parts = _parts(own, section_turns)
            part, whole = next(parts), at > 0
            while part:
                if waiting:
                    yield _table([waiting], schema)
                following = next(parts, None)
                whole = whole and following is None
                waiting = (conv, number, whole, *part)
                number, part = number + 1, following
        if waiting:  # like the first one, the last conversation may lie in another task too
            yield _table([(*waiting[:2], False, *waiting[3:])], schema)

    return saved(marked.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, _SECTIONS), "turns")


def _plan(sections: DataFrame) -> DataFrame:
    """For sections that may not be a whole conversation: the roles to come from and to lead to."""
    narrow = sections.filter(~F.col("whole")).select("conv_id", "section", "roles", "faults")

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, section, roles, faults in _values(batches):
            turns = [Turn(role_number(r), f) for r, f in zip(roles, faults)]
            searches = [Search(turns, (leave,), False) for leave in range(4)]
            ways = [[s.run(enter) for s in searches] for enter in range(4)]
            ends = [cheapest(turns, enter) for enter in range(4)]
            costs = [w[0] if w else None for row in ways for w in row]
            order = [leave for row in ways for leave in sorted(range(4), key=lambda x: row[x][1] if row[x] else "~")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv], pa.int64()), pa.array([section], pa.int64()), pa.array([costs], pa.list_(pa.int64())),
                 pa.array([order], pa.list_(pa.int32())), pa.array([[e[0] for e in ends]], pa.list_(pa.int64()))],
                ["conv_id", "section", "costs", "order", "ends"])

    def chain(group: pa.Table) -> pa.Table:
        parts = sorted(zip(*(group[c].to_pylist() for c in ("section", "costs", "order", "ends"))))
        still = [parts[-1][3]]  # the least cost from each role on, section by section from the last
        for _, costs, _, _ in reversed(parts[:-1]):
            still.append([min((c + still[-1][x] for x, c in enumerate(costs[4 * e:4 * e + 4]) if c is not None),
                              default=NEVER) for e in range(4)])
        still.reverse()
        enter, out = START, []
        for i, (section, costs, order, _) in enumerate(parts[:-1]):
            leave = next(x for x in order[4 * enter:4 * enter + 4] if costs[4 * enter + x] is not None
                         and costs[4 * enter + x] + still[i + 1][x] == still[i][enter])
            out.append((section, enter, leave))
            enter = leave
        out.append((parts[-1][0], enter, None))
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int32(), pa.int32()))],
                        names=["section", "enter", "leave"])

    crossings = narrow.mapInArrow(cross, "conv_id long, section long, costs array<long>, `order` array<int>, ends array<long>")
    return crossings.groupBy("conv_id").applyInArrow(chain, _PLAN)


def repair_conversations(turns: DataFrame, section_turns: int = SECTION_TURNS) -> DataFrame:
    """Repair all conversations of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per section of a conversation: ``section`` (rising within
    it), the ``turns``, ``faults`` and ``roles`` found there, the ``edits`` (D, I,
    K or R), their ``cost`` and the ``repaired`` turns.  A fault is b (blank), d
    (role and text came before), t (the text does not end a sentence) or ``.``.

    Turns without a number come first.  Rows of one turn are taken by role,
    then in the order of a hash; equal rows are repeats.  A null role or text is
    one space, rows without a ``conv_id`` make one conversation, and an empty
    table gives no rows.  Other columns are ignored.
    """
    spark = turns.sparkSession
    ship_package(spark)
    sections = cut_sections(turns, section_turns)
    plan = _plan(sections).withColumnRenamed("section", "_section")
    schema = _arrow(spark, _REPAIRED)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, section, numbers, faults, roles, texts, enter, leave in _values(batches):
            turns = [Turn(role_number(r), f) for r, f in zip(roles, faults)]
            cost, edits = cheapest(turns, enter, leave)
            yield _table([(conv, section, numbers, faults, roles, edits, cost, repaired(edits, enter, roles, texts))], schema)

    return (sections.join(plan, F.col("section") == F.col("_section"), "left")
            .select("conv_id", "section", "turns", "faults", "roles", "texts", F.coalesce("enter", F.lit(START)), "leave")
            .mapInArrow(repair, _REPAIRED))


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """The repaired conversations as turns: ``conv_id``, ``section``, ``place`` in it, ``role`` and ``text``."""
    return (repairs.select("conv_id", "section", F.posexplode("repaired").alias("place", "_turn"))
            .select("conv_id", "section", "place", "_turn.role", "_turn.text"))


def audit_repairs(repairs: DataFrame) -> DataFrame:
    """Per conversation: its faults, all edits in one string, their cost and a hash of the repaired text.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbours whose roles may not follow each other.  A hash has
    to read its text from first to last, so one task streams a conversation's
    sections; it holds one of them at a time.
    """
    schema = _arrow(repairs.sparkSession, AUDIT_SCHEMA)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, sections in groupby(_values(batches), key=lambda r: r[0]):
            digest, counts, edits, cost = hashlib.sha256(), dict.fromkeys((BLANK, REPEATED, CUT), 0), [], 0
            low = high = before = None
            distinct = illegal = 0
            joint = ""
            for _, _, numbers, faults, roles, own, price, kept in sections:
                for number in numbers:
                    if number is not None and number != high:
                        low, high, distinct = number if low is None else low, number, distinct + 1
                for fault in counts:
                    counts[fault] += faults.count(fault)
                for role in roles:
                    illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                    before = role[:1]
                for turn in kept:
                    digest.update(f"{joint}{turn['role']}:{turn['text']}".encode())
                    joint = "\n"
                edits.append(own)
                cost += price
            gaps = 0 if low is None else high - low + 1 - distinct
            yield _table([(conv, gaps, *counts.values(), illegal, cost, "".join(edits), digest.hexdigest())], schema)

    return (repairs.select("conv_id", "section", "turns", "faults", "roles", "edits", "cost", "repaired")
            .repartition("conv_id").sortWithinPartitions("conv_id", "section").mapInArrow(audit, AUDIT_SCHEMA))
