"""Repair of damaged conversations by a generalised LR parser that may edit its input.

A sound conversation has an optional system turn and then pairs of a user's and an
assistant's turn.  Turns are parsed by their role's first letter.  Where a turn
doesn't fit the grammar, or is faulty, the parser tries every edit at once: delete the
turn, give it another role, or insert an empty turn before it.  Its stacks share
their lower parts, and equal stacks are merged: only the one with the least
(cost, edits) stays.  So the work for each turn is bounded by the grammar, whatever
the length of a conversation.

The edits of a conversation are written as one letter each, in order: K keep,
R rerole, D delete, I insert.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.workers import batch, map_batches

# The first rule's left side is what a whole conversation must become.
GRAMMAR = (("C", "P"), ("C", "sP"), ("P", "Pua"), ("P", "ua"))
ROLES = {"a": "assistant", "u": "user"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
LEGAL_NEIGHBOURS = frozenset(("su", "ua", "au"))
_SPACE = " \t\n\v\f\r"
# Edits are kept as text up to this length and then linked, so that long conversations aren't copied for every turn.
_PIECE = 4_096

_FOUND = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.large_string()),
    ("repaired_sha256", pa.string())])
_DDL = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired_sha256 string")

# LR automaton ------------------------------------------------------------------------------
# A state is a set of (rule, place in it).  A stack is a pair of its top state and the stack below.


def _closure(items: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
    items, fresh = set(items), list(items)
    while fresh:
        rule, place = fresh.pop()
        wanted = GRAMMAR[rule][1][place:place + 1]
        new = {(i, 0) for i, (left, _) in enumerate(GRAMMAR) if left == wanted} - items
        items |= new
        fresh += new
    return frozenset(items)


START = (_closure({(i, 0) for i, (left, _) in enumerate(GRAMMAR) if left == GRAMMAR[0][0]}), None)


def _push(stack: tuple, symbol: str) -> tuple | None:
    moved = {(rule, place + 1) for rule, place in stack[0] if GRAMMAR[rule][1][place:place + 1] == symbol}
    return (_closure(moved), stack) if moved else None


def _finished(stack: tuple) -> list[tuple[str, str]]:
    """The rules that are complete at this stack's top."""
    return [GRAMMAR[rule] for rule, place in stack[0] if place == len(GRAMMAR[rule][1])]


@lru_cache(maxsize=None)
def shift(stack: tuple, symbol: str) -> tuple[tuple, ...]:
    """All stacks after reading one more symbol and applying the rules that it may complete."""
    first = _push(stack, symbol)
    stacks = [first] if first else []
    for top in stacks:
        for left, right in _finished(top):
            below = top
            for _ in right:
                below = below[1]
            reduced = _push(below, left)
            if reduced:
                stacks.append(reduced)
    return tuple(s for s in stacks if accepts(s) or any(place < len(GRAMMAR[rule][1]) for rule, place in s[0]))


def accepts(stack: tuple) -> bool:
    """May the conversation end here?  An empty one may."""
    return stack == START or any(left == GRAMMAR[0][0] for left, _ in _finished(stack))


@lru_cache(maxsize=None)
def insertions(stack: tuple) -> tuple[tuple[str, tuple], ...]:
    """The inserted roles that lead to other stacks, as few as possible for each."""
    found, fresh = {stack: ""}, [stack]
    while fresh:
        fresh = [new for old in fresh for role in ROLES for new in shift(old, role)
                 if new not in found and found.setdefault(new, found[old] + role)]
    return tuple((roles, new) for new, roles in found.items())


@lru_cache(maxsize=None)
def edits(stack: tuple, initial: str, deleted: bool) -> tuple[tuple[int, str, str, tuple], ...]:
    """What may happen to the next turn: (cost, edit letters, roles of the turns that result, stack after it).

    Inserting before a deleted turn is the same as inserting after it, which comes first in order.
    """
    moves = [(DELETE, "D", "", stack)]
    if not deleted:
        for roles, ready in insertions(stack):
            before = INSERT * len(roles), "I" * len(roles)
            moves += [(before[0], before[1] + "K", roles + "=", new) for new in shift(ready, initial)]
            moves += [(before[0] + REROLE, before[1] + "R", roles + role, new) for role in ROLES if role != initial
                      for new in shift(ready, role)]
    return tuple(moves)


# One conversation --------------------------------------------------------------------------

@dataclass(slots=True)
class _Top:
    """The cheapest way to one stack.  ``rank`` orders the edits of all tops before the present turn."""

    cost: int
    rank: int
    audit: str
    earlier: tuple | None  # (text, earlier) of older edits
    digest: object | None  # running hash of the repaired turns; None before the first

    def with_turns(self, roles: str, role: str, text: str) -> object | None:
        """The hash with turns added; ``=`` stands for the turn's own role, and inserted turns have no text."""
        if not roles:
            return self.digest
        spelt = [f"{ROLES[r]}:" for r in roles[:-1]]
        spelt.append(f"{role if roles[-1] == '=' else ROLES[roles[-1]]}:{text}")
        digest = self.digest.copy() if self.digest else hashlib.sha256()
        digest.update((("\n" if self.digest else "") + "\n".join(spelt)).encode())
        return digest


class Repair:
    """Reads one conversation's turns in order and keeps what is needed to continue."""

    def __init__(self) -> None:
        self._tops = {START: _Top(0, 0, "", None, None)}
        self._last_initial: str | None = None
        self._first_turn = self._last_turn = None
        self._turns = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def read(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        if turn is not None and turn != self._last_turn:
            self._turns += 1
            self._first_turn = turn if self._first_turn is None else self._first_turn
            self._last_turn = turn
        initial = role[:1]
        self.illegal += self._last_initial is not None and self._last_initial + initial not in LEGAL_NEIGHBOURS
        self._last_initial = initial
        visible = text.rstrip(_SPACE)
        blank = not visible
        duplicate = not blank and seen
        truncated = not blank and not duplicate and visible[-1] not in ".!?"
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated

        best: dict[tuple, tuple] = {}
        for stack, top in self._tops.items():
            for cost, letters, roles, new in edits(stack, initial, blank or duplicate):
                total = top.cost + cost + (TRUNCATED if truncated and letters != "D" else 0)
                way = total, top.rank, letters, roles, top
                if new not in best or way[:3] < best[new][:3]:
                    best[new] = way
        order = {key: i for i, key in enumerate(sorted({(rank, letters) for _, rank, letters, _, _ in best.values()}))}
        self._tops = {}
        for new, (cost, rank, letters, roles, top) in best.items():
            audit, earlier = top.audit + letters, top.earlier
            if len(audit) > _PIECE:
                audit, earlier = "", (audit, earlier)
            self._tops[new] = _Top(cost, order[rank, letters], audit, earlier, top.with_turns(roles, role, text))

    def finish(self) -> dict[str, object]:
        """Counts, cost, edits and the hash of the repaired conversation."""
        ways = [(top.cost + INSERT * len(roles), top.rank, "I" * len(roles), roles, top)
                for stack, top in self._tops.items() for roles, end in insertions(stack) if accepts(end)]
        cost, _, letters, roles, top = min(ways, key=lambda way: way[:3])
        digest = top.with_turns(roles, "", "") or hashlib.sha256()
        pieces, earlier = [top.audit + letters], top.earlier
        while earlier:
            pieces.append(earlier[0])
            earlier = earlier[1]
        gaps = self._last_turn - self._first_turn + 1 - self._turns if self._turns else 0
        return {"gaps": gaps, "blank": self.blank, "duplicate": self.duplicate, "truncated": self.truncated,
                "illegal": self.illegal, "cost": cost, "audit": "".join(reversed(pieces)),
                "repaired_sha256": digest.hexdigest()}


# Tables --------------------------------------------------------------------------------------

def _ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and whether the same turn came earlier; in order, each conversation in one part.

    Everything rests on one shuffle.  Sorting may spill, and nobody holds a conversation in memory.
    """
    clean = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return clean.repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1) \
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "seen")


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, repair, done = None, None, []

    def flush() -> pa.RecordBatch:
        columns = {name: [row[name] for row in done] for name in _FOUND.names}
        done.clear()
        return batch(_FOUND, **columns)

    for rows in batches:
        for conv_id, *turn in zip(*(c.to_pylist() for c in rows.columns), strict=True):
            if repair is None or conv_id != current:
                if repair:
                    done.append({"conv_id": current, **repair.finish()})
                current, repair = conv_id, Repair()
            repair.read(*turn)
        if len(done) >= 1_000:
            yield flush()
    if repair:
        done.append({"conv_id": current, **repair.finish()})
    yield flush()


def find_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text): one row for each conv_id.

    - ``gaps``: missing numbers between the first and the last turn;
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault: nothing visible, role and text as in an
      earlier turn, last visible sign other than ``.``, ``!`` or ``?``;
    - ``illegal``: neighbouring turns whose roles can't follow each other;
    - ``cost`` and ``audit``: the cheapest edits and their letters.  Rerole costs 1, delete 2, insert 5, a truncated
      turn that stays 5; blank and duplicate turns must go.  Of equal costs the first letters in order win;
    - ``repaired_sha256``: hash of the repaired turns, ``role:text`` in lines.

    Turns follow their number, nulls first, and then role and text.  A null role or text counts as empty, a null
    conv_id as one conversation.  Other columns play no part, and an empty table gives no rows.
    """
    return map_batches(_ordered_turns(turns), _repair_batches, _DDL)


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, turn (numbered from 0), role, text and the edit that made them.

    ``repairs`` comes from ``find_repairs`` over the same turns.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text", "seen")
    numbered = _ordered_turns(turns).withColumn("_source", F.row_number().over(in_order)) \
        .select(F.col("conv_id").alias("_conv"), "_source", F.col("role").alias("_role"), "text")
    letters = repairs.select("conv_id", F.posexplode(F.split("audit", "")).alias("_place", "edit")).where("edit <> ''")
    before = Window.partitionBy("conv_id").orderBy("_place")
    placed = letters \
        .withColumn("_used", F.sum((F.col("edit") != "I").cast("int")).over(before)) \
        .withColumn("_left", (F.col("edit") != "D").cast("int")) \
        .withColumn("turn", F.sum("_left").over(before) - 1) \
        .withColumn("_total", F.sum("_left").over(Window.partitionBy("conv_id"))).where("_left = 1")
    # an odd number of turns begins with the system's
    by_place = F.when((F.col("turn") + F.col("_total")) % 2 == 0, ROLES["u"]).otherwise(ROLES["a"])
    source = F.when(F.col("edit") != "I", F.col("_used"))
    joined = placed.withColumn("_from", source).join(
        numbered, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_from") == F.col("_source")), "left")
    return joined.select("conv_id", "turn", F.when(F.col("edit") == "K", F.col("_role")).otherwise(by_place).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"), "edit")
