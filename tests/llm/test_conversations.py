"""Conversation repair against a search through all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from spokehouse.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
FORM = re.compile(r"(s?(ua)+)?")
Turn = tuple[int | None, str | None, str | None]


def _plain(turns: list[Turn]) -> dict:
    """All edits in order of (cost, letters), cheapest first, until the roles fit the form."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
    faults, seen = [], set()
    for _, role, text in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen \
            else "truncated" if visible[-1] not in ".!?" else ""
        faults.append(fault)
        seen.add((role, text))
    heap, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, place, made = heapq.heappop(heap)
        roles = "".join(r[:1] or "?" for r, _ in made)
        if place == len(turns) and FORM.fullmatch(roles):
            break
        # what was made so far only matters by these
        state = (place, roles[:1], len(roles) % 2, roles[-1:])
        if state in done or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        done.add(state)
        for role in ("assistant", "user"):
            heapq.heappush(heap, (cost + 5, audit + "I", place, (*made, (role, ""))))
        if place < len(turns):
            _, role, text = turns[place]
            heapq.heappush(heap, (cost + 2, audit + "D", place + 1, made))
            if faults[place] in ("", "truncated"):
                more = 5 if faults[place] else 0
                heapq.heappush(heap, (cost + more, audit + "K", place + 1, (*made, (role, text))))
                for new in ("assistant", "user"):
                    heapq.heappush(heap, (cost + 1 + more, audit + "R", place + 1, (*made, (new, text))))
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [r[:1] for _, r, _ in turns]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
            "cost": cost, "audit": audit, "turns": made,
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{x}" for r, x in made).encode()).hexdigest()}


def _conversations(count: int) -> dict[int | None, list[Turn]]:
    r = random.Random(7)
    texts = ["Yes.", "No!", "Why?", "I thi", "", " \t", None, "Sure. \n", "héé."]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None, "User"]
    made = {i: [(r.choice([None, *range(6)]), r.choice(roles), r.choice(texts)) for _ in range(r.randint(1, 7))]
            for i in range(count)}
    made[count] = [(i, "user" if i % 2 else "assistant", f"{i}.") for i in range(60)]
    made[None] = [(0, "user", "Hi."), (0, "user", "Hi.")]
    return made


def test_repairs_match_a_search_through_all_edits(spark):
    made = _conversations(400)
    rows = [(c, *turn, "own") for c, turns in made.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r["conv_id"]: r.asDict() for r in conversations.find_repairs(turns).collect()}
    want = {c: _plain(t) for c, t in made.items()}
    assert found.keys() == want.keys()
    for c, row in found.items():
        assert {k: v for k, v in row.items() if k != "conv_id"} == {k: v for k, v in want[c].items() if k != "turns"}, made[c]

    repaired: dict = {c: [] for c in made}
    applied = conversations.apply_repairs(turns, conversations.find_repairs(turns))
    for row in sorted(applied.collect(), key=lambda r: r["turn"]):
        assert row["turn"] == len(repaired[row["conv_id"]])
        repaired[row["conv_id"]].append((row["role"], row["text"]))
    assert repaired == {c: list(w["turns"]) for c, w in want.items()}


def test_long_conversations_and_empty_tables(spark):
    repair = conversations.Repair()
    for i in range(20_001):
        repair.read(i * 2, "user" if i % 2 else "assistant", f"{i}.", False)
    result = repair.finish()
    assert result["cost"] == 2 and result["audit"] == "D" + "K" * 20_000 and result["gaps"] == 20_000
    assert conversations.find_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
