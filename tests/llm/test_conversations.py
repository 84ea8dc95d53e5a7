"""Repair of conversations that are made up for these tests."""

from __future__ import annotations

import heapq
import random

from triagelake.llm import conversations
from triagelake.llm.conversations import cheapest_edits, first_audit


def cheapest(initials, faults):
    """Cost and audit by trying edits in the order of their cost."""
    waiting, done = [(0, "", 0, "")], set()
    while waiting:
        cost, audit, i, last = heapq.heappop(waiting)
        if i == len(initials) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        due = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 2, audit + "I", i, due))
        if i < len(initials):
            heapq.heappush(waiting, (cost + 3, audit + "D", i + 1, last))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                heapq.heappush(waiting, (cost + 2 + extra, audit + "R", i + 1, due))
                if initials[i] == due or initials[i] == "s" and last == "":
                    heapq.heappush(waiting, (cost + extra, audit + "K", i + 1, initials[i]))


def test_audits_are_the_first_of_the_cheapest():
    r = random.Random(4)
    for _ in range(2_000):
        n = r.randrange(12)
        initials = [r.choice(["s", "u", "a", "u", "a", "x", ""]) for _ in range(n)]
        faults = [r.choice([None, None, None, "blank", "duplicate", "truncated"]) for _ in range(n)]
        cost, edits = cheapest_edits(initials, faults)
        assert (cost, first_audit(edits)) == cheapest(initials, faults)


def test_repaired_turns_and_report(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "Cut"),
            (2, None, None, None), (2, 3, "tool", "Result!\n"), (None, 0, "system", "Rules."), (3, 0, "system", "Alone.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as part", "'x' as fault")
    fixed = sorted(((r.conv_id or 0, r.place, r.edit, r.role, r.text) for r in conversations.repair(turns).collect()))
    assert fixed == [(1, 0, "K", "user", "Hi."), (1, 1, "K", "assistant", "Hello.")]
    got = {r.conv_id: tuple(r)[1:8] for r in conversations.report(turns).collect()}
    assert got == {1: (2, 0, 1, 1, 1, 6, "KKDD"), 2: (0, 1, 0, 0, 1, 6, "DD"), None: (0, 0, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 0, 3, "D")}
    assert conversations.report(turns.limit(0)).count() == 0


def test_a_long_conversation(spark):
    turns = spark.range(60_000).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    row = conversations.report(turns.where("turn != 30001")).first()
    assert (row.gaps, row.cost, len(row.audit)) == (1, 2, 60_000) and row.audit.count("K") == 59_999
