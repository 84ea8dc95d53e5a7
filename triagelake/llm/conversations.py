"""Repair conversations that lost, repeated or garbled turns, by the cheapest edits.

A conversation should read: perhaps a system turn, then user and assistant in turn.  Each turn is
kept, given the due role or deleted, and turns without text are inserted.  Dynamic programming finds
the least cost from each place in the conversation; the edits that reach it form a graph.  Its edges
are ranked by the next 1, 2, 4, ... letters of their audit, the edits' initials, and the same doubled
pointers then read off the first of all cheapest audits in alphabetical order.

The turns of a conversation pass through one task twice: first without their texts, to choose the
edits, and then with them, one at a time.  So no task ever holds a conversation's texts, however
long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What each edit costs, and a turn that stays although it was cut off.
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
#: After nothing, a system turn, a user turn and an assistant turn: which initials may follow, and to what.
FOLLOWS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
DUE = [("user", 2), ("user", 2), ("assistant", 3), ("user", 2)]
COMPLETE = (0, 3)
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = " \t\n\x0b\x0c\r"


@dataclass
class Turns:
    """What the choice of edits needs to know of a conversation."""
    initials: list[str] = field(default_factory=list)
    faults: list[str | None] = field(default_factory=list)
    numbers: list[int] = field(default_factory=list)

    def gaps(self) -> int:
        """Turn numbers that are missing between the first and the last."""
        return self.numbers[-1] - self.numbers[0] + 1 - len(set(self.numbers)) if self.numbers else 0

    def illegal(self) -> int:
        """Neighbouring turns whose roles can't follow each other."""
        return sum(a + b not in ("su", "ua", "au") for a, b in zip(self.initials, self.initials[1:]))


def cheapest_edits(initials: list[str], faults: list[str | None]) -> tuple[int, list[tuple[int, str, int]]]:
    """The least cost, and each edit that can be part of a cheapest repair: from node, initial, to node.

    Node ``4 * i + s`` stands before turn ``i`` in state ``s``; the last four follow all turns.
    """
    least, edits = [0 if s in COMPLETE else 99 for s in range(4)], []
    for i in range(len(initials), -1, -1):
        ways: list[list[tuple[int, str, int]]] = [[] for _ in range(4)]
        if i == len(initials):
            own = least
        else:
            stays, extra = faults[i] not in (BLANK, DUPLICATE), CUT_OFF if faults[i] == TRUNCATED else 0
            for s in range(4):
                ways[s].append((DELETE + least[s], "D", 4 * i + 4 + s))
                if stays:
                    ways[s].append((REROLE + extra + least[DUE[s][1]], "R", 4 * i + 4 + DUE[s][1]))
                    if initials[i] in FOLLOWS[s]:
                        to = FOLLOWS[s][initials[i]]
                        ways[s].append((extra + least[to], "K", 4 * i + 4 + to))
            own = [min(w)[0] for w in ways]
        # an insertion leads to another state before the same turn; two in a row come back to where they began
        user, assistant = min(own[2], INSERT + own[3]), min(own[3], INSERT + own[2])
        least = [min(own[0], INSERT + user), min(own[1], INSERT + user), user, assistant]
        for s in range(4):
            ways[s].append((INSERT + least[DUE[s][1]], "I", 4 * i + DUE[s][1]))
            edits += [(4 * i + s, letter, to) for cost, letter, to in ways[s] if cost == least[s]]
    return least[0], edits


def first_audit(edits: list[tuple[int, str, int]]) -> str:
    """The letters of the alphabetically first path from node 0 through the edits.

    The edits out of a node have different letters, so the first letter tells which one is next.
    """
    if not edits:
        return ""
    source, target = (np.fromiter(map(itemgetter(k), edits), np.int64, len(edits)) for k in (0, 2))
    letter = np.append(np.frombuffer("".join(map(itemgetter(1), edits)).encode(), np.uint8), 0).astype(np.int64)
    end = len(edits)
    first = np.full(max(source.max(), target.max()) + 1, end)
    order = np.lexsort((-letter[:-1], source))
    first[source[order]] = order  # the last assignment wins: the least letter
    rank, pointer, pointers = letter, np.append(first[target], end), []
    while True:
        pointers.append(pointer)
        if (pointer == end).all():
            break
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
    starts = np.flatnonzero(source == 0)
    if not len(starts):
        return ""
    path = starts[rank[starts].argmin()][None]
    for pointer in pointers:
        path = np.concatenate([path, pointer[path]])
    return bytes(letter[path[path != end]].astype(np.uint8)).decode()


def repaired(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """The edit, role and text of each turn of the repaired conversation."""
    state = 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit == "K":
            state = FOLLOWS[state][role[:1]]
        else:
            role, state = DUE[state]
        yield edit, role, text


def _each_conversation(turns: DataFrame, schema: str, read: Callable) -> DataFrame:
    """Rows of ``schema`` that ``read`` makes of each conversation: its id, :class:`Turns`, and roles with texts in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    visible = F.rtrim(text, F.lit(SPACE))
    fault = F.when(visible == "", BLANK).when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    columns = [F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
               F.left(text, F.lit(64)).alias("start"), F.unhex(F.md5(F.concat_ws("\n", role, text))).alias("digest")]
    none: Callable[[str], Column] = lambda kind: F.lit(None).cast(kind)
    facts = turns.select(*columns, F.lit(0).alias("part"), fault.alias("fault"), none("string").alias("text"))
    whole = turns.select(*columns, F.lit(1).alias("part"), none("string").alias("fault"), text.alias("text"))
    ordered = facts.union(whole).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "start", "digest")

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
        for conversation, own in groupby(rows, itemgetter(0)):
            known, seen, first = Turns(), set(), []
            for row in own:
                _, turn, name, digest, part, found, _ = row
                if part:
                    first = [row]
                    break
                known.initials.append(name[:1])
                known.faults.append(found if found == BLANK else DUPLICATE if digest in seen else found)
                seen.add(digest)
                if turn is not None:
                    known.numbers.append(turn)
            del seen
            yield from read(conversation, known, ((r[2], r[6]) for r in chain(first, own)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(conversations(batches), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    from pyspark.sql.pandas.types import to_arrow_type
    fields = turns.sparkSession.createDataFrame([], schema).schema.fields
    names, types = [f.name for f in fields], [to_arrow_type(f.dataType) for f in fields]
    return ordered.select("conv_id", "turn", "role", "digest", "part", "fault", "text").mapInArrow(run, schema)


def repair(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` from 0, ``edit``, ``role`` and ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken by number, null first;
    equal numbers by role, then text.  Null texts count as empty.  A null or unknown role can't be kept.
    Turns with a null ``conv_id`` form one conversation.
    """
    def read(conversation, known: Turns, texts: Iterator) -> Iterator[tuple]:
        audit = first_audit(cheapest_edits(known.initials, known.faults)[1])
        for place, row in enumerate(repaired(audit, texts)):
            yield conversation, place, *row

    return _each_conversation(turns, "conv_id long, place long, edit string, role string, text string", read)


def report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of :func:`repair`, what its repair costs, and a digest of the result.

    ``gaps`` counts missing turn numbers, and ``illegal`` neighbours whose roles can't follow each
    other.  Turns count by their first fault: ``blank``, ``duplicate`` or ``truncated``, which is one
    without a final mark.  ``repaired_sha256`` covers the lines ``role:text`` of the repaired conversation.
    """
    def read(conversation, known: Turns, texts: Iterator) -> Iterator[tuple]:
        cost, edits = cheapest_edits(known.initials, known.faults)
        audit, digest, line_break = first_audit(edits), hashlib.sha256(), b""
        for _, role, text in repaired(audit, texts):
            digest.update(line_break + f"{role}:{text}".encode())
            line_break = b"\n"
        yield (conversation, known.gaps(), *(known.faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), known.illegal(), cost,
               audit, digest.hexdigest())

    return _each_conversation(turns, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                     "audit string, repaired_sha256 string", read)
