"""Repairing the structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  Turns are kept, given another role, deleted or inserted, each at a price.
Rows and what stands before them form a lattice; two searches by Dijkstra's method start at
its ends.  Once they meet, all crossings of equal cost are settled and the alphabetically
first edit string wins.

A conversation's turns stream through a task twice: first one letter for each turn, which
the search needs, then the texts.  So a long conversation is never held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.llm.tables import SPACE

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
ROLES = {"u": "user", "a": "assistant"}
START, ENDS = "^", ("^", "a")
NEXT = {"^": "su", "s": "u", "u": "a", "a": "u"}  # initials that may follow an initial
BLOCK_TURNS = 512

REPORT = ("conv_id long, n_turns long, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string, repaired_sha256 string")
TURNS = "conv_id long, place long, edit string, role string, text string"


def _steps(code: str, before: str) -> list[tuple[str, str, int]]:
    """``(edit, initial afterwards, cost)`` for a turn's code.

    The code is ``-`` if the turn must go, else its role's initial, ``x`` for any that no
    role has; a capital means a truncated text.
    """
    steps = [(DELETE, before, COST[DELETE])]
    if code != "-":
        extra = TRUNCATED_COST if code.isupper() else 0
        steps += [(KEEP, code.lower(), COST[KEEP] + extra)] if code.lower() in NEXT[before] else []
        steps += [(REROLE, role, COST[REROLE] + extra) for role in NEXT[before] if role in ROLES]
    return steps


@lru_cache(maxsize=50_000)
def cheapest_edits(codes: str, start: str = START, ends: tuple[str, ...] = ENDS) -> tuple[int, str] | None:
    """Least cost and, among edit strings of this cost, the alphabetically first; None if there is no way.

    Nodes are ``(turns read, last initial)``.  Edges never lead to fewer turns, and those
    without cost to more, so of equal costs the node nearest to its search's origin is settled
    first and its string is final.  Strings of one node and cost are never prefixes of each
    other, because a longer one would hold a further insertion, so the order survives joining.
    """
    size = len(codes)

    def onward(i: int, q: str) -> Iterator[tuple[str, tuple[int, str], int]]:
        yield from ((INSERT, (i, r), COST[INSERT]) for r in NEXT[q] if r in ROLES)
        if i < size:
            yield from ((edit, (i + 1, r), cost) for edit, r, cost in _steps(codes[i], q))

    def backward(i: int, q: str) -> Iterator[tuple[str, tuple[int, str], int]]:
        for p in NEXT:
            if q in ROLES and q in NEXT[p]:
                yield INSERT, (i, p), COST[INSERT]
            if i:
                yield from ((edit, (i - 1, p), cost) for edit, r, cost in _steps(codes[i - 1], p) if r == q)

    forward, reverse = {(0, start): (0, "")}, {(size, q): (0, "") for q in ends}
    heaps = [[(0, 0, (0, start))], [(0, 0, (size, q)) for q in ends]]
    done: list[set] = [set(), set()]
    labels, best = (forward, reverse), min((0 for q in ends if (size, q) == (0, start)), default=None)
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        _, _, node = heappop(heaps[side])
        if node in done[side]:
            continue
        done[side].add(node)
        cost, edits = labels[side][node]
        for edit, other, price in (onward, backward)[side](*node):
            label = (cost + price, edit + edits if side else edits + edit)
            if other not in labels[side] or label < labels[side][other]:
                labels[side][other] = label
                heappush(heaps[side], (label[0], size - other[0] if side else other[0], other))
            if other in labels[1 - side]:
                total = labels[side][other][0] + labels[1 - side][other][0]
                best = total if best is None else min(best, total)
    crossings = ((forward[n][0] + reverse[n][0], forward[n][1] + reverse[n][1]) for n in forward.keys() & reverse.keys())
    return min(crossings, default=None)


def conversation_edits(codes: str) -> tuple[int, str]:
    """:func:`cheapest_edits` for a conversation of any length.

    Long ones are searched in blocks, from each initial to each.  Neighbouring blocks are
    then joined in pairs, so the work stays near linear.
    """
    if len(codes) <= BLOCK_TURNS:
        return cheapest_edits(codes)
    tables = [{(p, q): cheapest_edits(codes[i:i + BLOCK_TURNS], p, (q,)) for p in NEXT for q in NEXT}
              for i in range(0, len(codes), BLOCK_TURNS)]

    def joined(left: dict, right: dict) -> dict:
        return {(p, q): min(((left[p, m][0] + right[m, q][0], left[p, m][1] + right[m, q][1])
                             for m in NEXT if left[p, m] and right[m, q]), default=None) for p in NEXT for q in NEXT}

    while len(tables) > 1:
        tables = [joined(*tables[i:i + 2]) if i + 1 < len(tables) else tables[i] for i in range(0, len(tables), 2)]
    return min(tables[0][START, q] for q in ENDS if tables[0][START, q])


class _Conversation:
    """What a task remembers of the conversation it reads: a letter and a digest for each turn."""

    def __init__(self, conv_id: int):
        self.conv_id, self.codes, self.seen, self.initials = conv_id, [], set(), "^"
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first_turn = self.last_turn = None
        self.distinct_turns, self.edits, self.rest, self.place = 0, None, None, 0

    def note(self, turn: int | None, initial: str, fault: str, digest: bytes) -> None:
        """Take in a turn without its text."""
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.distinct_turns = turn, self.distinct_turns + 1
        if fault != "blank" and digest in self.seen:
            fault = "duplicate"
        self.seen.add(digest)
        if fault:
            self.counts[fault] += 1
        if self.codes and self.initials + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initials = initial
        known = initial if initial in ("s", "u", "a") else "x"
        self.codes.append("-" if fault in ("blank", "duplicate") else known.upper() if fault else known)

    def solve(self) -> None:
        self.edits = conversation_edits("".join(self.codes))
        self.rest, self.before = iter(self.edits[1]), START

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        """Edits up to the next one that takes a turn of the conversation, which stays in ``self.edit``."""
        for self.edit in self.rest:
            if self.edit != INSERT:
                return
            self.before = "a" if self.before == "u" else "u"
            yield INSERT, ROLES[self.before], ""

    def repaired(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """``(edit, role, text)`` of the next turn and of those inserted before it."""
        yield from self.inserted()
        if self.edit == REROLE:
            self.before = "a" if self.before == "u" else "u"
            role = ROLES[self.before]
        elif self.edit == KEEP:
            self.before = role[:1]
        yield self.edit, role, text

    def report(self, sha256: str) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.distinct_turns if self.distinct_turns else 0
        return (self.conv_id, len(self.codes), gaps, *self.counts.values(), *self.edits, sha256)


def _fault(text: Column) -> Column:
    """``blank``, ``truncated`` or nothing, by the text alone."""
    return (F.when(~text.rlike(f"[^{SPACE}]"), "blank")
            .when(~text.rlike(rf"[.!?][{SPACE}]*\z"), "truncated").otherwise(""))


def _twice_in_order(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation's turns in one task and in order: first without texts, then with them.

    ``phase`` is 0 for rows that only name a conversation, 1 for turns and 2 for texts.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = (rows.withColumn("digest", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))))
            .withColumn("phase", F.explode(F.array(F.lit(1), F.lit(2))))
            .withColumn("fault", F.when(F.col("phase") == 1, _fault(F.col("text"))))
            .withColumn("text", F.when(F.col("phase") == 2, F.col("text"))))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(0).alias("phase"))
        rows = rows.unionByName(named.distinct(), allowMissingColumns=True)
    order = ["conv_id", "phase", "turn", "role", "digest"]
    return rows.select(*order, "fault", "text").repartition("conv_id").sortWithinPartitions(*order)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, Iterator[tuple[str, str, str]]]]:
    """Each conversation of a task with an iterator over its repaired turns, to be used up before the next one."""
    rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(batch.num_columns))))
    ahead = next(rows, None)
    while ahead is not None:
        current = _Conversation(ahead[0])
        while ahead is not None and ahead[0] == current.conv_id and ahead[1] < 2:
            if ahead[1] == 1:
                current.note(ahead[2], ahead[3][:1], ahead[5], ahead[4])
            ahead = next(rows, None)
        current.solve()

        def repaired() -> Iterator[tuple[str, str, str]]:
            nonlocal ahead
            while ahead is not None and ahead[0] == current.conv_id:
                yield from current.repaired(ahead[3], ahead[6])
                ahead = next(rows, None)
            yield from current.inserted()

        yield current, repaired()


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit in order: ``conv_id, place, edit, role, text``; deleted turns are listed with edit D.

    Turns are ordered by ``turn``, null first, and of equal numbers by role and content.
    Null roles and texts count as empty, and a role that starts with none of s, u and a must
    change or go.  Repeated rows are duplicates; rows without ``conv_id`` belong to no
    conversation and are left out; no rows give none.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), *((c, pa.string()) for c in ("edit", "role", "text"))])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((c.conv_id, place, *edit) for c, edits in _conversations(batches)
                             for place, edit in enumerate(edits)), schema)

    return _twice_in_order(turns, None).mapInArrow(edited, TURNS)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation, with a digest of the repaired turns.

    Faults are turn numbers left out (``gaps``), ``blank``, ``duplicate`` and ``truncated``
    turns, each turn by its first fault, and ``illegal`` neighbours.  ``audit`` holds one
    letter for each edit.  ``repaired_sha256`` is taken over lines ``role:text``.  Ids of
    ``conversations`` without any turn have faults of 0 and an empty repair.  Odd rows are
    treated as in :func:`repaired_turns`.
    """
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in (
        "n_turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, edits in _conversations(batches):
            digest, between = hashlib.sha256(), b""
            for edit, role, text in edits:
                if edit != DELETE:
                    digest.update(between + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                    between = b"\n"
            yield conversation.report(digest.hexdigest())

    return _twice_in_order(turns, conversations).mapInArrow(lambda b: _batches(reports(b), schema), REPORT)
