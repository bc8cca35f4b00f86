"""Conversation repair against an exhaustive search over edits, and on odd rows.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from featurelake.llm import repair

TURNS = "conv_id long, turn long, role string, text string, phase string, digest int"


def plain_search(codes: str, start: str = "^", ends: tuple[str, ...] = ("^", "a")) -> tuple[int, str] | None:
    """Relax every edge until no label changes."""
    labels = {(0, start): (0, "")}
    changed = True
    while changed:
        changed = False
        for (i, q), (cost, edits) in list(labels.items()):
            after = {"^": "su", "s": "u", "u": "a", "a": "u"}[q]
            steps = [("I", i, r, 2) for r in after if r != "s"]
            if i < len(codes):
                steps.append(("D", i + 1, q, 3))
                if codes[i] != "-":
                    late = int(codes[i].isupper())
                    steps += [("R", i + 1, r, 2 + late) for r in after if r != "s"]
                    steps += [("K", i + 1, codes[i].lower(), late)] if codes[i].lower() in after else []
            for edit, j, r, price in steps:
                label = (cost + price, edits + edit)
                if (j, r) not in labels or label < labels[j, r]:
                    labels[j, r], changed = label, True
    return min((labels[len(codes), q] for q in ends if (len(codes), q) in labels), default=None)


def test_edits_equal_a_plain_search():
    rnd = random.Random(1)
    for _ in range(1500):
        codes = "".join(rnd.choice("uasxUASX--ua") for _ in range(rnd.randrange(9)))
        assert repair.cheapest_edits(codes) == plain_search(codes), codes
        start, end = rnd.choice("^sua"), rnd.choice("^sua")
        assert repair.cheapest_edits(codes, start, (end,)) == plain_search(codes, start, (end,)), (codes, start, end)


def test_blocks_change_nothing(monkeypatch):
    rnd = random.Random(2)
    monkeypatch.setattr(repair, "BLOCK_TURNS", 4)
    for _ in range(300):
        codes = "".join(rnd.choice("uasxUA-ua") for _ in range(rnd.randrange(30)))
        assert repair.conversation_edits(codes) == plain_search(codes), codes


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi."),
            (2, 0, "assistant", "Cut off"), (2, 3, "user", "Why?"), (2, 3, "user", "Why?"), (2, 4, "user", " \n"),
            (3, None, "user", "No number."), (3, None, None, None), (3, 5, "tool", "x" * 2_000_000 + "."),
            (None, 1, "user", "Nobody's."), (4, 1, "", "")]
    return spark.createDataFrame([(*r, "p", 1) for r in rows], TURNS).repartition(3)


def test_report_on_odd_rows(spark, turns):
    ids = spark.createDataFrame([(1,), (9,), (None,), (9,)], "conv_id long")
    got = {r.conv_id: r.asDict() for r in repair.repair_report(turns, ids).collect()}
    assert sorted(got) == [1, 2, 3, 4, 9]
    assert got[1]["audit"] == "KKK" and got[1]["cost"] == 0 and got[1]["illegal"] == 0
    assert got[1]["repaired_sha256"] == hashlib.sha256(b"system:Be brief.\nuser:Hello.\nassistant:Hi.").hexdigest()
    assert [got[2][c] for c in ("n_turns", "gaps", "blank", "duplicate", "truncated", "illegal")] == [4, 2, 1, 1, 1, 2]
    assert (got[2]["cost"], got[2]["audit"]) == plain_search("Au--")
    assert (got[3]["gaps"], got[3]["blank"], got[3]["audit"]) == (0, 1, "DKR")
    assert (got[4]["audit"], got[4]["repaired_sha256"]) == ("D", hashlib.sha256(b"").hexdigest())
    assert got[9]["audit"] == "" and got[9]["cost"] == got[9]["gaps"] == got[9]["n_turns"] == 0


def test_repaired_turns_are_well_formed_and_match_the_report(turns):
    kept, audits = {}, {}
    for r in repair.repaired_turns(turns).orderBy("conv_id", "place").collect():
        audits[r.conv_id] = audits.get(r.conv_id, "") + r.edit
        if r.edit != "D":
            kept.setdefault(r.conv_id, []).append((r.role, r.text))
    for r in repair.repair_report(turns).collect():
        rows = kept.get(r.conv_id, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in rows))
        assert audits[r.conv_id] == r.audit
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in rows).encode()).hexdigest()


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert repair.repair_report(none).count() == repair.repaired_turns(none).count() == 0
