"""The prefix trie against a plain dictionary of prefixes.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from featurelake.llm import trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth int"


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple, tuple]:
    """``(conv_id, depth) -> (parent's conv_id, members, children, leaves, saved, digest of those that end there)``."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(set)
    for p in members:
        if p:
            children[p[:-1]].add(p)

    def below(p):
        yield p
        for child in children[p]:
            yield from below(child)

    out = {}
    for p, who in members.items():
        subtree = list(below(p))
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in subtree if q)
        digest = hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()
        out[who[0], len(p)] = (members[p[:-1]][0] if p else None, len(who), len(children[p]),
                               sum(not children[q] for q in subtree), saved, digest)
    return out


def made_up(seed: int, count: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations of few different turns; a third share their first four, and some have none."""
    rnd = random.Random(seed)
    said = [("user" if i % 2 else "assistant", "é" * i) for i in range(7)]
    hot = [said[1], said[2], said[3], said[4]]
    return {i * 3: (hot if i % 3 == 0 else []) + [rnd.choice(said) for _ in range(rnd.randrange(0, 7))] for i in range(count)}


def rows(conversations):
    return [(c, t, role, text, "n", 0) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("shards,count", [(1, 60), (4, 200), (23, 200), (40, 25)])
def test_nodes_equal_a_plain_trie(spark, shards, count):
    conversations = made_up(shards, count)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        got = trie.prefix_nodes(trie.turn_keys(spark.createDataFrame(rows(conversations), TURNS)), ids).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = plain_nodes(conversations)
    assert len(got) == len(want)
    for r in got:
        assert want[r.conv_id, r.depth] == (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)


def test_array_finds_every_path_and_stays_small():
    rnd = random.Random(9)
    paths = sorted({tuple(rnd.randrange(400) for _ in range(rnd.randrange(1, 9))) for _ in range(3000)}
                   | {(7, 7, i) for i in range(300)})
    lengths = np.array([len(p) for p in paths])
    starts, turns = np.r_[0, np.cumsum(lengths)[:-1]], np.array([t for p in paths for t in p])
    array = trie.DoubleArray(turns, starts, lengths)
    nodes = array.walk(turns, starts, lengths)
    assert len(set(nodes.tolist())) == len({p[:d] for p in paths for d in range(1, len(p) + 1)})
    assert len(array.base) < 4 * len(set(nodes.tolist()))


def test_odd_rows(spark):
    odd = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 1, "user", "lost"), (2, None, "", ""),
           (3, 5, "user", "x" * 1_000_000)]
    got = {(r.conv_id, r.depth): r for r in trie.prefix_nodes(
        trie.turn_keys(spark.createDataFrame([(*r, "n", 0) for r in odd], TURNS))).collect()}
    assert sorted(got) == [(1, 0), (1, 1), (1, 2), (1, 3), (3, 1)]
    assert got[1, 0].n_convs == 3 and got[1, 1].n_convs == 2 and got[1, 0].n_leaves == 2
    assert trie.prefix_nodes(trie.turn_keys(spark.createDataFrame([], TURNS))).count() == 0
