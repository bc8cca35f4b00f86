"""A prefix trie over conversations: what they share, and what caching shared turns would save.

Distinct paths of turns are sorted and dealt to shards by range, so a popular first turn
spreads over as many shards as it needs.  Each shard numbers its turns densely and packs its
part of the trie into a double array: the child of node ``s`` by turn ``c`` is
``t = BASE[s] + c`` if ``CHECK[t] = s``.  Only nodes on a shard's first or last path can
continue in a neighbour; their sums are merged, less what two neighbours both counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.llm.tables import stored

SHARD_TURNS = 500_000
ID_BLOCK = 65_536
FIRST_FIT_CELLS = 4096
NO_MEMBERS = hashlib.sha256(b"").hexdigest()

PARTS = pa.schema([
    *((c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
    ("ends_sha256", pa.string()), ("node", pa.binary()), ("parent", pa.binary()),
    ("shard", pa.int32()), ("side", pa.int32()), ("path", pa.list_(pa.binary())), ("path_chars", pa.list_(pa.int64()))])
PARTS_DDL = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
             "saved_tokens long, ends_sha256 string, node binary, parent binary, shard int, side int, path array<binary>, "
             "path_chars array<long>")
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_keys(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, key, chars``: a digest of each turn's role and text, null ones as empty, and the text's length."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("key"),
        F.char_length(text).cast("long").alias("chars"))


class DoubleArray:
    """BASE and CHECK over dense turn numbers, for paths given in sorted order."""

    def __init__(self, turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        size = len(turns) + 2
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.used = np.zeros(size, bool)
        self.used[0], self.lowest_free = True, 1
        node = np.zeros(len(starts), np.int64)
        for level in range(int(lengths.max(initial=0))):
            active = np.flatnonzero(lengths > level)
            parents, ids = node[active], turns[starts[active] + level]
            new = np.r_[True, (parents[1:] != parents[:-1]) | (ids[1:] != ids[:-1])]
            self._add(parents[new], ids[new])
            node[active] = self.base[parents] + ids

    def _grow(self, size: int) -> None:
        if size > len(self.base):
            more = max(size, 2 * len(self.base)) - len(self.base)
            self.base, self.used = np.r_[self.base, np.zeros(more, np.int64)], np.r_[self.used, np.zeros(more, bool)]
            self.check = np.r_[self.check, np.full(more, -1, np.int64)]

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free places."""
        while True:
            found = np.flatnonzero(~self.used[self.lowest_free:self.lowest_free + 4 * count + 1024]) + self.lowest_free
            if len(found) < count:
                found = np.flatnonzero(~self.used[self.lowest_free:]) + self.lowest_free
            if len(found) >= count:
                self.lowest_free = int(found[0])
                return found[:count]
            self._grow(len(self.used) + count)

    def _add(self, parents: np.ndarray, ids: np.ndarray) -> None:
        """Place one level's children.  Large families come first; single children fill the gaps."""
        first = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        counts = np.diff(np.r_[first, len(parents)])
        for k in sorted(np.flatnonzero(counts > 1), key=lambda k: -counts[k]):
            family = ids[first[k]:first[k] + counts[k]]
            self._settle(parents[first[k]], family, self._first_fit(family - family.min()) - family.min())
        single = first[counts == 1]
        if len(single):
            places = self._free(len(single))
            self.base[parents[single]] = places - ids[single]
            self.used[places], self.check[places] = True, parents[single]

    def _first_fit(self, offsets: np.ndarray) -> int:
        """Where the least child can go so that all of a family's places are free.

        Tries free places from the lowest on, then those that reach past the last used one.
        """
        end, tries = int(np.flatnonzero(self.used)[-1]) + 1, max(16, FIRST_FIT_CELLS // len(offsets))
        late = np.flatnonzero(~self.used[max(1, end - int(offsets[-1])):end]) + max(1, end - int(offsets[-1]))
        for places in (self._free(tries), late[:tries]):
            cells = np.minimum(places[:, None] + offsets, len(self.used) - 1)
            fits = places[~(self.used[cells] & (places[:, None] + offsets < len(self.used))).any(1)]
            if len(fits):
                return int(fits[0])
        return end

    def _settle(self, parent: int, family: np.ndarray, base: int) -> None:
        places = base + family
        self._grow(int(places.max()) + 1)
        self.base[parent], self.used[places], self.check[places] = base, True, parent

    def walk(self, turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The node that each turn of each path leads to."""
        nodes, node = np.empty(len(turns), np.int64), np.zeros(len(starts), np.int64)
        for level in range(int(lengths.max(initial=0))):
            active = np.flatnonzero(lengths > level)
            at = starts[active] + level
            onward = self.base[node[active]] + turns[at]
            if (self.check[onward] != node[active]).any():
                raise ValueError("a path is not in the trie")
            nodes[at] = node[active] = onward
        return nodes


def _sorted_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """``[keys, chars, members, smallest id, digest of all ids]`` of each distinct path, from its blocks of ids."""
    current = digest = None
    for batch in batches:
        for keys, chars, members, first_id, ids in zip(*(batch.column(i).to_pylist() for i in range(5))):
            if current is None or keys != current[0]:
                if current:
                    yield [*current, digest.hexdigest()]
                current, digest = [keys, chars, members, first_id], hashlib.sha256(ids.encode())
            else:
                current[2] += members
                digest.update(b"," + ids.encode())
    if current:
        yield [*current, digest.hexdigest()]


def _numbered(keys: list[list[bytes]]) -> np.ndarray:
    """Dense numbers for turns, by level, so that turns that follow the same one get neighbouring numbers."""
    known: dict[bytes, int] = {}
    active, level = [path for path in keys if path], 0
    while active:
        for path in active:
            known.setdefault(path[level], len(known))
        level += 1
        active = [path for path in active if len(path) > level]
    return np.array([known[key] for path in keys for key in path], np.int64)


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard, those on its outer paths with keys to merge them by, then these two paths."""
    paths = list(_sorted_paths(batches))
    if not paths:
        return
    keys, chars, members, first_ids, digests = (list(c) for c in zip(*paths))
    lengths = np.array([len(k) for k in keys], np.int64)
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    turns = _numbered(keys)
    trie = DoubleArray(turns, starts, lengths)
    nodes = trie.walk(turns, starts, lengths)

    size = len(trie.base)
    n_convs, first, children, leaves, depth, length = (np.zeros(size, np.int64) for _ in range(6))
    first[:] = np.iinfo(np.int64).max
    of_path = np.repeat(np.arange(len(keys)), lengths)
    np.add.at(n_convs, nodes, np.array(members)[of_path])
    np.minimum.at(first, nodes, np.array(first_ids)[of_path])
    n_convs[0], first[0] = sum(members), min(first_ids)
    depth[nodes] = np.arange(len(turns)) - starts[of_path] + 1
    length[nodes] = np.array([n for c in chars for n in c], np.int64)
    existing = np.r_[0, np.unique(nodes)]
    existing = existing[np.argsort(depth[existing], kind="stable")]
    np.add.at(children, trie.check[existing[1:]], 1)
    leaves[existing] = children[existing] == 0
    saved = (n_convs - 1) * length
    levels = np.split(existing, np.flatnonzero(np.diff(depth[existing])) + 1)
    for level in reversed(levels[1:]):
        np.add.at(leaves, trie.check[level], leaves[level])
        np.add.at(saved, trie.check[level], saved[level])

    shas: dict[int, str] = {int(nodes[s + n - 1]) if n else 0: d for s, n, d in zip(starts, lengths, digests)}
    outer, ends = {}, []
    for side, k in enumerate((0, len(keys) - 1)):
        route = [0, *nodes[starts[k]:starts[k] + lengths[k]].tolist()]
        digest, names = hashlib.md5(), []
        for node, key in zip(route, [b"", *keys[k]]):
            digest.update(key)
            names.append(digest.copy().digest())
            outer[node] = names[-1]
        ends.append((TaskContext.get().partitionId(), side, names, np.cumsum(length[route]).tolist()))

    for i in range(0, len(existing), 10_000):
        part = existing[i:i + 10_000]
        above = trie.check[part]
        part_list, above_list = part.tolist(), above.tolist()
        yield pa.RecordBatch.from_arrays([
            pa.array(first[part]), pa.array(depth[part]), pa.array(first[above], mask=above < 0), pa.array(n_convs[part]),
            pa.array(children[part]), pa.array(leaves[part]), pa.array(saved[part]),
            pa.array([shas.get(n) for n in part_list], pa.string()),
            pa.array([outer.get(n) for n in part_list], pa.binary()),
            pa.array([outer.get(n) for n in above_list], pa.binary()),
            *(pa.nulls(len(part), f.type) for f in list(PARTS)[10:])], schema=PARTS)
    yield pa.RecordBatch.from_arrays(
        [*(pa.nulls(2, f.type) for f in list(PARTS)[:10]), *(pa.array(c, f.type) for c, f in zip(zip(*ends), list(PARTS)[10:]))],
        schema=PARTS)


def _counted_twice(parts: DataFrame) -> DataFrame:
    """Corrections for the nodes that neighbouring shards share, which are the common start of their outer paths.

    Both counted each shared turn as a child and took its text off what repeats save.  If the
    earlier shard's last path ends there, it was no leaf after all.  There are two rows a shard.
    """
    pairs = (parts.where("side is not null")
             .withColumn("next", F.lead("path").over(Window.partitionBy(F.lit(0)).orderBy("shard", "side")))
             .where("side = 1 and next is not null"))
    same = F.zip_with("path", "next", lambda a, b: F.coalesce(a == b, F.lit(False)))
    differs = F.array_position(same, False)
    shared = pairs.withColumn("shared", F.when(differs > 0, differs - 1).otherwise(F.size("path")).cast("int"))
    before = F.when(F.col("at") > 0, F.get("path_chars", F.col("at") - 1)).otherwise(0)
    return (shared.select("shared", "path", "path_chars", F.posexplode(F.slice("path", 1, F.col("shared"))).alias("at", "node"))
            .select("node", F.when(F.col("at") + 1 < F.col("shared"), -1).otherwise(0).cast("long").alias("n_children"),
                    F.when(F.size("path") == F.col("shared"), -1).otherwise(0).cast("long").alias("n_leaves"),
                    (F.get("path_chars", F.col("shared") - 1) - before).alias("saved_tokens")))


def prefix_nodes(keyed: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns: who shares it, and what sharing it saves.

    ``keyed`` is what :func:`turn_keys` gives.  Turns are ordered by ``turn``, null first, then
    by key.  ``conversations`` may name further ids; those without turns end at the root.  Rows
    return with ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (characters that members beyond the first
    repeat, over the whole subtree) and ``ends_sha256`` (a digest of the ids that end there).
    Repeated rows are turns of their own.  No conversations give no nodes.  A conversation's
    keys, 24 bytes a turn, must fit in a row.
    """
    turns = keyed.select("conv_id", F.struct("turn", "key", "chars").alias("step"))
    if conversations is not None:
        turns = turns.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct(),
                                  allowMissingColumns=True)
    paths = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps")).select(
        "conv_id", F.col("steps.key").alias("keys"), F.col("steps.chars").alias("chars"))
    blocks = stored(paths.groupBy("keys", F.expr(f"conv_id div {ID_BLOCK}").alias("block")).agg(
        F.first("chars").alias("chars"), F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("first_id"),
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")), "trie_paths")
    spark = keyed.sparkSession
    size = blocks.agg(F.sum(F.size("keys"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_TURNS))
    parts = stored(blocks.repartitionByRange(shards, "keys").sortWithinPartitions("keys", "block")
                   .select("keys", "chars", "members", "first_id", "ids").mapInArrow(shard_nodes, PARTS_DDL), "trie_parts")

    outer = parts.where("node is not null").select("node", "parent", *(c for c in NODE if c != "parent_conv_id"))
    sums = {"n_convs", "n_children", "n_leaves", "saved_tokens"}
    merged = stored(outer.unionByName(_counted_twice(parts), allowMissingColumns=True).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *(F.max(c).alias(c) for c in ("parent", "depth", "ends_sha256")),
        *(F.sum(c).alias(c) for c in sorted(sums))), "trie_outer_nodes")
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = (parts.where("node is null and parent is not null").drop("parent_conv_id")
             .unionByName(merged.where("depth > 0"), allowMissingColumns=True).join(names, "parent"))
    inner = parts.where("depth is not null and node is null and parent is null")
    root = merged.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return (inner.select(*NODE).unionByName(below.select(*NODE)).unionByName(root.select(*NODE))
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_MEMBERS))))
