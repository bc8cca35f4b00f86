"""Dealing documents to shards of even size that keep linked documents together.

Copies of one text form a group, and groups that share a line are neighbours.  All groups
begin in pseudorandom shards.  In each round of label propagation a line takes the shard
where most of its texts are, and every group asks for the shard that most of its lines are
in.  Groups move there as long as the quota that those who stay leave open lasts.  Groups of
copies then settle whole, where they are or wherever there is room.  Single texts settle up
to ``LINKED_SHARE`` of a shard.  All other documents fill the shards up to the same size,
large ones first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.llm.tables import running, stored

SHARDS = 24
ROW_BYTES = 8
# Groups larger than this share of a shard are split, so that they can be placed.
GROUP_SHARE = 0.5
# Rounds of label propagation, and the least characters of a line that makes neighbours.
ROUNDS = 4
LINE_CHARS = 30
# How far linked documents without copies may fill a shard; the rest evens out the sizes.
LINKED_SHARE = 0.9
# How far groups that would else be torn apart may fill shards beyond their even share.
OVERFULL = 0.01


def _group(text_hash: str, part: Column) -> Column:
    return F.xxhash64(text_hash, part.cast("long"))


def _sized(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    long_lines = F.filter(F.split(text, "\n"), lambda line: F.length(line) >= LINE_CHARS)
    return stored(docs.select(
        F.col("doc_id"), (F.octet_length(text.cast("binary")) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("text_hash"),
        F.array_distinct(F.transform(long_lines, lambda line: F.xxhash64(line))).alias("lines"),
        F.monotonically_increasing_id().alias("row")), "sized_documents")


def _shared_lines(sized: DataFrame) -> DataFrame:
    """``group, line`` for every line that stands in more than one text."""
    held = stored(sized.select(_group("text_hash", F.lit(0)).alias("group"), F.explode("lines").alias("line")).distinct(), "text_lines")
    shared = held.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("line")
    return stored(held.join(shared, "line"), "shared_lines")


def _linked_documents(sized: DataFrame, links: DataFrame, most: int) -> DataFrame:
    """``row, size, group, copied``: documents with equal texts, and single ones that share a line.

    A group larger than ``most`` bytes is cut into parts along its running size.
    """
    sized = sized.drop("lines")
    repeated = stored(sized.groupBy("text_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("text_hash"),
                      "repeated_texts")
    copies = stored(sized.select("row", "doc_id", "size", "text_hash").join(repeated, "text_hash"), "copied_documents")
    grouped = running(copies, ["text_hash"], F.col("size"), ["doc_id", "row"]).select(
        "row", "size", _group("text_hash", F.floor(F.col("before") / most)).alias("group"), F.lit(True).alias("copied"))
    single = (sized.join(repeated, "text_hash", "left_anti")
              .select("row", "size", _group("text_hash", F.lit(0)).alias("group"), F.lit(False).alias("copied"))
              .join(links.select("group").distinct(), "group", "left_semi"))
    return stored(grouped.unionByName(single), "linked_documents")


def _bytes_of(groups: DataFrame) -> dict[int, int]:
    return {r["shard"]: r["bytes"] for r in groups.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}


def _by_shard(values: list[int]) -> Column:
    """The value of the row's shard."""
    return F.element_at(F.array(*(F.lit(int(v)).cast("long") for v in values)), F.col("shard") + 1)


def _within(asked: DataFrame, room: Column) -> DataFrame:
    """The requests ``group, shard, bytes`` that fit into the room of their shard together."""
    return running(asked, ["shard"], F.col("bytes"), ["group"]).where(F.col("before") + F.col("bytes") <= room).drop("before")


def _propagated(groups: DataFrame, links: DataFrame, shards: int, target: float) -> DataFrame:
    """``groups`` with the shards they reach after ``ROUNDS`` rounds; votes are counted anew in each."""
    for _ in range(ROUNDS):
        line_shard = (links.join(groups, "group").groupBy("line", "shard").agg(F.sum("bytes").alias("here"))
                      .groupBy("line").agg(F.max_by("shard", F.struct("here", F.xxhash64("line", "shard"))).alias("shard")))
        wishes = (links.join(line_shard, "line").groupBy("group", "shard").agg(F.count(F.lit(1)).alias("votes"))
                  .groupBy("group").agg(F.max_by("shard", F.struct("votes", F.xxhash64("group", "shard"))).alias("wish")))
        asked = stored(groups.join(wishes, "group", "left").withColumn("wish", F.coalesce("wish", "shard")), "shard_wishes")
        stay = _bytes_of(asked.where("wish = shard"))
        moving = asked.where("wish <> shard").select("group", F.col("wish").alias("shard"), "bytes")
        moved = _within(moving, _by_shard([target - stay.get(s, 0) for s in range(shards)])).select("group", F.col("shard").alias("to"))
        groups = stored(asked.drop("wish").join(moved, "group", "left").withColumn("shard", F.coalesce("to", "shard")).drop("to"),
                        "shard_labels")
    return groups


def _settled(groups: DataFrame, shards: int, target: float) -> tuple[DataFrame, dict[int, int]]:
    """The groups that have found room for good, and the bytes each shard has taken.

    Groups of copies come first.  Each asks for its own shard or else for any with room for all
    of it.  Every shard asked takes at least one group, so the rounds end when no group is left
    that fits anywhere.  Quotas then rise once by ``OVERFULL``, for the groups left over.
    """
    taken = dict.fromkeys(range(shards), 0)
    settled, left = groups.select("group", "shard").limit(0), groups.where("copied").select("group", "shard", "bytes")
    quota = int(target)
    while True:
        free = F.array(*(F.lit(quota - taken[s]).cast("long") for s in range(shards)))
        room = _by_shard([quota - taken[s] for s in range(shards)])
        wide = F.filter(F.transform(free, lambda n, s: F.when(n >= F.col("bytes"), s)), lambda s: s.isNotNull())
        other = F.get(wide, F.pmod(F.xxhash64("group"), F.greatest(F.size(wide), F.lit(1))).cast("int"))
        asked = stored(left.withColumn("shard", F.when(F.col("bytes") <= room, F.col("shard")).otherwise(other))
                       .where("shard is not null"), "shard_requests")
        granted = stored(_within(asked, room), "shard_moves")
        moved = _bytes_of(granted)
        if not moved and quota > int(target):
            break
        if not moved:
            quota = int(target * (1 + OVERFULL)) + 1
            continue
        for shard, n in moved.items():
            taken[shard] += n
        settled = settled.unionByName(granted.select("group", "shard"))
        left = left.join(granted.select("group"), "group", "left_anti")
    single = groups.where("not copied").select("group", "shard", "bytes")
    granted = stored(_within(single, _by_shard([target * LINKED_SHARE - taken[s] for s in range(shards)])), "shard_moves")
    for shard, n in _bytes_of(granted).items():
        taken[shard] += n
    return settled.unionByName(granted.select("group", "shard")), taken


def _filled(free: DataFrame, shards: int, target: float, taken: dict[int, int]) -> DataFrame:
    """Deal single documents so that all shards reach ``target``: size classes in turn, the largest first.

    In a class, documents stand in a line that is cut in proportion to what each shard still
    lacks.  A cut can be off by one document, which the classes of smaller ones make good.
    """
    lined = stored(running(free.withColumn("class", F.floor(F.log2("size") / 2).cast("int")), ["class"],
                           F.col("size"), ["doc_id", "row"]).select("row", "size", "class", "before"), "free_documents")
    sums = {r["class"]: r["bytes"] for r in lined.groupBy("class").agg(F.sum("size").alias("bytes")).collect()}
    dealt = None
    for size_class in sorted(sums, reverse=True):
        lacking = [max(0.0, target - taken[s]) for s in range(shards)]
        scale = sums[size_class] / (sum(lacking) or 1)
        cuts = [sum(lacking[:s]) * scale for s in range(1, shards)]
        shard = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("before") + F.col("size") / 2))
        part = lined.where(F.col("class") == size_class).select("row", "size", shard.alias("shard"))
        for r in part.groupBy("shard").agg(F.sum("size").alias("bytes")).collect():
            taken[r["shard"]] += r["bytes"]
        dealt = part if dealt is None else dealt.unionByName(part)
    return dealt


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` with near equal bytes per shard; slots count from 0 in each.

    A null text has no bytes; every row adds ``ROW_BYTES``.  Equal texts share a shard unless
    together they exceed ``GROUP_SHARE`` of one, or no shard has room for all of them.
    Repeated rows are documents of their own, and rows without an id are dealt like any other.  An empty table gives no rows.
    """
    sized = _sized(docs)
    target = (sized.agg(F.sum("size")).first()[0] or 0) / shards
    links = _shared_lines(sized)
    linked = _linked_documents(sized, links, max(1, int(target * GROUP_SHARE)))
    groups = stored(linked.groupBy("group").agg(F.sum("size").alias("bytes"), F.first("copied").alias("copied"))
                    .withColumn("shard", F.pmod(F.xxhash64("group"), F.lit(shards)).cast("int")), "linked_groups")
    settled, taken = _settled(_propagated(groups, links, shards, target), shards, target)
    placed = linked.join(settled, "group").select("row", "shard")
    placed = stored(placed, "placed_documents")
    free = sized.select("row", "doc_id", "size").join(placed, "row", "left_anti")
    filled = _filled(free, shards, target, taken)
    every = placed if filled is None else placed.unionByName(filled.select("row", "shard"))
    dealt = stored(sized.drop("text_hash", "lines").join(every, "row"), "dealt_documents")
    return running(dealt, ["shard"], F.lit(1), ["doc_id", "row"], "slot").drop("row")
