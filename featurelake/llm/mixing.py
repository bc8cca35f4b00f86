"""Mixing the sources of a corpus to target weights, in blocks of equal length.

Every source's words are packed into blocks of ``BLOCK_WORDS``.  A source fills as many
slots of the mix as its target needs.  Each slot draws its output shard independently, so
the sources' counts in a shard are a multinomial draw by target weight, while every
source's total stays exact.  A pseudorandom permutation per source and pass maps slots to
block numbers, and slots and blocks are joined on that number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.llm.tables import SPACE, WORD, held, running, stored

BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
SLOT_RUN = 16384
PERMUTATION_ROUNDS = 12


def with_sizes(docs: DataFrame) -> DataFrame:
    """``doc`` (the row), its ``id``, ``source`` and ``size`` (its words; a null text has none) and a row number.

    Row numbers depend on how the input is cut, so they only part rows with the same id.
    """
    return docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row"))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   repeats: int = 2) -> DataFrame:
    """One row per source: number, size, target, blocks and slots of the mix.

    Sources in code point order, null last, take ``weights`` in turn and share ``share``
    times all words.  No target exceeds ``repeats`` times its source's size; what is above
    goes to the others by weight.  With sources sorted by the level at which they fill up,
    the first level that all sources still open can take is the level of the mix.
    """
    every = Window.partitionBy(F.lit(0))
    numbered = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
                .withColumn("number", F.row_number().over(every.orderBy(F.asc_nulls_last("source"))) - 1)
                .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                   (F.col("number") % len(weights) + 1).cast("int")).cast("double")))
    most = F.col("source_size") * F.lit(float(repeats))
    filling = every.orderBy(most / F.col("weight"), "number")
    full = F.coalesce(F.sum(most).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still_open = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * share - full) / still_open
    return (numbered.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= most, F.col("level"))).over(every))
            .withColumn("target", F.least(most, F.col("level") * F.col("weight")))
            .withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
            .withColumn("slots", F.when(F.col("source_size") > 0, F.round(
                F.col("target") * F.col("blocks") / F.col("source_size"))).otherwise(0).cast("long"))
            .drop("level"))


def mix_blocks(sized: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """The mix as pieces of documents: ``(row, pass, start, words, number, block, shard)``.

    ``start`` counts words from the document's first.  A document's words are taken at
    most once in a pass.  Documents without words have no piece.
    """
    named = targets.select(F.col("source").alias("_source"), "number")
    sizes = sized.where("size > 0").select("row", "id", "source", "size").join(
        named, F.col("source").eqNullSafe(F.col("_source"))).select("row", "id", "size", "number")
    placed = running(stored(sizes, "mix_rows"), ["number"], F.col("size"), ["id"], ties=["size", "row"])
    pieces = (placed.withColumn("block", F.explode(F.expr(
        f"sequence(before div {BLOCK_WORDS}, (before + size - 1) div {BLOCK_WORDS})")))
        .withColumn("start", F.greatest(F.lit(0), F.col("block") * BLOCK_WORDS - F.col("before")))
        .withColumn("words", F.least(F.col("size"), (F.col("block") + 1) * BLOCK_WORDS - F.col("before"))
                    - F.col("start"))
        .select("row", "number", "block", "start", "words"))
    runs = (targets.where("slots > 0")
            .withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy(F.lit(0))) / SHARD_BLOCKS))
            .withColumn("run", F.explode(F.expr(f"sequence(0, (slots - 1) div {SLOT_RUN})")))
            .select("number", "blocks", "slots", "shards", "run")
            .repartition(int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions")), "number", "run"))
    slots = (runs.withColumn("slot", F.explode(F.expr(
        f"sequence(run * {SLOT_RUN}, least(slots, (run + 1) * {SLOT_RUN}) - 1)")))
        .withColumn("pass", F.expr("slot div blocks"))
        .withColumn("shard", F.expr(f"pmod(xxhash64({seed}, number, slot), shards)"))
        .withColumn("block", F.expr(_permuted("slot % blocks", "blocks", f"{seed}, number, pass")))
        .select("number", "pass", "shard", "block"))
    # Without the hint Spark takes the slots for as few as the sources they are made from.
    return pieces.join(slots.hint("merge"), ["number", "block"])


def _permuted(position: str, n: str, key: str) -> str:
    """SQL for a keyed permutation of 0 to ``n`` - 1: in each round a position and its mirror
    image about a random point swap or stay, decided by one random bit for the pair."""
    mirror = f"pmod(pmod(xxhash64({key}, r), {n}) + {n} - x, {n})"
    return (f"aggregate(sequence(1, {PERMUTATION_ROUNDS}), {position}, (x, r) -> "
            f"if(xxhash64({key}, r, greatest(x, {mirror})) % 2 = 0, x, {mirror}))")


def mixed_sizes(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                repeats: int = 2) -> DataFrame:
    """What the mix takes of every document: ``doc_id, size, source_size, target, taken, shards``.

    ``shards`` lists the output shards that hold words of the document.  The same documents give
    the same mix, however the table is partitioned.

    Every row counts as a document of its own, also if its id is null or repeated.  Null and
    empty texts have size 0 and none taken.  An empty table gives no rows.
    """
    sized = stored(with_sizes(docs).select("row", "id", "doc.doc_id", "source", "size"), "mix_sizes")
    targets = stored(source_targets(sized, weights, share, repeats), "mix_targets")
    taken = mix_blocks(sized, targets).groupBy("row").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards"))
    of_source = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return (sized.join(taken, "row", "left")
            .join(of_source, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                    F.coalesce("shards", F.array().cast("array<long>")).alias("shards")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                    repeats: int = 2) -> DataFrame:
    """The mix as documents with the columns of ``docs``: one row per unbroken run of words taken.

    A document taken whole keeps its text to the byte, once for each pass; otherwise ``text``
    is the run's words with the white space between them.  Documents without words go.
    """
    sized = held(with_sizes(docs))
    targets = stored(source_targets(sized, weights, share, repeats), "mix_targets")
    along = Window.partitionBy("row", "pass").orderBy("start")
    breaks = F.when(F.lag(F.col("start") + F.col("words")).over(along) == F.col("start"), 0).otherwise(1)
    runs = (mix_blocks(sized, targets).withColumn("breaks", breaks)
            .withColumn("run", F.sum("breaks").over(along))
            .groupBy("row", "pass", "run").agg(F.min("start").alias("start"), F.sum("words").alias("words")))
    spaced = F.regexp_extract_all("doc.text", F.lit(f"[{SPACE}]*{WORD}"), F.lit(0))
    part = F.ltrim(F.array_join(F.slice(spaced, F.col("start") + 1, F.col("words")), ""))
    text = F.when(F.col("words") == F.col("size"), F.col("doc.text")).otherwise(part)
    joined = sized.join(runs, "row").withColumn("mixed", text)
    columns = [F.col("mixed").alias(c) if c == "text"
               else F.length("mixed").cast("long").alias(c) if c == "n_chars"
               else F.col("doc")[c].alias(c) for c in docs.columns]
    return joined.select(*columns)
