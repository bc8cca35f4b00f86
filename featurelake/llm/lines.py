"""Removing passages of whole lines that repeat across a corpus.

Two kinds of line runs are looked up.  Chunks are cut where the content says so: a rolling
hash over the last lines' hashes ends a chunk when it hits a fixed pattern.  They find many
passages of ``LEAST_WORDS`` or more.  The shortest runs of ``PASSAGE_WORDS`` that begin or end
at every line find all passages of that size, and together cover each from its first line to
its last.  The first occurrence of a run stays.  Others are joined to passages, which go once
their bytes are found equal to the first occurrence.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import accumulate, groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.functions.batches import arrow_rows
from featurelake.llm.tables import stored

LONG_LINE_WORDS = 50
PASSAGE_WORDS = 50
WINDOW_LINES = 2
CUT_ONE_IN = 4
LEAST_WORDS = 20
RUNS_AT_ONCE = 20_000
TEXTS_AT_ONCE = 500  # what Python holds of a task's documents at a time


def _chunk_ends(lines: list[str], words: list[int]) -> Iterator[int]:
    """After which lines a chunk ends; a line of ``LONG_LINE_WORDS`` or more is one of its own."""
    start, hashes = 0, [0] * WINDOW_LINES
    for k, line in enumerate(lines):
        long = words[k] >= LONG_LINE_WORDS
        if long and start < k:
            yield k
            start = k
        hashes = [*hashes[1:], zlib.crc32(line.encode())]
        rolled = sum(h * 31 ** j for j, h in enumerate(hashes))
        if long or (rolled >> 7) % CUT_ONE_IN == 0:
            yield k + 1
            start, hashes = k + 1, [0] * WINDOW_LINES
    if start < len(lines):
        yield len(lines)


def runs_of(lines: list[str]) -> set[tuple[int, int]]:
    """First line and line after the last of all runs to look up."""
    words = [len(line.split()) for line in lines]
    before = [0, *accumulate(words)]
    if before[-1] < LEAST_WORDS:
        return set()
    ends = [0, *_chunk_ends(lines, words)]
    runs = {(a, b) for a, b in zip(ends, ends[1:]) if before[b] - before[a] >= LEAST_WORDS}
    start = 0
    for end in range(1, len(before)):
        while before[end] - before[start] >= PASSAGE_WORDS:
            runs.add((start, end))
            start += 1
        if start:
            runs.add((start - 1, end))
    return runs


def _line_starts(lines: list[str]) -> list[int]:
    return [0, *accumulate(len(line) + 1 for line in lines)]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and digest of every run, from ids and texts."""
    def made() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.int64(), pa.int32(), pa.int32(), pa.binary()))], ["id", "place", "end", "digest"])

    columns = [], [], [], []
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            lines = text.split("\n")
            at = _line_starts(lines)
            for place, end in runs_of(lines):
                run = text[at[place]:at[end] - 1].encode()
                for column, value in zip(columns, (doc_id, place, end, hashlib.blake2b(run, digest_size=16).digest())):
                    column.append(value)
            if len(columns[0]) >= RUNS_AT_ONCE:
                yield made()
                columns = [], [], [], []
    yield made()


def _cut(texts: pd.Series, wanted: pd.Series) -> pd.Series:
    """The wanted runs of each text, as far as it has these lines."""
    found = []
    for text, runs in zip(texts, wanted):
        at = _line_starts(text.split("\n"))
        found.append([{"place": r["place"], "end": r["end"], "original": text[at[r["place"]]:at[r["end"]] - 1]}
                      for r in runs if r["end"] < len(at)])
    return pd.Series(found)


def _without(texts: pd.Series, passages: pd.Series) -> pd.DataFrame:
    """Texts without the passages that equal their originals byte by byte."""
    kept, removed = [], []
    for text, known in zip(texts, passages):
        if text is None or known is None or not len(known):
            kept.append(text)
            removed.append([])
            continue
        lines = text.split("\n")
        at, gone = _line_starts(lines), bytearray(len(lines))
        for passage in known:
            original = passage["original"]
            n = original.count("\n") + 1
            for place in passage["places"]:
                if place + n < len(at) and text[at[place]:at[place + n] - 1] == original:
                    gone[place:place + n] = b"\1" * n
        kept.append("\n".join(line for line, go in zip(lines, gone) if not go))
        removed.append(["\n".join(line for line, _ in part)
                        for go, part in groupby(zip(lines, gone), lambda pair: pair[1]) if go])
    return pd.DataFrame({"text": kept, "removed": removed})


def _passages(runs: DataFrame) -> DataFrame:
    """Where each document repeats which lines of an earlier one, or of its own.

    ``id, places, first_id, first_place, first_end``.  Runs that overlap or touch, and do so
    in the first occurrence too, are one passage.  So a text is compared about once, however
    many runs cover a line.  Within one document, a run that overlaps its first occurrence stays.
    """
    first = F.min(F.struct("id", "place", "end"))
    repeated = stored(runs.groupBy("digest").agg(first.alias("first"), F.max(F.struct("id", "place", "end")).alias("last"))
                      .where("first <> last").select("digest", "first"), "repeated_runs")
    again = (runs.join(repeated, "digest").where("id <> first.id or place >= first.end")
             .select("id", "place", "end", F.col("first.id").alias("first_id"),
                     (F.col("place") - F.col("first.place")).alias("shift")).repartition("id"))
    along = Window.partitionBy("id", "first_id", "shift").orderBy("place", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("place") <= reached, 0).otherwise(1)
    joined = (again.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(along))
              .groupBy("id", "first_id", "shift", "passage").agg(F.min("place").alias("place"), F.max("end").alias("end")))
    return stored(joined.groupBy("id", "first_id", (F.col("place") - F.col("shift")).alias("first_place"),
                                 (F.col("end") - F.col("shift")).alias("first_end"))
                  .agg(F.collect_list("place").alias("places")), "repeated_passages")


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and these in a new column ``removed_chunks``.

    A passage of ``PASSAGE_WORDS`` words or more in whole lines goes from everywhere but the
    place with the smallest ``(doc_id, line)``.  So do chunks of ``LEAST_WORDS`` or more; what
    is shorter is left alone.  Removed lines that follow each other are one entry.  Rows that
    share a doc_id are one document given repeatedly and change alike.  Rows without an id,
    and null texts, stay as they are.
    """
    cut = F.pandas_udf(_cut, "array<struct<place: int, end: int, original: string>>")
    without = F.pandas_udf(_without, "struct<text: string, removed: array<string>>")
    text = F.col("doc.text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("doc"))
    texts = rows.select("id", text.alias("text")).where("id is not null and text is not null")
    with arrow_rows(docs.sparkSession, TEXTS_AT_ONCE):
        runs = stored(texts.mapInArrow(_digests, "id long, place int, end int, digest binary"), "line_runs")
    passages = _passages(runs)
    # Most documents neither repeat a passage nor hold a repeated one first.  Their texts stay where they are.
    repeating = stored(passages.select("id").distinct(), "repeating_documents")
    holding = stored(passages.select(F.col("first_id").alias("id")).distinct(), "original_documents")
    texts = texts.join(holding, "id", "left_semi")
    # The first occurrences' text: their documents are joined, and the passages cut out.
    wanted = (passages.select(F.col("first_id").alias("id"), F.col("first_place").alias("place"), F.col("first_end").alias("end"))
              .distinct().groupBy("id").agg(F.collect_list(F.struct("place", "end")).alias("wanted")))
    with arrow_rows(docs.sparkSession, TEXTS_AT_ONCE):
        originals = stored(texts.join(wanted, "id").select("id", F.explode(cut("text", "wanted")).alias("o"))
                           .groupBy(F.col("id").alias("first_id"), F.col("o.place").alias("first_place"), F.col("o.end").alias("first_end"))
                           .agg(F.min("o.original").alias("original")), "original_passages")
    again = (passages.join(originals, ["first_id", "first_place", "first_end"])
             .groupBy("id").agg(F.collect_list(F.struct("places", "original")).alias("again")))
    cleaned = rows.join(repeating, "id", "left_semi").join(again, "id", "left").select("doc", without(text, "again").alias("found"))
    columns = [F.col("found.text").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]
    others = rows.join(repeating, "id", "left_anti").select(
        *(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns),
        F.array().cast("array<string>").alias("removed_chunks"))
    return cleaned.select(*columns, F.col("found.removed").alias("removed_chunks")).unionByName(others)


def with_unique_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated chunks, and without the documents of which nothing is left."""
    cleaned = without_repeated_chunks(docs)
    emptied = (F.size("removed_chunks") > 0) & (F.trim("text") == "")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).select(*docs.columns)
