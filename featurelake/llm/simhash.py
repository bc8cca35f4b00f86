"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most 3 bits share at least 5 of their 8 bytes, in
place.  An inverted index over bytes and their positions finds such pairs: shared bytes are
tallied per pair, pairs that reach the guaranteed 5 stay, and their bits are compared.
Five of eight bytes leave at least three in the lower or the upper half, so a posting is
keyed by three bytes of a half: 8 short lists per fingerprint, and no pair is missed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from featurelake.llm.tables import components, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARED_BYTES = 8 - MAX_BITS
POSTINGS = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]
AT_ONCE = 50_000


def fingerprint_of(text: str | None, n: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's ``n``-word shingles, letters A-Z in lower case; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total, ones = max(1, len(words) - n + 1), np.zeros(64, np.int64)
    for first in range(0, total, AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + n]), 42)
                           for i in range(first, min(total, first + AT_ONCE))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprint(text: pd.Series) -> pd.Series:
    return pd.Series([fingerprint_of(t) for t in text], dtype="int64")


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of distinct ``fingerprint`` values that differ in at most ``MAX_BITS`` bits."""
    def byte(column: str, i: int):
        return F.shiftright(F.col(column), 8 * i).bitwiseAND(F.lit(255))

    def posting(number: int, places: tuple[int, ...]):
        return sum((byte("fingerprint", i) * 256 ** k for k, i in enumerate(places)), F.lit(number << 24))

    index = prints.select("fingerprint", F.explode(F.array(*(
        posting(k, places).cast("long") for k, places in enumerate(POSTINGS)))).alias("posting"))
    pairs = (index.withColumnRenamed("fingerprint", "a")
             .join(index.withColumnRenamed("fingerprint", "b"), "posting").where("a < b"))
    shared = sum((F.when(byte("a", i) == byte("b", i), 1).otherwise(0) for i in range(8)), F.lit(0))
    return (pairs.where(shared >= SHARED_BYTES)
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
            .select("a", "b").distinct())


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the smallest id each document reaches by links.

    Documents with one fingerprint, such as all without words, are linked.  A null id gets
    the component of its fingerprint, null if no row there has an id; repeated rows return
    as often as they came; no rows give none.
    """
    return _with_components(_fingerprints(docs)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _fingerprints(docs: DataFrame) -> DataFrame:
    return stored(docs.select(F.col("doc_id").cast("long"),
                              fingerprint(F.col("text").cast("string")).alias("fingerprint")), "fingerprints")


def _with_components(prints: DataFrame) -> DataFrame:
    """Add ``component_id``.  Only fingerprints, each once, take part in the search for links."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    groups = components(fingerprint_links(distinct)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    Of rows that repeat this id one stays.  Rows without an id can't be told apart and all stay.
    """
    kept = _with_components(_fingerprints(docs)).select(F.col("component_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"))
    # A join brings rows with one id together, so counting them moves no text again.
    repeats = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    first = rows.join(kept, "id", "left_semi").withColumn("repeat", repeats).where("repeat = 1")
    return first.select("doc.*").unionByName(docs.where("doc_id is null"))
