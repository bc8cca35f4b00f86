"""Scanning a corpus for credentials, and telling live ones from copied examples.

Patterns find candidates in every text.  Their hashes are then counted over the whole corpus
by owner and repository.  A value that several owners hold is an example that people copy;
one that a single owner holds looks live.  Opaque keys, which no name or prefix gives away,
are reported only if they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.llm.tables import stored

# Kind, pattern, group that holds the secret, and its least length; reports list kinds in this order.
# Only "assign" checks the length after matching: a value that is too short still uses up its text.
KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("opaque", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{24,}", 0, 24),
]
NAMED = 3  # the kinds before "opaque"
MOST_REPOSITORIES = 3


def _matches(kind: int) -> Column:
    """All matches of a pattern with the text before each, in order.

    Splitting a text by a pattern gives what lies between the matches, so the lengths of both
    give every match's place.
    """
    _, pattern, group, _ = KINDS[kind]
    text = F.col("text")
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)
    each = F.arrays_zip(F.slice(F.transform(gaps, F.length), 1, F.size(whole)).alias("gap"),
                        F.transform(whole, F.length).alias("length"), value.alias("value"))
    found = F.transform(each, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("number"), m["gap"].alias("gap"), m["length"].alias("length"),
        F.length(m["value"]).alias("value_length"), F.sha2(m["value"], 256).alias("value_hash")))
    return F.when(text.rlike(pattern), found)


def candidates(docs: DataFrame, owner: Column, repository: Column) -> tuple[DataFrame, DataFrame]:
    """Stored rows ``row, doc_id``, and the candidates of all kinds with start and end in code points."""
    scanned = stored(docs.select(
        F.col("doc_id"), owner.cast("string").alias("owner"), repository.cast("string").alias("repository"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
        .select("row", "doc_id", "owner", "repository",
                F.filter(F.array(*map(_matches, range(len(KINDS)))), lambda m: m.isNotNull()).alias("found")),
        "secret_matches")
    so_far = Window.partitionBy("row", "kind").orderBy("number")
    least = F.element_at(F.array(*(F.lit(k[3]) for k in KINDS)), F.col("kind") + 1)
    spans = (scanned.select("row", "owner", "repository", F.explode(F.flatten("found")).alias("m"))
             .select("row", "owner", "repository", "m.*")
             .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
             .withColumn("start", F.col("end") - F.col("length"))
             .where(F.col("value_length") >= least)
             .select("row", "owner", "repository", "kind", "start", "end", "value_hash"))
    return scanned.select("row", "doc_id"), stored(spans, "secret_candidates")


def ownership(spans: DataFrame) -> DataFrame:
    """In how many owners and repositories each value stands, and whether it looks ``live``.

    Each step counts what the one before made distinct, so a value copied everywhere is
    counted in parts.  A missing owner counts as one owner.
    """
    return (spans.groupBy("value_hash", "owner", "repository").agg(F.count(F.lit(1)).alias("places"))
            .groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
            .groupBy("value_hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
            .withColumn("live", (F.col("owners") == 1) & (F.col("repositories") <= MOST_REPOSITORIES)))


def _listed(spans: Column) -> Column:
    names = F.array(*(F.lit(k[0]) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def found_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """One row per document: how many secrets of each kind, where they stand, and how many look live.

    ``spans`` lists ``kind:start:end`` by start, in code points.  ``base_sha256`` is the hash of
    the list without opaque keys.  Null and empty texts have no spans.  Repeated rows are
    documents of their own; an empty table gives no rows.
    """
    rows, spans = candidates(docs, F.col(owner), F.col(repository))
    judged = (spans.join(ownership(spans).select("value_hash", "live"), "value_hash")
              .where((F.col("kind") < NAMED) | F.col("live")))
    spans_of = (judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "live"))).alias("s")))
    every = F.coalesce("s", F.array().cast("array<struct<start: bigint, kind: int, end: bigint, live: boolean>>"))
    named = F.filter("s", lambda s: s["kind"] < NAMED)
    opaque = F.filter("s", lambda s: (s["kind"] >= NAMED) & ~F.exists(
        "named", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))

    def count(kind: int) -> Column:
        return F.size(F.filter("named", lambda s: s["kind"] == kind)).cast("long").alias("n_" + KINDS[kind][0])

    return (rows.join(spans_of, "row", "left").withColumn("s", every).withColumn("named", named)
            .withColumn("all", F.array_sort(F.concat("named", opaque)))
            .select("doc_id", *map(count, range(NAMED)), F.sha2(_listed(F.col("named")), 256).alias("base_sha256"),
                    _listed(F.col("all")).alias("spans"),
                    F.size(F.filter("all", lambda s: s["live"])).cast("long").alias("n_live")))
