"""Detection over process observations: exclusions, rules, and a per-key alert cooldown.

Observations are rows ``(event_id, host, ts, pid, name, exe, username, cmdline,
cpu_percent, write_bytes, sha256)``.  The rules are null-safe column
predicates; the cooldown is keyed by ``(host, lower(exe))``.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.session import ensure_checkpoint_dir

COOLDOWN_SECONDS = 600

# Path prefix of the Windows directory; no separator, so c:\windows.old also matches.
SYSTEM_PREFIXES = ("c:\\windows",)
# Operating-system accounts, compared lower-cased.
SYSTEM_USERS = ("nt authority\\system", "system", "local system", "nt authority\\localsystem")
# Operating-system process names, compared lower-cased.
SYSTEM_NAMES = ("svchost.exe", "lsass.exe", "wininit.exe", "services.exe", "csrss.exe")
# Substrings that flag a process name or command line.
KEYWORDS = ("dll32", "hook", "keylog", "keylogger", "logger", "kbd", "spy", "hook32")
# Behaviour rule: CPU strictly below this percentage and bytes written strictly above this count.
MAX_CPU = 1.0
MIN_WRITE_BYTES = 2_000_000


def distinct_events(snapshots: DataFrame) -> DataFrame:
    """One row per event id (repeated deliveries are identical)."""
    return snapshots.dropDuplicates(["event_id"])


def is_system(prefixes: Sequence[str] = SYSTEM_PREFIXES, users: Sequence[str] = SYSTEM_USERS,
              names: Sequence[str] = SYSTEM_NAMES) -> Column:
    """True for observations of the operating system or without a path."""
    exe = F.lower(F.col("exe"))
    no_path = F.col("exe").isNull() | (F.col("exe") == "")
    in_dir = F.lit(False)
    for p in prefixes:
        in_dir = in_dir | F.coalesce(exe.startswith(p), F.lit(False))
    user = F.coalesce(F.lower(F.col("username")).isin(*users), F.lit(False))
    name = F.coalesce(F.lower(F.col("name")).isin(*names), F.lit(False))
    return no_path | in_dir | user | name


def keyword_hit(keywords: Sequence[str] = KEYWORDS) -> Column:
    """True if the lower-cased name or command line contains a keyword."""
    hit = F.lit(False)
    for col in ("name", "cmdline"):
        low = F.lower(F.col(col))
        for k in keywords:
            hit = hit | F.coalesce(low.contains(k), F.lit(False))
    return hit


def behavior_hit(max_cpu: float = MAX_CPU, min_bytes: int = MIN_WRITE_BYTES) -> Column:
    """True if CPU is below ``max_cpu`` and bytes written exceed ``min_bytes``; NULLs give false."""
    return F.coalesce((F.col("cpu_percent") < max_cpu) & (F.col("write_bytes") > min_bytes), F.lit(False))


def default_run(scores: DataFrame) -> str | None:
    """The run with the most scoring rows, ties by the smaller run id (one value to the driver)."""
    row = (scores.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("run_id")).first())
    return None if row is None else row["run_id"]


def model_hit(events: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add ``model_hit``: the observation's lower-cased sha256 has verdict 1.

    ``verdicts`` is ``(sha256, verdict)`` with lower-cased keys, one row per key.
    """
    v = verdicts.select(F.col("sha256").alias("_vk"), F.col("verdict").alias("_verdict"))
    joined = events.join(v, F.lower(events["sha256"]) == v["_vk"], "left")
    return joined.withColumn("model_hit", F.coalesce(F.col("_verdict") == 1, F.lit(False))) \
        .drop("_vk", "_verdict")


def rule_name() -> Column:
    """The first rule that fires, in the order model, keyword, behaviour."""
    return (F.when(F.col("model_hit"), F.lit("model")).when(keyword_hit(), F.lit("keyword"))
            .when(behavior_hit(), F.lit("behavior")))


def exe_key() -> Column:
    return F.lower(F.col("exe"))


def alert_cooldown(candidates: DataFrame, seconds: int = COOLDOWN_SECONDS,
                   key_cols: Sequence[str] = ("host", "exe_key")) -> DataFrame:
    """Rows that pass a per-key cooldown: emitted if more than ``seconds`` after the last emitted row.

    Rows are range-partitioned by key, time and ``event_id``, so a key of any size spreads over
    as many parts as it needs.  Each part is scanned twice.  The first scan finds the last
    alert that the part leaves behind, for every alert it could inherit.  Following these from
    part to part gives what each one does inherit, and the second scan emits the alerts.
    Rows without a time are never emitted.  Output has the input's columns.
    """
    ensure_checkpoint_dir(candidates.sparkSession)
    gap, order, columns = seconds * 1_000_000, ["_key", "_us", "event_id"], candidates.columns
    # Both scans must see the same parts, so these are written once.
    parts = (candidates.where(F.col("ts").isNotNull())
             .withColumn("_key", F.to_json(F.struct(*key_cols))).withColumn("_us", F.unix_micros("ts"))
             .repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
             .withColumn("_part", F.spark_partition_id()))
    inherited = _inherited_alerts(parts.select("_key", "_us", "_part"), gap)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = last = None
        first = True
        for batch in batches:
            times, kept = batch.column("_us").to_numpy(), []
            for start, end in _key_runs(batch):
                if first:
                    key, last, first = batch.column("_key")[start].as_py(), inherited.get(batch.column("_part")[0].as_py()), False
                elif start or batch.column("_key")[0].as_py() != key:
                    key, last = batch.column("_key")[start].as_py(), None
                own = times[start:end]
                at = 0 if last is None else int(np.searchsorted(own, last + gap, side="right"))
                while at < len(own):
                    kept.append(start + at)
                    last = int(own[at])
                    at = int(np.searchsorted(own, last + gap, side="right"))
            yield batch.take(pa.array(kept, pa.int64())).select(columns)

    return parts.mapInArrow(emit, candidates.schema)


def _key_runs(batch: pa.RecordBatch) -> list[tuple[int, int]]:
    """Where each key's rows start and end in a sorted batch."""
    codes = batch.column("_key").dictionary_encode().indices.to_numpy()
    starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]][:len(codes)]).tolist()
    return list(zip(starts, [*starts[1:], len(codes)]))


def _inherited_alerts(parts: DataFrame, gap: int) -> dict[int, int]:
    """For every part that goes on with the key of the part before: the time of that key's last alert so far.

    One row per part reaches this function, one at a time.  It lists the last alert left
    behind for each row at which the part's alerts could begin, which is any in the first ``gap``.
    """
    def leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = first_key = key = None
        held: list[np.ndarray] = []
        for batch in batches:
            for start, end in _key_runs(batch):
                own = batch.column("_key")[start].as_py()
                if part is None:
                    part, first_key = batch.column("_part")[0].as_py(), own
                if own != key:
                    key, held = own, []
                held.append(batch.column("_us").to_numpy()[start:end])
        if part is None:
            return
        times = np.concatenate(held)
        following = np.searchsorted(times, times + gap, side="right")
        final = np.where(following < len(times), following, np.arange(len(times)))
        while (final[final] != final).any():
            final = final[final]
        begins = 1 + int(following[0]) if key == first_key else 1
        begin, end = times[:begins], times[final[:begins]]
        ends_change = np.r_[end[1:] != end[:-1], True]
        yield pa.RecordBatch.from_pydict({"part": [part], "first_key": [first_key], "last_key": [key],
                                          "begin": [begin[ends_change]], "end": [end[ends_change]]}, schema=arrow_schema)

    arrow_schema = pa.schema([("part", pa.int32()), ("first_key", pa.string()), ("last_key", pa.string()),
                              ("begin", pa.list_(pa.int64())), ("end", pa.list_(pa.int64()))])
    left = parts.mapInArrow(leave, "part int, first_key string, last_key string, begin array<long>, end array<long>")
    inherited, key, last = {}, None, None
    for row in left.orderBy("part").toLocalIterator():
        goes_on = row["first_key"] == key
        if goes_on:
            inherited[row["part"]] = last
        if goes_on and row["last_key"] == key:
            # The first begin later than the gap; without one the part has no alert.
            at = bisect_right(row["begin"], last + gap)
            last = row["end"][at] if at < len(row["end"]) else last
        else:
            key, last = row["last_key"], row["end"][0]
    return inherited


def alert_columns() -> list[str]:
    return ["event_id", "host", "ts", "rule", "name", "pid", "exe"]


def rule_candidates(events: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Non-system observations with the rule that fires first; rows without a rule are dropped."""
    kept = events.where(~is_system())
    with_model = model_hit(kept, verdicts)
    return (with_model.withColumn("rule", rule_name()).where(F.col("rule").isNotNull())
            .withColumn("exe_key", exe_key())
            .select("event_id", "host", "ts", "rule", "name", "pid", "exe", "exe_key"))
