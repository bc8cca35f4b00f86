"""Streaming detection: process snapshots in, rate-limited alerts out.

The stream is read with a declared schema, de-duplicated by ``event_id`` within
the watermark, filtered and scored by the batch rules, and passed through a
keyed cooldown.  Rows may arrive out of order (up to the watermark delay), so
the cooldown buffers candidates and releases them in event-time order once the
watermark has passed their minute; only then is the decision final.  What is known of a
host and executable is dropped once nothing is pending and its cooldown is over.
The sink is append-only and the checkpoint makes restarts exact.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle,
                                                      TimerValues)

from featurelake import schema
from featurelake.operators import detection

WATERMARK = "1 hour"

ALERT_FIELDS = ["event_id", "host", "ts", "rule", "name", "pid", "exe"]
MINUTE = 60_000_000
SPAN = 10 * MINUTE
# Hosts and executables are dealt to so many slices, which is also how many tasks can decide at once.
SLICES = 64
# Columns of a pending candidate; each is kept as an array per span of time.
PENDING = {"ts": int, "event_id": int, "rule": str, "name": str, "pid": int, "exe": str, "host": str, "exe_key": str}
PENDING_SCHEMA = ", ".join(f"{c} array<{'string' if kind is str else 'long'}>" for c, kind in PENDING.items())
STATE_PROVIDER = ("spark.sql.streaming.stateStore.providerClass",
                  "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
OUTPUT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("host", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("rule", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("pid", T.LongType()),
    T.StructField("exe", T.StringType()),
])


def read_snapshots(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Process snapshots as a stream of Parquet files with the declared schema."""
    reader = spark.readStream.schema(schema.SNAPSHOT)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _minute_end(us: int) -> int:
    return (us // MINUTE + 1) * MINUTE // 1000


class Cooldown(StatefulProcessor):
    """Releases candidates in event-time order and emits those that pass the cooldown of their host and executable.

    Each call is for one slice of all hosts and executables, as the state store is slow for many
    small values.  Pending rows lie in a map by span of time and first event id, so a batch
    writes its new rows only, however many are pending.  One timer per slice waits for the end
    of its earliest minute.  When it fires, all minutes that the watermark has passed are
    decided and removed, and so are alerts whose cooldown is over.
    """

    def __init__(self, seconds: int):
        self.gap = seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.recent = handle.getValueState("recent", "host array<string>, exe_key array<string>, us array<long>")
        self.timer = handle.getValueState("timer", "ms long")
        self.pending = handle.getMapState("pending", "span long, first_id long", PENDING_SCHEMA)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        earliest = None
        for batch in rows:
            times = batch["ts"].astype("datetime64[us]").astype("int64")
            for span, new in batch.assign(ts=times).groupby(times // SPAN):
                self._keep(int(span), zip(*([None if pd.isna(v) else kind(v) for v in new[c]] for c, kind in PENDING.items())))
            if len(times):
                earliest = min(times) if earliest is None else min(earliest, min(times))
        if earliest is not None:
            self._wake(_minute_end(int(earliest)))
        yield pd.DataFrame()

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.timer.clear()
        final = timerValues.getCurrentWatermarkInMs() * 1000 // MINUTE * MINUTE
        last = {(host, exe): us for host, exe, us in zip(*self.recent.get())} if self.recent.exists() else {}
        waiting, wake = sorted(self.pending.keys()), []
        for span, parts in groupby(waiting, key=lambda k: k[0]):
            if span * SPAN >= final:
                wake.append(span * SPAN)
                break
            rows = []
            for part in list(parts):
                rows += zip(*self.pending.getValue(part))
                self.pending.removeKey(part)
            rows.sort(key=lambda row: row[:2])
            n = bisect_left(rows, final, key=lambda row: row[0])
            emitted = []
            for row in rows[:n]:
                own = row[-2:]
                if own not in last or row[0] > last[own] + self.gap:
                    emitted.append(row)
                    last[own] = row[0]
            if n < len(rows):
                self._keep(span, rows[n:])
                wake.append(rows[n][0])
            out = pd.DataFrame(emitted, columns=[*PENDING])
            yield out.assign(ts=pd.to_datetime(out["ts"].astype("int64"), unit="us"))[ALERT_FIELDS]
        last = {own: us for own, us in last.items() if us + self.gap >= final}
        if last:
            self.recent.update(tuple(map(list, zip(*((*own, us) for own, us in last.items())))))
            wake.append(min(last.values()) + self.gap)
        else:
            self.recent.clear()
        if wake:
            self._wake(_minute_end(min(wake)))

    def _keep(self, span: int, rows: Iterable[tuple]) -> None:
        columns = tuple(map(list, zip(*rows)))
        self.pending.updateValue((span, columns[1][0]), columns)

    def _wake(self, ms: int) -> None:
        """Have the slice's timer fire at ``ms``, unless it fires earlier anyway."""
        current = self.timer.get()[0] if self.timer.exists() else None
        if current is None or ms < current:
            if current is not None:
                self.handle.deleteTimer(current)
            self.handle.registerTimer(ms)
            self.timer.update((ms,))

    def close(self) -> None:
        pass


def monitor_alerts(stream: DataFrame, verdicts: DataFrame, watermark: str = WATERMARK,
                   seconds: int = detection.COOLDOWN_SECONDS) -> DataFrame:
    """The alert stream: rules on non-system processes, then a per-(host, executable) cooldown."""
    deduped = stream.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(["event_id"])
    candidates = detection.rule_candidates(deduped, verdicts)
    dealt = candidates.withColumn("slice", F.pmod(F.xxhash64("host", "exe_key"), F.lit(SLICES)))
    return dealt.groupBy("slice").transformWithStateInPandas(
        Cooldown(seconds), OUTPUT_SCHEMA, "append", "eventTime")


def start_monitor(spark: SparkSession, source_dir: str, verdicts: DataFrame, sink_dir: str,
                  checkpoint_dir: str, files_per_trigger: int | None = None,
                  available_now: bool = True, interval: str = "5 seconds") -> StreamingQuery:
    """Start the monitor writing alerts to Parquet at ``sink_dir`` (append-only, exactly once).

    Its state needs RocksDB, which is chosen for this query only.
    """
    alerts = monitor_alerts(read_snapshots(spark, source_dir, files_per_trigger), verdicts)
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    name, provider = STATE_PROVIDER
    before = spark.conf.get(name)
    spark.conf.set(name, provider)
    try:
        return writer.start()
    finally:
        spark.conf.set(name, before)


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run to finish and surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
