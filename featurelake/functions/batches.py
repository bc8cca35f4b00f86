"""Wide rows in small Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

ROWS = 256


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, none of them copied.

    Spark hands over thousands of rows at once.  What a step computes from vectors of
    thousands of values is several times their size, so it is done for a few rows at a time.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


@contextmanager
def arrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run within hand at most ``rows`` rows at once to Python; the session's own limit returns afterwards."""
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, str(rows))
    try:
        yield
    finally:
        spark.conf.set(limit, before)
