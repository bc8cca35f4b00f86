"""Feature vectors against a plain-Python statement of their definitions."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from featurelake.plans import vectors as jobs


def test_version_one_drops_directories(spark):
    d = data_dir("sf0.001")
    widths = {len(r.features) for r in jobs.vectorize_records(spark, d, version=1).collect()}
    assert widths == {2351}
    with pytest.raises(ValueError):
        jobs.vectorize_records(spark, d, version=3)
