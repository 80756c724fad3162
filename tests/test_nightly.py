"""Nightly drops are loaded exactly once; all answers are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from starmart.runtime import scratch_path
from starmart.sources.store import append_batch, appended

NIGHTS = [dt.datetime(2026, 5, day, 2) for day in (10, 11, 12, 13)]
SUBMITTED = dt.datetime(2026, 5, 9, 12)


def test_a_batch_that_runs_twice_appears_once(spark):
    root = scratch_path(spark, "appended")
    rows = lambda *ids: {"t": spark.createDataFrame([(i,) for i in ids], "id int")}
    assert appended(spark, root, "t", "id int").count() == 0
    assert [append_batch(spark, rows(1, 2), root, "monday"), append_batch(spark, rows(1, 2), root, "monday")] == [True, False]
    assert append_batch(spark, rows(2), root, "tuesday")
    assert sorted(r.id for r in appended(spark, root, "t", "id int").collect()) == [1, 2, 2]
