"""Tables that outlive a run: merged batch by batch, or upserted by a rerun."""

from __future__ import annotations

import math
import os
import random

import pytest

from metricfold.plans import rollups
from metricfold.sources.merged_table import MergedTable
from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request) -> str:
    return os.path.join(data_root(), request.param)


def test_merged_table_keeps_the_newest_row(spark, tmp_path):
    rng, newest = random.Random(2), {}
    table = MergedTable(str(tmp_path), ["k"], ["at", "n"], fan=3)
    for batch_id in range(20):
        rows = [(rng.choice([None, *range(9)]), rng.randrange(30), batch_id * 10 + n, None if n else "x") for n in range(6)]
        for row in rows:
            newest[row[0]] = max(newest.get(row[0], row), row, key=lambda r: r[1:3])
        batch = spark.createDataFrame(rows, "k int, at int, n int, v string")
        table.merge(batch, batch_id)
        if batch_id in (8, 13):  # repeated after a failure
            table.merge(batch, batch_id)
    assert {tuple(r) for r in table.read(spark).collect()} == set(newest.values())
    assert [os.path.basename(r) for r in table._runs(spark)] == ["run-0-8", "run-9-17", "run-18-18", "run-19-19"]


def test_backfill_again_changes_nothing(spark, small_dir, tmp_path):
    first, second = (sorted(map(str, rollups.backfill_downsample(spark, small_dir, str(tmp_path)).collect())) for _ in range(2))
    assert first == second and {"v0", "v1", "v2"} == set(os.listdir(tmp_path))
