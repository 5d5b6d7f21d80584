"""Output-topic jobs against their DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from metricfold.plans import rollups as R
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_views

CASES = [
    ("upsert_stats_topic", R.LATEST_STATS_SQL),
    ("rollup_stats_hourly", R.HOURLY_ROLLUP_SQL),
    ("stats_revision_history", R.REVISION_HISTORY_SQL),
    ("restarted_windows_report", R.RESTARTED_WINDOWS_SQL),
    ("reconcile_sinks", R.RECONCILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    got = getattr(R, name)(spark, data_dir)
    want = duck_views(data_dir).sql(sql)
    assert_same_rows(got, want)
