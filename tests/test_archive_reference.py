"""Archive jobs against their DuckDB reference SQL on the small tables."""

from __future__ import annotations

import os

import pytest

from metricfold.plans import archive as A
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_views

CASES = [
    ("downsample", lambda: A.window_stats_sql(10)),
    ("downsample_hourly", lambda: A.window_stats_sql(3600)),
    ("downsample_daily", lambda: A.window_stats_sql(86400)),
    ("literal_downsample", lambda: A.LITERAL_WINDOW_STATS_SQL),
    ("compare_literal_intended", lambda: A.LITERAL_INTENDED_DIFF_SQL),
    ("series_totals", lambda: A.SERIES_TOTALS_SQL),
    ("per_point_revisions", lambda: A.RUNNING_WINDOW_STATS_SQL),
    ("valid_time_points", lambda: A.VALID_TIME_POINTS_SQL),
    ("event_time_points", lambda: A.EVENT_TIME_SQL),
    ("series_catalog", lambda: A.SERIES_CATALOG_SQL),
    ("hot_series_topk", lambda: A.HOT_SERIES_SQL),
    ("stale_series", lambda: A.STALE_SERIES_SQL),
    ("window_completeness", lambda: A.WINDOW_COMPLETENESS_SQL),
    ("missing_windows", lambda: A.MISSING_WINDOWS_SQL),
    ("state_size_estimate", lambda: A.STATE_SIZE_SQL),
    ("late_points_audit", lambda: A.LATE_POINTS_SQL),
    ("tag_key_inventory", lambda: A.TAG_KEY_INVENTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    got = getattr(A, name)(spark, data_dir)
    want = duck_views(data_dir).sql(sql())
    assert_same_rows(got, want)
