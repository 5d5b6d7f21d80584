"""Jobs that compare series, restated in plain Python over the same tables."""

from __future__ import annotations

import json
import os
import statistics
from itertools import combinations

import pytest

from metricfold.operators.comparisons import folded, split_series, value_shifts
from metricfold.plans import dashboards
from tests.conftest import data_root
from tests.plain_points import archive, assert_rows, grouped


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request) -> str:
    return os.path.join(data_root(), request.param)


def first_null(text: str | None) -> tuple:
    return (text is not None, text or "")


def as_json(tags: tuple | None) -> str | None:
    return None if tags is None else json.dumps(dict(tags), ensure_ascii=False, separators=(",", ":"))


def test_rollout_impact(spark, data_dir):
    change, want = dashboards.ROLLOUT_S, {}
    for series, points in grouped(archive(data_dir, valid=False, finite=True), lambda p: p.series).items():
        before = [p.value for p in points if change - 7200 <= p.timestamp < change]
        after = [p.value for p in points if change <= p.timestamp < change + 7200]
        if before and after:
            share = lambda values, x: sum(v <= x for v in values) / len(values)
            want[series] = (len(before), len(after), statistics.fmean(before), statistics.fmean(after),
                            max(abs(share(before, x) - share(after, x)) for x in before + after))
    assert_rows(dashboards.rollout_impact(spark, data_dir), want, ["metric", "tags_json"])


def test_shift_of_extreme_values(spark):
    big = 1.7e308
    rows = [("m", None, t, v) for t, v in [(8, -big), (9, big), (10, big), (11, big)]]
    rows += [("same", None, 9, 1.0), ("same", None, 10, 1.0), ("gone", None, 9, 1.0)]
    points = spark.createDataFrame(rows, "metric string, tag_entries array<struct<key string, value string>>, timestamp long, value double")
    assert {r.metric: r["shift"] for r in value_shifts(points, 10, 5).collect()} == {"m": 0.5, "same": 0.0}


def test_host_correlations(spark, data_dir):
    hosts, want = {}, {}
    for (series, minute), points in grouped(archive(data_dir, finite=True), lambda p: (p.series, p.timestamp // 60)).items():
        host = dict(series[1] or ()).get("host")
        if host is not None:
            hosts.setdefault(host, {}).setdefault(series, {})[minute] = statistics.fmean(p.value for p in points)
    for host, found in hosts.items():
        for a, b in combinations(sorted(found, key=lambda s: (first_null(s[0]), as_json(s[1]))), 2):
            common = sorted(found[a].keys() & found[b].keys())
            if len(common) >= 10:
                x, y = ([found[s][m] for m in common] for s in (a, b))
                steady = any(statistics.stdev(v) <= 1e-9 * abs(statistics.fmean(v)) for v in (x, y))
                want[host, a[0], as_json(a[1]), b[0], as_json(b[1])] = (len(common), None if steady else statistics.correlation(x, y))
    got = dashboards.host_correlations(spark, data_dir)
    if want:
        assert_rows(got, want, ["host", "metric_a", "tags_a", "metric_b", "tags_b"])
    else:
        assert got.isEmpty()


def main_series(points: dict[tuple, int]) -> dict[tuple, tuple]:
    fold = lambda s: (folded(s[0]), None if s[1] is None else frozenset((folded(k), folded(v)) for k, v in s[1]))
    want = {}
    for group in grouped(points, fold).values():
        main = min(group, key=lambda s: (-points[s], first_null(s[0]), first_null(as_json(s[1]))))
        want |= {s: (points[s], main[0], as_json(main[1])) for s in group if len(group) > 1}
    return want


def test_split_series(spark, data_dir):
    points = {s: len(p) for s, p in grouped(archive(data_dir, valid=False), lambda p: p.series).items()}
    got, want = dashboards.unify_split_series(spark, data_dir), main_series(points)
    if want:
        assert_rows(got, want, ["metric", "tags_json"])
    else:
        assert got.isEmpty()


def test_spellings_of_one_series(spark):
    """Series made up for the test: absent tags, empty tags and null metrics stay apart."""
    series = [("Café ", None), ("café", None), ("café", None), ("café", ()), ("café", (("Host", "A"),)),
              ("CAFÉ", (("host", "a "),)), (None, None), ("", None)]
    counts = {s: series.count(s) for s in series}
    points = spark.createDataFrame([(m, None if t is None else list(t)) for m, t in series],
                                   "metric string, tag_entries array<struct<key string, value string>>")
    want = main_series(counts)
    assert len(want) == 4
    assert_rows(split_series(points), want, ["metric", "tags_json"])
