"""Dashboard and alert jobs restated in plain Python over the same tables."""

from __future__ import annotations

import os
import statistics

import pytest

from metricfold.operators import fleet, resampled
from metricfold.operators.downsample import flatten
from metricfold.plans import archive, dashboards
from tests.conftest import data_root
from tests.plain_points import archive as points_of
from tests.plain_points import assert_rows, grouped, stats

FROM_S, TO_S = archive.REPORT_FROM_S, archive.REPORT_TO_S


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request) -> str:
    return os.path.join(data_root(), request.param)


def test_aligned_series(spark, data_dir):
    want = {}
    for series, points in grouped(points_of(data_dir, valid=False), lambda p: p.series).items():
        newest = {}
        for p in points:
            for at in range(max(FROM_S, -(-p.timestamp // 60) * 60), min(TO_S, p.timestamp + 299) + 1, 60):
                newest[at] = max(newest.get(at, p), p, key=lambda p: (p.timestamp, p.order))
        want |= {(*series, at): (p.value, at - p.timestamp) for at, p in newest.items()}
    assert_rows(dashboards.align_series(spark, data_dir), want, ["metric", "tags_json", "at_s"])


@pytest.mark.parametrize(("size", "slide"), [(300, 60), (100, 70)])
def test_sliding_windows(spark, data_dir, size, slide):
    groups = {}
    for p in points_of(data_dir, copies=True):
        for start in range(p.timestamp // slide * slide, p.timestamp - size, -slide):
            groups.setdefault((*p.series, start * 1000), []).append(p)
    want = {key: (key[2] + size * 1000, *stats(points)) for key, points in groups.items()}
    assert_rows(dashboards.sliding_window_stats(spark, data_dir, size, slide), want, ["metric", "tags_json", "start_ms"])


def test_windows_that_do_not_overlap_are_the_usual_ones(spark, small_dir):
    sliding, usual = (sorted(map(str, df.collect())) for df in (
        dashboards.sliding_window_stats(spark, small_dir, 10, 10), archive.downsample(spark, small_dir)))
    assert sliding == usual


def test_anomalous_minutes(spark, data_dir):
    means, want, close = {}, {}, set()
    for (series, minute), points in grouped(points_of(data_dir, finite=True), lambda p: (p.series, p.timestamp // 60)).items():
        means.setdefault(series, {})[minute] = statistics.fmean(p.value for p in points)
    for series, minutes in means.items():
        for minute, mean in minutes.items():
            past = [minutes[m] for m in range(minute - 30, minute) if m in minutes]
            if len(past) >= 10:
                center, sd = statistics.fmean(past), statistics.stdev(past)
                sd = 0.0 if sd < 1e-9 * abs(center) else sd
                key = (*series, minute * 60000)
                if abs(abs(mean - center) - 3 * sd) <= 1e-9 * abs(center):
                    close.add(key)
                elif abs(mean - center) > 3 * sd:
                    want[key] = (mean, center, sd)
    got = dashboards.anomalous_minutes(spark, data_dir)
    assert not close
    assert_rows(got, want, ["metric", "tags_json", "start_ms"])


def test_rollup_by_tag(spark, data_dir):
    groups = {}
    for (series, minute), points in grouped(points_of(data_dir, finite=True), lambda p: (p.series, p.timestamp // 60)).items():
        key = (series[0], dict(series[1] or ()).get("dc"), minute * 60000)
        groups.setdefault(key, []).append((statistics.fmean(p.value for p in points), len(points)))
    want = {}
    for key, found in groups.items():
        means = [m for m, _ in found]
        want[key] = (len(means), sum(n for _, n in found), sum(means), statistics.fmean(means), max(means), min(means))
    assert any(k[1] is None for k in want)
    assert_rows(dashboards.rollup_by_tag(spark, data_dir), want, ["metric", "tag_value", "start_ms"])


def test_tiered_archive(spark, data_dir):
    def window(p):
        length = 10 if p.timestamp >= TO_S - 3600 else 60 if p.timestamp >= TO_S - 14400 else 3600
        return *p.series, length, p.timestamp // length * length * 1000
    points = points_of(data_dir)
    want = {key: (key[3] + key[2] * 1000, *stats(own)) for key, own in grouped(points, window).items()}
    got = dashboards.tiered_archive(spark, data_dir)
    assert_rows(got, want, ["metric", "tags_json", "resolution_s", "start_ms"])
    assert got.agg({"count": "sum"}).first()[0] == len(points)


def test_tiers_must_not_overlap(spark, small_dir):
    with pytest.raises(ValueError, match="cuts a window"):
        resampled.tiered_stats(archive.archive_points(spark, small_dir), TO_S + 10)


def newest_by_time(points) -> dict[tuple, list]:
    """Each series' points in order of time, of equal times the one that arrived last."""
    out = {}
    for series, own in grouped(points, lambda p: p.series).items():
        own.sort(key=lambda p: (p.timestamp, p.order))
        out[series] = list({p.timestamp: p for p in own}.values())
    return out


def test_hourly_usage(spark, data_dir):
    want = {}
    for series, points in newest_by_time(points_of(data_dir, finite=True)).items():
        for k, p in enumerate(points):
            end = min(p.timestamp + 300, points[k + 1].timestamp if k + 1 < len(points) else p.timestamp + 300)
            for hour in range(p.timestamp // 3600, (end - 1) // 3600 + 1):
                seconds = min(end, hour * 3600 + 3600) - max(p.timestamp, hour * 3600)
                covered, total = want.get((*series, hour * 3600000), (0, 0.0))
                want[*series, hour * 3600000] = covered + seconds, total + p.value * seconds
    want = {k: (covered, total, total / covered) for k, (covered, total) in want.items()}
    assert_rows(dashboards.hourly_usage(spark, data_dir), want, ["metric", "tags_json", "hour_ms"])


def episodes(points_by_series: dict, limits: dict) -> dict:
    want = {}
    for series, points in points_by_series.items():
        run = []
        for p in [*points, None]:
            above = p is not None and series[0] in limits and p.value > limits[series[0]]
            if run and not (above and p.timestamp - run[-1].timestamp <= 300):
                if run[-1].timestamp - run[0].timestamp >= 300:
                    want[*series, run[0].timestamp] = (run[-1].timestamp, len(run), max(q.value for q in run))
                run = []
            if above:
                run.append(p)
    return want


@pytest.mark.parametrize("limits", [dashboards.ALERT_LIMITS, {"http.server.duration_ms": 20, "cpu.user_pct": 30}])
def test_alert_episodes(spark, limits):
    data_dir = os.path.join(data_root(), "sf0.01")
    want = episodes(newest_by_time(points_of(data_dir, finite=True)), limits)
    found = fleet.episodes_above(dashboards.finite_rows(spark, data_dir), limits)
    assert_rows(flatten(found), want, ["metric", "tags_json", "start_s"])
