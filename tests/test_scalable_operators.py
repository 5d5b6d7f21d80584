"""Operators built to split hot groups, checked against plain computations.

Small chunk widths and sketch accuracies force the multi-chunk and
bracketing paths that large data would take.
"""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from metricfold.functions.series import with_series
from metricfold.operators import archive_reports, sketches
from metricfold.operators.quantiles import nearest_rank
from metricfold.plans import archive as A
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_views


@pytest.mark.parametrize("width", [1, 64, 4096])
def test_per_point_revisions_any_chunk_width(spark, width):
    data_dir = os.path.join(data_root(), "sf0.001")
    got = A.per_point_revisions(spark, data_dir, chunk_width=width)
    want = duck_views(data_dir).sql(A.RUNNING_WINDOW_STATS_SQL)
    assert_same_rows(got, want)


@pytest.mark.parametrize("width", [1, 1000])
def test_late_points_any_chunk_width(spark, width):
    data_dir = os.path.join(data_root(), "odd")
    got = archive_reports.late_points(A.archive_points(spark, data_dir), chunk_width=width)
    want = duck_views(data_dir).sql(A.LATE_POINTS_SQL)
    assert_same_rows(got, want)


@pytest.mark.parametrize("accuracy", [10, 10000])
def test_nearest_rank_exact(spark, accuracy):
    rnd = random.Random(3)
    rows = [("a", float(rnd.randint(0, 50))) for _ in range(3000)]           # many ties
    rows += [("b", rnd.expovariate(1.0)) for _ in range(777)]
    rows += [("c", 5.0)]                                                        # single value
    rows += [(None, float(i)) for i in range(10)]                               # null group key
    df = spark.createDataFrame(rows, "g string, v double")
    qs = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p0": 0.0, "p100": 1.0}
    got = {r.g: r for r in nearest_rank(df, ["g"], "v", qs, accuracy=accuracy).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        vals.sort()
        for name, q in qs.items():
            want = vals[max(1, math.ceil(q * len(vals))) - 1]
            assert getattr(got[g], name) == want, (g, name)
        assert got[g].n == len(vals)


def test_heavy_hitters_bounds(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    pts = with_series(spark.read.parquet(os.path.join(data_dir, "point_archive.parquet")))
    got = {(r.metric, r.tags_json): r.points_est for r in sketches.heavy_hitters(pts.repartition(8)).collect()}
    exact = {(r.metric, r.tags_json): r.n for r in
             A.flatten(pts.groupBy("metric", "tag_entries").agg(F.count(F.lit(1)).alias("n"))).collect()}
    total = sum(exact.values())
    for key, n in exact.items():
        if n > 0.01 * total:
            assert key in got, key
        if n < 0.005 * total:
            assert key not in got, key
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.005 * total


def test_cardinality_and_quantiles_error(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    card = A.approx_series_cardinality(spark, data_dir).collect()
    con = duck_views(data_dir)
    exact = dict(((m, h), n) for m, h, n in con.sql(
        f"""SELECT metric, (timestamp // 3600) * 3600000 AS h,
                   count(DISTINCT coalesce({A.TAGS_JSON_SQL}, '<absent>'))
            FROM point_archive WHERE {A.VALID_TIME_SQL} GROUP BY ALL""").fetchall())
    assert len(card) == len(exact)
    for r in card:
        n = exact[(r.metric, r.hour_ms)]
        assert abs(r.series_est - n) <= 0.05 * n
    q = A.approx_value_quantiles(spark, data_dir).collect()
    vals = {}
    for m, tj, h, v in con.sql(
            f"""SELECT metric, {A.TAGS_JSON_SQL}, (timestamp // 3600) * 3600000, value
                FROM point_archive WHERE {A.VALID_TIME_SQL}""").fetchall():
        if not math.isnan(v):
            vals.setdefault((m, tj, h), []).append(v)
    assert len(q) == len(vals)
    for r in q:
        group = sorted(vals[(r.metric, r.tags_json, r.hour_ms)])
        n = len(group)
        assert r.points == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            x = getattr(r, name)
            assert x in group
            assert sum(1 for v in group if v <= x) >= (p - 0.01) * n
            assert sum(1 for v in group if v >= x) >= (1 - p - 0.01) * n
