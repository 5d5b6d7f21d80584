"""Topic and archive jobs restated record by record in plain Python."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from metricfold.plans import archive, exports, rollups, topic
from tests import plain_points as plain
from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request) -> str:
    return os.path.join(data_root(), request.param)


def records(data_dir: str, table: str = "point_messages") -> dict[tuple, dict]:
    rows = pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()
    return {(r.get("topic"), r["partition"], r["offset"]): r for r in rows}


def compact(series: tuple, **fields) -> str:
    """JSON text of a series without null fields."""
    metric, tags = series
    named = {"metric": metric, "tags": None if tags is None else dict(tags), **fields}
    return json.dumps({k: v for k, v in named.items() if v is not None}, ensure_ascii=False, separators=(",", ":"))


def window_key(series: tuple, start_ms: int) -> str:
    return compact(series, window={"endMs": start_ms + 10000, "startMs": start_ms})


def as_bytes(value):
    return None if value is None else bytes(value)


def micros(time) -> int:
    return round(time.timestamp() * 1e6)


def test_keys(spark, data_dir):
    points = plain.archive(data_dir, valid=False)
    assert {r.seq: r.series_json for r in archive.series_keys(spark, data_dir).collect()} == {p.order: compact(p.series) for p in points}
    want = {p.order: window_key(p.series, p.timestamp // 10 * 10000) for p in plain.archive(data_dir)}
    assert {r.seq: r.key_json for r in archive.windowed_keys(spark, data_dir).collect()} == want


def test_clustered_copy(spark, data_dir):
    rows = exports.series_clustered_copy(spark, data_dir).collect()
    identity = lambda series, *rest: str((*series, *rest))
    want = sorted(identity(p.series, p.order, p.timestamp, p.value) for p in plain.archive(data_dir, copies=True))
    assert sorted(identity((r.metric, plain.tags_of(r.tags_json)), r.seq, r.timestamp, r.value) for r in rows) == want
    buckets = defaultdict(set)
    for r in rows:
        buckets[r.metric, r.tags_json].add(r.bucket)
    assert all(len(b) == 1 for b in buckets.values()) and {b for s in buckets.values() for b in s} <= set(range(200))


def test_redeliveries(spark, data_dir):
    groups = defaultdict(list)
    for r in records(data_dir).values():
        if r["value"] is not None:
            groups[r["key"], r["value"]].append(r)
    want = {k: (len(g), micros(min(r["broker_time"] for r in g)), micros(max(r["broker_time"] for r in g)), len({r["partition"] for r in g}))
            for k, g in groups.items() if len(g) > 1}
    report = topic.redelivery_report(spark, data_dir).selectExpr(
        "key", "payload", "copies", "unix_micros(first_time) a", "unix_micros(last_time) b", "partitions")
    assert want and {(as_bytes(r[0]), as_bytes(r[1])): tuple(r[2:]) for r in report.collect()} == want


def test_throughput_and_lag(spark, data_dir):
    points = plain.topic(data_dir)
    groups = plain.grouped(points, lambda p: (micros(p.order[0]) // 60_000_000 * 60_000_000, p.series[0]))
    want = {k: (len(g), len({p.series for p in g})) for k, g in groups.items()}
    got = topic.metric_throughput(spark, data_dir).selectExpr("unix_micros(minute_start) m", "metric", "points", "series")
    assert {(r.m, r.metric): (r.points, r.series) for r in got.collect()} == want
    lags = {part: sorted((micros(p.order[0]) - p.timestamp * 1_000_000) / 1e6 for p in g)
            for part, g in plain.grouped(points, lambda p: p.order[1]).items()}
    rank = lambda lag, share: lag[math.ceil(share * len(lag)) - 1]
    want = {(part,): (len(lag), rank(lag, 0.5), rank(lag, 0.99), lag[-1], sum(x > 5000 for x in lag), sum(x < 0 for x in lag))
            for part, lag in lags.items()}
    plain.assert_rows(topic.broker_lag_report(spark, data_dir), want, ["partition"])


def test_retries_count_once(spark, data_dir):
    raw, firsts = records(data_dir), {}
    for p in sorted(plain.topic(data_dir), key=lambda p: p.order):
        record = raw[None, *p.order[1:]]
        firsts.setdefault((record["key"], record["value"]), p)
    groups = plain.grouped(firsts.values(), lambda p: (*p.series, p.timestamp // 10 * 10000))
    want = {k: (k[2] + 10000, *plain.stats(g)) for k, g in groups.items()}
    plain.assert_rows(topic.downsample_without_retries(spark, data_dir), want, ["metric", "tags_json", "start_ms"])


def test_json_records(spark, data_dir):
    names = ("count", "sum", "max", "min", "last", "avg")
    got = {(r.topic, r.key_json): json.loads(r.value_json) for r in topic.json_rollup_batch(spark, data_dir).collect()}
    groups = plain.grouped(plain.topic(data_dir), lambda p: (p.series, p.timestamp // 10 * 10000))
    assert len(got) == 2 * len(groups)
    for (series, start_ms), own in groups.items():
        key, stats = window_key(series, start_ms), plain.stats(own)
        record, point = got["stats", key], got["point", key]
        assert list(record) == [*json.loads(key), *names]
        assert list(point) == ["value", "timestamp", *[k for k in json.loads(key) if k != "window"], "stats"]
        assert point["timestamp"] == start_ms // 1000 and point["stats"] == {n: record[n] for n in names}
        for name, value in zip(names, stats, strict=True):
            assert record[name] == "NaN" if math.isnan(value) else math.isclose(record[name], value, rel_tol=1e-9, abs_tol=1e-6)


def test_latest_points(spark, data_dir):
    latest = {}
    for r in sorted(records(data_dir, "rollup_records").values(), key=lambda r: r["offset"]):
        if r["topic"] == "rollup-points":
            key, value = json.loads(r["key"]), json.loads(r["value"] or "{}")
            tags = key.get("tags")
            tags = None if tags is None else tuple(sorted((k, v) for k, v in tags.items() if v is not None))
            window = key["window"]
            latest[key.get("metric"), tags, window["startMs"]] = (window["endMs"], value.get("value"), value.get("timestamp"), "stats" in value)
    plain.assert_rows(rollups.upsert_point_topic(spark, data_dir), latest, ["metric", "tags_json", "start_ms"])


def literal_max(points) -> float:
    return max([0.0, *[p.value for p in points if not math.isnan(p.value)]])


def test_both_semantics(spark, data_dir):
    want = {}
    for key, own in plain.grouped(plain.topic(data_dir), lambda p: (*p.series, p.timestamp // 10 * 10000)).items():
        count, total, largest, least, last, avg = plain.stats(own)
        want[key] = (key[2] + 10000, count, total, last, avg, largest, literal_max(own), least, last)
    plain.assert_rows(topic.downsample_semantics_switch(spark, data_dir), want, ["metric", "tags_json", "start_ms"])


def test_audit_of_published_stats(spark, data_dir):
    published, want = {}, {}
    for r in sorted(records(data_dir, "rollup_records").values(), key=lambda r: r["offset"]):
        if r["topic"] == "rollup-stats":
            key, value = json.loads(r["key"]), None if r["value"] is None else json.loads(r["value"])
            tags = key.get("tags")
            tags = None if tags is None else tuple(sorted((k, v) for k, v in tags.items() if v is not None))
            published[key.get("metric"), tags, key["window"]["startMs"]] = value
    published = {k: (v["count"], float(v["sum"]), float(v["max"])) for k, v in published.items() if v is not None}
    groups = plain.grouped(plain.topic(data_dir), lambda p: (*p.series, p.timestamp // 10 * 10000))
    same = lambda a, b: a == b or (a != a and b != b)
    for key in groups.keys() | published.keys():
        own, out = groups.get(key), published.get(key, (None,) * 3)
        mine = (len(own), sum(p.value for p in own), literal_max(own)) if own else (None,) * 3
        issue = "unpublished" if key not in published else "unexplained" if own is None else None
        if issue is None:
            near = same(mine[1], out[1]) or abs(mine[1] - out[1]) <= 1e-9 * sum(abs(p.value) for p in own)
            issue = None if mine[0] == out[0] and same(mine[2], out[2]) and near else "differs"
        if issue:
            want[key] = (issue, *[v for pair in zip(mine, out, strict=True) for v in pair])
    plain.assert_rows(topic.audit_published_stats(spark, data_dir), want, ["metric", "tags_json", "start_ms"])
