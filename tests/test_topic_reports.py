"""Reports over the input topic against plain Python over the same tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from metricfold.plans import topic
from tests import reference_decoder as ref
from tests.conftest import data_root


def records(data_dir: str) -> dict:
    rows = pq.read_table(os.path.join(data_dir, "point_messages.parquet")).to_pylist()
    return {(r["partition"], r["offset"]): r for r in rows}


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request) -> str:
    return os.path.join(data_root(), request.param)


def test_partition_balance(spark, data_dir):
    own, total = defaultdict(list), 0
    for r in records(data_dir).values():
        own[r["partition"]].append(r)
        total += 1
    want = {}
    for part, rows in own.items():
        keys = Counter(r["key"] for r in rows if r["key"] is not None)
        top = min(keys, key=lambda k: (-keys[k], k)) if keys else None
        want[part] = (len(rows), sum(r["key"] is None for r in rows), sum(len(r["value"] or b"") for r in rows),
                      pytest.approx(len(rows) / total), top, keys.get(top))
    got = {r[0]: tuple(bytes(v) if isinstance(v, bytearray) else v for v in r[1:])
           for r in topic.partition_balance(spark, data_dir).collect()}
    assert got == want


def test_quarantine_keeps_bytes(spark, data_dir):
    want = {k: (r["key"], r["value"], ref.decode(r["value"])[0]) for k, r in records(data_dir).items()}
    want = {k: v for k, v in want.items() if v[2] is not None}
    as_bytes = lambda v: None if v is None else bytes(v)
    got = {(r.partition, r.offset): (as_bytes(r.key), as_bytes(r.payload), r.reason)
           for r in topic.quarantine_messages(spark, data_dir).collect()}
    assert want and got == want


def test_reject_summary(spark, data_dir):
    hours, counts = Counter(), Counter()
    for r in records(data_dir).values():
        hour = r["broker_time"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        hours[hour] += 1
        counts[hour, ref.decode(r["value"])[0]] += 1
    want = {k: (n, pytest.approx(n / hours[k[0]])) for k, n in counts.items() if k[1] is not None}
    summary = topic.reject_summary(spark, data_dir).selectExpr("cast(hour_start as timestamp_ntz) h", "reason", "records", "share")
    assert {(r.h, r.reason): (r.records, r.share) for r in summary.collect()} == want
