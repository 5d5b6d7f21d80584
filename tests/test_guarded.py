"""The guarded live job, late messages and repaired records, restated in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest

from metricfold.plans import topic
from metricfold.schemas import TOPIC_RECORD
from tests import plain_points as plain
from tests import reference_decoder
from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request) -> str:
    return os.path.join(data_root(), request.param)


def window(p) -> tuple:
    return *p.series, p.timestamp // 10 * 10000


def ahead(p) -> bool:
    return p.timestamp > math.floor(p.order[0].timestamp()) + 3600


def publish(spark, source: str, number: int, points: list[tuple], payload: bytes | None = None) -> None:
    """One more file of the topic: made-up points (offset, event time), received at 12:00."""
    noon = dt.datetime(2026, 6, 1, 12)
    rows = [(0, offset, noon, None, payload or json.dumps({"metric": "m", "timestamp": ts, "value": 1}).encode()) for offset, ts in points]
    spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.parquet(f"{source}/part-{number}")


def test_late_messages(spark, data_dir):
    want, seen = {}, None
    for p in sorted(plain.topic(data_dir), key=lambda p: p.order):
        if seen is not None and p.timestamp // 10 * 10 + 10 <= seen - 5000:
            want[p.order[1:]] = (*p.series, p.timestamp, seen, seen - p.timestamp)
        seen = p.timestamp if seen is None else max(seen, p.timestamp)
    got = {(r.partition, r.offset): (r.metric, plain.tags_of(r.tags_json), r.timestamp, r.max_seen, r.lateness_s)
           for r in topic.late_messages_audit(spark, data_dir).collect()}
    assert want and got == want


def repaired(payload: bytes | None):
    """The payload without unknown fields, and with a time in milliseconds turned into seconds."""
    try:
        fields = json.loads(payload.decode(), parse_int=reference_decoder.Number, parse_float=reference_decoder.Number)
        fields = {k: v for k, v in fields.items() if k in reference_decoder.FIELDS}
        if float(fields.get("timestamp") or 0) > reference_decoder.MAX_TS:
            fields["timestamp"] = str(int(float(fields["timestamp"])) // 1000)
    except (AttributeError, TypeError, ValueError):
        return reference_decoder.decode(payload)
    return reference_decoder.decode(json.dumps(fields).encode())


def test_repaired_records(spark, data_dir):
    records = plain.messages(data_dir)
    again = {place: (time, repaired(payload)) for place, (time, payload, found) in records.items() if found[0]}
    mended = [plain.Point((m, None if g is None else tuple(g)), ts, (time, *place), v)
              for place, (time, (reason, m, g, ts, v)) in again.items() if reason is None]
    new = plain.grouped(mended, window)
    want = {key: (key[2] + 10000, len(new[key]), *plain.stats(own))
            for key, own in plain.grouped(plain.topic(data_dir) + mended, window).items() if key in new}
    plain.assert_rows(topic.repair_rejected_records(spark, data_dir), want, ["metric", "tags_json", "start_ms"])
    left = topic.repair_records(spark, data_dir).table(spark, "quarantine").collect()
    assert {(r.partition, r.offset): r.reason for r in left} == {k: found[0] for k, (_, found) in again.items() if found[0]}
