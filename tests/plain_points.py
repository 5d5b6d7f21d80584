"""The archive and the decoded topic as plain Python points, for tests that restate a job."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict
from typing import NamedTuple

import pyarrow.parquet as pq

from tests import reference_decoder


class Point(NamedTuple):
    series: tuple  # metric, and tags as sorted pairs or None
    timestamp: int
    order: object  # arrival
    value: float


def archive(data_dir: str, copies: bool = False, valid: bool = True, finite: bool = False) -> list[Point]:
    points = []
    for r in pq.read_table(os.path.join(data_dir, "point_archive.parquet")).to_pylist():
        tags = None if r["tags"] is None else tuple(sorted((k, v) for k, v in r["tags"] if v is not None))
        points.append(Point((r["metric"], tags), r["timestamp"], r["seq"], r["value"]))
    if not copies:
        points = list({p.order: p for p in points}.values())
    if valid:
        points = [p for p in points if 0 <= p.timestamp <= 253402300799]
    return [p for p in points if math.isfinite(p.value)] if finite else points


def messages(data_dir: str) -> dict[tuple, tuple]:
    """(broker_time, payload, outcome of the decoder) of each distinct record by (partition, offset)."""
    rows = pq.read_table(os.path.join(data_dir, "point_messages.parquet")).to_pylist()
    return {(r["partition"], r["offset"]): (r["broker_time"], r["value"], reference_decoder.decode(r["value"])) for r in rows}


def topic(data_dir: str) -> list[Point]:
    return [Point((m, None if g is None else tuple(g)), ts, (time, *place), v)
            for place, (time, _, (reason, m, g, ts, v)) in messages(data_dir).items() if reason is None]


def grouped(points, key) -> dict:
    groups = defaultdict(list)
    for p in points:
        groups[key(p)].append(p)
    return groups


def stats(points: list[Point]) -> tuple:
    """count, sum, max, min, last and avg; NaN ranks above every number."""
    rank = lambda v: (math.isnan(v), v)
    values = [p.value for p in points]
    total = math.fsum(values) if all(map(math.isfinite, values)) else sum(values)
    return (len(values), total, max(values, key=rank), min(values, key=rank), max(points, key=lambda p: p.order).value,
            total / len(values))


def tags_of(text: str | None) -> tuple | None:
    return None if text is None else tuple(sorted(json.loads(text).items()))


def assert_rows(df, want: dict, keys: list[str]) -> None:
    """``df`` has the rows of ``want``, values by key; tags are compared parsed, doubles within rounding."""
    names = [c for c in df.columns if c not in keys]
    got = {}
    for r in df.collect():
        key = tuple(tags_of(r[k]) if k == "tags_json" else r[k] for k in keys)
        assert key not in got, key
        got[key] = tuple(r[c] for c in names)
    assert want and got.keys() == want.keys(), (len(got), len(want), list(got.keys() ^ want.keys())[:5])
    for key, values in want.items():
        for name, a, b in zip(names, got[key], values, strict=True):
            if isinstance(b, float) and a is not None:
                same = math.isnan(a) if math.isnan(b) else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
            else:
                same = a == b
            assert same, (key, name, a, b)
