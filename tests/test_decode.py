"""The payload decoder against hand-written cases and a record-by-record
Python statement of the same rules over whole test tables."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from metricfold.plans import topic
from metricfold.sources.decode import decode_payloads
from tests import reference_decoder as ref
from tests.conftest import data_root

# Made-up payloads, several deliberately malformed, one per decoding rule.
CASES = [
    (b'{"value":"1.5","timestamp":"12","metric":"m"}', (None, "m", None, 12, 1.5)),
    (b'{"value":1,"timestamp":12.9,"metric":7}', (None, "7", None, 12, 1.0)),
    (b'{"value":null,"metric":"m"}', (None, "m", None, 0, 0.0)),
    (b'{"tags":{"b":true,"a":1,"c":null}}', (None, None, [("a", "1"), ("b", "true")], 0, 0.0)),
    (b'{"tags":{"a":"1","a":"2"}}', (None, None, [("a", "2")], 0, 0.0)),
    (b'{"tags":{}}', (None, None, [], 0, 0.0)),
    (b'{"metric":1.50,"value":1.50,"tags":{"a":1e3,"b":-0.0,"c":"x: 1.0 \\"2.0","2.0":true,"a":1.0}}',
     (None, "1.50", [("2.0", "true"), ("a", "1.0"), ("b", "-0.0"), ("c", 'x: 1.0 "2.0')], 0, 1.5)),
    (b'{"metric" : -1E+05 , "tags":{"n":12345678901234567890123}}', (None, "-1E+05", [("n", "12345678901234567890123")], 0, 0.0)),
    (b'{"value":2,"timestamp":5,"stats":{"count":9}}', (None, None, None, 5, 2.0)),
    (b'{"value":"NaN","timestamp":-0.5}', (None, None, None, 0, float("nan"))),
    (b'{"metric":"\\u00e9t\\u00e9","value":5.623e-01}', (None, "été", None, 0, 0.5623)),
    (b'{"value":1,"timestamp":1,"unit":"ms"}', ("unknown_field",) + (None,) * 4),
    (b'{"value":"abc"}', ("bad_type",) + (None,) * 4),
    (b'{"value":true}', ("bad_type",) + (None,) * 4),
    (b'{"value":"12,5"}', ("bad_type",) + (None,) * 4),
    (b'{"tags":{"a":{"z":1}}}', ("bad_type",) + (None,) * 4),
    (b'{"tags":"x"}', ("bad_type",) + (None,) * 4),
    (b'{"metric":["a"]}', ("bad_type",) + (None,) * 4),
    (b'{bad', ("malformed",) + (None,) * 4),
    (b'[{"value":1}]', ("malformed",) + (None,) * 4),
    (b'{"metric"\xff\xfe:"m"}', ("malformed",) + (None,) * 4),
    (b'null', ("null_payload",) + (None,) * 4),
    (None, ("null_payload",) + (None,) * 4),
    (b'{"value":1,"timestamp":-1}', ("bad_time",) + (None,) * 4),
    (b'{"value":1,"timestamp":9223372036855}', ("bad_time",) + (None,) * 4),
    (b'{"value":1,"timestamp":253402300799}', (None, None, None, 253402300799, 1.0)),
]


def _decoded_rows(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "offset long, value binary")
    out = decode_payloads(df).orderBy("offset").collect()
    return [(r.reason, r.metric, None if r.tag_entries is None else [(e.key, e.value) for e in r.tag_entries],
             r.timestamp, r.value) for r in out]


def test_hand_written_cases(spark):
    got = _decoded_rows(spark, [p for p, _ in CASES])
    for (payload, want), have in zip(CASES, got):
        assert have[:4] == want[:4], payload
        assert ref.same_value(have[4], want[4]), payload


def test_reference_agrees_with_cases():
    for payload, want in CASES:
        have = ref.decode(payload)
        assert have[:4] == want[:4] and ref.same_value(have[4], want[4]), payload


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table_matches_reference(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    table = pq.read_table(os.path.join(data_dir, "point_messages.parquet")).to_pylist()
    want = {}
    for r in table:
        want[(r["partition"], r["offset"])] = ref.decode(r["value"])
    accepted = {(r.partition, r.offset): r for r in topic.decode_messages(spark, data_dir).collect()}
    rejected = {(r.partition, r.offset): r.reason for r in topic.quarantine_messages(spark, data_dir).collect()}
    assert len(accepted) + len(rejected) == len(want)
    for key, (reason, metric, tags, ts, value) in want.items():
        if reason is not None:
            assert rejected.get(key) == reason, (key, reason, rejected.get(key))
            continue
        row = accepted[key]
        got_tags = None if row.tags_json is None else list(
            json.loads(row.tags_json, object_pairs_hook=lambda p: p))
        assert (row.metric, got_tags, row.timestamp) == (metric, tags, ts), key
        assert ref.same_value(row.value, value), key


def test_decoded_rows_hold_no_parsed_json(spark):
    """Parsed payloads are several times larger than their text; rows leave them behind once decoded."""
    records = spark.createDataFrame([(b'{"metric":"m","tags":{"a: 1":"x","b":"y"}}',)], "value binary")
    decoded = decode_payloads(records)
    assert decoded.select("metric", "tag_entries").collect() == [("m", [("a: 1", "x"), ("b", "y")])]
    generated = decoded._jdf.queryExecution().optimizedPlan()
    assert "variant" not in generated.children().head().schema().simpleString()
