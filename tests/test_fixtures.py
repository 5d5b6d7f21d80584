"""Hand-written fixtures: core aggregation in both semantics, the exact wire
records, per-record revisions, and the nested-document export.  All inputs
are made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from metricfold.functions.series import tags_json
from metricfold.operators.documents import pretty_documents
from metricfold.operators.downsample import window_stats
from metricfold.sources.decode import accepted_points, decode_payloads

CORE = [
    '{"metric":"cpu","tags":{"host":"a","dc":"x"},"timestamp":100,"value":5.0}',
    '{"metric":"cpu","tags":{"dc":"x","host":"a"},"timestamp":109,"value":1.0}',
    '{"metric":"cpu","tags":{"host":"a","dc":"x"},"timestamp":103,"value":3.0}',
    '{"metric":"cpu","tags":{"host":"a","dc":"x"},"timestamp":110,"value":8.0}',
    '{"metric":"cpu","tags":{"host":"b","dc":"x"},"timestamp":101,"value":2.0}',
    '{"metric":"temp","tags":{},"timestamp":100,"value":-7.0}',
    '{"metric":"temp","tags":{},"timestamp":101,"value":-2.0}',
    '{"metric":"temp","timestamp":102,"value":4.0}',
    '{}',
]

# (metric, tags_json, start_ms): count, sum, max, min, last, avg, literal max, literal min
EXPECTED = {
    ("cpu", '{"dc":"x","host":"a"}', 100000): (3, 9.0, 5.0, 1.0, 3.0, 3.0, 5.0, 3.0),
    ("cpu", '{"dc":"x","host":"a"}', 110000): (1, 8.0, 8.0, 8.0, 8.0, 8.0, 8.0, 8.0),
    ("cpu", '{"dc":"x","host":"b"}', 100000): (1, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0),
    ("temp", "{}", 100000): (2, -9.0, -2.0, -7.0, -2.0, -4.5, 0.0, -2.0),
    ("temp", None, 100000): (1, 4.0, 4.0, 4.0, 4.0, 4.0, 4.0, 4.0),
    (None, None, 0): (1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
}


def _points(spark):
    raw = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(CORE)], "offset long, value binary")
    return accepted_points(decode_payloads(raw)).withColumnRenamed("offset", "seq")


def test_core_aggregation_both_semantics(spark):
    pts = _points(spark)
    for semantics, pick in (("intended", lambda e: e[:6]),
                            ("literal", lambda e: (e[0], e[1], e[6], e[7], e[4], e[5]))):
        out = window_stats(pts, semantics=semantics).withColumn("tags_json", tags_json(F.col("tag_entries")))
        got = {(r.metric, r.tags_json, r.start_ms): (r["count"], r["sum"], r["max"], r["min"], r["last"], r["avg"])
               for r in out.collect()}
        assert got == {k: pick(v) for k, v in EXPECTED.items()}, semantics
        ends = {r.end_ms - r.start_ms for r in out.collect()}
        assert ends == {10000}


def test_nested_document_export(spark):
    df = spark.createDataFrame(
        [(1, "Ben", None, 10, {"apache": "lee", "kafka": "benx", "1": "a", "good": "yes", "gone": None},
          {"name": "Lee", "age": 19}),
         (2, 'Q"uo\\te\n', None, None, {}, {"name": None, "age": None})],
        "user_id long, name string, nickName string, age long, books map<string,string>, "
        "friend struct<name:string,age:long>")
    docs = {r.user_id: r.json for r in pretty_documents(df, "user_id").collect()}
    assert docs[1] == """{
  "age" : 10,
  "books" : {
    "1" : "a",
    "apache" : "lee",
    "good" : "yes",
    "kafka" : "benx"
  },
  "friend" : {
    "age" : 19,
    "name" : "Lee"
  },
  "name" : "Ben",
  "user_id" : 1
}"""
    assert json.loads(docs[2]) == {"books": {}, "friend": {}, "name": 'Q"uo\\te\n', "user_id": 2}
    assert '"books" : { }' in docs[2] and not docs[2].endswith("\\n")
