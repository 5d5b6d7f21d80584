"""Vector operators against brute force, on small vectors made up for the tests."""

from __future__ import annotations

import numpy as np

from metricfold.llm import vector_dedup, vector_search


def test_near_vectors_link(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(60, 32))
    points = np.concatenate([points, points[:40] + 0.05 * rng.normal(size=(40, 32)), points[:5]])
    rows = [(k, [float(x) for x in p], (k - 100 if k >= 100 else k % 60) % 3) for k, p in enumerate(points)]
    rows += [(200, None, 1), (201, [0.0] * 32, 1), (202, [float("nan")] * 32, 1), (203, rows[0][1], None)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vector_dedup.link_vectors(docs).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:105]])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    assert [got[k].n_links for k in range(105)] == (near.sum(axis=1) - 1).tolist()
    assert got[100].component_id == 0 and not got[100].kept
    assert all(got[k].n_links == 0 and got[k].kept for k in (200, 201, 202, 203))


def test_split_trees_find_the_links(spark):
    # Scattered pairs, a dense group that no direction splits, and a label with few vectors.
    rng = np.random.default_rng(5)
    points = rng.normal(size=(1500, 32))
    points = np.concatenate([points, points[:700] + 0.08 * rng.normal(size=(700, 32)), points[3] + 0.1 * rng.normal(size=(400, 32))])
    labels = np.where(np.arange(len(points)) % 20 == 0, 1, 0)
    rows = [(k, p.tolist(), int(label)) for k, (p, label) in enumerate(zip(points, labels, strict=True))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    want = near.sum(axis=1) - 1
    got = np.array([r.n_links for r in vector_dedup.link_vectors(table, leaf_size=150, sample=100).orderBy("vec_id").collect()])
    assert (got <= want).all() and got.sum() >= 0.95 * want.sum() and want.max() > 150


def test_ids_may_repeat_with_other_vectors(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 0.01], 0), (2, [1.0, 0.01], 0), (3, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in vector_dedup.link_vectors(table).collect())
    assert got == [(1, 0, 1), (1, 2, 1), (2, 2, 1), (2, 2, 1), (3, 0, 3)]
    assert vector_dedup.link_vectors(table.limit(0)).collect() == []


def test_search_is_exact(spark):
    rng = np.random.default_rng(3)
    points = rng.integers(-50, 50, (300, 16))
    points[100:110] = points[0]
    table = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, vector array<long>")
    got = vector_search.top_matches(table, table.filter("vec_id % 50 = 0"), block=64, query_block=4).collect()
    want = []
    for q in range(0, 300, 50):
        scores = points @ points[q]
        order = [int(k) for k in np.lexsort((np.arange(300), -scores)) if k != q][:5]
        want += [(q, r, k, int(scores[k])) for r, k in enumerate(order, 1)]
    assert sorted(map(tuple, got)) == want


def test_search_stops_on_proof_and_stays_exact():
    rng = np.random.default_rng(6)
    points = np.repeat(rng.integers(-100, 100, (40, 16)), 10, axis=0) + rng.integers(-2, 3, (400, 16))
    points[7], ids = 0, np.arange(400)
    postings, lengths = vector_search.posting_segments(points)
    assert len(postings) == np.count_nonzero(points) == lengths.sum()
    want = []
    for q in range(0, 400, 7):
        scores = points @ points[q]
        want += [(q, int(k), int(scores[k])) for k in [k for k in np.lexsort((ids, -scores)) if k != q][:5]]
    asked = ids[::7]
    assert list(vector_search.search_block(points[asked], asked, points, ids, postings, lengths, 5)) == want
