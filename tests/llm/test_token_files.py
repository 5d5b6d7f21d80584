"""Grammar compression of token ids, on random ids made up for the tests."""

from __future__ import annotations

import numpy as np

from metricfold.llm import token_files


def test_no_frequent_pair_is_left():
    rng = np.random.default_rng(6)
    phrase = rng.integers(0, 1000, 200)
    ids = np.concatenate([np.append(phrase, rng.integers(0, 1000, 50)) for _ in range(100)]).astype(np.uint32)
    last = np.arange(len(ids)) % 500 == 499
    symbols, ends, pairs = token_files.build_grammar(ids, last, 1000)
    within = np.stack([symbols[:-1], symbols[1:]], axis=1)[~ends[:-1]]
    assert np.unique(within, axis=0, return_counts=True)[1].max() < 24
    assert (token_files.expand(symbols, pairs, token_files.rule_sizes(pairs, 1000), 1000) == ids).all()
    assert ends.sum() == last.sum()


def test_short_texts_need_no_pairs():
    for ids, last in (([], []), ([5], [True]), ([5, 6], [True, True])):
        symbols, _, pairs = token_files.build_grammar(np.array(ids, np.uint32), np.array(last, bool), 1000)
        assert symbols.tolist() == ids and not len(pairs)


def test_places_of_rare_pairs_are_counted_once(monkeypatch):
    rng = np.random.default_rng(7)
    ids = np.concatenate([np.append([1, 2, 3, 4], rng.integers(10, 60_000, 400)) for _ in range(100)]).astype(np.uint32)
    counted, sort = [], np.sort
    monkeypatch.setattr(np, "sort", lambda codes: (counted.append(len(codes)), sort(codes))[1])
    pairs = token_files.build_grammar(ids, np.zeros(len(ids), bool), 60_000)[2]
    assert len(pairs) and counted[0] == len(ids) - 1
    assert len(counted) > 1 and max(counted[1:]) < len(ids) // 50
