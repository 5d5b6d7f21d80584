"""Importance resampling and its sort against plain Python, on texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from metricfold.llm import importance, radix_sort

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    vocabulary = ["Der", "é", "ÀB", "x1", "the", "long" * 40, "日本語" * 300, "of", "A", "z"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 19, 20, 60]))) for _ in range(300)]
    return [None, "", " .,-\n", "one", *texts, "The. of-A_z\x7fx1 " * 3000]


def test_weights_and_ranks(spark):
    texts, target = made_up_texts(), ["the of A the of A", None, "x1 z"]
    docs = [(k * 7 - 300, t) for k, t in enumerate(texts)] + [(-293, texts[1])]
    n = {t: features(t) for _, t in docs}
    s, t = Counter(b for _, x in docs for b in n[x][1]), Counter(b for x in target for b in features(x)[1])
    total, all_target = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total + 10000) / ((s[b] + 1) * (all_target + 10000))))
    want = []
    for doc_id, text in docs:
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, n[text][1]))
        want.append((doc_id, len(n[text][1]), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    eligible = sorted((r for r, (_, text) in zip(want, docs, strict=True) if n[text][0] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r: k + 1 for k, r in enumerate(eligible[:len(eligible) * 5 // 100])}
    assert rank
    got = importance.resample(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame([(x, 1) for x in target], "text string, row int")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((*r, rank.get(r)) for r in want), key=str)


def test_radix_ranks(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 0, 5, -1, 2 ** 63 - 1, -2 ** 63 + 1, *range(9)]), rng.randrange(-70_000, 70_000)) for _ in range(3000)]
    rows += rows[:50]
    got = radix_sort.radix_ranks(spark.createDataFrame(rows, "a long, b long").repartition(7), [("a", False), ("b", True)], block_rows=100)
    got = sorted(got.collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, len(rows) + 1))
    assert [(r.a, r.b) for r in got] == sorted(rows, key=lambda r: (math.inf if r[0] is None else -r[0], r[1]))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(docs, docs).collect() == []
    lone = spark.createDataFrame([(None, "a " * 30)], "doc_id long, text string")
    assert importance.resample(lone, docs).count() == 1
