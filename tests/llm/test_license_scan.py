"""Licence scan against plain Python, on texts made up for the test."""

from __future__ import annotations

import random
import re

from metricfold.llm import license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def made_up_texts() -> list[str | None]:
    rng = random.Random(6)
    notices = [t for listed in license_scan.NOTICES.values() for t in listed] + [*license_scan.PHRASES, "cc", "by", "license"]
    texts = [None, "", "cc", "CC\nby", "cc-by cc by", "all rights  reserved.", "general public", "license", "ÀLL rights reserved"]
    for k in range(400):
        parts = [rng.choices(["the", "of", "river", "license", "public", "é"], k=rng.randrange(90))]
        for _ in range(rng.randrange(3)):
            notice = rng.choice(notices).split()
            parts += [[w for w in notice if rng.random() < rng.choice([1, 1, 0.9])], rng.choices(["lake", "to", "free"], k=rng.randrange(60))]
        texts.append(rng.choice([" ", "\n", "* "]).join(w for p in parts for w in p))
    return [*texts, texts[-1], "The river " * 20_000 + "released under the MIT License"]


def test_scan_equals_plain_python(spark):
    texts = made_up_texts()
    sets = []
    for label, listed in license_scan.NOTICES.items():
        sets += [(label, set(zip(words_of(t), words_of(t)[1:]))) for t in listed]
    half = max(len(words_of(t)) for listed in license_scan.NOTICES.values() for t in listed)
    want = []
    for doc_id, text in enumerate(texts):
        words, places, base = words_of(text), [], set()
        for phrase, label in license_scan.PHRASES.items():
            phrase = phrase.split()
            found = [k for k in range(len(words)) if words[k:k + len(phrase)] == phrase]
            places += found
            base |= {label} if found else set()
        labels, best = set(base), 0.0
        for start in range(0, len(words), half):
            block = words[start:start + 2 * half]
            block = set(zip(block, block[1:]))
            for label, pairs in sets:
                if 10 * len(block & pairs) >= 8 * len(pairs):
                    labels.add(label)
                    best = max(best, len(block & pairs) / len(pairs))
        want.append((doc_id, len(words), len(places), min(places, default=None), max(places, default=None),
                     ",".join(sorted(base)), ",".join(sorted(labels)), 1.0 if base else best))
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, labels string, row int")
    got = sorted(map(tuple, license_scan.scan_licenses(docs).collect()))
    assert got == want
    assert len({r[6] for r in want}) > 20 and any(0 < r[7] < 1 for r in want)


def test_small_tables(spark):
    assert license_scan.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = [(None, "all rights reserved"), (1, None), (1, None)]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.labels) for r in got) == [("1", ""), ("1", ""), ("None", "reserved")]
