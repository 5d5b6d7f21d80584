"""The secret scan against Python's regular expressions, on texts with invented secrets."""

from __future__ import annotations

import random
import re
import time

from metricfold.llm import secret_scan

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS, HEX = re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")


def base_spans(text: str | None) -> list[tuple]:
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text) if len(m[0]) >= 16]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    hexes = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    piece = lambda: rng.choice([
        "é😀", " ", "\n", "word ", 'Password = "', "api_key:", "APIKEY  :  'x", "token=token=", "secret", "=", hexes(rng.choice([3, 12, 16, 40])),
        "AKIA" + hexes(rng.choice([5, 16])).upper(), "AKIAAKIA", "build-7f3kq9x2m4c8v1n6-stamp" + hexes(4)])
    return [None, "", "Token: short", *["".join(piece() for _ in range(rng.randrange(30))) for _ in range(400)]]


def test_base_spans_and_redaction(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "s", "x") for k, t in enumerate(texts)], "doc_id long, text string, source string, secrets string")
    found = secret_scan.redacted(secret_scan.with_secrets(docs))
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        spans = [(s.kind, s.start, s.end, s.live) for s in rows[k].secrets]
        assert [s[:3] for s in spans if s[0] != "bare"] == base_spans(text), text
        want, at = "", 0
        for _, start, end, live in spans:
            if start >= at:
                want += text[at:start] + ("[secret]" if live else "[example secret]")
            at = max(at, end)
        assert rows[k].text == (want + text[at:] if spans else text)


def test_texts_of_many_secrets(spark):
    rng = random.Random(1)
    text = " ".join("".join(rng.choices("0123456789abcdef", k=16)) for _ in range(60_000))  # a megabyte
    docs = spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")
    started = time.monotonic()
    row = secret_scan.redacted(secret_scan.with_secrets(docs)).first()
    assert len(row.secrets) == 60_000 and row.text == " ".join(["[secret]"] * 60_000)
    assert time.monotonic() - started < 60
