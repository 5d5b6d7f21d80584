"""The hash tree against a plain recursive one, on documents made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from metricfold.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, tree int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc: tuple, text: str | None) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*doc[:4], text)])


def proofs(leaves: list[str]) -> tuple[str, list[list]]:
    """The root, and for each leaf its runs on the way up as (siblings before, siblings behind)."""
    paths, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for path, at in zip(paths, places, strict=True):
            first = at - at % 8
            path.append((nodes[first:at], nodes[at + 1:first + 8]))
        places = [at // 8 for at in places]
        nodes = [digest(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(docs: list[tuple]) -> set[tuple]:
    languages = sorted({d[2] for d in docs}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((d for d in docs if d[2] == lang), key=lambda d: (d[0] is not None, d[0] or 0, leaf(d, d[4]))) for lang in languages]
    trees = [proofs([leaf(d, d[4]) for d in group]) for group in groups]
    root, tops = proofs([r for r, _ in trees])
    out = set()
    for group, (subroot, paths), top in zip(groups, trees, tops, strict=True):
        for doc, path in zip(group, paths, strict=True):
            path, node = path + top, leaf(doc, doc[5])
            for left, right in path:
                node = digest(*left, node, *right)
            proof = digest(*[s for left, right in path for s in left + right])
            out.add((doc[0], leaf(doc, doc[4]), subroot, root, proof, node, node == root))
    return out


@pytest.mark.parametrize("piece_levels", [1, 4])
def test_tree_equals_a_recursive_one(spark, monkeypatch, piece_levels):
    monkeypatch.setattr(manifest, "TIER_LEVELS", piece_levels)
    monkeypatch.setattr(manifest, "_PIECE", 8 ** piece_levels)
    rng = random.Random(5)
    docs = []
    for k in range(700):
        text = rng.choice([None, "", "Été " * (k % 7), "x" * 20_000, f"Text {k}"])
        lang = rng.choice([None, "", "de", "é", *["en"] * 9]) if k else "alone"
        docs.append((None if k == 5 else k // 2 * 2, rng.choice([None, "a", "-"]), lang, rng.choice([None, k]), text,
                     text and text.lower() if k % 3 else text, 1))
    docs.append(docs[9])  # a repeated row
    got = manifest.check_documents(spark.createDataFrame(docs, SCHEMA), "received").collect()
    assert len(got) == len(docs) and set(map(tuple, got)) == expected(docs)
    assert {r.verified for r in got} == {True, False}


def test_small_tables(spark):
    one = [(1, "s", "en", 1, "x", "x", 1)]
    assert set(map(tuple, manifest.check_documents(spark.createDataFrame(one, SCHEMA)).collect())) == expected(one)
    assert manifest.check_documents(spark.createDataFrame([], SCHEMA)).collect() == []
