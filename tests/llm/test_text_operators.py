"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from metricfold.llm import jaccard_join, mixing, packing, passage_dedup, secret_scan, token_counts, token_files, toxicity
from metricfold.session import new_work_dir

WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "é") for b in ("n", "sel", "mo", "x", "dar")]
BYTE_LEVEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(BYTE_LEVEL), reason="TOKENIZER_DIR is not set")


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Prose of random words with copies, near copies, odd white space and empty texts."""
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choices(WORDS, k=n))
    base = [prose(n) for n in (3, 40, 90, 200, 700)]
    near = [" ".join("edit" if rng.random() < 0.02 else w for w in base[3].split()) for _ in range(12)]
    odd = [None, "", "  \n\t ", "one", base[2].upper(), base[1] + "\n\n" + base[2], "a\n\n  b", base[1].replace(" ", "  ")]
    texts = [*base, *near, *odd, *base[1:3]]
    return [*enumerate(texts), (None, base[1]), (3, base[3])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i else None, 7) for i, t in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n long")


def test_similar_texts_share_a_component(docs):
    rows = made_up_texts()
    split = [(t or "").encode().lower().decode().split() for _, t in rows]  # only A to Z are folded
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in split]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if g == h and r[0] is not None), default=None) for g in group}
    want = [(r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group)]
    assert sorted(map(tuple, jaccard_join.join_similar(docs).collect()), key=str) == sorted(want, key=str)


def test_passages_of_earlier_documents_go(docs):
    rows, length = [(i, (t or "").encode()) for i, t in made_up_texts()], 50
    earliest = {}
    for i, t in rows:
        for k in range(len(t) - length + 1 if i is not None else 0):
            earliest[t[k:k + length]] = min(i, earliest.get(t[k:k + length], i))
    want = []
    for i, t in rows:
        gone = {b for k in range(len(t) - length + 1) if i is not None and earliest[t[k:k + length]] < i for b in range(k, k + length)}
        kept = bytes(b for k, b in enumerate(t) if k not in gone)
        want.append((i, len(t), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest()))
    got = passage_dedup.remove_repeats(docs, with_text=False).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_blind_trie_tells_strings_apart():
    rng = random.Random(1)
    tails = [bytes(rng.choices(b"ab", k=6)) for _ in range(200)]
    classes = passage_dedup.blind_trie_classes(tails)
    assert len(set(zip(classes, tails))) == len(set(classes)) == len(set(tails))


def test_mix_meets_its_targets(docs):
    sized = docs.withColumn("size", mixing.word_count(docs.text)).drop("text")
    taken = mixing.take_words(sized)
    mixed = mixing.mix_sources(taken, block_words=100, shard_blocks=4).collect()
    for row in taken.select("source", "source_size", "target").distinct().collect():
        words = sum(r.words for r in mixed if r.source == row.source)
        assert abs(words - row.target) <= 1 and row.target <= 2 * row.source_size
    assert len({r.shard for r in mixed}) > 1
    again = mixing.mix_sources(mixing.take_words(sized), block_words=100, shard_blocks=4).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def test_shards_get_random_shares_of_exact_quotas(spark):
    quotas = {1: 6400, 2: 3199, 3: 1, 4: 0}
    blocks = spark.createDataFrame([*quotas.items()], "source_no long, quota long")
    shares = mixing.split_quotas(blocks, 150).collect()
    assert all(sum(r.quota for r in shares if r.source_no == no) == quota for no, quota in quotas.items())
    counts = np.zeros((150, 5))
    for r in shares:
        counts[r.shard, r.source_no] = r.quota
    assert set(counts.sum(axis=1)) <= {63, 64, 65}
    # Drawn without replacement, a source's count has the variance n p (1 - p) (N - n) / (N - 1).
    expected = 64 * 2 / 3 * 1 / 3 * (9600 - 64) / 9599
    assert 0.7 * expected < counts[:, 1].var() < 1.3 * expected


def test_huge_quotas_are_split_at_once(spark):
    blocks = spark.createDataFrame([(1, 2 * 10 ** 8), (2, 10 ** 8)], "source_no long, quota long")
    halves = mixing.split_quotas(blocks, 2).filter("source_no = 1").collect()
    assert sum(r.quota for r in halves) == 2 * 10 ** 8
    assert 0 < abs(halves[0].quota - 10 ** 8) < 5 * (3 * 10 ** 8 / 18) ** 0.5 + 1


def test_secrets_are_found_judged_and_redacted(spark):
    # Invented credentials.
    example, live = "AKIA" + "EXAMPLE0" * 2, "b7db7aa4a5fcc78305"
    rows = [(k, f"é key {example} end", f"owner{k}") for k in range(5)]
    rows += [(9, f'xx password = "{live}" yy token=short', "me"), (10, None, None), (11, "", "me")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secret_scan.with_secrets(docs)
    out = {r.doc_id: r for r in secret_scan.redacted(found).select(
        "doc_id", secret_scan.listed(found.secrets).alias("spans"), "text").collect()}
    assert out[0].spans == "access:6:26" and out[0].text == "é key [example secret] end"
    assert out[9].spans == "assign:3:33,hex:15:33" and out[9].text == 'xx [secret]" yy token=short'
    assert out[10].text is None and out[11].spans == ""


def test_values_in_many_documents_of_one_owner_are_examples(spark):
    # Invented identifiers.
    common, rare = "build-7f3kq9x2m4c8v1n6-stamp", "key-5h2jw8r4t6y1p3z9-private"
    rows = [(k, f"see {common} here", "one") for k in range(30)] + [(40, f"see {rare} here", "one")]
    found = secret_scan.with_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    spans = {r.doc_id: [(s.kind, s.live, s.repositories, s.owners) for s in r.secrets] for r in found.collect()}
    assert spans == {**{k: [] for k in range(30)}, 40: [("bare", True, 1, 1)]}


def test_network_learns_words():
    rng = random.Random(2)
    # "grumble" stands for an insult.
    texts = [rng.choices(WORDS, k=60) + ["grumble"] * (k % 3 == 0) for k in range(400)]
    labels = np.array([k % 3 == 0 for k in range(400)], int)
    index, rows, bounds, language = toxicity.word_rows(pa.array([" ".join(t) for t in texts]))
    words = [rows[index[a:b]] for a, b in zip(bounds[:-1], bounds[1:])]
    network = toxicity.train(words[:300], labels[:300], language[:300])
    scores = network.scores(pa.array([" ".join(t) for t in texts[300:]] + ["", None]))
    assert ((scores[:-2] >= toxicity.CUT) == labels[300:]).mean() > 0.95 and np.isfinite(scores).all()


def test_thresholds_follow_all_labels(spark):
    rng = random.Random(3)
    # "grumble" stands for an insult that half of the toxic texts hold, "mutter" for a word that all of them
    # and a third of the clean ones hold.  One text in ten is toxic, so "mutter" alone must not decide.
    rows = [(k, " ".join(rng.choices(WORDS, k=30) + ["mutter"] * (k % 10 == 0 or k % 3 == 0) + ["grumble"] * (k % 20 == 0)),
             int(k % 10 == 0)) for k in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    network = toxicity.fit_on_labels(table.drop("toxic"), table.drop("text"), sample=400)
    scored = toxicity.score_texts(table, network).filter("predicted = 1").collect()
    assert len(scored) > 100 and sum(r.toxic for r in scored) > 0.9 * len(scored)


@needs_tokenizer
def test_tokens_survive_packing_files_and_counts(spark, docs):
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    true = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in made_up_texts()]
    pieces = packing.pack_documents(docs, BYTE_LEVEL, window=128).collect()
    assert sum(p.length for p in pieces) == sum(len(t) + 1 for _, t in true)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert any(i == p.doc_id and (t + [0])[p.start:p.start + p.length] == ids for i, t in true)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert sequences.setdefault(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] += p.length
    assert max(sequences.values()) <= 128
    path = new_work_dir(spark, "token-test")
    token_files.write_token_files(docs, BYTE_LEVEL, path, shard_ids=500)
    stored = token_files.read_token_files(spark, path).collect()
    want = [(i, zlib.crc32(np.array(t + [1], "<u4").tobytes())) for i, t in true]
    assert sorted(((r.doc_id, r.ids_crc32) for r in stored), key=str) == sorted(want, key=str)
    assert {r.doc_id: r.ids for r in token_files.read_token_files(spark, path, [7, 9]).collect()} == {
        r.doc_id: r.ids for r in stored if r.doc_id in (7, 9)}
    counts = token_counts.count_tokens(docs, BYTE_LEVEL).collect()
    assert sorted(r.n_tokens for r in counts) == sorted(len(t) for _, t in true)
    assert all(sum(r.section_tokens) == r.n_tokens for r in counts)


def test_texts_without_features(spark):
    rows = [(1, None), (2, ""), (None, " "), (2, "")]
    for size in (0, len(rows)):
        docs = spark.createDataFrame(rows[:size], "doc_id long, text string")
        found = [(r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.join_similar(docs).collect()]
        assert sorted(found, key=str) == sorted([(k, 0, k) for k, _ in rows[:size]], key=str)
        left = passage_dedup.remove_repeats(docs).collect()
        assert sorted((r.n_bytes, r.n_removed) for r in left) == sorted((len(t or ""), 0) for _, t in rows[:size])
