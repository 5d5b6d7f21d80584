"""The corpus pipeline's stages on small rows made up for the tests."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, predicted string, secrets string, text_key string"


def odd_rows() -> list[tuple]:
    """Nulls, repeated rows, copies and an invented credential, with columns named like the stages' own."""
    prose = " ".join(f"word{k}" for k in range(60))
    texts = [prose, prose, prose + " more", "", None, 'password = "b7db7aa4a5fcc78305"', "vile words here", "fine words here"]
    rows = [(k, t, "en", f"s{k % 3}", len(t or ""), "own", "own", "own", "own") for k, t in enumerate(texts)]
    return [*rows, rows[7], (None, "no id at all", None, None, None, "own", "own", "own", "own")]


@pytest.fixture(scope="module")
def labels_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(6, 0, 1), (7, 1, 0), (0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("stage", [s for s in corpus_pipeline.STAGES if s[0] != "packing"], ids=lambda s: s[0])
def test_stages_keep_columns_and_take_odd_rows(spark, labels_dir, stage, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    out = stage[1](spark, docs, labels_dir)
    assert out.schema.simpleString() == docs.schema.simpleString()
    assert all((r.score, r.predicted, r.secrets, r.text_key) == ("own",) * 4 for r in out.collect())


def test_one_of_each_group_of_near_duplicates_stays(spark):
    docs = spark.createDataFrame(odd_rows(), COLUMNS)
    kept = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [0, 3, 4, 5, 6, 7, None]


def test_secrets_are_replaced_and_other_texts_kept(spark):
    docs = spark.createDataFrame(odd_rows(), COLUMNS)
    clean = corpus_pipeline.redact_secrets(spark, docs, "").collect()
    assert len(clean) == len(odd_rows())
    assert {r.doc_id: r.text for r in clean} == {r[0]: "[secret]\"" if r[0] == 5 else r[1] for r in odd_rows()}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_every_document_is_packed(spark):
    docs = spark.createDataFrame(odd_rows(), COLUMNS)
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in packed} == {r[0] for r in odd_rows()}


def test_mix_keeps_texts_whole(spark):
    # Every source has documents of 1 to 40 words and a quota that ends inside one of them.
    rows = [(100 * s + n, " ".join(f"w{n}x{k}" for k in range(n)), f"s{s}", 0) for s in range(6) for n in range(1, 41)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    texts = {r[0]: r[1] for r in rows}
    assert mixed and all(r.text == texts[r.doc_id] for r in mixed)
    words = sum(len(r.text.split()) for r in mixed)
    assert abs(words - 1.5 * 6 * 820) <= 6 * 20


def test_mix_cuts_a_text_that_is_most_of_its_source(spark):
    rows = [(s, " ".join(f"w{k}" for k in range(1000)), f"s{s}", 0) for s in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    words = sum(len(r.text.split()) for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    assert abs(words - 4500) <= 3
