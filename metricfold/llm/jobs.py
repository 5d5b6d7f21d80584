"""Ready-made corpus jobs: functions of (spark, data_dir) over the standard tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.llm import (importance, jaccard_join, license_scan, mixing, packing, passage_dedup, secret_scan, token_counts,
                            token_files, toxicity, vector_dedup, vector_search)
from metricfold.llm.tables import documents, staged
from metricfold.llm.vectors import usable
from metricfold.session import new_work_dir
from metricfold.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"),
                                  with_ids=False)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in freshly written token files."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), path)
    return token_files.read_token_files(spark, path, with_ids=False)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target and its places in the mix.

    A document is taken twice at most: ``shard`` and ``shard_order`` say where it
    comes first, ``last_shard`` and ``last_order`` where it comes last.  They are
    null if it isn't taken; repeated rows share them.
    """
    sized = staged(documents(spark, data_dir).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    taken = staged(mixing.take_words(sized), "quotas")
    place = F.struct("shard", "shard_order")
    mixed = (mixing.mix_sources(taken).groupBy("doc_id", "source", "size")
             .agg(F.sum("words").alias("_words"), F.min(place).alias("_first"), F.max(place).alias("_last")))
    repeats = taken.groupBy("doc_id", "source", "size", "source_size", "target").agg(F.count("*").alias("_rows"))
    mixed = mixed.withColumnsRenamed({"doc_id": "_doc_id", "source": "_source", "size": "_size"})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("doc_id", "source", "size")]
    words = F.coalesce("_words", F.lit(0))
    return (repeats.join(mixed, same[0] & same[1] & same[2], "left")
            .select("doc_id", "size", "source_size", "target", (words / F.col("_rows")).cast("long").alias("taken"),
                    "_first.shard", "_first.shard_order", F.col("_last.shard").alias("last_shard"), F.col("_last.shard_order").alias("last_order"),
                    F.explode(F.sequence(F.lit(1), "_rows")).alias("row")).drop("row"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, checksum of the pattern matches, all spans."""
    found = secret_scan.with_secrets(documents(spark, data_dir).select("doc_id", "text", "source"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != "bare")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in four, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    scored = toxicity.score_texts(docs, toxicity.fit_on_labels(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return jaccard_join.join_similar(documents(spark, data_dir))


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return token_counts.count_tokens(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector, by exact integer inner product."""
    vectors = read_table(spark, data_dir, "embeddings").filter(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = staged(vectors.select("vec_id", whole.alias("vector")), "whole-vectors")
    return vector_search.top_matches(vectors, vectors.filter("vec_id % 50 = 0"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate component of every vector, among those of its label."""
    return vector_dedup.link_vectors(read_table(spark, data_dir, "embeddings"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without passages of earlier documents."""
    return passage_dedup.remove_repeats(documents(spark, data_dir), with_text=False)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.scan_licenses(documents(spark, data_dir))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of all documents by their likeness to the benchmark, and the rank of the twentieth that is drawn."""
    return importance.resample(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
