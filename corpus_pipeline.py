"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.llm import jaccard_join, mixing, packing, secret_scan, toxicity
from metricfold.llm.jobs import tokenizer_file
from metricfold.llm.tables import documents, staged
from metricfold.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that a classifier trained on the labelled ones doesn't reject."""
    network = toxicity.fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_texts(docs, network, ("_score", "_toxic")).filter("_toxic = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    found = jaccard_join.join_similar(docs)
    kept = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    kept = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced by marks."""
    found = secret_scan.with_secrets(docs.withColumnRenamed("secrets", "_own_secrets"))
    clean = secret_scan.redacted(found).drop("secrets").withColumnRenamed("_own_secrets", "secrets")
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, each as often as it is taken, in random order by shard.

    Where a source's quota ends inside a document, that document is taken or left
    whole.  Its text is cut only if it is so large a part of the source that the
    mix would miss the source's target by more than a tenth.
    """
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    sized = staged(keyed.select("doc_id", "_text", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    taken = staged(mixing.take_words(sized, slack=0.1), "quotas")
    copies = (mixing.mix_sources(taken).groupBy("doc_id", "_text", "size")
              .agg(F.collect_list(F.struct("shard", "shard_order", "words")).alias("_copies"))
              .withColumnsRenamed({"doc_id": "_doc_id", "_text": "_text_key", "size": "_size"}))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_text") == F.col("_text_key"))
    # Repeated rows share one list of copies.
    mixed = keyed.join(copies, same).dropDuplicates(["doc_id", "_text"]).withColumn("_copy", F.explode("_copies"))
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + mixing.WORD), F.lit(0))
    part = F.array_join(F.slice(words, F.lit(1), F.col("_copy.words").cast("int")), "")
    text = F.when(F.col("_copy.words") < F.col("_size"), part).otherwise(F.col("text"))
    mixed = mixed.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))
    return mixed.repartition("_copy.shard").sortWithinPartitions("_copy.shard", "_copy.shard_order").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents; each result is written before the next stage reads it."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
