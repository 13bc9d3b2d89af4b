"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a training corpus.

Each stage takes all documents that the one before kept and returns documents again; the last returns ids.
Stages are written as Parquet and reread, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxyard.llm.chunked_bpe import encode_documents
from boxyard.llm.decontamination import find_benchmark_items, split_items
from boxyard.llm.encoder import tokenizer_path
from boxyard.llm.near_copies import group_near_copies
from boxyard.llm.quality import score_quality, train
from boxyard.llm.repeats import remove_repeats
from boxyard.llm.texts import read, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labels, accepts."""
    scored = score_quality(docs.withColumnRenamed("score", "_score"), train(docs, read(spark, sf_dir, "labels")))
    return scored.where("score >= 0.5").drop("score").withColumnRenamed("_score", "score").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies.

    Documents without an id can't be told apart: if one of them stays, all do, but for equal texts.
    """
    groups = group_near_copies(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = stored(groups.groupBy(F.col("doc_id").alias("kept")).count(), "kept_documents")
    out = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept")), "left_semi")
    return out if kept.where("count > 1").isEmpty() else out.dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that also stand elsewhere."""
    length = F.char_length(F.coalesce("text", F.lit(""))).cast("bigint")
    return remove_repeats(docs).withColumn("n_chars", length).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_benchmark_items(docs, split_items(read(spark, sf_dir, "benchmark")))
    leaked = leaks.select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("leaked")), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs.select("doc_id", "lang", "source", "text"), tokenizer_path(), decode=False)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_copy),
    ("substring dedup", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_").lower())
    return docs
