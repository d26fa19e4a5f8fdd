"""The corpus pipeline: raw documents to token ids in five stages.

Every stage takes the documents its predecessor kept and returns documents
again; the last returns their tokens.  Stages are written as Parquet in
between, so a later one can be rerun on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.llm import byte_bpe, decontamination, line_dedup, ngram_join, quality_rules
from lakerefine.llm.staging import staged
from lakerefine.session import read_input


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    rejected = quality_rules.judged(docs).where("not kept").select(F.col("doc_id").alias("rejected")).distinct()
    return docs.join(rejected, F.col("doc_id").eqNullSafe(F.col("rejected")), "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier line resembles; one left
    without any word was a copy and goes."""
    left = line_dedup.remove_repeated_lines(docs).where("removed_lines = 0 or text rlike '\\\\S'")
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    copies = ngram_join.near_duplicates(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = decontamination.benchmark_matches(docs, read_input(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that decoding them gives."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(docs, vocabulary).drop("text", "n_chars")
    counted = encoded.withColumn("n_tokens", F.expr("cast(length(ids) div 4 as long)"))
    return byte_bpe.decode(counted, vocabulary, column="text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram join", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents of a data folder."""
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
