"""Prepare a text corpus for training: filter, deduplicate, mix and tokenize.

Each stage takes the documents that the one before kept.  Between stages the
documents are written as Parquet and read again, so a lost executor costs one
stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.llm.exact_copies import drop_exact_copies
from newslake.llm.near_copies import drop_near_copies
from newslake.llm.source_mix import mix_documents
from newslake.llm.subwords import encode_subwords
from newslake.llm.toxicity import drop_toxic_by_labels
from newslake.session import run_folder


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents, judged by what the labelled ones have in common."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return drop_toxic_by_labels(docs, labels)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal text keep the one of the smallest id."""
    return drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of documents that share most five-word sequences keep one."""
    return drop_near_copies(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document none, one or two times, so that sources meet their target sizes."""
    return mix_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text taken into subword ids."""
    return encode_subwords(docs).select(F.col("id").alias("doc_id"), "tokens")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("subwords", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; the result holds their subword ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
