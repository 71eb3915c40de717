"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.llm.near_duplicates import drop_near_duplicates
from stockroom.llm.packing import pack_documents
from stockroom.llm.quality import clean_documents
from stockroom.llm.tokens import tokenizer_path
from stockroom.llm.toxicity import drop_toxic
from stockroom.session import scratch_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove bad lines, and documents that lose too much or fail as a whole."""
    return clean_documents(docs)


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that look toxic to a classifier fitted on the labelled ones."""
    return drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all that is left into training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = scratch_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
