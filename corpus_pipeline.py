"""Preparing a training corpus: from raw documents to packed sequences.

Each stage takes what the one before kept, decides on whole texts, and hands on the same columns;
the last returns training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.llm.decontamination import without_benchmark_text
from riverbed.llm.packing import pack_sequences
from riverbed.llm.quality import good_documents
from riverbed.llm.simhash import without_near_duplicates
from riverbed.llm.toxicity import civil_documents
from riverbed.session import work_path
from riverbed.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return good_documents(docs, read_table(spark, data_dir, "labels"))


def keep_civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return civil_documents(docs, read_table(spark, data_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_sequences(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", keep_civil),
    ("SimHash near-duplicates", keep_distinct),
    ("benchmark decontamination", keep_unseen),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``data_dir``; each result is written and read again."""
    work = work_path(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
