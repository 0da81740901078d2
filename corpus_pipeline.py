"""From raw documents to token files: each stage works on what the one before it kept.

``run(spark, tables_dir)`` reads ``documents`` and ``benchmark`` from the folder.  Between stages the
documents are written as Parquet in the session's checkpoint folder, so a lost executor costs one stage's
tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import benchmark_decontamination, near_duplicates, quality_rules, source_mixing, token_files
from tillroll.llm.shared_files import new_folder
from tillroll.session import stored


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_rules.keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmark_decontamination.drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or thinned to their source's share."""
    return source_mixing.mix_documents(docs)


def token_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the documents, and what reads back from them."""
    files = token_files.write_token_files(docs, token_files.default_tokenizer(), new_folder(spark, "token-files"))
    return token_files.read_token_files(files)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
    ("token files", token_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the result of the last."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
