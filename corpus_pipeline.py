"""Corpus pipeline: from raw documents to a deduplicated, mixed and tokenized training set.

Each stage is a function of (spark, docs, sf_dir).  ``run`` writes what a stage
keeps as a Parquet table in the shared checkpoint folder, and the next stage
reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import byte_bpe, mixing, passages, simhash_trie, toxicity
from salesmart.session import materialize, spark_job


@spark_job
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels table, does not reject."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


@spark_job
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_trie.one_per_group(docs)


@spark_job
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each repeated passage left in one of them only."""
    return passages.without_repeats(docs)


@spark_job
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source has its share of the words."""
    return mixing.mixed_documents(docs)


@spark_job
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids and the text that those decode to."""
    rows = byte_bpe.tokenized(docs)
    return rows.withColumn("decoded", F.decode("decoded", "UTF-8"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


@spark_job
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
