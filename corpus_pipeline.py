"""Prepare a training corpus: select, de-duplicate, decontaminate, mix and shard documents.

Every stage is a function (spark, docs, data_dir) -> DataFrame. All but the last return the columns
of ``docs``. ``run`` writes each stage's result as Parquet and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.llm import decontaminate, jobs, mixing, near_texts, quality, sharding
from clickledger.sources.tables import read_table, save_table


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted on this folder's labels, doesn't grade as good."""
    ratings = jobs.rating_grades(read_table(spark, data_dir, "labels"))
    return quality.select_documents(docs, quality.train_grades(docs, ratings))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal texts."""
    return near_texts.drop_near_texts(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of this folder's benchmark."""
    return decontaminate.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixing.take_mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign the documents to 24 shards of near-equal size."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("shards", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = save_table(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
