"""The corpus operators as jobs over a data folder, one function (spark, data_dir) -> DataFrame each.

They read ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` whole, and use the
settings meant for production.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm import (decontaminate, lm_scores, mixing, near_texts, near_vectors, nearest_vectors, quality,
                             sharding, surrogates, token_counts, warc)
from clickledger.sources.tables import read_table


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take of each document so that the sources meet their target weights."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and similarity of the passage."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings grouped by a cosine of 0.95 or more."""
    return near_vectors.near_vector_groups(read_table(spark, data_dir, "embeddings"), 0.95)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable each document is from the n-gram counts of all others."""
    return lm_scores.score_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of 0.85 or more."""
    return near_texts.near_text_groups(read_table(spark, data_dir, "documents"), 85)


def rating_grades(labels: DataFrame) -> DataFrame:
    """Grades from two yes-or-no ratings: a point for quality and one for not being toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document and whether it is selected, by a model fitted on the labels."""
    docs = read_table(spark, data_dir, "documents")
    return quality.grade_documents(docs, quality.train_grades(docs, rating_grades(read_table(spark, data_dir, "labels"))))


def private_data_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data and secrets replaced.

    The environment variable SURROGATE_KEY holds the secret key, which makes runs agree. Without it every
    run draws a key of its own.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex()
    return surrogates.replace_entities(read_table(spark, data_dir, "documents"), key)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 24 shards of near-equal size, equal texts together."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"), 24)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back through their index."""
    return warc.archive_round_trip(read_table(spark, data_dir, "pages"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document for the 32k piece model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), model, 4096)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings nearest to every hundredth one."""
    return nearest_vectors.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)
