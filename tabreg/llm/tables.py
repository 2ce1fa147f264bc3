"""Tables the corpus jobs read, each ``{folder}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation items: item_id, text."""
    return spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of some documents: doc_id, quality (0/1), toxic (0/1)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per vector: vec_id, embedding, label."""
    return spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
