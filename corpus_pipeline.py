"""From raw documents to a training mixture, one stage after the other.

Each stage takes (spark, docs, folder) and works on all documents that the stage before it
kept. Its result is written as Parquet and read again as the next stage's documents. All but
the last return the columns of the documents table. The folder holds the benchmark items.

Every stage accepts nulls in any column, empty and very long texts, repeated rows and empty
tables; the operators' docstrings say what each gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm import contamination, identifiers, mixing, quality, simhash, tables, tokens
from tabreg.session import work_path


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.filter_documents(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return contamination.drop_leaking_documents(docs, tables.benchmark(spark, folder))


def mask_identifiers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal identifiers masked and the length brought up to date."""
    masked = docs.withColumn("text", identifiers.masked_text("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mixture: documents by source weight, with the epoch that reads them."""
    return mixing.mix_sources(docs, tokens=tokens.token_lengths("text"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_copy),
    ("benchmark text", drop_benchmark_text),
    ("identifiers", mask_identifiers),
    ("source weights", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder; each result stays in the shared folder."""
    docs, out = tables.documents(spark, sf_dir), work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
