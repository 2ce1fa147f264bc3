"""Reading the stored claim and trial tables.

Every job takes the folder that holds the tables as an argument and reads
``{folder}/{name}.parquet``. Only the columns a job selects are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLAIM_LINES = "claim_lines"
CLAIM_TRAIN = "claim_train"
CLAIM_SCORE = "claim_score"
TRIAL_LEDGER = "trial_ledger"
TRIAL_LOGS = "trial_logs"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def claim_train(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CLAIM_TRAIN)


def claim_score(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CLAIM_SCORE)


def claim_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CLAIM_LINES)


def trial_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIAL_LEDGER)


def trial_logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIAL_LOGS)
