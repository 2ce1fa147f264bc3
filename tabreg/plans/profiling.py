"""Jobs over the typed claim tables: profiling, vocabularies, encodings and sampling.

Each job takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import encoding, profile, redundancy, sampling
from tabreg.operators.vocabulary import distinct_values, number_sorted_values, value_counts
from tabreg.session import work_path
from tabreg.sources.tables import claim_score, claim_train


def _both(spark, folder):
    return {"claim_train": claim_train(spark, folder), "claim_score": claim_score(spark, folder)}


def claim_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct ids, repeats and null labels of the labelled and unlabelled tables."""
    return profile.claim_row_counts(claim_train(spark, folder), claim_score(spark, folder))


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values of every categorical column of the labelled claims."""
    return profile.distinct_categories(claim_train(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct claims holding each value of each column, in both claim tables."""
    return profile.category_counts(_both(spark, folder))


def label_max(spark: SparkSession, folder: str) -> DataFrame:
    """Largest loss among labelled claims."""
    return profile.label_max(claim_train(spark, folder))


def median_baseline_mae(spark: SparkSession, folder: str) -> DataFrame:
    """MAE of the constant median prediction: the floor any model must beat."""
    return profile.median_baseline_mae(claim_train(spark, folder))


def fold_mean_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Per-fold MAE of fold-fitted median predictors and their unweighted mean."""
    return profile.fold_mean_metric(claim_train(spark, folder))


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first n labelled claims by id."""
    return profile.preview_rows(claim_train(spark, folder), n)


def approx_category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based estimate of each column's distinct values in both tables."""
    return profile.approx_category_cardinality(_both(spark, folder))


def approx_loss_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based loss quantiles of labelled claims."""
    return profile.approx_loss_quantiles(claim_train(spark, folder))


def validate_claim_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rule violations per table; fails when an id has conflicting copies."""
    return profile.validate_claim_rows(_both(spark, folder))


def dedupe_claims(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Labelled claims reduced to one row per id, written under ``out`` with the
    quarantine of ids whose copies disagree; returns the written table as read back."""
    out = out or work_path(spark, "dedupe")
    clean, quarantine = profile.dedupe_claims(claim_train(spark, folder))
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    clean.write.mode("errorifexists").parquet(f"{out}/claims")
    return spark.read.parquet(f"{out}/claims")


def unseen_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring values never seen in training, with the value whose code they take."""
    return profile.unseen_category_report(claim_train(spark, folder), claim_score(spark, folder))


def category_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per column, total variation distance between scoring and training value shares."""
    return profile.category_drift(claim_train(spark, folder), claim_score(spark, folder))


def vocabulary_alphabetical(spark: SparkSession, folder: str) -> DataFrame:
    """Training values of each column coded from 0 in string order."""
    return number_sorted_values(distinct_values(claim_train(spark, folder))).select("feature", "value", "code")


def vocabulary_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Training values of each column coded from 0, most frequent first."""
    counts = value_counts(claim_train(spark, folder))
    return number_sorted_values(counts, (F.desc("n"), "value")).select("feature", "value", "n", "code")


def encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring claims' categories as alphabetical training codes; unseen values get 0."""
    return encoding.encode_categories(claim_train(spark, folder), claim_score(spark, folder))


def encode_by_join(spark: SparkSession, folder: str, most_looked_up: int = 50) -> DataFrame:
    """The same codes, with every column of more than ``most_looked_up`` values joined with its
    vocabulary instead of looked up in memory."""
    return encoding.encode_categories(claim_train(spark, folder), claim_score(spark, folder),
                                      most_looked_up=most_looked_up)


def decode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Training claims encoded and decoded back to their values."""
    return encoding.decode_categories(claim_train(spark, folder))


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator positions of scoring claims under the frequency vocabulary."""
    return encoding.one_hot_encode(claim_train(spark, folder), claim_score(spark, folder))


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Model input of the neural regressor: continuous values, then one-hot positions."""
    return encoding.design_matrix(claim_train(spark, folder))


def bucketize_continuous(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Continuous values as truncated multiples of k."""
    return encoding.bucketize_continuous(claim_train(spark, folder), k)


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed 70/30 split of labelled claims."""
    return sampling.random_split(claim_train(spark, folder))


def sample_percent(spark: SparkSession, folder: str, pct: float = 5.0) -> DataFrame:
    """Hashed sample of pct percent of labelled claims."""
    return sampling.sample_percent(claim_train(spark, folder), pct)


def assign_folds(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Hashed fold of each labelled claim."""
    return sampling.assign_folds(claim_train(spark, folder), k)


def tail_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """The last tenth of labelled ids, in id order, held out."""
    return sampling.tail_holdout(claim_train(spark, folder))


def feature_redundancy(spark: SparkSession, folder: str) -> DataFrame:
    """How far each claim column repeats another, for all pairs: what a search can leave out."""
    return redundancy.feature_redundancy(claim_train(spark, folder))
