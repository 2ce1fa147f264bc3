"""Operators over the trial ledger: statistics, best trials, subsets and masks.

Ledger rows repeating ``(experiment, source, trial_id)`` are retried writes and count
once; every operator below starts from ``unique_trials`` unless it is meant to see the
stores as written (``union_trials``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.functions.subsets import (
    WIDTH,
    categorical_ids,
    continuous_ids,
    mask_ones,
    mask_to_subset,
    normalized,
    removed_ids,
    subset_to_mask,
)
from tabreg.sources.ledger import KEY, unique_trials


def scored(ledger: DataFrame) -> DataFrame:
    """Unique trials with a recorded CV error."""
    return unique_trials(ledger).where(F.col("cv_mae").isNotNull())


def trial_stats(ledger: DataFrame) -> DataFrame:
    """Per experiment: count, population variance and minimum of CV errors."""
    return scored(ledger).groupBy("experiment").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("cv_mae").alias("var_cv"),
        F.min("cv_mae").alias("min_cv"))


def best_order():
    return [F.col("cv_mae").asc(), F.col("logged_at").asc(), F.col("source").asc(),
            F.col("trial_id").asc()]


def best_trial(ledger: DataFrame, experiment: str) -> DataFrame:
    """The experiment's lowest CV error; ties to the earliest, then source, then trial id."""
    rows = scored(ledger.where(F.col("experiment") == F.lit(experiment)))
    return (rows.orderBy(*best_order()).limit(1)
            .select("source", "trial_id", normalized("features").alias("features"),
                    "cv_mae", "train_mae"))


def union_trials(ledger: DataFrame, experiment: str) -> DataFrame:
    """Every stored row of the experiment from every writer, repeats kept."""
    return ledger.where(F.col("experiment") == F.lit(experiment)).select(
        "source", "trial_id", "features", "cv_mae")


def removed_features(ledger: DataFrame, width: int = WIDTH) -> DataFrame:
    return unique_trials(ledger).select(*KEY, removed_ids("features", width).alias("removed"))


def subset_masks(ledger: DataFrame, width: int = WIDTH) -> DataFrame:
    return unique_trials(ledger).select(*KEY, subset_to_mask("features", width).alias("mask"))


def masks_to_subsets(ledger: DataFrame, width: int = WIDTH) -> DataFrame:
    """Build each trial's mask, then read the subset back from it."""
    return subset_masks(ledger, width).select(*KEY, mask_to_subset("mask").alias("features"))


def split_subsets(ledger: DataFrame) -> DataFrame:
    return unique_trials(ledger).select(
        *KEY, categorical_ids("features").alias("cat_ids"),
        continuous_ids("features").alias("cont_ids"))


def untried_subsets(ledger: DataFrame, experiment: str) -> DataFrame:
    """Distinct subsets of all other experiments that ``experiment`` has not tried."""
    subsets = ledger.select("experiment", normalized("features").alias("features"))
    candidates = subsets.where(F.col("experiment") != F.lit(experiment)).select(
        "features").distinct()
    history = subsets.where(F.col("experiment") == F.lit(experiment)).select(
        "features").distinct()
    return candidates.join(history, "features", "left_anti")


def combine_trial_history(ledger: DataFrame, experiment: str, width: int = WIDTH) -> DataFrame:
    """Surrogate inputs of one experiment: (source, trial_id, mask, n_features, cv_mae)."""
    rows = scored(ledger.where(F.col("experiment") == F.lit(experiment)))
    mask = subset_to_mask("features", width)
    return rows.select("source", "trial_id", mask.alias("mask"),
                       mask_ones(mask).cast("int").alias("n_features"), "cv_mae")


def experiment_progress(ledger: DataFrame) -> DataFrame:
    """Per experiment and UTC day: trials, failures, the day's best and the best so far."""
    days = (unique_trials(ledger)
            .withColumn("day", F.to_date(F.to_utc_timestamp(F.col("logged_at"), F.current_timezone())))
            .groupBy("experiment", "day")
            .agg(F.count(F.lit(1)).alias("trials"),
                 F.count(F.when(F.col("cv_mae").isNull(), 1)).alias("failed"),
                 F.min("cv_mae").alias("day_best")))
    w = Window.partitionBy("experiment").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("best_so_far", F.min("day_best").over(w))


def feature_presence_effect(ledger: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per (experiment, feature): counts and mean CV error of trials with and without it.

    Per-feature sums come from exploding each trial's distinct ids and a partial
    aggregate; the "without" side is the experiment total minus the "with" side.
    """
    rows = scored(ledger).select("experiment", "cv_mae",
                                 F.array_distinct("features").alias("features")).cache()
    totals = rows.groupBy("experiment").agg(F.count(F.lit(1)).alias("n"),
                                            F.sum("cv_mae").alias("s"))
    with_f = (rows.select("experiment", "cv_mae", F.explode("features").alias("feature"))
              .where((F.col("feature") >= 0) & (F.col("feature") < width))
              .groupBy("experiment", "feature")
              .agg(F.count(F.lit(1)).alias("n_with"), F.sum("cv_mae").alias("s_with")))
    grid = totals.select("experiment", "n", "s",
                         F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("feature"))
    j = grid.join(with_f, ["experiment", "feature"], "left").fillna(0, ["n_with"])
    n_without = F.col("n") - F.col("n_with")
    mean_with = F.when(F.col("n_with") > 0, F.col("s_with") / F.col("n_with"))
    mean_without = F.when(n_without > 0,
                          (F.col("s") - F.coalesce(F.col("s_with"), F.lit(0.0))) / n_without)
    return j.select(
        "experiment", F.col("feature").cast("int"),
        F.col("n_with").cast("bigint"), n_without.cast("bigint").alias("n_without"),
        mean_with.alias("mean_with"), mean_without.alias("mean_without"),
        (mean_with - mean_without).alias("effect"))
