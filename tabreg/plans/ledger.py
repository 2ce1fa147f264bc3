"""Jobs over the trial ledger and the raw trial logs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tabreg.operators import surrogate, trials
from tabreg.session import list_dir, path_exists, work_path
from tabreg.sources import trial_logs as logs
from tabreg.sources.ledger import KEY, TrialLedger, ledger_view, read_trials as read_experiment
from tabreg.sources.tables import trial_ledger, trial_logs

# The default search experiment: forests of 4 trees of depth 14 on subsets of 117
# features.
MAIN_EXPERIMENT = "rf_d14_t4_keep117"


def trial_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, population variance and minimum of CV errors per experiment."""
    return trials.trial_stats(trial_ledger(spark, folder))


def best_trial(spark: SparkSession, folder: str, experiment: str = MAIN_EXPERIMENT) -> DataFrame:
    """The lowest-error trial of an experiment."""
    return trials.best_trial(trial_ledger(spark, folder), experiment)


def union_trials(spark: SparkSession, folder: str, experiment: str = MAIN_EXPERIMENT) -> DataFrame:
    """All writers' rows of an experiment, repeats kept."""
    return trials.union_trials(trial_ledger(spark, folder), experiment)


def removed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature ids each trial left out."""
    return trials.removed_features(trial_ledger(spark, folder))


def subset_to_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Membership mask of width 130 of each trial."""
    return trials.subset_masks(trial_ledger(spark, folder))


def mask_to_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Each trial's mask read back as an ascending id list."""
    return trials.masks_to_subsets(trial_ledger(spark, folder))


def split_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical ids and group-relative continuous ids of each trial."""
    return trials.split_subsets(trial_ledger(spark, folder))


def untried_subsets(spark: SparkSession, folder: str,
                    experiment: str = MAIN_EXPERIMENT) -> DataFrame:
    """Subsets tried elsewhere that the experiment has not tried."""
    return trials.untried_subsets(trial_ledger(spark, folder), experiment)


def combine_trial_history(spark: SparkSession, folder: str,
                          experiment: str = MAIN_EXPERIMENT) -> DataFrame:
    """Surrogate inputs of an experiment: masks and CV errors of all writers."""
    return trials.combine_trial_history(trial_ledger(spark, folder), experiment)


def experiment_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trial counts, daily best and best-so-far CV error per experiment."""
    return trials.experiment_progress(trial_ledger(spark, folder))


def feature_presence_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Mean CV error of trials with and without each feature, per experiment."""
    return trials.feature_presence_effect(trial_ledger(spark, folder))


def read_trials(spark: SparkSession, folder: str, experiment: str = MAIN_EXPERIMENT) -> DataFrame:
    """One experiment's trials, one row per key."""
    return read_experiment(trial_ledger(spark, folder), experiment)


def append_trials(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Append the whole ledger to an empty store twice; the retry adds nothing."""
    store = store or work_path(spark, "ledger")
    ledger = TrialLedger(spark, store)
    batch = trial_ledger(spark, folder)
    ledger.append(batch)
    ledger.append(batch)
    return ledger_view(ledger.rows())


def compact_ledger(spark: SparkSession, store: str, experiments: list[str] | None = None) -> DataFrame:
    """Merge a ledger store's small appends and drop retried writes, for all experiments or
    those given; returns the store's rows as they lie there."""
    ledger = TrialLedger(spark, store)
    ledger.compact(experiments)
    return ledger.rows().select("experiment", "source", "trial_id", "strategy", "features",
                                "cv_mae", "train_mae", "logged_at")


def import_trial_logs(spark: SparkSession, folder: str, store: str | None = None,
                      experiment: str = "imported_logs") -> DataFrame:
    """Trial records parsed from raw log texts, appended to a ledger store under
    ``experiment`` (source = log file, trial id = record number); importing the same logs
    again adds nothing. Returns the parsed records."""
    store = store or work_path(spark, "ledger")
    import_trial_logs_into(spark, folder, store, experiment)
    return logs.import_trial_logs(trial_logs(spark, folder))


def import_trial_logs_into(spark: SparkSession, folder: str, store: str,
                           experiment: str) -> int:
    """Append parsed log records to a ledger store; a second import adds nothing."""
    rows = logs.as_ledger_rows(trial_logs(spark, folder), experiment)
    return TrialLedger(spark, store).append(rows)


def merge_group_masks(spark: SparkSession, folder: str) -> DataFrame:
    """Width-130 masks of logged trials from their two group masks."""
    return logs.merge_group_masks_of_logs(trial_logs(spark, folder))


def surrogate_ridge(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Ridge surrogate weights and intercept per experiment."""
    return surrogate.surrogate_weights(trial_ledger(spark, folder), alpha)


def surrogate_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum-norm least-squares surrogate weights per experiment."""
    return surrogate.surrogate_weights(trial_ledger(spark, folder), None)


def surrogate_loo_mse(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Leave-one-out error of the ridge surrogate against the variance of CV errors."""
    return surrogate.surrogate_loo_mse(trial_ledger(spark, folder), alpha)


def rank_features(spark: SparkSession, folder: str, alpha: float = 0.01) -> DataFrame:
    """Features ordered by surrogate weight, most error-reducing first."""
    return surrogate.rank_features(trial_ledger(spark, folder), alpha)


def best_k_features(spark: SparkSession, folder: str, k: int = 117) -> DataFrame:
    """The k features the surrogate ranks best, per experiment."""
    return surrogate.proposal_frame(trial_ledger(spark, folder), "best", k)


def worst_k_features(spark: SparkSession, folder: str, k: int = 117) -> DataFrame:
    """The last k features of the surrogate ranking, per experiment."""
    return surrogate.proposal_frame(trial_ledger(spark, folder), "worst", k)


def surrogate_loo_by_alpha(spark: SparkSession, folder: str) -> DataFrame:
    """Leave-one-out error of the ridge surrogate over a grid of penalties, and the best one."""
    return surrogate.surrogate_loo_by_alpha(trial_ledger(spark, folder))


def surrogate_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted error of the best and worst proposals, and whether each was tried."""
    return surrogate.surrogate_predict(trial_ledger(spark, folder))


def surrogate_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well earlier days' trials predicted each day's CV errors, per experiment."""
    return surrogate.surrogate_backtest(trial_ledger(spark, folder))


def surrogate_convergence(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Which subset each search's surrogate proposes day by day, and how much that changes.

    ``store`` keeps the daily sums and the keys of the trials in them. Only trials that it does
    not hold yet are read in full and summed; a run that stops halfway adds nothing.
    """
    store = store or work_path(spark, "surrogate-sums")
    trials = trial_ledger(spark, folder)
    done = [f"{store}/{name}" for name in list_dir(spark, store) if path_exists(spark, f"{store}/{name}/sums/_SUCCESS")]
    if done:
        known = spark.read.parquet(*[f"{path}/keys" for path in done])
        trials = trials.join(known, KEY, "left_anti")
    batch = f"{store}/{uuid.uuid4().hex[:12]}"
    # The keys come first: a batch counts once its sums are complete.
    trials.select(KEY).distinct().write.parquet(f"{batch}/keys")
    new = spark.read.parquet(f"{batch}/keys")
    surrogate.new_daily_sums(trials.join(new, KEY, "left_semi")).write.parquet(f"{batch}/sums")
    return surrogate.surrogate_convergence(spark.read.parquet(*[f"{path}/sums" for path in [*done, batch]]))
