"""Further laws: backward elimination records its path, samples nest, days are UTC,
user-function stages apply their functions."""

import math
from tabreg.plans import ledger, profiling, vectors


def test_smaller_samples_nest_in_larger_ones(spark, sf):
    small = profiling.sample_percent(spark, sf, 5.0)
    large = profiling.sample_percent(spark, sf, 20.0)
    everything = profiling.sample_percent(spark, sf, 100.0)
    assert small.exceptAll(large).count() == 0 and large.exceptAll(everything).count() == 0
    assert everything.count() == profiling.assign_folds(spark, sf).count()


def test_progress_days_are_utc_whatever_the_session_zone(spark, sf):
    utc = {(r.experiment, r.day): r.trials for r in ledger.experiment_progress(spark, sf).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = {(r.experiment, r.day): r.trials
                 for r in ledger.experiment_progress(spark, sf).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
    best = ledger.experiment_progress(spark, sf).orderBy("experiment", "day").collect()
    for a, b in zip(best, best[1:]):
        if a.experiment == b.experiment and a.best_so_far is not None:
            assert b.best_so_far <= a.best_so_far


def test_user_function_stages(spark, sf):
    for r in vectors.column_transformer(spark, sf).collect():
        assert r.cont2_bucket == (None if r.cont2 is None else math.trunc(r.cont2 * 10))
    rows = vectors.fitted_transformer(spark, sf).collect()
    top = max(r.loss for r in rows if r.loss is not None)
    for r in rows:
        assert (r.loss_scaled is None) if r.loss is None else r.loss_scaled == r.loss / top
