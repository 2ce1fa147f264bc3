"""Ledger appends are idempotent; searches respect budgets, never repeat and resume."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabreg.operators.trials import scored
from tabreg.plans import ledger as L
from tabreg.sources.ledger import TrialLedger
from tabreg.sources.tables import trial_ledger


def test_append_twice_adds_nothing(spark, sf, scratch):
    store = f"{scratch}/ledger"
    led = TrialLedger(spark, store)
    batch = trial_ledger(spark, sf)
    n_keys = batch.select("experiment", "source", "trial_id").distinct().count()
    assert led.append(batch) == n_keys
    assert led.append(batch) == 0
    assert led.rows().count() == n_keys


def test_log_import_twice_adds_nothing(spark, sf, scratch):
    store = f"{scratch}/ledger"
    first = L.import_trial_logs_into(spark, sf, store, "logs")
    assert first == L.import_trial_logs(spark, sf).count()
    assert L.import_trial_logs_into(spark, sf, store, "logs") == 0


def test_unknown_experiment_reads_nothing(spark, sf):
    assert L.read_trials(spark, sf, experiment="RF_D14_T4_KEEP117").count() == 0


def _numpy_ridge(x, y, alpha):
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return w, y.mean() - x.mean(0) @ w


def _masks(spark, sf, experiment):
    rows = scored(trial_ledger(spark, sf).where(F.col("experiment") == experiment)).collect()
    x = np.zeros((len(rows), 130))
    for i, r in enumerate(rows):
        x[i, [f for f in r.features if 0 <= f < 130]] = 1.0
    return x, np.array([r.cv_mae for r in rows])


def test_ridge_matches_closed_form(spark, sf):
    exp = L.MAIN_EXPERIMENT
    x, y = _masks(spark, sf, exp)
    w, b = _numpy_ridge(x, y, 0.01)
    got = {r.feature: r for r in L.surrogate_ridge(spark, sf, alpha=0.01).collect()
           if r.experiment == exp}
    assert [got[i].weight for i in range(130)] == pytest.approx(w.tolist(), abs=1e-6)
    assert got[0].intercept == pytest.approx(b, rel=1e-9)


def test_min_norm_matches_pseudo_inverse(spark, sf):
    exp = L.MAIN_EXPERIMENT
    x, y = _masks(spark, sf, exp)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.pinv(xc) @ yc
    got = {r.feature: r.weight for r in L.surrogate_ols(spark, sf).collect()
           if r.experiment == exp}
    assert [got[i] for i in range(130)] == pytest.approx(w.tolist(), abs=1e-5)


def test_leave_one_out_matches_refits(spark, sf):
    exp = L.MAIN_EXPERIMENT
    x, y = _masks(spark, sf, exp)
    errs = []
    for i in range(len(y)):
        keep = np.arange(len(y)) != i
        w, b = _numpy_ridge(x[keep], y[keep], 1.0)
        errs.append((y[i] - b - x[i] @ w) ** 2)
    (row,) = [r for r in L.surrogate_loo_mse(spark, sf).collect() if r.experiment == exp]
    assert row.loo_mse == pytest.approx(float(np.mean(errs)), rel=1e-8)
    assert row.var_cv == pytest.approx(float(np.var(y)), rel=1e-9)


def test_ranking_orders_weights(spark, sf):
    rows = L.rank_features(spark, sf).collect()
    by_exp = {}
    for r in rows:
        by_exp.setdefault(r.experiment, []).append(r)
    for exp_rows in by_exp.values():
        exp_rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in exp_rows] == list(range(1, 131))
        w = [round(r.weight, 6) for r in exp_rows]
        assert w == sorted(w)


def _small_ledger(spark, experiments=7, trials=12):
    rng = np.random.default_rng(1)
    rows = [(f"e{e}", "s", t, sorted(int(i) for i in rng.choice(6, 3, replace=False)), float(rng.normal(10, 2)))
            for e in range(experiments) for t in range(trials)]
    return spark.createDataFrame(rows, "experiment string, source string, trial_id bigint, "
                                       "features array<int>, cv_mae double")
