"""Model jobs obey their laws: leaf means, loss range, repeatability, beating the median."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tabreg.operators.claims import labelled
from tabreg.plans import modelling, profiling
from tabreg.plans import models as M
from tabreg.sources.tables import claim_train


@pytest.fixture(scope="module")
def baseline(spark, sf):
    return profiling.median_baseline_mae(spark, sf).first()


def _loss(spark, sf):
    return labelled(claim_train(spark, sf)).select("id", F.col("loss").alias("label"))


def test_tree_leaves_predict_their_mean(spark, sf, baseline):
    preds = modelling.decision_tree_fit(spark, sf, depth=5).join(_loss(spark, sf), "id")
    leaves = preds.groupBy("prediction").agg(F.avg("label").alias("m")).collect()
    assert len(leaves) <= 2 ** 5
    for r in leaves:
        assert r.m == pytest.approx(r.prediction, rel=1e-9)
    mae = preds.agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
    assert mae < baseline.mae


def test_forest_in_range_repeatable_and_better_than_median(spark, sf, baseline):
    a = modelling.random_forest_fit(spark, sf).join(_loss(spark, sf), "id").cache()
    b = modelling.random_forest_fit(spark, sf)
    lo, hi = a.agg(F.min("label"), F.max("label")).first()
    assert a.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
    assert a.select("id", "prediction").exceptAll(b).count() == 0
    mae = a.agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
    assert mae < baseline.mae


def test_holdout_counts_add_up_and_beat_median(spark, sf):
    rows = {r.split: r for r in modelling.holdout_tree_evaluation(spark, sf).collect()}
    n_all = labelled(claim_train(spark, sf)).count()
    assert rows["train"].n + rows["test"].n == n_all
    split = profiling.random_split(spark, sf)
    train_ids = split.where(F.col("split") == "train")
    fit = _loss(spark, sf).join(train_ids, "id")
    med = float(np.median([r.label for r in fit.collect()]))
    for part in ("train", "test"):
        rows_p = _loss(spark, sf).join(split.where(F.col("split") == part), "id")
        base = rows_p.agg(F.avg(F.abs(F.col("label") - F.lit(med)))).first()[0]
        assert rows[part].mae < base


def test_cv_tree_grid_chooses_one(spark, sf, baseline):
    rows = modelling.cv_decision_tree_grid(spark, sf).collect()
    assert sorted(r.max_depth for r in rows) == [5, 10, 20]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].cv_mae == min(r.cv_mae for r in rows)
    assert all(r.train_mae is None for r in rows if not r.chosen)
    assert all(0 < r.cv_mae < baseline.mae for r in rows)


def _numpy_design(spark, sf):
    frame, cols = modelling._linear_frame(claim_train(spark, sf))
    pdf = frame.select("id", "label", "fold", *cols).toPandas()
    return pdf, cols


def _scaled_fit(x, y):
    lo, hi = x.min(0), x.max(0)
    rng = hi - lo
    xs = np.where(rng > 0, (x - lo) / np.where(rng > 0, rng, 1), 0.5)
    a = np.column_stack([np.ones(len(y)), xs])
    coef = np.linalg.lstsq(a, y, rcond=None)[0]
    return lo, rng, coef


def _scaled_predict(x, lo, rng, coef):
    xs = np.where(rng > 0, (x - lo) / np.where(rng > 0, rng, 1), 0.5)
    return coef[0] + xs @ coef[1:]


def test_linear_fit_equals_least_squares(spark):
    from conftest import data_dir
    sf = data_dir("sf0.001")
    pdf, cols = _numpy_design(spark, sf)
    x, y = pdf[cols].to_numpy(float), pdf["label"].to_numpy(float)
    lo, rng, coef = _scaled_fit(x, y)
    want = dict(zip(pdf["id"], _scaled_predict(x, lo, rng, coef)))
    got = {r.id: r.prediction for r in modelling.linear_regression_fit(spark, sf).collect()}
    assert set(got) == set(want)
    for k in got:
        assert got[k] == pytest.approx(want[k], rel=1e-6, abs=1e-4)
    resid = np.array([y_ - got[i] for i, y_ in zip(pdf["id"], y)])
    assert abs(resid.sum()) < 1e-4 * len(resid) * np.abs(y).mean()


def test_cv_linear_equals_brute_force(spark):
    from conftest import data_dir
    sf = data_dir("sf0.001")
    pdf, cols = _numpy_design(spark, sf)
    maes = []
    for f in range(3):
        tr, te = pdf[pdf.fold != f], pdf[pdf.fold == f]
        lo, rng, coef = _scaled_fit(tr[cols].to_numpy(float), tr["label"].to_numpy(float))
        p = _scaled_predict(te[cols].to_numpy(float), lo, rng, coef)
        maes.append(np.abs(te["label"].to_numpy(float) - p).mean())
    (row,) = modelling.cv_scaled_linear(spark, sf).collect()
    assert row.cv_mae == pytest.approx(float(np.mean(maes)), rel=1e-6)


def test_reloaded_model_predicts_the_same(spark, sf):
    rows = modelling.model_roundtrip(spark, sf).collect()
    assert rows and all(r.loss_before == r.loss_after for r in rows)


def test_layout_does_not_change_folds(spark, sf):
    train = claim_train(spark, sf)
    feats = M.ClaimFeatures.fit(train, max_cat_codes=20)
    a = feats.frame(labelled(train)).select("id", "fold")
    b = feats.frame(labelled(train.repartition(7))).select("id", "fold")
    assert a.exceptAll(b).count() == 0


def test_feature_importances_form_a_ranking(spark, sf):
    rows = modelling.forest_feature_importance(spark, sf).collect()
    assert len(rows) == 130 and sorted(r.rank for r in rows) == list(range(1, 131))
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    by_rank = sorted(rows, key=lambda r: r.rank)
    assert all(a.importance >= b.importance for a, b in zip(by_rank, by_rank[1:]))
    assert by_rank[0].importance > 0


def test_rows_are_laid_out_for_fits_in_few_partitions(spark):
    train, before = claim_train(spark, data_dir("sf0.001")), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        frame = M.training_frame(train, M.ClaimFeatures.fit(train))
        assert frame.select(F.spark_partition_id()).distinct().count() == M.FEWEST_PARTITIONS
        frame.unpersist()
        assert M.fit_partitions(spark, 3_000_000) == 6
        assert M.fit_partitions(spark, 20_000_000) == 12
        assert M.fit_partitions(spark, 60_000_000) == 30
        assert M.fit_partitions(spark, 10**9) == 100
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_cross_validation_reads_its_rows_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(x):
        reads.add(1)
        return float(x)

    value = F.udf(counted, "double").asNondeterministic()
    frame = spark.range(90).select((F.col("id") * 2.0).alias("label"), (F.col("id") % 3).alias("fold"),
                                   value("id").alias("f0"))
    result = M.cross_validate(frame, [0], M.tree_estimator(depth=2))
    assert reads.value == 90 and result.train_mae > 0
    assert M.mae(result.model.transform(frame)) == pytest.approx(result.train_mae)
