"""Modelling jobs: fit, cross-validate, score and persist claim-loss models.

All jobs learn category codes from the labelled table (unseen values code 0), fit on
distinct labelled claims and judge models by mean absolute error (MAE).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators.claims import conts_array, distinct_claims, labelled
from tabreg.operators.encoding import learn_labels, with_codes
from tabreg.operators.sampling import split_column
from tabreg.operators.vocabulary import ALPHABETICAL, vocabulary
from tabreg.plans import models as M
from tabreg.plans.depths import cross_validate_depths
from tabreg.session import work_path
from tabreg.sources import outputs
from tabreg.sources.tables import claim_score, claim_train
from tabreg.spec import CLAIMS

ALL_FEATURES = list(range(CLAIMS.width))
# The default scoring forest.
SCORING_FOREST = M.ForestSettings(num_trees=4, max_depth=14, max_bins=300, subsampling=0.9)
# The default cross-validation forest on grouped code and bucketed continuous vectors.
GROUPED_FOREST = M.ForestSettings(num_trees=5, max_depth=9, max_bins=300, subsampling=0.9)


def _grouped_features(train: DataFrame) -> M.ClaimFeatures:
    return M.ClaimFeatures.fit(train, max_cat_codes=300, bucket_k=10, max_cat_buckets=7)


def fit_scoring_model(train: DataFrame, settings: M.ForestSettings = SCORING_FOREST,
                      features: list[int] | None = None) -> PipelineModel:
    """Encoder plus forest fitted on distinct labelled claims, as one scoring pipeline."""
    feats = M.ClaimFeatures.fit(train, max_cat_codes=settings.max_bins)
    frame = M.training_frame(train, feats, fewest=M.FEWEST_FOR_ONE_FIT)
    try:
        model = M.fit_forest(frame, features or ALL_FEATURES, settings)
    finally:
        frame.unpersist()
    return M.scoring_pipeline(feats, model)


def predict_claim_losses(spark: SparkSession, folder: str, out: str | None = None,
                         settings: M.ForestSettings = SCORING_FOREST) -> DataFrame:
    """Fit a seeded forest on labelled claims, predict every unlabelled claim and write
    ``id,loss`` to the next submission folder under ``out``; returns the written rows."""
    train, score = claim_train(spark, folder), claim_score(spark, folder)
    model = fit_scoring_model(train, settings)
    preds = M.score(model, distinct_claims(score))
    path = outputs.write_predictions(spark, preds, out or work_path(spark, "predictions"))
    return outputs.read_predictions(spark, path)


def model_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Save the fitted scoring model, load it in a fresh session and score with both copies.

    The fresh session shares nothing with this one but the stored files; its predictions come
    back as a stored table too.
    """
    model = fit_scoring_model(claim_train(spark, folder))
    path = path or work_path(spark, "model")
    model.write().save(path)
    fresh, scored = spark.newSession(), work_path(spark, "reloaded-scores")
    loaded = PipelineModel.read().session(fresh).load(path)
    M.score(loaded, distinct_claims(claim_score(fresh, folder))).write.parquet(scored)
    before = M.score(model, distinct_claims(claim_score(spark, folder))).withColumnRenamed("loss", "loss_before")
    return before.join(spark.read.parquet(scored).withColumnRenamed("loss", "loss_after"), "id")


def write_predictions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stand-in predictions (1000 + (id mod 1000) / 4) written to the next submission
    folder and read back."""
    preds = distinct_claims(claim_score(spark, folder)).select(
        F.col("id").cast("bigint").alias("id"),
        (F.lit(1000.0) + F.pmod(F.col("id"), F.lit(1000)) / F.lit(4.0)).alias("loss"))
    path = outputs.write_predictions(spark, preds, out or work_path(spark, "predictions"))
    return outputs.read_predictions(spark, path)


def _snapshot_rows(train: DataFrame) -> DataFrame:
    """(id, label, cat_codes, cont_values) per distinct claim, alphabetical codes."""
    labels = learn_labels(train, CLAIMS, ALPHABETICAL)
    coded, codes = with_codes(distinct_claims(train), labels)
    return coded.select(
        F.col("id").cast("bigint").alias("id"), F.col("loss").cast("double").alias("label"),
        F.array(*codes).alias("cat_codes"), conts_array().alias("cont_values"))


def encode_claims_snapshot(spark: SparkSession, folder: str, out: str | None = None
                           ) -> DataFrame:
    """Write the vocabulary (feature, value, code, n) and the encoded snapshot under
    ``out``; returns the snapshot as reloaded."""
    out = out or work_path(spark, "snapshot")
    train = claim_train(spark, folder)
    vocabulary(train, order=ALPHABETICAL).select("feature", "value", "code", "n") \
        .write.mode("errorifexists").parquet(f"{out}/vocabulary")
    outputs.write_snapshot(_snapshot_rows(train), f"{out}/snapshot")
    return outputs.read_snapshot(spark, f"{out}/snapshot")


def snapshot_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the encoded snapshot as a durable table and read it back with its schema."""
    out = out or work_path(spark, "snapshot")
    outputs.write_snapshot(_snapshot_rows(claim_train(spark, folder)), out)
    return outputs.read_snapshot(spark, out)


def decision_tree_fit(spark: SparkSession, folder: str, depth: int = 5) -> DataFrame:
    """Fitted loss per labelled claim of a depth-limited regression tree (20 bins)."""
    train = claim_train(spark, folder)
    feats = M.ClaimFeatures.fit(train, max_cat_codes=20)
    frame = M.training_frame(train, feats, fewest=M.FEWEST_FOR_ONE_FIT)
    model = M.fit_tree(frame, ALL_FEATURES, depth, bins=20)
    return model.transform(frame).select("id", "prediction")


def random_forest_fit(spark: SparkSession, folder: str,
                      settings: M.ForestSettings = GROUPED_FOREST) -> DataFrame:
    """Fitted loss per labelled claim of a small seeded forest."""
    train = claim_train(spark, folder)
    feats = M.ClaimFeatures.fit(train, max_cat_codes=settings.max_bins)
    frame = M.training_frame(train, feats, fewest=M.FEWEST_FOR_ONE_FIT)
    model = M.fit_forest(frame, ALL_FEATURES, settings)
    return model.transform(frame).select("id", "prediction")


def holdout_tree_evaluation(spark: SparkSession, folder: str, depth: int = 5) -> DataFrame:
    """Tree fitted on a hashed 70% of labelled claims; MAE on fitting and held-out rows."""
    train = claim_train(spark, folder)
    feats = M.ClaimFeatures.fit(train, max_cat_codes=20)
    frame = M.training_frame(train, feats, fewest=M.FEWEST_FOR_ONE_FIT).withColumn("split", split_column("id", 0.7))
    model = M.fit_tree(frame.where(F.col("split") == "train"), ALL_FEATURES, depth, bins=20)
    return (model.transform(frame).groupBy("split")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae")))


def cv_decision_tree_grid(spark: SparkSession, folder: str, depths=(5, 10, 20),
                          min_leaf: int = M.MIN_LEAF_ROWS) -> DataFrame:
    """Three-fold CV of trees over a depth grid; the best depth is refit on all rows. A leaf
    holds at least ``min_leaf`` claims."""
    train = claim_train(spark, folder)
    feats = M.ClaimFeatures.fit(train, max_cat_codes=20)
    frame = M.training_frame(train, feats)
    tree, depths = M.tree_estimator(bins=20, min_leaf=min_leaf), [int(d) for d in depths]
    cv, fit = cross_validate_depths(frame, ALL_FEATURES, tree, depths, refit_best=True)
    frame.unpersist()
    rows = [(d, c, f is not None, f) for d, c, f in zip(depths, cv, fit, strict=True)]
    return spark.createDataFrame(
        rows, "max_depth int, cv_mae double, chosen boolean, train_mae double")


def _linear_frame(train: DataFrame):
    feats = M.ClaimFeatures.fit(train, max_cat_codes=0)
    rows = labelled(train).where(
        F.greatest(*[F.col(c).isNull().cast("int") for c in CLAIMS.continuous]) == 0)
    frame = feats.frame(rows).cache()
    return frame, [M.fname(g) for g in ALL_FEATURES]


def linear_regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted values of least squares on min-max scaled codes and continuous values."""
    frame, cols = _linear_frame(claim_train(spark, folder))
    w, b, lo, rng = M.solve_scaled_least_squares(M.least_squares_stats(frame, cols))
    return frame.select("id", M.scaled_prediction(cols, w, b, lo, rng).alias("prediction"))


def cv_scaled_linear(spark: SparkSession, folder: str, folds: int = 3) -> DataFrame:
    """Three-fold CV MAE and training MAE of scaled least squares."""
    frame, cols = _linear_frame(claim_train(spark, folder))
    per_fold = M.least_squares_stats_by(frame, cols, "fold", folds)
    pred = None
    for f in range(folds):
        rest = M.combine_stats([per_fold[g] for g in range(folds) if g != f])
        w, b, lo, rng = M.solve_scaled_least_squares(rest)
        expr = M.scaled_prediction(cols, w, b, lo, rng)
        pred = F.when(F.col("fold") == f, expr) if pred is None else pred.when(
            F.col("fold") == f, expr)
    w, b, lo, rng = M.solve_scaled_least_squares(M.combine_stats(list(per_fold.values())))
    full = M.scaled_prediction(cols, w, b, lo, rng)
    errs = frame.select("fold", F.abs(F.col("label") - pred).alias("e_cv"),
                        F.abs(F.col("label") - full).alias("e_fit"))
    fold_mae = errs.groupBy("fold").agg(F.avg("e_cv").alias("mae"))
    train_mae = errs.agg(F.avg("e_fit").alias("train_mae"))
    return M.side_by_side(fold_mae.agg(F.avg("mae").alias("cv_mae")), train_mae)


def cv_grouped_forest(spark: SparkSession, folder: str,
                      settings: M.ForestSettings = GROUPED_FOREST) -> DataFrame:
    """Three-fold CV of the forest on grouped codes and bucketed continuous values."""
    train = claim_train(spark, folder)
    frame = M.training_frame(train, _grouped_features(train))
    res = M.cross_validate(frame, ALL_FEATURES, settings.estimator())
    return spark.createDataFrame([(res.cv_mae[0], res.train_mae)],
                                 "cv_mae double, train_mae double")


def forest_feature_importance(spark: SparkSession, folder: str,
                              settings: M.ForestSettings = SCORING_FOREST) -> DataFrame:
    """Which claim columns the scoring forest relies on: each feature's share of the
    forest's total variance reduction (summing to 1), ranked from the largest."""
    model = fit_scoring_model(claim_train(spark, folder), settings)
    weights = model.stages[-1].featureImportances.toArray()
    order = sorted(range(len(weights)), key=lambda i: (-weights[i], i))
    rank = {i: r for r, i in enumerate(order, start=1)}
    rows = [(i, CLAIMS.feature_name(i), float(weights[i]), rank[i]) for i in range(len(weights))]
    return spark.createDataFrame(
        rows, "feature int, column_name string, importance double, rank int")
