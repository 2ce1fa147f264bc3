"""Edge cases of exact ranks, delivery lines, storage paths and the scoring forest."""

import os

import pytest
from pyspark.sql import functions as F
from tabreg.plans.models import ClaimFeatures, ForestSettings, fit_forest, fit_tree
from tabreg.session import list_dir, path_exists, path_is_dir
from tabreg.sources.trial_logs import import_trial_logs
from tabreg.spec import TableSpec


def test_paths_with_and_without_scheme_agree(spark, scratch):
    spark.range(1).write.parquet(f"{scratch}/t")
    for path in (scratch, f"file:{scratch}"):
        assert path_exists(spark, f"{path}/t") and path_is_dir(spark, f"{path}/t")
        assert list_dir(spark, path) == ["t"] and list_dir(spark, f"{path}/none") == []


@pytest.mark.parametrize("least", [1, 10])
def test_leaves_hold_the_least_number_of_claims(spark, least):
    frame = spark.range(60).selectExpr("id", "double(id) AS label", "double(id) AS f0").coalesce(1)
    settings = ForestSettings(num_trees=1, max_depth=8, subsampling=1.0, min_leaf=least)
    for model in (fit_forest(frame, [0], settings), fit_tree(frame, [0], 8, bins=60, min_leaf=least)):
        leaves = [r["count"] for r in model.transform(frame).groupBy("prediction").count().collect()]
        assert min(leaves) >= least and (least > 1 or min(leaves) < 10)


def test_missing_values_have_a_bucket_of_their_own(spark):
    spec = TableSpec("id", ("c",), ("x",), "loss")
    rows = spark.createDataFrame([(1, "A", None, 1.0), (2, "A", -0.15, 1.0), (3, "A", 0.2, 1.0)],
                                 "id long, c string, x double, loss double")
    for most in (0, 7):  # bucket numbers, and codes of few buckets
        frame = ClaimFeatures.fit(rows, spec, bucket_k=10, max_cat_buckets=most).frame(rows)
        missing, negative, positive = (r["f1"] for r in frame.orderBy("id").collect())
        assert missing < negative < positive


def test_only_kept_records_are_numbered(spark):
    # Made-up log: the second record has a feature id that is no number.
    heads = ["([1], [0])", "([x], [0])", "([2], [])"]
    text = "\n\n".join(f"features: {h}\n1.5\n1.0\n[forest]" for h in heads)
    logs = spark.createDataFrame([("a", text)], "log_file string, content string").withColumn(
        "written_at", F.current_timestamp())
    found = import_trial_logs(logs, n_cat=6).orderBy("record_no").collect()
    assert [(r["record_no"], r["features"]) for r in found] == [(1, [1, 6]), (2, [2])]
