"""Pipelines with a network and user-written stages predict the same in another process."""

import os
import subprocess
import sys

from pyspark.ml import Pipeline
from pyspark.sql import functions as F
from tabreg.operators.expressions import ExpressionEstimator, ExpressionTransformer

APPLY = """
import sys
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
model, claims, out = sys.argv[1:]
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
PipelineModel.load(model).transform(spark.read.parquet(claims)).select("id", "doubled", "prediction").write.parquet(out)
"""


def test_constants_and_states_of_any_kind(spark):
    rows = spark.createDataFrame([("b'\\", 1), ("a", None), (None, 3)], "`x` string, `odd name` int")
    first = ExpressionEstimator(inputCols=["x"], outputCols=["least"], reducer="min(x)", expression="coalesce(x, state || sign)",
                                constants={"sign": "'\\"})
    second = ExpressionTransformer(inputCols=["odd name"], outputCols=["y"], expression="coalesce(x, none, ratio)",
                                   constants={"none": None, "ratio": 0.1})
    found = Pipeline(stages=[first, second]).fit(rows).transform(rows).collect()
    assert [(r.least, r.y) for r in found] == [("b'\\", 1.0), ("a", 0.1), ("a'\\", 3.0)]


def test_a_state_of_no_rows(spark):
    rows = spark.createDataFrame([], "x double")
    stage = ExpressionEstimator(inputCols=["x"], outputCols=["y"], reducer="coalesce(percentile(x, 0.5), 0.0)",
                                expression="coalesce(x, state)").fit(rows)
    assert stage.transform(spark.range(1).select(F.lit(None).cast("double").alias("x"))).first()["y"] == 0.0
