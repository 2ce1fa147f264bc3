"""Jobs that build, slice, scale and index claim feature vectors, and the user-function
stages applied to claim columns."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import features as V
from tabreg.operators.claims import distinct_claims
from tabreg.operators.encoding import bucketize
from tabreg.operators.expressions import ExpressionEstimator, ExpressionTransformer
from tabreg.operators.transformers import ColumnTransformer, FittedTransformer, chain_stages
from tabreg.session import work_path
from tabreg.sources.tables import claim_score, claim_train
from tabreg.spec import CLAIMS

# Categorical columns (numbered from 1) left out of the default search pool.
EXCLUDED_COLUMNS = [2, 3, 4, 5, 6, 7, 8, 96]
# Positions used to show slicing: the last categorical code, the first code and cont5.
EXAMPLE_SLICE = [115, 0, 120]


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per labelled claim: label and the 130-slot vector of codes then continuous values."""
    return V.assemble_features(claim_train(spark, folder))


def assemble_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per unlabelled claim: a code vector and a continuous vector for scoring."""
    return V.assemble_groups(claim_train(spark, folder), claim_score(spark, folder))


def exclude_features(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled claims without the hand-excluded categorical columns."""
    return V.exclude_features(claim_train(spark, folder), EXCLUDED_COLUMNS)


def slice_vector(spark: SparkSession, folder: str, positions=EXAMPLE_SLICE) -> DataFrame:
    """Listed slots of each assembled vector, in list order."""
    return V.slice_vector(V.assemble_features(claim_train(spark, folder)), list(positions))


def concat_vectors(spark: SparkSession, folder: str, cat_positions=(0, 9, 99, 115),
                   cont_positions=(1, 6, 13)) -> DataFrame:
    """A categorical slice followed by a continuous slice of each labelled claim."""
    train = claim_train(spark, folder)
    return V.concat_vectors(V.assemble_groups(train, train), list(cat_positions),
                            list(cont_positions))


def align_score_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabelled claims with a zero placeholder loss, in the labelled layout."""
    return V.align_score_schema(claim_score(spark, folder))


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Assembled vectors scaled per slot to [0, 1] by the slot's range."""
    vectors = V.assemble_features(claim_train(spark, folder)).cache()
    return V.minmax_scale(vectors, CLAIMS.width)


def index_vector(spark: SparkSession, folder: str, max_categories: int = 20) -> DataFrame:
    """Code slots treated as categorical and their re-coded values."""
    return V.index_vector(claim_train(spark, folder), max_categories)


def column_transformer(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Appends a bucket column computed by a user function from cont2."""
    stage = ColumnTransformer("cont2", "cont2_bucket", lambda c: bucketize(c, k))
    return stage.transform(claim_train(spark, folder)).select("id", "cont2", "cont2_bucket")


def fitted_transformer(spark: SparkSession, folder: str) -> DataFrame:
    """Scales the loss by its largest training value: the state is fitted by one
    aggregate, then applied per row."""
    stage = FittedTransformer("loss", "loss_scaled", reducer=F.max,
                              func=lambda c, state: c / state)
    out, _ = chain_stages(claim_train(spark, folder), [stage])
    return out.select("id", "loss", "loss_scaled")


def bucket_chain(k: int = 10) -> Pipeline:
    """Two steps on the continuous columns: medians in place of nulls, then buckets."""
    columns = list(CLAIMS.continuous)
    filled, buckets = ([f"{c}_{step}" for c in columns] for step in ("filled", "bucket"))
    return Pipeline(stages=[
        ExpressionEstimator(inputCols=columns, outputCols=filled, reducer="coalesce(percentile(x, 0.5), 0.0)",
                            expression="coalesce(x, state)"),
        ExpressionTransformer(inputCols=filled, outputCols=buckets, expression="cast(x * k as int)", constants={"k": k})])


def saved_stage_chain(spark: SparkSession, folder: str, k: int = 10, path: str | None = None) -> DataFrame:
    """Fit the bucket chain on labelled claims, save it, and apply the saved copy to unlabelled
    ones in a session that shares nothing with this one but the files: id, buckets."""
    path = path or work_path(spark, "stage-chain")
    bucket_chain(k).fit(distinct_claims(claim_train(spark, folder))).write().save(f"{path}/model")
    fresh = spark.newSession()
    loaded = PipelineModel.read().session(fresh).load(f"{path}/model")
    buckets = F.array(*[F.col(f"{c}_bucket") for c in CLAIMS.continuous]).alias("buckets")
    rows = loaded.transform(distinct_claims(claim_score(fresh, folder)))
    rows.select(F.col("id").cast("bigint").alias("id"), buckets).write.parquet(f"{path}/buckets")
    return spark.read.parquet(f"{path}/buckets")
