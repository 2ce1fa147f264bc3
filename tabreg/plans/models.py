"""Model building blocks: claim feature frames, regressors, cross-validation and scoring.

Feature columns are named by global id (``f0`` .. ``f129``): categorical codes carry
nominal metadata when their arity is within the model's bins, so tree learners split
them as categories, and a feature subset is simply the columns assembled. Continuous
values are used as they are or bucketed; a missing value becomes -1 and a missing bucket the
lowest whole number, below every valid value, so trees can route them on their own.

Fits use ``pyspark.ml`` learners. Rows are laid out deterministically (hash partitioned
by id, sorted within partitions) before seeded fits, so the same seed and input give the
same model on any cluster. Folds are ``h(3, id) mod k``, a column of the frame,
so every model and subset sees the same folds.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tabreg.operators.claims import labelled
from tabreg.operators.sampling import FOLD_SEED, fold_column, sample_filter
from tabreg.operators.vocabulary import CategoryEncoder, CategoryEncoderModel, nominal_metadata
from tabreg.spec import CLAIMS, TableSpec

MISSING = -1.0
# A missing bucket, below the bucket of any value.
MISSING_BUCKET = -2**31
SEED = 42
# Smallest number of claims a tree leaf may hold. Leaves of single claims make deep trees
# chase the heavy tail of the loss; ten keeps every depth of the grid better than the
# constant median under cross-validation.
MIN_LEAF_ROWS = 10
# At each pass of a tree fit, every partition sends the split statistics of all nodes that are
# being grown, however few rows it holds. So rows are laid out in few, large partitions. Cross-
# validation fits several models at once, which share the executors; a model fitted alone needs more.
ROWS_PER_PARTITION = 500_000
# From so many partitions on, each takes up to MOST_ROWS_PER_PARTITION before there are more: what a
# fit shuffles grows with partitions times nodes.
ENOUGH_PARTITIONS = 12
MOST_ROWS_PER_PARTITION = 2_000_000
FEWEST_PARTITIONS = 4
FEWEST_FOR_ONE_FIT = 12
# Memory for split statistics per pass; more lets one data pass grow more nodes.
TREE_MEMORY_MB = 1024


def fname(gid: int) -> str:
    return f"f{gid}"


@dataclass
class ForestSettings:
    num_trees: int = 4
    max_depth: int = 14
    max_bins: int = 300
    subsampling: float = 0.9
    seed: int = SEED
    max_memory_mb: int = TREE_MEMORY_MB
    min_leaf: int = MIN_LEAF_ROWS

    def estimator(self, features_col: str = "features") -> RandomForestRegressor:
        return RandomForestRegressor(
            featuresCol=features_col, labelCol="label", numTrees=self.num_trees,
            maxDepth=self.max_depth, maxBins=self.max_bins,
            subsamplingRate=self.subsampling, seed=self.seed,
            maxMemoryInMB=self.max_memory_mb, minInstancesPerNode=self.min_leaf)


@dataclass
class ClaimFeatures:
    """Fitted feature builder: category codes, optional continuous buckets."""

    encoder: CategoryEncoderModel
    spec: TableSpec = CLAIMS
    bucket_k: int | None = None
    bucket_values: dict[int, list[int]] = field(default_factory=dict)

    @classmethod
    def fit(cls, train: DataFrame, spec: TableSpec = CLAIMS, max_cat_codes: int = 300,
            bucket_k: int | None = None, max_cat_buckets: int = 7) -> "ClaimFeatures":
        encoder = CategoryEncoder(
            inputCols=list(spec.categorical),
            outputCols=[fname(j) for j in range(spec.n_cat)],
            idCol=spec.id, maxCategories=max_cat_codes).fit(train)
        feats = cls(encoder, spec, bucket_k)
        if bucket_k is not None:
            # Distinct buckets per slot: one aggregate, each set bounded by the check below.
            buckets = train.select(*[feats._bucket(c).alias(f"b{j}")
                                     for j, c in enumerate(spec.continuous)])
            counts = buckets.agg(*[F.count_distinct(f"b{j}").alias(f"b{j}")
                                   for j in range(spec.n_cont)]).first()
            small = [j for j in range(spec.n_cont) if counts[f"b{j}"] <= max_cat_buckets]
            if small:
                sets = buckets.agg(*[F.array_sort(F.collect_set(f"b{j}")).alias(f"b{j}")
                                     for j in small]).first()
                feats.bucket_values = {j: [int(v) for v in sets[f"b{j}"]] for j in small}
        return feats

    def _bucket(self, c: str) -> Column:
        return F.coalesce((F.col(c).cast("double") * F.lit(self.bucket_k)).cast("int"),
                          F.lit(MISSING_BUCKET))

    def continuous_columns(self) -> list[Column]:
        out = []
        for j, c in enumerate(self.spec.continuous):
            name = fname(self.spec.n_cat + j)
            if self.bucket_k is None:
                out.append(F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(name))
            elif j in self.bucket_values:
                vals = self.bucket_values[j]
                lookup = F.map_from_arrays(F.array(*[F.lit(v) for v in vals]),
                                           F.array(*[F.lit(float(i)) for i in range(len(vals))]))
                code = F.coalesce(F.try_element_at(lookup, self._bucket(c)), F.lit(0.0))
                out.append(code.alias(name, metadata=nominal_metadata(name, len(vals))))
            else:
                out.append(self._bucket(c).cast("double").alias(name))
        return out

    def feature_columns(self) -> list[Column]:
        return self.encoder.code_columns() + self.continuous_columns()

    def frame(self, df: DataFrame, with_label: bool = True, folds: int = 3) -> DataFrame:
        """(id, [label, fold,] f0..fN): codes from the encoder, then continuous slots."""
        cols = [F.col(self.spec.id).cast("bigint").alias("id")]
        if with_label:
            cols += [F.col(self.spec.label).cast("double").alias("label"),
                     fold_column(self.spec.id, folds, FOLD_SEED).alias("fold")]
        raw = df.select(*cols, *[F.col(c) for c in self.spec.features])
        coded = self.encoder.transform(raw)
        keep = ["id"] + (["label", "fold"] if with_label else [])
        return coded.select(*keep, *[fname(j) for j in range(self.spec.n_cat)],
                            *self.continuous_columns())


def fit_partitions(spark: SparkSession, rows: float, fewest: int = FEWEST_PARTITIONS) -> int:
    """Partitions for fitting trees on so many rows, at most the session's shuffle partitions."""
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(most, max(fewest, min(ENOUGH_PARTITIONS, math.ceil(rows / ROWS_PER_PARTITION)),
                         math.ceil(rows / MOST_ROWS_PER_PARTITION)))


def stable_layout(df: DataFrame, partitions: int) -> DataFrame:
    """Hash partition by id and sort within partitions, so seeded fits repeat exactly."""
    return df.repartition(partitions, "id").sortWithinPartitions("id")


def training_frame(train: DataFrame, feats: ClaimFeatures, sample_pct: float = 100.0,
                   fewest: int = FEWEST_PARTITIONS) -> DataFrame:
    """Distinct labelled claims as features, optionally hash-sampled, laid out and cached."""
    rows = labelled(train, feats.spec)
    if sample_pct < 100:
        rows = rows.where(sample_filter(feats.spec.id, sample_pct))
    partitions = fit_partitions(train.sparkSession, train.count() * min(sample_pct, 100) / 100, fewest)
    frame = stable_layout(feats.frame(rows), partitions)
    return frame.persist(StorageLevel.MEMORY_AND_DISK)


def assembler(features: list[int], output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=[fname(g) for g in sorted(set(features))],
                           outputCol=output, handleInvalid="keep")


def mae(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    return RegressionEvaluator(labelCol=label, predictionCol=prediction,
                               metricName="mae").evaluate(df)


@dataclass
class CVResult:
    cv_mae: list[float]        # one per grid point
    best_index: int
    model: PipelineModel       # best setting refit on all rows
    train_mae: float


def cross_validate(frame: DataFrame, features: list[int], estimator, grid=None,
                   folds: int = 3, parallelism: int = 4) -> CVResult:
    """k-fold CV on the frame's fold column; the lowest mean fold MAE is refit on all rows.

    cv_mae is the unweighted mean of the fold MAEs (as ``CrossValidator.avgMetrics``).
    Fold fits, and with a single setting the final refit, are submitted concurrently from
    a small thread pool: each fit is a chain of short Spark jobs, and overlapping them
    keeps the executors busy while the driver chooses splits. Folds are filters of the
    same laid-out frame, so the models equal those of fitting one fold at a time. The feature
    vectors are assembled once for all of them: each fit reads its rows several times.
    """
    if not features:
        raise ValueError("a feature subset must not be empty")
    vectors = assembler(features)
    rows = vectors.transform(frame).select("label", "fold", "features").persist(StorageLevel.MEMORY_AND_DISK)
    maps = list(grid) if grid else [{}]
    evaluator = RegressionEvaluator(labelCol="label", metricName="mae")

    def fold_mae(task):
        i, f = task
        model = estimator.fit(rows.where(F.col("fold") != f), maps[i])
        return i, evaluator.evaluate(model.transform(rows.where(F.col("fold") == f)))

    tasks = [(i, f) for i in range(len(maps)) for f in range(folds)]
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            pending = [pool.submit(fold_mae, t) for t in tasks]
            early = pool.submit(estimator.fit, rows, maps[0]) if len(maps) == 1 else None
            scores: dict[int, list[float]] = {}
            for fut in pending:
                i, m = fut.result()
                scores.setdefault(i, []).append(m)
            metrics = [float(np.mean(scores[i])) for i in range(len(maps))]
            best = int(np.argmin(metrics))
            fitted = early.result() if early is not None else estimator.fit(rows, maps[best])
        return CVResult(metrics, best, PipelineModel(stages=[vectors, fitted]), mae(fitted.transform(rows)))
    finally:
        rows.unpersist()


def tree_estimator(depth: int = 5, bins: int = 20, seed: int = SEED,
                   min_leaf: int = MIN_LEAF_ROWS) -> DecisionTreeRegressor:
    """A variance-reducing regression tree."""
    return DecisionTreeRegressor(featuresCol="features", labelCol="label", maxDepth=depth, maxBins=bins,
                                 seed=seed, minInstancesPerNode=min_leaf, maxMemoryInMB=TREE_MEMORY_MB)


def fit_tree(frame: DataFrame, features: list[int], depth: int, bins: int = 20,
             seed: int = SEED, min_leaf: int = MIN_LEAF_ROWS) -> PipelineModel:
    tree = tree_estimator(depth, bins, seed, min_leaf)
    return Pipeline(stages=[assembler(features), tree]).fit(frame)


def fit_forest(frame: DataFrame, features: list[int], settings: ForestSettings) -> PipelineModel:
    return Pipeline(stages=[assembler(features), settings.estimator()]).fit(frame)


def evaluate_subsets(frame: DataFrame, subsets: list[list[int]], settings: ForestSettings,
                     parallelism: int = 2) -> list[tuple[float, float]]:
    """(cv_mae, train_mae) per subset with shared folds; distinct subsets run concurrently."""
    keys = [tuple(sorted(set(s))) for s in subsets]
    unique = list(dict.fromkeys(keys))

    def run(key):
        r = cross_validate(frame, list(key), settings.estimator())
        return key, (r.cv_mae[0], r.train_mae)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = dict(pool.map(run, unique))
    return [results[k] for k in keys]


def scoring_pipeline(feats: ClaimFeatures, model: PipelineModel) -> PipelineModel:
    """Encoder, continuous preparation, assembler and regressor as one saveable model."""
    spec = feats.spec
    conts = ", ".join(
        f"coalesce(CAST({c} AS DOUBLE), {MISSING}) AS {fname(spec.n_cat + j)}"
        for j, c in enumerate(spec.continuous))
    prep = SQLTransformer(statement=f"SELECT *, {conts} FROM __THIS__")
    return PipelineModel(stages=[feats.encoder, prep] + list(model.stages))


def score(model: PipelineModel, df: DataFrame, id_col: str = "id") -> DataFrame:
    """(id, loss) for each row of an already de-duplicated claim table."""
    return model.transform(df).select(F.col(id_col).cast("bigint").alias("id"),
                                      F.col("prediction").cast("double").alias("loss"))


def least_squares_stats_by(frame: DataFrame, cols: list[str], key: str, k: int,
                           label: str = "label") -> dict[int, dict]:
    """Per key value: row count, sums, cross-products, minima and maxima of the columns.

    One pass: each task reduces its rows to partial sums per key with NumPy, and a partial
    aggregate adds them up, so only width^2 numbers per key leave the executors.
    """
    width = len(cols)

    def run(batches):
        for pdf in batches:
            for kv, g in pdf.groupby(key, sort=False):
                x = g[cols].to_numpy(dtype=float)
                y = g[label].to_numpy(dtype=float)
                vals = np.concatenate([[len(y), y.sum()], x.sum(0), x.T @ y,
                                       (x.T @ x).ravel()])
                yield pd.DataFrame({"k": int(kv), "idx": np.arange(len(vals), dtype=np.int32),
                                    "value": vals})

    sums = (frame.select(F.col(key).cast("int").alias(key), *cols, label)
            .mapInPandas(run, "k int, idx int, value double")
            .groupBy("k", "idx").agg(F.sum("value").alias("value")).toPandas())
    ranges = frame.groupBy(key).agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                                    *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]
                                    ).collect()
    out = {}
    for r in ranges:
        kv = int(r[key])
        g = sums[sums["k"] == kv]
        v = np.zeros(2 + 2 * width + width * width)
        v[g["idx"].to_numpy()] = g["value"].to_numpy()
        out[kv] = {"n": v[0], "sy": v[1], "sx": v[2:2 + width],
                   "sxy": v[2 + width:2 + 2 * width],
                   "sxx": v[2 + 2 * width:].reshape(width, width),
                   "lo": np.array([r[f"lo{i}"] for i in range(width)], dtype=float),
                   "hi": np.array([r[f"hi{i}"] for i in range(width)], dtype=float)}
    return out


def least_squares_stats(frame: DataFrame, cols: list[str], label: str = "label") -> dict:
    return least_squares_stats_by(frame.withColumn("__all", F.lit(0)), cols, "__all", 1,
                                  label)[0]


def combine_stats(parts: list[dict]) -> dict:
    out = {k: sum(p[k] for p in parts) for k in ("n", "sy", "sx", "sxy", "sxx")}
    out["lo"] = np.min([p["lo"] for p in parts], axis=0)
    out["hi"] = np.max([p["hi"] for p in parts], axis=0)
    return out


def side_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Two single-row aggregates as one row."""
    return a.withColumn("__k", F.lit(1)).join(b.withColumn("__k", F.lit(1)), "__k").drop("__k")


def solve_scaled_least_squares(stats: dict) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
    """Minimum-norm least squares on min-max scaled columns (constant slot -> 0.5).

    Returns (weights on scaled columns, intercept, lo, range) with the scaled Gram matrix
    derived from the raw one, so the data is read once.
    """
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    rng = hi - lo
    const = rng <= 0
    scale = np.where(const, 0.0, 1.0 / np.where(const, 1.0, rng))
    xbar, ybar = stats["sx"] / n, stats["sy"] / n
    g = stats["sxx"] - np.outer(stats["sx"], stats["sx"]) / n
    c = stats["sxy"] - stats["sx"] * ybar
    gs = (g * scale[:, None]) * scale[None, :]
    cs = c * scale
    gs = (gs + gs.T) / 2
    vals, vecs = np.linalg.eigh(gs)
    keep = vals > max(vals.max(), 0.0) * 1e-11
    w = ((vecs[:, keep] / vals[keep]) @ vecs[:, keep].T) @ cs
    xs_bar = np.where(const, 0.5, (xbar - lo) * scale)
    b = ybar - xs_bar @ w
    return w, float(b), lo, np.where(const, 0.0, rng)


def scaled_prediction(cols: list[str], w, b, lo, rng) -> Column:
    expr = F.lit(b)
    for c, wi, l, r in zip(cols, w, lo, rng):
        xs = F.lit(0.5) if r == 0 else (F.col(c) - F.lit(float(l))) / F.lit(float(r))
        expr = expr + F.lit(float(wi)) * xs
    return expr
