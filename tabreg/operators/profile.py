"""Profiling and validation of typed claim tables.

These are the checks and summaries a modelling job relies on: row and id counts, the
category values present, label statistics, rule violations and the drift between the
labelled and unlabelled tables. Every result is an aggregate computed on the executors;
only scalars such as a median reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.functions.hashing import seeded_hash
from tabreg.operators.claims import distinct_claims, labelled, long_categories, packed
from tabreg.operators.stats import median
from tabreg.operators.vocabulary import distinct_values, value_counts
from tabreg.spec import CLAIMS, TableSpec


def row_counts(df: DataFrame, table_name: str, spec: TableSpec = CLAIMS) -> DataFrame:
    """rows, distinct ids, repeated rows and distinct ids with a null label, for one table."""
    has_label = spec.label in df.columns
    null_ids = (F.count_distinct(F.when(F.col(spec.label).isNull(), F.col(spec.id)))
                if has_label else F.lit(0))
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(spec.id).alias("distinct_ids"),
        null_ids.cast("bigint").alias("null_loss"),
    )
    return agg.select(
        F.lit(table_name).alias("table_name"),
        "rows", "distinct_ids",
        (F.col("rows") - F.col("distinct_ids")).alias("repeats"),
        "null_loss",
    )


def claim_row_counts(train: DataFrame, score: DataFrame, spec: TableSpec = CLAIMS) -> DataFrame:
    return row_counts(train, "claim_train", spec).unionByName(
        row_counts(score, "claim_score", spec))


def distinct_categories(train: DataFrame, spec: TableSpec = CLAIMS) -> DataFrame:
    """Exact (feature, value) pairs of every categorical column; null shown as ''."""
    return distinct_values(train, spec)


def category_counts(tables: dict[str, DataFrame], spec: TableSpec = CLAIMS) -> DataFrame:
    """(table_name, feature, value, n): distinct claims holding each value, per table."""
    parts = [value_counts(df, spec).select(F.lit(name).alias("table_name"), "feature",
                                           "value", "n")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def label_max(train: DataFrame, spec: TableSpec = CLAIMS) -> DataFrame:
    """Largest non-null label and the number of distinct labelled ids."""
    return train.where(F.col(spec.label).isNotNull()).agg(
        F.max(spec.label).cast("double").alias("max_loss"),
        F.count_distinct(spec.id).alias("n_labelled"),
    )


def median_baseline_mae(train: DataFrame, spec: TableSpec = CLAIMS) -> DataFrame:
    """MAE of predicting every labelled claim by the exact median label."""
    rows = labelled(train, spec).select(F.col(spec.label).cast("double").alias("loss")).cache()
    n, med = median(rows, "loss")
    out = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.lit(med).cast("double").alias("median_loss"),
        F.avg(F.abs(F.col("loss") - F.lit(med))).alias("mae"),
    )
    return out


def fold_of(id_col: str = "id", k: int = 3, seed: int = 3):
    return F.pmod(seeded_hash(seed, F.col(id_col)), F.lit(k)).cast("int")


def fold_mean_metric(train: DataFrame, spec: TableSpec = CLAIMS, k: int = 3,
                     seed: int = 3) -> DataFrame:
    """Per-fold MAE of a median predictor fitted on the other folds, and their mean."""
    rows = (labelled(train, spec)
            .select(F.col(spec.id).alias("id"), F.col(spec.label).cast("double").alias("loss"))
            .withColumn("fold", fold_of("id", k, seed)).cache())
    preds = {}
    for f in range(k):
        _, preds[f] = median(rows.where(F.col("fold") != f), "loss")
    pred = F.lit(None).cast("double")
    for f in range(k):
        pred = F.when(F.col("fold") == f, F.lit(preds[f])).otherwise(pred)
    per_fold = (rows.withColumn("prediction", pred)
                .groupBy("fold")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.first("prediction").alias("prediction"),
                     F.avg(F.abs(F.col("loss") - F.col("prediction"))).alias("mae")))
    return per_fold.withColumn("cv_mae", F.avg("mae").over(Window.partitionBy()))


def preview_rows(train: DataFrame, n: int = 5, spec: TableSpec = CLAIMS) -> DataFrame:
    """The claims with the n smallest distinct ids, packed. The ids are found first, from their
    column alone; only those n are sent to the scan of whole rows."""
    ids = train.select(spec.id).distinct().orderBy(spec.id).limit(n)
    first = train.join(F.broadcast(ids), spec.id, "left_semi")
    return packed(distinct_claims(first, spec), spec).orderBy("id")


def approx_category_cardinality(tables: dict[str, DataFrame], spec: TableSpec = CLAIMS,
                                log_entries: int = 14) -> DataFrame:
    """Each column's distinct values per table, from theta sketches of 2^log_entries hashes:
    exact for fewer values than that, else within about 1%. The sketches skip empty strings, so
    each value is counted behind a mark."""
    parts = [long_categories(df, spec, keep_id=False).withColumn("table_name", F.lit(name))
             for name, df in tables.items()]
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("table_name", "feature")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), "value"), log_entries)).alias("approx_distinct")))


DEFAULT_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_loss_quantiles(train: DataFrame, spec: TableSpec = CLAIMS,
                          probs=DEFAULT_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Label quantiles from a mergeable sketch; rank error about n / accuracy."""
    rows = labelled(train, spec)
    q = rows.agg(F.percentile_approx(F.col(spec.label).cast("double"), list(probs),
                                     accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "loss")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("loss").cast("double").alias("loss"))


def row_fingerprints(df: DataFrame, spec: TableSpec = CLAIMS) -> list[Column]:
    """Two independent hashes (xxHash64 and Murmur3) of every column but the id.

    Spark's row hashes skip null values, so a mask of which columns are null is hashed
    too. Copies of a row always agree; two different rows agree on both hashes with
    probability about 2^-96. Per-id comparisons then shuffle two numbers per row, not the
    whole row.
    """
    cols = [c for c in df.columns if c != spec.id]
    mask = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0"))
                      for c in cols])
    return [F.xxhash64(mask, *[F.col(c) for c in cols]),
            F.hash(mask, *[F.col(c) for c in cols]).cast("bigint")]


def _copies_per_id(df: DataFrame, spec: TableSpec, extra: dict | None = None) -> DataFrame:
    """(id, copies, agree[, extra flags]): whether all rows of an id are equal."""
    h1, h2 = row_fingerprints(df, spec)
    rows = df.select(spec.id, h1.alias("h1"), h2.alias("h2"),
                     *[F.coalesce(v, F.lit(False)).cast("int").alias(k)
                       for k, v in (extra or {}).items()])
    per_id = rows.groupBy(spec.id).agg(
        F.count(F.lit(1)).alias("copies"),
        ((F.min("h1") == F.max("h1")) & (F.min("h2") == F.max("h2"))).alias("agree"),
        *[F.max(k).alias(k) for k in (extra or {})])
    return per_id


def validate_claim_rows(tables: dict[str, DataFrame], spec: TableSpec = CLAIMS,
                        fail_on_conflict: bool = True) -> DataFrame:
    """Violations per (table, rule), counted as distinct ids; zero counts included.

    One aggregate per table, grouped by id, computes every rule from per-row flags and
    row fingerprints. With ``fail_on_conflict`` the result raises when evaluated if any
    id has copies that differ.
    """
    parts = []
    for name, df in tables.items():
        cats_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.categorical])
        conts_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.continuous])
        out_range = reduce(lambda a, b: a | b,
                           [F.coalesce((F.col(c) < 0) | (F.col(c) > 1), F.lit(False))
                            for c in spec.continuous])
        flags = {
            "null_category": cats_null,
            "null_continuous": conts_null,
            "continuous_out_of_range": out_range,
        }
        if spec.label in df.columns:
            flags["null_loss"] = F.col(spec.label).isNull()
            flags["nonpositive_loss"] = F.col(spec.label) <= 0
        per_id = _copies_per_id(df, spec, flags)
        rules = ["repeated_id", "conflicting_id"] + list(flags)
        totals = per_id.agg(
            F.count(F.when(F.col("copies") > 1, 1)).alias("repeated_id"),
            F.count(F.when(~F.col("agree"), 1)).alias("conflicting_id"),
            *[F.sum(k).alias(k) for k in flags],
        )
        long = totals.select(F.explode(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint")
                     .alias("violations")) for r in rules])).alias("r")).select("r.*")
        parts.append(long.select(F.lit(name).alias("table_name"), "rule", "violations"))
    out = reduce(DataFrame.unionByName, parts)
    if fail_on_conflict:
        out = out.withColumn("violations", F.when(
            (F.col("rule") == "conflicting_id") & (F.col("violations") > 0),
            F.raise_error(F.concat(F.lit("ids with conflicting copies in "),
                                   F.col("table_name"))).cast("bigint"),
        ).otherwise(F.col("violations")))
    return out


def dedupe_claims(train: DataFrame, spec: TableSpec = CLAIMS) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one packed row per id whose copies all agree; ids that disagree.

    Ids are judged by row fingerprints (a narrow aggregate); the clean rows come from the
    one-row-per-id reduction without the quarantined ids.
    """
    per_id = _copies_per_id(train, spec)
    quarantine = per_id.where(~F.col("agree")).select(
        F.col(spec.id).cast("bigint").alias("id"), F.col("copies").cast("bigint"))
    clean = packed(distinct_claims(train, spec).join(
        quarantine.select(F.col("id").alias(spec.id)), spec.id, "left_anti"), spec)
    return clean, quarantine


def _shared_counts(train: DataFrame, score: DataFrame, spec: TableSpec) -> DataFrame:
    """Full outer join of per-value distinct-id counts of both tables."""
    t = value_counts(train, spec).withColumnRenamed("n", "n_train")
    s = value_counts(score, spec).withColumnRenamed("n", "n_score")
    return t.join(s, ["feature", "value"], "full_outer")


def unseen_category_report(train: DataFrame, score: DataFrame,
                           spec: TableSpec = CLAIMS) -> DataFrame:
    """Scoring values absent from training, with their claim count and fallback value."""
    seen = distinct_values(train, spec)
    fallback = seen.groupBy("feature").agg(F.min("value").alias("fallback"))
    unseen = (value_counts(score, spec)
              .join(seen, ["feature", "value"], "left_anti"))
    return unseen.join(fallback, "feature", "left").select("feature", "value", "n", "fallback")


def category_drift(train: DataFrame, score: DataFrame, spec: TableSpec = CLAIMS) -> DataFrame:
    """Per column: value counts, unseen values and total variation distance of shares."""
    both = _shared_counts(train, score, spec)
    w = Window.partitionBy("feature")
    shares = both.select(
        "feature", "value", "n_train", "n_score",
        F.coalesce(F.col("n_train") / F.sum("n_train").over(w), F.lit(0.0)).alias("s_t"),
        F.coalesce(F.col("n_score") / F.sum("n_score").over(w), F.lit(0.0)).alias("s_s"),
    )
    return shares.groupBy("feature").agg(
        F.count("n_train").alias("values_train"),
        F.count("n_score").alias("values_score"),
        F.count(F.when(F.col("n_train").isNull() & F.col("n_score").isNotNull(), 1))
        .alias("unseen"),
        (F.sum(F.abs(F.col("s_t") - F.col("s_s"))) / 2).alias("distance"),
    )

