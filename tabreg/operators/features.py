"""Feature vectors of claims: assembly, slicing, exclusion, scaling and slot indexing.

Vectors are built as ``array<double>`` columns in one projection each; slot statistics
(minimum, maximum, distinct codes) are single aggregates over the flat columns, so a
130-slot table needs one pass, not one job per slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.operators.claims import conts_array, distinct_claims
from tabreg.operators.encoding import learn_labels, nan_conts, with_codes
from tabreg.operators.vocabulary import ALPHABETICAL
from tabreg.spec import CLAIMS, TableSpec


def assembled(df: DataFrame, labels, spec: TableSpec = CLAIMS, with_label: bool = True
              ) -> DataFrame:
    """(id, [label,] features): codes of cat1..catN then cont1..contM, null as NaN."""
    coded, codes = with_codes(distinct_claims(df, spec), labels, spec)
    cols = [F.col(spec.id).cast("bigint").alias("id")]
    if with_label:
        cols.append(F.col(spec.label).cast("double").alias("label"))
    nan = F.lit(float("nan"))
    conts = [F.coalesce(F.col(c).cast("double"), nan) for c in spec.continuous]
    cols.append(F.array(*[c.cast("double") for c in codes], *conts).alias("features"))
    return coded.select(*cols)


def assemble_features(train: DataFrame, spec: TableSpec = CLAIMS) -> DataFrame:
    labels = learn_labels(train, spec, ALPHABETICAL)
    return assembled(train, labels, spec)


def assemble_groups(train: DataFrame, target: DataFrame, spec: TableSpec = CLAIMS) -> DataFrame:
    """(id, cat_features, cont_features) of distinct ``target`` ids, codes from ``train``."""
    labels = learn_labels(train, spec, ALPHABETICAL)
    coded, codes = with_codes(distinct_claims(target, spec), labels, spec)
    return coded.select(
        F.col(spec.id).cast("bigint").alias("id"),
        F.array(*[c.cast("double") for c in codes]).alias("cat_features"),
        nan_conts(spec).alias("cont_features"))


def exclude_features(train: DataFrame, excluded: list[int] = (2, 3, 4, 5, 6, 7, 8, 96),
                     spec: TableSpec = CLAIMS) -> DataFrame:
    """Drop categorical columns numbered from 1; the rest keep their global ids."""
    drop = set(excluded)
    keep = [(k, c) for k, c in enumerate(spec.categorical, start=1) if k not in drop]
    return distinct_claims(train, spec).select(
        F.col(spec.id).cast("bigint").alias("id"),
        F.array(*[F.col(c) for _, c in keep]).alias("cats"),
        F.array(*[F.lit(k - 1) for k, _ in keep]).cast("array<int>").alias("cat_ids"),
        conts_array(spec).alias("conts"),
        F.col(spec.label).cast("double").alias("loss"))


def slice_vector(vectors: DataFrame, positions: list[int], width: int = 130,
                 col: str = "features") -> DataFrame:
    """Keep listed positions in list order; an empty list or a bad position is an error."""
    if not positions:
        raise ValueError("slice needs at least one position")
    bad = [p for p in positions if not 0 <= p < width]
    if bad:
        raise ValueError(f"positions {bad} outside 0..{width - 1}")
    return vectors.select("id", F.array(*[F.col(col)[p] for p in positions]).alias("sliced"))


def concat_vectors(groups: DataFrame, cat_positions: list[int], cont_positions: list[int],
                   n_cat: int = 116, n_cont: int = 14) -> DataFrame:
    """Listed code values then listed continuous values; no continuous part when empty."""
    if not cat_positions:
        raise ValueError("the categorical slice must not be empty")
    for p in cat_positions:
        if not 0 <= p < n_cat:
            raise ValueError(f"categorical position {p} outside 0..{n_cat - 1}")
    for p in cont_positions:
        if not 0 <= p < n_cont:
            raise ValueError(f"continuous position {p} outside 0..{n_cont - 1}")
    parts = [F.col("cat_features")[p] for p in cat_positions]
    parts += [F.col("cont_features")[p] for p in cont_positions]
    return groups.select("id", F.array(*parts).alias("features"))


def align_score_schema(score: DataFrame, spec: TableSpec = CLAIMS) -> DataFrame:
    """Unlabelled rows with a placeholder loss of 0.0, in the labelled packed layout."""
    return score.select(
        F.col(spec.id).cast("bigint").alias("id"),
        F.array(*[F.col(c) for c in spec.categorical]).alias("cats"),
        conts_array(spec).alias("conts"),
        F.lit(0.0).alias("loss"))


def minmax_ranges(vectors: DataFrame, width: int, col: str = "features") -> list[tuple]:
    """(min, max) of every slot over all rows, ignoring NaN; one aggregate for all slots."""
    slot = [F.col(col)[i] for i in range(width)]
    valid = [F.when(~F.isnan(x), x) for x in slot]
    r = vectors.agg(*[F.min(v).alias(f"lo{i}") for i, v in enumerate(valid)],
                    *[F.max(v).alias(f"hi{i}") for i, v in enumerate(valid)]).first()
    return [(r[f"lo{i}"], r[f"hi{i}"]) for i in range(width)]


def apply_minmax(vectors: DataFrame, ranges: list[tuple], col: str = "features",
                 out: str = "scaled") -> DataFrame:
    """(x - min) / (max - min) per slot; a constant slot gives 0.5 and NaN stays NaN.

    Values outside the fitted range are not clipped.
    """
    scaled = []
    for i, (lo, hi) in enumerate(ranges):
        x = F.col(col)[i]
        if lo is None or hi is None or hi == lo:
            scaled.append(F.when(F.isnan(x), x).otherwise(F.lit(0.5)))
        else:
            scaled.append((x - F.lit(lo)) / F.lit(hi - lo))
    return vectors.select("id", F.array(*scaled).alias(out))


def minmax_scale(vectors: DataFrame, width: int, col: str = "features") -> DataFrame:
    """Scale each slot by its minimum and maximum over the same rows."""
    return apply_minmax(vectors, minmax_ranges(vectors, width, col), col)


def index_slots(vectors: DataFrame, width: int, max_categories: int, col: str = "features"
                ) -> DataFrame:
    """(slot, value, code) for slots with at most ``max_categories`` distinct values.

    A categorical slot's values are coded in ascending order, except that 0 always gets
    code 0. The long form is reduced to distinct (slot, value) pairs by a partial
    aggregate before any window runs, so each window holds one slot's distinct values.
    """
    long = vectors.select(F.posexplode(F.slice(F.col(col), 1, width)).alias("slot", "value"))
    distinct = long.select(F.col("slot").cast("int"), F.col("value").cast("double")).distinct()
    counts = Window.partitionBy("slot")
    order = Window.partitionBy("slot").orderBy((F.col("value") != 0).cast("int"), "value")
    return (distinct.withColumn("m", F.count(F.lit(1)).over(counts))
            .where(F.col("m") <= max_categories)
            .select("slot", "value", (F.row_number().over(order) - 1).cast("int").alias("code")))


def index_vector(train: DataFrame, max_categories: int = 20, spec: TableSpec = CLAIMS
                 ) -> DataFrame:
    """Slot indexing of the category-code slots of the labelled claims."""
    labels = learn_labels(train, spec, ALPHABETICAL)
    coded, codes = with_codes(train.select(*spec.categorical), labels, spec)
    return index_slots(coded.select(F.array(*codes).alias("features")), spec.n_cat,
                       max_categories)
