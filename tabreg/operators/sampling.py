"""Repeatable row selection: splits, samples, folds and the tail holdout.

Every choice is a comparison of the seeded hash ``h(seed, id)`` with a threshold, so it is
a filter inside the scan's stage, needs no shuffle and does not depend on how the data is
partitioned or ordered. Different purposes use different seeds (split 1, folds 3,
sample 7) so that they are not correlated.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions.hashing import HASH_RANGE, seeded_hash
from tabreg.operators.claims import distinct_claims
from tabreg.operators.stats import kth_smallest
from tabreg.spec import CLAIMS, TableSpec

SPLIT_SEED = 1
FOLD_SEED = 3
SAMPLE_SEED = 7


def split_column(id_col: str = "id", fraction: float = 0.7, seed: int = SPLIT_SEED) -> Column:
    """'train' when h(seed, id) < fraction * 2^32, else 'test'."""
    return F.when(seeded_hash(seed, F.col(id_col)) < F.lit(fraction * HASH_RANGE),
                  F.lit("train")).otherwise(F.lit("test"))


def fold_column(id_col: str = "id", k: int = 3, seed: int = FOLD_SEED) -> Column:
    """h(seed, id) mod k."""
    return F.pmod(seeded_hash(seed, F.col(id_col)), F.lit(k)).cast("int")


def sample_filter(id_col: str = "id", pct: float = 100.0, seed: int = SAMPLE_SEED) -> Column:
    """Keep a row when h(seed, id) < pct / 100 * 2^32; 100 keeps all."""
    if pct >= 100:
        return F.lit(True)
    return seeded_hash(seed, F.col(id_col)) < F.lit(pct / 100.0 * HASH_RANGE)


def random_split(train: DataFrame, fraction: float = 0.7, spec: TableSpec = CLAIMS) -> DataFrame:
    return distinct_claims(train, spec).select(
        F.col(spec.id).cast("bigint").alias("id"), split_column(spec.id, fraction).alias("split"))


def sample_percent(train: DataFrame, pct: float = 5.0, spec: TableSpec = CLAIMS) -> DataFrame:
    if not 0 < pct <= 100:
        raise ValueError("pct must lie in (0, 100]")
    ids = train.select(F.col(spec.id).cast("bigint").alias("id"))
    return ids.where(sample_filter("id", pct)).distinct()


def assign_folds(train: DataFrame, k: int = 3, spec: TableSpec = CLAIMS) -> DataFrame:
    return train.select(F.col(spec.id).cast("bigint").alias("id")).distinct().select(
        "id", fold_column("id", k).alias("fold"))


def tail_cutoff(ids: DataFrame, fraction: float = 0.1) -> tuple[int, object]:
    """(n, first held-out id): ids numbered from 0 ascending are held out from floor((1-f) n).

    The cut-off id is found with an exact distributed order statistic, not a global sort.
    """
    n = ids.count()
    # floor((1 - fraction) * n) in exact rational arithmetic (0.9 * 10 is exactly 9).
    start = math.floor((1 - Fraction(str(fraction))) * n)
    if start >= n:
        return n, None
    (cut,) = kth_smallest(ids, "id", [start + 1])
    return n, cut


def tail_holdout(train: DataFrame, fraction: float = 0.1, spec: TableSpec = CLAIMS) -> DataFrame:
    """(id, part): 'holdout' for the last tenth of distinct ids in ascending order."""
    ids = train.select(F.col(spec.id).cast("bigint").alias("id")).distinct().cache()
    _, cut = tail_cutoff(ids, fraction)
    part = F.lit("fit") if cut is None else F.when(F.col("id") >= F.lit(cut), "holdout") \
        .otherwise("fit")
    return ids.select("id", part.alias("part"))
