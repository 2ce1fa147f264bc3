"""How far each claim column repeats another: shared information of all pairs of columns.

One scan counts the joint values of every pair. A task codes the values of a block of claims
column by column and counts the value pairs of each two columns with NumPy, so what it passes
on are distinct value pairs, not 8,385 rows for each claim. Counts are added up by the values
themselves. Entropies follow from the counts of a pair alone, and a column paired with itself
gives its own entropy, so no value is ever joined with another table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.operators.claims import category_value, distinct_claims
from tabreg.operators.encoding import bucketize
from tabreg.spec import CLAIMS, TableSpec

#: Claims that are counted at once.
BLOCK = 100_000
JOINT_SCHEMA = "feature_a int, feature_b int, value_a string, value_b string, n long"


def _pair_counts(a: np.ndarray, b: np.ndarray, width_a: int, width_b: int) -> tuple[np.ndarray, np.ndarray]:
    """Value pairs (as one number) of two coded columns, and how often each occurs."""
    both = a * width_b + b
    if width_a * width_b <= 4 * len(a):
        counts = np.bincount(both, minlength=width_a * width_b)
        found = np.flatnonzero(counts)
        return found, counts[found]
    return np.unique(both, return_counts=True)


def joint_counts(claims: pa.Table) -> pa.Table:
    """Counts of the value pairs of all columns a <= b of a block of claims."""
    coded = [claims.column(i).combine_chunks().dictionary_encode() for i in range(claims.num_columns)]
    codes = [c.indices.to_numpy().astype(np.int64) for c in coded]
    parts = []
    for i, a in enumerate(codes):
        for j in range(i, len(codes)):
            width = len(coded[j].dictionary)
            pairs, counts = _pair_counts(a, codes[j], len(coded[i].dictionary), width)
            parts.append(pa.table({
                "feature_a": pa.array(np.full(len(pairs), i, np.int32)), "feature_b": pa.array(np.full(len(pairs), j, np.int32)),
                "value_a": coded[i].dictionary.take(pa.array(pairs // width)),
                "value_b": coded[j].dictionary.take(pa.array(pairs % width)), "n": pa.array(counts)}))
    return pa.concat_tables(parts)


def _blocks(batches):
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= BLOCK:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def feature_redundancy(train: DataFrame, spec: TableSpec = CLAIMS, k: int = 10) -> DataFrame:
    """(feature_a, feature_b, redundancy) for every pair of features a < b.

    Redundancy is the pair's mutual information over distinct claims, divided by the smaller of
    the two entropies: 1 if one column determines the other, 0 if they are independent or one
    has a single value. Categories count as written, null as the empty string; a continuous
    value counts as its bucket, a missing one as a value of its own.
    """
    def count(batches):
        for block in _blocks(batches):
            yield from joint_counts(block).to_batches()

    buckets = [F.coalesce(bucketize(c, k).cast("string"), F.lit("missing")).alias(c) for c in spec.continuous]
    values = distinct_claims(train.select(spec.id, *spec.features), spec).select(
        *[category_value(c).alias(c) for c in spec.categorical], *buckets)
    keys = ["feature_a", "feature_b"]
    joint = values.mapInArrow(count, JOINT_SCHEMA).groupBy(*keys, "value_a", "value_b").agg(F.sum("n").alias("n"))
    sums = joint.groupBy(*keys).agg(F.sum("n").alias("total"), F.sum(F.col("n") * F.log("n")).alias("weighted"),
                                    F.count("*").alias("values"))
    # One row for each pair of columns, whatever the number of claims.
    entropy = F.log("total") - F.col("weighted") / F.col("total")
    pairs = sums.select(*keys, "values", entropy.alias("entropy"))
    own = pairs.where("feature_a = feature_b").select(
        F.col("feature_a").alias("feature"), F.when(F.col("values") > 1, F.col("entropy")).alias("own"))
    joined = (pairs.where("feature_a < feature_b")
              .join(F.broadcast(own.toDF("feature_a", "own_a")), "feature_a")
              .join(F.broadcast(own.toDF("feature_b", "own_b")), "feature_b"))
    shared = (F.col("own_a") + F.col("own_b") - F.col("entropy")) / F.least("own_a", "own_b")
    either_constant = F.col("own_a").isNull() | F.col("own_b").isNull()
    return joined.select(*keys, F.when(either_constant, 0.0).otherwise(
        F.round(F.greatest(shared, F.lit(0.0)), 6)).alias("redundancy"))
