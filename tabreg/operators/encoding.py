"""Encoded views of claim tables: codes, decoded values, one-hot positions, design rows.

All of them apply a vocabulary learnt on the labelled table (see ``vocabulary``) in one
projection over the claim rows, after claims are reduced to one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.operators.claims import distinct_claims, long_categories
from tabreg.operators.vocabulary import (
    ALPHABETICAL,
    FREQUENCY,
    CategoryEncoderModel,
    collect_labels,
    decode_column,
    distinct_values,
    number_sorted_values,
    number_values,
    vocabulary,
)
from tabreg.session import checkpoint_dir
from tabreg.spec import CLAIMS, TableSpec

#: Values of a column that are sent to every task as a lookup, at most; wider columns are joined.
MOST_LOOKED_UP = 10_000


def learn_labels(train: DataFrame, spec: TableSpec = CLAIMS,
                 order: str = ALPHABETICAL) -> list[list[str]]:
    """Per categorical column, its training values in code order (driver-side, checked)."""
    vocab = vocabulary(train, spec, order=order, with_counts=(order == FREQUENCY))
    return collect_labels(vocab, list(spec.categorical))


def with_codes(df: DataFrame, labels: list[list[str]], spec: TableSpec = CLAIMS,
               prefix: str = "__code_") -> tuple[DataFrame, list]:
    """``df`` with one integer code column per categorical column, and those columns.

    The codes come from the encoder stage, which hashes wide columns and scans literal
    maps for narrow ones; null reads as '' and unseen values get 0.
    """
    outs = [prefix + c for c in spec.categorical]
    model = CategoryEncoderModel(labels=labels, inputCols=list(spec.categorical),
                                 outputCols=outs)
    return model.transform(df), [F.col(o) for o in outs]


def encode_categories(train: DataFrame, target: DataFrame, spec: TableSpec = CLAIMS,
                      most_looked_up: int = MOST_LOOKED_UP) -> DataFrame:
    """(id, cat_codes) for each distinct id of ``target``, with alphabetical training codes.

    Columns with up to ``most_looked_up`` training values are encoded where their rows lie.
    Wider ones, of any width, are joined with their vocabulary in long form: one join for all
    of them, whose hot values Spark splits, then one row per id again.
    """
    checkpoint_dir(train.sparkSession)
    values = distinct_values(train, spec).checkpoint()
    widths = {r["feature"]: r["count"] for r in values.groupBy("feature").count().collect()}
    wide = [c for c in spec.categorical if widths.get(c, 0) > most_looked_up]
    narrow = [c for c in spec.categorical if c not in wide]
    labels = collect_labels(number_values(values.where(~F.col("feature").isin(wide))), narrow,
                            most_looked_up * len(spec.categorical))
    claims = distinct_claims(target, spec)
    coded, codes = with_codes(claims, labels, TableSpec(spec.id, tuple(narrow), (), ""))
    code = dict(zip(narrow, codes))
    if wide:
        rows = long_categories(claims, TableSpec(spec.id, tuple(wide), (), ""))
        vocab = number_sorted_values(values.where(F.col("feature").isin(wide)))
        joined = (rows.join(vocab, ["feature", "value"]).groupBy(F.col(spec.id).alias("__id"))
                  .agg(F.map_from_entries(F.collect_list(F.struct("feature", "code"))).alias("__wide")))
        coded = coded.join(joined, F.col(spec.id).eqNullSafe(F.col("__id")), "left")
        code |= {c: F.coalesce(F.try_element_at("__wide", F.lit(c)), F.lit(0)) for c in wide}
    return coded.select(F.col(spec.id).cast("bigint").alias("id"),
                        F.array(*[code[c] for c in spec.categorical]).alias("cat_codes"))


def decode_categories(train: DataFrame, spec: TableSpec = CLAIMS) -> DataFrame:
    """Encode every training claim and decode the codes back: (id, cat_values)."""
    labels = learn_labels(train, spec, ALPHABETICAL)
    coded, codes = with_codes(distinct_claims(train, spec), labels, spec)
    return coded.select(
        F.col(spec.id).cast("bigint").alias("id"),
        F.array(*[decode_column(c, lab) for c, lab in zip(codes, labels)]).alias("cat_values"))


def one_hot_positions(codes: list, labels: list[list[str]], base: int = 0):
    """(hot positions column, width): offset of column j plus its code, for all columns."""
    offsets, total = [], base
    for lab in labels:
        offsets.append(total)
        total += len(lab)
    hot = F.array(*[(F.lit(off) + code).cast("int") for code, off in zip(codes, offsets)])
    return hot, total


def one_hot_encode(train: DataFrame, target: DataFrame, spec: TableSpec = CLAIMS) -> DataFrame:
    """(id, hot, width) for distinct ``target`` ids under the frequency vocabulary."""
    labels = learn_labels(train, spec, FREQUENCY)
    coded, codes = with_codes(distinct_claims(target, spec), labels, spec)
    hot, width = one_hot_positions(codes, labels)
    return coded.select(F.col(spec.id).cast("bigint").alias("id"), hot.alias("hot"),
                        F.lit(width).cast("int").alias("width"))


def nan_conts(spec: TableSpec = CLAIMS):
    """cont1..contM as doubles with null turned into NaN."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan")))
                     for c in spec.continuous])


def design_rows(df: DataFrame, labels: list[list[str]], spec: TableSpec = CLAIMS,
                with_label: bool = True) -> DataFrame:
    """(id, [label,] cont, hot, width): continuous values first, then one-hot indicators."""
    coded, codes = with_codes(distinct_claims(df, spec), labels, spec)
    hot, width = one_hot_positions(codes, labels, base=spec.n_cont)
    cols = [F.col(spec.id).cast("bigint").alias("id")]
    if with_label:
        cols.append(F.col(spec.label).cast("double").alias("label"))
    cols += [nan_conts(spec).alias("cont"), hot.alias("hot"),
             F.lit(width).cast("int").alias("width")]
    return coded.select(*cols)


def design_matrix(train: DataFrame, spec: TableSpec = CLAIMS) -> DataFrame:
    labels = learn_labels(train, spec, FREQUENCY)
    return design_rows(train, labels, spec)


def bucketize(c, k: int = 10):
    """Integer part of ``c * k`` truncated toward zero, not clamped; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return (col.cast("double") * F.lit(k)).cast("int")


def bucketize_continuous(train: DataFrame, k: int = 10, spec: TableSpec = CLAIMS) -> DataFrame:
    return distinct_claims(train, spec).select(
        F.col(spec.id).cast("bigint").alias("id"),
        F.array(*[bucketize(c, k) for c in spec.continuous]).alias("buckets"))
