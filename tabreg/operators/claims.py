"""Row-level operators on typed claim tables: de-duplication, packing and long form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.spec import CLAIMS, TableSpec


def distinct_claims(df: DataFrame, spec: TableSpec = CLAIMS) -> DataFrame:
    """One row per claim id.

    Rows sharing an id are exact copies, so any one of them stands for the claim. The
    first row per id is kept with ``row_number() = 1``, which Spark plans as a partial
    group limit before the shuffle and a final one after it: a hot id is cut to one row
    per task before any data moves, and only the columns used later are read. Unlike a
    ``first()`` per column, the cost does not grow with the width of the row.
    """
    w = Window.partitionBy(spec.id).orderBy(spec.id)
    return df.withColumn("__copy", F.row_number().over(w)).where(
        F.col("__copy") == 1).drop("__copy")


def labelled(df: DataFrame, spec: TableSpec = CLAIMS) -> DataFrame:
    """Distinct claims whose label is known (copies share their label, so the filter
    runs first and is pushed into the scan)."""
    return distinct_claims(df.where(F.col(spec.label).isNotNull()), spec)


def cats_array(spec: TableSpec = CLAIMS) -> Column:
    """cat1..catN in column order; nulls stay null entries."""
    return F.array(*[F.col(c) for c in spec.categorical])


def conts_array(spec: TableSpec = CLAIMS) -> Column:
    """cont1..contM in column order as doubles; nulls stay null entries."""
    return F.array(*[F.col(c).cast("double") for c in spec.continuous])


def packed(df: DataFrame, spec: TableSpec = CLAIMS, with_label: bool = True) -> DataFrame:
    """id, cats, conts (and loss): the claim as three packed columns."""
    cols = [F.col(spec.id).cast("bigint").alias("id"),
            cats_array(spec).alias("cats"),
            conts_array(spec).alias("conts")]
    if with_label:
        cols.append(F.col(spec.label).cast("double").alias("loss"))
    return df.select(*cols)


def category_value(c: str) -> Column:
    """A category as used for vocabularies: the value as written, null read as ''."""
    return F.coalesce(F.col(c), F.lit(""))


def long_categories(df: DataFrame, spec: TableSpec = CLAIMS, keep_id: bool = True) -> DataFrame:
    """Long form of the categorical block: one row per (claim row, feature).

    Columns: [id,] feature, value (null read as ''). Spark plans this as one Expand inside
    the scan's stage, so no data moves until a following aggregate's partial step.
    """
    ids = [F.col(spec.id)] if keep_id else []
    wide = df.select(*ids, *[category_value(c).alias(c) for c in spec.categorical])
    return wide.unpivot(
        [spec.id] if keep_id else [],
        list(spec.categorical),
        "feature",
        "value",
    )
