"""Vocabularies that grow with new deliveries and never change a code.

Version 0 numbers the labelled claims' values in string order. Each later version adds, per
column, the values that a delivery day brought first, with the next free codes. Since codes
stay, claims encoded with any version are decoded by every later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.operators.claims import conts_array, distinct_claims
from tabreg.operators.encoding import with_codes
from tabreg.operators.vocabulary import collect_labels, distinct_values, number_sorted_values
from tabreg.plans.retraining import unpacked
from tabreg.session import work_path
from tabreg.sources import delivery, outputs
from tabreg.sources.tables import claim_lines, claim_train
from tabreg.spec import CLAIMS


def new_values(claims: DataFrame, known: DataFrame) -> DataFrame:
    """(feature, value, day): values that ``known`` lacks, with the first day that brought them."""
    names = F.array(*[F.lit(c) for c in CLAIMS.categorical])
    values = claims.select("day", F.posexplode("cats").alias("place", "value")).select(
        "day", F.get(names, F.col("place")).alias("feature"), F.coalesce("value", F.lit("")).alias("value"))
    first = values.groupBy("feature", "value").agg(F.min("day").alias("day"))
    return first.join(known, ["feature", "value"], "left_anti")


def extended_vocabulary(known: DataFrame, claims: DataFrame) -> DataFrame:
    """(feature, value, code, version) of ``known`` codes and of what dated claims add.

    ``known`` holds version 0: feature, value, code. Each ``day`` with new values makes a version.
    """
    found = new_values(claims, known)
    # One row for each delivery day.
    days = found.select("day").distinct().withColumn("version", F.row_number().over(Window.orderBy("day")))
    sizes = known.groupBy("feature").agg(F.count("*").cast("int").alias("size"))
    added = number_sorted_values(found, ("day", "value")).join(F.broadcast(days), "day").join(sizes, "feature", "left")
    return known.select("feature", "value", "code", F.lit(0).alias("version")).union(
        added.select("feature", "value", F.col("code") + F.coalesce("size", F.lit(0)), "version"))


def encoded(claims: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Snapshot rows (id, label, cat_codes, cont_values) of distinct claims."""
    coded, codes = with_codes(claims, collect_labels(vocabulary, list(CLAIMS.categorical)))
    return coded.select(F.col("id").cast("bigint").alias("id"), F.col("loss").cast("double").alias("label"),
                        F.array(*codes).alias("cat_codes"), conts_array().alias("cont_values"))


def extend_vocabulary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Add the category values of new deliveries to the vocabulary of the labelled claims:
    feature, value, code, version.

    ``out/vocabulary`` is partitioned by version; version v holds all rows up to v. The labelled
    claims are encoded with version 0 into ``out/snapshot/labelled``, and delivered claims with the
    last version into ``out/snapshot/delivered``; both are read together without encoding anew.
    """
    out = out or work_path(spark, "vocabulary")
    train = claim_train(spark, folder)
    number_sorted_values(distinct_values(train)).write.parquet(f"{out}/first")
    first = spark.read.parquet(f"{out}/first").select("feature", "value", "code")
    outputs.write_snapshot(encoded(distinct_claims(train), first), f"{out}/snapshot/labelled")
    day = F.to_date(F.to_utc_timestamp("loaded_at", F.current_timezone()))
    delivered = delivery.ingest(claim_lines(spark, folder), keep=("loaded_at",))[0].withColumn("day", day)
    extended_vocabulary(first, delivered).write.partitionBy("version").parquet(f"{out}/vocabulary")
    vocabulary = spark.read.parquet(f"{out}/vocabulary").select("feature", "value", "code", "version")
    outputs.write_snapshot(encoded(unpacked(delivered), vocabulary), f"{out}/snapshot/delivered")
    return vocabulary
