"""Claims from text files, predictions per category value, and exact small cardinalities."""

import gzip
import os

from pyspark.sql import functions as F

from tabreg.operators.profile import approx_category_cardinality
from tabreg.spec import TableSpec

TINY = TableSpec(id="id", categorical=("c",), continuous=("x",), label="loss")


def test_few_values_are_counted_exactly(spark):
    columns = tuple(f"c{i}" for i in range(300))
    df = spark.range(20).select("id", *[F.concat(F.lit(f"{c}-"), F.col("id").cast("string")).alias(c) for c in columns])
    got = approx_category_cardinality({"t": df}, TableSpec("id", columns, (), "")).collect()
    assert len(got) == 300 and {r.approx_distinct for r in got} == {20}
