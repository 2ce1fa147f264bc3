"""Property checks: masks undo subsets, splits are disjoint and layout-free, decoding
undoes encoding."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tabreg.functions.subsets import mask_to_subset, normalized, subset_to_mask
from tabreg.operators.sampling import fold_column, split_column
from tabreg.operators.vocabulary import CategoryEncoder, decode_column


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=129), max_size=40))
def test_mask_then_subset_is_sorted_distinct(spark, ids):
    df = spark.createDataFrame([(ids,)], "f array<int>")
    (row,) = df.select(mask_to_subset(subset_to_mask("f")).alias("a"),
                       normalized("f").alias("b")).collect()
    assert row.a == row.b == sorted(set(ids))


def test_split_and_folds_do_not_depend_on_layout(spark):
    ids = spark.range(0, 5000).select(F.col("id"))
    a = ids.select("id", split_column("id").alias("s"), fold_column("id").alias("f"))
    b = ids.repartition(13).select("id", split_column("id").alias("s"),
                                   fold_column("id").alias("f"))
    assert a.exceptAll(b).count() == 0
    counts = {r.s: r["count"] for r in a.groupBy("s").count().collect()}
    assert set(counts) == {"train", "test"} and 0.65 < counts["train"] / 5000 < 0.75


@settings(max_examples=10, deadline=None)
@given(st.lists(st.sampled_from(["A", "B", "AA", "Z", " a", ""]), min_size=1, max_size=12))
def test_decode_undoes_encode_on_seen_values(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "id bigint, c string")
    model = CategoryEncoder(inputCols=["c"], outputCols=["k"]).fit(df)
    (labels,) = model.getLabels()
    out = model.transform(df).select("c", decode_column(F.col("k"), labels).alias("d"))
    assert all(r.c == r.d for r in out.collect())
