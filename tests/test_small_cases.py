"""Small hand-built inputs with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from tabreg.functions.subsets import mask_to_subset, removed_ids, subset_to_mask
from tabreg.operators import features as V
from tabreg.operators.encoding import bucketize, one_hot_positions, with_codes
from tabreg.operators.vocabulary import (
    FREQUENCY,
    CategoryEncoder,
    collect_labels,
    vocabulary,
)
from tabreg.sources.trial_logs import import_trial_logs, merge_group_masks_of_logs
from tabreg.spec import TableSpec

TINY = TableSpec(id="id", categorical=("c",), continuous=("x",), label="")


def lines(spark, texts):
    rows = [("f.csv", i + 1, t, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "file_name string, line_no bigint, line string, loaded_at timestamp")


def _values(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, c string")


def test_alphabetical_codes_and_unseen_value(spark):
    train = _values(spark, ["B", "B", "AA", "AA", "A"])
    model = CategoryEncoder(inputCols=["c"], outputCols=["code"]).fit(train)
    assert model.getLabels() == [["A", "AA", "B"]]
    out = model.transform(_values(spark, ["Z", "AA", None])).orderBy("id").collect()
    assert [r.code for r in out] == [0, 1, 0]


def test_frequency_codes_ties_by_value_and_one_hot_width(spark):
    train = _values(spark, ["B", "B", "AA", "AA", "A"])
    spec = TableSpec(id="id", categorical=("c",), continuous=(), label="")
    labels = collect_labels(vocabulary(train, spec, order=FREQUENCY), ["c"])
    assert labels == [["AA", "B", "A"]]
    coded, codes = with_codes(_values(spark, ["Z", "A"]), labels, spec)
    hot, width = one_hot_positions(codes, labels)
    assert width == 3
    got = coded.orderBy("id").select(hot.alias("h")).collect()
    assert [r.h for r in got] == [[0], [2]]


def test_encoder_roundtrip_keeps_codes(spark, scratch):
    train = _values(spark, ["B", "A", "C"])
    model = CategoryEncoder(inputCols=["c"], outputCols=["code"]).fit(train)
    model.save(f"{scratch}/enc")
    loaded = type(model).load(f"{scratch}/enc")
    assert loaded.getLabels() == model.getLabels()


def _vectors(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)],
                                 "id bigint, features array<double>")


def test_index_slots_puts_zero_first(spark):
    vecs = _vectors(spark, [[-1, 1], [0, 2], [5, 3], [5, 4]])
    got = {(r.slot, r.value): r.code for r in V.index_slots(vecs, 2, 3).collect()}
    assert got == {(0, 0.0): 0, (0, -1.0): 1, (0, 5.0): 2}


def test_minmax_fit_then_apply(spark):
    ranges = V.minmax_ranges(_vectors(spark, [[1, 3], [3, 3]]), 2)
    (row,) = V.apply_minmax(_vectors(spark, [[5, 3]]), ranges).collect()
    assert row.scaled == [2.0, 0.5]


@pytest.mark.parametrize("k,expected", [(10, [0, 0, 1, 7, 9, 10, -1]), (7, [0, 0, 0, 5, 6, 7, -1])])
def test_bucketize_truncates_toward_zero(spark, k, expected):
    xs = [0.0, 0.09, 0.1, 0.79, 0.999, 1.0, -0.15]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, x double")
    got = [r.b for r in df.orderBy("i").select(bucketize("x", k).alias("b")).collect()]
    assert got == expected


def test_slice_keeps_list_order(spark):
    (row,) = V.slice_vector(_vectors(spark, [[1, 2, 3]]), [2, 0], width=3).collect()
    assert row.sliced == [3.0, 1.0]
    with pytest.raises(ValueError):
        V.slice_vector(_vectors(spark, [[1, 2, 3]]), [], width=3)


def test_mask_roundtrip_and_removed_ids(spark):
    df = spark.createDataFrame([([2, 0, 2],)], "features array<int>")
    (row,) = df.select(subset_to_mask("features", 4).alias("m"),
                       removed_ids("features", 4).alias("r")).collect()
    assert row.m == [1, 0, 1, 0] and row.r == [1, 3]
    (back,) = df.select(mask_to_subset(subset_to_mask("features", 4)).alias("s")).collect()
    assert back.s == [0, 2]


LOG = ("features: ([0, 2], [1])\n1410.5\n1390.25\n[stages]\n\n"
       "features: ([1], [])\n\n1388.0\n1371.5\n[stages]\n")


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_trial_log_records(spark, newline):
    logs = spark.createDataFrame([("a.txt", None, LOG.replace("\n", newline))],
                                 "log_file string, written_at timestamp, content string")
    got = [(r.features, r.cv_mae, r.train_mae)
           for r in import_trial_logs(logs, n_cat=6).orderBy("record_no").collect()]
    assert got == [([0, 2, 7], 1410.5, 1390.25), ([1], 1388.0, 1371.5)]
    masks = merge_group_masks_of_logs(logs, n_cat=6, n_cont=2).orderBy("record_no").collect()
    assert [r.mask for r in masks] == [[1, 0, 1, 0, 0, 0, 0, 1], [0, 1, 0, 0, 0, 0, 0, 0]]


def test_truncated_record_and_nan(spark):
    text = "features: ([3], [0])\nnan\n12.5\n[s]\n\nfeatures: ([4], [])\n1.0\n"
    logs = spark.createDataFrame([("b.txt", None, text)],
                                 "log_file string, written_at timestamp, content string")
    (row,) = import_trial_logs(logs, n_cat=6).collect()
    assert row.features == [3, 6] and row.cv_mae is None and row.train_mae == 12.5


def test_no_records_in_empty_text(spark):
    logs = spark.createDataFrame([("c.txt", None, "")],
                                 "log_file string, written_at timestamp, content string")
    assert import_trial_logs(logs).count() == 0


def test_hash_matches_python(spark):
    from tabreg.functions.hashing import seeded_hash, seeded_hash_py
    (row,) = spark.range(1).select(seeded_hash(7, F.lit(12)).alias("h")).collect()
    assert row.h == seeded_hash_py(7, 12)


def test_conflicting_copies_are_found_even_when_nulls_shift(spark):
    from tabreg.operators import profile as P
    spec = TableSpec(id="id", categorical=("a", "b"), continuous=("x",), label="loss")
    rows = [(1, "A", None, 0.5, 10.0), (1, None, "A", 0.5, 10.0),
            (2, "A", "B", None, 3.0), (2, "A", "B", None, 3.0), (3, "C", "D", 2.0, -1.0)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, x double, loss double")
    got = {r.rule: r.violations
           for r in P.validate_claim_rows({"t": df}, spec, fail_on_conflict=False).collect()}
    assert got == {"repeated_id": 2, "conflicting_id": 1, "null_category": 1,
                   "null_continuous": 1, "continuous_out_of_range": 1, "null_loss": 0,
                   "nonpositive_loss": 1}
    clean, quarantine = P.dedupe_claims(df, spec)
    assert sorted(r.id for r in clean.collect()) == [2, 3]
    assert [(r.id, r.copies) for r in quarantine.collect()] == [(1, 2)]
    with pytest.raises(Exception):
        P.validate_claim_rows({"t": df}, spec).collect()


def test_joined_codes_equal_looked_up_codes(spark):
    from tabreg.operators.encoding import encode_categories
    spec = TableSpec(id="id", categorical=("c", "d"), continuous=(), label="")
    schema = "id bigint, c string, d string"
    train = spark.createDataFrame(
        [(i, f"v{i * 7 % 500}", None if i % 50 == 0 else "AB"[i % 2]) for i in range(500)], schema)
    target = spark.createDataFrame([(1, "v3", "B"), (1, "v3", "B"), (2, None, None), (3, "V3", "b"),
                                    (4, "v499", "A")], schema)
    want = {1: [sorted(f"v{i}" for i in range(500)).index("v3"), 2], 2: [0, 0], 3: [0, 0],
            4: [sorted(f"v{i}" for i in range(500)).index("v499"), 1]}
    for most in (1000, 10, 0):
        rows = encode_categories(train, target, spec, most).collect()
        assert len(rows) == 4 and {r.id: r.cat_codes for r in rows} == want


def test_hashed_lookup_for_wide_columns_equals_literal_maps(spark):
    from tabreg.operators import vocabulary as voc
    values = [f"V{i:03d}" for i in range(80)] + [None]
    train = spark.createDataFrame([(i, v, v) for i, v in enumerate(values)],
                                  "id bigint, c string, d string")
    model = CategoryEncoder(inputCols=["c", "d"], outputCols=["kc", "kd"],
                            maxCategories=300).fit(train)
    target = spark.createDataFrame([(0, "V005", "V005"), (1, "ZZZ", "ZZZ"), (2, None, None)],
                                   "id bigint, c string, d string")
    labels = model.getLabels()
    assert len(labels[0]) >= voc.HASHED_LOOKUP_MIN_ARITY
    out = model.transform(target).orderBy("id")
    want = target.orderBy("id").select(voc.encode_column(F.col("c"), labels[0]).alias("k"))
    assert [r.kc for r in out.collect()] == [r.k for r in want.collect()] == [6, 0, 0]
    assert out.schema["kc"].metadata["ml_attr"]["num_vals"] == 81
