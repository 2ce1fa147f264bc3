"""Redundant columns, blended models and retraining, on stored tables and small made-up ones."""

import math
from collections import Counter

import pytest

from conftest import data_dir
from tabreg.operators.redundancy import feature_redundancy
from tabreg.plans import profiling
from tabreg.spec import TableSpec

MEDIAN_ERROR = "SELECT avg(abs(loss - m)) FROM (SELECT DISTINCT ON (id) loss FROM claim_train WHERE loss IS NOT NULL), " \
               "(SELECT median(loss) AS m FROM (SELECT DISTINCT ON (id) loss FROM claim_train WHERE loss IS NOT NULL))"


def shared(rows, a, b):
    def entropy(values):
        return -sum(n / len(rows) * math.log(n / len(rows)) for n in Counter(values).values())

    one, two = entropy([r[a] for r in rows]), entropy([r[b] for r in rows])
    return round((one + two - entropy([(r[a], r[b]) for r in rows])) / min(one, two), 6) if one and two else 0.0


def test_redundancy_equals_a_direct_count(spark):
    spec = TableSpec("id", ("a", "b", "c", "d"), ("x",), "")
    rows = [(i, "AB"[i % 2], "xyz"[i % 3] if i % 5 else None, ["p", "P", "p ", ""][i % 4], "k", i % 7 / 10 if i % 6 else None)
            for i in range(200)]
    table = spark.createDataFrame(rows + rows[:50], "id long, a string, b string, c string, d string, x double")
    found = {(r.feature_a, r.feature_b): r.redundancy for r in feature_redundancy(table, spec).collect()}
    plain = [(a, b or "", c, d, None if x is None else int(x * 10)) for _, a, b, c, d, x in rows]
    assert len(found) == 10 and found[0, 2] == 1.0 and found[0, 3] == 0.0
    assert found == {(a, b): pytest.approx(shared(plain, a, b), abs=2e-6) for a in range(5) for b in range(a + 1, 5)}


def test_redundancy_of_all_claim_columns(spark):
    found = profiling.feature_redundancy(spark, data_dir("sf0.001")).collect()
    assert len({(r.feature_a, r.feature_b) for r in found}) == 8385
    assert all(0 <= r.redundancy <= 1 for r in found)
