"""Sketch-based estimates stay within their stated error."""

import pytest

from conftest import data_dir
from tabreg.operators.claims import labelled
from tabreg.plans import profiling
from tabreg.sources.tables import claim_score, claim_train
from tabreg.operators.vocabulary import distinct_values


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_cardinality_estimates(spark, scale):
    folder = data_dir(scale)
    got = {(r.table_name, r.feature): r.approx_distinct
           for r in profiling.approx_category_cardinality(spark, folder).collect()}
    for name, df in (("claim_train", claim_train(spark, folder)),
                     ("claim_score", claim_score(spark, folder))):
        exact = {r.feature: r["count"]
                 for r in distinct_values(df).groupBy("feature").count().collect()}
        for feature, n in exact.items():
            est = got[(name, feature)]
            assert est == n if n <= 20 else abs(est - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_quantile_ranks(spark, scale):
    folder = data_dir(scale)
    losses = sorted(r.loss for r in labelled(claim_train(spark, folder)).select("loss").collect())
    n = len(losses)
    for r in profiling.approx_loss_quantiles(spark, folder).collect():
        lo = sum(1 for x in losses if x < r.loss) + 1
        hi = sum(1 for x in losses if x <= r.loss)
        target = r.p * n
        slack = 0.001 * n + 1
        assert lo <= target + slack and hi >= target - slack


def test_category_values_are_listed_by_compiled_passes(spark):
    train = claim_train(spark, data_dir("sf0.001"))
    values = distinct_values(train)
    scans = values._jdf.queryExecution().sparkPlan().collectLeaves()
    most = int(spark.conf.get("spark.sql.codegen.maxFields"))
    assert all(scans.apply(i).output().size() <= most for i in range(scans.size()))
    rows = train.toPandas()
    want = {(c, v) for c in rows if c.startswith("cat") for v in rows[c].fillna("").unique()}
    got = [tuple(r) for r in values.collect()]
    assert len(got) == len(want) and set(got) == want
