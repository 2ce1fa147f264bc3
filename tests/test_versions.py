"""Vocabulary versions and the surrogate's daily proposals, against plain loops over stored tables."""

from collections import defaultdict

from conftest import data_dir
from tabreg.plans import ledger, versions
from tabreg.session import list_dir


def test_daily_proposals_end_with_the_surrogates_best(spark, scratch):
    folder = data_dir("sf0.01")
    rows = ledger.surrogate_convergence(spark, folder, f"{scratch}/sums").collect()
    last = {r.experiment: r for r in sorted(rows, key=lambda r: r.day)}
    best = {r.experiment: r for r in ledger.surrogate_predict(spark, folder).where("kind = 'best'").collect()}
    assert {e: r.features for e, r in last.items()} == {e: r.features for e, r in best.items()}
    assert all(abs(r.predicted - best[e].predicted) < 1e-6 for e, r in last.items())
    by_search = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.day):
        earlier = by_search[r.experiment]
        assert r.changed == (len(set(r.features) - set(earlier[-1].features)) if earlier else None)
        earlier.append(r)
    # A second run on the same store has nothing to add.
    again = ledger.surrogate_convergence(spark, folder, f"{scratch}/sums").collect()
    assert sorted(map(str, again)) == sorted(map(str, rows)) and len(list_dir(spark, f"{scratch}/sums")) == 2
