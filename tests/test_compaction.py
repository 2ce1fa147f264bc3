"""A compacted ledger keeps every trial, whenever a compaction stops. All trials are made up."""

import datetime as dt

import pytest

from tabreg.session import list_dir
from tabreg.sources.ledger import LEDGER_SCHEMA, STORED_COLUMNS, TrialLedger

DAY = dt.datetime(2025, 3, 1)


def trial(experiment, number, source="a"):
    return (experiment, source, number, "guided", [5, number, 1], (3, 4, 100, 3, 20), 10.0 + number, None, DAY)


def append(spark, store, rows):
    (spark.createDataFrame(rows, LEDGER_SCHEMA).select(STORED_COLUMNS).coalesce(1)
     .write.mode("append").partitionBy("experiment").parquet(store))


def keys(ledger):
    return sorted((r.experiment, r.source, r.trial_id) for r in ledger.rows().collect())


@pytest.fixture()
def ledger(spark, scratch):
    store = f"{scratch}/store"
    for n in range(6):
        append(spark, store, [trial("x: 1/2", n), trial("x: 1/2", max(0, n - 1)), trial("y", n)])
    return TrialLedger(spark, store)


ALL = sorted([("x: 1/2", "a", n) for n in range(6)] + [("y", "a", n) for n in range(6)])


def test_one_row_per_key_in_few_files(ledger):
    report = {r.experiment: tuple(r)[1:] for r in ledger.compact().collect()}
    assert report["x: 1/2"] == (12, 6, 6, 1) and report["y"] == (6, 6, 6, 1)
    rows = ledger.rows().collect()
    assert keys(ledger) == ALL and all(r.features == sorted(r.features) for r in rows)
    assert [r.params.max_bins for r in rows] == [20] * 12


def test_compacting_again_changes_nothing(spark, ledger):
    ledger.compact()
    lists = list_dir(spark, f"{ledger.store}/_lists")
    report = ledger.compact().collect()
    assert all((r.rows_before, r.files_before) == (r.rows_after, r.files_after) for r in report)
    assert list_dir(spark, f"{ledger.store}/_lists") == lists and keys(ledger) == ALL


def test_other_experiments_stay_as_they_were(ledger):
    before = sorted(map(str, ledger.rows("x: 1/2").collect()))
    ledger.compact(["y"])
    assert sorted(map(str, ledger.rows("x: 1/2").collect())) == before and len(before) == 12
    ledger.compact()
    assert keys(ledger) == ALL


def test_later_trials_are_read_and_merged(spark, ledger):
    ledger.compact()
    assert ledger.append(spark.createDataFrame([trial("y", 5), trial("y", 6), trial("z", 1)], LEDGER_SCHEMA)) == 2
    more = sorted([*ALL, ("y", "a", 6), ("z", "a", 1)])
    assert keys(ledger) == more
    ledger.compact()
    assert keys(ledger) == more and ledger.next_trial_id("y", "a") == 7


def test_an_append_writes_one_file_for_each_experiment(spark, scratch):
    batch = spark.range(400).selectExpr("concat('e', id % 4) AS experiment", "'s' AS source", "id AS trial_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with many rows
    try:
        ledger = TrialLedger(spark, f"{scratch}/store")
        assert ledger.append(batch) == 400 and len(ledger.rows().inputFiles()) == 4
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
