"""Streams give the batch result whatever the batch boundaries, stops and restarts."""

import os

from pyspark.sql import functions as F

from conftest import data_dir
from tabreg.plans import delivery, modelling
from tabreg.sources.ledger import KEY
from tabreg.sources.tables import claim_lines, trial_ledger
from tabreg.streaming import jobs


def _deliveries(spark, sf, folder, days):
    """Write claim lines as one Parquet file per load day (the given days only)."""
    lines = claim_lines(spark, sf).withColumn("day", F.to_date("loaded_at"))
    for d in days:
        (lines.where(F.col("day") == d).drop("day").coalesce(1).write.mode("overwrite")
         .parquet(f"{folder}/claim_lines.parquet/day={d}"))


def test_stream_ingest_equals_batch_across_restarts(spark, sf, scratch):
    days = sorted(r.day.isoformat() for r in claim_lines(spark, sf)
                  .select(F.to_date("loaded_at").alias("day")).distinct().collect())
    src = f"{scratch}/src"
    out = f"{scratch}/out"
    half = len(days) // 2
    _deliveries(spark, sf, src, days[:half])
    lines = spark.read.parquet(f"{src}/claim_lines.parquet")
    first = jobs.ingest_stream(jobs.table_stream(spark, src, "claim_lines", 3), out)
    jobs._run(first, f"{out}/_checkpoint")
    _deliveries(spark, sf, src, days[half:])
    again = jobs.ingest_stream(jobs.table_stream(spark, src, "claim_lines", 5), out)
    jobs._run(again, f"{out}/_checkpoint")
    got = jobs.compact_ingest(spark, out)
    want = delivery.ingest_claim_lines(spark, sf, out=f"{scratch}/batch")
    cols = ["id", "cats", "conts", "loss", "file_name", "line_no"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0
    assert lines.count() > 0


def test_streamed_ledger_has_one_row_per_key(spark, sf, scratch):
    got = jobs.stream_append_trials(spark, sf, out=f"{scratch}/l")
    keys = trial_ledger(spark, sf).select(KEY).distinct().count()
    assert got.count() == keys == got.select(KEY).distinct().count()


def test_best_trial_state_matches_batch(spark, sf, scratch):
    from tabreg.plans import ledger
    got = {r.experiment: r for r in
           jobs.stream_best_trial_per_experiment(spark, sf, out=f"{scratch}/b").collect()}
    best = ledger.best_trial(spark, sf).first()
    main = got[ledger.MAIN_EXPERIMENT]
    assert (main.best_source, main.best_trial_id) == (best.source, best.trial_id)
    assert main.best_cv_mae == best.cv_mae


def test_stream_scores_equal_batch_scores(spark, sf, scratch):
    got = jobs.stream_score_claims(spark, sf, out=f"{scratch}/s")
    model = modelling.fit_scoring_model(spark.read.parquet(os.path.join(sf, "claim_train.parquet")))
    want = jobs.batch_scores(spark, sf, model)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_restarted_scoring_uses_the_saved_model(spark, scratch, monkeypatch):
    folder = data_dir("sf0.001")
    first = jobs.stream_score_claims(spark, folder, out=f"{scratch}/s").collect()
    monkeypatch.setattr(jobs, "fit_scoring_model", None)
    again = jobs.stream_score_claims(spark, folder, out=f"{scratch}/s").collect()
    assert sorted(first) == sorted(again)


def test_small_files_share_a_micro_batch(spark, sf, scratch):
    trial_ledger(spark, sf).repartition(6).write.parquet(f"{scratch}/src/trial_ledger.parquet")
    got = jobs.stream_best_trial_per_experiment(spark, f"{scratch}/src", out=f"{scratch}/b")
    assert sorted(got.collect()) == sorted(jobs.stream_best_trial_per_experiment(spark, sf, out=f"{scratch}/one").collect())
    assert spark.read.parquet(f"{scratch}/b/best").select("batch").distinct().count() == 1


def test_streamed_trials_of_an_experiment_share_a_file(spark, sf, scratch):
    rows = jobs.stream_append_trials(spark, sf, scratch)
    assert len(rows.inputFiles()) == rows.select("experiment").distinct().count()
