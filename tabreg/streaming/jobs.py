"""Structured Streaming jobs over delivery lines, trial records and unlabelled claims.

Each job keeps its progress in a checkpoint folder, so it restarts after a stop without
losing or repeating input. Sinks are exactly-once: either Spark's file sink (its commit
log) or ``foreachBatch`` writes keyed by the batch id, whose readers ignore the repeats of a
replayed batch. The registered forms read the stored tables as a stream, run until all input is
processed (``availableNow``) and return the final table.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators.claims import distinct_claims
from tabreg.plans import models as M
from tabreg.plans.modelling import fit_scoring_model
from tabreg.session import path_exists, path_is_dir, work_path
from tabreg.sources import delivery
from tabreg.sources.ledger import KEY
from tabreg.sources.tables import CLAIM_LINES, CLAIM_SCORE, CLAIM_TRAIN, TRIAL_LEDGER, table_path


#: Bytes of new files that a micro-batch reads, at most.
BATCH_BYTES = 256 * 1024**2
#: Numbers of an experiment's trials that one file of the streamed ledger covers.
TRIALS_PER_FILE = 100_000


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of its files (schema taken from the table).

    The table may be a single file or a folder of part files; files arriving later are
    picked up by the next trigger. A trigger takes files up to ``BATCH_BYTES``, or as many as are
    named: each costs planning, state and task reports however little it reads.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ingest_stream(lines: DataFrame, out: str):
    """Stage valid typed lines and quarantined lines per micro-batch under ``out``.

    Each batch is written to its own ``batch=<id>`` folder. A replayed batch may add its lines
    again; ``compact_ingest`` and ``quarantined_lines`` count a line once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        t = delivery.with_status(batch)
        valid = t.where(F.col("status") == delivery.VALID).select(
            "file_name", "line_no", "loaded_at", *delivery.typed_columns())
        bad = t.where(F.col("status") == delivery.INVALID).select(
            "file_name", "line_no", F.col("text").alias("line"), "reason", "loaded_at")
        valid.write.mode("append").parquet(f"{out}/staging/batch={batch_id}")
        bad.write.mode("append").parquet(f"{out}/quarantine/batch={batch_id}")

    return lines.writeStream.foreachBatch(write_batch)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined lines of all batches, each once."""
    return spark.read.parquet(f"{out}/quarantine").drop("batch").dropDuplicates(["file_name", "line_no", "line"])


def compact_ingest(spark: SparkSession, out: str) -> DataFrame:
    """The typed claim table from all staged batches: one row per id, earliest line."""
    staged = spark.read.parquet(f"{out}/staging")
    order_key = F.struct("loaded_at", "file_name", "line_no")
    payload = F.struct("cats", "conts", "loss", "file_name", "line_no")
    return (staged.groupBy("id").agg(F.min_by(payload, order_key).alias("r"))
            .select("id", "r.cats", "r.conts", "r.loss", "r.file_name", "r.line_no"))


def stream_ingest_claim_lines(spark: SparkSession, folder: str, out: str | None = None
                              ) -> DataFrame:
    """Ingest delivery lines as a stream; the final table equals the batch ingest."""
    out = out or work_path(spark, "stream-ingest")
    _run(ingest_stream(table_stream(spark, folder, CLAIM_LINES), out), f"{out}/_checkpoint")
    claims = f"{out}/claims-{uuid.uuid4().hex[:12]}"
    compact_ingest(spark, out).write.parquet(claims)
    return spark.read.parquet(claims)


def ledger_stream(records: DataFrame) -> DataFrame:
    """Trial records without retried writes (keyed streaming de-duplication)."""
    return records.dropDuplicates(KEY).select(
        "experiment", "source", "trial_id", "strategy",
        F.array_sort("features").alias("features"), "cv_mae", "train_mae", "logged_at")


def stream_append_trials(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append streamed trial records to a ledger partitioned by experiment, once per key."""
    out = out or work_path(spark, "stream-ledger")
    # Trials come together by experiment and range of numbers, or every task would write a file for each experiment.
    trials = ledger_stream(table_stream(spark, folder, TRIAL_LEDGER)).repartition(
        "experiment", F.floor(F.col("trial_id") / TRIALS_PER_FILE))
    writer = (trials.writeStream
              .format("parquet").partitionBy("experiment").option("path", f"{out}/ledger")
              .outputMode("append"))
    _run(writer, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/ledger").select(
        "experiment", "source", "trial_id", "strategy", "features", "cv_mae", "train_mae",
        "logged_at")


def best_trial_state(records: DataFrame) -> DataFrame:
    """Per experiment: trial count, failures and the best trial, as a streaming aggregate."""
    unique = records.dropDuplicates(KEY)
    scored_key = F.when(F.col("cv_mae").isNotNull(),
                        F.struct("cv_mae", "logged_at", "source", "trial_id"))
    best = F.min_by(F.struct("cv_mae", "source", "trial_id",
                             F.array_sort("features").alias("features")), scored_key)
    return unique.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.count(F.when(F.col("cv_mae").isNull(), 1)).alias("n_failed"),
        best.alias("b"))


def stream_best_trial_per_experiment(spark: SparkSession, folder: str, out: str | None = None
                                     ) -> DataFrame:
    """Maintain per experiment the trial count and the best trial from streamed records."""
    out = out or work_path(spark, "stream-best")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(f"{out}/best")

    writer = (best_trial_state(table_stream(spark, folder, TRIAL_LEDGER)).writeStream
              .outputMode("complete").foreachBatch(write_batch))
    _run(writer, f"{out}/_checkpoint")
    states = spark.read.parquet(f"{out}/best")
    last = states.agg(F.max("batch")).first()[0]
    # A replayed batch writes the same rows again.
    return states.where(F.col("batch") == last).dropDuplicates(["experiment"]).select(
        "experiment", F.col("n_trials").cast("bigint"), F.col("n_failed").cast("bigint"),
        F.col("b.cv_mae").alias("best_cv_mae"), F.col("b.source").alias("best_source"),
        F.col("b.trial_id").alias("best_trial_id"), F.col("b.features").alias("best_features"))


def score_stream(claims: DataFrame, model: PipelineModel) -> DataFrame:
    """Predictions of a fixed model for streamed claims, one per id."""
    return M.score(model, claims.dropDuplicates(["id"]))


def scoring_model(spark: SparkSession, folder: str, out: str) -> PipelineModel:
    """The model kept under ``out``, fitted on labelled claims and saved there the first time.

    ``out/models`` names a model once it is saved completely, so a stop while saving only
    means that the next run fits it again.
    """
    names = f"{out}/models"
    if path_exists(spark, names):
        saved = spark.read.schema("name string").parquet(names).orderBy("name").first()
        if saved is not None:
            return PipelineModel.load(f"{out}/{saved['name']}")
    name = f"model-{uuid.uuid4().hex[:12]}"
    model = fit_scoring_model(spark.read.parquet(table_path(folder, CLAIM_TRAIN)))
    model.write().save(f"{out}/{name}")
    spark.createDataFrame([(name,)], "name string").write.mode("append").parquet(names)
    return model


def stream_score_claims(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Score streamed unlabelled claims with a model fitted once on labelled claims. A restart
    on the same ``out`` loads that model again."""
    out = out or work_path(spark, "stream-score")
    model = scoring_model(spark, folder, out)
    writer = (score_stream(table_stream(spark, folder, CLAIM_SCORE), model).writeStream
              .format("parquet").option("path", f"{out}/predictions").outputMode("append"))
    _run(writer, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/predictions")


def batch_scores(spark: SparkSession, folder: str, model: PipelineModel) -> DataFrame:
    """The same predictions made in batch, to compare with the stream's output."""
    return M.score(model, distinct_claims(spark.read.parquet(table_path(folder, CLAIM_SCORE))))
