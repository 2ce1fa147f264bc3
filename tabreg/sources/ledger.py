"""The trial ledger: a durable, append-only table of evaluated feature subsets.

Rows are keyed by ``(experiment, source, trial_id)``: each writer (machine or process) is
one ``source`` and numbers its trials upwards. Stored rows are partitioned by experiment,
so reading one experiment prunes every other partition. Plain Parquet has no
transactions, so appends are made idempotent instead: a batch writes only keys the store
does not hold yet, and readers count a key once, so a retried write adds nothing.
Repeated subsets under different keys are data and are kept. Many small appends are merged
now and then by ``TrialLedger.compact`` (see ``compaction``).
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.subsets import normalized
from tabreg.session import list_dir, path_exists
from tabreg.sources import compaction

KEY = ["experiment", "source", "trial_id"]

PARAMS_TYPE = T.StructType([
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("num_trees", T.IntegerType()),
    T.StructField("sample_pct", T.IntegerType()),
    T.StructField("num_folds", T.IntegerType()),
    T.StructField("max_bins", T.IntegerType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("trial_id", T.LongType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("features", T.ArrayType(T.IntegerType())),
    T.StructField("params", PARAMS_TYPE),
    T.StructField("cv_mae", T.DoubleType()),
    T.StructField("train_mae", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

STORED_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
#: As stored: the partition column comes last.
STORED_SCHEMA = T.StructType([f for f in LEDGER_SCHEMA.fields if f.name != "experiment"]
                             + [LEDGER_SCHEMA["experiment"]])


def conform(df: DataFrame) -> DataFrame:
    """Cast a trial batch to the ledger schema (missing columns become null)."""
    cols = []
    for f in LEDGER_SCHEMA.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def unique_trials(df: DataFrame) -> DataFrame:
    """One row per key: retried writes are exact copies and count once."""
    return df.dropDuplicates(KEY)


class TrialLedger:
    """A ledger made of read-only base tables plus one appendable store folder."""

    def __init__(self, spark: SparkSession, store: str, base: list[str] | None = None):
        self.spark = spark
        self.store = store.rstrip("/")
        self.base = list(base or [])

    def _store_df(self) -> DataFrame | None:
        if not path_exists(self.spark, self.store):
            return None
        return compaction.current_rows(self.spark, self.store, STORED_SCHEMA)

    def compact(self, experiments: list[str] | None = None) -> DataFrame:
        """Rewrite the stored partitions of experiments (all by default) with one row per key
        in few files. Returns rows and files of each experiment before and after."""
        return compaction.compact(self.spark, self.store, STORED_SCHEMA, KEY, experiments,
                                  {"features": F.array_sort("features")})

    def rows(self, experiment: str | None = None, stored: bool = True) -> DataFrame:
        """All rows (retries included), optionally of one experiment or of the base tables only."""
        parts = [conform(self.spark.read.parquet(p)) for p in self.base]
        stored = self._store_df() if stored else None
        if stored is not None:
            parts.append(conform(stored))
        if not parts:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        df = reduce(DataFrame.unionByName, parts)
        if experiment is not None:
            df = df.where(F.col("experiment") == F.lit(experiment))
        return df

    def trials(self, experiment: str | None = None) -> DataFrame:
        """One row per key, optionally of one experiment."""
        return unique_trials(self.rows(experiment))

    def append(self, batch: DataFrame) -> int:
        """Append the keys of ``batch`` the ledger does not hold; returns rows written.

        Idempotent per key: re-running the same append writes nothing. The check reads only
        the key columns of the stored rows of the batch's experiments.
        """
        new = unique_trials(conform(batch)).cache()
        try:
            # Keys already stored for the batch's experiments (a semi-join, so partition
            # pruning of the store can apply and no list of experiments reaches the driver).
            existing = (self.rows().select(KEY)
                        .join(new.select("experiment").distinct(), "experiment", "left_semi"))
            fresh = new.join(existing.distinct(), KEY, "left_anti")
            n = fresh.count()
            if n:
                # An experiment's rows come together first, or every task would write a file for each experiment.
                (fresh.select(*STORED_COLUMNS).hint("rebalance", "experiment").write.mode("append")
                 .partitionBy("experiment").parquet(self.store))
            return n
        finally:
            new.unpersist()

    def next_trial_id(self, experiment: str, source: str, stored: bool = True) -> int:
        """One more than the largest trial id of (experiment, source), from 1; without
        ``stored``, only the base tables count."""
        top = (self.rows(experiment, stored).where(F.col("source") == F.lit(source))
               .agg(F.max("trial_id")).first()[0])
        return 1 if top is None else int(top) + 1


class SharedLedger(TrialLedger):
    """A ledger to which several writers append at the same time, each in a folder of its own.

    Everyone reads the trials of all writers. Two Spark writes into one folder would disturb
    each other, so no folder has two writers.
    """

    _FOLDER = "writer-"

    def __init__(self, spark: SparkSession, root: str, writer: str, base: list[str] | None = None):
        super().__init__(spark, f"{root.rstrip('/')}/{self._FOLDER}{quote(writer, safe='')}", base)
        self.root = root.rstrip("/")

    def _store_df(self) -> DataFrame | None:
        stores = [name for name in list_dir(self.spark, self.root) if name.startswith(self._FOLDER)]
        held = [compaction.current_rows(self.spark, f"{self.root}/{name}", STORED_SCHEMA) for name in stores]
        return reduce(DataFrame.unionByName, held) if held else None


def read_trials(ledger: DataFrame, experiment: str) -> DataFrame:
    """One experiment's trials, one row per (source, trial_id), features sorted."""
    return (unique_trials(ledger.where(F.col("experiment") == F.lit(experiment)))
            .select("source", "trial_id", normalized("features").alias("features"),
                    "cv_mae", "train_mae", "logged_at"))


def ledger_view(df: DataFrame) -> DataFrame:
    """Stored columns with sorted features, one row per key, as readers see the ledger."""
    return unique_trials(df).select(
        "experiment", "source", "trial_id", "strategy",
        F.array_sort(F.col("features")).alias("features"),
        "cv_mae", "train_mae", "logged_at")
