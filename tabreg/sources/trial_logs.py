"""Raw text logs of subset trials, one table row per log file.

A record is four non-blank lines::

    features: ([categorical ids], [continuous ids])
    <CV error>
    <training error>
    [stage list]

Continuous ids are counted within their group; the global id adds the number of
categorical features. Line ends may be CRLF, blank lines may appear inside a record, an
error may be ``nan`` (read as null) and a file may end in a truncated record, which is
dropped. Records are matched by pattern on the non-blank lines, so a stray blank line
never shifts later records.

Parsing is a per-row array expression over the file text followed by one ``posexplode``;
no window or shuffle is involved, and each file is handled by the task that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions.subsets import merge_group_masks

FEATURES_PATTERN = r"^features:\s*\(\[([^\]]*)\],\s*\[([^\]]*)\]\)$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
STAGES_PATTERN = r"^\[.*\]$"


def _is_error(x: Column) -> Column:
    return x.rlike(NUMBER_PATTERN) | (F.lower(x) == F.lit("nan"))


def _error_value(x: Column) -> Column:
    return F.when(F.lower(x) == F.lit("nan"), F.lit(None)).otherwise(x).cast("double")


def _id_list(text: Column) -> Column:
    parts = F.transform(F.split(text, ","), lambda s: F.trim(s))
    return F.transform(F.filter(parts, lambda s: s != F.lit("")), lambda s: s.try_cast("int"))


def _has_whole_ids(head: Column) -> Column:
    lists = [_id_list(F.regexp_extract(head, FEATURES_PATTERN, k)) for k in (1, 2)]
    return ~F.exists(F.concat(*lists), F.isnull)


def parse_records(logs: DataFrame, n_cat: int = 116) -> DataFrame:
    """(log_file, record_no, cat_ids, cont_ids, cv_mae, train_mae, written_at) per record.

    A record with a feature id that is no number is left out, and isn't numbered.
    """
    text = F.regexp_replace(F.col("content"), "\r\n", "\n")
    lines = F.filter(F.transform(F.split(text, "\n"), lambda s: F.trim(s)),
                     lambda s: s != F.lit(""))
    t = logs.select("log_file", "written_at", lines.alias("nb"))
    n = F.size("nb")
    starts = F.when(n > 0, F.filter(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.get(F.col("nb"), i).rlike(FEATURES_PATTERN)
        & _has_whole_ids(F.get(F.col("nb"), i))
        & (i + 3 < n)
        & _is_error(F.get(F.col("nb"), i + 1))
        & _is_error(F.get(F.col("nb"), i + 2))
        & F.get(F.col("nb"), i + 3).rlike(STAGES_PATTERN),
    )).otherwise(F.array().cast("array<int>"))
    # Only a record's own lines travel with it, not those of the whole file.
    records = F.transform(starts, lambda i: F.struct(
        F.get(F.col("nb"), i).alias("head"), F.get(F.col("nb"), i + 1).alias("cv"),
        F.get(F.col("nb"), i + 2).alias("train")))
    rec = t.select("log_file", "written_at", F.posexplode(records).alias("pos", "record"))
    head = F.col("record.head")
    cat_ids = _id_list(F.regexp_extract(head, FEATURES_PATTERN, 1))
    cont_ids = _id_list(F.regexp_extract(head, FEATURES_PATTERN, 2))
    return rec.select(
        "log_file",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        cat_ids.alias("cat_ids"),
        cont_ids.alias("cont_ids"),
        _error_value(F.col("record.cv")).alias("cv_mae"),
        _error_value(F.col("record.train")).alias("train_mae"),
        "written_at",
    )


def import_trial_logs(logs: DataFrame, n_cat: int = 116) -> DataFrame:
    """Ledger-ready rows: (log_file, record_no, global features, cv_mae, train_mae)."""
    r = parse_records(logs, n_cat)
    feats = F.array_sort(F.concat(F.col("cat_ids"),
                                  F.transform("cont_ids", lambda b: b + F.lit(n_cat))))
    return r.select("log_file", "record_no", feats.alias("features"), "cv_mae", "train_mae")


def merge_group_masks_of_logs(logs: DataFrame, n_cat: int = 116, n_cont: int = 14) -> DataFrame:
    r = parse_records(logs, n_cat)
    return r.select("log_file", "record_no",
                    merge_group_masks("cat_ids", "cont_ids", n_cat, n_cont).alias("mask"))


def as_ledger_rows(logs: DataFrame, experiment: str, n_cat: int = 116) -> DataFrame:
    """Records as ledger rows: source = log file, trial_id = record number."""
    r = parse_records(logs, n_cat)
    feats = F.array_sort(F.concat(F.col("cat_ids"),
                                  F.transform("cont_ids", lambda b: b + F.lit(n_cat))))
    return r.select(
        F.lit(experiment).alias("experiment"),
        F.col("log_file").alias("source"),
        F.col("record_no").cast("bigint").alias("trial_id"),
        F.lit("log_import").alias("strategy"),
        feats.alias("features"),
        "cv_mae", "train_mae",
        F.col("written_at").alias("logged_at"),
    )
