"""Jobs over raw delivery lines: header removal, typing, quarantine and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.session import work_path
from tabreg.sources import claim_store, delivery
from tabreg.sources.tables import claim_lines
from tabreg.spec import CLAIMS


def drop_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery lines without any header copy, wherever it occurs."""
    return delivery.drop_header_rows(claim_lines(spark, folder))


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Role, feature id and group index of each field of the delivery header."""
    return delivery.column_roles(claim_lines(spark, folder))


def parse_typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid delivery line as a typed row."""
    return delivery.parse_typed_rows(claim_lines(spark, folder))


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that cannot be typed, with its first failing rule."""
    return delivery.quarantine_malformed_lines(claim_lines(spark, folder))


def delivery_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts by status and distinct ids per delivery file."""
    return delivery.delivery_row_counts(claim_lines(spark, folder))


def delivery_load_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Days from each delivery file's date to the loading of its lines."""
    return delivery.delivery_load_delay(claim_lines(spark, folder))


def write_ingest(spark: SparkSession, lines: DataFrame, out: str) -> dict:
    """Write typed claims, quarantine and a one-row report under ``out``; return the report."""
    typed, quarantine = delivery.ingest(lines)
    typed.write.mode("errorifexists").parquet(f"{out}/claims")
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    written = spark.read.parquet(f"{out}/claims")
    report = delivery.ingest_report(lines, written)
    report.write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report").first().asDict()


def ingest_claim_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed claim table from delivery lines: headers and empty lines dropped, invalid
    lines quarantined, one row per id from its earliest line. Written under ``out`` (a new
    folder under the checkpoint directory by default) and returned as read back."""
    out = out or work_path(spark, "ingest")
    write_ingest(spark, claim_lines(spark, folder), out)
    return spark.read.parquet(f"{out}/claims")


def ingest_claim_files(spark: SparkSession, labelled: str, unlabelled: str,
                       out: str | None = None) -> DataFrame:
    """Typed claims of two folders of text files: labelled ones separated by ``;`` and
    unlabelled ones by ``,`` without a loss.

    Writes the tables ``claims`` and ``quarantine`` under ``out``, each partitioned by kind
    (labelled or unlabelled), and returns the claims as read back."""
    out = out or work_path(spark, "files")
    for kind, path, spec in (("labelled", labelled, CLAIMS), ("unlabelled", unlabelled, delivery.UNLABELLED)):
        claims, quarantine = delivery.ingest_files(spark, path, spec)
        claims.drop("line_no").write.parquet(f"{out}/claims/kind={kind}")
        quarantine.write.parquet(f"{out}/quarantine/kind={kind}")
    return spark.read.parquet(f"{out}/claims").select(
        F.col("kind").cast("string").alias("kind"), "id", "cats", "conts", "loss")


def grow_claim_table(spark: SparkSession, folder: str, store: str | None = None,
                     part_width: int = claim_store.PART_WIDTH) -> DataFrame:
    """Merge each day's delivered lines into the claim table under ``store`` (a new folder by
    default); one row for each day, with the claims it added. A later call on the same store
    merges only days that are new or got more lines."""
    store = store or work_path(spark, "claims")
    return claim_store.merge_lines(spark, store, claim_lines(spark, folder), part_width)
