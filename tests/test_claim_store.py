"""A claim table that grows day by day equals the ingest of all its lines."""

import pytest
from pyspark.sql import functions as F

from tabreg.sources import claim_store
from tabreg.sources.claim_store import merge_lines, quarantined, stored_claims
from tabreg.spec import CLAIMS


def _line(claim, value):
    """A made-up delivery line."""
    return ";".join([str(claim), *["A"] * CLAIMS.n_cat, *["0.5"] * CLAIMS.n_cont, str(value)])


def _lines(spark, *rows):
    """Rows of (day, file, line number, text)."""
    table = spark.createDataFrame([(f, n, t, f"2025-03-{d:02d} 12:00:00") for d, f, n, t in rows],
                                  "file_name string, line_no long, line string, loaded_at string")
    return table.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))


@pytest.fixture()
def lines(spark):
    return _lines(spark, (1, "a", 1, CLAIMS.header), (1, "a", 2, _line(1, 10)), (1, "a", 3, _line(15, 20)),
                  (1, "a", 4, _line(15, 21)), (2, "b", 1, "n/a"), (2, "b", 2, ""),
                  (3, "c", 1, _line(15, 22)), (3, "c", 2, _line(27, 30) + "\r"), (3, "c", 3, "x;y"))


def _rows(table):
    return sorted(tuple(r) for r in table.select("id", "loss", "file_name", "line_no").collect())


def test_of_two_merges_one_is_published(spark, scratch, lines, monkeypatch):
    create = claim_store.create_text

    def overtaken(session, path, text):
        create(session, path, text)
        return create(session, path, text)

    monkeypatch.setattr(claim_store, "create_text", overtaken)
    with pytest.raises(RuntimeError, match="another merge"):
        merge_lines(spark, scratch, lines, width=10)


def test_no_lines(spark, scratch, lines):
    assert merge_lines(spark, scratch, lines.limit(0)).count() == 0
    assert stored_claims(spark, scratch).count() == 0 and quarantined(spark, scratch).count() == 0
