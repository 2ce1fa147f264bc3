"""A claim table that grows by daily deliveries, without a rebuild.

Claims lie in *parts*, ranges of claim ids of one width. Merging a day's lines reads and
rewrites only the parts that the day's claims fall into; ids of one delivery lie close
together, so these are few. A claim on several lines keeps its earliest line, whatever the
order in which the days are merged.

New versions of parts go to a new folder. A small numbered list, written last, says which folder
holds each part, and readers follow the newest complete list. So a merge that breaks off changes
nothing and can be repeated, and of two merges at once one is published and the other fails.
Folders that the newest list doesn't name stay for whoever runs the store to remove.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.session import create_text
from tabreg.sources import delivery
from tabreg.sources.compaction import newest_text

#: Claims of one part, if every id is taken: about 100 MB.
PART_WIDTH = 500_000
PLACE = ["loaded_at", "file_name", "line_no"]
CLAIM_SCHEMA = "id long, cats array<string>, conts array<double>, loss double, file_name string, line_no long"
STORED_SCHEMA = f"{CLAIM_SCHEMA}, loaded_at timestamp"
DAY_SCHEMA = "day date, lines long, invalid long, added long, known long, total long"


class State(NamedTuple):
    number: int
    width: int                    # ids of one part
    parts: dict[str, list]        # part: folder of its current version, and its rows
    days: dict[str, dict]         # merged days: counts, and the folder of their invalid lines


def load_day() -> Column:
    """The UTC date on which a line was loaded."""
    return F.to_date(F.to_utc_timestamp("loaded_at", F.current_timezone()))


def current_state(spark: SparkSession, store: str, width: int = PART_WIDTH) -> State:
    """What the newest complete list says; a store keeps the part width it began with."""
    number, found = newest_text(spark, f"{store}/_lists")
    return State(number, found["width"], found["parts"], found["days"]) if found else State(number, width, {}, {})


def _stored(spark: SparkSession, store: str, state: State, parts: list[str]) -> DataFrame:
    paths = [f"{store}/claims/{state.parts[p][0]}/part={p}" for p in parts if p in state.parts]
    return spark.read.schema(STORED_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STORED_SCHEMA)


def stored_claims(spark: SparkSession, store: str) -> DataFrame:
    """The claim table: id, cats, conts, loss, and file_name and line_no of the line it came from."""
    state = current_state(spark, store)
    return _stored(spark, store, state, list(state.parts)).drop("loaded_at")


def quarantined(spark: SparkSession, store: str) -> DataFrame:
    """Invalid lines of all merged days: file_name, line_no, line, reason."""
    paths = [f"{store}/quarantine/{d['folder']}" for d in current_state(spark, store).days.values() if d["invalid"]]
    schema = "file_name string, line_no long, line string, reason string"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merged_days(spark: SparkSession, store: str) -> DataFrame:
    """One row for each merged day: day, lines, invalid, added, known, total.

    ``added`` counts the claims that the day brought, ``known`` those it sent again, ``total`` the
    table's claims after it."""
    days = current_state(spark, store).days
    rows = [(dt.date.fromisoformat(day), *(d[c] for c in ("lines", "invalid", "added", "known", "total")))
            for day, d in days.items()]
    return spark.createDataFrame(rows, DAY_SCHEMA)


def _earliest(rows: DataFrame, *keys: str) -> DataFrame:
    kept = F.min_by(F.struct("cats", "conts", "loss", *PLACE), F.struct(*PLACE)).alias("kept")
    return rows.groupBy(*keys, "id").agg(kept).select(*keys, "id", "kept.*")


def _merge_day(spark: SparkSession, store: str, state: State, day: str, lines: DataFrame, found: dict) -> State:
    """Write the new versions of the parts that a day touches, then the list that names them."""
    folder = uuid.uuid4().hex[:12]
    touched = [str(p) for p in found["parts"]]
    parts, added = dict(state.parts), 0
    if touched:
        part = F.floor(F.col("id") / state.width).alias("part")
        # Lines are reduced to one for each claim before they meet the stored claims.
        new = _earliest(lines.where("claim is not null").select("claim.*", *PLACE))
        rows = _stored(spark, store, state, touched).unionByName(new).select("*", part)
        merged = _earliest(rows.repartition("part"), "part")
        merged.write.partitionBy("part").parquet(f"{store}/claims/{folder}")
        sizes = spark.read.parquet(f"{store}/claims/{folder}").groupBy("part").count().collect()
        added = sum(r["count"] for r in sizes) - sum(parts[p][1] for p in touched if p in parts)
        parts |= {str(r["part"]): [folder, r["count"]] for r in sizes}
    if found["invalid"]:
        bad = lines.where(F.col("status") == delivery.INVALID)
        bad.select("file_name", "line_no", "line", "reason").write.parquet(f"{store}/quarantine/{folder}")
    before = state.days.get(day)
    total = sum(rows for _, rows in parts.values())
    if before:  # merged again, perhaps with lines that came late
        total = total if added else before["total"]
        added += before["added"]
    counts = {"lines": found["lines"], "invalid": found["invalid"], "added": added, "known": found["ids"] - added,
              "total": total, "folder": folder}
    after = State(state.number + 1, state.width, parts, state.days | {day: counts})
    text = json.dumps({"width": after.width, "parts": after.parts, "days": after.days})
    if not create_text(spark, f"{store}/_lists/{after.number:08d}", text):
        raise RuntimeError(f"another merge into {store} was published meanwhile; run this one again")
    return after


def merge_lines(spark: SparkSession, store: str, lines: DataFrame, width: int = PART_WIDTH) -> DataFrame:
    """Merge delivery lines into a store, day by day; returns ``merged_days``.

    ``lines`` holds all lines of each day in it. Days that were merged with as many lines are
    left out, so the whole line table can be passed each time. Lines are parsed once. Header,
    empty and invalid lines add no claim, and invalid ones go to the quarantine. Lines without
    ``loaded_at`` belong to no day and wait.
    """
    state = current_state(spark, store, width)
    dated = lines.where("loaded_at is not null").withColumn("day", load_day())
    counted = {str(r["day"]): r["count"] for r in dated.groupBy("day").count().collect()}
    open_days = [d for d, n in sorted(counted.items()) if d not in state.days or state.days[d]["lines"] != n]
    if not open_days:
        return merged_days(spark, store)
    claim = F.when(F.col("status") == delivery.VALID, F.struct(*delivery.typed_columns())).alias("claim")
    parsed = delivery.with_status(dated.where(F.col("day").isin([dt.date.fromisoformat(d) for d in open_days])))
    staged = f"{store}/_staged/{uuid.uuid4().hex[:12]}"
    line = F.when(F.col("status") == delivery.INVALID, F.col("text")).alias("line")
    parsed.select("day", "status", "reason", *PLACE, line, claim)\
        .hint("rebalance", "day").write.partitionBy("day").parquet(staged)
    rows = spark.read.parquet(staged)
    part = F.floor(F.col("claim.id") / state.width)
    # A day names each part once, however many lines it has.
    found = {str(r["day"]): r.asDict() for r in rows.groupBy("day").agg(
        F.count("*").alias("lines"), F.count_if(F.col("status") == delivery.INVALID).alias("invalid"),
        F.count_distinct("claim.id").alias("ids"), F.collect_set(part).alias("parts")).collect()}
    for day in open_days:
        of_day = spark.read.schema(rows.drop("day").schema).parquet(f"{staged}/day={day}")
        state = _merge_day(spark, store, state, day, of_day, found[day])
    return merged_days(spark, store)
