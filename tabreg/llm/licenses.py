"""Licences that texts mention or contain, by ordered signature rules.

A text is held against a rule's expression only if it contains the rule's keyword, so most
texts are done after a few plain substring searches. Where detections overlap, one that lies
inside another is suppressed, and of two that cross the rule with the higher priority stays.
Everything runs as DataFrame expressions on each row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm import tables
from tabreg.llm.contamination import _UPPER, WORD, WORD_ANY_CASE
from tabreg.llm.license_rules import Rule, licence_rules
from tabreg.llm.matching import let, match_spans


def _detections(text: Column, rules: list[Rule]) -> Column:
    """All matches of all rules whose keyword occurs, by start, longest first, then priority."""
    keywords = F.array(*(F.lit(k) for k in sorted({r.keyword for r in rules})))
    table = F.array(*(F.struct(
        F.lit(i).alias("rule"), F.lit(r.label).alias("label"), F.lit(r.strength).alias("strength"),
        F.lit(r.keyword).alias("keyword"), F.lit(r.pattern).alias("pattern"), F.lit(r.plain).alias("plain"))
        for i, r in enumerate(rules)))

    def matches(low: Column, r: Column) -> Column:
        spans = match_spans(low, r["pattern"], F.lit(0), F.lit(1), F.lit(0))
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), (-s["end"]).alias("minus_end"), r["rule"].alias("rule"), s["end"].alias("end"),
            r["label"].alias("label"), r["strength"].alias("strength"), r["plain"].alias("plain")))

    def search(present: Column) -> Column:
        due = F.filter(table, lambda r: F.array_contains(present, r["keyword"]))
        low = F.translate(text, _UPPER, _UPPER.lower())
        return F.array_sort(F.flatten(let(low, lambda low: F.transform(due, lambda r: matches(low, r)))))

    found = let(F.lower(text), lambda low: F.filter(keywords, lambda k: F.contains(low, k)))
    return let(found, lambda present: F.when(F.size(present) > 0, search(present)))


def _resolve(found: Column) -> Column:
    """Detections that are left after containment and priority have settled overlaps."""
    kind = "struct<start:int,minus_end:int,rule:int,end:int,label:string,strength:double,plain:boolean>"

    def step(state: Column, d: Column) -> Column:
        last = state["last"]
        apart = last.isNull() | (d["start"] >= last["end"])
        wins = ~apart & (d["end"] > last["end"]) & (d["rule"] < last["rule"])
        kept = F.when(apart & last.isNotNull(), F.concat(state["kept"], F.array(last))).otherwise(state["kept"])
        return F.struct(F.when(apart | wins, d).otherwise(last).alias("last"), kept.alias("kept"))

    begin = F.struct(F.lit(None).cast(kind).alias("last"), F.array().cast(f"array<{kind}>").alias("kept"))
    return F.aggregate(found, begin, step, lambda s: F.when(
        s["last"].isNotNull(), F.concat(s["kept"], F.array(s["last"]))).otherwise(s["kept"]))


def find_licences(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """doc_id, text, places, licences and score of every row of ``docs``.

    ``places`` holds every occurrence of a plain phrase and ``licences`` the detections that
    stay after overlaps are settled, both as (start, end, label, ...) in characters. ``score``
    is the strength of the strongest detection, from 0 to 1. Null and empty texts have none.
    Repeated rows repeat in the result, and other columns are ignored.
    """
    none = F.array().cast("array<struct<start:int,minus_end:int,rule:int,end:int,label:string,strength:double,plain:boolean>>")
    found = F.coalesce(_detections(F.col("text"), rules or licence_rules()), none)
    rows = docs.select("doc_id", "text", found.alias("found"))
    licences = _resolve(F.col("found"))
    return rows.select("doc_id", "text", F.filter("found", lambda d: d["plain"]).alias("places"),
                       licences.alias("licences"),
                       F.coalesce(F.array_max(F.transform("found", lambda d: d["strength"])), F.lit(0.0)).alias("score"))


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document, and where the plain phrases stand, counted in words."""
    found = find_licences(tables.documents(spark, folder))
    places = F.col("places")

    def words_before(place: Column) -> Column:
        before = F.translate(F.substring(F.col("text"), F.lit(1), place["start"]), _UPPER, _UPPER.lower())
        return F.regexp_count(before, F.lit(WORD)).cast("long")

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    plain = F.transform(places, lambda d: d["label"])
    return found.select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD_ANY_CASE)), F.lit(0)).cast("long").alias("n_words"),
        F.size(places).cast("long").alias("n_base"),
        F.when(F.size(places) > 0, words_before(F.get(places, F.lit(0)))).alias("first_word"),
        F.when(F.size(places) > 0, words_before(F.element_at(places, -1))).alias("last_word"),
        listed(plain).alias("base_labels"),
        listed(F.concat(plain, F.transform("licences", lambda d: d["label"]))).alias("labels"), "score")
