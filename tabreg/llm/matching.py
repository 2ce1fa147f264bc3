"""Positions of regular-expression matches, as DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def match_spans(text: Column, pattern: Column, group: Column, shortest: Column, least: Column) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end), in characters.

    Matches shorter than ``shortest`` characters, or whose ``group`` has fewer than ``least``,
    are left out, and what they span is not searched again. The text between matches comes from
    splitting at the pattern, so positions are running sums of lengths.
    """
    none = F.array().cast("array<struct<start:int,end:int>>")

    def spans(found: Column) -> Column:
        gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, group)
        parts = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(found, F.length).alias("size"),
                             F.transform(values, F.length).alias("value"))

        def step(state: Column, part: Column) -> Column:
            start = state["at"] + part["gap"]
            end = start + F.coalesce(part["size"], F.lit(0))
            good = (part["size"] >= shortest) & (part["value"] >= least)
            span = F.array(F.struct(start.alias("start"), end.alias("end")))
            return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], span))
                            .otherwise(state["spans"]).alias("spans"))

        begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.when(F.size(found) > 0, F.aggregate(parts, begin, step, lambda s: s["spans"])).otherwise(none)

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), spans)
