"""Quality rules: word and line counts, and limits on text repeated within a document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.llm import tables
from tabreg.llm.repetition import covered_words, repeat_lengths
from tabreg.llm.words import WHITESPACE, split_words, text_slices

#: Words of the shortest passage that counts as repeated.
SHORTEST_REPEAT = 5
FEWEST_WORDS = 10
#: Largest share of a text's words, in percent, that may lie in repeated passages.
MOST_COVERED = 20
#: Longest repeated passage, in percent of the text's words.
LONGEST_REPEAT = 10
#: Longest repeated passage in words, which is the tighter limit for long texts.
LONGEST_REPEAT_WORDS = 50
SYMBOLS = "#*$%&|<>"

FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True


def repeated_lines(text: str | None) -> int:
    """Lines holding a word that equal an earlier line."""
    if not text or "\n" not in text:
        return 0
    lines = [x for x in text.encode().split(b"\n") if x.strip(WHITESPACE)]
    return len(lines) - len(set(lines))


def measure(texts: pa.Array, shortest: int = SHORTEST_REPEAT) -> dict[str, np.ndarray]:
    """The measures in ``FIELDS`` for each text of an Arrow column."""
    words = split_words(texts)
    lengths = repeat_lengths(words, shortest)
    data, bounds = words.data, words.bounds

    def count(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[bounds[1:]] - total[bounds[:-1]]

    longest = np.zeros(len(texts), np.int64)
    at = np.flatnonzero(lengths)
    np.maximum.at(longest, np.searchsorted(words.first, at, "right") - 1, lengths[at])
    spaces = np.isin(data, np.frombuffer(WHITESPACE, np.uint8))
    return {
        "n_words": np.diff(words.first),
        "word_chars": count(((data & 0xC0) != 0x80) & ~spaces),
        "n_symbols": count(_IS_SYMBOL[data]),
        "n_dup_lines": np.array([repeated_lines(t) for t in texts.to_pylist()], np.int64),
        "n_repeat_words": words.per_text(covered_words(lengths)),
        "longest_repeat": longest,
    }


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in FIELDS]))
def _measures(texts: pa.Array) -> pa.Array:
    parts = []
    for part in text_slices(pa.record_batch({"text": texts}), "text"):
        found = measure(part["text"])
        parts.append(pa.StructArray.from_arrays(
            [pa.array(found[name], pa.int64()) for name in FIELDS], FIELDS))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(n, pa.int64()) for n in FIELDS]))


def text_measures(text: Column | str) -> Column:
    """Struct of the measures of a text: ``FIELDS``, all long; a null text has no words."""
    return _measures(text)


def fails_base(m: Column) -> Column:
    """Too few words, or too many words in repeated passages."""
    return (m["n_words"] < FEWEST_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MOST_COVERED)


def passes(m: Column) -> Column:
    """The verdict: base rules hold and no single passage that recurs is too long, in words or
    for its text."""
    return (~fails_base(m) & (m["longest_repeat"] * 100 <= m["n_words"] * LONGEST_REPEAT)
            & (m["longest_repeat"] <= LONGEST_REPEAT_WORDS))


def filter_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with the columns they came with.

    Null and empty texts have no words and go. Repeated rows are judged alike. An empty table
    gives an empty table. Any other column passes through, whatever its name.
    """
    return docs.where(passes(text_measures(F.col(text))))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, to review what the quality rules reject."""
    rows = tables.documents(spark, folder).select("doc_id", text_measures("text").alias("m"))
    m = F.col("m")
    return rows.select("doc_id", *(m[name].alias(name) for name in FIELDS[:5]),
                       fails_base(m).alias("base_failed"), passes(m).alias("kept"),
                       m["longest_repeat"].alias("longest_repeat"))
