"""Graded quality from an ordinal regression on hashed text.

The cumulative-link model gives every document one score, the sum of the weights of the hashed
features that its text shows, and ordered thresholds between the grades: the chance of a grade
above k is logistic(score - threshold k). Expected grade and the chance of the top grades
follow from the same score, so a selection can be made at any strictness.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.llm import tables
from tabreg.llm.words import hash_words, mix, split_words, text_slices

BITS = 18
#: Rated documents that the model is fitted on, at most; chosen by a hash of doc_id.
MOST_RATED = 20_000
#: Rated documents that must show a feature for it to get a weight.
FEWEST_SHOWN = 10
PASSES, BATCH, RATE, PENALTY = 30, 256, 0.1, 3e-3
#: Chance of the top grade from which a document is selected.
LEAST_CHANCE = 0.5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_features(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of each distinct feature that a text shows, by text.

    Features are hashes of lower-cased words, of the last three bytes of words, and of words
    that repeat the word before them.
    """
    words = split_words(texts)
    words = words._replace(data=_LOWER[words.data])
    text = words.text_of_word()
    tails = words._replace(start=np.maximum(words.start, words.end - 3))
    full = hash_words(words)
    again = np.flatnonzero((full[1:] == full[:-1]) & (text[1:] == text[:-1]))
    hashes = np.concatenate([full, mix(hash_words(tails) + np.uint64(1)), np.full(len(again), 3, np.uint64)])
    owner = np.concatenate([text, text, text[again]]).astype(np.int64)
    keys = np.unique(owner << BITS | (hashes >> np.uint64(64 - BITS)).astype(np.int64))
    return keys >> BITS, keys & ((1 << BITS) - 1)


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        owner, feature = text_features(texts)
        return np.bincount(owner, self.weights[feature], len(texts))

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """Chance of each text's grade being above 0, 1, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def fit(owner: np.ndarray, feature: np.ndarray, grades: np.ndarray, top: int) -> Model:
    """Maximum-likelihood weights and thresholds for grades 0 to ``top``, by gradients of
    seeded batches with a step size per parameter. ``owner`` is sorted."""
    n = len(grades)
    shown = np.bincount(feature, minlength=1 << BITS) >= FEWEST_SHOWN
    used = shown[feature]
    owner, feature = owner[used], feature[used]
    share = (grades[:, None] > np.arange(top)).mean(0) if n else np.full(top, 0.5)
    share = np.clip(share, 0.5 / (n + 1), 1 - 0.5 / (n + 1))
    cuts = np.log((1 - share) / share)
    weights = np.zeros(1 << BITS)
    seen_w, seen_c = np.full(1 << BITS, 1e-8), np.full(top, 1e-8)
    ends = np.searchsorted(owner, np.arange(n + 1))
    draw = np.random.default_rng(0)
    for _ in range(PASSES):
        order = draw.permutation(n)
        for batch in (order[i:i + BATCH] for i in range(0, n, BATCH)):
            size, y, row = len(batch), grades[batch], np.arange(len(batch))
            shown = np.concatenate([feature[ends[i]:ends[i + 1]] for i in batch])
            of = np.repeat(row, ends[batch + 1] - ends[batch])
            z = np.bincount(of, weights[shown], size)
            above = 1 / (1 + np.exp(np.clip(cuts - z[:, None], -50, 50)))
            above = np.column_stack([np.ones(size), above, np.zeros(size)])
            slope = above * (1 - above)
            chance = np.maximum(above[row, y] - above[row, y + 1], 1e-9)
            low, high = slope[row, y] / chance, slope[row, y + 1] / chance
            step_w = np.bincount(shown, (low - high)[of], 1 << BITS) / size - PENALTY * weights
            step_c = (np.bincount(y, high, top + 1)[:top] - np.bincount(y, low, top + 1)[1:]) / size
            seen_w += step_w**2
            seen_c += step_c**2
            weights += RATE * step_w / np.sqrt(seen_w)
            cuts = np.maximum.accumulate(cuts + RATE * step_c / np.sqrt(seen_c))
    return Model(weights.astype(np.float32), cuts)


TOP_GRADE = 2


def grade(quality: Column, toxic: Column) -> Column:
    """0 for toxic texts, 1 for other poor ones, 2 for good ones; null if a rating is missing."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when((quality == 1) & (toxic == 0), 2)


def fit_model(docs: DataFrame, ratings: DataFrame, top: int = TOP_GRADE, most: int = MOST_RATED) -> Model:
    """Fit on rated documents. ``ratings`` has doc_id and grade, from 0 to ``top``.

    At most ``most`` ratings are used, those with the smallest hash of doc_id. Ratings without
    a grade or document are ignored, a document rated twice counts once for each rating, and
    without any ratings all grades are equally likely. One task fits the model; only its
    weights, whose number is fixed, come back.
    """
    rated = ratings.where("doc_id is not null and grade is not null").select(
        F.col("doc_id").alias("rated_id"), F.col("grade").cast("int").alias("grade"))
    # Not more than ``most`` small rows, whatever the size of the tables.
    rated = F.broadcast(rated.orderBy(F.xxhash64("rated_id"), "rated_id", "grade").limit(most))
    texts = docs.select("doc_id", "text").join(rated, F.col("doc_id") == F.col("rated_id")).select("grade", "text")

    def show(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                owner, feature = text_features(part["text"])
                ends = np.searchsorted(owner, np.arange(len(part) + 1))
                shown = [feature[a:b].astype(np.int32).tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.record_batch({"grade": part["grade"], "features": pa.array(shown, pa.binary())})

    def learn(rows: pa.Table) -> pa.Table:
        shown = [np.frombuffer(x, np.int32) for x in rows["features"].to_pylist()]
        owner = np.repeat(np.arange(len(shown)), [len(x) for x in shown])
        model = fit(owner, np.concatenate(shown), rows["grade"].to_numpy(), top)
        return pa.table({"weights": [model.weights.tobytes()], "thresholds": [model.thresholds.tolist()]})

    found = (texts.mapInArrow(show, "grade int, features binary").groupBy()
             .applyInArrow(learn, "weights binary, thresholds array<double>").first())
    if found is None:
        return fit(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), top)
    return Model(np.frombuffer(found["weights"], np.float32), np.array(found["thresholds"]))


def grade_chances(text: Column | str, model: Model) -> Column:
    """Chance of a text's grade being above 0, 1, ...: an array of doubles. Null and empty texts
    show no feature and get the chances of a typical featureless text."""

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def chances(texts: pa.Array) -> pa.Array:
        parts = [model.chances(model.scores(part["text"])) for part in
                 text_slices(pa.record_batch({"text": texts}), "text")]
        return pa.array(np.concatenate(parts).tolist() if parts else [], pa.list_(pa.float64()))

    return chances(text)


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether it is likely good enough to keep."""
    docs = tables.documents(spark, folder)
    ratings = tables.labels(spark, folder).select("doc_id", grade(F.col("quality"), F.col("toxic")).alias("grade"))
    scored = docs.select("doc_id", grade_chances("text", fit_model(docs, ratings)).alias("above"))
    return scored.select("doc_id", F.aggregate("above", F.lit(0.0), lambda a, b: a + b).alias("expected_grade"),
                         F.element_at("above", -1).alias("top_chance"),
                         (F.element_at("above", -1) >= LEAST_CHANCE).alias("kept"))
