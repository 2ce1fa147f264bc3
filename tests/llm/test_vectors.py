"""Operators on embeddings against direct comparisons of all pairs, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.llm import hard_negatives, near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, ball string"


def made_up_vectors(copies, singles, width=24, seed=5, noise=0.05):
    """Vectors of which the first ``copies`` lie close around one direction."""
    rng = np.random.default_rng(seed)
    centre = rng.standard_normal(width)
    centre /= np.linalg.norm(centre)
    near = centre + noise * rng.standard_normal((copies, width)) / math.sqrt(width) * 4
    values = np.concatenate([near, rng.standard_normal((singles, width))]).astype(np.float32)
    rows = [(i, v.tolist(), int(i % 3), "x") for i, v in enumerate(values)]
    odd = [(None, values[0].tolist(), None, None), (5000, None, 1, None), (5001, [0.0] * width, 1, "y"),
           (5002, [float("nan")] * width, 1, "y"), (5003, [None] * width, 1, "y"), (5004, [], 1, "y"),
           (5005, [1.0, 2.0], 2, "y"), (5006, [2.0, 4.0], 2, "y"), (7, values[7].tolist(), 1, "x"),
           (5007, [float("inf")] + [1.0] * (width - 1), 0, "z"), (5008, (values[9] * 1e30).tolist(), 0, "z")]
    return rows + odd


def direct_links(rows, cosine):
    """(vec_id, links, smallest id reachable) of every row, by comparing all pairs."""
    def unit(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        v = np.asarray(v, float)
        return v / np.linalg.norm(v)

    units = [unit(r[1]) for r in rows]
    near = [[j for j, b in enumerate(units) if j != i and a is not None and b is not None and len(a) == len(b)
             and a @ b >= cosine] for i, a in enumerate(units)]
    found = []
    for i, row in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            for j in near[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        found.append((row[0], len(near[i]), min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)))
    return sorted(found, key=str)


@pytest.mark.parametrize(("copies", "tile"), [(0, 4096), (300, 4096), (300, 64)])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, copies, tile):
    monkeypatch.setattr(near_vectors, "TILE", tile)
    rows = made_up_vectors(copies, 400)
    found = near_vectors.link_vectors(spark.createDataFrame(rows, SCHEMA), recall=1 - 1e-9).collect()
    assert sorted(map(tuple, found), key=str) == direct_links(rows, 0.95)


def test_a_loose_group_is_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", 64)
    rows = made_up_vectors(250, 50, noise=0.075)
    found = near_vectors.link_vectors(spark.createDataFrame(rows, SCHEMA), recall=1 - 1e-9).collect()
    assert sorted(map(tuple, found), key=str) == direct_links(rows, 0.95)


def test_no_vectors_give_no_links(spark):
    assert near_vectors.link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tables_follow_the_recall_at_the_threshold():
    for vectors in (10, 10**5, 10**9):
        bits, count = near_vectors.plan_tables(vectors)
        agree = (1 - math.acos(0.95) / math.pi) ** bits
        assert 1 - (1 - agree) ** count >= near_vectors.RECALL
        assert vectors / 2**bits <= near_vectors.TILE


def direct_negatives(rows, every, positives=5, negatives=3):
    """Answers by sorting all rows for each anchor, in whole numbers."""
    sound = {}
    for i, v, label, _ in rows:
        if i is None or label is None or not v or any(x is None or not math.isfinite(x) or abs(x) > 2**19 for x in v):
            continue
        key = (label, [math.floor(256 * x) for x in v])
        sound[i] = min(sound.get(i, key), key)
    found = []
    for a, (label, v) in sound.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i, other)
                        for i, (other, w) in sound.items() if len(w) == len(v))
        for score, p, _ in [s for s in scored if s[2] == label and s[1] != a][:positives]:
            fit = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            found += [(a, p, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(fit[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("block", [16_384, 16])
def test_hard_negatives_equal_a_sort_of_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 4 * block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    rows = made_up_vectors(60, 300, width=8)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0).collect()
    expected = direct_negatives(rows, 4)
    assert len(expected) > 300 and sorted(map(tuple, found)) == expected


def test_equal_vectors_and_large_components_keep_their_order(spark):
    rows = [(i, [1000.0 + i % 2, 400_000.0, -3.0], i % 2, "x") for i in range(40)]
    rows += [(i, [900.0, 300_000.0 + i % 3, 7.0], i % 2, "x") for i in range(40, 80)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 8 == 0).collect()
    expected = direct_negatives(rows, 8)
    assert expected and sorted(map(tuple, found)) == expected


def test_no_anchors_give_no_negatives(spark):
    rows = spark.createDataFrame(made_up_vectors(0, 20), SCHEMA)
    assert hard_negatives.hard_negatives(rows, F.lit(False)).count() == 0
    assert hard_negatives.hard_negatives(rows.limit(0), F.lit(True)).count() == 0
