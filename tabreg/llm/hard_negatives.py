"""Hard negatives for contrastive training, by slots of scores.

For an anchor and one of its positives, a hard negative is a row of another label whose score
lies in a window below the positive's score. The windows of an anchor overlap. Their upper
limits cut the scores into disjoint slots, and the best few rows of each slot answer every
window: its own slot and those below it, merged in descending order, begin with its answer.

Anchors and rows are dealt into blocks. A task scores one block of rows against one block of
anchors and passes on the best few of each slot, so what is shuffled afterwards doesn't depend
on how many rows fall into a window.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.session import checkpoint_dir

POSITIVES = 5
NEGATIVES = 3
#: Limits of a negative's score, in hundredths of the positive's.
WINDOW = (50, 95)
SCALE = 256
#: Largest component; scores of up to 512 such components fit into 64 bits.
LARGEST = 2.0**19
ROW_BLOCK = 131_072
ANCHOR_BLOCK = 16_384
_SCORES_AT_ONCE = 2_000_000
_LOWEST = np.iinfo(np.int64).min


def _block(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and scaled whole-number vectors of a block, one row for each id."""
    vectors = table["embedding"].combine_chunks().flatten().to_numpy().astype(float).reshape(table.num_rows, -1)
    vectors = np.floor(SCALE * vectors)
    ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
    if len(np.unique(ids)) == len(ids):
        return ids, labels, vectors
    order = np.lexsort((*vectors.T[::-1], labels, ids))
    first = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
    return ids[first], labels[first], vectors[first]


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in doubles while every sum stays below 2 ** 53."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2.0**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (anchor, row) of each anchor's k best allowed rows; ties go to smaller ids."""
    scores = np.where(allowed, scores, _LOWEST)
    if scores.shape[1] > k:
        allowed = allowed & (scores >= np.partition(scores, -k, axis=1)[:, -k, None])
    x, y = np.nonzero(allowed)
    order = np.lexsort((ids[y], -scores[x, y], x))
    x, y = x[order], y[order]
    first = np.arange(len(x)) - np.searchsorted(x, x) < k
    return x[first], y[first]


def _compare(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], best, schema: str) -> DataFrame:
    """Apply ``best`` to every pair of a block of anchors and a block of rows."""
    row_blocks, anchor_blocks = blocks

    def dealt(table: DataFrame, asks: bool, own: str, count: int, other: str, others: int) -> DataFrame:
        return table.withColumns({"width": F.size("embedding"), own: F.pmod(F.xxhash64("vec_id"), F.lit(count)),
                                  other: F.explode(F.sequence(F.lit(0), F.lit(others - 1))), "asks": F.lit(asks)})

    keys = ["width", "row_block", "anchor_block"]
    dealt_rows = dealt(rows, False, "row_block", row_blocks, "anchor_block", anchor_blocks)
    dealt_anchors = dealt(anchors, True, "anchor_block", anchor_blocks, "row_block", row_blocks)
    names = [part.split()[0] for part in schema.split(", ")]

    def scored(met: pa.Table) -> pa.Table:
        rows, anchors = met.filter(pc.invert(met["asks"])), met.filter(met["asks"])
        if not rows.num_rows or not anchors.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        ids, labels, vectors = _block(rows)
        a_ids, a_labels, a_vectors = _block(anchors)
        limits = dict(zip(anchors["vec_id"].to_pylist(), anchors["limits"].to_pylist(), strict=True)) \
            if "limits" in anchors.column_names else {}
        step, found = max(1, _SCORES_AT_ONCE // len(ids)), []
        for i in range(0, len(a_ids), step):
            part = slice(i, i + step)
            scores = _scores(a_vectors[part], vectors)
            same = a_labels[part, None] == labels
            for slot, (x, y) in enumerate(best(scores, same, a_ids[part], ids, limits)):
                found.append(np.stack([a_ids[part][x], np.full(len(x), slot), ids[y], scores[x, y]]))
        return pa.table(dict(zip(names, np.concatenate(found, axis=1), strict=True)))

    met = dealt_anchors.unionByName(dealt_rows, allowMissingColumns=True)
    return met.groupBy(keys).applyInArrow(scored, schema)


def _first(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """Hard negatives of every anchor and positive, best first.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` picks the anchors. Components are
    scaled by 256 and rounded down, and a row's score is its inner product with the anchor.
    Higher scores come first, ties by smaller vec_id. An anchor's positives are its first
    ``positives`` other rows of its label; for each, the first ``negatives`` rows of other labels
    within ``window`` (hundredths of the positive's score, both ends included) are returned:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null id, label or vector take no part, nor do those with a component that is
    null, not finite or beyond 2 ** 19. Of rows that repeat an id, one counts. Vectors of
    different lengths aren't compared. Windows below a negative score are empty.
    """
    checkpoint_dir(vectors.sparkSession)
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound
                         & (F.size("embedding") > 0))
    anchors = rows.where(is_anchor).select("vec_id", "embedding", "label")
    rows = rows.select("vec_id", "embedding", "label")
    spread = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(spread, math.ceil(rows.count() / ROW_BLOCK)), max(1, math.ceil(anchors.count() / ANCHOR_BLOCK))

    def same_label(scores, same, a_ids, ids, limits):
        yield _best(scores, same & (a_ids[:, None] != ids), ids, positives)

    columns = "anchor_id long, slot long, vec_id long, score long"
    nearest = _first(_compare(rows, anchors, blocks, same_label, columns), ["anchor_id"], positives)
    hundredths = F.col("score").cast("decimal(20,0)")
    nearest = nearest.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                             F.ceil(hundredths * window[0] / 100).cast("long").alias("low"),
                             F.floor(hundredths * window[1] / 100).cast("long").alias("high")).checkpoint()
    # Upper limits of the slots in descending order, and below them the lowest score of any window.
    limits = nearest.where("low <= high").groupBy("anchor_id").agg(F.concat(
        F.sort_array(F.collect_set("high"), asc=False), F.array(F.min("low") - 1)).alias("limits"))
    asking = anchors.join(limits, anchors["vec_id"] == limits["anchor_id"]).drop("anchor_id")

    def other_labels(scores, same, a_ids, ids, limits):
        cuts = np.full((len(a_ids), positives + 1), _LOWEST)
        for cut, anchor in zip(cuts, a_ids.tolist(), strict=True):
            cut[:len(limits[anchor])] = limits[anchor]
            cut[len(limits[anchor]):] = limits[anchor][-1]
        for slot in range(positives):
            inside = (scores <= cuts[:, slot, None]) & (scores > cuts[:, slot + 1, None])
            yield _best(scores, inside & ~same, ids, negatives)

    slots = _first(_compare(rows, asking, blocks, other_labels, columns), ["anchor_id", "slot"], negatives)
    # Descending scores: at most `negatives` rows for each of the anchor's slots.
    merged = slots.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id"))).alias("found"))
    within = F.filter("found", lambda f: (-f["order"] <= F.col("high")) & (-f["order"] >= F.col("low")))
    answers = nearest.join(merged, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(within, 1, negatives)).alias("at", "negative"))
    return answers.select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"),
                          F.col("negative.vec_id").alias("negative_id"), "positive_score",
                          (-F.col("negative.order")).alias("negative_score"))
