"""Near-duplicate embeddings by random-hyperplane hashing, exact cosines and components.

Each of several tables gives a vector one bit per random hyperplane: the side it lies on.
Vectors with equal bits in a table share a bucket, and all pairs of a bucket are compared by
their exact cosine. The number of bits follows the number of vectors, so buckets keep their
size, and the number of tables follows from the wanted recall at the threshold itself; nearer
pairs are found more surely still.

Groups of thousands of near copies would make their buckets quadratic. Vectors within half
the threshold's angle of a common centre are all linked to each other, so such a *ball* is
counted without comparing its members; they only meet vectors outside it. Centres are the
mean directions of the fullest cells of a finer hash, at most ``MOST_BALLS`` of them.

Buckets are cut into tiles of a fixed size, and a tile reports link counts and a spanning
forest, never the pairs. A pair that meets in several tables counts in the first of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm import tables
from tabreg.llm.components import connected_components
from tabreg.llm.simhash import _join_sets
from tabreg.session import checkpoint_dir

MIN_COSINE = 0.95
#: Least share of the pairs right at the threshold that some table brings together.
RECALL = 0.999
#: Vectors of one side of a comparison.
TILE = 4096
#: Cells holding at least one in this many of all vectors give a centre, so there are no more.
MOST_BALLS = 2000
_LEAST_CELL = 64
_CELL_BITS = 24
_SEED = 11


def plan_tables(vectors: int, cosine: float = MIN_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Bits of a signature and number of tables for so many vectors."""
    bits = max(4, math.ceil(math.log2(max(1, 2 * vectors / TILE))))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of unit length in double precision; all vectors have one number of components."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _by_width(batch: pa.RecordBatch, column: str) -> list[tuple[int, np.ndarray]]:
    """(components, positions) of the vectors of each width."""
    widths = pc.list_value_length(batch[column]).to_numpy(zero_copy_only=False)
    return [(int(w), np.flatnonzero(widths == w)) for w in np.unique(widths)]


def _signed(vectors: DataFrame, bits: int, count: int) -> DataFrame:
    """Add the signatures of all tables and the cell of the finer hash."""
    weights = 1 << np.arange(max(bits, _CELL_BITS), dtype=np.int64)

    def sign(batches):
        for batch in batches:
            signatures = np.zeros((len(batch), count), np.int32)
            cells = np.zeros(len(batch), np.int32)
            for width, at in _by_width(batch, "embedding"):
                planes = np.random.default_rng([_SEED, width]).standard_normal((width, count * bits + _CELL_BITS))
                sides = unit_vectors(batch["embedding"].take(pa.array(at))) @ planes > 0
                signatures[at] = sides[:, _CELL_BITS:].reshape(len(at), count, bits) @ weights[:bits]
                cells[at] = sides[:, :_CELL_BITS] @ weights[:_CELL_BITS]
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * count)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, signatures.ravel()), pa.array(cells)],
                [*batch.schema.names, "signatures", "cell"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(sign, f"{kinds}, signatures array<int>, cell int")


def _with_balls(signed: DataFrame, total: int, cosine: float) -> DataFrame:
    """Add the number of the ball that holds a vector, -1 for none."""
    width = F.size("embedding").alias("width")
    full = signed.groupBy(width, "cell").count().where(F.col("count") > max(_LEAST_CELL, total / MOST_BALLS))
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))
    scaled = F.transform("embedding", lambda x: x.cast("double") / F.col("largest"))
    members = (signed.select(width, "cell", "embedding", largest.alias("largest"))
               .join(F.broadcast(full), ["width", "cell"]))
    means = members.groupBy("width", "cell", "count").agg(Summarizer.mean(array_to_vector(scaled)).alias("mean"))
    found = means.select("width", "cell", "count", vector_to_array("mean").alias("mean")).collect()
    found = [r for r in sorted(found, key=lambda r: (-r["count"], r["width"], r["cell"])) if any(r["mean"])]
    if not found:
        return signed.withColumn("ball", F.lit(-1))
    reach = math.cos(math.acos(cosine) / 2) + 1e-9
    centres = {w: (np.flatnonzero([r["width"] == w for r in found]),
                   np.array([r["mean"] for r in found if r["width"] == w])) for w in {r["width"] for r in found}}

    def assign(batches):
        for batch in batches:
            ball = np.full(len(batch), -1, np.int32)
            for w, at in _by_width(batch, "embedding"):
                if w in centres:
                    numbers, means = centres[w]
                    means = means / np.linalg.norm(means, axis=1, keepdims=True)
                    inside = unit_vectors(batch["embedding"].take(pa.array(at))) @ means.T >= reach
                    ball[at] = np.where(inside.any(1), numbers[inside.argmax(1)], -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ball)], [*batch.schema.names, "ball"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in signed.schema)
    return signed.mapInArrow(assign, f"{kinds}, ball int")


def _tiles(rows: DataFrame) -> DataFrame:
    """Deal the vectors of each bucket out to tile pairs: own tile, and the pair (i, j) it joins.

    A bucket's tiles are numbered through: first those of vectors without a large ball, then
    those of each large ball. Tiles of one ball never meet.
    """
    bucket = ["width", "table", "signature"]
    placed = rows.select("row", "embedding", "signatures", "ball", F.size("embedding").alias("width"),
                         F.posexplode("signatures").alias("table", "signature"))
    parts = placed.groupBy(*bucket, "ball").count().withColumn(
        "part", F.when(F.col("count") > TILE, F.col("ball")).otherwise(-1))
    parts = parts.groupBy(*bucket, "part").agg(F.sum("count").alias("count"))
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    # A bucket has at most one part for each ball and one for the rest.
    plans = parts.groupBy(*bucket).agg(F.sum("count").alias("total"),
                                       F.sort_array(F.collect_list(F.struct("part", tiles.alias("tiles")))).alias("parts"))
    plans = plans.where(f"total > {TILE}").select(*bucket, "parts")
    joined = placed.join(plans, bucket, "left")
    own_part = F.when(F.exists("parts", lambda p: p["part"] == F.col("ball")), F.col("ball")).otherwise(-1)

    def tiles_of(kept):
        return F.aggregate(F.filter("parts", kept), F.lit(0), lambda n, p: n + p["tiles"])

    joined = joined.withColumn("part", own_part).withColumns({
        "begin": F.coalesce(tiles_of(lambda p: p["part"] < F.col("part")), F.lit(0)),
        "own": F.coalesce(tiles_of(lambda p: p["part"] == F.col("part")), F.lit(1)),
        "all": F.coalesce(tiles_of(lambda p: F.lit(True)), F.lit(1))})
    tile = F.col("begin") + F.pmod(F.xxhash64("row"), F.col("own")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("all") - 1), lambda t: (F.col("part") < 0) | (t < F.col("begin"))
                      | (t >= F.col("begin") + F.col("own")))
    dealt = joined.withColumn("tile", tile).withColumn("other", F.explode(others))
    return dealt.select(*bucket, F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "tile",
                        "row", "embedding", "signatures", "ball")


def _tile_links(rows: pa.Table, cosine: float) -> pa.Table:
    """Per vector of a tile pair: links first met in this table, and another vector it is joined to."""
    table, first = rows["table"][0].as_py(), rows["i"][0].as_py()
    row, ball = rows["row"].to_numpy(), rows["ball"].to_numpy()
    unit = unit_vectors(rows["embedding"])
    signatures = rows["signatures"].combine_chunks().flatten().to_numpy().reshape(len(row), -1)[:, :table]
    home = np.flatnonzero(rows["tile"].to_numpy() == first)
    alone = first == rows["j"][0].as_py()
    guests = home if alone else np.setdiff1d(np.arange(len(row)), home)
    links, parent = np.zeros(len(row), np.int64), np.arange(len(row))
    step = max(1, 1_000_000 // max(1, len(guests)))
    for begin in range(0, len(home), step):
        x, y = np.nonzero(unit[home[begin:begin + step]] @ unit[guests].T >= cosine)
        x, y = home[begin + x], guests[y]
        apart = (x != y) & ((ball[x] != ball[y]) | (ball[x] < 0))
        x, y = x[apart], y[apart]
        parent = _join_sets(parent, x, y)
        new = ~(signatures[x] == signatures[y]).any(1)
        links += np.bincount(x[new], minlength=len(row))
        if not alone:
            links += np.bincount(y[new], minlength=len(row))
    told = np.flatnonzero((links > 0) | (parent != np.arange(len(row))))
    return pa.table({"row": row[told], "links": links[told], "other": row[parent[told]]})


def link_vectors(vectors: DataFrame, cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """Links and group of every vector: vec_id, n_links, component_id.

    ``vectors`` has vec_id and embedding; other columns are ignored. Two vectors are linked if
    their cosine is at least ``cosine`` (from 0 up to below 1), and belong to one group if a chain of links joins
    them; ``component_id`` is the group's smallest vec_id. Vectors that are null, empty or zero
    or that hold null or non-finite components are linked to nothing, nor are vectors of
    different lengths. Each input row gives one row: repeated rows are linked like any other
    vectors, and a null vec_id is no group's smallest unless it has no other.
    """
    checkpoint_dir(vectors.sparkSession)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(usable & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id",
                          F.when(usable, F.col("embedding")).alias("embedding")).checkpoint()
    compared = rows.where("embedding is not null")
    total = compared.count()
    bits, count = plan_tables(total, cosine, recall)
    signed = _signed(compared.select("row", "embedding"), bits, count).checkpoint()
    balls = _with_balls(signed, total, cosine)

    met = _tiles(balls).groupBy("width", "table", "signature", "i", "j").applyInArrow(
        lambda rows: _tile_links(rows, cosine), "row long, links long, other long").checkpoint()
    members = balls.where("ball >= 0").select("row", "ball")
    # There are at most MOST_BALLS balls.
    sizes = F.broadcast(members.groupBy("ball").agg(F.min("row").alias("other"), (F.count("*") - 1).alias("links")))
    inside = members.join(sizes, "ball").select("row", "links", "other").checkpoint()

    links = met.union(inside)
    counts = links.groupBy("row").agg(F.sum("links").alias("n_links"))
    roots = connected_components(links.select("row", "other")).toDF("row", "root")
    grouped = rows.select("row", "vec_id").join(counts, "row", "left").join(roots, "row", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "row").alias("root"))
    firsts = grouped.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return grouped.join(firsts, "root").select("vec_id", "n_links", "component_id")


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near duplicates and group of every embedding, and whether it stands for its group."""
    return link_vectors(tables.embeddings(spark, folder)).withColumn("kept", F.expr("vec_id <=> component_id"))
