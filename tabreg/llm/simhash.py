"""Near-duplicate documents by SimHash, compared exactly in tiles.

A fingerprint's bit is the majority of that bit over the hashes of the text's word shingles.
Equal fingerprints are reduced to one row first, so groups of copies cost nothing later. To
find fingerprints within ``radius`` bits, they are dealt into tiles by the population counts
of their four 16-bit parts. Flipping one bit moves one count by one, so two tiles whose
counts differ by more than the radius in sum hold no near pair and are never brought together;
all other tile pairs are compared in full with exclusive-or and bit counts. Tiles are cut to a
fixed size, so no task holds more than two of them, and a tile reports a spanning forest of
its links instead of all pairs. The number of comparisons still grows with the square of the
number of distinct fingerprints, at about one in eighty of all pairs.
"""

from __future__ import annotations

from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm import tables
from tabreg.llm.components import connected_components
from tabreg.session import checkpoint_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Fingerprints of one tile.
TILE = 4096
_SHINGLES_AT_ONCE = 65_536
_PARTS = 4


def text_fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - size + 1)
    votes = np.zeros(64, np.int64)
    for begin in range(0, count, _SHINGLES_AT_ONCE):
        end = min(count, begin + _SHINGLES_AT_ONCE)
        shingles = [b" ".join(words[i:i + size]) for i in range(begin, end)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", end - begin)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, size: int = SHINGLE_WORDS) -> Column:
    """Column form of ``text_fingerprint``."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t.as_py(), size) for t in texts), pa.int64())

    return prints(text)


def _join_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of a[i] and b[i]; every element points at its set's smallest one."""
    while True:
        apart = parent[a] != parent[b]
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b]))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def compare_tiles(home: np.ndarray, visiting: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest of the links between two arrays of unsigned fingerprints."""
    nodes, at = np.unique(np.concatenate([home, visiting]), return_inverse=True)
    parent = np.arange(len(nodes))
    rows = max(1, 1_000_000 // max(1, len(visiting)))
    for i in range(0, len(home), rows):
        near = np.bitwise_count(home[i:i + rows, None] ^ visiting[None, :]) <= radius
        a, b = np.nonzero(near)
        parent = _join_sets(parent, at[i + a], at[len(home) + b])
    linked = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[linked], nodes[parent[linked]]


def _moves(radius: int) -> list[int]:
    """Changes of the four counts within the radius, one of each opposite pair, as key steps."""
    base = 17 + 2 * radius
    steps = (d for d in product(range(-radius, radius + 1), repeat=_PARTS) if sum(map(abs, d)) <= radius)
    return sorted(k for d in steps if (k := sum(x * base**i for i, x in enumerate(d))) >= 0)


def near_links(prints: DataFrame, radius: int = MAX_DISTANCE, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct values in its one column ``fingerprint``.
    """
    base = 17 + 2 * radius
    reached = F.explode(F.array(*(F.col("key") + m for m in _moves(radius)))).alias("key")
    counts = sum((F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF)))
                  + radius) * base**i for i in range(_PARTS))
    keyed = prints.select("fingerprint", counts.cast("int").alias("key"))
    sizes = keyed.groupBy("key").count()
    visits = (sizes.select(reached, "count")
              .groupBy("key").agg(F.sum("count").alias("visitors")))
    # At most 17 ** 4 keys exist, whatever the number of documents, so this table is small.
    plan = F.broadcast(sizes.join(visits, "key").select(
        "key", F.ceil(F.col("count") / tile).cast("int").alias("homes"),
        F.ceil(F.col("visitors") / tile).cast("int").alias("guests")))

    def dealt(rows: DataFrame, own: str, other: str, home: bool) -> DataFrame:
        mine = F.pmod(F.hash("fingerprint"), F.col(own))
        rows = rows.join(plan, "key").select(
            "key", "fingerprint", mine.alias("own"),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("other"))
        i, j = ("own", "other") if home else ("other", "own")
        return rows.select("key", F.col(i).alias("i"), F.col(j).alias("j"), "fingerprint",
                           F.lit(home).alias("home"))

    guests = keyed.select(reached, "fingerprint")
    pairs = dealt(keyed, "homes", "guests", True).union(dealt(guests, "guests", "homes", False))

    def links(rows: pa.Table) -> pa.Table:
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        home = rows["home"].to_numpy()
        a, b = compare_tiles(values[home], values[~home], radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return pairs.groupBy("key", "i", "j").applyInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """Group of every document: doc_id, digest, fingerprint, first_id, first_digest.

    Documents belong together if a chain of fingerprints, each within ``radius`` bits of the
    next, connects them. ``first_id`` is the smallest doc_id of the group and, with
    ``first_digest`` (a hash of its text), names the one document that stands for it. Texts
    without words have fingerprint zero and are linked like any others. A null doc_id counts as
    the largest; a group without any id has a null ``first_id``. Repeated rows give repeated
    rows. Other columns of ``docs`` are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", F.xxhash64("text").alias("digest"),
                         fingerprint("text", size).alias("fingerprint")).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")
    classes = prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
    roots = connected_components(near_links(classes.select("fingerprint"), radius))
    linked = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = linked.groupBy("root").agg(F.min("first").alias("first"))
    groups = linked.select("fingerprint", "root").join(firsts, "root").select("fingerprint", "first")
    return prints.join(groups, "fingerprint").select(
        "doc_id", "digest", "fingerprint", F.col("first.doc_id").alias("first_id"),
        F.col("first.digest").alias("first_digest"))


def keep_one_per_group(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Repeated rows are copies of each other: one stays. See ``near_duplicates`` for null ids,
    empty texts and ties.
    """
    firsts = near_duplicates(docs, size, radius).where(
        F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest")))
    firsts = firsts.select(F.col("first_id"), F.col("first_digest")).distinct()
    numbered = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"))
    kept = numbered.join(firsts, F.col("id").eqNullSafe(F.col("first_id"))
                         & (F.col("digest") == F.col("first_digest")), "left_semi")
    return kept.dropDuplicates(["id", "digest"]).select("row.*")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(tables.documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("first_id").alias("component_id"))
