"""Connected components of an edge table, by alternating star contractions.

Each round points every node at the smallest node it can see, first through its larger
neighbours and then through its smaller ones, until every component is a star around its
smallest node. Rounds grow with the logarithm of a component's size. Minima are aggregated
before the shuffle, so a node with very many neighbours is no burden, and each round is
checkpointed to the shared folder, which survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.session import checkpoint_dir


def _through_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("parent", "node")).toDF("x", "y")
    least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
    return both.where("y > x").join(least, "x").select(F.col("y").alias("node"), F.col("m").alias("parent"))


def _through_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("parent").alias("m"))
    moved = edges.join(least, "node").where("parent > m").select(F.col("parent").alias("node"), "m")
    return moved.union(least).toDF("node", "parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an edge, root being the smallest node it is linked to.

    ``edges`` has two columns of one orderable type, in any direction, repeats allowed. Rows
    with a null and loops are ignored. Roots themselves have no row.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    stars = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
    stars = stars.distinct().checkpoint()
    state = None
    while True:
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            return stars.toDF("node", "root")
        state = seen
        stars = _through_smaller(_through_larger(stars).distinct()).distinct().checkpoint()
