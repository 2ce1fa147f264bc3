"""Mixing sources to target weights under a token budget.

Sources hang in a tree: domain, language, source. The budget is handed down from the root in
proportion to the weights. No node can take more than its supply times ``most_epochs``; what one
cannot take goes to its siblings first, and only what a whole family cannot take goes to the
family's own siblings. Each source is then read in seeded epochs: whole passes while the budget
lasts, and of the last pass the prefix of its shuffled documents that fits.

A prefix is found without sorting a source: tokens are summed over 4,096 ranges of the shuffle
hash, and only the documents of the one range in which the budget ends are ordered.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.llm import tables
from tabreg.llm.tokens import token_lengths
from tabreg.session import checkpoint_dir

LEVELS = ("domain", "lang", "source")
MOST_EPOCHS = 4
SEED = 17
#: Leaves of the source tree that are sent to every task, at most; more are joined by shuffle.
MOST_SENT = 50_000

#: Sources that are bulk crawls; all others are curated.
BULK_SOURCES = ("src0",)
#: Relative weight among siblings, by path from the root. Others weigh 1.
WEIGHTS = {"bulk": 1.0, "curated": 3.0, "bulk/en": 6.0, "curated/en": 4.0}


def default_domain(source: Column) -> Column:
    return F.when(source.isin(*BULK_SOURCES), "bulk").otherwise("curated")


def _share_out(nodes: DataFrame, parent: list[str], name: str) -> DataFrame:
    """Split each parent's ``budget`` among its nodes by weight, none above its capacity.

    Nodes that fill up first are those with the least capacity for their weight, so one pass in
    that order tells who fills up; the others share the rest.
    """
    family = Window.partitionBy(*parent)
    fill = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
    order = family.orderBy("fill", name)
    nodes = nodes.withColumn("fill", fill)
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    full = F.when(F.col("weight") > 0, F.col("fill") * after <= F.col("budget") - before).otherwise(False)
    nodes = nodes.withColumn("full", full)
    spent = F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0)).over(family)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
    share = F.when(F.col("full"), F.col("capacity")).when(
        F.col("weight") > 0, (F.col("budget") - spent) * F.col("weight") / open_weight).otherwise(0)
    return nodes.withColumn("budget", share.cast("double")).drop("fill", "full")


def leaf_budgets(leaves: DataFrame, budget: int, weights: Mapping[str, float], most_epochs: int) -> DataFrame:
    """Tokens to take from each leaf: the ``LEVELS``, supply and budget.

    ``leaves`` has the ``LEVELS`` and the supply in tokens.
    """
    table = F.create_map(*(F.lit(x) for item in weights.items() for x in item)) if weights else None
    found = None
    for depth, name in enumerate(LEVELS):
        parent, path = list(LEVELS[:depth]), list(LEVELS[:depth + 1])
        nodes = leaves.groupBy(*path).agg((F.sum("supply") * most_epochs).cast("double").alias("capacity"))
        weight = F.coalesce(table[F.concat_ws("/", *path)], F.lit(1.0)) if weights else F.lit(1.0)
        nodes = nodes.withColumn("weight", weight)
        nodes = nodes.join(found, parent) if parent else nodes.withColumn("budget", F.lit(float(budget)))
        found = _share_out(nodes, parent or [F.lit(0)], name).select(*path, "budget")
    return leaves.join(found, list(LEVELS)).select(*LEVELS, "supply", F.round("budget").cast("long").alias("budget"))


def _small(table: DataFrame) -> DataFrame:
    """Marked for broadcast if it has at most ``MOST_SENT`` rows, as it is otherwise."""
    return F.broadcast(table) if table.count() <= MOST_SENT else table


def _prefix_ends(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Largest shuffle value that still fits each leaf's last, partial epoch."""
    leaf = list(LEVELS)
    rows = rows.join(plan, leaf).where("rest > 0").withColumn("at", _shuffled(F.col("epochs"), F.col("key")))
    rows = rows.withColumn("range", F.shiftright("at", 52))
    before = Window.partitionBy(*leaf).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(*leaf, "range", "rest").agg(F.sum("tokens").alias("tokens")).withColumn(
        "before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    last = ranges.where("before <= rest and before + tokens > rest").select(*leaf, "range", "before")
    # Rows with one shuffle value are copies of each other and stand or fall together.
    inside = rows.join(last, [*leaf, "range"]).groupBy(*leaf, "at", "rest", "before").agg(F.sum("tokens").alias("tokens"))
    upto = Window.partitionBy(*leaf).orderBy("at")
    fits = inside.withColumn("upto", F.col("before") + F.sum("tokens").over(upto)).where("upto <= rest")
    ends = fits.groupBy(*leaf).agg(F.max("at").alias("end"))
    # If nothing of that range fits, the prefix ends right before it; without one, all fits.
    start = last.select(*leaf, (F.shiftleft("range", 52) - 1).alias("start"), (F.col("range") == -2048).alias("first"))
    return plan.join(start, leaf, "left").join(ends, leaf, "left").select(
        *leaf, "epochs", F.when(F.col("rest") <= 0, None).when(F.col("end").isNotNull(), F.col("end"))
        .when(F.col("first"), None).otherwise(F.coalesce("start", F.lit(2**63 - 1))).alias("end"))


def _shuffled(epoch: Column, key: Column) -> Column:
    return F.xxhash64(F.lit(SEED), epoch, key)


def mix_sources(docs: DataFrame, budget: int | None = None, weights: Mapping[str, float] = WEIGHTS,
                most_epochs: int = MOST_EPOCHS, domain: Column | None = None, tokens: Column | None = None) -> DataFrame:
    """The documents of the mixture with all their columns, once for each epoch that takes them,
    and an ``epoch`` column, from 0 (it replaces a column of that name).

    ``budget`` counts tokens and defaults to the corpus's own size. ``tokens`` gives a
    document's size, by default its words; ``domain`` its place at the top of the tree. A null
    language or source counts as ``unknown``. Documents without tokens cost nothing and come
    with every pass that reaches them. Repeated rows are taken or left together. An empty table
    gives an empty mixture, and so does a budget of zero.
    """
    checkpoint_dir(docs.sparkSession)
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    source = F.coalesce("source", F.lit("unknown"))
    leaf = [(default_domain(source) if domain is None else domain).alias("domain"),
            F.coalesce("lang", F.lit("unknown")).alias("lang"), source.alias("source")]
    key = F.xxhash64("doc_id", "text").alias("key")
    rows = docs.select(*leaf, key, (words if tokens is None else tokens).cast("long").alias("tokens")).checkpoint()
    leaves = rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("supply"))
    if budget is None:
        budget = rows.agg(F.sum("tokens")).first()[0] or 0
    plan = leaf_budgets(leaves, budget, weights, most_epochs)
    supply = F.greatest("supply", F.lit(1))
    plan = plan.select(*LEVELS, F.floor(F.col("budget") / supply).cast("int").alias("epochs"),
                       (F.col("budget") % supply).alias("rest")).checkpoint()
    plan = _small(plan)
    ends = _small(_prefix_ends(rows, plan).select(F.struct(*LEVELS).alias("leaf"), "epochs", "end").checkpoint())
    taken = docs.select(F.struct("*").alias("row"), F.struct(*leaf).alias("leaf"), key).join(ends, "leaf")
    passes = F.col("epochs") + F.when(_shuffled(F.col("epochs"), F.col("key")) <= F.col("end"), 1).otherwise(0)
    taken = taken.withColumn("passes", passes).where("passes > 0")
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name != "epoch"]
    return taken.select(*kept, F.explode(F.sequence(F.lit(0), F.col("passes") - 1)).alias("epoch"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents, and in which epochs, make up the training mixture."""
    mixed = mix_sources(tables.documents(spark, folder), tokens=token_lengths("text"))
    return mixed.select("doc_id", "lang", "source", "epoch")
