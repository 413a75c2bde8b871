"""Mix documents to target weights through a tree of domains, languages and sources.

A token budget flows down the tree by weight.  A node that cannot use its share
(its documents times the allowed epochs are fewer tokens) leaves the rest to its
siblings; only when all of them are full does the rest reach other branches.
Each leaf then takes its tokens epoch by epoch: whole passes over its documents,
and of the last pass the front part of a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.common import table
from .common import stage

# Tree levels from the root down: name and the SQL expression that gives a document's node.
LEVELS = {"domain": "if(source = 'src0', 'crawl', 'curated')", "language": "lang", "origin": "source"}
# Weight of each node among its siblings; nodes that are not listed weigh 1.
WEIGHTS = {"domain": {"crawl": 2.0, "curated": 3.0}, "language": {"en": 6.0, "de": 2.0, "fr": 2.0, "es": 2.0}}
MAX_EPOCHS = 4
# Slots into which each leaf's seeded order is cut, so that no task has to sort a whole leaf.
SLOTS = 4096
TOKENS = r"regexp_count(text, '[^ \\t-\\r]+')"


def weight_of(level: str, weights: dict[str, dict[str, float]]) -> Column:
    named = weights.get(level) or {}
    found = F.lit(1.0)
    for node, weight in named.items():
        found = F.when(F.col(level).eqNullSafe(F.lit(node)), F.lit(float(weight))).otherwise(found)
    return found


def share_out(nodes: DataFrame, parents: list[str], budget: str, weight: str, capacity: str, to: str) -> DataFrame:
    """Split each parent's ``budget`` among its nodes by weight, none above its capacity.

    The common level is the amount per unit of weight at which the budget is
    used up.  Nodes are full from the smallest capacity per weight upwards.
    """
    siblings = Window.partitionBy(*(parents or [F.lit(0)]))
    rising = siblings.orderBy("_full_at").rowsBetween(Window.unboundedPreceding, 0)
    filled = (
        nodes.withColumn("_full_at", F.col(capacity) / F.col(weight))
        .withColumn("_below", F.sum(capacity).over(rising))
        .withColumn("_above", F.sum(weight).over(siblings) - F.sum(weight).over(rising))
        .withColumn("_full", F.col("_below") + F.col("_full_at") * F.col("_above") <= F.col(budget))
        .withColumn("_left", F.col(budget) - F.coalesce(
            F.sum(F.when(F.col("_full"), F.col(capacity))).over(siblings), F.lit(0.0)))
        .withColumn("_open", F.sum(F.when(~F.col("_full"), F.col(weight))).over(siblings))
    )
    level = F.when(F.col("_full"), F.col(capacity)).otherwise(F.col("_left") * F.col(weight) / F.col("_open"))
    return filled.withColumn(to, level).drop("_full_at", "_below", "_above", "_full", "_left", "_open")


def quotas(leaves: DataFrame, levels: list[str], weights: dict, budget: float | None, max_epochs: int) -> DataFrame:
    """Tokens for each leaf.  ``leaves`` has the levels and ``available`` tokens; no budget means all of them."""
    usable = leaves.where("available > 0").withColumn("capacity", F.col("available") * F.lit(float(max_epochs)))
    for level in levels:
        usable = usable.withColumn(f"{level}_weight", weight_of(level, weights)).where(f"{level}_weight > 0")
    tree = usable.withColumn("quota", F.lit(float(budget)) if budget is not None
                             else F.sum("available").over(Window.partitionBy(F.lit(0))).cast("double"))
    for depth, level in enumerate(levels):
        path = levels[: depth + 1]
        nodes = tree.groupBy(*path).agg(
            F.sum("capacity").alias("_capacity"), F.first(f"{level}_weight").alias("_weight"),
            F.first("quota").alias("_budget"))
        shares = share_out(nodes, path[:-1], "_budget", "_weight", "_capacity", "_share").select(
            *(F.col(x).alias(f"_{x}") for x in path), "_share")
        same = [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in path]
        tree = tree.join(shares, same).withColumn("quota", F.col("_share")).select(*tree.columns)
    return tree.select(*levels, "available", "quota")


def mix(docs: DataFrame, levels: dict[str, str] = LEVELS, weights: dict = WEIGHTS, budget: float | None = None,
        max_epochs: int = MAX_EPOCHS, seed: int = 17, tokens: str = TOKENS) -> DataFrame:
    """How often each row of ``docs`` is used: ``doc_id``, the levels, ``n_tokens`` and ``epochs`` (at least 1).

    A leaf's last, partial epoch takes documents until its tokens are used up,
    the last of them whole.  Null nodes are nodes of their own.  Documents
    without words, and nodes of weight 0, are never used.  Repeated rows count
    as separate documents.
    """
    names = list(levels)
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = stage(docs.select(
        "doc_id", *(F.expr(e).alias(k) for k, e in levels.items()),
        F.coalesce(F.expr(tokens), F.lit(0)).cast("long").alias("n_tokens"), order.alias("place"),
    ).withColumn("slot", F.shiftrightunsigned("place", 52)), "mixing")
    slots = rows.groupBy(*names, "slot").agg(F.sum("n_tokens").alias("slot_tokens"))
    leaves = slots.groupBy(*names).agg(F.sum("slot_tokens").alias("available"))
    leaf = quotas(leaves, names, weights, budget, max_epochs)
    before = F.sum("slot_tokens").over(
        Window.partitionBy(*names).orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)) - F.col("slot_tokens")
    renamed = {x: f"_{x}" for x in [*names, "slot"]}
    plan = (
        slots.withColumn("before", before).withColumnsRenamed(renamed)
        .join(leaf, [F.col(f"_{x}").eqNullSafe(F.col(x)) for x in names])
        .select(*renamed.values(), "before", F.floor(F.col("quota") / F.col("available")).alias("whole"),
                (F.col("quota") % F.col("available")).alias("rest"))
    )
    in_slot = F.sum("n_tokens").over(
        Window.partitionBy(*names, "slot").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    epochs = F.col("whole") + F.when(F.col("before") + F.col("earlier") < F.col("rest"), 1).otherwise(0)
    return (
        rows.withColumn("earlier", in_slot - F.col("n_tokens"))
        .join(plan, [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in [*names, "slot"]])
        .select("doc_id", *names, "n_tokens", F.least(epochs, F.lit(max_epochs)).cast("int").alias("epochs"))
        .where("epochs > 0 and n_tokens > 0")
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix uses, once per epoch."""
    used = mix(docs, **options).groupBy("doc_id").agg(F.max("epochs").alias("_epochs"))
    return docs.join(used, "doc_id").withColumn("_epoch", F.explode(F.sequence(F.lit(1), "_epochs"))).select(*docs.columns)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epochs of every document in a mix that has as many tokens as the documents."""
    return mix(table(spark, data_dir, "documents"))
