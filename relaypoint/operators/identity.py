"""Connected components over shared attributes, without emitting pairs.

Each ID belongs to groups (one per shared email, one per shared name and date
of birth).  Every round, each component hooks onto the smallest component that
it shares a group with, and follows those hooks to their end: a chain of any
length becomes one component in a single round.  Components then stand in for
their members, so the memberships shrink from round to round.  It ends when
every group lies in one component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import staged


def ends_of(hooks: DataFrame) -> DataFrame:
    """Follow ``_label`` to ``_to`` until it leads no further; each step doubles the distance covered."""
    while True:
        onward = hooks.select(F.col("_label").alias("_to"), F.col("_to").alias("_next"))
        steps = staged(hooks.join(onward, "_to").select("_label", "_to", "_next"), "hooks")
        hooks = steps.select("_label", F.col("_next").alias("_to"))
        if steps.filter("_next < _to").isEmpty():
            return hooks


def connected_components(memberships: DataFrame, nodes: DataFrame, node: str = "ID",
                         group: str = "group_key") -> DataFrame:
    """``(node, cluster_id)``: the smallest node of each component.

    ``memberships`` has one row per node and group it belongs to; ``nodes``
    lists every node, including those in no group.
    """
    shared = staged(memberships.select(F.col(node).alias("_label"), F.col(group).alias("_group")).distinct(), "groups")
    labels = nodes.select(node).distinct().withColumn("_label", F.col(node))
    while True:
        split = shared.groupBy("_group").agg(F.min("_label").alias("_low"), F.max("_label").alias("_high")).filter(
            "_low < _high")
        hooks = staged(shared.join(split, "_group").groupBy("_label").agg(F.min("_low").alias("_to")), "hooks")
        if hooks.isEmpty():
            return labels.select(node, F.col("_label").alias("cluster_id"))
        hooks = ends_of(hooks)
        labels = staged(
            labels.join(hooks, "_label", "left").select(node, F.coalesce("_to", "_label").alias("_label")), "labels")
        shared = staged(shared.join(hooks, "_label").select(F.col("_to").alias("_label"), "_group").distinct(), "groups")


def linked_components(links: DataFrame, nodes: DataFrame, node: str, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, cluster_id)`` for links ``(a, b)`` between nodes: all that link to one ``b`` share its group."""
    memberships = links.select(F.col(a).alias(node), F.col(b).alias("_hub")).unionByName(
        links.select(F.col(b).alias(node), F.col(b).alias("_hub"))
    )
    return connected_components(memberships, nodes, node, "_hub")
