"""Exact statistics that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys, value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``keys`` (mean of the two middle values).

    Values are first counted per distinct value, so a group never has to hold
    its rows in memory; only the (spillable) sorted distinct values of a group
    meet in one task.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value)
    ranked = (
        counts.withColumn("_hi", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    )
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.ceil((F.col("_n") + 1) / 2)
    v = F.col(value).cast("double")
    picked = ranked.select(
        *keys,
        F.when((F.col("_lo") <= k1) & (k1 <= F.col("_hi")), v).alias("_v1"),
        F.when((F.col("_lo") <= k2) & (k2 <= F.col("_hi")), v).alias("_v2"),
    )
    return picked.groupBy(*keys).agg(((F.max("_v1") + F.max("_v2")) / 2).alias(name))


def nearest_rank(column: str, q: float):
    """Nearest-rank percentile: the smallest value with share >= q at or below."""
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {column})")
