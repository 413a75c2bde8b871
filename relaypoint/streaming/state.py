"""Keyed state kept by streams: append-only change logs resolved by key.

A micro-batch appends its per-key winners to a log folder (one subfolder per
batch id, overwritten on replay), and readers resolve the latest row per key.
Writes stay proportional to the batch, a replayed batch rewrites the same
rows, and the result does not depend on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_batch(batch: DataFrame, log_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own subfolder of the log (idempotent)."""
    batch.write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")


def resolve_earliest(spark: SparkSession, log_path: str, key: str, order, columns) -> DataFrame:
    """The row with the smallest ``order`` per ``key`` over the whole log."""
    log = spark.read.parquet(log_path)
    fields = [c for c in columns if c != key]
    g = log.groupBy(key).agg(F.min_by(F.struct(*fields), F.struct(*[F.col(c) for c in order])).alias("_w"))
    return g.select(key, *[F.col(f"_w.{c}").alias(c) for c in fields])


def resolve_last_update(spark: SparkSession, log_path: str, keys, columns) -> DataFrame:
    """For update-mode aggregates: each key's row from the latest batch that emitted it."""
    log = spark.read.parquet(log_path)
    fields = [c for c in columns if c not in keys]
    g = log.groupBy(*keys).agg(F.max_by(F.struct(*fields), F.col("batch")).alias("_w"))
    return g.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in fields])
