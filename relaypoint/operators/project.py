"""Projections and previews, for batch and streaming DataFrames alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def project(df: DataFrame, columns) -> DataFrame:
    """Keep and order the named columns; an absent column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Promote every field of a struct column, in schema order."""
    return df.select(f"`{column}`.*")


def select_nested(df: DataFrame, paths: dict) -> DataFrame:
    """Pick struct fields one by one: ``{alias: "struct.field"}``."""
    out = []
    for alias, path in paths.items():
        head, *rest = path.split(".")
        c = F.col(f"`{head}`")
        for part in rest:
            c = c.getField(part)
        out.append(c.alias(alias))
    return df.select(*out)


def preview(spark: SparkSession, df: DataFrame, n: int = 10, checkpoint: str | None = None) -> DataFrame:
    """The first ``n`` rows in no defined order.

    A stream is previewed by its own ``availableNow`` query into a memory
    table, so the streams that land data keep running.
    """
    if not df.isStreaming:
        return df.limit(n)
    from ..session import run_dir, unique_name
    from ..streaming.runner import await_all

    name = unique_name("preview")
    w = df.limit(n).writeStream.format("memory").queryName(name)
    w = w.option("checkpointLocation", checkpoint or run_dir(spark, name))
    await_all(w.trigger(availableNow=True).start())
    return spark.table(name)
