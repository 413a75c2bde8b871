"""Shared helpers for plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.topic import Topics


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def recorded_topics(data_dir: str) -> Topics:
    """The recorded topics of ``data_dir`` as a topic binding."""
    return Topics(path=f"{data_dir.rstrip('/')}/topic_messages.parquet")
