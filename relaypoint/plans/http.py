"""Fetch and poll the configured endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.http import http_fetch, http_poll
from .common import table


def endpoint_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    e = table(spark, data_dir, "endpoints")
    return e.select("endpoint_id", F.col("base_url").alias("url"), "topic", "publish_mode")


def http_fetch_endpoints(spark: SparkSession, data_dir: str, timeout: float = 5.0) -> DataFrame:
    """Fetch each endpoint URL once on the executors; bodies come back as text."""
    return http_fetch(endpoint_urls(spark, data_dir), timeout=timeout, retries=1)


def http_poll_stream(spark: SparkSession, data_dir: str, interval_seconds: float = 1.0, max_polls: int = 2,
                     timeout: float = 5.0) -> DataFrame:
    """Poll every endpoint ``max_polls`` times, one whole snapshot per poll, and
    return all snapshots with their poll number."""
    base = run_dir(spark, "http_polls")

    def keep(snapshot: DataFrame, poll_no: int) -> None:
        snapshot.write.mode("overwrite").parquet(f"{base}/snapshots/poll={poll_no}")

    http_poll(spark, endpoint_urls(spark, data_dir), keep, interval_seconds, max_polls,
              checkpoint=f"{base}/checkpoint", timeout=timeout)
    return spark.read.parquet(f"{base}/snapshots")
