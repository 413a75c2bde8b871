"""Topic bindings.

A topic is read either through Spark's Kafka connector or from a columnar
folder (or file) of messages with the Kafka source's columns: ``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``.  The folder binding is read by the file stream source, so
checkpoints, restarts and ``availableNow`` behave as for any file stream.
"""

from __future__ import annotations

import glob as _glob
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import MESSAGE_SCHEMA
from ..session import is_local_path, local_path


def _stream_path(path: str) -> str:
    """The file stream source lists folders; a single file is given as a glob."""
    if any(ch in path for ch in "*?[") or not is_local_path(path):
        return path
    p = local_path(path)
    if os.path.isfile(p):
        head, tail = os.path.split(path.rstrip("/"))
        return f"{head}/{tail[:-1]}[{tail[-1]}]"
    return path


@dataclass
class Topics:
    """Where topics live.

    ``path``: a columnar folder or file of messages.  ``kafka``: options for
    Spark's Kafka connector (``kafka.bootstrap.servers`` and friends).
    """

    path: str | None = None
    kafka: dict = field(default_factory=dict)
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None

    def _kafka_reader(self, reader, topics, starting):
        r = reader.format("kafka").options(**self.kafka)
        r = r.option("subscribe", ",".join(topics)) if topics else r.option("subscribePattern", ".*")
        return r.option("startingOffsets", starting)

    def read(self, spark: SparkSession, topics=None) -> DataFrame:
        """All messages of the topics as a batch DataFrame."""
        if self.kafka:
            r = self._kafka_reader(spark.read, topics, "earliest")
            return r.load()
        df = spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)
        df = df.filter(F.col("topic").isin(list(topics))) if topics else df
        return df

    def stream(self, spark: SparkSession, topics=None, starting: str = "earliest") -> DataFrame:
        """The topics as a streaming DataFrame, from the earliest offset.

        On restart the checkpoint decides where reading resumes; ``starting``
        applies only to a new checkpoint.
        """
        if self.kafka:
            r = self._kafka_reader(spark.readStream, topics, starting)
            if self.max_offsets_per_trigger:
                r = r.option("maxOffsetsPerTrigger", self.max_offsets_per_trigger)
            return r.load()
        r = spark.readStream.schema(MESSAGE_SCHEMA)
        if self.max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", self.max_files_per_trigger)
        df = r.parquet(_stream_path(self.path))
        df = df.filter(F.col("topic").isin(list(topics))) if topics else df
        return df

    def append(self, messages: DataFrame) -> None:
        """Batch-append messages (``topic``, ``key``, ``value`` and extras)."""
        cols = messages.columns
        if self.kafka:
            keep = [c for c in ("topic", "key", "value", "partition", "headers") if c in cols]
            messages.select(*keep).write.format("kafka").options(**self.kafka).save()
            return
        out = messages
        for c in ("key", "value"):
            if c in cols:
                out = out.withColumn(c, F.col(c).cast("binary"))
        if "timestamp" not in cols:
            out = out.withColumn("timestamp", F.current_timestamp())
        out.write.mode("append").parquet(self.path)

    def read_published(self, spark: SparkSession) -> DataFrame:
        """Messages appended to a folder binding, extras included."""
        return spark.read.parquet(self.path)


def topic_files(path: str):
    """Local files of a folder binding (for tests and tools)."""
    return sorted(_glob.glob(os.path.join(local_path(path), "*.parquet")))
