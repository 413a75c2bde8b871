"""Landing sinks: checkpointed CSV folders, tables and columnar files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources.files import LOSSLESS_CSV_WRITING


def _trigger(writer, trigger):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    if trigger == "default":
        return writer
    return writer.trigger(processingTime=trigger)


def csv_stream_sink(stream: DataFrame, path: str, checkpoint: str, trigger="availableNow",
                    lossless: bool = True, query_name: str | None = None,
                    files_per_batch: int | None = None) -> StreamingQuery:
    """Append each micro-batch as headerless, unpartitioned CSV.

    The file sink writes a commit log beside the files, so readers that honour
    it see each batch exactly once; a restart resumes after the committed
    offsets.  ``files_per_batch`` coalesces each batch to that many files to
    keep small files in check.
    """
    out = stream.coalesce(files_per_batch) if files_per_batch else stream
    w = out.writeStream.format("csv").option("header", "false").option("checkpointLocation", checkpoint)
    if lossless:
        w = w.options(**LOSSLESS_CSV_WRITING)
    if query_name:
        w = w.queryName(query_name)
    return _trigger(w, trigger).start(path)


def parquet_stream_sink(stream: DataFrame, path: str, checkpoint: str, partition_by=(),
                        trigger="availableNow", files_per_batch: int | None = None) -> StreamingQuery:
    """Append each micro-batch as columnar files, optionally partitioned."""
    out = stream.coalesce(files_per_batch) if files_per_batch else stream
    w = out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _trigger(w, trigger).start(path)


def table_stream_sink(stream: DataFrame, table: str, checkpoint: str, trigger="availableNow") -> StreamingQuery:
    """Append a stream to a catalog table, creating it if absent."""
    w = stream.writeStream.option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).toTable(table)


def foreach_batch_sink(stream: DataFrame, fn, checkpoint: str, trigger="availableNow") -> StreamingQuery:
    """Run ``fn(batch_df, batch_id)`` for every micro-batch under a checkpoint."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn)
    return _trigger(w, trigger).start()


def insert_overwrite(spark: SparkSession, table: str, source: DataFrame) -> None:
    """Replace a table's rows with ``source``, by column name, casting explicitly."""
    target = spark.table(table)
    cols = [source[f"`{f.name}`"].cast(f.dataType).alias(f.name) for f in target.schema.fields]
    source.select(*cols).write.insertInto(table, overwrite=True)


def save_as_table(df: DataFrame, table: str, location: str) -> None:
    """Create or replace a table, schema included.

    ``location`` is a new folder for this version's files, so that queries
    already reading the version before it can finish.
    """
    df.write.mode("overwrite").option("path", location).saveAsTable(table)
