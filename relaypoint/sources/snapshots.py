"""API snapshots: one row per poll with its response body.

A poll *counts* when its status is 200 and its body is a JSON array, or a
single object taken as a one-element array.  Bare ``NaN`` counts as a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json import PARSE_ONCE, json_elements, json_kind, parse_json, parsed


def with_body_kind(snapshots: DataFrame) -> DataFrame:
    """Adds ``doc`` (the parsed body) and ``body_kind`` (its JSON kind)."""
    return parsed(snapshots, F.col("body")).withColumn("body_kind", json_kind(F.col("doc")))


def counted_polls(snapshots: DataFrame) -> DataFrame:
    """Polls with status 200 and an array or object body, with ``doc``."""
    s = with_body_kind(snapshots)
    return s.filter((F.col("status_code") == 200) & F.col("body_kind").isin("array", "object"))


def snapshot_elements(snapshots: DataFrame, keep=("poll_id",)) -> DataFrame:
    """One row per element of each counted poll: ``element_no``, ``element``.

    The elements of one body are spread over tasks by ``posexplode``; a large
    body is parsed once, by the task that holds its poll.
    """
    s = counted_polls(snapshots)
    elements = F.when(F.col("body_kind") == "array", json_elements(F.col("doc"))).otherwise(
        F.array(F.col("doc"))
    )
    return s.select(*keep, F.posexplode(elements).alias("element_no", "element")).withColumn(
        "element_no", F.col("element_no").cast("int")
    )


def first_polls(snapshots: DataFrame, max_polls: int | None) -> DataFrame:
    """Per URL, the first ``max_polls`` polls by time, ties by poll id.

    Failed polls count toward the limit, as they do for a bounded producer.
    """
    if max_polls is None:
        return snapshots
    # Rank a narrow projection (no bodies), then keep the chosen polls.
    w = Window.partitionBy("endpoint_id", "url").orderBy("requested_at", "poll_id")
    keys = snapshots.select("poll_id", "endpoint_id", "url", "requested_at")
    chosen = keys.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= max_polls).select("poll_id")
    return snapshots.join(chosen, "poll_id", "left_semi")


def json_records(spark, bodies: DataFrame, schema=None, body: str = "body", staging: str | None = None) -> DataFrame:
    """Expand JSON documents (arrays of records or lone objects) into rows.

    With a ``schema`` (DDL of one record) the expansion is a projection:
    each body is decoded as an array of records.  Without one, the bodies
    are staged as text files under ``staging`` and read with Spark's JSON
    reader, which infers one schema over all of them (fields sorted, mixed
    integer and decimal widened to double) and expands root arrays.
    """
    if schema is not None:
        # A lone object decodes as an array of one.  A body that is not exactly one JSON document gives no rows.
        valid = parse_json(F.col(body)).isNotNull()
        records = F.when(valid, F.from_json(F.col(body), f"array<struct<{schema}>>", PARSE_ONCE))
        return bodies.select(F.inline(F.filter(records, lambda r: r.isNotNull())))
    if staging is None:
        from ..session import run_dir

        staging = run_dir(spark, "json_bodies")
    bodies.select(F.regexp_replace(F.col(body), "[\\r\\n]+", " ").alias("value")).filter(
        F.col("value").isNotNull()
    ).write.text(staging)
    return spark.read.option("allowNonNumericNumbers", "true").json(staging)
