"""Streaming jobs over the topics: windows, sessions, state and partitioned landing.

Each job keeps its checkpoint and output under ``base``.  Running it again with
the same ``base`` goes on after the last committed batch; without one, it starts
afresh in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import utc_date
from ..functions.json import decode_json_typed
from ..operators.keyed_table import newest
from ..operators.offsets import sessionize
from ..schemas import HEALTH_TYPES
from ..session import apply_json_settings, run_dir
from ..sinks.landing import foreach_batch_sink, parquet_stream_sink
from ..sources.topic import Topics
from ..streaming.runner import await_all
from ..streaming.state import append_batch, resolve_earliest, resolve_last_update
from .common import recorded_topics, table
from .topics import HEALTH_ORDER, HEALTH_TOPICS, health_state_table, health_updates, latest_health_state, source_labels


def windowed_counts(stream: DataFrame, minutes: int = 5) -> DataFrame:
    """Messages and payload bytes per topic and event-time window."""
    w = F.window("timestamp", f"{minutes} minutes")
    g = stream.groupBy("topic", w.alias("w")).agg(
        F.count("*").alias("messages"), F.sum(F.coalesce(F.length("value"), F.lit(0))).alias("value_bytes")
    )
    return g.select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages",
                    F.col("value_bytes").cast("bigint"))


def stream_windowed_message_counts(spark: SparkSession, data_dir: str, topics: Topics | None = None, base: str | None = None,
                                   trigger="availableNow") -> DataFrame:
    """Five-minute window counts per topic, late messages included.

    The aggregation runs in update mode: window state lives in the checkpoint,
    and each micro-batch emits the windows it changed to a log, from which the
    latest count per window is read.
    """
    base = base or run_dir(spark, "windowed_counts")
    topics = topics or recorded_topics(data_dir)
    counts = windowed_counts(topics.stream(spark))
    log = f"{base}/log"
    q = counts.writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint").foreachBatch(
        lambda df, bid: append_batch(df, log, bid)
    )
    q = q.trigger(availableNow=True) if trigger == "availableNow" else q.trigger(processingTime=trigger)
    await_all(q.start())
    return resolve_last_update(spark, log, ["topic", "window_start"], ["topic", "window_start", "window_end", "messages", "value_bytes"])


def stream_watermarked_counts(spark: SparkSession, data_dir: str, topics: Topics | None = None, base: str | None = None,
                              watermark: str = "10 minutes") -> DataFrame:
    """Five-minute window counts that close after a watermark; later messages are dropped.

    Append mode emits each window once, when the watermark passes its end.
    """
    base = base or run_dir(spark, "watermarked_counts")
    topics = topics or recorded_topics(data_dir)
    counts = windowed_counts(topics.stream(spark).withWatermark("timestamp", watermark))
    q = counts.writeStream.outputMode("append").format("parquet").option("checkpointLocation", f"{base}/checkpoint")
    await_all(q.trigger(availableNow=True).start(f"{base}/data"))
    return spark.read.parquet(f"{base}/data")


def stream_first_seen_ids(spark: SparkSession, data_dir: str, topics: Topics | None = None, base: str | None = None) -> DataFrame:
    """Each patient ID once, at its earliest message on the health topics.

    A streaming aggregation keeps the earliest message per ID in checkpointed
    state; updates go to a keyed log, so a restart never emits an ID twice.
    """
    apply_json_settings(spark)
    base = base or run_dir(spark, "first_seen")
    topics = topics or recorded_topics(data_dir)
    s = topics.stream(spark, HEALTH_TOPICS)
    d = s.select("topic", "partition", "offset", "timestamp",
                 decode_json_typed(F.col("value").cast("string"), {"ID": "bigint"})["ID"].alias("ID"))
    d = d.filter(F.col("ID").isNotNull())
    first = d.groupBy("ID").agg(F.min(F.struct("timestamp", "topic", "partition", "offset")).alias("f"))
    out = first.select("ID", F.col("f.timestamp").alias("first_seen"), F.col("f.topic").alias("topic"),
                       F.col("f.partition").alias("partition"), F.col("f.offset").alias("offset"))
    log = f"{base}/log"
    q = out.writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint").foreachBatch(
        lambda df, bid: append_batch(df, log, bid)
    ).trigger(availableNow=True)
    await_all(q.start())
    return resolve_earliest(spark, log, "ID", ["first_seen", "topic", "partition", "offset"],
                            ["ID", "first_seen", "topic", "partition", "offset"])


def sessions(events: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Activity sessions per key: runs of timestamps closer than ``gap_seconds``.

    Split by day blocks, so a key holding a large share of the messages is
    spread over many tasks.
    """
    return sessionize(events, "key_text", "timestamp", gap_seconds)


def stream_session_activity(spark: SparkSession, data_dir: str, topics: Topics | None = None, base: str | None = None) -> DataFrame:
    """Sessions of each key's messages on vitals-minutely, split by 30 minutes of silence.

    The stream lands (key, timestamp) under a checkpoint; sessions are then cut
    over everything landed, so late messages merge sessions exactly as their
    timestamps say.
    """
    base = base or run_dir(spark, "sessions")
    topics = topics or recorded_topics(data_dir)
    s = topics.stream(spark, ["vitals-minutely"]).filter(F.col("key").isNotNull())
    events = s.select(F.col("key").cast("string").alias("key_text"), "timestamp")
    await_all(parquet_stream_sink(events, f"{base}/events", f"{base}/checkpoint"))
    return sessions(spark.read.parquet(f"{base}/events"))


def stream_upsert_health_state(spark: SparkSession, data_dir: str, topics: Topics | None = None, base: str | None = None) -> DataFrame:
    """Latest record per patient, merged from the health topics one micro-batch at a time.

    Each batch rewrites the buckets of the keyed table that its patients are
    in.  An older message never replaces a newer one, and a replayed batch
    changes nothing.
    """
    apply_json_settings(spark)
    base = base or run_dir(spark, "health_state_stream")
    topics = topics or recorded_topics(data_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        health_state_table(batch.sparkSession, base).merge(latest_health_state(health_updates(batch)), newest(HEALTH_ORDER))

    await_all(foreach_batch_sink(topics.stream(spark, HEALTH_TOPICS), merge, f"{base}/checkpoint"))
    return health_state_table(spark, base).read()


def stream_enrich_with_source_label(spark: SparkSession, data_dir: str, topics: Topics | None = None, base: str | None = None) -> DataFrame:
    """Each vitals message joined to the source's diabetes label by patient ID.

    A stream-static left join: unmatched messages keep a null label.  The
    label table has one row per patient; Spark broadcasts it only when its
    measured size is under the broadcast threshold.
    """
    apply_json_settings(spark)
    base = base or run_dir(spark, "enriched")
    topics = topics or recorded_topics(data_dir)
    labels = source_labels(table(spark, data_dir, "health_records"))
    s = topics.stream(spark, ["vitals-minutely"])
    d = s.select("partition", "offset",
                 decode_json_typed(F.col("value").cast("string"), {"ID": "bigint"})["ID"].alias("ID"))
    out = d.join(labels, "ID", "left").select("partition", "offset", "ID", "Diabetes")
    await_all(parquet_stream_sink(out, f"{base}/data", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/data")


def typed_health(stream: DataFrame) -> DataFrame:
    types = {f: t for f, t in HEALTH_TYPES.items() if f != "Diabetes"}
    d = decode_json_typed(F.col("value").cast("string"), types)
    return stream.select("partition", "offset", utc_date(F.col("timestamp")).alias("event_date"),
                         *[d[f].alias(f) for f in ["ID", "Age", "BMI", "BloodGlucose_Level", "Gender", "HbA1c_Level",
                                                    "Heart_Disease", "Hypertension", "Name", "Smoking_History"]])


def stream_decode_to_partitioned_parquet(spark: SparkSession, data_dir: str, topics: Topics | None = None, base: str | None = None,
                                         trigger="availableNow", files_per_batch: int | None = None) -> DataFrame:
    """Typed vitals messages landed as columnar files partitioned by event date."""
    apply_json_settings(spark)
    base = base or run_dir(spark, "vitals_by_date")
    topics = topics or recorded_topics(data_dir)
    out = typed_health(topics.stream(spark, ["vitals-minutely"]))
    await_all(parquet_stream_sink(out, f"{base}/data", f"{base}/checkpoint", partition_by=["event_date"],
                                  trigger=trigger, files_per_batch=files_per_batch))
    d = spark.read.parquet(f"{base}/data")
    return d.select("partition", "offset", "event_date", "ID", "Age", "BMI", "BloodGlucose_Level", "Gender",
                    "HbA1c_Level", "Heart_Disease", "Hypertension", "Name", "Smoking_History")
