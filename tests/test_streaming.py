"""Streams over a topic folder built here: restarts, fan-out, refresh, state."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from relaypoint.plans import streams
from relaypoint.plans.streams import stream_upsert_health_state
from relaypoint.plans.topics import HEALTH_TOPICS, health_updates, latest_health_state
from relaypoint.schemas import HEALTH_FIELDS, MESSAGE_SCHEMA
from relaypoint.sources.topic import Topics
from relaypoint.streaming.runner import Branch, check_branches


def _msgs(spark, start, n, topic="vitals-minutely"):
    # Made-up health messages; every fifth one carries a comma and a quote in its name.
    rows = []
    for i in range(start, start + n):
        name = f'Person "{i}", Test' if i % 5 == 0 else f"Person {i}"
        value = f'{{"Age":{20 + i}.5,"BMI":{i}.25,"ID":{i},"Name":"{name.replace(chr(34), chr(92) + chr(34))}"}}'
        rows.append((str(i).encode(), value.encode(), topic, i % 2, i, None, 0))
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    return df.withColumn("timestamp", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("offset")))


def _topic_dir(spark, tmp):
    path = os.path.join(tmp, "topic")
    return Topics(path=path), path


def test_fanout_refuses_shared_folders():
    b1 = Branch("a", None, "/x/out1", "/x/cp1")
    b2 = Branch("b", None, "/x/out2", "/x/cp1")
    with pytest.raises(ValueError):
        check_branches([b1, b2])
    with pytest.raises(ValueError):
        check_branches([b1, Branch("c", None, "/x/out1", "/x/cp3")])
    check_branches([b1, Branch("d", None, "/x/out4", "/x/cp4")])


def test_stream_upsert_equals_batch_upsert(spark, sf001):
    from relaypoint.plans.common import recorded_topics

    small = Topics(path=recorded_topics(sf001).path, max_files_per_trigger=1)
    streamed = stream_upsert_health_state(spark, sf001, topics=small)
    batch = latest_health_state(health_updates(recorded_topics(sf001).read(spark, HEALTH_TOPICS)))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_bounded_poll_raises_what_publishing_raised(spark, tmp_path):
    from pyspark.errors import StreamingQueryException

    from relaypoint.sources.http import http_poll

    def refuse(snapshot, poll_no):
        raise ValueError("topic is closed")

    body = tmp_path / "body.json"
    body.write_text("[]")
    endpoints = spark.createDataFrame([(body.as_uri(),)], "url string")
    with pytest.raises(StreamingQueryException, match="topic is closed"):
        http_poll(spark, endpoints, refuse, 0.1, max_polls=2, checkpoint=str(tmp_path / "checkpoint"))


@pytest.mark.parametrize("job, before, after", [
    (streams.stream_windowed_message_counts, 1, 1),
    (streams.stream_first_seen_ids, 5, 8),
    (streams.stream_session_activity, 5, 8),
    (streams.stream_upsert_health_state, 5, 8),
    (streams.stream_enrich_with_source_label, 5, 8),
    (streams.stream_decode_to_partitioned_parquet, 5, 8),
])
def test_stream_jobs_go_on_where_they_stopped(spark, sf0001, tmp_path, job, before, after):
    topics, _ = _topic_dir(spark, str(tmp_path))
    topics.append(_msgs(spark, 0, 5))
    base = str(tmp_path / "job")
    assert job(spark, sf0001, topics=topics, base=base).count() == before
    assert job(spark, sf0001, topics=topics, base=base).count() == before
    topics.append(_msgs(spark, 5, 3))
    last = job(spark, sf0001, topics=topics, base=base)
    assert last.count() == after
    if "messages" in last.columns:
        assert last.agg(F.sum("messages")).first()[0] == 8


def test_saving_a_source_again_replaces_rows_and_schema(spark, tmp_path):
    from relaypoint.sinks.landing import save_as_table

    save_as_table(spark.range(5), "saved_twice", str(tmp_path / "one"))
    save_as_table(spark.range(3).selectExpr("id as number", "'x' as text"), "saved_twice", str(tmp_path / "two"))
    assert spark.table("saved_twice").columns == ["number", "text"] and spark.table("saved_twice").count() == 3
