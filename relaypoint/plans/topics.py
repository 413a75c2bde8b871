"""Analytics over recorded topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.casts import utc_date, utc_hour
from ..functions.json import (
    decode_json_strings, decode_json_typed, document_kind, json_kind, json_members, member, once, parsed,
    typed_value, with_members,
)
from ..operators.keyed_table import KeyedTable, newest
from ..operators.offsets import with_previous, with_prior_max
from ..schemas import HEALTH_FIELDS, HEALTH_TYPES, STAFF_FIELDS, STAFF_TYPES
from ..session import apply_json_settings, run_dir
from .common import recorded_topics, table

HEALTH_TOPICS = ["vitals-minutely", "vitals-once"]
MIXED_TOPIC = "records-main"


def messages(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    apply_json_settings(spark)
    return recorded_topics(data_dir).read(spark, topics)


def value_bytes(value=None):
    return F.coalesce(F.length(value if value is not None else F.col("value")), F.lit(0))


def hourly_message_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, distinct keys and payload bytes per topic and hour."""
    m = messages(spark, data_dir)
    return m.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count("*").alias("messages"),
        F.countDistinct("key").alias("distinct_keys"),
        F.sum(value_bytes()).cast("bigint").alias("value_bytes"),
    )


def key_counts(m: DataFrame) -> DataFrame:
    """Messages per topic and non-null key, with the topic's total (null keys included)."""
    totals = m.groupBy("topic").agg(F.count("*").alias("_total"))
    counts = m.filter(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count("*").alias("messages"))
    return counts.join(totals, "topic")


def hot_key_report_top20(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent keys per topic and their share of its traffic."""
    c = key_counts(messages(spark, data_dir))
    w = Window.partitionBy("topic").orderBy(F.col("messages").desc(), F.col("key").asc())
    top = c.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select(
        "topic", F.col("rank").cast("int"), F.col("key").cast("string").alias("key_text"), "messages",
        (F.col("messages") / F.col("_total")).alias("share"),
    )


def heavy_hitter_keys_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``share`` of their topic's messages.

    Counts are exact: the per-key count is a partial (map-side) aggregation, so
    a hot key costs one row per task before the shuffle.
    """
    c = key_counts(messages(spark, data_dir))
    hits = c.filter(F.col("messages") >= F.lit(share) * F.col("_total"))
    return hits.select("topic", F.col("key").cast("string").alias("key_text"), F.col("messages").alias("messages_estimate"))


def end_offsets_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest offsets, counts and missing offsets per topic partition."""
    m = messages(spark, data_dir)
    out = m.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest_offset"),
        (F.max("offset") + 1).alias("latest_offset"),
        F.count("*").alias("messages"),
    )
    return out.withColumn("missing_offsets", F.col("latest_offset") - F.col("earliest_offset") - F.col("messages"))


def message_size_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of value size per topic."""
    m = messages(spark, data_dir).filter(F.col("value").isNotNull())
    p = m.groupBy("topic").agg(F.percentile_approx(F.length("value"), [0.5, 0.95, 0.99], 10000).alias("_p"))
    return p.select(
        "topic", *[F.col("_p")[i].cast("bigint").alias(n) for i, n in enumerate(["p50_bytes", "p95_bytes", "p99_bytes"])]
    )


def distinct_keys_per_topic_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys per topic and UTC day.

    The count is exact: keys are first made distinct per (topic, day) with a
    map-side partial aggregation, which is well within the allowed error and
    exact for small counts.
    """
    m = messages(spark, data_dir).withColumn("day", utc_date(F.col("timestamp")))
    keys = m.groupBy("topic", "day").agg(F.countDistinct("key").alias("distinct_keys_estimate"))
    return keys.select("topic", "day", "distinct_keys_estimate")


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of missing offsets between present messages of a partition."""
    m = messages(spark, data_dir).select("topic", "partition", "offset").distinct()
    p = with_previous(m, [])
    gaps = p.filter(F.col("offset") > F.col("prev_offset") + 1)
    return gaps.select(
        "topic", "partition", (F.col("prev_offset") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def late_message_report(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Messages whose time lags the partition's running maximum by more than ``seconds``."""
    m = messages(spark, data_dir).select("topic", "partition", "offset", "timestamp")
    p = with_prior_max(m, "timestamp", "high")
    late = (F.unix_micros("high") - F.unix_micros("timestamp")) / 1e6
    return p.select("topic", "partition", "offset", late.alias("lateness_seconds")).filter(
        F.col("lateness_seconds") > seconds
    )


def producer_retry_duplicates(spark: SparkSession, data_dir: str, millis: int = 100) -> DataFrame:
    """Messages that repeat the key and value of the message just before them."""
    m = messages(spark, data_dir).select("topic", "partition", "offset", "key", "value", "timestamp")
    p = with_previous(m, ["key", "value", "timestamp"])
    same = F.col("key").eqNullSafe(F.col("prev_key")) & F.col("value").eqNullSafe(F.col("prev_value"))
    close = F.abs(F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) <= millis * 1000
    return p.filter(F.col("prev_offset").isNotNull() & same & close).select(
        "topic", "partition", "offset", F.col("prev_offset").alias("original_offset")
    )


def dedupe_republished_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per topic, key and value with its first occurrence and copy count."""
    m = messages(spark, data_dir)
    first = F.min(F.struct("timestamp", "partition", "offset"))
    g = m.groupBy("topic", "key", "value").agg(first.alias("_f"), F.count("*").alias("copies"))
    return g.select(
        "topic", "key", "value", F.col("_f.partition").alias("first_partition"),
        F.col("_f.offset").alias("first_offset"), F.col("_f.timestamp").alias("first_timestamp"), "copies",
    )


def with_doc(m: DataFrame) -> DataFrame:
    """Adds ``text`` (value as UTF-8), ``doc`` (parsed) and ``kind`` (root JSON kind)."""
    t = m.withColumn("text", F.col("value").cast("string"))
    return parsed(t, F.col("text")).withColumn("kind", document_kind(F.col("text"), F.col("doc")))


def key_value_id_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed messages whose key differs from the ID in their JSON value."""
    m = with_doc(messages(spark, data_dir).filter(F.col("key").isNotNull()))
    objs = m.filter(F.col("kind") == "object")
    value_id = decode_json_strings(F.col("text"), ["ID"])["ID"]
    out = objs.select("topic", "partition", "offset", F.col("key").cast("string").alias("key_text"),
                      value_id.alias("value_id"))
    return out.filter(F.col("value_id").isNull() | (F.col("value_id") != F.col("key_text")))


def expected_fields(topic: str):
    if topic in HEALTH_TOPICS:
        return list(HEALTH_FIELDS)
    return sorted(set(HEALTH_FIELDS) | set(STAFF_FIELDS) | {"response"})


def null_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each expected field decodes to null, per topic."""
    m = messages(spark, data_dir)
    parts = []
    for topics, fields in ((HEALTH_TOPICS, HEALTH_FIELDS), ([MIXED_TOPIC], STAFF_FIELDS)):
        d = m.filter(F.col("topic").isin(topics)).select(
            "topic", decode_json_strings(F.col("value").cast("string"), fields).alias("d")
        )
        agg = d.groupBy("topic").agg(
            F.count("*").alias("messages"),
            *[F.sum(F.when(F.col("d")[f].isNull(), 1).otherwise(0)).alias(f) for f in fields],
        )
        stack = "stack({n}, {pairs}) as (field, missing)".format(
            n=len(fields), pairs=", ".join(f"'{f}', `{f}`" for f in fields)
        )
        parts.append(agg.selectExpr("topic", "messages", stack))
    out = parts[0].unionByName(parts[1])
    return out.select(
        "topic", "field", "messages", F.col("missing").cast("bigint"),
        (F.col("missing") / F.col("messages")).alias("missing_fraction"),
    )


def schema_drift_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level members per topic, their JSON kinds and whether they are expected."""
    m = with_doc(messages(spark, data_dir)).filter(F.col("kind") == "object")
    members = m.select("topic", F.explode(json_members(F.col("doc"))).alias("field", "v"))
    kinds = members.withColumn("k", json_kind(F.col("v")))
    out = kinds.groupBy("topic", "field").agg(
        F.count("*").alias("messages"), F.array_sort(F.collect_set("k")).alias("json_types")
    )
    health = F.col("field").isin(HEALTH_FIELDS)
    mixed = F.col("field").isin(expected_fields(MIXED_TOPIC))
    expected = F.when(F.col("topic").isin(HEALTH_TOPICS), health).when(F.col("topic") == MIXED_TOPIC, mixed).otherwise(False)
    return out.withColumn("expected", expected)


_NUMBER = ["Age", "BMI", "HbA1c_Level"]
_INTEGER = ["BloodGlucose_Level", "Heart_Disease", "Hypertension", "ID"]
_TEXT = ["Gender", "Name", "Smoking_History"]


def health_field_failures(df: DataFrame, doc: str = "doc") -> DataFrame:
    """Adds ``failed_fields``: sorted names of health fields whose JSON kind
    the typed consumer rejects."""
    def failure(name: str):
        fitting = ["integer", "decimal"] if name in _NUMBER else ["integer"] if name in _INTEGER else ["string"]
        misfit = once(once(member(F.col(doc), name), json_kind), lambda kind: F.when(
            kind.isNull() | (kind == "null"), F.lit(name == "ID")).otherwise(~kind.isin(fitting)))
        return F.when(misfit, F.lit(name))

    failed = F.array_compact(F.array(*map(failure, sorted(HEALTH_FIELDS))))
    # Behind ``inline``, a filter on the failures does not look at every member again.
    return df.select("*", F.inline(F.array(F.struct(failed.alias("failed_fields")))))


def health_typed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable health messages with fields of the wrong JSON kind.

    Failing messages are also written, raw bytes included, to a quarantine
    folder under the shared working folder.
    """
    m = with_doc(messages(spark, data_dir, HEALTH_TOPICS)).filter(F.col("kind") == "object")
    out = health_field_failures(m).select("topic", "partition", "offset", "key", "value", "failed_fields")
    bad = out.filter(F.size("failed_fields") > 0)
    path = run_dir(spark, "health_typed_quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path).select("topic", "partition", "offset", "failed_fields")


def undecodable_reason(value, text, doc_kind):
    return (
        F.when(value.isNull(), "null_value")
        .when(F.length(value) == 0, "empty")
        .when(~F.is_valid_utf8(text), "not_utf8")
        .when(doc_kind.isNull(), "not_json")
        .when(doc_kind != "object", "not_object")
    )


def quarantine_undecodable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health-topic messages that cannot be decoded as a JSON object, with a reason.

    Quarantined messages (raw bytes included) go to their own folder; the rest
    pass on unchanged to a second folder.
    """
    m = with_doc(messages(spark, data_dir, HEALTH_TOPICS))
    r = m.withColumn("reason", undecodable_reason(F.col("value"), F.col("text"), F.col("kind")))
    base = run_dir(spark, "quarantine")
    cols = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    r.select(*cols, "reason").write.partitionBy("reason").parquet(f"{base}/routed")
    routed = spark.read.parquet(f"{base}/routed")
    return routed.filter(F.col("reason") != "__HIVE_DEFAULT_PARTITION__").filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason"
    )


_STAFF_ONLY = ["DOB", "dept", "email", "jobtitle", "salary"]
_HEALTH_ONLY = ["Age", "BMI", "BloodGlucose_Level", "HbA1c_Level", "Name", "Smoking_History"]


def _has_any(members, names):
    return F.exists(F.map_keys(members), lambda k: k.isin(names))


def record_type(doc, kind):
    """Kind of record a message carries: wrapped, raw_array, staff, health or invalid."""
    members = json_members(doc)
    keys = F.map_keys(members)
    int_id = json_kind(member(doc, "ID")) == "integer"
    is_obj = kind == "object"
    return (
        F.when(is_obj & (F.size(keys) == 1) & F.array_contains(keys, "response"), "wrapped")
        .when(kind == "array", "raw_array")
        .when(is_obj & int_id & _has_any(members, _STAFF_ONLY), "staff")
        .when(is_obj & int_id & _has_any(members, _HEALTH_ONLY), "health")
        .otherwise("invalid")
    )


def route_mixed_topic_by_record_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message of the shared topic; each kind lands in its own folder."""
    m = with_doc(messages(spark, data_dir, [MIXED_TOPIC]))
    r = m.withColumn("record_type", record_type(F.col("doc"), F.col("kind")))
    path = run_dir(spark, "routed_records")
    cols = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    r.select(*cols, "record_type").write.partitionBy("record_type").parquet(path)
    return spark.read.parquet(path).select("partition", "offset", "record_type")


def typed_records(df: DataFrame, doc: str, keep, types=HEALTH_TYPES) -> DataFrame:
    """``keep`` columns plus each field of ``types`` typed strictly by JSON kind."""
    staged = with_members(df, doc, list(types))
    return staged.select(*keep, *[typed_value(F.col(f"_m_{f}"), F.col(f"_m_{f}_kind"), t).alias(f)
                                  for f, t in types.items()])


def unwrap_wrapped_and_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed health records recovered from wrapper and whole-array messages."""
    m = with_doc(messages(spark, data_dir, [MIXED_TOPIC]))
    keys = F.map_keys(json_members(F.col("doc")))
    inner = member(F.col("doc"), "response")
    wrapped = (F.col("kind") == "object") & (F.size(keys) == 1) & F.array_contains(keys, "response") & (
        json_kind(inner) == "object"
    )
    elements = (
        F.when(wrapped, F.array(inner))
        .when(F.col("kind") == "array", F.try_variant_get(F.col("doc"), "$", "array<variant>"))
    )
    ex = m.filter(wrapped | (F.col("kind") == "array")).select(
        "partition", "offset", F.posexplode(elements).alias("element_no", "e")
    )
    ex = ex.withColumn("element_no", F.col("element_no").cast("int")).filter(json_kind(F.col("e")) == "object")
    return typed_records(ex, "e", ["partition", "offset", "element_no"])


def _winner(df: DataFrame, key: str, fields, order) -> DataFrame:
    """Latest row per key by ``order`` (a list of columns, greatest wins).

    ``max_by`` is a partial aggregation: each task keeps one candidate per key
    before the shuffle, so a hot key does not meet in one task whole.
    """
    ordering = F.struct(*order)
    g = df.groupBy(key).agg(F.max_by(F.struct(*fields), ordering).alias("_w"))
    return g.select(key, "_w.*")


HEALTH_STATE_FIELDS = [f for f in HEALTH_TYPES if f not in ("ID", "Diabetes")]


def health_updates(m: DataFrame) -> DataFrame:
    """Health messages with an integer ID, typed, with their position."""
    types = {f: HEALTH_TYPES[f] for f in ["ID"] + HEALTH_STATE_FIELDS}
    d = m.select("topic", "partition", "offset", "timestamp",
                 decode_json_typed(F.col("value").cast("string"), types).alias("d"))
    return d.filter(F.col("d.ID").isNotNull()).select(
        F.col("d.ID").alias("ID"), *[F.col(f"d.{f}").alias(f) for f in HEALTH_STATE_FIELDS],
        F.col("timestamp").alias("updated_at"), F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
    )


HEALTH_ORDER = ["updated_at", "source_offset", "source_partition", "source_topic"]
HEALTH_STATE_COLUMNS = ["ID"] + HEALTH_STATE_FIELDS + ["updated_at", "source_topic", "source_partition", "source_offset"]


def latest_health_state(updates: DataFrame) -> DataFrame:
    """Latest record per patient; the winner replaces every field."""
    fields = [c for c in HEALTH_STATE_COLUMNS if c != "ID"]
    return _winner(updates, "ID", fields, [F.col(c) for c in HEALTH_ORDER]).select(*HEALTH_STATE_COLUMNS)


HEALTH_STATE_SCHEMA = "ID bigint, " + ", ".join(f"{f} {HEALTH_TYPES[f]}" for f in HEALTH_STATE_FIELDS) + (
    ", updated_at timestamp, source_topic string, source_partition int, source_offset bigint")


def health_state_table(spark: SparkSession, base: str) -> KeyedTable:
    return KeyedTable(spark, f"{base}/health_state", HEALTH_STATE_SCHEMA, ("ID",))


def health_current_state_upsert(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Latest record per patient ID over the health topics, merged into the keyed table in ``base``."""
    state = health_state_table(spark, base or run_dir(spark, "health_state"))
    state.merge(latest_health_state(health_updates(messages(spark, data_dir, HEALTH_TOPICS))), newest(HEALTH_ORDER))
    return state.read()


HISTORY_FIELDS = HEALTH_STATE_FIELDS + ["Diabetes"]
HISTORY_COLUMNS = "ID bigint, " + ", ".join(f"{f} {HEALTH_TYPES[f]}" for f in HISTORY_FIELDS) + (
    ", live_at timestamp, source_topic string, source_partition int, source_offset bigint")


def agreed_values(health: DataFrame, fields) -> DataFrame:
    """Per patient ID, each field's value where all its rows that have one agree."""
    g = health.groupBy("ID").agg(*(F.struct(F.min(f).alias("lo"), F.max(f).alias("hi")).alias(f) for f in fields))
    return g.select("ID", *(F.when(F.col(f)["lo"] == F.col(f)["hi"], F.col(f)["lo"]).alias(f) for f in fields))


def merge_live_into_patient_history(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """One current row per patient: the live record where there is one, with the diabetes label of the source.

    The table in ``base`` lasts.  It is filled from the source once.  Each row keeps
    the position of its live record, so an older message changes nothing,
    whatever the order in which messages come.
    """
    history = KeyedTable(spark, f"{base or run_dir(spark, 'patient_history')}/patients", HISTORY_COLUMNS, ("ID",))
    if not history.exists():
        history.merge(agreed_values(table(spark, data_dir, "health_records"), HISTORY_FIELDS), lambda old, new: F.struct(
            new["ID"].alias("ID"), *(new[f].alias(f) for f in HISTORY_FIELDS), F.lit(None).cast("timestamp").alias("live_at"),
            F.lit(None).cast("string").alias("source_topic"), F.lit(None).cast("int").alias("source_partition"),
            F.lit(None).cast("long").alias("source_offset")))
    merge_live_records(history, latest_health_state(health_updates(messages(spark, data_dir, HEALTH_TOPICS))))
    return history.read().select("ID", *HEALTH_STATE_FIELDS, "Diabetes", "live_at")


def merge_live_records(history: KeyedTable, live: DataFrame) -> None:
    """Merge current live records into the patient history; labels stay."""
    order = ["live_at", "source_offset", "source_partition", "source_topic"]

    def result(old, new):
        row = F.struct(new["ID"].alias("ID"), *(new[f].alias(f) for f in HEALTH_STATE_FIELDS), old["Diabetes"].alias("Diabetes"),
                       *(new[c].alias(c) for c in ("live_at", "source_topic", "source_partition", "source_offset")))
        place = lambda r: F.struct(*(r[c] for c in order))
        newer = new.isNotNull() & (old.isNull() | old["live_at"].isNull() | (place(new) > place(old)))
        return F.when(newer, row).otherwise(old)

    history.merge(live.withColumnRenamed("updated_at", "live_at"), result)


def staff_updates(m: DataFrame) -> DataFrame:
    d = with_doc(m).filter(F.col("kind") == "object")
    d = d.filter(_has_any(json_members(F.col("doc")), _STAFF_ONLY))
    typed = typed_records(d, "doc", [F.col("timestamp").alias("updated_at"), "offset", "partition"], STAFF_TYPES)
    return typed.filter(F.col("ID").isNotNull())


STAFF_STATE_SCHEMA = "ID bigint, " + ", ".join(f"{f} {STAFF_TYPES[f]}" for f in STAFF_FIELDS if f != "ID") + (
    ", updated_at timestamp, source_offset bigint, source_partition int")


def staff_current_state_upsert(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Latest record per staff ID from staff messages of the shared topic, merged into the keyed table in ``base``."""
    u = staff_updates(messages(spark, data_dir, [MIXED_TOPIC])).withColumnsRenamed(
        {"offset": "source_offset", "partition": "source_partition"})
    order = ["updated_at", "source_offset", "source_partition"]
    fields = [f for f in STAFF_FIELDS if f != "ID"]
    state = KeyedTable(spark, f"{base or run_dir(spark, 'staff_state')}/staff_state", STAFF_STATE_SCHEMA, ("ID",))
    state.merge(_winner(u, "ID", fields + order, [F.col(c) for c in order]), newest(order))
    return state.read().select("ID", *fields, "updated_at")


def source_labels(health: DataFrame) -> DataFrame:
    """Per patient ID, the diabetes label when its non-null labels agree."""
    g = health.filter(F.col("Diabetes").isNotNull()).groupBy("ID").agg(
        F.min("Diabetes").alias("_lo"), F.max("Diabetes").alias("_hi")
    )
    return g.select("ID", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("Diabetes"))


# The same results stated in DuckDB SQL, for the topic analytics, over views named after the tables.

HOURLY_VOLUME_SQL = """
SELECT topic, date_trunc('hour', "timestamp") AS hour, count(*) AS messages,
       count(DISTINCT "key") AS distinct_keys, sum(coalesce(octet_length(value), 0)) AS value_bytes
FROM topic_messages GROUP BY 1, 2
"""

TOP_KEYS_PER_TOPIC_SQL = """
WITH t AS (SELECT topic, count(*) AS total FROM topic_messages GROUP BY topic),
c AS (SELECT topic, "key", count(*) AS messages FROM topic_messages WHERE "key" IS NOT NULL GROUP BY 1, 2),
r AS (SELECT c.*, t.total, row_number() OVER (PARTITION BY c.topic ORDER BY messages DESC, "key" ASC) AS rank
      FROM c JOIN t USING (topic))
SELECT topic, rank::INTEGER AS rank, decode("key") AS key_text, messages, messages / total AS share
FROM r WHERE rank <= 20
"""

KEYS_OVER_ONE_PERCENT_SQL = """
WITH t AS (SELECT topic, count(*) AS total FROM topic_messages GROUP BY topic),
c AS (SELECT topic, "key", count(*) AS messages FROM topic_messages WHERE "key" IS NOT NULL GROUP BY 1, 2)
SELECT c.topic, decode(c."key") AS key_text, c.messages AS messages_estimate
FROM c JOIN t USING (topic) WHERE c.messages >= 0.01 * t.total
"""

PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", min("offset") AS earliest_offset, max("offset") + 1 AS latest_offset,
       count(*) AS messages, max("offset") + 1 - min("offset") - count(*) AS missing_offsets
FROM topic_messages GROUP BY 1, 2
"""

DISTINCT_KEYS_PER_DAY_SQL = """
SELECT topic, CAST("timestamp" AS DATE) AS day, count(DISTINCT "key") AS distinct_keys_estimate
FROM topic_messages GROUP BY 1, 2
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

LATE_MESSAGES_SQL = """
WITH w AS (SELECT topic, "partition", "offset", "timestamp",
                  max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
           FROM topic_messages)
SELECT topic, "partition", "offset", (epoch_us(high) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM w WHERE (epoch_us(high) - epoch_us("timestamp")) / 1e6 > 60
"""

RETRY_COPIES_SQL = """
WITH w AS (SELECT topic, "partition", "offset", "key", value, "timestamp",
                  lag("offset") OVER p AS po, lag("key") OVER p AS pk, lag(value) OVER p AS pv,
                  lag("timestamp") OVER p AS pt
           FROM topic_messages WINDOW p AS (PARTITION BY topic, "partition" ORDER BY "offset"))
SELECT topic, "partition", "offset", po AS original_offset FROM w
WHERE po IS NOT NULL AND "key" IS NOT DISTINCT FROM pk AND value IS NOT DISTINCT FROM pv
  AND abs(epoch_us("timestamp") - epoch_us(pt)) <= 100000
"""

REPUBLISHED_GROUPS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY topic, "key", value ORDER BY "timestamp", "partition", "offset") AS rn,
                  count(*) OVER (PARTITION BY topic, "key", value) AS copies
           FROM topic_messages)
SELECT topic, "key", value, "partition" AS first_partition, "offset" AS first_offset,
       "timestamp" AS first_timestamp, copies FROM r WHERE rn = 1
"""
