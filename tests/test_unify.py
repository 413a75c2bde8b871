"""The unified health feed, on messages made up here and against plain Python."""

import json
import math
import re

from relaypoint.plans import unify
from relaypoint.plans.common import table
from relaypoint.schemas import HEALTH_TYPES
from relaypoint.session import apply_json_settings, run_dir
from relaypoint.sources.topic import Topics

FIELDS = ["ID", "Age", "BMI", "BloodGlucose_Level", "Gender", "HbA1c_Level", "Heart_Disease", "Hypertension", "Name", "Smoking_History"]


class Members(list):
    """A JSON object as (name, value) pairs in order."""


def plain(value):
    try:
        root = json.loads(bytes(value).decode(), object_pairs_hook=Members)
    except (TypeError, ValueError):
        return
    elements = [root] if isinstance(root, Members) else root if isinstance(root, list) else []
    for i, e in enumerate(elements):
        if not isinstance(e, Members):
            continue
        if len(e) == 1 and e[0][0] == "response" and isinstance(e[0][1], Members):
            e = e[0][1]
        names = {k.lower() for k, _ in e}
        if names & {n.lower() for n in unify.STAFF_MARKS} or not names & {n.lower() for n in unify.HEALTH_MARKS}:
            continue
        row = []
        for f in FIELDS:
            found = [v for k, v in e if k == f] or [v for k, v in e if k.lower() == f.lower()] or [None]
            v = found[0]
            if HEALTH_TYPES[f] == "string":
                row.append(v if isinstance(v, str) else None)
                continue
            if isinstance(v, str):
                v = json.loads(v) if re.fullmatch(unify.JSON_NUMBER[1:-1], v) else None
            if isinstance(v, bool) or not isinstance(v, (int, float)) or not math.isfinite(v):
                v = None
            if v is not None:
                v = float(v) if HEALTH_TYPES[f] == "double" else int(v) if v == int(v) and abs(v) < 2 ** 63 else None
            row.append(v)
        if row[0] is not None:
            yield (i, *row)


def feed(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_made_up_forms_of_one_record(spark):
    apply_json_settings(spark)
    values = [
        '{"ID":1,"Age":"62.0","BMI":NaN,"Name":" A, \\"b\\" "}', '{"id":"2","AGE":3,"age":4,"Age":5,"BloodGlucose_Level":85.0}',
        '{"AGE":3,"age":4,"ID":3}', '[{"ID":4,"BMI":1e1},7,"{\\"ID\\":9,\\"Age\\":1}",{"response":{"ID":5,"Age":1}}]', '{"response":{"ID":6,"Age":"x"}}',
        '{"ID":7,"Age":1,"DEPT":"x"}', '{"ID":1.5,"Age":1}', '{"ID":8,"Name":"x"}', '{"ID":9,"Age":1} x', "", "[]", "3", None,
        '{"response":{"ID":6,"Age":1},"Age":2}', '{"ID":99999999999999999999,"Age":1}', '{"ID":10,"Age":"012","Hypertension":0.5,"Gender":3}']
    made = [(None if v is None else bytearray(v.encode()), "t", 0, i) for i, v in enumerate(values)]
    got = unify.health_feed(spark.createDataFrame(made, "value binary, topic string, partition int, offset long"))
    want = [("t", 0, i, *row) for i, v in enumerate(values) if v is not None for row in plain(v.encode())]
    assert feed(got.collect()) == feed(want) and len(want) == 7


def test_bare_nan_is_no_text(spark):
    made = '{"ID":1,"Age":NaN,"Gender":NaN,"Name":"NaN"}'
    for value, records in ((made, 1), (f"[{made},{made}]", 2)):
        got = unify.health_feed(spark.createDataFrame(
            [(bytearray(value.encode()), "t", 0, 0)], "value binary, topic string, partition int, offset long")).collect()
        assert [(r.Age, r.Gender, r.Name) for r in got] == [(None, None, "NaN")] * records


def test_recorded_topics_match_plain_python_and_restart(spark, sf0001):
    recorded = table(spark, sf0001, "topic_messages")
    folder, base = run_dir(spark, "messages"), run_dir(spark, "feed")
    recorded.where("offset % 2 = 0").write.mode("append").parquet(folder)
    unify.unify_health_records_all_topics(spark, "", Topics(path=folder), base)
    recorded.where("offset % 2 = 1").write.mode("append").parquet(folder)
    got = unify.unify_health_records_all_topics(spark, "", Topics(path=folder), base)
    want = [(m.topic, m.partition, m.offset, *row) for m in recorded.collect() for row in plain(m.value)]
    assert feed(got.collect()) == feed(want)
