"""Queries without DuckDB SQL, checked against brute force or held-out quality."""

import json
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from relaypoint.plans import exports, model, sources, topics
from relaypoint.plans.common import table
from relaypoint.sources.http import http_fetch


def _rank_ok(values, v, q, tol=0.01):
    values = np.sort(np.asarray(values, dtype=float))
    n = len(values)
    below = np.sum(values < v) / n
    at_or_below = np.sum(values <= v) / n
    return v in values and below <= q + tol and at_or_below >= q - tol


def test_quartiles_have_small_rank_error(spark, sf001):
    out = {r.Diabetes: r for r in sources.hba1c_glucose_quantiles_approx(spark, sf001).collect()}
    h = table(spark, sf001, "health_records").distinct().filter("Diabetes is not null").toPandas()
    for label, g in h.groupby("Diabetes"):
        for col, prefix in (("HbA1c_Level", "hba1c"), ("BloodGlucose_Level", "glucose")):
            vals = g[col].dropna().values
            for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
                assert _rank_ok(vals, out[label][f"{prefix}_{name}"], q)


def test_message_size_percentiles_have_small_rank_error(spark, sf001):
    out = {r.topic: r for r in topics.message_size_percentiles_approx(spark, sf001).collect()}
    m = table(spark, sf001, "topic_messages").filter("value is not null").select("topic", F.length("value").alias("n")).toPandas()
    for t, g in m.groupby("topic"):
        for q, c in ((0.5, "p50_bytes"), (0.95, "p95_bytes"), (0.99, "p99_bytes")):
            assert _rank_ok(g["n"].values, out[t][c], q)


def test_classifier_auc_on_held_out_patients(spark, sf001):
    scored = model.diabetes_risk_classifier(spark, sf001)
    h = table(spark, sf001, "health_records").filter("ID % 5 = 0")
    assert scored.count() == h.count()
    assert scored.filter(F.col("p_diabetes").isNull() | (F.col("p_diabetes") < 0) | (F.col("p_diabetes") > 1)).count() == 0
    labels = h.groupBy("ID").agg(F.first("Diabetes", ignorenulls=True).alias("y"), F.countDistinct("Diabetes").alias("k"))
    per_id = scored.groupBy("ID").agg(F.avg("p_diabetes").alias("p"))
    d = per_id.join(labels.filter("k = 1"), "ID").toPandas()
    pos, neg = d[d.y == 1].p.values, d[d.y == 0].p.values
    auc = (np.sum(pos[:, None] > neg[None, :]) + 0.5 * np.sum(pos[:, None] == neg[None, :])) / (len(pos) * len(neg))
    assert auc >= 0.78


def test_staff_identity_matches_union_find(spark, sf001):
    s = table(spark, sf001, "staff_records").toPandas()
    parent = {i: i for i in s.ID}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    def norm_name(n):
        return " ".join(n.strip().lower().split(" ")) if n is not None else None

    keys = {}
    for r in s.itertuples():
        e = r.email.strip().lower() if isinstance(r.email, str) else None
        if e:
            keys.setdefault(("e", e), []).append(r.ID)
        if isinstance(r.name, str) and isinstance(r.DOB, str) and r.DOB != "":
            import re
            keys.setdefault(("n", re.sub(r"\s+", " ", r.name.strip().lower()), r.DOB), []).append(r.ID)
    for ids in keys.values():
        for i in ids[1:]:
            union(ids[0], i)
    want = {i: find(i) for i in parent}
    got = {r.ID: r.cluster_id for r in sources.staff_identity_resolution(spark, sf001).collect()}
    assert got == want


def test_json_pages_hold_every_source_row(spark, sf001):
    pages = exports.records_to_json_pages(spark, sf001).collect()
    n = sum(len(json.loads(p.body)) for p in pages)
    assert n == table(spark, sf001, "health_records").count()


def test_lossless_csv_round_trip_keeps_edge_text(spark):
    # Made-up rows with hostile text: commas, quotes, newlines, padding, empty and null.
    rows = [("1", "a, b", ' pad ', 'q"uote', "line\nbreak", "", None, "crlf\r\n"), ("2", None, "", "é", "\\", '"', ",", "x")]
    df = spark.createDataFrame(rows, ", ".join(f"c{i} string" for i in range(8)))
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out")
    exports.write_csv(df, path)
    back = exports.csv_roundtrip(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_http_fetch_reads_file_urls_on_executors(spark):
    d = tempfile.mkdtemp(prefix="http-test-")
    with open(os.path.join(d, "a.json"), "w") as fh:
        fh.write('[{"ID": 1}]')
    urls = spark.createDataFrame([(f"file://{d}/a.json",), (f"file://{d}/missing.json",)], "url string")
    rows = {r.url.rsplit("/", 1)[1]: r for r in http_fetch(urls, retries=0).collect()}
    assert rows["a.json"].body == '[{"ID": 1}]' and rows["a.json"].status_code == 200
    assert rows["missing.json"].body is None and rows["missing.json"].error


def test_json_records_infers_and_expands(spark):
    from relaypoint.sources.snapshots import json_records

    # Made-up bodies: an array with mixed number forms, a lone object and an empty array.
    bodies = spark.createDataFrame([('[{"z":1},{"z":2.5}]',), ('{"z":3}',), ("[]",)], "body string")
    inferred = json_records(spark, bodies)
    assert dict(inferred.dtypes)["z"] == "double"
    assert sorted(r.z for r in inferred.collect()) == [1.0, 2.5, 3.0]
    typed = json_records(spark, bodies, schema="z double")
    assert sorted(r.z for r in typed.collect()) == [1.0, 2.5, 3.0]


def test_projection_helpers(spark):
    import pytest

    from relaypoint.operators.project import flatten_struct, preview, project, select_nested

    df = spark.createDataFrame([(1, (2.5, "x"))], "a int, s struct<f: double, g: string>")
    assert flatten_struct(df, "s").columns == ["f", "g"]
    assert tuple(select_nested(df, {"F": "s.f", "A": "a"}).first()) == (2.5, 1)
    assert project(df, ["s", "a"]).columns == ["s", "a"]
    with pytest.raises(ValueError):
        project(df, ["missing"])
    assert preview(spark, df, 1).count() == 1


def test_csv_to_table_overwrites_and_refuses_overlap(spark):
    import pytest

    d = tempfile.mkdtemp(prefix="csv-table-test-")
    src = os.path.join(d, "export")
    # Made-up health rows: a decimal age, a padded name with a comma, a null and an empty text.
    rows = [("62.0", "36.39", "85", "0", "Female", "6.6", "0", "0", "1", " Doe, Jo ", "never"),
            ("0.5", None, "x", "1", "", "7", "1", "0", "2", None, "")]
    cols = ["Age", "BMI", "BloodGlucose_Level", "Diabetes", "Gender", "HbA1c_Level", "Heart_Disease",
            "Hypertension", "ID", "Name", "Smoking_History"]
    exports.write_csv(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)), src, single_file=True)
    with pytest.raises(ValueError):
        exports.csv_to_table(spark, src, "health_overlap", src + "/table")
    loc = os.path.join(d, "table")
    exports.csv_to_table(spark, src, "health_loaded", loc)
    t = exports.csv_to_table(spark, src, "health_loaded", loc)
    got = sorted(tuple(r) for r in t.select("Age", "BloodGlucose_Level", "ID", "Name", "Gender", "Smoking_History").collect())
    assert got == [(0, None, 2, None, "", ""), (62, 85, 1, " Doe, Jo ", "Female", "never")]


def test_staff_validation_matches_python_rules(spark, odd):
    import datetime
    import re

    def email_ok(e):
        if e is None or re.search(r"\s", e) or e.count("@") != 1:
            return False
        local, domain = e.split("@")
        labels = domain.split(".")
        return bool(local) and len(labels) >= 2 and all(labels)

    def dob_ok(d):
        if d is None:
            return False
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", d) or re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", d)
        if not m:
            return False
        a, b, c = (int(x) for x in m.groups())
        y, mo, da = (c, a, b) if "/" in d else (a, b, c)
        try:
            datetime.date(y, mo, da)
            return True
        except ValueError:
            return False

    want = []
    for r in table(spark, odd, "staff_records").collect():
        failed = [name for name, ok in (("dob", dob_ok(r.DOB)), ("email", email_ok(r.email)),
                                        ("name", r.name is not None and r.name.strip() != ""),
                                        ("salary", r.salary is not None and r.salary > 0)) if not ok]
        if failed:
            want.append((r.ID, tuple(failed)))
    got = [(r.ID, tuple(r.failed)) for r in sources.staff_record_validation(spark, odd).collect()]
    assert sorted(got) == sorted(want)


def _counted_docs(spark, data_dir):
    """(poll_id, url, requested_at, elements) of counted polls, parsed with Python's json."""
    out = []
    for r in table(spark, data_dir, "api_snapshots").collect():
        if r.status_code != 200 or r.body is None:
            continue
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(doc, dict):
            doc = [doc]
        if isinstance(doc, list):
            out.append((r.poll_id, r.url, r.requested_at, doc))
    return out


def _loads(value):
    if value is None:
        return None, False
    try:
        return json.loads(bytes(value).decode("utf-8")), True
    except (ValueError, UnicodeDecodeError):
        return None, False


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def test_record_routing_matches_python(spark, sf001):
    staff_only = {"DOB", "dept", "email", "jobtitle", "salary"}
    health_only = {"Age", "BMI", "BloodGlucose_Level", "HbA1c_Level", "Name", "Smoking_History"}
    want = {}
    for r in table(spark, sf001, "topic_messages").filter("topic = 'records-main'").collect():
        doc, ok = _loads(r.value)
        if ok and isinstance(doc, dict) and set(doc) == {"response"}:
            t = "wrapped"
        elif ok and isinstance(doc, list):
            t = "raw_array"
        elif ok and isinstance(doc, dict) and _is_int(doc.get("ID")) and staff_only & set(doc):
            t = "staff"
        elif ok and isinstance(doc, dict) and _is_int(doc.get("ID")) and health_only & set(doc):
            t = "health"
        else:
            t = "invalid"
        want[(r.partition, r.offset)] = t
    got = {(r.partition, r.offset): r.record_type for r in topics.route_mixed_topic_by_record_type(spark, sf001).collect()}
    assert got == want


def test_unwrapped_records_match_python(spark, sf001):
    import math

    types = {"Age": float, "BMI": float, "HbA1c_Level": float, "BloodGlucose_Level": int, "Diabetes": int,
             "Heart_Disease": int, "Hypertension": int, "ID": int, "Gender": str, "Name": str, "Smoking_History": str}

    def typed(e, f):
        v = e.get(f)
        t = types[f]
        if t is float:
            return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v) else None
        if t is int:
            return v if _is_int(v) else None
        return v if isinstance(v, str) else None

    want = []
    for r in table(spark, sf001, "topic_messages").filter("topic = 'records-main'").collect():
        doc, ok = _loads(r.value)
        if not ok:
            continue
        if isinstance(doc, dict) and set(doc) == {"response"} and isinstance(doc["response"], dict):
            elements = [(0, doc["response"])]
        elif isinstance(doc, list):
            elements = [(i, e) for i, e in enumerate(doc) if isinstance(e, dict)]
        else:
            continue
        for i, e in elements:
            want.append((r.partition, r.offset, i) + tuple(typed(e, f) for f in types))
    cols = ["partition", "offset", "element_no"] + list(types)
    got = [tuple(r) for r in topics.unwrap_wrapped_and_raw_messages(spark, sf001).select(*cols).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _json_kind(v):
    import math

    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "nan" if not math.isfinite(v) else "decimal"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def test_quarantine_reasons_match_python(spark, sf001):
    want = {}
    for r in table(spark, sf001, "topic_messages").filter("topic in ('vitals-minutely', 'vitals-once')").collect():
        v = r.value
        if v is None:
            reason = "null_value"
        elif len(v) == 0:
            reason = "empty"
        else:
            try:
                text = bytes(v).decode("utf-8")
            except UnicodeDecodeError:
                text = None
            if text is None:
                reason = "not_utf8"
            else:
                try:
                    doc = json.loads(text)
                    reason = None if isinstance(doc, dict) else "not_object"
                except ValueError:
                    reason = "not_json"
        if reason:
            want[(r.topic, r.partition, r.offset)] = reason
    got = {(r.topic, r.partition, r.offset): r.reason for r in topics.quarantine_undecodable_messages(spark, sf001).collect()}
    assert got == want


def test_typed_validation_and_drift_match_python(spark, sf001):
    number, integer = {"Age", "BMI", "HbA1c_Level"}, {"BloodGlucose_Level", "Heart_Disease", "Hypertension", "ID"}
    fields = sorted(["Age", "BMI", "BloodGlucose_Level", "Gender", "HbA1c_Level", "Heart_Disease", "Hypertension",
                     "ID", "Name", "Smoking_History"])
    failures, drift = {}, {}
    for r in table(spark, sf001, "topic_messages").collect():
        doc, ok = _loads(r.value)
        if not ok or not isinstance(doc, dict):
            continue
        for k, v in doc.items():
            d = drift.setdefault((r.topic, k), [0, set()])
            d[0] += 1
            d[1].add(_json_kind(v))
        if r.topic == "records-main":
            continue
        bad = []
        for f in fields:
            k = _json_kind(doc[f]) if f in doc else None
            present = k is not None and k != "null"
            if f in number:
                fail = present and k not in ("integer", "decimal")
            elif f in integer:
                fail = present and k != "integer"
            else:
                fail = present and k != "string"
            if f == "ID" and not present:
                fail = True
            if fail:
                bad.append(f)
        if bad:
            failures[(r.topic, r.partition, r.offset)] = bad
    got = {(r.topic, r.partition, r.offset): list(r.failed_fields) for r in topics.health_typed_validation(spark, sf001).collect()}
    assert got == failures
    got_drift = {(r.topic, r.field): [r.messages, set(r.json_types)] for r in topics.schema_drift_by_topic(spark, sf001).collect()}
    assert got_drift == {k: [v[0], v[1]] for k, v in drift.items()}


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return v.text


class _Num:
    def __init__(self, text):
        self.text = text


def _float_text(s):
    v = float(s)
    return _Num("NaN" if v != v else ("Infinity" if v == float("inf") else ("-Infinity" if v == float("-inf") else repr(v))))


def _decode_strings(value, fields):
    if value is None:
        return tuple([None] * len(fields))
    try:
        doc = json.loads(bytes(value).decode("utf-8"), parse_int=_Num, parse_float=_float_text,
                         parse_constant=_float_text)
    except (ValueError, UnicodeDecodeError):
        return tuple([None] * len(fields))
    if not isinstance(doc, dict):
        return tuple([None] * len(fields))
    return tuple(_as_text(doc.get(f)) for f in fields)


def test_current_state_matches_python(spark, odd):
    import math

    fields = {"Age": float, "BMI": float, "BloodGlucose_Level": int, "Gender": str, "HbA1c_Level": float,
              "Heart_Disease": int, "Hypertension": int, "Name": str, "Smoking_History": str}

    def typed(v, t):
        if t is float:
            return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v) else None
        if t is int:
            return v if _is_int(v) else None
        return v if isinstance(v, str) else None

    best = {}
    for r in table(spark, odd, "topic_messages").filter("topic in ('vitals-minutely', 'vitals-once')").collect():
        doc, ok = _loads(r.value)
        if not ok or not isinstance(doc, dict) or not _is_int(doc.get("ID")) or abs(doc["ID"]) >= 2**63:
            continue
        order = (r.timestamp, r.offset, r.partition, r.topic)
        if doc["ID"] not in best or order > best[doc["ID"]][0]:
            best[doc["ID"]] = (order, tuple(typed(doc.get(f), t) for f, t in fields.items()))
    want = sorted(((i,) + v + (o[0], o[3], o[2], o[1]) for i, (o, v) in best.items()), key=repr)
    got = sorted((tuple(r) for r in topics.health_current_state_upsert(spark, odd).collect()), key=repr)
    assert got == want


def test_key_mismatch_matches_python(spark, sf001):
    want = set()
    for r in table(spark, sf001, "topic_messages").filter("key is not null").collect():
        doc, ok = _loads(r.value)
        if not ok or not isinstance(doc, dict):
            continue
        value_id = _decode_strings(r.value, ["ID"])[0]
        key_text = bytes(r.key).decode("utf-8", "replace")
        if value_id is None or value_id != key_text:
            want.add((r.topic, r.partition, r.offset, key_text, value_id))
    got = {tuple(r) for r in topics.key_value_id_mismatch(spark, sf001).collect()}
    assert got == want


def test_type_check_looks_up_each_member_once(spark, sf0001):
    messages = topics.with_doc(topics.messages(spark, sf0001))
    failing = topics.health_field_failures(messages).filter(F.size("failed_fields") > 0)
    plan = failing._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"$['{f}']") for f in topics.HEALTH_FIELDS] == [1] * len(topics.HEALTH_FIELDS)
