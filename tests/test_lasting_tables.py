"""Tables that last from run to run, and producers that fail, on records made up here."""

import datetime
import json
import random

from pyspark.sql import functions as F

from relaypoint.functions.json import decode_json_strings, decode_json_typed, json_kind, parse_json
from relaypoint.operators.keyed_table import KeyedTable, newest
from relaypoint.plans import  topics
from relaypoint.session import apply_json_settings, run_dir
from relaypoint.sources.snapshots import json_records

START = datetime.datetime(2026, 3, 1)


def test_merges_insert_update_and_delete(spark):
    t = KeyedTable(spark, run_dir(spark, "keyed"), "k string, v int, at int", ("k",), buckets=4)
    assert not t.exists() and t.read().count() == 0
    rows = lambda *r: spark.createDataFrame(list(r), "k string, v int, at int")
    t.merge(rows(("a", 1, 1), ("b", 2, 1), (None, 3, 1)), newest(["at"]))
    t.merge(rows(("a", 9, 0), ("b", 5, 2), ("c", 7, 1)), newest(["at"]))
    assert sorted(map(tuple, t.read().collect()), key=str) == sorted([("a", 1, 1), ("b", 5, 2), (None, 3, 1), ("c", 7, 1)], key=str)
    before = t.read()
    t.merge(rows(("a", 0, 0), ("c", 0, 0)), lambda old, new: F.when(new.isNull(), old))
    assert {r.k for r in t.read().collect()} == {"b", None}
    assert before.count() == 4  # readers of the old version go on
    t.merge(rows(), newest(["at"]))
    assert t.read().count() == 2


def snapshots(spark, rows):
    return spark.createDataFrame(
        [(i, 1, u, START + datetime.timedelta(seconds=s), c, None if b is None else b if isinstance(b, str) else json.dumps(b))
         for i, u, s, c, b in rows],
        "poll_id long, endpoint_id long, url string, requested_at timestamp, status_code int, body string")


def live(spark, rows):
    fields = {f: None for f in topics.HEALTH_STATE_FIELDS}
    full = [{**fields, "ID": i, "Name": n, "updated_at": START + datetime.timedelta(seconds=s), "source_topic": "t",
             "source_partition": 0, "source_offset": o} for i, n, s, o in rows]
    return spark.createDataFrame(full, topics.HEALTH_STATE_SCHEMA)


def test_history_does_not_depend_on_the_order_of_messages(spark):
    start = [(1, "old", 1), (2, "two", 0)]
    portions = [[(1, "new", 5, 2), (3, "three", 1, 1)], [(1, "older", 3, 9)], [(1, "same time", 5, 1), (3, None, 2, 0)]]
    for order in (portions, portions[::-1], portions + portions):
        t = KeyedTable(spark, run_dir(spark, "history"), topics.HISTORY_COLUMNS, ("ID",), buckets=4)
        source = spark.createDataFrame(start, "ID long, Name string, Diabetes long")
        t.merge(source, lambda old, new: F.struct(*(
            (new[f.name] if f.name in source.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in spark.createDataFrame([], topics.HISTORY_COLUMNS).schema)))
        for rows in order:
            topics.merge_live_records(t, live(spark, rows))
        got = {r.ID: (r.Name, r.Diabetes, r.live_at and (r.live_at - START).seconds) for r in t.read().collect()}
        assert got == {1: ("new", 1, 5), 2: ("two", 0, None), 3: (None, None, 2)}


def test_a_second_run_keeps_the_lasting_state(spark, sf0001):
    base = run_dir(spark, "state")
    first = sorted(map(str, topics.health_current_state_upsert(spark, sf0001, base).collect()))
    assert first and sorted(map(str, topics.health_current_state_upsert(spark, sf0001, base).collect())) == first


def test_only_whole_json_documents_decode(spark):
    apply_json_settings(spark)
    # Made up: texts that a parser accepts in part, or only inside a larger document.
    bad = ['{"ID":1}],"x":[1', '{"ID":1}],"documents":[{"ID":2}', '{"ID":1} x', '{"ID":1}{"ID":2}', '{"ID":1},{"ID":2}', "{'ID':1}", "",
           '{"ID":1', '{"ID":1}},"x":{"y":1', '{"ID":1}],"complete":true}', '{"ID":1}},"documents":[{"ID":2}],"complete":true}', None]
    good = ['{"ID":1}', ' {"ID":1}\n', '{"ID":1,"x":NaN}', '{"ID":1,"x":"]},"}', '{"ID":1,"a":[{"b":2}]}']
    text = F.col("text")
    df = spark.createDataFrame([(t,) for t in bad + good], "text string")
    found = df.select(parse_json(text).isNotNull(), decode_json_strings(text, ["ID"])["ID"], decode_json_typed(text, {"ID": "bigint"})["ID"])
    assert [tuple(r) for r in found.collect()] == [(False, None, None)] * len(bad) + [(True, "1", 1)] * len(good)
    assert json_records(spark, df, "ID bigint", "text").count() == len(good)
    assert json_records(spark, spark.createDataFrame([('[{"a":1}] x',), ("[{'a':1}]",), ('[{"a":1},{"a":2}]',)], "body string"), "a int").count() == 2
    plan = df.select(decode_json_strings(text, ["ID", "a", "b"]).alias("d")).select("d.*")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_whole_numbers_of_any_size_are_integers(spark):
    numbers = {"1": "integer", "-9223372036854775809": "integer", "1e3": "decimal", "85.0": "decimal", "NaN": "nan"}
    df = spark.createDataFrame([(t,) for t in numbers], "text string")
    assert [r[0] for r in df.select(json_kind(parse_json(F.col("text")))).collect()] == list(numbers.values())


def test_equal_documents_have_one_canonical_text(spark):
    from relaypoint.functions.json import canonical_text

    texts = ['{"b":1000,"a":[1e3,"1.0","x\\\\\\"2.0"]}', '{"a":[1000.0,"1.0","x\\\\\\"2.0"],"b":1e3}']
    texts = [t[:-1] + ',"long":"' + "1.0 \\\\n" * 200_000 + '"}' for t in texts]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    one, other = (r[0] for r in df.select(canonical_text(parse_json(F.col("text")))).collect())
    assert one == other and '"1.0"' in one and "2.0" in one
