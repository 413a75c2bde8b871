"""JSON decode/encode, casts and snapshot expansion on small rows built here."""

import math

from pyspark.sql import functions as F

from relaypoint.functions.casts import cast_text, truncate_to_int
from relaypoint.functions.json import (
    decode_json_floats, decode_json_strings, decode_json_typed, encode_json, json_kind, parse_json,
)
from relaypoint.schemas import HEALTH_FIELDS, TRUNCATED_MEASURES
from relaypoint.session import apply_json_settings
from relaypoint.sources.snapshots import snapshot_elements

# A sample record of the health feed, under a neutral name.
GOLDEN = ('{"Age":62.0,"BMI":36.39,"BloodGlucose_Level":85,"Gender":"Female","HbA1c_Level":6.1,'
          '"Heart_Disease":0,"Hypertension":0,"ID":60001,"Name":"Person One","Smoking_History":"never"}')


def texts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_string_decode_keeps_numbers_as_written(spark):
    df = texts(spark, ['{"Age":62.0,"BMI":1.50,"ID":1e3,"Name":"x"}', '{"Age":NaN,"BMI":80}'])
    d = decode_json_strings(F.col("v"), ["Age", "BMI", "ID", "Name"])
    rows = [tuple(r) for r in df.select(d.alias("d")).select("d.*").collect()]
    assert rows == [("62.0", "1.5", "1000.0", "x"), ("NaN", "80", None, None)]


def test_string_decode_tells_bare_nan_from_quoted_text(spark):
    df = texts(spark, ['{"a":NaN,"b":"\\"NaN\\""}', '{"a":"\\"a\\":NaN","b": -Infinity}', '{"a":"\\"Infinity\\"","b":"NaN"}'])
    got = [tuple(r[0]) for r in df.select(decode_json_strings(F.col("v"), ["a", "b"])).collect()]
    assert got == [("NaN", '"NaN"'), ('"a":NaN', "-Infinity"), ('"Infinity"', "NaN")]


def test_string_decode_is_case_sensitive_and_keeps_bad_messages(spark):
    df = texts(spark, ['{"age":5,"Age":7}', "not json", "", None, "[1,2]", '{"Age":62.0,"BMI":3'])
    d = decode_json_strings(F.col("v"), ["Age"])
    assert [r[0] for r in df.select(d["Age"]).collect()] == ["7", None, None, None, None, None]


def test_golden_record_lands_as_expected_csv_fields(spark):
    df = texts(spark, [GOLDEN])
    d = decode_json_strings(F.col("v"), HEALTH_FIELDS)
    row = df.select(d.alias("d")).select("d.*").first()
    assert ",".join(row) == "62.0,36.39,85,Female,6.1,0,0,60001,Person One,never"
    others = [f for f in HEALTH_FIELDS if f not in TRUNCATED_MEASURES]
    t = decode_json_floats(F.col("v"), TRUNCATED_MEASURES, others, HEALTH_FIELDS)
    cols = [truncate_to_int(t[f]) if f in TRUNCATED_MEASURES else t[f] for f in HEALTH_FIELDS]
    row = df.select(*cols).first()
    assert ",".join(str(x) for x in row) == "62,36,85,Female,6,0,0,60001,Person One,never"


def test_truncation_toward_zero_and_bad_numbers(spark):
    df = spark.createDataFrame([(6.6,), (-6.6,), (float("nan"),), (3e10,), (None,)], "x float")
    assert [r[0] for r in df.select(truncate_to_int(F.col("x"))).collect()] == [6, -6, None, None, None]


def test_float_decode_nulls_only_the_mistyped_field(spark):
    df = texts(spark, ['{"Age":"6.6","BMI":62.0,"Name":"a"}'])
    d = decode_json_floats(F.col("v"), ["Age", "BMI"], ["Name"], ["Age", "BMI", "Name"])
    assert tuple(df.select(d.alias("d")).select("d.*").first()) == (None, 62.0, "a")


def test_typed_decode_is_strict_about_kinds(spark):
    df = texts(spark, ['{"Age":80,"ID":7.0,"Name":5,"BMI":NaN}', '{"Age":"1","ID":7,"Name":"n","BMI":2.5}'])
    d = decode_json_typed(F.col("v"), {"Age": "double", "ID": "bigint", "Name": "string", "BMI": "double"})
    rows = [tuple(r) for r in df.select(d.alias("d")).select("d.*").collect()]
    assert rows == [(80.0, None, None, None), (None, 7, "n", 2.5)]


def test_json_kinds(spark):
    apply_json_settings(spark)
    vals = ['{"a":1}', "[1]", '"s"', "1", "1.5", "1e3", "NaN", "true", "null", "{bad"]
    df = texts(spark, vals)
    kinds = [r[0] for r in df.select(json_kind(parse_json(F.col("v")))).collect()]
    assert kinds == ["object", "array", "string", "integer", "decimal", "decimal", "nan", "boolean", "null", None]


def test_encode_omits_nulls_and_quotes_nan(spark):
    df = spark.createDataFrame([(None, float("nan"), "x"), (None, None, None)], "a int, b double, c string")
    assert [r[0] for r in df.select(encode_json(F.col("a"), F.col("b"), F.col("c"))).collect()] == [
        '{"b":"NaN","c":"x"}', "{}"]


def test_delimited_text_casts(spark):
    df = texts(spark, ["62.7", "62.0", "0.5", "-3.9", "", "abc", "1e3", None])
    ints = [r[0] for r in df.select(cast_text(F.col("v"), "int")).collect()]
    assert ints == [62, 62, 0, -3, None, None, None, None]


def test_snapshot_elements_counts_arrays_and_lone_objects(spark):
    apply_json_settings(spark)
    rows = [(1, 200, '[{"ID":1},{"ID":2,"Age":NaN}]'), (2, 200, '{"ID":3}'), (3, 200, "[]"),
            (4, 503, "<html>"), (5, 200, '[{"ID":4}'), (6, None, None), (7, 200, "5")]
    s = spark.createDataFrame(rows, "poll_id long, status_code int, body string")
    e = snapshot_elements(s).select("poll_id", "element_no").collect()
    assert sorted(tuple(r) for r in e) == [(1, 0), (1, 1), (2, 0)]


def test_encode_then_typed_decode_round_trip(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.tuples(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)),
                              st.one_of(st.none(), st.text(max_size=8)),
                              st.one_of(st.none(), st.integers(-2**40, 2**40))), min_size=1, max_size=5))
    def check(rows):
        df = spark.createDataFrame(rows, "a double, b string, c long")
        enc = df.select(encode_json(F.col("a"), F.col("b"), F.col("c")).alias("v"))
        dec = enc.select(decode_json_typed(F.col("v"), {"a": "double", "b": "string", "c": "bigint"}).alias("d"))
        back = [tuple(r) for r in dec.select("d.*").collect()]
        for got, want in zip(back, rows):
            assert got[1:] == want[1:]
            assert (got[0] is None and want[0] is None) or math.isclose(got[0], want[0], rel_tol=1e-12, abs_tol=1e-12)

    check()


def test_only_one_whole_json_document_decodes(spark):
    from relaypoint.functions.json import decode_json_floats, decode_json_strings, decode_json_typed, root_kind

    # Made-up payloads: the first three are valid, the others are damaged on purpose.
    good = ['{"ID":1}', ' {"ID":1}\n', '{"ID":1,"x":[{"ID":2}]}']
    bad = ['{"ID":1} x', '{"ID":1}{"ID":2}', '{"ID":1},{"ID":2}', "{'ID':1}", '{"ID":1]} x', '{"ID":1', "", " "]
    text = F.col("text")
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "text string").select(
        "text", root_kind(text).alias("kind"), decode_json_strings(text, ["ID"])["ID"].alias("s"),
        decode_json_typed(text, {"ID": "bigint"})["ID"].alias("t"),
        decode_json_floats(text, ["ID"], [], ["ID"])["ID"].alias("f")).collect()
    assert {r.text: tuple(r[1:]) for r in rows} == {
        **{t: ("object", "1", 1, 1.0) for t in good}, **{t: (None,) * 4 for t in bad}}
    kinds = spark.createDataFrame([("null",), ("[]",), ("5",)], "text string").select(root_kind(text)).collect()
    assert [k[0] for k in kinds] == ["null", "array", "integer"]
