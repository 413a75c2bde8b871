"""Distributed operators against brute-force versions on small made-up rows."""

import random

import pandas as pd
from pyspark.sql import functions as F

from relaypoint.operators.identity import connected_components
from relaypoint.operators.offsets import covered_by, with_previous, with_prior_max
from relaypoint.operators.stats import exact_median
from relaypoint.plans.exports import csv_roundtrip, json_pages, write_csv


def _messages(spark, n=300, seed=3):
    rnd = random.Random(seed)
    rows, off = [], {}
    for _ in range(n):
        t, p = rnd.choice(["a", "b"]), rnd.randint(0, 2)
        off[(t, p)] = off.get((t, p), -1) + rnd.choice([1, 1, 1, 2, 5])
        rows.append((t, p, off[(t, p)], rnd.randint(0, 10_000), rnd.choice([b"k", b"j", None])))
    return spark.createDataFrame(rows, "topic string, partition int, offset long, ts long, key binary"), rows


def test_previous_message_across_small_blocks(spark):
    df, rows = _messages(spark)
    got = {(r.topic, r.partition, r.offset): (r.prev_offset, r.prev_ts)
           for r in with_previous(df, ["ts"], block=4).collect()}
    pdf = pd.DataFrame(rows, columns=["topic", "partition", "offset", "ts", "key"]).sort_values("offset")
    for (t, p), g in pdf.groupby(["topic", "partition"]):
        prev = (None, None)
        for o, ts in zip(g["offset"], g["ts"]):
            assert got[(t, p, o)] == prev
            prev = (o, ts)


def test_prior_max_across_small_blocks(spark):
    df, rows = _messages(spark)
    got = {(r.topic, r.partition, r.offset): r.high for r in with_prior_max(df, "ts", "high", block=3).collect()}
    pdf = pd.DataFrame(rows, columns=["topic", "partition", "offset", "ts", "key"]).sort_values("offset")
    for (t, p), g in pdf.groupby(["topic", "partition"]):
        high = None
        for o, ts in zip(g["offset"], g["ts"]):
            assert got[(t, p, o)] == high
            high = ts if high is None else max(high, ts)


def test_range_cover_matches_brute_force(spark):
    df, rows = _messages(spark)
    ranges = [("q1", "a", 0, 0, 7), ("q1", "a", 0, 9, 30), ("q2", "b", 1, 3, 50), ("q2", "a", 2, 0, 1)]
    r = spark.createDataFrame(ranges, "query_name string, topic string, partition int, start_offset long, end_offset long")
    got = sorted((x.query_name, x.topic, x.partition, x.offset)
                 for x in covered_by(df, r, ["query_name"], block=4).collect())
    want = sorted((q, t, p, o) for (q, t, p, s, e) in ranges for (tt, pp, o, _, _) in rows
                  if tt == t and pp == p and s <= o < e)
    assert got == want


def test_connected_components_follow_chains(spark):
    # Made-up membership rows: 1-2 share g1, 2-3 share g2, 3-4 share g3; 5 alone; 6-7 share g4.
    m = [(1, "g1"), (2, "g1"), (2, "g2"), (3, "g2"), (3, "g3"), (4, "g3"), (6, "g4"), (7, "g4")]
    nodes = spark.createDataFrame([(i,) for i in range(1, 8)], "ID long")
    mem = spark.createDataFrame(m, "ID long, group_key string")
    got = {r.ID: r.cluster_id for r in connected_components(mem, nodes).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 6}


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", 10), ("a", 4), ("b", 5), ("b", 5), ("b", 9), (None, 2)],
                               "g string, v long")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    assert got == {"a": 3.5, "b": 5.0, None: 2.0}


def test_json_pages_round_trip(spark):
    import json

    rows = [(i % 7, f"n{i}" if i % 3 else None, float(i) / 4) for i in range(2500)]
    df = spark.createDataFrame(rows, "ID long, Name string, Age double")
    pages = json_pages(df, [F.col("ID"), F.col("Name").asc_nulls_first(), F.col("Age")], page_size=1000).collect()
    assert sorted(p.page for p in pages) == [0, 1, 2]
    back = []
    for p in sorted(pages, key=lambda p: p.page):
        recs = json.loads(p.body)
        assert len(recs) == (1000 if p.page < 2 else 500)
        back += [(r["ID"], r.get("Name"), r["Age"]) for r in recs]
    assert back == sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or "", r[2]))


def test_block_split_sessions_match_brute_force(spark):
    from relaypoint.operators.offsets import sessionize

    rnd = random.Random(11)
    # Made-up activity: one hot key and a few quiet ones, with gaps around the 30-minute edge.
    rows, t = [], {}
    for _ in range(600):
        k = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        t[k] = t.get(k, 1_700_000_000) + rnd.choice([5, 60, 1799, 1800, 1801, 4000, 90_000])
        rows.append((k, t[k]))
    df = spark.createDataFrame(rows, "k string, s long").select("k", F.timestamp_seconds("s").alias("ts"))
    got = sorted(tuple(r) for r in sessionize(df, "k", "ts", 1800, block_seconds=3600).collect())
    import datetime

    want = []
    for k in {r[0] for r in rows}:
        ts = sorted(s for kk, s in rows if kk == k)
        start = prev = ts[0]
        n = 1
        for s in ts[1:]:
            if s - prev < 1800:
                n += 1
            else:
                want.append((k, start, prev + 1800, n))
                start, n = s, 1
            prev = s
        want.append((k, start, prev + 1800, n))

    got_utc = sorted((k, a.replace(tzinfo=None), b.replace(tzinfo=None), n) for k, a, b, n in got)
    assert [(k, int((a - datetime.datetime(1970, 1, 1)).total_seconds()), int((b - datetime.datetime(1970, 1, 1)).total_seconds()), n)
            for k, a, b, n in got_utc] == sorted(want)


def test_a_chain_of_250_links_is_one_component(spark):
    ids = spark.range(251).withColumnRenamed("id", "ID")
    pairs = ids.select("ID", F.explode(F.array("ID", F.col("ID") + 1)).alias("group_key"))
    apart = spark.range(1000, 1002).withColumnRenamed("id", "ID")
    found = connected_components(pairs, ids.union(apart)).groupBy("cluster_id").count().collect()
    assert sorted(map(tuple, found)) == [(0, 251), (1000, 1), (1001, 1)]


def test_links_join_their_ends(spark):
    from relaypoint.operators.identity import linked_components

    links = spark.createDataFrame([(5, 2), (9, 5), (7, 7)], "a long, b long")
    found = linked_components(links, spark.createDataFrame([(2,), (5,), (7,), (8,), (9,)], "ID long"), "ID").collect()
    assert sorted(map(tuple, found)) == [(2, 2), (5, 2), (7, 7), (8, 8), (9, 2)]


def test_csv_keeps_null_empty_text_and_every_mark_apart(spark, tmp_path):
    rows = [("\\N", "a"), (None, "b"), ("", "c"), ('"x"', "d"), ("a\nb\\", "e"), ("\\", '\\"'), (" x ", ","), (None, None), ("", None)]
    write_csv(spark.createDataFrame(rows, "x string, y string"), str(tmp_path / "csv"))
    assert sorted(map(repr, map(tuple, csv_roundtrip(spark, str(tmp_path / "csv")).collect()))) == sorted(map(repr, rows))
