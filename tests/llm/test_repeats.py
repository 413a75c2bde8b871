"""Removal of repeated passages against a plain search, on texts made up here."""

import os
import random
import re

import pyarrow as pa

from relaypoint.llm import repeats


def plain(rows, window):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - window + 1):
            if (passage := tuple(words[k:k + window])) in seen:
                gone.update(range(k, k + window))
            seen.add(passage)
        out[i] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    return out


def test_repeats_match_plain_search(spark):
    rnd = random.Random(6)
    word = lambda: rnd.choice("abcdefghij") + str(rnd.randrange(60))
    passages = [[word() for _ in range(rnd.randint(15, 70))] for _ in range(8)]
    texts = []
    for _ in range(120):
        words = []
        for _ in range(rnd.randint(1, 5)):
            words += rnd.choice(passages) if rnd.random() < 0.5 else [word() for _ in range(rnd.randint(1, 40))]
        texts.append(" ".join(words))
    texts += [texts[3], texts[3] + " ", None, "", " \n", "x " * 19, "long " * 5000, "é ü " * 30, texts[5].upper()]
    rows = list(enumerate(texts, -3))
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in rows], "doc_id long, text string, start int, words string").repartition(3)
    for window, shard in ((20, 200_000), (20, 50), (5, 300)):
        got = {r.doc_id: tuple(r)[1:] for r in repeats.without_repeats(docs, window, shard).collect()}
        assert got == plain(rows, window)


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted(tuple(r)[2:] for r in repeats.without_repeats(docs).collect()) == [(30, 0), (30, 0), (30, 30)]
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_automata_are_written_compressed(tmp_path):
    words = " ".join(f"w{i % 700}" for i in range(3000))
    part = pa.table({"shard": [0], "doc_id": [1], "place": [0], "words": [words]})
    path = repeats.automaton_writer(str(tmp_path))(part).column("path")[0].as_py()
    plain = len(repeats.SuffixAutomaton([(1, 0, words)]).dump())
    assert os.path.getsize(path) < plain / 2
    rows = pa.RecordBatch.from_pydict({"doc_id": [2], "place": [0], "words": ["x " + words[:400]], "path": [path]})
    assert repeats.earlier_spans(20)(rows).num_rows == 1
