"""Collocations against a count of every phrase, on texts made up here."""

import random
import re
from collections import Counter

import pytest

from relaypoint.llm import phrases


def plain(rows, top, least):
    counts, out = {}, []
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q[i:i + k] for q, b in common.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                   if 100 * b >= 80 * f[q[i:i + k]]}
        found = []
        for p, a in common.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(9)
    vocabulary = ["the", "Of", "new", "york", "city", "ß", "a\x1cb", "über", *(f"w{i}" for i in range(40))]
    made = []
    for i in range(150):
        words = []
        for _ in range(rnd.randint(1, 40)):
            words += rnd.choice([["new", "York"], ["new", "york", "CITY"], [rnd.choice(vocabulary)], ["so", "so", "so", "so"]])
            words[-1] += rnd.choice(["", "", "", ",", "\n", "."])
        made.append((rnd.choice(["en", "en", "de", None, "und"]), " ".join(words)))
    return made + [("en", None), (None, ""), ("fr", "alone"), ("de", "lang " * 3000)]


@pytest.mark.parametrize("top, least", [(2000, 5), (10, 3), (1, 2)])
def test_collocations_match_full_counts(spark, rows, top, least):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, a int").repartition(3)
    assert sorted(map(tuple, phrases.collocations(docs, top, least).collect())) == plain(rows, top, least)


def test_an_empty_table_has_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
