"""Find credentials in texts.

One Aho-Corasick pass over a text finds the keywords that a secret can start
with.  Only there does the regular expression of its kind run, anchored at the
hit.  Tokens that carry a checksum must also pass it, which tells real ones
from look-alikes.
"""

from __future__ import annotations

import itertools
import re
import string
import zlib

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.common import table
from .common import per_batch

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def checksum_holds(found: re.Match) -> bool:
    """The last six characters are the CRC-32 of those before them, in base 62 with leading zeros."""
    body, digits = found[1], found[2]
    value = 0
    for c in digits:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body.encode())


# Each kind: lower-case keywords that start a match, its expression, and what a match must pass.  In report order.
KINDS = {
    "assign": (
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                   re.ASCII | re.IGNORECASE),
        lambda m: len(m[2]) >= 6),
    "access": (("akia",), re.compile("AKIA[A-Z0-9]+"), lambda m: m.end() - m.start() >= 20),
    # Any three hexadecimal digits start one.
    "hex": (tuple(map("".join, itertools.product("0123456789abcdef", repeat=3))), re.compile("[0-9a-f]+"),
            lambda m: m.end() - m.start() >= 24),
    "forge": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
              re.compile("gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"), checksum_holds),
    "registry": (("npm_",), re.compile("npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"), checksum_holds),
}
BASE = ("assign", "access", "hex")
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


def keyword_automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for kind, (starts, _, _) in KINDS.items():
        for word in starts:
            words.add_word(word, (kind, len(word) - 1))
    words.make_automaton()
    return words


def find_secrets(text: str | None, keywords: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start and then kind; matches of one kind never overlap."""
    if not text:
        return []
    hits: dict[str, list[int]] = {}
    for last, (kind, back) in keywords.iter(text.encode().lower().decode()):  # lowers A-Z only, so places stay
        hits.setdefault(kind, []).append(last - back)
    found = []
    for order, (kind, (_, pattern, passes)) in enumerate(KINDS.items()):
        end = 0
        for start in sorted(hits.get(kind, ())):
            if start >= end and (match := pattern.match(text, start)):
                end = match.end()
                if passes(match):
                    found.append((start, order, kind, end))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scanner():
    keywords = keyword_automaton()
    names = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t.as_py(), keywords)]
                 for t in batch.column(1)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, names)], ["doc_id", "secrets"])

    return scan


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` for each row of ``docs``; other columns are ignored, null texts hold none."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    return per_batch(rows, scanner, f"doc_id bigint, secrets {SPANS}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts, a digest of the base kinds' places, and all places as text."""
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    places = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return secret_spans(table(spark, data_dir, "documents")).select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in BASE),
        F.sha2(places(F.filter("secrets", lambda s: s["kind"].isin(*BASE))), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"))
