"""Collocations: phrases whose words occur together more often than their parts suggest.

A phrase scores by its worst cut into two parts: its own count against the
counts of both.  Phrases grow by a word at a time, most promising first:

* No longer phrase occurs more often than its beginning.  So the counts of a
  phrase and of its own beginnings bound the scores of all that begins with it.
* Each pass over the texts counts the phrases one word longer than the most
  promising ones, at either end.  That settles which of these belong to a longer phrase
  that occurs nearly as often, and so drop out.
* A language is done when no open phrase can reach the lowest score that its
  settled ones hold a place in the report with.  Equal scores are still opened.

Tasks learn which phrases to look at from a bit table of limited size.  If it
marks too many, they count more than they need; results stay the same.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.common import table
from .common import per_batch, stage
from .near_duplicates import STEP, mix

LONGEST = 4
LEAST = 30
TOP = 2000
# A phrase drops out if a longer one has so many percent of its count.
COVERED = 80
SCALE = 2_000_000
# A table of at most 2 ** 28 bits (32 MB) goes to the tasks.
TABLE_BITS = 28
PART_CHARACTERS = 8_000_000
# Counts leave a task so many at a time.
PART_PHRASES = 100_000

BREAK = b"\xff"  # in no UTF-8 text
BREAKS = bytes.maketrans(b".,;:!?\n\x0b\f\r", BREAK * 10)


def tokens(texts: list[str | None]) -> list[bytes]:
    """The words of some texts, ASCII letters in lower case, with a ``BREAK`` wherever no phrase goes on."""
    joined = "\n".join(t or "" for t in texts).encode().lower().translate(BREAKS)
    return joined.replace(BREAK, b" " + BREAK + b" ").split()


def parts(batch: pa.RecordBatch):
    """The texts of each language, some at a time."""
    texts: dict[str, list] = {}
    sizes: dict[str, int] = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        texts.setdefault(lang, []).append(text)
        sizes[lang] = sizes.get(lang, 0) + len(text or "")
        if sizes[lang] > PART_CHARACTERS:
            yield lang, tokens(texts.pop(lang))
            del sizes[lang]
    for lang, rest in texts.items():
        yield lang, tokens(rest)


class Words(dict):
    """A number for each word, and by number its hash."""

    def __init__(self):
        self.codes: list[int] = []

    def __missing__(self, word: bytes) -> int:
        self.codes.append(xxhash.xxh64_intdigest(word))
        number = self[word] = len(self.codes)
        return number


def extended(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of phrases that are one word longer."""
    return mix(hashes * STEP + codes)


def counted(lang: str, phrases: list[bytes], counts: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "lang": pa.array([lang] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
        "a": pa.array(counts, pa.int64())})


def word_counter():
    def run(lang: str, words: list[bytes]):
        counts = Counter(words)
        del counts[BREAK]
        yield counted(lang, list(counts), list(counts.values()))

    return run


def phrase_counter(wanted: np.ndarray, sizes: list[int]):
    """Counts phrases of common words that begin or end with a wanted phrase, one word shorter."""
    shift = np.uint64(64 - (len(wanted) * 8).bit_length() + 1)

    def marked(hashes: np.ndarray) -> np.ndarray:
        bit = (hashes >> shift).astype(np.int64)
        return ((wanted[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).astype(bool)

    def run(lang: str, words: list[bytes]):
        numbers = Words()
        ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        codes = np.array([0, *numbers.codes], np.uint64)[ids]
        hashes = extended(np.full(len(ids), xxhash.xxh64_intdigest(lang.encode()), np.uint64), codes)
        common = marked(hashes) & (ids != numbers.get(BREAK, 0))
        whole = common
        for size in range(2, max(sizes) + 1):
            whole = whole[:-1] & common[size - 1:]
            if size in sizes:
                near = marked(hashes) if size > 2 else common
                at = np.flatnonzero(whole & (near[:-1] | near[1:]))
                key = ids[at]
                for k in range(1, size):
                    key = np.unique(key, return_inverse=True)[1] * (len(numbers) + 1) + ids[at + k]
                _, first, counts = np.unique(key, return_index=True, return_counts=True)
                for k in range(0, len(first), PART_PHRASES):
                    some = slice(k, k + PART_PHRASES)
                    yield counted(lang, [b" ".join(words[i: i + size]) for i in at[first[some]].tolist()], counts[some].tolist())
            hashes = extended(hashes[:-1], codes[size - 1:])

    return run


def bit_finder(bits: int):
    """The place of each phrase in a table of ``2 ** bits`` bits."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        places = []
        for lang, phrase in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = np.array([xxhash.xxh64_intdigest(lang.encode())], np.uint64)
            for word in phrase.encode().split(b" "):
                found = extended(found, np.array([xxhash.xxh64_intdigest(word)], np.uint64))
            places.append(int(found[0]) >> (64 - bits))
        return pa.RecordBatch.from_pydict({"place": pa.array(places, pa.int64())})

    return run


def packed(part: pa.Table) -> pa.Table:
    bits = np.zeros(1 << 15, np.uint8)
    bits[part.column("place").to_numpy() & (len(bits) - 1)] = 1
    return pa.table({"row": part.column("row")[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def bit_table(phrases: DataFrame, largest: int = TABLE_BITS) -> np.ndarray:
    """A table of bits in which all ``phrases`` (``lang``, ``phrase``) are marked."""
    bits = min(max(15, (16 * phrases.count()).bit_length()), largest)
    places = per_batch(phrases.select("lang", "phrase"), bit_finder, "place bigint", bits)
    rows = places.distinct().withColumn("row", F.shiftright("place", 15)).groupBy("row").applyInArrow(packed, "row bigint, bits binary")
    out = np.zeros(1 << (bits - 3), np.uint8)
    for row in rows.toLocalIterator():  # 4 KB each, and no more than the table holds
        out[row.row << 12: (row.row + 1) << 12] = np.frombuffer(row.bits, np.uint8)
    return out


def counts_of(docs: DataFrame, counter, *args) -> DataFrame:
    """``lang``, ``phrase`` and ``a``, how often it occurs."""

    def run(batches):
        count = counter(*args)
        for batch in batches:
            for lang, words in parts(batch):
                yield from count(lang, words)

    found = docs.mapInArrow(run, "lang string, phrase string, a bigint")
    return found.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds the worst cut of each phrase, and the highest score that a longer phrase with its beginning can have."""
    size = F.size(F.split("phrase", " "))
    cuts = phrases.withColumn("size", size).withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    cuts = (
        cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
        .join(left, ["lang", "left"]).join(right, ["lang", "right"])
    )
    share_of = lambda whole: F.expr(f"cast(a as decimal(20, 0)) * {SCALE} div cast({whole} as decimal(20, 0))")
    worst = F.min(F.struct(share_of("l + r").alias("score"), "k", "l", "r"))
    # A phrase that nobody asked for, found by a bit of others, may lack the counts for some cuts; it has to wait.
    found = cuts.groupBy("lang", "phrase", "a", "size").agg(
        worst.alias("cut"), F.min(share_of("l + a")).alias("bound"), F.count("*").alias("cuts"))
    return found.where(F.col("cuts") == F.col("size") - 1).select(
        "lang", "phrase", "a", "size", "cut.score", "cut.l", "cut.r", "bound")


def one_shorter(phrases: DataFrame) -> DataFrame:
    """What is left of each phrase without its last word, and without its first."""
    parts_ = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    return phrases.where("size > 2").select("lang", F.explode(parts_).alias("phrase"), "a")


def best(phrases: DataFrame, most: int, *order: Column) -> DataFrame:
    """The first ``most`` phrases of each language, numbered by ``rank``."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return phrases.withColumn("rank", rank).where(F.col("rank") <= most)


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST, covered: int = COVERED) -> DataFrame:
    """The ``top`` phrases of two to four words in each language.

    A phrase occurs ``least`` times or more, and in no longer phrase that has
    ``covered`` percent of its count.  Returns ``lang``, ``rank``, ``phrase``,
    its count ``a``, the counts ``l`` and ``r`` of the parts at its worst cut,
    the language's number of words ``n``, and the ``score``.  Phrases end at
    punctuation and line ends.  A null language is ``und``, a null text empty.
    Repeated rows count each time.  Other columns are ignored.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stage(counts_of(docs, word_counter), "words")
    common = words.where(F.col("a") >= least)
    pairs = counts_of(docs, phrase_counter, bit_table(common), [2]).where(F.col("a") >= least)
    known = stage(scored(pairs, common), "phrases")
    opened, batch = None, 2 * top
    while True:
        longer = one_shorter(known).groupBy("lang", "phrase").agg(F.max("a").alias("most"))
        state = known.join(longer, ["lang", "phrase"], "left")
        done = F.col("size") == LONGEST
        if opened is not None:
            state = state.join(opened.withColumn("opened", F.lit(True)), ["lang", "phrase"], "left")
            done = done | F.col("opened").isNotNull()
        state = stage(state.withColumn("done", done), "state")
        lasting = F.coalesce(100 * F.col("most").cast("decimal(20,0)") < covered * F.col("a").cast("decimal(20,0)"), F.lit(True))
        report = best(state.where("done").where(lasting), top, F.desc("score"), F.desc("a"), F.asc("phrase"))
        report = stage(report.select("lang", "rank", "phrase", "a", "l", "r", "score"), "report")

        # Whatever could still reach the last place of a full report, the most promising first.
        last = report.where(F.col("rank") == top).select("lang", F.col("score").alias("last"))
        promise = F.greatest("score", "bound")
        waiting = state.where("not done").join(last, "lang", "left").where(F.coalesce(promise >= F.col("last"), F.lit(True)))
        chosen = stage(best(waiting, batch, promise.desc(), F.desc("a"), F.asc("phrase")).select("lang", "phrase", "size", "a"), "chosen")
        if chosen.isEmpty():
            totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
            return report.join(totals, "lang").select(
                "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
        # The cuts of a phrase grown from three words need the counts around its inner pairs.
        grown = chosen.select("lang", "phrase").union(one_shorter(chosen).select("lang", "phrase")).distinct()
        opened = stage(grown if opened is None else grown.union(opened).distinct(), "opened")
        wanted = bit_table(common.select("lang", "phrase").union(grown))
        found = counts_of(docs, phrase_counter, wanted, list(range(3, LONGEST + 1))).where(F.col("a") >= least)
        new = stage(found.join(known, ["lang", "phrase"], "left_anti"), "grown")
        known = stage(known.union(scored(new, common.unionByName(known.select("lang", "phrase", "a")).unionByName(new))), "phrases")
        batch *= 4


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(table(spark, data_dir, "documents"))
