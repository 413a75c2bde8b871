"""Find benchmark passages in training documents with one FM-index per shard.

A shard is one Arrow batch of documents.  Its text becomes a sequence of word
numbers in which every word that no benchmark item uses is a separator, and
stretches shorter than the shortest phrase are left out: no phrase can lie
there.  Each phrase is searched backwards through the ranks of a wavelet matrix
over the Burrows-Wheeler transform.  Occurrences are placed by stepping to the
next sampled suffix, and their words are merged into removal spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.common import table
from .common import WORD_BYTES, join_small, per_batch, stage

WINDOW = 13
# Words of benchmark text that are searched for at once; more are searched in further passes.
BLOCK_WORDS = 2_000_000
SAMPLE_EVERY = 16
# What WORD_BYTES finds, in text that is neither encoded nor in lower case.
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
SPANS = "array<struct<start: bigint, end: bigint>>"


class FMIndex:
    """Search and locate phrases in ``symbols``: numbers from 1 on, 0 separating stretches, also first and last."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        order = self.suffix_order(symbols)
        self.bits = max(1, int(n_symbols).bit_length())
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=(1 << self.bits)))])
        self.levels, column = [], symbols[order - 1]
        for b in range(self.bits - 1, -1, -1):
            bit = (column >> b) & 1
            packed = np.zeros(len(bit) // 64 * 8 + 8, np.uint8)
            some = np.packbits(bit.astype(np.uint8), bitorder="little")
            packed[: len(some)] = some
            marks = packed.view("<u8")
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])
            self.levels.append((marks, ones, len(bit) - int(bit.sum())))
            column = np.concatenate([column[bit == 0], column[bit == 1]])
        every = np.arange(1 << self.bits)
        self.begin = self.descend(every, np.zeros(len(every), np.int64))
        starts = np.concatenate([[False], symbols[:-1] == 0])
        sampled = (order % SAMPLE_EVERY == 0) | starts[order]
        self.rows, self.places = np.flatnonzero(sampled), order[sampled]

    @staticmethod
    def suffix_order(symbols: np.ndarray) -> np.ndarray:
        """Suffixes in order, by doubling the compared length.  Separators differ, so no comparison passes one."""
        gaps = symbols == 0
        rank = np.where(gaps, np.cumsum(gaps) - 1, symbols.astype(np.int64) + gaps.sum())
        length, n = 1, len(symbols)
        while True:
            after = np.zeros(n, np.int64)
            after[:-length or None] = rank[length:] + 1
            key = rank * (rank.max() + 2) + after
            order = np.argsort(key, kind="stable")
            step = np.diff(key[order]) != 0
            if step.all():
                return order
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(step)])
            length *= 2

    def ones_before(self, level: int, place: np.ndarray) -> np.ndarray:
        marks, ones, _ = self.levels[level]
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return ones[place >> 6] + np.bitwise_count(marks[place >> 6] & below)

    def descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for level in range(self.bits):
            ones = self.ones_before(level, place)
            one = (symbol >> (self.bits - 1 - level)) & 1 == 1
            place = np.where(one, self.levels[level][2] + ones, place - ones)
        return place

    def back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where the rows before ``row`` land that have ``symbol`` before their suffix."""
        return self.first[symbol] + self.descend(symbol, row) - self.begin[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows ``[low, high)`` of each phrase.  Phrases are rows of numbers, padded with 0 on the left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.first[-1], np.int64)
        for column in phrases.T[::-1]:
            on = np.flatnonzero((column > 0) & (low < high))
            low[on], high[on] = self.back(column[on], low[on]), self.back(column[on], high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The places in the text at which the suffixes of ``rows`` start."""
        found, mine, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(mine):
            at = np.searchsorted(self.rows, rows)
            at[at == len(self.rows)] = 0
            hit = self.rows[at] == rows
            found[mine[hit]] = self.places[at[hit]] + steps
            mine, rows = mine[~hit], rows[~hit]
            symbol = np.zeros(len(rows), np.int64)
            place = rows
            for level, (marks, _, zeros) in enumerate(self.levels):
                bit = (marks[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1
                ones = self.ones_before(level, place)
                place = np.where(bit, zeros + ones, place - ones)
                symbol = symbol * 2 + bit
            rows = self.first[symbol] + place - self.begin[symbol]
            steps += 1
        return found


class Phrases:
    """Windows of benchmark items as numbers, and the items that each window is from."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple, set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in WORD_BYTES.findall(text.encode().lower())]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[i: i + window]), set()).add(item)
        self.rows = np.array([[0] * (window - len(w)) + list(w) for w in owners], np.int64).reshape(-1, window)
        self.lengths = (self.rows > 0).sum(axis=1)
        self.items = [sorted(x) for x in owners.values()]


def stretches(numbers: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of at least ``shortest`` non-zero numbers, parted by zeros, and where each number was."""
    edge = np.diff(np.concatenate([[0], (numbers > 0).astype(np.int8), [0]]))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    long = ends - starts >= shortest
    starts, sizes = starts[long], (ends - starts)[long]
    first = np.cumsum(sizes) - sizes
    origin = np.repeat(starts - first, sizes) + np.arange(sizes.sum())
    symbols, place = np.zeros(sizes.sum() + len(sizes) + 1, np.int64), np.zeros(sizes.sum() + len(sizes) + 1, np.int64)
    at = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(sizes) + 1), sizes)
    symbols[at], place[at] = numbers[origin], origin
    return symbols, place


def find_phrases(texts: list[str | None], phrases: Phrases) -> tuple[list[int], np.ndarray, np.ndarray, list[set[str]]]:
    """For one shard: words of each text, where each text starts in the shard, words hit, and items found in each."""
    get, numbers, sizes = phrases.numbers.get, [], []
    for text in texts:
        words = WORD_BYTES.findall((text or "").encode().lower())
        sizes.append(len(words))
        numbers.append(np.fromiter((get(w, 0) for w in words), np.int64, len(words)))
        numbers.append(np.zeros(1, np.int64))
    starts = np.cumsum([0, *(n + 1 for n in sizes)])
    change, items = np.zeros(starts[-1] + 1, np.int64), [set() for _ in texts]
    if len(phrases.rows) and len(texts):
        symbols, place = stretches(np.concatenate(numbers), int(phrases.lengths.min()))
        if len(symbols) > 1:
            index = FMIndex(symbols, len(phrases.numbers))
            low, high = index.search(phrases.rows)
            found = np.repeat(np.arange(len(low)), np.maximum(high - low, 0))
            rows = np.arange(len(found)) - np.repeat(np.cumsum(np.maximum(high - low, 0)) - high, np.maximum(high - low, 0))
            at = place[index.locate(rows)]
            np.add.at(change, at, 1)
            np.add.at(change, at + phrases.lengths[found], -1)
            pairs = np.unique(np.stack([np.searchsorted(starts, at, "right") - 1, found]), axis=1)
            for doc, phrase in pairs.T.tolist():
                items[doc].update(phrases.items[phrase])
    return sizes, starts, np.cumsum(change)[:-1] > 0, items


def hit_spans(hit: np.ndarray) -> list[tuple[int, int]]:
    edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    return list(zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist()))


def searcher(phrases: Phrases, last: bool):
    """Adds one block's hits to those of earlier blocks.  Spans count words, and after the last block code points."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, texts, earlier, known = (batch.column(i) for i in range(4))
        texts = texts.to_pylist()
        sizes, starts, hit, items = find_phrases(texts, phrases)
        spans, hits = [], []
        for i, text in enumerate(texts):
            mine = hit[starts[i]: starts[i] + sizes[i]]
            for s in earlier[i].as_py() or ():
                mine[s["start"]: s["end"]] = True
            items[i].update(known[i].as_py() or ())
            hits.append(int(mine.sum()))
            found = hit_spans(mine) if hits[-1] else []
            if found and last:
                places = [m.span() for m in WORD.finditer(text)]
                found = [(places[a][0], places[b - 1][1]) for a, b in found]
            spans.append([{"start": a, "end": b} for a, b in found])
        columns = {"doc_id": ids, "text": pa.nulls(len(ids), pa.string()) if last else batch.column(1),
                   "spans": pa.array(spans, span), "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                   "n_words": pa.array(sizes, pa.int64()), "n_hit": pa.array(hits, pa.int64())}
        return pa.RecordBatch.from_pydict(columns)

    return search


def blocks(benchmark: DataFrame, block_words: int) -> Iterator[Phrases]:
    """The benchmark in parts of bounded size, so that neither the caller nor a task holds more of it."""
    items, size = [], 0
    for row in benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        items.append((row[0] or "", row[1]))
        size += row[1].count(" ") + 1
        if size >= block_words:
            yield Phrases(items)
            items, size = [], 0
    yield Phrases(items)


def overlaps(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Benchmark passages in each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    A passage is 13 consecutive words of an item, or all words of a shorter
    one, in any case.  Returns ``n_words``, ``n_hit`` (words inside passages),
    ``items`` (sorted ids of items with a passage here; a null id is empty) and
    ``spans``, the merged stretches of text to remove, in code points.  Null
    texts have no words; an empty benchmark hits nothing.
    """
    schema = f"doc_id bigint, text string, spans {SPANS}, items array<string>, n_words bigint, n_hit bigint"
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.lit(None).cast(SPANS).alias("spans"),
                       F.lit(None).cast("array<string>").alias("items"))
    parts = blocks(benchmark, block_words)
    part = next(parts)
    while part is not None:
        following = next(parts, None)
        rows = per_batch(rows.select("doc_id", "text", "spans", "items"), searcher, schema, part, following is None)
        part = following
    return rows.drop("text")


def contaminated(n_words: str = "n_words", n_hit: str = "n_hit"):
    """At least a twentieth of the words lie in benchmark passages."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def without_spans(text: Column, spans: Column) -> Column:
    """A text without its ``spans`` (sorted, apart, in code points)."""
    end = lambda i: F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)).cast("int")
    start = lambda i: F.coalesce(F.get(spans, i)["start"], F.length(text)).cast("int")
    kept = F.transform(F.sequence(F.lit(0), F.size(spans)), lambda i: F.substr(text, end(i) + 1, start(i) - end(i)))
    return F.array_join(kept, "")


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated ones; what the others have in common with the benchmark is cut out of their text.

    A column ``n_chars``, if there is one, counts the characters that are left.
    """
    found = overlaps(docs, benchmark).where("n_hit > 0").select("doc_id", "spans", contaminated().alias("_out"))
    found = stage(found.dropDuplicates(["doc_id"]), "benchmark-passages")
    rows = join_small(docs, found, "doc_id", "left", broadcast_rows=200_000).where(~F.coalesce("_out", F.lit(False)))
    rows = rows.withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(without_spans(F.col("text"), F.col("spans"))))
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(size))
    return rows.select(*docs.columns)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of all documents with the benchmark, and which of them are contaminated."""
    found = overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"), "spans")
