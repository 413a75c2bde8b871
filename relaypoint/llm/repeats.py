"""Passages that repeat earlier text, found with suffix automata and removed.

A window is a number of consecutive words, 20 by default.  A word goes if a
window around it also starts earlier: in a document with a smaller id, or
further up in its own.

1. Each window has an anchor, the smallest hash among its eight-word groups.
   Equal windows have equal anchors, so only text under an anchor that occurs
   twice can repeat.  Such stretches are a small part of the corpus.
2. Equal windows of those stretches are counted by hash.  The stretches that
   hold a repeated window first are the reference, dealt into shards of bounded
   size.  Every shard becomes a suffix automaton, written once to the shared
   folder.
3. The stretches stream through the automata of the shards that they may have
   text in common with.  The automaton compares the words themselves, and knows
   where each of its windows starts first.

Equal texts are searched once; all copies but the first go as a whole.  A
common passage has one row in each task before it is shuffled, and its
stretches are dealt over many tasks, which all read the same automaton.
"""

from __future__ import annotations

import marshal
from bisect import bisect_right

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.common import table
from ..session import run_dir
from .common import join_small, per_batch, stage
from .files import create, open_file
from .near_duplicates import STEP, WordCodes, mix

WINDOW = 20
GROUP = 8
# Repeated windows that one automaton covers.
SHARD_WINDOWS = 200_000


def rolled(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each group of ``width`` consecutive words."""
    total = np.zeros(max(len(codes) - width + 1, 0), np.uint64)
    for i in range(width):
        total = total * STEP + codes[i: i + len(total)]
    return mix(total)


def anchors(groups: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive hashes."""
    span = 1
    while span < width:
        step = min(span, width - span)
        groups = np.minimum(groups[:-step], groups[step:])
        span += step
    return groups


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def encoder(codes: WordCodes):
    return lambda words: np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))


def anchor_lists(window: int, group: int):
    """For each text: its number of words, a mark of its words, and its anchors, those that occur twice in it twice."""
    encode = encoder(WordCodes())

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, marks, found = [], [], []
        for text in batch.column(1):
            words = words_of(text.as_py())
            sizes.append(len(words))
            if len(words) < window:
                marks.append(None)
                found.append(None)
                continue
            marks.append(xxhash.xxh3_128_digest(b" ".join(words)))
            groups = rolled(encode(words), group)
            values, times = np.unique(groups, return_counts=True)
            own = np.unique(anchors(groups, window - group + 1))
            twice = own[times[np.searchsorted(values, own)] > 1]
            found.append(np.concatenate([own, twice]).view(np.int64))
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column(0), "n_words": pa.array(sizes, pa.int64()), "content": pa.array(marks, pa.binary()),
            "anchors": pa.array(found, pa.list_(pa.int64()))})

    return run


def stretches_under(window: int, group: int):
    """The parts of each text whose windows have one of the given anchors."""
    encode = encoder(WordCodes())

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, starts, texts = [], [], []
        for doc_id, text, wanted in zip(*(batch.column(i).to_pylist() for i in range(3))):
            words = words_of(text)
            own = anchors(rolled(encode(words), group), window - group + 1)
            places = np.flatnonzero(np.isin(own, np.array(wanted, np.int64).view(np.uint64)))
            for run_ in np.split(places, np.flatnonzero(np.diff(places) > window) + 1):
                if len(run_):
                    ids.append(doc_id)
                    starts.append(int(run_[0]))
                    texts.append(b" ".join(words[run_[0]: run_[-1] + window]))
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int64()),
            "words": pa.array(texts, pa.binary()).cast(pa.string())})

    return run


def windows_of(window: int):
    """Each window of a stretch: its hash and its place in the document."""
    encode = encoder(WordCodes())

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = [rolled(encode(words_of(text.as_py())), window) for text in batch.column(2)]
        sizes = [len(h) for h in hashes]
        first = np.repeat(np.array(batch.column(1), np.int64), sizes)
        within = np.concatenate([np.arange(n) for n in sizes]) if sizes else np.zeros(0, np.int64)
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(np.repeat(np.array(batch.column(0), np.int64), sizes)), "start": pa.array(first),
            "place": pa.array(first + within),
            "window": pa.array(np.concatenate(hashes).view(np.int64) if sizes else np.zeros(0, np.int64))})

    return run


class SuffixAutomaton:
    """All stretches of words in some passages, each with the end of its first occurrence.

    Passages must come in the order that says which of two places is earlier.
    """

    def __init__(self, passages=()):
        self.codes: dict[bytes, int] = {}
        self.next, self.link, self.length, self.end = [{}], [-1], [0], [-1]
        self.offsets, self.places = [], []
        last, count = 0, 0
        for doc_id, place, text in passages:
            self.offsets.append(count)
            self.places.append((doc_id, place))
            for word in text.encode().split():
                last = self.add(last, self.codes.setdefault(word, len(self.codes)), count)
                count += 1
            # A sign of its own keeps stretches from running on into the next passage.
            last = self.add(last, -len(self.places), count)
            count += 1

    def add(self, last: int, code: int, end: int) -> int:
        follow, link, length = self.next, self.link, self.length
        new = self.state({}, 0, length[last] + 1, end)
        while last >= 0 and code not in follow[last]:
            follow[last][code] = new
            last = link[last]
        if last >= 0:
            old = follow[last][code]
            if length[old] > length[last] + 1:
                twin = self.state(dict(follow[old]), link[old], length[last] + 1, self.end[old])
                while last >= 0 and follow[last].get(code) == old:
                    follow[last][code] = twin
                    last = link[last]
                link[old] = old = twin
            link[new] = old
        return new

    def state(self, follow: dict, link: int, length: int, end: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.end.append(end)
        return len(self.link) - 1

    def first_places(self, words: list[bytes], window: int):
        """For each window of ``words`` that occurs in the passages: its start, and where it starts first."""
        follow, link, length, codes = self.next, self.link, self.length, self.codes
        state = matched = 0
        for i, word in enumerate(words):
            code = codes.get(word)
            while state and code not in follow[state]:
                state = link[state]
                matched = length[state]
            state = follow[state].get(code, 0)
            matched = matched + 1 if state else 0
            if matched >= window:
                while length[link[state]] >= window:
                    state = link[state]
                matched = window
                first = self.end[state] - window + 1
                k = bisect_right(self.offsets, first) - 1
                doc_id, place = self.places[k]
                yield i - window + 1, (doc_id, place + first - self.offsets[k])

    def dump(self) -> bytes:
        return marshal.dumps(self.__dict__)

    @classmethod
    def load(cls, data: bytes) -> SuffixAutomaton:
        made = cls()
        made.__dict__.update(marshal.loads(data))
        return made


def automaton_writer(folder: str):
    def run(part: pa.Table) -> pa.Table:
        rows = part.select(["doc_id", "place", "words"]).to_pylist()
        rows.sort(key=lambda r: (r["doc_id"], r["place"]))
        path, out = create(folder, ".automaton")
        with pa.CompressedOutputStream(out, "zstd") as packed:
            packed.write(SuffixAutomaton(r.values() for r in rows).dump())
        return pa.table({"shard": part.column("shard")[:1], "path": [path]})

    return run


def earlier_spans(window: int):
    """Spans of each stretch that are covered by windows which start earlier elsewhere."""
    kept = {}

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for doc_id, place, text, path in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if path not in kept:
                kept.clear()
                with pa.CompressedInputStream(open_file(path), "zstd") as source:
                    kept[path] = SuffixAutomaton.load(source.read())
            end = -1
            for i, first in kept[path].first_places(words_of(text), window):
                if first < (doc_id, place + i):
                    if place + i > end:
                        found.append([doc_id, place + i, 0])
                    found[-1][2] = end = place + i + window
        ids, starts, ends = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in (("doc_id", ids), ("start", starts), ("end", ends))})

    return run


def repeated_anchors(profiles: DataFrame) -> DataFrame:
    """``doc_id`` and those of its anchors that occur twice or more in all texts, each text taken once."""
    firsts = stage(profiles.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("doc_id")), "texts")
    single = join_small(profiles, firsts, ["content", "doc_id"], "left_semi").dropDuplicates(["content"])
    each = single.select("doc_id", F.explode("anchors").alias("anchor"))
    common = each.groupBy("anchor").count().where("count > 1").select("anchor")
    return each.join(common, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))


def repeated_spans(docs: DataFrame, window: int = WINDOW, shard_windows: int = SHARD_WINDOWS) -> DataFrame:
    """``doc_id``, ``n_words`` and ``spans``, the (start, end) of words that repeat earlier text, for each id.

    Spans can overlap.  Null and empty texts have no words; texts shorter than a
    window have no spans.  Rows that repeat an id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    group = min(GROUP, window)
    profiles = stage(per_batch(docs, anchor_lists, "doc_id bigint, n_words bigint, content binary, anchors array<bigint>",
                               window, group), "anchors")
    suspects = stage(repeated_anchors(profiles), "suspects")
    stretches = stage(per_batch(join_small(docs, suspects, "doc_id", broadcast_rows=100_000), stretches_under,
                                "doc_id bigint, start bigint, words string", window, group), "stretches")
    windows = stage(per_batch(stretches, windows_of, "doc_id bigint, start bigint, place bigint, window bigint", window), "windows")
    firsts = stage(windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.count("*").alias("times"))
                   .where("times > 1").select("window", "first"), "repeated-windows")
    shards = 1 + firsts.count() // shard_windows
    wanted = windows.join(firsts, "window").groupBy(
        "doc_id", "start", F.pmod(F.xxhash64("first"), F.lit(shards)).alias("shard")
    ).agg(F.min("place").alias("place"), F.max("place").alias("last"), F.min(F.col("first") != F.col("doc_id")).alias("_later"))
    part = F.slice(F.split("words", " "), F.col("place") - F.col("start") + 1, F.col("last") - F.col("place") + window)
    pieces = stage(stretches.join(wanted, ["doc_id", "start"]).select(
        "shard", "doc_id", "place", "_later", F.array_join(part, " ").alias("words")), "pieces")
    automata = stage(pieces.where("not _later").groupBy("shard").applyInArrow(
        automaton_writer(run_dir(docs.sparkSession, "automata")), "shard bigint, path string"), "automata")
    streamed = join_small(pieces, automata, "shard").repartitionByRange("path", "doc_id", "place").sortWithinPartitions("path")
    found = per_batch(streamed.select("doc_id", "place", "words", "path"), earlier_spans,
                      "doc_id bigint, start bigint, end bigint", window)
    spans = stage(found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "spans")

    originals = profiles.groupBy("content").agg(F.min("doc_id").alias("original"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end")))
    return (
        profiles.select("doc_id", "n_words", "content").join(originals, "content", "left").join(spans, "doc_id", "left")
        .select("doc_id", "n_words", F.when(F.col("original") < F.col("doc_id"), whole).otherwise(F.col("spans")).alias("spans"))
        .dropDuplicates(["doc_id"])
    )


def cutter():
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, sizes, removed = [], [], []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words = words_of(text)
            keep = np.ones(len(words), bool)
            for span in spans or ():
                keep[span["start"]: span["end"]] = False
            kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
            texts.append(b" ".join(kept))
            sizes.append(len(words))
            removed.append(len(words) - len(kept))
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column(0), "text": pa.array(texts, pa.binary()).cast(pa.string()),
            "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    return run


def without_repeats(docs: DataFrame, window: int = WINDOW, shard_windows: int = SHARD_WINDOWS) -> DataFrame:
    """``doc_id``, ``text``, ``n_words`` and ``n_removed`` of each row, its text without what repeats earlier text.

    The kept words are joined by one blank.  A null text becomes an empty one.
    Other columns are ignored.
    """
    spans = stage(repeated_spans(docs, window, shard_windows).where("spans is not null").select("doc_id", "spans"), "repeats")
    rows = join_small(docs.select(F.col("doc_id").cast("long"), "text"), spans, "doc_id", "left", broadcast_rows=200_000)
    return per_batch(rows, cutter, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def sha256_of(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, with a digest of the rest."""
    kept = without_repeats(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", sha256_of(F.col("text")).alias("kept_sha256"))
