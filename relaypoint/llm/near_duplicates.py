"""Documents that share most of their word shingles, grouped by an exact similarity join.

Two documents link when their sets of word shingles have a high Jaccard
similarity: by default 0.85 or more, on four words.  The join never compares
all pairs:

1. Equal sets are one.  Each distinct set is cut into groups by shingle hash,
   more groups than two linked sets can differ in, so linked sets have a group
   in common.  Sets that share one meet in the neighbourhood of the one with the smallest hash.
2. In a neighbourhood, each set is a point: its number of shingles in each of
   64 hash groups.  An R-tree over the points finds sets whose overlap can be
   large enough, since it is at most the sum of the smaller counts.
3. Those that survive are compared exactly, unless they are connected already.

Large neighbourhoods are cut into parts.  Whatever the first comparison leaves
outside the component of that set then meets the other parts as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.identity import linked_components
from ..plans.common import table
from .common import join_small, per_batch, stage, without

SHINGLE = 4
PERCENT = 85
POINTS = 64
LEAF = 16
# One group more than needed for so many, since empty ones tell nothing.
SPARE = 5
BAND = 1.5
# Shingles that one task compares at a time.
PART_SHINGLES = 2_000_000
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all values, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class WordCodes(dict):
    """A 64-bit hash for each word, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code


def shingles(text: str | None, codes: WordCodes, size: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; all words are one shingle if there are fewer."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * STEP + code[i: i + len(total)]
    return np.unique(mix(total))


def bands(n: int, percent: int) -> list[int]:
    """Size bands in which a set of ``n`` can meet its partners: its own, and the next if they may be there.

    A band spans ``BAND`` times the ratio between linked sizes.  Wider ones would allow for
    more differences, and so cut small sets into groups of which many are empty.
    """
    ratio = 100 / percent
    own = int(np.log(n) / (BAND * np.log(ratio)) + 1e-9)
    return [own] if n * ratio < band_end(own, percent) - 1e-6 else [own, own + 1]


def band_end(band: int, percent: int) -> float:
    return (100 / percent) ** (BAND * (band + 1))


def group_keys(hashes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """One key for the content of each group.  Linked, different sets always have a key in common."""
    keys = []
    for band in bands(len(hashes), percent):
        # Linked sets differ in so many shingles at most, and so in so many groups.
        differ = int(2 * band_end(band, percent) * (100 - percent) / (100 + percent) + 1e-6)
        if differ < 1:
            continue
        groups = differ + 1 + differ // SPARE
        edges = np.arange(groups, dtype=np.float64) * (2.0 ** 64 / groups)
        starts = np.searchsorted(hashes, edges.astype(np.uint64))
        sums = np.concatenate([[0], np.cumsum(mix(hashes ^ STEP), dtype=np.uint64)]).astype(np.uint64)
        ends = np.append(starts[1:], len(hashes))
        key = mix((sums[ends] - sums[starts]) ^ mix(np.arange(groups, dtype=np.uint64) + np.uint64(band << 32)))
        empty = starts == ends
        # Empty groups alone can be what two sets have in common only if there are enough of them.
        keys.append(key if empty.sum() >= groups - differ else key[~empty])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def profiler(percent: int, shingle: int):
    codes = WordCodes()

    def profile(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, marks, keys = [], [], []
        for text in batch.column(1):
            found = shingles(text.as_py(), codes, shingle)
            sizes.append(len(found))
            marks.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            keys.append(group_keys(found, percent).view(np.int64) if len(found) else None)
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()), "content": pa.array(marks, pa.binary()),
            "keys": pa.array(keys, pa.list_(pa.int64()))})

    return profile


class CountTree:
    """An R-tree over count vectors, packed by halving the coordinate that varies most."""

    def __init__(self, counts: np.ndarray):
        self.counts, self.sizes = counts, counts.sum(axis=1)
        self.nodes: list[tuple] = []
        self.root = self.pack(np.arange(len(counts)))

    def pack(self, rows: np.ndarray) -> int:
        children = None
        if len(rows) > LEAF:
            box = self.counts[rows]
            by = np.argsort(box[:, np.argmax(box.max(axis=0) - box.min(axis=0))], kind="stable")
            children = self.pack(rows[by[: len(by) // 2]]), self.pack(rows[by[len(by) // 2:]])
        self.nodes.append((self.counts[rows].max(axis=0), self.sizes[rows].min(), children, rows))
        return len(self.nodes) - 1

    def candidates(self, point: np.ndarray, percent: int) -> np.ndarray:
        """Rows that can share enough with ``point``: the overlap is at most the sum of the smaller counts."""
        size, open_nodes, found = point.sum(), [self.root], []
        while open_nodes:
            most, least, children, rows = self.nodes[open_nodes.pop()]
            if np.minimum(most, point).sum() * (100 + percent) < percent * (size + least):
                continue
            if children:
                open_nodes.extend(children)
            else:
                found.append(rows)
        if not found:
            return np.zeros(0, np.int64)
        rows = np.concatenate(found)
        overlap = np.minimum(self.counts[rows], point).sum(axis=1)
        return rows[overlap * (100 + percent) >= percent * (size + self.sizes[rows])]


def links_among(ids: list[int], sets: list[np.ndarray], guests: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all connected sets.  Guests are only compared with the others, if there are any."""
    tree = CountTree(np.stack([np.bincount((s & np.uint64(POINTS - 1)).astype(np.int64), minlength=POINTS) for s in sets]))
    component, found = np.arange(len(ids)), []
    for i in np.flatnonzero(guests) if guests.any() else range(len(ids)):
        near = tree.candidates(tree.counts[i], percent)
        for j in near[~guests[near] & (near != i)]:
            if component[i] == component[j]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                component[component == component[j]] = component[i]
                found.append((ids[i], ids[j]))
    return found


def compare(members: DataFrame, docs: DataFrame, by: list[str], percent: int, shingle: int) -> DataFrame:
    """Links ``(a, b)`` within each part of ``members`` (``by``, ``doc_id``, ``guest``)."""

    def run(part: pa.Table) -> pa.Table:
        codes = WordCodes()
        rows = part.select(["doc_id", "guest", "text"]).sort_by("doc_id")
        sets = [shingles(t.as_py(), codes, shingle) for t in rows.column("text")]
        guests = np.array(rows.column("guest").to_pylist(), bool)
        found = links_among(rows.column("doc_id").to_pylist(), sets, guests, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    texts = join_small(docs.select("doc_id", "text"), members, "doc_id")
    return texts.groupBy(*by).applyInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, percent: int = PERCENT, part_shingles: int = PART_SHINGLES,
                    shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, for each row of ``docs``.

    Texts link if ``percent`` of their shingles of ``shingle`` words, or more,
    are common to both.  Texts without words have no shingles and link with nothing.  Rows with one
    id count as one document in links.  Other columns than ``doc_id`` and
    ``text`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = stage(per_batch(docs, profiler, "doc_id bigint, n_shingles bigint, content binary, keys array<bigint>",
                               percent, shingle), "shingle-profiles")
    distinct = stage(profiles.where("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles")), "sets")
    # Copies share all their keys and one mark, so the long key lists stay where they are: only single keys are shuffled.
    mark = F.xxhash64("content").alias("mark")
    keyed = profiles.where("content is not null").select(mark, F.explode("keys").alias("key"))
    shared = stage(keyed.groupBy("key").agg(F.min("mark").alias("lowest"), F.max("mark").alias("_highest"))
                   .where("lowest < _highest").select("key", "lowest"), "shared-groups")
    near = join_small(keyed, shared, "key").select("lowest", "mark").distinct()
    near = stage(near.join(distinct.select(mark, F.col("first").alias("doc_id"), "n_shingles"), "mark"), "neighbours")
    sizes = near.groupBy("lowest").agg(
        F.min(F.when(F.col("mark") == F.col("lowest"), F.col("doc_id"))).alias("hub"),
        F.ceil(F.sum("n_shingles") / part_shingles).cast("int").alias("parts"))
    near = near.join(sizes, "lowest").select(
        "hub", "doc_id", "parts", F.pmod(F.xxhash64("doc_id"), F.greatest("parts", F.lit(1))).alias("part"))
    hubs = sizes.select(F.col("hub"), F.col("hub").alias("doc_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    members = near.select("hub", "doc_id", "part").union(hubs).distinct().withColumn("guest", F.lit(False))
    links = stage(compare(stage(members, "members"), docs, ["hub", "part"], percent, shingle), "links")

    cut = near.where("parts > 1")
    if not cut.isEmpty():
        links = links.union(links_between_parts(cut, links, docs, percent, shingle))
    components = linked_components(links, distinct.select(F.col("first").alias("doc_id")).distinct(), "doc_id")
    named = distinct.join(components.withColumnRenamed("doc_id", "first"), "first").select("content", "cluster_id")
    return profiles.join(named, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("cluster_id", "doc_id").alias("component_id"))


def links_between_parts(cut: DataFrame, links: DataFrame, docs: DataFrame, percent: int, shingle: int) -> DataFrame:
    """In neighbourhoods that were cut, compare what has not joined the hub's component with the other parts."""
    known = stage(linked_components(links, cut.select("doc_id").distinct(), "doc_id"), "partial-components")
    hub = known.select(F.col("doc_id").alias("hub"), F.col("cluster_id").alias("hub_cluster"))
    strays = cut.join(known, "doc_id").join(hub, "hub", "left").where("cluster_id is distinct from hub_cluster")
    strays = stage(strays.select("hub", "doc_id", "part", "parts"), "strays")
    blocks = strays.select("hub", F.col("part").alias("block")).distinct()
    guests = strays.withColumn("to", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("to != part").select(
        "hub", "doc_id", F.col("to").cast("long").alias("part"), F.col("part").alias("block"), F.lit(True).alias("guest"))
    hosts = cut.join(blocks, "hub").where("part != block").select(
        "hub", "doc_id", F.col("part").cast("long").alias("part"), "block", F.lit(False).alias("guest"))
    return stage(compare(stage(guests.union(hosts), "members"), docs, ["hub", "part", "block"], percent, shingle), "links")


def one_of_each(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one document, the smallest id, of each group of near duplicates."""
    return without(docs, near_duplicates(docs, percent, shingle=shingle).where("component_id != doc_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate texts among all documents."""
    return near_duplicates(table(spark, data_dir, "documents"))
