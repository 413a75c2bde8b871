"""Clusters of vectors around centroids, with exact integer distances.

Every component becomes a whole number.  The Walsh-Hadamard transform turns a
vector into sums and differences of all its components, coarse ones first, and
multiplies every squared distance by the number of components.  The search for
the nearest centroid adds up squared coefficient differences from coarse to
fine.  What the remaining coefficients can add at most is known from their
lengths, so most centroids are out after a few; the others go on to the last.

The transformed vectors are written once.  Each round reads them, and returns
one sum for each cluster and component.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.common import table
from .common import per_batch, stage

SIZE = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
# Largest component, so that no sum of squares leaves 64 bits.
LARGEST = 2 ** 24


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, coefficients ordered by how often their signs change."""
    n = rows.shape[1]
    out, half = rows.astype(np.int64), 1
    while half < n:
        pairs = out.reshape(len(out), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), n)
        half *= 2
    return out[:, sequency(n)]


def sequency(n: int) -> np.ndarray:
    """Natural places of the coefficients, from the one without sign changes to the one with most."""
    places, bits = np.arange(n), n.bit_length() - 1
    gray = places ^ (places >> 1)
    return sum(((gray >> i) & 1) << (bits - 1 - i) for i in range(bits)) if bits else places


def restored(coefficients: list[list[int]], counts: dict[int, int]) -> list[list[int]]:
    """The rows behind sums of coefficients of any size, each divided by its count and rounded down."""
    n = len(coefficients[0])
    signs = hadamard(np.eye(n, dtype=np.int64)).tolist()
    return [[sum(s * x for s, x in zip(signs[i], row)) // n // counts.get(c, 1) for i in range(n)]
            for c, row in enumerate(coefficients)]


def steps(size: int) -> list[int]:
    """How many coefficients are compared before centroids are dropped: 1, 2, 4 and so on, then all."""
    return [0, *(1 << i for i in range(size.bit_length()))]


def tails(rows: np.ndarray) -> np.ndarray:
    """Length of what is left of each row from every step on, rounded up."""
    squares = rows.astype(np.float64) ** 2
    return np.stack([np.sqrt(squares[:, k:].sum(axis=1)) * (1 + 1e-9) + 1 for k in steps(rows.shape[1])], axis=1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each transformed vector, smaller numbers first, and its squared distance."""
    rows, numbers = (a.ravel() for a in np.indices((len(vectors), len(centroids))))
    sums = np.zeros(len(rows), np.int64)
    left, other = tails(vectors), tails(centroids)
    places = steps(vectors.shape[1])
    for step, (low, high) in enumerate(zip(places, places[1:]), 1):
        sums += ((vectors[rows, low:high] - centroids[numbers, low:high]) ** 2).sum(axis=1)
        if high < vectors.shape[1]:
            most = np.full(len(vectors), np.inf)
            np.minimum.at(most, rows, sums + (left[rows, step] + other[numbers, step]) ** 2)
            open_ = sums <= most[rows] * (1 + 1e-12)
            rows, numbers, sums = rows[open_], numbers[open_], sums[open_]
    order = np.lexsort((numbers, sums, rows))
    first = order[np.unique(rows[order], return_index=True)[1]]
    return numbers[first], sums[first] // vectors.shape[1]


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def transformer(size: int):
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "vec_id": batch.column(0), "coefficients": lists(hadamard(matrix(batch.column(1), size)))})

    return run


def summer(centroids: np.ndarray):
    """Number and sum of the vectors of each cluster, by batch."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = matrix(batch.column(1), centroids.shape[1])
        cluster = nearest(vectors, centroids)[0]
        own = np.unique(cluster)
        sums = np.stack([vectors[cluster == c].sum(axis=0) for c in own]) if len(own) else np.zeros((0, centroids.shape[1]), np.int64)
        return pa.RecordBatch.from_pydict({
            "cluster": pa.array(own, pa.int32()), "n": pa.array([int((cluster == c).sum()) for c in own], pa.int64()),
            "sums": lists(sums)})

    return run


def assigner(centroids: np.ndarray):
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        cluster, distance = nearest(matrix(batch.column(1), centroids.shape[1]), centroids)
        return pa.RecordBatch.from_pydict({
            "vec_id": batch.column(0), "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance, pa.int64())})

    return run


def whole_numbers(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """Vectors of ``size`` finite components, each times ``scale`` and rounded down."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST)
    return vectors.where((F.size("embedding") == size) & F.forall("embedding", fits)).select(
        F.col("vec_id").cast("long"), scaled.alias("vector"))


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the mean of its vectors, rounded down; those without vectors stay."""
    coefficients = hadamard(np.array(centroids, np.int64))
    sums = per_batch(vectors, summer, "cluster int, n bigint, sums array<bigint>", coefficients)
    total = sums.select("cluster", "n", F.posexplode("sums").alias("i", "x")).groupBy("cluster", "i").agg(
        F.sum(F.col("x").cast("decimal(38,0)")).alias("x"), F.sum("n").alias("n"))
    found, counts = coefficients.tolist(), {}
    for row in total.collect():  # one row for each cluster and component
        found[row.cluster][row.i], counts[row.cluster] = int(row.x), row.n
    return restored(found, counts)


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
              size: int = SIZE, scale: int = SCALE) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id``, ``cluster`` and squared ``distance`` of each vector, and the centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors of another length than ``size`` (a power of two), and those with a
    null, infinite or undefined component, or one of ``LARGEST`` or more after
    scaling, are left out.  The first centroids are the vectors whose seeded ids have the smallest
    digests; repeated rows count each time.  No vectors give no rows.
    """
    kept = whole_numbers(vectors, size, scale)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = [r.vector for r in kept.select("vector", digest.alias("digest")).orderBy("digest", "vector").limit(clusters).collect()]
    moving = stage(per_batch(kept, transformer, "vec_id bigint, coefficients array<bigint>", size), "coefficients")
    if not first:
        return moving.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    centroids = first
    for _ in range(rounds):
        centroids = moved(moving, centroids)
    assigned = per_batch(moving, assigner, "vec_id bigint, cluster int, distance bigint",
                         hadamard(np.array(centroids, np.int64)))
    return stage(assigned, "clusters"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding, with how far the vectors lie from their centroids."""
    assigned, centroids = clustered(table(spark, data_dir, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    own = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # one row for each cluster
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return assigned.select(
        "vec_id", "cluster", "distance", of_cluster([own.get(c, 0) for c in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(sum(own.values())).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))
