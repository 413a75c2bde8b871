"""Clusters of vectors against plain integer arithmetic."""

import hashlib
import math
import random

import numpy as np

from relaypoint.llm import centroids


def plain(vectors, clusters, rounds, seed):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    middle = [v for _, v in first[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middle))
    for _ in range(rounds):
        own = {}
        for _, v in kept:
            own.setdefault(nearest(v)[1], []).append(v)
        middle = [[sum(x) // len(own[k]) for x in zip(*own[k])] if k in own else c for k, c in enumerate(middle)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), middle


def test_clusters_match_plain_arithmetic(spark):
    rnd = random.Random(2)
    middles = [[rnd.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    made = [(i, [x + rnd.gauss(0, 0.3) for x in rnd.choice(middles)]) for i in range(150)]
    made += [(200 + i, made[7][1]) for i in range(40)] + [(3, made[3][1]), (300, [0.0] * 64), (301, [-1e4] * 64)]
    made += [(400, None), (401, []), (402, [1.0] * 63), (403, [None] + [0.0] * 63), (404, [math.nan] + [0.0] * 63), (405, [math.inf] + [0.0] * 63)]
    vectors = spark.createDataFrame([(*r, 1) for r in made], "vec_id long, embedding array<double>, cluster int").repartition(3)
    got, middle = centroids.clustered(vectors, clusters=6, rounds=4)
    assert (sorted(map(tuple, got.collect())), middle) == plain(made, 6, 4, centroids.SEED)
    few, _ = centroids.clustered(vectors.where("vec_id in (1, 2)"))
    assert few.count() == 2
    assert centroids.clustered(vectors.limit(0))[0].count() == 0


def test_transform_keeps_distances_and_reads_back():
    rows = np.random.default_rng(1).integers(-5000, 5000, (2, 64))
    changed = centroids.hadamard(rows)
    assert ((changed[0] - changed[1]) ** 2).sum() == 64 * ((rows[0] - rows[1]) ** 2).sum()
    assert centroids.restored(changed.tolist(), {}) == rows.tolist()
    signs = centroids.hadamard(np.eye(8, dtype=np.int64)).T
    assert [int((np.diff(s) != 0).sum()) for s in signs] == list(range(8))  # coarse to fine
