import hashlib
import math
import random

import numpy as np
import pytest

from tickstar.llm.centroids import cluster_embeddings, clustered

SCHEMA = "vec_id long, embedding array<float>, cluster string, key string"


def lloyd(rows, clusters, rounds, seed, dimensions):
    """Plain k-means over all usable vectors, in whole numbers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, vectors in groups.items():
            centroids[n] = [sum(x) // len(vectors) for x in zip(*vectors, strict=True)]
    placed = [(i, *nearest(v)) for i, v in kept]
    inertia = {c: sum(d for _, d, n in placed if n == c) for _, _, c in placed}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digests[c]) for i, d, c in placed)


def vectors(dimensions, n=400):
    """Groups of vectors, many equal ones, and unusable ones, made up for the test."""
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, dimensions)) * 2
    out = [(i, [float(np.float32(x)) for x in centres[i % 6] + draw.normal(size=dimensions)]) for i in range(n)]
    out += [(n + i, out[0][1]) for i in range(150)]
    odd = [None, [], [1.0] * (dimensions - 1), [math.nan] * dimensions, [math.inf] + [0.0] * (dimensions - 1), [None] + [0.0] * (dimensions - 1)]
    out += [(2 * n + i, v) for i, v in enumerate(odd)] + [out[3], out[3]]
    random.Random(1).shuffle(out)
    return [(*row, "clash", "clash") for row in out]


@pytest.mark.parametrize("clusters", [1, 9, 1000])
def test_clusters_match_plain_k_means(spark, clusters):
    data = vectors(5)
    if clusters == 1000:  # more than there are vectors: all start one, equal ones share the first
        data = data[:60]
    table = spark.createDataFrame(data, SCHEMA).repartition(3)
    got = clustered(table, clusters, rounds=4, seed=7, dimensions=5).collect()
    assert sorted(map(tuple, got)) == lloyd(data, clusters, 4, 7, 5)


def test_no_vectors(spark):
    assert clustered(spark.createDataFrame([], SCHEMA), 4, 2, 1).count() == 0


def test_all_embeddings(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, cluster_embeddings(spark, sf001).collect())) == lloyd(rows, 40, 5, 2, 64)


def test_components_too_large_for_exact_distances_fail(spark):
    table = spark.createDataFrame([(1, [1e9, 0.0], "", "")], SCHEMA)
    with pytest.raises(Exception, match="exceeds"):
        clustered(table, 1, 1, 1, dimensions=2)
