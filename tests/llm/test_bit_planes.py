"""Clusters by bit planes against plain arithmetic, on vectors that are made up here."""

import hashlib
import math
import random

import numpy as np
import pytest

from landfall.llm import bit_planes

SCHEMA = "vec_id long, embedding array<float>, cluster string, planes int"  # two names that the operator uses


def _plain(rows, clusters, rounds=3):
    """Sorted (id, cluster, distance), and the centroids."""
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
              if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    usable.sort(key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in usable[:clusters]]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in usable]

    for _ in range(rounds):
        nearest = [k for _, k in assigned()]
        for k in range(len(centroids)):
            members = [v for (_, v), own in zip(usable, nearest) if own == k]
            if members:
                centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((str(i), k, d) for (i, _), (d, k) in zip(usable, assigned())), centroids


def _vectors(spread):
    r = random.Random(7)
    rows = [(i, [float(np.float32(r.gauss(i % 3 * spread / 9, spread))) for _ in range(64)]) for i in range(150)]
    same = [0.25] * 64
    return [*rows, *((i, same) for i in range(200, 230)), (5, same), (None, same), (300, None), (301, [1.0] * 63),
            (302, [None, *same[1:]]), (303, [math.nan, *same[1:]]), (304, [math.inf, *same[1:]]), (305, [])]


@pytest.mark.parametrize("spread, clusters", [(0.3, 5), (5000.0, 16), (0.0, 3)])
def test_clusters_equal_plain_arithmetic(spark, spread, clusters):
    rows = _vectors(spread)
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    got = bit_planes.clustered(vectors, clusters=clusters).collect()
    expected, centroids = _plain(rows, clusters)
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in got) == expected
    for r in got:
        assert r.centroid == centroids[r.cluster] and r.inertia == sum(d for _, _, d in expected)
        assert r.cluster_inertia == sum(d for _, k, d in expected if k == r.cluster)


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(i, [float(i)] * 64, "x", 1) for i in range(2)], SCHEMA)
    assert sorted((r.vec_id, r.distance) for r in bit_planes.clustered(two).collect()) == [(0, 0), (1, 0)]
    assert bit_planes.clustered(two.limit(0)).collect() == []


def test_components_beyond_64_bit_distances_are_refused(spark):
    far = spark.createDataFrame([(1, [3e6] * 64, "x", 1)], SCHEMA)
    with pytest.raises(ValueError):
        bit_planes.clustered(far)
