"""Clustering and near-duplicates of vectors against brute force. All vectors are made up."""

import hashlib
import math

import numpy as np
import pytest

from basketry.llm import vector_duplicates
from basketry.llm.clustering import Simplex, cluster_vectors, possible_centroids, squared_distances
from basketry.llm.vector_duplicates import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, id string, cluster string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "clash", None) for i, v in rows], SCHEMA).repartition(4)


def brute_force_clusters(rows, clusters, rounds, size, scale=256, seed=2):
    """Per usable vector (id, cluster, squared distance), and the final centroids."""
    usable = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    ranked = sorted(usable, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in ranked[:clusters]]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in usable]

    for _ in range(rounds):
        where = assigned()
        for k in range(len(centroids)):
            mine = [v for (_, v), (_, cluster) in zip(usable, where) if cluster == k]
            if mine:
                centroids[k] = [sum(column) // len(mine) for column in zip(*mine)]
    return [(i, k, d) for (i, _), (d, k) in zip(usable, assigned())], centroids


@pytest.mark.parametrize("pivots", [1, 2, 5, 9])
def test_clusters_equal_brute_force(spark, pivots):
    draw = np.random.default_rng(pivots)
    points = (draw.normal(size=(4, 8))[draw.integers(0, 4, 150)] + 0.3 * draw.normal(size=(150, 8))).astype(np.float32)
    rows = [(i, v) for i, v in enumerate(points.tolist())]
    rows += [(200, rows[3][1]), (201, rows[3][1]), (5, rows[9][1]), (7, rows[7][1])]
    rows += [(300, None), (301, []), (302, [1.0] * 7), (303, [None] + [1.0] * 7), (304, [math.nan] * 8), (305, [math.inf] * 8), (306, [0.0] * 8)]
    expected, centroids = brute_force_clusters(rows, 9, 3, 8)
    found = cluster_vectors(frame(spark, rows), clusters=9, rounds=3, size=8, pivots=pivots).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found) == sorted(expected)
    assert {r["inertia"] for r in found} == {sum(d for _, _, d in expected)}
    for r in found:
        assert r["cluster_inertia"] == sum(d for _, k, d in expected if k == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_ties_go_to_the_smaller_number_and_empty_clusters_stay(spark):
    rows = [(i, [1.0, 2.0]) for i in range(6)]
    found = cluster_vectors(frame(spark, rows), clusters=3, size=2).collect()
    assert {(r["cluster"], r["distance"], r["inertia"]) for r in found} == {(0, 0, 0)} and len(found) == 6


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [1.0])]])
def test_nothing_to_cluster(spark, rows):
    found = cluster_vectors(frame(spark, rows), size=2)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"] and found.count() == 0


def test_bounds_never_rule_out_a_nearest_centroid():
    draw = np.random.default_rng(1)
    vectors, centroids = draw.integers(-300, 300, (400, 16)), draw.integers(-300, 300, (20, 16))
    distances = np.stack([squared_distances(vectors, c) for c in centroids], 1)
    for pivots in (1, 3, 16, 30):
        simplex = Simplex(vectors[:pivots])
        possible = possible_centroids(simplex.apexes(vectors), simplex.apexes(centroids))
        assert possible[distances == distances.min(1)[:, None]].all()
    assert possible.mean() < 0.2


def brute_force_links(rows, threshold):
    """Per row its number of links and the smallest id that links reach."""
    vectors = [np.array(v, float) if v and label is not None and all(x is not None and math.isfinite(x) for x in v) and any(v) else None for _, v, label in rows]
    links, group = [0] * len(rows), [i for i, _, _ in rows]
    pairs = [
        (a, b)
        for a in range(len(rows))
        for b in range(a)
        if vectors[a] is not None
        and vectors[b] is not None
        and rows[a][2] == rows[b][2]
        and len(vectors[a]) == len(vectors[b])
        and vectors[a] @ vectors[b] >= threshold * np.linalg.norm(vectors[a]) * np.linalg.norm(vectors[b])
    ]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in rows:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return sorted((i, n, g, i == g) for (i, _, _), n, g in zip(rows, links, group))


@pytest.mark.parametrize("block", [5, 2048])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    draw = np.random.default_rng(block)
    rows = []
    for k in range(30):
        centre = draw.normal(size=64)
        for _ in range([1, 2, 30][k % 3]):
            scale = draw.choice([1e-3, 1, 1e12])
            rows.append((len(rows), (scale * (centre + draw.choice([0.1, 0.25, 0.3]) * draw.normal(size=64))).astype(np.float32).tolist(), k % 2))
    rows += [(900 + i, rows[4][1], rows[4][2]) for i in range(12)]  # equal vectors
    rows += [(920, rows[4][1], 7), (921, rows[4][1], None), (922, rows[4][1][:63], 0), (923, rows[4][1][:63], 0)]
    rows += [(930, None, 0), (931, [], 0), (932, [0.0] * 64, 0), (933, [0.0] * 64, 0), (934, [None] * 64, 0), (935, [math.nan] * 64, 0), (936, [math.inf] * 64, 0)]
    table = spark.createDataFrame([(*r, "clash", None) for r in rows], "vec_id long, embedding array<float>, label int, node string, first string")
    found = near_duplicate_vectors(table.repartition(4)).collect()
    assert sorted(map(tuple, found)) == brute_force_links(rows, 0.93)


def test_vectors_without_an_id_and_repeated_ids(spark):
    rows = [(None, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (4, [1.0, 0.0], 1), (4, [1.0, 0.0], 1), (9, [1.0, 0.1], 1), (9, [0.0, 1.0], 1)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted((r["n_links"], r["component_id"], r["kept"]) for r in found if r["vec_id"] is None) == [(0, None, True)] * 2
    assert [(r["n_links"], r["component_id"], r["kept"]) for r in found if r["vec_id"] == 4] == [(2, 4, True)] * 2
    assert sorted(r["n_links"] for r in found if r["vec_id"] == 9) == [0, 2] and {r["component_id"] for r in found if r["vec_id"] == 9} == {4}


def test_no_vectors(spark):
    found = near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"] and found.count() == 0
