"""Clusters, codes and neighbours of vectors against plain searches over all pairs."""

import hashlib

import numpy as np
import pytest

from tributary.llm import centroids, codes, nearest
from tributary.llm.vectors import squared_distances

WIDTH = 64
COLUMNS = "vec_id bigint, embedding array<float>, label int, node string, code string"


def made_up(n, groups=6, seed=1, spread=0.02):
    """Vectors around a few centres; some occur twice."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, WIDTH)) / 8
    rows = (centres[rng.integers(groups, size=n)] + spread * rng.normal(size=(n, WIDTH))).astype(np.float32)
    rows[-n // 10:] = rows[:n // 10 + (n % 10 > 0)]
    return rows


def table(spark, rows, extra=()):
    data = [(i, r.tolist(), int(i) % 3 or None, "clash", "clash") for i, r in enumerate(rows)]
    return spark.createDataFrame([*data, *extra], COLUMNS)


def odd_rows(first):
    """Vectors that no operator can use."""
    return [(first, None, 1, None, None), (first + 1, [], 1, None, None), (first + 2, [None] * WIDTH, 1, None, None),
            (first + 3, [float("nan")] * WIDTH, None, None, None), (first + 4, [float("inf")] + [0.0] * 63, 1, None, None)]


def whole(rows):
    return np.floor(rows.astype(float) * 256).astype(np.int64)


def assign(vectors, entries):
    distance = ((vectors[:, None] - entries[None])**2).sum(axis=-1)
    return distance.argmin(axis=1), distance.min(axis=1)


def moved(vectors, entries, of):
    return np.stack([vectors[of == i].sum(axis=0) // (of == i).sum() if (of == i).any() else e
                     for i, e in enumerate(entries)])


def test_clusters_equal_plain_k_means(spark):
    rows = made_up(300)
    got, final = centroids.clustered(table(spark, rows, odd_rows(300)), count=12, rounds=3)
    v = whole(rows)
    order = sorted(range(len(v)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    expected = v[order[:12]]
    for _ in range(3):
        expected = moved(v, expected, assign(v, expected)[0])
    cluster, distance = assign(v, expected)
    assert (final == expected).all()
    assert sorted(map(tuple, got.collect())) == [(i, *x) for i, x in enumerate(zip(cluster.tolist(), distance.tolist()))]


def test_simplex_bounds_hold_and_rule_out_centroids():
    v = whole(made_up(2_000, groups=20))
    simplex = centroids.Simplex(v[:40])
    possible = centroids.possible(simplex.apexes(v), simplex.apexes(v[:40]))
    assert possible[np.arange(len(v)), squared_distances(v, v[:40]).argmin(axis=1)].all()
    assert possible.mean() < 0.5


def test_equal_vectors_give_a_simplex_of_one_pivot(spark):
    rows = np.ones((5, WIDTH), np.float32)
    got, final = centroids.clustered(table(spark, rows), count=3)
    assert {(r.cluster, r.distance) for r in got.collect()} == {(0, 0)} and len(final) == 3


def test_codes_equal_plain_product_quantisation(spark, tmp_path):
    rows = made_up(200)
    table(spark, rows, odd_rows(200)).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(codes.embedding_codes(spark, str(tmp_path)).collect())
    parts = whole(rows).reshape(-1, 16, 4).swapaxes(0, 1)
    books = parts[:, :64].copy()
    for _ in range(2):
        books = np.stack([moved(p, b, assign(p, b)[0]) for p, b in zip(parts, books)])
    found = [assign(p, b) for p, b in zip(parts, books)]
    error = sum(e for _, e in found)
    assert [r.code for r in got] == ["".join(f"{x:02x}" for x in c) for c in np.stack([f for f, _ in found], axis=1)]
    assert [r.error for r in got] == error.tolist()
    label = np.arange(200) % 3
    assert [r.label_error for r in got] == [error[label == x].sum() for x in label]
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}


@pytest.mark.parametrize("small_tasks", [False, True])
def test_neighbours_equal_a_search_of_all_pairs(spark, monkeypatch, small_tasks):
    if small_tasks:  # several regions, parts and shares of queries
        for name, value in {"VECTORS": 60, "QUERIES": 5, "LEAF": 8}.items():
            monkeypatch.setattr(nearest, name, value)
    rows = made_up(400, spread=0.05)
    rows[50:80] = rows[7]  # more copies than neighbours wanted
    got = nearest.nearest_vectors(table(spark, rows, [*odd_rows(400), (405, [0.0] * WIDTH, 1, None, None)]), "vec_id % 10 = 0")
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    cosine = unit @ unit.T
    cosine[np.arange(400), np.arange(400)] = -2
    found = {}
    for r in sorted(got.collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 400, 10))
    hits = 0
    for query, answers in found.items():
        assert len(answers) == 5
        assert np.allclose([s for _, s in answers], [cosine[query, i] for i, _ in answers])
        hits += (np.array([s for _, s in answers]) >= np.sort(cosine[query])[-5:][::-1] - 1e-9).sum()
    assert hits >= 0.95 * 5 * len(found)
    assert [i for i, _ in found[50]] == [7, 51, 52, 53, 54]


def test_fewer_candidates_than_wanted_and_other_widths(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0, 0.0]), (2, [2.0])], "vec_id bigint, embedding array<double>")
    got = [tuple(r) for r in nearest.nearest_vectors(rows, "vec_id = 0").orderBy("rank").collect()]
    assert [r[:3] for r in got] == [(0, 1, 2), (0, 2, 1)]
    assert np.allclose([r[3] for r in got], [1, 0.5**0.5])


def test_empty_table(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    for job in (centroids.embedding_clusters, codes.embedding_codes, nearest.nearest_embeddings):
        assert job(spark, str(tmp_path)).count() == 0
