"""Operators on embeddings against plain numpy versions, over small made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from pricelink.llm import centroids, embedding_links

SCHEMA = "vec_id long, embedding array<float>, label int, number string, cluster string"


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, a crowd of near copies, a chain of links, equal and scaled ones, and unusable ones."""
    rng = np.random.default_rng(7)
    rows = list(rng.standard_normal((300, 64)) / 8)
    rows += [rows[0] + 0.02 * rng.standard_normal(64) for _ in range(300)]
    step = 0.3 * rows[1]
    rows += [rows[2] + k * step for k in range(12)]
    rows += [rows[3]] * 5 + [3 * rows[4]]
    rows = [row.astype(np.float32).tolist() for row in rows]
    rows += [None, [], [0.0] * 64, [math.nan] + [1.0] * 63, [math.inf] + [1.0] * 63, [None] + [1.0] * 63,
             [1.0, 2.0], [2.0, 4.0], [1e30] + [0.0] * 63]
    return [(7 * n, row, n % 3, "x", "y") for n, row in enumerate(rows)] + [(None, rows[5], 0, "x", "y"), (7, rows[1], 0, "x", "y")]


def finite(row) -> bool:
    return bool(row) and all(x is not None and math.isfinite(x) for x in row)


@pytest.mark.parametrize("blocks", [False, True])
def test_all_links_are_found(spark, vectors, blocks, monkeypatch):
    if blocks:
        monkeypatch.setattr(embedding_links, "BLOCK_CODES", 300)
        monkeypatch.setattr(embedding_links, "BLOCK_VECTORS", 100)
    units = [np.array(v, float) / np.abs(v).max() / np.linalg.norm(np.array(v, float) / np.abs(v).max())
             if finite(v) and any(v) else None for _, v, *_ in vectors]
    near = [[m for m, other in enumerate(units) if m != n and one is not None and other is not None
             and len(one) == len(other) and one @ other >= 0.95] for n, one in enumerate(units)]
    expected = []
    for n, (vec_id, *_) in enumerate(vectors):
        reached, front = {n}, [n]
        while front:
            front = [m for m in set().union(*(near[k] for k in front)) if m not in reached]
            reached.update(front)
        lowest = min((vectors[m][0] for m in reached if vectors[m][0] is not None), default=None)
        expected.append((vec_id, len(near[n]), lowest, vec_id == lowest))
    found = embedding_links.link_embeddings(spark.createDataFrame(vectors, SCHEMA)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert max(row.n_links for row in found) > 299


def test_estimates_have_no_bias_and_stay_within_their_bound():
    rng = np.random.default_rng(1)
    one, other = rng.standard_normal((2, 20_000, 64))
    other = one + 0.3 * other
    one, other = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (one, other))
    turn = embedding_links.rotations(64, 64)
    codes = np.sign(one @ turn.T) / 8
    factors = (codes * (one @ turn.T)).sum(axis=1)
    miss = (codes * (other @ turn.T)).sum(axis=1) / factors - (one * other).sum(axis=1)
    assert abs(miss.mean()) < 0.001
    assert (np.abs(miss) <= np.sqrt(1 - (one * other).sum(axis=1) ** 2) * np.sqrt(1 - factors ** 2) / factors + 1e-9).all()


def test_keys_miss_few_pairs_at_the_threshold():
    length, keys, _ = embedding_links.key_plan(10 ** 9, 0.95)
    assert length == 27 and (1 - (1 - math.acos(0.95) / math.pi) ** length) ** keys <= embedding_links.MISSED


def test_clusters_are_exact(spark, vectors):
    kept = [(vec_id, [math.floor(256 * float(x)) for x in row]) for vec_id, row, *_ in vectors
            if finite(row) and len(row) == 64 and max(map(abs, row)) < 2 ** 19]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest() if r[0] is not None else "x")
    points, middle = np.array([row for _, row in kept]), np.array([row for _, row in order[:40]])

    def distances():
        return ((points[:, None, :] - middle[None, :, :]) ** 2).sum(axis=2)

    for _ in range(5):
        nearest = distances().argmin(axis=1)
        for number in set(nearest.tolist()):
            middle[number] = points[nearest == number].sum(axis=0) // (nearest == number).sum()
    nearest, least = distances().argmin(axis=1), distances().min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in middle.tolist()]
    expected = [(vec_id, n, d, int(least[nearest == n].sum()), int(least.sum()), digests[n])
                for (vec_id, _), n, d in zip(kept, nearest.tolist(), least.tolist())]
    found = centroids.cluster(spark.createDataFrame(vectors, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_distances_hold_at_the_ends_of_the_range():
    values = np.array([[0] * 64, [2 ** 28 - 1] * 64, list(range(64))])
    planes = centroids.planes_of(values, 28)
    assert (centroids.values_of(planes) == values).all()
    exact = [[sum((int(a) - int(b)) ** 2 for a, b in zip(one, other)) for other in values] for one in values]
    assert centroids.squared_distances(planes, planes).tolist() == exact


def test_empty_tables_have_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert embedding_links.link_embeddings(empty).collect() == []
    assert centroids.cluster(empty).collect() == []
