"""Codes of vectors against plain whole-number k-means that measures every distance."""

from __future__ import annotations

import numpy as np
import pytest

from landalloc.llm.vector_codes import Codebooks, vector_codes

SCHEMA = "vec_id bigint, v array<float>, label int, x string, totals int"


def plain(vectors: dict[int, np.ndarray], parts: int, entries: int, rounds: int) -> tuple[dict[int, tuple[bytes, int]], np.ndarray]:
    keys = sorted(vectors)
    x = np.array([np.floor(np.float64(vectors[k]) * 4096) for k in keys]).astype(int).reshape(len(keys), parts, -1)
    books = x[:entries].copy()
    for last in [False] * rounds + [True]:
        far = ((x[:, None] - books) ** 2).sum(axis=3)
        near = far.argmin(axis=1)
        if not last:
            for p in range(parts):
                for e in range(len(books)):
                    if (near[:, p] == e).any():
                        books[e, p] = x[near[:, p] == e, p].sum(axis=0) // (near[:, p] == e).sum()
    error = np.take_along_axis(far, near[:, None], axis=1).sum(axis=(1, 2))
    return {k: (bytes(map(int, c)), int(e)) for k, c, e in zip(keys, near, error, strict=True)}, books.reshape(len(books), -1)


@pytest.mark.parametrize(("seed", "n", "spread"), [(1, 700, 0.3), (2, 400, 0.001), (3, 9, 1.0)])
def test_codes_equal_plain_kmeans(spark, seed, n, spread):
    rng = np.random.default_rng(seed)
    made = rng.normal(0, spread, (n, 16)).astype(np.float32)  # with a spread of 0.001 there are many ties
    made[n // 2 :: 3] = made[1]  # a hot vector, also among the first entries
    made[3] = made[2]
    vectors = dict(zip(map(int, rng.permutation(3 * n)[:n]), made, strict=True))
    rows = [(k, v.tolist(), k % 3, "a", 1) for k, v in vectors.items()]
    rows += [(-1, None, 1, "a", 1), (-2, [0.5] * 15 + [None], 1, "a", 1), (-3, [float("nan")] * 16, 1, "a", 1), (-4, [float("-inf")] * 16, 1, "a", 1),
             (10**6, [0.5], 1, "a", 1)]
    codes, books = vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id", "v", ["label", "x", "totals"], parts=4)
    expected, expected_books = plain(vectors, 4, 16, 6)
    assert np.array_equal(books, expected_books)
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == expected
    assert codes.columns == ["vec_id", "label", "x", "totals", "code", "error"]


def test_no_vectors_no_codes(spark):
    codes, books = vector_codes(spark.createDataFrame([(1, None, 1, "a", 1)], SCHEMA), "vec_id", "v")
    assert codes.count() == 0 and books.shape == (0, 0)


def test_too_large_components_stop_the_job(spark):
    with pytest.raises(Exception, match="beyond"):
        vector_codes(spark.createDataFrame([(1, [1e9] * 8, 1, "a", 1)], SCHEMA), "vec_id", "v")


def test_bounds_spare_most_distances_and_fall():
    rng = np.random.default_rng(5)
    x = (rng.normal(0, 1, (5000, 2)) + rng.integers(0, 4, (5000, 1)) * 8).astype(np.int64) * 1000
    books, state, needed = Codebooks(x[:16], np.zeros((16, 1)), 1, 4), None, None
    for _ in range(12):
        near, bounds, needed = books.assign(x, state)
        state = near, bounds
        books = books.updated(books.totals(x, near[:, :, 0], needed))
    assert np.mean(needed == 0) > 0.5 and books.b < 4
