"""Whitened vectors against plain arithmetic."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from millstone.llm import whitening

VECTORS = "vec_id bigint, embedding array<float>, component string, x string"


def table(spark, vectors: list) -> object:
    return spark.createDataFrame([(i, v, "x", "x") for i, v in enumerate(vectors)], VECTORS)


def test_coordinates_equal_plain_arithmetic(spark):
    rng = random.Random(6)
    vectors = [[rng.gauss(0, 1 + 2 * (j == 2) + j / 9) for j in range(7)] for _ in range(700)]
    odd = [None, [], [1.0, None, *[0.0] * 5], [math.nan, *[0.0] * 6], [*[0.0] * 6, -math.inf], [1.0, 2.0]]
    vectors = vectors + vectors[:300] + [vectors[5]] * 200 + odd
    found = whitening.whiten(table(spark, vectors).repartition(5)).collect()

    # Spark keeps the entries as 32-bit numbers.
    steps = {i: tuple(math.floor(256 * float(np.float32(c))) for c in v) for i, v in enumerate(vectors[:1200])}
    distinct = sorted(set(steps.values()))
    n, sums = len(distinct), [sum(c) for c in zip(*distinct, strict=True)]
    x = np.array(distinct, float)
    centred = x - x.mean(axis=0)
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    assert len(found) == 4 * len(steps)
    by_component = {k: {r.vec_id: r for r in found if r.component == k} for k in range(1, 5)}
    for k, rows in by_component.items():
        own = np.array([rows[i].whitened for i in range(1200)])
        plain = np.array([(np.array(steps[i]) - x.mean(axis=0)) @ axes[:, -k] / math.sqrt(values[-k]) for i in range(1200)])
        assert np.abs(own - plain * np.sign(own[0] * plain[0])).max() < 1e-9
        assert rows[0].explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)
    assert {r.n for r in found} == {n}
    assert all(r.deviation == sum((n * c - s) ** 2 for c, s in zip(steps[r.vec_id], sums, strict=True)) for r in found)
    assert max(r.identity_error for r in found) < 1e-9


def test_sums_of_products_are_exact_for_large_entries():
    rng = random.Random(7)
    for limit in (3, 2**20, 2**62):
        x = np.array([[rng.randrange(-limit, limit) for _ in range(5)] for _ in range(130)], np.int64)
        sums, products = whitening.scatter(x)
        exact = x.astype(object)
        assert (sums == exact.sum(axis=0)).all() and (products == exact.T @ exact).all()


def test_vectors_without_variance_and_extreme_entries(spark):
    alike = whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.identity_error) for r in alike[:2]] == [(1, 1, 0, None, None), (2, 1, 0, None, None)]
    assert len(alike) == 6
    extreme = whitening.whiten(table(spark, [[3e38, 1.0], [-3e38, 0.0], [0.5, 2.0]])).collect()
    assert len(extreme) == 6 and {r.deviation for r in extreme if r.vec_id < 2} == {None}
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [None, [None]])).count() == 0
