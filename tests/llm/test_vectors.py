"""Whitening and hard-negative mining against direct computation on small made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm.hard_negatives import mine_hard_negatives, packed_products
from cadence.llm.whitening import whiten


def whole_vectors(n: int, width: int, seed: int) -> list[list[int]]:
    rng = np.random.default_rng(seed)
    mixed = rng.standard_normal((n, width)) * np.linspace(3, 40, width) @ np.linalg.qr(rng.standard_normal((width, width)))[0]
    return (np.floor(mixed) + 1_000_000).astype(int).tolist()


@pytest.mark.parametrize("n,width,components", [(300, 40, 5), (300, 6, 6), (4, 12, 10)])
def test_whitened_vectors_equal_the_direct_decomposition(spark, n, width, components):
    given = whole_vectors(n, width, 1)
    odd = [(-1, None, "x"), (-2, [None] * width, "x")]
    # an extra column shares its name with one of the result
    vectors = spark.createDataFrame([*((i, v, "x") for i, v in enumerate(given)), *odd], "vec_id long, embedding array<long>, component string")
    found = whiten(vectors.repartition(3), components).collect()
    x = np.array(given)
    apart = n * x - x.sum(0)
    values, axes = np.linalg.eigh(apart.T @ (apart / n / n) / n)
    values, axes = values[::-1], axes[:, ::-1]
    rank = min(components, n - 1)
    expected = (apart / n) @ axes[:, :rank] / np.sqrt(values[:rank])
    assert len(found) == n * rank
    got = np.zeros_like(expected)
    for row in found:
        got[row.vec_id, row.component - 1] = row.whitened
        assert row.n == n and row.identity_error < 1e-9
        assert int(row.deviation) == sum(int(d) ** 2 for d in apart[row.vec_id])
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum(), rel=1e-9)
    assert np.abs(got * np.sign((got * expected).sum(0)) - expected).max() < 1e-8


def test_deviations_beyond_64_bits_stay_exact(spark):
    far = spark.createDataFrame([(1, [0, 5]), (2, [3_000_000_000, 5])], "vec_id long, embedding array<long>")
    assert {int(r.deviation) for r in whiten(far).collect()} == {3_000_000_000 ** 2}
    wide = spark.createDataFrame([(1, [0, 5]), (2, [4_000_000_000, 5])], "vec_id long, embedding array<long>")
    assert {int(r.deviation) for r in whiten(wide).collect()} == {4_000_000_000 ** 2}


@pytest.mark.parametrize("given", [[], [(1, None)], [(1, [5, 6])], [(1, [5, 6]), (2, [5, 6]), (None, [5, 6])], [(1, [])]])
def test_vectors_without_variance_have_no_components(spark, given):
    assert whiten(spark.createDataFrame(given, "vec_id long, embedding array<long>")).collect() == []


@pytest.mark.parametrize("reach", [3, 300, 70_000, 1 << 26])
def test_packed_products_are_exact(reach):
    rng = np.random.default_rng(reach)
    a, c = rng.integers(-reach, reach, (7, 33)), rng.integers(-reach, reach // 2, (11, 33))
    assert (packed_products(a, c) == a @ c.T).all()


def test_hard_negatives_equal_a_full_comparison(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-3, 9, 8) / 8], int(rng.integers(0, 3)), "x") for i in range(400)]
    rows += [(400 + i, rows[i][1], 1, "x") for i in range(40)]  # ties
    odd = [(None, rows[0][1], 1, "x"), (900, None, 1, "x"), (901, [None] * 8, 1, "x"), (902, [float("nan")] * 8, 1, "x"),
           (903, [float("inf")] * 8, 1, "x"), (904, rows[0][1], None, "x"), (905, [1.0], 2, "x"), *rows[:30]]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, label int, score string").repartition(5)
    items = {i: (label, [int(np.floor(256 * x)) for x in v] + [0] * (8 - len(v))) for i, v, label, _ in [*rows, odd[6]]}
    expected = []
    for anchor in (i for i in items if i % 20 == 0):
        label, own = items[anchor]
        ranked = sorted((-int(np.dot(own, v)), i, other) for i, (other, v) in items.items() if i != anchor)
        for score, positive, _ in [x for x in ranked if x[2] == label][:5]:
            fit = [x for x in ranked if x[2] != label and 30 * -score <= 100 * -x[0] <= 90 * -score][:10]
            expected += [(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(fit, 1)]
    assert sorted(map(tuple, mine_hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect())) == sorted(expected)


def test_no_vectors_give_no_negatives(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(empty, F.col("vec_id") % 20 == 0).collect() == []
