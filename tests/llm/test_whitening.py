"""Whitened vectors against numpy on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from formcast.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, n string"


def made_up(n: int = 300, width: int = 6) -> list[tuple]:
    r = np.random.default_rng(3)
    vectors = (r.normal(size=(n, width)) @ r.normal(size=(width, width))).astype(np.float32)
    vectors[n // 2:n // 2 + n // 3] = vectors[0]  # a third of all rows hold one vector
    return [(k, [float(c) for c in v], "x") for k, v in enumerate(vectors)]


def brute_force(rows: list[tuple], offset: int, count_repeats: bool = True):
    x = np.floor(np.array([v for _, v, _ in rows], np.float64) * 1024).astype(np.int64) + offset
    fit = x if count_repeats else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    d = (fit * n - sums) / n
    values, axes = np.linalg.eigh(d.T @ d / n)
    order = np.argsort(-values)
    whitened = (x * n - sums) / n @ axes[:, order] / np.sqrt(values[order])
    return n, ((x * n - sums) ** 2).sum(1), whitened, values[order] / values.sum()


@pytest.mark.parametrize("count_repeats", [True, False])
def test_whitening_equals_numpy(spark, count_repeats):
    rows = made_up()
    odd = [(900, None, "x"), (901, [1.0] * 5 + [None], "x"), (902, [float("nan")] * 6, "x"),
           (903, [float("inf")] * 6, "x"), (904, [], "x"), (905, [1.0, 2.0], "x"), (906, [3e38] * 6, "x")]
    got = whiten_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), components=4, offset=100000,
                         count_repeats=count_repeats).collect()
    n, deviations, whitened, explained = brute_force(rows, 100000, count_repeats)
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {n}
    table = {(r.vec_id, r.component): r for r in got}
    for c in range(1, 5):
        mine = np.array([table[k, c].whitened for k in range(len(rows))])
        sign = np.sign(mine[0] * whitened[0, c - 1])
        assert np.allclose(mine * sign, whitened[:, c - 1], atol=1e-9)
        assert all(abs(table[k, c].explained - explained[c - 1]) < 1e-9 for k in range(len(rows)))
    assert [table[k, 1].deviation for k in range(len(rows))] == deviations.tolist()
    assert got[0].identity_error < 1e-9


def test_repeated_and_missing_ids_stay(spark):
    rows = [(None, [0.0, 1.0], "x"), (7, [1.0, 0.0], "x"), (7, [1.0, 0.0], "x"), (8, [5.0, 2.0], "x")]
    got = whiten_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == [(0, 1), (0, 2), (7, 1), (7, 1), (7, 2), (7, 2), (8, 1), (8, 2)]


def test_no_variance_no_rows(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], "x")] * 3, SCHEMA)
    assert whiten_vectors(one).count() == 0
    assert whiten_vectors(one.where("false")).columns == whiten_vectors(one).columns


def test_large_entries_stay_exact(spark):
    rows = [(k, [float(k) * 2**40, 1.0], "x") for k in range(3)]
    got = {r.vec_id: r.deviation for r in whiten_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    # (n * x - sum)^2 exceeds a long for the outer two.
    assert got == {0: 2**63 - 1, 1: 0, 2: 2**63 - 1}
