"""Whitening against an independent solver and exact whole-number arithmetic."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from custflow.llm.eigen import leading_eigenvectors
from custflow.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, n string"


@pytest.mark.parametrize("matrix", [
    np.diag([5.0, 5.0, 5.0, 1.0, 0.0]),
    np.ones((6, 6)),
    np.zeros((3, 3)),
    np.array([[2.0]]),
    np.array([[2.0, 1.0], [1.0, 2.0]]),
    np.cov(np.random.default_rng(1).standard_normal((40, 300)) * np.linspace(1, 9, 40)[:, None]),
    np.cov(np.random.default_rng(2).standard_normal((64, 20))),
], ids=["repeated", "rank one", "zero", "one by one", "two by two", "full rank", "low rank"])
def test_eigenvectors(matrix):
    k = min(4, len(matrix))
    values, vectors = leading_eigenvectors(matrix, k)
    scale = max(1.0, np.abs(matrix).max())
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], atol=1e-12 * scale * len(matrix))
    assert np.allclose(vectors @ vectors.T, np.eye(k), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * scale * len(matrix))


def expected(rows: list[tuple]) -> tuple[dict, dict]:
    grid = {i: tuple(math.floor(256 * c) for c in v) for i, v, _ in rows if v and all(c is not None and math.isfinite(c) for c in v)}
    fit = np.array(sorted(set(grid.values())), float)
    n, sums = len(fit), [sum(c) for c in zip(*set(grid.values()))]
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)[:4]
    white = {i: (np.array(x) - fit.mean(axis=0)) @ vectors[:, order] / np.sqrt(values[order]) for i, x in grid.items()}
    return white, {i: (n, sum((n * a - s) ** 2 for a, s in zip(x, sums))) for i, x in grid.items()}


def test_equals_an_independent_solver(spark):
    random = np.random.default_rng(3)
    vectors = random.standard_normal((300, 7)) * [3, 2, 1.5, 1, .5, .2, .1]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(i + 1000, vectors[0].tolist(), None) for i in range(200)]  # one vector many times
    rows += [(5001, None, "x"), (5002, [1.0, None] * 3 + [1.0], "x"), (5003, [float("nan")] * 7, "x"), (5004, [float("inf")] * 7, "x")]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    white, exact = expected(rows)
    by_id = defaultdict(dict)
    for r in got:
        by_id[r["vec_id"]][r["component"]] = r
    assert by_id.keys() == white.keys() and len(got) == 4 * len(white)
    sign = np.sign([by_id[0][c]["whitened"] * white[0][c - 1] for c in range(1, 5)])
    for i, parts in by_id.items():
        assert np.allclose([parts[c]["whitened"] for c in range(1, 5)], sign * white[i], atol=1e-9)
        assert {(r["n"], int(r["deviation"])) for r in parts.values()} == {exact[i]}
    assert max(r["identity_error"] for r in got) < 1e-10


def test_odd_tables(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, ""), (2, [], "")], SCHEMA)).count() == 0
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (1, [1.0, 2.0], ""), (None, [1.0, 2.0], "")], SCHEMA)).collect()
    assert [r["whitened"] for r in same] == [0.0] * 6 and sum(r["vec_id"] is None for r in same) == 2
    mixed = whiten(spark.createDataFrame([(1, [1.0], ""), (2, [1.0, 1e300], ""), (3, [-1e300, 0.0], "")], SCHEMA)).collect()
    assert len(mixed) == 6 and all(math.isfinite(r["whitened"]) for r in mixed)
