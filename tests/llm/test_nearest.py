"""Nearest vectors against brute force, with ties, copies and unusable vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from custflow.llm import nearest


def test_exact_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 700)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 16)
    random = np.random.default_rng(4)
    vectors = random.normal(size=(1500, 6)).round(1)
    vectors[300:700] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors) if v.any()]
    odd = [(5000, None), (5020, [0.0] * 6), (5040, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (5060, [float("nan")] * 6), (5080, [float("inf")] * 6), (None, [1.0] * 6), (5100, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5).toPandas()
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    assert set(found["query_id"]) == {i for i in ids if i % 20 == 0}
    for query, hits in found.groupby("query_id"):
        scores = (matrix * vectors[query]).sum(axis=1)
        scores[ids == query] = -np.inf
        best = np.lexsort((ids, -scores))[:5]
        assert hits.sort_values("rank")["vec_id"].tolist() == ids[best].tolist()
        assert hits.sort_values("rank")["score"].tolist() == scores[best].tolist()
    loose = nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5, factor=1.5).toPandas()
    assert len(loose) == len(found)


def test_recall_with_relaxed_pruning(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 2000)
    monkeypatch.setattr(nearest, "SLICE_ROWS", 90)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 32)
    random = np.random.default_rng(9)
    centres = random.normal(size=(40, 16))
    vectors = centres[random.integers(40, size=6000)] + 0.3 * random.normal(size=(6000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10, factor=1.5).toPandas()
    assert len(found) == 300 * 10
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(rows["vec_id"]) & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * len(found)


def test_fewer_candidates_than_asked(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 0.0]), (2, [1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest.nearest_vectors(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1.0)]
    assert nearest.nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0
