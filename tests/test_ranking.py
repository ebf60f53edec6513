"""Distributed ranks and quantiles against single-partition references."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from custflow.operators.ranking import add_global_rank, add_ntile, exact_quantiles
from custflow.session import sum_partial_vectors


@pytest.mark.parametrize("n", [1, 3, 5, 7, 12, 1499])
def test_ntile_matches_builtin(spark, n):
    rng = np.random.default_rng(n)
    rows = [(i, int(v) if v >= 0 else None) for i, v in enumerate(rng.integers(-2, 6, n))]
    df = spark.createDataFrame(rows, "id bigint, v int").repartition(4)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = {r["id"]: r["b"] for r in add_ntile(df, order, "b").collect()}
    want = {r["id"]: r["b"] for r in df.select("id", F.ntile(5).over(Window.orderBy(*order)).alias("b")).collect()}
    assert got == want


def test_ranks_are_a_permutation(spark):
    df = spark.range(2000).select((F.col("id") % 37).alias("v"), F.col("id"))
    ranked, total = add_global_rank(df, [F.col("v"), F.col("id")], "r", num_partitions=7)
    assert total == 2000
    rows = ranked.orderBy("r").collect()
    assert [r["r"] for r in rows] == list(range(1, 2001))
    assert [(r["v"], r["id"]) for r in rows] == sorted((r["v"], r["id"]) for r in rows)


def test_quantiles_interpolate(spark):
    rng = np.random.default_rng(2)
    values = rng.gamma(2.0, 3.0, 777)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id bigint, v double")
    got = exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.995, 1.0], key="id")
    want = np.percentile(values, [0, 25, 50, 99.5, 100])
    assert np.allclose(got, want, rtol=1e-12)


def test_partial_vectors_sum(spark):
    rows = [([float(i), 1.0, float(i * i)],) for i in range(50)]
    df = spark.createDataFrame(rows, "v array<double>").repartition(5)
    assert sum_partial_vectors(df, 3) == [1225.0, 50.0, 40425.0]
