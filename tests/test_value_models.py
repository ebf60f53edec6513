"""Purchase and spend models: fixed-parameter predictions, fits and their fallbacks."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from custflow.operators import value
from custflow.operators.value import PurchaseModel, SpendModel

SUMMARY = "customer_id bigint, frequency bigint, recency int, T int, monetary_value double"


def _published_expectation(r, alpha, a, b, x, tx, T, t, terms=20000):
    """BG/NBD conditional expectation by the published hypergeometric series."""
    z = t / (alpha + T + t)
    A, B, C = r + x, b + x, a + b + x - 1
    u, s = 1.0, 1.0
    for j in range(terms):
        u *= (A + j) * (B + j) / ((C + j) * (j + 1)) * z
        s += u
    h = ((alpha + T) / (alpha + T + t)) ** (r + x) * s
    odds = a / (b + x - 1) * ((alpha + T) / (alpha + tx)) ** (r + x) if x > 0 else 0.0
    return (a + b + x - 1) / (a - 1) * (1 - h) / (1 + odds)


def test_expected_purchases_reference_point(spark):
    model = PurchaseModel(0.243, 4.414, 0.793, 2.426)
    df = spark.createDataFrame([(2.0, 30.43, 38.86)], "x double, s double, T double")
    got = df.select(value.expected_purchases_column(model, 39.0, F.col("x"), F.col("s"), F.col("T"))).first()[0]
    assert got == pytest.approx(1.226, abs=5e-4)
    assert got == pytest.approx(_published_expectation(0.243, 4.414, 0.793, 2.426, 2, 30.43, 38.86, 39), rel=1e-9)


def test_expected_purchases_matches_published_series(spark):
    model = PurchaseModel(0.9852, 91.19, 0.3678, 4.884)
    rows = [(0, 0, 30), (1, 5, 400), (3, 100, 120), (25, 600, 700), (0, 0, 1)]
    df = spark.createDataFrame([(i, x, s, T, 1.0) for i, (x, s, T) in enumerate(rows)], SUMMARY)
    got = {r["customer_id"]: r for r in value.expected_purchases(df, model).collect()}
    for i, (x, s, T) in enumerate(rows):
        for t, col in ((180, "predicted_purchases_6m"), (360, "predicted_purchases_12m")):
            want = _published_expectation(model.r, model.alpha, model.a, model.b, x, s, T, t)
            assert got[i][col] == pytest.approx(want, rel=1e-8)


def test_expected_order_value_and_fallback(spark):
    df = spark.createDataFrame([(1, 0, 0, 10, 0.0), (2, 2, 5, 10, 22.35)], SUMMARY)
    model = SpendModel(6.25, 3.74, 15.44)
    got = {r["customer_id"]: r["predicted_avg_value"] for r in value.expected_order_value(df, model).collect()}
    assert got[1] == pytest.approx(35.22, abs=5e-3)
    assert got[2] == pytest.approx(24.66, abs=5e-3)
    fallback = {r["customer_id"]: r["predicted_avg_value"] for r in value.expected_order_value(df, None).collect()}
    assert fallback == {1: 0.0, 2: 22.35}


def _repeat_rows(n, seed=3):
    rng = np.random.default_rng(seed)
    return [(i, int(rng.integers(1, 12)), 10, 100, float(rng.gamma(3.0, 20.0))) for i in range(n)]


def _bgnbd_objective(theta, x, s, T, pen):
    r, A, a, b = theta
    total = 0.0
    for xi, si, Ti in zip(x, s, T):
        ll = (math.lgamma(r + xi) - math.lgamma(r) + r * math.log(A) + math.lgamma(a + b)
              + math.lgamma(b + xi) - math.lgamma(b) - math.lgamma(a + b + xi))
        t1 = (A + Ti) ** -(r + xi)
        t2 = a / (b + xi - 1) * (A + si) ** -(r + xi) if xi > 0 else 0.0
        total += ll + math.log(t1 + t2)
    return -total / len(x) + pen * sum(v * v for v in theta)


def _synthetic_summary(n=400, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        T = int(rng.integers(30, 700))
        x = int(rng.poisson(T / 120.0))
        s = int(rng.integers(0, T + 1)) if x > 0 else 0
        rows.append((i, x, s, T, float(rng.gamma(2.0, 15.0)) if x > 0 else 0.0))
    return rows


def test_trim_uses_linear_interpolation(spark):
    rng = np.random.default_rng(11)
    freq = rng.integers(0, 30, 500)
    money = rng.gamma(2.0, 50.0, 500)
    df = spark.createDataFrame([(i, int(f), 1, 10, float(m)) for i, (f, m) in enumerate(zip(freq, money))], SUMMARY)
    kept = {r["customer_id"] for r in value.trim_outliers(df).collect()}
    cut_f = np.percentile(freq, 99.5)
    step1 = [(i, m) for i, (f, m) in enumerate(zip(freq, money)) if f <= cut_f]
    cut_m = np.percentile([m for _, m in step1], 99.5)
    assert kept == {i for i, m in step1 if m <= cut_m}
