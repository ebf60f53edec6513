"""Churn pieces: metrics, encoder, exact split sizes, the Newton fit and stored-weight scoring."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from custflow.operators import churn
from custflow.operators.logistic import fit_logistic
from custflow.plans import churn_jobs
from custflow.schemas import CHURN_NUMERIC_FEATURES

SCORED = "customer_id bigint, churn_label int, churn_prob double"


def test_auc_and_report(spark):
    df = spark.createDataFrame([(1, 0, 0.1), (2, 0, 0.5), (3, 1, 0.5), (4, 1, 0.9)], SCORED)
    assert churn.roc_auc(df).first()["auc"] == pytest.approx(0.875)
    report = {r["label"]: r for r in churn.classification_report(df).collect()}
    assert report["1"]["precision"] == pytest.approx(2 / 3) and report["1"]["recall"] == 1.0
    assert report["accuracy"]["f1"] == 0.75 and report["accuracy"]["precision"] is None
    assert report["0"]["support"] == 2 and report["weighted avg"]["support"] == 4


def test_auc_against_pairs(spark):
    rng = np.random.default_rng(5)
    probs = np.round(rng.random(300), 1)
    labels = rng.integers(0, 2, 300)
    df = spark.createDataFrame([(i, int(y), float(p)) for i, (y, p) in enumerate(zip(labels, probs))], SCORED)
    pos = probs[labels == 1]
    neg = probs[labels == 0]
    brute = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert churn.roc_auc(df).first()["auc"] == pytest.approx(brute, rel=1e-12)


def _dataset(spark, rows):
    schema = "customer_id bigint, " + ", ".join(f"{c} double" for c in CHURN_NUMERIC_FEATURES) + \
        ", country string, churn_label int"
    return spark.createDataFrame(rows, schema)


def test_encoder_indicators(spark):
    zeros = [0.0] * len(CHURN_NUMERIC_FEATURES)
    train = _dataset(spark, [(1, *zeros, "a", 0), (2, *zeros, "b", 1)])
    score = _dataset(spark, [(1, *zeros, "a", 0), (2, *zeros, "b", 1), (3, *zeros, "z", 0)])
    got = {r["customer_id"]: r["features"][len(zeros):] for r in churn.encode_features(train, score).collect()}
    assert got == {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, 0.0]}


def test_split_sizes_and_order(spark):
    labels = [0] * 7 + [1] * 3
    df = spark.createDataFrame([(100 + i, y) for i, y in enumerate(labels)], "customer_id bigint, churn_label int")
    split = {r["customer_id"]: r["is_test"] for r in churn.stratified_split(df).collect()}
    assert sum(split.values()) == 2
    for label in (0, 1):
        ids = [100 + i for i, y in enumerate(labels) if y == label]
        first = min(ids, key=lambda c: hashlib.md5(f"42:{c}".encode()).hexdigest())
        assert split[first]
    assert churn.test_counts({0: 7, 1: 3}) == {0: 1, 1: 1}
    assert churn.test_counts({0: 5, 1: 5}) == {0: 1, 1: 1}
    with pytest.raises(ValueError):
        churn.stratified_split(spark.createDataFrame([(1, 0), (2, 0)], "customer_id bigint, churn_label int"))


def _newton_reference(X, y, penalty=1.0):
    n, d = X.shape
    Z = np.hstack([np.ones((n, 1)), X])
    reg = np.concatenate([[0.0], np.full(d, penalty)])
    b = np.zeros(d + 1)
    for _ in range(200):
        p = 1 / (1 + np.exp(-(Z @ b)))
        g = Z.T @ (p - y) + reg * b
        H = (Z * (p * (1 - p))[:, None]).T @ Z + np.diag(reg)
        step = np.linalg.solve(H, g)
        b = b - step
        if np.max(np.abs(step)) < 1e-13:
            break
    return b


def test_fit_matches_independent_newton(spark):
    rng = np.random.default_rng(9)
    n = 400
    rows = []
    for i in range(n):
        nums = list(rng.normal(0, 1, len(CHURN_NUMERIC_FEATURES)) * np.array([50, 3, 500, 40, 5, 20, 10, 30, 60, 90]))
        country = ["Spain", "France", "Italy"][i % 3]
        z = 0.02 * nums[0] - 0.3 * nums[1] + (0.5 if country == "Spain" else 0.0)
        rows.append((i, *map(float, nums), country, int(rng.random() < 1 / (1 + math.exp(-z)))))
    df = _dataset(spark, rows)
    weights = {(f, lvl): w for f, lvl, w in churn.fit_churn(df)}
    X = np.array([[*r[1:11], r[11] == "France", r[11] == "Italy", r[11] == "Spain"] for r in rows], dtype=float)
    y = np.array([r[12] for r in rows], dtype=float)
    ref = _newton_reference(X, y)
    assert weights[("intercept", None)] == pytest.approx(ref[0], rel=1e-6)
    for j, name in enumerate(CHURN_NUMERIC_FEATURES):
        assert weights[(name, None)] == pytest.approx(ref[1 + j], rel=1e-6, abs=1e-10)
    for j, c in enumerate(["France", "Italy", "Spain"]):
        assert weights[("country", c)] == pytest.approx(ref[11 + j], rel=1e-6)


def test_fit_reaches_optimum_beside_one_huge_customer(spark):
    """An account far larger than all others must not keep the fit from ending at the minimum."""
    rng = np.random.default_rng(3)
    days, spent = rng.integers(0, 121, 2000).astype(float), np.round(rng.gamma(1.0, 300.0, 2000), 2)
    recent = np.where(days <= 60, np.round(spent * rng.random(2000), 2), 0.0)
    x, y = np.stack([days, spent, recent], axis=1), (days > 60).astype(int)
    x[0], y[0] = [0.0, 2.3e9, 4.1e8], 0
    fit = fit_logistic(spark.createDataFrame([(Vectors.dense(r), int(c)) for r, c in zip(x, y)], ["features", "label"]))
    z = fit.intercept + x @ fit.weights
    p = np.exp(-np.logaddexp(0.0, -z))
    gradient = np.concatenate([[np.sum(p - y)], x.T @ (p - y) + fit.weights])
    curvature = np.concatenate([[np.sum(p * (1 - p))], (x * x).T @ (p * (1 - p)) + 1.0])
    assert np.max(gradient ** 2 / curvature) < 1e-9


def test_fit_reaches_optimum_beside_huge_customers_of_both_labels(spark):
    """Of two very large accounts one still buys and one has left; only minute parts of a step suit both."""
    rng = np.random.default_rng(3)
    days, spent = rng.integers(0, 121, 2000).astype(float), np.round(rng.gamma(1.0, 300.0, 2000), 2)
    recent = np.where(days <= 60, np.round(spent * rng.random(2000), 2), 0.0)
    x, y = np.stack([days, spent, recent], axis=1), (days > 60).astype(int)
    x[0], y[0] = [0.0, 2.3e9, 4.1e8], 0
    x[1], y[1] = [100.0, 6.0e7, 0.0], 1
    fit = fit_logistic(spark.createDataFrame([(Vectors.dense(r), int(c)) for r, c in zip(x, y)], ["features", "label"]))
    z = fit.intercept + x @ fit.weights
    p = np.exp(-np.logaddexp(0.0, -z))
    gradient = np.concatenate([[np.sum(p - y)], x.T @ (p - y) + fit.weights])
    curvature = np.concatenate([[np.sum(p * (1 - p))], (x * x).T @ (p * (1 - p)) + 1.0])
    assert np.max(gradient ** 2 / curvature) < 1e-9


def test_fit_and_score_beside_one_huge_customer(spark):
    """The job fits, reports and scores every customer although one outweighs all others."""
    rng = np.random.default_rng(4)
    zeros = [0.0] * (len(CHURN_NUMERIC_FEATURES) - 3)
    rows = []
    for i, days in enumerate(rng.choice([*range(51), *range(71, 121)], 1500)):
        spent = float(np.round(rng.gamma(1.0, 300.0), 2))
        recent = float(np.round(spent * rng.random(), 2)) if days <= 60 else 0.0
        rows.append((i, float(days), 1.0, spent, *zeros[1:], recent, "Spain", int(days > 60)))
    rows[0] = (0, 0.0, 25459.0, 2.3e9, *zeros[1:], 4.1e8, "Spain", 0)
    scored = churn_jobs.fit_and_score(churn_jobs.add_split(_dataset(spark, rows))).collect()
    assert sorted(r["customer_id"] for r in scored) == list(range(1500))
    assert all((r["churn_prob"] >= 0.5) == (r["churn_label"] == 1) for r in scored)


def test_score_with_weights(spark):
    nums = [float(v) for v in range(1, 11)]
    data = _dataset(spark, [(1, *nums, "Spain", 1), (2, *nums, "Chad", 0)])
    w = [("intercept", None, -1.0), ("recency_days", None, 0.5), ("frequency", None, -0.25),
         ("country", "Spain", 0.75), ("country", "Spain", 0.75)]
    weights = spark.createDataFrame(w, "feature string, level string, weight double")
    got = {r["customer_id"]: r["churn_prob"] for r in churn.score_with_weights(data, weights).collect()}
    z = -1.0 + 0.5 * 1 - 0.25 * 2
    assert got[1] == pytest.approx(1 / (1 + math.exp(-(z + 0.75))))
    assert got[2] == pytest.approx(1 / (1 + math.exp(-z)))


def test_churn_dataset_fills_nulls(spark):
    feats = spark.createDataFrame([(1, None, None), (2, 5, "Spain")], "customer_id bigint, recency_days int, country string")
    for c in CHURN_NUMERIC_FEATURES[1:]:
        feats = feats.withColumn(c, F.lit(None).cast("double"))
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "customer_id bigint, churn_label int")
    got = {r["customer_id"]: r for r in churn.churn_dataset(feats, labels).collect()}
    assert set(got) == {1, 2}
    assert got[1]["country"] == "0" and got[1]["recency_days"] == 0.0
