"""Recommendations: exact search against plain Python, learned tastes against popularity on invented shoppers."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from custflow.operators import recommendations
from custflow.operators.recommendations import best_unbought, recommend_products

CUTOFF = dt.date(2024, 6, 1)
FACT = "customer_id long, stock_code string, invoice_date date"


@pytest.mark.parametrize("part", [1000, 7])
def test_best_unbought_equals_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(recommendations, "CATALOGUE_PART", part)
    random.seed(part)
    traits = {f"{10000 + i}": [float(random.randrange(4)), float(random.randrange(4))] for i in range(30)}
    tastes = {c: [float(random.randrange(3)), 1.0] for c in range(20)}
    bought = {(c, code) for c in tastes for code in random.sample(sorted(traits), 29 if c == 3 else 30 if c == 4 else 8)}
    got = best_unbought(spark.createDataFrame(list(tastes.items()), "customer_id long, taste array<double>"),
                        spark.createDataFrame(list(traits.items()), "stock_code string, traits array<double>"),
                        spark.createDataFrame(list(bought), "customer_id long, stock_code string"), 5)
    want = set()
    for c, taste in tastes.items():
        left = sorted((-float(np.dot(taste, traits[p])), p) for p in traits if (c, p) not in bought)
        want |= {(c, rank, p, -score) for rank, (score, p) in enumerate(left[:5], 1)}
    assert {tuple(r) for r in got.collect()} == want


def shoppers() -> list[tuple]:
    """Invented customers who each buy from one of four ranges of products."""
    random.seed(6)
    rows = []
    for customer in range(200):
        for _ in range(14):
            code = f"{customer % 4 + 1}{random.randrange(40):04d}"
            rows.append((customer, code, CUTOFF + dt.timedelta(days=random.randrange(-90, 40))))
    return rows + [(1, "POSTAGE", CUTOFF), (2, None, CUTOFF), (3, "10001", None), (900, "10001", CUTOFF + dt.timedelta(days=1))]


def test_learned_tastes_beat_popularity(spark):
    rows = shoppers()
    found, hits = recommend_products(spark.createDataFrame(rows, FACT), F.lit(CUTOFF))
    found = found.collect()
    before = {(c, p) for c, p, d in rows if d and d <= CUTOFF}
    after = {(c, p) for c, p, d in rows if d and d > CUTOFF}
    assert len(found) == 200 * 10 and not {(r["customer_id"], r["stock_code"]) for r in found} & before
    assert all(r["bought_later"] == ((r["customer_id"], r["stock_code"]) in after) for r in found)
    assert {r["stock_code"][0] for r in found} == set("1234")
    hits = {r["method"]: r["hits"] for r in hits.collect()}
    assert hits["learned"] == sum(r["bought_later"] for r in found) > 2 * hits["most popular"]


def test_later_sales_change_no_recommendation(spark):
    rows = [r for r in shoppers() if r[2]]
    early = [r for r in rows if r[2] <= CUTOFF]
    ranks = [{(r["customer_id"], r["rank"], r["stock_code"]) for r in recommend_products(spark.createDataFrame(part, FACT), F.lit(CUTOFF))[0].collect()}
             for part in (rows, early)]
    assert len(ranks[0] & ranks[1]) > 0.99 * len(ranks[0])
    nothing = spark.createDataFrame([(1, "10001", None)], FACT)
    assert recommend_products(nothing, F.lit(CUTOFF))[0].count() == 0
