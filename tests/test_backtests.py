"""Backtests: later purchases count as outcomes only and never reach a prediction."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custflow.operators.features import churn_labels
from custflow.operators.value import order_values
from custflow.plans import churn_jobs, value_jobs
from custflow.plans.common import fact_from_dir
from custflow.session import cut_lineage


def _rows(df):
    return {r["customer_id"]: r for r in df.collect()}


def test_value_backtest_predicts_from_older_orders_only(spark, sf001):
    orders = cut_lineage(order_values(fact_from_dir(spark, sf001)))
    end = orders.agg(F.max("invoice_date")).first()[0]
    cutoff = end - dt.timedelta(days=180)
    result = _rows(value_jobs.value_backtest(orders))
    later = {}
    for r in orders.where(F.col("invoice_date") > cutoff).collect():
        days, total = later.setdefault(r["customer_id"], (set(), []))
        days.add(r["invoice_date"])
        total.append(r["order_value"])
    assert result and any(c in later for c in result) and any(c not in later for c in result)
    for c, r in result.items():
        days, total = later.get(c, ((), ()))
        assert (r["actual_purchases"], r["actual_value"]) == (len(days), sum(total))

    # Of the later orders only those of the last day stay, which keep the cutoff where it was.
    kept = orders.where((F.col("invoice_date") <= cutoff) | (F.col("invoice_date") == end))
    fewer = _rows(value_jobs.value_backtest(kept))
    assert fewer.keys() == result.keys()
    for c, r in result.items():
        assert fewer[c]["predicted_purchases"] == pytest.approx(r["predicted_purchases"], rel=1e-4)
        assert fewer[c]["predicted_value"] == pytest.approx(r["predicted_value"], rel=1e-4)


def test_churn_backtest_learns_from_earlier_lines_only(spark, sf001):
    fact = cut_lineage(fact_from_dir(spark, sf001))
    as_of = fact.agg(F.max("invoice_date")).first()[0]
    start = as_of - dt.timedelta(days=60)
    result = _rows(churn_jobs.churn_backtest(fact))
    known = {r[0] for r in fact.where(F.col("invoice_date") < start).select("customer_id").distinct().collect()}
    labels = {r["customer_id"]: r["churn_label"] for r in churn_labels(fact).collect()}
    assert result.keys() == known
    assert all(r["churn_label"] == labels[c] for c, r in result.items())
    assert sum(r["is_test"] for r in result.values()) == -(-len(result) // 5)

    # Larger sales after the start change no label and must change no probability.
    grown = fact.withColumn("sales", F.when(F.col("invoice_date") >= start, F.col("sales") * 3).otherwise(F.col("sales")).cast("decimal(14,4)"))
    again = _rows(churn_jobs.churn_backtest(grown))
    assert all(again[c]["churn_prob"] == pytest.approx(r["churn_prob"], rel=1e-3, abs=1e-6) for c, r in result.items())
