"""A 16-line hand-worked input covering the cleaning, RFM, feature and cohort boundaries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from custflow.operators import features, rfm, value, warehouse
from custflow.operators.cleaning import clean_transactions, quarantine_bad_lines
from custflow.schemas import STAGING_SCHEMA

T = dt.datetime
D = Decimal

# Invoice lines made up for the test; each row exercises one rule.
ROWS = [
    ("1001", "A1", "MUG", 2, T(2011, 1, 1, 9), D("5.0000"), 1, "France"),
    ("1001", "B2", "LAMP", 1, T(2011, 1, 1, 9), D("1.0050"), 1, "France"),
    ("1002", "A1", "RED MUG", 4, T(2011, 1, 1, 15), D("5.0000"), 1, "France"),
    ("1003", "A1", "MUG", 6, T(2011, 4, 30, 10), D("5.0000"), 1, "France"),
    ("1004", "B2", "LAMP", 1, T(2011, 3, 1, 10), D("40.0000"), 2, "Spain"),
    ("1005", "b2", "LAMP", 1, T(2011, 2, 28, 10), D("50.0000"), 3, "Italy"),
    ("1006", "A1", "MUG", 1, T(2011, 1, 30, 10), D("7.0000"), 4, "Austria"),
    ("1007", "A1", "MUG", 3, T(2011, 3, 31, 10), D("7.0000"), 4, "Belgium"),
    ("1008", "P3", "PAD", 1, T(2011, 4, 30, 11), D("9.0000"), 5, None),
    ("1009", "P3", None, 1, T(2011, 2, 10, 10), D("0.0010"), 6, "Spain"),
    ("C1010", "A1", "MUG", 1, T(2011, 5, 5, 10), D("5.0000"), 1, "France"),
    ("c1011", "A1", "MUG", 1, T(2011, 3, 5, 10), D("5.0000"), 2, "Spain"),
    ("1012", "A1", "MUG", -1, T(2011, 3, 6, 10), D("5.0000"), 7, "Spain"),
    ("1013", "G4", "BAG", 1, T(2011, 3, 7, 10), D("0.0000"), 3, "Italy"),
    ("1014", "A1", "MUG", 1, T(2011, 3, 8, 10), D("5.0000"), None, "Spain"),
    (None, "A1", "MUG", 1, T(2011, 3, 9, 10), D("5.0000"), 3, "Italy"),
]


@pytest.fixture(scope="module")
def lines(spark):
    ingest = T(2011, 6, 1, 2)
    return spark.createDataFrame([(*r, ingest) for r in ROWS], STAGING_SCHEMA)


@pytest.fixture(scope="module")
def fact(lines):
    return warehouse.fact_transactions(lines).cache()


def test_cleaning_keeps_ten_lines(lines, fact):
    assert clean_transactions(lines).count() == 10
    total = fact.agg({"sales": "sum"}).first()[0]
    assert total == Decimal("188.01")
    reasons = sorted(r["reason"] for r in quarantine_bad_lines(lines).collect())
    assert reasons == sorted(["cancellation", "cancellation", "quantity_not_positive", "price_not_positive",
                              "customer_missing", "invoice_missing"])


def test_rfm_and_features(fact):
    feats = {r["customer_id"]: r for r in features.customer_features(fact).collect()}
    expected = {
        1: (0, 3, "61.01", "455", "Champions", "20.3367", "4.3333", "59.5", "84.1457", "30", "30", "30"),
        2: (60, 1, "40", "213", "Need Attention", "40", "1", None, None, "0", "40", "40"),
        3: (61, 1, "50", "114", "Lost", "50", "1", None, None, "0", "0", "50"),
        4: (30, 2, "28", "342", "Potential Loyalists", "14", "2", "60", None, "21", "21", "28"),
        5: (0, 1, "9", "521", "Need Attention", "9", "1", None, None, "9", "9", "9"),
        6: (79, 1, "0", "131", "At Risk", "0", "1", None, None, "0", "0", "0"),
    }
    assert set(feats) == set(expected)
    for cid, (rec, freq, mon, score, seg, aov, items, gmean, gstd, r30, r60, r90) in expected.items():
        row = feats[cid]
        assert row["recency_days"] == rec and row["frequency"] == freq
        assert row["monetary"] == Decimal(mon)
        assert row["rfm_score"] == score and row["segment"] == seg
        assert row["avg_order_value"] == Decimal(aov)
        assert row["avg_items_per_order"] == Decimal(items)
        assert (row["mean_days_between_orders"] is None) == (gmean is None)
        if gmean is not None:
            assert row["mean_days_between_orders"] == Decimal(gmean)
        assert (row["std_days_between_orders"] is None) == (gstd is None)
        if gstd is not None:
            assert row["std_days_between_orders"] == Decimal(gstd)
        assert (row["last_30d_revenue"], row["last_60d_revenue"], row["last_90d_revenue"]) == (
            Decimal(r30), Decimal(r60), Decimal(r90))
    labels = {r["customer_id"]: r["churn_label"] for r in features.churn_labels(fact).collect()}
    assert labels == {1: 0, 2: 0, 3: 1, 4: 0, 5: 0, 6: 1}


def test_dimensions(lines, fact):
    assert warehouse.dim_date(fact).count() == 120
    dims = {r["customer_id"]: r for r in warehouse.dim_customer(lines).collect()}
    assert len(dims) == 7
    assert dims[1]["last_purchase_date"] == dt.date(2011, 5, 5)
    assert dims[4]["country"] == "Belgium"
    products = {r["stock_code"]: r["description"] for r in warehouse.dim_product(lines).collect()}
    assert len(products) == 4 and products["A1"] == "RED MUG"
    week = {r["date"]: (r["year"], r["week"]) for r in warehouse.dim_date(fact).collect()}
    assert week[dt.date(2011, 1, 1)] == (2011, 52)


def test_purchase_summary_and_trim(fact):
    summary = {r["customer_id"]: (r["frequency"], r["recency"], r["T"], r["monetary_value"])
               for r in value.purchase_summary(value.order_values(fact)).collect()}
    assert summary[1] == (1, 119, 119, 30.0)
    assert summary[2] == (0, 0, 60, 0.0)
    assert summary[3] == (0, 0, 61, 0.0)
    assert summary[4] == (1, 60, 90, 21.0)
    assert summary[5] == (0, 0, 0, 0.0)
    assert 6 not in summary
    valid = value.valid_summary(value.purchase_summary(value.order_values(fact)))
    assert sorted(r["customer_id"] for r in valid.collect()) == [1, 2, 3, 4]
    trimmed = value.trim_outliers(valid)
    assert sorted(r["customer_id"] for r in trimmed.collect()) == [2, 3, 4]
    assert value.repeat_buyers(trimmed).count() == 1
