"""Segment history on a few hand-made sales."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from custflow.operators.history import segment_history

FACT = "customer_id long, invoice_no string, invoice_date date, sales decimal(14,4)"


def test_months_without_sales_are_left_out_and_customers_stay(spark):
    fact = spark.createDataFrame([
        (1, "a", dt.date(2024, 1, 30), Decimal(10)), (1, "a", dt.date(2024, 3, 1), Decimal(5)),
        (2, "b", dt.date(2024, 3, 11), Decimal(7)), (2, "c", None, Decimal(100))], FACT)
    rows = {(r["month"], r["customer_id"]): r for r in segment_history(fact).collect()}
    assert {k: (r["recency_days"], r["frequency"], r["monetary"]) for k, r in rows.items()} == {
        ("2024-01-01", 1): (0, 1, 10), ("2024-03-01", 1): (10, 1, 15), ("2024-03-01", 2): (0, 1, 7)}
    assert rows["2024-03-01", 1]["previous_segment"] == rows["2024-01-01", 1]["segment"]
    assert rows["2024-03-01", 2]["previous_segment"] is None


def test_no_dated_sales_give_an_empty_history(spark):
    assert segment_history(spark.createDataFrame([(1, "a", None, Decimal(1))], FACT)).count() == 0
