"""Revenue forecast, unusual days and the revenue bridge on hand-made sales; forecasts also on the data folders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from custflow.operators.revenue import revenue_bridge, unusual_sales_days

SALES = "customer_id long, invoice_date date, sales decimal(14,4), country string"


def sales(spark, rows):
    return spark.createDataFrame([(c, d, Decimal(s), country) for c, d, s, country in rows], SALES)


def test_planted_days_are_unusual_and_peaks_are_not(spark):
    start = dt.date(2024, 1, 1)
    rows = []
    for n in range(182):
        day = start + dt.timedelta(days=n)
        if day.weekday() < 6:  # closed on Sundays
            usual = 100 * (day.weekday() + 1) + n % 5 + (500 if 60 <= n < 100 else 0)
            rows.append((1, day, 9000 if n == 30 else usual, "UK"))
    rows = [r for r in rows if r[1] != start + dt.timedelta(days=120)]
    found = {r["date"]: r["revenue"] for r in unusual_sales_days(sales(spark, rows)).collect()}
    assert found[start + dt.timedelta(days=30)] == 9000
    assert found[start + dt.timedelta(days=120)] == 0
    assert not any(d.weekday() == 6 for d in found)
    assert not any(start + dt.timedelta(days=74) <= d < start + dt.timedelta(days=86) for d in found)
    assert unusual_sales_days(sales(spark, rows[:1])).count() == 0


def test_bridge_by_hand(spark):
    d = dt.date
    rows = [(1, d(2024, 1, 5), 10, "UK"), (2, d(2024, 1, 6), 20, "UK"), (1, d(2024, 2, 1), 15, "UK"), (3, d(2024, 2, 9), 7, "UK"),
            (2, d(2024, 4, 1), 5, "UK"), (2, d(2024, 5, 1), 2, "UK"), (None, None, 99, "UK")]
    got = [(r[0], *map(int, r[1:])) for r in revenue_bridge(sales(spark, rows)).orderBy("month").collect()]
    assert got == [("2024-01", 0, 30, 0, 0, 0, 0, 30), ("2024-02", 30, 7, 0, 5, 0, 20, 22), ("2024-03", 22, 0, 0, 0, 0, 22, 0),
                   ("2024-04", 0, 0, 5, 0, 0, 0, 5), ("2024-05", 5, 0, 0, 0, 3, 0, 2)]
