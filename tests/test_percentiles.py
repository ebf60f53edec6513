"""Percentiles from daily summaries against the sorted orders of every range."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from custflow.operators.percentiles import daily_summaries, range_percentiles
from custflow.plans import value_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranks_are_within_one_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    orders = [(r["invoice_date"].strftime("%Y-%m"), r["order_value"]) for r in value_jobs.run_order_values(spark, data_dir).collect()]
    months = sorted({m for m, _ in orders})
    rows = {(r["first_month"], r["last_month"]): r for r in value_jobs.run_order_value_percentiles(spark, data_dir).collect()}
    assert rows.keys() == {(a, b) for a in months for b in months if a <= b}
    for (first, last), r in rows.items():
        values = sorted(v for m, v in orders if first <= m <= last)
        assert r["orders"] == len(values)
        found = [r[f"p{p}"] for p in (25, 50, 75, 90, 99)]
        assert found == sorted(found)
        for q, v in zip((0.25, 0.5, 0.75, 0.9, 0.99), found):
            below, upto = bisect_left(values, v), bisect_right(values, v)
            assert below < upto, "not the value of any order"
            assert upto >= (q - 0.01) * len(values) - 1 and below <= (q + 0.01) * len(values) + 1


def test_no_orders(spark):
    assert range_percentiles(daily_summaries(spark.createDataFrame([], "invoice_date date, order_value decimal(24,4)"))).count() == 0
