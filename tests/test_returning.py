"""Return curve, dated versions and segment forecast against plain Python on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from custflow.operators.returning import order_waits, return_curve
from custflow.operators.segment_forecast import segment_forecast, segment_forecast_error
from custflow.operators.versions import segment_versions, version_at

START = dt.date(2024, 1, 1)


def day(n: int) -> dt.date:
    return START + dt.timedelta(days=n)


def test_return_curve_with_ties_and_open_waits(spark):
    random.seed(2)
    purchases = {c: sorted(random.sample(range(60), random.choice([1, 1, 2, 5, 9]))) for c in range(80)}
    last = 60
    waits = []
    for days in purchases.values():
        waits += [(i == 0, b - a, True) for i, (a, b) in enumerate(zip(days, days[1:]))]
        waits.append((len(days) == 1, last - days[-1], False))
    want = {}
    for first in (True, False):
        away = 1.0
        for length in sorted({d for f, d, ended in waits if f == first and ended}):
            waiting = sum(f == first and d >= length for f, d, _ in waits)
            returned = sum(w == (first, length, True) for w in waits)
            away *= 1 - returned / waiting
            want[first, length] = (waiting, returned, round(1 - away, 10))
    daily = spark.createDataFrame([(c, day(d)) for c, days in purchases.items() for d in days], "customer_id long, date date")
    got = return_curve(order_waits(daily, F.lit(day(last)))).collect()
    assert {(r["first_purchase"], r["days"]): (r["waiting"], r["returned"], round(r["returned_share"], 10)) for r in got} == want


def test_curve_reaches_one_when_all_return(spark):
    daily = spark.createDataFrame([(1, day(0)), (1, day(3)), (2, day(1)), (2, day(4))], "customer_id long, date date")
    rows = return_curve(order_waits(daily, F.lit(day(4)))).where("first_purchase").collect()
    assert [(r["days"], r["waiting"], r["returned_share"]) for r in rows] == [(3, 2, 1.0)]
    assert return_curve(order_waits(daily.limit(0), F.lit(None).cast("date"))).count() == 0


HISTORY = "month string, customer_id long, segment string, previous_segment string"


def test_versions_cover_every_day_once(spark):
    history = spark.createDataFrame([
        ("2024-01-01", 1, "Loyal", None), ("2024-02-01", 1, "Loyal", "Loyal"), ("2024-04-01", 1, "Lost", "Loyal"),
        ("2024-05-01", 1, "Loyal", "Lost"), ("2024-04-01", 2, "Lost", None)], HISTORY)
    versions = segment_versions(history)
    d = dt.date
    assert sorted((tuple(r) for r in versions.collect()), key=str) == sorted([
        (1, None, None, d(2024, 1, 31)), (1, "Loyal", d(2024, 2, 1), d(2024, 4, 30)), (1, "Lost", d(2024, 5, 1), d(2024, 5, 31)),
        (1, "Loyal", d(2024, 6, 1), None), (2, None, None, d(2024, 4, 30)), (2, "Lost", d(2024, 5, 1), None)], key=str)
    sales = spark.createDataFrame([(c, d(2023, 12, 1) + dt.timedelta(days=i)) for i in range(400) for c in (1, 2)], "customer_id long, at date")
    found = version_at(sales, versions, "customer_id", "at")
    assert found.count() == 800
    assert found.where("at < valid_from or at > valid_to or (valid_from is null and valid_to is null)").count() == 0


def test_versions_may_change_within_a_month(spark):
    versions = spark.createDataFrame([("a", 1, day(3), day(9)), ("a", 2, day(10), day(20)), ("a", 3, day(30), day(90))],
                                     "name string, v int, valid_from date, valid_to date")
    events = spark.createDataFrame([("a", day(n)) for n in (2, 3, 9, 10, 20, 21, 30, 31, 91)] + [("b", day(5)), ("a", None)], "name string, at date")
    got = {(r["name"], r["at"]): r["v"] for r in version_at(events, versions, "name", "at").collect()}
    assert [got["a", day(n)] for n in (2, 3, 9, 10, 20, 21, 30, 31, 91)] == [None, 1, 1, 2, 2, None, 3, 3, None]
    assert got["b", day(5)] is None and got["a", None] is None


def made_up_history() -> list[tuple]:
    """Invented customers who change segments at random, some of them joining late."""
    random.seed(4)
    rows = []
    for customer in range(300):
        segment = None
        for month in range(random.choice([1, 1, 3]), 7):
            following = random.choice(["Champions", "Loyal", "At Risk", "Lost"])
            rows.append((f"2024-0{month}-01", customer, following, segment))
            segment = following
    return rows + [("2024-06-01", 999, "New Star", None)]


def test_segment_forecast(spark):
    rows = made_up_history()
    got = segment_forecast(spark.createDataFrame(rows, HISTORY), months=4).collect()
    steps = Counter((p, s) for _, _, s, p in rows if p)
    names = ["At Risk", "Champions", "Lost", "Loyal", "New Star"]
    chance = {(a, b): steps[a, b] / sum(steps[a, c] for c in names) if a not in ("Lost", "New Star") else float(a == b) for a in names for b in names}
    now = Counter(s for m, _, s, _ in rows if m == "2024-06-01")
    want = {}
    for a in names:
        at = {a: 1.0}
        for month in range(1, 5):
            at = {c: sum(p * chance[b, c] for b, p in at.items()) for c in names}
            at = {c: p for c, p in at.items() if p > 0}
            want |= {(a, month, c): (p, p * now[a]) for c, p in at.items()}
    assert {tuple(r)[:3] for r in got} == want.keys()
    assert all(np.allclose([r["probability"], r["expected_customers"]], want[tuple(r)[:3]]) for r in got)


def test_last_month_is_forecast_from_earlier_ones(spark):
    rows = made_up_history()
    errors = segment_forecast_error(spark.createDataFrame(rows, HISTORY)).collect()
    changed = [(m, c, "Lost" if m == "2024-06-01" else s, p) for m, c, s, p in rows]
    again = {r["segment"]: r for r in segment_forecast_error(spark.createDataFrame(changed, HISTORY)).collect()}
    assert all(np.isclose(r["expected_customers"], again[r["segment"]]["expected_customers"]) for r in errors if r["segment"] in again)
    assert np.isclose(sum(r["expected_customers"] for r in errors), sum(r["customers"] for r in errors))
    assert segment_forecast_error(spark.createDataFrame(rows[:1], HISTORY)).count() == 0
    assert segment_forecast(spark.createDataFrame([], HISTORY)).count() == 0
