"""Forecast of RFM segments: a Markov chain over the months in which "Lost" is never left."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ABSORBING = "Lost"


def segment_steps(history: DataFrame) -> DataFrame:
    """Customers per month, previous_segment and segment of ``history``: at most some dozen rows a month."""
    return history.groupBy("month", "previous_segment", "segment").agg(F.count(F.lit(1)).alias("customers"))


def step_chances(steps: list, segments: list[str]) -> np.ndarray:
    """Chance of each step between ``segments`` in one month, rows summing to 1.

    The absorbing segment, and one that nobody has left yet, keep their customers.
    """
    at = {s: i for i, s in enumerate(segments)}
    counts = np.zeros((len(segments), len(segments)))
    for r in steps:
        if r["previous_segment"] is not None:
            counts[at[r["previous_segment"]], at[r["segment"]]] += r["customers"]
    for i, segment in enumerate(segments):
        if segment == ABSORBING or not counts[i].any():
            counts[i] = np.eye(len(segments))[i]
    return counts / counts.sum(axis=1, keepdims=True)


def _customers(steps: list, month: str, segments: list[str]) -> np.ndarray:
    return np.array([sum(r["customers"] for r in steps if r["month"] == month and r["segment"] == s) for s in segments], float)


def segment_forecast(history: DataFrame, months: int = 12) -> DataFrame:
    """Where the customers of each segment will be after 1 to ``months`` months, if they move as they have so far.

    Returns from_segment, months_ahead, to_segment, probability and
    expected_customers (of those in from_segment in the last month); pairs that
    cannot be reached in so many steps have no row.
    """
    steps = segment_steps(history).collect()
    segments = sorted({r["segment"] for r in steps})
    rows = []
    if steps:
        chances = step_chances(steps, segments)
        now = _customers(steps, max(r["month"] for r in steps), segments)
        ahead = np.eye(len(segments))
        for month in range(1, months + 1):
            ahead = ahead @ chances
            rows += [(segments[i], month, segments[j], float(ahead[i, j]), float(ahead[i, j] * now[i]))
                     for i, j in zip(*np.nonzero(ahead))]
    return history.sparkSession.createDataFrame(
        rows, "from_segment string, months_ahead int, to_segment string, probability double, expected_customers double")


def segment_forecast_error(history: DataFrame) -> DataFrame:
    """The last month as forecast from the months before it, beside what came: one row per segment.

    Customers who were new in the last month are left out, since no forecast
    covers them. With fewer than three months there is nothing to compare.
    """
    steps = segment_steps(history).collect()
    segments, months = sorted({r["segment"] for r in steps}), sorted({r["month"] for r in steps})
    rows = []
    if len(months) > 2:
        chances = step_chances([r for r in steps if r["month"] < months[-1]], segments)
        expected = _customers(steps, months[-2], segments) @ chances
        actual = _customers([r for r in steps if r["previous_segment"] is not None], months[-1], segments)
        rows = [(months[-1], s, float(e), int(a), float(e - a)) for s, e, a in zip(segments, expected, actual)]
    return history.sparkSession.createDataFrame(
        rows, "month string, segment string, expected_customers double, customers long, error double")
