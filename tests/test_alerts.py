"""Overdue alerts over line files that arrive in any order, with stops in between."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
import tempfile
from decimal import Decimal

import duckdb
import pytest

from custflow.schemas import STAGING_SCHEMA
from custflow.streaming import alerts


def line(customer: int | None, bought: dt.date | None, loaded: dt.date, quantity: int = 1) -> tuple:
    at = dt.datetime.combine(bought, dt.time(9)) if bought else None
    return ("5001", "12345", "MUG", quantity, at, Decimal("2.5"), customer, "France", dt.datetime.combine(loaded, dt.time(2)))


D = dt.date
# Lines made up for the test: customer 1 lapses, returns and lapses again; 2 is saved by a purchase that is loaded late,
# 3 by one that comes too late; 4 is already overdue when loaded; 5 is overdue on the last day, 6 only the day after.
LOADS = [
    [line(1, D(2024, 1, 1), D(2024, 1, 2)), line(1, D(2024, 1, 1), D(2024, 1, 2)), line(2, D(2024, 1, 1), D(2024, 1, 2)),
     line(3, D(2024, 1, 1), D(2024, 1, 2)), line(1, D(2024, 2, 1), D(2024, 2, 2), quantity=-1), line(1, None, D(2024, 2, 2))],
    [line(2, D(2024, 2, 1), D(2024, 3, 1)), line(3, D(2024, 2, 1), D(2024, 3, 3)), line(4, D(2023, 6, 1), D(2024, 3, 5))],
    [line(1, D(2024, 4, 1), D(2024, 4, 2)), line(2, D(2024, 4, 1), D(2024, 4, 2)), line(3, D(2024, 4, 1), D(2024, 4, 1)),
     line(4, D(2024, 4, 1), D(2024, 4, 2)), line(5, D(2024, 5, 1), D(2024, 5, 2)), line(6, D(2024, 5, 2), D(2024, 5, 2))],
    [line(c, D(2024, 6, 1), D(2024, 6, 1)) for c in (2, 3, 4)] + [line(None, None, D(2024, 7, 1))],
]
EXPECTED = {
    (1, D(2024, 1, 1), D(2024, 3, 2)), (1, D(2024, 4, 1), D(2024, 6, 1)), (3, D(2024, 1, 1), D(2024, 3, 2)),
    (4, D(2023, 6, 1), D(2024, 3, 5)), (5, D(2024, 5, 1), D(2024, 7, 1)),
}


@pytest.fixture(scope="module")
def load_files(spark):
    folder = tempfile.mkdtemp(prefix="custflow-loads-")
    paths = []
    for i, rows in enumerate(LOADS):
        spark.createDataFrame(rows, STAGING_SCHEMA).coalesce(1).write.parquet(f"{folder}/load{i}")
        paths += [os.path.join(folder, f"load{i}", f) for f in os.listdir(f"{folder}/load{i}") if f.endswith(".parquet")]
    return paths


def found(alerts_frame) -> list[tuple]:
    return sorted(tuple(r) for r in alerts_frame.collect())


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 1, 2, 0]])
def test_reading_order_does_not_matter(spark, load_files, order):
    folder, root = tempfile.mkdtemp(prefix="custflow-arrive-"), tempfile.mkdtemp(prefix="custflow-alerts-")
    for at, i in enumerate(order):
        target = f"{folder}/invoice_lines_{at}.parquet"
        shutil.copy(load_files[i], target)
        os.utime(target, (1_700_000_000 + at, 1_700_000_000 + at))
    assert found(alerts.alert_overdue_customers(spark, folder, root, max_files_per_trigger=1)) == sorted(EXPECTED)


def test_each_alert_is_written_once_over_several_runs(spark, load_files, monkeypatch):
    folder, root = tempfile.mkdtemp(prefix="custflow-arrive-"), tempfile.mkdtemp(prefix="custflow-alerts-")
    for i, path in enumerate(load_files):
        shutil.copy(path, f"{folder}/invoice_lines_{i}.parquet")
        if i == 2:  # stopped after reading the lines, before writing the alerts
            with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
                stopped.setattr(alerts, "_write_due_alerts", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
                alerts.alert_overdue_customers(spark, folder, root)
        else:
            got = found(alerts.alert_overdue_customers(spark, folder, root))
            assert len(got) == len(set(got)) and set(got) <= EXPECTED
    assert got == sorted(EXPECTED) == found(alerts.alert_overdue_customers(spark, folder, root))


def test_a_run_per_file_finds_the_alerts_of_one_run_over_all(spark):
    """Customers fall due without new lines, buy again, and are loaded late; lines repeat and lack values."""
    folder, root, at_once = (tempfile.mkdtemp(prefix=f"custflow-{kind}-") for kind in ("arrive", "alerts", "once"))
    pick = random.Random(5)
    for i in range(5):  # lines made up for the test, loaded over 50 days a file
        days = [(D(2024, 1, 1) + dt.timedelta(i * 50 + pick.randrange(50)), pick.choice([0, 1, 1, 20, 90])) for _ in range(60)]
        rows = [line(pick.choice([None, *range(25)]), pick.choice([None, *[loaded - dt.timedelta(late)] * 9]), loaded, pick.choice([1, 1, 1, -1]))
                for loaded, late in days]
        written = f"{folder}/part{i}"
        spark.createDataFrame(rows + rows[:5], STAGING_SCHEMA).coalesce(1).write.parquet(written)
        part = next(f for f in os.listdir(written) if f.endswith(".parquet"))
        shutil.copy(f"{written}/{part}", f"{folder}/invoice_lines_{i}.parquet")
        got = found(alerts.alert_overdue_customers(spark, folder, root))
    expected = [tuple(r) for r in duckdb.connect().sql(
        f"WITH invoice_lines AS (FROM read_parquet('{folder}/invoice_lines_*.parquet')) SELECT * FROM ({alerts.OVERDUE_ALERTS_SQL})").fetchall()]
    assert len(got) > 25 and got == sorted(expected) == found(alerts.alert_overdue_customers(spark, folder, at_once))


def test_alerts_of_all_customers_come_from_one_shuffle_without_python_workers(spark):
    purchases = spark.createDataFrame([(1, D(2024, 1, 2), D(2024, 1, 1))], alerts.PURCHASE_SCHEMA)
    plan = alerts.alerts_due(alerts._track(purchases), 60)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Pandas" not in plan and "Arrow" not in plan
