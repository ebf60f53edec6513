"""Streaming jobs over line files that arrive in several batches, with restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from custflow.operators.cleaning import quarantine_bad_lines
from custflow.operators.warehouse import customer_daily, fact_transactions
from custflow.sources.staging import read_lines
from custflow.streaming import lines as streams


@pytest.fixture(scope="module")
def arriving(spark, odd_dir):
    """The irregular lines split by arrival month into separate files, as nightly loads would land."""
    raw = read_lines(spark, odd_dir)
    folder = tempfile.mkdtemp(prefix="custflow-arrivals-")
    months = sorted(r[0] for r in raw.select(F.date_format("ingested_at", "yyyyMM")).distinct().collect())
    groups = [months[i::4] for i in range(4)]
    for i, group in enumerate(groups):
        part = raw.where(F.date_format("ingested_at", "yyyyMM").isin(group))
        part.coalesce(1).write.parquet(os.path.join(folder, f"stage{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"stage{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"stage{i}", src), os.path.join(folder, f"invoice_lines_{i}.parquet"))
    return folder, raw


def _bag(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def test_ingest_exactly_once(spark, arriving):
    folder, raw = arriving
    root = tempfile.mkdtemp(prefix="custflow-stream-")
    fact = streams.ingest_lines(spark, folder, root, max_files_per_trigger=1)
    expected = fact_transactions(raw)
    cols = [c for c in expected.columns if c != "transaction_id"]
    assert _bag(fact, cols) == _bag(expected, cols)
    assert fact.select("transaction_id").distinct().count() == fact.count()
    quarantine = streams.committed_quarantine(spark, root)
    assert _bag(quarantine, quarantine.columns) == _bag(quarantine_bad_lines(raw), quarantine.columns)
    again = streams.ingest_lines(spark, folder, root, max_files_per_trigger=1)
    assert again.count() == expected.count()


def test_customer_daily_stream_matches_batch(spark, arriving):
    folder, raw = arriving
    root = tempfile.mkdtemp(prefix="custflow-stream-")
    mart = streams.maintain_customer_daily(spark, folder, root, max_files_per_trigger=1)
    expected = customer_daily(fact_transactions(raw))
    assert _bag(mart, expected.columns) == _bag(expected, expected.columns)


def test_daily_revenue_counts_only_timely_lines(spark, arriving):
    folder, raw = arriving
    root = tempfile.mkdtemp(prefix="custflow-stream-")
    got = streams.daily_revenue_stream(spark, folder, root, lateness_days=3, max_files_per_trigger=1)
    clean = fact_transactions(raw).select("invoice_date", "sales")
    flagged = raw.where(F.col("CustomerID").isNotNull() & (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)
                        & F.col("InvoiceNo").isNotNull() & ~F.substring("InvoiceNo", 1, 1).isin("C", "c"))
    rows = flagged.select(F.to_date("InvoiceDate").alias("d"), "ingested_at",
                          F.round(F.col("Quantity") * F.col("UnitPrice"), 2).cast("decimal(14,4)").alias("s")).collect()
    import datetime as dt
    brute = {}
    late = 0
    for r in rows:
        if r["d"] is not None and r["ingested_at"] < dt.datetime.combine(r["d"] + dt.timedelta(days=4), dt.time()):
            total, n = brute.get(r["d"], (0, 0))
            brute[r["d"]] = (total + r["s"], n + 1)
        else:
            late += 1
    assert {r["invoice_date"]: (r["revenue"], r["lines"]) for r in got.collect()} == brute
    assert streams.late_lines(spark, root).count() == late
    assert clean.count() == len(rows)


def test_approx_daily_active(spark, arriving):
    folder, raw = arriving
    root = tempfile.mkdtemp(prefix="custflow-stream-")
    got = {r["invoice_date"]: r["customers"] for r in
           streams.daily_active_customers_stream(spark, folder, root, max_files_per_trigger=1).collect()}
    exact = {r["invoice_date"]: r["n"] for r in fact_transactions(raw).where(F.col("invoice_date").isNotNull())
             .groupBy("invoice_date").agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        if n < 100:
            assert got[d] == n
        assert abs(got[d] - n) <= 0.05 * n


def test_streams_read_a_table_stored_as_a_folder(spark, arriving):
    _, raw = arriving
    folder = tempfile.mkdtemp(prefix="custflow-folder-")
    raw.repartition(3).write.parquet(os.path.join(folder, "invoice_lines.parquet"))
    root = tempfile.mkdtemp(prefix="custflow-stream-")
    fact = streams.ingest_lines(spark, folder, root, max_files_per_trigger=1)
    assert fact.count() == fact.select("transaction_id").distinct().count() == fact_transactions(raw).count()
    late_root = tempfile.mkdtemp(prefix="custflow-stream-")
    streams.daily_revenue_stream(spark, folder, late_root)
    counts = streams.late_line_counts(spark, late_root)
    assert counts.agg(F.sum("late_lines")).first()[0] == streams.late_lines(spark, late_root).count() > 0
