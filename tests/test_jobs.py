"""Whole jobs: reruns replace, incremental loads equal rebuilds, refreshes are idempotent, restarts resume."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from custflow.operators.features import customer_features
from custflow.operators.warehouse import fact_transactions
from custflow.plans import mart_jobs, target_jobs, value_jobs
from custflow.plans.checkpoints import StageLog
from custflow.sources import tables
from custflow.sources.staging import read_lines, read_table
from custflow.sources.tables import qualified


def _bag(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


WAREHOUSE = ["dim_customer", "dim_product", "dim_date", "mart_customer_daily"]


def test_refresh_is_idempotent_and_features_follow_the_fact(spark, sf001):
    db = "custflow_test_marts"
    fact = fact_transactions(read_lines(spark, sf001))
    stored = read_table(spark, sf001, "feature_snapshot")
    once = mart_jobs.refresh_rfm_job(spark, stored, fact, db)
    first = _bag(once)
    twice = mart_jobs.refresh_rfm_job(spark, spark.table(qualified("mart_customer_features", db)), fact, db)
    assert _bag(twice) == first
    ids = {r[0] for r in stored.select("customer_id").union(fact.select("customer_id")).distinct().collect()}
    assert once.count() == len(ids)
    filled = mart_jobs.build_churn_features_job(spark, stored, fact, db)
    rebuilt = customer_features(fact)
    assert _bag(filled.join(rebuilt.select("customer_id"), "customer_id", "left_semi")) == _bag(rebuilt)
    assert spark.table(qualified("churn_labels", db)).count() == rebuilt.count()


def test_end_to_end_restart_resumes(spark, sf0001, monkeypatch):
    db = "custflow_test_refresh"
    export = os.path.join(tempfile.mkdtemp(prefix="custflow-e2e-"), "targets")
    real = value_jobs.clv_mart_job

    def broken(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(value_jobs, "clv_mart_job", broken)
    with pytest.raises(RuntimeError):
        target_jobs.end_to_end_refresh(spark, sf0001, db, export_path=export + "_1", run_key="restart-test")
    monkeypatch.setattr(value_jobs, "clv_mart_job", real)
    resumed = target_jobs.end_to_end_refresh(spark, sf0001, db, export_path=export + "_2", run_key="restart-test")
    clean = target_jobs.end_to_end_refresh(spark, sf0001, "custflow_test_refresh_clean",
                                           export_path=export + "_3", run_key="clean-run")
    assert _bag(resumed) == _bag(clean)
    assert spark.table(qualified("fact_transactions", db)).count() == \
        spark.table(qualified("fact_transactions", "custflow_test_refresh_clean")).count()
    back = spark.read.option("header", True).csv(export + "_2")
    assert back.count() == resumed.count()


def test_a_finished_refresh_starts_afresh(spark):
    done = []
    for _ in range(2):
        log = StageLog(spark, "custflow_test_stages", "job", "key")
        log.run("first", lambda: done.append("first"))
        log = StageLog(spark, "custflow_test_stages", "job", "key")  # a restart
        log.run("first", lambda: done.append("repeated"))
        log.run("second", lambda: done.append("second"))
        log.finish()
    assert done == ["first", "second"] * 2


def test_exported_text_is_unchanged(spark):
    rows = [(1, " Spain ", "a\nb"), (2, "", 'say "x", y'), (3, None, "\\")]
    path = os.path.join(tempfile.mkdtemp(prefix="custflow-export-"), "csv")
    assert tables.export_csv(spark.createDataFrame(rows, "id int, a string, b string"), path) == 3
    assert sorted(tuple(r) for r in tables.read_exported_csv(spark, path, "id int, a string, b string").collect()) == rows
