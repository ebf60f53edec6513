"""Retention target list: from stored marts, exported, and the scheduled end-to-end refresh."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custflow.operators import targeting
from custflow.plans import churn_jobs, mart_jobs, value_jobs, warehouse_jobs
from custflow.plans.checkpoints import StageLog
from custflow.sources import tables
from custflow.sources.staging import read_lines, read_table
from custflow.sources.tables import DEFAULT_DATABASE

TARGET_SCHEMA = ("CustomerID bigint, Country string, Segment string, CLV_12m double, Churn_Prob double, "
                 "Recommended_Action string")


def snapshot_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.retention_targets(
        read_table(spark, data_dir, "feature_snapshot"),
        read_table(spark, data_dir, "clv_snapshot"),
        read_table(spark, data_dir, "churn_snapshot"),
    )


def run_clv_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.clv_quintiles(read_table(spark, data_dir, "clv_snapshot"))


def run_retention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_targets(spark, data_dir)


def run_action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.action_summary(snapshot_targets(spark, data_dir))


def run_retention_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where to spend the retention budget: customers by the value that churn puts at risk."""
    return targeting.retention_budget(snapshot_targets(spark, data_dir))


def run_untargeted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.untargeted_customers(*[read_table(spark, data_dir, t) for t in ("feature_snapshot", "clv_snapshot", "churn_snapshot")])


def run_churn_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.churn_calibration(read_table(spark, data_dir, "churn_snapshot"))


def export_root(spark: SparkSession) -> str:
    """Default folder for exports: beside the session's catalog warehouse (shared storage)."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(warehouse, "exports")


def export_targets(targets: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write the target list as CSV with a header into the new folder ``path``.

    Returns the list read back with its typed schema and the exported row count.
    """
    written = tables.export_csv(targets, path)
    back = tables.read_exported_csv(targets.sparkSession, path, TARGET_SCHEMA)
    print(f"exported {written} target rows to {path}")
    return back, written


def run_export_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(export_root(spark), f"retention_targets_{uuid.uuid4().hex}")
    back, _ = export_targets(snapshot_targets(spark, data_dir), path)
    return back


def end_to_end_refresh(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE,
                       value_run: int = 104, weights_run: int = 202, export_path: str | None = None,
                       run_key: str | None = None) -> DataFrame:
    """The scheduled refresh from raw lines to the exported retention list.

    Stages: load the warehouse; refresh RFM segments and fill behaviour
    features on the stored feature mart (storing churn labels); score lifetime
    value with stored parameters; score churn with stored weights; build and
    export the target list. Each stage replaces its tables whole and is
    recorded in a stage log under ``run_key``, by default the data folder; a
    restarted run skips the stages already recorded, so it ends with the same
    tables as one uninterrupted run. A call after a finished run does all again.
    """
    run_key = run_key or f"refresh:{os.path.abspath(data_dir)}"
    stages = StageLog(spark, database, "end_to_end_refresh", run_key)
    stages.run("warehouse", lambda: warehouse_jobs.build_warehouse(spark, read_lines(spark, data_dir), database),
               ("fact_transactions", "dim_customer", "dim_product", "dim_date", "mart_customer_daily"))
    fact = spark.table(tables.qualified("fact_transactions", database))
    stages.run("features", lambda: mart_jobs.build_churn_features_job(
        spark, read_table(spark, data_dir, "feature_snapshot"), fact, database),
        ("mart_customer_features", "churn_labels"))
    features = spark.table(tables.qualified("mart_customer_features", database))
    stages.run("clv", lambda: value_jobs.clv_mart_job(spark, data_dir, value_run, database, fact=fact,
                                                      segments=features.select("customer_id", "segment")),
               ("mart_customer_clv",))
    stages.run("churn", lambda: churn_jobs.score_churn_job(
        spark, data_dir, weights_run, database,
        dataset=churn_jobs.churn.churn_dataset(
            features, spark.table(tables.qualified("churn_labels", database)))), ("mart_customer_churn",))
    targets = targeting.retention_targets(
        features,
        spark.table(tables.qualified("mart_customer_clv", database)),
        spark.table(tables.qualified("mart_customer_churn", database)),
    )
    path = export_path or os.path.join(export_root(spark), f"retention_targets_{uuid.uuid4().hex}")
    stages.run("targets", lambda: tables.replace_table(targets, "retention_targets", database),
               ("retention_targets",))
    stored = spark.table(tables.qualified("retention_targets", database))
    export_targets(stored, path)
    stages.finish()
    return stored


def run_end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return end_to_end_refresh(spark, data_dir)
