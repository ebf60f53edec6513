"""RFM and behavioural feature queries over a data folder's raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custflow.operators import cleaning, features, rfm, warehouse
from custflow.plans.common import fact_from_dir
from custflow.sources.staging import read_lines


def run_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(read_lines(spark, data_dir))


def run_quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quarantine_bad_lines(read_lines(spark, data_dir))


def run_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_from_dir(spark, data_dir)


def run_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.transaction_ids(warehouse.fact_rows(cleaning.clean_transactions(read_lines(spark, data_dir))))


def run_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_customer(read_lines(spark, data_dir))


def run_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_product(read_lines(spark, data_dir))


def run_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_date(fact_from_dir(spark, data_dir))


def run_customer_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.customer_daily(fact_from_dir(spark, data_dir))


def run_as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.as_of_date(fact_from_dir(spark, data_dir))


def run_rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(fact_from_dir(spark, data_dir))


def run_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores(rfm.rfm_metrics(fact_from_dir(spark, data_dir)))


def run_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who are the most valuable customers: RFM metrics, quintile scores and segment."""
    return rfm.customer_rfm(fact_from_dir(spark, data_dir))


def run_order_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.order_level(fact_from_dir(spark, data_dir))


def run_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.order_gaps(rfm.order_level(fact_from_dir(spark, data_dir)))


def run_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.gap_stats(features.order_gaps(rfm.order_level(fact_from_dir(spark, data_dir))))


def run_trailing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.trailing_revenue(fact_from_dir(spark, data_dir))


def run_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.order_stats(rfm.order_level(fact_from_dir(spark, data_dir)))


def run_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild of the 17-column customer feature mart."""
    return features.customer_features(fact_from_dir(spark, data_dir))


def run_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.churn_labels(fact_from_dir(spark, data_dir))
