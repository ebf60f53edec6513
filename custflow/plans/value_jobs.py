"""Lifetime value queries and the whole lifetime value job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custflow.operators import value, value_fit
from custflow.operators.percentiles import daily_summaries, range_percentiles
from custflow.operators.rfm import customer_rfm
from custflow.plans.common import fact_from_dir
from custflow.schemas import MONEY_SUM
from custflow.session import cut_lineage
from custflow.sources.staging import read_table
from custflow.sources.tables import DEFAULT_DATABASE, replace_table

log = logging.getLogger(__name__)

DEFAULT_VALUE_RUN = 104


def valid_summary_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable purchase summary, stored once because every later step reads it."""
    fact = fact_from_dir(spark, data_dir)
    return cut_lineage(value.valid_summary(value.purchase_summary(value.order_values(fact))))


def trimmed_summary_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trimmed summary: two literal cut-offs applied to the stored usable summary."""
    return value.trim_outliers(valid_summary_from_dir(spark, data_dir))


def run_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.order_values(fact_from_dir(spark, data_dir))


def run_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.purchase_summary(value.order_values(fact_from_dir(spark, data_dir)))


def run_valid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.valid_summary(value.purchase_summary(value.order_values(fact_from_dir(spark, data_dir))))


def run_trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trimmed_summary_from_dir(spark, data_dir)


def run_approx_trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.approx_trim_outliers(valid_summary_from_dir(spark, data_dir))


def run_summary_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.summary_diagnostics(trimmed_summary_from_dir(spark, data_dir))


def run_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.repeat_buyers(trimmed_summary_from_dir(spark, data_dir))


def stored_value_models(spark: SparkSession, data_dir: str, summary: DataFrame, run_id: int = DEFAULT_VALUE_RUN):
    purchase, spend = value.stored_models(read_table(spark, data_dir, "value_params"), run_id)
    return purchase, value.spend_model_if_enough(summary, spend)


def run_expected_order_value(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_VALUE_RUN) -> DataFrame:
    summary = trimmed_summary_from_dir(spark, data_dir)
    _, spend = stored_value_models(spark, data_dir, summary, run_id)
    return value.expected_order_value(summary, spend)


def run_expected_purchases(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_VALUE_RUN) -> DataFrame:
    summary = trimmed_summary_from_dir(spark, data_dir)
    purchase, _ = stored_value_models(spark, data_dir, summary, run_id)
    return value.expected_purchases(summary, purchase)


def run_customer_value(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_VALUE_RUN) -> DataFrame:
    summary = trimmed_summary_from_dir(spark, data_dir)
    purchase, spend = stored_value_models(spark, data_dir, summary, run_id)
    return value.customer_value(summary, purchase, spend)


def clv_mart_job(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_VALUE_RUN,
                 database: str = DEFAULT_DATABASE, fact: DataFrame | None = None,
                 segments: DataFrame | None = None) -> DataFrame:
    """Score the value mart with stored parameters and replace ``mart_customer_clv``.

    ``segments`` (customer_id, segment) defaults to the RFM segments of the
    fact; a job that has just stored the refreshed feature mart passes it to
    avoid ranking the customers again.
    """
    fact = fact if fact is not None else fact_from_dir(spark, data_dir)
    summary = value.trim_outliers(cut_lineage(
        value.valid_summary(value.purchase_summary(value.order_values(fact)))))
    purchase, spend = value.stored_models(read_table(spark, data_dir, "value_params"), run_id)
    spend = value.spend_model_if_enough(summary, spend)
    segments = segments if segments is not None else customer_rfm(fact)
    mart = value.clv_mart(value.customer_value(summary, purchase, spend), segments)
    stored = replace_table(mart, "mart_customer_clv", database, stamp_column="model_run_ts")
    return stored.drop("model_run_ts")


def run_clv_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv_mart_job(spark, data_dir)


def run_customer_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predicted customer value moved since the stored model run; stores the current run's mart."""
    return value.customer_value_changes(read_table(spark, data_dir, "clv_snapshot"), run_clv_mart(spark, data_dir))


def run_fit_bgnbd(spark: SparkSession, data_dir: str) -> DataFrame:
    model, used, _ = value_fit.fit_bgnbd(trimmed_summary_from_dir(spark, data_dir))
    return spark.createDataFrame([(model.r, model.alpha, model.a, model.b, used)],
                                 "r double, alpha double, a double, b double, penalizer double")


def run_fit_gamma_gamma(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = value_fit.fit_gamma_gamma(trimmed_summary_from_dir(spark, data_dir))
    rows = [] if model is None else [(model.p, model.q, model.v)]
    return spark.createDataFrame(rows, "p double, q double, v double")


def fit_value_models(summary: DataFrame, penalizer: float = 0.1,
                     retry_penalizer: float = 1.0) -> tuple[value.PurchaseModel, value.SpendModel | None]:
    """Fit both models and print their parameters; there is no spend model below 50 repeat buyers."""
    purchase, used, _ = value_fit.fit_bgnbd(summary, penalizer, retry_penalizer)
    spend, _ = value_fit.fit_gamma_gamma(summary, penalizer)
    print(f"BG/NBD r={purchase.r:.6g} alpha={purchase.alpha:.6g} a={purchase.a:.6g} b={purchase.b:.6g} "
          f"(penalizer {used})")
    if spend is None:
        print("fewer than 50 repeat buyers: expected value is the historical mean")
    else:
        print(f"Gamma-Gamma p={spend.p:.6g} q={spend.q:.6g} v={spend.v:.6g}")
        if spend.q <= 1:
            log.warning("Gamma-Gamma q <= 1: expected values are negative for small frequencies")
    return purchase, spend


def clv_model_run(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE,
                  penalizer: float = 0.1, retry_penalizer: float = 1.0) -> DataFrame:
    """The whole lifetime value job on freshly fitted models.

    Summarise purchases, drop unusable rows, trim the heaviest buyers, print
    diagnostics, fit BG/NBD (retrying once with a stronger penalty) and
    Gamma-Gamma (historical value below 50 repeat buyers), predict, and replace
    ``mart_customer_clv`` stamped with the run time.
    """
    fact = fact_from_dir(spark, data_dir)
    summary = value.trim_outliers(cut_lineage(
        value.valid_summary(value.purchase_summary(value.order_values(fact)))))
    diagnostics = value.summary_diagnostics(summary)
    for r in diagnostics.collect():
        print(f"summary {r['statistic']} {r['column_name'] or ''}: {r['value']}")
    purchase, spend = fit_value_models(summary, penalizer, retry_penalizer)
    mart = value.clv_mart(value.customer_value(summary, purchase, spend), customer_rfm(fact))
    stored = replace_table(mart, "mart_customer_clv", database, stamp_column="model_run_ts")
    print(f"stored {stored.count()} rows in mart_customer_clv")
    return stored.drop("model_run_ts")


def value_backtest(orders: DataFrame, days: int = 180) -> DataFrame:
    """Predicted and actual purchases and value of the last ``days``, from models fitted on the orders before them.

    One row per customer of the trimmed summary of older orders; customers who
    did not buy again have 0 in both actual columns.
    """
    orders = cut_lineage(orders)
    end = orders.agg(F.max("invoice_date")).first()[0]
    cutoff = F.date_sub(F.lit(end).cast("date"), days)
    older = orders.where(F.col("invoice_date") <= cutoff)
    summary = value.trim_outliers(cut_lineage(value.valid_summary(value.purchase_summary(older, cutoff))))
    purchase, spend = fit_value_models(summary)
    predicted = value.expected_purchases(value.expected_order_value(summary, spend), purchase, (days, 2 * days), keep=("predicted_avg_value",))
    actual = (orders.where(F.col("invoice_date") > cutoff).groupBy("customer_id", "invoice_date").agg(F.sum("order_value").alias("day_value"))
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("days_bought"), F.sum("day_value").alias("bought")))
    return predicted.join(actual, "customer_id", "left").select(
        "customer_id", F.col("predicted_purchases_6m").alias("predicted_purchases"),
        F.coalesce("days_bought", F.lit(0)).cast("long").alias("actual_purchases"),
        (F.col("predicted_purchases_6m") * F.col("predicted_avg_value")).alias("predicted_value"),
        F.coalesce("bought", F.lit(0)).cast(MONEY_SUM).alias("actual_value"))


def run_value_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_backtest(run_order_values(spark, data_dir))


def run_order_value_percentiles(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Replace the daily summaries, ``mart_order_value_summaries``, and answer every range of months from them alone."""
    summaries = daily_summaries(value.order_values(fact_from_dir(spark, data_dir)))
    return range_percentiles(replace_table(summaries, "mart_order_value_summaries", database))
