"""Churn queries and the whole churn job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custflow.operators import churn
from custflow.operators.features import churn_labels, customer_features
from custflow.operators.rfm import as_of_value
from custflow.plans.common import fact_from_dir
from custflow.session import cut_lineage
from custflow.sources.staging import read_table
from custflow.sources.tables import DEFAULT_DATABASE, replace_table

DEFAULT_WEIGHTS_RUN = 202
WEIGHTS_SCHEMA = "feature string, level string, weight double"


def churn_dataset_from_fact(fact: DataFrame) -> DataFrame:
    """Features and labels of every fact customer, stored once for the later steps."""
    as_of = as_of_value(fact)
    return cut_lineage(churn.churn_dataset(customer_features(fact, as_of), churn_labels(fact, as_of)))


def run_churn_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_dataset_from_fact(fact_from_dir(spark, data_dir))


def run_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.stratified_split(churn_dataset_from_fact(fact_from_dir(spark, data_dir)))


def dataset_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_split(churn_dataset_from_fact(fact_from_dir(spark, data_dir)))


def add_split(data: DataFrame) -> DataFrame:
    """``data`` with ``is_test``: the repeatable split that keeps the label ratio."""
    split = churn.stratified_split(data).select("customer_id", "is_test")
    return data.join(split, "customer_id")


def run_encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    data = dataset_with_split(spark, data_dir)
    return churn.encode_features(data.where(~F.col("is_test")), data)


def run_fit_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    data = dataset_with_split(spark, data_dir)
    weights = churn.fit_churn(data.where(~F.col("is_test")))
    return spark.createDataFrame(weights, WEIGHTS_SCHEMA)


def stored_weights(spark: SparkSession, data_dir: str, run_id: int) -> DataFrame:
    return read_table(spark, data_dir, "churn_weights").where(F.col("run_id") == run_id)


def score_churn_job(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_WEIGHTS_RUN,
                    database: str = DEFAULT_DATABASE, dataset: DataFrame | None = None) -> DataFrame:
    """Score every customer with stored weights and replace ``mart_customer_churn``."""
    data = dataset if dataset is not None else churn_dataset_from_fact(fact_from_dir(spark, data_dir))
    scored = churn.score_with_weights(data, stored_weights(spark, data_dir, run_id))
    stored = replace_table(scored, "mart_customer_churn", database, stamp_column="model_run_ts")
    return stored.drop("model_run_ts")


def run_score_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_churn_job(spark, data_dir)


def stored_weight_test_scores(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_WEIGHTS_RUN) -> DataFrame:
    data = dataset_with_split(spark, data_dir)
    scored = churn.score_with_weights(data, stored_weights(spark, data_dir, run_id))
    return scored.join(data.where(F.col("is_test")).select("customer_id"), "customer_id")


def run_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.roc_auc(stored_weight_test_scores(spark, data_dir))


def run_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.classification_report(stored_weight_test_scores(spark, data_dir))


def fit_and_score(data: DataFrame) -> DataFrame:
    """Probabilities of every row of ``data`` from a fit on its training rows; prints weights and test measures."""
    fitted = churn.fit_churn(data.where(~F.col("is_test")))
    for feature, level, weight in fitted:
        print(f"weight {feature} {level or ''}: {weight}")
    weights = data.sparkSession.createDataFrame(fitted, WEIGHTS_SCHEMA)
    scored = cut_lineage(churn.score_with_weights(data, weights).join(data.select("customer_id", "is_test"), "customer_id"))
    test = scored.where(F.col("is_test"))
    print(f"test ROC-AUC: {churn.roc_auc(test).first()['auc']}")
    for r in churn.classification_report(test).collect():
        print(f"{r['label']:>12} precision={r['precision']} recall={r['recall']} f1={r['f1']} support={r['support']}")
    return scored


def churn_model_run(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The whole churn job: assemble, split, fit on training rows, evaluate, score all, store.

    Prints the test ROC-AUC and the classification report at 0.5, then
    replaces ``mart_customer_churn`` (stamped with the run time) with the
    probabilities of every customer, training rows included.
    """
    scored = fit_and_score(dataset_with_split(spark, data_dir))
    stored = replace_table(scored.drop("is_test"), "mart_customer_churn", database, stamp_column="model_run_ts")
    return stored.drop("model_run_ts")


def churn_backtest(fact: DataFrame, inactive_days: int = 60) -> DataFrame:
    """Forecast who stays away during the last ``inactive_days`` from the purchases before them.

    The churn table of ``churn_model_run`` takes its features from the analysis
    date itself, so recency gives the label away. Here features see only lines
    dated before the period, and the label says whether the customer bought in
    it. Returns customer_id, churn_label, churn_prob and is_test.
    """
    as_of = as_of_value(fact)
    before = fact.where(F.col("invoice_date") < F.date_sub(as_of, inactive_days))
    data = cut_lineage(churn.churn_dataset(customer_features(before), churn_labels(fact, as_of, inactive_days)))
    return fit_and_score(add_split(data)).select("customer_id", "churn_label", "churn_prob", "is_test")


def run_churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_backtest(fact_from_dir(spark, data_dir))
