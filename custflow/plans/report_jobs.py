"""Read-only analytical reports over a data folder's raw lines and stored marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custflow.operators import cohorts, returning, returns, warehouse
from custflow.operators.cube import sales_cube
from custflow.operators.recommendations import recommend_products
from custflow.operators.features import churn_labels
from custflow.operators.reports import segment_changes, segment_profile, table_profile
from custflow.operators.revenue import revenue_bridge, unusual_sales_days
from custflow.operators.revenue_forecast import forecast_error, revenue_forecast
from custflow.operators.rfm import as_of_value, customer_rfm
from custflow.operators.sequences import churn_sequences
from custflow.plans.common import fact_from_dir
from custflow.sources import tables
from custflow.sources.staging import read_lines, read_table
from custflow.operators import cleaning


def run_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.customer_cohorts(fact_from_dir(spark, data_dir))


def run_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_activity(fact_from_dir(spark, data_dir))


def run_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_counts(cohorts.cohort_activity(fact_from_dir(spark, data_dir)))


def run_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_sizes(cohorts.cohort_counts(cohorts.cohort_activity(fact_from_dir(spark, data_dir))))


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort report: retention per acquisition month and months since."""
    counts = cohorts.cohort_counts(cohorts.cohort_activity(fact_from_dir(spark, data_dir)))
    return cohorts.cohort_retention(counts)


def run_approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.approx_cohort_retention(fact_from_dir(spark, data_dir))


def run_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.monthly_revenue(fact_from_dir(spark, data_dir))


def run_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.top_countries(fact_from_dir(spark, data_dir))


def run_returning_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.returning_rate(fact_from_dir(spark, data_dir))


def run_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the stored feature mart: counts and the first rows by customer id."""
    return table_profile(read_table(spark, data_dir, "feature_snapshot"), "customer_id", 5)


def run_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_profile(customer_rfm(fact_from_dir(spark, data_dir)))


def run_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    current = customer_rfm(fact_from_dir(spark, data_dir))
    return segment_changes(read_table(spark, data_dir, "feature_snapshot"), current)


def run_staging_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.staging_quality_report(read_lines(spark, data_dir))


def run_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.late_arrivals(read_lines(spark, data_dir))


def run_cohort_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_revenue_retention(fact_from_dir(spark, data_dir))


def run_match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sale each cancelled line most likely reverses."""
    return returns.match_cancellations(read_lines(spark, data_dir), fact_from_dir(spark, data_dir))


def run_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.products_bought_together(fact_from_dir(spark, data_dir))


def run_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely customers are to order again within any number of days."""
    fact = fact_from_dir(spark, data_dir)
    return returning.return_curve(returning.order_waits(warehouse.customer_daily(fact), as_of_value(fact)))


def run_product_recommendations(spark: SparkSession, data_dir: str, database: str = tables.DEFAULT_DATABASE) -> DataFrame:
    """Ten products for every customer, learned from all but the last 60 days; ``mart_recommendation_hits`` says how many were bought since."""
    fact = fact_from_dir(spark, data_dir)
    recommended, hits = recommend_products(fact, F.date_sub(as_of_value(fact), 60))
    tables.replace_table(hits, "mart_recommendation_hits", database)
    return recommended


def run_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_cube(fact_from_dir(spark, data_dir))


def run_unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return unusual_sales_days(fact_from_dir(spark, data_dir))


def run_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_bridge(fact_from_dir(spark, data_dir))


def run_country_revenue_forecast(spark: SparkSession, data_dir: str, database: str = tables.DEFAULT_DATABASE) -> DataFrame:
    """Six months per country; ``mart_forecast_error`` compares the backtest with taking last year's months."""
    forecasts = revenue_forecast(fact_from_dir(spark, data_dir))
    tables.replace_table(forecast_error(forecasts), "mart_forecast_error", database)
    return forecasts.drop("last_year")


def run_churn_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """What churned customers bought, one order after another, before they stayed away."""
    fact = fact_from_dir(spark, data_dir)
    return churn_sequences(fact, churn_labels(fact))
