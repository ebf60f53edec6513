"""Changes of customer value between runs, customer value itself, and the empty warehouse."""

from __future__ import annotations

import math

from custflow.operators import value
from custflow.operators.targeting import churn_calibration
from custflow.plans import value_jobs


def test_changes_cover_both_runs(spark):
    schema = "customer_id long, clv_12m double"
    earlier = spark.createDataFrame([(1, 10.0), (2, math.nan), (3, -5.0)], schema)
    later = spark.createDataFrame([(1, 12.5), (2, 1.0), (4, None)], schema)
    rows = {r[0]: tuple(r[1:]) for r in value.customer_value_changes(earlier, later).collect()}
    assert rows == {1: (10.0, 12.5, 2.5), 2: (None, 1.0, None), 3: (-5.0, None, None), 4: (None, None, None)}


def test_customer_value_is_purchases_times_order_value(spark, sf0001):
    values = value_jobs.run_customer_value(spark, sf0001).toPandas().set_index("customer_id")
    purchases = value_jobs.run_expected_purchases(spark, sf0001).toPandas().set_index("customer_id")
    orders = value_jobs.run_expected_order_value(spark, sf0001).toPandas().set_index("customer_id")
    assert len(values) == len(purchases) > 0
    for months in ("6m", "12m"):
        expected = purchases[f"predicted_purchases_{months}"] * orders["predicted_avg_value"]
        assert (values[f"clv_{months}"] - expected.reindex(values.index)).abs().max() < 1e-9


def test_value_mart_keeps_customers_without_segment(spark):
    values = spark.createDataFrame([(1, 10.0, 20.0, 1.0, 2.0, 10.0), (2, None, math.nan, 0.5, 0.9, None)],
                                   "customer_id long, clv_6m double, clv_12m double, predicted_purchases_6m double, "
                                   "predicted_purchases_12m double, predicted_avg_value double")
    segments = spark.createDataFrame([(1, "Loyal", 3), (3, "Lost", 1)], "customer_id long, segment string, frequency int")
    mart = value.clv_mart(values, segments)
    assert mart.columns == [*values.columns, "segment"]
    assert {r[0]: (r["clv_6m"], r["segment"]) for r in mart.collect()} == {1: (10.0, "Loyal"), 2: (None, None)}


def test_calibration_counts_customers_without_label(spark):
    scores = spark.createDataFrame([(i, 0.5, 1 if i % 2 else None) for i in range(20)], "customer_id long, churn_prob double, churn_label int")
    assert {r["observed_churn_rate"] for r in churn_calibration(scores).collect()} == {0.5}
