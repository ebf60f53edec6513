"""Exploratory reports: table profile, segment profile and segment movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custflow.operators.rfm import RFM_METRICS_CTE_SQL
from custflow.schemas import MONEY_SUM


def table_profile(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The n rows with the smallest key, each with the table's row and column counts.

    The row count is a full scan; the first rows come from a top-n sort that
    keeps n rows per task.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    head = df.orderBy(F.col(key).asc_nulls_last()).limit(n)
    return head.select(*df.columns, total.alias("table_rows"), F.lit(len(df.columns)).alias("table_columns"))


def segment_profile(segments: DataFrame) -> DataFrame:
    """Customers, mean recency and frequency, total value and share per segment."""
    per = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency_days").cast("double").alias("mean_recency_days"),
        F.avg("frequency").cast("double").alias("mean_frequency"),
        F.sum("monetary").cast(MONEY_SUM).alias("total_monetary"),
    )
    # One row per segment label: the window over all of them is tiny.
    share = F.col("customers") / F.sum("customers").over(Window.partitionBy())
    return per.withColumn("share", share.cast("double"))


def segment_changes(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Customers per (stored segment, current segment) pair, matched on customer id."""
    old = stored.select("customer_id", F.col("segment").alias("old_segment"))
    new = current.select("customer_id", F.col("segment").alias("new_segment"))
    return old.join(new, "customer_id", "full").groupBy("old_segment", "new_segment").agg(
        F.count(F.lit(1)).alias("customers"))


# DuckDB statements of the expected results, over views of the input tables.
TABLE_PROFILE_SQL = """
SELECT *, CAST((SELECT count(*) FROM feature_snapshot) AS BIGINT) AS table_rows, CAST(17 AS INTEGER) AS table_columns
FROM feature_snapshot ORDER BY customer_id LIMIT 5
"""

SEGMENT_PROFILE_SQL = "WITH " + RFM_METRICS_CTE_SQL + """
SELECT segment, CAST(count(*) AS BIGINT) AS customers, CAST(avg(recency_days) AS DOUBLE) AS mean_recency_days,
  CAST(avg(frequency) AS DOUBLE) AS mean_frequency, CAST(sum(monetary) AS DECIMAL(24,4)) AS total_monetary,
  CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM segments) AS share
FROM segments GROUP BY segment
"""

SEGMENT_CHANGES_SQL = "WITH " + RFM_METRICS_CTE_SQL + """
SELECT o.segment AS old_segment, n.segment AS new_segment, CAST(count(*) AS BIGINT) AS customers
FROM feature_snapshot o FULL OUTER JOIN segments n ON o.customer_id = n.customer_id
GROUP BY 1, 2
"""
