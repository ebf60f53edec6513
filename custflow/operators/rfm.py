"""Recency, frequency and monetary value per customer, global quintile scores and segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custflow.functions.segments import rfm_segment
from custflow.operators.ranking import add_ntiles
from custflow.session import cut_lineage
from custflow.schemas import MONEY_SUM


def as_of_date(fact: DataFrame) -> DataFrame:
    """One row: the latest invoice date of the fact (the analysis date)."""
    return fact.agg(F.max("invoice_date").alias("as_of"))


def as_of_value(fact: DataFrame) -> Column:
    """The analysis date as a literal column.

    One small job computes the maximum (a single value reaches the driver); the
    literal then folds into every expression that compares against it.
    """
    value = fact.select("invoice_date").agg(F.max("invoice_date")).first()[0]
    return F.lit(value).cast("date")


def order_level(fact: DataFrame) -> DataFrame:
    """One row per customer invoice: first date, units and revenue.

    Grouping by invoice spreads a heavy customer over many keys; partial
    aggregation combines lines before the shuffle.
    """
    return fact.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_date").alias("order_date"),
        F.sum("quantity").cast("bigint").alias("items_in_order"),
        F.sum("sales").cast(MONEY_SUM).alias("revenue_in_order"),
    )


def rfm_metrics(fact: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Recency in days, distinct invoices, total sales and greatest country per customer."""
    as_of = as_of if as_of is not None else as_of_value(fact)
    orders = fact.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_date").alias("_last"),
        F.sum("sales").alias("_revenue"),
        F.max("country").alias("_country"),
    )
    return orders.groupBy("customer_id").agg(
        F.datediff(as_of, F.max("_last")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("_revenue").cast(MONEY_SUM).alias("monetary"),
        F.max("_country").alias("country"),
    )


def rfm_scores(metrics: DataFrame, buckets: int = 5) -> DataFrame:
    """Global quintiles: recency descending (NULL last), frequency and monetary ascending.

    Ties are broken by ascending customer id; 5 is the best score.
    """
    cid = F.col("customer_id").asc()
    # Each of the three rankings reads the metrics; stored, they are aggregated from the lines once.
    scored = add_ntiles(cut_lineage(metrics), "customer_id", {
        "r_score": [F.col("recency_days").desc_nulls_last(), cid],
        "f_score": [F.col("frequency").asc_nulls_first(), cid],
        "m_score": [F.col("monetary").asc_nulls_first(), cid],
    }, buckets)
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary", "country",
        "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm_score"),
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Add the segment label of each score triple."""
    return scores.withColumn("segment", rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def customer_rfm(fact: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Metrics, scores and segment per fact customer."""
    return rfm_segments(rfm_scores(rfm_metrics(fact, as_of)))


# DuckDB statements of the expected results, over a view ``invoice_lines``.
FACT_LINES_CTE_SQL = """
fact AS (
  SELECT InvoiceNo AS invoice_no, CAST(InvoiceDate AS DATE) AS invoice_date, CustomerID AS customer_id,
         Quantity AS quantity, CAST(ROUND(Quantity * UnitPrice, 2) AS DECIMAL(14,4)) AS sales, Country AS country
  FROM invoice_lines
  WHERE CustomerID IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
    AND InvoiceNo IS NOT NULL AND substr(InvoiceNo, 1, 1) NOT IN ('C', 'c')
)"""

AS_OF_DATE_SQL = "WITH " + FACT_LINES_CTE_SQL + " SELECT max(invoice_date) AS as_of FROM fact"

ORDER_LEVEL_SQL = "WITH " + FACT_LINES_CTE_SQL + """
SELECT customer_id, invoice_no, min(invoice_date) AS order_date,
       CAST(sum(quantity) AS BIGINT) AS items_in_order, CAST(sum(sales) AS DECIMAL(24,4)) AS revenue_in_order
FROM fact GROUP BY customer_id, invoice_no
"""

LABEL_SCORES_SQL = """
  SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
    CASE
      WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
      WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyal'
      WHEN r_score >= 3 AND f_score >= 3 THEN 'Potential Loyalists'
      WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
      WHEN r_score = 1 AND f_score <= 2 THEN 'Lost'
      ELSE 'Need Attention'
    END AS segment
  FROM scores
"""

RFM_METRICS_CTE_SQL = FACT_LINES_CTE_SQL + """,
metrics AS (
  SELECT customer_id,
         CAST(date_diff('day', max(invoice_date), (SELECT max(invoice_date) FROM fact)) AS INTEGER) AS recency_days,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
         CAST(sum(sales) AS DECIMAL(24,4)) AS monetary,
         max(country) AS country
  FROM fact GROUP BY customer_id
),
scores AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_id) AS INTEGER) AS r_score,
    CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
    CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
  FROM metrics
),
segments AS (
""" + LABEL_SCORES_SQL + ")"

RFM_METRICS_SQL = "WITH " + RFM_METRICS_CTE_SQL + " SELECT * FROM metrics"

RFM_SCORES_SQL = "WITH " + RFM_METRICS_CTE_SQL + """
SELECT customer_id, recency_days, frequency, monetary, country, r_score, f_score, m_score, rfm_score FROM segments
"""

RFM_SEGMENTS_SQL = "WITH " + RFM_METRICS_CTE_SQL + """
SELECT customer_id, recency_days, frequency, monetary, country, r_score, f_score, m_score, rfm_score, segment
FROM segments
"""
