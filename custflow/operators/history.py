"""RFM segments of every customer at every month end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custflow.operators.ranking import add_ranks, bucket_of_rank
from custflow.operators.rfm import FACT_LINES_CTE_SQL, LABEL_SCORES_SQL, rfm_segments
from custflow.schemas import MONEY_SUM
from custflow.session import cut_lineage


def monthly_activity(fact: DataFrame) -> DataFrame:
    """Per customer and month with purchases: last purchase date, sales and invoices not seen in an earlier month."""
    invoices = fact.groupBy("customer_id", "invoice_no", F.trunc("invoice_date", "month").alias("month")).agg(
        F.max("invoice_date").alias("last"), F.sum("sales").alias("sales"))
    first_month = F.min("month").over(Window.partitionBy("customer_id", "invoice_no"))
    return (invoices.withColumn("is_new", (F.col("month") == first_month).cast("long")).groupBy("customer_id", "month")
            .agg(F.max("last").alias("last"), F.sum("sales").alias("sales"), F.sum("is_new").alias("invoices")))


def metrics_by_month(fact: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value at the end of each month with sales, for the customers known by then.

    Running totals over a customer's active months hold until the next active
    one, so each is repeated for the months between. The driver receives one
    date per calendar month.
    """
    activity = cut_lineage(monthly_activity(fact))
    months = F.array(*[F.struct(F.lit(r["month"]).alias("month"), F.lit(r["as_of"]).alias("as_of"))
                       for r in activity.groupBy("month").agg(F.max("last").alias("as_of")).orderBy("month").collect()])
    in_order = Window.partitionBy("customer_id").orderBy("month")
    states = activity.select(
        "customer_id", "last", "month", F.lead("month").over(in_order).alias("next"),
        F.sum("invoices").over(in_order).alias("frequency"), F.sum("sales").over(in_order).cast(MONEY_SUM).alias("monetary"))
    lasting = F.filter(months, lambda m: (m["month"] >= F.col("month")) & (F.col("next").isNull() | (m["month"] < F.col("next"))))
    return states.withColumn("at", F.explode(lasting)).select(
        F.col("at.month").alias("month"), "customer_id", F.datediff("at.as_of", "last").alias("recency_days"), "frequency", "monetary")


def segment_history(fact: DataFrame) -> DataFrame:
    """The RFM segment that a refresh at each month end would have given every customer known by then.

    Scores are quintiles among the customers of the same month: all months are
    ranked together, month first, and a month's ranks start after the rows of
    the months before it. Lines without a date are left out; no dated line
    gives an empty history.
    """
    dated = fact.where(F.col("invoice_date").isNotNull())
    if dated.isEmpty():
        metrics = dated.select(F.trunc("invoice_date", "month").alias("month"), "customer_id", F.lit(0).alias("recency_days"),
                               F.lit(0).cast("long").alias("frequency"), F.col("sales").cast(MONEY_SUM).alias("monetary"))
    else:
        metrics = metrics_by_month(dated)
    metrics = cut_lineage(metrics.withColumn("row", F.struct("month", "customer_id")))
    sizes, before = [], 0
    for r in metrics.groupBy("month").count().orderBy("month").collect():
        sizes.append((r["month"], r["count"], before))
        before += r["count"]
    # One row per calendar month.
    sizes = F.broadcast(metrics.sparkSession.createDataFrame(sizes, "month date, size long, before long"))
    ranked, _ = add_ranks(metrics, "row", {
        "r_score": [F.col("month"), F.col("recency_days").desc(), F.col("customer_id")],
        "f_score": [F.col("month"), F.col("frequency"), F.col("customer_id")],
        "m_score": [F.col("month"), F.col("monetary"), F.col("customer_id")],
    })
    names = ("r_score", "f_score", "m_score")
    scored = ranked.join(sizes, "month").withColumns({n: bucket_of_rank(F.col(n) - F.col("before"), F.col("size")) for n in names})
    earlier = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("month"))
    return rfm_segments(scored).select(
        F.date_format("month", "yyyy-MM-dd").alias("month"), "customer_id", "recency_days", "frequency", "monetary",
        F.concat(*[F.col(n).cast("string") for n in names]).alias("rfm_score"), "segment", earlier.alias("previous_segment"))


# DuckDB statement of the expected result, over a view ``invoice_lines``.
SEGMENT_HISTORY_SQL = "WITH " + FACT_LINES_CTE_SQL + """,
months AS (SELECT DISTINCT date_trunc('month', invoice_date) AS month FROM fact WHERE invoice_date IS NOT NULL),
known AS (
  SELECT month, customer_id, max(invoice_date) AS last, count(DISTINCT invoice_no) AS frequency,
         CAST(sum(sales) AS DECIMAL(24,4)) AS monetary
  FROM months JOIN fact ON invoice_date < month + INTERVAL 1 MONTH
  GROUP BY month, customer_id
),
metrics AS (
  SELECT *, CAST(date_diff('day', last, max(last) OVER (PARTITION BY month)) AS INTEGER) AS recency_days FROM known
),
scores AS (
  SELECT *,
    ntile(5) OVER (PARTITION BY month ORDER BY recency_days DESC, customer_id) AS r_score,
    ntile(5) OVER (PARTITION BY month ORDER BY frequency, customer_id) AS f_score,
    ntile(5) OVER (PARTITION BY month ORDER BY monetary, customer_id) AS m_score
  FROM metrics
),
labelled AS (""" + LABEL_SCORES_SQL + """)
SELECT strftime(month, '%Y-%m-%d') AS month, customer_id, recency_days, frequency, monetary, rfm_score, segment,
       lag(segment) OVER (PARTITION BY customer_id ORDER BY month) AS previous_segment
FROM labelled
"""
