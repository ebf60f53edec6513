"""Behavioural features per customer and the churn label.

Everything here is a grouping by customer or by customer invoice, combined
map-side before the shuffle, so a customer holding a large share of the lines
does not load one task. The previous-order lookup uses an exact global rank and
an equi-join on it instead of a window partitioned by customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custflow.functions.columns import exact_mean_rounded
from custflow.operators.ranking import add_global_rank
from custflow.operators.rfm import (
    FACT_LINES_CTE_SQL,
    RFM_METRICS_CTE_SQL,
    as_of_value,
    order_level,
    rfm_scores,
    rfm_segments,
)
from custflow.schemas import FEATURE_COLUMNS, MONEY_SUM
from custflow.session import cut_lineage

TRAILING_DAYS = (30, 60, 90)


def order_gaps(orders: DataFrame) -> DataFrame:
    """Days since the customer's previous order.

    Orders are sorted per customer by date (NULL first), then invoice number.
    Each order is matched to the order one position earlier in that global
    order; if it belongs to the same customer, the gap is the day difference.
    """
    base = orders.select("customer_id", "invoice_no", "order_date")
    order = [F.col("customer_id").asc(), F.col("order_date").asc_nulls_first(), F.col("invoice_no").asc()]
    ranked, _ = add_global_rank(base, order, "_r")
    prev = ranked.select(
        (F.col("_r") + 1).alias("_r"),
        F.col("customer_id").alias("_prev_customer"),
        F.col("order_date").alias("_prev_date"),
    )
    joined = ranked.join(prev, "_r", "left")
    gap = F.when(F.col("_prev_customer") == F.col("customer_id"),
                 F.datediff(F.col("order_date"), F.col("_prev_date")))
    return joined.select("customer_id", "invoice_no", "order_date", gap.cast("int").alias("days_between"))


def gap_stats(gaps: DataFrame) -> DataFrame:
    """Mean and sample deviation of the non-NULL gaps, per customer with at least one."""
    return (
        gaps.where(F.col("days_between").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.avg("days_between").alias("mean_days_between_orders"),
            F.stddev_samp("days_between").alias("std_days_between_orders"),
        )
    )


def _trailing_sum(days: int, as_of: Column, date_col: str = "invoice_date", value: str = "sales") -> Column:
    return F.sum(F.when(F.col(date_col) >= F.date_sub(as_of, days), F.col(value)).otherwise(F.lit(0)))


def trailing_revenue(fact: DataFrame, as_of: Column | None = None, days=TRAILING_DAYS) -> DataFrame:
    """Sales on or after ``as_of`` minus N days (N+1 dates), 0 if none; mean line sales."""
    as_of = as_of if as_of is not None else as_of_value(fact)
    aggs = [_trailing_sum(n, as_of).cast(MONEY_SUM).alias(f"last_{n}d_revenue") for n in days]
    return fact.groupBy("customer_id").agg(*aggs, F.avg("sales").cast("double").alias("avg_line_sales"))


def order_stats(orders: DataFrame) -> DataFrame:
    """Mean revenue and mean units per order."""
    return orders.groupBy("customer_id").agg(
        F.avg("revenue_in_order").cast("double").alias("avg_order_value"),
        F.avg("items_in_order").cast("double").alias("avg_items_per_order"),
    )


def churn_labels(fact: DataFrame, as_of: Column | None = None, inactive_days: int = 60) -> DataFrame:
    """1 when the last purchase is more than ``inactive_days`` before the analysis date."""
    as_of = as_of if as_of is not None else as_of_value(fact)
    last = fact.groupBy("customer_id").agg(F.max("invoice_date").alias("_last"))
    label = F.coalesce((F.datediff(as_of, F.col("_last")) > inactive_days).cast("int"), F.lit(0))
    return last.select("customer_id", label.alias("churn_label"))


def round4(c: Column) -> Column:
    return F.round(c, 4).cast(MONEY_SUM)


def customer_features(fact: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The full 17-column feature mart, rebuilt from the fact in one pass per grain.

    Lines are combined once per customer invoice (carrying the trailing-window
    sums), that frame is stored, and the customer grain, the order gaps and the
    RFM scores are all derived from it.
    """
    as_of = as_of if as_of is not None else as_of_value(fact)
    orders = fact.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_date").alias("order_date"),
        F.max("invoice_date").alias("_last"),
        F.sum("quantity").cast("bigint").alias("_items"),
        F.sum("sales").alias("_revenue"),
        F.max("country").alias("_country"),
        *[_trailing_sum(n, as_of).alias(f"_r{n}") for n in TRAILING_DAYS],
    )
    orders = cut_lineage(orders)
    per_customer = orders.groupBy("customer_id").agg(
        F.datediff(as_of, F.max("_last")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("_revenue").cast(MONEY_SUM).alias("monetary"),
        F.max("_country").alias("country"),
        exact_mean_rounded(F.sum("_revenue"), F.count(F.lit(1))).cast(MONEY_SUM).alias("avg_order_value"),
        exact_mean_rounded(F.sum("_items"), F.count(F.lit(1))).cast(MONEY_SUM).alias("avg_items_per_order"),
        *[F.sum(f"_r{n}").cast(MONEY_SUM).alias(f"last_{n}d_revenue") for n in TRAILING_DAYS],
    )
    gaps = order_gaps(orders).where(F.col("days_between").isNotNull())
    gstats = gaps.groupBy("customer_id").agg(
        exact_mean_rounded(F.sum("days_between"), F.count(F.lit(1))).cast(MONEY_SUM).alias("mean_days_between_orders"),
        round4(F.stddev_samp("days_between")).alias("std_days_between_orders"),
    )
    scored = rfm_segments(rfm_scores(per_customer))
    behaviour = per_customer.select(
        "customer_id", "avg_order_value", "avg_items_per_order",
        "last_30d_revenue", "last_60d_revenue", "last_90d_revenue")
    out = scored.join(behaviour, "customer_id", "inner").join(gstats, "customer_id", "left")
    return out.select(*FEATURE_COLUMNS)


def behaviour_features(fact: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The seven behaviour columns per fact customer, rounded to 4 places.

    Built from the three separate sources (order statistics, gap statistics,
    trailing revenue); customers without gaps get NULL gap columns.
    """
    as_of = as_of if as_of is not None else as_of_value(fact)
    orders = order_level(fact)
    stats = orders.groupBy("customer_id").agg(
        exact_mean_rounded(F.sum("revenue_in_order"), F.count(F.lit(1))).cast(MONEY_SUM).alias("avg_order_value"),
        exact_mean_rounded(F.sum("items_in_order"), F.count(F.lit(1))).cast(MONEY_SUM).alias("avg_items_per_order"),
    )
    gaps = order_gaps(orders).where(F.col("days_between").isNotNull())
    gstats = gaps.groupBy("customer_id").agg(
        exact_mean_rounded(F.sum("days_between"), F.count(F.lit(1))).cast(MONEY_SUM).alias("mean_days_between_orders"),
        round4(F.stddev_samp("days_between")).alias("std_days_between_orders"),
    )
    trailing = trailing_revenue(fact, as_of).drop("avg_line_sales")
    return stats.join(gstats, "customer_id", "left").join(trailing, "customer_id", "left")


# DuckDB statements of the expected results, over a view ``invoice_lines``.
_ORDERS = """
orders AS (
  SELECT customer_id, invoice_no, min(invoice_date) AS order_date,
         sum(quantity) AS items_in_order, sum(sales) AS revenue_in_order
  FROM fact GROUP BY customer_id, invoice_no
),
gaps AS (
  SELECT customer_id, invoice_no, order_date,
         CAST(date_diff('day', lag(order_date) OVER w, order_date) AS INTEGER) AS days_between
  FROM orders
  WINDOW w AS (PARTITION BY customer_id ORDER BY order_date ASC NULLS FIRST, invoice_no)
),
as_of AS (SELECT max(invoice_date) AS d FROM fact)"""

ORDER_GAPS_SQL = "WITH " + FACT_LINES_CTE_SQL + "," + _ORDERS + " SELECT * FROM gaps"

GAP_STATS_SQL = "WITH " + FACT_LINES_CTE_SQL + "," + _ORDERS + """
SELECT customer_id, avg(days_between) AS mean_days_between_orders, stddev_samp(days_between) AS std_days_between_orders
FROM gaps WHERE days_between IS NOT NULL GROUP BY customer_id
"""

TRAILING_REVENUE_SQL = "WITH " + FACT_LINES_CTE_SQL + "," + _ORDERS + """
SELECT customer_id,
  CAST(coalesce(sum(sales) FILTER (WHERE invoice_date >= (SELECT d FROM as_of) - INTERVAL 30 DAY), 0) AS DECIMAL(24,4)) AS last_30d_revenue,
  CAST(coalesce(sum(sales) FILTER (WHERE invoice_date >= (SELECT d FROM as_of) - INTERVAL 60 DAY), 0) AS DECIMAL(24,4)) AS last_60d_revenue,
  CAST(coalesce(sum(sales) FILTER (WHERE invoice_date >= (SELECT d FROM as_of) - INTERVAL 90 DAY), 0) AS DECIMAL(24,4)) AS last_90d_revenue,
  CAST(avg(sales) AS DOUBLE) AS avg_line_sales
FROM fact GROUP BY customer_id
"""

ORDER_STATS_SQL = "WITH " + FACT_LINES_CTE_SQL + "," + _ORDERS + """
SELECT customer_id, CAST(avg(revenue_in_order) AS DOUBLE) AS avg_order_value,
       CAST(avg(items_in_order) AS DOUBLE) AS avg_items_per_order
FROM orders GROUP BY customer_id
"""

CHURN_LABELS_SQL = "WITH " + FACT_LINES_CTE_SQL + """
SELECT customer_id,
  CAST(coalesce(date_diff('day', max(invoice_date), (SELECT max(invoice_date) FROM fact)) > 60, false) AS INTEGER) AS churn_label
FROM fact GROUP BY customer_id
"""

BEHAVIOUR_CTE_SQL = _ORDERS + """,
ostats AS (
  SELECT customer_id,
    CAST(round(CAST(sum(revenue_in_order) AS DECIMAL(38,8)) / count(*), 4) AS DECIMAL(24,4)) AS avg_order_value,
    CAST(round(CAST(sum(items_in_order) AS DECIMAL(38,8)) / count(*), 4) AS DECIMAL(24,4)) AS avg_items_per_order
  FROM orders GROUP BY customer_id
),
gstats AS (
  SELECT customer_id,
    CAST(round(CAST(sum(days_between) AS DECIMAL(38,8)) / count(*), 4) AS DECIMAL(24,4)) AS mean_days_between_orders,
    CAST(round(stddev_samp(days_between), 4) AS DECIMAL(24,4)) AS std_days_between_orders
  FROM gaps WHERE days_between IS NOT NULL GROUP BY customer_id
),
trail AS (
  SELECT customer_id,
    CAST(coalesce(sum(sales) FILTER (WHERE invoice_date >= (SELECT d FROM as_of) - INTERVAL 30 DAY), 0) AS DECIMAL(24,4)) AS last_30d_revenue,
    CAST(coalesce(sum(sales) FILTER (WHERE invoice_date >= (SELECT d FROM as_of) - INTERVAL 60 DAY), 0) AS DECIMAL(24,4)) AS last_60d_revenue,
    CAST(coalesce(sum(sales) FILTER (WHERE invoice_date >= (SELECT d FROM as_of) - INTERVAL 90 DAY), 0) AS DECIMAL(24,4)) AS last_90d_revenue
  FROM fact GROUP BY customer_id
)"""

_FEATURE_SELECT = """
SELECT s.customer_id, s.recency_days, s.frequency, s.monetary,
  o.avg_order_value, o.avg_items_per_order, g.mean_days_between_orders, g.std_days_between_orders,
  t.last_30d_revenue, t.last_60d_revenue, t.last_90d_revenue,
  s.country, s.r_score, s.f_score, s.m_score, s.rfm_score, s.segment
FROM segments s
LEFT JOIN ostats o USING (customer_id)
LEFT JOIN gstats g USING (customer_id)
LEFT JOIN trail t USING (customer_id)
"""

# RFM_METRICS_CTE_SQL starts with the fact CTE and ends with ``segments``.
CUSTOMER_FEATURES_CTE_SQL = RFM_METRICS_CTE_SQL + "," + BEHAVIOUR_CTE_SQL + """,
features AS (""" + _FEATURE_SELECT + ")"

CUSTOMER_FEATURES_SQL = "WITH " + CUSTOMER_FEATURES_CTE_SQL + " SELECT * FROM features"
