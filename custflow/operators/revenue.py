"""What moved revenue: unusual days, and the customers behind each month's change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custflow.functions.columns import array_median
from custflow.operators.warehouse import FACT_CTE_SQL
from custflow.schemas import MONEY_SUM

_WEEKS_AROUND = 4
_UNUSUAL_SPREADS = 8


def with_empty_periods(totals: DataFrame, period: str, step: str) -> DataFrame:
    """``totals`` (one row per date in ``period``) with a row of zeros for every missing ``step`` ('1 day', '1 month') in between."""
    in_order = Window.orderBy(period)  # one row per day or month, whatever the size of the fact
    interval = F.expr(f"INTERVAL {step}")
    until = F.coalesce((F.lead(period).over(in_order) - interval).cast("date"), F.col(period))
    filled = totals.withColumn("_until", until).withColumn("_all", F.explode(F.sequence(F.col(period), F.col("_until"), interval)))
    amounts = [F.when(F.col("_all") == F.col(period), F.col(c)).otherwise(0).cast(totals.schema[c].dataType).alias(c) for c in totals.columns if c != period]
    return filled.select(F.col("_all").alias(period), *amounts)


def unusual_sales_days(fact: DataFrame) -> DataFrame:
    """Days whose revenue is far from the same weekday's in the four weeks before and after.

    ``expected`` is the median of those days and ``spread`` the median distance
    from it; a day is listed from over 8 spreads away. Medians ignore other
    unusual days nearby, and seasonal peaks lift their neighbours too. Days
    without sales count as zero.
    """
    daily = fact.where("invoice_date IS NOT NULL").groupBy(F.col("invoice_date").alias("date")).agg(F.sum("sales").cast(MONEY_SUM).alias("revenue"))
    weekday = Window.partitionBy(F.dayofweek("date")).orderBy("date")
    weeks = range(1, _WEEKS_AROUND + 1)
    around = F.array_compact(F.array(*[F.lag("revenue", n).over(weekday) for n in weeks], *[F.lead("revenue", n).over(weekday) for n in weeks]))
    days = (with_empty_periods(daily, "date", "1 day").withColumn("_around", around).where(F.size("_around") > 0)
            .withColumn("expected", array_median(F.col("_around")).cast(MONEY_SUM))
            .withColumn("spread", array_median(F.transform("_around", lambda x: F.abs(x - F.col("expected")))).cast(MONEY_SUM)))
    return days.where(F.abs(F.col("revenue") - F.col("expected")) > _UNUSUAL_SPREADS * F.col("spread")).select("date", "revenue", "expected", "spread")


def revenue_bridge(fact: DataFrame) -> DataFrame:
    """Each month's revenue as the month before plus new, returning and growing customers less shrinking and absent ones.

    One row per calendar month, empty ones included. Lines are summed per
    customer and month before anything else, so a window holds one row per month
    of a customer. What absent customers took with them is the month before less
    what its customers who stayed had bought then.
    """
    monthly = (fact.where("invoice_date IS NOT NULL").groupBy("customer_id", F.trunc("invoice_date", "month").alias("month"))
               .agg(F.sum("sales").cast(MONEY_SUM).alias("revenue")))
    own = Window.partitionBy("customer_id").orderBy("month")
    before = F.lag("month").over(own)
    seen = monthly.select("month", "revenue", before.isNull().alias("is_new"), F.coalesce(before == F.add_months("month", -1), F.lit(False)).alias("stayed"),
                          F.lag("revenue").over(own).alias("before"))
    change = F.col("revenue") - F.col("before")

    def total(condition: str, amount: str | Column) -> Column:
        amount = F.col(amount) if isinstance(amount, str) else amount
        return F.coalesce(F.sum(F.when(F.expr(condition), amount)), F.lit(0)).cast(MONEY_SUM)

    months = with_empty_periods(seen.groupBy("month").agg(
        total("is_new", "revenue").alias("new_revenue"), total("NOT is_new AND NOT stayed", "revenue").alias("returning_revenue"),
        total("stayed AND revenue > before", change).alias("growth"), total("stayed AND revenue < before", -change).alias("decline"),
        total("stayed", "before").alias("_kept"), total("true", "revenue").alias("revenue")), "month", "1 month")
    previous = F.coalesce(F.lag("revenue").over(Window.orderBy("month")), F.lit(0)).cast(MONEY_SUM)  # one row per month
    return months.withColumn("previous_revenue", previous).select(
        F.date_format("month", "yyyy-MM").alias("month"), "previous_revenue", "new_revenue", "returning_revenue", "growth", "decline",
        (F.col("previous_revenue") - F.col("_kept")).cast(MONEY_SUM).alias("absent_revenue"), "revenue")


# DuckDB statements of the expected results, over a view ``invoice_lines``.
UNUSUAL_SALES_DAYS_SQL = "WITH " + FACT_CTE_SQL + """,
daily AS (SELECT invoice_date AS date, sum(sales) AS revenue FROM fact WHERE invoice_date IS NOT NULL GROUP BY 1),
days AS (
  SELECT CAST(d AS DATE) AS date, CAST(coalesce(revenue, 0) AS DECIMAL(24,4)) AS revenue
  FROM (SELECT unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP), INTERVAL 1 DAY)) AS d FROM daily)
  LEFT JOIN daily ON date = CAST(d AS DATE)
),
near AS (
  SELECT a.date, a.revenue, list_sort(list(b.revenue)) AS around
  FROM days a JOIN days b ON abs(date_diff('day', a.date, b.date)) IN (7, 14, 21, 28)
  GROUP BY 1, 2
),
middle AS (
  SELECT *, CAST((around[(len(around) + 1) // 2] + around[len(around) // 2 + 1]) / 2 AS DECIMAL(24,4)) AS expected FROM near
),
apart AS (SELECT *, list_sort([abs(x - expected) FOR x IN around]) AS far FROM middle),
spreads AS (SELECT *, CAST((far[(len(far) + 1) // 2] + far[len(far) // 2 + 1]) / 2 AS DECIMAL(24,4)) AS spread FROM apart)
SELECT date, revenue, expected, spread FROM spreads WHERE abs(revenue - expected) > 8 * spread
"""

REVENUE_BRIDGE_SQL = "WITH " + FACT_CTE_SQL + """,
active AS (
  SELECT customer_id, date_trunc('month', invoice_date) AS month, sum(sales) AS revenue
  FROM fact WHERE invoice_date IS NOT NULL GROUP BY 1, 2
),
months AS (
  SELECT CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP), CAST(max(month) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month FROM active
),
firsts AS (SELECT customer_id, min(month) AS first_month FROM active GROUP BY 1),
moves AS (
  SELECT m.month, f.first_month, now.revenue AS now, past.revenue AS past
  FROM months m CROSS JOIN firsts f
  LEFT JOIN active now ON now.customer_id = f.customer_id AND now.month = m.month
  LEFT JOIN active past ON past.customer_id = f.customer_id AND past.month = m.month - INTERVAL 1 MONTH
)
SELECT strftime(month, '%Y-%m') AS month,
       CAST(coalesce(sum(past), 0) AS DECIMAL(24,4)) AS previous_revenue,
       CAST(coalesce(sum(now) FILTER (WHERE month = first_month), 0) AS DECIMAL(24,4)) AS new_revenue,
       CAST(coalesce(sum(now) FILTER (WHERE month > first_month AND past IS NULL), 0) AS DECIMAL(24,4)) AS returning_revenue,
       CAST(coalesce(sum(now - past) FILTER (WHERE now > past), 0) AS DECIMAL(24,4)) AS growth,
       CAST(coalesce(sum(past - now) FILTER (WHERE now < past), 0) AS DECIMAL(24,4)) AS decline,
       CAST(coalesce(sum(past) FILTER (WHERE now IS NULL), 0) AS DECIMAL(24,4)) AS absent_revenue,
       CAST(coalesce(sum(now), 0) AS DECIMAL(24,4)) AS revenue
FROM moves GROUP BY month
"""
