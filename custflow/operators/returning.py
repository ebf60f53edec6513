"""How long customers take to order again, counting those who have not returned yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custflow.operators.warehouse import CUSTOMER_DAILY_SQL


def order_waits(daily: DataFrame, as_of: Column) -> DataFrame:
    """One row per customer and purchase day of ``daily`` (customer_id, date): the wait for the next one.

    Returns customer_id, date, first_purchase, days and returned. A wait without
    a next purchase is open: ``returned`` is false and ``days`` runs to ``as_of``.
    """
    in_order = Window.partitionBy("customer_id").orderBy("date")  # one row per calendar day at most
    following = F.lead("date").over(in_order)
    return daily.select(
        "customer_id", "date", F.lag("date").over(in_order).isNull().alias("first_purchase"),
        F.datediff(F.coalesce(following, as_of), "date").alias("days"), following.isNotNull().alias("returned"))


def return_curve(waits: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of customers that order again within ``days``.

    First and later purchases have a curve each. One row per number of days
    after which somebody returned: ``waiting`` counts the waits that lasted at
    least that long, so an open wait still counts on its last day. Waits are
    first counted per length; the running totals see one row per length.
    """
    lengths = waits.groupBy("first_purchase", "days").agg(F.count(F.lit(1)).alias("waits"), F.count_if("returned").alias("returned"))
    longest_first = Window.partitionBy("first_purchase").orderBy(F.col("days").desc())
    listed = lengths.withColumn("waiting", F.sum("waits").over(longest_first)).where("returned > 0")
    so_far = Window.partitionBy("first_purchase").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    still_away = F.product(1 - F.col("returned") / F.col("waiting")).over(so_far)
    return listed.select("first_purchase", "days", "waiting", "returned", (1 - still_away).alias("returned_share"))


# DuckDB statement of the expected result, over a view ``invoice_lines``.
RETURN_CURVE_SQL = "WITH daily AS (" + CUSTOMER_DAILY_SQL + """),
waits AS (
  SELECT lag(date) OVER w IS NULL AS first_purchase, lead(date) OVER w IS NOT NULL AS returned,
         CAST(date_diff('day', date, coalesce(lead(date) OVER w, max(date) OVER ())) AS INTEGER) AS days
  FROM daily WINDOW w AS (PARTITION BY customer_id ORDER BY date)
),
ended AS (SELECT DISTINCT first_purchase, days FROM waits WHERE returned),
counts AS (
  SELECT e.first_purchase, e.days, count(*) AS waiting, count(*) FILTER (WHERE w.returned AND w.days = e.days) AS returned
  FROM ended e JOIN waits w ON w.first_purchase = e.first_purchase AND w.days >= e.days
  GROUP BY 1, 2
)
SELECT first_purchase, days, CAST(waiting AS BIGINT) AS waiting, CAST(returned AS BIGINT) AS returned,
       1 - product(1 - returned / waiting) OVER (PARTITION BY first_purchase ORDER BY days) AS returned_share
FROM counts
"""
