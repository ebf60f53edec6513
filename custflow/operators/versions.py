"""Tables of dated versions: which value of a customer attribute held when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custflow.operators.history import SEGMENT_HISTORY_SQL
from custflow.operators.warehouse import FACT_CTE_SQL
from custflow.session import cut_lineage, right_sized


def segment_versions(history: DataFrame) -> DataFrame:
    """Versions (customer_id, segment, valid_from, valid_to) of the segments in ``history`` (month, customer_id, segment).

    A month's segment holds from the first day after that month; months in a
    row with one segment form one version. ``valid_to`` is the last day, NULL
    for the latest version. Before the first comes a version with segment and
    ``valid_from`` NULL, so every day belongs to exactly one.
    """
    history = cut_lineage(history.select("customer_id", "segment", "month"))
    history = right_sized(history, history.count(), keys=["customer_id"])
    in_order = Window.partitionBy("customer_id").orderBy("valid_from")  # one row per month at most
    dated = history.select("customer_id", "segment", F.add_months(F.to_date("month"), 1).alias("valid_from"))
    changes = (dated.withColumn("earlier", F.lag("segment").over(in_order)).where(~F.col("segment").eqNullSafe(F.col("earlier")))
               .select("customer_id", "segment", "valid_from"))
    known = changes.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(in_order), 1))
    new = changes.groupBy("customer_id").agg(F.date_sub(F.min("valid_from"), 1).alias("valid_to")).select(
        "customer_id", F.lit(None).cast("string").alias("segment"), F.lit(None).cast("date").alias("valid_from"), "valid_to")
    return known.unionByName(new)


def version_at(events: DataFrame, versions: DataFrame, key: str, at: str) -> DataFrame:
    """``events`` with the columns of the version of ``key`` that is valid on date ``at``; NULLs where there is none.

    ``versions`` has ``key``, valid_from and valid_to, both days included and
    NULL for open ends. Each version is filed under every month that it
    touches, which turns the range condition into an equality on key and month:
    a customer with a large share of all events is spread over the calendar,
    and no event meets versions of other months. Events are dealt by that key to
    as many tasks as their number asks for.
    """
    first, last, rows = events.agg(F.min(at), F.max(at), F.count(F.lit(1))).first()
    start, end = F.greatest("valid_from", F.lit(first).cast("date")), F.least("valid_to", F.lit(last).cast("date"))
    months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
    filed = versions.where(start <= end).withColumn("_month", F.explode(months)).withColumnRenamed(key, "_key")
    holds = (F.coalesce(F.col("valid_from") <= F.col(at), F.lit(True)) & F.coalesce(F.col(at) <= F.col("valid_to"), F.lit(True)))
    matches = (F.col(key) == F.col("_key")) & (F.col("_at_month") == F.col("_month")) & holds
    dealt = right_sized(events.withColumn("_at_month", F.trunc(at, "month")), rows, 500_000, [key, "_at_month"])
    return dealt.join(filed, matches, "left").drop("_key", "_month", "_at_month")


# DuckDB statement of every dated sale with its customer's segment at that time, over a view ``invoice_lines``.
SEGMENT_AT_SALE_SQL = "WITH history AS (" + SEGMENT_HISTORY_SQL + "), " + FACT_CTE_SQL + """,
dated AS (
  SELECT customer_id, segment, CAST(CAST(month AS DATE) + INTERVAL 1 MONTH AS DATE) AS starts,
         lag(segment) OVER (PARTITION BY customer_id ORDER BY month) AS earlier
  FROM history
),
versions AS (
  SELECT customer_id, segment, starts AS valid_from,
         CAST(lead(starts) OVER (PARTITION BY customer_id ORDER BY starts) - INTERVAL 1 DAY AS DATE) AS valid_to
  FROM dated WHERE earlier IS DISTINCT FROM segment
  UNION ALL
  SELECT customer_id, NULL, NULL, CAST(min(starts) - INTERVAL 1 DAY AS DATE) FROM dated GROUP BY customer_id
)
SELECT f.customer_id, f.invoice_no, f.stock_code, f.invoice_date, f.sales, v.segment, v.valid_from, v.valid_to
FROM fact f LEFT JOIN versions v ON v.customer_id = f.customer_id
  AND (v.valid_from IS NULL OR v.valid_from <= f.invoice_date) AND (v.valid_to IS NULL OR f.invoice_date <= v.valid_to)
WHERE f.invoice_date IS NOT NULL
"""
