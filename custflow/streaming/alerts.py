"""Alerts for customers who stay away, from the stream of raw lines.

The stream keeps a log of purchases: per customer and loading day, the latest
purchase among the lines. When a run has read all files, the log tells which
purchase was known from which day on, and so which alerts are due by the
latest loading day. Files may therefore be read in any order and in any
batches. After the first run, only customers with new lines and those who
fall due since the last run are looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custflow.operators.cleaning import is_clean_line
from custflow.sources.ledger import committed_paths, read_committed, write_batch_output
from custflow.streaming.lines import line_stream, stream_root

PURCHASE_SCHEMA = "customer_id bigint, loaded date, bought date"
ALERT_SCHEMA = "customer_id bigint, last_purchase_date date, alert_date date"


def _combine(lines: DataFrame) -> DataFrame:
    """The latest purchase per customer and loading day.

    Lines that are no purchase count for no customer, but their loading days are kept.
    """
    bought = F.to_date("InvoiceDate")
    customer = F.when(is_clean_line() & bought.isNotNull(), F.col("CustomerID"))
    return (
        lines.where(F.col("ingested_at").isNotNull())
        .groupBy(customer.alias("customer_id"), F.to_date("ingested_at").alias("loaded"))
        .agg(F.max(bought).alias("bought"))
    )


def _track(purchases: DataFrame) -> DataFrame:
    """The purchases that were a customer's latest known one, and the loading day since when."""
    so_far = Window.partitionBy("customer_id").orderBy("loaded")
    known = purchases.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "loaded", F.max("bought").over(so_far).alias("bought"))
    return known.groupBy("customer_id", "bought").agg(F.min("loaded").alias("since"))


def alerts_due(known: DataFrame, away: int) -> DataFrame:
    """The alerts that ``known`` purchases lead to, those of days to come included.

    A purchase counts from the day it was loaded until a later one is loaded.
    """
    replaced = F.lead("since").over(Window.partitionBy("customer_id").orderBy("since"))
    due = F.greatest("since", F.date_add("bought", away + 1))
    return (
        known.select("customer_id", F.col("bought").alias("last_purchase_date"), due.alias("alert_date"), replaced.alias("_replaced"))
        .where(F.col("_replaced").isNull() | (F.col("alert_date") < F.col("_replaced")))
        .drop("_replaced")
    )


def _write_due_alerts(spark: SparkSession, root: str, away: int) -> None:
    """Write the alerts that fell due since the last run, those of lines that arrived late included.

    A batch of alerts has the number of the last batch of lines that it covers,
    so a run that was stopped here writes the same batch again and it counts once.
    """
    done = max((batch for batch, _ in committed_paths(spark, root, "alerts")), default=-1)
    last = max((batch for batch, _ in committed_paths(spark, root, "purchases")), default=-1)
    if last <= done:
        return
    purchases = read_committed(spark, root, "purchases", PURCHASE_SCHEMA)
    today, covered = purchases.agg(F.max("loaded"), F.max(F.when(F.col("batch_id") <= done, F.col("loaded")))).first()
    if covered is not None:  # without new lines, only a purchase whose days ran out since then leads to a new alert
        ran_out = F.date_add("bought", away + 1)
        concerned = purchases.where((F.col("batch_id") > done) | ((ran_out > F.lit(covered)) & (ran_out <= F.lit(today))))
        purchases = purchases.join(concerned.select("customer_id").distinct(), "customer_id", "left_semi")
    due = alerts_due(_track(purchases), away).where(F.col("alert_date") <= F.lit(today))
    written = overdue_alerts(spark, root).select("customer_id", "last_purchase_date")
    write_batch_output(due.join(written, ["customer_id", "last_purchase_date"], "left_anti"), root, "alerts", last)


def overdue_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts written so far."""
    return read_committed(spark, root, "alerts", ALERT_SCHEMA).drop("batch_id")


def alert_overdue_customers(spark: SparkSession, source_dir: str, root: str, away: int = 60,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the line files that have arrived and alert once for every customer away for more than ``away`` days.

    A customer is away since the latest purchase loaded so far. Each purchase
    leads to one alert at most: on the first day that lies more than ``away``
    days after it, or on the day it was loaded if that is later. A purchase
    loaded after the alert leaves it standing. Returns all alerts of this and
    earlier runs.
    """
    def commit(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(_combine(batch), root, "purchases", batch_id)

    stream = line_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    (stream.writeStream.foreachBatch(commit).option("checkpointLocation", f"{root}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    _write_due_alerts(spark, root, away)
    return overdue_alerts(spark, root)


def run_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_overdue_customers(spark, data_dir, stream_root(spark, "overdue_alerts", data_dir))


# DuckDB statement of the expected alerts after 60 days, over a view ``invoice_lines``.
OVERDUE_ALERTS_SQL = """
WITH loads AS (
  SELECT CustomerID AS customer_id, CAST(ingested_at AS DATE) AS loaded, max(CAST(InvoiceDate AS DATE)) AS bought
  FROM invoice_lines
  WHERE CustomerID IS NOT NULL AND Quantity > 0 AND UnitPrice > 0 AND InvoiceDate IS NOT NULL
    AND InvoiceNo IS NOT NULL AND substr(InvoiceNo, 1, 1) NOT IN ('C', 'c')
  GROUP BY 1, 2
),
known AS (
  SELECT customer_id, loaded, max(bought) OVER (PARTITION BY customer_id ORDER BY loaded) AS bought FROM loads
),
spans AS (
  SELECT customer_id, bought, min(loaded) AS since FROM known GROUP BY 1, 2
),
due AS (
  SELECT customer_id, bought, greatest(since, CAST(bought + INTERVAL 61 DAY AS DATE)) AS alert_date,
         lead(since) OVER (PARTITION BY customer_id ORDER BY since) AS replaced
  FROM spans
)
SELECT customer_id, bought AS last_purchase_date, alert_date FROM due
WHERE (replaced IS NULL OR alert_date < replaced) AND alert_date <= (SELECT max(CAST(ingested_at AS DATE)) FROM invoice_lines)
"""
