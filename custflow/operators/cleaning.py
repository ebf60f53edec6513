"""Validation of raw invoice lines: the cleaning rule, a quarantine and load reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custflow.functions.columns import is_cancellation
from custflow.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from custflow.session import right_sized

# Rejection reasons, in the order they are tested.
REJECT_REASONS = [
    "invoice_missing",
    "cancellation",
    "customer_missing",
    "quantity_not_positive",
    "price_not_positive",
]

# Rules counted by the staging quality report, in report order.
QUALITY_RULES = [
    "customer_missing",
    "quantity_not_positive",
    "price_not_positive",
    "invoice_missing",
    "cancellation",
    "date_missing",
    "stock_code_missing",
    "description_missing",
    "country_missing",
    "repeated_line",
]


def is_clean_line():
    """True for a line that counts as a completed sale to a known customer."""
    return (
        F.col("CustomerID").isNotNull()
        & (F.col("Quantity") > 0)
        & (F.col("UnitPrice") > 0)
        & F.col("InvoiceNo").isNotNull()
        & ~is_cancellation("InvoiceNo")
    )


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Lines that count as completed sales to known customers; repeats are kept.

    A line needs a customer, a positive quantity and price, and an invoice
    number that is present and not a cancellation (prefix C or c).
    """
    return lines.where(is_clean_line()).select(*STAGING_COLUMNS)


def reject_reason():
    """The first cleaning rule a line breaks, NULL for a clean line."""
    return (
        F.when(F.col("InvoiceNo").isNull(), "invoice_missing")
        .when(is_cancellation("InvoiceNo"), "cancellation")
        .when(F.col("CustomerID").isNull(), "customer_missing")
        .when(F.coalesce(F.col("Quantity") <= 0, F.lit(True)), "quantity_not_positive")
        .when(F.coalesce(F.col("UnitPrice") <= 0, F.lit(True)), "price_not_positive")
    )


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every rejected line with its nine columns and the first rule it breaks."""
    cols = [f.name for f in STAGING_SCHEMA.fields]
    return lines.select(*cols, reject_reason().alias("reason")).where(F.col("reason").isNotNull())


def staging_quality_report(lines: DataFrame) -> DataFrame:
    """Lines breaking each rule, repeats counted each time, plus exact repeated rows.

    One aggregation: identical rows are first grouped, a bounded number of rows
    in each task, then each rule's count is the sum of group sizes where the
    rule holds, and the repeats are the group sizes beyond one.
    """
    cols = [f.name for f in STAGING_SCHEMA.fields]
    grouped = right_sized(lines.select(*cols), lines.count(), 200_000, cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    tests = {
        "customer_missing": F.col("CustomerID").isNull(),
        "quantity_not_positive": F.coalesce(F.col("Quantity") <= 0, F.lit(True)),
        "price_not_positive": F.coalesce(F.col("UnitPrice") <= 0, F.lit(True)),
        "invoice_missing": F.col("InvoiceNo").isNull(),
        "cancellation": F.coalesce(is_cancellation("InvoiceNo"), F.lit(False)),
        "date_missing": F.col("InvoiceDate").isNull(),
        "stock_code_missing": F.col("StockCode").isNull(),
        "description_missing": F.col("Description").isNull(),
        "country_missing": F.col("Country").isNull(),
    }
    sums = [F.coalesce(F.sum(F.when(t, n).otherwise(0)), F.lit(0)).cast("bigint").alias(r) for r, t in tests.items()]
    sums.append(F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("repeated_line"))
    sums.append(F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("total_lines"))
    wide = grouped.agg(*sums)
    return wide.unpivot("total_lines", QUALITY_RULES, "rule", "failing_lines").select(
        "rule", F.col("failing_lines").cast("bigint"), F.col("total_lines").cast("bigint"))


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Per load day: lines received, lines more than a day late, and the longest delay."""
    delay = F.datediff(F.to_date("ingested_at"), F.to_date("InvoiceDate"))
    return (
        lines.select(F.to_date("ingested_at").alias("load_date"), delay.alias("_delay"))
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_delay") > 1).alias("late_lines"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )


# DuckDB statements of the expected results, over a view ``invoice_lines``.
CLEAN_TRANSACTIONS_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM invoice_lines
WHERE CustomerID IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
  AND InvoiceNo IS NOT NULL AND substr(InvoiceNo, 1, 1) NOT IN ('C', 'c')
"""

QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE
      WHEN InvoiceNo IS NULL THEN 'invoice_missing'
      WHEN substr(InvoiceNo, 1, 1) IN ('C', 'c') THEN 'cancellation'
      WHEN CustomerID IS NULL THEN 'customer_missing'
      WHEN Quantity IS NULL OR Quantity <= 0 THEN 'quantity_not_positive'
      WHEN UnitPrice IS NULL OR UnitPrice <= 0 THEN 'price_not_positive'
    END AS reason
  FROM invoice_lines
) WHERE reason IS NOT NULL
"""

QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT
    count(*) FILTER (WHERE CustomerID IS NULL) AS customer_missing,
    count(*) FILTER (WHERE Quantity IS NULL OR Quantity <= 0) AS quantity_not_positive,
    count(*) FILTER (WHERE UnitPrice IS NULL OR UnitPrice <= 0) AS price_not_positive,
    count(*) FILTER (WHERE InvoiceNo IS NULL) AS invoice_missing,
    count(*) FILTER (WHERE substr(InvoiceNo, 1, 1) IN ('C', 'c')) AS cancellation,
    count(*) FILTER (WHERE InvoiceDate IS NULL) AS date_missing,
    count(*) FILTER (WHERE StockCode IS NULL) AS stock_code_missing,
    count(*) FILTER (WHERE Description IS NULL) AS description_missing,
    count(*) FILTER (WHERE Country IS NULL) AS country_missing,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS repeated_line,
    count(*) AS total_lines
  FROM invoice_lines
)
SELECT rule, CAST(failing_lines AS BIGINT) AS failing_lines, CAST(total_lines AS BIGINT) AS total_lines
FROM c UNPIVOT (failing_lines FOR rule IN (customer_missing, quantity_not_positive, price_not_positive,
  invoice_missing, cancellation, date_missing, stock_code_missing, description_missing, country_missing,
  repeated_line))
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(ingested_at AS DATE) AS load_date,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE date_diff('day', CAST(InvoiceDate AS DATE), CAST(ingested_at AS DATE)) > 1) AS BIGINT) AS late_lines,
       CAST(max(date_diff('day', CAST(InvoiceDate AS DATE), CAST(ingested_at AS DATE))) AS INTEGER) AS max_delay_days
FROM invoice_lines
GROUP BY 1
"""
