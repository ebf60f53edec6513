"""The star schema: sales fact, customer, product and date dimensions, customer-day mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custflow.functions.columns import ascii_upper, line_sales, money_sum
from custflow.operators.cleaning import clean_transactions
from custflow.schemas import MONEY_SUM


def fact_rows(clean: DataFrame) -> DataFrame:
    """Clean lines renamed to fact columns, with the calendar date and rounded sales."""
    return clean.select(
        F.col("InvoiceNo").alias("invoice_no"),
        F.col("InvoiceDate").alias("invoice_ts"),
        F.to_date("InvoiceDate").alias("invoice_date"),
        F.col("CustomerID").alias("customer_id"),
        F.col("StockCode").alias("stock_code"),
        F.col("Quantity").alias("quantity"),
        F.col("UnitPrice").alias("unit_price"),
        line_sales("Quantity", "UnitPrice").alias("sales"),
        F.col("Country").alias("country"),
    )


def transaction_ids(fact: DataFrame) -> DataFrame:
    """Give every fact row a distinct 64-bit id.

    ``monotonically_increasing_id`` combines the partition number with the row's
    position in the partition, so ids never repeat and no single-partition
    counter is involved. Values are not stable across runs.
    """
    return fact.select(F.monotonically_increasing_id().alias("transaction_id"), *fact.columns)


def fact_transactions(lines: DataFrame) -> DataFrame:
    """Raw lines to the sales fact: cleaning, renaming, sales amount and an id per row."""
    return transaction_ids(fact_rows(clean_transactions(lines)))


def dim_customer(lines: DataFrame) -> DataFrame:
    """Customer dimension from all raw lines, cancellations included.

    Country is the greatest non-NULL value (binary order); the dates span the
    customer's raw lines.
    """
    return (
        lines.where(F.col("CustomerID").isNotNull())
        .groupBy(F.col("CustomerID").alias("customer_id"))
        .agg(
            F.max("Country").alias("country"),
            F.min(F.to_date("InvoiceDate")).alias("first_purchase_date"),
            F.max(F.to_date("InvoiceDate")).alias("last_purchase_date"),
        )
    )


def dim_product(lines: DataFrame) -> DataFrame:
    """Product dimension: codes equal up to ASCII case are one product; greatest description."""
    return (
        lines.where(F.col("StockCode").isNotNull())
        .groupBy(ascii_upper("StockCode").alias("stock_code"))
        .agg(F.max("Description").alias("description"))
    )


def calendar(days: DataFrame) -> DataFrame:
    """Calendar columns for a frame of dates in column ``date``."""
    d = F.col("date")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day"),
    )


def dim_date(fact: DataFrame) -> DataFrame:
    """Every day from the first to the last fact date, with ISO week and calendar year.

    The span is one row of two dates; the expansion is a calendar, a few hundred
    rows per year, whatever the size of the fact.
    """
    bounds = fact.agg(F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return calendar(days)


def customer_daily(fact: DataFrame) -> DataFrame:
    """Per customer and day: distinct invoices, units and revenue.

    Lines are first combined per invoice (map-side), so a heavy customer is
    spread over its invoices before the customer-day grouping.
    """
    per_invoice = (
        fact.where(F.col("invoice_date").isNotNull())
        .groupBy("customer_id", "invoice_date", "invoice_no")
        .agg(F.sum("quantity").alias("_items"), F.sum("sales").alias("_revenue"))
    )
    return per_invoice.groupBy("customer_id", F.col("invoice_date").alias("date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_items").cast("bigint").alias("items"),
        F.round(F.sum("_revenue"), 2).cast(MONEY_SUM).alias("revenue"),
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Sales per calendar month (yyyy-MM), in month order."""
    return (
        fact.where(F.col("invoice_date").isNotNull())
        .groupBy(F.date_format("invoice_date", "yyyy-MM").alias("invoice_month"))
        .agg(money_sum("sales").alias("sales"))
        .orderBy("invoice_month")
    )


def top_countries(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the greatest sales; ties by country text."""
    return (
        fact.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(money_sum("sales").alias("sales"))
        .orderBy(F.col("sales").desc(), F.col("country").asc())
        .limit(k)
    )


def returning_rate(fact: DataFrame) -> DataFrame:
    """Percentage of customers with at least two distinct invoices, 2 places half to even."""
    per_customer = (
        fact.groupBy("customer_id", "invoice_no").agg(F.lit(1).alias("_one"))
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_invoices"))
    )
    agg = per_customer.agg(
        F.count_if(F.col("_invoices") > 1).alias("_ret"), F.count(F.lit(1)).alias("_all"))
    pct = F.try_divide(F.col("_ret").cast("decimal(38,0)") * 100, F.col("_all").cast("decimal(38,0)"))
    return agg.select(F.bround(pct, 2).cast("double").alias("returning_pct"))


# DuckDB statements of the expected results, over a view ``invoice_lines``.
# FACT_CTE_SQL is the sales fact without its surrogate id.
FACT_CTE_SQL = """
fact AS (
  SELECT InvoiceNo AS invoice_no, InvoiceDate AS invoice_ts, CAST(InvoiceDate AS DATE) AS invoice_date,
         CustomerID AS customer_id, StockCode AS stock_code, Quantity AS quantity, UnitPrice AS unit_price,
         CAST(ROUND(Quantity * UnitPrice, 2) AS DECIMAL(14,4)) AS sales, Country AS country
  FROM invoice_lines
  WHERE CustomerID IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
    AND InvoiceNo IS NOT NULL AND substr(InvoiceNo, 1, 1) NOT IN ('C', 'c')
)"""

DIM_CUSTOMER_SQL = """
SELECT CustomerID AS customer_id, max(Country) AS country,
       min(CAST(InvoiceDate AS DATE)) AS first_purchase_date, max(CAST(InvoiceDate AS DATE)) AS last_purchase_date
FROM invoice_lines WHERE CustomerID IS NOT NULL GROUP BY CustomerID
"""

DIM_PRODUCT_SQL = """
SELECT translate(StockCode, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS stock_code,
       max(Description) AS description
FROM invoice_lines WHERE StockCode IS NOT NULL GROUP BY 1
"""

DIM_DATE_SQL = "WITH " + FACT_CTE_SQL + """,
days AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT min(invoice_date) AS lo, max(invoice_date) AS hi FROM fact) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
  WHERE b.lo IS NOT NULL
)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(weekofyear(date) AS INTEGER) AS week, CAST(day(date) AS INTEGER) AS day
FROM days
"""

CUSTOMER_DAILY_SQL = "WITH " + FACT_CTE_SQL + """
SELECT customer_id, invoice_date AS date, CAST(count(DISTINCT invoice_no) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS items, CAST(round(sum(sales), 2) AS DECIMAL(24,4)) AS revenue
FROM fact WHERE invoice_date IS NOT NULL GROUP BY customer_id, invoice_date
"""

MONTHLY_REVENUE_SQL = "WITH " + FACT_CTE_SQL + """
SELECT strftime(invoice_date, '%Y-%m') AS invoice_month, CAST(sum(sales) AS DECIMAL(24,4)) AS sales
FROM fact WHERE invoice_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TOP_COUNTRIES_SQL = "WITH " + FACT_CTE_SQL + """
SELECT country, CAST(sum(sales) AS DECIMAL(24,4)) AS sales
FROM fact WHERE country IS NOT NULL GROUP BY country ORDER BY sales DESC, country LIMIT 10
"""

RETURNING_RATE_SQL = "WITH " + FACT_CTE_SQL + """,
per AS (SELECT customer_id, count(DISTINCT invoice_no) AS n FROM fact GROUP BY customer_id)
SELECT CAST(round_even(CAST(100 * count(*) FILTER (WHERE n > 1) AS DECIMAL(38,10)) / count(*), 2) AS DOUBLE) AS returning_pct
FROM per
"""
