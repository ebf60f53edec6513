"""Cancelled lines traced back to their sales, and products that are ordered together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custflow.functions.columns import ascii_upper, is_cancellation, line_sales
from custflow.operators.warehouse import FACT_CTE_SQL
from custflow.session import cut_lineage


def match_cancellations(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Every cancelled line with the customer's latest earlier sale of the same product.

    Sales and cancellations of a customer and product are put in one order of
    time and each cancellation looks back once, so no pairs are built. Lines
    without customer, code or date cannot match and skip the shuffle.
    """
    cancelled = lines.where(is_cancellation("InvoiceNo")).select(
        "InvoiceNo", "StockCode", "CustomerID", "InvoiceDate", "Quantity", line_sales("Quantity", "UnitPrice").alias("amount"))
    matchable = F.col("CustomerID").isNotNull() & F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull()
    sales = (fact.where(F.col("stock_code").isNotNull() & F.col("invoice_ts").isNotNull())
             .groupBy(F.col("customer_id").alias("_customer"), ascii_upper("stock_code").alias("_code"), F.col("invoice_ts").alias("_ts"))
             .agg(F.max("invoice_no").alias("_invoice")))
    events = cancelled.where(matchable).select(
        F.col("CustomerID").alias("_customer"), ascii_upper("StockCode").alias("_code"), F.col("InvoiceDate").alias("_ts"),
        F.struct("*").alias("line")).unionByName(
        sales.select("_customer", "_code", "_ts", F.struct("_invoice", "_ts").alias("sale")), allowMissingColumns=True)
    # At one instant cancellations come first, so they only see strictly earlier sales.
    so_far = Window.partitionBy("_customer", "_code").orderBy("_ts", F.col("sale").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    matched = events.withColumn("_last", F.last("sale", ignorenulls=True).over(so_far)).where(F.col("line").isNotNull())
    found = matched.select("line.*", F.col("_last._invoice").alias("sold_invoice_no"), F.col("_last._ts").alias("sold_ts"))
    return found.unionByName(cancelled.where(~matchable), allowMissingColumns=True).withColumn(
        "days_since_sale", F.datediff(F.to_date("InvoiceDate"), F.to_date("sold_ts")))


def products_bought_together(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product pairs found together in at least ``min_share`` of all orders, with their lift.

    A pair can only be that frequent if both products are, so rare products are
    dropped before orders are expanded into pairs.
    """
    baskets = cut_lineage(fact.select("customer_id", "invoice_no", ascii_upper("stock_code").alias("product")).distinct())
    orders = baskets.select("customer_id", "invoice_no").distinct().count()
    least = F.lit(Decimal(str(min_share)) * orders)
    frequent = (baskets.where(F.col("product").isNotNull()).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
                .where(F.col("orders") >= least))
    held = cut_lineage(baskets.join(frequent, "product"))
    a = held.select("customer_id", "invoice_no", F.col("product").alias("product_a"), F.col("orders").alias("orders_a"))
    b = held.select("customer_id", "invoice_no", F.col("product").alias("product_b"), F.col("orders").alias("orders_b"))
    together = (a.join(b, ["customer_id", "invoice_no"]).where("product_a < product_b")
                .groupBy("product_a", "product_b", "orders_a", "orders_b").agg(F.count(F.lit(1)).alias("orders_together"))
                .where(F.col("orders_together") >= least))
    lift = F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# DuckDB statements of the expected results, over a view ``invoice_lines``.
MATCH_CANCELLATIONS_SQL = "WITH " + FACT_CTE_SQL + """,
cancelled AS (
  SELECT *, row_number() OVER () AS line FROM invoice_lines WHERE lower(substr(InvoiceNo, 1, 1)) = 'c'
),
sales AS (
  SELECT c.line, max(struct_pack(ts := f.invoice_ts, no := f.invoice_no)) AS sale
  FROM cancelled c JOIN fact f ON f.customer_id = c.CustomerID AND upper(f.stock_code) = upper(c.StockCode)
    AND f.invoice_ts < c.InvoiceDate
  GROUP BY c.line
)
SELECT InvoiceNo, StockCode, CustomerID, InvoiceDate, Quantity, CAST(round(Quantity * UnitPrice, 2) AS DECIMAL(14,4)) AS amount,
  sale.no AS sold_invoice_no, sale.ts AS sold_ts, CAST(date_diff('day', CAST(sale.ts AS DATE), CAST(InvoiceDate AS DATE)) AS INTEGER) AS days_since_sale
FROM cancelled LEFT JOIN sales USING (line)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + FACT_CTE_SQL + """,
held AS (SELECT DISTINCT customer_id, invoice_no, upper(stock_code) AS product FROM fact WHERE stock_code IS NOT NULL),
n AS (SELECT count(*) AS orders FROM (SELECT DISTINCT customer_id, invoice_no FROM fact)),
per AS (SELECT product, count(*) AS orders FROM held GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.customer_id = b.customer_id AND a.invoice_no = b.invoice_no AND a.product < b.product
  GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, x.orders AS orders_a, y.orders AS orders_b,
  CAST(orders_together AS DOUBLE) * n.orders / (CAST(x.orders AS DOUBLE) * y.orders) AS lift
FROM pairs, n, per x, per y WHERE x.product = product_a AND y.product = product_b AND 100 * orders_together >= n.orders
"""
