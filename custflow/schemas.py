"""Fixed schemas of the staging input and of the stored customer marts."""

from pyspark.sql import types as T

STAGING_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
    "UnitPrice", "CustomerID", "Country",
]

STAGING_SCHEMA = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", T.DecimalType(12, 4)),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Country", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

MONEY = T.DecimalType(14, 4)
MONEY_SUM = T.DecimalType(24, 4)

FACT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("invoice_no", T.StringType()),
    T.StructField("invoice_ts", T.TimestampNTZType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(12, 4)),
    T.StructField("sales", MONEY),
    T.StructField("country", T.StringType()),
])

RFM_COLUMNS = [
    "recency_days", "frequency", "monetary", "country",
    "r_score", "f_score", "m_score", "rfm_score", "segment",
]

BEHAVIOUR_COLUMNS = [
    "avg_order_value", "avg_items_per_order", "mean_days_between_orders",
    "std_days_between_orders", "last_30d_revenue", "last_60d_revenue", "last_90d_revenue",
]

FEATURE_COLUMNS = [
    "customer_id", "recency_days", "frequency", "monetary",
    *BEHAVIOUR_COLUMNS,
    "country", "r_score", "f_score", "m_score", "rfm_score", "segment",
]

FEATURE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("recency_days", T.IntegerType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("monetary", MONEY_SUM),
    *[T.StructField(c, MONEY_SUM) for c in BEHAVIOUR_COLUMNS],
    T.StructField("country", T.StringType()),
    T.StructField("r_score", T.IntegerType()),
    T.StructField("f_score", T.IntegerType()),
    T.StructField("m_score", T.IntegerType()),
    T.StructField("rfm_score", T.StringType()),
    T.StructField("segment", T.StringType()),
])

# The ten numeric inputs of the churn classifier, in vector order.
CHURN_NUMERIC_FEATURES = [
    "recency_days", "frequency", "monetary", "avg_order_value", "avg_items_per_order",
    "mean_days_between_orders", "std_days_between_orders",
    "last_30d_revenue", "last_60d_revenue", "last_90d_revenue",
]
