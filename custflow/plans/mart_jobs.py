"""Refreshing the stored customer marts and the table maintenance scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custflow.operators.features import CUSTOMER_FEATURES_CTE_SQL, behaviour_features, churn_labels, customer_features
from custflow.operators.history import segment_history
from custflow.operators.rfm import FACT_LINES_CTE_SQL, as_of_value, customer_rfm
from custflow.operators.segment_forecast import segment_forecast, segment_forecast_error
from custflow.operators.versions import segment_versions, version_at
from custflow.plans.common import fact_from_dir
from custflow.schemas import BEHAVIOUR_COLUMNS, FEATURE_SCHEMA, RFM_COLUMNS
from custflow.session import cut_lineage
from custflow.sources import tables
from custflow.sources.staging import read_table
from custflow.sources.tables import DEFAULT_DATABASE


def as_feature_mart(df: DataFrame) -> DataFrame:
    """Cast a stored feature table to the mart's column order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEATURE_SCHEMA.fields])


def refreshed_features(stored: DataFrame, fact: DataFrame, as_of=None) -> DataFrame:
    """Upsert the current RFM columns into a stored feature mart, keeping its behaviour columns."""
    return tables.upsert(as_feature_mart(stored), customer_rfm(fact, as_of), "customer_id", RFM_COLUMNS)


def refresh_rfm_job(spark: SparkSession, stored: DataFrame, fact: DataFrame,
                    database: str = DEFAULT_DATABASE) -> DataFrame:
    """The segment refresh: upsert RFM columns and replace ``mart_customer_features``.

    Running it again on its own output changes nothing.
    """
    return tables.replace_table(refreshed_features(stored, fact), "mart_customer_features", database)


def run_refresh_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_rfm_job(spark, read_table(spark, data_dir, "feature_snapshot"), fact_from_dir(spark, data_dir))


def run_segment_history(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Backfill every customer's segment at each month end and replace ``mart_segment_history``."""
    return tables.replace_table(segment_history(fact_from_dir(spark, data_dir)), "mart_segment_history", database)


def run_segment_at_sale(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Every dated sale with the segment its customer was in; replaces the table of versions, ``mart_segment_versions``."""
    fact = fact_from_dir(spark, data_dir)
    versions = tables.replace_table(segment_versions(segment_history(fact)), "mart_segment_versions", database)
    sales = fact.where(F.col("invoice_date").isNotNull()).select("customer_id", "invoice_no", "stock_code", "invoice_date", "sales")
    return version_at(sales, versions, "customer_id", "invoice_date")


def run_segment_forecast(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Forecast of the next twelve months; ``mart_segment_forecast_error`` then says how well the last month was foreseen."""
    history = tables.replace_table(segment_history(fact_from_dir(spark, data_dir)), "mart_segment_history", database)
    tables.replace_table(segment_forecast_error(history), "mart_segment_forecast_error", database)
    return segment_forecast(history)


def run_segment_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_forecast_error(cut_lineage(segment_history(fact_from_dir(spark, data_dir))))


def fill_behaviour(features: DataFrame, fact: DataFrame, as_of=None) -> DataFrame:
    """Set the seven behaviour columns from the fact; customers not in the fact get NULL."""
    return tables.update_from(features, [behaviour_features(fact, as_of)], "customer_id", BEHAVIOUR_COLUMNS)


def build_churn_features_job(spark: SparkSession, stored: DataFrame, fact: DataFrame,
                             database: str = DEFAULT_DATABASE) -> DataFrame:
    """The feature job after the segment refresh: fill behaviour columns, store labels.

    Replaces ``mart_customer_features`` with the refreshed and filled mart and
    ``churn_labels`` with the current labels. The RFM and behaviour columns come
    from one feature rebuild over the fact (one pass over the lines), so fact
    customers get exactly the rebuilt values. A rerun gives the same tables.
    """
    as_of = as_of_value(fact)
    current = customer_features(fact, as_of)
    refreshed = tables.upsert(as_feature_mart(stored), current.select("customer_id", *RFM_COLUMNS),
                              "customer_id", RFM_COLUMNS)
    filled = tables.update_from(refreshed, [current.select("customer_id", *BEHAVIOUR_COLUMNS)],
                                "customer_id", BEHAVIOUR_COLUMNS)
    features = tables.replace_table(filled, "mart_customer_features", database)
    tables.materialize(churn_labels(fact, as_of), "churn_labels", database)
    return features


def run_build_churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_churn_features_job(spark, read_table(spark, data_dir, "feature_snapshot"),
                                    fact_from_dir(spark, data_dir))


def run_update_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature mart with behaviour columns set from the current lines."""
    stored = as_feature_mart(read_table(spark, data_dir, "feature_snapshot"))
    return fill_behaviour(stored, fact_from_dir(spark, data_dir))


def run_upsert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored churn scores with current churn labels upserted on customer id."""
    target = read_table(spark, data_dir, "churn_snapshot").select(
        "customer_id", "churn_label", "churn_prob", F.col("model_run_ts").cast("timestamp"))
    return tables.upsert(target, churn_labels(fact_from_dir(spark, data_dir)), "customer_id", ["churn_label"])


def run_materialize_table(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """(Re)create the churn_labels table from the current lines and read it back."""
    return tables.materialize(churn_labels(fact_from_dir(spark, data_dir)), "churn_labels", database)


def run_write_table(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Write the stored churn scores in replace mode, then append, then try fail mode."""
    snapshot = read_table(spark, data_dir, "churn_snapshot").select(
        "customer_id", "churn_label", "churn_prob", F.col("model_run_ts").cast("timestamp"))
    name = "churn_snapshot_copy"
    tables.write_table(snapshot, name, "replace", database)
    tables.write_table(snapshot, name, "append", database)
    try:
        tables.write_table(snapshot, name, "fail", database)
    except Exception as err:
        if "already exists" not in str(err).lower() and "TABLE_OR_VIEW_ALREADY_EXISTS" not in str(err):
            raise
    else:
        raise RuntimeError("fail mode wrote into an existing table")
    return spark.table(tables.qualified(name, database))


def run_append_rows(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Insert the RFM segment rows into a new, empty 17-column feature table by column name."""
    name = "feature_mart_rfm_only"
    tables.replace_table(spark.createDataFrame([], FEATURE_SCHEMA), name, database)
    rfm = customer_rfm(fact_from_dir(spark, data_dir)).select("customer_id", *RFM_COLUMNS)
    return tables.append_rows(rfm, name, database)


def run_read_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value job's extract, run as SQL against the fact registered in the catalog."""
    fact_from_dir(spark, data_dir).createOrReplaceTempView("fact_transactions")
    return tables.read_query(spark, VALUE_EXTRACT_SQL)


VALUE_EXTRACT_SQL = """
SELECT customer_id, invoice_date, invoice_no, sales
FROM fact_transactions
WHERE customer_id IS NOT NULL AND invoice_no IS NOT NULL AND invoice_date IS NOT NULL AND sales > 0
"""


# DuckDB statements of the expected results, over views of the input tables.
_MART_COLUMNS = ", ".join(f"CAST(t.{f.name} AS {f.dataType.simpleString().upper()}) AS {f.name}"
                          for f in FEATURE_SCHEMA.fields)

_REFRESH_CTE = CUSTOMER_FEATURES_CTE_SQL + """,
snap AS (SELECT """ + _MART_COLUMNS.replace("t.", "s.") + """ FROM feature_snapshot s),
refreshed AS (
  SELECT coalesce(s.customer_id, n.customer_id) AS customer_id,
    CASE WHEN n.customer_id IS NOT NULL THEN n.recency_days ELSE s.recency_days END AS recency_days,
    CASE WHEN n.customer_id IS NOT NULL THEN n.frequency ELSE s.frequency END AS frequency,
    CASE WHEN n.customer_id IS NOT NULL THEN n.monetary ELSE s.monetary END AS monetary,
    """ + ",\n    ".join(f"s.{c} AS {c}" for c in BEHAVIOUR_COLUMNS) + """,
    """ + ",\n    ".join(f"CASE WHEN n.customer_id IS NOT NULL THEN n.{c} ELSE s.{c} END AS {c}"
                         for c in ("country", "r_score", "f_score", "m_score", "rfm_score", "segment")) + """
  FROM snap s FULL OUTER JOIN segments n ON s.customer_id = n.customer_id
),
behaviour AS (
  SELECT o.customer_id, o.avg_order_value, o.avg_items_per_order, g.mean_days_between_orders,
    g.std_days_between_orders, t.last_30d_revenue, t.last_60d_revenue, t.last_90d_revenue
  FROM ostats o LEFT JOIN gstats g USING (customer_id) LEFT JOIN trail t USING (customer_id)
)"""


def _filled(base: str) -> str:
    return ("SELECT " + ", ".join(
        f"b.{c}" if c in BEHAVIOUR_COLUMNS else f"r.{c}" for c in FEATURE_SCHEMA.fieldNames()
    ).replace("b.", "h.") + f" FROM {base} r LEFT JOIN behaviour h ON r.customer_id = h.customer_id")


REFRESH_RFM_SQL = "WITH " + _REFRESH_CTE + " SELECT * FROM refreshed"
BUILD_CHURN_FEATURES_SQL = "WITH " + _REFRESH_CTE + " " + _filled("refreshed")
UPDATE_FROM_SQL = "WITH " + _REFRESH_CTE + " " + _filled("snap")
APPEND_ROWS_SQL = "WITH " + _REFRESH_CTE + " SELECT " + ", ".join(
    f"CAST(NULL AS DECIMAL(24,4)) AS {c}" if c in BEHAVIOUR_COLUMNS else c for c in FEATURE_SCHEMA.fieldNames()
) + " FROM segments"
UPSERT_ROWS_SQL = "WITH " + FACT_LINES_CTE_SQL + """,
labels AS (
  SELECT customer_id,
    CAST(coalesce(date_diff('day', max(invoice_date), (SELECT max(invoice_date) FROM fact)) > 60, false) AS INTEGER) AS churn_label
  FROM fact GROUP BY customer_id
)
SELECT coalesce(t.customer_id, l.customer_id) AS customer_id,
  CASE WHEN l.customer_id IS NOT NULL THEN l.churn_label ELSE t.churn_label END AS churn_label,
  t.churn_prob, CAST(t.model_run_ts AS TIMESTAMP) AS model_run_ts
FROM churn_snapshot t FULL OUTER JOIN labels l ON t.customer_id = l.customer_id
"""
WRITE_TABLE_SQL = """
SELECT customer_id, churn_label, churn_prob, CAST(model_run_ts AS TIMESTAMP) AS model_run_ts FROM churn_snapshot
UNION ALL
SELECT customer_id, churn_label, churn_prob, CAST(model_run_ts AS TIMESTAMP) AS model_run_ts FROM churn_snapshot
"""
READ_QUERY_SQL = "WITH " + FACT_LINES_CTE_SQL + """
SELECT customer_id, invoice_date, invoice_no, sales FROM fact
WHERE customer_id IS NOT NULL AND invoice_no IS NOT NULL AND invoice_date IS NOT NULL AND sales > 0
"""
