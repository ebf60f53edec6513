"""Streaming ingestion of raw line files and the marts kept current from them.

Sources are folders of raw line files read with the fixed staging schema.
Each job is a Structured Streaming query with a checkpoint folder; outputs
are written per micro-batch with ``foreachBatch`` into fresh folders and
committed in a ledger by batch id (see ``custflow.sources.ledger``), so a job
stopped at any point and restarted from its checkpoint neither loses nor
double-counts lines.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custflow.functions.columns import line_sales
from custflow.operators.cleaning import clean_transactions, is_clean_line, quarantine_bad_lines
from custflow.operators.warehouse import customer_daily, fact_rows
from custflow.schemas import FACT_SCHEMA, STAGING_SCHEMA
from custflow.sources.ledger import committed_paths, read_committed, write_batch_output

LINE_FILES = "invoice_lines*.parquet"

FACT_ROW_SCHEMA = T.StructType([f for f in FACT_SCHEMA.fields if f.name != "transaction_id"])
DAILY_SCHEMA = "customer_id bigint, date date, orders bigint, items bigint, revenue decimal(24,4)"
REVENUE_SCHEMA = "invoice_date date, revenue decimal(24,4), lines bigint"
SKETCH_SCHEMA = "invoice_date date, sketch binary"


def stream_root(spark: SparkSession, job: str, source_dir: str) -> str:
    """Default output and checkpoint folder of a stream job over ``source_dir`` (in the warehouse)."""
    key = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:16]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/streams/{job}/{key}"


def line_stream(spark: SparkSession, source_dir: str, pattern: str = LINE_FILES,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw line files arriving in ``source_dir`` as a stream, with the staging schema.

    What matches ``pattern`` may be a file or a folder of part files.
    """
    reader = spark.readStream.schema(STAGING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def next_transaction_id(spark: SparkSession, root: str, batch_id: int) -> int:
    """The id after the largest one of the batches before ``batch_id``.

    Ids rise from batch to batch, so the last earlier batch with rows decides;
    a batch that is replayed after a restart gets the same range again.
    """
    for earlier, path in reversed(committed_paths(spark, root, "fact")):
        if earlier < batch_id:
            last = spark.read.parquet(path).agg(F.max("transaction_id")).first()[0]
            if last is not None:
                return last + 1
    return 0


def _run(query_writer, checkpoint: str) -> None:
    """Process everything that has arrived since the last run, then stop."""
    query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def ingest_lines(spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw line files into the fact and the quarantine, exactly once.

    Returns the fact as committed so far (with distinct transaction ids).
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        first_id = next_transaction_id(spark, root, batch_id)
        fact = fact_rows(clean_transactions(batch))
        fact = fact.select((F.monotonically_increasing_id() + first_id).alias("transaction_id"), *fact.columns)
        write_batch_output(fact, root, "fact", batch_id)
        write_batch_output(quarantine_bad_lines(batch), root, "quarantine", batch_id)
        batch.unpersist()

    stream = line_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(process), f"{root}/_checkpoint")
    return committed_fact(spark, root)


def committed_fact(spark: SparkSession, root: str) -> DataFrame:
    return read_committed(spark, root, "fact", FACT_SCHEMA).drop("batch_id")


def committed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([*STAGING_SCHEMA.fields, T.StructField("reason", T.StringType())])
    return read_committed(spark, root, "quarantine", schema).drop("batch_id")


def maintain_customer_daily(spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the customer-day mart current as line files arrive, late lines included.

    Each batch commits its clean lines partitioned by invoice date, then
    recomputes only the customer-days it touched from the committed lines of
    those dates (partition pruning keeps this proportional to the batch, not
    to the history) and commits those rows; the mart is the latest committed
    row per customer-day.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        fact = fact_rows(clean_transactions(batch)).where(F.col("invoice_date").isNotNull())
        fact = fact.persist()
        write_batch_output(fact, root, "fact", batch_id, partition_by=["invoice_date"])
        touched = fact.select("customer_id", "invoice_date").distinct().persist()
        dates = [r[0] for r in touched.select("invoice_date").distinct().collect()]
        if dates:
            history = read_committed(spark, root, "fact", FACT_ROW_SCHEMA).where(F.col("invoice_date").isin(dates))
            affected = history.join(touched, ["customer_id", "invoice_date"], "left_semi")
            write_batch_output(customer_daily(affected), root, "daily", batch_id)
        touched.unpersist()
        fact.unpersist()

    stream = line_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(process), f"{root}/_checkpoint")
    return current_customer_daily(spark, root)


def current_customer_daily(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed row of every customer-day."""
    changes = read_committed(spark, root, "daily", DAILY_SCHEMA)
    latest = changes.groupBy("customer_id", "date").agg(
        F.max_by(F.struct("orders", "items", "revenue"), "batch_id").alias("_row"))
    return latest.select("customer_id", "date", "_row.orders", "_row.items", "_row.revenue")


def on_time(lateness_days: int):
    """A line is on time if it arrived before midnight starting invoice day + lateness + 1."""
    deadline = F.to_timestamp_ntz(F.date_add(F.col("invoice_date"), lateness_days + 1))
    return F.coalesce(F.col("ingested_at") < deadline, F.lit(False))


def daily_revenue_stream(spark: SparkSession, source_dir: str, root: str, lateness_days: int = 3,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily clean revenue of lines arriving within the allowed lateness; late lines set aside.

    The on-time rule compares each line's arrival with its own invoice day, so
    the result does not depend on the order files arrive in. On-time lines feed
    a stateful streaming aggregation per invoice day (one small state row per
    day) whose updated rows are committed each batch; late lines are committed
    to a late-data output by a second query over the same source.
    """
    lines = line_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    flagged = lines.where(is_clean_line()).withColumn("invoice_date", F.to_date("InvoiceDate"))
    timely = flagged.where(on_time(lateness_days))
    late = flagged.where(~on_time(lateness_days))
    totals = timely.groupBy("invoice_date").agg(
        F.sum(line_sales("Quantity", "UnitPrice")).cast("decimal(24,4)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )

    def commit_totals(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(batch, root, "daily_revenue", batch_id)

    def commit_late(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(batch.drop("invoice_date"), root, "late_lines", batch_id)

    _run(totals.writeStream.outputMode("update").foreachBatch(commit_totals), f"{root}/_checkpoint_totals")
    _run(late.writeStream.foreachBatch(commit_late), f"{root}/_checkpoint_late")
    return current_daily_revenue(spark, root)


def current_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    changes = read_committed(spark, root, "daily_revenue", REVENUE_SCHEMA)
    latest = changes.groupBy("invoice_date").agg(F.max_by(F.struct("revenue", "lines"), "batch_id").alias("_row"))
    return latest.select("invoice_date", "_row.revenue", "_row.lines")


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines that arrived after the allowed lateness."""
    return read_committed(spark, root, "late_lines", STAGING_SCHEMA).drop("batch_id")


def late_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of lines set aside as late, per invoice date."""
    return late_lines(spark, root).groupBy(F.to_date("InvoiceDate").alias("invoice_date")).agg(F.count(F.lit(1)).alias("late_lines"))


def daily_active_customers_stream(spark: SparkSession, source_dir: str, root: str, lg_k: int = 14,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Approximate distinct buying customers per day, with a mergeable HLL sketch per day.

    The streaming state is one sketch per invoice day (a few kilobytes, exact
    below a few hundred customers); updated sketches are committed each batch.
    """
    fact = fact_rows(clean_transactions(line_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)))
    sketches = fact.where(F.col("invoice_date").isNotNull()).groupBy("invoice_date").agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("sketch"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(batch, root, "sketches", batch_id)

    _run(sketches.writeStream.outputMode("update").foreachBatch(commit), f"{root}/_checkpoint")
    changes = read_committed(spark, root, "sketches", SKETCH_SCHEMA)
    latest = changes.groupBy("invoice_date").agg(F.max_by("sketch", "batch_id").alias("sketch"))
    return latest.select("invoice_date", F.hll_sketch_estimate("sketch").cast("bigint").alias("customers"))


def run_stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_lines(spark, data_dir, stream_root(spark, "ingest_lines", data_dir))


def run_stream_customer_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintain_customer_daily(spark, data_dir, stream_root(spark, "customer_daily", data_dir))


def run_stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_revenue_stream(spark, data_dir, stream_root(spark, "daily_revenue", data_dir))


def run_approx_daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_active_customers_stream(spark, data_dir, stream_root(spark, "daily_active", data_dir))


# DuckDB statement of the expected on-time daily revenue (lateness 3 days), over ``invoice_lines``.
DAILY_REVENUE_SQL = """
SELECT CAST(InvoiceDate AS DATE) AS invoice_date,
  CAST(sum(CAST(round(Quantity * UnitPrice, 2) AS DECIMAL(14,4))) AS DECIMAL(24,4)) AS revenue,
  CAST(count(*) AS BIGINT) AS lines
FROM invoice_lines
WHERE CustomerID IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
  AND InvoiceNo IS NOT NULL AND substr(InvoiceNo, 1, 1) NOT IN ('C', 'c')
  AND InvoiceDate IS NOT NULL
  AND ingested_at < CAST(CAST(InvoiceDate AS DATE) + INTERVAL 4 DAY AS TIMESTAMP)
GROUP BY 1
"""
