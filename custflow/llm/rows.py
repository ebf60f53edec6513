"""Shared column expressions and row helpers of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custflow.session import cut_lineage, new_shared_path

# A word is a run of anything but blank, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

# Hash ranges that every group is split into before running totals are taken.
RANGES = 4096


def read_documents(spark, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def store_with_row_ids(docs: DataFrame) -> DataFrame:
    """A stored copy of ``docs``: the whole row in struct ``doc`` and a unique ``row_id``.

    Keeping the input columns in one struct means that no extra column of the
    input can clash with a column that an operator adds.
    """
    return cut_lineage(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("doc")))


def store_bucketed_by_row_id(docs: DataFrame) -> DataFrame:
    """Like ``store_with_row_ids``, dealt to buckets by ``row_id``: joins on it leave the stored rows where they are.

    Only a catalog table can carry buckets. It is taken out of the catalog at
    once; its files stay, like those of other stored copies.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"bucketed_rows_{uuid.uuid4().hex}"
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("doc"))
    (rows.repartition(buckets, "row_id").write.bucketBy(buckets, "row_id").option("compression", "zstd")
     .option("path", new_shared_path(spark)).format("parquet").saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def running_total(rows: DataFrame, group: str, key: str, ties: list[str], amount: Column, out: str) -> DataFrame:
    """Add ``out``: the total of ``amount`` over the earlier rows of the same ``group``, the row itself excluded.

    Rows are ordered by ``key``, a uniform 64-bit hash, then by ``ties``. The
    top bits of the key cut every group into ranges: one window sums the range
    totals, another the rows within a range, so even a group that holds a
    third of all rows is spread over thousands of sorts. ``rows`` should be a
    stored frame, since it is read twice. NULL is a group of its own.
    """
    ranged = rows.withColumn("_range", F.shiftrightunsigned(F.col(key), 52)).withColumn("_amount", amount)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(group, "_range").agg(F.sum("_amount").alias("_total"))
               .select(F.col(group).alias("_group"), F.col("_range").alias("_at"),
                       F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset")))
    within = (Window.partitionBy(group, "_range").orderBy(key, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_before", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
    return (local.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_at")))
            .withColumn(out, F.col("_offset") + F.col("_before"))
            .drop("_range", "_amount", "_before", "_group", "_at", "_offset"))
