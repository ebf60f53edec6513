"""Order-value percentiles of any range of months, from one small summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custflow.schemas import MONEY_SUM

# Size of a summary: some 50 KB at most, for ranks that are off by about 0.3% of the orders.
SUMMARY_SIZE = 2000
PERCENTILES = (25, 50, 75, 90, 99)


def daily_summaries(orders: DataFrame) -> DataFrame:
    """Orders and a mergeable quantile sketch of their values per day of ``orders`` (invoice_date, order_value)."""
    return orders.groupBy("invoice_date").agg(
        F.count(F.lit(1)).alias("orders"), F.kll_sketch_agg_double(F.col("order_value").cast("double"), SUMMARY_SIZE).alias("summary"))


def range_percentiles(summaries: DataFrame) -> DataFrame:
    """Number of orders and their value percentiles for every range of months in ``summaries``.

    Days are merged to months first; each month then joins all ranges that
    include it. The driver receives the list of months.
    """
    month = F.date_format("invoice_date", "yyyy-MM").alias("month")
    monthly = summaries.groupBy(month).agg(F.sum("orders").alias("orders"), F.kll_merge_agg_double("summary", SUMMARY_SIZE).alias("summary"))
    known = F.array(*[F.lit(r["month"]) for r in summaries.select(month).distinct().collect()]).cast("array<string>")
    ranges = (monthly.withColumn("first_month", F.explode(F.filter(known, lambda m: m <= F.col("month"))))
              .withColumn("last_month", F.explode(F.filter(known, lambda m: m >= F.col("month"))))
              .groupBy("first_month", "last_month")
              .agg(F.sum("orders").alias("orders"), F.kll_merge_agg_double("summary", SUMMARY_SIZE).alias("summary")))
    return ranges.select("first_month", "last_month", "orders",
                         *[F.kll_sketch_get_quantile_double("summary", F.lit(p / 100)).cast(MONEY_SUM).alias(f"p{p}") for p in PERCENTILES])
