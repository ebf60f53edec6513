"""Retention targeting: value quintiles, recommended actions and their summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custflow.functions.segments import retention_action
from custflow.operators.ranking import add_global_rank, add_ntile


def clv_quintiles(clv: DataFrame, buckets: int = 5) -> DataFrame:
    """Quintile of twelve-month value over the whole value mart; NaN counts as NULL and ranks first."""
    clean = clv.select("customer_id", F.when(F.isnan("clv_12m"), F.lit(None)).otherwise(F.col("clv_12m")).alias("clv_12m"))
    order = [F.col("clv_12m").asc_nulls_first(), F.col("customer_id").asc()]
    return add_ntile(clean, order, "clv_quintile", buckets).select("customer_id", "clv_12m", "clv_quintile")


def retention_targets(features: DataFrame, clv: DataFrame, churn: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Customers present in all three marts with value, risk and the recommended action."""
    q = clv_quintiles(clv)
    joined = (
        features.select("customer_id", "country", "segment")
        .join(q, "customer_id")
        .join(churn.select("customer_id", "churn_prob"), "customer_id")
    )
    return joined.select(
        F.col("customer_id").alias("CustomerID"),
        F.col("country").alias("Country"),
        F.col("segment").alias("Segment"),
        F.col("clv_12m").alias("CLV_12m"),
        F.col("churn_prob").alias("Churn_Prob"),
        retention_action(F.col("clv_quintile"), F.col("churn_prob"), threshold).alias("Recommended_Action"),
    )


def action_summary(targets: DataFrame) -> DataFrame:
    """Customers, total twelve-month value and mean churn probability per action."""
    return targets.groupBy("Recommended_Action").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("CLV_12m").cast("double").alias("total_clv_12m"),
        F.avg("Churn_Prob").cast("double").alias("mean_churn_prob"),
    )


def retention_budget(targets: DataFrame, block_rows: int = 100_000) -> DataFrame:
    """The target list ranked by the value that churn puts at risk, with the running share of it.

    Running sums are taken in blocks of ranks and over the block totals, so no
    task sorts the whole list. Sums are decimal: the share never falls and ends at 1.
    """
    at_risk = F.col("CLV_12m") * F.col("Churn_Prob")
    known = (F.col("CLV_12m") > 0) & ~F.isnan("CLV_12m") & F.col("Churn_Prob").isNotNull() & ~F.isnan("Churn_Prob")
    valued = targets.select("CustomerID", "Recommended_Action", F.when(known, at_risk).otherwise(F.lit(0.0)).alias("value_at_risk"))
    ranked, _ = add_global_rank(valued, [F.col("value_at_risk").desc(), F.col("CustomerID").asc()], "priority")
    blocks = ranked.withColumn("_block", F.floor((F.col("priority") - 1) / block_rows)).withColumn("_exact", F.col("value_at_risk").cast("decimal(38,12)"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of ranks.
    totals = blocks.groupBy("_block").agg(F.sum("_exact").alias("_sum")).select(
        "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"), F.sum("_sum").over(Window.partitionBy()).alias("_total"))
    within = F.sum("_exact").over(Window.partitionBy("_block").orderBy("priority").rowsBetween(Window.unboundedPreceding, 0))
    share = F.try_divide((F.col("_before") + F.col("_within")).cast("double"), F.col("_total").cast("double"))
    return blocks.withColumn("_within", within).join(totals, "_block").select(
        "CustomerID", "Recommended_Action", "value_at_risk", F.col("priority").cast("bigint").alias("priority"), share.alias("cumulative_share"))


def untargeted_customers(features: DataFrame, clv: DataFrame, churn: DataFrame) -> DataFrame:
    """Customers that at least one of the three marts lacks, and which: the retention list leaves them out."""
    joined = (features.select("customer_id", F.lit(True).alias("f"), "segment", "monetary")
              .join(clv.select("customer_id", F.lit(True).alias("v"), F.when(~F.isnan("clv_12m"), F.col("clv_12m")).alias("clv_12m")), "customer_id", "full")
              .join(churn.select("customer_id", F.lit(True).alias("c"), "churn_prob"), "customer_id", "full"))
    flags = joined.select("customer_id", *[F.coalesce(x, F.lit(False)).alias(name) for x, name in (("f", "in_features"), ("v", "in_clv"), ("c", "in_churn"))],
                          "segment", "monetary", "clv_12m", "churn_prob")
    return flags.where("NOT (in_features AND in_clv AND in_churn)")


def churn_calibration(churn: DataFrame) -> DataFrame:
    """Observed and predicted churn per decile of stored churn probability."""
    ranked = add_ntile(churn.select("customer_id", "churn_prob", "churn_label"), [F.col("churn_prob").asc(), F.col("customer_id").asc()], "decile", 10)
    return ranked.groupBy("decile").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("churn_prob").alias("mean_churn_prob"),
        F.avg(F.coalesce(F.col("churn_label") == 1, F.lit(False)).cast("double")).alias("observed_churn_rate"))


# DuckDB statements of the expected results, over views of the stored marts.
TARGETS_CTE_SQL = """
q AS (
  SELECT customer_id, CASE WHEN isnan(clv_12m) THEN NULL ELSE clv_12m END AS clv_12m,
    CAST(ntile(5) OVER (ORDER BY CASE WHEN isnan(clv_12m) THEN NULL ELSE clv_12m END ASC NULLS FIRST,
                        customer_id) AS INTEGER) AS clv_quintile
  FROM clv_snapshot
),
targets AS (
  SELECT f.customer_id AS CustomerID, f.country AS Country, f.segment AS Segment, q.clv_12m AS CLV_12m,
    c.churn_prob AS Churn_Prob,
    CASE WHEN q.clv_quintile = 5 AND c.churn_prob >= 0.6 THEN 'URGENT retention outreach'
         WHEN q.clv_quintile = 5 AND c.churn_prob < 0.6 THEN 'Loyalty / VIP rewards'
         WHEN q.clv_quintile < 5 AND c.churn_prob >= 0.6 THEN 'Low-cost winback'
         ELSE 'Onboarding / nurture' END AS Recommended_Action
  FROM feature_snapshot f JOIN q ON f.customer_id = q.customer_id JOIN churn_snapshot c ON c.customer_id = f.customer_id
)"""

CLV_QUINTILES_SQL = "WITH " + TARGETS_CTE_SQL + " SELECT * FROM q"
RETENTION_TARGETS_SQL = "WITH " + TARGETS_CTE_SQL + " SELECT * FROM targets"
ACTION_SUMMARY_SQL = "WITH " + TARGETS_CTE_SQL + """
SELECT Recommended_Action, CAST(count(*) AS BIGINT) AS customers, CAST(sum(CLV_12m) AS DOUBLE) AS total_clv_12m,
  CAST(avg(Churn_Prob) AS DOUBLE) AS mean_churn_prob
FROM targets GROUP BY Recommended_Action
"""

RETENTION_BUDGET_SQL = "WITH " + TARGETS_CTE_SQL + """,
valued AS (
  SELECT CustomerID, Recommended_Action,
    CASE WHEN CLV_12m > 0 AND NOT isnan(Churn_Prob) THEN CLV_12m * Churn_Prob ELSE 0 END AS value_at_risk
  FROM targets
)
SELECT *, row_number() OVER best AS priority, sum(value_at_risk) OVER best / nullif(sum(value_at_risk) OVER (), 0) AS cumulative_share
FROM valued WINDOW best AS (ORDER BY value_at_risk DESC, CustomerID)
"""

UNTARGETED_CUSTOMERS_SQL = """
WITH ids AS (
  SELECT customer_id FROM feature_snapshot UNION SELECT customer_id FROM clv_snapshot UNION SELECT customer_id FROM churn_snapshot
)
SELECT i.customer_id, f.customer_id IS NOT NULL AS in_features, v.customer_id IS NOT NULL AS in_clv, c.customer_id IS NOT NULL AS in_churn,
  f.segment, f.monetary, CASE WHEN NOT isnan(v.clv_12m) THEN v.clv_12m END AS clv_12m, c.churn_prob
FROM ids i LEFT JOIN feature_snapshot f USING (customer_id) LEFT JOIN clv_snapshot v USING (customer_id) LEFT JOIN churn_snapshot c USING (customer_id)
WHERE f.customer_id IS NULL OR v.customer_id IS NULL OR c.customer_id IS NULL
"""

CHURN_CALIBRATION_SQL = """
SELECT decile, count(*) AS customers, avg(churn_prob) AS mean_churn_prob, avg(CASE WHEN churn_label = 1 THEN 1.0 ELSE 0.0 END) AS observed_churn_rate
FROM (SELECT *, CAST(ntile(10) OVER (ORDER BY churn_prob, customer_id) AS INTEGER) AS decile FROM churn_snapshot) GROUP BY decile
"""
