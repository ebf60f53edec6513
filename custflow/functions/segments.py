"""Business rules as column expressions: RFM segments and retention actions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Retention actions by value quintile and churn probability.
ACTION_URGENT = "URGENT retention outreach"
ACTION_VIP = "Loyalty / VIP rewards"
ACTION_WINBACK = "Low-cost winback"
ACTION_NURTURE = "Onboarding / nurture"


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    """Segment of a score triple; scores run 1 (worst) to 5 (best)."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 4) & (f >= 3), "Loyal")
        .when((r >= 3) & (f >= 3), "Potential Loyalists")
        .when((r <= 2) & (f >= 3), "At Risk")
        .when((r == 1) & (f <= 2), "Lost")
        .otherwise("Need Attention")
    )


def retention_action(clv_quintile: Column, churn_prob: Column, threshold: float = 0.6) -> Column:
    """Action for a customer: top value quintile and/or high churn risk."""
    high = churn_prob >= F.lit(threshold)
    return (
        F.when((clv_quintile == 5) & high, ACTION_URGENT)
        .when((clv_quintile == 5) & (churn_prob < F.lit(threshold)), ACTION_VIP)
        .when((clv_quintile < 5) & high, ACTION_WINBACK)
        .otherwise(ACTION_NURTURE)
    )
