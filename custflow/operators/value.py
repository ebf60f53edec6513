"""Lifetime value: purchase summaries, outlier trimming and model predictions.

The purchase summary follows the customer-base analysis convention: orders on
the same day form one purchase day; ``frequency`` is repeat purchase days,
``recency`` the days from first to last purchase day, ``T`` the days from the
first purchase day to the end of the data, and ``monetary_value`` the mean day
value after the first day. Predictions use stored or freshly fitted BG/NBD
(purchases) and Gamma-Gamma (spend) parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custflow.functions.special import hyp2f1
from custflow.operators.ranking import exact_quantiles, exact_quantiles_by_column
from custflow.operators.rfm import FACT_LINES_CTE_SQL as _FACT_SQL
from custflow.schemas import MONEY_SUM

SUMMARY_COLUMNS = ["customer_id", "frequency", "recency", "T", "monetary_value"]
MIN_SPEND_CUSTOMERS = 50


@dataclass(frozen=True)
class PurchaseModel:
    """BG/NBD parameters; alpha is in days."""
    r: float
    alpha: float
    a: float
    b: float


@dataclass(frozen=True)
class SpendModel:
    """Gamma-Gamma parameters."""
    p: float
    q: float
    v: float


def order_values(fact: DataFrame) -> DataFrame:
    """Positive sales per customer, invoice and date (lines rounding to 0.00 drop out)."""
    return (
        fact.where((F.col("sales") > 0) & F.col("customer_id").isNotNull()
                   & F.col("invoice_no").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy("customer_id", "invoice_no", "invoice_date")
        .agg(F.sum("sales").cast(MONEY_SUM).alias("order_value"))
    )


def purchase_summary(orders: DataFrame, end: Column | None = None) -> DataFrame:
    """Frequency, recency, T and mean repeat-day value per customer.

    ``end`` defaults to the latest order date. Orders are summed per purchase
    day first, so the per-customer step sees at most one row per day.
    """
    if end is None:
        end_value = orders.agg(F.max("invoice_date")).first()[0]
        end = F.lit(end_value).cast("date")
    days = orders.groupBy("customer_id", "invoice_date").agg(F.sum("order_value").alias("_day_value"))
    per = days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_days"),
        F.min("invoice_date").alias("_first"),
        F.max("invoice_date").alias("_last"),
        F.sum("_day_value").alias("_total"),
        F.min_by("_day_value", "invoice_date").alias("_first_value"),
    )
    repeat_mean = F.try_divide((F.col("_total") - F.col("_first_value")).cast("double"),
                               (F.col("_days") - 1).cast("double"))
    return per.select(
        "customer_id",
        (F.col("_days") - 1).cast("bigint").alias("frequency"),
        F.datediff("_last", "_first").alias("recency"),
        F.datediff(end, "_first").alias("T"),
        F.when(F.col("_days") > 1, repeat_mean).otherwise(F.lit(0.0)).alias("monetary_value"),
    )


def valid_summary(summary: DataFrame) -> DataFrame:
    """Rows the purchase model can use: T > 0 and 0 <= recency <= T."""
    return summary.where((F.col("T") > 0) & (F.col("recency") >= 0) & (F.col("recency") <= F.col("T")))


def trim_outliers(summary: DataFrame, q: float = 0.995) -> DataFrame:
    """Keep frequency <= its q-quantile, then monetary_value <= its q-quantile among survivors.

    Quantiles interpolate linearly and are exact; they come from a distributed
    rank, so no single task holds all values.
    """
    (f_cut,) = exact_quantiles(summary, "frequency", [q], key="customer_id")
    step1 = summary.where(F.col("frequency") <= F.lit(f_cut)) if f_cut is not None else summary.limit(0)
    (m_cut,) = exact_quantiles(step1, "monetary_value", [q], key="customer_id")
    return step1.where(F.col("monetary_value") <= F.lit(m_cut)) if m_cut is not None else step1.limit(0)


def approx_trim_outliers(summary: DataFrame, q: float = 0.995, accuracy: int = 20000) -> DataFrame:
    """As ``trim_outliers`` with approximate cut points from ``percentile_approx``.

    With accuracy A the cut's rank is within n/A of the exact rank; the
    partial buffers are a fixed-size sketch per task.
    """
    f_cut = summary.agg(F.percentile_approx(F.col("frequency").cast("double"), q, accuracy)).first()[0]
    step1 = summary.where(F.col("frequency") <= F.lit(f_cut)) if f_cut is not None else summary.limit(0)
    m_cut = step1.agg(F.percentile_approx("monetary_value", q, accuracy)).first()[0]
    return step1.where(F.col("monetary_value") <= F.lit(m_cut)) if m_cut is not None else step1.limit(0)


def summary_diagnostics(summary: DataFrame) -> DataFrame:
    """count, mean, std, min, quartiles and max of the four summary columns, plus sanity counts."""
    spark = summary.sparkSession
    cols = ["frequency", "recency", "T", "monetary_value"]
    moments = summary.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("T") == 0).alias("T_zero"),
        F.count_if(F.col("T") < F.col("recency")).alias("T_below_recency"),
        *[F.count(c).alias(f"{c}__count") for c in cols],
        *[F.avg(F.col(c).cast("double")).alias(f"{c}__mean") for c in cols],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__std") for c in cols],
        *[F.min(F.col(c).cast("double")).alias(f"{c}__min") for c in cols],
        *[F.max(F.col(c).cast("double")).alias(f"{c}__max") for c in cols],
    ).first().asDict()
    rows = []
    quartiles = exact_quantiles_by_column(summary, "customer_id", cols, [0.25, 0.5, 0.75])
    for c in cols:
        q25, q50, q75 = quartiles[c]
        stats = [("count", float(moments[f"{c}__count"])), ("mean", moments[f"{c}__mean"]),
                 ("std", moments[f"{c}__std"]), ("min", moments[f"{c}__min"]), ("25%", q25),
                 ("50%", q50), ("75%", q75), ("max", moments[f"{c}__max"])]
        rows += [(s, c, None if v is None else float(v)) for s, v in stats]
    rows += [(k, None, float(moments[k])) for k in ("rows", "T_zero", "T_below_recency")]
    return spark.createDataFrame(rows, "statistic string, column_name string, value double")


def repeat_buyers(summary: DataFrame) -> DataFrame:
    """Customers the spend model can use: frequency > 0 and monetary_value > 0."""
    return summary.where((F.col("frequency") > 0) & (F.col("monetary_value") > 0))


def expected_order_value(summary: DataFrame, model: SpendModel | None) -> DataFrame:
    """Gamma-Gamma expected mean purchase value, or the historical value with no model.

    x is floored at 0 and m at 1e-6; a zero divisor gives NULL; negative
    results (q < 1) are kept.
    """
    if model is None:
        pred = F.col("monetary_value").cast("double")
    else:
        x = F.greatest(F.col("frequency").cast("double"), F.lit(0.0))
        m = F.greatest(F.col("monetary_value").cast("double"), F.lit(1e-6))
        p, q, v = F.lit(model.p), F.lit(model.q), F.lit(model.v)
        pred = F.try_divide(p * (v + x * m), p * x + q - 1.0)
    return summary.select(*SUMMARY_COLUMNS, pred.alias("predicted_avg_value"))


def expected_purchases_column(model: PurchaseModel, t: float, x: Column, s: Column, T: Column) -> Column:
    """BG/NBD expected purchase days in the next ``t`` days given (x, recency, T).

    Uses the Euler transform of the hypergeometric term, which converges fast
    for large x: (1-z)^(r+x)·2F1(r+x, b+x; a+b+x-1; z) equals
    (1-z)^(a-1)·2F1(a+b-1-r, a-1; a+b+x-1; z) with z = t/(alpha+T+t).
    """
    r, alpha, a, b = (F.lit(float(v)) for v in (model.r, model.alpha, model.a, model.b))
    z = F.lit(float(t)) / (alpha + T + F.lit(float(t)))
    c = a + b + x - 1.0
    h = F.pow(1.0 - z, a - 1.0) * hyp2f1(a + b - 1.0 - r, a - 1.0, c, z)
    lead = F.try_divide(c, a - 1.0) * (1.0 - h)
    odds = F.when(x > 0, F.try_divide(a, b + x - 1.0) * F.pow((alpha + T) / (alpha + s), r + x)).otherwise(0.0)
    return F.try_divide(lead, 1.0 + odds)


def expected_purchases(summary: DataFrame, model: PurchaseModel, horizons=(180, 360), keep: tuple[str, ...] = ()) -> DataFrame:
    """Expected purchase days over 6 and 12 months of 30 days; columns in ``keep`` stay."""
    x = F.col("frequency").cast("double")
    s = F.col("recency").cast("double")
    T = F.col("T").cast("double")
    h6, h12 = horizons
    return summary.select(
        "customer_id", *keep,
        expected_purchases_column(model, h6, x, s, T).alias("predicted_purchases_6m"),
        expected_purchases_column(model, h12, x, s, T).alias("predicted_purchases_12m"),
    )


def customer_value(summary: DataFrame, purchase: PurchaseModel, spend: SpendModel | None) -> DataFrame:
    """Six- and twelve-month value = expected purchases x expected order value."""
    return expected_purchases(expected_order_value(summary, spend), purchase, keep=("predicted_avg_value",)).select(
        "customer_id",
        (F.col("predicted_purchases_6m") * F.col("predicted_avg_value")).alias("clv_6m"),
        (F.col("predicted_purchases_12m") * F.col("predicted_avg_value")).alias("clv_12m"),
        "predicted_purchases_6m", "predicted_purchases_12m", "predicted_avg_value",
    )


def customer_value_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Twelve-month value of every customer in two runs of the value mart, and its change; NaN counts as NULL."""
    def value_of(run: DataFrame, name: str) -> DataFrame:
        return run.select("customer_id", F.when(~F.isnan("clv_12m"), F.col("clv_12m")).alias(name))

    return value_of(earlier, "old_clv_12m").join(value_of(later, "new_clv_12m"), "customer_id", "full").withColumn(
        "change", F.col("new_clv_12m") - F.col("old_clv_12m"))


def clv_mart(values: DataFrame, segments: DataFrame) -> DataFrame:
    """Predictions with the customer's current RFM segment (NULL if absent)."""
    seg = segments.select("customer_id", "segment")
    return values.join(seg, "customer_id", "left").select(
        "customer_id", "clv_6m", "clv_12m", "predicted_purchases_6m", "predicted_purchases_12m",
        "predicted_avg_value", "segment")


def stored_models(params: DataFrame, run_id: int) -> tuple[PurchaseModel, SpendModel | None]:
    """The purchase and spend models stored under ``run_id`` (spend is None if not fitted)."""
    rows = params.where(F.col("run_id") == run_id).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one parameter row for run {run_id}, found {len(rows)}")
    r = rows[0]
    purchase = PurchaseModel(r["r"], r["alpha"], r["a"], r["b"])
    spend = None if any(r[k] is None for k in ("p", "q", "v")) else SpendModel(r["p"], r["q"], r["v"])
    return purchase, spend


def spend_model_if_enough(summary: DataFrame, model: SpendModel | None,
                          min_customers: int = MIN_SPEND_CUSTOMERS) -> SpendModel | None:
    """The spend model, or None when fewer than ``min_customers`` repeat buyers exist."""
    if model is None:
        return None
    return model if repeat_buyers(summary).count() >= min_customers else None


# DuckDB statements of the expected results, over views of the input tables.


SUMMARY_CTE_SQL = _FACT_SQL + """,
ov AS (
  SELECT customer_id, invoice_no, invoice_date, CAST(sum(sales) AS DECIMAL(24,4)) AS order_value
  FROM fact
  WHERE sales > 0 AND customer_id IS NOT NULL AND invoice_no IS NOT NULL AND invoice_date IS NOT NULL
  GROUP BY customer_id, invoice_no, invoice_date
),
days AS (SELECT customer_id, invoice_date, sum(order_value) AS v FROM ov GROUP BY customer_id, invoice_date),
per AS (
  SELECT customer_id, count(*) AS n, min(invoice_date) AS first_day, max(invoice_date) AS last_day,
         sum(v) AS total, arg_min(v, invoice_date) AS first_value
  FROM days GROUP BY customer_id
),
summary AS (
  SELECT customer_id, CAST(n - 1 AS BIGINT) AS frequency,
    CAST(date_diff('day', first_day, last_day) AS INTEGER) AS recency,
    CAST(date_diff('day', first_day, (SELECT max(invoice_date) FROM ov)) AS INTEGER) AS T,
    CASE WHEN n > 1 THEN CAST(total - first_value AS DOUBLE) / CAST(n - 1 AS DOUBLE) ELSE 0.0 END AS monetary_value
  FROM per
),
valid AS (SELECT * FROM summary WHERE T > 0 AND recency >= 0 AND recency <= T),
step1 AS (SELECT * FROM valid WHERE frequency <= (SELECT quantile_cont(frequency, 0.995) FROM valid)),
trimmed AS (SELECT * FROM step1 WHERE monetary_value <= (SELECT quantile_cont(monetary_value, 0.995) FROM step1)),
repeaters AS (SELECT * FROM trimmed WHERE frequency > 0 AND monetary_value > 0)"""

ORDER_VALUES_SQL = "WITH " + SUMMARY_CTE_SQL + " SELECT * FROM ov"
PURCHASE_SUMMARY_SQL = "WITH " + SUMMARY_CTE_SQL + " SELECT * FROM summary"
VALID_SUMMARY_SQL = "WITH " + SUMMARY_CTE_SQL + " SELECT * FROM valid"
TRIM_OUTLIERS_SQL = "WITH " + SUMMARY_CTE_SQL + " SELECT * FROM trimmed"
REPEAT_BUYERS_SQL = "WITH " + SUMMARY_CTE_SQL + " SELECT * FROM repeaters"

SUMMARY_DIAGNOSTICS_SQL = "WITH " + SUMMARY_CTE_SQL + ", stats AS (" + " UNION ALL ".join(
    f"""SELECT '{stat}' AS statistic, '{col}' AS column_name, CAST({expr} AS DOUBLE) AS value FROM trimmed"""
    for col in ("frequency", "recency", "T", "monetary_value")
    for stat, expr in (
        ("count", f"count({col})"), ("mean", f"avg({col})"), ("std", f"stddev_samp({col})"),
        ("min", f"min({col})"), ("25%", f"quantile_cont({col}, 0.25)"), ("50%", f"quantile_cont({col}, 0.5)"),
        ("75%", f"quantile_cont({col}, 0.75)"), ("max", f"max({col})"),
    )
) + """
  UNION ALL SELECT 'rows', NULL, CAST(count(*) AS DOUBLE) FROM trimmed
  UNION ALL SELECT 'T_zero', NULL, CAST(count(*) FILTER (WHERE T = 0) AS DOUBLE) FROM trimmed
  UNION ALL SELECT 'T_below_recency', NULL, CAST(count(*) FILTER (WHERE T < recency) AS DOUBLE) FROM trimmed
) SELECT * FROM stats"""

EXPECTED_ORDER_VALUE_SQL = "WITH " + SUMMARY_CTE_SQL + """,
params AS (SELECT p, q, v FROM value_params WHERE run_id = 104),
use_model AS (
  SELECT (SELECT count(*) FROM repeaters) >= 50
     AND (SELECT p IS NOT NULL AND q IS NOT NULL AND v IS NOT NULL FROM params) AS ok
)
SELECT t.*,
  CASE WHEN (SELECT ok FROM use_model) THEN
    CASE WHEN p * greatest(CAST(t.frequency AS DOUBLE), 0.0) + q - 1.0 = 0 THEN NULL
         ELSE p * (v + greatest(CAST(t.frequency AS DOUBLE), 0.0) * greatest(t.monetary_value, 0.000001))
              / (p * greatest(CAST(t.frequency AS DOUBLE), 0.0) + q - 1.0) END
  ELSE t.monetary_value END AS predicted_avg_value
FROM trimmed t, params
"""
