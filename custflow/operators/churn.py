"""Churn classifier: training table, exact stratified split, encoding, fit, scoring, metrics."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custflow.operators.logistic import fit_logistic
from custflow.operators.ranking import add_global_rank
from custflow.operators.features import CUSTOMER_FEATURES_CTE_SQL
from custflow.schemas import CHURN_NUMERIC_FEATURES

MISSING_COUNTRY = "0"


def churn_dataset(features: DataFrame, labels: DataFrame, numeric=CHURN_NUMERIC_FEATURES) -> DataFrame:
    """Label, country and the numeric features per customer; NULL numbers become 0.

    A missing country becomes the text "0" so it is a category of its own.
    """
    joined = features.join(labels.select("customer_id", "churn_label"), "customer_id")
    return joined.select(
        "customer_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric],
        F.coalesce(F.col("country"), F.lit(MISSING_COUNTRY)).alias("country"),
        F.col("churn_label").cast("int").alias("churn_label"),
    )


def test_counts(class_counts: dict[int, int], test_size: float = 0.2) -> dict[int, int]:
    """Test rows per label: ceil(test_size * n) shared by largest remainder, lower label first on ties."""
    n = sum(class_counts.values())
    t = math.ceil(test_size * n - 1e-12)
    labels = sorted(class_counts)
    base = {c: (t * class_counts[c]) // n for c in labels}
    rem = {c: (t * class_counts[c]) % n for c in labels}
    left = t - sum(base.values())
    for c in sorted(labels, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str = "churn_label", key: str = "customer_id",
                     test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Repeatable split keeping the label ratio: ``key``, ``label``, ``is_test``.

    Within each label, rows are ordered by the hex MD5 of "<seed>:<key>" and
    the first ones are test rows. The order is an exact distributed rank, so a
    label holding most rows is still spread over many tasks.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        raise ValueError("stratified split needs at least two label classes")
    per_label = test_counts(counts, test_size)
    offsets, running = {}, 0
    for c in sorted(counts):
        offsets[c] = running
        running += counts[c]
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    base = df.select(key, label, digest.alias("_h"))
    ranked, _ = add_global_rank(base, [F.col(label).asc(), F.col("_h").asc(), F.col(key).asc()], "_r")
    offset_col = F.lit(0)
    quota_col = F.lit(0)
    for c in sorted(counts):
        offset_col = F.when(F.col(label) == c, F.lit(offsets[c])).otherwise(offset_col)
        quota_col = F.when(F.col(label) == c, F.lit(per_label[c])).otherwise(quota_col)
    return ranked.select(key, label, ((F.col("_r") - offset_col) <= quota_col).alias("is_test"))


def encoder(numeric=CHURN_NUMERIC_FEATURES) -> Pipeline:
    """Unscaled numbers, then one indicator per training country (binary order); unseen is all zero."""
    return Pipeline(stages=[
        StringIndexer(inputCol="country", outputCol="_country_idx", handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["_country_idx"], outputCols=["_country_vec"], dropLast=True),
        VectorAssembler(inputCols=[*numeric, "_country_vec"], outputCol="features"),
    ])


def encode_features(train: DataFrame, df: DataFrame) -> DataFrame:
    """Fit the encoder on ``train`` and return customer_id and the feature array for ``df``."""
    model = encoder().fit(train)
    return model.transform(df).select("customer_id", vector_to_array("features").alias("features"))


def fit_churn(train: DataFrame, numeric=CHURN_NUMERIC_FEATURES) -> list[tuple[str, str | None, float]]:
    """Fit the churn classifier on training rows; returns (feature, level, weight) rows.

    Logistic regression minimising sum of log-loss + 1/2 ||w||^2 with the
    intercept unpenalised, no class weights and unscaled features, on the
    encoder's vectors (numbers, then one indicator per training country).
    """
    enc = encoder(numeric).fit(train)
    fit = fit_logistic(enc.transform(train), "features", "churn_label", penalty=1.0)
    countries = enc.stages[0].labelsArray[0]
    rows = [("intercept", None, fit.intercept)]
    rows += [(name, None, float(w)) for name, w in zip(numeric, fit.weights[:len(numeric)])]
    rows += [("country", c, float(w)) for c, w in zip(countries, fit.weights[len(numeric):])]
    return rows


def score_with_weights(dataset: DataFrame, weights: DataFrame, numeric=CHURN_NUMERIC_FEATURES) -> DataFrame:
    """Probability from stored weights: intercept + numeric weights + the country's weight (0 if none).

    The numeric weights are a handful of constants; the country weights are
    joined on the country text.
    """
    w = weights.groupBy("feature", "level").agg(F.max("weight").alias("weight"))
    scalar = {r["feature"]: r["weight"] for r in w.where(F.col("feature") != "country").collect()}
    z = F.lit(float(scalar.get("intercept", 0.0)))
    for c in numeric:
        z = z + F.lit(float(scalar.get(c, 0.0))) * F.col(c)
    country_w = w.where(F.col("feature") == "country").select(
        F.col("level").alias("_level"), F.col("weight").alias("_country_w"))
    joined = dataset.join(country_w, dataset["country"] == country_w["_level"], "left")
    z = z + F.coalesce(F.col("_country_w"), F.lit(0.0))
    return joined.select("customer_id", "churn_label", (1.0 / (1.0 + F.exp(-z))).alias("churn_prob"))


def roc_auc(scored: DataFrame, label: str = "churn_label", score: str = "churn_prob") -> DataFrame:
    """Exact area under the ROC curve: P(score of a positive > score of a negative), ties 1/2.

    Rows get an exact distributed rank by score; tied scores share the mean of
    their ranks (one small group per distinct score), and the AUC follows from
    the rank sum of the positives.
    """
    base = scored.select(F.col(score).alias("_s"), F.col(label).alias("_y"),
                         F.monotonically_increasing_id().alias("_id"))
    ranked, _ = add_global_rank(base, [F.col("_s").asc(), F.col("_id").asc()], "_r")
    ties = ranked.groupBy("_s").agg(
        ((F.min("_r") + F.max("_r")) / 2.0).alias("_mid"),
        F.count_if(F.col("_y") == 1).alias("_pos"),
        F.count_if(F.col("_y") == 0).alias("_neg"),
    )
    totals = ties.agg(
        F.sum(F.col("_mid") * F.col("_pos")).alias("_rank_sum"),
        F.sum("_pos").cast("double").alias("_n1"),
        F.sum("_neg").cast("double").alias("_n0"),
    )
    auc = F.try_divide(F.col("_rank_sum") - F.col("_n1") * (F.col("_n1") + 1) / 2.0, F.col("_n1") * F.col("_n0"))
    return totals.select(auc.alias("auc"))


def classification_report(scored: DataFrame, threshold: float = 0.5, label: str = "churn_label",
                          score: str = "churn_prob") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages.

    Predicted 1 when the score is at least ``threshold``; a 0/0 ratio is 0.
    """
    spark = scored.sparkSession
    pred = (F.col(score) >= threshold).cast("int")
    cells = {(r["y"], r["p"]): r["n"] for r in scored.groupBy(F.col(label).alias("y"), pred.alias("p"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(cells.values())

    def ratio(a, b):
        return a / b if b else 0.0

    rows, stats = [], {}
    for c in (0, 1):
        tp = cells.get((c, c), 0)
        predicted = sum(v for (y, p), v in cells.items() if p == c)
        support = sum(v for (y, p), v in cells.items() if y == c)
        prec, rec = ratio(tp, predicted), ratio(tp, support)
        f1 = ratio(2 * prec * rec, prec + rec)
        stats[c] = (prec, rec, f1, support)
        rows.append((str(c), prec, rec, f1, support))
    correct = cells.get((0, 0), 0) + cells.get((1, 1), 0)
    rows.append(("accuracy", None, None, ratio(correct, total), total))
    rows.append(("macro avg", *(sum(stats[c][i] for c in (0, 1)) / 2 for i in range(3)), total))
    rows.append(("weighted avg", *(ratio(sum(stats[c][i] * stats[c][3] for c in (0, 1)), total)
                                   for i in range(3)), total))
    return spark.createDataFrame(rows, "label string, precision double, recall double, f1 double, support bigint")


# DuckDB statements of the expected results, over views of the input tables.
_NUMS = ", ".join(f"CAST(coalesce(f.{c}, 0) AS DOUBLE) AS {c}" for c in CHURN_NUMERIC_FEATURES)

CHURN_CTE_SQL = CUSTOMER_FEATURES_CTE_SQL + """,
labels AS (
  SELECT customer_id,
    CAST(coalesce(date_diff('day', max(invoice_date), (SELECT max(invoice_date) FROM fact)) > 60, false) AS INTEGER) AS churn_label
  FROM fact GROUP BY customer_id
),
dataset AS (
  SELECT f.customer_id, """ + _NUMS + """, coalesce(f.country, '0') AS country, l.churn_label
  FROM features f JOIN labels l ON f.customer_id = l.customer_id
),
counts AS (SELECT churn_label, count(*) AS n_c FROM dataset GROUP BY churn_label),
tot AS (SELECT sum(n_c) AS n, CAST(ceil(0.2 * sum(n_c)) AS BIGINT) AS t FROM counts),
base AS (SELECT c.churn_label, (tot.t * c.n_c) // tot.n AS b, (tot.t * c.n_c) % tot.n AS rem FROM counts c, tot),
quota AS (
  SELECT churn_label, b + CASE WHEN row_number() OVER (ORDER BY rem DESC, churn_label)
                                   <= (SELECT t FROM tot) - (SELECT sum(b) FROM base) THEN 1 ELSE 0 END AS k
  FROM base
),
split AS (
  SELECT d.customer_id, d.churn_label,
    row_number() OVER (PARTITION BY d.churn_label ORDER BY md5('42:' || CAST(d.customer_id AS VARCHAR)), d.customer_id)
      <= q.k AS is_test
  FROM dataset d JOIN quota q ON d.churn_label = q.churn_label
),
w AS (SELECT feature, level, max(weight) AS weight FROM churn_weights WHERE run_id = 202 GROUP BY feature, level),
ws AS (
  SELECT coalesce(max(weight) FILTER (WHERE feature = 'intercept'), 0) AS w_intercept, """ + ", ".join(
    f"coalesce(max(weight) FILTER (WHERE feature = '{c}'), 0) AS w_{c}" for c in CHURN_NUMERIC_FEATURES) + """
  FROM w
),
scored AS (
  SELECT d.customer_id, d.churn_label,
    1.0 / (1.0 + exp(-(ws.w_intercept + """ + " + ".join(f"ws.w_{c} * d.{c}" for c in CHURN_NUMERIC_FEATURES) + """
                       + coalesce(cw.weight, 0.0)))) AS churn_prob
  FROM dataset d CROSS JOIN ws LEFT JOIN w cw ON cw.feature = 'country' AND cw.level = d.country
),
test_scores AS (SELECT s.* FROM scored s JOIN split p ON s.customer_id = p.customer_id WHERE p.is_test),
cells AS (
  SELECT count(*) FILTER (WHERE churn_label = 1 AND churn_prob >= 0.5) AS tp,
         count(*) FILTER (WHERE churn_label = 0 AND churn_prob >= 0.5) AS fp,
         count(*) FILTER (WHERE churn_label = 0 AND churn_prob < 0.5) AS tn,
         count(*) FILTER (WHERE churn_label = 1 AND churn_prob < 0.5) AS fn
  FROM test_scores
),
per_class AS (
  SELECT '0' AS label,
    CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS precision,
    CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS recall, tn + fp AS support FROM cells
  UNION ALL
  SELECT '1', CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END, tp + fn FROM cells
),
with_f1 AS (
  SELECT label, CAST(precision AS DOUBLE) AS precision, CAST(recall AS DOUBLE) AS recall,
    CAST(CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS DOUBLE) AS f1,
    CAST(support AS BIGINT) AS support
  FROM per_class
)"""

CHURN_DATASET_SQL = "WITH " + CHURN_CTE_SQL + " SELECT * FROM dataset"
STRATIFIED_SPLIT_SQL = "WITH " + CHURN_CTE_SQL + " SELECT * FROM split"
SCORE_CHURN_SQL = "WITH " + CHURN_CTE_SQL + " SELECT * FROM scored"
ROC_AUC_SQL = "WITH " + CHURN_CTE_SQL + """,
ranked AS (
  SELECT churn_label,
    rank() OVER (ORDER BY churn_prob) + (count(*) OVER (PARTITION BY churn_prob) - 1) / 2.0 AS mid
  FROM test_scores
)
SELECT CAST((sum(mid) FILTER (WHERE churn_label = 1)
        - count(*) FILTER (WHERE churn_label = 1) * (count(*) FILTER (WHERE churn_label = 1) + 1) / 2.0)
       / (count(*) FILTER (WHERE churn_label = 1) * count(*) FILTER (WHERE churn_label = 0)) AS DOUBLE) AS auc
FROM ranked
"""
CLASSIFICATION_REPORT_SQL = "WITH " + CHURN_CTE_SQL + """
SELECT * FROM with_f1
UNION ALL
SELECT 'accuracy', NULL, NULL, CAST((tp + tn) / (tp + tn + fp + fn) AS DOUBLE), CAST(tp + tn + fp + fn AS BIGINT) FROM cells
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT CAST(tp + tn + fp + fn AS BIGINT) FROM cells) FROM with_f1
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM with_f1
"""
