"""Products that a customer has not bought yet but is likely to buy.

Matrix factorisation of who bought what gives every customer a taste and every
product traits, both short vectors; their product is the score. Popularity is
one more trait, so that products without much history are ranked by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custflow.functions.columns import ascii_upper
from custflow.operators.ranking import add_global_rank
from custflow.session import cut_lineage

RANK, ROUNDS, PENALTY, CONFIDENCE = 8, 8, 0.1, 2.0
# Weight of a product's popularity beside the learned preference; both lie between 0 and 1.
POPULARITY = 1.0
# Products that travel with a task: some 100 MB of traits. A larger catalogue is searched part by part.
CATALOGUE_PART = 1_000_000
# Scores computed at once.
_BLOCK = 1 << 22


def product_days(fact: DataFrame) -> DataFrame:
    """Distinct (customer_id, stock_code, invoice_date) of dated sales of products; codes that start with a letter are services."""
    code = ascii_upper("stock_code")
    return fact.where(F.col("invoice_date").isNotNull() & code.rlike("^[0-9]")).select("customer_id", code.alias("stock_code"), "invoice_date").distinct()


def popularity(bought: DataFrame) -> DataFrame:
    """Share of customers who bought each product, as its only trait: (stock_code, traits)."""
    customers = bought.select("customer_id").distinct().count()
    return bought.groupBy("stock_code").agg(F.array(F.count(F.lit(1)) / max(customers, 1)).alias("traits"))


def learn_preferences(bought: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tastes (customer_id, taste) and traits (stock_code, traits) from ``bought`` (customer_id, stock_code, days)."""
    customers, _ = add_global_rank(bought.select("customer_id").distinct(), [F.col("customer_id")], "user")
    products, _ = add_global_rank(bought.select("stock_code").distinct(), [F.col("stock_code")], "item")
    customers, products = cut_lineage(customers.withColumn("user", F.col("user").cast("int"))), cut_lineage(products.withColumn("item", F.col("item").cast("int")))
    ratings = cut_lineage(bought.join(customers, "customer_id").join(products, "stock_code").select("user", "item", F.col("days").cast("float").alias("rating")))
    model = ALS(rank=RANK, maxIter=ROUNDS, regParam=PENALTY, alpha=CONFIDENCE, implicitPrefs=True, seed=42, userCol="user", itemCol="item",
                ratingCol="rating", checkpointInterval=-1).fit(ratings)

    def vectors(factors: DataFrame, ids: DataFrame, key: str, name: str, own: str, last: Column) -> DataFrame:
        return factors.join(ids, factors["id"] == ids[key]).select(name, F.concat(F.col("features").cast("array<double>"), F.array(last)).alias(own))

    tastes = vectors(model.userFactors, customers, "user", "customer_id", "taste", F.lit(POPULARITY))
    shares = popularity(bought).select("stock_code", F.col("traits")[0].alias("share"))
    traits = vectors(model.itemFactors, products.join(shares, "stock_code"), "item", "stock_code", "traits", F.col("share"))
    return tastes, traits


def _best(batches: Iterator[pd.DataFrame], codes: np.ndarray, traits: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best products per customer that are not in ``owned``; ``codes`` are sorted, ties go to the smaller one."""
    step = max(1, _BLOCK // len(codes))
    for batch in batches:
        for start in range(0, len(batch), step):
            part = batch.iloc[start:start + step]
            scores = np.stack(part["taste"].to_numpy()) @ traits.T
            for row, owned in enumerate(part["owned"]):
                at = np.minimum(np.searchsorted(codes, owned.astype(codes.dtype)), len(codes) - 1) if len(owned) else np.empty(0, int)
                scores[row, at[codes[at] == owned]] = -np.inf
            kth = np.partition(scores, max(len(codes) - k, 0), axis=1)[:, max(len(codes) - k, 0)]
            customer, product = np.nonzero((scores >= kth[:, None]) & np.isfinite(scores))
            found = pd.DataFrame({"customer_id": part["customer_id"].to_numpy()[customer], "stock_code": codes[product], "score": scores[customer, product]})
            yield found.sort_values("score", ascending=False, kind="stable").groupby("customer_id").head(k)


def best_unbought(tastes: DataFrame, traits: DataFrame, bought: DataFrame, k: int = 10) -> DataFrame:
    """(customer_id, rank, stock_code, score): the ``k`` products of ``traits`` that suit each customer best and are not in ``bought``.

    Customers stay distributed. The catalogue travels to them, part by part if
    it is large; the driver holds one part at a time.
    """
    owned = bought.groupBy("customer_id").agg(F.collect_set("stock_code").alias("owned"))  # no longer than the catalogue
    customers = cut_lineage(tastes.join(owned, "customer_id"))
    products, total = add_global_rank(traits, [F.col("stock_code")], "position")
    found = customers.sparkSession.createDataFrame([], "customer_id long, stock_code string, score double")
    for start in range(0, total, CATALOGUE_PART):
        part = products.where((F.col("position") > start) & (F.col("position") <= start + CATALOGUE_PART)).toPandas().sort_values("stock_code")
        search = partial(_best, codes=part["stock_code"].to_numpy(str), traits=np.stack(part["traits"].to_numpy()), k=k)
        found = found.unionByName(customers.mapInPandas(search, "customer_id long, stock_code string, score double"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "stock_code")))
    return ranked.where(F.col("rank") <= k).select("customer_id", "rank", "stock_code", "score")


def recommend_products(fact: DataFrame, cutoff: Column, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """Recommendations learned from sales up to ``cutoff``, and their hits beside those of the most popular products.

    The first frame has customer_id, rank, stock_code, score and bought_later
    (whether the customer bought it after ``cutoff``), the second one row per
    method: method, recommended and hits.
    """
    days = cut_lineage(product_days(fact))
    bought = cut_lineage(days.where(F.col("invoice_date") <= cutoff).groupBy("customer_id", "stock_code").agg(F.count(F.lit(1)).alias("days")))
    later = days.where(F.col("invoice_date") > cutoff).select("customer_id", "stock_code", F.lit(True).alias("later")).distinct()

    def judged(found: DataFrame) -> DataFrame:
        return found.join(later, ["customer_id", "stock_code"], "left").select(
            "customer_id", "rank", "stock_code", "score", F.coalesce("later", F.lit(False)).alias("bought_later"))

    if bought.isEmpty():
        learned = popular = judged(bought.select("customer_id", F.lit(1).alias("rank"), "stock_code", F.lit(0.0).alias("score")))
    else:
        learned = cut_lineage(judged(best_unbought(*learn_preferences(bought), bought, k)))
        everyone = bought.select("customer_id").distinct().withColumn("taste", F.array(F.lit(1.0)))
        popular = judged(best_unbought(everyone, popularity(bought), bought, k))
    hits = [frame.agg(F.lit(name).alias("method"), F.count(F.lit(1)).alias("recommended"), F.count_if("bought_later").alias("hits"))
            for name, frame in (("learned", learned), ("most popular", popular))]
    return learned, hits[0].unionByName(hits[1])
