"""Product sequences that customers bought, order after order, before they churned."""

from __future__ import annotations

import sys
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custflow.functions.columns import ascii_upper
from custflow.session import cut_lineage, ship_with_tasks, sum_partial_vectors

ship_with_tasks(sys.modules[__name__])

MIN_SHARE = 0.1
MIN_CUSTOMERS = 20


def next_orders(item: np.ndarray, day: np.ndarray, products: int) -> np.ndarray:
    """One customer's purchases as a table: ``[p, s]`` is where a search for product p from their s-th order on goes on.

    That is one past the first such order, or one past the last column but one if there is none.
    """
    days, order = np.unique(day, return_inverse=True)
    never = len(days) + 1
    table = np.full((products, never + 1), never, dtype=np.int32)
    table[item, order] = order + 1
    return np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1]


def count_holders(baskets: DataFrame, products: int, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Retained and churned customers, as two rows, that hold each sequence of the last of ``levels``.

    A level lists its sequences as the position of their beginning in the level
    before and the product that follows. Each task adds up its customers, so
    only the counts are shuffled.
    """
    width = len(levels[-1][0])

    def count(batches):
        held = np.zeros((2, width))
        for batch in batches:
            for lost, item, day in zip(batch["lost"], batch["item"], batch["day"]):
                table = next_orders(item, day, products)
                at = np.zeros(1, dtype=np.int32)
                for beginning, product in levels:
                    at = table[product, at[beginning]]
                held[int(lost)] += at < table.shape[1] - 1
        yield pd.DataFrame({"v": [held.ravel().tolist()]})

    return np.asarray(sum_partial_vectors(baskets.mapInPandas(count, "v array<double>"), 2 * width)).reshape(2, width)


def churn_sequences(fact: DataFrame, labels: DataFrame, min_share: float = MIN_SHARE, min_customers: int = MIN_CUSTOMERS) -> DataFrame:
    """Sequences of two or more products that many churned customers hold, of any length.

    A customer holds a sequence if they bought its products on different dates
    in its order, whatever they bought in between. Listed are sequences held by
    at least ``min_share`` of the churned customers (churn_label 1) and by at
    least ``min_customers`` of them: products, churned, retained, churn_share.

    Sequences grow by one product at a time. A sequence is tried only if it is
    frequent without its first and without its last product, so nothing that is
    listed is missed. The purchases of frequent products are stored once, one
    row per customer, and read for every length; the driver holds the frequent
    sequences, whose number depends on the shares and not on the customers.
    """
    spark = fact.sparkSession
    needed = max(min_customers, labels.where("churn_label = 1").count() * min_share)
    bought = cut_lineage(
        fact.where("invoice_date IS NOT NULL AND stock_code IS NOT NULL")
        .groupBy("customer_id", ascii_upper("stock_code").alias("product")).agg(F.collect_set(F.unix_date("invoice_date")).alias("days"))
        .join(labels.where("churn_label IS NOT NULL").select("customer_id", (F.col("churn_label") == 1).alias("lost")), "customer_id"))
    names = [r["product"] for r in bought.groupBy("product").agg(F.count_if("lost").alias("churned"))
             .where(F.col("churned") >= needed).orderBy("product").collect()]
    items = F.broadcast(spark.createDataFrame(list(enumerate(names)), "item int, product string"))
    purchases = F.flatten(F.collect_list(F.transform("days", lambda d: F.struct("item", d.alias("day")))))
    baskets = cut_lineage(bought.join(items, "product").groupBy("customer_id", "lost").agg(purchases.alias("purchases"))
                          .select("lost", "purchases.item", "purchases.day"))
    listed, found = [(i,) for i in range(len(names))], []
    levels = [(np.zeros(len(names), dtype=int), np.arange(len(names)))]
    while listed:
        endings = defaultdict(list)
        for sequence in listed:
            endings[sequence[:-1]].append(sequence[-1])
        longer = [(i, p) for i, sequence in enumerate(listed) for p in endings[sequence[1:]]]
        if not longer:
            break
        beginning, product = np.array(longer).T
        retained, churned = count_holders(baskets, len(names), [*levels, (beginning, product)])
        frequent = np.flatnonzero(churned >= needed)
        levels.append((beginning[frequent], product[frequent]))
        listed = [(*listed[beginning[i]], int(product[i])) for i in frequent]
        found += [([names[p] for p in sequence], int(churned[i]), int(retained[i]), float(churned[i] / (churned[i] + retained[i])))
                  for sequence, i in zip(listed, frequent)]
    return spark.createDataFrame(found, "products array<string>, churned long, retained long, churn_share double")
