"""Product sequences before churn against a plain search through every customer's dates."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from custflow.operators.sequences import churn_sequences

PURCHASES = "customer_id long, invoice_date date, stock_code string"


def holds(orders: list[set[str]], sequence: tuple[str, ...]) -> bool:
    at = 0
    for order in orders:
        if at < len(sequence) and sequence[at] in order:
            at += 1
    return at == len(sequence)


def brute_force(customers: dict[int, list[set[str]]], lost: set[int], needed: float) -> dict:
    products = sorted({p for orders in customers.values() for o in orders for p in o})
    found, level = {}, [()]
    while level:
        longer = []
        for sequence in (s + (p,) for s in level for p in products):
            holders = {c for c, orders in customers.items() if holds(orders, sequence)}
            if len(holders & lost) >= needed:
                longer.append(sequence)
                if len(sequence) > 1:
                    found[sequence] = (len(holders & lost), len(holders - lost))
        level = longer
    return found


def test_sequences_equal_brute_force(spark):
    random.seed(8)
    rows, customers = [], defaultdict(list)
    for customer in range(60):
        for day in range(random.randrange(1, 8)):
            order = set(random.choices("ABCDEF", weights=[9, 6, 4, 3, 1, 1], k=random.randrange(1, 4)))
            customers[customer].append(order)
            rows += [(customer, dt.date(2024, 1, 1 + day), random.choice([p, p.lower()])) for p in order for _ in range(2)]
    rows += [(0, None, "A"), (1, dt.date(2024, 1, 1), None)]
    lost = {c for c in customers if c % 3}
    labels = spark.createDataFrame([(c, int(c in lost)) for c in customers], "customer_id long, churn_label int")
    got = churn_sequences(spark.createDataFrame(rows, PURCHASES), labels, min_share=0.2, min_customers=3).collect()
    want = brute_force(customers, lost, 0.2 * len(lost))
    assert max(map(len, want)) >= 3
    assert {tuple(r["products"]): (r["churned"], r["retained"]) for r in got} == want and len(got) == len(want)
    assert all(r["churn_share"] == r["churned"] / (r["churned"] + r["retained"]) for r in got)


def test_no_purchases(spark):
    labels = spark.createDataFrame([], "customer_id long, churn_label int")
    assert churn_sequences(spark.createDataFrame([], PURCHASES), labels).count() == 0
