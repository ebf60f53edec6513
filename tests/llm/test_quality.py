"""The quality classifier on invented good and bad texts that it has not seen."""

from __future__ import annotations

import random

from custflow.llm import quality


def invented_rows():
    """Made-up sentences as good text; shouting with symbols as bad text."""
    random.seed(2)
    parts = ["ra", "men", "to", "li", "ska", "ven", "dor", "ul"]

    def word():
        return "".join(random.choices(parts, k=random.randrange(1, 4)))

    for i in range(1500):
        words = [word() for _ in range(random.randrange(20, 200))]
        bad = i % 4 == 0
        yield i, " ".join(w.upper() + "!!#%" for w in words) if bad else " ".join(words) + ".", int(not bad)


def test_held_out_documents_are_told_apart(spark):
    rows = list(invented_rows())
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (5000, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(7, None), (None, 1)], "doc_id long, quality int")
    truth = {i: q for i, _, q in rows}
    report = quality.quality_report(docs, labels).collect()
    assert len(report) == len(rows) + 2 and all(0 <= r["score"] <= 1 for r in report)
    held_out = [r for r in report if r["held_out"] and r["doc_id"] in truth]
    assert len(held_out) > 200
    assert sum(r["predicted"] == truth[r["doc_id"]] for r in held_out) >= 0.98 * len(held_out)
    left = quality.drop_bad_documents(docs, labels)
    assert left.columns == docs.columns
    assert left.count() == sum(r["predicted"] for r in report)


def test_without_labels_every_document_stays(spark):
    docs = spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.drop_bad_documents(docs, labels).count() == 2
