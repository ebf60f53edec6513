"""Importance resampling against a plain Python version."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from custflow.llm.resampling import resample_documents, score_documents


def features(text: str | None, longest: int) -> list[list[int]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [[crc32(" ".join(words[i:i + n]).encode()) for i in range(len(words) - n + 1)] for n in range(1, longest + 1)]


def brute_force(docs: list[tuple], target: list[str], percent: int, longest: int, buckets: int) -> dict:
    def count(texts):
        return Counter(f % buckets for t in texts for runs in features(t, longest) for f in runs)

    source, aim = count(t for _, t in docs), count(target)
    s, t = sum(source.values()), sum(aim.values())
    rows = {}
    for i, text in docs:
        runs = features(text, longest)
        gains = [math.floor(1000 * math.log((aim[f % buckets] + 1) * (s + buckets) / ((source[f % buckets] + 1) * (t + buckets))))
                 for n in runs for f in n]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(runs[0]))
    order = sorted((i for i in rows if rows[i][3] >= 20), key=lambda i: (-rows[i][2], i))
    ranks = {i: r for r, i in enumerate(order[:percent * len(order) // 100], 1)}
    return {i: (*row[:3], ranks.get(i)) for i, row in rows.items()}


def varied_texts() -> list[str | None]:
    """Invented word salads with odd separators, letters outside ASCII, repeats and one very long text."""
    random.seed(7)
    words = [f"W{i}" for i in range(300)] + ["É", "straße", "日本語", "a", "A"]
    texts = ["".join(random.choice(words) + random.choice([" ", "\n", ", ", "\x00", "--", "\x7f"]) for _ in range(random.choice([1, 19, 20, 80])))
             for _ in range(300)]
    return texts + [None, "", " .,", "x", " ".join(random.choices(words, k=1_000_000)), texts[0], texts[0]]


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_brute_force(spark, longest):
    docs = list(enumerate(varied_texts()))
    target = [t for _, t in docs[:5]] + ["w1 w2 w3 w1 w2 w3"]
    got = score_documents(spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, rank string"),
                          spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=longest, buckets=500)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == brute_force(docs, target, 30, longest, 500)


def test_draws_whole_documents(spark):
    docs = spark.createDataFrame([(i, f"w{i % 7} " * 30, i) for i in range(100)], "doc_id long, text string, score int")
    drawn = resample_documents(docs, spark.createDataFrame([("w3 " * 10_000,)], "text string"), percent=10)
    assert drawn.columns == docs.columns and drawn.count() == 10
    assert drawn.where("doc_id % 7 = 3").count() >= 8


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a " * 20), (1, "a " * 20), (1, "a " * 20)], "doc_id long, text string")
    none = docs.select("text").limit(0)
    assert sorted(r["rank"] for r in score_documents(docs, none, percent=100).collect()) == [1, 2, 3]
    assert score_documents(docs.limit(0), none).count() == 0
