"""Repeated passages against a count of every window of words."""

from __future__ import annotations

import random
from collections import Counter

from custflow.llm import repeats


def brute_force(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def invented_texts() -> list[str | None]:
    """Made-up word rows with shared passages of 30 to 40 words, loops, copies and odd white space."""
    random.seed(11)
    vocabulary = [f"w{i}" for i in range(300)]
    shared = [random.choices(vocabulary, k=n) for n in (30, 34, 35, 36, 40, 90)]
    texts: list[str | None] = [None, "", " \n\t", "é" * 10, "a b " * 40, " x " * 36]
    for _ in range(60):
        words = random.choices(vocabulary, k=random.randrange(120))
        for _ in range(random.randrange(3)):
            at = random.randrange(len(words) + 1)
            words[at:at] = random.choice(shared)
        texts.append(random.choice([" ", "\n", "  ", "\x0b"]).join(words))
    return texts + texts[10:14]


def test_removed_words_equal_brute_force(spark, monkeypatch):
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, part int")
    for part_bytes in (repeats.PART_BYTES, 3000):
        monkeypatch.setattr(repeats, "PART_BYTES", part_bytes)
        rows = {r["doc_id"]: tuple(r)[1:] for r in repeats.remove_repeats(docs).collect()}
        assert [rows[i] for i in range(len(texts))] == brute_force(texts, 35)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
