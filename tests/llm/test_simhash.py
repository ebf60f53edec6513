"""SimHash fingerprints and groups against plain all-pairs versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from custflow.llm import pieces, simhash
from custflow.llm.metric_forest import MetricForest


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def all_pairs(values: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest key that each key reaches over links of at most ``distance`` bits."""
    group = {k: k for k in values}

    def root(k: int) -> int:
        while group[k] != k:
            k = group[k]
        return k

    keys = sorted(values)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if ((values[a] ^ values[b]) & ((1 << 64) - 1)).bit_count() <= distance:
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {k: root(k) for k in values}


def varied_documents() -> dict[int, str | None]:
    """Invented word salads: edited copies, short, empty and repeated texts."""
    random.seed(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["Über", "x\x1fy", " "]
    texts: list[str | None] = [None, "", " \x0b\x0c", "one", "ONE", "one two three four", "one two three four five"]
    for _ in range(25):
        base = random.choices(vocabulary, k=random.choice([5, 50, 400]))
        for _ in range(12):
            words = list(base)
            for _ in range(random.choice([0, 1, 2, 4])):
                words[random.randrange(len(words))] = random.choice(vocabulary)
            texts.append(" ".join(words))
    return dict(enumerate(texts + [" ".join(random.choices(vocabulary, k=150_000))], 10))


def test_groups_equal_brute_force(spark):
    docs = varied_documents()
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: r for r in simhash.fingerprint_groups(frame).collect()}
    prints = {i: plain_fingerprint(t) for i, t in docs.items()}
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in got.items()} == all_pairs(prints, 4)


@pytest.mark.parametrize("piece,block", [(2048, 1 << 16), (40, 64)], ids=["whole shards", "cut shards"])
def test_search_loses_no_link(spark, monkeypatch, piece, block):
    """Made-up fingerprints: one large family in which neighbours differ by few bits, and scattered ones."""
    monkeypatch.setattr(simhash, "PIECE", piece)
    monkeypatch.setattr(pieces, "_BLOCK", block)
    random.seed(piece)
    values = {random.getrandbits(64) for _ in range(300)} | {0, (1 << 64) - 1}
    centre = random.getrandbits(64)
    for _ in range(500):
        values.add(centre ^ sum(1 << b for b in random.sample(range(64), random.choice([1, 3, 5, 6]))))
    for v in list(values)[:200]:
        values.add(v ^ sum(1 << b for b in random.sample(range(64), 4)))
        values.add(v ^ sum(1 << b for b in random.sample(range(64), 5)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    group = {v: v for v in signed}

    def root(v: int) -> int:
        while group[v] != v:
            v = group[v]
        return v

    for a, b in links:
        x, y = sorted((root(a), root(b)))
        group[y] = x
    assert {v: root(v) for v in signed} == all_pairs({v: v for v in signed}, 4)
    assert len(links) < 15 * 2 * len(values) * (1 if piece > 100 else 20)


def test_forest_finds_all_neighbours():
    random = np.random.default_rng(1)
    values = random.integers(0, 1 << 12, 600, dtype=np.uint64)
    group = np.sort(random.integers(0, 5, 600))
    forest = MetricForest(group, values, np.ones(600, bool))
    found = {(int(a), int(b)) for x, y in forest.search(np.arange(600), 2) for a, b in zip(x, y)}
    assert found == {(a, b) for a in range(600) for b in range(a) if group[a] == group[b] and int(values[a] ^ values[b]).bit_count() <= 2}


def test_repeated_rows_missing_ids_and_empty_table(spark):
    frame = spark.createDataFrame([(5, "a b"), (5, "a b"), (None, "A  b"), (None, "c")], "doc_id long, text string")
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in simhash.fingerprint_groups(frame).collect()) == [
        ("5", "5"), ("5", "5"), ("None", "5"), ("None", "None")]
    assert simhash.fingerprint_groups(frame.limit(0)).count() == 0
