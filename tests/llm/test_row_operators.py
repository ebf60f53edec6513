"""Exact dedup, mixing and sharding on small invented rows with NULLs, repeats and clashing column names."""

from __future__ import annotations

import hashlib
import tempfile
import zlib
from collections import Counter, defaultdict

import pytest

from custflow.llm import exact_dedup, mixing, sharding

ROWS = [
    (5, "same", "b", "x"), (3, "same", "a", "y"), (9, "same", None, "z"), (9, "same", None, "z"),
    (None, "same", "a", None), (1, "Same", "a", "x"), (2, None, "c", "x"), (4, "", "c", "x"), (6, "é " * 3000, "b", "x"), (7, "one two\tthree", "é", "x"),
]
SCHEMA = "doc_id long, text string, source string, row_id string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS * 1, SCHEMA)


def test_exact_copies(docs):
    for keep, choose in (("largest", max), ("smallest", min)):
        rows = exact_dedup.dedup_report(docs, keep).collect()
        groups = defaultdict(list)
        for doc_id, text, *_ in ROWS:
            groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
        assert len(rows) == len(ROWS)
        for r in rows:
            members = groups[r["text_sha256"]]
            assert r["group_size"] == len(members)
            assert r["keep_id"] == choose(m for m in members if m is not None)
        kept = Counter(r["text_sha256"] for r in rows if r["kept"])
        assert kept == Counter(list(groups))
        left = exact_dedup.drop_exact_copies(docs, keep)
        assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.dedup_report(docs.limit(0)).count() == 0


def expected_targets(sizes: dict) -> dict:
    """Share the total by weight; fix sources at their limit and share again until none is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weights = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    fixed: dict = {}
    while True:
        rest = sum(sizes.values()) - sum(fixed.values())
        open_weight = sum(w for s, w in weights.items() if s not in fixed)
        shares = {s: rest * w / open_weight for s, w in weights.items() if s not in fixed}
        above = {s: 3 * sizes[s] for s, t in shares.items() if t > 3 * sizes[s]}
        if not above:
            return fixed | shares
        fixed |= above


def test_mix_meets_targets(spark, docs):
    many = spark.createDataFrame([(i, "w " * (i % 50), "abcdefg"[min(i % 20, 6)], "r") for i in range(2000)], SCHEMA).union(docs)
    rows = mixing.mix_report(many).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    want = expected_targets(sizes)
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in want)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_report(many.repartition(7)).collect()))
    mixed = mixing.mix_documents(many)
    assert mixed.columns == many.columns
    got = {r["source"]: r["n"] for r in mixed.selectExpr("source", r"regexp_count(text, '\\S+') n").groupBy("source").sum("n").toDF("source", "n").collect()}
    assert all(abs(got.get(s, 0) - want[s]) <= 3000 for s in want)
    assert mixing.mix_report(docs.limit(0)).count() == 0


def test_new_shard_only_takes_rows(spark, docs):
    many = spark.createDataFrame([(i, "t" * (i % 9), "s", "r") for i in range(4000)], SCHEMA)
    rows = sharding.shard_report(many.union(docs)).collect()
    assert all(r["grown_shard"] in (r["shard"], 8) for r in rows)
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r["slot"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert sorted(shards) == list(range(8)) and max(map(len, shards.values())) < 1.25 * min(map(len, shards.values()))
    again = {r["doc_id"]: r["shard"] for r in sharding.shard_report(docs).collect() if r["doc_id"] is not None}
    assert again == {r["doc_id"]: r["shard"] for r in rows if r["doc_id"] in again}
    r = next(r for r in sharding.shard_report(docs).collect() if r["doc_id"] == 6)
    assert (r["size"], r["text_crc32"]) == (len(("é " * 3000).encode()) + 1, zlib.crc32(("é " * 3000).encode()))


def test_heavier_subtree_attracts_rows_without_other_moves(spark):
    ids = spark.range(5000)
    lighter = sharding.EIGHT_SHARDS
    heavier = tuple(s._replace(weight=3.0) if s.shard == 7 else s for s in lighter)
    moved = sharding.add_shard_column(sharding.add_shard_column(ids, "id", lighter, "old"), "id", heavier, "new").where("old <> new").collect()
    assert moved and all(r["new"] >= 4 for r in moved)


def test_written_shards_keep_all_columns(spark):
    docs = spark.createDataFrame([(i if i % 5 else None, f"text {i}", "old") for i in range(200)], "doc_id long, text string, shard string")
    path = f"{tempfile.mkdtemp(prefix='custflow-shards-')}/out"
    name = sharding.write_shards(docs, path)
    back = spark.read.parquet(path)
    assert name == "shard_" and sorted(map(tuple, back.drop(name).collect()), key=str) == sorted(map(tuple, docs.collect()), key=str)
    expected = {r["doc_id"]: r["shard"] for r in sharding.shard_report(docs).collect()}
    assert {r["doc_id"]: r[name] for r in back.collect()} == expected
    assert back.where("doc_id is null").select(name).distinct().count() == 1


def test_runs_merge_over_several_rounds(spark):
    docs = spark.createDataFrame([(i, f"t{i % 7}") for i in range(200)], "doc_id long, text string").repartition(70)
    assert {(r["keep_id"], r["group_size"]) for r in exact_dedup.dedup_report(docs).collect()} == {(i, len(range(i, 200, 7))) for i in range(7)}
