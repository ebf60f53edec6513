"""Near duplicates against all-pairs Jaccard on small, varied texts."""

from __future__ import annotations

import random
import re

import numpy as np

from custflow.llm import near_dedup
from custflow.llm.shingles import WordHasher, run_hashes, shingle_sets


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs: list[tuple[int, str | None]], percent: int) -> dict[int, int]:
    numbers: dict[tuple, int] = {}
    sets = [{numbers.setdefault(s, len(numbers)) for s in shingles(t)} for _, t in docs]
    group = {d: d for d, _ in docs}

    def root(d: int) -> int:
        while group[d] != d:
            d = group[d]
        return d

    for i, (a, _) in enumerate(docs):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                x, y = sorted((root(a), root(docs[j][0])))
                group[y] = x
    return {d: root(d) for d, _ in docs}


def varied_documents() -> list[tuple[int, str | None]]:
    """Invented word salads: edited copies of a few texts that share a passage, short, empty and repeated ones."""
    random.seed(5)
    vocabulary = [f"w{i}" for i in range(500)]
    passage = " ".join(random.choices(vocabulary, k=30))
    texts: list[str | None] = [None, "", "  \n", "one", "ONE", "one two three four", "one two three  four", "É é", "é é"]
    for _ in range(12):
        base = random.choices(vocabulary, k=random.choice([8, 60, 200, 600]))
        for _ in range(15):
            words = list(base)
            for _ in range(random.choice([0, 1, 1, 2, 3, 6])):
                words[random.randrange(len(words))] = random.choice(vocabulary)
            texts.append(" ".join(words).capitalize() + ("\n" + passage if random.random() < 0.3 else ""))
    random.shuffle(texts)
    return list(enumerate(texts, 10))


def test_groups_equal_brute_force(spark):
    docs = varied_documents()
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, row_id int")
    for percent in (85, 80):
        got = near_dedup.near_copy_report(frame, percent).toPandas().set_index("doc_id")
        want = brute_force(docs, percent)
        assert got.component_id.to_dict() == want
        assert got.n_shingles.to_dict() == {d: len(shingles(t)) for d, t in docs}
        assert (got.kept == (got.component_id == got.index)).all()
    assert near_dedup.drop_near_copies(frame, 80).count() == len(set(want.values()))


def family_with_revisions() -> list[tuple[int, str | None]]:
    """Invented word salads: hundreds of edited copies of one page, and pairs that are close to each other but not to the page."""
    random.seed(11)
    vocabulary = [f"w{i}" for i in range(3000)]

    def edited(words: list[str], edits: int) -> list[str]:
        words = list(words)
        for at in random.sample(range(len(words)), edits):
            words[at] = random.choice(vocabulary)
        return words

    page = random.choices(vocabulary, k=600)
    texts = [edited(page, random.choice([1, 3, 6, 9])) for _ in range(300)]
    for _ in range(150):
        revision = edited(page, 7)
        texts += [edited(revision, 4), edited(revision, 5)]
        texts.append(edited(texts[-1], 5))
    random.shuffle(texts)
    return [(i, " ".join(words)) for i, words in enumerate(texts)]


def test_no_link_is_lost_in_a_large_family(spark):
    docs = family_with_revisions()
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = near_dedup.near_copy_report(frame, 85).toPandas().set_index("doc_id")
    assert got.component_id.to_dict() == brute_force(docs, 85)


def test_repeated_rows_and_missing_ids(spark):
    frame = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    assert near_dedup.near_copy_report(frame).where("kept").count() == 2
    assert near_dedup.near_copy_report(frame.limit(0)).count() == 0


def test_hashes_do_not_depend_on_position_or_buffer():
    hasher = WordHasher()
    long_text = " ".join(f"word{i % 1000}" for i in range(200_000))
    words, bounds = hasher(["word7 x", None, long_text, "\t word7\x0b", "y" * 600_000])
    assert np.diff(bounds).tolist() == [2, 0, 200_000, 1, 1]
    assert words[0] == words[2 + 7] == words[2 + 199_007] == words[200_002]
    assert len(np.unique(words[2:200_002])) == 1000
    runs = run_hashes(words[2:200_002], 35)
    assert len(runs) == 200_000 - 34 and runs[0] == runs[1000] and len(np.unique(runs)) == 1000
    assert [len(s) for s in shingle_sets(words, bounds, 5)] == [1, 0, 1000, 1, 1]
