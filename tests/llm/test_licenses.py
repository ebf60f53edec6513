"""Licence scan against a plain Python version, on invented trees and the tables of source files."""

from __future__ import annotations

import re

import pytest

from custflow.llm.licenses import likely_texts, scan_licenses, word_counts


def words(text: str | None) -> list[str]:
    return re.findall("[a-z0-9]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(files: list[tuple], texts: list[tuple]) -> list[tuple]:
    texts = [(name, words(text)) for name, text in texts if words(text)]

    def own(content: str | None) -> set[str]:
        held = words(content)
        spans = [(i, i + len(t), name) for name, t in texts for i in range(len(held) - len(t) + 1) if held[i] == t[0] and held[i:i + len(t)] == t]
        return {name for a, b, name in spans if not any(c <= a and b <= d and d - c > b - a for c, d, _ in spans)}

    found = [own(content) for _, _, content in files]
    folders: dict[str, set[str]] = {}
    for (_, path, _), names in zip(files, found):
        folder, _, name = (path or "").rpartition("/")
        if path is not None and re.fullmatch(r"(?i)(licen[sc]e|copying)(\.txt|\.md)?", name):
            folders.setdefault(folder, set()).update(names)
    rows = []
    for (file_id, path, _), names in zip(files, found):
        source = None
        if not names and path is not None:
            at = path
            while at and source is None:
                at = at.rpartition("/")[0]
                source = at if at in folders else None
            names = folders.get(source, set()) if source is not None else set()
        rows += [(file_id, path, name, source) for name in names or [None]]
    return sorted(rows, key=str)


TEXTS = [
    ("Long-2", "You may run, copy and change this work under version 2 of the Long terms"), ("Long-2", "License-Id: Long-2"),
    ("Long-3", "You may run, copy and change this work under version 3 of the Long terms"), ("Long-3", "License-Id: Long-3"),
    ("Longer-3", "As an addition: you may run, copy and change this work under version 3 of the Long terms over a network"),
    ("Twin-A", "do as you like"), ("Twin-B", "Do as you like!"), ("None", " -- "), ("Echo", "a b a"),
]
LONG_3 = "You may run, copy and change\n# this work UNDER version 3\r\n# of the Long terms"
# Files made up for the test.
FILES = [
    (1, "LICENSE", "no listed licence"), (2, "a/COPYING.txt", LONG_3), (3, "a/b/c/x.py", None), (4, "a/b/licence.MD", "License-Id: Long-2"),
    (5, "a/b/c/y.py", f"# {LONG_3}\ncode"), (6, "z/q.py", "version of the Long terms 2 under this work change and copy, run may You"), (7, None, "x"),
    (8, "a/license_check.py", ""), (9, "n.c", f"As an addition: {LONG_3} over a network"), (10, "m.c", f"As an addition: {LONG_3} over a network. {LONG_3}"),
    (11, "k.c", "do as you like"), (12, "e.c", "a b a b a"), (13, "big/f.c", "word " * 200_000 + LONG_3 + " word" * 1000), (14, "a/bb/w.py", "License-Id: Long-22"),
    (None, "a/b/null.py", "x"), (15, "é/LICENSE", "License-Id: Long-3 License-Id: Long-2"), (15, "é/LICENSE", "License-Id: Long-3 License-Id: Long-2"),
]


def test_equals_brute_force(spark):
    files = spark.createDataFrame([(*f, "x") for f in FILES], "file_id long, path string, content string, license string")
    got = scan_licenses(files, spark.createDataFrame(TEXTS, "name string, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(FILES, TEXTS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_source_files(spark, data_root, folder):
    files = spark.read.parquet(f"{data_root}/{folder}/source_files.parquet").select("file_id", "path", "content")
    texts = spark.read.parquet(f"{data_root}/{folder}/license_texts.parquet")
    want = brute_force([tuple(r) for r in files.collect()], [(r["name"], r["text"]) for r in texts.collect()])
    assert sorted(map(tuple, scan_licenses(files, texts).collect()), key=str) == want


def test_likely_texts_weigh_every_word_of_a_file(spark):
    """The cosine takes whole vectors: how often a word stands in the file counts, not only whether."""
    texts = spark.createDataFrame([(1, " a b a "), (2, " b c ")], "text_id long, words string")
    files = spark.createDataFrame([(1, " b a "), (2, " x a b a x x x x "), (3, " c x b x "), (4, " x ")], "row_id long, words string")
    assert sorted(map(tuple, likely_texts(files, texts).collect())) == [(2, 1), (3, 2)]


def test_words_are_counted_within_each_file(spark, capsys):
    """One row per distinct word, however often it stands in the file, and no shuffle of the words."""
    files = spark.createDataFrame([(1, " a b a "), (2, " b " + "a " * 1000), (3, None)], "row_id long, words string")
    counts = word_counts(files, "row_id")
    assert sorted((r["row_id"], r["tf"]) for r in counts.collect()) == [(1, 1), (1, 2), (2, 1), (2, 1000)]
    counts.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_empty_tables(spark):
    files = spark.createDataFrame(FILES, "file_id long, path string, content string")
    texts = spark.createDataFrame(TEXTS, "name string, text string")
    assert scan_licenses(files.limit(0), texts).count() == 0
    assert scan_licenses(files, texts.limit(0)).where("license is not null").count() == 0
