"""The whole corpus pipeline on invented documents with NULLs, copies and extra columns."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
from custflow.llm.packing import END_TOKEN, read_tokenizer, token_ids

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def write_folder(spark, docs: list[tuple], labels: list[tuple]) -> str:
    folder = tempfile.mkdtemp(prefix="custflow-corpus-")
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def made_up_corpus() -> tuple[list[tuple], list[tuple]]:
    """Invented prose of good quality and key-mashing of bad quality, with copies and rows without text."""
    random.seed(8)
    words = [random.choice("bdfglmnprst") + random.choice("aeiou") + random.choice("lmnrst") for _ in range(150)]
    good = [" ".join(random.choices(words, k=120)) for _ in range(120)]
    bad = ["".join(random.choices("!#$%&()*=+0123456789QXZ", k=600)) for _ in range(60)]
    texts = good + bad
    docs = [(i, t, "en", random.choice(["a", "b", None]), len(t), "x") for i, t in enumerate(texts)]
    docs += [(1000 + i, good[i], "en", "a", 1, None) for i in range(20)]  # exact copies
    docs += [(2000 + i, good[i] + " end", "en", "b", 1, "y") for i in range(20, 40)]  # near copies
    docs += [(3000, None, None, None, None, None), (3001, "", None, "a", 0, None)]
    return docs, [(i, int(i < 120), 0) for i in range(180)]


def test_stages_work_on_all_rows(spark):
    docs, labels = made_up_corpus()
    folder = write_folder(spark, docs, labels)
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = kept.columns
        kept = stage(spark, kept, folder)
        assert kept.columns == columns, name
        ids.append(sorted(r["doc_id"] for r in kept.select("doc_id").collect()))
    quality, exact, near, mixed = ids
    assert not set(range(120, 180)) & set(quality) and len(set(range(120)) & set(quality)) > 110
    assert len(exact) <= len(quality) - 18 and len(near) <= len(exact) - 18
    assert set(mixed) <= set(near)
    text = {d[0]: d[1] for d in docs}
    pieces = corpus_pipeline.run(spark, folder).collect()
    ranks = read_tokenizer()
    assert {r["doc_tokens"] for r in pieces if r["doc_id"] == near[0]} <= {len([*token_ids(text[near[0]] or "", ranks), END_TOKEN])}
    assert {r["doc_id"] for r in pieces} == set(mixed)


def test_no_documents(spark):
    _, labels = made_up_corpus()
    assert corpus_pipeline.run(spark, write_folder(spark, [], labels)).count() == 0
