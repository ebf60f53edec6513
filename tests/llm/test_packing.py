"""Packing: token ids against the reference tokenizer, windows against the pieces of every document."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from custflow.llm import packing

TEXTS = ["a b c", "", None, "Two  blanks, a\nline\n\nbreak ", " lead", "<|endoftext|> it's naïve 123 \t x", "word " * 5000,
         "zero\0byte in it", "日本語 текст 😀 ok", "a" + " " * 1_000_000 + "b", "\n" * 1_000_001 + "<|endoftext|>"]


def reference_ids(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_TOKEN]


def test_every_token_lies_in_one_piece(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS + TEXTS[:1])], "doc_id long, text string, piece_id string")
    rows = packing.pack_documents(docs, packing.read_tokenizer()).toPandas()
    for i, text in enumerate(TEXTS + TEXTS[:1]):
        ids = reference_ids(text)
        pieces = rows[rows.doc_id == i].sort_values("start")
        assert pieces.length.sum() == len(ids) == pieces.doc_tokens.iloc[0]
        assert list(pieces.start) == [0, *np.cumsum(pieces.length)[:-1]]
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes())
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= packing.WINDOW


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), packing.read_tokenizer()).count() == 0


def test_tightest_window_is_chosen():
    lengths = np.random.default_rng(3).integers(1, 100, 400).tolist()
    numbers, offsets = packing.best_fit_decreasing(lengths, 100)
    free: list[int] = []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fitting = [f for f in free if f >= lengths[i]]
        if fitting:
            assert free[numbers[i]] == min(fitting)
            assert offsets[i] == 100 - min(fitting)
        else:
            assert numbers[i] == len(free) and offsets[i] == 0
            free.append(100)
        free[numbers[i]] -= lengths[i]
