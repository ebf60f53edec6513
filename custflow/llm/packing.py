"""Packing of tokenised documents into fixed training windows by best-fit decreasing.

A document longer than a window is first cut into full windows; only its rest,
shorter than a window, has to be placed. Rests are dealt evenly into groups of
bounded size and packed group by group, longest first, each into the open
window that it fills best. Texts are tokenised once: where a document is cut
does not depend on the packing, so packing moves lengths, not tokens.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custflow.llm.rows import read_documents
from custflow.session import cut_lineage

WINDOW = 2048
# Appended to every document.
END_TOKEN = 1
# Rests packed together in one task.
GROUP_ROWS = 100_000

# The vocabulary's only special token. Its name in a text stands for the token, as the tokenizers library reads it.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# How byte-level BPE cuts a text into words before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# White space as the pattern understands it, in runs so long that its look-ahead would run out of stack.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


@lru_cache(maxsize=1)
def byte_level_encodings(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The vocabulary of a rank file, once for texts and once for single words of any length; one pair per worker process."""
    lines = (line.split() for line in ranks.splitlines() if line)
    tokens = {base64.b64decode(token): int(rank) for token, rank in lines}
    return (tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, special_tokens=SPECIAL_TOKENS, mergeable_ranks=tokens),
            tiktoken.Encoding("byte-level-word", pat_str=r"(?s:.+)", special_tokens={}, mergeable_ranks=tokens))


def token_ids(text: str, ranks: bytes) -> list[int]:
    """The tokens of ``text``. Very long runs of white space are cut out as the words that the pattern makes of them."""
    texts, words = byte_level_encodings(ranks)
    ids, at = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end()
        if end < len(text) and not text.startswith(tuple(SPECIAL_TOKENS), end):
            end -= 1  # the last blank belongs to what follows
        ids += texts.encode(text[at:run.start()], allowed_special="all") + words.encode(text[run.start():end])
        at = end
    return ids + texts.encode(text[at:], allowed_special="all")


def _pieces(batches: Iterator[pd.DataFrame], ranks: bytes, window: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = np.array([*token_ids(text or "", ranks), END_TOKEN], "<u4")
            n = len(ids)
            rows += [(doc_id, at, min(window, n - at), zlib.crc32(ids[at:at + window]), n) for at in range(0, n, window)]
        yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def best_fit_decreasing(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Window number and offset of every length, packed longest first into the tightest open window.

    A segment tree has one leaf for each remaining capacity; a node counts the
    open windows below it, so the smallest sufficient capacity is found by one
    walk up and down.
    """
    size = 1 << window.bit_length()
    tree = [0] * (2 * size)
    open_windows: list[list[int]] = [[] for _ in range(size)]
    numbers, offsets = [0] * len(lengths), [0] * len(lengths)
    opened = 0

    def count(capacity: int, change: int) -> None:
        node = capacity + size
        while node:
            tree[node] += change
            node >>= 1

    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        need = lengths[i]
        node = need + size
        while not tree[node]:
            while node & 1 and node > 1:
                node >>= 1
            if node <= 1:
                break
            node += 1
        if node > 1:
            while node < size:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            capacity = node - size
            number = open_windows[capacity].pop()
            count(capacity, -1)
        else:
            capacity, number = window, opened
            opened += 1
        numbers[i], offsets[i] = number, window - capacity
        if capacity > need:
            open_windows[capacity - need].append(number)
            count(capacity - need, 1)
    return numbers, offsets


def pack_documents(docs: DataFrame, ranks: bytes, window: int = WINDOW) -> DataFrame:
    """Where every token of every document goes: one row per piece.

    Returns doc_id, start (tokens of the document before the piece), length,
    ids_crc32, doc_tokens, sequence_id and offset (position in the sequence).
    NULL text counts as empty; such a document is its end token alone. Repeated
    rows are packed as documents of their own.
    """
    # Ids travel as text: pandas would turn a column of numbers with gaps into floating point.
    pieces = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        partial(_pieces, ranks=ranks, window=window),
        "doc_id string, start long, length long, ids_crc32 long, doc_tokens long")
    pieces = cut_lineage(pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)).withColumn("piece_id", F.monotonically_increasing_id()))

    def pack_group(rests: pd.DataFrame) -> pd.DataFrame:
        rests = rests.sort_values("piece_id", ignore_index=True)
        numbers, offsets = best_fit_decreasing(rests["length"].tolist(), window)
        return pd.DataFrame({"piece_id": rests["piece_id"], "offset": offsets,
                             "number": rests["pack_group"] * 2 ** 32 + pd.Series(numbers, dtype="int64")})

    rests = pieces.where(F.col("length") < window).select("piece_id", "length")
    groups = -(-rests.count() // GROUP_ROWS) or 1
    packed = (rests.withColumn("pack_group", F.pmod(F.xxhash64("piece_id"), F.lit(groups))).groupBy("pack_group")
              .applyInPandas(pack_group, "piece_id long, offset long, number long"))
    # Full windows get odd sequence ids, windows of rests even ones.
    sequence_id: Column = F.coalesce(F.col("number") * 2, F.col("piece_id") * 2 + 1)
    return pieces.join(packed, "piece_id", "left").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", sequence_id.alias("sequence_id"),
        F.coalesce("offset", F.lit(0).cast("long")).alias("offset"))


def read_tokenizer(folder: str | None = None) -> bytes:
    """The rank file of the byte-level BPE vocabulary in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(f"{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", "rb") as f:
        return f.read()


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens, with the tokenizer in TOKENIZER_DIR."""
    return pack_documents(read_documents(spark, data_dir), read_tokenizer())
