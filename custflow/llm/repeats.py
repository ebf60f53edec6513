"""Removal of passages that occur more than once anywhere in a corpus.

1. Each document is cut into fixed blocks without overlap; their hashes are the
   index. Every rolling window of a block's length probes it. A repeat of the
   full length always covers a whole block, so no repeat is missed.
2. Around the hits, every window of the full length is looked up across the
   corpus. Runs of repeated windows are the maximal repeats.

Documents are dealt to parts and hashes to buckets, both of bounded size. With n
of each, direct messages would be n * n. Instead parts form teams and buckets
form lanes, about sqrt(n) in each: a part sends every lane its distinct hashes
as one sorted, packed array, the team merges them and sends them on to the
lane's buckets, and the answers go back the same way. A passage that fills a
third of the corpus thus arrives once per team. The texts are shuffled once.
"""

from __future__ import annotations

from itertools import compress
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custflow.llm.rows import read_documents
from custflow.llm.shingles import WordHasher, mix, run_hashes

WINDOW_WORDS = 35
# Bytes of text in a part, and as many parts as buckets.
PART_BYTES = 16 << 20

_MESSAGE = "team int, lane int, part int, hashes binary, twice binary, blocks binary"
_MERGED = "bucket int, team int, lane int, hashes binary, twice binary, blocks binary"
_FOUND = "team int, lane int, bucket int, hashes binary"
_REPLY = "part int, lane int, hashes binary"


def pack(values: np.ndarray) -> bytes:
    """Sorted unsigned integers as differences, all lowest bytes first, then the next: mostly zeros that compress away."""
    return np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes() if len(values) else b""


def unpack(data: bytes | None) -> np.ndarray:
    planes = np.frombuffer(data or b"", np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _joined(packed: pd.Series) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *map(unpack, packed)])


class _Exchange:
    """Finds the hashes that occur more than once in all parts and, where blocks are sent, match a block.

    The block index only has to find candidates, so 32 bits within a bucket do;
    whole windows (``exact``) are compared by all 64 bits.
    """

    def __init__(self, parts: int, exact: bool):
        self.side = isqrt(parts - 1) + 1  # parts in a team and buckets in a lane
        self.buckets, self.exact = self.side ** 2, exact

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers that sort by bucket first."""
        if self.exact:
            return hashes
        low = np.uint64(32)
        return ((hashes >> low) * np.uint64(self.buckets) >> low << low) | (hashes & np.uint64(0xFFFFFFFF))

    def _split(self, keys: np.ndarray, first_buckets: range) -> list[bytes]:
        """Sorted keys, packed for each run of buckets that starts at one of ``first_buckets``."""
        edges = [(-(-(b << 32) // self.buckets) if self.exact else b) << 32 for b in first_buckets[1:]]
        return [pack(part) for part in np.split(keys, np.searchsorted(keys, np.array(edges, np.uint64)))]

    def _addressed(self, first_buckets: range, distinct: np.ndarray, twice: np.ndarray, blocks: np.ndarray | None) -> dict[str, list]:
        return {"hashes": self._split(distinct, first_buckets), "twice": self._split(twice, first_buckets),
                "blocks": [None] * self.side if blocks is None else self._split(blocks, first_buckets)}

    def messages(self, part: int, keys: np.ndarray, blocks: np.ndarray | None = None) -> pd.DataFrame:
        """One row per lane: the part's distinct keys, those it has more than once, and its blocks."""
        distinct, counts = np.unique(keys, return_counts=True)
        sent = self._addressed(range(0, self.buckets, self.side), distinct, distinct[counts > 1], None if blocks is None else np.unique(blocks))
        return pd.DataFrame({"team": part // self.side, "lane": range(self.side), "part": part, **sent})

    @staticmethod
    def _merged(messages: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        distinct, counts = np.unique(_joined(messages["hashes"]), return_counts=True)
        twice = np.union1d(distinct[counts > 1], _joined(messages["twice"]))
        return distinct, twice, np.unique(_joined(messages["blocks"])) if messages["blocks"].notna().any() else None

    def _pass_on(self, messages: pd.DataFrame) -> pd.DataFrame:
        """A team's messages to a lane as one row for each of its buckets."""
        team, lane = int(messages["team"].iloc[0]), int(messages["lane"].iloc[0])
        buckets = range(lane * self.side, (lane + 1) * self.side)
        return pd.DataFrame({"bucket": buckets, "team": team, "lane": lane, **self._addressed(buckets, *self._merged(messages))})

    @staticmethod
    def _answers(messages: pd.DataFrame, found: np.ndarray, address: list[str]) -> pd.DataFrame:
        """To each sender those of its keys that are in ``found``."""
        out = messages[address].assign(hashes=[pack(np.intersect1d(unpack(h), found, assume_unique=True)) for h in messages["hashes"]])
        return out[out["hashes"].str.len() > 0]

    def _repeated(self, messages: pd.DataFrame) -> pd.DataFrame:
        _, twice, blocks = self._merged(messages)
        return self._answers(messages, twice if blocks is None else np.intersect1d(twice, blocks), ["team", "lane", "bucket"])

    def repeated(self, messages: DataFrame) -> DataFrame:
        """The replies to all parts."""
        found = (messages.groupBy("team", "lane").applyInPandas(lambda rows: self._pass_on(rows), _MERGED)
                 .groupBy("bucket").applyInPandas(lambda rows: self._repeated(rows), _FOUND))
        return messages.groupBy("team", "lane").cogroup(found.groupBy("team", "lane")).applyInPandas(
            lambda rows, replies: self._answers(rows, _joined(replies.sort_values("bucket")["hashes"]), ["part", "lane"]), _REPLY)


def _received(replies: pd.DataFrame) -> np.ndarray:
    """The sorted keys in the replies of all lanes."""
    return _joined(replies.sort_values("lane")["hashes"])


def _contains(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which ``values`` are among the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(values), bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


class _Part:
    """The windows of a part's documents, in one row of words; ``left`` is the number of words up to the document's end."""

    def __init__(self, texts: pd.Series, window: int):
        self.window, self.block = window, (window + 1) // 2
        words, self.bounds = WordHasher()(texts)
        lengths = np.diff(self.bounds)
        position = np.arange(len(words))
        self.left = np.repeat(self.bounds[1:], lengths) - position
        self.at = position - np.repeat(self.bounds[:-1], lengths)
        self.blocks = run_hashes(words, self.block)
        self.inside = self.left[:len(self.blocks)] >= self.block

    def full_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window of the full length, made of the two blocks that overlap in it."""
        shift = self.window - self.block
        starts = np.flatnonzero(self.left >= self.window)
        return starts, mix(self.blocks[starts] * np.uint64(0xD6E8FEB86659FD93) + self.blocks[starts + shift])


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the words of passages that occur elsewhere.

    A word goes if some ``window`` consecutive words around it also start at any
    other place, in the same document or another; all copies go. Returns
    doc_id, n_words, n_removed and kept_text, the other words joined by one
    blank. NULL text has no words. Repeated rows are repeats of each other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    coarse, exact = _Exchange(parts, exact=False), _Exchange(parts, exact=True)
    # Ids travel as text: pandas would turn a column of numbers with gaps into floating point.
    dealt = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("part")).repartition(parts, "part")

    def probe(group: pd.DataFrame) -> pd.DataFrame:
        own = _Part(group["text"], window)
        keys = coarse.keys(own.blocks)
        indexed = own.inside & (own.at[:len(keys)] % own.block == 0)
        return coarse.messages(group["part"].iloc[0], keys[own.inside], keys[indexed])

    def extend(group: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        own = _Part(group["text"], window)
        hits = _contains(_received(replies), coarse.keys(own.blocks)) & own.inside
        before = np.concatenate([[0], np.cumsum(hits)])
        starts, hashes = own.full_windows()
        near_hit = before[starts + window - own.block + 1] > before[starts]
        return exact.messages(group["part"].iloc[0], hashes[near_hit])

    def cut(group: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        own = _Part(group["text"], window)
        starts, hashes = own.full_windows()
        starts = starts[_contains(_received(replies), hashes)]
        change = np.zeros(len(own.left) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + window, -1)
        kept = np.cumsum(change[:-1]) == 0
        texts, removed = [], []
        for text, start, end in zip(group["text"], own.bounds[:-1].tolist(), own.bounds[1:].tolist()):
            words = text.encode().split() if text else []
            texts.append(b" ".join(compress(words, kept[start:end].tolist())).decode())
            removed.append(end - start - int(kept[start:end].sum()))
        return pd.DataFrame({"doc_id": group["doc_id"], "n_words": np.diff(own.bounds), "n_removed": removed, "kept_text": texts})

    blocks = coarse.repeated(dealt.groupBy("part").applyInPandas(probe, _MESSAGE))
    windows = exact.repeated(dealt.groupBy("part").cogroup(blocks.groupBy("part")).applyInPandas(extend, _MESSAGE))
    result = dealt.groupBy("part").cogroup(windows.groupBy("part")).applyInPandas(
        cut, "doc_id string, n_words long, n_removed long, kept_text string")
    return result.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of 35 words or more that occur twice; the kept text as its SHA-256."""
    return remove_repeats(read_documents(spark, data_dir)).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
