"""Near copies by SimHash fingerprints, searched with BK-trees.

1. A fingerprint has one bit per bit of a 64-bit hash: set if more than half
   of the document's shingles have it set. Similar texts differ in few bits.
2. The bits are cut into blocks. Two fingerprints that differ in at most
   ``distance`` bits agree in all blocks but ``distance``; every choice of
   agreeing blocks deals the fingerprints to shards, so no link is lost.
3. Each shard gets a BK-tree (see ``metric_forest``) and is searched with its
   own members. A large shard is cut into pieces; the tree of each piece is sent to
   the tasks that hold the others.
4. A task reports one link per member instead of all pairs, and linked
   fingerprints form components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from custflow.llm.components import connected_components
from custflow.llm.metric_forest import MetricForest, merge_groups
from custflow.llm.pieces import meet_in_pieces, whole_groups
from custflow.llm.rows import read_documents
from custflow.session import cut_lineage

SEED = 42
# Members of a shard that one tree holds; a larger shard is cut into such pieces.
PIECE = 2048
# Shingles hashed before their bits are counted.
_BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash of the text's runs of ``words`` words, repeats included; 0 without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    ends = ends[min(words, len(tokens)) - 1:]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(ends), _BLOCK):
        last = ends[i:i + _BLOCK].tolist()
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[i:i + _BLOCK].tolist(), last)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": found.view(np.int64)})


def block_masks(distance: int, blocks: int) -> list[int]:
    """Masks over the bits of every choice of ``blocks`` - ``distance`` blocks, as signed 64-bit numbers."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """One link for each member that is within ``distance`` of earlier ones, directly or through others."""
    for rows in whole_groups(batches):
        second, value = rows["second"], rows["fingerprint"]
        forest = MetricForest(rows["group"], value.view(np.uint64), ~second)
        two_pieces = np.logical_or.reduceat(second, np.unique(forest.root))
        inner = ~np.repeat(two_pieces, np.unique(forest.root, return_counts=True)[1])
        label = np.arange(len(value))
        for a, b in forest.search(np.flatnonzero(second | inner), distance):
            merge_groups(label, a, b)
        linked = np.flatnonzero(label != np.arange(len(label)))
        yield pa.RecordBatch.from_pydict({"a": value[linked], "b": value[label[linked]]})


def near_fingerprints(distinct: DataFrame, distance: int = 4, blocks: int = 6) -> DataFrame:
    """Links (a, b) that connect all values of ``distinct`` (fingerprint: long) within ``distance`` bits of each other.

    More ``blocks`` give smaller shards but more copies of every fingerprint: 6
    suit up to some billions at distance 4, 8 suit more.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in block_masks(distance, blocks)])
    dealt = distinct.select("fingerprint", F.posexplode(masks).alias("choice", "mask")).select(
        "fingerprint", F.xxhash64("choice", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"))
    return meet_in_pieces(dealt, "key", "fingerprint", PIECE).mapInArrow(partial(_links, distance=distance), "a long, b long")


def fingerprint_groups(docs: DataFrame, words: int = 4, distance: int = 4, blocks: int = 6) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; component_id is the smallest doc_id that links reach. NULL, empty and
    blank texts have fingerprint zero and are linked like all others; a text of
    fewer than ``words`` words is one shingle. Repeated rows each stay; a NULL
    doc_id counts as the largest. An empty table gives no rows; other columns are ignored. A
    task holds the words of one text at a time.
    """
    prints = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                         .mapInArrow(partial(_fingerprints, words=words), "doc_id long, fingerprint long"))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = connected_components(cut_lineage(near_fingerprints(distinct, distance, blocks)))
    placed = distinct.join(roots, distinct["fingerprint"] == roots["a"], "left").select(
        "fingerprint", "first", F.coalesce("b", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    components = placed.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document at a distance of up to 4 bits."""
    return fingerprint_groups(read_documents(spark, data_dir))
