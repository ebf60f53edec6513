"""Near-duplicate documents from bottom-k sketches of one hash function.

1. A document is its set of five-word shingles. One hash function orders them;
   its range is cut into strata, and the smallest values of each stratum are
   the document's sketch. Equal sets become one node.
2. Inverted lists of the retained values bring together documents that agree in
   a whole stratum. A long list links its members to the one that shares most
   lists, so a group of near copies costs as many pairs as it has members.
3. The share of equal strata estimates the similarity and drops chance hits.
4. The full shingle sets confirm every remaining pair, and linked documents
   form groups.
5. Lists that still hold several groups are searched once more, exactly. With
   all shingles in one order, rare ones first, two similar sets share one near
   their start. In a family of edited copies those are the edits, so only
   documents with edits in common are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custflow.llm.components import connected_components
from custflow.llm.pieces import meet_in_pieces, whole_groups
from custflow.llm.rows import read_documents, store_bucketed_by_row_id
from custflow.llm.shingles import WordHasher, mix, shingle_sets
from custflow.session import cut_lineage

SHINGLE_WORDS = 5
# A pair at similarity 0.85 agrees in one stratum with probability 0.44 and in none of 32 with 1e-8.
STRATA, KEPT_PER_STRATUM = 32, 5
# Lists up to this length give all their pairs; longer ones a star.
SHORT_LIST = 24
# Pairs that agree in a smaller share of strata are far below any similarity of interest.
LEAST_AGREEMENT = 0.08
# Members compared with one centre in one task.
CHUNK = 2_000
# Shingles are counted by the top bits of their hash. The counts only order them: coarse ones cost time, never a link.
COUNT_BITS = 18
# Entries of a list that one task takes at a time; longer lists are compared piece by piece.
PIECE = 8192
# Pairs of one list that are tested at once.
PAIR_BLOCK = 1 << 20

_EDGES = (np.arange(1, STRATA, dtype=np.uint64) << np.uint64(64 - STRATA.bit_length() + 1))
_FACTORS = mix(np.arange(1, KEPT_PER_STRATUM + 1, dtype=np.uint64)) | np.uint64(1)
_STRATUM_SEEDS = mix(np.arange(101, 101 + STRATA, dtype=np.uint64))


def sketch(values: np.ndarray) -> np.ndarray:
    """One number per stratum that stands for its smallest retained values; 0 for an empty stratum."""
    edges = np.concatenate([[0], np.searchsorted(values, _EDGES), [len(values)]])
    at = edges[:-1, None] + np.arange(KEPT_PER_STRATUM)
    kept = np.where(at < edges[1:, None], values[np.minimum(at, len(values) - 1)], np.uint64(0))
    return np.where(edges[1:] > edges[:-1], mix((kept * _FACTORS).sum(axis=1, dtype=np.uint64) + _STRATUM_SEEDS), np.uint64(0))


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = WordHasher(lower=True)
    for batch in batches:
        rows = []
        for values in shingle_sets(*hasher(batch["text"]), SHINGLE_WORDS):
            if len(values):
                rows.append((len(values), values.sum(dtype=np.uint64).view(np.int64), mix(values).sum(dtype=np.uint64).view(np.int64),
                             sketch(values).view(np.int64)))
            else:
                rows.append((0, 0, 0, np.zeros(STRATA, np.int64)))
        out = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "strata"])
        yield pd.concat([batch[["row_id", "doc_id"]].reset_index(drop=True), out], axis=1)


def inverted_lists(nodes: DataFrame) -> DataFrame:
    """Entries (value, node, length) of all lists with several of ``nodes`` (node, strata)."""
    entries = nodes.select("node", F.explode("strata").alias("value")).where("value <> 0")
    lists = entries.groupBy("value").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    return cut_lineage(entries.join(lists, "value"))


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Distinct pairs (node, centre) of the ``inverted_lists`` that may be near copies."""
    weights = shared.groupBy("node").agg(F.sum("length").alias("weight"))
    centres = (shared.where(F.col("length") > SHORT_LIST).join(weights, "node").groupBy("value")
               .agg(F.max(F.struct("weight", "node"))["node"].alias("centre")))
    stars = shared.join(centres, "value").select("node", "centre")
    short = shared.where(F.col("length") <= SHORT_LIST)
    members = short.groupBy("value").agg(F.array_sort(F.collect_list("node")).alias("members"))  # SHORT_LIST at most
    pairs = (members.select("members", F.posexplode("members").alias("at", "centre"))
             .select("centre", F.explode(F.slice("members", F.col("at") + 2, F.lit(SHORT_LIST))).alias("node")))
    return stars.unionByName(pairs).where("node <> centre").select(
        F.greatest("node", "centre").alias("x"), F.least("node", "centre").alias("y"), "node", "centre").dropDuplicates(["x", "y"]).select("node", "centre")


def _confirm(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Links from texts sorted so that every centre comes before its members."""
    hasher = WordHasher(lower=True)
    centre, reference = None, np.empty(0, np.uint64)
    for batch in batches:
        links = []
        for row_id, to, values in zip(batch["row_id"], batch["centre"], shingle_sets(*hasher(batch["text"]), SHINGLE_WORDS)):
            if row_id == to:
                centre, reference = to, values
                continue
            assert to == centre, "a member came without its centre"
            both = len(np.intersect1d(reference, values, assume_unique=True))
            if 100 * both >= percent * (len(reference) + len(values) - both):
                links.append((row_id, to))
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def confirm_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach ``percent`` similarity, as edges (a, b).

    ``texts`` (row_id, text) is shuffled once: each text goes to the centres it
    is compared with. Members of a popular centre are split into chunks, each
    with a copy of the centre.
    """
    chunks = pairs.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("chunks"))
    members = pairs.join(chunks, "centre").select(F.col("node").alias("row_id"), "centre",
                                                  F.pmod(F.xxhash64("node"), F.col("chunks")).alias("chunk"))
    own = chunks.select(F.col("centre").alias("row_id"), "centre", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"))
    sent = texts.join(members.unionByName(own), "row_id").select("centre", "chunk", "row_id", "text")
    return (sent.repartition("centre", "chunk").sortWithinPartitions("centre", "chunk", F.col("row_id") != F.col("centre"))
            .mapInPandas(partial(_confirm, percent=percent), "a long, b long"))


def _count_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = WordHasher(lower=True)
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        for values in shingle_sets(*hasher(batch["text"]), SHINGLE_WORDS):
            np.add.at(counts, values >> np.uint64(64 - COUNT_BITS), 1)
    slots = np.flatnonzero(counts)
    yield pd.DataFrame({"slot": slots, "n": counts[slots]})


def _rarest(batches: Iterator[pd.DataFrame], counts: np.ndarray, percent: int) -> Iterator[pd.DataFrame]:
    """The start of every set in the common order, as long as a set of any size can need it."""
    hasher = WordHasher(lower=True)
    for batch in batches:
        sizes, starts = [], []
        for values in shingle_sets(*hasher(batch["text"]), SHINGLE_WORDS):
            order = np.lexsort((values, counts[values >> np.uint64(64 - COUNT_BITS)]))
            sizes.append(len(values))
            starts.append(values[order[:(100 - percent) * len(values) // 100 + 1]].view(np.int64))
        yield pd.DataFrame({"node": batch["row_id"], "root": batch["root"], "size": sizes, "starts": starts})


def _pairs_of_list(node: np.ndarray, root: np.ndarray, size: np.ndarray, at: np.ndarray, second: np.ndarray, percent: int) -> Iterator[pd.DataFrame]:
    """Pairs (node, centre) from different groups whose sets can reach ``percent``; columns are sorted by set size."""
    groups, members = np.unique(root, return_counts=True)
    largest = root == groups[members.argmax()]
    two_pieces = second.any()
    left = (100 + percent) * (size - at)  # the overlap is at most what follows the first shared shingle
    outer = np.flatnonzero(~largest)
    step = min(256, max(1, PAIR_BLOCK // len(node)))
    for i in range(0, len(outer), step):
        x = outer[i:i + step, None]
        # Sets of less similar sizes cannot reach it.
        near = slice(np.searchsorted(size, percent * size[x[0, 0]] / 100), np.searchsorted(size, 100 * size[x[-1, 0]] / percent, side="right"))
        needed = percent * (size[x] + size[near])
        fits = (root[x] != root[near]) & (left[x] >= needed) & (left[near] >= needed) & (largest[near] | (node[x] > node[near]))
        if two_pieces:
            fits &= second[x] != second[near]
        a, b = np.nonzero(fits)
        if len(a):
            yield pd.DataFrame({"node": node[near][b], "centre": node[x[a, 0]]})


def _crossing_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for rows in whole_groups(batches):
        order = np.lexsort((rows["size"], rows["group"]))
        group, *columns = [rows[c][order] for c in ("group", "node", "root", "size", "at", "second")]
        edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
        pairs = [p for start, end in zip(edges[:-1], edges[1:]) for p in _pairs_of_list(*[c[start:end] for c in columns], percent)]
        if pairs:
            yield pa.RecordBatch.from_pandas(pd.concat(pairs).drop_duplicates(), preserve_index=False)


def remaining_pairs(shared: DataFrame, roots: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (node, centre) from lists with several groups that can reach ``percent`` and lie in different groups.

    ``roots`` (a, b) names the group of each linked node. No pair of such lists
    that reaches ``percent`` is left out: if two sets have k shingles in common,
    the first of them in any common order has k - 1 others behind it in both.
    """
    placed = shared.join(roots, shared["node"] == roots["a"], "left").select("value", "node", F.coalesce("b", "node").alias("root"))
    several = placed.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("value")
    unsettled = placed.join(several, "value").select(F.col("node").alias("row_id"), "root").distinct()
    sets = cut_lineage(texts.join(unsettled, "row_id"))
    counted = sets.select("text").mapInPandas(_count_shingles, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[counted["slot"].to_numpy(np.int64)] = counted["n"]
    starts = cut_lineage(sets.mapInPandas(partial(_rarest, counts=counts, percent=percent), "node long, root long, size long, starts array<long>"))
    entries = starts.select("node", "root", "size", F.posexplode("starts").alias("at", "value"))
    return (meet_in_pieces(entries, "value", "node", PIECE, differ="root")
            .mapInArrow(partial(_crossing_pairs, percent=percent), "node long, centre long").distinct())


def find_near_copies(stored: DataFrame, percent: int) -> DataFrame:
    """Per row of ``stored`` (row_id, doc): row_id, doc_id, n_shingles, component_id and kept."""
    texts = stored.select("row_id", F.col("doc.doc_id").cast("long").alias("doc_id"), F.col("doc.text").cast("string").alias("text"))
    # Ids travel as text: pandas would turn a column of numbers with gaps into floating point.
    sketches = cut_lineage(texts.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        _sketches, "row_id long, doc_id string, n_shingles long, set_a long, set_b long, strata array<long>")
        .withColumn("doc_id", F.col("doc_id").cast("long")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))
    nodes = cut_lineage(sketches.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(
        F.min("row_id").alias("node"), first.alias("keeper"), F.count(F.lit(1)).alias("copies"), F.first("strata").alias("strata")))
    shared = inverted_lists(nodes.select("node", "strata"))
    pairs = candidate_pairs(shared)
    strata = nodes.select("node", "strata")
    agreeing = F.aggregate(F.zip_with("strata", "others", lambda x, y: ((x == y) & (x != 0)).cast("int")), F.lit(0), lambda a, x: a + x)
    filled = F.aggregate(F.zip_with("strata", "others", lambda x, y: ((x != 0) | (y != 0)).cast("int")), F.lit(0), lambda a, x: a + x)
    likely = cut_lineage(pairs.join(strata, "node").join(strata.select(F.col("node").alias("centre"), F.col("strata").alias("others")), "centre")
                         .where(agreeing >= F.lit(LEAST_AGREEMENT) * filled).select("node", "centre"))
    texts = texts.select("row_id", "text")
    links = cut_lineage(confirm_pairs(likely, texts, percent))
    remaining = cut_lineage(remaining_pairs(shared, connected_components(links), texts, percent))
    roots = connected_components(links.unionByName(confirm_pairs(remaining, texts, percent)))
    placed = nodes.join(roots, nodes["node"] == roots["a"], "left").withColumn("root", F.coalesce("b", "node"))
    groups = placed.groupBy("root").agg(F.min("keeper").alias("group_keeper"), F.sum("copies").alias("members")).where("members > 1")
    sets = placed.join(groups, "root").select(*[F.col(c).alias(f"_{c}") for c in ("n_shingles", "set_a", "set_b")], "group_keeper")
    joined = sketches.join(sets, (F.col("set_a") == F.col("_set_a")) & (F.col("set_b") == F.col("_set_b"))
                           & (F.col("n_shingles") == F.col("_n_shingles")), "left")
    alone = F.col("group_keeper").isNull()
    return joined.select("row_id", "doc_id", "n_shingles",
                         F.when(alone, F.col("doc_id")).otherwise(F.col("group_keeper.doc_id")).alias("component_id"),
                         (alone | (F.col("row_id") == F.col("group_keeper.row_id"))).alias("kept"))


def near_copy_report(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent``: one row per document.

    Returns doc_id, n_shingles, component_id (smallest doc_id of the group) and
    kept. Documents without words are linked with nothing. Of repeated rows
    with one doc_id a single one is kept; a NULL doc_id is kept last.
    """
    return find_near_copies(store_bucketed_by_row_id(docs), percent).drop("row_id")


def drop_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document left of each group of near copies, all columns unchanged."""
    stored = store_bucketed_by_row_id(docs)
    dropped = find_near_copies(stored, percent).where(~F.col("kept")).select("row_id")
    return stored.join(dropped, "row_id", "left_anti").select("doc.*")


def run_near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents at a similarity of 0.85 or more."""
    return near_copy_report(read_documents(spark, data_dir), percent=85)
