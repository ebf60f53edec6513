"""Nearest vectors by inner product with vantage-point trees.

Vectors are dealt to shards of bounded size and each shard gets a tree. One
more coordinate per vector turns the largest inner product into the smallest
Euclidean distance, so the triangle inequality tells which half of a tree
cannot hold a nearer vector. A task reads a shard, builds its tree in memory
and lets the queries stream past it; the shards' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custflow.session import cut_lineage

SHARD_ROWS = 16_384
# Queries that one task answers from a shard, and those that it answers at once.
SLICE_ROWS = 262_144
BLOCK_ROWS = 1_024
LEAF_ROWS = 256
# Relative slack on distances, so that rounding never hides a tie.
_SLACK = 1e-9


class VantageTree:
    """Vantage-point tree over the rows of ``vectors``, all of them no longer than ``radius``."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray, radius: float):
        self.ids, self.rows, self.vectors, self.radius = ids, rows, vectors, radius
        self.lift = np.sqrt(np.maximum(radius ** 2 - (vectors ** 2).sum(axis=1), 0))
        self.root = self._build(np.arange(len(ids)), np.random.default_rng(0))

    def _build(self, members: np.ndarray, random: np.random.Generator):
        if len(members) <= LEAF_ROWS:
            return members
        top = members[random.integers(len(members))]
        inner = self.vectors[members] @ self.vectors[top] + self.lift[members] * self.lift[top]
        distance = np.sqrt(np.maximum(2 * self.radius ** 2 - 2 * inner, 0))
        border = np.median(distance)
        near = distance <= border
        if near.all():  # many copies of one vector
            return members
        return top, border, self._build(members[near], random), self._build(members[~near], random)

    def search(self, queries: np.ndarray, own_rows: np.ndarray, k: int, factor: float) -> pd.DataFrame:
        """Columns query (position in ``queries``), vec_id and score of each query's ``k`` best, ties to the smaller vec_id.

        A branch is skipped if ``factor`` times the least distance it can hold
        exceeds the distance of the k-th best so far: 1 is exact, more is faster.
        """
        best = np.full((len(queries), k), -np.inf)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        squares = (queries ** 2).sum(axis=1) + self.radius ** 2

        def reach(q: np.ndarray) -> np.ndarray:
            kth = best[q, 0]
            return np.where(np.isinf(kth), np.inf, np.sqrt(np.maximum(squares[q] - 2 * np.where(np.isinf(kth), 0, kth), 0)))

        def visit(node, q: np.ndarray) -> None:
            if not len(q):
                return
            if isinstance(node, np.ndarray):
                scores = queries[q] @ self.vectors[node].T
                scores[own_rows[q][:, None] == self.rows[node][None, :]] = -np.inf
                both = np.concatenate([best[q], scores], axis=1)
                best[q] = np.sort(np.partition(both, both.shape[1] - k, axis=1)[:, -k:], axis=1)
                floor = best[q, 0] - _SLACK * squares[q]
                at, member = np.nonzero((scores >= floor[:, None]) & np.isfinite(scores))
                found.append((q[at], node[member]))
                return
            top, border, near, far = node
            distance = np.sqrt(np.maximum(squares[q] - 2 * (queries[q] @ self.vectors[top]), 0))
            within = distance <= border
            visit(near, q[within])
            visit(far, q[~within])
            least = np.abs(distance - border) * factor
            open_still = least <= reach(q) + _SLACK * np.sqrt(squares[q])
            visit(far, q[within & open_still])
            visit(near, q[~within & open_still])

        visit(self.root, np.arange(len(queries)))
        q, member = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))
        # Scored again pair by pair: equal vectors then have equal scores to the last bit.
        score = np.concatenate([(queries[q[i:i + 100_000]] * self.vectors[member[i:i + 100_000]]).sum(axis=1)
                                for i in range(0, len(q), 100_000)] or [np.empty(0)])
        hits = pd.DataFrame({"query": q, "vec_id": self.ids[member], "score": score})
        hits = hits.sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
        return hits[hits.groupby("query").cumcount() < k]


def _search_shards(batches: Iterator[pd.DataFrame], radius: float, k: int, factor: float) -> Iterator[pd.DataFrame]:
    """Answers to the rows with ``asks``, which follow the vectors of their shard."""
    current, members, tree = None, [], None
    for batch in batches:
        for key, rows in batch.groupby(["width", "shard", "slice"], sort=False):
            if key != current:
                current, members, tree = key, [], None
            asks = rows["asks"].to_numpy(bool)
            if not asks.all():
                members.append(rows[~asks])
            if not asks.any() or not (members or tree):
                continue
            if tree is None:
                shard, members = pd.concat(members), []
                tree = VantageTree(shard["vec_id"].to_numpy(), shard["row_id"].to_numpy(), np.stack(shard["vector"]), radius)
            asked = rows[asks]
            for start in range(0, len(asked), BLOCK_ROWS):
                block = asked.iloc[start:start + BLOCK_ROWS]
                hits = tree.search(np.stack(block["vector"]), block["row_id"].to_numpy(), k, factor)
                own = block.iloc[hits["query"].to_numpy()]
                yield pd.DataFrame({"query_row": own["row_id"].to_numpy(), "query_id": own["vec_id"].to_numpy(),
                                    "vec_id": hits["vec_id"].to_numpy(), "score": hits["score"].to_numpy()})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, factor: float = 1.0) -> DataFrame:
    """Each query's ``k`` other rows with the largest inner product: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` says which rows are
    queries. Rows whose id is NULL or whose vector is NULL, empty, zero or
    holds NULL or non-finite numbers take no part. Vectors are compared with
    those of their own length. Every row is indexed; with ``factor`` 1 the
    result is exact. A larger factor skips more branches; 1.5 still finds over
    90% of the nearest among clustered vectors.
    """
    usable = vectors.select(F.monotonically_increasing_id().alias("row_id"), F.col("vec_id").cast("long").alias("vec_id"),
                            F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query")).where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    usable = cut_lineage(usable.withColumn("width", F.size("vector")))
    stats = usable.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.col("is_query").cast("long")), F.lit(0)).alias("queries"),
                       F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("square")).first()
    shards, slices = -(-stats["n"] // SHARD_ROWS) or 1, -(-stats["queries"] // SLICE_ROWS) or 1

    def dealt(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64("row_id", F.lit(name)), F.lit(n)).cast("int").alias(name)

    def each(name: str, n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    columns = ["width", "row_id", "vec_id", "vector"]
    members = usable.select(*columns, F.lit(False).alias("asks"), dealt("shard", shards), each("slice", slices))
    asked = usable.where("is_query").select(*columns, F.lit(True).alias("asks"), dealt("slice", slices), each("shard", shards))
    tasks = members.unionByName(asked).repartition(shards * slices, "width", "shard", "slice").sortWithinPartitions("width", "shard", "slice", "asks")
    hits = tasks.mapInPandas(partial(_search_shards, radius=float(stats["square"] or 0) ** 0.5, k=k, factor=factor),
                             "query_row long, query_id long, vec_id long, score double")
    in_order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
