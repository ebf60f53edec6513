"""Stable shard assignment by weighted hash draws down a tree of regions, racks and shards.

At each level every child draws a number from the document's id and its own
name, scaled by its weight; the smallest draw wins. A draw depends on no other
child, so when a weight changes, documents only move into or out of the
subtrees whose weight changed. A shard added as a subtree of its own therefore
takes documents only into itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custflow.llm.rows import read_documents, running_total
from custflow.session import cut_lineage


class Shard(NamedTuple):
    """One shard and its place in the tree; ``weight`` is its share of documents relative to the others."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


# Two regions of two racks of two shards each.
EIGHT_SHARDS = tuple(Shard(s // 4, s // 2, s) for s in range(8))


def add_shard(shards: Sequence[Shard], weight: float = 1.0) -> tuple[Shard, ...]:
    """``shards`` and one more in a region and rack of its own, so that no document moves between the old ones."""
    return (*shards, Shard(max(s.region for s in shards) + 1, max(s.rack for s in shards) + 1,
                           max(s.shard for s in shards) + 1, weight))


def _draw(key: Column, level: str, child: Column, weight: Column) -> Column:
    """An exponential variate with rate ``weight``, fixed by the key and the child."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(level), child, key), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
    return -F.ln(uniform) / weight


def _descend(key: Column, level: str, parents: dict[int | None, dict[int, float]], parent: Column | None) -> Column:
    """The child with the smallest draw below ``parent``."""
    tree = {p: F.array(*[F.struct(F.lit(c).alias("child"), F.lit(float(w)).alias("weight")) for c, w in sorted(kids.items())])
            for p, kids in parents.items()}
    if parent is None:
        children = tree[None]
    else:
        children = F.element_at(F.create_map(*[x for p, kids in tree.items() for x in (F.lit(p), kids)]), parent)
    draws = F.transform(children, lambda c: F.struct(_draw(key, level, c["child"], c["weight"]).alias("draw"),
                                                     c["child"].alias("child")))
    return F.array_min(draws)["child"]


def add_shard_column(df: DataFrame, key: str, shards: Sequence[Shard], out: str) -> DataFrame:
    """Add ``out``: the shard that the hash tree gives to ``key``."""
    regions: dict[int | None, dict[int, float]] = {None: {}}
    racks: dict[int | None, dict[int, float]] = {}
    leaves: dict[int | None, dict[int, float]] = {}
    for s in shards:
        regions[None][s.region] = regions[None].get(s.region, 0.0) + s.weight
        below = racks.setdefault(s.region, {})
        below[s.rack] = below.get(s.rack, 0.0) + s.weight
        leaves.setdefault(s.rack, {})[s.shard] = s.weight
    return (df.withColumn("_region", _descend(F.col(key), "region", regions, None))
            .withColumn("_rack", _descend(F.col(key), "rack", racks, F.col("_region")))
            .withColumn(out, _descend(F.col(key), "shard", leaves, F.col("_rack")))
            .drop("_region", "_rack"))


def _id_key(doc_id: str) -> Column:
    return F.xxhash64(F.lit("id"), F.col(doc_id).cast("string"))


def shard_report(docs: DataFrame, shards: Sequence[Shard] = EIGHT_SHARDS) -> DataFrame:
    """Shard and position in it for every document, and the shard it would have with one more shard.

    Returns doc_id, size (UTF-8 bytes plus one), text_crc32, law ("key"),
    shard, slot (gapless from 0 in each shard) and grown_shard. Repeated ids
    share a shard, and so do all documents without an id.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Slots follow a hash that also spreads documents without an id over many sorts.
    order = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit("text"), text)).otherwise(_id_key("doc_id"))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       _id_key("doc_id").alias("key"), order.alias("order"))
    placed = add_shard_column(add_shard_column(rows, "key", shards, "shard"), "key", add_shard(shards), "grown_shard")
    slots = running_total(cut_lineage(placed), "shard", "order", ["doc_id", "size", "text_crc32"],
                          F.lit(1).cast("long"), "slot")
    return slots.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: Sequence[Shard] = EIGHT_SHARDS) -> str:
    """Write ``docs`` below ``path``, one folder ``shard=N`` per shard, and return the name of that column.

    It is ``shard``, followed by underscores if ``docs`` has such a column. All
    documents without a doc_id share a shard.
    """
    name = "shard"
    while name in (c.lower() for c in docs.columns):
        name += "_"
    rows = docs.select(F.struct("*").alias("doc"), _id_key("doc_id").alias("key"))
    add_shard_column(rows, "key", shards, name).select("doc.*", name).write.partitionBy(name).parquet(path)
    return name


def run_shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents placed in eight shards."""
    return shard_report(read_documents(spark, data_dir))
