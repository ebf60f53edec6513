"""Mixing document sources to target weights.

Each source gets a budget of words. Its documents are put in a hash-random
order, running totals of their sizes are taken across the cluster, and the
source is cut exactly where its budget ends. A budget above the source's size
repeats the whole source before it is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custflow.llm.rows import WORD, read_documents, running_total, store_with_row_ids
from custflow.session import cut_lineage

# Weights given to the sources in code point order, repeating; NULL is the last source.
WEIGHTS = (1, 2, 3)
# No source is repeated more often than this.
MOST_EPOCHS = 3


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources`` (one row per source: source, source_size).

    Targets share the total size by weight and stop at ``most_epochs`` times
    the source's size; what a stopped source leaves is shared among the others
    by weight. Sources are taken in the order in which they reach their limit:
    ``level`` is the words per unit of weight if all earlier ones have stopped.
    It rises while sources stop and falls afterwards, so its maximum is the
    final level. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limited = sources.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * F.lit(float(most_epochs)))
    everything = Window.partitionBy()
    in_turn = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    return (limited.withColumn("_level", level)
            .withColumn("target", F.least("_limit", F.max("_level").over(everything) * F.col("_weight")))
            .drop("_weight", "_limit", "_level"))


def mix_plan(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add source_size, target and ``taken`` to stored ``rows`` (source, size, order_key, doc_id, ...).

    ``taken`` is the number of words that the mix takes from a document,
    repeats counted. The document on which a budget ends gives only the words
    up to it, so every source meets its target to the word.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most_epochs).withColumnRenamed("source", "_source")
    placed = running_total(rows, "source", "order_key", ["doc_id", "size"], F.col("size"), "_start")
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.floor(budget / F.when(F.col("source_size") > 0, F.col("source_size"))), F.lit(0))
    rest = budget - epochs * F.col("source_size") - F.col("_start")
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("taken", epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest)))
            .drop("_source", "_start"))


def plan_rows(docs: DataFrame, row_id, doc_id, text, source) -> DataFrame:
    """The stored rows that ``mix_plan`` reads: row_id, doc_id, source, size in words and the hash-random order."""
    return cut_lineage(docs.select(
        row_id.alias("row_id"), doc_id.alias("doc_id"), source.cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit("mix"), doc_id, F.xxhash64(text)).alias("order_key")))


def mix_report(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken and source.

    NULL text has size 0, NULL is a source of its own, and the order depends
    only on the documents, so reruns agree. Sources without words take nothing.
    """
    rows = plan_rows(docs, F.monotonically_increasing_id(), F.col("doc_id"), F.col("text"), F.col("source"))
    return mix_plan(rows, weights, most_epochs).select("doc_id", "size", "source_size", "target", "taken", "source")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``docs`` mixed to the target weights, columns unchanged.

    Documents stay whole: each is repeated as often as its ``taken`` words fill
    it, the one on which a budget ends counting as taken if half of it fits.
    Documents without words are left out.
    """
    stored = store_with_row_ids(docs)
    rows = plan_rows(stored, F.col("row_id"), F.col("doc.doc_id"), F.col("doc.text"), F.col("doc.source"))
    copies = (mix_plan(rows, weights, most_epochs).where("size > 0")
              .select("row_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies")).where("copies > 0"))
    return (stored.join(copies, "row_id")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))


def run_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents to the standard source weights takes from each document."""
    return mix_report(read_documents(spark, data_dir))
