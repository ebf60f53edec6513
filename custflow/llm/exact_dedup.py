"""Exact deduplication by merging sorted digest runs in a tree.

Every input partition yields a sorted run: one entry per distinct text digest
with the document to keep and the number of copies. Each round merges groups of
eight neighbouring runs, until one run is left. Copies vanish in the first round
that sees two of them, so a text that makes up a third of the corpus reaches any
one task only as one entry per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custflow.llm.rows import read_documents, store_with_row_ids
from custflow.session import cut_lineage

# Runs that one round merges into one.
FAN_IN = 8


def digest_rows(docs: DataFrame, row_id: Column, doc_id: Column, text: Column) -> DataFrame:
    """One stored row per document: row_id, doc_id, text_sha256, n_bytes and check, sorted by digest in each partition."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return cut_lineage(
        docs.select(row_id.alias("row_id"), doc_id.alias("doc_id"), F.sha2(text, 256).alias("text_sha256"),
                    F.octet_length(text).alias("n_bytes"), F.xxhash64(text).alias("check"),
                    F.spark_partition_id().alias("run"))
        .sortWithinPartitions("text_sha256"))


def merge_runs(digests: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per distinct text: its digest, ``keeper`` (doc_id and row_id of the row to keep) and ``copies``.

    Entries merge only if SHA-256, byte length and a second hash all agree.
    ``keep`` names which doc_id stays: "smallest" or "largest"; a NULL doc_id
    stays only if the whole group has none. Rows that repeat the same doc_id
    are told apart by row_id, so exactly one of them stays.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    smallest = keep == "smallest"
    has_id = F.col("doc_id").isNull() if smallest else F.col("doc_id").isNotNull()
    pick = F.min if smallest else F.max
    same_text = ["text_sha256", "n_bytes", "check"]
    runs = digests.select("run", *same_text, F.struct(has_id.alias("rank"), "doc_id", "row_id").alias("keeper"),
                          F.lit(1).cast("long").alias("copies"))
    left = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        left = -(-left // FAN_IN)
        runs = (runs.withColumn("run", F.floor(F.col("run") / FAN_IN))
                .groupBy("run", *same_text).agg(pick("keeper").alias("keeper"), F.sum("copies").alias("copies")))
        if left == 1:
            return runs.drop("run")


def find_copies(digests: DataFrame, keep: str = "smallest") -> DataFrame:
    """Per document of ``digest_rows``: doc_id, keep_id, group_size, kept, text_sha256 and row_id.

    Only texts with several copies are joined back; a single text is its own keeper.
    """
    repeated = merge_runs(digests, keep).where("copies > 1").select(
        F.col("text_sha256").alias("_sha"), F.col("n_bytes").alias("_bytes"), F.col("check").alias("_check"),
        "keeper", "copies")
    joined = digests.join(repeated, (F.col("text_sha256") == F.col("_sha")) & (F.col("n_bytes") == F.col("_bytes"))
                          & (F.col("check") == F.col("_check")), "left")
    single = F.col("copies").isNull()
    return joined.select(
        "doc_id", F.when(single, F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        (single | (F.col("row_id") == F.col("keeper.row_id"))).alias("kept"), "text_sha256", "row_id")


def dedup_report(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Which documents are exact copies of which: one row per row of ``docs``, dropped ones too.

    NULL text counts as empty text, so all such rows form one group. An empty
    table gives an empty report.
    """
    digests = digest_rows(docs, F.monotonically_increasing_id(), F.col("doc_id"), F.col("text"))
    return find_copies(digests, keep).drop("row_id")


def drop_exact_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row left of every distinct text, all columns unchanged."""
    stored = store_with_row_ids(docs)
    digests = digest_rows(stored, F.col("row_id"), F.col("doc.doc_id"), F.col("doc.text"))
    dropped = find_copies(digests, keep).where(~F.col("kept")).select("row_id")
    return stored.join(dropped, "row_id", "left_anti").select("doc.*")


def run_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents; the row with the largest doc_id stays."""
    return dedup_report(read_documents(spark, data_dir), keep="largest")
