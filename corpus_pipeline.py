"""From raw documents to training sequences: filter, deduplicate, mix and pack.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before it kept and the data folder, and returns a DataFrame; all but
the last return the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from custflow.llm import exact_dedup, mixing, near_dedup, packing, quality
from custflow.llm.rows import read_documents
from custflow.session import cut_lineage


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the folder's labels, rejects."""
    return quality.drop_bad_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose texts share at least 80% of their five-word shingles."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take from each source what its target weight asks for, repeating small sources."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece of a document."""
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of ``data_dir``; each result is stored before the next stage reads it."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
