"""Quality classifier from compression: a text is good if a dictionary of good text shortens it more.

Two Zstandard dictionaries are built from labelled text, one from good and one
from bad documents. Every text is compressed with both, block by block; the
difference of the sizes, relative to their sum, says which kind of text it
resembles. A small logistic model turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custflow.llm.rows import read_documents
from custflow.session import cut_lineage

# Labelled documents used for training: one half for the dictionaries, one for the calibration.
TRAINING_DOCUMENTS = 6000
# Characters that one training document gives to a dictionary, from a random place in it.
EXCERPT = 3000
DICTIONARY_BYTES = 110_000
# Texts are compressed in blocks of this many bytes, so that the dictionary matters throughout a long text.
BLOCK = 2048
# A document is good from this score on.
GOOD_FROM = 0.3


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary of ``samples``; few or tiny samples are used as they are."""
    samples = [s for s in samples if s]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"\0" * 8


def compressors(good: bytes, bad: bytes) -> list:
    """Compress functions with the good and with the bad dictionary; frames carry no header fields of varying size."""
    params = zstandard.ZstdCompressionParameters.from_level(3, write_content_size=0, write_checksum=0, write_dict_id=0)
    packers = []
    for content in (good, bad):
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=3)
        packers.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params).compress)
    return packers


def compressed_sizes(texts: list[bytes], packers: list) -> np.ndarray:
    """Per text: bytes, size with the good and size with the bad dictionary, each summed over blocks."""
    out = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        out[i, 0] = len(text)
        for start in range(0, len(text), BLOCK):
            block = text[start:start + BLOCK]
            out[i, 1] += len(packers[0](block))
            out[i, 2] += len(packers[1](block))
    return out


def features(sizes: np.ndarray) -> np.ndarray:
    """Model inputs from ``compressed_sizes``: the normalised difference, and how far the text can be compressed at all."""
    n, good, bad = sizes[:, 0], sizes[:, 1], sizes[:, 2]
    difference = np.where(n > 0, (bad - good) / np.maximum(bad + good, 1), 0.0) * 10
    density = np.where(n > 0, np.minimum(good, bad) / np.maximum(n, 1), 0.4)
    thin = np.minimum(density, 0.25) * 10
    short = 10 / np.sqrt(n + 25)
    return np.column_stack([np.ones(len(n)), difference, difference ** 2 * np.sign(difference), density * 10, thin, short,
                            difference * short])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the penalty keeps them finite."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def probabilities(sizes: np.ndarray, weights: tuple[float, ...]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features(sizes) @ np.asarray(weights), -30, 30)))


def _bytes(texts: pd.Series) -> list[bytes]:
    return [t.encode() if t else b"" for t in texts]


def _training_sizes(batches: Iterator[pd.DataFrame], good: bytes, bad: bytes) -> Iterator[pd.DataFrame]:
    packers = compressors(good, bad)
    for batch in batches:
        sizes = compressed_sizes(_bytes(batch["text"]), packers)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                            "n": sizes[:, 0], "good": sizes[:, 1], "bad": sizes[:, 2]})


def is_held_out(doc_id: str) -> Column:
    """Every fifth document by the CRC-32 of its id; training never sees these. A NULL id is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on at most ``TRAINING_DOCUMENTS`` labelled documents that are not held out.

    The sample is taken by a hash of the id, so it is the same in every run.
    Only its excerpts and three sizes per document reach the driver. Without
    usable labels every score is 0.5.
    """
    sample = (labels.where(F.col("quality").isin(0, 1) & ~is_held_out("doc_id"))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .withColumn("pick", F.xxhash64(F.lit("train"), "doc_id")).orderBy("pick", "doc_id").limit(TRAINING_DOCUMENTS))
    # The sample has a fixed number of rows, so it can be broadcast.
    texts = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    for_dictionary = F.col("pick") % 2 == 0
    start = 1 + F.abs(F.col("pick") % F.greatest(F.length("text") - EXCERPT, F.lit(1)))
    excerpts = (texts.where(for_dictionary).select("doc_id", "quality", F.substr("text", start.cast("int"), F.lit(EXCERPT)).alias("part"))
                .groupBy("doc_id", "quality").agg(F.min("part").alias("part")).orderBy("doc_id").collect())
    good, bad = (build_dictionary([r["part"].encode() for r in excerpts if r["part"] and r["quality"] == q]) for q in (1, 0))
    sizes = (texts.where(~for_dictionary)
             .mapInPandas(partial(_training_sizes, good=good, bad=bad), "doc_id long, quality int, n double, good double, bad double")
             .groupBy("doc_id", "quality").agg(F.min(F.struct("n", "good", "bad")).alias("s")).orderBy("doc_id")
             .select("quality", "s.*").toPandas())
    weights = fit_logistic(features(sizes[["n", "good", "bad"]].to_numpy(float)), sizes["quality"].to_numpy(float))
    return QualityModel(good, bad, tuple(float(w) for w in weights))


def score_column(text: Column, model: QualityModel) -> Column:
    """The score of a text column; NULL text counts as empty."""
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        packers = compressors(model.good, model.bad)
        for texts in batches:
            yield pd.Series(probabilities(compressed_sizes(_bytes(texts), packers), model.weights))

    return F.pandas_udf(scores, "double")(text)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1: good) for every document."""
    scored = docs.select("doc_id", score_column(F.col("text"), fit_quality(docs, labels)).alias("score"))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def drop_bad_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the classifier holds for bad, columns unchanged."""
    return docs.where(score_column(F.col("text"), fit_quality(docs, labels)) >= GOOD_FROM)


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels of those not held out."""
    return quality_report(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
