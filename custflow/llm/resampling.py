"""Importance resampling: draw the documents that look most like a target collection.

1. Arrow kernels lower, split and number the words of many texts at once;
   pairs of neighbouring numbers stand for longer runs of words, so only
   distinct runs are ever hashed. Each run (a feature) falls into a bucket.
2. Bucket counts over all documents and over the target give every bucket a
   gain: how much more common it is in the target.
3. A document's weight is the mean gain of its features. Adding Gumbel noise,
   fixed by the document's id, and taking the largest scores draws without
   replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custflow.llm.rows import read_documents
from custflow.operators.ranking import add_global_rank
from custflow.session import cut_lineage, sum_partial_vectors

# Between words: ASCII characters that are neither digits nor letters.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
# Texts are split into words in slices of about this many bytes.
_SLICE = 1 << 22

WEIGHED = "doc_id long, n_words long, n_features long, weight long"


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in runs of about ``_SLICE`` bytes, every text whole."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + _SLICE, side="right")))
        yield texts.slice(start, end - start)
        start = end


def features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to ``longest`` words in turn: the text that each run is in and the run's bucket."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATOR)
    words, text = pc.list_flatten(split), pc.list_parent_indices(split)
    is_word = pc.not_equal(words, "")  # a separator at either end leaves an empty word
    coded, text = words.filter(is_word).dictionary_encode(), text.filter(is_word).to_numpy()
    codes = coded.indices.to_numpy().astype(np.int64)
    vocabulary = [w.encode() for w in coded.dictionary.to_pylist()]
    runs, sums = codes, [crc32(w) for w in vocabulary]
    for length in range(1, longest + 1):
        if length > 1:
            pairs, runs = np.unique(runs[:-1] * len(vocabulary) + codes[length - 1:], return_inverse=True)
            before, last = np.divmod(pairs, max(len(vocabulary), 1))
            sums = [crc32(b" " + vocabulary[w], sums[run]) for run, w in zip(before.tolist(), last.tolist())]
        within = text[:len(runs)] == text[length - 1:]
        found = np.take(np.array(sums, np.int64) % buckets, runs[within])
        yield text[:len(runs)][within], found


def _count(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in batches:
        for texts in _slices(batch.column("text")):
            for _, found in features(texts, longest, buckets):
                total += np.bincount(found, minlength=buckets)
    yield pa.RecordBatch.from_pydict({"v": [total]})


def count_features(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Features per bucket over all rows of ``texts`` (text); the driver receives one number per bucket."""
    partials = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_count, longest=longest, buckets=buckets), "v array<long>")
    return np.array(sum_partial_vectors(partials, buckets), np.int64)


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in ``target`` and in ``source``, rounded down."""
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def _weigh(batches: Iterator[pa.RecordBatch], longest: int, gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for texts in _slices(batch.column("text")):
            words, count, gain = None, np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            for text, found in features(texts, longest, len(gains)):
                per_text = np.bincount(text, minlength=len(texts))
                words = per_text if words is None else words
                count += per_text
                edges = np.concatenate([[0], np.cumsum(per_text)])
                gain += np.diff(np.concatenate([[0], np.cumsum(np.take(gains, found))])[edges])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(start, len(texts)), "n_words": words,
                                              "n_features": count, "weight": gain // np.maximum(count, 1)})
            start += len(texts)


def score_documents(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = 20,
                    seed: int = 2024, buckets: int = BUCKETS) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, n_features, weight, score and rank.

    ``rank`` counts from 1 through the drawn documents: the ``percent`` of
    those with at least ``least_words`` words that score highest, ties to the
    smaller doc_id. It is NULL for all others. ``target`` (text) is the
    collection to resemble; features are runs of 1 to ``longest`` words.

    A NULL, empty or wordless text has no features and weight 0; an empty
    ``target`` is like one where every bucket is equally common. A NULL doc_id
    comes last among ties. Repeated rows are drawn separately. Other columns are ignored. A
    task holds the words of one text at a time, or of several short ones.
    """
    gains = bucket_gains(count_features(docs, longest, buckets), count_features(target, longest, buckets))
    weighed = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .mapInArrow(partial(_weigh, longest=longest, gains=gains), WEIGHED))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + noise).withColumn("short", F.col("n_words") < least_words))
    drawn = scored.where("not short").count() * percent // 100
    ranked, _ = add_global_rank(scored, [F.col("short"), F.col("score").desc(), F.col("doc_id").asc_nulls_last()])
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def resample_documents(docs: DataFrame, target: DataFrame, percent: int = 10, **options) -> DataFrame:
    """The drawn documents of ``docs``, all columns unchanged (see ``score_documents``); rows that share a drawn doc_id all come."""
    drawn = score_documents(docs, target, percent, **options).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)


def run_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document, drawing the tenth that most resembles the benchmark texts."""
    return score_documents(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
