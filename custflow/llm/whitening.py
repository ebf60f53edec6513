"""Whitening of embeddings: projection on the leading principal components, scaled to unit variance.

1. Vectors are rounded down to a grid, and every distinct grid vector counts
   once, so copies do not bend the components.
2. Tasks sum the distinct vectors, then their centred products. Only the sums,
   one number per pair of dimensions, reach the driver.
3. The driver finds the leading eigenvectors of that matrix (see ``eigen``).
4. The components travel with the tasks that project every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custflow.llm.eigen import leading_eigenvectors
from custflow.session import cut_lineage, sum_partial_vectors

# Steps of the grid per unit.
GRID = 256
# Grid values stay within this size, so that no later sum overflows.
LARGEST = 2 ** 31 - 1
# Components with a smaller share of the variance count as having none.
LEAST_SHARE = 1e-12
# Vectors multiplied at once.
_BLOCK = 4096

WHITENED = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


class Components(NamedTuple):
    """What whitening needs: the number and sums of distinct vectors, and per component direction, variance and share."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """One row per vector, one column per component; a component without variance gives 0."""
        used = self.explained > LEAST_SHARE
        scale = np.where(used, 1 / np.sqrt(np.where(used, self.variances, 1)), 0)
        return centred(x, self.n, self.sums) @ (self.vectors * scale[:, None]).T


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``x`` minus the mean. The whole part of the mean is taken off first, without rounding."""
    whole = np.array([s // n for s in sums], np.int64)
    return (x - whole) - np.array([s % n / n for s in sums])


def grid_vector(vector: Column, width: int | Column) -> Column:
    """The vector's grid values as longs, filled up with zeros to ``width``."""
    values = F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * GRID, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    return F.concat(values, F.array_repeat(F.lit(0).cast("long"), (F.lit(width) - F.size(vector)).cast("int")))


def is_complete(vector: Column) -> Column:
    """Whether the vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(float("inf")), F.lit(False))), F.lit(False))


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        for i in range(0, len(x), _BLOCK):
            yield x[i:i + _BLOCK]


def _sums(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Per task the number of vectors, then their sum in every dimension."""
    total = np.zeros(width + 1, np.int64)
    for x in _blocks(batches, width):
        total += np.concatenate([[len(x)], x.sum(axis=0)])
    yield pa.RecordBatch.from_pydict({"v": [total]})


def _products(batches: Iterator[pa.RecordBatch], width: int, n: int, sums: list[int],
              components: Components | None = None) -> Iterator[pa.RecordBatch]:
    """Per task the sum of the products of all pairs of centred (or whitened) dimensions."""
    total = 0
    for x in _blocks(batches, width):
        part = centred(x, n, sums) if components is None else components.whiten(x)
        total = total + part.T @ part
    if isinstance(total, np.ndarray):
        yield pa.RecordBatch.from_pydict({"v": [total.ravel()]})


def _covariance(distinct: DataFrame, width: int, n: int, sums: list[int], components: Components | None = None) -> np.ndarray:
    size = width if components is None else len(components.vectors)
    partials = distinct.mapInArrow(partial(_products, width=width, n=n, sums=sums, components=components), "v array<double>")
    return np.array(sum_partial_vectors(partials, size * size)).reshape(size, size) / n


def fit_components(distinct: DataFrame, width: int, k: int) -> Components | None:
    """The ``k`` leading components of the grid vectors ``x`` of ``distinct``; None for an empty table."""
    n, *sums = map(int, sum_partial_vectors(distinct.mapInArrow(partial(_sums, width=width), "v array<long>"), width + 1))
    if not n:
        return None
    covariance = _covariance(distinct, width, n, sums)
    values, vectors = leading_eigenvectors(covariance, min(k, width))
    trace = np.trace(covariance)
    return Components(n, sums, vectors, values, values / trace if trace > 0 else np.zeros(len(values)))


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """Exact squared length of ``n * x - sums`` for each vector."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    kind = np.int64 if largest ** 2 * len(sums) < 2 ** 63 else object  # whole numbers of any size where 64 bits are too few
    return ((n * x.astype(kind) - np.array(sums, kind)) ** 2).sum(axis=1).tolist()


def _project(batches: Iterator[pa.RecordBatch], width: int, components: Components, identity_error: float) -> Iterator[pa.RecordBatch]:
    k = len(components.vectors)
    for batch in batches:
        for i in range(0, len(batch), _BLOCK):
            part = batch.slice(i, _BLOCK)
            x = np.concatenate(list(_blocks(iter([part]), width)))
            rows = pa.array(np.repeat(np.arange(len(x)), k))
            deviation = pa.array(_deviations(x, components.n, components.sums), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_pydict({
                "vec_id": part.column("vec_id").take(rows),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "n": np.full(len(rows), components.n),
                "deviation": deviation.take(rows),
                "whitened": components.whiten(x).ravel(),
                "explained": np.tile(components.explained, len(x)),
                "identity_error": np.full(len(rows), identity_error),
            })


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """One row per vector of ``embeddings`` (vec_id, embedding) and leading component.

    Returns vec_id, component (from 1, by falling variance), n (distinct grid
    vectors), deviation (exact squared distance from the mean, times n squared),
    whitened (the vector's coordinate, with variance 1 over the distinct
    vectors), explained (the component's share of all variance) and
    identity_error (how far the measured covariance of ``whitened`` is from the
    identity).

    Vectors that are NULL or hold a NULL, NaN or infinite entry are left out.
    Shorter vectors count as filled up with zeros. Entries beyond eight million
    count as eight million. Repeated rows and NULL ids are kept. Components
    without variance, as in a table of equal vectors, have coordinate 0. An
    table without any entry gives no rows. Other columns are ignored.
    """
    usable = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(is_complete(F.col("embedding")))
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    gridded = usable.select("vec_id", grid_vector(F.col("embedding"), width).alias("x"))
    distinct = cut_lineage(gridded.select("x").distinct())
    fitted = fit_components(distinct, width, components) if width else None
    if fitted is None:
        return embeddings.sparkSession.createDataFrame([], WHITENED)
    covariance = _covariance(distinct, width, fitted.n, fitted.sums, fitted)
    varied = np.diag(fitted.explained > LEAST_SHARE).astype(float)
    return gridded.mapInArrow(partial(_project, width=width, components=fitted, identity_error=float(np.abs(covariance - varied).max())), WHITENED)


def run_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of all embeddings on up to four components; distances as longs, NULL where 64 bits are too few."""
    whitened = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
