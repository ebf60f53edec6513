"""Groups of any size compared in tasks of bounded size.

A group is cut into pieces, and every two pieces meet in a task of their own,
so no task or row ever holds a whole large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that are handed over at once, apart from the rest of the last group.
_BLOCK = 1 << 16


def meet_in_pieces(rows: DataFrame, key: str, member: str, piece: int, differ: str | None = None) -> DataFrame:
    """``rows`` dealt so that any two with the same ``key`` are in the same ``group`` at least once.

    A group holds one piece of about ``piece`` rows, or two; ``second`` marks
    the rows of the latter one, which also meet each other in a group of their
    own. Keys whose rows all agree in column ``differ`` (``member`` if not
    given) are left out. ``member`` (any value that spreads) decides the piece.
    """
    differ = differ or member
    sizes = (rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / piece).alias("_pieces"), F.min(differ).alias("_low"), F.max(differ).alias("_high"))
             .where("_low < _high").select(key, "_pieces"))
    placed = rows.join(sizes, key).withColumn("_own", F.pmod(F.xxhash64(member), F.col("_pieces")))
    met = placed.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_pieces") - 1)))
    dealt = met.withColumns({"group": F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")), "second": F.col("_own") > F.col("_other")})
    return dealt.select("group", "second", *[c for c in rows.columns if c != key]).repartition("group").sortWithinPartitions("group", "second", member)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of a partition of ``meet_in_pieces``, in runs of some ten thousand rows that end where a group ends."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= _BLOCK:
            table = pa.Table.from_batches(held)
            group = table["group"].to_numpy()
            end = int(np.searchsorted(group, group[-1]))
            if end:
                yield {name: table[name].slice(0, end).to_numpy() for name in table.column_names}
            held, rows = table.slice(end).to_batches(), rows - end
    if rows:
        table = pa.Table.from_batches(held)
        yield {name: table[name].to_numpy() for name in table.column_names}
