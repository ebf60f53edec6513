"""Exact global ranking without funnelling rows through one partition.

An unpartitioned window (``ntile().over(Window.orderBy(...))``) plans as a
single partition. Here rows are range-partitioned on the ordering, sorted within
each partition and tagged with their position there; the stored, tagged frame
gives each partition's row count, and a running offset over those counts (one
number per partition) turns local positions into global ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custflow.session import cut_lineage

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def add_global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                    num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add ``rank_col``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key); ties would
    otherwise be ranked arbitrarily. Returns the ranked frame and the row count.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    tagged = cut_lineage(tagged)
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS)
    counts = sorted(
        (r["_part"], r["_n"])
        for r in tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, running = [], 0
    for p, n in counts:
        offsets.append((p, running))
        running += n
    total = running
    # One offset per range partition: a table bounded by the partition count.
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part long, _offset long")
    ranked = (
        tagged.join(F.broadcast(offset_df), part == offset_df["_part"], "left")
        .withColumn(rank_col, F.coalesce(F.col("_offset"), F.lit(0)) + (F.col("_pos").bitwiseAND(F.lit(_LOCAL_MASK))) + 1)
        .drop("_pos", "_part", "_offset")
    )
    return ranked, total


def bucket_of_rank(rank: Column, total: int | Column, buckets: int = 5) -> Column:
    """``ntile(buckets)`` of a 1-based rank among ``total`` rows.

    With b = total div buckets and e = total mod buckets the first e buckets
    hold b + 1 rows and the rest b.
    """
    total = F.lit(total) if isinstance(total, int) else total
    b, e = F.floor(total / buckets), total % buckets
    big = e * (b + 1)
    first = F.floor((rank - 1) / (b + 1)) + 1
    rest = e + F.floor((rank - 1 - big) / F.greatest(b, F.lit(1))) + 1
    return F.when(rank <= big, first).otherwise(rest).cast("int")


def add_ntile(df: DataFrame, order: list[Column], out_col: str, buckets: int = 5) -> DataFrame:
    """Exact distributed ``ntile``: bucket 1 holds the first rows of ``order``."""
    ranked, total = add_global_rank(df, order, "_rank")
    return ranked.withColumn(out_col, bucket_of_rank(F.col("_rank"), total, buckets)).drop("_rank")


def exact_quantiles(df: DataFrame, col: str, qs: list[float], key: str | None = None) -> list[float | None]:
    """Linearly interpolated quantiles of a numeric column (NULLs ignored).

    Quantile q of n sorted values x1..xn is x(k+1) + (h-k)(x(k+2) - x(k+1)) with
    h = (n-1)q and k = floor(h). Only the neighbouring rows reach the driver.
    """
    values = df.select(F.col(col).cast("double").alias("_v"), *( [F.col(key)] if key else [])).where(F.col("_v").isNotNull())
    order = [F.col("_v").asc()] + ([F.col(key).asc()] if key else [])
    ranked, n = add_global_rank(values, order, "_r")
    if n == 0:
        return [None for _ in qs]
    wanted = {}
    for q in qs:
        h = (n - 1) * q
        k = int(h // 1)
        wanted[q] = (h, k)
    positions = sorted({k + 1 for _, k in wanted.values()} | {min(k + 2, n) for _, k in wanted.values()})
    got = {r["_r"]: r["_v"] for r in ranked.where(F.col("_r").isin(positions)).select("_r", "_v").collect()}
    out = []
    for q in qs:
        h, k = wanted[q]
        lo = got[k + 1]
        hi = got[min(k + 2, n)]
        out.append(lo + (h - k) * (hi - lo))
    return out


def add_ranks(df: DataFrame, key: str, specs: dict[str, list[Column]]) -> tuple[DataFrame, int]:
    """Several exact 1-based rank columns in one pass, each over its own total order, and the row count.

    Each order range-partitions and sorts the rows; the first branch carries
    the whole input row, the others only the key. The branches are stored
    together once, one job counts rows per branch and partition, and the
    ranks are pivoted back to one row per key from the stored copy, so the
    input is computed only once. ``key`` must be unique.
    """
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row_type = df.select(F.struct(*df.columns).alias("_row")).schema["_row"].dataType
    branches = None
    for i, (name, order) in enumerate(specs.items()):
        row = F.struct(*df.columns) if i == 0 else F.lit(None).cast(row_type)
        b = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
             .select(F.lit(name).alias("_which"), F.col(key).alias("_key"),
                     F.monotonically_increasing_id().alias("_pos"), row.alias("_row")))
        branches = b if branches is None else branches.unionByName(b)
    tagged = cut_lineage(branches)
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS)
    counts = sorted(
        (r["_which"], r["_part"], r["_n"])
        for r in tagged.groupBy("_which", part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, running = [], {}
    for which, p, n in counts:
        offsets.append((which, p, running.get(which, 0)))
        running[which] = running.get(which, 0) + n
    totals = running
    # One offset per branch and range partition: bounded by the partition count.
    offset_df = spark.createDataFrame(offsets or [("", 0, 0)], "_which string, _part long, _offset long")
    ranked = tagged.join(F.broadcast(offset_df), (tagged["_which"] == offset_df["_which"]) & (part == offset_df["_part"]),
                         "left").select(
        tagged["_which"], "_key", "_row",
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos").bitwiseAND(F.lit(_LOCAL_MASK)) + 1).alias("_rank"))
    wide = ranked.groupBy("_key").agg(
        F.max("_row").alias("_row"),
        *[F.max(F.when(F.col("_which") == name, F.col("_rank"))).alias(name) for name in specs])
    return wide.select(*[F.col(f"_row.{c}").alias(c) for c in df.columns], *specs), max(totals.values(), default=0)


def add_ntiles(df: DataFrame, key: str, specs: dict[str, list[Column]], buckets: int = 5) -> DataFrame:
    """Several exact ``ntile`` columns, each over its own total order; ``key`` must be unique."""
    ranked, total = add_ranks(df, key, specs)
    return ranked.withColumns({name: bucket_of_rank(F.col(name), total, buckets) for name in specs})


def exact_quantiles_by_column(df: DataFrame, key: str, cols: list[str], qs: list[float]) -> dict[str, list]:
    """Interpolated quantiles ``qs`` of several columns in one ranking pass (NULLs ignored)."""
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    branches = None
    for c in cols:
        order = [F.col("_v").asc(), F.col("_key").asc()]
        b = (df.select(F.col(c).cast("double").alias("_v"), F.col(key).alias("_key")).where(F.col("_v").isNotNull())
             .repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
             .select(F.lit(c).alias("_which"), "_v", F.monotonically_increasing_id().alias("_pos")))
        branches = b if branches is None else branches.unionByName(b)
    tagged = cut_lineage(branches)
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS)
    counts = sorted((r["_which"], r["_part"], r["_n"]) for r in
                    tagged.groupBy("_which", part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, totals = {}, {}
    for which, p, n in counts:
        offsets[(which, p)] = totals.get(which, 0)
        totals[which] = totals.get(which, 0) + n
    wanted = {}
    for c in cols:
        n = totals.get(c, 0)
        for q in qs:
            if n:
                k = int(((n - 1) * q) // 1)
                wanted.setdefault(c, set()).update({k + 1, min(k + 2, n)})
    # Map each wanted rank to (partition, local position) on the driver: one entry per quantile.
    targets = []
    for c, ranks in wanted.items():
        parts = sorted((p, off) for (w, p), off in offsets.items() if w == c)
        for r in ranks:
            p, off = max((p, off) for p, off in parts if off < r)
            targets.append((c, p, r - off - 1, r))
    out = {c: [None] * len(qs) for c in cols}
    if not targets:
        return out
    target_df = spark.createDataFrame(targets, "_which string, _part long, _local long, _rank long")
    hits = tagged.join(F.broadcast(target_df), (tagged["_which"] == target_df["_which"]) & (part == target_df["_part"])
                       & (F.col("_pos").bitwiseAND(F.lit(_LOCAL_MASK)) == target_df["_local"]))
    got = {(r["_which"], r["_rank"]): r["_v"] for r in hits.select(tagged["_which"], "_rank", "_v").collect()}
    for c in cols:
        n = totals.get(c, 0)
        if not n:
            continue
        vals = []
        for q in qs:
            h = (n - 1) * q
            k = int(h // 1)
            lo, hi = got[(c, k + 1)], got[(c, min(k + 2, n))]
            vals.append(lo + (h - k) * (hi - lo))
        out[c] = vals
    return out
