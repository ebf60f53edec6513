"""Session helpers: a sensible local session and access to the checkpoint folder."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "custflow",
                  warehouse_dir: str | None = None) -> SparkSession:
    """A local session for development and tests: AQE on, UI off, UTC clock."""
    builder = SparkSession.builder
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, configuring it from ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage named by the cluster's
    ``spark.checkpoint.dir``. Only a local-mode session without that setting
    gets a fresh folder of its own under the system temp directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="custflow-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running custflow jobs")


def new_shared_path(spark: SparkSession, kind: str = "frames") -> str:
    """A path below the checkpoint folder that no other call gets; nothing is created there."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/custflow/{kind}/{time.time_ns()}_{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and return the stored copy.

    Used where a frame is read more than once and must be identical each time
    (sampled range bounds, generated ids, an expensive intermediate). Unlike
    ``DataFrame.checkpoint`` this computes the plan once (no second pass to
    write the checkpoint files), and the copy is columnar with real file sizes,
    so later stages can prune columns and adaptive execution sees true sizes.
    The folder is new for every call and survives executor loss.
    """
    spark = df.sparkSession
    path = new_shared_path(spark)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def ship_with_tasks(*modules) -> None:
    """Serialise these modules' functions by value into the tasks that call them.

    Python workers then need no installed copy of the package: the code that a
    ``mapInPandas`` or pandas UDF runs travels with the task.
    """
    from pyspark import cloudpickle

    for module in modules:
        try:
            cloudpickle.register_pickle_by_value(module)
        except ValueError:
            pass


def right_sized(df: DataFrame, rows: int, rows_per_partition: int = 100_000, keys: Sequence[str] = ()) -> DataFrame:
    """Spread ``df`` over tasks of about ``rows_per_partition`` rows, equal ``keys`` in one task.

    For frames that are scanned many times, and for grouping, sorting and
    joining on ``keys``: a task then needs as much memory for a large table as
    for a small one, whatever the session's number of shuffle partitions is.
    """
    return df.repartition(max(1, -(-rows // rows_per_partition)), *keys)


def sum_partial_vectors(partials: DataFrame, width: int) -> list[float]:
    """Element-wise sum of the ``v`` arrays of ``partials`` (one row per task); the driver receives ``width`` numbers."""
    total = [0.0] * width
    for r in partials.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x")).collect():
        total[r["i"]] = r["x"]
    return total
