"""Reading raw invoice lines and stored tables from files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from custflow.schemas import STAGING_SCHEMA
from custflow.sources.tables import read_exported_csv


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw invoice lines of a data folder, with the fixed staging schema."""
    return spark.read.schema(STAGING_SCHEMA).parquet(table_path(data_dir, "invoice_lines"))


def load_staging(spark: SparkSession, path: str, fmt: str = "parquet",
                 unparsable: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """Read raw line files with the fixed staging schema; never infer types.

    CSV files must have a header row. An empty field is NULL, and "" is empty
    text; quotes, blanks and line breaks within quotes are kept, for which each
    file is read by one task. Every field is first read as text and then cast
    with ``try_cast``, so a field that does not parse becomes NULL instead of
    failing the load. Returns the typed lines and a one-row frame
    ``unparsable_fields`` counting such fields.

    That frame reads the files for itself. Who stores the lines anyway can pass
    ``unparsable`` instead: it holds the same count under the same name once
    they are written, so the files are parsed once.
    """
    if fmt == "parquet":
        typed = spark.read.schema(STAGING_SCHEMA).parquet(path)
        none = F.lit(0).cast("bigint").alias("unparsable_fields")
        return typed.observe(unparsable, none) if unparsable else typed, spark.range(1).select(none)
    if fmt != "csv":
        raise ValueError(f"unsupported staging format: {fmt}")
    text_schema = ", ".join(f"`{f.name}` string" for f in STAGING_SCHEMA.fields)
    raw = read_exported_csv(spark, path, text_schema)
    casts, bad = [], []
    for f in STAGING_SCHEMA.fields:
        src = F.col(f"`{f.name}`")
        if f.dataType.simpleString() == "string":
            casts.append(src.alias(f.name))
            continue
        typed_col = src.try_cast(f.dataType)
        casts.append(typed_col.alias(f.name))
        bad.append((F.coalesce(src != "", F.lit(False)) & typed_col.isNull()).cast("int"))
    counted = raw.select(*casts, sum(bad[1:], bad[0]).alias("_bad"))
    total = F.coalesce(F.sum("_bad"), F.lit(0)).cast("bigint").alias("unparsable_fields")
    lines = counted.observe(unparsable, total) if unparsable else counted
    return lines.drop("_bad"), counted.agg(total)


# DuckDB statement of the expected staged rows, over a view ``invoice_lines``.
STAGED_LINES_SQL = "SELECT * FROM invoice_lines"
