"""Inputs shared by the jobs: the fact built from a data folder's raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custflow.operators.warehouse import fact_transactions
from custflow.sources.staging import read_lines


def fact_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact derived from a folder's ``invoice_lines``."""
    return fact_transactions(read_lines(spark, data_dir))
