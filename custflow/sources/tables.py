"""Catalog tables: create, read by SQL, write in replace/append/fail mode, upsert and update.

Tables are Parquet catalog tables in one database. Every replace writes a new
version folder under the table's directory in the warehouse and then points
the (external) catalog table at it, so a job may replace a table it is reading
from, a failed write leaves the previous version in place, and no files are
ever deleted. Parquet tables cannot be changed in place, so an upsert or
update computes the new state with joins and replaces the table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from custflow.schemas import FACT_SCHEMA, FEATURE_SCHEMA, STAGING_SCHEMA
from custflow.session import cut_lineage

DEFAULT_DATABASE = "retail_analytics"

_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}

WAREHOUSE_TABLES = {
    "stg_retail": STAGING_SCHEMA,
    "fact_transactions": FACT_SCHEMA,
    "dim_customer": "customer_id bigint, country string, first_purchase_date date, last_purchase_date date",
    "dim_product": "stock_code string, description string",
    "dim_date": "date_key int, date date, year int, month int, week int, day int",
    "mart_customer_daily": "customer_id bigint, date date, orders bigint, items bigint, revenue decimal(24,4)",
    "mart_customer_features": FEATURE_SCHEMA,
    "mart_customer_clv": ("customer_id bigint, clv_6m double, clv_12m double, predicted_purchases_6m double, "
                          "predicted_purchases_12m double, predicted_avg_value double, segment string, "
                          "model_run_ts timestamp"),
    "mart_customer_churn": "customer_id bigint, churn_label int, churn_prob double, model_run_ts timestamp",
}


def qualified(table: str, database: str = DEFAULT_DATABASE) -> str:
    return table if "." in table else f"{database}.{table}"


def create_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def create_warehouse(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    """Create the database and (re)create the warehouse and mart tables, empty and typed."""
    create_database(spark, database)
    for name, schema in WAREHOUSE_TABLES.items():
        replace_table(spark.createDataFrame([], schema), name, database)


def warehouse_columns(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """One row per column of the warehouse tables as they are stored, with the table's row count."""
    rows = []
    for name in WAREHOUSE_TABLES:
        table = spark.table(qualified(name, database))
        n = table.count()
        rows += [(name, i, f.name, f.dataType.simpleString(), n) for i, f in enumerate(table.schema.fields, 1)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, table_rows bigint")


def location_of(spark: SparkSession, name: str) -> str | None:
    """The folder a catalog table reads from."""
    return _location(spark, name)


def _location(spark: SparkSession, name: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def _reads_table(df: DataFrame, name: str) -> bool:
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        return False
    loc = _location(spark, name)
    if not loc:
        return False
    loc = loc.rstrip("/") + "/"
    return any(f.startswith(loc) for f in df.inputFiles())


def read_query(spark: SparkSession, sql: str, jdbc: dict | None = None) -> DataFrame:
    """Run SQL against the catalog, or against an external database read in parallel.

    With ``jdbc`` (url, properties and optionally partition column, bounds and
    partition count) the statement runs in the external database as a
    subquery, split into ranges of the partition column across tasks.
    """
    if jdbc is None:
        return spark.sql(sql)
    reader = spark.read.format("jdbc").option("url", jdbc["url"]).option("dbtable", f"({sql}) q")
    for k, v in jdbc.get("properties", {}).items():
        reader = reader.option(k, v)
    if "partition_column" in jdbc:
        reader = (reader.option("partitionColumn", jdbc["partition_column"])
                  .option("lowerBound", jdbc["lower_bound"]).option("upperBound", jdbc["upper_bound"])
                  .option("numPartitions", jdbc.get("num_partitions", 8)))
    return reader.load()


def _new_version_path(spark: SparkSession, name: str) -> str:
    database, table = name.split(".")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/{database}.db/{table}/v{time.time_ns()}_{uuid.uuid4().hex[:8]}"


def _point_table(spark: SparkSession, name: str, path: str) -> None:
    if spark.catalog.tableExists(name):
        if _is_managed(spark, name):
            raise ValueError(f"{name} is a managed table; custflow only replaces its own external tables")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")


def _is_managed(spark: SparkSession, name: str) -> bool:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row["col_name"] == "Type":
            return row["data_type"].strip().upper() == "MANAGED"
    return False


def write_table(df: DataFrame, table: str, if_exists: str = "replace", database: str = DEFAULT_DATABASE,
                stamp_column: str | None = None) -> DataFrame:
    """Write ``df`` as a catalog table in mode replace, append or fail, and return the stored table.

    replace writes a new version and repoints the table; append adds files to
    the current version; fail raises if the table exists and changes nothing.
    ``stamp_column`` adds the write time (one instant for every row).
    """
    if if_exists not in _MODES:
        raise ValueError(f"if_exists must be one of {sorted(_MODES)}")
    spark = df.sparkSession
    name = qualified(table, database)
    create_database(spark, name.split(".")[0])
    if stamp_column:
        df = df.withColumn(stamp_column, F.current_timestamp())
    exists = spark.catalog.tableExists(name)
    if if_exists == "fail" and exists:
        raise ValueError(f"TABLE_OR_VIEW_ALREADY_EXISTS: {name} already exists")
    if if_exists == "append" and exists:
        location = _location(spark, name)
        if _reads_table(df, name):
            df = cut_lineage(df)
        df.select(*spark.table(name).columns).write.format("parquet").mode("append").save(location)
        spark.catalog.refreshTable(name)
        return spark.table(name)
    path = _new_version_path(spark, name)
    df.write.format("parquet").mode("errorifexists").save(path)
    _point_table(spark, name, path)
    return spark.table(name)


def replace_table(df: DataFrame, table: str, database: str = DEFAULT_DATABASE,
                  stamp_column: str | None = None) -> DataFrame:
    return write_table(df, table, "replace", database, stamp_column)


def materialize(df: DataFrame, table: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Drop the table if it exists and recreate it from ``df``; earlier schema and rows are gone."""
    spark = df.sparkSession
    name = qualified(table, database)
    create_database(spark, name.split(".")[0])
    path = _new_version_path(spark, name)
    df.write.format("parquet").mode("errorifexists").save(path)
    if spark.catalog.tableExists(name):
        if _is_managed(spark, name):
            raise ValueError(f"{name} is a managed table; custflow only replaces its own external tables")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def append_rows(df: DataFrame, table: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Insert ``df`` into an existing table, matching columns by name; missing columns are NULL."""
    spark = df.sparkSession
    name = qualified(table, database)
    target_schema = spark.table(name).schema
    aligned = df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target_schema.fields
    ])
    return write_table(aligned, table, "append", database)


def upsert(target: DataFrame, source: DataFrame, key: str, update_cols: list[str]) -> DataFrame:
    """Insert source keys not in the target; on a match change only ``update_cols``.

    A NULL in the source overwrites. Target-only rows are kept. The result has
    the target's columns; new keys get NULL in the other columns.
    """
    src = source.select(F.col(key), *[F.col(c).alias(f"_src_{c}") for c in update_cols]).withColumn("_in_src", F.lit(True))
    tgt = target.withColumn("_in_tgt", F.lit(True))
    joined = tgt.join(src, key, "full")
    out = []
    for f in target.schema.fields:
        if f.name == key:
            out.append(F.col(key))
        elif f.name in update_cols:
            out.append(F.when(F.col("_in_src"), F.col(f"_src_{f.name}").cast(f.dataType))
                       .otherwise(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return joined.select(*out)


def update_from(target: DataFrame, sources: list[DataFrame], key: str, cols: list[str]) -> DataFrame:
    """Set ``cols`` from left-joined sources; a row with no source match gets NULL; no rows added."""
    types = {f.name: f.dataType for f in target.schema.fields}
    out = target.drop(*cols)
    for src in sources:
        keep = [c for c in src.columns if c in cols]
        out = out.join(src.select(key, *keep), key, "left")
    return out.select(*[F.col(c).cast(types[c]) if c in cols else F.col(c) for c in target.columns])


# Text survives in CSV files only if blanks stay and quotes are doubled.
_CSV_TEXT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_CSV_FILE_ROWS = 500_000


def read_exported_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files of ``export_csv`` so that every value is as it was written."""
    # A text that no field holds stands for NULL, which keeps "" apart from an empty field.
    return (spark.read.schema(schema).options(**_CSV_TEXT).option("multiLine", True)
            .option("nullValue", "\0").option("emptyValue", "").csv(path))


def export_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV files with a header row into a new folder; return the rows written.

    The count is observed during the write, so the data is computed once.
    NULL is written as an empty field, empty text as "". Blanks, quotes and line
    breaks in text are kept; read the files with ``read_exported_csv``. A file
    holds ``_CSV_FILE_ROWS`` rows at most: line breaks in quotes keep readers
    from splitting it, so each file is the work of one task.
    """
    obs = Observation("export")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("errorifexists").options(**_CSV_TEXT, maxRecordsPerFile=_CSV_FILE_ROWS).option("nullValue", "").csv(path)
    return int(obs.get["rows"])
