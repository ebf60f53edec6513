"""Table sinks: replace/append/fail, materialise, append by name, upsert, update and CSV export."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from custflow.schemas import STAGING_SCHEMA
from custflow.sources import tables
from custflow.sources.staging import load_staging

DB = "custflow_test_tables"


def test_write_modes(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    tables.write_table(df, "modes", "replace", DB)
    tables.write_table(df, "modes", "append", DB)
    with pytest.raises(ValueError):
        tables.write_table(df, "modes", "fail", DB)
    assert spark.table(f"{DB}.modes").count() == 4
    tables.write_table(df, "modes", "replace", DB)
    assert spark.table(f"{DB}.modes").count() == 2


def test_replace_from_itself(spark):
    df = spark.createDataFrame([(1, 10), (2, 20)], "k bigint, v int")
    tables.replace_table(df, "self_read", DB)
    current = spark.table(f"{DB}.self_read")
    tables.replace_table(current.withColumn("v", F.col("v") + 1), "self_read", DB)
    assert sorted(r["v"] for r in spark.table(f"{DB}.self_read").collect()) == [11, 21]


def test_materialize_drops_old_schema(spark):
    tables.replace_table(spark.createDataFrame([(1, "x")], "a bigint, b string"), "mat", DB)
    out = tables.materialize(spark.createDataFrame([(5,)], "z int"), "mat", DB)
    assert out.columns == ["z"] and out.count() == 1


def test_append_rows_by_name(spark):
    tables.replace_table(spark.createDataFrame([], "k bigint, a int, b string"), "by_name", DB)
    tables.append_rows(spark.createDataFrame([("x", 1)], "b string, k bigint"), "by_name", DB)
    row = spark.table(f"{DB}.by_name").first()
    assert (row["k"], row["a"], row["b"]) == (1, None, "x")


def test_upsert(spark):
    target = spark.createDataFrame([(1, 10, "t1"), (2, 20, "t2")], "k bigint, v int, other string")
    source = spark.createDataFrame([(2, None), (3, 30)], "k bigint, v int")
    got = {r["k"]: (r["v"], r["other"]) for r in tables.upsert(target, source, "k", ["v"]).collect()}
    assert got == {1: (10, "t1"), 2: (None, "t2"), 3: (30, None)}
    again = tables.upsert(tables.upsert(target, source, "k", ["v"]), source, "k", ["v"])
    assert {r["k"]: (r["v"], r["other"]) for r in again.collect()} == got


def test_update_from(spark):
    target = spark.createDataFrame([(1, 10, "t1"), (2, 20, "t2")], "k bigint, v int, other string")
    source = spark.createDataFrame([(2, 99), (3, 30)], "k bigint, v int")
    got = {r["k"]: (r["v"], r["other"]) for r in tables.update_from(target, [source], "k", ["v"]).collect()}
    assert got == {1: (None, "t1"), 2: (99, "t2")}


def test_csv_export_round_trip(spark):
    rows = [(1, "Spain", None, 0.1 + 0.2, 1e-300, "x"), (2, None, "Lost", None, 0.6, "y")]
    schema = "CustomerID bigint, Country string, Segment string, CLV_12m double, Churn_Prob double, Recommended_Action string"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="custflow-export-"), "out")
    assert tables.export_csv(df, path) == 2
    back = spark.read.schema(schema).option("header", True).csv(path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_staged_csv_keeps_every_text(spark):
    """Lines made up for the test: breaks, quotes, blanks, empty text and fractions of a second."""
    at = dt.datetime(2024, 5, 1, 9, 30, 0, 123456)
    rows = [("1", "A", text, 1, at, Decimal("2.5000"), 7, "", at) for text in ("two\nlines", 'say "x", y', " \t", "", None, "back\\slash", "a\r\nb")]
    lines = spark.createDataFrame(rows, STAGING_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="custflow-staged-"), "csv")
    tables.export_csv(lines.select(*[F.col(c).cast("string").alias(c) for c in lines.columns]), path)
    staged, errors = load_staging(spark, path, "csv")
    assert sorted(map(tuple, staged.collect()), key=str) == sorted(rows, key=str)
    assert errors.first()[0] == 0


def test_unparsable_fields_are_counted(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="custflow-staged-"), "csv")
    spark.createDataFrame([("1", "A", "x", "many", "soon", "", None, "", "2024-05-01 09:30:00")],
                          ", ".join(f"`{f.name}` string" for f in STAGING_SCHEMA.fields)).write.option("header", True).csv(path)
    staged, errors = load_staging(spark, path, "csv")
    row = staged.first()
    assert (row["Quantity"], row["InvoiceDate"], row["UnitPrice"], row["CustomerID"]) == (None,) * 4
    assert errors.first()[0] == 2


@pytest.mark.parametrize("fields, count", [([("many", "soon"), ("1", None), ("", "2024-05-01")], 2), ([], 0)])
def test_unparsable_fields_are_counted_while_the_lines_are_stored(spark, fields, count):
    """Lines made up for the test: two fields that are no number and no time, and a file without lines."""
    path = os.path.join(tempfile.mkdtemp(prefix="custflow-staged-"), "csv")
    rows = [("1", "A", "x", quantity, at, "2.5", "7", "", "2024-05-01 09:30:00") for quantity, at in fields]
    text = spark.createDataFrame(rows, ", ".join(f"`{f.name}` string" for f in STAGING_SCHEMA.fields))
    text.coalesce(1).write.option("header", True).csv(path)
    unparsable = Observation()
    lines, errors = load_staging(spark, path, "csv", unparsable)
    stored = tables.replace_table(lines, "staged", DB)
    assert unparsable.get == {"unparsable_fields": count} == errors.first().asDict()
    assert stored.schema.simpleString() == STAGING_SCHEMA.simpleString() and stored.count() == len(rows)
    unparsable = Observation()
    again, _ = load_staging(spark, tables.location_of(spark, f"{DB}.staged"), "parquet", unparsable)
    assert again.count() == len(rows) and unparsable.get == {"unparsable_fields": 0}


def test_csv_export_keeps_files_small(spark, tmp_path, monkeypatch):
    """One task with many rows writes several files, which several tasks can read."""
    monkeypatch.setattr(tables, "_CSV_FILE_ROWS", 2)
    path = str(tmp_path / "small")
    assert tables.export_csv(spark.range(5).coalesce(1), path) == 5
    assert len(list((tmp_path / "small").glob("part-*"))) == 3
    assert sorted(r["id"] for r in tables.read_exported_csv(spark, path, "id long").collect()) == list(range(5))
