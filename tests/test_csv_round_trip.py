"""Writing landed rows as CSV and reading them back gives the same rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cargopulse.operators import quality
from cargopulse.plans import shipments
from cargopulse.sources.csv import read_mixed_csv, read_text_csv, write_csv
from cargopulse.sources.tables import SHIPMENT_CSV_FIELDS, read_table
from tests.compare import rows_of_spark
from tests.conftest import data_dirs


@pytest.mark.parametrize("data_dir", data_dirs("sf0.001", "odd"))
def test_landed_rows_round_trip(spark, data_dir):
    rows = read_table(spark, data_dir, "raw_shipments").select(*SHIPMENT_CSV_FIELDS, "src_file")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    write_csv(rows, path)
    back = read_text_csv(spark, path, [*SHIPMENT_CSV_FIELDS, "src_file"])
    assert rows_of_spark(back, rows.columns) == rows_of_spark(rows, rows.columns)


def test_awkward_values_round_trip(spark):
    # Made-up values chosen to break naive CSV handling.
    values = [
        ("a,b", ' "quoted" ', "  padded  ", "007"),
        ("", None, "tab\there", "line\\n"),
        ("NA", "null", " nbsp ", "-0.50"),
    ]
    df = spark.createDataFrame(values, "a string, b string, c string, d string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    write_csv(df, path)
    back = read_text_csv(spark, path, ["a", "b", "c", "d"])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(values, key=repr)
    header_only = read_text_csv(spark, path)
    assert header_only.columns == ["a", "b", "c", "d"]


@pytest.mark.parametrize("data_dir", data_dirs("odd"))
def test_cleaning_landed_csv_matches_the_table_job(spark, data_dir):
    """Files with reversed columns and line breaks in values give the rows of the table."""
    raw = read_table(spark, data_dir, "raw_shipments").select(*SHIPMENT_CSV_FIELDS, F.col("line_no").cast("string").alias("line_no"))
    raw = raw.withColumn("status", F.when(F.col("line_no").endswith("7"), F.concat("status", F.lit('\r\n"late", \n'), "status")).otherwise(F.col("status")))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_csv(raw.where("line_no % 2 = 0").repartition(3), f"{base}/landing/a")
    write_csv(raw.where("line_no % 2 = 1").select(*reversed(raw.columns)), f"{base}/landing/b")
    for _ in range(2):  # a rerun overwrites
        paths = shipments.clean_landed_csv(spark, f"{base}/landing/*", f"{base}/out", "2026-01-01")
    want = quality.assess_shipments(raw, "2026-01-01")
    rejected = read_text_csv(spark, paths["rejected"], want.columns, multi_line=True)
    assert rows_of_spark(rejected, want.columns) == rows_of_spark(want.where("rejection_reasons != ''"), want.columns)
    clean = read_text_csv(spark, paths["clean"], multi_line=True)
    assert clean.columns == raw.columns
    assert rows_of_spark(clean, raw.columns) == rows_of_spark(want.where("rejection_reasons = ''"), raw.columns)
    assert tuple(spark.read.parquet(paths["summary"]).first()) == (raw.count(), clean.count(), rejected.count())


def test_files_with_different_headers(spark, tmp_path):
    # Made-up files: other names, order and case, a repeated name, a header only, and nothing at all.
    files = {"a": "id,Note\r\n1,x\r\n", "b": '\ufeff"more, or less",ID\n7,2\n,3\n', "c": "id,id\n4,5\n", "d": "note,id\n", "e": ""}
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    rows = read_mixed_csv(spark, str(tmp_path), ["id", "status"])
    assert rows.columns == ["id", "status", "Note", "more, or less"]
    assert sorted(tuple(r) for r in rows.na.fill("-").collect()) == [("1", "-", "x", "-"), ("2", "-", "-", "7"), ("3", "-", "-", "-"), ("4", "-", "-", "-")]
