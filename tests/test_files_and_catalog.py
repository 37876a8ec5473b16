"""File sources, the Parquet sink, catalog registration and refresh safety."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from aerolith.sources.files import overwrite_parquet, read_lookup_folder, read_raw_csv


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_raw_csv_nested_quoted_and_bound_by_name(spark):
    root = tempfile.mkdtemp()
    _write(f"{root}/a.csv", 'FL_DATE,ORIGIN,DEST,OP_CARRIER,REMARKS\n2019-01-01,AAA,BBB,C1,"a ""b"", c"\n')
    # A second layout: columns in another order, one column missing.
    _write(f"{root}/2019/01/day=5/b c.csv", "DEST,FL_DATE,OP_CARRIER\nAAA,2019-01-05,C2\n")
    listing = spark.createDataFrame([
        ("a.csv", "FL_DATE,ORIGIN,DEST,OP_CARRIER,REMARKS"),
        ("2019/01/day=5/b c.csv", "DEST,FL_DATE,OP_CARRIER")], "object_key string, header_line string")
    rows = sorted(read_raw_csv(spark, root, listing, ["FL_DATE", "ORIGIN", "DEST", "OP_CARRIER", "REMARKS"])
                  .collect(), key=lambda r: r["source_file"])
    assert [tuple(r) for r in rows] == [
        ("2019/01/day=5/b c.csv", "2019-01-05", None, "AAA", "C2", None),
        ("a.csv", "2019-01-01", "AAA", "BBB", "C1", 'a "b", c'),
    ]


def test_raw_csv_header_mismatch_fails(spark):
    root = tempfile.mkdtemp()
    _write(f"{root}/a.csv", "ORIGIN,FL_DATE\nAAA,2019-01-01\n")
    listing = spark.createDataFrame([("a.csv", "FL_DATE,ORIGIN")], "object_key string, header_line string")
    with pytest.raises(Exception):
        read_raw_csv(spark, root, listing, ["FL_DATE", "ORIGIN"]).collect()


def test_lookup_files_with_spaces(spark):
    folder = tempfile.mkdtemp()
    _write(f"{folder}/ORIGIN .csv", 'Code,Airport Name\nAAA,"Alpha, Origin"\nBBB,\n')
    _write(f"{folder}/DEST Airport.csv", "Code,Airport Name\nAAA,Alpha Dest\n")
    _write(f"{folder}/OP_Carrier code to full airline name.csv", "Code,Airline Name\nC1 ,Carrier One\n")
    lk = read_lookup_folder(spark, folder)
    assert sorted(map(tuple, lk["origin"].collect())) == [("AAA", "Alpha, Origin"), ("BBB", None)]
    assert lk["carrier"].collect()[0]["code"] == "C1 "


def test_overwrite_leaves_only_latest_rows(spark):
    path = os.path.join(tempfile.mkdtemp(), "gold")
    df = spark.range(10).withColumn("month", (F.col("id") % 3).cast("int"))
    overwrite_parquet(df, path)
    overwrite_parquet(df.where("month = 1"), path)
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == [1, 4, 7]


def test_quarantine_outputs_partition_the_input(spark):
    from aerolith.plans.landing import read_clean_rows, write_quarantine
    from aerolith.schema import FLIGHT_ROW_SCHEMA
    # Made-up rows: one clean, one with a bad date, one missing a code, one with an error message
    # as a value, one with a number too large to be finite.
    base = dict(source_file="f", FL_DATE="2019-01-01", OP_CARRIER="C1", OP_CARRIER_FL_NUM="1", ORIGIN="AAA",
                DEST="BBB", CRS_DEP_TIME="0900", DEP_DELAY="1", TAXI_OUT="2", TAXI_IN="3", AIR_TIME="4",
                ARR_DELAY="5", DISTANCE=None, O_PRCP="T", O_WSPD="NA", D_PRCP="0", D_WSPD="1", REMARKS=None)
    rows = [base, {**base, "FL_DATE": "2019-02-30"}, {**base, "DEST": " "},
            {**base, "TAXI_OUT": "ERROR: sensor timeout"}, {**base, "TAXI_IN": "1e999"}]
    raw = spark.createDataFrame([tuple(r[f.name] for f in FLIGHT_ROW_SCHEMA.fields) for r in rows], FLIGHT_ROW_SCHEMA)
    clean_path, bad_path = write_quarantine(raw, os.path.join(tempfile.mkdtemp(), "q"))
    clean = read_clean_rows(spark, clean_path, FLIGHT_ROW_SCHEMA)
    assert clean.columns == raw.columns and clean.count() == 1
    assert spark.read.parquet(clean_path).columns == raw.columns
    reasons = sorted(r["reason"] for r in spark.read.parquet(bad_path).where("reason <> 'clean'").collect())
    assert reasons == ["bad_date", "bad_number", "bad_number", "missing_code"]
