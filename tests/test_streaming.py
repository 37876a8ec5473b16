"""Streaming refreshes: two waves of files with a restart equal one batch run."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from aerolith.plans.gold import build_customers
from aerolith.plans.reports import carrier_monthly_on_time
from aerolith.operators.prepare import prepare_flights
from aerolith.schema import AIRLINE_COLUMNS, FLIGHT_ROW_COLUMNS, FLIGHT_ROW_SCHEMA
from aerolith.streaming.refresh import start_carrier_month_stream, start_gold_stream

from tests.compare import _norm


def _row(src, date, origin, dest, carrier, dep, arr):
    r = dict.fromkeys(FLIGHT_ROW_COLUMNS)
    r.update(source_file=src, FL_DATE=date, ORIGIN=origin, DEST=dest, OP_CARRIER=carrier, DEP_DELAY=dep,
             ARR_DELAY=arr, TAXI_OUT="10", TAXI_IN="5", AIR_TIME="60", O_PRCP="0", O_WSPD="3", D_PRCP="T",
             D_WSPD="4")
    return r


# Made-up files for the test: two for January, then a file landing in April that still holds a January
# flight, a repeated line and an unparseable date.
WAVE1 = {"a.csv": [_row("a.csv", "2019-01-01", "AAA", "BBB", "C1", "3", "20"),
                   _row("a.csv", "2019-01-02", "AAA", "BBB", "C1", "40", "NA")],
         "b.csv": [_row("b.csv", "2019-01-03", "BBB", "AAA", "C2", "-2", "-7")]}
WAVE2 = {"c.csv": [_row("c.csv", "2019-01-05", "AAA", "BBB", "C1", "15.9", "15"),
                   _row("c.csv", "2019-01-05", "AAA", "BBB", "C1", "15.9", "15"),
                   _row("c.csv", "n/a", "BBB", None, "C2", "1", "1"),
                   _row("c.csv", "2019-04-02", "AAA", "BBB", "C1", "0", "0")]}


def _land(folder, files, mtime):
    for name, rows in files.items():
        path = os.path.join(folder, name.replace(".csv", ".parquet"))
        pd.DataFrame(rows, columns=FLIGHT_ROW_COLUMNS).astype("string").to_parquet(path, index=False)
        os.utime(path, (mtime, mtime))


def _rows(df, cols):
    return sorted((tuple(_norm(v, 12) for v in r) for r in df.select(*cols).collect()), key=repr)


def _run_two_waves(spark, start):
    scratch = tempfile.mkdtemp()
    landing, ck = os.path.join(scratch, "landing"), os.path.join(scratch, "ck")
    os.makedirs(landing)
    for i, wave in enumerate((WAVE1, WAVE2)):
        _land(landing, wave, 1_600_000_000 + i * 1000)
        rows = spark.readStream.schema(FLIGHT_ROW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        start(rows, ck).awaitTermination()
    return scratch


def _batch(spark):
    all_rows = [r for w in (WAVE1, WAVE2) for rows in w.values() for r in rows]
    return spark.createDataFrame(pd.DataFrame(all_rows, columns=FLIGHT_ROW_COLUMNS).astype(object), FLIGHT_ROW_SCHEMA)


def test_gold_stream_equals_batch_after_restart(spark):
    lookups = {k: spark.createDataFrame([("AAA", "Alpha"), ("BBB", "Bravo"), ("C1", "One")], "code string, name string")
               for k in ("origin", "dest", "carrier")}
    root = tempfile.mkdtemp()

    def start(rows, ck):
        return start_gold_stream(spark, rows, lambda: lookups, root, ck, "stream_test_db", os.path.join(root, "db"))

    _run_two_waves(spark, start)
    streamed = spark.read.parquet(os.path.join(root, "airline"))
    from aerolith.plans.gold import add_scores
    batch = add_scores(build_customers(_batch(spark), lookups))
    assert _rows(streamed, AIRLINE_COLUMNS) == _rows(batch, AIRLINE_COLUMNS)
    jan = streamed.where((F.col("month") == 1) & (F.col("OP_CARRIER") == "C1")).first()
    assert jan["total_flights"] == 4
    assert spark.table("stream_test_db.airline").count() == streamed.count()


def test_carrier_month_stream_equals_batch(spark):
    out = os.path.join(tempfile.mkdtemp(), "result")
    _run_two_waves(spark, lambda rows, ck: start_carrier_month_stream(rows, out, ck))
    cols = ["OP_CARRIER", "year", "month", "flights", "on_time_dep_pct", "on_time_arr_pct",
            "avg_dep_delay", "avg_arr_delay"]
    batch = carrier_monthly_on_time(prepare_flights(_batch(spark)))
    assert _rows(spark.read.parquet(out), cols) == _rows(batch, cols)


def test_file_listed_after_its_rows_moves_to_its_day(spark):
    from aerolith.streaming.refresh import start_landed_per_day_stream
    base = tempfile.mkdtemp()
    listed = [("a", "2019-01-01 05:00:00")]

    def run(file, n):
        spark.range(n).selectExpr(f"'{file}' AS source_file").write.mode("append").parquet(f"{base}/rows")
        rows = spark.readStream.schema("source_file string").parquet(f"{base}/rows")
        start_landed_per_day_stream(rows, lambda s: s.createDataFrame(listed, "object_key string, landed_at string").selectExpr(
            "object_key", "CAST(landed_at AS timestamp) AS landed_at"), f"{base}/out", f"{base}/ck").awaitTermination()
        return {(str(r["landed_day"]), r["files"], r["rows"]) for r in spark.read.parquet(f"{base}/out").collect()}

    run("a", 2)
    assert run("b", 3) == {("2019-01-01", 1, 2), ("None", 1, 3)}
    listed.append(("b", "2019-01-02 05:00:00"))
    assert run("a", 1) == {("2019-01-01", 1, 3), ("2019-01-02", 1, 3)}
