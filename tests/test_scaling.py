"""Memory and disk that must not grow with the size of a task's input."""

import time
from datetime import date, datetime

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from aerolith.operators import graph
from aerolith.plans import models
from aerolith.plans.clean_flights import clean_flights, taxi_out_by_load
from aerolith.plans.disruptions import late_spells
from aerolith.plans.landing import write_quarantine
from aerolith.schema import FLIGHT_ROW_COLUMNS
from aerolith.session import materialize


def shuffle_files(spark) -> int:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).getName().startswith("shuffle_") for i in range(files.size()))


def test_stored_copy_frees_its_shuffle_files(spark):
    before = shuffle_files(spark)
    shuffled = spark.range(1000).repartition(4, "id")
    copy = materialize(shuffled, "freed")
    for _ in range(50):
        if shuffle_files(spark) <= before:
            break
        time.sleep(0.1)
    assert shuffle_files(spark) <= before
    assert copy.count() == 1000


def flight_rows(spark, n: int):
    return spark.range(n).select(*[F.lit(None).cast("string").alias(c) for c in FLIGHT_ROW_COLUMNS if c not in ("source_file", "ORIGIN")],
                                 F.lit("a.csv").alias("source_file"), (F.col("id") % 7).cast("string").alias("ORIGIN"))


def test_repeated_lines_are_searched_after_the_shuffle_only(spark):
    files = spark.createDataFrame([("a.csv", "e", datetime(2024, 1, 1))], "object_key string, etag string, landed_at timestamp")
    flights = clean_flights(flight_rows(spark, 100), files)
    assert flights.count() == 7
    below = flights._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression", 1)
    assert len(below) == 2 and "Aggregate" not in below[1]


def test_repeated_lines_are_searched_without_sorting_them(spark):
    files = spark.createDataFrame([("a.csv", "e", datetime(2024, 1, 1))], "object_key string, etag string, landed_at timestamp")
    plan = clean_flights(flight_rows(spark, 100), files)._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


DEPARTURES = "origin string, flight_date date, sched_dep_minute int, dep_delay double, taxi_out double"


def test_a_hubs_flights_are_put_in_order_day_by_day(spark):
    # Late at 23:30 and 00:10, on time in between; then two days without a late flight.
    rows = [("HUB", date(2024, 1, 1), 60, 0.0, 9.0), ("HUB", date(2024, 1, 1), 1410, 20.0, 9.0), ("HUB", date(2024, 1, 1), 1430, 1.0, 9.0),
            ("HUB", date(2024, 1, 2), 5, None, 9.0), ("HUB", date(2024, 1, 2), 10, 30.0, 9.0), ("HUB", date(2024, 1, 2), 11, 0.0, 9.0),
            ("HUB", date(2024, 1, 3), 10, 0.0, 9.0), ("HUB", date(2024, 1, 5), 10, 16.0, 9.0)]
    spells = late_spells(spark.createDataFrame(rows, DEPARTURES), tasks=3)
    assert sorted(tuple(r)[1:] for r in spells.collect()) == [
        (datetime(2024, 1, 1, 23, 30), datetime(2024, 1, 2, 0, 10), 2, 4, 50.0), (datetime(2024, 1, 5, 0, 10), datetime(2024, 1, 5, 0, 10), 1, 1, 16.0)]
    windows = [line for line in spells._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window [" in line]
    assert "flight_date" in windows[-1]


def test_flights_around_a_departure_are_counted_by_as_many_tasks_as_asked(spark):
    rows = [("HUB", date(2024, 1, 1), 1435, 0.0, 10.0), ("HUB", date(2024, 1, 2), 5, 0.0, 20.0), ("HUB", date(2024, 1, 2), 30, 0.0, None)]
    load = taxi_out_by_load(spark.createDataFrame(rows, DEPARTURES), tasks=37)
    assert [tuple(r) for r in load.collect()] == [("HUB", 1, 2, 15.0)]
    assert ", 37" in load._jdf.queryExecution().optimizedPlan().toString()


def test_dates_are_parsed_once_however_often_a_query_uses_them(spark):
    files = spark.createDataFrame([("a.csv", "e", datetime(2024, 1, 1))], "object_key string, etag string, landed_at timestamp")
    rows = flight_rows(spark, 100).withColumn("FL_DATE", F.concat(F.lit("2024-01-0"), "ORIGIN"))
    flights = clean_flights(rows, files)
    used = flights.where("flight_date IS NOT NULL").groupBy(F.year("flight_date"), F.month("flight_date")).count()
    parsed = [f._jdf.queryExecution().optimizedPlan().toString().count("gettimestamp(") for f in (flights.select("flight_date"), used)]
    assert parsed[0] == parsed[1] > 0


def test_cut_nodes_read_their_edges_once(spark, monkeypatch):
    plans, store = [], graph.cut_lineage

    def cut_lineage(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(df)

    monkeypatch.setattr(graph, "cut_lineage", cut_lineage)
    line = spark.range(4).select(F.col("id").cast("string").alias("src"), (F.col("id") + 1).cast("string").alias("dst"))
    assert {tuple(r) for r in graph.cut_nodes(line).collect()} == {("1", 2, 1), ("2", 2, 2), ("3", 2, 1)}
    assert sum(p.count("Range (") for p in plans) == 1


def test_training_tasks_get_few_rows(spark, sf0001, monkeypatch):
    found, fit = [], models.Pipeline.fit

    def watched(self, data):
        rows = data.groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0]
        found.append((rows, spark.conf.get("spark.sql.files.maxPartitionBytes")))
        return fit(self, data)

    monkeypatch.setattr(models, "SMALL_FILES", {"spark.sql.files.maxRecordsPerFile": "1000"})
    monkeypatch.setattr(models.Pipeline, "fit", watched)
    models.predict_on_time_arrival_job(spark, sf0001)
    assert found[0][0] <= 1000 and found[0][1] == "16m"


def test_quarantine_keeps_a_file_open_for_each_reason(spark, tmp_path, monkeypatch):
    allowed, write = [], DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        if path == str(tmp_path / "out"):
            allowed.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    write_quarantine(flight_rows(spark, 10), str(tmp_path / "out"))
    assert allowed and allowed[0] >= 4
