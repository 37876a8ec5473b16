"""Streams over arriving CSV files and notifications, in made-up landing folders."""

import json
import os
from collections import Counter

import pytest

from aerolith.operators.landing import parse_notifications
from aerolith.schema import LOOKUP_FILE_NAMES, LOOKUPS
from aerolith.sources.files import read_raw_csv
from aerolith.streaming.alerts import start_unannounced_stream
from aerolith.streaming.refresh import start_notification_stream

from tests.compare import _norm

OLD = "FL_DATE,OP_CARRIER,ORIGIN,DEST,DEP_DELAY,TAXI_OUT,TAXI_IN,AIR_TIME,ARR_DELAY,O_PRCP,O_WSPD,D_PRCP,D_WSPD"
NEW = "OP_CARRIER,FL_DATE,ORIGIN,DEST,DEP_DELAY,TAXI_IN,TAXI_OUT,AIR_TIME,ARR_DELAY,DISTANCE,O_PRCP,O_WSPD,D_PRCP,D_WSPD,REMARKS"
# Made-up files, some with names that could be taken for patterns or escapes.
FILES = [
    {"2019/a.csv": [OLD, "2019-01-01,C1,AAA,BBB,3,10,5,60,20,0,3,T,4", "2019-01-02,C1,AAA,BBB,40,12,NaN,0,NA,0,3,1,4"],
     "x=1/b [1]{2}*?.CSV": [NEW, 'C1,2019-01-03,AAA,BBB,15.9,4,11,61,15,300,0,3,0,4,"said ""late"", twice"']},
    {"2019/a copy%20+.csv": [OLD, "2019-01-01,C1,AAA,BBB,3,10,5,60,20,0,3,T,4"],
     "deep/er/c.csv": [NEW, "C2,2018-12-31,BBB,,1,4,11,61,2,300,0,3,0,4,", "C1,n/a,AAA,BBB,1,4,11,61,2,300,0,3,0,4,"]},
]


def write_files(root, files):
    for key, lines in files.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as out:
            out.write("\n".join(lines) + "\n")


def rows(df):
    return Counter(tuple(_norm(v, 12) for v in r) for r in df.collect())


@pytest.fixture
def folders(tmp_path):
    for which, name in LOOKUP_FILE_NAMES.items():
        write_files(tmp_path / "lookups", {name: [f"Code,{LOOKUPS[which][2]}", "AAA,Alpha", "BBB,Bravo", "C1,One", "C1,Uno"]})
    return tmp_path


def test_files_are_read_by_their_exact_names(spark, tmp_path):
    write_files(tmp_path, FILES[0] | FILES[1] | {"x=1/b 12XY.CSV": [OLD]})
    found = read_raw_csv(spark, str(tmp_path), None, ["ORIGIN", "TAXI_OUT"])
    assert Counter(r["source_file"] for r in found.collect()) == {k: len(v) - 1 for wave in FILES for k, v in wave.items()}


def event(message, second, *records):
    made = [{"eventName": name, "eventTime": "2020-01-01T00:00:00.000Z", "s3": {"object": {"key": key, "size": 1}}} for name, key in records]
    return message, f"2020-01-01 00:00:{second:02d}", json.dumps({"Records": made} if made else {"Event": "test"})


# A first delivery without records, two records of one object, and repeats in a later wave.
EVENTS = [[event("m1", 1), event("m2", 2, ("ObjectCreated:Put", "a+b"), ("ObjectRemoved:Delete", "a+b")), event("m3", 3)],
          [event("m1", 11, ("ObjectCreated:Put", "c%20d")), event("m2", 12, ("ObjectCreated:Put", "a+b"), ("ObjectCreated:Put", "e")),
           event("m1", 13, ("ObjectCreated:Put", "c%20d"))]]


def test_notification_stream_equals_parsing_all_at_once(spark, tmp_path):
    folder, out = str(tmp_path / "events"), str(tmp_path / "out")
    for wave in EVENTS:
        made = spark.createDataFrame(wave, "message_id string, received_at string, payload string").selectExpr(
            "message_id", "CAST(received_at AS timestamp) AS received_at", "payload")
        made.write.mode("append").parquet(folder)
        start_notification_stream(spark.readStream.schema(made.schema).parquet(folder), out, str(tmp_path / "ck")).awaitTermination()
    found = spark.read.parquet(out)
    assert rows(found) == rows(parse_notifications(spark.read.parquet(folder)))
    assert Counter((r.message_id, r.received_at.second, r.object_key) for r in found.collect()) == {
        ("m1", 1, "c d"): 1, ("m2", 2, "a b"): 2, ("m2", 2, "e"): 1}


def test_files_without_a_notice_in_time_are_reported_once(spark, tmp_path):
    def at(minute):
        return f"2020-01-01 {minute // 60:02d}:{minute % 60:02d}:00"

    def notice(minute, key, name="ObjectCreated:Put"):
        return "m", at(minute), event("m", 0, (name, key))[2]

    waves = [([("a", 0), ("late", 1), ("gone", 2), ("edge", 3)], [notice(5, "a"), notice(6, "gone", "ObjectRemoved:Delete"), notice(63, "edge")]),
             ([("never", 100)], [notice(110, "late")]), ([("", 600)], [notice(600, "")])]
    for files, events in waves:
        listed = spark.createDataFrame([(k, at(m)) for k, m in files], "object_key string, landed_at string").selectExpr(
            "object_key", "CAST(landed_at AS timestamp) AS landed_at")
        received = spark.createDataFrame(events, "message_id string, received_at string, payload string").selectExpr(
            "message_id", "CAST(received_at AS timestamp) AS received_at", "payload")
        listed.write.mode("append").parquet(str(tmp_path / "files"))
        received.write.mode("append").parquet(str(tmp_path / "events"))
        start_unannounced_stream(spark.readStream.schema(listed.schema).parquet(str(tmp_path / "files")),
                                 spark.readStream.schema(received.schema).parquet(str(tmp_path / "events")),
                                 str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    found = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted((r.object_key, str(r.deadline)) for r in found) == [("gone", at(62)), ("late", at(61)), ("never", at(160))]
